"""Fit baselines for backlog, error rate and latency, and detect anomalous periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import tick_time
from millrace.operators.alert_rules import (
    BACKLOG_HIGH,
    HIGH_ERROR_RATE,
    HIGH_LATENCY,
    AlertRule,
    condition_holds,
    firing_tick,
)
from millrace.operators.sample_alerts import compute_rule_readings
from millrace.operators.samples import LABELS
from millrace.operators.spans import explode_ticks, merge_runs, with_run_start
from millrace.scratch import materialize

MONITORED_RULES = (BACKLOG_HIGH, HIGH_ERROR_RATE, HIGH_LATENCY)

# Minimum robust z-score (standard deviations above the median) and duration in ticks of an anomaly.
MIN_SCORE = 3.5
MIN_TICKS = 4

# Readings below this fraction of the rule's threshold are treated as similar; the spread is floored at 20%.
_LOG_OFFSET_FRACTION = 0.1
_MIN_SPREAD = 0.2

_QUARTILE_Z_SCORE = 0.6745


def _log_scale(value: Column) -> Column:
    return F.log(
        F.greatest(value, F.lit(0.0)) + _LOG_OFFSET_FRACTION * F.col("threshold")
    )


def fit_baselines(readings: DataFrame) -> DataFrame:
    """Compute each monitored rule's median (``typical_value``) and log-scale ``spread`` across all series.

    Ticks that meet the rule's alert condition are excluded. Smaller incidents only ever increase these
    readings, so the spread is estimated from the unaffected lower half of the distribution.
    """
    lower_quartile = F.col("quartiles")[0]
    median = F.col("quartiles")[1]
    spread = (_log_scale(median) - _log_scale(lower_quartile)) / _QUARTILE_Z_SCORE
    return (
        explode_ticks(readings.filter(~condition_holds()))
        .groupBy("alert", "threshold")
        .agg(F.percentile_approx("alert_value", [0.25, 0.5]).alias("quartiles"))
        .select(
            "alert",
            median.alias("typical_value"),
            F.greatest(spread, F.lit(_MIN_SPREAD)).alias("spread"),
        )
    )


def find_anomalies(
    samples: DataFrame, rules: Sequence[AlertRule] = MONITORED_RULES
) -> DataFrame:
    """Return the periods in which a series was anomalously high, flagging those its static rule missed."""
    readings = materialize(
        compute_rule_readings(samples, rules).drop("summary", "description"), "readings"
    )
    series_keys = ["alert", "metric", *LABELS]
    evaluated = with_run_start(
        readings.withColumn("holds", condition_holds()), [*series_keys, "holds"]
    )
    rule_fires = F.col("holds") & (F.col("last_tick") >= firing_tick("run_start"))
    z_score = (
        _log_scale(F.col("alert_value")) - _log_scale(F.col("typical_value"))
    ) / F.col("spread")
    # Safe to broadcast: there is one baseline per rule regardless of input size.
    anomalies = evaluated.join(F.broadcast(fit_baselines(readings)), "alert").filter(
        z_score >= MIN_SCORE
    )
    periods = merge_runs(
        anomalies,
        series_keys,
        F.max("alert_value").alias("peak_value"),
        F.max("typical_value").alias("typical_value"),
        F.max(z_score).alias("peak_score"),
        (~F.bool_or(rule_fires)).alias("missed_by_rule"),
    )
    return periods.filter(
        F.col("last_tick") - F.col("first_tick") + 1 >= MIN_TICKS
    ).select(
        "metric",
        *LABELS,
        tick_time("first_tick").alias("first_tick"),
        tick_time("last_tick").alias("last_tick"),
        "peak_value",
        "typical_value",
        "peak_score",
        "missed_by_rule",
    )
