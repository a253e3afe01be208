"""Evaluate alert rules over scraped metrics, for every series at every tick."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.clock import (
    add_seconds,
    seconds_between,
    next_tick_number,
    tick_time,
)
from millrace.operators.alert_rules import (
    COMPARISONS,
    CRITICAL,
    FIRING,
    INCREASE,
    LEVEL,
    P95,
    RATE,
    STANDARD_RULES,
    WARNING,
    AlertRule,
    find_active_alerts,
    condition_holds,
    firing_tick,
    explode_rules,
)
from millrace.operators.samples import (
    LABELS,
    compute_counter_deltas,
    compute_histogram_quantiles,
    compute_increases,
    forward_fill_samples,
)
from millrace.operators.spans import merge_runs, compute_trailing_sums

ALERT_KEY = ("alert", *LABELS, "tick")

# Response time SLA for a firing alert, in seconds, by severity.
RESPONSE_TIME_S = {CRITICAL: 900, WARNING: 3600}

INCIDENT_GAP_S = 300


def _compute_readings(
    samples: DataFrame, reading_type: str, range_s: int | None
) -> DataFrame:
    non_bucket_samples = samples.filter(F.col("le") == "")
    if reading_type == LEVEL:
        spans = forward_fill_samples(non_bucket_samples)
        value = F.col("sample_value")
    elif reading_type == INCREASE:
        spans = compute_increases(non_bucket_samples, range_s)
        value = F.col("increase")
    elif reading_type == RATE:
        spans = compute_increases(non_bucket_samples, range_s)
        value = F.col("increase") / range_s
    elif reading_type == P95:
        spans = compute_histogram_quantiles(samples, 0.95, range_s)
        value = F.col("quantile")
    else:
        raise ValueError(f"unknown reading {reading_type!r}")
    return spans.select(
        "metric", *LABELS, "first_tick", "last_tick", value.alias("alert_value")
    )


def compute_rule_readings(samples: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return spans with the ``alert_value`` that each rule evaluates.

    Rules with the same reading type and range share a single scan.
    """
    rules_by_reading = defaultdict(list)
    for rule in rules:
        rules_by_reading[rule.reading, rule.range_s].append(rule)
    readings = [
        _compute_readings(
            samples.filter(F.col("metric").isin([rule.metric for rule in rule_group])),
            *reading_key,
        )
        .select("*", explode_rules(rule_group))
        .filter(F.col("metric") == F.col("rule_metric"))
        for reading_key, rule_group in rules_by_reading.items()
    ]
    return reduce(DataFrame.unionByName, readings)


def evaluate_rules(
    samples: DataFrame, rules: Sequence[AlertRule] = STANDARD_RULES
) -> DataFrame:
    """Return the alerts that are pending or firing at each tick."""
    return find_active_alerts(compute_rule_readings(samples, rules), LABELS).select(
        *ALERT_KEY,
        "severity",
        "alert_value",
        "active_since",
        "state",
        "summary",
        "description",
    )


def merge_incidents(alerts: DataFrame, gap_s: int = INCIDENT_GAP_S) -> DataFrame:
    """Sessionize each worker's firing alerts into incidents, merging those at most ``gap_s`` seconds apart."""
    worker_window = Window.partitionBy("worker").orderBy("tick")
    is_same_incident = (
        seconds_between(F.lag("tick").over(worker_window), "tick") <= gap_s
    ).eqNullSafe(True)
    is_critical = F.col("severity") == CRITICAL
    response_s = F.when(is_critical, RESPONSE_TIME_S[CRITICAL]).otherwise(
        RESPONSE_TIME_S[WARNING]
    )
    return (
        alerts.filter(F.col("state") == FIRING)
        .select("worker", "tick", "alert", "severity")
        .distinct()
        .withColumn("started_at", F.when(~is_same_incident, F.col("tick")))
        .withColumn("started_at", F.max("started_at").over(worker_window))
        .groupBy("worker", "started_at")
        .agg(
            F.max("tick").alias("ended_at"),
            F.array_join(F.sort_array(F.collect_set("alert")), ",").alias("alerts"),
            F.when(F.bool_or(is_critical), CRITICAL)
            .otherwise(WARNING)
            .alias("severity"),
            F.min(add_seconds("tick", response_s)).alias("respond_by"),
        )
    )


def rule_validation_error() -> Column:
    """Return the validation error for a rule table row, or null if the rule is valid."""
    has_invalid_range = (F.col("reading") != LEVEL) & ~(
        F.col("range_s") > 0
    ).eqNullSafe(True)
    return (
        F.when(~F.col("reading").isin(LEVEL, RATE, INCREASE), "unknown reading")
        .when(~F.col("comparison").isin(*COMPARISONS), "unknown comparison")
        .when(has_invalid_range, "range_s must be positive")
    )


def backtest_rules(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each period in which the condition of a rule in the ``rules`` table was met for a series.

    The rules remain a DataFrame and are joined to the series on metric, so the query plan is the same
    for any number of rules and ranges. Rules with a ``rule_validation_error`` are skipped.
    """
    rules = rules.filter(rule_validation_error().isNull()).withColumn(
        "hold_s", F.greatest("hold_s", F.lit(0))
    )
    keys = ["rule_name", *LABELS, "le", "comparison", "threshold", "hold_s", "severity"]
    level_rules = rules.filter(F.col("reading") == LEVEL)
    range_rules = rules.filter(F.col("reading") != LEVEL)

    level_readings = (
        forward_fill_samples(samples.join(level_rules, "metric", "left_semi"))
        .join(level_rules, "metric")
        .select(
            *keys, "first_tick", "last_tick", F.col("sample_value").alias("alert_value")
        )
    )

    range_keys = [*keys, "reading", "range_s"]
    range_s = F.col("range_s")
    deltas = (
        compute_counter_deltas(samples.join(range_rules, "metric", "left_semi"))
        .filter(F.col("step").isNotNull())
        .join(range_rules, "metric")
        .groupBy(
            *range_keys,
            next_tick_number("at"),
            next_tick_number(add_seconds("at", range_s)),
        )
        .agg(F.min("at").alias("at"), F.sum("step").alias("increase"))
    )
    value = F.when(F.col("reading") == RATE, F.col("increase") / range_s).otherwise(
        F.col("increase")
    )
    range_readings = compute_trailing_sums(
        deltas, range_keys, ["increase"], range_s
    ).select(*keys, "first_tick", "last_tick", value.alias("alert_value"))

    active_spans = level_readings.unionByName(range_readings).filter(condition_holds())
    fires_at = firing_tick("first_tick")
    return merge_runs(
        active_spans, keys, F.max("alert_value").alias("peak_value")
    ).select(
        "rule_name",
        *LABELS,
        "le",
        tick_time("first_tick").alias("active_since"),
        tick_time("last_tick").alias("last_tick"),
        F.when(fires_at <= F.col("last_tick"), tick_time(fires_at)).alias(
            "firing_since"
        ),
        "peak_value",
        "severity",
    )
