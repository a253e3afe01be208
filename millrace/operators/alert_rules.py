"""Alert rule definition, the six standard rules, and alert state evaluation."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import TICK_S, floor_div, tick_time
from millrace.operators import metrics
from millrace.operators.spans import explode_ticks, with_run_start

LEVEL = "level"
RATE = "rate"
INCREASE = "increase"
P95 = "p95"
WARNING, CRITICAL = "warning", "critical"
INACTIVE = "inactive"
PENDING = "pending"
FIRING = "firing"

COMPARISONS = {">": operator.gt, "<": operator.lt, "==": operator.eq}


@dataclass(frozen=True, kw_only=True)
class AlertRule:
    """A threshold rule on a metric. The alert is pending while the condition holds, and fires after ``hold_s``.

    ``{value}`` in the description is replaced by the reading.
    """

    name: str
    metric: str
    reading: str = LEVEL
    range_s: int | None = None
    comparison: str = ">"
    threshold: float
    hold_s: int = 0
    severity: str = WARNING
    summary: str = ""
    description: str = ""


# The standard rules, with the names, thresholds and hold durations that monitoring expects.
BACKLOG_HIGH = AlertRule(
    name="EventBacklogHigh",
    metric=metrics.BACKLOG_SIZE,
    threshold=1000,
    hold_s=300,
    summary="Workers are falling behind",
    description="{value} messages are waiting, more than the warning level of 1000.",
)
BACKLOG_CRITICAL = AlertRule(
    name="EventBacklogCritical",
    metric=metrics.BACKLOG_SIZE,
    threshold=5000,
    hold_s=120,
    severity=CRITICAL,
    summary="Workers are far behind",
    description="{value} messages are waiting, more than the critical level of 5000.",
)
HIGH_ERROR_RATE = AlertRule(
    name="HighErrorRate",
    metric=metrics.ERRORS_TOTAL,
    reading=RATE,
    range_s=300,
    threshold=0.1,
    hold_s=180,
    summary="Attempts keep failing",
    description="Over five minutes, more than one attempt failed every ten seconds.",
)
DLQ_GROWING = AlertRule(
    name="DLQGrowing",
    metric=metrics.DEAD_LETTERED_TOTAL,
    reading=INCREASE,
    range_s=3600,
    threshold=10,
    summary="The dead-letter queue is filling",
    description="The dead-letter queue gained {value} entries within one hour.",
)
NO_ACTIVE_WORKERS = AlertRule(
    name="NoActiveWorkers",
    metric=metrics.ACTIVE_WORKERS,
    comparison="==",
    threshold=0,
    hold_s=60,
    severity=CRITICAL,
    summary="Nobody is consuming",
    description="No worker is running, so messages are piling up.",
)
HIGH_LATENCY = AlertRule(
    name="HighProcessingLatency",
    metric=metrics.LATENCY_BUCKET,
    reading=P95,
    range_s=300,
    threshold=5,
    hold_s=300,
    summary="Processing is slow",
    description="More than one event in twenty takes over five seconds.",
)

BACKLOG_RULES = (BACKLOG_HIGH, BACKLOG_CRITICAL)
STANDARD_RULES = (
    *BACKLOG_RULES,
    HIGH_ERROR_RATE,
    DLQ_GROWING,
    NO_ACTIVE_WORKERS,
    HIGH_LATENCY,
)


def explode_rules(rules: Sequence[AlertRule]) -> Column:
    """Return a generator column that explodes each row into one row per rule, with its settings as columns."""
    rule_structs = [
        F.struct(
            F.lit(rule.name).alias("alert"),
            F.lit(rule.metric).alias("rule_metric"),
            F.lit(rule.comparison).alias("comparison"),
            F.lit(float(rule.threshold)).alias("threshold"),
            F.lit(rule.hold_s).alias("hold_s"),
            F.lit(rule.severity).alias("severity"),
            F.lit(rule.summary).alias("summary"),
            F.lit(rule.description).alias("description"),
        )
        for rule in rules
    ]
    return F.inline(F.array(*rule_structs))


def condition_holds() -> Column:
    """Return whether ``alert_value`` satisfies the row's ``comparison`` against its ``threshold``."""
    conditions = [
        F.when(
            F.col("comparison") == symbol,
            compare(F.col("alert_value"), F.col("threshold")),
        )
        for symbol, compare in COMPARISONS.items()
    ]
    return F.coalesce(*conditions)


def firing_tick(run_start_col: str) -> Column:
    """Return the first tick number at least ``hold_s`` seconds after the start of a run."""
    return floor_div(F.col("hold_s").cast("bigint") + (TICK_S - 1), TICK_S) + F.col(
        run_start_col
    )


def find_active_alerts(readings: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return one row per alert, series and ``tick`` at which the alert is pending or firing.

    ``readings`` are spans with an ``alert_value`` and the columns from ``explode_rules``. A single tick
    with a false condition or a missing reading resets the hold timer.
    """
    runs = with_run_start(readings.filter(condition_holds()), ["alert", *labels])
    formatted_value = F.regexp_replace(
        F.format_string("%.3f", F.col("alert_value").cast("double")), r"\.?0+$", ""
    )
    alerts = runs.withColumn(
        "description", F.replace("description", F.lit("{value}"), formatted_value)
    )
    return explode_ticks(alerts).withColumns(
        {
            "state": F.when(
                F.col("tick") >= firing_tick("run_start"), FIRING
            ).otherwise(PENDING),
            "active_since": tick_time("run_start"),
            "tick": tick_time("tick"),
        }
    )
