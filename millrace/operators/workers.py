"""Worker activity, sessions and load balance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.clock import next_tick_number, utc_day
from millrace.operators.attempts import deduplicate_attempts, is_failure
from millrace.operators.skew import with_preceding_aggregate

ASSIGNMENT_KEY = ("worker", "stream_name")


def _is_start() -> Column:
    return F.col("delta") > 0


def _latest_active_flag() -> Column:
    """Return an aggregate that is 1 if the latest event is a start. Starts take precedence on timestamp ties."""
    is_start = _is_start().cast("bigint")
    return F.max_by(is_start, F.unix_micros("happened_at") * 2 + is_start)


def get_active_assignments(worker_events: DataFrame) -> DataFrame:
    """Return the (worker, stream) pairs whose latest event is a start."""
    latest = worker_events.groupBy(*ASSIGNMENT_KEY).agg(
        _latest_active_flag().alias("active")
    )
    return latest.filter(F.col("active") == 1).drop("active")


def count_active_workers(worker_events: DataFrame) -> DataFrame:
    """Count starts, stops and ``active_workers`` for each stream and ``tick`` number that has events.

    State is resolved per worker first, so missing or duplicate events cannot make the count drift.
    """
    previous_active = F.lag("active", default=0).over(
        Window.partitionBy(*ASSIGNMENT_KEY).orderBy("tick")
    )
    cumulative_window = Window.partitionBy("stream_name").orderBy("tick")
    return (
        worker_events.distinct()
        .groupBy(*ASSIGNMENT_KEY, next_tick_number("happened_at").alias("tick"))
        .agg(
            F.count_if(_is_start()).alias("starts"),
            F.count_if(~_is_start()).alias("stops"),
            _latest_active_flag().alias("active"),
        )
        .withColumn("change", F.col("active") - previous_active)
        .groupBy("stream_name", "tick")
        .agg(*(F.sum(name).alias(name) for name in ("starts", "stops", "change")))
        .withColumn("active_workers", F.sum("change").over(cumulative_window))
        .drop("change")
    )


def build_worker_sessions(worker_events: DataFrame, attempts: DataFrame) -> DataFrame:
    """Build worker sessions, each from a start to the worker's next start or stop, with attempt counts.

    Attempts and lifecycle events are unioned into one timeline, and each row is tagged with the latest
    preceding lifecycle event. This finds each attempt's session and each session's end without a range join.
    """
    boundaries = worker_events.groupBy(
        *ASSIGNMENT_KEY, F.col("happened_at").alias("at")
    ).agg(
        F.bool_or(_is_start()).alias("starts"), F.bool_or(~_is_start()).alias("stops")
    )
    unique_attempts = deduplicate_attempts(
        attempts, *ASSIGNMENT_KEY, F.col("delivered_at").alias("at"), "status"
    )
    is_attempt = F.col("attempt_id").isNotNull()
    timeline = with_preceding_aggregate(
        boundaries.unionByName(unique_attempts, allowMissingColumns=True),
        "opening",
        F.max,
        F.when(~is_attempt, F.struct("at", "starts")),
        keys=ASSIGNMENT_KEY,
        order=["at", "attempt_id"],
    )
    session_stats = (
        timeline.filter("opening.starts")
        .groupBy(*ASSIGNMENT_KEY, F.col("opening.at").alias("started_at"))
        .agg(
            F.max(F.when(~is_attempt, F.col("at"))).alias("ended_at"),
            F.bool_or("stops").alias("stopped"),
            F.count_if(is_attempt).alias("attempts"),
            F.count_if(is_failure()).alias("failures"),
            F.count_if(is_attempt & F.col("status").isNull()).alias("unfinished"),
        )
    )
    count_columns = ["attempts", "failures", "unfinished"]
    end_status = (
        F.when(F.isnull("ended_at"), "running")
        .when(F.col("stopped"), "stopped")
        .otherwise("crashed")
    )
    return (
        boundaries.filter("starts")
        .select(*ASSIGNMENT_KEY, F.col("at").alias("started_at"))
        .join(session_stats, [*ASSIGNMENT_KEY, "started_at"], "left")
        .fillna(0, count_columns)
        .select(
            *ASSIGNMENT_KEY,
            "started_at",
            "ended_at",
            end_status.alias("ending"),
            *count_columns,
        )
    )


def compute_load_balance(attempts: DataFrame) -> DataFrame:
    """Measure how evenly attempts are distributed per stream and day, across workers with at least one attempt.

    ``imbalance`` is the busiest worker's attempt count divided by the mean, so 1 is perfectly even.
    """
    busiest = F.min(F.struct(-F.col("count"), "worker"))
    return (
        deduplicate_attempts(
            attempts, *ASSIGNMENT_KEY, utc_day("delivered_at").alias("delivery_day")
        )
        .groupBy(*ASSIGNMENT_KEY, "delivery_day")
        .count()
        .groupBy("stream_name", "delivery_day")
        .agg(
            F.count("*").alias("workers"),
            F.sum("count").alias("attempts"),
            busiest["worker"].alias("busiest_worker"),
            (F.max("count") / F.avg("count")).alias("imbalance"),
        )
    )
