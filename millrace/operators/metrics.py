"""Service metrics, computed exactly from the logs rather than from per-process counters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import TICK_S, period_start
from millrace.functions.histogram import BUCKET_LABELS, bucket_column, count_buckets
from millrace.operators.attempts import (
    deduplicate_attempts,
    error_type,
    event_type,
    is_completed,
    is_failure,
    is_ok,
    is_success_with_valid_latency,
)
from millrace.operators.reconcile import find_unfinished_ids
from millrace.operators.samples import RATE_RANGE_S
from millrace.operators.spans import explode_ticks, compute_trailing_sums
from millrace.operators.transform import DEAD_LETTERED, DUPLICATE, SUCCESS
from millrace.operators.workers import get_active_assignments
from millrace.settings import DEFAULT_RETRY, RetryPolicy

# The seven metric names exposed to monitoring.
PROCESSED_TOTAL = "events_processed_total"
ERRORS_TOTAL = "events_errors_total"
DEDUPLICATED_TOTAL = "events_deduplicated_total"
DEAD_LETTERED_TOTAL = "events_dead_lettered_total"
LATENCY_SECONDS = "event_processing_latency_seconds"
BACKLOG_SIZE = "event_backlog_size"
ACTIVE_WORKERS = "active_workers"

LATENCY_BUCKET = f"{LATENCY_SECONDS}_bucket"
METRIC_LABELS = ("event_type", "error_type", "le")


def finish_tick_start() -> Column:
    """Return the start of the tick interval in which an attempt finished, aliased ``at``."""
    return period_start("finished_at", TICK_S).alias("at")


def count_errors(attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY) -> DataFrame:
    """Count failed attempts and distinct affected messages per worker, event type and error type."""
    failures = attempts.filter(is_failure())
    return (
        deduplicate_attempts(
            failures, "msg_id", "worker", event_type(), error_type(policy)
        )
        .groupBy("worker", "event_type", "error_type")
        .agg(F.count("*").alias("errors"), F.count_distinct("msg_id").alias("messages"))
    )


def compute_latency_buckets(attempts: DataFrame) -> DataFrame:
    """Compute the cumulative latency histogram of successful attempts, with ten rows per event type."""
    buckets = F.explode(
        F.map_from_arrays(
            F.lit(list(BUCKET_LABELS)), F.array(*map(bucket_column, BUCKET_LABELS))
        )
    )
    return (
        deduplicate_attempts(
            attempts.filter(is_success_with_valid_latency()), event_type(), "latency_s"
        )
        .groupBy("event_type")
        .agg(*count_buckets(F.col("latency_s")), F.sum("latency_s").alias("sum_s"))
        .select(
            "event_type",
            buckets.alias("le", "cumulative_count"),
            F.col(bucket_column(BUCKET_LABELS[-1])).alias("observations"),
            "sum_s",
        )
    )


def compute_fleet_rates(attempts: DataFrame, range_s: int = RATE_RANGE_S) -> DataFrame:
    """Compute fleet-wide success and failure counts and rates over the trailing window at each ``tick`` number."""
    completed = attempts.filter(is_completed() & F.col("finished_at").isNotNull())
    totals = (
        deduplicate_attempts(completed, finish_tick_start(), "status")
        .groupBy("at")
        .agg(
            F.count_if(is_ok()).alias("ok_attempts"),
            F.count_if(is_failure()).alias("failed_attempts"),
        )
    )
    return explode_ticks(
        compute_trailing_sums(totals, [], ["ok_attempts", "failed_attempts"], range_s)
    ).select(
        "tick",
        "ok_attempts",
        "failed_attempts",
        (F.col("ok_attempts") / range_s).alias("ok_per_s"),
        (F.col("failed_attempts") / range_s).alias("errors_per_s"),
    )


def _build_sample(metric: str, value: str, **labels: str) -> Column:
    """Build the struct for one exported sample. ``labels`` maps each of the metric's labels to its source column."""
    return F.struct(
        F.lit(metric).alias("metric"),
        *(
            (F.col(labels[name]) if name in labels else F.lit("")).alias(name)
            for name in METRIC_LABELS
        ),
        F.col(value).cast("double").alias("metric_value"),
    )


def _build_count_samples(metric: str, df: DataFrame, **labels: str) -> DataFrame:
    return (
        df.groupBy(*labels.values())
        .count()
        .select(F.inline(F.array(_build_sample(metric, "count", **labels))))
    )


def _build_histogram_samples(buckets: DataFrame) -> DataFrame:
    bucket = _build_sample(
        LATENCY_BUCKET, "cumulative_count", event_type="event_type", le="le"
    )
    count = _build_sample(
        f"{LATENCY_SECONDS}_count", "observations", event_type="event_type"
    )
    total = _build_sample(f"{LATENCY_SECONDS}_sum", "sum_s", event_type="event_type")
    is_last_bucket = F.col("le") == BUCKET_LABELS[-1]
    return buckets.select(
        F.inline(
            F.when(is_last_bucket, F.array(bucket, count, total)).otherwise(
                F.array(bucket)
            )
        )
    )


def _build_outcome_counters(outcomes: DataFrame) -> DataFrame:
    """Build the three outcome counters in one pass. The duplicate counter has no labels and is emitted even at 0."""
    metric_names = {
        SUCCESS: PROCESSED_TOTAL,
        DUPLICATE: DEDUPLICATED_TOTAL,
        DEAD_LETTERED: DEAD_LETTERED_TOTAL,
    }
    metric = F.map_from_arrays(
        F.lit(list(metric_names)), F.lit(list(metric_names.values()))
    )[F.col("outcome")]
    label = F.when(F.col("outcome") == DUPLICATE, "").otherwise(F.col("raw_event_type"))
    zero = outcomes.sparkSession.sql(
        f"SELECT '{DEDUPLICATED_TOTAL}' AS metric, '' AS event_type, 0D AS metric_value"
    )
    return (
        zero.union(
            outcomes.filter(F.col("outcome").isin(*metric_names)).select(
                metric, label, F.lit(1.0)
            )
        )
        .groupBy(
            "metric", "event_type", F.lit("").alias("error_type"), F.lit("").alias("le")
        )
        .agg(F.sum("metric_value").alias("metric_value"))
    )


def compute_service_metrics(
    messages: DataFrame,
    outcomes: DataFrame,
    attempts: DataFrame,
    worker_events: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY,
    failures: DataFrame | None = None,
) -> DataFrame:
    """Compute the current fleet-wide value of all seven metrics, one row per metric and label set.

    Only the ids are read from ``messages``. ``outcomes`` is read twice, so base it on stored tables.
    If failed attempts are stored separately, passing them as ``failures`` saves two scans of the log.
    """
    successes = outcomes.filter(F.col("outcome") == SUCCESS)
    failures = attempts.filter(is_failure()) if failures is None else failures
    errors = deduplicate_attempts(failures, event_type(), error_type(policy))
    metric_dfs = [
        _build_outcome_counters(outcomes),
        _build_count_samples(
            ERRORS_TOTAL, errors, event_type="event_type", error_type="error_type"
        ),
        _build_histogram_samples(
            compute_latency_buckets(attempts.join(successes, "msg_id", "left_semi"))
        ),
        _build_count_samples(
            BACKLOG_SIZE, find_unfinished_ids(messages, attempts, policy, failures)
        ),
        _build_count_samples(ACTIVE_WORKERS, get_active_assignments(worker_events)),
    ]
    return reduce(DataFrame.unionByName, metric_dfs)
