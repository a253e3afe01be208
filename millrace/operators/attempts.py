"""Column expressions and deduplication for the worker log, which has one row per delivery attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.fields import UNKNOWN
from millrace.settings import DEFAULT_RETRY, RetryPolicy

OK = "ok"
FAILED = "failed"

TRANSFORMATION_ERROR = "transformation_error"
PROCESSING_ERROR = "processing_error"

_UNIQUE_IDS_MARKER = "_no_copies"


def is_ok() -> Column:
    """Return whether the attempt acknowledged its message. Never null."""
    return F.col("status").eqNullSafe(OK)


def is_failure() -> Column:
    """Return whether the attempt failed. A worker crash leaves a null status, which does not count as a failure."""
    return F.col("status").eqNullSafe(FAILED)


def is_completed() -> Column:
    """Return whether the attempt either succeeded or failed."""
    return F.col("status").isin(OK, FAILED)


def is_permanent_failure(policy: RetryPolicy = DEFAULT_RETRY) -> Column:
    """Return whether the attempt failed with a non-retryable error. Never null."""
    error_class = F.col("error_class")
    return (
        is_failure()
        & error_class.isNotNull()
        & error_class.isin(*policy.permanent_errors)
    )


def is_success_with_valid_latency() -> Column:
    """Return whether the attempt succeeded with a finite, non-negative latency."""
    return is_ok() & (F.col("latency_s") >= 0) & (F.col("latency_s") < float("inf"))


def error_type(policy: RetryPolicy = DEFAULT_RETRY) -> Column:
    """Return the ``error_type`` label, which distinguishes permanent from transient failures."""
    label = F.when(is_permanent_failure(policy), TRANSFORMATION_ERROR).otherwise(
        PROCESSING_ERROR
    )
    return label.alias("error_type")


def event_type() -> Column:
    """Return the ``event_type`` label of an attempt."""
    return F.coalesce("raw_event_type", F.lit(UNKNOWN)).alias("event_type")


def ended_at() -> Column:
    """Return the attempt's finish time, falling back to its delivery time."""
    return F.coalesce("finished_at", "delivered_at")


def mark_if_unique(attempts: DataFrame) -> DataFrame:
    """Add a marker column to a shared, stored log if its ids are unique, so consumers can skip the dedup shuffle.

    The check shuffles only ids. The marker stays valid after filtering or adding columns, but not if rows fan out.
    """
    duplicate_ids = attempts.groupBy("attempt_id").count().filter("count > 1")
    return (
        attempts.withColumn(_UNIQUE_IDS_MARKER, F.lit(True))
        if duplicate_ids.isEmpty()
        else attempts
    )


def deduplicate_attempts(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``attempt_id`` and ``columns``, deduplicated to one row per attempt.

    Rows with the same id are exact duplicates, so ``distinct`` on the projection is sufficient, and its
    partial aggregation removes large numbers of duplicates before the shuffle.
    """
    projected = attempts.select("attempt_id", *columns)
    return projected if _UNIQUE_IDS_MARKER in attempts.columns else projected.distinct()
