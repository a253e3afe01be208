"""Reconcile the message log with the attempt log to find finished, pending and anomalous deliveries.

Attempts are always aggregated to one row per message before being joined to the messages, so the
join has no hot key regardless of how often a message was retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.clock import add_seconds, seconds_between, next_tick_number
from millrace.functions.fields import priority
from millrace.operators.attempts import (
    deduplicate_attempts,
    ended_at,
    is_completed,
    is_failure,
    is_ok,
    is_permanent_failure,
)
from millrace.operators.retries import backoff_s
from millrace.operators.skew import (
    compute_exact_percentiles,
    top_n_per_key,
    materialize_lookup_table,
)
from millrace.operators.transform import normalize
from millrace.schemas import ATTEMPT_ORDER, LOG_ORDER
from millrace.settings import DEFAULT_RETRY, DEFAULT_RULES, EventRules, RetryPolicy

ATTEMPT_COUNTS = ["attempts", "ok_attempts", "failed_attempts"]


def build_delivery_history(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Return one row per delivered message with its attempt counts, ``last`` attempt and ``is_finished`` flag."""
    last_attempt = F.struct(*ATTEMPT_ORDER, "ended_at", "failed", "worker")
    is_exhausted = F.count_if("failed") >= policy.max_attempts
    return (
        deduplicate_attempts(
            attempts,
            "msg_id",
            "worker",
            "delivered_at",
            ended_at().alias("ended_at"),
            is_ok().alias("ok"),
            is_failure().alias("failed"),
            is_permanent_failure(policy).alias("permanent"),
        )
        .groupBy("msg_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("ok").alias("ok_attempts"),
            F.count_if("failed").alias("failed_attempts"),
            (F.bool_or(F.col("ok") | F.col("permanent")) | is_exhausted).alias(
                "is_finished"
            ),
            F.max(last_attempt).alias("last"),
        )
    )


def _is_unfinished() -> Column:
    return ~F.col("is_finished").eqNullSafe(True)


def find_unfinished_messages(
    messages: DataFrame, attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Return messages whose state is ``undelivered``, ``in_flight`` or ``awaiting_retry``."""
    state = (
        F.when(F.col("attempts").isNull(), "undelivered")
        .when(F.col("last.failed"), "awaiting_retry")
        .otherwise("in_flight")
    )
    return (
        messages.join(build_delivery_history(attempts, policy), "msg_id", "left")
        .filter(_is_unfinished())
        .select(
            "msg_id",
            "stream_name",
            "arrived_at",
            state.alias("state"),
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            F.col("last.delivered_at").alias("last_delivered_at"),
        )
    )


def find_unfinished_ids(
    messages: DataFrame,
    attempts: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY,
    failures: DataFrame | None = None,
) -> DataFrame:
    """Return only the ids of the messages that ``find_unfinished_messages`` returns.

    A single success finishes a message, so the delivery history is built for failures only.
    ``failures`` defaults to the failed rows of ``attempts``.
    """
    failures = attempts.filter(is_failure()) if failures is None else failures
    terminal_failures = build_delivery_history(failures, policy).filter("is_finished")
    finished_ids = (
        attempts.filter(is_ok())
        .select("msg_id")
        .union(terminal_failures.select("msg_id"))
    )
    return messages.select("msg_id").join(finished_ids, "msg_id", "left_anti")


def find_abandoned_deliveries(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Return the ids of delivered but unfinished messages, with ``last_worker`` and ``failures``."""
    return (
        build_delivery_history(attempts, policy)
        .filter(_is_unfinished())
        .select(
            "msg_id",
            F.col("last.worker").alias("last_worker"),
            F.col("failed_attempts").alias("failures"),
        )
    )


def find_due_retries(
    messages: DataFrame,
    attempts: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY,
    now: Column | None = None,
) -> DataFrame:
    """Return messages whose retry backoff has elapsed by ``now``, which defaults to the latest delivery time."""
    now = attempts.agg(F.max("delivered_at")).scalar() if now is None else now
    next_attempt_at = add_seconds(
        "last.ended_at", backoff_s(F.col("failed_attempts"), policy)
    )
    due_retries = (
        build_delivery_history(attempts, policy)
        .filter(_is_unfinished() & F.col("last.failed"))
        .select(
            "msg_id",
            F.col("failed_attempts").alias("failures"),
            next_attempt_at.alias("next_attempt_at"),
            seconds_between(next_attempt_at, now).alias("overdue_s"),
        )
        .filter(F.col("overdue_s") >= 0)
    )
    return messages.join(due_retries, "msg_id")


def audit_deliveries(
    messages: DataFrame, attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Return one row per message and delivery rule violation."""
    position = F.struct(*LOG_ORDER)
    was_delivered = F.col("attempts") > 0
    high_water_marks = (
        messages.join(attempts.select("msg_id").distinct(), "msg_id", "left_semi")
        .groupBy("stream_name")
        .agg(F.max(position).alias("furthest_taken"))
    )
    checks = {
        "skipped": ~was_delivered & F.col("is_overtaken"),
        "acknowledged_repeatedly": F.col("ok_attempts") > 1,
        "retried_past_limit": F.col("failed_attempts") > policy.max_attempts,
        "unknown_message": F.isnull("is_overtaken"),
    }
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        messages.join(
            materialize_lookup_table(high_water_marks, "furthest-taken"),
            "stream_name",
            "left",
        )
        .select(
            "msg_id",
            (position < F.col("furthest_taken")).eqNullSafe(True).alias("is_overtaken"),
        )
        .join(build_delivery_history(attempts, policy), "msg_id", "full")
        .fillna(0, ATTEMPT_COUNTS)
        .select("msg_id", finding.alias("finding"), *ATTEMPT_COUNTS)
        .filter(F.col("finding").isNotNull())
    )


def mark_archivable(
    messages: DataFrame, attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Add the ``is_archivable`` flag and the ``unfinished_in_stream`` count.

    A message is archivable if it precedes every unfinished message in its stream.
    """
    position = F.struct(*LOG_ORDER)
    unfinished_by_stream = (
        messages.join(
            build_delivery_history(attempts, policy).filter("is_finished"),
            "msg_id",
            "left_anti",
        )
        .groupBy("stream_name")
        .agg(
            F.min(position).alias("first_unfinished"),
            F.count("*").alias("unfinished_in_stream"),
        )
    )
    return (
        messages.join(
            materialize_lookup_table(unfinished_by_stream, "first-unfinished"),
            "stream_name",
            "left",
        )
        .withColumn(
            "is_archivable",
            F.isnull("first_unfinished") | (position < F.col("first_unfinished")),
        )
        .fillna(0, ["unfinished_in_stream"])
        .drop("first_unfinished")
    )


def compute_finish_times(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Return ``finished_at`` per finished message: when it was first acknowledged or failed terminally."""
    completed_attempts = deduplicate_attempts(
        attempts.filter(is_completed() & F.col("finished_at").isNotNull()),
        "msg_id",
        "finished_at",
        (is_ok() | is_permanent_failure(policy)).alias("closes"),
    )
    exhausted_at = F.when(F.count("*") == policy.max_attempts, F.max("finished_at"))
    first_terminal_at = F.min(F.when(F.col("closes"), F.col("finished_at")))
    return (
        top_n_per_key(
            completed_attempts,
            ["msg_id"],
            ["finished_at", "attempt_id"],
            policy.max_attempts,
        )
        .groupBy("msg_id")
        .agg(F.coalesce(first_terminal_at, exhausted_at).alias("finished_at"))
        .filter(F.col("finished_at").isNotNull())
    )


def compute_stream_flows(
    messages: DataFrame, attempts: DataFrame, policy: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Count the messages that ``arrived`` and ``finished`` per stream in the interval before each ``tick`` number.

    To allow for clock skew, finish times are clamped to be no earlier than arrival times.
    """
    clamped_finished_at = F.when(
        F.isnotnull("finished_at"), F.greatest("finished_at", "arrived_at")
    )
    ticks = F.posexplode(
        F.array(next_tick_number("arrived_at"), next_tick_number(clamped_finished_at))
    )
    return (
        messages.join(compute_finish_times(attempts, policy), "msg_id", "left")
        .select("stream_name", ticks.alias("is_finish", "tick"))
        .filter(F.col("tick").isNotNull())
        .groupBy("stream_name", "tick")
        .agg(
            F.sum(1 - F.col("is_finish")).alias("arrived"),
            F.sum("is_finish").alias("finished"),
        )
    )


def compute_stream_backlogs(flows: DataFrame) -> DataFrame:
    """Add each stream's running ``stream_length`` and ``backlog`` to its flows."""
    cumulative_window = Window.partitionBy("stream_name").orderBy("tick")
    return flows.withColumns(
        {
            "stream_length": F.sum("arrived").over(cumulative_window),
            "backlog": F.sum(F.col("arrived") - F.col("finished")).over(
                cumulative_window
            ),
        }
    )


def compute_queue_wait_percentiles(
    messages: DataFrame, attempts: DataFrame, rules: EventRules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact percentiles of the seconds from arrival to first delivery, per stream and priority."""
    first_deliveries = attempts.groupBy("msg_id").agg(
        F.min("delivered_at").alias("taken_at")
    )
    wait_times = (
        normalize(messages, rules)
        .withColumn("priority", priority(F.col("event_type"), rules))
        .join(first_deliveries, "msg_id")
        .withColumn(
            "wait_s", F.greatest(seconds_between("arrived_at", "taken_at"), F.lit(0.0))
        )
    )
    renames = {
        "rows": "messages",
        "p50": "p50_s",
        "p95": "p95_s",
        "p99": "p99_s",
        "p100": "max_s",
    }
    percentiles = compute_exact_percentiles(
        wait_times, ["stream_name", "priority"], "wait_s", (50, 95, 99, 100)
    )
    return percentiles.withColumnsRenamed(renames)
