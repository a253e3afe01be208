"""Dead-letter queue (DLQ) operations. The queue is an append-only table of entries, excluding replayed ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.binding import let
from millrace.functions.clock import hour_start, utc_day
from millrace.functions.fields import type_label
from millrace.functions.fingerprint import content_key
from millrace.functions.json_text import (
    compact_json,
    is_json,
    json_members,
    members_as_fields,
)
from millrace.operators.attempts import is_ok
from millrace.operators.graph import find_roots
from millrace.operators.retries import final_failures
from millrace.operators.routing import apply_duplicate_outcome
from millrace.operators.skew import with_group_totals
from millrace.operators.transform import (
    DEAD_LETTERED,
    outcome_and_class_columns,
    transform,
)
from millrace.scratch import materialize
from millrace.settings import (
    DEFAULT_RETRY,
    DEFAULT_RULES,
    DEFAULT_STREAM,
    EventRules,
    RetryPolicy,
)

QUEUE_ORDER = ("dead_lettered_at", "dlq_id")

# Escalation thresholds in entries per hour: investigate at or above the first, declare an incident above the second.
INVESTIGATE_THRESHOLD = 5
INCIDENT_THRESHOLD = 20


def _stream_name() -> Column:
    return F.coalesce("original_stream", F.lit(DEFAULT_STREAM)).alias("stream_name")


def entry_columns(
    error: Column, retry_count: Column, dead_lettered_at: Column
) -> list[Column]:
    """Return the DLQ entry columns for a message. The id is derived from ``msg_id``, so it is stable across reruns."""
    return [
        F.concat(F.lit("dlq-"), F.sha2("msg_id", 256)).alias("dlq_id"),
        F.col("stream_name").alias("original_stream"),
        F.col("msg_id").alias("original_id"),
        compact_json("msg_fields").alias("event_data"),
        error.alias("error_message"),
        retry_count.cast("bigint").alias("retry_count"),
        dead_lettered_at.alias("dead_lettered_at"),
    ]


def build_entries(
    messages: DataFrame, error: Column, retry_count: Column, dead_lettered_at: Column
) -> DataFrame:
    """Build DLQ entries for ``messages``."""
    return messages.select(*entry_columns(error, retry_count, dead_lettered_at))


def build_invalid_event_entries(routed: DataFrame) -> DataFrame:
    """Build DLQ entries for events that failed validation, which is a non-retryable error."""
    invalid = routed.filter(F.col("outcome") == DEAD_LETTERED)
    return build_entries(invalid, F.col("reason"), F.lit(1), F.current_timestamp())


def find_terminal_failures(
    attempts: DataFrame, messages: DataFrame, policy: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Return the last counted attempt of each terminally failed message, joined to the message if still logged."""
    failures = final_failures(
        attempts, "stream_name", "raw_event_type", "error_message", policy=policy
    )
    return failures.join(
        messages.select("msg_id", "arrived_at", "msg_fields"), "msg_id", "left"
    )


def get_pending_entries(entries: DataFrame, replays: DataFrame) -> DataFrame:
    """Return the entries that have not been replayed."""
    return entries.join(replays.select("dlq_id").distinct(), "dlq_id", "left_anti")


def decode(entries: DataFrame) -> DataFrame:
    """Parse ``event_data`` into ``msg_fields`` and record the detected format in ``form``.

    Text that is not a single JSON object is preserved as is in a field named ``raw``.
    """
    payload = F.col("event_data")

    def parse_payload(members: Column) -> Column:
        payload_format = (
            F.when(payload.isNull(), "missing")
            .when(members.isNull(), "raw")
            .otherwise("object")
        )
        fields = (
            F.when(payload.isNull(), F.create_map().cast("map<string,string>"))
            .when(members.isNull(), F.create_map(F.lit("raw"), payload))
            .otherwise(members_as_fields(members))
        )
        return F.struct(payload_format.alias("form"), fields.alias("msg_fields"))

    return entries.select(
        "*", F.inline(F.array(let(json_members(payload), parse_payload)))
    )


def get_oldest_entries(
    entries: DataFrame, replays: DataFrame, limit: int = 100
) -> DataFrame:
    """Return up to ``limit`` of the oldest pending entries. Only those entries are decoded."""
    oldest = get_pending_entries(entries, replays).orderBy(*QUEUE_ORDER).limit(limit)
    rank = F.row_number().over(Window.orderBy(*QUEUE_ORDER)).cast("bigint")
    return decode(oldest.withColumn("list_rank", rank)).select(
        "dlq_id",
        "list_rank",
        "original_stream",
        "original_id",
        "event_data",
        is_json(F.col("event_data")).alias("is_json"),
        type_label(F.col("msg_fields")).alias("raw_event_type"),
        "error_message",
        "retry_count",
        "dead_lettered_at",
    )


def compute_queue_sizes(entries: DataFrame, replays: DataFrame) -> DataFrame:
    """Return each stream's pending and replayed entry counts and the timestamp of its oldest pending entry."""
    replayed = replays.select("dlq_id", F.lit(True).alias("replayed")).distinct()
    is_pending = F.col("replayed").isNull()
    return (
        entries.join(replayed, "dlq_id", "left")
        .groupBy(_stream_name())
        .agg(
            F.count_if(is_pending).alias("live_entries"),
            F.count("replayed").alias("replayed_entries"),
            F.min(F.when(is_pending, F.col("dead_lettered_at"))).alias(
                "oldest_live_at"
            ),
        )
    )


def error_pattern(message: Column) -> Column:
    """Return the first line of an error message with numbers masked, or an empty string if the message is null."""
    first_line = F.substring_index(F.coalesce(message, F.lit("")), "\n", 1)
    return F.regexp_replace(first_line, "[0-9]+", "#")


def summarize_error_patterns(entries: DataFrame) -> DataFrame:
    """Aggregate entries by error pattern, including each pattern's share of all entries."""
    return (
        entries.groupBy(error_pattern(F.col("error_message")).alias("error_pattern"))
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct(_stream_name()).alias("streams"),
            F.min("dead_lettered_at").alias("first_at"),
            F.max("dead_lettered_at").alias("last_at"),
            F.min(F.struct(*QUEUE_ORDER))["dlq_id"].alias("oldest_dlq_id"),
        )
        .withColumn(
            "queue_share", F.col("entries") / entries.agg(F.count("*")).scalar()
        )
    )


def preview_replay(entries: DataFrame, rules: EventRules = DEFAULT_RULES) -> DataFrame:
    """Dry-run a simultaneous replay of all entries and return each entry's outcome."""
    transformed = transform(decode(entries), rules).select(
        content_key().alias("content"), *QUEUE_ORDER, *outcome_and_class_columns()
    )
    aggregations = {"first": (F.min, F.struct(*QUEUE_ORDER))}
    flagged = with_group_totals(
        materialize(transformed, "preview"), "content", "dlq_id", aggregations
    ).withColumn("is_duplicate", F.col("dlq_id") != F.col("first.dlq_id"))
    return apply_duplicate_outcome(flagged).select(
        "dlq_id", *outcome_and_class_columns()
    )


def count_daily_entries(entries: DataFrame) -> DataFrame:
    """Count entries per event type label and day, with a running total that is unaffected by replays."""
    cumulative_window = Window.partitionBy("raw_event_type").orderBy("entry_day")
    return (
        decode(entries)
        .groupBy(
            type_label(F.col("msg_fields")).alias("raw_event_type"),
            utc_day("dead_lettered_at").alias("entry_day"),
        )
        .agg(F.count("*").alias("entries"))
        .withColumn("dead_lettered_total", F.sum("entries").over(cumulative_window))
    )


def classify_queue_growth(entries: DataFrame) -> DataFrame:
    """Count new entries per stream and hour, and classify each count as ``monitor``, ``investigate`` or ``incident``."""
    severity = (
        F.when(F.col("entries") > INCIDENT_THRESHOLD, "incident")
        .when(F.col("entries") >= INVESTIGATE_THRESHOLD, "investigate")
        .otherwise("monitor")
    )
    return (
        entries.groupBy(
            _stream_name(), hour_start("dead_lettered_at").alias("hour_start")
        )
        .agg(F.count("*").alias("entries"))
        .withColumn("grade", severity)
    )


def summarize_replay_outcomes(
    entries: DataFrame, replays: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Count acknowledged, failed and unresolved replays per original error pattern.

    A replay that was dead-lettered again counts as failed, regardless of its logged attempts.
    """
    requeued = entries.selectExpr("original_id AS new_id", "true AS came_back")
    acknowledged = attempts.filter(is_ok()).selectExpr(
        "msg_id AS new_id", "false AS came_back"
    )
    outcomes = (
        requeued.unionByName(acknowledged)
        .groupBy("new_id")
        .agg(F.bool_or("came_back").alias("came_back"))
    )
    return (
        entries.select(
            "dlq_id", error_pattern(F.col("error_message")).alias("error_pattern")
        )
        .join(replays.select("dlq_id", "new_id").distinct(), "dlq_id")
        .join(outcomes, "new_id", "left")
        .groupBy("error_pattern")
        .agg(
            F.count("*").alias("replays"),
            F.count_if(~F.col("came_back")).alias("acknowledged"),
            F.count_if("came_back").alias("failed_again"),
            F.count_if(F.isnull("came_back")).alias("unresolved"),
        )
    )


def trace_lineage(entries: DataFrame, replays: DataFrame) -> DataFrame:
    """Trace each entry through earlier replays to its event's original failure."""
    parents = entries.join(
        replays.select("dlq_id", "new_id").distinct(), "dlq_id"
    ).select(
        F.col("dlq_id").alias("parent"),
        F.col("new_id").alias("original_id"),
        F.col("dead_lettered_at").alias("parent_at"),
    )
    edges = (
        entries.join(parents, "original_id")
        .filter(F.col("parent_at") < F.col("dead_lettered_at"))
        .select(F.col("dlq_id").alias("node"), "parent")
    )
    lineage = entries.join(
        find_roots(edges).withColumnRenamed("node", "dlq_id"), "dlq_id", "left"
    ).select(
        "dlq_id",
        F.coalesce("root", "dlq_id").alias("root_dlq_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
    )
    return with_group_totals(
        lineage, "root_dlq_id", "dlq_id", {"family_size": (F.sum, F.lit(1))}
    )
