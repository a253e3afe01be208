"""Assign exactly one outcome to each message, and summarize the outcomes."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.clock import hour_start
from millrace.functions.fields import is_blank
from millrace.functions.fingerprint import content_key
from millrace.operators.attempts import TRANSFORMATION_ERROR
from millrace.operators.dedup import drop_duplicates, find_duplicates, with_duplicates
from millrace.operators.skew import compute_exact_percentiles
from millrace.operators.transform import (
    DEAD_LETTERED,
    DUPLICATE,
    ENRICHED_COLUMNS,
    FILTERED,
    SUCCESS,
    transform,
)
from millrace.schemas import LOG_ORDER
from millrace.scratch import materialize
from millrace.settings import DEFAULT_SETTINGS, Settings

OUTCOME_COUNTS = {
    "successes": SUCCESS,
    "duplicates": DUPLICATE,
    "filtered": FILTERED,
    "dead_lettered": DEAD_LETTERED,
}


def apply_duplicate_outcome(events: DataFrame) -> DataFrame:
    """Set the duplicate outcome on transformed events flagged ``is_duplicate``, overriding any other outcome."""
    columns_to_clear = [
        name for name in events.columns if name in ("reason", *ENRICHED_COLUMNS)
    ]
    cleared_columns = {
        name: F.expr(f"if(is_duplicate, NULL, {name})") for name in columns_to_clear
    }
    return events.withColumns(
        cleared_columns
        | {"outcome": F.expr(f"if(is_duplicate, '{DUPLICATE}', outcome)")}
    )


def route(messages: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Transform ``messages`` and mark the duplicates.

    Messages are transformed before being joined to the duplicates, so the join shuffles only the
    columns that the caller uses downstream.
    """
    duplicates = find_duplicates(messages, [settings.dedup_ttl_s])
    return apply_duplicate_outcome(
        with_duplicates(
            transform(messages, settings.rules), duplicates, settings.dedup_ttl_s
        )
    )


def _project_and_flag_duplicates(
    events: DataFrame, columns: Sequence[Column | str], ttl_s: int
) -> DataFrame:
    keyed_events = materialize(
        events.select(content_key().alias("content"), *LOG_ORDER, *columns),
        "keyed-events",
    )
    return with_duplicates(
        keyed_events, find_duplicates(keyed_events, [ttl_s], content="content"), ttl_s
    )


def route_projected(
    messages: DataFrame, *columns: Column | str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each message's log position, ``content`` key, ``outcome`` and the given transformed ``columns``.

    Intended for reports: payloads are read once, and all later steps use a materialized projection.
    """
    events = transform(messages, settings.rules)
    return apply_duplicate_outcome(
        _project_and_flag_duplicates(
            events, ["outcome", *columns], settings.dedup_ttl_s
        )
    )


def get_accepted_projected(
    messages: DataFrame, *columns: Column | str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like ``route_projected``, but return only accepted (successful, non-duplicate) messages."""
    events = transform(messages, settings.rules).filter(F.col("outcome") == SUCCESS)
    return _project_and_flag_duplicates(events, columns, settings.dedup_ttl_s).filter(
        "NOT is_duplicate"
    )


def get_accepted_events(
    messages: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    event_types: Collection[str] = (),
) -> DataFrame:
    """Return accepted messages with their raw and transformed columns, optionally filtered to ``event_types``."""
    events = transform(messages, settings.rules).filter(F.col("outcome") == SUCCESS)
    if event_types:
        events = events.filter(F.col("event_type").isin(*event_types))
    return drop_duplicates(events, settings.dedup_ttl_s)


def to_outcome_rows(routed_messages: DataFrame) -> DataFrame:
    """Project routed messages to the outcome table schema."""
    return routed_messages.select(
        "msg_id",
        "stream_name",
        "arrived_at",
        "raw_event_type",
        "outcome",
        F.when(F.col("outcome") == DEAD_LETTERED, TRANSFORMATION_ERROR).alias(
            "error_type"
        ),
    )


def count_outcomes() -> list[Column]:
    """Return one count aggregate per outcome."""
    return [
        F.count_if(F.col("outcome") == outcome).alias(name)
        for name, outcome in OUTCOME_COUNTS.items()
    ]


def count_hourly_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count outcomes per raw event type and hour, with a running total of successes for each type."""
    cumulative_window = Window.partitionBy("raw_event_type").orderBy("hour_start")
    return (
        outcomes.groupBy("raw_event_type", hour_start("arrived_at").alias("hour_start"))
        .agg(*count_outcomes())
        .withColumn("processed_total", F.sum("successes").over(cumulative_window))
    )


def compute_volume_by_class(events: DataFrame) -> DataFrame:
    """Compute the event count and total payload size per category and priority."""
    return events.groupBy("category", "priority").agg(
        F.count("*").alias("events"),
        F.coalesce(F.sum("data_size_bytes"), F.lit(0)).alias("total_size"),
    )


def compute_payload_size_percentiles(events: DataFrame) -> DataFrame:
    """Count events with a payload and compute exact payload size percentiles, per event type."""
    payload_events = events.filter(F.isnotnull("data_size_bytes"))
    renames = {
        "rows": "events",
        "p50": "p50_size",
        "p99": "p99_size",
        "p100": "max_size",
    }
    return compute_exact_percentiles(
        payload_events, ["event_type"], "data_size_bytes", (50, 99, 100)
    ).withColumnsRenamed(renames)


def find_repeated_event_ids(events: DataFrame) -> DataFrame:
    """Return event ids accepted more than once because the dedup TTL expired, the ``content`` changed, or both."""
    copy_count = F.col("copies")
    content_count = F.col("contents")
    cause = (
        F.when(content_count == 1, "expired")
        .when(content_count == copy_count, "changed")
        .otherwise("both")
    )
    return (
        events.filter(~is_blank(F.col("event_id")))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("content").alias("contents"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(copy_count > 1)
        .withColumn("cause", cause)
    )
