"""Queries that populate, inspect and replay the dead-letter queue (DLQ)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_text import compact_json
from millrace.jobs.claims import import_claims
from millrace.jobs.dead_letters import (
    dead_letter_permanent_failures,
    dead_letter_invalid,
)
from millrace.jobs.outputs import write_together
from millrace.jobs.parking import park
from millrace.jobs.replay import replay
from millrace.operators import dead_letters as queue
from millrace.sources.catalog import read_table, read_tables
from millrace.sources.warehouse import Warehouse

_DLQ_TABLES = ("dead_letters", "dlq_replays")


def _move_original_id_first(entries: DataFrame) -> DataFrame:
    return entries.select("original_id", *entries.drop("original_id").columns)


def dlq_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each invalid event to the DLQ with its origin, raw fields, error and failure count."""
    messages = read_table(spark, data_dir, "stream_messages")
    return _move_original_id_first(
        dead_letter_invalid(messages, Warehouse.scratch(spark, "invalid"))
    )


def dead_letter_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append permanently failed messages to the existing DLQ."""
    warehouse = Warehouse.scratch(spark, "failures")
    warehouse.dead_letters.append(
        read_table(spark, data_dir, "dead_letters"), "imported"
    )
    attempts, messages = read_tables(
        spark, data_dir, "delivery_attempts", "stream_messages"
    )
    return _move_original_id_first(
        dead_letter_permanent_failures(attempts, messages, warehouse)
    )


def park_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process operator requests to park messages in the existing DLQ and return each request's outcome."""
    warehouse = Warehouse.scratch(spark, "parking")
    warehouse.dead_letters.append(
        read_table(spark, data_dir, "dead_letters"), "imported"
    )
    return park(
        *read_tables(spark, data_dir, "park_requests", "stream_messages"), warehouse
    )


def dlq_list(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the oldest pending entries, including those that cannot be decoded."""
    return queue.get_oldest_entries(*read_tables(spark, data_dir, *_DLQ_TABLES), count)


def dlq_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each entry's serialized message fields."""
    return queue.decode(read_table(spark, data_dir, "dead_letters")).select(
        "dlq_id",
        "form",
        F.size("msg_fields").cast("bigint").alias("field_count"),
        compact_json("msg_fields").alias("fields_json"),
    )


def dlq_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's pending entry count and the time of its oldest pending entry."""
    return queue.compute_queue_sizes(*read_tables(spark, data_dir, *_DLQ_TABLES))


def dlq_error_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pending entries by error pattern to identify systematic causes."""
    return queue.summarize_error_patterns(
        queue.get_pending_entries(*read_tables(spark, data_dir, *_DLQ_TABLES))
    )


def dlq_replay_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a replay of the whole DLQ and return the outcome for each pending entry."""
    return queue.preview_replay(
        queue.get_pending_entries(*read_tables(spark, data_dir, *_DLQ_TABLES))
    )


def dlq_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process operator replay requests against a copy of the DLQ and the fingerprint claims."""
    entries, replays, claims, requests = read_tables(
        spark, data_dir, *_DLQ_TABLES, "fingerprint_claims", "replay_requests"
    )
    warehouse = Warehouse.scratch(spark, "replay")
    write_together(
        spark,
        lambda: warehouse.dead_letters.append(entries, "imported"),
        lambda: warehouse.replays.append(replays, "imported"),
        lambda: import_claims(claims, warehouse),
    )
    fields_json = compact_json("msg_fields").alias("fields_json")
    return replay(requests, warehouse).select(
        "request_id", "dlq_id", "status", "target_stream", fields_json, "new_id"
    )


def dead_letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all events ever dead-lettered, by type label and day."""
    return queue.count_daily_entries(read_table(spark, data_dir, "dead_letters"))


def dlq_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stream's hourly DLQ growth according to the escalation policy."""
    return queue.classify_queue_growth(read_table(spark, data_dir, "dead_letters"))


def replay_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each entry back to its first failure to detect events that loop through the DLQ."""
    return queue.trace_lineage(*read_tables(spark, data_dir, *_DLQ_TABLES))


def replay_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per error pattern, whether replayed entries succeeded or were dead-lettered again."""
    return queue.summarize_replay_outcomes(
        *read_tables(spark, data_dir, *_DLQ_TABLES, "delivery_attempts")
    )
