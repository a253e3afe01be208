"""Queries that ingest, normalize and route events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_text import compact_json
from millrace.jobs.backfill import backfill
from millrace.jobs.claims import import_claims
from millrace.jobs.daily import process_new_days
from millrace.jobs.ingest import ingest_lines
from millrace.jobs.publish import publish
from millrace.operators.routing import (
    get_accepted_projected,
    count_hourly_outcomes,
    route_projected,
    compute_volume_by_class,
)
from millrace.operators.transform import (
    profile_event_types,
    flatten,
    normalize,
    to_processed_rows,
    transform,
)
from millrace.scratch import scratch_folder, temporary_folder
from millrace.sources.catalog import read_messages, read_table, table_path
from millrace.sources.line_files import read_shipped_lines, write_log_lines
from millrace.sources.warehouse import Warehouse


def ingest_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage producer lines as JSON Lines files, ingest them into a stream, and return each line's outcome."""
    with temporary_folder(spark) as folder:
        inbox_path = (folder / "inbox").uri
        write_log_lines(read_table(spark, data_dir, "intake_lines"), inbox_path)
        return ingest_lines(
            read_shipped_lines(spark, inbox_path), Warehouse.scratch(spark, "ingest")
        ).drop("file_name")


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each row of the ``events`` table as a message and return the stored fields."""
    events = spark.read.parquet(table_path(data_dir, "events"))
    return publish(events, Warehouse.scratch(spark, "publish")).select(
        "msg_id",
        "stream_name",
        "msg_fields.event_id",
        "msg_fields.event_type",
        F.col("msg_fields.timestamp").alias("source_timestamp"),
        "msg_fields.source",
        "msg_fields.data",
    )


def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve field aliases to five canonical columns and collect the remaining fields as metadata."""
    return normalize(read_messages(spark, data_dir)).select(
        "msg_id",
        "event_id",
        "event_type",
        "data",
        "source",
        "source_timestamp",
        "metadata",
    )


def classify_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event type with its snake_case form, category, priority and frequency."""
    return profile_event_types(read_table(spark, data_dir, "stream_messages"))


def transform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform each message independently into an event, a skip reason or an error."""
    return transform(read_messages(spark, data_dir)).select(
        "msg_id",
        "outcome",
        "reason",
        "event_type",
        "data",
        "category",
        "priority",
        "data_size_bytes",
        "processed_at",
    )


def flatten_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each successful event into the string-valued message that output stream consumers receive."""
    flattened = flatten(to_processed_rows(transform(read_messages(spark, data_dir))))
    return flattened.select(
        "msg_id",
        compact_json("msg_fields", without=["processed_at"]).alias("fields_json"),
        (F.size("msg_fields") - 1).cast("bigint").alias("field_count"),
        "msg_fields.processed_at",
    )


def backfill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the processed, dead-letter and outcome tables from the full message history."""
    output_dir = scratch_folder(spark, "backfill")
    return backfill(spark, table_path(data_dir, "stream_messages"), output_dir.uri)


def process_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the log in daily increments, starting from the stored claims, and summarize each day."""
    warehouse = Warehouse.scratch(spark, "daily")
    import_claims(read_table(spark, data_dir, "fingerprint_claims"), warehouse)
    return process_new_days(read_messages(spark, data_dir), warehouse)


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the four outcomes per event type label and hour, with a running total of successes."""
    return count_hourly_outcomes(
        route_projected(read_messages(spark, data_dir), "raw_event_type")
    )


def category_priority_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate output event counts and payload size by category and priority."""
    return compute_volume_by_class(
        get_accepted_projected(
            read_messages(spark, data_dir), "category", "priority", "data_size_bytes"
        )
    )
