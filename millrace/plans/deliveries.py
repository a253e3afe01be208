"""Message delivery queries: retries, pending messages, queue wait times and worker sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json_text import compact_json
from millrace.jobs.delivery import deliver
from millrace.jobs.recovery import recover
from millrace.jobs.trim import trim
from millrace.operators import reconcile, retries, workers
from millrace.operators.attempts import is_ok
from millrace.operators.routing import get_accepted_events
from millrace.operators.sparse_joins import materialize_with_row_numbers
from millrace.operators.transform import DEAD_LETTERED, outcome_and_class_columns
from millrace.scratch import materialize, temporary_folder
from millrace.sources.catalog import read_messages, read_table, read_tables
from millrace.sources.sinks import recorded_sink
from millrace.sources.warehouse import Warehouse

_LOG_TABLES = ("stream_messages", "delivery_attempts")


def retry_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failure as permanent or transient, and decide whether to retry or dead-letter it."""
    return retries.decide_retries(read_table(spark, data_dir, "delivery_attempts"))


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry success rate and time to recovery for each error class."""
    return retries.retry_results(read_table(spark, data_dir, "delivery_attempts"))


def retries_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages due for redelivery because their backoff has elapsed without another attempt."""
    return reconcile.find_due_retries(
        *read_tables(spark, data_dir, *_LOG_TABLES)
    ).select(
        "msg_id",
        "stream_name",
        "failures",
        "next_attempt_at",
        "overdue_s",
        compact_json("msg_fields").alias("fields_json"),
    )


def pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that have been neither acknowledged nor dead-lettered."""
    return reconcile.find_unfinished_messages(
        *read_tables(spark, data_dir, *_LOG_TABLES)
    )


def recover_pending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess messages that were delivered to a worker but never completed."""
    attempts = read_table(spark, data_dir, "delivery_attempts")
    recovered = recover(
        read_messages(spark, data_dir), attempts, Warehouse.scratch(spark, "recovery")
    )
    return recovered.select(
        "msg_id", "stream_name", "last_worker", "failures", *outcome_and_class_columns()
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that were skipped, acknowledged twice, retried past the limit or never logged."""
    return reconcile.audit_deliveries(*read_tables(spark, data_dir, *_LOG_TABLES))


def queue_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact queue wait time percentiles per stream and priority."""
    return reconcile.compute_queue_wait_percentiles(
        read_messages(spark, data_dir), read_table(spark, data_dir, "delivery_attempts")
    )


def worker_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the activity in each worker session, from start to stop or crash."""
    return workers.build_worker_sessions(
        *read_tables(spark, data_dir, "worker_events", "delivery_attempts")
    )


def worker_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly load is distributed across workers, per stream and day."""
    return workers.compute_load_balance(
        read_table(spark, data_dir, "delivery_attempts")
    )


def trim_finished_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the completed prefix of each stream and count the archived and retained messages."""
    warehouse = Warehouse.scratch(spark, "trim")
    warehouse.messages.append(read_messages(spark, data_dir), "imported")
    return trim(read_table(spark, data_dir, "delivery_attempts"), warehouse)


def deliver_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver accepted events to a sink that replays recorded responses; return final states and attempt counts."""
    warehouse = Warehouse.scratch(spark, "delivery")
    sink = recorded_sink(read_table(spark, data_dir, "sink_responses"))
    with temporary_folder(spark):
        messages = materialize_with_row_numbers(
            read_messages(spark, data_dir), "messages"
        )
        deliver(
            materialize(get_accepted_events(messages), "outbox"), sink, warehouse, "all"
        )
    state = F.when(is_ok(), "delivered").otherwise(DEAD_LETTERED).alias("state")
    last_attempt = F.max(
        F.struct(
            F.col("attempt").alias("attempts"), state, "error_class", "error_message"
        )
    )
    return (
        warehouse.attempts.read()
        .groupBy("msg_id")
        .agg(last_attempt.alias("last"))
        .select("msg_id", "last.*")
    )
