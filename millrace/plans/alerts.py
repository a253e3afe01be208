"""Queries that evaluate alert rules against scraped samples or directly against the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.monitoring import record_alerts, report_skipped_rules
from millrace.operators import log_alerts, sample_alerts
from millrace.operators.reconcile import compute_stream_flows
from millrace.operators.samples import LABELS
from millrace.operators.workers import count_active_workers
from millrace.sources.catalog import read_table, read_tables
from millrace.sources.warehouse import Warehouse

_ALERT_COLUMNS = ("tick", "alert", "severity")


def evaluate_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record which of the six standard alerts are pending or firing at each tick."""
    samples = read_table(spark, data_dir, "metric_samples")
    return record_alerts(samples, Warehouse.scratch(spark, "alerts")).drop(
        "summary", "description"
    )


def evaluate_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each custom rule's condition was met. Invalid rules are logged and skipped."""
    samples, rules = read_tables(spark, data_dir, "metric_samples", "alert_rules")
    report_skipped_rules(rules)
    return sample_alerts.backtest_rules(samples, rules)


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each worker's overlapping alerts into incidents with a response deadline."""
    alerts = sample_alerts.evaluate_rules(read_table(spark, data_dir, "metric_samples"))
    return sample_alerts.merge_incidents(alerts)


def alert_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of both backlog alerts from the actual count of unfinished messages."""
    flows = compute_stream_flows(
        *read_tables(spark, data_dir, "stream_messages", "delivery_attempts")
    )
    return log_alerts.build_backlog_alert_history(flows)


def alert_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks at which a series' error rate exceeds one failure per ten seconds."""
    alerts = log_alerts.evaluate_error_rate_alerts(
        read_table(spark, data_dir, "delivery_attempts")
    )
    rate = F.col("alert_value").alias("errors_per_s")
    return alerts.select(*LABELS, *_ALERT_COLUMNS, rate, "active_since", "state")


def alert_dlq_growing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks at which a worker has dead-lettered more than ten events of one type within an hour."""
    alerts = log_alerts.evaluate_dead_letter_alerts(
        read_table(spark, data_dir, "delivery_attempts")
    )
    count = F.col("alert_value").alias("dead_letters_1h")
    return alerts.select(
        "worker", "event_type", *_ALERT_COLUMNS, count, "state", "description"
    )


def alert_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks at which a series' bucketed p95 latency exceeds five seconds."""
    alerts = log_alerts.evaluate_latency_alerts(
        read_table(spark, data_dir, "delivery_attempts")
    )
    p95 = F.col("alert_value").alias("p95_s")
    return alerts.select(
        "worker",
        "event_type",
        *_ALERT_COLUMNS,
        "observations",
        p95,
        "active_since",
        "state",
    )


def alert_no_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which a stream had no active workers, and the messages that arrived during each."""
    worker_events, messages = read_tables(
        spark, data_dir, "worker_events", "stream_messages"
    )
    return log_alerts.find_worker_outages(count_active_workers(worker_events), messages)
