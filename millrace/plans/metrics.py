"""Queries that compute service metrics from logs and scraped samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.clock import tick_time
from millrace.jobs.monitoring import downsample, export_metrics
from millrace.operators import metrics, reconcile, samples, sketches, workers
from millrace.operators.spans import explode_ticks
from millrace.sources.catalog import read_messages, read_table, read_tables
from millrace.sources.warehouse import Warehouse


def _with_tick_times(rows: DataFrame) -> DataFrame:
    return rows.withColumn("tick", tick_time("tick"))


def export_worker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the final values of all seven metrics for the worker fleet."""
    attempts, worker_events = read_tables(
        spark, data_dir, "delivery_attempts", "worker_events"
    )
    warehouse = Warehouse.scratch(spark, "metrics")
    return export_metrics(
        read_messages(spark, data_dir), attempts, worker_events, warehouse
    )


def error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed attempts per worker, event type label and error type."""
    return metrics.count_errors(read_table(spark, data_dir, "delivery_attempts"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cumulative histogram of processing latency per event type label."""
    return metrics.compute_latency_buckets(
        read_table(spark, data_dir, "delivery_attempts")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail processing latency at a finer resolution than the histogram buckets allow."""
    return sketches.estimate_latency_quantiles(
        read_table(spark, data_dir, "delivery_attempts")
    )


def backlog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's length and backlog at every tick where they change."""
    flows = reconcile.compute_stream_flows(
        *read_tables(spark, data_dir, "stream_messages", "delivery_attempts")
    )
    return _with_tick_times(reconcile.compute_stream_backlogs(flows))


def active_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active workers per stream at each tick that follows a worker start or stop."""
    return _with_tick_times(
        workers.count_active_workers(read_table(spark, data_dir, "worker_events"))
    )


def sliding_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide throughput and error rate over a trailing five-minute window at each tick."""
    return _with_tick_times(
        metrics.compute_fleet_rates(read_table(spark, data_dir, "delivery_attempts"))
    )


def sample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each scraped series to 15-second intervals, forward-filling for up to five minutes."""
    resampled = explode_ticks(
        samples.forward_fill_samples(read_table(spark, data_dir, "metric_samples"))
    )
    return _with_tick_times(resampled).select(
        *samples.SERIES, "tick", "sample_value", "scraped_at"
    )


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scraped counter's hourly increase and five-minute rate, accounting for counter resets."""
    return _with_tick_times(
        samples.compute_counter_trends(read_table(spark, data_dir, "metric_samples"))
    )


def histogram_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 processing latency over a trailing five-minute window from scraped histogram buckets."""
    buckets = read_table(spark, data_dir, "metric_samples").filter(
        F.col("metric") == metrics.LATENCY_BUCKET
    )
    quantiles = _with_tick_times(
        explode_ticks(samples.compute_histogram_quantiles(buckets, 0.95))
    )
    return quantiles.select(
        *samples.LABELS, "tick", "observations", F.col("quantile").alias("p95_s")
    )


def downsample_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an hourly rollup of each scraped series for long-term retention."""
    return downsample(
        read_table(spark, data_dir, "metric_samples"),
        Warehouse.scratch(spark, "rollup"),
    )
