"""Catalog of a deployment's input tables, each a Parquet file or directory under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace import schemas

TABLE_SCHEMAS = {
    "stream_messages": schemas.MESSAGES,
    "delivery_attempts": schemas.ATTEMPTS,
    "worker_events": schemas.WORKER_EVENTS,
    "intake_lines": schemas.INTAKE_LINES,
    "dead_letters": schemas.DEAD_LETTERS,
    "dlq_replays": schemas.REPLAYS,
    "replay_requests": schemas.REPLAY_REQUESTS,
    "fingerprint_claims": schemas.CLAIMS,
    "fingerprint_releases": schemas.RELEASES,
    "metric_samples": schemas.METRIC_SAMPLES,
    "alert_rules": schemas.ALERT_RULES,
    "sink_responses": schemas.SINK_RESPONSES,
    "park_requests": schemas.PARK_REQUESTS,
}

SPLIT_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log."""
    return read_table(spark, data_dir, "stream_messages")
