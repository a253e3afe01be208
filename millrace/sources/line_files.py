"""Read and write producer JSON Lines files as DataFrames with one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.skew import with_preceding_aggregate
from millrace.schemas import INTAKE_LINES

_JSON_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every line, including malformed ones, from the plain or compressed text files at ``path``.

    ``line_id`` is the 1-based line number within a file. It is independent of Spark's input splits,
    so IDs are stable across reloads. ``received_at`` is the ingestion time, because using the file's
    timestamp could assign lines to a day that has already been processed.
    """
    lines = (
        spark.read.schema("value string")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.current_timestamp().alias("received_at"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    numbered = with_preceding_aggregate(
        lines,
        "lines_before",
        F.sum,
        F.lit(1),
        keys=["file_name"],
        order=["split", "position"],
    )
    line_id = F.coalesce("lines_before", F.lit(0)) + 1
    return numbered.select(
        line_id.alias("line_id"), "file_name", "received_at", "line_text"
    )


def write_log_lines(lines: DataFrame, path: str) -> None:
    """Write lines in log shipper format: one JSON record per line, with its ID, file name and received timestamp."""
    lines.write.options(**_JSON_WRITE_OPTIONS).json(path)


def read_shipped_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a log shipper's JSON Lines files. ``line_text`` may hold any text, but malformed records fail the read."""
    reader = spark.read.schema(INTAKE_LINES).options(
        **_JSON_WRITE_OPTIONS, mode="FAILFAST", maxStringLen=2**31 - 1
    )
    return reader.json(path)
