"""Partition DataFrames by day for scheduled jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.functions.clock import utc_day
from millrace.scratch import materialize
from millrace.session import concurrent_writers

# A task that needs more concurrent file writers than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 32


def split_by_day(
    df: DataFrame, time_column: str, *partition_columns: str
) -> dict[date, DataFrame]:
    """Return one DataFrame per UTC day, keyed by date in ascending order.

    The input is materialized once and partitioned by day, so each day reads only its own partition. Filters on
    ``partition_columns``, which must be low-cardinality, also prune partitions. Only the dates reach the driver.
    """
    observation = Observation()
    dated_df = df.withColumn("day", utc_day(time_column)).observe(
        observation, F.collect_set(F.struct("day")).alias("days")
    )
    with concurrent_writers(df.sparkSession, _MAX_OPEN_FILES):
        partitioned_df = materialize(
            dated_df, "days", partition_by=["day", *partition_columns]
        )
    days = sorted(day for (day,) in observation.get["days"])
    return {day: partitioned_df.filter(F.col("day") == day).drop("day") for day in days}
