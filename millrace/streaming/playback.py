"""Replay stored tables as streams to run streaming jobs on historical data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.clock import DAY_S, add_seconds
from millrace.scratch import temporary_folder
from millrace.sources.catalog import SPLIT_BYTES, TABLE_SCHEMAS, read_table, table_path
from millrace.sources.folders import Location
from millrace.sources.log import files_per_batch, read_log, stream_in_batches
from millrace.sources.warehouse import Warehouse

_MIN_BATCHES = 2


def with_end_marker(
    rows: DataFrame, time_column: str, offset_s: int = DAY_S, **values: object
) -> DataFrame:
    """Append a sentinel row ``offset_s`` seconds after the latest event so that all shorter timeouts expire.

    Its other columns are null except for ``values``, which must let it pass the job's filters.
    """
    marker_df = rows.agg(
        add_seconds(F.max(time_column), offset_s).alias(time_column)
    ).dropna()
    marker_df = marker_df.withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    return rows.unionByName(marker_df, allowMissingColumns=True)


class Playback:
    """Exposes the input tables in ``data_dir`` as streams, with a new warehouse for the job's output."""

    def __init__(self, data_dir: str, logs_dir: Location, warehouse: Warehouse) -> None:
        self.spark = logs_dir.spark
        self.data_dir = data_dir
        self.logs = logs_dir
        self.warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame that can be filtered or extended before passing it to ``in_order``."""
        return read_table(self.spark, self.data_dir, name)

    def in_any_order(self, name: str) -> DataFrame:
        """Stream a table directly from its source files, without copying or ordering them."""
        # A glob pattern lets the path match either a single file or a directory.
        return read_log(
            self.spark, table_path(self.data_dir, f"{{{name}}}"), TABLE_SCHEMAS[name]
        )

    def in_order(
        self, name: str, order: Sequence[Column | str], rows: DataFrame | None = None
    ) -> DataFrame:
        """Stream a table, or ``rows`` derived from it, in micro-batches ordered by ``order``.

        Each micro-batch holds at most one input split per core.
        """
        rows = self.table(name) if rows is None else rows
        size_bytes = Location(self.spark, table_path(self.data_dir, name)).size()
        splits_per_batch = files_per_batch(self.spark)
        num_batches = max(
            _MIN_BATCHES, math.ceil(size_bytes / (splits_per_batch * SPLIT_BYTES))
        )
        return stream_in_batches(rows, self.logs / name, order, num_batches)


@contextmanager
def playback(spark: SparkSession, data_dir: str, purpose: str) -> Iterator[Playback]:
    """Yield a ``Playback``, deleting its temporary ordered logs on exit but keeping its warehouse."""
    with temporary_folder(spark) as logs_dir:
        yield Playback(data_dir, logs_dir, Warehouse.scratch(spark, purpose))
