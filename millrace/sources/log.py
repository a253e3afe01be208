"""Ordered logs backed by Parquet directories and streamed in bounded micro-batches."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millrace.schemas import LOG_ORDER, MESSAGES
from millrace.scratch import materialize
from millrace.session import concurrent_writers
from millrace.settings import DEFAULT_SETTINGS, Settings
from millrace.sources.folders import Location
from millrace.sources.tables import AppendTable

# Above this many batches, writing one file per batch from every task costs more than a shuffle.
MAX_DEALT_BATCHES = 64

_SAMPLES_PER_BATCH = 500
_BATCH_COLUMN = "log_batch"
_MTIME_UPDATE_THREADS = 32
_ENDS = "_ends"
_REPLACED_FILE = "_replaced.json"


def files_per_batch(spark: SparkSession, settings: Settings = DEFAULT_SETTINGS) -> int:
    """Return the configured number of files per micro-batch, defaulting to one per core."""
    return settings.files_per_batch or spark.sparkContext.defaultParallelism


def _log_reader(
    spark: SparkSession, schema: str | StructType, files: int
) -> DataStreamReader:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files)
        .option("recursiveFileLookup", True)
    )


def read_log(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stream existing and newly added Parquet files under ``path``, oldest first."""
    return _log_reader(spark, schema, files_per_batch(spark, settings)).parquet(path)


def _set_increasing_mtimes(folder: Location) -> None:
    """Assign increasing modification times to the part files, since the file source reads in mtime order."""
    names = sorted(
        folder.names("part-"), key=lambda name: (int(name.split("-")[1]), name)
    )
    start_ms = time.time_ns() // 1_000_000
    with ThreadPoolExecutor(
        min(_MTIME_UPDATE_THREADS, len(names) // _MTIME_UPDATE_THREADS + 1)
    ) as pool:
        list(
            pool.map(
                lambda name, mtime_ms: (folder / name).set_modified(mtime_ms),
                names,
                count(start_ms),
            )
        )
    time.sleep(max(0.0, (start_ms + len(names)) / 1_000 - time.time()))


def append_to_log(
    rows: DataFrame, log_dir: Location, order: Sequence[Column | str], files: int
) -> None:
    """Append ``rows`` to a log as files range-partitioned by ``order``, which are streamed in that order."""
    run_id = uuid.uuid4().hex
    staging_dir = log_dir / f"_pending-{run_id}"
    rows.repartitionByRange(files, *order).write.parquet(
        staging_dir.uri, compression="zstd"
    )
    _set_increasing_mtimes(staging_dir)
    staging_dir.rename(log_dir / f"run-{run_id}")


def _approx_range_bounds(
    rows: DataFrame, position: Column, num_ranges: int
) -> DataFrame:
    """Return one row with the bounds of similarly sized ranges (``_cuts``) and an estimated row count (``rows``)."""
    random_df = rows.select(position.alias("position"), F.rand(0).alias("draw"))
    sample_df = random_df.orderBy("draw").limit(num_ranges * _SAMPLES_PER_BATCH)
    bounds = [
        F.expr(f"get(sampled, int(size(sampled) * {i} DIV {num_ranges}))")
        for i in range(1, num_ranges)
    ]
    summary_df = sample_df.selectExpr(
        "sort_array(collect_list(position)) AS sampled", "count(*) / max(draw) AS rows"
    )
    return materialize(
        summary_df.select(F.array(*bounds).alias("_cuts"), "rows"), "cuts"
    )


def _equalize_batch_file_counts(log_dir: Location) -> int:
    """Pad all batch directories to the same file count, set mtimes in batch order, and return that count."""
    names = sorted(
        log_dir.names(f"{_BATCH_COLUMN}="), key=lambda name: int(name.split("=")[1])
    )
    file_counts = [len((log_dir / name).names("part-")) for name in names]
    for name, file_count in zip(names, file_counts):
        # The file source counts empty files toward maxFilesPerTrigger but never opens them.
        for part_index in range(file_count, max(file_counts)):
            (log_dir / f"{name}/part-{part_index}-empty").touch()
        _set_increasing_mtimes(log_dir / name)
    return max(file_counts)


def stream_in_batches(
    rows: DataFrame, log_dir: Location, order: Sequence[Column | str], batches: int
) -> DataFrame:
    """Copy ``rows`` to a new log and stream it as ``batches`` micro-batches of consecutive ``order`` ranges.

    Ordering only matters across batches, so each task writes directly to the batch partitions without a shuffle,
    regardless of the input layout. Sampling only determines the batch boundaries.
    """
    spark, sort_key = log_dir.spark, F.struct(*order)
    num_files = batches * files_per_batch(spark)
    if not 1 < batches <= MAX_DEALT_BATCHES or rows.isEmpty():
        append_to_log(rows, log_dir, order, num_files)
        return read_log(spark, log_dir.uri, rows.schema)
    bounds_df = _approx_range_bounds(rows, sort_key, batches)
    batch_index = F.size(F.filter("_cuts", lambda bound: bound <= sort_key)).alias(
        _BATCH_COLUMN
    )
    batched_df = rows.withColumn("_cuts", bounds_df.select("_cuts").scalar()).select(
        *rows.columns, batch_index
    )
    writer = batched_df.write.option(
        "maxRecordsPerFile", math.ceil(bounds_df.first()["rows"] / num_files)
    )
    with concurrent_writers(spark, batches):
        writer.parquet(log_dir.uri, partitionBy=_BATCH_COLUMN, compression="zstd")
    # Disable file listing caching, since a cached listing could end partway through a batch.
    return (
        _log_reader(spark, rows.schema, _equalize_batch_file_counts(log_dir))
        .option("maxCachedFiles", 0)
        .parquet(log_dir.uri)
    )


class MessageLog(AppendTable):
    """Raw message log, stored so that each batch's files are streamed in log order.

    A trim replaces the existing batches with the retained messages. These are written to a separate
    directory so that a stream tailing the log does not reprocess them.
    """

    def __init__(self, folder: Location, trims: Location) -> None:
        super().__init__(folder, MESSAGES)
        self.trims = trims

    def stream(self, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """Stream all appended messages in bounded micro-batches."""
        return read_log(self.spark, self.folder.create().uri, self.schema, settings)

    def end(self) -> int:
        """Return the highest sequence number ever written, including trimmed messages (minimum 0)."""
        return max(
            [
                0,
                *(
                    int(name.removeprefix("seq"))
                    for name in (self.folder / _ENDS).names("seq")
                ),
            ]
        )

    def append(self, rows: DataFrame, batch: str | None = None) -> str:
        """Append messages that already have log positions. The input need not be sorted."""
        return super().append(rows.repartitionByRange(*LOG_ORDER), batch)

    def extend(
        self, rows: DataFrame, msg_id: Column, arrived_at: Column | None = None
    ) -> str:
        """Append ``rows`` in order with increasing, non-consecutive ``seq`` values. ``arrived_at`` defaults to now."""
        arrived_at = F.current_timestamp() if arrived_at is None else arrived_at
        sequenced_df = rows.withColumns(
            {
                "seq": F.monotonically_increasing_id() + (self.end() + 1),
                "arrived_at": arrived_at,
            }
        )
        return super().append(sequenced_df.withColumn("msg_id", msg_id))

    def read(self, batch: str | None = None) -> DataFrame:
        """Read all untrimmed messages, or the messages in the given batch."""
        return super().read(batch) if batch else self.snapshot()[0]

    def snapshot(self) -> tuple[DataFrame, list[str]]:
        """Return the current messages and the batch directory names they cover, for use with ``keep_only``."""
        batches, (retained_paths, replaced_batches) = (
            self.folder.names("batch="),
            self._last_trim(),
        )
        paths = retained_paths + [
            f"{self.folder.uri}/{name}"
            for name in batches
            if name not in replaced_batches
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._no_rows()
        ), batches

    def keep_only(self, rows: DataFrame, batches: list[str]) -> None:
        """Replace a snapshot's ``batches`` with ``rows``, preserving anything appended since the snapshot."""
        staging_dir = super()._stage(rows)
        (staging_dir / _REPLACED_FILE).write_json(batches)
        staging_dir.rename(
            self.trims.create() / f"trim-{len(self.trims.names('trim-')):010d}"
        )

    def superseded(self) -> list[str]:
        """Return the directories superseded by trims. They can be emptied once the worker has read them."""
        earlier_trims = [
            f"{self.trims.uri}/{name}" for name in self.trims.names("trim-")[:-1]
        ]
        return earlier_trims + [
            f"{self.folder.uri}/{name}" for name in sorted(self._last_trim()[1])
        ]

    def _last_trim(self) -> tuple[list[str], set[str]]:
        latest = [self.trims / name for name in self.trims.names("trim-")[-1:]]
        return [trim.uri for trim in latest], {
            name for trim in latest for name in (trim / _REPLACED_FILE).read_json()
        }

    def _stage(self, rows: DataFrame) -> Location:
        staging_dir = super()._stage(rows)
        (max_seq,) = (
            self.spark.read.schema(self.schema)
            .parquet(f"{staging_dir.uri}/*.parquet")
            .agg(F.max("seq"))
            .first()
        )
        (self.folder / f"{_ENDS}/seq{max_seq or 0}").create()
        _set_increasing_mtimes(staging_dir)
        return staging_dir
