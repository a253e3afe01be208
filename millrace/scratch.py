"""Helpers for materializing intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.folders import Location

_current_temp_folder: ContextVar[Location | None] = ContextVar(
    "temporary_folder", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, which outlives any executor.

    A local session without one gets a temporary folder. A cluster has to name one, since a
    temporary folder would exist on a single machine only.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        root = sc.getCheckpointDir()
    return root


def scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location under the shared checkpoint directory."""
    return Location(spark, checkpoint_root(spark)) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Location]:
    """Create a scratch directory on entry and delete it on exit.

    ``materialize`` also writes to this directory while the context is active, so a job's
    intermediate results are cleaned up with it.
    """
    with Location(spark, checkpoint_root(spark)).temporary_subfolder() as folder:
        token = _current_temp_folder.set(folder)
        try:
            yield folder
        finally:
            _current_temp_folder.reset(token)


def _scratch_table_folder(spark: SparkSession, prefix: str) -> Location:
    parent = _current_temp_folder.get() or Location(spark, checkpoint_root(spark))
    return parent / f"{prefix}-{uuid.uuid4().hex}"


def _materialize_to(
    rows: DataFrame, folder: Location, partition_by: str | list[str] | None = None
) -> DataFrame:
    rows.write.parquet(folder.uri, partitionBy=partition_by, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def materialize(
    rows: DataFrame, prefix: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    return _materialize_to(
        rows, _scratch_table_folder(rows.sparkSession, prefix), partition_by
    )


def materialize_isolated(
    spark: SparkSession, compute: Callable[[Location], DataFrame], prefix: str
) -> DataFrame:
    """Run ``compute`` in its own temporary directory and materialize the result outside that directory."""
    output_dir = _scratch_table_folder(spark, prefix)
    with temporary_folder(spark) as work_dir:
        return _materialize_to(compute(work_dir), output_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
