"""Recommended Spark session configuration. These settings tune the jobs without affecting results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **ROCKSDB_CONF,
}


def get_session(app_name: str = "millrace") -> SparkSession:
    """Get or create a session, applying the recommended settings that the cluster leaves unset."""
    sc = SparkContext.getOrCreate(SparkConf().setAppName(app_name))
    cluster_conf = sc.getConf()
    defaults = {
        key: value
        for key, value in RECOMMENDED_CONF.items()
        if not cluster_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


@contextmanager
def _with_default_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB instead of on-heap state for streams started in this context, unless configured otherwise."""
    return _with_default_conf(spark, ROCKSDB_CONF)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each query in this context finishes, unless configured otherwise."""
    return _with_default_conf(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def concurrent_writers(
    spark: SparkSession, num_files: int
) -> AbstractContextManager[None]:
    """Let each task write ``num_files`` files concurrently to avoid a sort, unless configured otherwise."""
    return _with_default_conf(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_files + 1)}
    )
