"""Skew-resistant operators for data in which one key holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.clock import floor_div
from millrace.scratch import materialize

MAX_COLLECTED_KEYS = 10_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20

# An aggregate that can also merge its own partial results: max, min or sum.
AggregateFunction = Callable[[Column | str], Column]

_BYTES_PER_CELL = 16
_HOT_KEY_SAMPLE_COUNT = 64
_SALTS_PER_PARTITION = 4
_BUCKETS_PER_LOG_UNIT = 256


def fits_broadcast(rows: DataFrame, max_rows: float = inf) -> bool:
    """Check ``rows`` against the broadcast row and size limits. Assumes fixed-width, string or binary columns."""
    byte_lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = sum(
        byte_lengths, F.lit(_BYTES_PER_CELL * len(rows.columns)).cast("bigint")
    )
    row_count, total_bytes = rows.agg(F.count("*"), F.sum(row_bytes)).first()
    return (
        row_count <= min(max_rows, MAX_BROADCAST_ROWS)
        and (total_bytes or 0) <= MAX_BROADCAST_BYTES
    )


def materialize_lookup_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize narrow ``rows`` for a join, adding a broadcast hint if they fit the broadcast limits."""
    rows = materialize(rows, label)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def _salt(rows: DataFrame, row_id: Column | str) -> Column:
    num_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return F.pmod(F.xxhash64(row_id), F.lit(num_salts))


def join_materialized(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], row_id: Column | str
) -> DataFrame:
    """Left-join a narrow, materialized ``table`` to ``rows``, whose join keys may be heavily skewed.

    The table is broadcast if it fits. Otherwise ``rows`` is salted by ``row_id``, and each table row is
    replicated only to the salts that occur with its key, so only hot keys fan out.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), "left")
    salt_col = "_salt" + "_" * max(map(len, rows.columns))
    salted = rows.withColumn(salt_col, _salt(rows, row_id))
    replicated = salted.select(*keys, salt_col).distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, salt_col], "left").drop(salt_col)


def materialize_and_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], row_id: Column | str
) -> DataFrame:
    """Materialize ``table``, then left-join it to ``rows`` with ``join_materialized``."""
    return join_materialized(rows, materialize(table, "lookup"), keys, row_id)


def hot_keys(
    rows: DataFrame, key: str, row_id: str, min_rows: int, *aggregates: Column
) -> DataFrame | None:
    """Return the keys with about ``min_rows`` rows or more and their ``estimated_rows``, or None if there are none.

    The estimate comes from a small sample, so use it only to choose between two exact methods. The
    result is computed once, and gets a broadcast hint only if it is measured to be small.
    """
    fraction = min(1.0, _HOT_KEY_SAMPLE_COUNT / min_rows)
    sample = rows.filter(F.xxhash64(row_id) / 2.0**64 + 0.5 <= fraction)
    hot_key_counts = (
        sample.groupBy(key)
        .agg((F.count("*") / fraction).alias("estimated_rows"), *aggregates)
        .filter(F.col("estimated_rows") >= min_rows)
    )
    collected = hot_key_counts.limit(MAX_COLLECTED_KEYS + 1).toArrow()
    if collected.num_rows == 0:
        return None
    if collected.num_rows <= MAX_COLLECTED_KEYS:
        return F.broadcast(rows.sparkSession.createDataFrame(collected))
    return materialize_lookup_table(hot_key_counts, "hot-keys")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key. Each task applies the limit locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter(F.col("_position") <= count)
        .drop("_position")
    )


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: AggregateFunction,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add column ``name`` with ``agg_func`` of ``value`` over the key's preceding rows. Nulls sort first in ``order``.

    A plain window would sort all of a key's rows in one task. Instead, the rows are range-partitioned into
    blocks of equal size, and each block is seeded with the aggregate of the key's preceding blocks.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    cross_block_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_row", *order)
        .rowsBetween(*preceding_frame)
    )
    partitioned = rows.repartitionByRange(*keys, *order).withColumns(
        {"_block": F.spark_partition_id(), "_value": value, "_is_row": F.lit(True)}
    )
    # Range boundaries are sampled, so materialize to keep them stable across the two reads below.
    partitioned = materialize(partitioned, "blocks")
    seeds = (
        partitioned.groupBy(*keys, "_block")
        .agg(agg_func("_value").alias("_value"))
        .withColumns(
            {
                "_value": agg_func("_value").over(cross_block_window),
                "_is_row": F.lit(False),
            }
        )
    )
    return (
        partitioned.unionByName(seeds, allowMissingColumns=True)
        .withColumn(name, agg_func("_value").over(block_window))
        .filter("_is_row")
        .drop("_block", "_value", "_is_row")
    )


def with_group_totals(
    rows: DataFrame,
    key: str,
    row_id: str,
    aggregates: Mapping[str, tuple[AggregateFunction, Column]],
) -> DataFrame:
    """Add group-level aggregates to each row. ``aggregates`` maps each output column to a function and its input.

    Groups are salted by ``row_id``, so neither the aggregation nor the join back to the rows
    has a hot key.
    """
    salted = rows.withColumn("_salt", _salt(rows, row_id))
    group_window = Window.partitionBy("_group")
    group_totals = (
        salted.groupBy(F.col(key).alias("_group"), F.col("_salt").alias("_part"))
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    join_condition = F.col(key).eqNullSafe(F.col("_group")) & (
        F.col("_salt") == F.col("_part")
    )
    return salted.join(group_totals, join_condition).drop("_salt", "_group", "_part")


def compute_exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each key's row count as ``rows`` and its nearest-rank percentiles as ``p<percentile>``.

    Values must not be negative. They are counted in narrow logarithmic buckets first, and only the
    few buckets that contain a target rank are sorted.
    """
    bucket = F.floor(F.log1p(value) * _BUCKETS_PER_LOG_UNIT).alias("bucket")
    counts = materialize(
        rows.groupBy(*keys, value).agg(F.count("*").alias("n")).select("*", bucket),
        "value-counts",
    )
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        counts.groupBy(*keys, "bucket")
        .agg(F.sum("n").alias("in_bucket"))
        .withColumn("rows", F.sum("in_bucket").over(group_window))
        .withColumn(
            "below",
            F.sum("in_bucket").over(group_window.orderBy("bucket"))
            - F.col("in_bucket"),
        )
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .withColumn(
            "rank",
            floor_div(F.col("rows") * F.col("percent") + 99, 100) - F.col("below"),
        )
        .filter(F.col("rank").between(1, F.col("in_bucket")))
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy(*keys, "percent").orderBy(value)
    )
    percentile_columns = [
        F.min(F.when(F.col("percent") == p, F.col(value))).alias(f"p{p}")
        for p in percentiles
    ]
    return (
        counts.join(target_buckets, [*keys, "bucket"])
        .withColumn("reached", cumulative_count)
        .filter(F.col("reached") >= F.col("rank"))
        .groupBy(*keys)
        .agg(F.max("rows").alias("rows"), *percentile_columns)
    )
