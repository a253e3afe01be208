"""Pair each document with the next one by id, without sorting the corpus in one task."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.documents import shuffle_partitions, unused_column_name

_BLOCKS_PER_PARTITION = 16
_MIN_ID = -(2**63)


def _count_below(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements less than ``value`` by binary search over an ascending array of length ``size``."""
    steps = F.lit([2**power for power in reversed(range(size.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_array, acc + step - 1) < value, acc + step
        ).otherwise(acc),
    )


def with_next_values(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``next_<column>`` with the next row's value by descending ``doc_id``, wrapping from last row to first.

    Rows are range-partitioned into blocks using sampled ids. Each block also gets a copy of the row that
    follows it, so the rows are shuffled only once. Null ids sort last, ties are broken by a hash of
    ``columns``, and a single row is paired with itself.
    """
    range_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MIN_ID))
    ids = docs.select(range_key.alias("id"))
    sampled_ids = ids.orderBy(F.xxhash64("id")).limit(
        _BLOCKS_PER_PARTITION * shuffle_partitions(docs)
    )
    max_id = ids.agg(F.coalesce(F.max("id"), F.lit(_MIN_ID)))
    upper_bounds = sorted({row.id for row in sampled_ids.union(max_id).collect()})
    bounds_array = F.from_json(F.lit(json.dumps(upper_bounds)), "array<bigint>")

    block_col = unused_column_name(docs, "block")
    is_copy_col = unused_column_name(docs, "is_copy")
    block_rows = docs.withColumn(
        block_col, _count_below(range_key, bounds_array, len(upper_bounds))
    )
    copy_flags = F.when(
        F.get(bounds_array, F.col(block_col)) == range_key, F.lit([False, True])
    ).otherwise(F.lit([False]))
    block_rows = block_rows.withColumn(is_copy_col, F.explode(copy_flags))
    block_rows = block_rows.withColumn(
        block_col,
        (F.col(block_col) + F.col(is_copy_col).cast("int")) % len(upper_bounds),
    )
    block_window = Window.partitionBy(block_col).orderBy(
        is_copy_col, F.desc_nulls_last("doc_id"), F.xxhash64(*columns)
    )
    paired = block_rows.withColumns(
        {f"next_{name}": F.lead(name).over(block_window) for name in columns}
    )
    return paired.filter(~F.col(is_copy_col)).drop(block_col, is_copy_col)
