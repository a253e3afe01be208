"""Run NumPy code over a text column in bounded-size chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from millrace.llm.documents import unused_column_name
from millrace.schemas import parse_schema

# Intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2**19

_BYTES_PER_ROW = 64
_MAX_PENDING_KEYS = 2**21


def chunk_ranges(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` over a string or list array. Individual values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW)
        // chunk_bytes
    )
    boundaries = [*np.flatnonzero(run_starts(chunk_ids)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks holding about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in chunk_ranges(batch["text"], chunk_bytes):
            yield batch[row_slice]


def with_computed_columns(
    df: DataFrame,
    fields: str,
    compute: Callable[..., Sequence],
    *inputs: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``fields`` without a shuffle. ``compute`` maps chunks of the ``inputs`` to one sequence per field."""
    schema = parse_schema(fields)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_udf(*columns: pa.Array) -> pa.Array:
        chunk_results = [pa.array([], pa.struct(arrow_fields))]
        for row_slice in chunk_ranges(columns[0], chunk_bytes):
            values = compute(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(value, field.type)
                for value, field in zip(values, arrow_fields, strict=True)
            ]
            chunk_results.append(
                pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            )
        return pa.concat_arrays(chunk_results)

    temp_column = unused_column_name(df, "computed")
    # Mark the UDF nondeterministic so that filter pushdown on an output field does not evaluate it twice.
    df = df.withColumn(temp_column, compute_udf.asNondeterministic()(*inputs))
    return df.withColumns(
        {name: F.col(temp_column)[name] for name in schema.names}
    ).drop(temp_column)


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its code. Each Python worker deserializes it only once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def count_keys(
    df: DataFrame, extract_keys: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return ``(key, count)`` for the 64-bit keys in chunks of ``df``, pre-aggregating before the shuffle."""

    def aggregate_keys(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(
            np.concatenate(buffer).view(np.int64), return_counts=True
        )
        return pa.record_batch({"key": keys, "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in text_chunks(batches):
            buffer.append(extract_keys(chunk))
            if sum(map(len, buffer)) >= _MAX_PENDING_KEYS:
                yield aggregate_keys(buffer)
                buffer = []
        if buffer:
            yield aggregate_keys(buffer)

    return (
        df.mapInArrow(count_partition, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
