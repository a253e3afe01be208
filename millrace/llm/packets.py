"""Count and look up 64-bit hashes in bulk. Keys are shuffled as packets: rows that pack many keys of one bucket.

Each task deduplicates keys within a batch before the shuffle, so hot keys do not skew the buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from millrace.llm.batches import chunk_ranges, run_starts, text_chunks
from millrace.llm.documents import shuffle_partitions
from millrace.llm.words import concat_strings

# Approximate disk usage per key for a count, and for a lookup (from storing the key to summing its value).
BYTES_PER_COUNTED_KEY = 18
BYTES_PER_LOOKUP_KEY = 26

_KEYS_PER_BATCH = 2**20
_KEYS_PER_BUCKET = 2**20
_GROUPS_PER_TASK = 2

_Part = TypeVar("_Part")


def as_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split the bytes of ``values`` into a binary array with one element per index in ``starts``."""
    offsets = pa.array(
        np.append(starts, len(values)) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets, pa.py_buffer(values)]
    )


def _binary_to_numpy(column: pa.ChunkedArray, kind: type | np.dtype) -> np.ndarray:
    return np.frombuffer(
        b"".join(concat_strings(chunk)[0] for chunk in column.chunks if len(chunk)),
        kind,
    )


def _iter_batches(
    parts: Iterable[_Part], count_keys: Callable[[_Part], int]
) -> Iterator[list[_Part]]:
    batch, num_keys = [], 0
    for part in parts:
        batch.append(part)
        num_keys += count_keys(part)
        if num_keys >= _KEYS_PER_BATCH:
            yield batch
            batch, num_keys = [], 0
    if batch:
        yield batch


def _pack_by_bucket(
    num_buckets: int, keys: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted, unsigned ``keys`` and the aligned ``extra_columns`` into one packet per non-empty bucket."""
    bucket_ids = ((keys >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)
    starts = np.flatnonzero(run_starts(bucket_ids))
    columns = {
        name: as_binary(values, starts)
        for name, values in ({"keys": keys} | extra_columns).items()
    }
    return pa.record_batch({"bucket": bucket_ids[starts]} | columns)


def _bucket_count(keys: float) -> int:
    return max(math.ceil(keys / _KEYS_PER_BUCKET), 1)


def _repartition_and_group(
    packets: DataFrame, group_col: str, num_groups: int
) -> GroupedData:
    num_partitions = max(
        min(num_groups, shuffle_partitions(packets)), num_groups // _GROUPS_PER_TASK
    )
    return packets.repartition(num_partitions, group_col).groupBy(group_col)


def count_labelled_keys(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    min_count: int,
    expected_keys: float,
) -> DataFrame:
    """Return ``(key, label, count)`` for keys that occur at least ``min_count`` times across all chunks of ``rows``.

    ``extract_keys`` returns a two-row array: keys, then their labels. ``expected_keys`` only affects partitioning.
    """
    num_buckets = _bucket_count(expected_keys)

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key_batch in _iter_batches(
            map(extract_keys, text_chunks(batches)), lambda part: part.shape[1]
        ):
            keys, labels = np.hstack(key_batch).view(np.uint64)
            order = np.argsort(keys)
            starts = np.flatnonzero(run_starts(keys[order]))
            counts = np.diff(starts, append=len(keys)).astype(np.uint32)
            unique_indices = order[starts]
            yield _pack_by_bucket(
                num_buckets,
                keys[unique_indices],
                labels=labels[unique_indices],
                counts=counts,
            )

    def merge_counts(packets: pa.Table) -> pa.Table:
        keys = _binary_to_numpy(packets["keys"], np.int64)
        labels = _binary_to_numpy(packets["labels"], np.int64)
        order = np.argsort(keys)
        starts = np.flatnonzero(run_starts(keys[order]))
        counts = np.add.reduceat(
            _binary_to_numpy(packets["counts"], np.uint32)[order].astype(np.int64),
            starts,
        )
        is_frequent = counts >= min_count
        indices = order[starts[is_frequent]]
        return pa.table(
            {
                "key": keys[indices],
                "label": labels[indices],
                "count": counts[is_frequent],
            }
        )

    packets = rows.mapInArrow(
        pack_partial_counts, "bucket bigint, keys binary, labels binary, counts binary"
    )
    return _repartition_and_group(packets, "bucket", num_buckets).applyInArrow(
        merge_counts, "key bigint, label bigint, count bigint"
    )


def lookup_and_sum(
    probe_rows: DataFrame, table: DataFrame, expected_keys: float
) -> DataFrame:
    """Return ``(row, known, total)``: the number of each row's keys found in ``table`` and the sum of their values.

    ``probe_rows`` has a unique numeric ``row`` id and its ``keys``, packed by ``as_binary``. ``table`` has one
    ``value`` per ``key``. Rows without keys may be omitted from the result. ``expected_keys`` estimates the
    keys in both inputs combined and only affects partitioning.
    """
    num_buckets = _bucket_count(expected_keys)
    metadata_schema = (
        "bucket bigint, lot bigint, rows binary, owners binary, is_new binary"
    )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_batch in map(pa.Table.from_batches, _iter_batches(batches, len)):
            keys = key_batch["key"].to_numpy().view(np.uint64)
            order = np.argsort(keys)
            yield _pack_by_bucket(
                num_buckets, keys[order], values=key_batch["value"].to_numpy()[order]
            )

    def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_ranges(batch["keys"])
        )
        for key_batch in map(
            pa.Table.from_batches,
            _iter_batches(chunks, lambda chunk: chunk.nbytes // 8),
        ):
            data, offsets = concat_strings(key_batch["keys"].combine_chunks())
            keys = np.frombuffer(data, np.uint64)
            rows = key_batch["row"].to_numpy()
            if not len(keys):
                continue
            order = np.argsort(keys)
            keys = keys[order]
            row_indices = np.repeat(
                np.arange(len(rows), dtype=np.min_scalar_type(len(rows))),
                np.diff(offsets) // 8,
            )
            is_run_start = run_starts(keys)
            packets = _pack_by_bucket(num_buckets, keys[is_run_start])
            columns = {
                "bucket": packets["bucket"],
                "lot": np.full(len(packets), rows[0]),
            }
            # Store the batch's key-to-row mapping in a single, arbitrarily chosen packet.
            metadata_index = np.random.default_rng(abs(int(rows[0]))).integers(
                len(packets)
            )
            for name, metadata in {
                "rows": rows,
                "owners": row_indices[order],
                "is_new": np.packbits(is_run_start),
            }.items():
                columns[name] = as_binary(
                    metadata, (np.arange(len(packets)) > metadata_index) * len(metadata)
                )
            yield pa.record_batch(columns | {"keys": packets["keys"]})

    def lookup_values(requests: pa.Table, entries: pa.Table) -> pa.Table:
        values = pa.array([], pa.binary())
        if len(requests):
            data, offsets = concat_strings(requests["keys"].combine_chunks())
            indices = pd.Index(_binary_to_numpy(entries["keys"], np.int64)).get_indexer(
                np.frombuffer(data, np.int64)
            )
            values = as_binary(
                np.append(_binary_to_numpy(entries["values"], np.float64), np.nan)[
                    indices
                ],
                offsets[:-1] // 8,
            )
        return requests.drop_columns("keys").append_column("values", values)

    def sum_by_row(responses: pa.Table) -> pa.Table:
        rows = _binary_to_numpy(responses["rows"], np.int64)
        row_indices = _binary_to_numpy(
            responses["owners"], np.min_scalar_type(len(rows))
        )
        is_run_start = np.unpackbits(
            _binary_to_numpy(responses["is_new"], np.uint8), count=len(row_indices)
        )
        values = _binary_to_numpy(responses.sort_by("bucket")["values"], np.float64)[
            np.cumsum(is_run_start, dtype=np.int64) - 1
        ]
        found = ~np.isnan(values)
        match_counts, totals = (
            np.bincount(row_indices[found], weights, len(rows))
            for weights in (None, values[found])
        )
        return pa.table(
            {"row": rows, "known": match_counts, "total": totals.astype(np.float64)}
        )

    requests = probe_rows.select("row", "keys").mapInArrow(
        pack_requests, f"{metadata_schema}, keys binary"
    )
    entries = table.select("key", "value").mapInArrow(
        pack_entries, "bucket bigint, keys binary, values binary"
    )
    cogrouped = _repartition_and_group(requests, "bucket", num_buckets).cogroup(
        _repartition_and_group(entries, "bucket", num_buckets)
    )
    responses = cogrouped.applyInArrow(
        lookup_values, f"{metadata_schema}, values binary"
    )
    return _repartition_and_group(responses, "lot", num_buckets).applyInArrow(
        sum_by_row, "row bigint, known bigint, total double"
    )
