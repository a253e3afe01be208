"""Near-duplicate detection using SimHash and covering locality-sensitive hashing.

A covering family (Pagh, 2016) is a set of bit masks built so that, whichever ``radius`` bits two
fingerprints differ in, some mask clears them all. Comparing only fingerprints that agree under some mask
therefore produces no false negatives. Exact duplicates share a fingerprint, which is searched only once.
A bucket that is still too large for one task is split using a covering family over the bits its mask
clears, which again preserves every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import chunk_ranges, with_computed_columns
from millrace.llm.components import connected_components, local_connected_components
from millrace.llm.documents import document_key, unused_column_name, text_or_empty
from millrace.operators.skew import top_n_per_key, materialize_and_join
from millrace.scratch import materialize

_BITS = 64


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: ``shingle_words`` is the shingle size and ``radius`` the maximum Hamming distance of a match.

    Buckets with more than ``max_bucket`` distinct fingerprints are split; this does not affect the results.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    max_bucket: int = 4_096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.max_bucket < 2**self.radius
        ):
            raise ValueError(
                "need shingle_words >= 1, radius >= 0 and max_bucket >= 2 ** radius"
            )


def _fingerprint(text: bytes, config: SimHashConfig) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(config.shingle_words, len(words))))
    )
    digests = b"".join(
        map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(config.seed))
    )
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def with_simhash(docs: DataFrame, config: SimHashConfig = SimHashConfig()) -> DataFrame:
    """Add ``simhash``: the bits set in over half of the shingles' XXH64 hashes, after ASCII lowercasing.

    Text shorter than the shingle size is treated as one shingle. Null text and text without words hash to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [_fingerprint(text, config) for text in texts.cast(pa.binary()).to_pylist()]
        ]

    return with_computed_columns(
        docs, "simhash bigint", compute_fingerprints, text_or_empty()
    )


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks that include ``fixed_mask``, such that some mask clears any ``radius`` other bits.

    Each free bit is assigned a non-zero binary vector of length ``radius + 1``, and each non-zero vector ``v``
    defines the mask of the bits that are not orthogonal to it. For any ``radius`` vectors, some ``v`` is
    orthogonal to them all. Unit vectors come first, so every mask sets a new bit as long as more than
    ``radius`` bits are free.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not fixed_mask >> bit & 1]
    masks = {
        fixed_mask % 2**_BITS
        | sum(
            ((vectors[i % len(vectors)] & v).bit_count() % 2) << bit
            for i, bit in enumerate(free_bits)
        )
        for v in vectors
    }
    return sorted(mask - 2**_BITS if mask >> (_BITS - 1) else mask for mask in masks)


def _long_array_literal(values: list[int]) -> Column:
    return F.lit(values).cast("array<bigint>")


def _candidate_buckets(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Build LSH buckets of 2 to ``max_bucket`` distinct fingerprints, such that every matching pair shares one."""

    def assign_buckets(rows: DataFrame, masks: Column) -> DataFrame:
        rows = rows.select("simhash", F.explode(masks).alias("mask"))
        return rows.withColumn("shown", F.col("simhash").bitwiseAND(F.col("mask")))

    entries = assign_buckets(
        fingerprints, _long_array_literal(covering_masks(config.radius))
    )
    final_entries = entries.limit(0)
    while True:
        bucket_sizes = entries.groupBy("mask", "shown").agg(F.count("*").alias("crowd"))
        oversized_buckets = materialize(
            bucket_sizes.filter(F.col("crowd") > config.max_bucket), "crowded-buckets"
        )
        masks = [
            row.mask for row in oversized_buckets.select("mask").distinct().collect()
        ]
        if not masks:
            break
        flagged_entries = materialize_and_join(
            entries, oversized_buckets, ["mask", "shown"], "simhash"
        )
        final_entries = final_entries.unionByName(
            flagged_entries.filter("crowd IS NULL").drop("crowd")
        )
        refined_masks = F.map_from_arrays(
            _long_array_literal(masks),
            F.array(
                *(_long_array_literal(covering_masks(config.radius, m)) for m in masks)
            ),
        )
        entries = materialize(
            assign_buckets(
                flagged_entries.filter("crowd IS NOT NULL"),
                refined_masks[F.col("mask")],
            ).distinct(),
            "buckets",
        )
    buckets = (
        final_entries.unionByName(entries)
        .groupBy("mask", "shown")
        .agg(F.collect_list("simhash").alias("members"))
    )
    return buckets.filter(F.size("members") > 1).select("members")


def spanning_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``(a, b)`` spanning each component of distinct ``simhash`` values, instead of all matching pairs."""

    def build_spanning_forest(buckets: pa.ListArray) -> pa.RecordBatch:
        members = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        indices = np.arange(len(members))
        left = right = members[:0]
        for offset in range(1, sizes.max()):
            indices = indices[indices + offset < bucket_end[indices]]
            matches = indices[
                np.bitwise_count(
                    (members[indices] ^ members[indices + offset]).view(np.uint64)
                )
                <= config.radius
            ]
            left = np.append(left, members[matches])
            right = np.append(right, members[matches + offset])
            if len(left) > 2 * len(members):
                left, right = local_connected_components(left, right)
        nodes, roots = local_connected_components(left, right)
        return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                build_spanning_forest(batch["members"][rows])
                for rows in chunk_ranges(batch["members"])
            )

    return _candidate_buckets(fingerprints, config).mapInArrow(
        generate_edges, "a bigint, b bigint"
    )


def _assign_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return ``(doc_id, key, simhash, group)`` for each row, where ``group`` identifies its connected component."""
    fingerprints = with_simhash(docs.select("doc_id", "text"), config)
    fingerprints = materialize(
        fingerprints.select("doc_id", document_key().alias("key"), "simhash"),
        "simhashes",
    )
    edges = spanning_edges(
        materialize(fingerprints.select("simhash").distinct(), "distinct-simhashes"),
        config,
    )
    # XXH64 is a bijection on 64-bit values and decorrelates node order from fingerprint similarity.
    roots = connected_components(
        edges.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    )
    with_roots = materialize_and_join(
        fingerprints.withColumn("node", F.xxhash64("simhash")), roots, ["node"], "key"
    )
    return with_roots.select(
        "doc_id", "key", "simhash", F.coalesce("root", "node").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return only ``doc_id``, ``simhash`` and ``component_id``, the minimum id in the row's connected component.

    Null texts and texts without words have fingerprint zero and are matched like any other. Duplicate rows
    are preserved. The minimum ignores null ids, so a component with only null ids has a null ``component_id``.
    """
    grouped = _assign_groups(docs, config)
    min_ids = grouped.groupBy("group").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("size")
    )
    with_min_ids = materialize_and_join(
        grouped, min_ids.filter("size > 1").drop("size"), ["group"], "key"
    )
    return with_min_ids.select(
        "doc_id", "simhash", F.coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, choosing the lowest id (nulls last)."""
    key_col = unused_column_name(docs, "key")
    min_keys = (
        _assign_groups(docs, config)
        .groupBy("group")
        .agg(F.min("key").alias(key_col))
        .select(key_col)
    )
    keyed_docs = docs.select(document_key().alias(key_col), F.struct("*").alias("row"))
    return (
        top_n_per_key(keyed_docs, [key_col], [key_col], 1)
        .join(min_keys, key_col)
        .select("row.*")
    )
