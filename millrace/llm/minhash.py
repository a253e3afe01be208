"""One-permutation MinHash document signatures, using only built-in Spark functions.

Every shingle is hashed once. The hash's top bits select a bin, and each bin keeps its minimum hash. An empty
bin copies the first non-empty bin in its own random probe sequence (optimal densification,
Shrivastava 2017). Only a few low-order bits of each bin are stored, and ``estimate_jaccard`` corrects for
the resulting random collisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.binding import let

_WORD = r"[^\x20\x09-\x0D]+"
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings: ``shingle_words`` words per shingle, the number of ``bins`` and the ``bits`` stored per bin."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bits (up to 16) and bins must be powers of two that fill at least 64 bits"
            )
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")


def sorted_shingle_hashes(text: Column, shingle_size: int) -> Column:
    """Return the hashes of a text's ``shingle_size``-word shingles in ascending order. The array is never empty."""

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_size + 1, F.lit(1))
        )
        return F.sort_array(
            F.transform(
                starts, lambda start: F.xxhash64(F.slice(words, start, shingle_size))
            )
        )

    return let(
        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0),
        hash_shingles,
    )


def _bin_of(value: Column, bins: int) -> Column:
    """Return the bin index from the top bits of a signed hash, so sorting by hash also sorts by bin."""
    return (F.shiftright(value, 65 - bins.bit_length()) + bins // 2).cast("int")


def _bin_minima(hashes: Column, bins: int) -> Column:
    return F.filter(
        hashes,
        lambda value, i: (i == 0)
        | (_bin_of(value, bins) != _bin_of(F.get(hashes, i - 1), bins)),
    )


def _index_by_bin(minima: Column, bins: int) -> Column:
    """Place each minimum at its bin index, with nulls for the empty bins in between."""

    def left_pad_with_nulls(value: Column, i: Column) -> Column:
        gap = (
            _bin_of(value, bins)
            - F.coalesce(_bin_of(F.get(minima, i - 1), bins), F.lit(-1))
            - 1
        )
        return F.array_append(F.array_repeat(F.lit(None).cast("bigint"), gap), value)

    return F.flatten(F.transform(minima, left_pad_with_nulls))


def _densify_bin(
    bin_index: Column, by_bin: Column, minima: Column, bins: int
) -> Column:
    """Return a bin's minimum hash or, if it is empty, that of the first non-empty bin in its probe sequence.

    The sequence starts with direct probes, then falls back to a random permutation of all bins. The fallback
    only scans the minima, which are few whenever the direct probes miss.
    """
    probes = [
        F.get(
            by_bin,
            F.xxhash64(bin_index, F.lit(-attempt)).bitwiseAND(bins - 1).cast("int"),
        )
        for attempt in range(1, _DIRECT_PROBES + 1)
    ]
    fallbacks = F.transform(
        minima,
        lambda value: F.struct(
            F.xxhash64(bin_index, _bin_of(value, bins)), value.alias("hash")
        ),
    )
    return F.coalesce(F.get(by_bin, bin_index), *probes, F.array_min(fallbacks)["hash"])


def signature(text: Column, config: MinHashConfig = MinHashConfig()) -> Column:
    """Return the MinHash signature of a full text, packed into 64-bit words.

    Case and the type of ASCII whitespace are ignored. A text shorter than a shingle counts as one shingle, so
    null, empty and blank texts have the same signature.
    """
    bins = config.bins
    bins_per_word = 64 // config.bits

    def pack_bins(by_bin: Column, minima: Column) -> Column:
        def append_bin(word: Column, bin_index: Column) -> Column:
            # Rehash with the bin index so that bins densified from the same value collide independently.
            value = F.xxhash64(_densify_bin(bin_index, by_bin, minima, bins), bin_index)
            return F.shiftleft(word, config.bits).bitwiseOR(
                value.bitwiseAND(2**config.bits - 1)
            )

        return F.transform(
            F.sequence(F.lit(0), F.lit(bins - 1), F.lit(bins_per_word)),
            lambda start: F.aggregate(
                F.sequence(start, start + bins_per_word - 1),
                F.lit(0).cast("bigint"),
                append_bin,
            ),
        )

    minima_expr = let(
        sorted_shingle_hashes(text, config.shingle_words),
        lambda hashes: _bin_minima(hashes, bins),
    )
    return let(
        minima_expr,
        lambda minima: let(
            _index_by_bin(minima, bins), lambda by_bin: pack_bins(by_bin, minima)
        ),
    )


def estimate_jaccard(
    left_sig: Column, right_sig: Column, config: MinHashConfig = MinHashConfig()
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their signatures."""
    low_bit_mask = F.lit(
        -1 if config.bits == 1 else (2**64 - 1) // (2**config.bits - 1)
    ).cast("bigint")

    def count_mismatches(left: Column, right: Column) -> Column:
        shifted = [
            F.shiftrightunsigned(left.bitwiseXOR(right), shift)
            for shift in range(config.bits)
        ]
        return F.bit_count(
            reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
        )

    mismatches = F.aggregate(
        F.zip_with(left_sig, right_sig, count_mismatches),
        F.lit(0),
        lambda acc, count: acc + count,
    )
    return F.greatest(
        1 - mismatches / (config.bins * (1 - 2.0**-config.bits)), F.lit(0.0)
    )


def as_hex(words: Column) -> Column:
    """Format an array of 64-bit words as a lower-case hexadecimal string."""
    return F.lower(
        F.array_join(F.transform(words, lambda word: F.lpad(F.hex(word), 16, "0")), "")
    )


def with_signature(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add the MinHash ``signature`` of each row's ``text``. No shuffle or id column is required."""
    return docs.withColumn("signature", signature(F.col("text"), config))
