"""Joins that avoid shuffling unmatched rows, for cases where few rows have a match.

Only join keys and row numbers are shuffled to find the matches. The result is a bitmap with one bit per row,
which can be broadcast for hundreds of millions of rows. Rows without a ``ROW_NUMBER`` use a plain join, or are
prefiltered by key hash, which passes a few false positives to the exact join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.skew import fits_broadcast, materialize_lookup_table
from millrace.scratch import materialize
from millrace.session import concurrent_writers

ROW_NUMBER = "_row_number"

# Tables with up to this many rows are broadcast directly.
FEW_ROWS = 20_000

_WORDS_PER_ENTRY = 4
_HASH_BITS_PER_KEY = 16
_MAX_HASH_BITS = 2**26


def materialize_with_row_numbers(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` with a ``ROW_NUMBER``. It stays valid after filters and new columns, but not a fan-out."""
    return materialize(
        rows.withColumn(ROW_NUMBER, F.monotonically_increasing_id()), label
    )


class _MatchSplit(NamedTuple):
    """Rows with a predicate that indicates whether each has a join match."""

    marked: DataFrame
    has_partner: Column
    columns: list[str]

    def parts(self) -> tuple[DataFrame, DataFrame]:
        matched = self.marked.filter(self.has_partner)
        unmatched = self.marked.filter(~self.has_partner.eqNullSafe(True))
        return matched.select(*self.columns), unmatched.select(*self.columns)

    def flagged(self, name: str) -> DataFrame:
        return self.marked.select(
            *self.columns, F.when(self.has_partner, True).alias(name)
        )


def _split_by_bitmap(
    rows: DataFrame, matches: DataFrame, bit_index_sql: str, among: str
) -> _MatchSplit:
    entry_index = F.expr(f"{bit_index_sql} DIV {64 * _WORDS_PER_ENTRY}").alias("_entry")
    word_index = F.expr(f"int({bit_index_sql} DIV 64 % {_WORDS_PER_ENTRY})")
    mask = F.expr(f"shiftleft(1L, int({bit_index_sql} % 64))")
    words = F.array(
        *(F.bit_or(F.when(word_index == i, mask)) for i in range(_WORDS_PER_ENTRY))
    )
    bitmap = materialize_lookup_table(
        matches.groupBy(entry_index).agg(words.alias("_words")), "marks"
    )
    joined = rows.select("*", entry_index).join(bitmap, "_entry", "left")
    return _MatchSplit(
        joined,
        (F.get("_words", word_index).bitwiseAND(mask) != 0) & F.expr(among),
        rows.columns,
    )


def _split_by_bits(
    rows: DataFrame, table: DataFrame, key: str, among: str
) -> _MatchSplit:
    matches = rows.filter(among).select(key, ROW_NUMBER).join(table, key, "left_semi")
    return _split_by_bitmap(rows, matches, ROW_NUMBER, among)


def split_by_hash(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in a materialized ``table`` and definite non-matches.

    ``key`` must have the same type on both sides.
    """
    num_bits = min(_HASH_BITS_PER_KEY * table.count() + 1, _MAX_HASH_BITS)
    return _split_by_bitmap(
        rows, table, f"pmod(xxhash64({key}), {num_bits})", "true"
    ).parts()


def split_by_match(
    rows: DataFrame, table: DataFrame, key: str, among: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that satisfy ``among`` and match a materialized ``table``, and all others."""
    keys = table.select(key)
    if ROW_NUMBER in rows.columns and not fits_broadcast(keys, FEW_ROWS):
        return _split_by_bits(rows, keys, key, among).parts()
    keys = (F.broadcast(keys) if ROW_NUMBER in rows.columns else keys.distinct()).toDF(
        "_key"
    )
    join_condition = (F.col(key) == F.col("_key")) & F.expr(among)
    return rows.join(keys, join_condition, "left_semi"), rows.join(
        keys, join_condition, "left_anti"
    )


def anti_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Anti-join ``rows`` with ``table``, evaluating ``table`` only once."""
    if ROW_NUMBER not in rows.columns:
        return rows.join(table, key, "left_anti")
    return _split_by_bits(rows, table, key, "true").parts()[1]


def _is_unique_key_table(table: DataFrame, key: str) -> bool:
    return (
        table.columns == [key]
        and table.groupBy(key).count().filter("count > 1").isEmpty()
    )


def sparse_left_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    lookup_condition: str = "true",
    materialize_as: str | None = None,
    flag: str | None = None,
) -> DataFrame:
    """Left-join ``rows`` with a materialized ``table``. Rows that fail ``lookup_condition`` may be left unmatched.

    With ``materialize_as``, the joined matches are materialized for reuse. ``flag`` names an extra column that is
    true for matched rows. If the join adds only that flag, it is read from the bitmap in one scan of ``rows``.
    """
    lookup = table.withColumn(flag, F.lit(True)) if flag else table
    if ROW_NUMBER not in rows.columns:
        return rows.join(lookup, key, "left")
    if fits_broadcast(lookup, FEW_ROWS):
        return rows.join(F.broadcast(lookup), key, "left")
    split = _split_by_bits(rows, table, key, lookup_condition)
    if flag and _is_unique_key_table(table, key):
        return split.flagged(flag)
    matched, unmatched = split.parts()
    matched = matched.join(lookup, key)
    return (
        materialize(matched, materialize_as) if materialize_as else matched
    ).unionByName(unmatched, allowMissingColumns=True)


def left_join_rare_matches(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` with a materialized ``table``. ``rows`` needs no row numbers but may be scanned twice."""
    if fits_broadcast(table, FEW_ROWS):
        return rows.join(F.broadcast(table), key, "left")
    candidates, unmatched = split_by_hash(rows, table, key)
    return candidates.join(table, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def left_join_payloads(
    rows: DataFrame, payloads: DataFrame, key: str, usual: Mapping[str, object]
) -> DataFrame:
    """Left-join narrow ``rows`` with a materialized table of wide ``payloads``.

    ``usual`` maps non-key columns to the values that most matched rows have; omitted columns default to null.
    These defaults are added to the payloads as literals, so only the payloads of the exceptions are shuffled.
    """
    defaults = {
        name: F.lit(usual.get(name)).cast(dtype)
        for name, dtype in rows.dtypes
        if name != key
    }
    is_unique_key = F.count("*").over(Window.partitionBy(key)) == 1
    uses_defaults = reduce(
        and_,
        (F.col(name).eqNullSafe(value) for name, value in defaults.items()),
        is_unique_key,
    )
    payloads = payloads.filter(F.isnotnull(key))
    payload_keys = (
        payloads.select(key).distinct().withColumn("_has_payload", F.lit(True))
    )
    # ``_usual`` is null for a payload with no matching row.
    joined = rows.withColumn("_usual", uses_defaults).join(payload_keys, key, "full")
    with concurrent_writers(rows.sparkSession, 2):
        exceptions = materialize(
            joined.filter("(_usual AND _has_payload) IS NOT TRUE"),
            "exceptions",
            "_has_payload",
        )
    filled = {
        name: F.when(F.isnull("_has_payload"), value).otherwise(F.col(name))
        for name, value in defaults.items()
    }
    return (
        left_join_rare_matches(payloads, exceptions.filter("_has_payload"), key)
        .filter("_has_payload IS NULL OR _usual IS NOT NULL")
        .withColumns(filled)
        .unionByName(
            exceptions.filter("_has_payload IS NULL"), allowMissingColumns=True
        )
        .select(key, *defaults, *payloads.drop(key).columns)
    )
