"""Shared helpers for document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches the type of a key read back from storage. Joining keys that differ only in nullability adds a shuffle.
KEY_TYPE = "struct<id bigint, variant bigint>"

_MAX_ID = 2**63 - 1


def sanitize_utf8(col_name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def text_or_empty(col_name: str = "text") -> Column:
    """Apply ``sanitize_utf8`` to a column and replace nulls with the empty string."""
    return F.coalesce(sanitize_utf8(col_name), F.lit(""))


def document_key() -> Column:
    """Return a non-null ``(id, variant)`` key that identifies and orders documents despite null or duplicate ids.

    Null ids sort last. Different texts with the same id are distinguished by their checksum, and rows with
    the same id and text are treated as one document.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("id"),
        F.coalesce(F.crc32(F.col("text").cast("string")), F.lit(0)).alias("variant"),
    ).cast(KEY_TYPE)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def uniform(*columns: Column | str) -> Column:
    """Return a deterministic pseudo-random number between 0 and 1, derived from the hash of ``columns``."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
