"""Content-based deduplication with a TTL.

The first message with a given content key is kept and *claims* that key until the TTL expires. Messages
that arrive in the meantime are duplicates and do not extend the claim; the first one after expiry is kept.
With a 24-hour TTL, arrivals at 0, 20, 30, 53 and 54 hours keep 0, 30 and 54, which neither
``dropDuplicates`` nor a ``lag`` comparison with the previous row reproduces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import HOUR_S, MICROS, period_number, add_seconds
from millrace.functions.fingerprint import content_key
from millrace.operators.floods import (
    assign_balanced_band,
    find_hot_key_duplicates,
    arrival_quantiles,
)
from millrace.operators.skew import hot_keys, materialize_lookup_table
from millrace.operators.sparse_joins import sparse_left_join, anti_join
from millrace.scratch import materialize
from millrace.settings import DEDUP_TTL_S

# A content key with more rows than this is a hot key, and is spread across many tasks.
HOT_KEY_THRESHOLD = 20_000

SWEEP_TTLS_S = (60, 3_600, 21_600, 86_400, 259_200)

# Prepend any stored claim to the key's sorted messages, as a synthetic message with a null id.
_PREPEND_STORED_CLAIM_SQL = """
    if(held_us IS NULL, copies, array_prepend(copies, named_struct(
        'at_us', held_us - ttl_us, 'seq', 0L, 'msg_id', string(NULL), 'carried', copies[0].carried
    )))
"""

# Keep the first message, then each one that arrives at least one TTL after the last kept message.
_KEPT_INDEXES_SQL = """
    aggregate(sequence(1, size(copies) - 1), array(0), (kept, i) ->
        if(copies[i].at_us >= copies[element_at(kept, -1)].at_us + ttl_us, kept || array(i), kept))
"""

# Emit one row per kept message, with the duplicates between it and the next kept message.
_EXPLODE_CLAIMS_SQL = """
    inline(transform(kept, (i, n) -> named_struct(
        'kept_msg_id', copies[i].msg_id,
        'expires_us', copies[i].at_us + ttl_us,
        'duplicates', slice(copies, i + 2, coalesce(get(kept, n + 1), size(copies)) - i - 1)
    )))
"""


def _find_regular_duplicates(
    messages: DataFrame, stored_claims: DataFrame | None, exploded_ttl: Column
) -> DataFrame:
    """Find duplicates by folding over the sorted messages of each key that repeats or has a stored claim."""
    rows = messages.selectExpr(
        "content",
        "struct(at_us, seq, msg_id, carried) AS copy",
        "bigint(NULL) AS held_us",
    )
    if stored_claims is not None:
        rows = rows.unionByName(stored_claims, allowMissingColumns=True)
    return (
        rows.selectExpr("*", "count(*) OVER (PARTITION BY content) > 1 AS recurs")
        .filter("recurs")
        .groupBy("content")
        .agg(
            F.expr("sort_array(collect_list(copy)) AS copies"),
            F.expr("max(held_us) AS held_us"),
        )
        .filter("size(copies) > 0")
        .withColumn("ttl_us", exploded_ttl)
        .selectExpr("ttl_us", f"{_PREPEND_STORED_CLAIM_SQL} AS copies")
        .selectExpr("*", f"{_KEPT_INDEXES_SQL} AS kept")
        .selectExpr("ttl_us", _EXPLODE_CLAIMS_SQL)
        .selectExpr("ttl_us", "kept_msg_id", "expires_us", "inline(duplicates)")
    )


def _find_skewed_duplicates(
    messages: DataFrame,
    hot_key_stats: DataFrame,
    stored_claims: DataFrame | None,
    exploded_ttl: Column,
) -> DataFrame:
    """Find duplicates for hot keys. Their rows are read several times, so they are banded once and materialized."""
    hot_rows = messages.withColumn("ttl_us", exploded_ttl).withColumn(
        "band", assign_balanced_band()
    )
    hot_rows = hot_rows.drop("milestones", "estimated_rows", "floods")
    if stored_claims is None:
        return find_hot_key_duplicates(materialize(hot_rows, "flooded"))
    claims = stored_claims.join(
        hot_key_stats, "content", "left_semi"
    ).withColumnRenamed("held_us", "expires_us")
    hot_rows = materialize(
        hot_rows.join(
            materialize_lookup_table(claims, "held-floods"), "content", "left"
        ),
        "flooded",
    )
    has_active_claim = (F.col("at_us") < F.col("expires_us")).eqNullSafe(True)
    unclaimed = hot_rows.filter(~has_active_claim).drop("expires_us")
    return find_hot_key_duplicates(unclaimed).unionByName(
        hot_rows.filter(has_active_claim), allowMissingColumns=True
    )


def find_duplicates(
    messages: DataFrame,
    ttls_s: Sequence[int],
    *,
    content: str | None = None,
    claims: DataFrame | None = None,
    carry: str | None = None,
    flood_copies: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return one row per TTL and duplicate: ``ttl_s``, ``msg_id``, ``kept_msg_id``, ``expires_at``.

    ``content`` names a stored column to use as the deduplication key; if omitted, the raw fields are
    hashed once. ``claims`` holds earlier claims whose ``fingerprint`` is matched against that column;
    their duplicates have a null ``kept_msg_id``. ``carry`` names an extra column to pass through.

    Payloads are never shuffled. Only keys with few rows are collected in a single task. Hot keys, those
    above ``flood_copies`` rows, are detected up front and use a distributed algorithm with the same result.
    """
    keyed = messages.select(
        content or content_key(),
        F.unix_micros("arrived_at"),
        "seq",
        "msg_id",
        carry or F.lit(False),
    ).toDF("content", "at_us", "seq", "msg_id", "carried")
    stored_claims = None
    if claims is not None:
        stored_claims = claims.selectExpr(
            "fingerprint AS content", "unix_micros(expires_at) AS held_us"
        )
    exploded_ttl = F.explode(
        F.lit([ttl_s * MICROS for ttl_s in ttls_s]).cast("array<bigint>")
    )
    hot_key_stats = hot_keys(
        keyed, "content", "msg_id", flood_copies, arrival_quantiles()
    )
    if hot_key_stats is None:
        duplicates = _find_regular_duplicates(keyed, stored_claims, exploded_ttl)
    else:
        if content is None:
            keyed = materialize(keyed, "copies")
        keyed = keyed.join(hot_key_stats, "content", "left").withColumn(
            "floods", F.isnotnull("estimated_rows")
        )
        regular = _find_regular_duplicates(
            keyed.filter("NOT floods"), stored_claims, exploded_ttl
        )
        skewed = _find_skewed_duplicates(
            keyed.filter("floods"), hot_key_stats, stored_claims, exploded_ttl
        )
        duplicates = regular.unionByName(skewed.select(*regular.columns))
    return duplicates.selectExpr(
        f"ttl_us DIV {MICROS} AS ttl_s",
        "msg_id",
        "kept_msg_id",
        "timestamp_micros(expires_us) AS expires_at",
        *([f"carried AS {carry}"] if carry else []),
    )


def drop_duplicates(messages: DataFrame, ttl_s: int = DEDUP_TTL_S) -> DataFrame:
    """Deduplicate messages by content within the TTL.

    Messages with the same content key share their type and data, so filters on those can be applied first.
    """
    return anti_join(messages, find_duplicates(messages, [ttl_s]), "msg_id")


def with_duplicates(
    messages: DataFrame, duplicates: DataFrame, ttl_s: int
) -> DataFrame:
    """Add ``is_duplicate``, plus the ``kept_msg_id`` and ``expires_at`` of the claim each message matched or created.

    If ``duplicates`` has only ids, their claim columns are left null, which avoids a join for numbered messages.
    """
    # Because the flag is a literal, Spark can skip the duplicates join when a query reads only kept messages.
    flagged = sparse_left_join(
        messages.drop("is_duplicate"),
        duplicates.drop("ttl_s"),
        "msg_id",
        flag="is_duplicate",
    )
    new_claim = {
        "kept_msg_id": F.col("msg_id"),
        "expires_at": add_seconds("arrived_at", ttl_s),
    }
    matched_claim = {name: F.col(name) for name in duplicates.columns}
    is_new = F.isnull(matched_claim.get("expires_at", "is_duplicate"))
    claim_cols = {
        name: F.when(is_new, value).otherwise(matched_claim.get(name))
        for name, value in new_claim.items()
    }
    return flagged.withColumns(
        claim_cols | {"is_duplicate": F.isnotnull("is_duplicate")}
    )


def flag_duplicates(messages: DataFrame, ttl_s: int = DEDUP_TTL_S) -> DataFrame:
    """Apply ``with_duplicates`` to a full message history, assuming no prior claims."""
    return with_duplicates(messages, find_duplicates(messages, [ttl_s]), ttl_s)


def compare_ttls(
    messages: DataFrame, ttls_s: Sequence[int] = SWEEP_TTLS_S
) -> DataFrame:
    """Count the messages that would be kept and dropped per TTL and stream, sharing one shuffle across TTLs."""
    duplicate_counts = (
        find_duplicates(messages, ttls_s, carry="stream_name")
        .groupBy("ttl_s", "stream_name")
        .agg(F.count("*").alias("duplicates"))
    )
    num_duplicates = F.coalesce("duplicates", F.lit(0))
    return (
        messages.groupBy("stream_name")
        .agg(F.count("*").alias("messages"))
        .withColumn("ttl_s", F.explode(F.lit(list(ttls_s)).cast("array<bigint>")))
        .join(duplicate_counts, ["ttl_s", "stream_name"], "left")
        .select(
            "ttl_s",
            "stream_name",
            (F.col("messages") - num_duplicates).alias("kept"),
            num_duplicates.alias("duplicates"),
            (num_duplicates / F.col("messages")).alias("duplicate_share"),
        )
    )


def compute_hourly_store_size(flagged: DataFrame) -> DataFrame:
    """Count the claims created, expired and still active at the end of each hour in which any start or expire.

    Claims are pre-aggregated by start and expiry hour. Exploding this small aggregate over the
    hours in between avoids a running total over the whole history.
    """
    hour = F.col("hour")
    start_hour = F.col("begins")
    expiry_hour = F.col("ends")

    def sum_claims_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("claims")).otherwise(0))

    return (
        flagged.filter(~F.col("is_duplicate"))
        .groupBy(
            period_number("arrived_at", HOUR_S).alias("begins"),
            period_number("expires_at", HOUR_S).alias("ends"),
        )
        .agg(F.count("*").alias("claims"))
        .withColumn("hour", F.explode(F.sequence(start_hour, expiry_hour)))
        .groupBy(F.timestamp_seconds(hour * HOUR_S).alias("hour_start"))
        .agg(
            sum_claims_if(hour == start_hour).alias("claimed"),
            sum_claims_if(hour == expiry_hour).alias("expired"),
            sum_claims_if(hour < expiry_hour).alias("live_at_end"),
        )
        .filter(F.col("claimed") + F.col("expired") > 0)
    )
