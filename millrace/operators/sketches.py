"""Low-cost approximate aggregations using compact, mergeable sketches."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.clock import HOUR_S, hour_start, add_seconds, utc_day
from millrace.functions.fields import is_blank, resolve_standard_field
from millrace.functions.json_text import sorted_entries
from millrace.operators.attempts import (
    deduplicate_attempts,
    event_type,
    is_success_with_valid_latency,
)
from millrace.operators.skew import join_materialized
from millrace.settings import DEFAULT_RULES, VOLATILE_FIELDS, EventRules

# HyperLogLog sketches with 2^14 registers: at most 16 kB, with a standard error of 0.8%.
HLL_LG_K = 14

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# A split-block Bloom filter: each fingerprint sets one bit in each 64-bit word of one block.
BLOOM_WORDS = 8
BLOOM_BITS_PER_CLAIM = 16

_MERGE_GROUPS = 256


def distinct_contents(messages: DataFrame) -> DataFrame:
    """Return the message count and approximate distinct content count per stream and day."""
    content_hash = F.xxhash64(sorted_entries("msg_fields", without=VOLATILE_FIELDS))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(content_hash, HLL_LG_K))
    return messages.groupBy(
        "stream_name", utc_day("arrived_at").alias("arrival_day")
    ).agg(
        F.count("*").alias("messages"),
        F.least(estimate, F.count("*")).alias("distinct_contents"),
    )


def build_hourly_id_sketches(
    messages: DataFrame, rules: EventRules = DEFAULT_RULES
) -> DataFrame:
    """Return the hourly count of ``messages`` with an event id and a HyperLogLog ``sketch`` of those ids."""
    event_id = resolve_standard_field(F.col("msg_fields"), "event_id", rules)
    return (
        messages.filter(~is_blank(event_id))
        .groupBy(hour_start("arrived_at").alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg(event_id, HLL_LG_K).alias("sketch"),
        )
    )


def merge_id_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches built from disjoint sets of messages into one row per hour."""
    aggregates = F.sum("messages").alias("messages"), F.hll_union_agg("sketch").alias(
        "sketch"
    )
    return sketches.groupBy("hour_start").agg(*aggregates)


def estimate_rolling_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Return the message count and approximate distinct id count for the 24 hours ending with each input hour."""
    return (
        sketches.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .groupBy(add_seconds("hour_start", F.col("ahead") * HOUR_S).alias("hour_start"))
        .agg(
            F.sum("messages").alias("messages_24h"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_ids_24h"),
            F.min("ahead").alias("ahead"),
        )
        .filter(F.col("ahead") == 0)
        .drop("ahead")
    )


def estimate_latency_quantiles(attempts: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 latency of successful attempts per event type."""
    quantiles = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    estimates = F.percentile_approx(
        "latency_s", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        deduplicate_attempts(
            attempts.filter(is_success_with_valid_latency()), event_type(), "latency_s"
        )
        .groupBy("event_type")
        .agg(
            F.count("*").alias("observations"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_fingerprints(
    messages: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Return fingerprints found in more than ``1 / inverse_support`` of messages, with estimated counts.

    The count error is under 25% of that threshold, so a cutoff at 75% of it keeps every fingerprint
    above the threshold and none below half of it. Each task builds a frequent-items sketch, and the
    sketches are merged in two stages so that no single task receives them all.
    """
    max_items_tracked = F.lit(20 * inverse_support)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        messages.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.count("*").alias("messages"),
            F.call_function(
                "approx_top_k_accumulate", F.col("fingerprint"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy(F.lit("all"))
        .agg(F.sum("messages").alias("messages"), merged_sketch.alias("sketch"))
        .select(
            "messages",
            F.inline(
                F.call_function(
                    "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
                )
            ),
        )
        .filter(F.col("count") >= 0.75 * F.col("messages") / inverse_support)
        .select(
            F.col("item").alias("fingerprint"),
            F.col("count").alias("estimated_messages"),
        )
    )


def _bloom_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("fingerprint"), F.lit(num_blocks))


def _bloom_bits() -> list[Column]:
    fingerprint_hash = F.xxhash64(F.lit("bits"), "fingerprint")
    positions = (
        F.shiftright(fingerprint_hash, 6 * word_index).bitwiseAND(63)
        for word_index in range(BLOOM_WORDS)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
        for position in positions
    ]


def build_bloom_filter(claims: DataFrame) -> DataFrame:
    """Build a Bloom filter of the claims' fingerprints, using two bytes each for a false positive rate of about 0.1%.

    The filter is a table of blocks, so it can be built and probed at any size without being collected
    on one machine. Every row stores the total block count in ``blocks``.
    """
    num_blocks = claims.count() * BLOOM_BITS_PER_CLAIM // (64 * BLOOM_WORDS) + 1
    return (
        claims.groupBy(_bloom_block(num_blocks).alias("block"))
        .agg(F.array(*map(F.bit_or, _bloom_bits())).alias("words"))
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def probe_bloom_filter(messages: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_seen``, which is false only for fingerprints that are definitely not in the filter."""
    first_row = bloom_filter.select("blocks").first()
    num_blocks = first_row["blocks"] if first_row else 1
    keyed_messages = messages.withColumn("block", _bloom_block(num_blocks))
    all_bits_set = reduce(
        and_,
        (
            F.col("words")[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bloom_bits())
        ),
    )
    joined_messages = join_materialized(
        keyed_messages, bloom_filter.select("block", "words"), ["block"], "msg_id"
    )
    return joined_messages.select(
        *messages.columns, all_bits_set.eqNullSafe(True).alias("maybe_seen")
    )
