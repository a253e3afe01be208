"""Queries for duplicate detection and the fingerprint claims table used for deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.claims import (
    import_claims,
    release_claims,
    build_claims_bloom_filter,
)
from millrace.jobs.monitoring import sketch_event_ids
from millrace.operators import sketches
from millrace.operators.claims import with_fingerprint
from millrace.operators.dedup import (
    compare_ttls,
    flag_duplicates,
    compute_hourly_store_size,
)
from millrace.operators.resends import group_resends
from millrace.operators.routing import get_accepted_projected, find_repeated_event_ids
from millrace.sources.catalog import read_messages, read_table
from millrace.sources.warehouse import Warehouse


def fingerprint_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message's content hash in the format used by the claims table."""
    return with_fingerprint(read_messages(spark, data_dir)).select(
        "msg_id", "fingerprint"
    )


def dedup_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag messages that duplicate content accepted in the previous 24 hours, and identify the retained copy."""
    flagged = flag_duplicates(read_messages(spark, data_dir))
    return flagged.select("msg_id", "is_duplicate", "kept_msg_id", "expires_at")


def release_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply manual fingerprint releases and return the updated claims table."""
    warehouse = Warehouse.scratch(spark, "release")
    import_claims(read_table(spark, data_dir, "fingerprint_claims"), warehouse)
    return release_claims(
        read_table(spark, data_dir, "fingerprint_releases"), warehouse
    )


def dedup_ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates that each of five candidate TTLs would detect per stream."""
    return compare_ttls(read_messages(spark, data_dir))


def dedup_store_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the claims in the deduplication store at each hour, for capacity planning."""
    return compute_hourly_store_size(flag_duplicates(read_messages(spark, data_dir)))


def escaped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs emitted more than once despite deduplication, with the cause."""
    return find_repeated_event_ids(
        get_accepted_projected(read_messages(spark, data_dir), "event_id")
    )


def resend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to a resend group, linking copies across changed IDs, aliases and payloads."""
    return group_resends(read_messages(spark, data_dir))


def approx_distinct_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of message contents per stream and day."""
    return sketches.distinct_contents(read_table(spark, data_dir, "stream_messages"))


def approx_rolling_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rolling 24-hour count of distinct event IDs at each hour from stored sketches."""
    messages = read_table(spark, data_dir, "stream_messages")
    return sketches.estimate_rolling_distinct_ids(
        sketch_event_ids(messages, Warehouse.scratch(spark, "sketches"))
    )


def approx_hot_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprints that account for more than 0.1% of all messages, with estimated counts."""
    return sketches.find_frequent_fingerprints(
        with_fingerprint(read_messages(spark, data_dir))
    )


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a stored Bloom filter to check whether each message's fingerprint may be in the claims table."""
    claims = read_table(spark, data_dir, "fingerprint_claims")
    bloom_filter = build_claims_bloom_filter(claims, Warehouse.scratch(spark, "bloom"))
    return sketches.probe_bloom_filter(
        fingerprint_events(spark, data_dir), bloom_filter
    )
