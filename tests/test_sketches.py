"""Compare sketch estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.jobs.claims import build_claims_bloom_filter
from millrace.operators.sketches import find_frequent_fingerprints, probe_bloom_filter
from millrace.plans import duplicates, metrics
from tests.brute_force import Tables, digest, group_by
from tests.helpers import collect_records


def close_to(expected):
    return pytest.approx(expected, rel=0.05, abs=2)


def test_distinct_content_estimates_are_within_tolerance(spark, data_dir):
    daily_events = group_by(
        Tables(data_dir).events,
        lambda row: (row["stream_name"], row["arrived_at"].date()),
    )
    for row in collect_records(duplicates.approx_distinct_contents(spark, data_dir)):
        messages = daily_events.pop((row["stream_name"], row["arrival_day"]))
        assert 1 <= row["distinct_contents"] <= row["messages"] == len(messages)
        assert row["distinct_contents"] == close_to(
            len({digest(m["msg_fields"]) for m in messages})
        )
    assert not daily_events


def test_rolling_distinct_event_id_estimates_are_within_tolerance(spark, data_dir):
    events_with_id = [row for row in Tables(data_dir).events if row["event_id"]]
    hourly_events = group_by(
        events_with_id,
        lambda row: row["arrived_at"].replace(minute=0, second=0, microsecond=0),
    )
    actual = collect_records(duplicates.approx_rolling_event_ids(spark, data_dir))
    assert sorted(row["hour_start"] for row in actual) == sorted(hourly_events)
    for row in actual:
        ids = [
            m["event_id"]
            for lag in range(24)
            for m in hourly_events[row["hour_start"] - timedelta(hours=lag)]
        ]
        assert (row["messages_24h"], row["distinct_ids_24h"]) == (
            len(ids),
            close_to(len(set(ids))),
        )


def test_latency_quantiles_are_within_rank_tolerance(spark, data_dir):
    attempts = [
        row for history in Tables(data_dir).histories.values() for row in history
    ]
    successes = [
        row
        for row in attempts
        if row["status"] == "ok" and row["latency_s"] is not None
    ]
    valid_attempts = [row for row in successes if 0 <= row["latency_s"] < float("inf")]
    by_type = group_by(
        valid_attempts,
        lambda row: (
            "unknown" if row["raw_event_type"] is None else row["raw_event_type"]
        ),
    )
    for row in collect_records(metrics.approx_latency_quantiles(spark, data_dir)):
        latencies = sorted(
            attempt["latency_s"] for attempt in by_type.pop(row["event_type"])
        )
        count = len(latencies)
        tolerance = len(latencies) / 200 + 1
        assert row["observations"] == count
        for name, quantile in (("p50_s", 0.5), ("p95_s", 0.95), ("p99_s", 0.99)):
            min_rank = bisect_left(latencies, row[name]) + 1
            max_rank = bisect_right(latencies, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not by_type


def assert_finds_frequent(result_df, exact_counts):
    estimates = dict(result_df.collect())
    total = exact_counts.total()
    assert {key for key, count in exact_counts.items() if count > total / 1000} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact_counts[key] >= total / 2000 >= abs(estimate - exact_counts[key])


def test_finds_frequent_fingerprints(spark, data_dir):
    exact_counts = Counter(
        digest(row["msg_fields"]) for row in Tables(data_dir).rows("stream_messages")
    )
    assert_finds_frequent(duplicates.approx_hot_contents(spark, data_dir), exact_counts)


def test_finds_frequent_fingerprints_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "string(if(id % 2 = 0, floor(sqrt(id)), -id)) AS fingerprint"
    )
    exact_counts = Counter(
        str(int(n**0.5) if n % 2 == 0 else -n) for n in range(400_000)
    )
    assert_finds_frequent(find_frequent_fingerprints(df), exact_counts)


def test_seen_before_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    claimed = {
        row["fingerprint"] for row in Tables(data_dir).rows("fingerprint_claims")
    }
    actual = collect_records(duplicates.approx_seen_before(spark, data_dir))
    seen = {row["fingerprint"] for row in actual if row["maybe_seen"]}
    unseen = {row["fingerprint"] for row in actual if row["maybe_seen"] is False}
    assert len(actual) == len(Tables(data_dir).rows("stream_messages"))
    assert not unseen & (claimed | seen)
    assert len(seen - claimed) <= 0.01 * len(unseen) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, warehouse):
    df = spark.range(200_000).select(
        "id", F.sha2(F.col("id").cast("string"), 256).alias("fingerprint")
    )
    bloom = build_claims_bloom_filter(df.filter("id < 100000"), warehouse)
    hit_rates_df = (
        probe_bloom_filter(df, bloom)
        .groupBy(F.expr("id < 100000"))
        .agg(F.expr("avg(int(maybe_seen))"))
    )
    assert dict(hit_rates_df.collect()) == {
        True: 1.0,
        False: pytest.approx(0.001, abs=0.002),
    }
    assert (
        sum(path.stat().st_size for path in Path(warehouse.root.uri).rglob("*.parquet"))
        < 3 * 100_000
    )
