"""Tests for deduplication semantics and parity between the standard and distributed hot-key paths."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.operators.dedup import HOT_KEY_THRESHOLD, find_duplicates, flag_duplicates
from millrace.operators.floods import assign_balanced_band, arrival_quantiles
from tests.brute_force import deduplicated, digest, select_fields
from tests.helpers import (
    HOUR,
    assert_same_rows,
    at,
    collect_column,
    make_df,
    make_message,
    collect_records,
)

LOW_HOT_KEY_THRESHOLD = 40


@pytest.fixture(scope="module")
def floods():
    """Generate hot-key messages with steady, bursty, sparse and simultaneous arrivals, mixed with low-volume keys."""
    rng = random.Random(3)
    offsets_by_type = {
        "steady": [rng.uniform(0, 100 * HOUR) for _ in range(2_000)],
        "on_the_minute": [60 * rng.randrange(4_000) for _ in range(2_000)],
        "bursty": [
            rng.choice((0, 23.99, 24, 49, 200)) * HOUR + rng.uniform(0, 90)
            for _ in range(1_000)
        ],
        "sparse": [rng.uniform(0, 5_000 * HOUR) for _ in range(100)],
        "simultaneous": [5] * 300,
    }
    offsets_by_type |= {
        f"rare{n}": [rng.randrange(4) * 12 * HOUR for _ in range(n % 5)]
        for n in range(200)
    }
    arrivals = [
        (event_type, seconds)
        for event_type, offsets in offsets_by_type.items()
        for seconds in offsets
    ]
    rng.shuffle(arrivals)
    return [
        make_message(n, seconds, type=event_type) | {"seq": n % 7}
        for n, (event_type, seconds) in enumerate(arrivals)
    ]


def test_duplicates_do_not_extend_claim_ttl(spark):
    rows = [
        make_message(hours, hours * HOUR, type="a", timestamp=str(hours))
        for hours in (0, 20, 30, 53, 54)
    ]
    actual = collect_records(
        flag_duplicates(make_df(spark, rows, schemas.MESSAGES)).orderBy("seq")
    )
    assert [row["kept_msg_id"] for row in actual] == ["m0", "m0", "m30", "m30", "m54"]
    assert [row["is_duplicate"] for row in actual] == [False, True, False, True, False]


@pytest.mark.parametrize("flood_copies", [LOW_HOT_KEY_THRESHOLD, HOT_KEY_THRESHOLD])
def test_standard_and_hot_key_paths_match_brute_force_for_every_ttl(
    spark, floods, flood_copies
):
    ttls_s, expected = (1, 60, 7_001, 86_400), []
    for ttl_s in ttls_s:
        msg_id_by_claim = {}
        for row in deduplicated(floods, timedelta(seconds=ttl_s)):
            kept_msg_id = msg_id_by_claim.setdefault(
                (row["msg_fields"]["type"], row["expires_at"]), row["msg_id"]
            )
            if row["is_duplicate"]:
                expected.append(
                    select_fields(row, "msg_id", "expires_at")
                    | {"ttl_s": ttl_s, "kept_msg_id": kept_msg_id}
                )
    actual = find_duplicates(
        make_df(spark, floods, schemas.MESSAGES), ttls_s, flood_copies=flood_copies
    )
    assert_same_rows(collect_records(actual), expected)


@pytest.mark.parametrize("span_s", [10, 7 * 86_400])
def test_hot_key_is_balanced_across_bands_regardless_of_time_span(spark, span_s):
    arrivals = spark.range(200_000).selectExpr(
        f"id * {span_s * 5} + 1740787195000000 AS at_us", "86400000000 AS ttl_us"
    )
    hot_key_stats = {
        "milestones": arrivals.agg(arrival_quantiles()).scalar(),
        "estimated_rows": F.lit(200_000),
    }
    band_sizes = collect_column(
        arrivals.withColumns(hot_key_stats).groupBy(assign_balanced_band()).count(),
        "count",
    )
    assert max(band_sizes) < 2_000 and len(band_sizes) < 1_000
