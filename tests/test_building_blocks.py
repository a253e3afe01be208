"""Tests for the general-purpose skew, graph and time series operators."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from millrace.functions.histogram import bucket_quantile, count_buckets
from millrace.operators import skew
from millrace.operators.graph import connected_components, find_roots
from millrace.operators.samples import (
    build_incremental_rollup,
    compute_counter_deltas,
    build_hourly_rollup,
)
from millrace.operators.spans import explode_ticks, compute_trailing_sums
from tests.helpers import START, at, collect_column, make_df, collect_records


@pytest.mark.parametrize("collect_limit", [1, skew.MAX_COLLECTED_KEYS])
def test_hot_keys_are_detected_by_sampling(spark, monkeypatch, collect_limit):
    monkeypatch.setattr(skew, "MAX_COLLECTED_KEYS", collect_limit)
    df = spark.range(90_000).selectExpr("id", "if(id < 60000, id % 2, id) AS key")
    assert sorted(collect_column(skew.hot_keys(df, "key", "id", 10_000), "key")) == [
        0,
        1,
    ]
    assert skew.hot_keys(df, "key", "id", 80_000) is None


@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (11, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, rows, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    skew.materialize_lookup_table(spark.range(rows), "numbers").explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast


def test_high_volume_series_is_pre_aggregated_before_sorting(spark):
    samples = spark.range(40_000).selectExpr(
        *(
            "'jobs_total' AS metric",
            "'w' AS worker",
            "'' AS event_type",
            "'' AS error_type",
            "'' AS le",
        ),
        "timestamp_micros(id DIV 2 * 50) AS scraped_at",
        "double(id DIV 2 % 3000 + 1) AS sample_value",
    )
    assert compute_counter_deltas(samples).count() == 10
    (full_rollup,) = collect_records(build_hourly_rollup(samples))
    assert [
        full_rollup[name] for name in ("samples", "increase", "resets", "latest_value")
    ] == [20_000, 19_999, 6, 2_000]

    previous_rollup = build_hourly_rollup(
        samples.filter("unix_micros(scraped_at) < 450020")
    )
    assert collect_records(
        build_incremental_rollup(
            samples.filter("unix_micros(scraped_at) > 420000"), previous_rollup
        )
    ) == [full_rollup]


def test_running_totals_carry_across_partition_boundaries(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(100).selectExpr("id", "id % 2 AS key")
    totals = skew.with_preceding_aggregate(
        df, "before", F.sum, F.col("id"), keys=["key"], order=["id"]
    )
    assert len(totals.inputFiles()) > 2
    assert collect_column(totals.orderBy("id"), "before") == [
        None,
        None,
        *(sum(range(n % 2, n, 2)) for n in range(2, 100)),
    ]


def test_group_totals_handle_hot_and_null_keys(spark):
    df = spark.range(1_000).selectExpr(
        "id", "CASE WHEN id < 600 THEN 'hot' WHEN id = 999 THEN 'one' END AS key"
    )
    totals = skew.with_group_totals(
        df, "key", "id", {"size": (F.sum, F.lit(1)), "least": (F.min, F.col("id"))}
    )
    actual = {
        tuple(row) for row in totals.groupBy("key", "size", "least").count().collect()
    }
    assert actual == {("hot", 600, 0, 600), (None, 399, 600, 399), ("one", 1, 999, 1)}


def test_percentiles_are_exact(spark):
    rng = random.Random(5)
    values = sorted([0.0] * 400 + [rng.lognormvariate(0, 3) for _ in range(601)])
    df = make_df(spark, [("a", value) for value in values], "key string, value double")
    (actual,) = collect_records(
        skew.compute_exact_percentiles(df, ["key"], "value", (1, 40, 50, 99, 100))
    )
    assert actual == {"key": "a", "rows": 1001} | {
        f"p{p}": values[math.ceil(10.01 * p) - 1] for p in (1, 40, 50, 99, 100)
    }


def test_find_roots_resolves_long_chain(spark):
    edges = spark.range(1, 300).selectExpr("id AS node", "id - 1 AS parent")
    assert {tuple(row) for row in find_roots(edges).collect()} == {
        (n, 0, n) for n in range(1, 300)
    }


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (500, 500),
    ]
    actual = dict(
        connected_components(make_df(spark, edges, "a bigint, b bigint")).collect()
    )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(101, 200), 100
    )


def test_large_value_does_not_affect_precision_of_later_trailing_sums(spark):
    points = make_df(
        spark,
        [(at(0), 1e300), (at(15), 0.1), (at(44.9), 0.2)],
        "at timestamp, value double",
    )
    first_tick = int(START.timestamp()) // 15
    ticks = explode_ticks(compute_trailing_sums(points, [], ["value"], 30))
    assert {row.tick - first_tick: row.value for row in ticks.collect()} == {
        1: 1e300,
        2: 1e300,
        3: 0.1 + 0.2,
        4: 0.2,
    }


@pytest.mark.parametrize(
    ("latencies", "p95"),
    [([0.7] * 90 + [7.0] * 10, 7.5), ([60.0], 10.0), ([0.0], 0.00095), ([], None)],
)
def test_quantiles_are_interpolated_within_their_bucket(spark, latencies, p95):
    df = make_df(spark, [(latency,) for latency in latencies], "latency_s double")
    (actual,) = (
        df.agg(*count_buckets(F.col("latency_s"))).select(bucket_quantile(0.95)).first()
    )
    assert actual == pytest.approx(p95)
