"""Test that sparse joins, which avoid shuffling payloads, return the same rows as standard joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace.operators import sparse_joins
from millrace.operators.sparse_joins import (
    materialize_with_row_numbers,
    split_by_match,
    sparse_left_join,
    anti_join,
)
from millrace.plans import QUERIES
from tests.brute_force import EXPECTED, Tables
from tests.helpers import assert_same_rows, collect_records


@pytest.fixture
def splits(monkeypatch):
    """Force bitmap joins even for small tables, and record the left-side columns of each such join."""
    recorded_columns = []
    original_split = sparse_joins._split_by_bits

    def record_and_split(df, *args):
        recorded_columns.append(set(df.columns))
        return original_split(df, *args)

    monkeypatch.setattr(sparse_joins, "FEW_ROWS", 0)
    monkeypatch.setattr(sparse_joins, "_split_by_bits", record_and_split)
    return recorded_columns


def run_and_check_query(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_same_rows(collect_records(result_df), list(EXPECTED[name](Tables(data_dir))))
    return result_df


@pytest.mark.parametrize("few_rows", [0, sparse_joins.FEW_ROWS])
def test_sparse_joins_match_standard_joins_for_null_and_duplicate_keys(
    spark, monkeypatch, few_rows
):
    monkeypatch.setattr(sparse_joins, "FEW_ROWS", few_rows)
    left_df = materialize_with_row_numbers(
        spark.range(0, 1_500, 1, 2).selectExpr("id", "nullif(id % 700, 9) AS key"),
        "rows",
    )
    right_df = spark.range(300).selectExpr(
        "nullif(id % 200 * 3, 6) AS key", "id AS value"
    )
    assert_same_rows(
        collect_records(sparse_left_join(left_df, right_df, "key")),
        collect_records(left_df.join(right_df, "key", "left")),
    )
    assert_same_rows(
        collect_records(anti_join(left_df, right_df, "key")),
        collect_records(left_df.join(right_df, "key", "left_anti")),
    )
    expected_df = left_df.filter(F.col("id") > 99).join(right_df, "key", "left_semi")
    matched_df, unmatched_df = split_by_match(left_df, right_df, "key", "id > 99")
    assert_same_rows(collect_records(matched_df), collect_records(expected_df))
    assert_same_rows(
        collect_records(unmatched_df),
        collect_records(left_df.join(expected_df, "id", "left_anti")),
    )


def test_batch_delivery_uses_bitmap_joins_for_duplicates_and_rejections(
    spark, awkward_dir, splits
):
    run_and_check_query(spark, awkward_dir, "deliver_with_retries")
    assert {"attempt" in columns for columns in splits} == {False, True}


def test_daily_increments_use_bitmap_join_for_deduplication(spark, awkward_dir, splits):
    run_and_check_query(spark, awkward_dir, "process_daily_increments")
    assert any("data" in columns for columns in splits)
