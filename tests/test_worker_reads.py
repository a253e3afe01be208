"""Test that the worker avoids redundant scans of its intermediate tables. All test data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.operators import sparse_joins
from millrace.operators.dedup import find_duplicates, with_duplicates
from millrace.operators.sparse_joins import (
    materialize_with_row_numbers,
    sparse_left_join,
)
from millrace.operators.transform import transform
from millrace.settings import RetryPolicy, Settings
from tests.helpers import (
    HOUR,
    assert_same_rows,
    at,
    collect_column,
    make_df,
    make_message,
    collect_records,
    scans_by_table,
)

NO_BACKOFF = Settings(retry=RetryPolicy(max_backoff_s=0), flat_output=True)


@pytest.mark.parametrize("few_rows", [0, sparse_joins.FEW_ROWS])
@pytest.mark.parametrize("keys", [0, 200, 300])
def test_join_with_flag_matches_standard_join_for_empty_table_and_null_or_duplicate_keys(
    spark, monkeypatch, few_rows, keys
):
    monkeypatch.setattr(sparse_joins, "FEW_ROWS", few_rows)
    left_df = materialize_with_row_numbers(
        spark.range(0, 1_500, 1, 2).selectExpr("id", "nullif(id % 700, 9) AS key"),
        "rows",
    )
    right_df = spark.range(keys).selectExpr("nullif(id % 200 * 3, 6) AS key")
    expected_df = left_df.join(right_df.withColumn("found", F.lit(True)), "key", "left")
    assert_same_rows(
        collect_records(sparse_left_join(left_df, right_df, "key", flag="found")),
        collect_records(expected_df),
    )


@pytest.mark.parametrize(
    ("columns", "claims"),
    [
        (
            ["msg_id", "kept_msg_id", "expires_at"],
            [("m0", at(HOUR)), ("m0", at(HOUR)), ("m2", at(HOUR + 2))],
        ),
        (["msg_id"], [("m0", at(HOUR)), (None, None), (None, None)]),
    ],
)
def test_retained_messages_create_claims_with_or_without_duplicate_metadata(
    spark, columns, claims
):
    messages_df = make_df(
        spark, [make_message(n, n) for n in range(3)], schemas.MESSAGES
    )
    duplicate_rows = [("m1", "m0", at(HOUR)), ("m2", "m0", None)]
    duplicates_df = make_df(
        spark, duplicate_rows, "msg_id string, kept_msg_id string, expires_at timestamp"
    ).select(*columns)
    actual = collect_records(
        with_duplicates(messages_df, duplicates_df, HOUR).orderBy("seq")
    )
    assert [row["is_duplicate"] for row in actual] == [False, True, True]
    assert [(row["kept_msg_id"], row["expires_at"]) for row in actual] == claims


def test_dedup_extracts_hot_key_rows_once_and_retains_duplicates_with_null_timestamps(
    spark,
):
    skewed_df = spark.range(100).selectExpr(
        "string(id) AS msg_id",
        "id AS seq",
        "timestamp_seconds(nullif(id, 7)) AS arrived_at",
        "'flood' AS content",
    )
    messages_df = materialize_with_row_numbers(skewed_df, "messages")
    with scans_by_table() as scans:
        duplicates_df = materialize_with_row_numbers(
            find_duplicates(messages_df, [60], content="content", flood_copies=40),
            "duplicates",
        )
    assert set(range(100)) - set(map(int, collect_column(duplicates_df, "msg_id"))) == {
        0,
        7,
        60,
    }
    assert sum(scans.values(), []).count("messages") == 2
