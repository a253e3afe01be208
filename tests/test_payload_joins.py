"""Test the join that attaches outcomes to payloads without shuffling the payloads. All test data is synthetic."""

from __future__ import annotations

import re

import pytest

from millrace.operators import sparse_joins
from tests.helpers import assert_same_rows, collect_records


@pytest.mark.parametrize("few_rows", [0, sparse_joins.FEW_ROWS])
def test_payload_join_matches_standard_join_for_null_duplicate_and_unmatched_keys(
    spark, monkeypatch, few_rows
):
    monkeypatch.setattr(sparse_joins, "FEW_ROWS", few_rows)
    outcomes_df = spark.range(500).selectExpr(
        "nullif(id % 450, 99) AS key",
        "if(id % 7 = 0, NULL, 'fine') AS state",
        "if(id % 5 = 0, id, NULL) AS error",
    )
    payloads_df = spark.range(330).selectExpr(
        "nullif(id % 300 * 2, 6) AS key", "string(id) AS payload"
    )
    joined_df = sparse_joins.left_join_payloads(
        outcomes_df, payloads_df, "key", usual={"state": "fine"}
    )
    expected_df = outcomes_df.join(payloads_df, "key", "left")
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(collect_records(joined_df), collect_records(expected_df))
