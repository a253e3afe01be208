"""Compare each exact query with an independent reference implementation on sample and edge-case tables."""

from __future__ import annotations

import json
import math
from functools import cache

import pytest

from millrace.plans import QUERIES
from tests.brute_force import Tables, non_null_fields
from tests.duck import QUERIES_WITH_SQL, run_sql_query
from tests.helpers import assert_same_rows, collect_records

load_tables = cache(Tables)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_sql_query(name, data_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(collect_records(result_df), expected)


def test_published_events_round_trip(spark, data_dir):
    def build_expected_record(row):
        value = (
            row["value"]
            if row["value"] is not None and math.isfinite(row["value"])
            else None
        )
        return {
            "stream_name": "events",
            "event_id": str(row["event_id"]),
            "event_type": row["event_type"],
            "source_timestamp": row["ts"]
            and row["ts"].isoformat(timespec="microseconds") + "+00:00",
            "source": "test-producer",
            "data": non_null_fields(
                {"user_id": row["user_id"], "value": value, "props": row["props"]}
            ),
        }

    actual = collect_records(QUERIES["publish_events"](spark, data_dir))
    assert len({row["msg_id"] for row in actual}) == len(actual)
    parsed = [
        row | {"data": dict(sorted(json.loads(row["data"]).items()))} for row in actual
    ]
    assert_same_rows(
        parsed,
        [build_expected_record(row) for row in load_tables(data_dir).rows("events")],
    )
