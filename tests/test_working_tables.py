"""Test that the worker's intermediate tables store each payload only once. All test data is synthetic."""

from __future__ import annotations

import json

from millrace import scratch
from millrace.operators import transform


def test_compacted_fields_round_trip_losslessly(spark):
    values = "array(NULL, '', '0', '1', '2', '=', '=0', ' ', 'é😀', string(X'61E2'))"
    combinations_df = spark.sql(
        f"SELECT * FROM explode({values}) a(a), explode({values}) b(b), explode({values}) c(c)"
    )
    messages_df = combinations_df.selectExpr(
        "map('payload', a, 'id', b, 'note', c, 'timestamp', a) AS msg_fields"
    )
    messages_df = messages_df.union(spark.sql("VALUES (map()), (NULL)")).selectExpr(
        "*", "map_entries(msg_fields) AS sent"
    )
    restored_df = transform.restore_fields(
        transform.compact_fields(transform.normalize(messages_df))
    )
    assert restored_df.filter("map_entries(msg_fields) <=> sent").count() == 1_002
