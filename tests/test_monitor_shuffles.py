"""Test that monitoring checks the worker log for duplicates only once. All test data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from millrace.jobs.monitoring import monitor_worker
from millrace.operators.metrics import BACKLOG_SIZE, ERRORS_TOTAL, LATENCY_SECONDS


@pytest.mark.parametrize("copies", [1, 3])
def test_counts_attempts_once_and_shuffles_by_id_only_when_duplicated(
    spark, warehouse, monkeypatch, capsys, copies
):
    attempts_df = spark.range(40).selectExpr(
        "id AS attempt_id",
        "string(id) AS msg_id",
        "1L AS attempt",
        "'events' AS stream_name",
        "'worker-1' AS worker",
        "'a' AS raw_event_type",
        *(
            f"timestamp_seconds(id) AS {name}"
            for name in ("arrived_at", "delivered_at", "finished_at")
        ),
        "0.5D AS latency_s",
        "if(id < 10, 'failed', 'ok') AS status",
        "if(id < 10, 'TimeoutError', NULL) AS error_class",
        "string(NULL) AS error_message",
    )
    for _ in range(copies):
        warehouse.attempts.append(attempts_df)
    successes_df = attempts_df.filter("status = 'ok'").selectExpr(
        "*", "'success' AS outcome", "string(NULL) AS error_type"
    )
    warehouse.outcomes.append(successes_df)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    metric_values = {
        row.metric: row.metric_value
        for row in monitor_worker(attempts_df, warehouse).collect()
    }
    assert [
        metric_values[name]
        for name in (ERRORS_TOTAL, BACKLOG_SIZE, f"{LATENCY_SECONDS}_count")
    ] == [10, 10, 30]
    assert bool(
        re.search(r"Exchange hashpartitioning\(attempt_id", capsys.readouterr().out)
    ) == (copies > 1)
