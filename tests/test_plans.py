"""Test each query's physical plan and its result on empty input."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from millrace.operators import skew, spans
from millrace.plans import QUERIES
from tests.helpers import assert_same_rows, collect_records

ROW_WISE_QUERIES = [
    "normalize_fields",
    "transform_events",
    "flatten_output",
    "fingerprint_events",
    "dlq_decode",
]
REPORT_QUERIES = [
    "source_quality_report",
    "payload_schema_profile",
    "category_priority_volume",
    "export_worker_metrics",
]


@pytest.fixture
def explained(spark, monkeypatch, capsys):
    """Provide a query runner that returns the result and the plans for it and every intermediate table written."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def run_query(name, data_dir):
        capsys.readouterr()
        result_df = QUERIES[name](spark, data_dir)
        result_df.explain("formatted")
        return result_df, capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return run_query


@pytest.fixture
def plan_of(explained, awkward_dir):
    return lambda name: explained(name, awkward_dir)[1]


@pytest.fixture
def forbid_broadcasts(spark, monkeypatch):
    def disable_broadcast_joins():
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    yield disable_broadcast_joins
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input_and_avoids_cross_joins_and_python_udfs(
    explained, empty_dir, name
):
    result_df, plans = explained(name, empty_dir)
    assert not any(
        operator in plans for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )
    assert len(result_df.collect()) == (3 if name == "export_worker_metrics" else 0)


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_do_not_shuffle(explained, data_root, name):
    assert "Exchange" not in explained(name, str(data_root / "sf0.1"))[1]


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_reports_read_payloads_once_and_never_shuffle_them(
    plan_of, forbid_broadcasts, name
):
    forbid_broadcasts()
    plans = plan_of(name)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plans)
    assert shuffle_inputs and not re.search(
        r"\b(msg_fields|data)#", "".join(shuffle_inputs)
    )
    assert len(re.findall("ReadSchema: .*msg_fields", plans)) == 1


@pytest.mark.parametrize(
    "name", ["infer_missing_types", "approx_seen_before", "resend_groups"]
)
def test_salted_joins_match_broadcast_joins(
    spark, awkward_dir, explained, forbid_broadcasts, name
):
    expected = collect_records(QUERIES[name](spark, awkward_dir))
    forbid_broadcasts()
    result_df, plans = explained(name, awkward_dir)
    assert "_salt" in plans and "BroadcastExchange" not in plans
    assert_same_rows(collect_records(result_df), expected)


@pytest.mark.parametrize(
    "name", ["pending_events", "backlog_size", "delivery_audit", "alert_no_workers"]
)
def test_reconciliation_never_reads_payloads(plan_of, name):
    assert "msg_fields" not in plan_of(name)


def test_per_message_attempt_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of("retry_decisions")


def test_trailing_windows_add_partitions_to_bound_task_size(
    explained, sample_dir, monkeypatch
):
    def run_query(points_per_task):
        monkeypatch.setattr(spans, "MAX_POINTS_PER_TASK", points_per_task)
        result_df, plans = explained("alert_latency_p95", sample_dir)
        return collect_records(result_df), int(
            re.search(r"hashpartitioning\(.*block#\w+, (\d+)\)", plans)[1]
        )

    (expected, baseline_partitions), (actual, scaled_partitions) = run_query(
        2_000
    ), run_query(500)
    assert scaled_partitions >= 3 * baseline_partitions
    assert_same_rows(actual, expected)


def test_metric_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(metric,event_processing_latency_seconds_bucket)" in plan_of(
        "histogram_p95"
    )
