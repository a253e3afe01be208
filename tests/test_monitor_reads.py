"""Test that monitoring avoids redundant log scans. All test data is synthetic."""

from __future__ import annotations

import re

from millrace import schemas
from millrace.jobs.monitoring import monitor_worker
from millrace.operators.log_alerts import find_worker_outages
from millrace.operators.metrics import (
    BACKLOG_SIZE,
    ERRORS_TOTAL,
    compute_service_metrics,
)
from millrace.operators.workers import count_active_workers
from millrace.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    at,
    collect_column,
    make_df,
    make_message,
    collect_records,
    scans_by_table,
)


def test_filters_failures_once_and_counts_correctly_with_nulls_and_duplicates(
    spark, warehouse
):
    attempts = [
        ("m0", "ok", None),
        ("m1", "failed", None),
        ("m2", "failed", "TransformationError"),
    ]
    attempts += [("m3", None, None), (None, "failed", "TimeoutError")]
    rows = [
        {
            "attempt_id": n,
            "msg_id": msg_id,
            "status": status,
            "error_class": error,
            "delivered_at": at(n),
        }
        for n, (msg_id, status, error) in enumerate(attempts)
    ]
    warehouse.attempts.append(
        make_df(spark, rows * 3, f"{schemas.ATTEMPTS}, attempt bigint")
    )
    warehouse.outcomes.append(
        make_df(spark, [{"msg_id": "m0", "outcome": "success"}], schemas.OUTCOMES)
    )
    messages_df = make_df(
        spark, [make_message(n, n) for n in range(5)], schemas.MESSAGES
    )
    with scans_by_table() as scans:
        actual = collect_records(monitor_worker(messages_df, warehouse))

    assert [
        scans[table].count("attempts") for table in ("failures", "points", "metrics")
    ] == [1, 1, 2]
    totals = [
        sum(row["metric_value"] for row in actual if row["metric"] == name)
        for name in (ERRORS_TOTAL, BACKLOG_SIZE)
    ]
    assert totals == [3, 3]
    log_dfs = (
        table.read()
        for table in (warehouse.outcomes, warehouse.attempts, warehouse.worker_events)
    )
    assert_same_rows(
        actual, collect_records(compute_service_metrics(messages_df, *log_dfs))
    )


def test_first_outage_start_is_pushed_down_to_message_scan(spark, capsys):
    worker_events = [
        ("worker-1", "events", at(seconds), delta)
        for seconds, delta in [(0, 1), (20, -1), (100, 1)]
    ]
    rows = [
        make_message(n, seconds)
        for n, seconds in enumerate([5, 29.999999, 30, 30, 104, 105])
    ]
    messages_df = materialize(
        make_df(
            spark, [*rows, make_message(9, 0) | {"arrived_at": None}], schemas.MESSAGES
        ),
        "messages",
    )
    outages_df = find_worker_outages(
        count_active_workers(make_df(spark, worker_events, schemas.WORKER_EVENTS)),
        messages_df,
    )
    outages_df.explain()
    assert re.search(
        r"DataFilters: \[[^\]]*\(arrived_at#\d+ >= ", capsys.readouterr().out
    )
    assert collect_column(outages_df, "messages_arrived") == [3]
