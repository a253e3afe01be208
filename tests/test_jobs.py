"""Tests for batch job idempotency and recovery from interrupted runs."""

from __future__ import annotations

import json
import os
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.jobs import monitoring
from millrace.jobs.backfill import backfill, backfill_messages
from millrace.jobs.claims import import_claims, release_claims
from millrace.jobs.daily import process_new_days
from millrace.jobs.dead_letters import (
    dead_letter_permanent_failures,
    dead_letter_invalid,
)
from millrace.jobs.ingest import QUARANTINE, ingest_files
from millrace.jobs.parking import park
from millrace.jobs.payloads import current_orders, merge_orders, split_payloads
from millrace.jobs.publish import publish
from millrace.jobs.recovery import recover
from millrace.jobs.trim import trim
from millrace.operators.dead_letters import get_pending_entries
from millrace.operators.payloads import extract_order_changes
from millrace.operators.sketches import estimate_rolling_distinct_ids
from millrace.operators.transform import transform
from millrace.sources.catalog import read_table
from millrace.sources.warehouse import Warehouse
from tests.brute_force import digest
from tests.duck import run_sql_query
from tests.helpers import (
    HOUR,
    assert_same_rows,
    at,
    collect_column,
    make_df,
    make_message,
    collect_records,
    stopped_before_writing,
)

HISTORY = [
    make_message(1, 20 * HOUR, type="order"),
    make_message(2, 21 * HOUR, data="typeless"),
    make_message(3, 30 * HOUR, type="order"),
    make_message(4, 31 * HOUR, type="ping"),
    make_message(5, 44 * HOUR, type="order"),
]
OUTCOMES = ["success", "dead_lettered", "duplicate", "filtered", "success"]


@pytest.fixture
def messages(spark):
    return make_df(spark, HISTORY, schemas.MESSAGES)


def make_attempts_df(spark, **statuses):
    pairs = [
        (msg_id, status) for msg_id, history in statuses.items() for status in history
    ]
    rows = [
        {
            "attempt_id": n,
            "msg_id": msg_id,
            "worker": "w",
            "delivered_at": at(n),
            "status": status,
        }
        for n, (msg_id, status) in enumerate(pairs)
    ]
    return make_df(spark, rows, schemas.ATTEMPTS)


def read_sorted_ids(table, column_name="msg_id"):
    return sorted(collect_column(table.read(), column_name))


def assert_history_is_processed_once(warehouse):
    assert (
        collect_column(warehouse.outcomes.read().orderBy("msg_id"), "outcome")
        == OUTCOMES
    )
    assert read_sorted_ids(warehouse.processed) == ["m1", "m5"]
    assert read_sorted_ids(warehouse.dead_letters, "original_id") == ["m2"]


def test_backfill_resumes_interrupted_run_and_is_idempotent(spark, warehouse, messages):
    warehouse.messages.append(messages)
    paths = warehouse.messages.folder.uri, warehouse.root.uri
    with stopped_before_writing("dead_letters"):
        backfill(spark, *paths)
    assert warehouse.outcomes.read().isEmpty()
    backfill(spark, *paths)
    backfill(spark, *paths)
    assert_history_is_processed_once(warehouse)


def test_backfill_rejects_invalid_schema_before_writing(
    spark, warehouse, messages, tmp_path
):
    path = str(tmp_path / "wrong")
    messages.selectExpr(
        "msg_id", "string(seq) AS seq", "arrived_at", "msg_fields"
    ).write.parquet(path)
    with pytest.raises(
        schemas.SchemaError, match="seq should be bigint.*stream_name .* missing"
    ):
        backfill(spark, path, warehouse.root.uri)
    assert not warehouse.root.exists()


@pytest.mark.parametrize("table", ["claims", "daily_runs"])
def test_daily_runs_carry_claims_forward_and_resume_interrupted_day(
    warehouse, messages, table
):
    assert collect_column(
        process_new_days(messages, warehouse, before=date(2025, 3, 2)), "messages"
    ) == [2]
    with stopped_before_writing(table):
        process_new_days(messages, warehouse)
    process_new_days(messages, warehouse)
    daily_runs = collect_records(
        process_new_days(messages, warehouse).orderBy("arrival_day")
    )
    assert [
        (run["messages"], run["duplicates"], run["claims_kept"]) for run in daily_runs
    ] == [(2, 0, 2), (3, 1, 2)]
    assert_history_is_processed_once(warehouse)


def test_ingest_quarantines_bad_lines_and_loads_each_file_once(warehouse, tmp_path):
    # The second and fourth lines are intentionally malformed.
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.jsonl").write_text(
        '{"type": "a", "data": {"n": 1.50}}\n{"type":\n\n[1]\n'
    )
    with stopped_before_writing("intake_receipts"):
        ingest_files(str(input_dir), warehouse)
    assert ingest_files(str(input_dir), warehouse).count() == 4
    (input_dir / "b.jsonl").write_text('{"type": "b"}\n')
    assert ingest_files(str(input_dir), warehouse).count() == 1
    loaded = collect_column(warehouse.messages.read().orderBy("msg_id"), "msg_fields")
    assert loaded == [{"type": "a", "data": '{"n":1.50}'}, {"type": "b"}]
    quarantined_df = warehouse.append_table("quarantined_lines", QUARANTINE).read()
    assert sorted(
        quarantined_df.select("line_id", "line_text", "reason").collect()
    ) == [
        (2, '{"type":', "not valid JSON"),
        (4, "[1]", "not a JSON object"),
    ]


def test_daily_run_processes_late_arriving_file(warehouse, messages, tmp_path):
    process_new_days(messages, warehouse)
    old_file = tmp_path / "old.jsonl"
    old_file.write_text('{"type": "late"}\n')
    os.utime(old_file, (at(0).timestamp(),) * 2)
    ingest_files(str(old_file), warehouse)
    process_new_days(warehouse.messages.read(), warehouse)
    assert "late" in collect_column(warehouse.processed.read(), "event_type")


def test_publish_appends_after_existing_messages(spark, warehouse, messages):
    warehouse.messages.append(messages)
    events = make_df(
        spark,
        [(1, "a", at(0), 2)] * 3,
        "event_id bigint, event_type string, ts timestamp, n bigint",
    )
    first_seqs, second_seqs = (
        collect_column(publish(events, warehouse, stream), "seq")
        for stream in ("events", "side")
    )
    assert 5 < min(first_seqs) <= max(first_seqs) < min(second_seqs)
    assert len(set(read_sorted_ids(warehouse.messages))) == 11


def test_recovery_processes_each_abandoned_message_once(spark, warehouse, messages):
    attempts = make_attempts_df(
        spark, m1=[None], m2=["failed"], m3=[None], m5=["ok"], gone=[None]
    )
    with stopped_before_writing("outcomes"):
        recover(messages, attempts, warehouse)
    assert (
        collect_column(
            recover(messages, attempts, warehouse).orderBy("msg_id"), "outcome"
        )
        == OUTCOMES[:3]
    )
    assert recover(messages, attempts, warehouse).isEmpty()
    assert (
        read_sorted_ids(warehouse.processed),
        read_sorted_ids(warehouse.dead_letters, "original_id"),
    ) == (["m1"], ["m2"])


def test_dead_letters_are_enqueued_once_and_outcomes_recorded(
    spark, warehouse, messages
):
    attempts = make_attempts_df(
        spark, m1=["failed"] * 3, m2=["failed"] * 3, m3=["failed", "ok"]
    )
    assert collect_column(dead_letter_invalid(messages, warehouse), "original_id") == [
        "m2"
    ]
    assert dead_letter_invalid(messages, warehouse).isEmpty()
    with stopped_before_writing("outcomes"):
        dead_letter_permanent_failures(attempts, messages, warehouse)
    assert dead_letter_permanent_failures(attempts, messages, warehouse).isEmpty()
    assert (
        read_sorted_ids(warehouse.dead_letters, "original_id")
        == read_sorted_ids(warehouse.outcomes)
        == ["m1", "m2"]
    )


def test_release_claims_is_idempotent(spark, warehouse):
    import_claims(
        make_df(
            spark,
            [(fingerprint, at(5), at(9)) for fingerprint in "abc"],
            schemas.CLAIMS,
        ),
        warehouse,
    )
    releases = make_df(
        spark, [("a", at(5)), ("b", at(4)), ("C", at(6))], schemas.RELEASES
    )
    for _ in range(2):
        assert sorted(
            collect_column(release_claims(releases, warehouse), "fingerprint")
        ) == ["b", "c"]


@pytest.mark.parametrize("table", ["dead_letters", "outcomes"])
def test_interrupted_park_enqueues_once_and_excludes_message_from_output(
    spark, warehouse, messages, table
):
    requests = make_df(
        spark,
        [(1, "m5", "later", at(1)), (2, "m5", "first", at(0))],
        schemas.PARK_REQUESTS,
    )
    with stopped_before_writing(table):
        park(requests, messages, warehouse)
    assert warehouse.outcomes.read().isEmpty()
    first, second = (
        collect_records(park(requests, messages, warehouse).orderBy("request_id"))
        for _ in range(2)
    )
    assert first == second and [row["status"] for row in first] == [
        "already_dead_lettered",
        "parked",
    ]
    assert (
        read_sorted_ids(warehouse.dead_letters, "error_message"),
        read_sorted_ids(warehouse.outcomes),
    ) == (["first"], ["m5"])
    backfill_messages(messages, warehouse)
    assert read_sorted_ids(warehouse.processed) == ["m1"]


def test_resumed_trim_leaves_each_message_in_exactly_one_table(
    spark, warehouse, messages
):
    warehouse.messages.append(messages)
    attempts = make_attempts_df(spark, m1=["ok"], m2=["failed"] * 3, m4=["ok"])
    with stopped_before_writing("trimmed_messages"):
        trim(attempts, warehouse)
    trim(attempts, warehouse)
    assert (
        read_sorted_ids(warehouse.archive),
        read_sorted_ids(warehouse.messages),
    ) == (["m1", "m2"], ["m3", "m4", "m5"])
    assert (
        collect_column(
            backfill_messages(warehouse.messages.read(), warehouse).orderBy("msg_id"),
            "outcome",
        )
        == OUTCOMES[2:]
    )

    trim(make_attempts_df(spark, m3=["ok"], m4=["ok"], m5=["ok"]), warehouse)
    assert (
        read_sorted_ids(warehouse.archive),
        read_sorted_ids(warehouse.messages),
    ) == (["m1", "m2", "m3", "m4", "m5"], [])
    publish(
        make_df(
            spark,
            [(1, "a", at(0), 2)],
            "event_id bigint, event_type string, ts timestamp, n bigint",
        ),
        warehouse,
    )
    (seq,) = read_sorted_ids(warehouse.messages, "seq")
    assert seq > 5 and len(warehouse.messages.superseded()) == 2


@pytest.fixture
def order_events(spark):
    payloads = [
        ("order_updated", '{"order_id": "o1", "status": "paid"}'),
        ("order_created", '{"order_id": "o1", "amount": 2.5, "items": 3}'),
        ("order_updated", '{"order_id": "o1", "status": 7}'),
    ]
    rows = [
        make_message(n, n, type=event_type, data=data)
        for n, (event_type, data) in enumerate(payloads)
    ]
    return transform(make_df(spark, rows, schemas.MESSAGES))


def test_payloads_are_split_into_typed_tables_once(spark, warehouse, order_events):
    def read_output_table(name):
        return spark.read.parquet((warehouse.root / name).uri)

    for _ in range(2):
        split_payloads(order_events, warehouse)
    assert read_output_table("payloads_order_created").select(
        "order_id", "amount", "items"
    ).collect() == [("o1", 2.5, 3)]
    assert read_output_table("quarantined_payloads").select(
        "msg_id", "bad_members"
    ).collect() == [("m2", "status")]


def test_merge_orders_handles_out_of_order_and_repeated_batches(
    warehouse, order_events
):
    for seq in (2, 0, 2, 1, 0):
        merge_orders(
            extract_order_changes(order_events.filter(f"seq = {seq}")),
            warehouse,
            str(seq),
        )
    (order,) = collect_records(current_orders(warehouse))
    assert list(order.values()) == ["o1", at(1), 2.5, "paid", 2, at(2)]


def test_monitoring_tables_are_overwritten_not_appended(spark, warehouse):
    def make_backlog_samples(*scrapes):
        rows = [
            ("event_backlog_size", "w", "", "", "", at(seconds), value)
            for seconds, value in scrapes
        ]
        return make_df(spark, rows, schemas.METRIC_SAMPLES)

    monitoring.downsample(make_backlog_samples((0, 1.0), (HOUR, 2.0)), warehouse)
    hourly_rollup = monitoring.downsample(
        make_backlog_samples((HOUR, 2.0), (HOUR + 1, 3.0)), warehouse
    )
    assert hourly_rollup.orderBy("hour_start").select(
        "samples", "latest_value"
    ).collect() == [(1, 1.0), (2, 3.0)]
    assert [
        monitoring.record_alerts(make_backlog_samples((0, 2000.0)), warehouse).count()
        for _ in range(2)
    ] == [20, 20]


def test_incremental_downsampling_matches_full_run_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    samples = read_table(spark, awkward_dir, "metric_samples")
    boundaries = [at(0), at(HOUR - 200), at(HOUR), at(9 * HOUR)]
    batches = [
        samples.filter((F.col("scraped_at") >= start) & (F.col("scraped_at") < end))
        for start, end in pairwise(boundaries)
    ]
    for batch in (*batches, batches[2], batches[0]):
        hourly_rollup = monitoring.downsample(batch, warehouse)
    assert_same_rows(
        collect_records(hourly_rollup), run_sql_query("downsample_metrics", awkward_dir)
    )


def test_incremental_sketching_matches_full_run_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    messages = read_table(spark, awkward_dir, "stream_messages")
    for condition in ("seq = 0", "seq <> 0", "seq = 0"):
        incremental_sketches = monitoring.sketch_event_ids(
            messages.filter(condition), warehouse
        )
    full_sketches = monitoring.sketch_event_ids(
        messages, Warehouse.scratch(spark, "sketches")
    )
    assert_same_rows(
        collect_records(estimate_rolling_distinct_ids(incremental_sketches)),
        collect_records(estimate_rolling_distinct_ids(full_sketches)),
    )
