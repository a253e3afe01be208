"""End-to-end tests for the CLI."""

from __future__ import annotations

import re

import pytest

from millrace.cli import main
from millrace.sources.catalog import read_messages
from tests.duck import run_sql_query
from tests.helpers import assert_same_rows, collect_column, collect_records


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(command, *args):
        assert (
            main([command, "--warehouse", warehouse.root.uri, *map(str, args)], spark)
            == 0
        )
        return capsys.readouterr().out

    return run_command


def test_event_is_ingested_parked_replayed_and_reprocessed(run, warehouse, tmp_path):
    input_file = tmp_path / "events.jsonl"
    input_file.write_text(
        '{"type": "OrderCreated", "id": "1"}\n{"type": "OrderCreated", "id": "1"}\n{"data": "x"}\n'
    )
    assert "accepted|3" in run("ingest", input_file)
    run("start", "--catch-up")
    assert "missing required fields" in run("dlq-list", "--count", 1)

    (msg_id,) = collect_column(warehouse.processed.read(), "msg_id")
    run("dlq-park", msg_id, "--reason", "wrong price")
    (dlq_id,) = collect_column(
        warehouse.dead_letters.read().filter("error_message = 'wrong price'"), "dlq_id"
    )
    output = run("dlq-replay", dlq_id, "no-such-entry")
    assert "replayed" in output and "not_found" in output
    assert "wrong price" not in run("dlq-list")

    run("start", "--catch-up")
    assert sorted(collect_column(warehouse.outcomes.read(), "outcome")) == [
        "dead_lettered",
        "duplicate",
        "success",
        "success",
    ]
    assert re.search(r"events_processed_total +\|2.0", run("monitor"))
    run("trim")
    assert (warehouse.messages.read().count(), warehouse.archive.read().count()) == (
        0,
        4,
    )


@pytest.fixture
def unsorted_log(spark, awkward_dir, tmp_path):
    read_messages(spark, awkward_dir).repartition(4, "msg_id").write.parquet(
        str(tmp_path / "unsorted")
    )
    return str(tmp_path / "unsorted")


def test_worker_reads_imported_multi_file_log_in_order(
    spark, warehouse, unsorted_log, awkward_dir
):
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    assert (
        main(
            ["log-import", "--warehouse", warehouse.root.uri, unsorted_log],
            no_coalesce_session,
        )
        == 0
    )
    assert (
        main(
            [
                "start",
                "--warehouse",
                warehouse.root.uri,
                "--catch-up",
                "--files-per-batch",
                "3",
            ],
            spark,
        )
        == 0
    )
    assert len(warehouse.claims.batches()) == 3
    assert_same_rows(
        collect_records(warehouse.outcomes.read()),
        run_sql_query("backfill_events", awkward_dir),
    )


def test_worker_fails_on_out_of_order_log_unless_accept_late_is_set(
    spark, warehouse, unsorted_log, capsys
):
    start_args = [
        "start",
        "--warehouse",
        warehouse.root.uri,
        "--messages",
        unsorted_log,
    ]
    start_args += ["--catch-up", "--files-per-batch", "2"]
    assert main(start_args, spark) == 1
    assert (
        "the log is out of order" in capsys.readouterr().err
        and not warehouse.outcomes.has("worker-1")
    )
    assert main([*start_args, "--accept-late"], spark) == 0
    assert warehouse.outcomes.read().count() == spark.read.parquet(unsorted_log).count()


def test_table_is_published_and_backfilled(run, awkward_dir):
    assert "side" in run("publish", f"{awkward_dir}/events.parquet", "--stream", "side")
    assert "duplicate" in run("backfill")


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "sizes")
    assert main(["query", "dlq_size", awkward_dir, "--output", output_path], spark) == 0
    assert spark.read.parquet(output_path).count() == 4


def test_schema_mismatch_reports_concise_error(spark, warehouse, awkward_dir, capsys):
    args = [
        "backfill",
        "--warehouse",
        warehouse.root.uri,
        "--messages",
        f"{awkward_dir}/events.parquet",
    ]
    assert main(args, spark) == 1
    assert "msg_id should be string but is missing" in capsys.readouterr().err


def test_dlq_list_fails_on_missing_warehouse(spark, tmp_path, capsys):
    assert main(["dlq-list", "--warehouse", str(tmp_path / "typo")], spark) == 1
    assert "there is no warehouse" in capsys.readouterr().err
