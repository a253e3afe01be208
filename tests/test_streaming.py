"""Test streaming jobs with small micro-batches, simulated crashes and checkpoint recovery."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F
from millrace.schemas import LOG_ORDER
from millrace.settings import RetryPolicy, Settings
from millrace.sources.catalog import read_table
from millrace.sources.log import append_to_log, read_log
from millrace.streaming import attempts, dead_letters, playback
from tests.brute_force import EXPECTED, Tables
from tests.duck import run_sql_query
from tests.helpers import (
    assert_same_rows,
    at,
    collect_column,
    collect_records,
    stopped_before_writing,
)

ONE_FILE = Settings(files_per_batch=1)
NO_BACKOFF = Settings(retry=RetryPolicy(max_backoff_s=0), flat_output=True)


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def streamed(spark, warehouse):
    def create_stream(name, df, order_by, batches=3):
        log_dir = warehouse.root / f"log-{name}"
        append_to_log(df, log_dir, order_by, batches)
        return read_log(spark, log_dir.uri, df.schema, ONE_FILE)

    return create_stream


@pytest.fixture
def assert_result(awkward_dir):
    def assert_matches_reference(result_df, name):
        expected = (
            list(EXPECTED[name](Tables(awkward_dir)))
            if name in EXPECTED
            else run_sql_query(name, awkward_dir)
        )
        assert_same_rows(collect_records(result_df), expected)

    return assert_matches_reference


def run_with_crash_and_restart(start_query, *args, before_writing):
    """Simulate a crash in the job's second micro-batch, then restart it and run to completion."""
    with stopped_before_writing(before_writing, batch="-1"):
        start_query(*args).awaitTermination()
    start_query(*args).awaitTermination()


def shuffled_order():
    """Return a pseudorandom sort order that spreads duplicate rows across batches."""
    return [F.xxhash64(F.monotonically_increasing_id())]


def test_micro_batches_preserve_log_order(spark, streamed, tmp_path):
    batches = []
    stream_df = streamed("numbers", spark.range(500).repartition(4), ["id"], batches=12)
    writer = stream_df.writeStream.foreachBatch(
        lambda df, _: batches.append(sorted(collect_column(df, "id")))
    )
    writer.option("checkpointLocation", str(tmp_path / "offsets")).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(batches) == 12 and sum(batches, []) == list(range(500))
