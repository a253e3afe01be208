"""Test that the worker and its monitoring avoid unnecessary shuffles. All test data is synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from millrace import schemas
from millrace.operators import sparse_joins
from millrace.operators.reconcile import find_unfinished_ids, find_unfinished_messages
from millrace.sources import log
from millrace.sources.catalog import read_tables
from millrace.streaming import playback
from tests.helpers import assert_same_rows, at, collect_column, collect_records


def collect_playback_batches(spark, tmp_path):
    """Replay 900 unsorted messages with only two distinct arrival times and return each batch's sequence numbers."""
    messages_df = spark.range(900).selectExpr(
        "string(id) AS msg_id",
        "id AS seq",
        "timestamp_seconds(id DIV 800) AS arrived_at",
        "'events' AS stream_name",
        "map('type', 'a') AS msg_fields",
    )
    messages_df.repartition(3).sortWithinPartitions(F.hash("seq")).write.save(
        str(tmp_path / "stream_messages.parquet")
    )
    batches = []
    with playback.playback(spark, str(tmp_path), "test") as replay:
        stream_df = replay.in_order("stream_messages", schemas.LOG_ORDER)
        writer = stream_df.writeStream.foreachBatch(
            lambda df, _: batches.append(sorted(collect_column(df, "seq")))
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "offsets")
        ).awaitTermination()
    return batches


@pytest.mark.parametrize("dealt_batches", [12, 11])
def test_playback_batches_are_balanced_and_ordered_regardless_of_storage_layout(
    spark, tmp_path, monkeypatch, dealt_batches
):
    monkeypatch.setattr(playback, "_MIN_BATCHES", 12)
    monkeypatch.setattr(log, "MAX_DEALT_BATCHES", dealt_batches)
    batches = collect_playback_batches(spark, tmp_path)
    assert sum(batches, []) == list(range(900))
    assert len(batches) == 12 and max(map(len, batches)) < 90


def test_playback_does_not_shuffle_or_sort_payloads(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        assert (
            not kwargs.get("partitionBy")
            or int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 2
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert sum(collect_playback_batches(spark, tmp_path), []) == list(range(900))
    plans = capsys.readouterr().out
    assert "msg_fields" in plans and not re.search(
        r"\) Exchange\nInput .*msg_fields", plans
    )


@pytest.mark.parametrize(
    ("few_rows", "most_bits"), [(0, 2**26), (0, 50), (sparse_joins.FEW_ROWS, 2**26)]
)
def test_hash_prefiltered_join_matches_standard_join(
    spark, monkeypatch, few_rows, most_bits
):
    monkeypatch.setattr(sparse_joins, "FEW_ROWS", few_rows)
    monkeypatch.setattr(sparse_joins, "_MAX_HASH_BITS", most_bits)
    left_df = spark.range(1_500).selectExpr("id", "nullif(id % 700, 9) AS key")
    right_df = spark.range(300).selectExpr(
        "nullif(id % 200 * 3, 6) AS key", "id AS value"
    )
    joined_df = sparse_joins.left_join_rare_matches(left_df, right_df, "key")
    assert_same_rows(
        collect_records(joined_df),
        collect_records(left_df.join(right_df, "key", "left")),
    )


def test_unfinished_ids_match_unfinished_messages(spark, awkward_dir):
    log_dfs = read_tables(spark, awkward_dir, "stream_messages", "delivery_attempts")
    expected = sorted(collect_column(find_unfinished_messages(*log_dfs), "msg_id"))
    assert (
        expected
        and sorted(collect_column(find_unfinished_ids(*log_dfs), "msg_id")) == expected
    )
