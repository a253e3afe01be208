"""Test output tables, scratch storage and readers."""

from __future__ import annotations

import gzip
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.scratch import checkpoint_root, materialize, temporary_folder
from millrace.sources.line_files import (
    read_line_files,
    read_shipped_lines,
    write_log_lines,
)
from millrace.sources.tables import KeyedTable
from tests.helpers import (
    assert_same_rows,
    at,
    collect_column,
    make_df,
    collect_records,
    stopped_before_writing,
)

PAIRS = "key string, value bigint"


@pytest.fixture
def pairs(spark):
    return lambda **values: make_df(spark, values.items(), PAIRS)


def test_named_batch_append_is_atomic_and_idempotent(warehouse, pairs):
    table = warehouse.append_table("pairs", PAIRS)
    with stopped_before_writing("pairs"):
        table.append(pairs(a=1), "first")
    assert table.read().isEmpty()
    table.append(pairs(a=1), "first")
    table.append(pairs(a=2), "first")
    table.append_unseen(pairs(a=3, b=4), "key")
    assert sorted(table.read().collect()) == [("a", 1), ("b", 4)]


def test_append_raises_on_missing_column(warehouse, pairs):
    with pytest.raises(Exception, match="value"):
        warehouse.append_table("pairs", PAIRS).append(pairs(a=1).drop("value"))


def test_append_rejects_path_traversal_in_batch_name(warehouse, pairs):
    with pytest.raises(ValueError, match="batch name"):
        warehouse.append_table("pairs", PAIRS).append(pairs(a=1), "../../elsewhere")


def test_keyed_table_returns_latest_row_per_key(warehouse, pairs):
    table = warehouse.keyed_table("pairs", PAIRS, ["key"])
    table.upsert(pairs(gone=0))
    table.replace(pairs(a=1, b=2, c=3))
    table.upsert(pairs(b=20, d=40), "change")
    table.upsert(pairs(b=99), "change")
    table.delete(pairs(a=None, c=None))
    table.upsert(pairs(c=30))
    assert dict(table.read().collect()) == {"b": 20, "c": 30, "d": 40}
    assert dict(table.read(keys=pairs(a=0, b=0)).collect()) == {"b": 20}


def test_compaction_applies_retention_filter_and_preserves_batch_history(
    warehouse, pairs
):
    table = KeyedTable(warehouse.root / "pairs", PAIRS, ["key"], max_versions=2)
    for batch_id, batch_df in enumerate(
        [pairs(a=1, b=1), pairs(b=-1), pairs(c=1), pairs(d=1)]
    ):
        table.upsert(batch_df, str(batch_id), keep=F.col("value") > 0)
    assert dict(table.read().collect()) == {"a": 1, "c": 1, "d": 1}
    assert table.has("0") and len(table.superseded()) == 3


def test_intermediate_results_use_checkpoint_dir_and_are_cleaned_up_after_job(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with temporary_folder(spark) as temp_dir:
        materialized_df = materialize(spark.range(3), "numbers")
        assert temp_dir.uri.startswith(checkpoint_dir) and all(
            temp_dir.uri in path for path in materialized_df.inputFiles()
        )
    assert not Path(temp_dir.uri).exists()
    assert materialize(spark.range(3), "numbers").count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster_session)


def test_expiring_table_filters_expired_rows_and_prunes_expired_files(spark, warehouse):
    def make_claims_df(**expiries):
        return make_df(
            spark,
            [(name, at(0), at(seconds)) for name, seconds in expiries.items()],
            schemas.CLAIMS,
        )

    def advance_and_read(seconds, **expiries):
        table.advance(
            make_claims_df(**expiries),
            [int(at(seconds).timestamp()) * 10**6],
            10 * 10**6,
            str(seconds),
        )
        return sorted(collect_column(table.read(), "fingerprint"))

    table = warehouse.claims
    table.replace(make_claims_df(old=5, released=30), "imported")
    table.delete(make_claims_df(released=0))
    assert advance_and_read(4, brief=4, a=14) == ["a", "old"]
    assert advance_and_read(5, released=15) == ["a", "released"]
    assert advance_and_read(20, b=30) == ["b"]
    assert advance_and_read(30, c=40) == ["c"]
    assert all(
        Path(path).parent.name.endswith("_30") for path in table.read().inputFiles()
    )


def test_shipped_log_lines_round_trip(spark, tmp_path):
    lines_df = make_df(
        spark,
        [(1, "a", at(0.000251), '{"x":\n"é"'), (2, "", at(-9e9), None)],
        schemas.INTAKE_LINES,
    )
    write_log_lines(lines_df, str(tmp_path / "inbox"))
    assert_same_rows(
        collect_records(read_shipped_lines(spark, str(tmp_path / "inbox"))),
        collect_records(lines_df),
    )


def test_line_numbers_are_independent_of_input_splits(spark, tmp_path):
    text = "".join(f"line {n}\n" for n in range(1, 501))
    (tmp_path / "plain.jsonl").write_text(text)
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress(text.encode()))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines_df = read_line_files(small_split_session, str(tmp_path))
    assert len(set(collect_column(lines_df, "file_name"))) == 2
    actual = sorted(
        (row["line_id"], row["line_text"]) for row in collect_records(lines_df)
    )
    assert actual == [(n, f"line {n}") for n in range(1, 501) for _ in range(2)]
