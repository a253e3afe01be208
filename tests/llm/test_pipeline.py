"""End-to-end and per-stage tests for the corpus pipeline."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm.pieces import PieceModel
from millrace.scratch import materialize
from tests.helpers import arrow_table, collect_records
from tests.llm.corpus import make_documents_df, generate_text

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ITEM = generate_text(random.Random(19), 15)


@pytest.fixture
def data_dir(spark, tmp_path):
    pq.write_table(
        arrow_table([(1, ITEM)], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_pipeline_filters_deduplicates_and_tokenizes(spark, data_dir):
    rng = random.Random(20)
    clean = {n: generate_text(rng, 80) for n in range(60)}
    passage = " ".join(clean[1].split()[:30])
    unique_text = generate_text(rng, 70)
    dirty = {
        100: "1234 !!",
        101: clean[0].upper(),
        102: f"{passage}\n{unique_text}",
        103: passage,
        104: f"{ITEM} kato",
    }
    rows = [
        (doc_id, text, "ka", "web", len(text))
        for doc_id, text in (clean | dirty).items()
    ]
    rows.append((105, generate_text(rng, 80, "zh"), None, "web", 0))
    pq.write_table(arrow_table(rows, DOCUMENTS), data_dir / "documents.parquet")

    actual = collect_records(corpus_pipeline.run(spark, str(data_dir)))
    texts = PieceModel().decode(
        pa.array([row["ids"] for row in actual], pa.list_(pa.int32()))
    )
    assert {row["doc_id"]: text for row, text in zip(actual, texts)} == clean | {
        102: unique_text
    }
    assert all(
        (row["n_chars"], row["n_tokens"]) == (len(text), len(row["ids"]))
        for row, text in zip(actual, texts)
    )
    assert all(row["lossless"] for row in actual)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, odd_docs, data_dir, name, stage
):
    docs_df = odd_docs.withColumns(
        {"lang": F.when(F.col("doc_id") > 5, "ka"), "n_chars": F.lit(None).cast("int")}
    )
    result_df = materialize(stage(spark, docs_df, str(data_dir)), name)
    assert 0 < result_df.count() <= docs_df.count()
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.select(
            "score", "rejected", "n_words", "item_id"
        ).distinct().collect() == [("extra",) * 4]
    assert (
        stage(spark, make_documents_df(spark, [], DOCUMENTS), str(data_dir)).collect()
        == []
    )
