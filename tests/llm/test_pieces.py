"""Tests for token encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import pieces, queries
from tests.helpers import collect_column, make_df
from tests.llm.corpus import (
    edge_case_rows,
    sha256,
    read_table_rows,
    collect_sorted_tuples,
)

FRAGMENTS = (*"  ▁\na=-.1é東𐍈\x00", " " * 18, "aa", "the", "ing", "tion", "<s>")


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL_FILE)
    )


@given(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
@settings(max_examples=1_000, deadline=None)
def test_encode_matches_sentencepiece(model, library, text):
    assert model.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_encodes_full_vocabulary_and_runs_with_tied_scores(model, library):
    texts = [*model.texts, *("".join(model.texts[start::997]) for start in range(997))]
    texts += [char * size + "x" for char in " =a" for size in range(70)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from((0, 1, 2, 35, 28_705)),
        min_size=1,
    )
)
@settings(max_examples=1_000, deadline=None)
def test_decode_matches_sentencepiece(model, library, ids):
    assert model.decode(pa.array([ids], pa.list_(pa.int32()))) == [library.decode(ids)]


def test_full_cache_does_not_affect_encoding(library, monkeypatch):
    monkeypatch.setattr(pieces, "_MAX_REMEMBERED", 8)
    text = " ".join(f"word{n % 50}ing" for n in range(300))
    assert pieces.PieceModel().encode(pa.array([text])).to_pylist() == [
        library.encode(text)
    ]


def test_query_matches_sentencepiece(spark, sample_dir, library):
    encoded = [
        (row["doc_id"], library.encode(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for i, ids in encoded
    ]
    assert collect_sorted_tuples(
        queries.token_round_trip(spark, sample_dir), "*"
    ) == sorted(expected, key=repr)


def test_handles_edge_case_rows(odd_docs, library):
    model = pieces.PieceModel()
    encoded = [
        (doc_id, library.encode(text or "")) for doc_id, text in edge_case_rows()
    ]
    expected = [
        (doc_id, ids, library.decode(ids) if ids else "") for doc_id, ids in encoded
    ]
    decoded_df = pieces.decode(pieces.encode(odd_docs, model), model)
    assert collect_sorted_tuples(decoded_df, "doc_id", "ids", "decoded") == sorted(
        expected, key=repr
    )


def test_handles_null_and_unknown_ids_and_empty_input(spark, no_docs):
    model = pieces.PieceModel()
    ids_df = make_df(spark, [(None,), ([],), ([None, -1, 32_000],)], "ids array<int>")
    assert collect_column(pieces.decode(ids_df, model), "decoded") == [
        "",
        "",
        " ⁇ " * 3,
    ]
    assert pieces.round_trip(no_docs, model).collect() == []
