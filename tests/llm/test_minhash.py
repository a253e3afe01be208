"""Tests for MinHash estimates against exact Jaccard similarity."""

from __future__ import annotations

import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.minhash import (
    MinHashConfig,
    estimate_jaccard,
    signature,
    with_signature,
)
from millrace.llm.neighbours import with_next_values
from tests.helpers import collect_column, make_df, collect_records
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    sha256,
    read_table_rows,
    collect_sorted_tuples,
)


def jaccard(*texts):
    words = [text.lower().encode().split() for text in texts]
    left, right = (
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in words
    )
    return len(left & right) / len(left | right)


def estimate_similarities(spark, pairs, config=MinHashConfig()):
    df = make_df(spark, pairs, "one string, other string")
    df = df.select(*(signature(F.col(name), config).alias(name) for name in df.columns))
    return collect_column(
        df.select(
            estimate_jaccard(F.col("one"), F.col("other"), config).alias("likeness")
        ),
        "likeness",
    )


@pytest.mark.parametrize(
    "settings",
    [MinHashConfig(), MinHashConfig(bins=512, bits=1), MinHashConfig(bits=16)],
)
@pytest.mark.parametrize("words", [8, 60, 800])
def test_estimates_are_unbiased_with_empty_or_full_bins(spark, settings, words):
    rng = random.Random(words)
    prefixes = [
        (generate_text(rng, size), words - size)
        for size in (rng.randrange(words) for _ in range(60))
    ]
    pairs = [
        (
            f"{prefix} {generate_text(rng, suffix_len)}",
            f"{prefix} {generate_text(rng, suffix_len)}",
        )
        for prefix, suffix_len in prefixes
    ]
    errors = [
        estimate - jaccard(*pair)
        for estimate, pair in zip(estimate_similarities(spark, pairs, settings), pairs)
    ]
    assert abs(mean(errors)) < 0.025 and max(map(abs, errors)) < 0.2


def test_similarity_depends_only_on_normalised_word_sequence(spark):
    pairs = [
        ("A b\tc d e f\n", "a B c  d e f"),
        (None, ""),
        (" ", ""),
        ("a b", "b a"),
        ("ab c", "a bc"),
        ("a", ""),
    ]
    actual = estimate_similarities(spark, pairs)
    assert actual[:3] == [1, 1, 1] and max(actual[3:]) < 0.1


def test_query_pairs_adjacent_documents_without_python_udfs(spark, sample_dir, capsys):
    rows = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: -row["doc_id"]
    )
    result_df = queries.document_fingerprints(spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not any(
        name in plan for name in ("Python", "Arrow", "SinglePartition")
    )
    actual_by_id = {row["doc_id"]: row for row in collect_records(result_df)}
    assert len(actual_by_id) == len(rows)
    for row, next_row in zip(rows, rows[1:] + rows[:1]):
        text = row["text"]
        actual = actual_by_id[row["doc_id"]]
        edited = text[: len(text) - len(text) // 2] + next_row["text"][: len(text) // 2]
        assert (
            actual["n_chars"],
            actual["edited_sha256"],
            len(actual["fingerprint"]),
        ) == (len(text), sha256(edited), 256)
        assert actual["near_edited"] == pytest.approx(jaccard(text, edited), abs=0.2)
        assert actual["near_next"] == pytest.approx(
            jaccard(text, next_row["text"]), abs=0.2
        )


def test_next_values_form_single_cycle_on_edge_case_rows(odd_docs):
    paired_df = with_next_values(with_signature(odd_docs), ["doc_id", "signature"])
    ids = sorted(
        (doc_id for doc_id, _ in edge_case_rows()), key=lambda i: (i is None, -(i or 0))
    )
    actual = collect_sorted_tuples(
        paired_df, "doc_id", "next_doc_id", F.size("next_signature")
    )
    assert actual == sorted(
        ((*pair, 16) for pair in zip(ids, ids[1:] + ids[:1])), key=repr
    )


def test_handles_single_row_and_empty_input(spark, no_docs):
    assert collect_sorted_tuples(
        with_next_values(make_documents_df(spark, [(3, "a")]), ["text"]), "*"
    ) == [(3, "a", "a")]
    assert with_next_values(with_signature(no_docs), ["signature"]).collect() == []
