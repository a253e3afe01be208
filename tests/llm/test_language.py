"""Tests for language identification: Kneser-Ney estimates against their definition, and held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.language import (
    KneserNey,
    LanguageTrainingConfig,
    fit_language_models,
    ngram_probabilities,
    identify_language,
)
from tests.helpers import collect_records
from tests.llm.corpus import (
    DOCS,
    SYLLABLES,
    make_documents_df,
    assign_fold,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(6)
    rows = [
        (n, generate_text(rng, rng.randrange(5, 80), lang), lang)
        for lang in SYLLABLES
        for n in range(100)
    ]
    rows += [
        (None, None, "ka"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        *[rows[0]] * 50,
    ]
    labelled_df = add_conflicting_columns(
        make_documents_df(spark, rows, f"{DOCS}, lang string")
    )
    return fit_language_models(labelled_df, LanguageTrainingConfig(sample_chars=20_000))


def kneser_ney(counts, ngram, alphabet_size):
    if not ngram:
        return 1 / alphabet_size
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:], alphabet_size
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.5), 0.9)
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_recursive_definition_and_sum_to_one():
    def to_code_points(ngrams):
        return np.array([[ord(char) for char in ngram] for ngram in ngrams], np.uint32)

    text = generate_text(random.Random(7), 200)
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    alphabet = sorted(set(text) | {"q"})
    model = KneserNey.estimate(to_code_points(counts), np.array(list(counts.values())))
    for context in ("ka", "a ", "qa", "qq"):
        ngrams = [context + char for char in alphabet]
        (actual,) = ngram_probabilities([model], to_code_points(ngrams), len(alphabet))
        assert actual.tolist() == pytest.approx(
            [kneser_ney(counts, ngram, len(alphabet)) for ngram in ngrams]
        )
        assert actual.sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark, models):
    rng = random.Random(8)
    known = [
        (generate_text(rng, rng.randrange(3, 200), lang).upper(), lang)
        for lang in SYLLABLES
        for _ in range(40)
    ]
    unknown = [
        "The quick brown fox jumps over the lazy dog. " * 3,
        "これは日本語の文です",
        "qzx vbnm pfft grrl " * 9,
    ]
    df = make_documents_df(
        spark, known + [(text, None) for text in unknown], "text string, truth string"
    )
    assert models.languages == sorted(SYLLABLES)
    for row in collect_records(identify_language(df, models)):
        assert row["rejected"] == (row["truth"] is None)
        assert row["rejected"] or (
            row["lang_pred"] == row["truth"] and row["score"] > 0.9
        )


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    actual = collect_records(queries.document_languages(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in actual} == {
        i: assign_fold(i, 5) == 0 for i in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in actual
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert np.mean([row["rejected"] for row in actual]) < 0.005


def test_handles_edge_case_rows(odd_docs, models):
    actual = collect_sorted_tuples(
        identify_language(odd_docs, models), "doc_id", "lang_pred", "score", "rejected"
    )
    assert len(actual) == odd_docs.count() and all(0 <= row[2] <= 1 for row in actual)
    assert [row for row in actual if row[1] == "und"] == [
        (i, "und", 0, True) for i in (1, 2, 3, None)
    ]
    assert (7, "ka", 1, False) in actual


def test_handles_empty_training_or_inference_input(spark, no_docs, models):
    empty_models = fit_language_models(no_docs.withColumn("lang", F.lit("ka")))
    assert collect_sorted_tuples(
        identify_language(make_documents_df(spark, [(1, "kato")]), empty_models),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_language(no_docs, models).collect() == []
