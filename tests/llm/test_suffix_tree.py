"""Tests for suffix-tree scoring: exact counts, normalized distributions, and improvement on held-out text."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from millrace.llm import packets, queries, suffix_tree
from millrace.llm.suffix_tree import SuffixTreeConfig, fit_word_model, score_texts
from millrace.operators import skew
from tests.helpers import assert_same_rows, collect_column, collect_records
from tests.llm.corpus import (
    make_documents_df,
    assign_fold,
    edge_case_rows,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def base_scores(rows, training):
    counts = Counter(token for text in training for token in tokens(text))
    total = counts.total() + len(counts) + 1
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens(text)),
            "n_known": sum(token in counts for token in tokens(text)),
            "base_score": sum(
                math.log10((counts[token] + 1) / total) for token in tokens(text)
            ),
        }
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def training():
    """Generate random texts, each with one of two phrases whose last word depends on the word three positions back."""
    rng = random.Random(9)
    phrases = ("red and the apple", "blue and the sky")
    return [
        f"{generate_text(rng, 8)} {rng.choice(phrases)} {generate_text(rng, 8)}"
        for _ in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    config = SuffixTreeConfig(symbol_count=42, dictionary_share=0.002)
    return fit_word_model(make_documents_df(spark, list(enumerate(training))), config)


def test_longest_informative_context_determines_score(spark, model):
    texts = [
        "red and the apple",
        "red and the sky",
        "blue and the sky",
        "blue and the apple",
    ]
    scores = collect_column(
        score_texts(make_documents_df(spark, list(enumerate(texts))), model).orderBy(
            "doc_id"
        ),
        "score",
    )
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1


def test_probabilities_sum_to_one_for_every_history(model):
    rng = random.Random(10)
    root_probs = dict(collect_sorted_tuples(model.edges[0], "symbol", "probability"))
    edges = [
        dict(collect_sorted_tuples(level, "key", "probability"))
        for level in model.edges[1:]
    ]
    backoffs = [
        dict(collect_sorted_tuples(level, "context", "backoff"))
        for level in model.contexts
    ]
    frequent_symbols = sorted(root_probs.keys() & set(model.dictionary.index))
    for _ in range(300):
        history = rng.choices(frequent_symbols, k=rng.randrange(4))
        texts = np.array(
            [[*history, symbol, suffix_tree._END_SYMBOL] for symbol in root_probs]
        )
        ngram_keys = [
            keys.reshape(texts.shape)
            for keys, _ in suffix_tree._iter_edge_keys(texts.ravel(), len(edges))
        ]
        probs = list(root_probs.values())
        for context_keys, keys, edge_probs, backoff in zip(
            ngram_keys[: len(history) + 1], ngram_keys[1:], edges, backoffs
        ):
            factor = backoff.get(context_keys[0, len(history) - 1], 1)
            probs = [
                edge_probs.get(key, factor * prob)
                for key, prob in zip(keys[:, -2], probs)
            ]
        assert sum(probs) == pytest.approx(1)


def test_uninformative_contexts_are_pruned(spark):
    rng = random.Random(11)
    rows = [(n, " ".join(rng.choices("abcdef", k=4_000))) for n in range(10)]
    for level in fit_word_model(
        make_documents_df(spark, rows), SuffixTreeConfig(max_depth=2)
    ).contexts:
        assert level.filter("backoff <> 1").count() <= 1 < level.count()


def test_rare_phrase_is_learned_in_large_corpus(spark):
    texts = [
        "red and the apple",
        "red and the sky",
        "blue and the sky",
        "blue and the apple",
    ]
    model = fit_word_model(
        make_documents_df(
            spark, list(enumerate(texts[::2] * 30 + ["la " * 20_000] * 200))
        )
    )
    scores = collect_column(
        score_texts(make_documents_df(spark, list(enumerate(texts))), model).orderBy(
            "doc_id"
        ),
        "score",
    )
    assert scores[0] > scores[1] + 0.5 and scores[2] > scores[3] + 0.5


def test_shuffle_join_scores_match_broadcast_scores(
    spark, odd_docs, model, training, monkeypatch
):
    training_df = make_documents_df(spark, list(enumerate(training, 100)))
    docs = odd_docs.unionByName(training_df, allowMissingColumns=True)

    def collect_scores(model):
        return collect_column(
            score_texts(docs, model).orderBy("doc_id", "n_tokens"), "score"
        )

    expected = collect_scores(
        replace(model, growth=replace(model.growth, dictionary_share=0))
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(suffix_tree, "_MAX_SIEVE_CELLS", 1)
    monkeypatch.setattr(suffix_tree, "_HOT_KEY_ROWS", 10)
    join_model = fit_word_model(training_df, replace(model.growth, dictionary_share=1))
    assert join_model.dictionary.empty and collect_scores(join_model) == pytest.approx(
        expected, rel=1e-9
    )


def test_multi_pass_run_matches_single_pass_and_removes_intermediate_checkpoints(
    spark, model, training, monkeypatch
):
    docs = make_documents_df(spark, list(enumerate(training)))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    expected = collect_records(score_texts(docs, model))
    existing_paths = set(checkpoint_dir.iterdir())
    monkeypatch.setattr(suffix_tree, "fits_broadcast", lambda rows: False)
    monkeypatch.setattr(suffix_tree, "_turns", lambda working_bytes, room_bytes: 2)
    monkeypatch.setattr(packets, "_KEYS_PER_BUCKET", 2_000)
    multi_pass_model = fit_word_model(docs, replace(model.growth, dictionary_share=1))
    assert_same_rows(collect_records(score_texts(docs, multi_pass_model)), expected)
    remaining = Counter(
        path.name.rsplit("-", 1)[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    )
    assert remaining == {
        "vocabulary": 1,
        "symbols": 1,
        "edges": 3,
        "contexts": 3,
        "factors": 1,
        "scores": 2,
    }


@pytest.mark.parametrize("broadcast_rows", [-1, skew.MAX_BROADCAST_ROWS])
def test_scores_edge_case_rows_with_rare_word_join(
    odd_docs, model, training, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    assert len(model.dictionary) < model.types / 10
    actual = collect_records(score_texts(odd_docs, model))
    assert_same_rows(actual, base_scores(edge_case_rows(), training))
    assert all(-math.inf < row["score"] < 0 for row in actual)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    training = [text for doc_id, text in rows if assign_fold(doc_id, 7) != 2]
    actual = collect_records(queries.language_model_scores(spark, sample_dir))
    assert_same_rows(actual, base_scores(rows, training))
    assert {row["train_tokens"] for row in actual} == {
        sum(len(tokens(text)) for text in training)
    }
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 7) == 2) for row in actual
    )
    assert (
        np.mean([row["score"] > row["base_score"] for row in actual if row["held_out"]])
        > 0.9
    )


def test_handles_empty_training_and_scoring_input(spark, no_docs, model):
    scored = score_texts(
        make_documents_df(spark, [(1, "a b")]), fit_word_model(no_docs)
    )
    assert collect_sorted_tuples(scored, "n_tokens", "n_known", "base_score") == [
        (3, 0, 0)
    ]
    assert score_texts(no_docs, model).collect() == []
