"""Tests for toxicity features and accuracy on held-out labels. The insults are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from millrace.llm import queries
from millrace.llm.toxic_features import FEATURES, build_lexicon, extract_dense_features
from millrace.llm.toxicity import (
    ToxicityTrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tests.helpers import collect_column, make_df, collect_records
from tests.llm.corpus import (
    make_documents_df,
    assign_fold,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)

LABELS = "doc_id bigint, toxic int"
INVENTED_SLURS = ("grumbok", "snarfle", "vexnit", "plogg")


def extract_features(*texts):
    lexicon = build_lexicon(pd.Series([], index=pd.Index([], np.int64), dtype=float))
    return [
        dict(zip(FEATURES, row))
        for row in extract_dense_features(
            pa.array(texts), lexicon, np.zeros(len(texts))
        )
    ]


def text(rng, toxic):
    slurs = rng.sample(INVENTED_SLURS, 2) if toxic else []
    return " ".join(
        [generate_text(rng, rng.randrange(5, 40)), *slurs, generate_text(rng, 10)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    docs = add_conflicting_columns(
        make_documents_df(
            spark,
            [(n, text(rng, n % 4 == 0)) for n in range(400)]
            + [(400, None), (None, "a")],
        )
    )
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (400, 0),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        docs,
        add_conflicting_columns(make_df(spark, labels, LABELS)),
        ToxicityTrainingConfig(trees=4),
    )


def test_features_detect_obfuscated_insults_and_second_person_pronouns():
    toxic, pronoun, insult, empty = extract_features(
        "YOU 1d1ot, $tupid idiot!", "thank you", "idiot", ""
    )
    assert (
        toxic["insult_density"],
        toxic["insult_kinds"],
        toxic["obfuscation_rate"],
    ) == (0.75, 2, 0.75)
    assert toxic["second_person_proximity"] == pytest.approx((1 + 1 / 2 + 1 / 3) / 3)
    assert (toxic["capital_rate"], toxic["exclamation_rate"]) == (3 / 25, 1 / 25)
    assert (pronoun["second_person_density"], insult["second_person_proximity"]) == (
        0.5,
        0,
    )
    assert not any(empty.values())


def test_learns_out_of_lexicon_words_from_labels(spark, model):
    rng = random.Random(13)
    docs = make_documents_df(spark, [(n, text(rng, n % 2)) for n in range(60)])
    scores = collect_sorted_tuples(score_toxicity(docs, model), "doc_id", "score")
    assert all(score > 0.7 if n % 2 else score < 0.3 for n, score in scores)


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    actual = collect_records(queries.toxicity_scores(spark, data_dir))
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 3) == 1) for row in actual
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in actual)
    held_out = pd.DataFrame(
        [
            row | {"toxic": labels[row["doc_id"]]}
            for row in actual
            if row["doc_id"] in labels
        ]
    )
    held_out = held_out[held_out.held_out]
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.8
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)


def test_scores_edge_case_rows(odd_docs, model):
    scores = collect_sorted_tuples(score_toxicity(odd_docs, model), "doc_id", "score")
    assert len(scores) == odd_docs.count() and all(
        0 <= score < 0.3 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]


def test_falls_back_to_base_rate_without_both_classes(spark, no_docs, model):
    docs = make_documents_df(spark, [(1, "a")])
    for labels, rate in (([], 0), ([(1, 0)], 0), ([(1, 1)], 1)):
        assert collect_column(
            score_toxicity(
                docs, fit_toxicity_model(docs, make_df(spark, labels, LABELS))
            ),
            "score",
        ) == [rate]
    assert score_toxicity(no_docs, model).collect() == []
