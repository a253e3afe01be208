"""Tests for benchmark decontamination: the latent basis against a full SVD, and recall against exhaustive search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import decontamination, queries
from millrace.llm.decontamination import (
    RetrievalConfig,
    common_subsequence_length,
    flag_contaminated,
)
from millrace.llm.latent import (
    Passages,
    document_frequencies,
    inverse_document_frequencies,
    latent_basis,
)
from millrace.llm.words import TokenizedTexts
from tests.helpers import make_df
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
    add_conflicting_columns,
)

ITEMS = "item_id bigint, text string"
SMALL_RETRIEVAL = RetrievalConfig(terms=2**11, rank=16)


@given(st.text("abc", max_size=70), st.text("abcd", max_size=70))
@settings(deadline=None)
def test_common_subsequence_length_matches_dynamic_programming(pattern, text):
    row = [0] * (len(pattern) + 1)
    for char in text:
        prev_row = row[:]
        for i, pattern_char in enumerate(pattern):
            row[i + 1] = (
                prev_row[i] + 1
                if char == pattern_char
                else max(row[i], prev_row[i + 1])
            )
    position_masks = {
        char: sum(1 << i for i, other in enumerate(pattern) if other == char)
        for char in pattern
    }
    assert common_subsequence_length(position_masks, len(pattern), text) == row[-1]


def test_randomised_basis_approximates_full_svd(spark):
    rng = random.Random(14)
    texts = [
        generate_text(rng, rng.randrange(90), rng.choice(("ka", "el", "zh")))
        for _ in range(150)
    ]
    df = make_documents_df(spark, list(enumerate(texts))).select(
        "text", F.lit(1.0).alias("mass")
    )
    frequencies = document_frequencies(df, 256)
    weights = inverse_document_frequencies(frequencies)
    words = TokenizedTexts.folded(pa.array(texts))
    passages = Passages.of(words.hashes(), words.borders, 256)
    matrix = (
        np.array([np.bincount(terms, minlength=256) for terms in passages.terms()])
        * weights
    )
    assert frequencies[0] == len(texts)
    assert frequencies[1:].tolist() == [
        len(set(passages.owner[term > 0])) for term in matrix.T[1:]
    ]
    assert passages.norms(weights) == pytest.approx(
        np.linalg.norm(matrix, axis=1), rel=1e-4
    )

    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    basis = latent_basis(df, weights, rank=3, power_iterations=2)
    assert np.linalg.norm(matrix @ basis, axis=0) == pytest.approx(
        np.linalg.svd(matrix)[1][:3], rel=0.02
    )


def test_latent_basis_is_fitted_on_all_documents(spark, monkeypatch):
    fitted_texts = []

    def spy_latent_basis(texts, weights, rank):
        fitted_texts.extend(row.text for row in texts.filter("mass > 0").collect())
        return latent_basis(texts, weights, rank)

    monkeypatch.setattr(decontamination, "latent_basis", spy_latent_basis)
    rng = random.Random(25)
    item, *texts = (generate_text(rng, 12) for _ in range(2_000))
    decontamination.find_leaks(
        make_documents_df(spark, list(enumerate(texts))),
        make_df(spark, [(1, item)], ITEMS),
        SMALL_RETRIEVAL,
    )
    assert sorted(fitted_texts) == sorted([item, *texts])


def test_transposed_product_is_exact_for_rare_and_common_terms():
    rng = random.Random(26)
    words = TokenizedTexts.folded(
        pa.array([generate_text(rng, size) + " so" * (size % 9) for size in range(120)])
    )
    passages = Passages.of(words.hashes(), words.borders, 256)
    counts = np.array([np.bincount(terms, minlength=256) for terms in passages.terms()])
    values = np.random.default_rng(0).integers(9, size=(len(passages), 3))
    product = np.zeros((256, 3), np.float32)
    passages.add_to_terms(values.astype(np.float32), product)
    assert product.tolist() == (counts.T @ values).tolist()


def paraphrase(rng, text):
    """Replace a quarter of the words, insert some, and change case and punctuation."""
    words = text.upper().split()
    for index in rng.sample(range(len(words)), len(words) // 4):
        words[index] = generate_text(rng, rng.choice((1, 2)))
    return ", ".join(words)


def test_flags_paraphrases_without_false_positives(spark):
    rng = random.Random(15)
    items = [(n, generate_text(rng, rng.choice((12, 25, 50, 150)))) for n in range(200)]
    contaminated_texts = [
        f"{generate_text(rng, rng.randrange(90))} {paraphrase(rng, text)} {generate_text(rng, 40)}"
        for _, text in items[:60]
    ]
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(
                contaminated_texts + [generate_text(rng, 200) for _ in range(100)]
            )
        ),
    )

    def find_matches(config):
        flagged_df = flag_contaminated(docs_df, make_df(spark, items, ITEMS), config)
        return set(
            collect_sorted_tuples(
                flagged_df.filter("contaminated"), "doc_id", "item_id"
            )
        )

    retrieved = find_matches(RetrievalConfig())
    exhaustive = find_matches(RetrievalConfig(min_cosine=-np.inf))
    assert exhaustive <= {(n, n) for n in range(60)} and len(exhaustive) >= 58
    assert retrieved <= exhaustive and len(retrieved) >= 0.95 * len(exhaustive)


def test_flags_reordered_question_only_with_its_answer(spark):
    rng = random.Random(16)
    first, second, answer = (generate_text(rng, size, "el") for size in (12, 12, 3))
    benchmark_df = make_df(
        spark, [(7, f"{first} {second}", answer)], f"{ITEMS}, answer string"
    )
    rows = [
        (1, f"{second} {first} {answer}"),
        (2, f"{second} {first}"),
        (3, answer),
        (4, f"{first} {second}"),
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows), benchmark_df, SMALL_RETRIEVAL
    )
    assert collect_sorted_tuples(
        flagged_df.filter("contaminated"), "doc_id", "item_id"
    ) == [(1, 7), (4, 7)]


def test_flags_long_excerpt_but_not_common_word_subsequence(spark):
    rng = random.Random(21)
    rare = generate_text(rng, 60, "el").split()
    common = "ka to mi ru no ya ke su wa shi"
    excerpts = [
        " ".join(rare[16:40]),
        " ".join(rare[:8]),
        common,
        common.replace("ru no ya", "toka"),
    ]
    rows = list(
        enumerate(
            [
                f"{generate_text(rng, 16)} {excerpt} {generate_text(rng, 50)}"
                for excerpt in excerpts + [""] * 200
            ]
        )
    )
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows),
        make_df(spark, [(1, " ".join(rare)), (2, common)], ITEMS),
        SMALL_RETRIEVAL,
    )
    assert collect_sorted_tuples(
        flagged_df.filter("contaminated"), "doc_id", "item_id"
    ) == [(0, 1), (2, 2)]


def test_flags_excerpt_at_any_offset_in_long_item(spark):
    rng = random.Random(22)
    item = [f"term{number}" for number in range(130)]
    contaminated_texts = [
        f"{generate_text(rng, 30 + i % 16)} {' '.join(item[i : i + 18])} {generate_text(rng, 30)}"
        for i in range(113)
    ]
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(
                contaminated_texts + [generate_text(rng, 80) for _ in range(1_000)]
            )
        ),
    )
    flagged_df = flag_contaminated(
        docs_df, make_df(spark, [(1, " ".join(item))], ITEMS)
    )
    assert {row.doc_id for row in flagged_df.filter("contaminated").collect()} == set(
        range(len(contaminated_texts))
    )


@pytest.mark.parametrize("count", [1e3, 1e8])
def test_leak_detection_is_independent_of_corpus_size(spark, monkeypatch, count):
    def scaled_document_frequencies(texts, terms):
        frequencies = document_frequencies(texts, terms)
        return np.append(
            count, (frequencies[1:] + 1) * (count + 2) / (frequencies[0] + 2) - 1
        )

    monkeypatch.setattr(
        decontamination, "document_frequencies", scaled_document_frequencies
    )
    rng = random.Random(23)
    # Synthetic items in which every third word is rare, plus synthetic excerpts and paraphrases of them.
    items = [
        [
            f"term{n}x{i}" if i % 3 == 0 else rng.choice(("ka", "to", "mi"))
            for i in range(21)
        ]
        for n in range(9)
    ]
    excerpts = [item[4:17] for item in items]
    paraphrases = [
        ["other" if i % 4 == 3 else word for i, word in enumerate(item)]
        for item in items
    ]
    contaminated_texts = [
        f"{generate_text(rng, 32)} {' '.join(words)} {generate_text(rng, 30)}"
        for words in excerpts + paraphrases
    ]
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(contaminated_texts + [generate_text(rng, 80) for _ in range(200)])
        ),
    )
    flagged_df = flag_contaminated(
        docs_df, make_df(spark, list(enumerate(map(" ".join, items))), ITEMS)
    )
    assert set(
        collect_sorted_tuples(flagged_df.filter("contaminated"), "doc_id", "item_id")
    ) == {(n, n % 9) for n in range(18)}


def test_flags_minimum_length_excerpt_regardless_of_weight_and_cosine(spark):
    rng = random.Random(24)
    item = rng.choices(("ka", "to", "mi", "ru"), k=90) + [
        f"term{number}" for number in range(40)
    ]
    excerpts = [item[i : i + 13] for i in range(118)] + [
        item[i : i + 12] for i in range(60)
    ]
    texts = [
        f"{generate_text(rng, i % 40)} so {' '.join(excerpt)} so {generate_text(rng, i % 7)}"
        for i, excerpt in enumerate(excerpts)
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, list(enumerate(texts))),
        make_df(spark, [(1, " ".join(item))], ITEMS),
    )
    assert {row.doc_id for row in flagged_df.filter("contaminated").collect()} == set(
        range(118)
    )


def test_query_flags_exactly_the_documents_containing_an_item(spark, sample_dir):
    def normalise(text):
        return " ".join(
            "".join(c if c.isalnum() else " " for c in text.lower()).split()
        )

    items = [normalise(row["text"]) for row in read_table_rows(sample_dir, "benchmark")]
    texts = [
        (row["doc_id"], normalise(row["text"]))
        for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert collect_sorted_tuples(
        queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
    ) == sorted(expected, key=repr)


def test_handles_edge_case_rows_and_items(spark, odd_docs):
    texts = dict(reversed(edge_case_rows()))
    items = [
        (2, texts[6]),
        (1, texts[6]),
        (1, texts[6]),
        (None, texts[7][-300:]),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    flagged_df = flag_contaminated(
        odd_docs, add_conflicting_columns(make_df(spark, items, ITEMS)), SMALL_RETRIEVAL
    )
    actual = collect_sorted_tuples(flagged_df, "doc_id", "leaked_items", "item_id")
    assert len(actual) == len(edge_case_rows())
    assert [row for row in actual if row[1]] == [
        (-(2**63), 2, 1),
        *[(6, 2, 1)] * 3,
        (7, 1, None),
        (None, 2, 1),
    ]


def test_handles_benchmark_split_into_multiple_blocks(spark):
    rng = random.Random(17)
    items = [(n, generate_text(rng, 30)) for n in range(12)]
    config = RetrievalConfig(terms=2**11, rank=16, block_bytes=1_200)
    flagged_df = flag_contaminated(
        make_documents_df(spark, items), make_df(spark, items, ITEMS), config
    )
    assert all(
        doc_id == item_id
        for doc_id, item_id in collect_sorted_tuples(flagged_df, "doc_id", "item_id")
    )


def test_handles_empty_input_or_no_usable_items(spark, no_docs):
    assert (
        flag_contaminated(
            no_docs, make_df(spark, [(1, "a b c d e")], ITEMS), SMALL_RETRIEVAL
        ).collect()
        == []
    )
    for items in ([], [(1, None)]):
        flagged_df = flag_contaminated(
            make_documents_df(spark, [(1, "a")]),
            make_df(spark, items, ITEMS),
            SMALL_RETRIEVAL,
        )
        assert collect_sorted_tuples(flagged_df, "contaminated") == [(False,)]
