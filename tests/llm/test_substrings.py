"""Tests for substring deduplication against a brute-force index of all word windows."""

from __future__ import annotations

import random
import zlib

import duckdb
import pytest

from millrace.llm import queries, substrings
from millrace.llm.substrings import SubstringDedupConfig, remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)


def expected_dedup_rows(rows, window_size):
    def sort_key(row):
        return row[0] is None, row[0] or 0, zlib.crc32((row[1] or "").encode())

    seen, results = set(), {}
    for row in sorted(set(rows), key=sort_key):
        words = (row[1] or "").encode().split()
        keep_mask = [True] * len(words)
        for start in range(len(words) - window_size + 1):
            window = b" ".join(words[start : start + window_size])
            if window in seen:
                keep_mask[start : start + window_size] = [False] * window_size
            seen.add(window)
        results[row] = (
            row[0],
            len(words),
            keep_mask.count(False),
            [word for word, keep in zip(words, keep_mask) if keep],
        )
    return sorted((results[row] for row in rows), key=repr)


def run_substring_dedup(docs_df, config):
    rows = (
        remove_repeated_passages(docs_df, config)
        .select("doc_id", "n_words", "n_removed", "kept_text")
        .collect()
    )
    return sorted(
        ((*row[:3], (row[3] or "").encode().split()) for row in rows), key=repr
    )


@pytest.mark.parametrize("sample_share", [0.0, 1.0])
@pytest.mark.parametrize(
    "windows",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(5, 5, bucket_bytes=500),
        SubstringDedupConfig(1, 1),
    ],
)
def test_frequent_and_periodic_passages_match_brute_force(
    spark, monkeypatch, windows, sample_share
):
    monkeypatch.setattr(substrings, "_SAMPLE_SHARE", sample_share)
    rng = random.Random(5)
    passages = [generate_text(rng, size) for size in (19, 20, 21, 70)] + [
        "a b " * 90,
        "a " * 30,
    ]

    def generate_document():
        parts = [
            rng.choice((generate_text(rng, rng.randrange(30)), rng.choice(passages)))
            for _ in range(rng.randrange(5))
        ]
        return (
            rng.choice((" ", "\n\n", "\t"))
            .join(parts)
            .replace(" ", "  ", rng.randrange(9))
        )

    rows = [
        (doc_id, generate_document()) for doc_id in rng.sample(range(-200, 200), 200)
    ]
    rows += rows[:20] * 5
    assert run_substring_dedup(
        make_documents_df(spark, rows), windows
    ) == expected_dedup_rows(rows, windows.words)


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, " a b\nc "),
        (2, "x\n\na  b c y\tz"),
        (3, "X a b c\n"),
        (4, "a b c"),
        (5, None),
    ]
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, rows), SubstringDedupConfig(3, 2)
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept_text") == [
        (1, " a b\nc "),
        (2, "x\n\ny\tz"),
        (3, "X"),
        (4, ""),
        (5, None),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert collect_sorted_tuples(
        queries.repeated_passages(spark, sample_dir), "*"
    ) == sorted(expected, key=repr)


def test_handles_edge_case_rows(odd_docs):
    assert run_substring_dedup(odd_docs, SubstringDedupConfig()) == expected_dedup_rows(
        edge_case_rows(), 20
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF2062') AS text")
    assert collect_sorted_tuples(
        remove_repeated_passages(invalid_utf8_df), "kept_text", "n_words"
    ) == [("a\ufffd b", 2)]


def test_handles_empty_input_and_text_shorter_than_window(spark, no_docs):
    assert run_substring_dedup(no_docs, SubstringDedupConfig()) == []
    assert run_substring_dedup(
        make_documents_df(spark, [(1, "short")]), SubstringDedupConfig()
    ) == [(1, 1, 0, [b"short"])]
