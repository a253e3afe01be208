"""Tests for vectorized tokenization and word hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.batches import chunk_ranges
from millrace.llm.words import TokenizedTexts

TEXTS = st.lists(st.none() | st.text("ab \t\n\x0b\x00é 😀", max_size=60), max_size=6)


def listed(tokenized):
    tokens = tokenized.phrases(np.arange(len(tokenized)), 1)
    return [
        tokens[start:end]
        for start, end in zip(tokenized.borders, tokenized.borders[1:])
    ]


@given(TEXTS)
@settings(deadline=None)
def test_splits_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.verbatim(pa.array(["skipped", *texts], pa.string())[1:])
    assert listed(tokenized) == [(text or "").encode().split() for text in texts]
    assert b"  " not in tokenized.data.rstrip(b" ")


def test_normalization_lowercases_and_strips_unicode_punctuation():
    tokenized = TokenizedTexts.folded(pa.array(["“Été”—BON, jour… 東京。¿x2?", None]))
    assert listed(tokenized) == [
        [word.encode() for word in ("été", "bon", "jour", "東京", "x2")],
        [],
    ]


def test_word_hash_depends_on_every_byte():
    words = ["a" * size for size in range(1, 40)] + ["a\x00"]
    words += [
        "a" * position + "b" + "a" * (size - position)
        for size in range(40)
        for position in range(size + 1)
    ]
    hashes = (
        TokenizedTexts.verbatim(pa.array([" ".join(words), "\n".join(words)]))
        .hashes()
        .tolist()
    )
    assert (
        len(set(hashes)) == len(words) and hashes[: len(words)] == hashes[len(words) :]
    )


def test_chunks_cover_each_text_once_without_splitting():
    texts = pa.array(["x" * 5_000, None, "", *["y" * 100] * 50])
    chunks = [texts[row_slice].to_pylist() for row_slice in chunk_ranges(texts, 1_000)]
    assert sum(chunks, []) == texts.to_pylist() and len(chunks) > 5
