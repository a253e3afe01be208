"""Latent semantic analysis of passages: hashed TF-IDF and a distributed randomised SVD."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.batches import CHUNK_BYTES, run_starts, broadcast_model, text_chunks
from millrace.llm.words import TokenizedTexts

# A passage is two consecutive blocks of this many words, so neighbouring passages overlap by half.
BLOCK_WORDS = 16

_CELLS_PER_STRIPE = 2**13
_OVERSAMPLING = 8
_PASSAGE_BATCH_SIZE = 2**13

# A term that occurs more often than this in a batch is multiplied as a dense row.
_SPARSE_OCCURRENCES = 128


def sum_over_tasks(
    df: DataFrame,
    size: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
) -> np.ndarray:
    """Return the element-wise sum of the ``size``-element arrays that ``partition_fn`` computes per partition.

    The arrays are split into stripes and summed on the executors, so only the total is collected to the driver.
    """
    schema = "stripe bigint, kind string, cells binary"

    def to_record_batches(stripes: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for offset, values in stripes.items():
            yield pa.record_batch(
                {
                    "stripe": [offset],
                    "kind": [values.dtype.str],
                    "cells": [values.tobytes()],
                }
            )

    def compute_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).ravel()
        return to_record_batches(
            {
                start: values[start : start + _CELLS_PER_STRIPE]
                for start in range(0, size, _CELLS_PER_STRIPE)
            }
        )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["stripe"]] = sums.get(row["stripe"], 0) + np.frombuffer(
                row["cells"], row["kind"]
            )
        return to_record_batches(sums)

    total = np.zeros(size)
    for offset, dtype, data in (
        df.mapInArrow(compute_stripes, schema)
        .repartition("stripe")
        .mapInArrow(sum_stripes, schema)
        .collect()
    ):
        total[offset : offset + _CELLS_PER_STRIPE] = np.frombuffer(data, dtype)
    return total


def hashed_terms(hashes: np.ndarray, num_terms: int) -> np.ndarray:
    """Map word hashes to term ids starting at 1. Term 0 is reserved for block padding and has zero weight."""
    return ((hashes >> 32) * np.uint64(num_terms - 1) >> 32).astype(np.int32) + 1


def document_frequencies(texts: DataFrame, num_terms: int) -> np.ndarray:
    """Count the rows whose ``text`` contains each hashed term. Entry 0 is the total row count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        frequencies = np.zeros(num_terms, np.int64)
        for chunk in text_chunks(batches):
            words = TokenizedTexts.folded(chunk["text"])
            pairs = np.sort(
                words.owners() << 32 | hashed_terms(words.hashes(), num_terms)
            )
            frequencies += np.bincount(
                pairs[run_starts(pairs)] & (2**32 - 1), minlength=num_terms
            )
            frequencies[0] += len(chunk)
        return frequencies

    return sum_over_tasks(texts, num_terms, count_partition)


def inverse_document_frequencies(frequencies: np.ndarray) -> np.ndarray:
    """Return the smoothed IDF weight of each term."""
    weights = np.log((frequencies[0] + 2) / (frequencies + 1)).astype(
        np.float32
    ) + np.float32(0.5)
    weights[0] = 0
    return weights


@dataclass(frozen=True)
class Passages:
    """The passages of a batch of texts.

    Each has a text index (``owner``), a word offset within the batch (``start``) and a ``first_block`` index.
    """

    blocks: np.ndarray
    first_block: np.ndarray
    owner: np.ndarray
    start: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, text_offsets: np.ndarray, num_terms: int
    ) -> Passages:
        """Build passages from word hashes delimited by ``text_offsets``. A text without words has no passages."""
        word_counts = np.diff(text_offsets)
        block_counts = np.where(
            word_counts > 0, np.maximum(-(-word_counts // BLOCK_WORDS), 2), 0
        )
        shift = (np.cumsum(block_counts) - block_counts) * BLOCK_WORDS - text_offsets[
            :-1
        ]
        blocks = np.zeros(block_counts.sum() * BLOCK_WORDS, np.int32)
        blocks[np.arange(len(hashes)) + np.repeat(shift, word_counts)] = hashed_terms(
            hashes, num_terms
        )
        text_ids = np.repeat(np.arange(len(word_counts)), block_counts)
        first = np.flatnonzero(text_ids[:-1] == text_ids[1:])
        return cls(
            blocks.reshape(-1, BLOCK_WORDS),
            first,
            text_ids[first],
            first * BLOCK_WORDS - shift[text_ids[first]],
        )

    def __len__(self) -> int:
        return len(self.owner)

    def batches(self, batch_size: int) -> Iterator[Passages]:
        """Yield the passages in batches of at most ``batch_size``."""
        for start in range(0, len(self), batch_size):
            batch = slice(start, start + batch_size)
            first = self.first_block[batch]
            yield Passages(
                self.blocks[first[0] : first[-1] + 2],
                first - first[0],
                self.owner[batch],
                self.start[batch],
            )

    def terms(self) -> np.ndarray:
        """Return one row of term ids per passage."""
        return np.hstack(
            [self.blocks[self.first_block], self.blocks[self.first_block + 1]]
        )

    def norms(self, weights: np.ndarray) -> np.ndarray:
        """Return the L2 norms of the TF-IDF vectors. A term's n-th occurrence adds 2n - 1 to its squared count."""
        terms = np.ascontiguousarray(np.sort(self.terms(), axis=1).T)
        increments = np.ones(terms.shape, np.int8)
        for i in range(1, len(terms)):
            increments[i] += (terms[i] == terms[i - 1]) * (increments[i - 1] + 1)
        return np.sqrt((np.square(weights).take(terms) * increments).sum(axis=0))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage-term count matrix by a matrix with one row per term."""
        sums = np.zeros((len(self.blocks), matrix.shape[1]), np.float32)
        for column in self.blocks.T:
            sums += matrix.take(column, axis=0)
        return sums[self.first_block] + sums[self.first_block + 1]

    def add_to_terms(self, values: np.ndarray, matrix: np.ndarray) -> None:
        """Add each passage's row of ``values`` to the ``matrix`` row of each of its words (transpose of ``times``)."""
        block_values = np.zeros((len(self.blocks), values.shape[1]), np.float32)
        block_values[self.first_block] = values
        block_values[self.first_block + 1] += values
        packed_pairs = np.sort(
            (
                self.blocks.astype(np.int64) << 32
                | np.arange(len(block_values))[:, None]
            ).ravel()
        )
        terms = packed_pairs >> 32
        blocks = packed_pairs & 2**32 - 1
        term_starts = np.flatnonzero(run_starts(terms))
        counts = np.diff(term_starts, append=len(terms))
        by_count_desc = np.argsort(-counts)
        term_starts = term_starts[by_count_desc]
        counts = counts[by_count_desc]

        sums = np.zeros((len(term_starts), values.shape[1]), np.float32)
        dense = np.zeros(
            (np.count_nonzero(counts > _SPARSE_OCCURRENCES), len(block_values)),
            np.float32,
        )
        for row, start, count in zip(dense, term_starts, counts):
            row[:] = np.bincount(blocks[start : start + count], minlength=len(row))
        sums[: len(dense)] = dense @ block_values
        for occurrence in range(counts[len(dense) :].max(initial=0)):
            active_terms = slice(len(dense), np.count_nonzero(counts > occurrence))
            sums[active_terms] += block_values.take(
                blocks[term_starts[active_terms] + occurrence], axis=0
            )
        matrix[terms[term_starts]] += sums


def _gram_product(
    texts: DataFrame,
    weights: np.ndarray,
    width: int,
    get_matrix: Callable[[], np.ndarray],
) -> np.ndarray:
    """Multiply ``A'A`` by a matrix, where ``A`` has a unit TF-IDF row per passage, weighted by its text's ``mass``."""

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        weighted = get_matrix() * weights[:, None]
        product = np.zeros_like(weighted)
        for chunk in text_chunks(batches, CHUNK_BYTES):
            words = TokenizedTexts.folded(chunk["text"])
            for passages in Passages.of(
                words.hashes(), words.borders, len(weights)
            ).batches(_PASSAGE_BATCH_SIZE):
                scale = chunk["mass"].to_numpy()[passages.owner] / np.square(
                    passages.norms(weights)
                )
                passages.add_to_terms(
                    passages.times(weighted) * scale.astype(np.float32)[:, None],
                    product,
                )
        return product * weights[:, None]

    return sum_over_tasks(texts, len(weights) * width, multiply_partition).reshape(
        -1, width
    )


def latent_basis(
    texts: DataFrame, weights: np.ndarray, rank: int, power_iterations: int = 0
) -> np.ndarray:
    """Return the leading right singular vectors of the passage matrix of ``texts (text, mass)``, as columns.

    Uses the randomised range finder of Halko, Martinsson and Tropp (2011). Executors multiply by the
    passage matrix without materialising it. Only matrices with one row per term are collected.
    """
    shape = len(weights), rank + _OVERSAMPLING
    product = _gram_product(
        texts,
        weights,
        shape[1],
        lambda: np.random.default_rng(0).standard_normal(shape, "f4"),
    )
    for _ in range(power_iterations + 1):
        sketch = np.linalg.qr(product)[0].astype(np.float32)
        broadcast = broadcast_model(texts.sparkSession, sketch)
        product = _gram_product(texts, weights, shape[1], lambda bc=broadcast: bc.value)
        broadcast.destroy()
    _, rotation = np.linalg.eigh(sketch.T @ product)
    return np.ascontiguousarray(sketch @ rotation[:, : -rank - 1 : -1], np.float32)
