"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is compared with the benchmark passages in a latent space. When the cosine similarity
is high, the surrounding words are verified exactly: they must cover most of the item's TF-IDF weight and share
either a long common subsequence with it, or a shorter one plus the item's answer. A long verbatim excerpt
also counts as a leak and is found by n-gram hash lookup, regardless of cosine similarity or weight.

Term weights are computed over the whole corpus, and the latent space is fitted on all corpus and benchmark
passages. The benchmark is searched in blocks of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import broadcast_model, text_chunks
from millrace.llm.documents import (
    KEY_TYPE,
    document_key,
    unused_column_name,
    text_or_empty,
)
from millrace.llm.latent import (
    BLOCK_WORDS,
    Passages,
    document_frequencies,
    hashed_terms,
    inverse_document_frequencies,
    latent_basis,
)
from millrace.llm.words import GOLDEN_RATIO_64, TokenizedTexts
from millrace.operators.skew import materialize_and_join
from millrace.scratch import materialize

_MATCHES_SCHEMA = (
    f"key {KEY_TYPE}, item_id bigint, overlap double, answer_found boolean"
)
_SEGMENT_WORDS = 64
_NEAR_COMPLETE_THRESHOLD = 0.9
_COSINE_BATCH_SIZE = 2**19
_CANDIDATE_BATCH_SIZE = 2**12
_BYTES_PER_FITTING_TASK = 2**28
_MIN_BYTES_PER_FITTING_TASK = 2**20
_ROUNDING_MARGIN = 1e-6


@dataclass(frozen=True)
class RetrievalConfig:
    """Retrieval settings and leak detection thresholds.

    The latent space has ``rank`` dimensions over ``terms`` hashed terms and is refitted for each ``block_bytes``
    of benchmark text. A leak must cover ``min_weight`` of an item's TF-IDF weight and match either ``min_overlap``
    of its words in order, or ``min_overlap_with_answer`` plus its answer. A verbatim match of ``excerpt_words``
    consecutive words also counts.

    Common words can match by chance, so the words shared with a paraphrase must also weigh at least
    ``chance_weight`` in total, unless they cover nearly the whole item. A word that occurs in 1% of documents
    has a weight of about 5, regardless of corpus size.
    """

    terms: int = 2**14
    rank: int = 128
    block_bytes: int = 2**20
    min_cosine: float = 0.4
    min_item_words: int = 5
    min_weight: float = 0.5
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.35
    min_answer_weight: float = 0.6
    excerpt_words: int = 13
    chance_weight: float = 10.0


def common_subsequence_length(
    position_masks: dict[int, int], size: int, words: Sequence[int]
) -> int:
    """Return the length of the longest common subsequence of ``words`` and a pattern of ``size`` words.

    ``position_masks`` maps each word in the pattern to a bitmask of its positions.
    """
    unmatched = (1 << size) - 1
    for word in words:
        if matched := unmatched & position_masks.get(word, 0):
            unmatched = (unmatched + matched) | (unmatched - matched)
    return size - (unmatched & ((1 << size) - 1)).bit_count()


def _overlap_weight(weights: dict[int, float], words: list[int]) -> float:
    return sum(map(weights.get, weights.keys() & words)) if weights else 0.0


def _ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Return a hash for each window of ``n`` consecutive word hashes."""
    hashes = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes *= GOLDEN_RATIO_64
        hashes += words[offset : offset + len(hashes)]
    return hashes


class _Segment:
    """A benchmark item, or one segment of a long item, represented as word hashes.

    The first ``size`` words belong to this segment. The rest overlap the next segment, so that excerpts
    crossing the boundary still match.
    """

    def __init__(
        self,
        words: np.ndarray,
        size: int,
        answer: np.ndarray,
        weights: np.ndarray,
        config: RetrievalConfig,
    ) -> None:
        self.retrieval, self.size = config, size
        self.places: dict[int, int] = {}
        for position, word in enumerate(words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << position
        segment_words = words[:size]
        self.weights, self.answer_weights = (
            dict(
                zip(
                    hashes.tolist(),
                    weights[hashed_terms(hashes, len(weights))].tolist(),
                )
            )
            for hashes in (
                segment_words,
                answer if len(answer) else segment_words[size * 3 // 4 :],
            )
        )
        self.total = sum(self.weights.values())
        self.beyond_chance = min(
            config.chance_weight / self.total, _NEAR_COMPLETE_THRESHOLD
        )

    def _is_quoted(self, words: list[int]) -> bool:
        """Return whether ``words`` contains a verbatim excerpt of this segment."""
        # Bit i of a mask is set if the words starting at that index match the segment starting at position i.
        masks = [self.places.get(word, 0) for word in words]
        for _ in range(self.retrieval.excerpt_words - 1):
            if not any(
                masks := [mask & next_mask >> 1 for mask, next_mask in pairwise(masks)]
            ):
                return False
        return True

    def leak(self, words: list[int]) -> tuple[float, bool] | None:
        """Return ``(overlap, answer_found)`` if ``words`` contains a leak of this segment, otherwise None."""
        config = self.retrieval
        coverage = _overlap_weight(self.weights, words) / self.total
        meets_min_weight = coverage >= max(config.min_weight, self.beyond_chance)
        is_quoted = self._is_quoted(words)
        if not (meets_min_weight or is_quoted):
            return None
        overlap = common_subsequence_length(self.places, self.size, words) / self.size
        answer_weights = self.answer_weights
        has_answer = _overlap_weight(
            answer_weights, words
        ) >= config.min_answer_weight * sum(answer_weights.values())
        min_overlap = (
            config.min_overlap_with_answer if has_answer else config.min_overlap
        )
        if self.beyond_chance == _NEAR_COMPLETE_THRESHOLD:
            min_overlap = _NEAR_COMPLETE_THRESHOLD
        return (overlap, has_answer) if is_quoted or overlap >= min_overlap else None


class _BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        weights: np.ndarray,
        basis: np.ndarray,
        config: RetrievalConfig,
    ) -> None:
        self.weights = weights
        self.projection = basis * weights[:, None]
        texts, answers = (
            TokenizedTexts.folded(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        hashes = (
            np.split(tokens.hashes(), tokens.borders[1:-1])
            for tokens in (texts, answers)
        )
        self.excerpt_words = max(config.excerpt_words, 1)
        self.segments = []
        self.item_ids = []
        chunks = [np.zeros(0, np.uint64)]
        for item_id, words, answer in zip(items["item_id"].to_pylist(), *hashes):
            if len(words) >= max(config.min_item_words, 1):
                for positions in np.array_split(
                    np.arange(len(words)), math.ceil(len(words) / _SEGMENT_WORDS)
                ):
                    chunk = words[positions[0] : positions[-1] + self.excerpt_words]
                    self.segments.append(
                        _Segment(chunk, len(positions), answer, weights, config)
                    )
                    self.item_ids.append(item_id)
                    chunks.append(chunk)
        queries = Passages.of(
            np.concatenate(chunks),
            np.cumsum([len(chunk) for chunk in chunks]),
            len(weights),
        )
        self.segment_of = queries.owner
        self.norms = queries.norms(weights)
        latent = queries.times(self.projection)
        # The projection preserves some queries better than others. Rescale so each has cosine 1 with an exact copy.
        self.queries = (
            latent
            * (self.norms / np.maximum(np.square(latent).sum(axis=1), 1e-9))[:, None]
        ).T
        # Items that require higher coverage also get a higher cosine threshold.
        margins = np.array(
            [
                max(seg.beyond_chance - config.min_weight, 0) / 2
                for seg in self.segments
            ],
            "f4",
        )
        self.min_cosines = config.min_cosine + margins[self.segment_of]
        self.sizes = np.array([seg.size for seg in self.segments], np.int64)
        required_weights = [
            max(config.min_weight, seg.beyond_chance) * seg.total
            for seg in self.segments
        ]
        self.min_weights = np.array(required_weights) - _ROUNDING_MARGIN
        unique_words = [np.unique(chunk) for chunk in chunks]
        self.terms = hashed_terms(np.concatenate(unique_words), len(weights)).astype(
            np.int64
        )
        self.term_borders = np.cumsum([len(chunk) for chunk in unique_words])
        ngram_index = defaultdict(set)
        for segment_id, chunk in enumerate(chunks[1:]):
            for ngram_hash in _ngram_hashes(chunk, self.excerpt_words).tolist():
                ngram_index[ngram_hash].add(segment_id)
        self.excerpts = pd.Index(list(ngram_index), np.uint64)
        self.sources = list(map(tuple, ngram_index.values()))

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of text indices, start offsets and segment ids that meet the cosine threshold."""
        for batch in passages.batches(
            max(_COSINE_BATCH_SIZE // max(len(self.norms), 1), 64)
        ):
            # Use the smaller norm so a passage is not penalized for having more weight than a short query.
            thresholds = np.minimum.outer(batch.norms(self.weights), self.norms)
            thresholds *= self.min_cosines
            hits = np.flatnonzero(
                batch.times(self.projection) @ self.queries >= thresholds
            )
            for offset in range(0, len(hits), _CANDIDATE_BATCH_SIZE):
                passage_ids, query_ids = np.divmod(
                    hits[offset : offset + _CANDIDATE_BATCH_SIZE], len(self.norms)
                )
                yield batch.owner[passage_ids], batch.start[
                    passage_ids
                ], self.segment_of[query_ids]

    def _are_heavy(
        self,
        postings: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        segment_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the word ranges that meet their segment's minimum term weight.

        ``postings`` holds sorted ``term << 32 | position`` values. Identical words hash to the same term, so this
        prefilter never rejects a paraphrase that the exact check would accept.
        """
        counts = np.diff(self.term_borders)[segment_ids]
        rows = np.repeat(np.arange(len(segment_ids)), counts)
        terms = self.terms[
            np.arange(len(rows))
            + (self.term_borders[segment_ids + 1] - np.cumsum(counts))[rows]
        ]
        is_present = (
            postings[np.searchsorted(postings, terms << 32 | low[rows])]
            < terms << 32 | high[rows]
        )
        return (
            np.bincount(rows, is_present * self.weights[terms])
            >= self.min_weights[segment_ids]
        )

    def _paraphrase_suspects(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_id, start, end, segment_id)`` for each cosine match that passes the weight prefilter."""
        # Append a sentinel term to keep every binary search in bounds.
        terms = np.append(
            hashed_terms(hashes, len(self.weights)), len(self.weights)
        ).astype(np.int64)
        postings = np.sort(terms << 32 | np.arange(len(terms)))
        for text_ids, starts, segment_ids in self._candidates(
            Passages.of(hashes, offsets, len(self.weights))
        ):
            low = np.maximum(starts - self.sizes[segment_ids], offsets[text_ids])
            high = np.minimum(
                starts + 2 * BLOCK_WORDS + self.sizes[segment_ids],
                offsets[text_ids + 1],
            )
            hits = np.column_stack([text_ids, low, high, segment_ids])[
                self._are_heavy(postings, low, high, segment_ids)
            ]
            yield from set(map(tuple, hits.tolist()))

    def _excerpt_suspects(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_id, start, end, segment_id)`` around each word block where an n-gram hash match starts."""
        ngram_ids = self.excerpts.get_indexer(_ngram_hashes(hashes, self.excerpt_words))
        positions = np.flatnonzero(ngram_ids >= 0)
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        starts = positions - (positions - offsets[text_ids]) % BLOCK_WORDS
        segments_by_block = defaultdict(list)
        for text_id, start, ngram_id in zip(
            text_ids.tolist(), starts.tolist(), ngram_ids[positions].tolist()
        ):
            segments_by_block[text_id, start].append(self.sources[ngram_id])
        for (text_id, start), segment_groups in segments_by_block.items():
            end = start + BLOCK_WORDS + max(self.excerpt_words, BLOCK_WORDS)
            for segment_id in set().union(*segment_groups):
                size = self.segments[segment_id].size
                yield text_id, max(start - size, offsets[text_id]), min(
                    end + size, offsets[text_id + 1]
                ), segment_id

    def search(
        self, texts: pa.Array
    ) -> dict[tuple[int, int | None], tuple[float, bool]]:
        """Return the best ``(overlap, answer_found)`` for each leak, keyed by text index and item id."""
        tokens = TokenizedTexts.folded(texts)
        hashes = tokens.hashes()
        offsets = tokens.borders
        leaks = {}
        candidates = chain(
            self._paraphrase_suspects(hashes, offsets),
            self._excerpt_suspects(hashes, offsets),
        )
        for text_id, start, end, segment_id in candidates:
            if leak := self.segments[segment_id].leak(hashes[start:end].tolist()):
                key = text_id, self.item_ids[segment_id]
                leaks[key] = max(leak, leaks.get(key, leak))
        return leaks


def _search(texts_df: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = broadcast_model(texts_df.sparkSession, index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            if leaks := broadcast_index.value.search(chunk["text"]):
                (row_indices, item_ids), (overlaps, answer_flags) = zip(*leaks), zip(
                    *leaks.values()
                )
                id_columns = {
                    "key": chunk["key"].take(list(row_indices)),
                    "item_id": pa.array(item_ids, pa.int64()),
                }
                yield pa.record_batch(
                    id_columns | {"overlap": overlaps, "answer_found": answer_flags}
                )

    return texts_df.mapInArrow(search_partition, _MATCHES_SCHEMA)


def _num_fitting_tasks(corpus_bytes: int, num_cores: int) -> int:
    """Return the number of fitting tasks, kept low because each emits a matrix as large as the latent basis."""
    num_waves = math.ceil(corpus_bytes / _BYTES_PER_FITTING_TASK / num_cores)
    return min(
        num_waves * num_cores, math.ceil(corpus_bytes / _MIN_BYTES_PER_FITTING_TASK)
    )


def find_leaks(
    df: DataFrame, benchmark_df: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Return ``(key, item_id, overlap, answer_found)`` for each row of ``df`` and each item leaked into it.

    ``benchmark_df`` has the columns ``item_id``, ``text`` and optionally ``answer``. If an item has no answer, its
    last quarter is used instead. Long items are split into segments of up to 64 words and count as leaked if any
    segment matches. Items that are null or shorter than ``min_item_words`` are skipped, because their matches
    cannot be distinguished from chance.
    """
    texts_df = df.select(document_key().alias("key"), text_or_empty().alias("text"))
    answer = F.col("answer") if "answer" in benchmark_df.columns else F.lit(None)
    items_df = benchmark_df.select(
        F.col("item_id").cast("bigint"),
        text_or_empty().alias("text"),
        answer.cast("string").alias("answer"),
    )
    items_df = materialize(items_df.distinct(), "benchmark")
    benchmark_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 1)
    ).first()[0]
    if not benchmark_bytes:
        return df.sparkSession.createDataFrame([], _MATCHES_SCHEMA)

    num_cores = df.sparkSession.sparkContext.defaultParallelism
    frequencies = document_frequencies(texts_df.select("text"), config.terms)
    weights = inverse_document_frequencies(frequencies)
    corpus_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    corpus_df = texts_df.select("text").coalesce(
        _num_fitting_tasks(corpus_bytes, num_cores)
    )

    num_blocks = math.ceil(benchmark_bytes / config.block_bytes)
    match_dfs = []
    # Downweight the corpus so that it contributes no more to the fit than the benchmark block does.
    corpus_df = corpus_df.withColumn(
        "mass", F.lit(min(1.0, benchmark_bytes / num_blocks / corpus_bytes))
    )
    for block_id in range(num_blocks):
        block_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        )
        training_df = corpus_df.union(block_df.select("text", F.lit(1.0)).coalesce(1))
        basis = latent_basis(training_df, weights, config.rank)
        match_dfs.append(
            _search(
                texts_df, _BenchmarkIndex(block_df.toArrow(), weights, basis, config)
            )
        )
    return reduce(DataFrame.union, match_dfs)


def flag_contaminated(
    df: DataFrame, benchmark_df: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Add ``contaminated``, the ``leaked_items`` count, and the ``item_id`` and ``overlap`` of the top match.

    The top match has the highest overlap, with ties broken by the lowest ``item_id``. Null and empty texts are
    never flagged, and an empty benchmark flags nothing. Duplicate rows get identical results, and rows with
    null ids are still searched.
    """
    key_col = unused_column_name(df, "key")
    summary_col = unused_column_name(df, "found")
    summary = F.struct(
        F.count("*").alias("items"),
        F.min_by("item_id", F.struct(-F.col("overlap"), "item_id")).alias("item_id"),
        F.max("overlap").alias("overlap"),
    )
    leaks_df = (
        find_leaks(df, benchmark_df, config)
        .groupBy("key", "item_id")
        .agg(F.max("overlap").alias("overlap"))
    )
    leaks_df = leaks_df.groupBy(F.col("key").alias(key_col)).agg(
        summary.alias(summary_col)
    )
    joined_df = materialize_and_join(
        df.withColumn(key_col, document_key()), leaks_df, [key_col], key_col
    )
    output_columns = {
        "contaminated": F.col(summary_col).isNotNull(),
        "leaked_items": F.coalesce(f"{summary_col}.items", F.lit(0)),
        "item_id": F.col(f"{summary_col}.item_id"),
        "overlap": F.coalesce(f"{summary_col}.overlap", F.lit(0.0)),
    }
    return joined_df.withColumns(output_columns).drop(key_col, summary_col)
