"""Language identification using one interpolated Kneser-Ney character model per language.

The predicted language is the one whose model has the lowest cross-entropy, in nats per character. Held-out
labelled texts calibrate two things: how a cross-entropy margin maps to a probability, and the excess
cross-entropy above which a text is rejected as an unknown language.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    run_starts,
    broadcast_model,
    text_chunks,
    with_computed_columns,
)
from millrace.llm.documents import text_or_empty, uniform
from millrace.llm.words import GOLDEN_RATIO_64
from millrace.operators.skew import top_n_per_key, materialize_and_join
from millrace.scratch import materialize

UNDETERMINED = "und"

_SPACE = 0x20
_CHUNK_CHARS = 2**20
_CALIBRATION_SHARE = 0.2
_MIN_TEXTS_TO_CALIBRATE = 25
_MAX_CALIBRATION_TEXTS = 50_000
_MIN_MISFIT_LIMIT = 0.5


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings for character n-gram models of the given ``order``.

    Whole texts are sampled down to about ``sample_chars`` characters per language. ``max_ngrams`` caps the
    total number of n-grams across all models. ``false_rejections`` is the acceptable rejection rate for texts
    in known languages.
    """

    order: int = 4
    sample_chars: int = 8_000_000
    max_ngrams: int = 2_000_000
    false_rejections: float = 0.001


@cache
def _letter_table() -> np.ndarray:
    """Return a code point lookup table that maps letters to lower case and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else _SPACE for c in characters], np.uint32
    )


def _encode_texts(
    texts: pa.Array, letter_table: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return normalised code points and text lengths. One space follows each word; texts are left-padded with spaces."""
    codes = letter_table[
        np.frombuffer(" ".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32)
    ]
    keep_mask = codes != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    raw_lengths = pc.utf8_length(texts).to_numpy() + 1
    lengths = np.add.reduceat(
        keep_mask, np.cumsum(raw_lengths) - raw_lengths, dtype=np.int64
    )
    return (
        np.insert(
            codes[keep_mask], np.repeat(np.cumsum(lengths) - lengths, order - 1), _SPACE
        ),
        lengths,
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_RATIO_64
    return hashes


def _unique_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``ngrams`` and the inverse indices that map each input row to them."""
    inverse, hashes = pd.factorize(_hash_ngrams(ngrams), size_hint=2**16)
    unique_indices = np.empty(len(hashes), np.int64)
    unique_indices[inverse] = np.arange(len(ngrams))
    return ngrams[unique_indices], inverse


def _iter_ngram_blocks(
    codes: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the distinct n-grams and each character's n-gram index and text index, in blocks of bounded size."""
    segment_ids = np.column_stack(
        [np.arange(len(lengths)), np.full(len(lengths), -1)]
    ).astype(np.int32)
    text_ids = np.repeat(
        segment_ids.ravel(),
        np.column_stack([lengths, np.full(len(lengths), order - 1)]).ravel(),
    )
    for start in range(0, len(codes) - order + 1, 2 * _CHUNK_CHARS):
        ngrams = np.lib.stride_tricks.sliding_window_view(
            codes[start : start + 2 * _CHUNK_CHARS + order - 1], order
        )
        distinct, ngram_ids = _unique_ngrams(ngrams)
        block_text_ids = text_ids[start : start + len(ngrams)]
        yield distinct, ngram_ids[block_text_ids >= 0], block_text_ids[
            block_text_ids >= 0
        ]


@dataclass(frozen=True)
class _SortedTable:
    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class KneserNey:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``), from unigrams up."""

    shares: list[_SortedTable]
    leftovers: list[_SortedTable]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> KneserNey:
        """Fit a model from distinct highest-order n-grams. Lower orders use continuation counts."""
        discounted_probs, backoff_weights = [], []
        while ngrams.shape[1]:
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.5, 0.9)
            contexts, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            hash_order = np.argsort(hashes := _hash_ngrams(ngrams))
            discounted_probs.insert(
                0,
                _SortedTable(
                    hashes[hash_order],
                    ((counts - discount) / totals[context_ids])[hash_order],
                ),
            )
            backoff_weights.insert(
                0, _SortedTable(contexts, discount * np.bincount(context_ids) / totals)
            )
            ngrams, suffix_ids = _unique_ngrams(ngrams[:, 1:])
            counts = np.bincount(suffix_ids)
        return cls(discounted_probs, backoff_weights)


def ngram_probabilities(
    models: list[KneserNey], ngrams: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Return, per model, the probability of each n-gram's last character given the preceding ones."""
    probabilities = np.full((len(models), len(ngrams)), 1 / alphabet_size)
    for level in range(ngrams.shape[1]):
        suffixes, suffix_ids = np.unique(
            _hash_ngrams(ngrams[:, -level - 1 :]), return_inverse=True
        )
        contexts, context_ids = np.unique(
            _hash_ngrams(ngrams[:, -level - 1 : -1]), return_inverse=True
        )
        for model, row in zip(models, probabilities):
            row *= model.leftovers[level].get(contexts, 1.0)[context_ids]
            row += model.shares[level].get(suffixes, 0.0)[suffix_ids]
    return probabilities


@dataclass(frozen=True)
class LanguageModels:
    """One model for each of ``languages``, with the calibration parameters."""

    languages: list[str]
    models: list[KneserNey]
    order: int
    letters: np.ndarray
    alphabet: int
    usual_entropy: np.ndarray
    sharpness: float = 1.0
    misfit_limit: float = np.inf

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy under each model, in nats per character, and its character count."""
        codes, lengths = _encode_texts(texts, self.letters, self.order)
        totals = np.zeros((len(texts), len(self.models)))
        for distinct, ngram_ids, text_ids in _iter_ngram_blocks(
            codes, lengths, self.order
        ):
            text_starts = np.flatnonzero(run_starts(text_ids))
            for language, neg_log_probs in enumerate(
                -np.log(ngram_probabilities(self.models, distinct, self.alphabet))
            ):
                totals[text_ids[text_starts], language] += np.add.reduceat(
                    neg_log_probs[ngram_ids], text_starts
                )
        return totals / np.maximum(lengths, 1)[:, None], lengths

    def posteriors(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each language's probability. Characters are not independent, so logits scale with sqrt(length)."""
        odds = np.exp(
            (entropies.min(axis=1, keepdims=True) - entropies)
            * np.sqrt(lengths)[:, None]
            * self.sharpness
        )
        return odds / odds.sum(axis=1, keepdims=True)

    def misfits(self, entropies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the cross-entropy in excess of the predicted language's baseline, scaled down for short texts."""
        excess = entropies.min(axis=1) - self.usual_entropy[entropies.argmin(axis=1)]
        return excess * np.sqrt(lengths / (lengths + 100))

    def identify(self, texts: pa.Array) -> list:
        """Compute the columns that ``identify_language`` adds."""
        if not self.languages:
            return [[value] * len(texts) for value in (UNDETERMINED, 0.0, None, True)]
        entropies, lengths = self.entropies(texts)
        has_no_letters = lengths == 0
        labels = np.array([*self.languages, UNDETERMINED], object)
        return [
            labels[np.where(has_no_letters, -1, entropies.argmin(axis=1))],
            np.where(
                has_no_letters, 0.0, self.posteriors(entropies, lengths).max(axis=1)
            ),
            pa.array(entropies.min(axis=1), mask=has_no_letters),
            has_no_letters | (self.misfits(entropies, lengths) > self.misfit_limit),
        ]


def _sample_training_texts(
    labelled: DataFrame, config: LanguageTrainingConfig
) -> DataFrame:
    """Sample distinct labelled texts that contain a letter.

    The ``calibrates`` column flags the calibration holdout, taken only from languages with enough texts.
    """
    texts = labelled.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    texts = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    distinct = texts.select(
        "lang", F.xxhash64("text"), F.length("text").alias("chars")
    ).distinct()
    language_sizes = distinct.groupBy("lang").agg(
        F.sum("chars").alias("chars"), F.count("*").alias("texts")
    )
    sample_fraction = F.greatest(
        config.sample_chars / F.col("chars"), _MIN_TEXTS_TO_CALIBRATE / F.col("texts")
    )
    is_holdout = (F.col("texts") >= _MIN_TEXTS_TO_CALIBRATE) & (
        uniform("lang", "text") < _CALIBRATION_SHARE
    )
    sample = materialize_and_join(texts, language_sizes, ["lang"], "text").where(
        uniform("text") <= sample_fraction
    )
    return materialize(
        sample.select("lang", "text", is_holdout.alias("calibrates")).distinct(),
        "language-sample",
    )


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    letter_table = broadcast_model(texts.sparkSession, _letter_table())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 4 * _CHUNK_CHARS):
            for language in chunk["lang"].unique():
                lang_texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                for distinct, ngram_ids, _ in _iter_ngram_blocks(
                    *_encode_texts(lang_texts, letter_table.value, order), order
                ):
                    counts = np.bincount(ngram_ids, minlength=len(distinct))
                    ngrams = pa.array(
                        np.ascontiguousarray(distinct[counts > 0])
                        .view(f"<U{order}")
                        .ravel(),
                        pa.string(),
                    )
                    languages = pa.repeat(language, len(ngrams))
                    yield pa.record_batch(
                        {"lang": languages, "gram": ngrams, "count": counts[counts > 0]}
                    )

    counts = texts.select("lang", "text").mapInArrow(
        count_partition, "lang string, gram string, count bigint"
    )
    return counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _calibrate(
    models: LanguageModels, texts: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    broadcast = broadcast_model(texts.sparkSession, models)

    def compute_entropies(chunk: pa.Array) -> list:
        entropies, lengths = broadcast.value.entropies(chunk)
        return [list(entropies), lengths]

    scored = with_computed_columns(
        texts, "entropies array<double>, chars bigint", compute_entropies, "text"
    )
    scored = scored.select("lang", "entropies", "chars", F.crc32("text").alias("turn"))
    holdout = scored.orderBy("turn").limit(_MAX_CALIBRATION_TEXTS).toArrow().to_pandas()
    holdout = holdout[holdout["lang"].isin(models.languages)]
    if holdout.empty:
        return models
    entropies = np.stack(holdout["entropies"].tolist())
    lengths = holdout["chars"].to_numpy()
    label_index = np.arange(len(holdout)), pd.Index(models.languages).get_indexer(
        holdout["lang"]
    )

    def log_loss(sharpness: float) -> float:
        """Return the log loss plus a weak prior that keeps the sharpness finite when no text is misclassified."""
        posteriors = replace(models, sharpness=sharpness).posteriors(entropies, lengths)
        return (
            np.log(sharpness) ** 2
            - np.log(np.maximum(posteriors[label_index], 1e-4)).sum()
        )

    # Rejection is disabled for languages without calibration texts.
    baseline = pd.Series(entropies[label_index]).groupby(label_index[1]).median()
    baseline = baseline.reindex(
        range(len(models.languages)), fill_value=np.finfo(float).max
    ).to_numpy()
    models = replace(
        models,
        usual_entropy=baseline,
        sharpness=min(np.geomspace(0.05, 20, 41), key=log_loss),
    )
    threshold = np.quantile(
        models.misfits(entropies, lengths), 1 - false_rejection_rate, method="higher"
    )
    return replace(models, misfit_limit=max(threshold, _MIN_MISFIT_LIMIT))


def fit_language_models(
    labelled: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModels:
    """Fit models on ``text`` and ``lang``. Rows without a label or a letter are ignored, and duplicates count once."""
    sample = _sample_training_texts(labelled, config)
    ngram_limit = config.max_ngrams // max(sample.select("lang").distinct().count(), 1)
    counts = _count_ngrams(sample.where("NOT calibrates"), config.order).withColumn(
        "rarity", -F.col("count")
    )
    counts = (
        top_n_per_key(counts, ["lang"], ["rarity", "gram"], ngram_limit)
        .drop("rarity")
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    fitted_models = []
    for language in languages:
        lang_counts = counts.filter(pc.equal(counts["lang"], language))
        ngrams = np.frombuffer(
            "".join(lang_counts["gram"].to_pylist()).encode("utf-32-le"), np.uint32
        )
        fitted_models.append(
            KneserNey.estimate(
                ngrams.reshape(-1, config.order), lang_counts["count"].to_numpy()
            )
        )
    letter_table = _letter_table()
    alphabet_size = np.count_nonzero(np.bincount(letter_table))
    models = LanguageModels(
        languages,
        fitted_models,
        config.order,
        letter_table,
        alphabet_size,
        np.zeros(len(languages)),
    )
    return (
        _calibrate(models, sample.where("calibrates"), config.false_rejections)
        if languages
        else models
    )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, the ``cross_entropy`` and a ``rejected`` flag.

    Each row is scored independently, using only its full ``text``. A rejected text still reports its closest
    language. Null texts and texts without letters are rejected as ``und`` with score 0, as is every text if no
    models were fitted. Ties between languages are broken alphabetically.
    """
    broadcast = broadcast_model(docs.sparkSession, models)
    output_schema = (
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    return with_computed_columns(
        docs,
        output_schema,
        lambda texts: broadcast.value.identify(texts),
        text_or_empty(),
        chunk_bytes=_CHUNK_CHARS,
    )
