"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The tree's symbols are the frequent words, an end-of-text marker, and classes that group all other words by
their last two bytes; word probabilities within a class use add-one smoothing. The tree is built level by level,
rescanning the corpus for each. A frequent context becomes a state if its next-symbol distribution diverges from
that of its suffix, and each token is scored using the longest state that is a suffix of its history.

Counts cover the whole training corpus and count thresholds are absolute, so the vocabulary and the tree grow
with the corpus. Both are kept as DataFrames. The most frequent entries are broadcast, and the rest are joined.

N-grams take several times the space of their source text. Edge counting and scoring are therefore split into
enough passes to limit scratch files to a few bytes per token. Each pass's files are deleted before the next starts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import count_keys, broadcast_model, with_computed_columns
from millrace.llm.documents import unused_column_name, text_or_empty
from millrace.llm.packets import (
    BYTES_PER_COUNTED_KEY,
    BYTES_PER_LOOKUP_KEY,
    as_binary,
    count_labelled_keys,
    lookup_and_sum,
)
from millrace.llm.words import GOLDEN_RATIO_64, TokenizedTexts, mix64
from millrace.operators.skew import fits_broadcast, hot_keys, materialize_and_join
from millrace.scratch import (
    checkpoint_root,
    materialize,
    materialize_isolated,
    temporary_folder,
)
from millrace.session import eager_shuffle_cleanup
from millrace.sources.folders import Location

# The low bits of a word key hold its class. A symbol is a word key, or a placeholder hash for a class or end-of-text.
_NUM_WORD_CLASSES = 256
_END_KEY = 0
_PLACEHOLDER_SYMBOLS = mix64(
    np.arange(1, _NUM_WORD_CLASSES + 2, dtype=np.uint64) * GOLDEN_RATIO_64
).view(np.int64)
_END_SYMBOL = _PLACEHOLDER_SYMBOLS[_NUM_WORD_CLASSES]

# An edge key is its context key rotated left by this many bits, XORed with its symbol.
_ROTATION = 13

_MAX_SIEVE_CELLS = 2**21
_HOT_KEY_ROWS = 10_000

# Disk budget per pass, and the estimated size of a token in raw text and in the copies written for the symbol join.
_COUNTING_BYTES_PER_TOKEN = 10
_SCORING_BYTES_PER_TOKEN = 7
_MIN_BYTES_PER_PASS = 2**28
_TEXT_BYTES_PER_TOKEN = 6
_JOINED_BYTES_PER_TOKEN = 14


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Settings that control tree growth.

    A word needs ``symbol_count`` occurrences to be a symbol. A context needs ``min_count`` occurrences, as does a
    symbol following it to get its own probability. A context becomes a state if it diverges from its suffix by at
    least ``min_divergence`` nats and ``significance`` standard deviations.

    Entries that account for at least ``dictionary_share`` of the training tokens are broadcast instead of joined.
    This does not affect scores.
    """

    max_depth: int = 3
    symbol_count: int = 9
    dictionary_share: float = 2.5e-7
    min_divergence: float = 0.01
    significance: float = 3.0
    min_count: int = 3
    discount: float = 0.9
    prior_weight: float = 20.0


@dataclass(frozen=True)
class WordModel:
    """A fitted suffix tree, its ``(key, count)`` vocabulary table, and in-memory counts of the most frequent words.

    ``edges[d]`` holds the ``key``, ``count`` and ``probability`` of each ``symbol`` following a context of ``d``
    symbols, which is itself an edge of the previous level. ``contexts[d - 1]`` holds an ``is_state`` flag for each
    such ``context``, and the ``backoff`` factor for symbols that have no edge from it.
    """

    growth: SuffixTreeConfig
    vocabulary: DataFrame
    dictionary: pd.Series
    edges: tuple[DataFrame, ...]
    contexts: tuple[DataFrame, ...]
    tokens: int
    types: int


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all word and end-of-text tokens, and the start offset of each text."""
    words = TokenizedTexts.verbatim(pc.ascii_lower(texts))
    byte_values = np.frombuffer(words.data, np.uint8)
    word_suffixes = (
        byte_values[np.maximum(words.ends - 2, words.starts)].astype(np.int64) << 8
        | byte_values[words.ends - 1]
    )
    classes = (mix64(np.arange(2**16, dtype=np.uint64)) % _NUM_WORD_CLASSES)[
        word_suffixes
    ]
    keys = (words.hashes() // _NUM_WORD_CLASSES * _NUM_WORD_CLASSES + classes).view(
        np.int64
    )
    return np.insert(keys, words.borders[1:], _END_KEY), words.borders[:-1] + np.arange(
        len(texts)
    )


def _map_to_symbols(
    keys: np.ndarray, is_symbol: np.ndarray, joined_symbols: pa.ListArray
) -> np.ndarray:
    """Map tokens to symbols. Words not flagged by ``is_symbol`` or listed in ``joined_symbols`` map to their class."""
    if len(joined_keys := joined_symbols.flatten()):
        is_symbol = is_symbol | pd.Index(keys).isin(joined_keys.to_numpy())
    return np.where(
        keys == _END_KEY,
        _END_SYMBOL,
        np.where(is_symbol, keys, _PLACEHOLDER_SYMBOLS[keys & (_NUM_WORD_CLASSES - 1)]),
    )


def _iter_edge_keys(
    symbols: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-token edge keys and a validity mask for each level from 0. End markers double as start markers."""
    keys = symbols
    has_edge = np.ones(len(symbols), bool)
    yield keys, has_edge
    for _ in range(depth):
        context_keys = np.roll(keys, 1).view(np.uint64)
        keys = (context_keys << _ROTATION | context_keys >> 64 - _ROTATION).view(
            np.int64
        ) ^ symbols
        yield keys, has_edge
        has_edge = np.roll(has_edge & (symbols != _END_SYMBOL), 1)


def _context_key() -> Column:
    rotated = F.col("key").bitwiseXOR(F.col("symbol"))
    return F.shiftrightunsigned(rotated, _ROTATION).bitwiseOR(
        F.shiftleft(rotated, 64 - _ROTATION)
    )


def _build_bloom_filter(table: DataFrame) -> np.ndarray:
    """Build a Bloom filter of a table's keys. False positives increase as it fills, but only affect performance."""
    bloom_filter = np.zeros(
        min(1 << table.count().bit_length(), _MAX_SIEVE_CELLS), np.int64
    )
    bitmask = F.expr(
        "bit_or(shiftleft(1L, int(shiftright(key, 8) & 63)) | shiftleft(1L, int(shiftright(key, 14) & 63)))"
    )
    blocks = (
        table.groupBy(F.shiftright("key", 20).bitwiseAND(len(bloom_filter) - 1))
        .agg(bitmask)
        .toArrow()
    )
    bloom_filter[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bitmask = 1 << (keys >> 8 & 63) | 1 << (keys >> 14 & 63)
    return bloom_filter[keys >> 20 & len(bloom_filter) - 1] & bitmask == bitmask


def _false_positive_rate(bloom_filter: np.ndarray) -> float:
    """Estimate the Bloom filter's false positive rate."""
    return float(
        np.mean(np.square(np.bitwise_count(bloom_filter.view(np.uint64)) / 64))
    )


def _turns(scratch_bytes: float, budget_bytes: float) -> int:
    return max(math.ceil(scratch_bytes / max(budget_bytes, _MIN_BYTES_PER_PASS)), 1)


def _count_rows_and_occurrences(counts: DataFrame) -> tuple[int, int]:
    return tuple(counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first())


def _materialize(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.parquet(folder.uri, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)


def _collect_frequent(
    counts: DataFrame, min_count: float, value: str = "count"
) -> pd.Series:
    frequent_rows = (
        counts.where(F.col("count") >= min_count)
        .select("key", value)
        .toArrow()
        .sort_by("key")
    )
    return pd.Series(frequent_rows[value].to_numpy(), frequent_rows["key"].to_numpy())


def _skew_join(
    rows: DataFrame, table: DataFrame, key: str, row_id_col: str
) -> DataFrame:
    """Inner join ``rows`` to ``table``, salting only the hot keys. ``table`` must not contain nulls."""
    if (skewed_keys := hot_keys(rows, key, row_id_col, _HOT_KEY_ROWS)) is None:
        return rows.join(table, key)
    salted = materialize_and_join(
        rows.join(skewed_keys, key, "left_semi"),
        table.join(skewed_keys, key, "left_semi"),
        [key],
        row_id_col,
    )
    return (
        rows.join(skewed_keys, key, "left_anti")
        .join(table, key)
        .unionByName(salted.dropna(subset=table.columns))
    )


def _rare_symbols(
    vocabulary: DataFrame, dictionary: pd.Series, growth: SuffixTreeConfig
) -> DataFrame | None:
    """Return the words that are symbols but too rare for ``dictionary``, or None if there are none."""
    rare_symbols = vocabulary.where(F.col("count") >= growth.symbol_count)
    if len(dictionary):
        rare_symbols = rare_symbols.where(F.col("count") < int(dictionary.min()))
    return None if rare_symbols.isEmpty() else rare_symbols


def _with_joined_symbols(
    docs: DataFrame,
    name: str,
    rare_symbols: DataFrame | None,
    dictionary: pd.Series,
    folder: Location,
) -> DataFrame:
    """Add column ``name`` with each text's word keys found in ``rare_symbols``. The join output stays in ``folder``."""
    empty_array = F.array().cast("array<bigint>")
    if rare_symbols is None:
        return docs.withColumn(name, empty_array)
    dictionary_broadcast = broadcast_model(docs.sparkSession, dictionary.index)
    row_id_col = unused_column_name(docs, "row")

    def extract_rare_words(texts: pa.Array) -> list[pa.Array]:
        keys, text_offsets = _tokenize(texts)
        return [
            _group_keys_by_text(
                keys, dictionary_broadcast.value.get_indexer(keys) < 0, text_offsets
            )
        ]

    docs = with_computed_columns(
        docs, f"{name} array<bigint>", extract_rare_words, text_or_empty()
    )
    with temporary_folder(docs.sparkSession) as temp_folder:
        docs = _materialize(
            docs.withColumn(row_id_col, F.monotonically_increasing_id()),
            temp_folder / "rare-words",
        )
        matches = _skew_join(
            docs.select(row_id_col, F.explode(F.array_distinct(name)).alias("key")),
            rare_symbols,
            "key",
            row_id_col,
        )
        matches = _materialize(
            matches.groupBy(row_id_col).agg(F.collect_list("key").alias(name)),
            temp_folder / "found",
        )
        docs = docs.drop(name).join(matches.hint("shuffle_hash"), row_id_col, "left")
        return _materialize(
            docs.withColumn(name, F.coalesce(name, empty_array)).drop(row_id_col),
            folder / "joined-symbols",
        )


def _group_keys_by_text(
    keys: np.ndarray, mask: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    indices = np.flatnonzero(mask)
    return pa.ListArray.from_arrays(
        np.searchsorted(indices, [*text_offsets, len(keys)]), keys[indices]
    )


def _pack_keys_by_text(
    keys: np.ndarray, mask: np.ndarray, text_offsets: np.ndarray
) -> pa.Array:
    indices = np.flatnonzero(mask)
    return as_binary(keys[indices], np.searchsorted(indices, text_offsets))


def _count_edges(
    texts: DataFrame,
    words: Broadcast,
    prev_edges: DataFrame,
    depth: int,
    tokens: int,
    min_count: int,
    folder: Location,
) -> DataFrame:
    """Return ``(key, suffix, count)`` for the edges of one level.

    An edge can only reach ``min_count`` if both its context and its suffix are in ``prev_edges``.
    """
    # The first level runs in a single pass because the tree is not using any disk space yet.
    bloom_broadcast, num_candidates, num_passes = None, tokens, 1
    if depth > 1:
        bloom_filter, (_, covered_tokens) = _build_bloom_filter(
            prev_edges
        ), _count_rows_and_occurrences(prev_edges)
        bloom_broadcast = broadcast_model(texts.sparkSession, bloom_filter)
        pruned_fraction = (1 - covered_tokens / tokens) * (
            1 - _false_positive_rate(bloom_filter)
        )
        num_candidates = tokens * (1 - pruned_fraction) ** 2
        num_passes = _turns(
            num_candidates * BYTES_PER_COUNTED_KEY, tokens * _COUNTING_BYTES_PER_TOKEN
        )

    def extract_edges(pass_index: int, rows: pa.RecordBatch) -> np.ndarray:
        token_keys = _tokenize(rows["text"])[0]
        symbols = _map_to_symbols(
            token_keys, words.value.get_indexer(token_keys) >= 0, rows["symbols"]
        )
        *_, (suffixes, _), (keys, has_edge) = _iter_edge_keys(symbols, depth)
        if bloom_broadcast is not None:
            passes_filter = _might_contain(bloom_broadcast.value, suffixes)
            has_edge = has_edge & passes_filter & np.roll(passes_filter, 1)
        indices = np.flatnonzero(
            has_edge & ((keys & 2**32 - 1) * num_passes >> 32 == pass_index)
        )
        return np.stack([keys[indices], suffixes[indices]])

    counts_by_pass = [
        _materialize(
            count_labelled_keys(
                texts,
                partial(extract_edges, pass_index),
                min_count,
                num_candidates / num_passes,
            ),
            folder / f"turn-{pass_index}",
        )
        for pass_index in range(num_passes)
    ]
    return reduce(DataFrame.union, counts_by_pass).withColumnRenamed("label", "suffix")


def _evaluate_contexts(
    edges: DataFrame, prev_edges: DataFrame, growth: SuffixTreeConfig
) -> DataFrame:
    """Test each context for divergence from its suffix's ``expected`` frequencies, and compute its smoothing terms."""
    count = F.col("count")
    context_count = F.col("seen")
    num_edges = F.col("listed")
    contexts = edges.groupBy("context").agg(
        F.count("*").alias("listed"),
        F.sum(count).alias("count"),
        F.sum(count * F.log(count / F.col("expected"))).alias("log_ratios"),
        *(
            F.greatest(1 - F.sum(name), F.lit(1e-12)).alias(f"{name}_rest")
            for name in ("expected", "inherited")
        ),
    )
    contexts = contexts.join(
        prev_edges.select(F.col("key").alias("context"), count.alias("seen")), "context"
    )
    residual_count = context_count - count
    prior = growth.prior_weight + growth.discount * num_edges
    log_likelihood_ratio = F.col("log_ratios") - count * F.log(context_count)
    log_likelihood_ratio += residual_count * F.log(
        F.greatest(residual_count, F.lit(1)) / (context_count * F.col("expected_rest"))
    )
    # Twice the log-likelihood ratio is the G statistic, with one degree of freedom per edge.
    is_significant = (
        2 * log_likelihood_ratio
        >= num_edges + growth.significance * F.sqrt(2 * num_edges)
    )
    is_state = is_significant & (
        log_likelihood_ratio >= growth.min_divergence * context_count
    )
    backoff = F.when(
        is_state,
        (residual_count / F.col("inherited_rest") + prior)
        / (context_count + growth.prior_weight),
    ).otherwise(1.0)
    return contexts.select(
        "context",
        context_count,
        prior.alias("prior"),
        is_state.alias("is_state"),
        backoff.alias("backoff"),
    )


def _build_level(
    counts: DataFrame, prev_edges: DataFrame, growth: SuffixTreeConfig, folder: Location
) -> tuple[DataFrame, DataFrame]:
    """Build the edges and contexts of one level. A context that is not a state inherits its suffix's distribution."""
    count, context_count, inherited_prob, is_state = map(
        F.col, ("count", "seen", "inherited", "is_state")
    )
    smoothed_prob = (count - growth.discount + F.col("prior") * inherited_prob) / (
        context_count + growth.prior_weight
    )
    suffixes = prev_edges.selectExpr(
        "key AS suffix", "symbol", "frequency AS expected", "probability AS inherited"
    )
    edges = _materialize(
        _skew_join(counts, suffixes, "suffix", "key").drop("suffix"),
        folder / "suffixes",
    )
    edges = edges.withColumn("context", _context_key())
    contexts = materialize(_evaluate_contexts(edges, prev_edges, growth), "contexts")
    edges = _skew_join(edges, contexts, "context", "key").select(
        *("key", "symbol", "count"),
        F.when(is_state, count / context_count)
        .otherwise(F.col("expected"))
        .alias("frequency"),
        F.when(is_state, smoothed_prob).otherwise(inherited_prob).alias("probability"),
        F.when(
            is_state, F.log10(smoothed_prob / (inherited_prob * F.col("backoff")))
        ).alias("log_factor"),
    )
    return materialize(edges, "edges"), contexts


def _total_mass(tokens: int, vocab_size: int) -> int:
    """Return the sum of all symbols' add-one counts. End-of-text is counted even for an empty corpus."""
    return tokens + max(vocab_size, 1) + _NUM_WORD_CLASSES


def _build_root_edges(
    vocabulary: DataFrame, total_mass: int, tokens: int, growth: SuffixTreeConfig
) -> DataFrame:
    """Build the edges of the empty context, one per symbol."""
    key, count = F.col("key"), F.col("count")
    class_symbol = F.get(
        F.lit(_PLACEHOLDER_SYMBOLS), F.pmod(key, _NUM_WORD_CLASSES).cast("int")
    )
    symbol = (
        F.when(key == _END_KEY, int(_END_SYMBOL))
        .when(count >= growth.symbol_count, key)
        .otherwise(class_symbol)
    )
    words = vocabulary.select(symbol.alias("symbol"), count, (count + 1).alias("mass"))
    unseen_words = (
        vocabulary.sparkSession.range(0, _NUM_WORD_CLASSES, 1, 1)
        .toDF("key")
        .select(class_symbol, F.lit(0), F.lit(1))
    )
    symbols = (
        words.union(unseen_words)
        .groupBy("symbol")
        .agg(
            F.sum(count).alias("count"),
            (F.sum(count) / max(tokens, 1)).alias("frequency"),
            (F.sum("mass") / total_mass).alias("probability"),
        )
    )
    return materialize(symbols.withColumn("key", F.col("symbol")), "symbols")


def fit_word_model(
    docs: DataFrame, growth: SuffixTreeConfig = SuffixTreeConfig()
) -> WordModel:
    """Fit a model on every row's ``text``, tokenized as hashed, ASCII-lowercased words plus an end-of-text token."""
    texts = docs.select(text_or_empty().alias("text"))
    scratch_root = Location(docs.sparkSession, checkpoint_root(docs.sparkSession))
    with eager_shuffle_cleanup(
        docs.sparkSession
    ), scratch_root.temporary_subfolder() as texts_folder:
        vocabulary = materialize(
            count_keys(texts, lambda rows: _tokenize(rows["text"])[0]), "vocabulary"
        )
        vocab_size, num_tokens = _count_rows_and_occurrences(vocabulary)
        min_broadcast_count = num_tokens * growth.dictionary_share
        if growth.symbol_count < min_broadcast_count and fits_broadcast(
            vocabulary.where(F.col("count") >= growth.symbol_count)
        ):
            min_broadcast_count = growth.symbol_count
        dictionary = _collect_frequent(vocabulary, min_broadcast_count)
        words_broadcast = broadcast_model(
            docs.sparkSession, dictionary.index[dictionary >= growth.symbol_count]
        )
        rare_symbols = _rare_symbols(vocabulary, dictionary, growth)
        texts = _with_joined_symbols(
            texts, "symbols", rare_symbols, dictionary, texts_folder
        )

        edges, contexts = (
            _build_root_edges(
                vocabulary, _total_mass(num_tokens, vocab_size), num_tokens, growth
            ),
        ), ()
        while len(edges) <= growth.max_depth and not edges[-1].isEmpty():
            with scratch_root.temporary_subfolder() as level_folder:
                counts = _count_edges(
                    texts,
                    words_broadcast,
                    edges[-1],
                    len(edges),
                    num_tokens,
                    growth.min_count,
                    level_folder,
                )
                level_edges, level_contexts = _build_level(
                    counts, edges[-1], growth, level_folder
                )
            edges, contexts = (*edges, level_edges), (*contexts, level_contexts)
    return WordModel(
        growth, vocabulary, dictionary, edges, contexts, num_tokens, vocab_size
    )


def _compute_ngram_factors(model: WordModel) -> DataFrame:
    """Return ``(key, count, log_factor)``, where ``log_factor`` is an n-gram's score contribution per occurrence.

    As a state, an n-gram applies its backoff to the next token. As an edge of a state, it cancels that backoff and
    replaces the inherited probability with its own. Across levels, this telescopes to the longest state's probability.
    """
    factor_dfs = [
        model.edges[0].selectExpr("key", "count", "0D AS log_factor").limit(0)
    ]
    for edges, contexts in zip(model.edges[1:], model.contexts):
        factor_dfs.append(
            edges.where("log_factor IS NOT NULL").select("key", "count", "log_factor")
        )
        factor_dfs.append(
            contexts.where("is_state").select("context", "seen", F.log10("backoff"))
        )
    factors_by_ngram = reduce(DataFrame.union, factor_dfs).groupBy("key")
    return materialize(
        factors_by_ngram.agg(
            F.max("count").alias("count"), F.sum("log_factor").alias("log_factor")
        ),
        "factors",
    )


@dataclass(frozen=True)
class _Scorer:
    """Map-side scorer holding frequent word counts, frequent n-gram log factors, and a Bloom filter of rare n-grams."""

    growth: SuffixTreeConfig
    dictionary: pd.Series
    factors: pd.Series
    sieve: np.ndarray

    def score(
        self, texts: pa.Array, joined_symbols: pa.ListArray
    ) -> list[pa.StructArray]:
        """Return partial scores from the broadcast data, and the word and n-gram keys that still need a join."""
        keys, text_offsets = _tokenize(texts)
        counts = self.dictionary.reindex(keys, fill_value=0).to_numpy()
        symbols = _map_to_symbols(
            keys, counts >= max(self.growth.symbol_count, 1), joined_symbols
        )
        ngram_keys, has_edge = (
            np.column_stack(arrays).ravel()
            for arrays in zip(*_iter_edge_keys(symbols, self.growth.max_depth))
        )
        factors = self.factors.reindex(ngram_keys).to_numpy()
        ngram_offsets = text_offsets * (self.growth.max_depth + 1)
        is_missing = np.isnan(factors)
        fields = {
            "tokens": np.diff(text_offsets, append=len(keys)),
            "log_counts": np.add.reduceat(np.log10(counts + 1), text_offsets),
            "log_factors": np.add.reduceat(
                np.where(has_edge & ~is_missing, factors, 0), ngram_offsets
            ),
            "words": _pack_keys_by_text(keys, counts == 0, text_offsets),
            "runs": _pack_keys_by_text(
                ngram_keys,
                has_edge & is_missing & _might_contain(self.sieve, ngram_keys),
                ngram_offsets,
            ),
        }
        return [pa.StructArray.from_arrays(list(fields.values()), list(fields))]


def _compute_scores(
    docs: DataFrame,
    symbols: str,
    model: WordModel,
    scorer: Broadcast,
    rare_factors: DataFrame,
) -> DataFrame:
    """Score with the broadcast ``scorer``, then look up the remaining keys in the vocabulary and ``rare_factors``."""
    row_id_col, partial_col, words_col, ngrams_col = (
        unused_column_name(docs, name) for name in ("row", "local", "words", "runs")
    )
    partial_schema = "tokens bigint, log_counts double, log_factors double, words binary, runs binary"
    scored = with_computed_columns(
        docs,
        f"{partial_col} struct<{partial_schema}>",
        lambda *inputs: scorer.value.score(*inputs),
        text_or_empty(),
        symbols,
    )
    partial_with_counts = F.col(partial_col)
    for key_field in ("words", "runs"):
        partial_with_counts = partial_with_counts.withField(
            f"n_{key_field}", F.expr(f"octet_length({partial_col}.{key_field}) DIV 8")
        )
    scored = scored.drop("text", symbols).withColumns(
        {partial_col: partial_with_counts, row_id_col: F.monotonically_increasing_id()}
    )
    scored = materialize(scored, "local-scores")

    def sum_lookup_values(
        name: str, keys: str, table: DataFrame, value: Column
    ) -> DataFrame:
        expected_key_count = (
            scored.agg(F.sum(f"{partial_col}.n_{keys}")).first()[0] or 0
        ) + table.count()
        lookup_keys = scored.select(row_id_col, f"{partial_col}.{keys}").toDF(
            "row", "keys"
        )
        sums = lookup_and_sum(
            lookup_keys, table.withColumn("value", value), expected_key_count
        )
        return materialize(
            sums.select("row", F.struct("known", "total")).toDF(row_id_col, name),
            "joined-scores",
        )

    word_sums = sum_lookup_values(
        words_col, "words", model.vocabulary, F.log10(F.col("count") + 1)
    )
    ngram_sums = sum_lookup_values(
        ngrams_col, "runs", rare_factors, F.col("log_factor")
    )
    num_tokens = F.col(f"{partial_col}.tokens")
    log_counts = F.col(f"{partial_col}.log_counts") + F.coalesce(
        f"{words_col}.total", F.lit(0.0)
    )
    log_factors = F.col(f"{partial_col}.log_factors") + F.coalesce(
        f"{ngrams_col}.total", F.lit(0.0)
    )
    output_columns = {
        "n_tokens": num_tokens,
        "n_known": num_tokens
        - F.col(f"{partial_col}.n_words")
        + F.coalesce(f"{words_col}.known", F.lit(0)),
        "base_score": log_counts
        - num_tokens * float(np.log10(model.tokens + model.types + 1)),
        "score": log_counts
        + log_factors
        - num_tokens * float(np.log10(_total_mass(model.tokens, model.types))),
    }
    scored = scored.join(word_sums, row_id_col, "left").join(
        ngram_sums, row_id_col, "left"
    )
    return scored.withColumns(output_columns).drop(
        row_id_col, partial_col, words_col, ngrams_col
    )


def score_texts(docs: DataFrame, model: WordModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` and the log10 probabilities ``score`` and ``base_score``.

    ``base_score`` is a unigram baseline with add-one smoothing. A null or empty text is a single end-of-text
    token. Rows are scored independently, regardless of id. An empty model gives 0 for ``n_known`` and
    ``base_score``. ``docs`` is read once per pass, so it must be deterministic.
    """
    spark = docs.sparkSession
    symbols_col = unused_column_name(docs, "symbols")
    with eager_shuffle_cleanup(spark):
        factors = _compute_ngram_factors(model)
        min_broadcast_count = model.tokens * model.growth.dictionary_share
        frequent_factors = _collect_frequent(factors, min_broadcast_count, "log_factor")
        rare_factors = factors.where(F.col("count") < min_broadcast_count)
        bloom_filter = _build_bloom_filter(rare_factors)
        rare_symbols = _rare_symbols(model.vocabulary, model.dictionary, model.growth)
        scorer = broadcast_model(
            spark,
            _Scorer(model.growth, model.dictionary, frequent_factors, bloom_filter),
        )

        estimated_tokens = (
            docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0]
            or 0
        ) / _TEXT_BYTES_PER_TOKEN
        lookups_per_token = (
            _count_rows_and_occurrences(rare_factors)[1] / max(model.tokens, 1)
            + _false_positive_rate(bloom_filter) * model.growth.max_depth
        )
        bytes_per_token = max(
            lookups_per_token * BYTES_PER_LOOKUP_KEY,
            0 if rare_symbols is None else _JOINED_BYTES_PER_TOKEN,
        )
        num_passes = _turns(
            estimated_tokens * bytes_per_token,
            estimated_tokens * _SCORING_BYTES_PER_TOKEN,
        )
        assigned_pass = F.pmod(
            F.xxhash64(*(name for name in ("doc_id", "text") if name in docs.columns)),
            num_passes,
        )

        def run_scoring_pass(pass_index: int, folder: Location) -> DataFrame:
            pass_docs = (
                docs.where(assigned_pass == pass_index) if num_passes > 1 else docs
            )
            pass_docs = _with_joined_symbols(
                pass_docs, symbols_col, rare_symbols, model.dictionary, folder
            )
            return _compute_scores(pass_docs, symbols_col, model, scorer, rare_factors)

        return reduce(
            DataFrame.union,
            [
                materialize_isolated(
                    spark, partial(run_scoring_pass, pass_index), "scores"
                )
                for pass_index in range(num_passes)
            ],
        )
