"""Remove passages that occurred earlier in the corpus, using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams. Identical windows share a minimiser, and
adjacent windows usually do too. Consecutive windows with the same minimiser form a segment (a super-k-mer),
which is shuffled to that minimiser's bucket as a single string. Sorting the bucket then groups identical
windows. Hashes are only used to partition and to select candidates; windows are compared byte for byte.

Frequent passages would skew the buckets. N-grams that are frequent in a sample are therefore ranked last,
so a window is partitioned by its rarer n-grams. Segments containing only frequent n-grams are deduplicated
map-side: each task sends the text once and flags later copies as duplicates. Sampling never affects the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    count_keys,
    run_starts,
    broadcast_model,
    text_chunks,
    with_computed_columns,
)
from millrace.llm.documents import (
    document_key,
    sanitize_utf8,
    shuffle_partitions,
    unused_column_name,
    text_or_empty,
    uniform,
)
from millrace.llm.words import GOLDEN_RATIO_64, TokenizedTexts, mix64
from millrace.scratch import materialize

# Source location of a segment. Known duplicates are shuffled without their text.
_ORIGIN_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("variant", "<u4"),
        ("start", "<i4"),
        ("windows", "u1"),
        ("repeat", "?"),
    ]
)

_SAMPLE_SHARE = 1 / 64
_FREQUENT_NGRAM_MIN_COUNT = 8
_MAX_FREQUENT_NGRAMS = 200_000
_FREQUENT_SLOTS = 2**22
_RANKED_LAST = np.uint64(2**63)

_MAX_SEGMENT_WINDOWS = 64
_MAX_CACHED_SEGMENTS = 100_000
_MAX_PENDING_BYTES = 12 * 2**20
_COMPRESSION_LEVEL = 6
_DICTIONARY_BYTES = 100_000
_DICTIONARY_TEXTS = 1_500
_DICTIONARY_TEXT_BYTES = 8_192


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for deduplicating windows of ``words`` words, partitioned by n-grams of ``minimiser_words`` words.

    One bucket is allocated per ``bucket_bytes`` of text. Only ``words`` affects the result.
    """

    words: int = 20
    minimiser_words: int = 4
    bucket_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if not 1 <= self.minimiser_words <= self.words:
            raise ValueError("minimiser_words must lie between 1 and words")


def _ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram of ``ngram_size`` words starting at each position."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _offsets_within_groups(group_sizes: np.ndarray) -> np.ndarray:
    return np.arange(group_sizes.sum()) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )


def _build_frequent_ngram_table(
    sample: DataFrame, config: SubstringDedupConfig
) -> np.ndarray:
    """Build a fixed-size lookup table that flags the hashes of the most frequent n-grams in a sample."""
    ngram_counts = count_keys(
        sample,
        lambda rows: _ngram_hashes(
            TokenizedTexts.verbatim(rows["text"]).hashes(), config.minimiser_words
        ),
    )
    top_ngrams = ngram_counts.filter(
        F.col("count") >= _FREQUENT_NGRAM_MIN_COUNT
    ).orderBy(F.desc("count"), "key")
    is_frequent = np.zeros(_FREQUENT_SLOTS, bool)
    is_frequent[
        top_ngrams.limit(_MAX_FREQUENT_NGRAMS).toArrow()["key"].to_numpy()
        % _FREQUENT_SLOTS
    ] = True
    return is_frequent


def _compression_dictionary(sample: DataFrame) -> bytes:
    """Train a zstd dictionary so small packets compress well. Larger corpora have more buckets and smaller packets."""
    short_texts = (
        sample.filter(F.octet_length("text") <= _DICTIONARY_TEXT_BYTES)
        .select("text")
        .limit(_DICTIONARY_TEXTS)
    )
    data = " ".join(short_texts.toArrow()["text"].to_pylist()).encode()
    examples = [data[start : start + 256] for start in range(0, len(data), 256)]
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, examples, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


class _SegmentPacker:
    """Splits a task's texts into segments and packs them into compressed packets by bucket."""

    def __init__(
        self,
        config: SubstringDedupConfig,
        num_buckets: int,
        is_frequent: np.ndarray,
        dictionary: bytes,
    ) -> None:
        self.windows = config
        self.buckets = num_buckets
        self.frequent = is_frequent
        self.for_words = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(dictionary)
        )
        self.earliest: dict[bytes, tuple] = {}
        self.pending: list[tuple[np.ndarray, ...]] = []
        self.pending_bytes = 0

    def add(self, rows: pa.RecordBatch) -> None:
        words = TokenizedTexts.verbatim(rows["text"])
        window_size = self.windows.words
        hashes = _ngram_hashes(words.hashes(), self.windows.minimiser_words)
        ranks = (hashes >> 1) | self.frequent[
            hashes.view(np.int64) & (_FREQUENT_SLOTS - 1)
        ] * _RANKED_LAST
        window_counts = np.maximum(words.counts() - window_size + 1, 0)
        row_indices = np.repeat(np.arange(len(rows)), window_counts)
        window_starts = _offsets_within_groups(window_counts)
        word_offsets = words.borders[row_indices] + window_starts
        minimisers = _sliding_minimum(
            ranks, window_size - self.windows.minimiser_words + 1
        )[word_offsets]

        segment_starts = np.flatnonzero(run_starts(minimisers) | (window_starts == 0))
        segment_starts = np.flatnonzero(
            _offsets_within_groups(np.diff(segment_starts, append=len(window_starts)))
            % _MAX_SEGMENT_WINDOWS
            == 0
        )
        segment_lengths = np.diff(segment_starts, append=len(window_starts))
        origins = np.zeros(len(segment_starts), _ORIGIN_DTYPE)
        origins["id"] = rows["id"].to_numpy()[row_indices[segment_starts]]
        origins["variant"] = rows["variant"].to_numpy()[row_indices[segment_starts]]
        origins["start"], origins["windows"] = (
            window_starts[segment_starts],
            segment_lengths,
        )
        segments = words.phrases(
            word_offsets[segment_starts], segment_lengths + window_size - 1
        )

        emit_mask = self._thin_out(
            origins,
            segments,
            np.flatnonzero(minimisers[segment_starts] >= _RANKED_LAST),
        )
        partition_keys = np.where(
            origins["repeat"],
            origins["id"].astype(np.uint64) + origins["variant"],
            minimisers[segment_starts],
        )
        bucket_ids = (mix64(partition_keys) % self.buckets).astype(np.int64)
        self.pending.append(
            (
                bucket_ids[emit_mask],
                origins[emit_mask],
                np.array(segments, object)[emit_mask],
            )
        )
        self.pending_bytes += sum(map(len, segments)) + origins.nbytes

    def _thin_out(
        self, origins: np.ndarray, segments: list[bytes], frequent_indices: np.ndarray
    ) -> np.ndarray:
        """Flag known duplicates among frequent segments. Return an emit mask that omits those from duplicate rows."""
        if len(self.earliest) > _MAX_CACHED_SEGMENTS:
            self.earliest.clear()
        is_duplicate = origins["repeat"]
        emit_mask = np.ones(len(origins), bool)
        for index, position in zip(
            frequent_indices.tolist(),
            origins[["id", "variant", "start"]][frequent_indices].tolist(),
        ):
            earliest_position = self.earliest.get(segments[index])
            if earliest_position is None or position < earliest_position:
                self.earliest[segments[index]] = position
            else:
                is_duplicate[index], segments[index], emit_mask[index] = (
                    True,
                    b"",
                    position != earliest_position,
                )
        return emit_mask

    def flush(self) -> pa.RecordBatch:
        bucket_ids, origins, segments = map(np.concatenate, zip(*self.pending))
        order = np.argsort(bucket_ids, kind="stable")
        origins, segments = origins[order], segments[order]
        self.pending, self.pending_bytes = [], 0
        bucket_starts = np.flatnonzero(run_starts(bucket_ids[order]))
        bucket_slices = [
            slice(*bounds) for bounds in pairwise([*bucket_starts.tolist(), len(order)])
        ]
        compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
        # Origins compress far better when transposed into byte planes than as whole records.
        byte_planes = origins.view(np.uint8).reshape(-1, _ORIGIN_DTYPE.itemsize)
        return pa.record_batch(
            {
                "bucket": bucket_ids[order[bucket_starts]],
                "origins": pa.array(
                    [compress(byte_planes[part].T.tobytes()) for part in bucket_slices],
                    pa.binary(),
                ),
                "words": pa.array(
                    [
                        self.for_words.compress(b" ".join(segments[part]))
                        for part in bucket_slices
                    ],
                    pa.binary(),
                ),
            }
        )


def _find_repeated_spans(packets: pa.Table, size: int, dictionary: bytes) -> pa.Table:
    """Return the merged spans of all windows in a bucket that also occur at an earlier position."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(part), np.uint8)
        for part in packets["origins"].to_pylist()
    ]
    origins = np.frombuffer(
        np.hstack(
            [part.reshape(_ORIGIN_DTYPE.itemsize, -1) for part in byte_planes]
        ).T.tobytes(),
        _ORIGIN_DTYPE,
    )
    known_duplicates = origins[origins["repeat"]]
    unchecked_origins = origins[~origins["repeat"]]
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    words = TokenizedTexts.between_spaces(
        b" ".join(map(decompress, packets["words"].to_pylist())), np.zeros(1, np.int64)
    )

    segment_lengths = unchecked_origins["windows"].astype(np.int64)
    segment_indices = np.repeat(np.arange(len(unchecked_origins)), segment_lengths)
    word_offsets = np.arange(len(segment_indices)) + segment_indices * (size - 1)
    hashes = _ngram_hashes(words.hashes(), size)[word_offsets]
    hash_order = np.argsort(hashes)
    is_new_hash = run_starts(hashes[hash_order])
    candidates = hash_order[~(is_new_hash & np.roll(is_new_hash, -1))]

    positions = unchecked_origins[segment_indices[candidates]]
    positions["start"] += _offsets_within_groups(segment_lengths)[candidates]
    positions["windows"] = 1
    columns = {
        "window": pa.array(
            words.phrases(word_offsets[candidates], size), pa.large_binary()
        )
    }
    columns |= {name: positions[name] for name in ("id", "variant", "start")}
    order = pc.sort_indices(
        pa.record_batch(columns), [(name, "ascending") for name in columns]
    )
    texts, positions = columns["window"].take(order), positions[order.to_numpy()]
    is_first = np.ones(len(positions), bool)
    is_first[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
    duplicates = np.concatenate(
        [
            known_duplicates,
            positions[positions != positions[is_first][np.cumsum(is_first) - 1]],
        ]
    )

    duplicates = duplicates[
        np.lexsort((duplicates["start"], duplicates["variant"], duplicates["id"]))
    ]
    ends = duplicates["start"] + duplicates["windows"] + (size - 1)
    is_span_start = (
        run_starts(duplicates["id"])
        | run_starts(duplicates["variant"])
        | (duplicates["start"] > np.roll(ends, 1))
    )
    spans = {
        name: duplicates[name][is_span_start] for name in ("id", "variant", "start")
    }
    spans |= {
        "variant": spans["variant"].astype(np.int64),
        "end": np.maximum.reduceat(ends, np.flatnonzero(is_span_start)),
    }
    return pa.table(spans)


def repeated_spans(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Return ``(id, variant, start, end)`` word ranges whose windows all occurred earlier. Ranges may overlap."""
    texts = docs.select(
        document_key().alias("key"), text_or_empty().alias("text")
    ).select("key.*", "text")
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = shuffle_partitions(docs)
    num_buckets = num_partitions * max(
        math.ceil(total_bytes / config.bucket_bytes / num_partitions), 1
    )
    sample = materialize(
        texts.filter(uniform("id", "variant") < _SAMPLE_SHARE).select("text"),
        "passage-sample",
    )
    model_broadcast = broadcast_model(
        docs.sparkSession,
        (_build_frequent_ngram_table(sample, config), _compression_dictionary(sample)),
    )

    def pack_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _SegmentPacker(config, num_buckets, *model_broadcast.value)
        for chunk in text_chunks(batches):
            packer.add(chunk)
            if packer.pending_bytes >= _MAX_PENDING_BYTES:
                yield packer.flush()
        if packer.pending:
            yield packer.flush()

    packets = texts.mapInArrow(
        pack_segments, "bucket bigint, origins binary, words binary"
    )
    # Buckets are equal in size, so assign them round-robin. Hash partitioning would give some tasks several times as many.
    partitioned_packets = packets.withColumn(
        "task", (F.col("bucket") % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    return partitioned_packets.groupBy("task", "bucket").applyInArrow(
        lambda bucket: _find_repeated_spans(
            bucket, config.words, model_broadcast.value[1]
        ),
        "id bigint, variant bigint, start int, end int",
    )


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """Remove the words in ``spans`` with their trailing whitespace. Return the text and the removed word count."""
    byte_values = np.frombuffer(text, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    word_starts = np.flatnonzero(in_word & run_starts(in_word))
    keep_mask = np.ones(len(word_starts), bool)
    for span in spans:
        keep_mask[span["start"] : span["end"]] = False
    kept_text = byte_values[
        np.repeat(
            np.append(True, keep_mask),
            np.diff(word_starts, prepend=0, append=len(byte_values)),
        )
    ].tobytes()
    return kept_text if keep_mask[-1] else kept_text.rstrip(), len(
        keep_mask
    ) - np.count_nonzero(keep_mask)


def remove_repeated_passages(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every word covered by a duplicate window, adding ``kept_text``, ``n_words`` and ``n_removed``.

    A window is a duplicate if the same words occur in a document with a smaller id, or earlier in the same
    document. Words are compared verbatim, ignoring the ASCII whitespace between them, and the remaining text
    keeps its formatting. A null text stays null and has no words. Null ids sort last. Rows with the same id
    and text are treated as one document and get identical results.
    """
    key_col = unused_column_name(docs, "key")
    spans_col = unused_column_name(docs, "spans")
    duplicate_spans = materialize(repeated_spans(docs, config), "repeated-spans")
    spans_by_doc = duplicate_spans.groupBy(
        F.struct("id", "variant").alias(key_col)
    ).agg(F.collect_set(F.struct("start", "end")).alias(spans_col))

    def deduplicate_batch(texts: pa.Array, span_lists: pa.Array) -> list:
        pairs = zip(texts.cast(pa.binary()).to_pylist(), span_lists.to_pylist())
        kept_texts, removed_counts = zip(
            *(
                _remove_spans(text, spans) if spans else (text, 0)
                for text, spans in pairs
            )
        )
        return [kept_texts, TokenizedTexts.verbatim(texts).counts(), removed_counts]

    docs_with_spans = docs.withColumn(key_col, document_key()).join(
        spans_by_doc.hint("shuffle_hash"), key_col, "left"
    )
    output_schema = "kept_text string, n_words bigint, n_removed bigint"
    return with_computed_columns(
        docs_with_spans, output_schema, deduplicate_batch, sanitize_utf8(), spans_col
    ).drop(key_col, spans_col)
