"""SentencePiece encoding and decoding for BPE models, using a backtracking encoder.

Of all segmentations of a text, the BPE result is the only one in which every pair of adjacent pieces is
compatible: running BPE on the pair's characters reproduces the pair. The encoder therefore takes the longest
piece at each position, found by an Aho-Corasick automaton, tries shorter ones until one is compatible with
the previous piece, and backtracks when none is. A position with no valid continuation is marked as failed
and never revisited, which keeps the running time linear in the length of the text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Callable, Hashable
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import broadcast_model, with_computed_columns
from millrace.llm.documents import text_or_empty
from millrace.llm.words import concat_strings

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# How SentencePiece represents a space inside a piece, and an unknown piece in decoded text.
_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "

_WORD = re.compile(" +[^ ]*")
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
_MAX_REMEMBERED = 340_000
_MAX_CACHED_WORD_LENGTH = 32


class _BoundedCache(dict):
    """Memoization cache that evicts the newer half when full, since frequent keys tend to be inserted early."""

    def __init__(self, compute: Callable) -> None:
        self.compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self.compute(key)
        if len(self) >= _MAX_REMEMBERED:
            for _ in range(_MAX_REMEMBERED // 2):
                self.popitem()
            retained = self.copy()
            self.clear()
            self.update(retained.items())
        if isinstance(key, int) or len(key) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = value
        return value


class PieceModel:
    """Tokenizer for a BPE model with byte fallback, a dummy prefix and no other normalisation or added symbols.

    The sentencepiece library is only used to load the model file on the driver. ``path`` defaults to
    ``DEFAULT_MODEL_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(len(model)))
        self.unknown = model.unk_id()
        self.is_control = np.array(model.is_control(ids))
        self.is_byte = np.array(model.is_byte(ids))
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.texts = [
            piece.replace(_SPACE_MARK, " ") for piece in model.id_to_piece(ids)
        ]
        for special_id in (
            self.unknown,
            *np.flatnonzero(self.is_control | self.is_byte),
        ):
            self.texts[special_id] = ""
        self.scores = {
            text: score for text, score in zip(self.texts, model.get_score(ids)) if text
        }

        probe = " A\tﬁ  Ａ "
        if (
            model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
            or self.unknown in self.byte_ids
        ):
            raise ValueError(f"{path} normalises text or lacks byte fallback")
        if any(" " in text.lstrip(" ") for text in self.scores) or not set(
            "".join(self.scores)
        ) <= set(self.scores):
            raise ValueError(
                f"{path} has pieces that span words or are not built from its characters"
            )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each piece to ``(id, length, entry for the longest piece that is a proper prefix)``."""
        automaton = ahocorasick.Automaton()
        for piece_id, text in sorted(
            enumerate(self.texts), key=lambda entry: len(entry[1])
        ):
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            prefix_match = next(
                (automaton.get(prefix) for prefix in prefixes if prefix in automaton),
                None,
            )
            automaton.add_word(text, (piece_id, len(text), prefix_match))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compatible(self) -> _BoundedCache:
        return _BoundedCache(self._survives_merging)

    @cached_property
    def _word_ids(self) -> _BoundedCache:
        return _BoundedCache(self._encode_word)

    @cached_property
    def _surfaces(self) -> pa.Array:
        surfaces = [text.encode() for text in self.texts]
        surfaces[self.unknown] = _UNKNOWN_SURFACE.encode()
        for byte, piece_id in enumerate(self.byte_ids):
            surfaces[piece_id] = bytes([byte])
        return pa.array(surfaces, pa.large_binary())

    def _survives_merging(self, pair_key: int) -> bool:
        """Check whether BPE reproduces two pieces from their characters, merging by best score, then leftmost."""
        expected = [
            self.texts[piece_id]
            for piece_id in divmod(pair_key, len(self.texts))
            if piece_id != self.unknown
        ]
        parts = list("".join(expected))
        get_score = self.scores.get
        scores = [get_score(left + right, -math.inf) for left, right in pairwise(parts)]
        while scores and (best_score := max(scores)) > -math.inf:
            index = scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del scores[index]
            if index > 0:
                scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], -math.inf
                )
            if index < len(scores):
                scores[index] = get_score(parts[index] + parts[index + 1], -math.inf)
        return parts == expected

    def _encode_word(self, word: str) -> bytes:
        """Encode a word and its leading spaces as packed 32-bit ids. Pieces never span word boundaries."""
        word_length = len(word)
        unk_id = self.unknown
        vocab_size = len(self.texts)
        compatible = self._compatible
        longest_matches = [(unk_id, 1, None)] * (word_length + 1)
        for last_index, match in self._automaton.iter(word):
            longest_matches[last_index + 1 - match[1]] = match
        failed_bitset = bytearray(word_length // 8 + 1)
        # Use the unknown id as a start-of-word sentinel, since it never merges with anything.
        ids, position, candidate = [unk_id], 0, longest_matches[0]
        backtrack_stack = []
        while position < word_length:
            if candidate is None:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                ids.pop()
                _, length, candidate = backtrack_stack.pop()
                position -= length
                continue
            piece_id, length, prefix_match = candidate
            end = position + length
            if (
                not failed_bitset[end >> 3] >> (end & 7) & 1
                and compatible[ids[-1] * vocab_size + piece_id]
            ):
                ids.append(piece_id)
                backtrack_stack.append(candidate)
                position, candidate = end, longest_matches[end]
            else:
                candidate = prefix_match
        del ids[0]
        if unk_id in ids:
            byte_fallbacks = (
                [self.byte_ids[byte] for byte in c.encode()]
                for c in word
                if c not in self.scores
            )
            ids = [
                out_id
                for piece_id in ids
                for out_id in (
                    next(byte_fallbacks) if piece_id == unk_id else [piece_id]
                )
            ]
        return array("i", ids).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, without BOS or EOS ids."""
        encode_word = self._word_ids.__getitem__
        encoded = [
            (
                b"".join(
                    map(
                        encode_word, _WORD.findall(" " + text.replace(_SPACE_MARK, " "))
                    )
                )
                if text
                else b""
            )
            for text in texts.to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, encoded)]) // 4
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.frombuffer(b"".join(encoded), np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of ids to text. Null and out-of-vocabulary ids are treated as the unknown piece."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.texts)), ids, self.unknown)
        data, offsets = concat_strings(self._surfaces.take(ids))
        control_indices = np.flatnonzero(self.is_control[ids])
        list_offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_pylist()]
        )
        texts = []
        for (start, end), (low, high) in zip(
            pairwise(list_offsets),
            pairwise(np.searchsorted(control_indices, list_offsets)),
        ):
            # A control id has no text, but it ends a run of byte pieces.
            runs = pairwise([start, *control_indices[low:high], end])
            text = "".join(
                _decode_utf8(data[offsets[run_start] : offsets[run_end]])
                for run_start, run_end in runs
            )
            if text.startswith(" "):
                first_id = next(
                    piece_id
                    for piece_id in ids[start:end]
                    if not self.is_control[piece_id]
                )
                text = text[1:] if self.texts[first_id] else text
            texts.append(text)
        return texts


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", data.decode(errors="surrogateescape"))


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each row's full ``text`` into an ``ids`` column, without a shuffle. Null or empty text yields no ids."""
    broadcast = broadcast_model(docs.sparkSession, model)
    return with_computed_columns(
        docs,
        "ids array<int>",
        lambda texts: [broadcast.value.encode(texts)],
        text_or_empty(),
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column. A null or empty list yields an empty string."""
    broadcast = broadcast_model(encoded.sparkSession, model)
    ids = F.col("ids").cast("array<int>")
    return with_computed_columns(
        encoded,
        "decoded string",
        lambda id_lists: [broadcast.value.decode(id_lists)],
        ids,
    )


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, to audit where tokenization is lossy."""
    broadcast = broadcast_model(docs.sparkSession, model)

    def encode_and_decode(texts: pa.Array) -> list:
        ids = broadcast.value.encode(texts)
        return [ids, broadcast.value.decode(ids)]

    return with_computed_columns(
        docs, "ids array<int>, decoded string", encode_and_decode, text_or_empty()
    )
