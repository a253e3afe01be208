"""Vectorized tokenization of text batches, with words stored as offsets into one byte buffer."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = 0x20
_PADDING = b" " * 8

# Byte translation tables that map word delimiters to spaces.
_WHITESPACE_TO_SPACE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else _SPACE for byte in range(256)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values. Distinct inputs never collide."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def concat_strings(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def concat_with_spaces(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Like ``concat_strings``, but append a space to each text and treat nulls as empty strings."""
    return concat_strings(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A tokenized batch: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` spans words ``borders[t]:borders[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    @classmethod
    def between_spaces(cls, data: bytes, offsets: np.ndarray) -> TokenizedTexts:
        """Split the texts delimited by ``offsets`` on spaces. Each text must end with a space."""
        data += _PADDING
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
        )
        starts = np.ascontiguousarray(boundaries[::2])
        return cls(data, starts, boundaries[1::2], np.searchsorted(starts, offsets))

    @classmethod
    def verbatim(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, collapsing it to single spaces and leaving the words unchanged."""
        data, offsets = concat_with_spaces(texts)
        data = data.translate(_WHITESPACE_TO_SPACE)
        codes = np.frombuffer(data, np.uint8)
        is_space = codes == _SPACE
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        if len(extra_spaces):
            data = np.delete(codes, extra_spaces).tobytes()
            offsets = offsets - np.searchsorted(extra_spaces, offsets)
        return cls.between_spaces(data, offsets)

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize into lowercase words without punctuation, for format-insensitive matching."""
        data, offsets = concat_with_spaces(pc.utf8_lower(texts))
        codes = np.frombuffer(
            bytearray(data.translate(_PUNCTUATION_TO_SPACE)), np.uint8
        )
        lead_idx = np.flatnonzero(codes >= 0xC2)
        # Match the UTF-8 sequences for Latin-1 symbols, general punctuation and CJK punctuation.
        two_byte_starts = lead_idx[codes[lead_idx] == 0xC2]
        three_byte_starts = lead_idx[
            ((codes[lead_idx] | 1) == 0xE3) & (codes[lead_idx + 1] == 0x80)
        ]
        codes[two_byte_starts[:, None] + np.arange(2)] = _SPACE
        codes[three_byte_starts[:, None] + np.arange(3)] = _SPACE
        return cls.between_spaces(codes.tobytes(), offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.borders)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.borders) - 1), self.counts())

    def phrases(self, start_idx: np.ndarray, lengths: np.ndarray | int) -> list[bytes]:
        """Return the n-grams of ``lengths`` words starting at word indices ``start_idx``, as bytes."""
        data = self.data
        ends = self.ends[start_idx + lengths - 1]
        return [
            data[start:end]
            for start, end in zip(self.starts[start_idx].tolist(), ends.tolist())
        ]

    def truncated(self, max_bytes: int) -> TokenizedTexts:
        """Truncate each word to ``max_bytes`` bytes to get a language-agnostic stem."""
        return TokenizedTexts(
            self.data,
            self.starts,
            np.minimum(self.ends, self.starts + max_bytes),
            self.borders,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Words of up to 16 bytes are read as two 64-bit integers."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        prefixes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_RATIO_64)
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] = mix64(
            hashes[over_8_bytes] ^ uint64_view[self.ends[over_8_bytes] - 8]
        )
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        hashes[over_16_bytes] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.phrases(over_16_bytes, 1)), np.uint64
        )
        return hashes
