"""Dense features for toxicity detection: lexicon densities, second-person address, capitalization and obfuscation."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from millrace.llm.words import TokenizedTexts, concat_with_spaces

# Common English terms per category. Terms from other languages and communities are learned from labels.
SEED_LEXICONS = {
    "insult": """clown coward creep cretin degenerate disgusting dumb fool freak garbage idiot idiotic idiots
        imbecile jerk liar loser losers moron morons pathetic pig scum scumbag stupid trash ugly useless vermin
        worthless""",
    "profanity": "arse ass asshole bastard bitch bullshit crap damn dick fuck fucked fucker fucking prick shit",
    "threat": "burn choke destroy die hang hate hurt kill murder punch shoot stab strangle",
}

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tu toi vous votre tú usted ustedes"

# Characters used to evade filters, mapped to the letters they replace.
LEETSPEAK_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
    "*": "u",
}

# Minimum evidence, in nats, for a word or stem to be included in each learned lexicon.
EVIDENCE_THRESHOLDS = {
    "suspect": 3.0,
    "likely": 6.0,
    "certain": 12.0,
    "notorious": 48.0,
}

_STEM_BYTES = 5
_LEXICONS = [
    *SEED_LEXICONS,
    *(f"{level}_{unit}" for unit in ("word", "stem") for level in EVIDENCE_THRESHOLDS),
    "abuse",
]

FEATURES = [
    *(f"{name}_{metric}" for name in _LEXICONS for metric in ("density", "kinds")),
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
]

_OTHER, _PUNCTUATION, _EXCLAMATION, _SMALL, _CAPITAL = range(5)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return _SMALL
    if character.isupper():
        return _CAPITAL
    if character in "!?":
        return _EXCLAMATION
    return _OTHER if byte <= 0x20 or character.isdigit() else _PUNCTUATION


_BYTE_CLASS_TABLE = bytes(map(_classify_byte, range(256)))
_LEETSPEAK_TABLE = bytes.maketrans(
    "".join(LEETSPEAK_SUBSTITUTIONS).encode(),
    "".join(LEETSPEAK_SUBSTITUTIONS.values()).encode(),
)


@dataclass(frozen=True)
class NormalizedTexts:
    """Tokenized texts with leetspeak decoded, plus the character classes of the original bytes."""

    words: TokenizedTexts
    kinds: np.ndarray
    offsets: np.ndarray
    disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NormalizedTexts:
        """Normalize and tokenize ``texts``. A leetspeak character is only decoded when followed by a letter."""
        data, offsets = concat_with_spaces(texts)
        byte_values = np.frombuffer(bytearray(data), np.uint8)
        byte_classes, decoded_bytes = (
            np.frombuffer(data.translate(table), np.uint8)
            for table in (_BYTE_CLASS_TABLE, _LEETSPEAK_TABLE)
        )
        candidate_positions = np.flatnonzero(byte_values != decoded_bytes)
        obfuscated_positions = candidate_positions[
            byte_classes[candidate_positions + 1] >= _SMALL
        ]
        byte_values[obfuscated_positions] = decoded_bytes[obfuscated_positions]
        decoded_texts = pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(byte_values)
        )
        return cls(
            TokenizedTexts.folded(decoded_texts),
            byte_classes,
            offsets,
            obfuscated_positions,
        )

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lexicon lookup keys for each word and its stem."""
        return self.words.hashes().view(np.int64), ~self.words.truncated(
            _STEM_BYTES
        ).hashes().view(np.int64)

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte ``positions`` that fall within each text. ``positions`` must be sorted."""
        return np.diff(np.searchsorted(positions, self.offsets))


def build_lexicon(evidence: pd.Series) -> pd.DataFrame:
    """Build a table indexed by key, with the learned ``evidence`` and a membership flag per built-in word list."""
    columns = {"evidence": evidence}
    for name, words in (SEED_LEXICONS | {"second_person": SECOND_PERSON}).items():
        columns[name] = pd.Series(
            1.0, TokenizedTexts.folded(pa.array([words])).hashes().view(np.int64)
        )
    return pd.DataFrame(columns).fillna({"evidence": -np.inf}).fillna(0.0)


def extract_dense_features(
    texts: pa.Array, lexicon: pd.DataFrame, own_evidence: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, excluding the ``own_evidence`` its label contributed to its words."""
    normalized = NormalizedTexts.of(texts)
    n_words = np.maximum(normalized.words.counts(), 1)
    n_bytes = np.diff(normalized.offsets)
    word_keys, stem_keys = normalized.keys()
    word_entries, stem_entries = lexicon.index.get_indexer(
        word_keys
    ), lexicon.index.get_indexer(stem_keys)
    match_positions = np.flatnonzero((word_entries >= 0) | (stem_entries >= 0))
    word_entries, stem_entries, text_indices = (
        word_entries[match_positions],
        stem_entries[match_positions],
        np.searchsorted(normalized.words.borders, match_positions, "right") - 1,
    )
    is_first = ~pd.Index(word_keys[match_positions] + text_indices).duplicated()

    def sum_per_text(weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=len(texts))

    def lookup_values(column: str, entries: np.ndarray) -> np.ndarray:
        return np.where(entries >= 0, lexicon[column].to_numpy()[entries], -np.inf)

    match_masks = {
        name: lookup_values(name, word_entries) > 0 for name in SEED_LEXICONS
    }
    for unit, entries in (("word", word_entries), ("stem", stem_entries)):
        evidence = lookup_values("evidence", entries) - own_evidence[text_indices]
        match_masks |= {
            f"{level}_{unit}": evidence >= threshold
            for level, threshold in EVIDENCE_THRESHOLDS.items()
        }
    match_masks["abuse"] = (
        match_masks["insult"]
        | match_masks["profanity"]
        | match_masks["certain_word"]
        | match_masks["certain_stem"]
    )
    is_pronoun = lookup_values("second_person", word_entries) > 0

    # Add a large offset per text so that pronoun proximity never crosses a text boundary.
    padded_positions = match_positions + text_indices * 1e9
    pronoun_positions = np.concatenate(
        [[-np.inf], padded_positions[is_pronoun], [np.inf]]
    )
    next_pronoun = np.searchsorted(pronoun_positions, padded_positions)
    distance = np.maximum(
        np.minimum(
            pronoun_positions[next_pronoun] - padded_positions,
            padded_positions - pronoun_positions[next_pronoun - 1],
        ),
        1,
    )
    positions_by_class = (
        np.flatnonzero(normalized.kinds == byte_class)
        for byte_class in (_CAPITAL, _PUNCTUATION, _EXCLAMATION)
    )
    return np.column_stack(
        [
            *(
                metric
                for mask in match_masks.values()
                for metric in (
                    sum_per_text(mask) / n_words,
                    sum_per_text(mask & is_first),
                )
            ),
            sum_per_text(is_pronoun) / n_words,
            sum_per_text(match_masks["abuse"] * (distance <= 8) / distance)
            / np.maximum(sum_per_text(match_masks["abuse"]), 1),
            *(
                normalized.per_text(positions) / n_bytes
                for positions in positions_by_class
            ),
            normalized.per_text(normalized.disguised) / n_words,
        ]
    )
