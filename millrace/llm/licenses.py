"""Detect licence statements in documents by aligning them with templates using patience diff.

Words that occur exactly once in both a template and a text window are anchors. The longest common
subsequence of anchors is matched, and the gaps between them are aligned in the same way, since words that
repeat overall are often unique within a gap. Coverage is the fraction of a template's words that are
matched.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import with_computed_columns
from millrace.llm.documents import text_or_empty
from millrace.llm.license_templates import TEMPLATES, LicenseTemplate
from millrace.llm.words import TokenizedTexts

# Spelling variants mapped to their canonical form.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "v2": "2",
    "v3": "3",
}

_FINDINGS_SCHEMA = "findings array<struct<license string, family string, coverage double, start int, end int>>"

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of ``pairs`` with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:end])
    return {
        word: pos
        for pos, word in enumerate(words[start:end], start)
        if counts[word] == 1
    }


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Pair]:
    """Return the (left, right) positions of the words matched by patience diff, in ascending order."""
    matches: list[Pair] = []
    gaps = [((-1, -1), (len(left), len(right)))]
    while gaps:
        (i, j), (k, m) = gaps.pop()
        # Extend the matches on either side into the gap while the words are equal.
        while i >= 0 and i + 1 < k and j + 1 < m and left[i + 1] == right[j + 1]:
            i, j = i + 1, j + 1
            matches.append((i, j))
        while k < len(left) and i + 1 < k and j + 1 < m and left[k - 1] == right[m - 1]:
            k, m = k - 1, m - 1
            matches.append((k, m))
        if i + 1 < k and j + 1 < m:
            left_unique, right_unique = _unique_word_positions(
                left, i + 1, k
            ), _unique_word_positions(right, j + 1, m)
            if anchors := longest_increasing_subsequence(
                [
                    (pos, right_unique[word])
                    for word, pos in left_unique.items()
                    if word in right_unique
                ]
            ):
                matches += anchors
                gaps += pairwise([(i, j), *anchors, (k, m)])
    return sorted(matches)


def _hash_words(text: str) -> list[int]:
    return TokenizedTexts.folded(pa.array([text])).hashes().tolist()


class _Pattern(NamedTuple):
    """A template compiled to word hashes. If ``keys`` is empty, alignment starts from any position in ``seeds``."""

    template: LicenseTemplate
    words: list[int]
    keys: set[int]
    marks: set[int]
    seeds: list[int]


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self.min_coverage = min_coverage
        self.spellings = dict(
            zip(
                _hash_words(" ".join(SPELLINGS)),
                _hash_words(" ".join(SPELLINGS.values())),
            )
        )
        self.patterns = [self._pattern(template) for template in templates]
        indexed_words = set(self.spellings)
        for pattern in self.patterns:
            indexed_words.update(
                pattern.keys, (pattern.words[seed] for seed in pattern.seeds)
            )
        self.key_words = pd.Index(sorted(indexed_words), np.uint64)

    def _pattern(self, template: LicenseTemplate) -> _Pattern:
        words, keywords, markers = (
            self._respelled(_hash_words(t))
            for t in (template.text, template.key_words, template.marks)
        )
        if not words or not {*keywords, *markers} <= set(words):
            raise ValueError(
                "every template needs a text in which its key words and marks occur"
            )
        # Seed on the longest words, as they tend to be rare. Seeds outnumber the words a match may omit,
        # so every match contains at least one.
        tokens = TokenizedTexts.folded(pa.array([template.text]))
        by_length_desc = np.argsort(tokens.starts - tokens.ends, kind="stable").tolist()
        seeds = [
            pos
            for missing, pos in enumerate(by_length_desc)
            if (len(words) - missing) / len(words) >= self.min_coverage
        ]
        return _Pattern(
            template, words, set(keywords), set(markers), [] if keywords else seeds
        )

    def _respelled(self, words: list[int]) -> list[int]:
        return [self.spellings.get(word, word) for word in words]

    def _matches(
        self, text: np.ndarray, positions: dict[int, list[int]]
    ) -> Iterator[tuple[int, dict]]:
        """Yield (matched word count, finding) for each template match.

        Templates whose keywords are all present are aligned around each occurrence of the rarest keyword, or of
        any seed if they have no keywords.
        """
        for template, words, keywords, markers, seeds in self.patterns:
            if not keywords <= positions.keys():
                continue
            if keywords:
                seeds = [
                    words.index(
                        min(
                            keywords,
                            key=lambda keyword: (len(positions[keyword]), keyword),
                        )
                    )
                ]
            margin = len(words) // 2
            for start in sorted(
                {pos - seed for seed in seeds for pos in positions.get(words[seed], ())}
            ):
                window_start = max(start - margin, 0)
                window = self._respelled(
                    text[window_start : start + len(words) + margin].tolist()
                )
                window_words = set(window)
                if (
                    sum(word in window_words for word in words) / len(words)
                    < self.min_coverage
                ):
                    continue
                pairs = align(words, window)
                coverage = len(pairs) / len(words)
                matched = {words[i] for i, _ in pairs}
                if (
                    pairs
                    and coverage >= self.min_coverage
                    and keywords <= matched
                    and (not markers or markers & matched)
                ):
                    span = {
                        "start": window_start + pairs[0][1],
                        "end": window_start + pairs[-1][1] + 1,
                    }
                    finding = {
                        "license": template.license,
                        "family": template.family,
                        "coverage": coverage,
                        **span,
                    }
                    yield len(pairs), finding

    def _findings(
        self, text: np.ndarray, positions: dict[int, list[int]]
    ) -> list[dict]:
        ranked = sorted(
            self._matches(text, positions),
            key=lambda m: (-m[0], -m[1]["coverage"], m[1]["start"]),
        )
        findings = []
        is_covered = np.zeros(len(text), bool)
        for _, finding in ranked:
            if not (span := is_covered[finding["start"] : finding["end"]]).any():
                span[:] = True
                findings.append(finding)
        return findings

    def scan(self, texts: pa.Array) -> list:
        words = TokenizedTexts.folded(texts)
        hashes = words.hashes()
        hits = np.flatnonzero(self.key_words.get_indexer(hashes) >= 0)
        text_ids = np.searchsorted(words.borders, hits, "right") - 1
        positions_by_text = defaultdict(lambda: defaultdict(list))
        occurrences = zip(
            text_ids.tolist(),
            self._respelled(hashes[hits].tolist()),
            (hits - words.borders[text_ids]).tolist(),
        )
        for text_id, word, pos in occurrences:
            positions_by_text[text_id][word].append(pos)
        findings = [[] for _ in range(len(texts))]
        for text_id, positions in positions_by_text.items():
            findings[text_id] = self._findings(
                hashes[words.borders[text_id] : words.borders[text_id + 1]], positions
            )
        return [findings]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Scan each full ``text`` and add ``findings``, plus the best one's ``license``, ``family`` and ``coverage``.

    A finding spans word positions ``start`` to ``end`` (exclusive). Matching ignores case and punctuation.
    Overlaps are resolved by most matched words, then highest coverage, then earliest start. A text without a
    licence statement, including a null or empty one, gets no findings, a null licence and coverage 0.
    No shuffle is required.
    """
    scanned = with_computed_columns(
        docs,
        _FINDINGS_SCHEMA,
        _LicenseScanner(templates, min_coverage).scan,
        text_or_empty(),
    )
    best = F.get("findings", 0)
    return scanned.withColumns(
        {
            "license": best["license"],
            "family": best["family"],
            "coverage": F.coalesce(best["coverage"], F.lit(0.0)),
        }
    )
