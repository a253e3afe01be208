"""Tests for patience alignment against its definition, and for license detection in synthetic documents."""

from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.license_templates import TEMPLATES, LicenseTemplate
from millrace.llm.licenses import align, longest_increasing_subsequence, scan_licenses
from tests.helpers import collect_column
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
)


def collect_scan_column(spark, texts, column="license", **options):
    return collect_column(
        scan_licenses(
            make_documents_df(spark, list(enumerate(texts))), **options
        ).orderBy("doc_id"),
        column,
    )


@given(st.lists(st.integers(0, 20), unique=True, max_size=9))
@settings(deadline=None)
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        list(c)
        for size in range(len(values) + 1)
        for c in combinations(values, size)
        if list(c) == sorted(c)
    ]
    assert actual in increasing and len(actual) == len(increasing[-1])


@given(st.text("abcdefgh", max_size=30), st.text("abcdefgh", max_size=30))
@settings(deadline=None)
def test_alignment_pairs_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs) and all(
        i < k and j < m for (i, j), (k, m) in pairwise(pairs)
    )


def test_alignment_matches_repeated_words_within_gaps():
    assert align("1x2A3x4", "5x6A7x8") == [(1, 1), (3, 3), (5, 5)]


def test_distinguishes_each_template_from_similar_licenses(spark):
    rng = random.Random(18)
    texts = [
        f"the {generate_text(rng, 30)}\n{template.text.upper()}\n{generate_text(rng, 9)} of the"
        for template in TEMPLATES
    ]
    actual = [
        [(f["license"], f["coverage"], f["start"]) for f in findings]
        for findings in collect_scan_column(spark, texts, "findings")
    ]
    assert actual == [[(template.license, 1, 31)] for template in TEMPLATES]


def test_detects_edited_statements_and_ignores_incidental_mentions(spark):
    edited = (
        TEMPLATES[0]
        .text.replace("any person", "anyone at all")
        .replace("free of charge,", "")
    )
    edited = edited.replace("\n", "\n# ")
    texts = [
        edited,
        "Released under the terms of the MIT licence.",
        f"{'mit dem Rad ' * 20_000} Licensed under the Apache License, Version 2.0",
        "She studied at MIT and lost her driving license.",
        "The table was reserved for human rights lawyers.",
    ]
    assert collect_scan_column(spark, texts) == ["MIT", "MIT", "Apache-2.0", None, None]
    assert 0.9 < collect_scan_column(spark, [edited], "coverage")[0] < 1


def test_detects_long_license_despite_single_word_edits(spark):
    license_texts = {
        template.license: template.text
        for template in TEMPLATES
        if len(template.text.split()) > 20
    }
    # Synthetic corruptions of the real license text.
    edited = {
        license_texts["MIT"].replace("sublicense", variant): "MIT"
        for variant in ("sub-license", "sub license")
    }
    for license_id in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        for word in sorted(set(re.findall(r"\w+", license_texts[license_id]))):
            edited[re.sub(rf"\b{word}\b", "", license_texts[license_id])] = license_id
    assert collect_scan_column(spark, edited) == list(edited.values())


def test_disclaimer_does_not_match_bsd_third_clause(spark):
    bsd2_text = next(
        template.text for template in TEMPLATES if template.license == "BSD-2-Clause"
    )
    # A synthetic disclaimer that shares many words with the third BSD clause.
    disclaimer = "Neither the copyright holder nor its contributors may be held liable for harm from this software."
    assert collect_scan_column(spark, [f"{bsd2_text} {disclaimer}"]) == ["BSD-2-Clause"]


def test_detects_short_forms_urls_and_non_english_statements(spark):
    statements = {
        "Licensed under GPLv3.": "GPL-3.0",
        "License: BSD-3-Clause": "BSD-3-Clause",
        "Photo by a reader (CC BY-NC 2.0)": "CC-BY-NC-2.0",
        "See https://creativecommons.org/licenses/by-nc-nd/4.0/": "CC-BY-NC-ND-4.0",
        "Copy it under the terms of the GNU Free Documentation License, Version 1.3": "GFDL-1.3",
        "TOUS DROITS RÉSERVÉS": "All-Rights-Reserved",
        "She got her license at MIT.": None,
    }
    assert collect_scan_column(spark, statements) == list(statements.values())


def test_detects_multiple_statements_with_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("House", "restricted", "staff", "for use by staff only"),
        *TEMPLATES,
    ]
    (findings,) = collect_scan_column(
        spark,
        ["All rights reserved. For use by our staff only."],
        "findings",
        templates=custom_templates,
    )
    assert [(f["license"], f["start"], f["end"]) for f in findings] == [
        ("House", 3, 9),
        ("All-Rights-Reserved", 0, 3),
    ]


def test_query_matches_substring_search_for_license_names(spark, sample_dir):
    license_ids = {
        "All rights reserved": "All-Rights-Reserved",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "GNU General": "GPL-3.0",
        "MIT License": "MIT",
    }
    rows = read_table_rows(sample_dir, "documents")
    expected = [
        (
            row["doc_id"],
            ",".join(license_ids[name] for name in license_ids if name in row["text"]),
        )
        for row in rows
    ]
    assert collect_sorted_tuples(
        queries.license_statements(spark, sample_dir), "doc_id", "all_licenses"
    ) == sorted(expected, key=repr)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert (
        collect_sorted_tuples(
            scan_licenses(odd_docs), "findings", "license", "coverage"
        )
        == [([], None, 0)] * odd_docs.count()
    )
    assert scan_licenses(no_docs).collect() == []
