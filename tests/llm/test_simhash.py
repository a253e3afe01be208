"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millrace.llm import queries
from millrace.llm.components import connected_components
from millrace.llm.simhash import (
    SimHashConfig,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_edges,
)
from millrace.operators import skew
from tests.helpers import collect_column, make_df
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
    collect_sorted_tuples,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def components(nodes, edges):
    members = {node: {node} for node in nodes}
    for a, b in edges:
        if members[a] is not members[b]:
            merged = members[a] | members[b]
            members.update(dict.fromkeys(merged, merged))
    return members


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_clusters(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    clusters = components(distinct, find_pairs_within_radius(distinct, 2))
    for doc_id, value in fingerprints:
        yield doc_id, value, min(
            (
                i
                for i, other in fingerprints
                if other in clusters[value] and i is not None
            ),
            default=None,
        )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for bits in combinations(range(64), radius):
        assert any(all(not mask >> bit & 1 for bit in bits) for mask in masks)


@pytest.mark.parametrize("max_bucket", [12, 4_096])
def test_skewed_buckets_preserve_connected_components(spark, max_bucket):
    rng = random.Random(2)
    base_hash = rng.getrandbits(63)
    values = {
        base_hash
        ^ sum(1 << bit for bit in rng.sample(range(24), rng.choice((3, 5, 6))))
        for _ in range(400)
    }
    values |= {-1, -2, 2**63 - 1, 0}
    df = make_df(spark, [(value,) for value in values], "simhash bigint")
    edges = collect_sorted_tuples(
        spanning_edges(df, SimHashConfig(max_bucket=max_bucket)), "a", "b"
    )
    assert components(values, edges) == components(
        values, find_pairs_within_radius(values, 2)
    )


def test_connected_components_merges_long_chains_and_stars_across_tasks(spark):
    nodes = random.Random(3).sample(range(-(10**9), 10**9), 600)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((max(nodes[300:]), node) for node in nodes[300:]),
    ]
    roots_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), links_per_task=80
    )
    assert dict(roots_df.collect()) == {
        node: min(members) for node, members in components(nodes, edges).items()
    }


def test_groups_skewed_near_duplicates_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    rng = random.Random(4)
    base = generate_text(rng, 900)
    rows = [
        (n, generate_text(rng, 30) if n % 3 else f"{base} {generate_text(rng, n % 5)}")
        for n in range(150)
    ]
    actual = collect_sorted_tuples(
        near_duplicate_groups(make_documents_df(spark, rows)), "doc_id", "component_id"
    )
    assert actual == sorted(
        ((doc_id, component_id) for doc_id, _, component_id in expected_clusters(rows)),
        key=repr,
    )
    assert sum(component_id == 0 for _, component_id in actual) > 40


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_clusters(rows)
    ]
    assert collect_sorted_tuples(
        queries.near_duplicate_groups(spark, sample_dir), "*"
    ) == sorted(expected, key=repr)


def test_handles_edge_case_rows(odd_docs):
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in expected_clusters(edge_case_rows())
    ]
    assert collect_sorted_tuples(
        near_duplicate_groups(odd_docs), "doc_id", "component_id"
    ) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    fingerprints = {value for _, value, _ in expected_clusters(edge_case_rows())}
    assert len(ids := collect_column(deduplicated_df, "doc_id")) == len(
        set(
            map(
                min,
                components(
                    fingerprints, find_pairs_within_radius(fingerprints, 2)
                ).values(),
            )
        )
    )
    assert set(ids) == {component_id for _, component_id in expected}


def test_drop_near_duplicates_shuffles_text_once(spark, small_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(
        queries.read_corpus_table(session, small_dir, "documents")
    ).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\b(row|text)#", capsys.readouterr().out))
        == 1
    )


def test_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
