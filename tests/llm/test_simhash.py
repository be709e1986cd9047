"""Tests for SimHash fingerprints, edges and connected components against an all-pairs reference."""

from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pytest
import xxhash

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    lower_ascii,
    generate_text,
    split_words,
    table,
)
from tripledger.llm import components, queries
from tripledger.llm.simhash import drop_near_duplicates, link_fingerprints


def fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def expected_component_roots(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def assert_matches_all_pairs(actual, texts):
    fingerprints = dict(
        zip((row.doc_id for row in actual), map(fingerprint, texts), strict=True)
    )
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    roots = expected_component_roots(fingerprints, edges)
    assert [row[:3] for row in actual] == [
        (n, f"{fingerprints[n]:016x}", roots[n]) for n in fingerprints
    ]


def test_generated_documents_match_all_pairs(spark, sample_dir, sample_docs):
    actual = collect_sorted(queries.near_duplicates(spark, sample_dir))
    assert_matches_all_pairs(actual, [doc["text"] for doc in sample_docs])


def test_edge_case_texts_and_near_duplicate_cluster_match_all_pairs(spark, tmp_path):
    original = generate_text("original", 300)
    near_duplicates = [f"{original} {generate_text(n, 1 + n % 4)}" for n in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        "Two words",
        "TWO\twords",
        "a b c d",
        "É",
        "é",
        *near_duplicates,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted(queries.near_duplicates(spark, str(tmp_path)))
    assert_matches_all_pairs(actual, texts)
    assert (
        len({row.fingerprint for row in actual})
        - len({row.component_id for row in actual})
        > 10
    )


@pytest.mark.parametrize(
    "limit, crowded", [(0, 9), (1, 1), (2, 1), (2, 999), (3, 4), (4, 4)]
)
def test_edges_connect_fingerprints_within_max_distance_for_any_bucket_size(
    spark, limit, crowded
):
    rng, fingerprints = Random(limit), set()
    for centre in [0, 2**63, *(rng.getrandbits(64) for _ in range(20))]:
        for _ in range(rng.choice([3, 20])):
            flipped_bits = rng.sample(range(64), rng.randint(0, limit + 1))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    df = table(spark, zip(fingerprints), "fingerprint long")
    edges = collect_rows(link_fingerprints(df, limit, crowded).distinct())
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= limit
    ]

    assert all(hamming_distance(a, b) <= limit for a, b in edges)
    assert expected_component_roots(fingerprints, edges) == expected_component_roots(
        fingerprints, close_pairs
    )


@pytest.mark.parametrize("broadcast_edges", [0, 1000])
def test_finds_roots_of_chain_and_star_graphs_with_or_without_broadcast(
    spark, broadcast_edges
):
    nodes = Random(0).sample(range(-500, 500), 80)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[40:70]),
    ]
    with mock.patch.object(components, "MAX_BROADCAST_EDGES", broadcast_edges):
        roots = components.find_component_roots(
            table(spark, edges * 2, "a long, b long")
        )
    expected = expected_component_roots(nodes, edges)
    assert_same_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_deduplication_keeps_one_row_with_smallest_id_per_group(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    ids_and_texts = [
        (5, text),
        (3, text.upper()),
        (3, text.upper()),
        (None, text),
        (None, other_text),
    ]
    rows = [(*row, None, None) for row in [*ids_and_texts, (9, None), (8, " ")]]
    assert_same_rows(
        drop_near_duplicates(table(spark, rows)), [rows[1], rows[4], rows[6]]
    )
