"""Tests for SimHash grouping, the Hamming join and connected components against brute force."""

import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest
import xxhash

from layerflow.llm import components, hamming_join
from layerflow.llm.simhash import SimHash, as_hex
from layerflow.operators.skew import BROADCAST_LIMIT
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    count_text_shuffles,
    split_words,
)
from tests.support import create_df, sort_nulls_first, rows

NEAR_DUPLICATES = [
    (100 + n, generate_text(n % 3 + 10, 300) + f" {generate_text(n, n // 3)}")
    for n in range(60)
]
CORPUS = [*EDGE_CASE_DOCUMENTS, *NEAR_DUPLICATES, (7_000, "one\ttwo  three")]


def fingerprint(text):
    words = split_words(text)
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return {node: min(group) for node, group in groups.items()}


def find_close_pairs(codes, max_distance):
    return [
        (a, b)
        for a, b in combinations(codes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def group_near_duplicates(docs):
    """Return the (doc_id, fingerprint) pairs in each near-duplicate group."""
    codes = [fingerprint(text) for _, text in docs]
    groups = {}
    roots = reference_connected_components(codes, find_close_pairs(set(codes), 4))
    for (doc_id, _), code in zip(docs, codes):
        groups.setdefault(roots[code], []).append((doc_id, code))
    return list(groups.values())


def expected_groups(docs):
    return sort_nulls_first(
        (
            doc_id,
            f"{code:016x}",
            min((i for i, _ in group if i is not None), default=None),
        )
        for group in group_near_duplicates(docs)
        for doc_id, code in group
    )


def test_groups_match_brute_force(spark):
    groups_df = SimHash().groups(documents(spark, CORPUS))
    assert rows(
        groups_df, "doc_id", as_hex("fingerprint"), "component_id"
    ) == expected_groups(CORPUS)


def test_deduplicate_keeps_one_row_per_group(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = documents(spark, CORPUS)
    deduped_df = SimHash().deduplicate(docs_df)
    assert deduped_df.schema.names == docs_df.schema.names
    assert rows(deduped_df, "doc_id") == sort_nulls_first(
        sort_nulls_first(group)[0][:1] for group in group_near_duplicates(CORPUS)
    )
    assert count_text_shuffles(deduped_df) == 1


def test_empty_input_yields_no_groups(spark):
    assert rows(SimHash().groups(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("distance", "partitions", "limit"), [(4, 3, 2**20), (7, 6, 0)]
)
def test_hamming_join_connects_all_close_codes_in_skewed_buckets(
    spark, setting, distance, partitions, limit
):
    setting(BROADCAST_LIMIT, limit)
    rng = random.Random(distance)

    def flip_random_bits(code, bits, count):
        return (code ^ sum(1 << bit for bit in rng.sample(bits, count))) - 2**63

    centres = [rng.getrandbits(64) for _ in range(200)]
    codes = {
        flip_random_bits(c, range(64), n)
        for c in centres
        for n in (0, distance, distance + 1)
    }
    codes |= {
        flip_random_bits(centres[0], range(0, 64, 4), rng.randrange(9))
        for _ in range(300)
    }
    codes_df = create_df(spark, zip(codes), "code long")
    edges = rows(
        hamming_join.find_hamming_edges(codes_df, distance, partitions, tile_side=8)
    )
    assert reference_connected_components(
        codes, edges
    ) == reference_connected_components(codes, find_close_pairs(codes, distance))
    assert len(edges) <= 8 * len(codes)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((3, 50, 6)).cumsum(axis=2) ** 3
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for code_index, actual in enumerate(hamming_join.allocate_thresholds(costs).T):
        expected = min(
            valid_allocations,
            key=lambda allocation: costs[
                range(3), code_index, np.add(allocation, 1)
            ].sum(),
        )
        assert tuple(actual) == expected


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(1).integers(0, 2, (2_000, 64))
    bits[:, [9, 33, 60]] = bits[:, [2]]
    groups = hamming_join.group_bits(bits.T @ bits, len(bits), 3)
    assert sorted(np.concatenate(groups)) == list(range(64))
    assert {2, 9, 33, 60} <= set(groups[0])


def test_finds_connected_components_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 3)
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [*pairwise(chain), *((500, n) for n in range(100, 200)), (900, 901), (7, 7)]
    expected_roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = components.find_component_roots(
        create_df(spark, edges, "a long, b long")
    )
    assert rows(roots_df) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


def test_edge_contraction_preserves_connectivity_when_buffer_overflows(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_AT_ONCE", 20)
    edges = np.random.default_rng(1).integers(0, 400, (2, 300))
    batches = components.contract_edges(np.split(edges, 30, axis=1))
    contracted_edges = [
        tuple(edge.values()) for batch in batches for edge in batch.to_pylist()
    ]
    assert reference_connected_components(
        range(400), contracted_edges
    ) == reference_connected_components(range(400), edges.T.tolist())
