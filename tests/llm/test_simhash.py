"""Test SimHash fingerprints, similarity edges and connected components against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from lotcast.llm.components import connected_components
from lotcast.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    build_table_masks,
)
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, random_text, words_of


def reference_simhash(text):
    words = words_of(text)
    shingles = (
        [b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to its connected component, as a frozenset."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def cluster_fingerprints(fingerprints):
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= 4
        ),
    )


@pytest.fixture(scope="module")
def rows():
    base_text = random_text(1, 600)
    near_duplicates = [(200 + n, f"{base_text} {random_text(n, n)}") for n in range(25)]
    formatting_variants = [
        (300, base_text.upper().replace("É", "é").replace("Ü", "ü")),
        (301, "one  TWO"),
        (302, "One\ntwo"),
    ]
    return [
        *((n, random_text(n + 2, n)) for n in range(1, 30)),
        *near_duplicates,
        *formatting_variants,
        *make_edge_case_rows(),
    ]


def test_groups_match_brute_force(frame, rows):
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = cluster_fingerprints(set(fingerprints))

    def get_min_doc_id(group):
        return min(
            (
                doc_id
                for (doc_id, _), value in zip(rows, fingerprints)
                if value in group and doc_id is not None
            ),
            default=None,
        )

    actual = find_near_duplicate_groups(
        frame(rows, DOCS_SCHEMA).withColumn("fingerprint", F.lit("clash"))
    ).collect()
    expected = [
        (doc_id, value, get_min_doc_id(groups[value]))
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)
    assert max(map(len, groups.values())) > 3


def test_deduplication_keeps_one_row_per_group(frame, rows):
    docs_df = frame(rows, DOCS_SCHEMA).withColumns(
        {name: F.lit(7) for name in ("id", "digest", "copies", "added")}
    )
    deduplicated = drop_near_duplicates(docs_df).collect()
    groups = cluster_fingerprints({reference_simhash(text) for _, text in rows})
    assert Counter(
        groups[reference_simhash(row.text)] for row in deduplicated
    ) == Counter(set(groups.values()))
    assert {200, 301, 9000} <= {row.doc_id for row in deduplicated} and all(
        row[2:] == (7,) * 4 for row in deduplicated
    )


def test_small_tiles_and_many_buckets_preserve_connectivity(frame):
    rng, fingerprints = random.Random(0), {0, 15, 2**64 - 1}
    for centre in [rng.getrandbits(64) for _ in range(40)] + [0xFFFF0000FFFF] * 12:
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            for num_flips in (0, 2, 3, 4, 4, 5, 5)
        }
    signed_df = frame(
        [(value - (value >> 63 << 64),) for value in fingerprints], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(
        signed_df, radius=4, bucket_size=8, tile_size=2
    ).collect()
    assert find_connected_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == cluster_fingerprints(fingerprints)


@pytest.mark.parametrize("buckets", [1, 10**4, 10**7, 10**12])
def test_similar_fingerprints_share_a_bucket_in_at_least_one_table(buckets):
    rng = random.Random(1)
    masks = build_table_masks(4, buckets)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing_bits & mask for mask in masks)


def test_components_are_merged_across_partitions(frame):
    edges = [
        *((n, n + 1) for n in range(40)),
        *((-5, n) for n in range(100, 130)),
        (300, 301),
        (301, 300),
    ]
    labels = dict(
        connected_components(
            frame([*edges, (7, 7), (8, None)], "a bigint, b bigint"), 10
        ).collect()
    )
    actual = {
        node: frozenset(n for n in labels if labels[n] == label)
        for node, label in labels.items()
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_input_returns_no_groups(frame):
    assert find_near_duplicate_groups(frame([], DOCS_SCHEMA)).collect() == []
