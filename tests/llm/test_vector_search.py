"""Test M-tree search against brute-force scoring of every vector."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotcast.llm.mtree import MTree, bulk_load
from lotcast.llm.vector_search import (
    ROOT_PAGE,
    _IndexSearch,
    build_index,
    quantize_vectors,
    top_k,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"
INTEGER_VECTORS_SCHEMA = "id bigint, vector array<bigint>"


def verify_search_and_measure_cost(vectors, page_size, queries):
    """Check the search results against brute force and return the fraction of dot products the tree computed."""
    ids = np.random.default_rng(0).permutation(len(vectors))
    entries = bulk_load(vectors, page_size)
    tree = MTree(entries, vectors, ids)
    assert np.bincount(entries.page).max() <= page_size
    for query_id, query in zip(ids[:queries], vectors):
        expected = sorted(
            (-score, vec_id)
            for score, vec_id in zip(vectors @ query, ids)
            if vec_id != query_id
        )[:10]
        assert [
            (-score, vec_id) for vec_id, score in zip(*tree.search(query, 10, query_id))
        ] == expected
    return tree.computed / (queries * len(vectors))


@pytest.mark.parametrize(("count", "page_size"), [(1, 4), (7, 2), (500, 3), (500, 16)])
def test_search_is_exact_with_tied_scores_and_varying_norms(count, page_size):
    verify_search_and_measure_cost(
        np.random.default_rng(count).integers(-3, 4, (count, 3)),
        page_size,
        queries=min(count, 20),
    )


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (40, 32))[np.arange(4000) % 40] + rng.integers(
        -20, 20, (4000, 32)
    )
    assert verify_search_and_measure_cost(vectors, page_size=16, queries=20) < 0.35


def test_batched_search_over_multiple_trees_matches_brute_force(frame):
    base_rows = list(
        enumerate(
            np.random.default_rng(2).normal(size=(150, 6)).astype(np.float32).tolist()
        )
    )
    valid_rows = [
        *base_rows,
        *((200 + n, base_rows[0][1]) for n in range(60)),
        base_rows[3],
        (300, []),
        (310, [2.0]),
        (320, [0.5] * 9),
    ]
    invalid_rows = [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [-math.inf]),
        (None, [9.0] * 6),
    ]
    vectors_df = quantize_vectors(
        frame(valid_rows + invalid_rows, VECTORS_SCHEMA).withColumns(
            {"id": F.lit("clash"), "x": F.lit("clash")}
        )
    )
    actual_df = top_k(
        build_index(vectors_df, tree_size=40, page_size=4),
        vectors_df.filter("id % 10 = 0"),
        block_size=10,
    )

    def quantized_dot_product(a, b):
        return sum(math.floor(1024 * x) * math.floor(1024 * y) for x, y in zip(a, b))

    expected = []
    for query_id, query in (row for row in valid_rows if row[0] % 10 == 0):
        top_matches = sorted(
            (-quantized_dot_product(query, vector), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )[:10]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)


def test_search_on_clustered_vectors_is_exact_and_probes_few_cells(frame, monkeypatch):
    rng = np.random.default_rng(3)
    points = rng.integers(-1000, 1000, (20, 16))[np.arange(3000) % 20] + rng.integers(
        -20, 20, (3000, 16)
    )
    vectors_df = frame(list(enumerate(points.tolist())), INTEGER_VECTORS_SCHEMA)
    probe_counts = []
    original_answers = _IndexSearch.answers

    def answers_spy(search, visits):
        probe_counts.append(visits.count())
        return original_answers(search, visits)

    monkeypatch.setattr(_IndexSearch, "answers", answers_spy)
    index_df = build_index(vectors_df, tree_size=100, page_size=16)
    expected = []
    for query_id in range(0, 3000, 31):
        top_matches = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((points @ points[query_id]).tolist())
            if vec_id != query_id
        )[:10]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    assert (
        sorted(map(tuple, top_k(index_df, vectors_df.filter("id % 31 = 0")).collect()))
        == expected
    )
    assert (
        sum(probe_counts)
        < 0.15
        * len(expected)
        / 10
        * index_df.filter(F.col("page") == ROOT_PAGE).count()
    )


def test_ties_across_cells_are_broken_by_smallest_id(frame):
    vectors_df = frame(
        [(n, [5, 1000 * (n % 8)]) for n in range(80)], INTEGER_VECTORS_SCHEMA
    )
    actual_df = top_k(
        build_index(vectors_df, tree_size=10),
        frame([(100, [1]), (101, [0, 0, 7])], INTEGER_VECTORS_SCHEMA),
        k=4,
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (query_id, n + 1, n, score)
        for query_id, score in ((100, 5), (101, 0))
        for n in range(4)
    ]


def test_heavily_duplicated_row_does_not_create_oversized_trees(frame):
    vectors_df = quantize_vectors(
        frame(
            [*((n, [n / 1024]) for n in range(200)), *[(500, [197.5 / 1024])] * 200],
            VECTORS_SCHEMA,
        )
    )
    index_df = build_index(vectors_df, tree_size=40)
    assert (
        index_df.filter("child < 0")
        .groupBy("tree")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 80
    )
    actual = top_k(index_df, vectors_df.filter("id = 1"), k=5).orderBy("rank").collect()
    assert [(row.id, row.score) for row in actual] == [
        (199, 199),
        (198, 198),
        (197, 197),
        (500, 197),
        (500, 197),
    ]


def test_dot_products_are_clamped_to_bigint_range():
    vectors = np.array([[2**40], [-(2**40)], [3]])
    _, scores = MTree(bulk_load(vectors, 2), vectors, np.arange(3)).search(
        vectors[0], 5
    )
    assert scores.tolist() == [2**63 - 1, 3 * 2**40, -(2**63)]


def test_empty_index_returns_no_results(frame):
    assert (
        top_k(
            build_index(quantize_vectors(frame([], VECTORS_SCHEMA))),
            quantize_vectors(frame([(1, [1.0])], VECTORS_SCHEMA)),
        ).collect()
        == []
    )
