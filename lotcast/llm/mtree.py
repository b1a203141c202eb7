"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over integer vectors.

The inner product is not a metric, so vectors are augmented with one dimension that gives them all the same
norm, and queries are augmented with 0. A higher inner product then means a smaller Euclidean distance.

A *page* is a tree node holding a list of entries. A routing entry has a vector, a child page and a covering
radius for its subtree. Every entry also stores its distance to the parent routing entry. By the triangle
inequality, the radius and parent distance allow pruning an entry without computing its distance to the query.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np

_LONG = np.iinfo(np.int64)
ROOT, NO_CHILD, NO_FLOOR = 0, -1, _LONG.min
# Bounds are relaxed by this relative tolerance so that rounding errors never prune a tie.
_TOLERANCE = 1e-6


class Entries(NamedTuple):
    """All entries of a tree, sorted by page. ``row`` is the index of an entry's vector."""

    page: np.ndarray
    child: np.ndarray
    row: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=-1)


def _split(points: np.ndarray, rows: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Partition ``rows`` evenly by recursive bisection along the line between two distant points.

    Duplicate points are split like any others.
    """
    if num_parts == 1:
        return [rows]
    subset = points[rows]
    start = subset[_squared_norms(subset - subset[0]).argmax()]
    end = subset[_squared_norms(subset - start).argmax()]
    rows, mid = (
        rows[np.argsort(subset @ (end - start), kind="stable")],
        len(rows) * (num_parts // 2) // num_parts,
    )
    return _split(points, rows[:mid], num_parts // 2) + _split(
        points, rows[mid:], num_parts - num_parts // 2
    )


def _find_nearest_to_centroid(points: np.ndarray, rows: np.ndarray) -> int:
    return rows[_squared_norms(points[rows] - points[rows].mean(axis=0)).argmin()]


def select_farthest_pivots(vectors: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` distinct vectors by farthest-first traversal (Gonzalez, 1985)."""
    points = vectors.astype(float)
    pivot_rows = []
    distances = np.full(len(vectors), math.inf)
    while len(pivot_rows) < max_pivots and distances.max() > 0:
        pivot_rows.append(distances.argmax())
        distances = np.minimum(
            distances, _squared_norms(points - points[pivot_rows[-1]])
        )
    return vectors[pivot_rows]


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of and distance to each vector's nearest pivot. Missing dimensions are zero-padded."""
    dim = max(vectors.shape[1], pivots.shape[1])
    points, centres = (
        np.pad(array.astype(float), [(0, 0), (0, dim - array.shape[1])])
        for array in (vectors, pivots)
    )
    nearest = (_squared_norms(centres) - 2 * points @ centres.T).argmin(axis=1)
    return nearest, np.sqrt(_squared_norms(points - centres[nearest]))


def compute_inner_product_bounds(
    queries: np.ndarray, pivots: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound per (query, pivot) on the inner product with any vector within the pivot's radius."""
    dim = min(queries.shape[1], pivots.shape[1])
    relaxed_radii = radii + _TOLERANCE * (radii + np.sqrt(_squared_norms(pivots)))
    pivot_scores = queries[:, :dim].astype(float) @ pivots[:, :dim].astype(float).T
    return np.maximum(
        pivot_scores + np.outer(np.sqrt(_squared_norms(queries)), relaxed_radii),
        NO_FLOOR,
    )


def bulk_load(vectors: np.ndarray, page_size: int) -> Entries:
    """Build a balanced tree from one or more vectors, with at most ``page_size`` entries per page."""
    sq_norms = _squared_norms(vectors)
    points = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
    pages = []
    queue = [(np.arange(len(points)), None)]
    for page, (rows, parent) in enumerate(queue):
        children = np.full(len(rows), NO_CHILD)
        radii = np.zeros(len(rows))
        if len(rows) > page_size:
            capacity = page_size
            while capacity * page_size < len(rows):
                capacity *= page_size
            parts = _split(points, rows, math.ceil(len(rows) / capacity))
            rows = np.array([_find_nearest_to_centroid(points, part) for part in parts])
            radii = np.sqrt(
                [
                    _squared_norms(points[part] - points[row]).max()
                    for part, row in zip(parts, rows)
                ]
            )
            children = len(queue) + np.arange(len(parts))
            queue += zip(parts, rows)
        distances = (
            np.zeros(len(rows))
            if parent is None
            else np.sqrt(_squared_norms(points[rows] - points[parent]))
        )
        pages.append((np.full(len(rows), page), children, rows, radii, distances))
    return Entries(*map(np.concatenate, zip(*pages)))


class MTree:
    """A searchable M-tree. ``computed`` counts the inner products evaluated across all searches."""

    def __init__(self, entries: Entries, vectors: np.ndarray, ids: np.ndarray):
        page_boundaries = np.flatnonzero(np.diff(entries.page)) + 1
        columns = (
            entries.child,
            entries.radius,
            entries.parent_distance,
            vectors[entries.row],
            ids[entries.row],
        )
        self.pages = list(
            zip(*(np.split(column, page_boundaries) for column in columns))
        )
        self.sphere = float(_squared_norms(vectors).max())
        self.computed = 0

    def search(
        self,
        query: np.ndarray,
        k: int,
        excluded_id: int | None = None,
        min_score: int = NO_FLOOR,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the top ``k`` vectors scoring at least ``min_score``.

        Pages are visited nearest first. Ties are broken by the smaller id.
        """
        query_sq_norm = float(_squared_norms(query))
        sq_sum = self.sphere + query_sq_norm
        may_overflow = self.sphere * query_sq_norm >= 2.0**124

        def score_to_radius(score: int) -> float:
            return (
                math.inf
                if may_overflow
                else math.sqrt(max(sq_sum - 2.0 * score, 0))
                + _TOLERANCE * math.sqrt(sq_sum)
            )

        best_ids = best_scores = np.zeros(0, np.int64)
        queue = [(0.0, ROOT, 0.0)]
        search_radius = score_to_radius(min_score)
        while queue and queue[0][0] <= search_radius:
            _, page, query_to_parent = heapq.heappop(queue)
            children, radii, parent_distances, vectors, ids = self.pages[page]
            candidates = np.flatnonzero(
                np.abs(parent_distances - query_to_parent) - radii <= search_radius
            )
            self.computed += len(candidates)
            if may_overflow:
                exact_scores = vectors[candidates].astype(object) @ query.astype(object)
                scores = exact_scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            else:
                scores = vectors[candidates] @ query

            if children[0] != NO_CHILD:
                distances = np.sqrt(np.maximum(sq_sum - 2.0 * scores, 0))
                lower_bounds = distances - radii[candidates]
                for entry in zip(
                    lower_bounds.tolist(),
                    children[candidates].tolist(),
                    distances.tolist(),
                ):
                    heapq.heappush(queue, entry)
                continue
            mask = (scores >= min_score) & (ids[candidates] != excluded_id)
            if mask.any():
                hit_ids = np.append(best_ids, ids[candidates][mask])
                hit_scores = np.append(best_scores, scores[mask])
                top_idx = np.lexsort([hit_ids, ~hit_scores])[:k]
                best_ids = hit_ids[top_idx]
                best_scores = hit_scores[top_idx]
                if len(top_idx) == k:
                    min_score = best_scores[-1]
                    search_radius = score_to_radius(best_scores[-1])
        return best_ids, best_scores
