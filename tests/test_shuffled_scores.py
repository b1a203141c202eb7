"""Tests that a tree group's feature permutation score deltas match rescoring the permuted rows."""

import numpy as np
import pyarrow as pa
import pytest

from lotcast.models.trees import groves
from lotcast.models.trees.histograms import SPLIT_DTYPE


def make_unbalanced_ensemble(rng, depth):
    """Build unbalanced trees that split on four of five features. The first tree has only a no-op split."""
    node_keys = [(0, 1)]
    for tree in range(1, 9):
        nodes = [1]
        for node in nodes:
            nodes += [
                child
                for child in (2 * node, 2 * node + 1)
                if child < 1 << depth and rng.random() < 0.85
            ]
        node_keys += [(tree, node) for node in nodes]
    splits = np.zeros(len(node_keys), SPLIT_DTYPE)
    splits["tree"], splits["node"] = zip(*node_keys)
    splits["feature"], splits["threshold"] = rng.integers(4, size=(2, len(node_keys)))
    splits["values"], splits["threshold"][0] = (
        rng.integers(-99, 99, (len(node_keys), 2)),
        np.inf,
    )
    return groves.TreeGroup(
        pa.Table.from_pylist([{"depth": depth, **groves._node_arrays(splits)}]), 0
    )


@pytest.mark.parametrize("depth", range(1, 9))
@pytest.mark.parametrize("count", [1, 300])
def test_score_deltas_match_rescoring_and_shallow_trees_skip_traversal(
    monkeypatch, depth, count
):
    rng = np.random.default_rng(depth)
    ensemble = make_unbalanced_ensemble(rng, depth)
    permutations = np.array([rng.permutation(count) for _ in range(3)])
    x = rng.choice(np.array([*range(5), np.nan, np.inf], "f4"), (count, 5))
    expected = np.zeros((5, 3, count))
    for feature_idx, repeat_idx in np.ndindex(5, 3):
        x_permuted = x.copy()
        x_permuted[:, feature_idx] = x[permutations[repeat_idx], feature_idx]
        expected[feature_idx, repeat_idx] = ensemble.scores(
            x_permuted
        ) - ensemble.scores(x)
    if depth <= 6:
        monkeypatch.delattr(groves.TreeGroup, "scores")
    np.testing.assert_array_equal(ensemble.changes(x, permutations), expected)
