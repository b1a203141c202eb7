"""Tests for computing the level histograms of multiple overlapping trees in a single pass."""

import numpy as np
import pytest

from lotcast.models.ensembles import BoostedTrees
from lotcast.models.trees.binning import Bins, Task
from lotcast.models.trees.histograms import BinnedRows

COUNT, SIZES = 5000, (32, 16, 8, 4, 2, 1)


@pytest.mark.parametrize("alike, countings", [(True, 1), (False, 3)])
def test_deep_trees_share_histogram_passes_when_node_assignments_overlap(
    monkeypatch, alike, countings
):
    rng = np.random.default_rng(3)
    edges = np.tile([*range(7), np.inf], 3)
    calls = []
    original_totals = BinnedRows._totals
    task = Task(
        BoostedTrees(6, 6, 0.1),
        Bins.of(edges, np.zeros(len(edges))),
        [COUNT],
        [0],
        [1],
        np.empty((1, 0)),
        1,
    )
    binned_rows = BinnedRows(task, rng.integers(8, size=(3, COUNT), dtype="u1"))
    shared_order = rng.random(COUNT)
    trees = [
        (((shared_order if alike else rng.random(COUNT)) * size).astype("u1"), size)
        for size in SIZES
    ]
    weights_and_residuals = np.ones(COUNT, "u1"), [
        rng.integers(-99, 99, COUNT).astype("f4")
    ]
    expected = np.hstack(
        [binned_rows.histograms(0, [tree], *weights_and_residuals) for tree in trees]
    )

    monkeypatch.setattr(
        BinnedRows, "_totals", lambda *args: calls.append(1) or original_totals(*args)
    )
    np.testing.assert_array_equal(
        binned_rows.histograms(0, trees, *weights_and_residuals), expected
    )
    assert len(calls) == countings
