"""Tests comparing forest histograms built from feature bundles with per-feature histograms."""

import numpy as np
import pytest

from lotcast.models.ensembles import Forest
from lotcast.models.trees.binning import QUANTIZATION_STEPS, Bins, Task
from lotcast.models.trees.bundles import FeatureBundles
from lotcast.models.trees.histograms import BinnedRows


def make_task(bin_counts):
    edges = np.concatenate([[*range(n_bins - 1), np.inf] for n_bins in bin_counts])
    return Task(
        Forest(1, 2, 1),
        Bins.of(edges, np.zeros(len(edges))),
        [1],
        [0],
        [1],
        np.empty((1, 0)),
        1,
    )


def test_date_level_features_share_one_bundle():
    rng = np.random.default_rng(1)
    date_bins = rng.integers(32, size=(10, 500), dtype="u1")[
        :, rng.integers(500, size=20_000)
    ]
    bins = np.vstack([date_bins, rng.integers(32, size=(4, 20_000), dtype="u1")])
    assert FeatureBundles(
        make_task([32] * 14), 0, bins, np.zeros(20_000, "f4")
    ).combinations.shape == (20_000, 3)


@pytest.mark.parametrize("count", [0, 1, 900, 300_000])
@pytest.mark.parametrize(
    "extreme", [0, 2 * QUANTIZATION_STEPS, -2 * QUANTIZATION_STEPS]
)
def test_sums_are_exact_even_with_max_weights_and_residuals_in_one_bin(count, extreme):
    rng = np.random.default_rng(count)
    bin_counts = (1, 2, 33, 255, 40, 3, 255)
    bins = np.array(
        [rng.integers(1 if extreme else n_bins, size=count) for n_bins in bin_counts],
        "u1",
    )
    weights = (
        np.full(count, 15, "u1")
        if extreme
        else rng.integers(10, size=count, dtype="u1")
    )
    y = (
        np.full(count, extreme, "f4")
        if extreme
        else rng.uniform(-3 * QUANTIZATION_STEPS, 3 * QUANTIZATION_STEPS, count).astype(
            "f4"
        )
    )
    task = make_task(bin_counts)
    node_ids = (rng.random(count) < 0.001).astype("u1")
    bundles = FeatureBundles(task, 0, bins, y)
    actual = bundles.histograms(
        [np.flatnonzero(node_ids == node) for node in range(3)],
        bundles.weighted(weights),
    )
    np.testing.assert_array_equal(
        actual, BinnedRows(task, bins).histograms(0, [(node_ids, 3)], weights, [y])
    )
