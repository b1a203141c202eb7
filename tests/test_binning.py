"""Tests for mapping feature values to bin indices."""

import numpy as np

from lotcast.models.trees import binning


def test_bin_indices_match_searchsorted_without_calling_it(monkeypatch):
    feature_edges = [
        np.array([*range(n_bins - 1), np.inf]) for n_bins in (1, 2, 32, 255)
    ]
    values = np.array([*np.arange(-2, 260, 0.5), -0.0, np.inf, -np.inf, np.nan], "f4")
    expected = [
        np.where(np.isnan(values), binning.MISSING_BIN, np.searchsorted(edges, values))
        for edges in feature_edges
    ]
    bins = binning.Bins.of(np.concatenate(feature_edges), np.zeros(290))
    monkeypatch.delattr(np, "searchsorted")
    np.testing.assert_array_equal(bins.numbers(np.tile(values[:, None], 4)), expected)
