"""Grow the entire subtree of a node whose rows fit in a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from lotcast.models.trees.bundles import FeatureBundles
from lotcast.models.trees.histograms import (
    find_best_splits,
    take_unchecked,
    cumulative_histograms,
)

# Parent nodes are expanded depth first in batches of this size, which bounds the number of histograms in memory.
_PARENTS_PER_BATCH = 32


class WeightedSample:
    """Training ``examples`` with their sample weights for one ``tree`` of a model."""

    def __init__(self, examples: FeatureBundles, tree: int, weights: np.ndarray):
        self.examples = examples
        self.task = examples.task
        self.tree = tree
        self.weights = weights
        self._values = examples.weighted(weights)

    def splits(self, node: int) -> np.ndarray:
        """Return the splits of ``node``, which contains exactly these rows, and of all its descendants."""
        rows = [np.flatnonzero(self.weights > 0)]
        return np.concatenate(
            list(self._from(np.array([node]), self._sums(rows), rows))
        )

    def _sums(self, rows: Sequence[np.ndarray]) -> np.ndarray:
        return cumulative_histograms(
            self.task, self.examples.histograms(rows, self._values)
        )

    def _from(
        self, nodes: np.ndarray, sums: np.ndarray, rows: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Split a batch of nodes on one level, given each node's row indices, then recurse into their children."""
        splits = find_best_splits(
            self.task, self.examples.stage, (self.tree, nodes), sums
        )
        yield splits
        splits = splits[
            splits["open"].any(axis=1)
            & (splits["node"] < 1 << self.task.learner.depth - 1)
        ]
        for start in range(0, len(splits), _PARENTS_PER_BATCH):
            parents = splits[start : start + _PARENTS_PER_BATCH]
            sums_and_rows = zip(
                *(
                    (sums[:, idx], rows[idx])
                    for idx in nodes.searchsorted(parents["node"])
                )
            )
            yield from self._from(*self._children(parents, *sums_and_rows))

    def _sides(
        self, rows: np.ndarray, feature: int, split_bin: int
    ) -> tuple[np.ndarray, np.ndarray]:
        goes_right = take_unchecked(self.examples.bins[feature], rows) > split_bin
        return take_unchecked(rows, (~goes_right).nonzero()[0]), take_unchecked(
            rows, goes_right.nonzero()[0]
        )

    def _children(
        self,
        parents: np.ndarray,
        sums: Sequence[np.ndarray],
        rows: Sequence[np.ndarray],
    ) -> tuple:
        """Return the splittable children with their sums and rows, using histogram subtraction for the larger sibling."""
        sibling_rows = list(
            map(self._sides, rows, parents["feature"].tolist(), parents["bin"].tolist())
        )
        smaller_rows = [min(pair, key=len) for pair in sibling_rows]
        smaller_sums = self._sums(smaller_rows)

        parent_idx, sides = np.nonzero(parents["open"])
        child_rows = [sibling_rows[idx][side] for idx, side in zip(parent_idx, sides)]
        child_sums = np.empty((len(parent_idx), *sums[0].shape))
        for child_sum, idx, row_indices in zip(child_sums, parent_idx, child_rows):
            if row_indices is smaller_rows[idx]:
                child_sum[:] = smaller_sums[:, idx]
            else:
                np.subtract(sums[idx], smaller_sums[:, idx], out=child_sum)
        return (
            2 * parents["node"][parent_idx] + sides,
            child_sums.swapaxes(0, 1),
            child_rows,
        )
