"""Feature bundling to speed up the per-node histograms that a forest's many trees build from the same rows.

Adjacent features are often correlated: flags are mutually exclusive, and date-only features are identical across
markets. Few combinations of their bins occur, so they are merged into a *bundle* that needs one addition per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from lotcast.models.trees.binning import Task
from lotcast.models.trees.histograms import take_unchecked, quantize_derivative

# Maximum number of bin combinations per bundle.
_MAX_COMBINATIONS = 1200
# Approximate cost of propagating a combination's sum to one histogram cell, relative to one addition.
_SPREADING_COST = 0.6
# A weight below 16 and a residual are bit-packed into one integer. Summing up to _RUN_ROWS rows cannot overflow it.
_WEIGHT_BITS = 21
_RUN_ROWS = 1 << 17
# Batches of this size fit in the CPU cache.
_ROWS_PER_BATCH = 512


def _bundle_features(
    task: Task, bins: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bundle, yield the combination ID of every row and the histogram cells of every combination."""
    combination_ids = np.zeros(bins.shape[1], np.int32)
    cells = np.empty((1, 0), int)
    for column, width, offset in zip(
        bins, task.bins.widths.tolist(), task.bins.offsets
    ):
        joint_ids = (combination_ids * width + column).astype(np.intp)
        is_observed = np.bincount(joint_ids) > 0
        if len(observed_ids := np.flatnonzero(is_observed)) > _MAX_COMBINATIONS:
            yield combination_ids.astype(np.uint16), cells
            combination_ids = column.astype(np.int32)
            cells = offset + np.arange(width)[:, None]
        else:
            combination_ids = take_unchecked(
                is_observed.cumsum(dtype=np.int32) - 1, joint_ids
            )
            cells = np.column_stack(
                [cells[observed_ids // width], offset + observed_ids % width]
            )
    yield combination_ids.astype(np.uint16), cells


def _stack_with_offsets(
    columns: Sequence[np.ndarray], offsets: np.ndarray
) -> np.ndarray:
    """Stack columns into a row-major matrix, adding each column's offset. The last offset is an exclusive upper bound."""
    columns = np.asarray(columns)
    dtype = np.min_scalar_type(offsets[-1])
    indices = np.empty(columns.shape[::-1], dtype)
    for start in range(0, len(indices), _ROWS_PER_BATCH):
        indices[start : start + _ROWS_PER_BATCH] = columns[
            :, start : start + _ROWS_PER_BATCH
        ].T
    indices += offsets[:-1].astype(dtype)
    return indices


def _totals(
    bin_indices: np.ndarray, size: int, row_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Scatter-add each selected row's value at all of its ``bin_indices`` and return the totals."""
    totals = np.zeros(size, np.int64)
    values = take_unchecked(values, row_indices)
    for start in range(0, len(row_indices), _ROWS_PER_BATCH):
        batch_slice = slice(start, start + _ROWS_PER_BATCH)
        flat_indices = (
            take_unchecked(bin_indices, row_indices[batch_slice], axis=0)
            .ravel()
            .astype(np.intp)
        )
        np.add.at(
            totals, flat_indices, values[batch_slice].repeat(bin_indices.shape[1])
        )
    return totals


class FeatureBundles:
    """Bundled training examples for one ``stage``, built from ``bins`` of shape (features, rows) and targets ``y``."""

    def __init__(self, task: Task, stage: int, bins: np.ndarray, y: np.ndarray):
        self.task = task
        self.stage = stage
        self.bins = bins
        (residuals,) = task.learner.derivatives(y, task.constant[stage])
        self._values = (
            quantize_derivative(task, stage, residuals).astype(np.int64) << _WEIGHT_BITS
        ) + 1

        combination_ids, cells = zip(*_bundle_features(task, bins))
        offsets = np.cumsum([0, *map(len, cells)])
        all_cells = np.arange(len(task.bins.edges))
        self.combinations = _stack_with_offsets(combination_ids, offsets)
        self._size = offsets[-1] + 1
        # Append an unused sentinel combination that maps to every cell, so no reduceat segment is empty.
        cells = (*cells, all_cells[None])
        sources = np.concatenate(
            [
                offset + np.arange(bundle_cells.size) // bundle_cells.shape[1]
                for offset, bundle_cells in zip(offsets, cells)
            ]
        )
        targets = np.concatenate(cells, axis=None)
        order = targets.argsort(kind="stable")
        self._sources = sources[order]
        self._starts = targets[order].searchsorted(all_cells)

    @cached_property
    def _cells(self) -> np.ndarray:
        return _stack_with_offsets(self.bins, self.task.bins.offsets)

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's packed histogram contribution, scaled by its bootstrap weight (at most 15)."""
        return self._values * weights

    def _cell_totals(self, row_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        additions_saved = len(row_indices) * (
            len(self.bins) - self.combinations.shape[1]
        )
        if additions_saved < _SPREADING_COST * len(self._sources):
            return _totals(self._cells, len(self._starts), row_indices, values)
        totals = _totals(self.combinations, self._size, row_indices, values)
        return np.add.reduceat(take_unchecked(totals, self._sources), self._starts)

    def histograms(
        self, rows_by_node: Sequence[np.ndarray], values: np.ndarray
    ) -> np.ndarray:
        """Aggregate the :meth:`weighted` values into sums of weights and quantized residuals per node and cell."""
        sums = np.zeros((2, len(rows_by_node), len(self._starts)), np.int64)
        for row_indices, weight_sums, residual_sums in zip(rows_by_node, *sums):
            for start in range(0, len(row_indices), _RUN_ROWS):
                packed_sums = self._cell_totals(
                    row_indices[start : start + _RUN_ROWS], values
                )
                weight_sums += packed_sums & (1 << _WEIGHT_BITS) - 1
                residual_sums += packed_sums >> _WEIGHT_BITS
        return sums
