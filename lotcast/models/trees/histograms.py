"""Level-wise tree growth: aggregate per-block partial histograms with Spark and find the best split for each node."""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache, cached_property, partial, reduce
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotcast.models.trees.binning import MISSING_BIN, QUANTIZATION_STEPS, Task, mapped

# During training, a tree is an array of nodes in which node n has children 2n and 2n + 1. A node without a split
# routes all rows to its left child, which holds a copy of its value.
NODE_DTYPE = np.dtype(
    [("feature", "i2"), ("bin", "u1"), ("open", "?"), ("value", "f4")]
)
# A selected split, with the values and weights of both children and whether each is large enough to split further.
SPLIT_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("node", "i4"),
        ("feature", "i2"),
        ("bin", "u1"),
        ("threshold", "f4"),
        ("gain", "f4"),
        ("values", "f4", 2),
        ("sizes", "f4", 2),
        ("open", "?", 2),
    ]
)
SPLITS_SCHEMA = "task bigint, stage bigint, tree bigint, splits binary"
# Number of partial histograms merged at a time.
FAN_IN = 128
# Up to this many bytes, collecting partial histograms and merging them on the driver is faster than a final shuffle.
FETCHED_BYTES = 32 << 20

_HISTOGRAM_KEY = ("task", "stage", "tree", "node", "block")
# A row's weight and residual are packed into one integer, so a single addition accumulates both.
_WEIGHT_BITS = 16
# Rows are aggregated in chunks of about this total weight, which keeps sums below 2**53 and exact in double precision.
_RUN_WEIGHT = (1 << _WEIGHT_BITS) - 256
# Limits on total and non-empty node combinations, respectively, for aggregating several trees in one pass.
_MAX_COMBINATIONS = 1 << 16
_JOINT_SLOTS = 512
# Above this many rows per slot, features are aggregated in pairs using a joint histogram of their bins.
_PAIRING_ROWS = 800
# Up to this many nodes per level, evaluating every split on every row is faster than a per-row split lookup.
_FEW_NODES = 32
# Maximum number of cached split bitmasks, each holding one bit per row of a block.
_KEPT_SPLITS = 1024
# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def init_trees(shape: tuple[int, ...], depth: int) -> np.ndarray:
    """Create empty trees with only the root open for splitting."""
    trees = np.zeros((*shape, 2 << depth), NODE_DTYPE)
    trees["bin"], trees["open"][..., 1] = MISSING_BIN, True
    return trees


def insert_splits(trees: np.ndarray, numbers: np.ndarray, splits: np.ndarray) -> None:
    """Write each split, in place, to the tree at the corresponding index in ``numbers``."""
    for name in ("feature", "bin"):
        trees[name][numbers, splits["node"]] = splits[name]
    children = 2 * splits["node"][:, None].astype(np.int64) + [0, 1]
    trees["open"][numbers[:, None], children] = splits["open"]
    for shift in reversed(range(trees.shape[1].bit_length())):
        in_bounds = children[:, 0] << shift < trees.shape[1]
        trees["value"][numbers[in_bounds, None], children[in_bounds] << shift] = splits[
            "values"
        ][in_bounds]


def uniform_draws(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Hash each key to a uniform value in [0, 1), salted by seed and tree."""
    hashes = (
        keys + np.uint64((seed * 2**32 + tree + 1) * _HASH_MULTIPLIERS[1] % 2**64)
    ) * np.uint64(_HASH_MULTIPLIERS[0])
    hashes = (hashes ^ hashes >> 32) * np.uint64(_HASH_MULTIPLIERS[1])
    return (hashes >> 40).astype(np.float32) / (1 << 24)


def take_unchecked(
    array: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Take elements at indices known to be valid. Skipping the bounds check halves the run time."""
    return array.take(indices, axis, mode="wrap")


def quantize_derivative(task: Task, stage: int, derivative: np.ndarray) -> np.ndarray:
    """Quantize a derivative using the step size of the model at ``stage``."""
    return np.rint(
        np.clip(
            derivative * np.float32(1 / task.step[stage]),
            -2 * QUANTIZATION_STEPS,
            2 * QUANTIZATION_STEPS,
        )
    )


def _slice_by_weight(weights: np.ndarray) -> list[slice]:
    """Split rows into contiguous slices, each with a total weight of about :data:`_RUN_WEIGHT`."""
    total = int(weights.sum(dtype=np.uint32))
    if total <= _RUN_WEIGHT:
        return [slice(len(weights))] if total else []
    starts = weights.cumsum(dtype=np.int32).searchsorted(
        np.arange(0, total, _RUN_WEIGHT, dtype=np.int32), "right"
    )
    return [slice(*bounds) for bounds in pairwise([*starts, len(weights)])]


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of the record batches as a dict, without copying binary values."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield {
                name: (
                    value.as_buffer()
                    if type(value) in (pa.BinaryScalar, pa.LargeBinaryScalar)
                    else value.as_py()
                )
                for name, value in zip(batch.schema.names, values)
            }


class BinnedRows:
    """A subset of a task's examples, with ``bins`` shaped (features, rows). Each model reads a prefix of the rows."""

    def __init__(self, task: Task, bins: np.ndarray):
        self.task = task
        self.bins = bins
        self._outcomes = {}
        self._widths = task.bins.widths.tolist()

    @staticmethod
    def of(task: Task, block: Mapping) -> BinnedRows:
        return BinnedRows(
            task,
            np.frombuffer(block["bins"], np.uint8).reshape(len(task.bins.widths), -1),
        )

    def at(self, indices: np.ndarray) -> BinnedRows:
        """Select the rows at ``indices``."""
        return BinnedRows(self.task, take_unchecked(self.bins, indices, axis=1))

    def seen_by(self, stage: int, count: int) -> BinnedRows:
        """Return at least the first ``count`` rows, imputing missing values with the medians for ``stage``, if any."""
        if not self.task.medians.size:
            return self
        bins = self.bins[:, :count]
        median_bins = self.task.bins.numbers(self.task.medians[None, stage])
        return BinnedRows(self.task, np.where(bins == MISSING_BIN, median_bins, bins))

    @cached_property
    def _pairs(self) -> list[tuple[int, int, np.ndarray]]:
        """Feature pairs, matching low with high bin counts, and each row's joint bin index."""
        by_width = np.argsort(self._widths).tolist()
        pairs = zip(by_width[: (len(by_width) + 1) // 2], reversed(by_width))
        return [
            (a, b, self.bins[a].astype(np.uint16) * self._widths[b] + self.bins[b])
            for a, b in pairs
        ]

    def _beyond(self, split: tuple[int, int]) -> np.ndarray:
        """Return a bitmask of rows a (feature, bin) split routes right. Cached, as trees and models often share splits."""
        if split not in self._outcomes:
            if len(self._outcomes) == _KEPT_SPLITS:
                self._outcomes.clear()
            self._outcomes[split] = np.packbits(self.bins[split[0]] > split[1])
        return self._outcomes[split]

    def descend(self, trees: np.ndarray, levels: int, count: int) -> np.ndarray:
        """Traverse each tree to depth ``levels`` and return the node reached by each of the first ``count`` rows."""
        nodes = np.ones((len(trees), count), np.min_scalar_type(trees.shape[1] - 1))
        n_bytes = math.ceil(count / 8)
        node_masks = np.full((len(trees), 1, n_bytes), 0xFF, np.uint8)
        for first_node in (1 << level for level in range(levels)):
            if first_node <= _FEW_NODES:
                splits = zip(
                    *(
                        trees[name][:, first_node : 2 * first_node].ravel().tolist()
                        for name in ("feature", "bin")
                    )
                )
                split_masks = np.array(
                    [self._beyond(split)[:n_bytes] for split in splits], np.uint8
                )
                right_masks = node_masks & split_masks.reshape(node_masks.shape)
                node_masks = np.concatenate(
                    [node_masks ^ right_masks, right_masks], axis=2
                ).reshape(len(trees), 2 * first_node, n_bytes)
                goes_right = np.unpackbits(
                    np.bitwise_or.reduce(right_masks, axis=1), axis=1, count=count
                )
            else:
                flat_nodes = nodes + np.arange(0, trees.size, trees.shape[1])[:, None]
                offsets = trees["feature"].astype(np.intp) * self.bins.shape[1]
                goes_right = self.bins.take(
                    offsets.take(flat_nodes) + np.arange(count)
                ) > trees["bin"].take(flat_nodes)
            nodes += nodes
            nodes += goes_right
        return nodes

    def _totals(
        self, run: slice, slots: np.ndarray, count: int, values: np.ndarray
    ) -> np.ndarray:
        """Sum ``values`` by slot and feature bin for the rows in ``run``."""
        widths = self._widths

        @cache
        def get_slot_offsets(width: int) -> np.ndarray:
            return slots.astype(np.min_scalar_type(count * width), copy=False) * width

        def build_histogram(column: np.ndarray, width: int) -> np.ndarray:
            return np.bincount(
                get_slot_offsets(width) + column[run], values, count * width
            ).reshape(count, width)

        if len(slots) <= count * _PAIRING_ROWS:
            return np.concatenate(list(map(build_histogram, self.bins, widths)), axis=1)
        sums = [None] * len(widths)
        ones = np.ones(max(widths))
        for a, b, column in self._pairs:
            joint_histogram = build_histogram(column, widths[a] * widths[b]).reshape(
                count, widths[a], widths[b]
            )
            sums[a] = (
                joint_histogram.reshape(-1, widths[b]) @ ones[: widths[b]]
            ).reshape(count, -1)
            sums[b] = ones[: widths[a]] @ joint_histogram
        return np.concatenate(sums, axis=1)

    def _node_totals(
        self, run: slice, trees: Sequence[tuple[np.ndarray, int]], values: np.ndarray
    ) -> np.ndarray:
        """Sum ``values`` by node and feature bin for the rows in ``run``, stacking the results in tree order."""
        slots = trees[0][0][run].astype(np.uint16)
        sizes = [size for _, size in trees]
        if len(trees) == 1:
            return self._totals(run, slots, sizes[0], values)
        if math.prod(sizes) <= _MAX_COMBINATIONS:
            for node_indices, size in trees[1:]:
                slots = slots * size + node_indices[run]
            # Consecutive trees are similar, so most node combinations are empty and need no slot.
            occupied = np.flatnonzero(np.bincount(slots) > 0)
            if len(occupied) <= _JOINT_SLOTS:
                dense_ids = np.zeros(occupied[-1] + 1, np.uint16)
                dense_ids[occupied] = np.arange(len(occupied))
                masks = [
                    idx == np.arange(size)[:, None]
                    for size, idx in zip(sizes, np.unravel_index(occupied, sizes))
                ]
                return np.vstack(masks) @ self._totals(
                    run, take_unchecked(dense_ids, slots), len(occupied), values
                )
        return np.vstack(
            [
                self._node_totals(run, subset, values)
                for subset in (trees[:1], trees[1:])
            ]
        )

    def histograms(
        self,
        stage: int,
        trees: Sequence[tuple[np.ndarray, int]],
        weights: np.ndarray,
        derivatives: Sequence,
    ) -> np.ndarray:
        """Sum the leading rows' ``weights`` (each below 256) and quantized derivatives by node and feature bin.

        Each entry of ``trees`` is a (node index per row, node count) pair. Output nodes are stacked in tree order.
        """
        sums = np.zeros(
            (1 + len(derivatives), sum(size for _, size in trees), sum(self._widths)),
            np.int64,
        )
        for run in _slice_by_weight(weights):
            columns = [
                quantize_derivative(self.task, stage, derivative[run]).astype(float)
                for derivative in derivatives
            ]
            columns[0] *= 1 << _WEIGHT_BITS
            columns[0] += 1
            weighted = (
                np.multiply(column, weights[run], out=column) for column in columns
            )
            packed, *others = (
                self._node_totals(run, trees, column).astype(np.int64)
                for column in weighted
            )
            for total, subtotal in zip(
                sums,
                (packed & (1 << _WEIGHT_BITS) - 1, packed >> _WEIGHT_BITS, *others),
            ):
                total += subtotal
        return sums


class NodeHistograms(NamedTuple):
    """Node histograms for one model, over one or more blocks of rows. ``nodes`` holds tree IDs and node IDs."""

    task: int
    stage: int
    block: int
    nodes: np.ndarray
    histograms: np.ndarray

    def splits(self, task: Task) -> np.ndarray:
        """Run :func:`find_best_splits` on the nodes. The histograms must already cover all blocks."""
        return find_best_splits(
            task, self.stage, self.nodes, cumulative_histograms(task, self.histograms)
        )


def cumulative_histograms(task: Task, histograms: np.ndarray) -> np.ndarray:
    """Return the left-child sums for a split at each feature bin. The last bin holds the totals over all rows."""
    left = histograms.astype(np.int64, order="C")
    offsets = task.bins.offsets
    # Each feature's bins sum to the node total, so subtracting it resets the cumulative sum at the next feature.
    left[..., offsets[1:-1]] -= histograms[..., : offsets[1]].sum(axis=2, keepdims=True)
    return left.cumsum(axis=2, out=left).astype(float)


def find_best_splits(
    task: Task, stage: int, nodes: Sequence, left_sums: np.ndarray
) -> np.ndarray:
    """Find the split that most reduces squared error for each node, taking the first on a tie. Roots always get a row.

    ``nodes`` holds tree IDs and node IDs, and ``left_sums`` holds their :func:`cumulative_histograms`.
    """
    bins = task.bins
    learner = task.learner
    step = task.step[stage]
    node_sums = left_sums[..., -1:]
    size, residual_sum = node_sums[:2]
    size_product = size - left_sums[0]
    size_product *= left_sums[0]
    min_product = np.where(
        size >= 2 * learner.min_leaf,
        (size - learner.min_leaf) * learner.min_leaf,
        np.inf,
    )
    gains = left_sums[1] * size
    gains -= residual_sum * left_sums[0]
    gains *= gains
    gains *= (size_product >= np.maximum(min_product, 1)) & (bins.born <= stage)
    size_product *= size
    gains /= np.maximum(size_product, 1, out=size_product)

    node_idx = np.arange(len(gains))
    best_bin = gains.argmax(axis=1)
    has_gain = gains[node_idx, best_bin] > 0
    best_left = left_sums[:, node_idx, best_bin, None]
    child_sums = np.where(
        has_gain[:, None],
        np.concatenate([best_left, node_sums - best_left], axis=2),
        node_sums,
    )
    splits = np.zeros(len(gains), SPLIT_DTYPE)
    splits["tree"], splits["node"] = nodes
    splits["feature"], splits["gain"] = (
        bins.feature[best_bin],
        gains[node_idx, best_bin] * step**2,
    )
    splits["bin"] = np.where(
        has_gain, best_bin - bins.offsets[bins.feature[best_bin]], MISSING_BIN
    )
    splits["threshold"] = np.where(has_gain, bins.edges[best_bin], np.inf)
    hessian = (
        np.maximum(child_sums[2], 1)
        if len(child_sums) > 2
        else np.maximum(child_sums[0], 1) / step
    )
    splits["values"] = learner.rate * child_sums[1] / hessian
    splits["sizes"], splits["open"] = child_sums[0], has_gain[:, None] & (
        child_sums[0] >= 2 * learner.min_leaf
    )
    return splits[has_gain | (splits["node"] == 1)]


def _compress_integers(sums: np.ndarray) -> bytes:
    """Compress integers with zstd. Zigzag encoding and byte shuffling first turn most of the data into runs of zeros."""
    flat = sums.ravel()
    byte_planes = (flat << 1 ^ flat >> 63).view(np.uint8).reshape(-1, 8).T
    return pa.compress(np.concatenate(byte_planes), "zstd", asbytes=True)


def _decompress_integers(compressed: pa.Buffer, shape: Sequence[int]) -> np.ndarray:
    """Decode the output of :func:`_compress_integers`."""
    byte_planes = np.frombuffer(
        pa.decompress(compressed, 8 * math.prod(shape), "zstd"), np.uint8
    ).reshape(8, -1)
    zigzag = np.stack(list(byte_planes), axis=1).view(np.uint64)
    return (zigzag >> 1 ^ -(zigzag & 1)).view(np.int64).reshape(shape)


def _merge_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[NodeHistograms]:
    for (task, stage, _, _, block), parts in groupby(
        iter_records(batches), lambda row: [row[name] for name in _HISTOGRAM_KEY]
    ):
        first = next(parts)
        total = reduce(
            np.add,
            (
                _decompress_integers(part["sums"], first["shape"])
                for part in chain([first], parts)
            ),
        )
        yield NodeHistograms(
            task,
            stage,
            block,
            np.frombuffer(first["nodes"], np.int64).reshape(2, -1),
            total,
        )


def _emit_partial_histograms(
    source: Callable, fan_in: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for task, stage, block, nodes, histograms in source(batches):
        key = dict(
            zip(_HISTOGRAM_KEY, (task, stage, *nodes[:, 0].tolist(), block // fan_in))
        )
        payload = {
            "nodes": nodes.tobytes(),
            "shape": histograms.shape,
            "sums": _compress_integers(histograms),
        }
        yield pa.RecordBatch.from_pylist([key | payload])


def _emit_best_splits(
    source: Callable, tasks: Mapping[int, Task], batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for task, group in groupby(source(batches), lambda hist: hist.task):
        rows = [
            (
                task,
                hist.stage,
                int(hist.nodes[0, 0]),
                hist.splits(tasks[task]).tobytes(),
            )
            for hist in group
        ]
        yield pa.record_batch(
            list(map(list, zip(*rows))), ["task", "stage", "tree", "splits"]
        )


class LevelPlan(NamedTuple):
    """The query for one tree level. Yields :data:`SPLITS_SCHEMA` rows, or partial histograms for ``undecided`` tasks."""

    plan: DataFrame
    undecided: Mapping[int, Task] | None = None

    def collect(self) -> list[tuple[int, int, int, bytes]]:
        """Execute the plan and return rows matching :data:`SPLITS_SCHEMA`."""
        table = self.plan.toArrow()
        if self.undecided:
            sorted_table = table.sort_by(
                [(name, "ascending") for name in _HISTOGRAM_KEY]
            )
            batches = _emit_best_splits(
                _merge_histograms, self.undecided, sorted_table.to_batches()
            )
        else:
            batches = table.to_batches()
        return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def level_splits(
    blocks: DataFrame,
    tasks: Mapping[int, Task],
    histogram_fn: Callable[[dict], Iterable[NodeHistograms]],
    size: float = math.inf,
) -> LevelPlan:
    """Build a plan that sums the output of ``histogram_fn`` over all blocks and selects the best splits.

    Histograms are tree-aggregated :data:`FAN_IN` at a time, with one shuffle per round. They are keyed by model
    and node, so split selection is also distributed and only the splits reach the driver. If the total ``size``
    of the histograms is known to be within :data:`FETCHED_BYTES`, the final merge runs on the driver instead.
    """

    def source(batches: Iterator[pa.RecordBatch]) -> Iterator[NodeHistograms]:
        # Workers run garbage collection after every task. Scanning library objects would take longer than the task itself.
        if not gc.get_freeze_count():
            gc.freeze()
        return (
            hist
            for block in iter_records(batches)
            for hist in histogram_fn(mapped(block))
        )

    schema = (
        ", ".join(f"{name} bigint" for name in _HISTOGRAM_KEY)
        + ", nodes binary, shape array<bigint>, sums binary"
    )
    n_partials = max(task.blocks for task in tasks.values())
    while n_partials > 1:
        partial_sums = blocks.mapInArrow(
            partial(_emit_partial_histograms, source, FAN_IN), schema
        )
        if n_partials <= FAN_IN and size <= FETCHED_BYTES:
            return LevelPlan(partial_sums, tasks)
        blocks = partial_sums.repartition(*_HISTOGRAM_KEY).sortWithinPartitions(
            *_HISTOGRAM_KEY
        )
        source = _merge_histograms
        n_partials = math.ceil(n_partials / FAN_IN)
    return LevelPlan(
        blocks.mapInArrow(partial(_emit_best_splits, source, tasks), SPLITS_SCHEMA)
    )
