"""Fitted ensembles stored as a table of node arrays that NumPy or a Spark expression can traverse.

Each row is a *tree group*: all of a model's trees, or a subset for a forest. Its first ``trees`` nodes are the roots.
An input row moves from a node to its ``child``, or to ``child + 1`` if its ``feature`` exceeds the
``threshold``. A leaf is its own child. A model's score is its ``constant`` plus the ``value`` of every leaf reached.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotcast.models.ensembles import BoostedTrees, Forest
from lotcast.models.trees.binning import BinnedDataset, Task
from lotcast.models.trees.boosting import boost
from lotcast.models.trees.forests import grow_forests
from lotcast.models.trees.histograms import SPLIT_DTYPE, SPLITS_SCHEMA, take_unchecked
from lotcast.session import run_concurrently
from lotcast.sources.tables import literal_frame

NODE_ARRAYS = ("feature", "threshold", "child", "value")
# Besides its nodes, a tree group stores any imputation ``medians`` and the total split gain (error reduction) per feature.
TREE_GROUP_SCHEMA = (
    "task int, stage int, constant double, medians array<float>, gains array<double>, trees int, depth int, "
    "feature array<smallint>, threshold array<float>, child array<int>, value array<float>"
)

_TREES_PER_GROUP = 25
_TRAVERSALS_PER_BATCH = 1 << 15
# Maximum depth at which one integer bitmask can hold a bit for every leaf of a tree.
_BITWISE_DEPTH = 6


def _node_arrays(splits: np.ndarray) -> dict:
    """Build node arrays from splits sorted by tree and node: roots first, then the two children of each split."""
    node_keys = splits["tree"].astype(np.int64) << 32 | splits["node"]
    is_root = splits["node"] == 1
    num_trees = int(is_root.sum())
    parent_indices = np.searchsorted(node_keys, node_keys - (splits["node"] + 1) // 2)
    node_indices = np.where(
        is_root,
        is_root.cumsum() - 1,
        num_trees + 2 * parent_indices + splits["node"] % 2,
    )
    num_nodes = num_trees + 2 * len(splits)
    feature = np.zeros(num_nodes, np.int16)
    threshold = np.full(num_nodes, np.inf, np.float32)
    child = np.arange(num_nodes, dtype="i4")
    feature[node_indices], threshold[node_indices], child[node_indices] = (
        splits["feature"],
        splits["threshold"],
        range(num_trees, num_nodes, 2),
    )
    value = np.concatenate([np.zeros(num_trees, np.float32), splits["values"].ravel()])
    return {
        "trees": num_trees,
        **dict(zip(NODE_ARRAYS, (feature, threshold, child, value))),
    }


def to_tree_groups(splits_df: DataFrame, tasks: Mapping[int, Task]) -> DataFrame:
    """Convert a DataFrame of splits to tree groups with :data:`TREE_GROUP_SCHEMA`."""
    schema = StructType.fromDDL(TREE_GROUP_SCHEMA)

    def build_tree_group(key, table):
        task_id, stage, _ = (scalar.as_py() for scalar in key)
        task = tasks[task_id]
        splits = np.frombuffer(b"".join(table["splits"].to_pylist()), SPLIT_DTYPE)
        sorted_splits = splits[np.lexsort((splits["node"], splits["tree"]))]
        metadata = {
            "constant": float(task.constant[stage]),
            "medians": task.medians[stage],
            "depth": task.learner.depth,
        }
        metadata["gains"] = np.bincount(
            sorted_splits["feature"], sorted_splits["gain"], len(task.bins.widths)
        )
        row = {
            "task": task_id,
            "stage": stage,
            **metadata,
            **_node_arrays(sorted_splits),
        }
        return pa.Table.from_pylist([row], to_arrow_schema(schema))

    keyed_df = splits_df.withColumn("grove", F.expr(f"tree DIV {_TREES_PER_GROUP}"))
    return keyed_df.groupBy("task", "stage", "grove").applyInArrow(
        build_tree_group, schema
    )


def split_table(
    spark: SparkSession, boosted_splits: Mapping[tuple[int, int], np.ndarray]
) -> DataFrame:
    """Convert the output of :func:`boost` to a DataFrame of splits in which each model forms one tree group."""
    return literal_frame(
        spark,
        [
            (*model_key, 0, splits.tobytes())
            for model_key, splits in boosted_splits.items()
        ],
        SPLITS_SCHEMA,
    )


def fit_tree_groups(data: BinnedDataset) -> DataFrame:
    """Fit a model for every task and stage with training examples. Forests and boosted trees train concurrently."""
    spark = data.blocks.sparkSession
    jobs = partial(boost, data.of_kind(BoostedTrees)), partial(
        grow_forests, data.of_kind(Forest)
    )
    boosted_splits, forest_splits_df = run_concurrently(spark, *jobs)
    return to_tree_groups(
        split_table(spark, boosted_splits).union(forest_splits_df), data.tasks
    )


class TreeGroup:
    """One :data:`TREE_GROUP_SCHEMA` row, loaded as NumPy arrays inside a Spark task."""

    def __init__(self, groves: pa.Table, row_index: int):
        self.trees = groves["trees"][row_index].as_py()
        self.depth = groves["depth"][row_index].as_py()
        feature, self.threshold, child, self.value = (
            groves[name][row_index].values.to_numpy() for name in NODE_ARRAYS
        )
        self.feature = feature.astype(np.intp)
        self.child = child.astype(np.intp)

    def scores(self, x: np.ndarray, roots: np.ndarray | None = None) -> np.ndarray:
        """Return each row's sum of leaf values over the trees with the given ``roots`` (all trees by default)."""
        roots = np.arange(self.trees) if roots is None else roots
        totals = np.zeros(len(x))
        batch_size = _TRAVERSALS_PER_BATCH // max(len(roots), 1)
        for start in range(0, len(x), batch_size):
            values = x[start : start + batch_size].ravel()
            nodes = roots[None, :]
            row_offsets = np.arange(0, len(values), x.shape[1])[:, None]
            for _ in range(self.depth):
                goes_right = take_unchecked(
                    values, row_offsets + take_unchecked(self.feature, nodes)
                ) > take_unchecked(self.threshold, nodes)
                nodes = take_unchecked(self.child, nodes) + goes_right
            totals[start : start + batch_size] = take_unchecked(self.value, nodes).sum(
                axis=1, dtype=float
            )
        return totals

    def users(self, num_features: int) -> np.ndarray:
        """Return a boolean mask of shape (features, trees) marking the features each tree splits on."""
        is_used = np.zeros((num_features, self.trees), bool)
        nodes = np.arange(self.trees)
        roots = nodes
        while len(nodes):
            is_split = np.isfinite(self.threshold[nodes])
            nodes, roots = nodes[is_split], roots[is_split]
            is_used[self.feature[nodes], roots] = True
            nodes = np.r_[self.child[nodes], self.child[nodes] + 1]
            roots = np.r_[roots, roots]
        return is_used

    def changes(self, x: np.ndarray, permutations: np.ndarray) -> np.ndarray:
        """Return the score changes from permuting one feature at a time, with shape (features, permutations, rows)."""
        if self.depth <= _BITWISE_DEPTH:
            return self._bitwise_changes(np.ascontiguousarray(x.T), permutations)
        deltas = np.zeros((x.shape[1], *permutations.shape))
        for feature_index, tree_mask in enumerate(self.users(x.shape[1])):
            if len(roots := np.flatnonzero(tree_mask)):
                x_permuted = np.tile(x, (len(permutations), 1))
                x_permuted[:, feature_index] = x[permutations.ravel(), feature_index]
                deltas[feature_index] = self.scores(x_permuted, roots).reshape(
                    permutations.shape
                ) - self.scores(x, roots)
        return deltas

    def _full_trees(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pad trees to full depth and return internal nodes and leaves by tree, plus each node's left-subtree leaf bitmask."""
        nodes = np.arange(self.trees)[:, None]
        internal_nodes = []
        left_leaf_masks = []
        for span in (1 << self.depth - level for level in range(self.depth)):
            internal_nodes.append(nodes)
            left_leaf_masks += [
                (1 << span // 2) - 1 << start
                for start in range(0, 1 << self.depth, span)
            ]
            left = self.child[nodes]
            nodes = np.stack(
                [left, left + np.isfinite(self.threshold[nodes])], axis=2
            ).reshape(self.trees, -1)
        return (
            np.hstack(internal_nodes),
            nodes,
            np.array(left_leaf_masks, np.min_scalar_type(2**2**self.depth - 1)),
        )

    def _bitwise_changes(
        self, columns: np.ndarray, permutations: np.ndarray
    ) -> np.ndarray:
        """Compute score changes by permuting each feature's leaf bitmasks across rows, without traversing the trees.

        Exceeding a node's threshold excludes the leaves in its left subtree; a row reaches the first remaining leaf.
        """
        internal_nodes, leaves, left_leaf_masks = self._full_trees()
        baseline_scores = np.zeros((len(columns), 1, columns.shape[1]))
        permuted_scores = np.zeros((len(columns), *permutations.shape))
        for features, thresholds, leaf_values in zip(
            self.feature[internal_nodes],
            self.threshold[internal_nodes],
            self.value[leaves],
        ):
            is_split = np.isfinite(thresholds)
            features, leaf_values = features[is_split], leaf_values.astype(float)
            exclusion_masks = (
                columns[features] > thresholds[is_split, None]
            ) * left_leaf_masks[is_split, None]
            tree_scores = _lookup_lowest_unset_bit(
                leaf_values, np.bitwise_or.reduce(exclusion_masks)
            )
            for feature_index in set(features.tolist()):
                feature_bits, other_bits = (
                    np.bitwise_or.reduce(exclusion_masks[selector])
                    for selector in (
                        features == feature_index,
                        features != feature_index,
                    )
                )
                permuted_scores[feature_index] += _lookup_lowest_unset_bit(
                    leaf_values, other_bits | take_unchecked(feature_bits, permutations)
                )
                baseline_scores[feature_index] += tree_scores
        return np.subtract(permuted_scores, baseline_scores, out=permuted_scores)


def _lookup_lowest_unset_bit(values: np.ndarray, bitmasks: np.ndarray) -> np.ndarray:
    """Index ``values`` by the position of the lowest unset bit in each bitmask."""
    return take_unchecked(values, np.bitwise_count(bitmasks & ~(bitmasks + 1)))


def score_tree_groups(groves: Column, x: Column) -> Column:
    """Build a Spark expression that sums the leaf values for feature array ``x`` over an array of tree groups."""

    def add_group_score(total: Column, tree_group: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            goes_right = x[tree_group["feature"][node]] > tree_group["threshold"][node]
            return tree_group["child"][node] + goes_right.cast("int")

        def add_tree_score(acc: Column, root: Column) -> Column:
            return (
                acc
                + tree_group["value"][
                    F.aggregate(
                        F.sequence(F.lit(1), tree_group["depth"]), root, descend
                    )
                ]
            )

        return F.aggregate(
            F.sequence(F.lit(0), tree_group["trees"] - 1), total, add_tree_score
        )

    return F.aggregate(groves, F.lit(0.0), add_group_score)
