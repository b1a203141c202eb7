"""Train random forests, growing all trees of all models together.

Nodes with more rows than a block are split using histograms aggregated by Spark, one level per job. Rows in the
smaller nodes below them are then shuffled into groups, where each remaining subtree is grown locally. The many deep
nodes therefore need no histogram shuffle, and their splits are written directly to a table, bypassing the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotcast.models.trees.binning import BinnedDataset, Task, as_binary, mapped
from lotcast.models.trees.bundles import FeatureBundles
from lotcast.models.trees.histograms import (
    SPLIT_DTYPE,
    SPLITS_SCHEMA,
    BinnedRows,
    NodeHistograms,
    uniform_draws,
    insert_splits,
    level_splits,
    iter_records,
    init_trees,
)
from lotcast.models.trees.subtrees import WeightedSample
from lotcast.sources.files import freeing_shuffles, save, create_scratch_dir
from lotcast.sources.tables import create_empty_df, literal_frame

# Approximate bytes of row data shuffled per core by each subtree job. They are freed before the next job.
BYTES_PER_CORE = 96 << 20

_TREES_PER_LANE = 100
_NODES_PER_BATCH = 64
_TASKS_PER_CORE = 4
_CHUNK_SCHEMA = "part int, batch int, keys binary, y binary, bins binary"
# Poisson(1) CDF: the probability that a row appears at most 0, 1, 2... times in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]).astype(
    np.float32
)

# (task, stage, index of the tree within that model).
TreeKey = tuple[int, int, int]
# The ancestor splits that select a node's rows, as (feature, bin, side). Side is 1 for rows above the split bin.
Region = frozenset[tuple[int, int, int]]


def bootstrap_weights(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return the number of times each row appears in a tree's bootstrap sample."""
    return (uniform_draws(keys, seed, tree) >= _POISSON_CDF[:, None]).sum(
        axis=0, dtype=np.uint8
    )


def _iter_open_node_rows(
    rows: BinnedRows, splits: np.ndarray, level: int, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, list]]:
    """Yield a tree's open nodes in batches, with the indices of the sampled rows in each node."""
    trees = init_trees((1,), level)
    insert_splits(trees, np.zeros(len(splits), int), splits)
    node_assignments = rows.descend(trees, level, len(weights))[0] - (1 << level)
    is_open = trees["open"][0, 1 << level :]
    open_nodes = np.flatnonzero(is_open) + (1 << level)
    row_indices = np.flatnonzero((weights > 0) & is_open.take(node_assignments))
    row_indices = row_indices.take(
        node_assignments.take(row_indices).argsort(kind="stable")
    )
    rows_by_node = np.split(
        row_indices,
        node_assignments.take(row_indices).searchsorted(np.flatnonzero(is_open)[1:]),
    )
    for start in range(0, len(open_nodes), _NODES_PER_BATCH):
        yield open_nodes[start : start + _NODES_PER_BATCH], rows_by_node[
            start : start + _NODES_PER_BATCH
        ]


def _sums(
    tasks: Mapping[int, Task],
    grown: Mapping[TreeKey, bytes],
    level: int,
    block: Mapping,
) -> Iterator[NodeHistograms]:
    task = tasks[block["task"]]
    rows = BinnedRows.of(task, block)
    keys = np.frombuffer(block["keys"], np.uint64)
    y = np.frombuffer(block["y"], "f4")
    for stage in task.stages:
        num_rows = sum(block["sizes"][: stage + 1])
        stage_rows = rows.seen_by(stage, num_rows)
        bundles = None
        for tree_id in range(block["lane"], task.learner.trees, block["lanes"]):
            if (splits := grown.get((block["task"], stage, tree_id))) is None:
                continue
            bundles = bundles or FeatureBundles(
                task, stage, stage_rows.bins[:, :num_rows], y[:num_rows]
            )
            weights = bootstrap_weights(keys[:num_rows], task.learner.seed, tree_id)
            values = bundles.weighted(weights)
            for nodes, rows_by_node in _iter_open_node_rows(
                stage_rows, np.frombuffer(splits, SPLIT_DTYPE), level, weights
            ):
                node_keys = np.stack([np.full_like(nodes, tree_id), nodes])
                yield NodeHistograms(
                    block["task"],
                    stage,
                    block["block"],
                    node_keys,
                    bundles.histograms(rows_by_node, values),
                )


class _UpperTree:
    """A tree's upper ``splits`` and open nodes: ``large`` nodes are split next, ``small`` ones are grown locally later."""

    def __init__(self, depth: int, num_rows: int, block_rows: int):
        self.depth = depth
        self.block_rows = block_rows
        self.splits = b""
        self.large = {}
        self.small = []
        self._open(1, frozenset(), num_rows)

    def _open(self, node: int, region: Region, size: float) -> bool:
        """Queue a node and return whether it is large. Last-level nodes count as large: one split is not worth a row shuffle."""
        if size <= self.block_rows and node.bit_length() < self.depth:
            self.small.append((node, region, size))
        elif node.bit_length() <= self.depth:
            self.large[node] = region
        return node in self.large

    def deepen(self, found: bytes) -> None:
        """Add the splits found for the large nodes and queue their open children."""
        splits, regions, self.large = (
            np.frombuffer(found, SPLIT_DTYPE).copy(),
            self.large,
            {},
        )
        for split_index, side in np.argwhere(splits["open"]).tolist():
            node, feature, split_bin = (
                int(splits[field][split_index]) for field in ("node", "feature", "bin")
            )
            region = regions[node] | {(feature, split_bin, side)}
            size = float(splits["sizes"][split_index, side])
            splits["open"][split_index, side] = self._open(
                2 * node + side, region, size
            )
        self.splits += splits.tobytes()


class _NodeBatch(NamedTuple):
    """A batch of one model's ``nodes``, as (tree, node) IDs, that share a ``region`` of about ``size`` bytes."""

    task: int
    stage: int
    region: Region
    size: float
    nodes: list[tuple[int, int]]


def _batch_small_nodes(
    tasks: Mapping[int, Task], upper_trees: Mapping[TreeKey, _UpperTree], parts: int
) -> list[_NodeBatch]:
    """Group the small nodes into enough batches to fill ``parts`` partitions, sorted by descending cost.

    Trees often have the same upper splits, in which case they can share one copy of the rows.
    """
    groups_by_region = {}
    for (task_id, stage, tree_id), upper_tree in upper_trees.items():
        for node, region, num_rows in upper_tree.small:
            empty_group = _NodeBatch(
                task_id,
                stage,
                region,
                num_rows * (len(tasks[task_id].bins.widths) + 12),
                [],
            )
            groups_by_region.setdefault(empty_group[:3], empty_group).nodes.append(
                (tree_id, node)
            )
    cost_per_partition = (
        sum(group.size * len(group.nodes) for group in groups_by_region.values())
        / parts
    )
    batches = []
    for group in groups_by_region.values():
        num_batches = math.ceil(
            len(group.nodes)
            / min(math.ceil(cost_per_partition / group.size), _TREES_PER_LANE)
        )
        batches += [
            group._replace(nodes=group.nodes[start::num_batches])
            for start in range(num_batches)
        ]
    return sorted(batches, key=lambda batch: -batch.size * len(batch.nodes))


def _extract_batch_chunks(
    tasks: Mapping[int, Task],
    batches: Sequence[_NodeBatch],
    parts: int,
    blocks: Iterator,
) -> Iterator:
    """For each block, yield a chunk of matching rows for every batch assigned to its task and lane."""
    for block in map(mapped, iter_records(blocks)):
        rows = BinnedRows.of(tasks[block["task"]], block)
        keys = np.frombuffer(block["keys"], np.uint64)
        y = np.frombuffer(block["y"], np.float32)
        task_batches = [
            (batch_id, batch)
            for batch_id, batch in enumerate(batches)
            if batch.task == block["task"]
        ]
        for batch_id, batch in task_batches[block["lane"] :: block["lanes"]]:
            num_rows = sum(block["sizes"][: batch.stage + 1])
            stage_rows = rows.seen_by(batch.stage, num_rows)
            in_region = np.ones(num_rows, bool)
            for feature, split_bin, side in batch.region:
                in_region &= (
                    stage_rows.bins[feature, :num_rows] > split_bin
                    if side
                    else stage_rows.bins[feature, :num_rows] <= split_bin
                )
            row_indices = np.flatnonzero(in_region)
            routing_columns = np.array([[batch_id % parts], [batch_id]], np.int32)
            payload_columns = map(
                as_binary,
                (keys[row_indices], y[row_indices], stage_rows.at(row_indices).bins),
            )
            yield pa.record_batch(
                [*routing_columns, *payload_columns],
                ["part", "batch", "keys", "y", "bins"],
            )


def _grow_subtrees(
    tasks: Mapping[int, Task], batches: Sequence[_NodeBatch], parcels: Iterator
) -> Iterator[pa.RecordBatch]:
    """Grow the subtrees rooted at each batch's nodes from its row chunks in ``parcels``, and yield their splits."""
    for batch_id, chunks in groupby(
        iter_records(parcels), lambda chunk: chunk["batch"]
    ):
        batch, chunks = batches[batch_id], list(chunks)
        task, learner = tasks[batch.task], tasks[batch.task].learner
        keys = np.concatenate(
            [np.frombuffer(chunk["keys"], np.uint64) for chunk in chunks]
        )
        y = np.concatenate([np.frombuffer(chunk["y"], np.float32) for chunk in chunks])
        bundles = FeatureBundles(
            task,
            batch.stage,
            np.hstack([BinnedRows.of(task, chunk).bins for chunk in chunks]),
            y,
        )
        for tree_id, node in batch.nodes:
            sample = WeightedSample(
                bundles, tree_id, bootstrap_weights(keys, learner.seed, tree_id)
            )
            row = {
                "task": batch.task,
                "stage": batch.stage,
                "tree": tree_id,
                "splits": sample.splits(node).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])


def _grow_upper_trees(
    data: BinnedDataset, blocks: DataFrame
) -> dict[TreeKey, _UpperTree]:
    """Split the large nodes level by level. At each level, a tree has at most about two per block of its task."""
    upper_trees = {
        (task_id, stage, tree_id): _UpperTree(
            task.learner.depth, int(task.rows[stage]), data.block_rows
        )
        for task_id, task in data.tasks.items()
        for stage in task.stages
        for tree_id in range(task.learner.trees)
    }
    level = 0
    while active_tree_splits := {
        tree_key: upper_tree.splits
        for tree_key, upper_tree in upper_trees.items()
        if upper_tree.large
    }:
        new_splits = defaultdict(bytes)
        with freeing_shuffles(blocks.sparkSession):
            for *tree_key, splits in level_splits(
                blocks,
                data.tasks,
                partial(_sums, data.tasks, active_tree_splits, level),
            ).collect():
                new_splits[tuple(tree_key)] += splits
        for tree_key in active_tree_splits:
            upper_trees[tree_key].deepen(new_splits[tree_key])
        level += 1
    return upper_trees


def grow_forests(data: BinnedDataset) -> DataFrame:
    """Train a forest for every task and stage, and return the splits as a :data:`SPLITS_SCHEMA` DataFrame."""
    spark = data.blocks.sparkSession
    if not data.tasks:
        return create_empty_df(spark, SPLITS_SCHEMA)
    assigned_df, num_block_partitions = data.dealt(
        lambda task: task.learner.trees, _TREES_PER_LANE
    )
    blocks_df = assigned_df.repartitionById(num_block_partitions, "part")
    num_cores = spark.sparkContext.defaultParallelism
    upper_trees = _grow_upper_trees(data, blocks_df)
    splits_dir = create_scratch_dir(spark, "splits")
    batches_by_path = defaultdict(list)
    batches = _batch_small_nodes(data.tasks, upper_trees, _TASKS_PER_CORE * num_cores)
    for batch, byte_offset in zip(
        batches, accumulate((batch.size for batch in batches), initial=0)
    ):
        batches_by_path[
            f"{splits_dir}/{int(byte_offset // (BYTES_PER_CORE * num_cores))}"
        ].append(batch)
    for path, job_batches in batches_by_path.items():
        num_partitions = min(len(job_batches), 2 * _TASKS_PER_CORE * num_cores)
        chunks_df = blocks_df.mapInArrow(
            partial(_extract_batch_chunks, data.tasks, job_batches, num_partitions),
            _CHUNK_SCHEMA,
        )
        shuffled_df = chunks_df.repartitionById(
            num_partitions, "part"
        ).sortWithinPartitions("batch")
        save(
            shuffled_df.mapInArrow(
                partial(_grow_subtrees, data.tasks, job_batches), SPLITS_SCHEMA
            ),
            path,
        )
    upper_splits_df = literal_frame(
        spark,
        [
            (*tree_key, upper_tree.splits)
            for tree_key, upper_tree in upper_trees.items()
            if upper_tree.splits
        ],
        SPLITS_SCHEMA,
    )
    return (
        upper_splits_df.union(
            spark.read.schema(SPLITS_SCHEMA).parquet(*batches_by_path)
        )
        if batches_by_path
        else upper_splits_df
    )
