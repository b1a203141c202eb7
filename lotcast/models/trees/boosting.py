"""Train all gradient-boosted models in lockstep, so the number of Spark jobs is independent of the number of models.

Row scores are checkpointed with the binned features to a table in shared storage, which survives executor loss.
The table is rewritten every few passes; in between, each pass receives the few trees not yet included in it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lotcast.models.trees.binning import BinnedDataset, Task, mapped, stored
from lotcast.models.trees.histograms import (
    SPLIT_DTYPE,
    BinnedRows,
    NodeHistograms,
    uniform_draws,
    insert_splits,
    level_splits,
    take_unchecked,
    iter_records,
    init_trees,
)
from lotcast.sources.files import (
    freeing_shuffles,
    mounted_path,
    remove_temp_dir,
    save,
    create_scratch_dir,
)

PASSES_PER_REWRITE = 10
# Process each block in batches of this many rows, so working arrays do not grow with the block size.
ROWS_AT_ONCE = 65_000

_MODELS_PER_LANE = 32
# The table is read on every pass and compresses poorly.
_PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


class RecentTrees(NamedTuple):
    """A task's ``trees`` by stage, starting at index ``first``, with each tree's current depth in ``levels``."""

    first: int
    trees: np.ndarray
    levels: list[int]


def _iter_block_models(
    task: Task, block: Mapping, row_indices: np.ndarray
) -> Iterator[tuple[int, BinnedRows, np.ndarray]]:
    """For each model in a block's lane, yield its stage, the selected rows, and the stored scores of those it trains on."""
    rows = BinnedRows.of(task, block).at(row_indices)
    stored_scores = np.frombuffer(block["scores"], np.float32)
    offset = 0
    for stage in task.stages[block["lane"] :: block["lanes"]]:
        num_rows = sum(block["sizes"][: stage + 1])
        stage_indices = row_indices[: row_indices.searchsorted(num_rows)]
        scores = (
            take_unchecked(stored_scores[offset:], stage_indices)
            if len(stored_scores)
            else np.full(len(stage_indices), task.constant[stage])
        )
        yield stage, rows.seen_by(stage, len(stage_indices)), scores
        offset += num_rows


def _batch_indices(indices: np.ndarray) -> list[np.ndarray]:
    """Split indices into batches of at most :data:`ROWS_AT_ONCE`. Empty input produces one empty batch."""
    return np.split(indices, range(ROWS_AT_ONCE, len(indices), ROWS_AT_ONCE))


def _add_completed_tree_scores(
    recent: RecentTrees, stage: int, rows: BinnedRows, scores: np.ndarray
) -> None:
    """Add the predictions of a model's recently completed trees to ``scores`` in place."""
    depth = rows.task.learner.depth
    completed_trees = recent.trees[stage, : recent.levels.count(depth)]
    for tree, leaf_ids in zip(
        completed_trees, rows.descend(completed_trees, depth, len(scores))
    ):
        scores += take_unchecked(tree["value"], leaf_ids)


def _compute_level_histograms(
    task: Task,
    recent: RecentTrees,
    stage: int,
    rows: BinnedRows,
    y: np.ndarray,
    scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the (tree, node) IDs and histograms of a model's open nodes over ``rows``, or None if none are open."""
    (
        learner,
        (first_tree_id, trees, levels),
        num_rows,
        node_assignments,
        node_keys,
        open_mask,
    ) = (task.learner, recent, len(scores), [], [], [])
    _add_completed_tree_scores(recent, stage, rows, scores)
    for tree_id, (tree, level) in enumerate(zip(trees[stage], levels), first_tree_id):
        width = 1 << level
        if level < learner.depth and (is_open := tree["open"][width : 2 * width]).any():
            node_assignments.append(
                (rows.descend(tree[None], level, num_rows)[0] - width, width)
            )
            node_keys.append([np.full(width, tree_id), np.arange(width, 2 * width)])
            open_mask.append(is_open)
    if not node_assignments:
        return None
    weights = np.ones(num_rows, np.uint8)
    open_mask = np.hstack(open_mask)
    histograms = rows.histograms(
        stage, node_assignments, weights, learner.derivatives(y[:num_rows], scores)
    )
    return np.hstack(node_keys)[:, open_mask], histograms[:, open_mask]


def _sums(
    tasks: Mapping[int, Task], recent: Mapping[int, RecentTrees], block: Mapping
) -> Iterable[NodeHistograms]:
    task = tasks[block["task"]]
    recent_trees = recent[block["task"]]
    histograms_by_stage = {}
    learner = task.learner
    keys = np.frombuffer(block["keys"], np.uint64)
    sampled_indices = np.flatnonzero(
        uniform_draws(
            keys, learner.seed, recent_trees.first + len(recent_trees.levels) - 1
        )
        < learner.subsample
    )
    for row_indices in _batch_indices(sampled_indices):
        y = np.frombuffer(block["y"], np.float32).take(row_indices)
        for stage, rows, scores in _iter_block_models(task, block, row_indices):
            if stage not in histograms_by_stage and (
                level_histograms := _compute_level_histograms(
                    task, recent_trees, stage, rows, y, scores
                )
            ):
                histograms_by_stage[stage] = NodeHistograms(
                    block["task"], stage, block["block"], *level_histograms
                )
            elif stage in histograms_by_stage and len(scores):
                histograms_by_stage[stage].histograms[:] += _compute_level_histograms(
                    task, recent_trees, stage, rows, y, scores
                )[1]
    return histograms_by_stage.values()


def _update_block_scores(
    tasks: Mapping[int, Task],
    recent: Mapping[int, RecentTrees],
    batches: Iterator,
    folder: str | None = None,
):
    """Yield each block with the predictions of recently completed trees added to its scores."""
    for batch in batches:
        for block_index, block in enumerate(map(mapped, iter_records([batch]))):
            task, recent_trees = tasks[block["task"]], recent[block["task"]]
            row_counts = [
                sum(block["sizes"][: stage + 1])
                for stage in task.stages[block["lane"] :: block["lanes"]]
            ]
            updated_scores = np.empty(sum(row_counts), np.float32)
            offsets = np.cumsum([0, *row_counts])
            for row_indices in _batch_indices(np.arange(sum(block["sizes"]))):
                for start, (stage, rows, scores) in zip(
                    offsets + row_indices[0],
                    _iter_block_models(task, block, row_indices),
                ):
                    _add_completed_tree_scores(recent_trees, stage, rows, scores)
                    updated_scores[start : start + len(scores)] = scores
            columns = dict(zip(batch.schema.names, batch.slice(block_index, 1).columns))
            yield pa.record_batch(columns | stored(folder, scores=updated_scores))


def _max_histogram_bytes(task: Task) -> int:
    """Return an upper bound on the histogram bytes per pass, across all of a task's models and blocks."""
    num_stats = 1 + len(task.learner.derivatives(np.zeros(0), np.zeros(0)))
    return (
        8 * num_stats * len(task.bins.edges) * len(task.stages) * task.blocks
        << task.learner.depth
    )


class _BoostingState:
    """The trees grown so far for one task. The first ``stored`` trees are included in the checkpointed scores."""

    def __init__(self, task: Task):
        self.learner = task.learner
        self.stored = 0
        self.splits = defaultdict(list)
        self.trees = init_trees(
            (len(task.rows), task.learner.trees), task.learner.depth
        )

    def recent(self, pass_index: int) -> RecentTrees:
        elapsed_passes = (
            pass_index - tree_id * self.learner.head_start
            for tree_id in range(self.stored, self.learner.trees)
        )
        levels = [
            min(elapsed, self.learner.depth)
            for elapsed in elapsed_passes
            if elapsed >= 0
        ]
        return RecentTrees(
            self.stored,
            self.trees[:, self.stored : self.stored + len(levels)].copy(),
            levels,
        )

    def add(self, splits_by_stage: Mapping[int, bytes]) -> None:
        for stage, stage_splits in splits_by_stage.items():
            self.splits[stage].append(stage_splits)
        splits = np.frombuffer(b"".join(splits_by_stage.values()), SPLIT_DTYPE)
        stages = np.repeat(
            list(splits_by_stage),
            [
                len(stage_splits) // SPLIT_DTYPE.itemsize
                for stage_splits in splits_by_stage.values()
            ],
        )
        insert_splits(
            self.trees.reshape(-1, self.trees.shape[-1]),
            stages * self.learner.trees + splits["tree"],
            splits,
        )


def boost(data: BinnedDataset) -> dict[tuple[int, int], np.ndarray]:
    """Train the models and return their splits by (task, stage). Hyperparameters bound the split count at any data size."""
    if not data.tasks:
        return {}
    spark = data.blocks.sparkSession
    states = {task_id: _BoostingState(task) for task_id, task in data.tasks.items()}
    assigned_df, num_partitions = data.dealt(
        lambda task: len(task.stages), _MODELS_PER_LANE
    )
    unscored_df = assigned_df.repartitionById(num_partitions, "part").selectExpr(
        "*", "X'' AS scores", "string(NULL) AS scores_file"
    )
    checkpoint_dir = create_scratch_dir(spark, "scores")
    blocks_df = save(unscored_df, f"{checkpoint_dir}/rows", **_PLAIN_PARQUET_OPTIONS)
    for pass_index in range(max(task.learner.passes for task in data.tasks.values())):
        active_tasks = {
            task_id: task
            for task_id, task in data.tasks.items()
            if pass_index < task.learner.passes
        }
        active_filter = f"task IN ({', '.join(map(str, active_tasks))})"
        recent = {
            task_id: states[task_id].recent(pass_index) for task_id in active_tasks
        }
        if pass_index and not pass_index % PASSES_PER_REWRITE:
            previous_dir = checkpoint_dir
            checkpoint_dir = create_scratch_dir(spark, "scores")
            update_scores = partial(
                _update_block_scores,
                active_tasks,
                recent,
                folder=mounted_path(spark, checkpoint_dir),
            )
            blocks_df = save(
                blocks_df.filter(active_filter).mapInArrow(
                    update_scores, blocks_df.schema
                ),
                f"{checkpoint_dir}/rows",
                **_PLAIN_PARQUET_OPTIONS,
            )
            remove_temp_dir(spark, previous_dir)
            for task_id, task in active_tasks.items():
                states[task_id].stored += recent[task_id].levels.count(
                    task.learner.depth
                )
            recent = {
                task_id: states[task_id].recent(pass_index) for task_id in active_tasks
            }
        splits_by_task = defaultdict(dict)
        histogram_bytes = sum(map(_max_histogram_bytes, active_tasks.values()))
        with freeing_shuffles(spark):
            splits_df = level_splits(
                blocks_df.filter(active_filter),
                active_tasks,
                partial(_sums, active_tasks, recent),
                histogram_bytes,
            )
            for task_id, stage, _, splits in splits_df.collect():
                splits_by_task[task_id][stage] = splits
        for task_id, splits_by_stage in splits_by_task.items():
            states[task_id].add(splits_by_stage)
    remove_temp_dir(spark, checkpoint_dir)
    return {
        (task_id, stage): np.frombuffer(b"".join(splits), SPLIT_DTYPE)
        for task_id, state in states.items()
        for stage, splits in state.splits.items()
    }
