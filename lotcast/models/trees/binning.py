"""Convert training examples into blocks of bin indices, which are read at every level of every tree.

Transferring a block from Spark to Python takes longer than computing its histograms. If the shared directory is
mounted, block arrays are stored in sidecar files that tasks memory-map. On remote storage they are inline in the table.
"""

from __future__ import annotations

import heapq
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.models.ensembles import Ensemble
from lotcast.operators.medians import exact_medians
from lotcast.session import run_concurrently
from lotcast.sources.files import mounted_path, save, create_scratch_dir, staged
from lotcast.sources.tables import literal_frame

BINS = 32
# Approximate number of examples per stage, sampled by key, used to compute quantile edges. All examples are binned.
EDGE_SAMPLE_SIZE = 2000
BLOCK_ROWS = 1 << 19
MISSING_BIN = 255
UNREACHABLE_STAGE = np.iinfo(np.int16).max
# Residuals are quantized to integers, with this many steps covering a model's target range.
QUANTIZATION_STEPS = 1 << 20

_CHUNKS_PER_BLOCK = 64
# Fixed overhead per model and pass, expressed as an equivalent row count.
_OVERHEAD_ROWS = 4000
# Minimum workload (rows * features * depth) that justifies a separate Spark task.
_MIN_WORK = 25_000_000
_ARRAYS_SCHEMA = "keys binary, y binary, bins binary"
_FILES_SCHEMA = "keys_file string, y_file string, bins_file string"

# Maps each task ID to the indices of the features that are normalized by each example's ``scale``.
RelativeFeatures = Mapping[int, Sequence[int]]


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a (rows, features) matrix. Nulls become NaN."""
    return (
        pc.list_flatten(list_array)
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), -1)
    )


def as_binary(values: np.ndarray) -> pa.Array:
    """Wrap an array's bytes in a single-element binary column. Zero-copy if the array is contiguous."""
    offsets = np.array([0, values.nbytes], np.int32)
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def stored(folder: str | None, **arrays: np.ndarray) -> dict[str, pa.Array]:
    """Serialize each array into a pair of single-row columns: inline bytes in ``NAME``, or a path in ``NAME_file``."""
    columns = {}
    for name, values in arrays.items():
        path = f"{folder}/{name}-{uuid.uuid4().hex}" if folder and values.size else None
        if path:
            np.ascontiguousarray(values).tofile(path)
        columns |= {
            name: as_binary(values[:0] if path else values),
            f"{name}_file": pa.array([path], pa.string()),
        }
    return columns


def mapped(row: Mapping) -> dict:
    """Return a copy of the row with its file-backed :func:`stored` arrays loaded as memory-mapped buffers."""
    paths = {name: row[f"{name}_file"] for name in row if row.get(f"{name}_file")}
    return {
        **row,
        **{name: pa.memory_map(path).read_buffer() for name, path in paths.items()},
    }


def inputs(rows: pa.Table | pa.RecordBatch, relative: Sequence[int]) -> np.ndarray:
    """Return one task's features ``x`` as a float32 matrix, dividing the ``relative`` features by ``scale``."""
    x = to_matrix(rows["x"])
    with np.errstate(over="ignore"):
        normalized = x.astype(np.float32)
        if relative:
            normalized[:, relative] = x[:, relative] / rows["scale"].to_numpy()[:, None]
    return normalized


@dataclass(frozen=True)
class Bins:
    """The bins of all features, flattened into *cells* with upper ``edges`` and a first usable stage (``born``).

    Later stages add edges where the existing ones no longer cover the distribution. A model only splits on edges
    introduced at or before its stage, which prevents leakage from later rows, including their distribution.
    """

    edges: np.ndarray
    born: np.ndarray
    feature: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(edges: np.ndarray, born: np.ndarray) -> Bins:
        """Build bins from a flat array in which each feature's edges end with infinity."""
        offsets = np.r_[0, np.flatnonzero(np.isposinf(edges)) + 1]
        feature_indices = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int16), np.diff(offsets)
        )
        return Bins(
            np.asarray(edges, np.float32),
            np.asarray(born, np.int16),
            feature_indices,
            offsets,
        )

    @property
    def widths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def numbers(self, x: np.ndarray) -> np.ndarray:
        """Return bin indices as a (features, rows) matrix. With so few edges, a linear scan beats binary search."""
        columns = np.ascontiguousarray(x.T)
        bin_indices = np.empty(x.shape[::-1], np.uint8)
        for (start, end), values, feature_bins in zip(
            pairwise(self.offsets.tolist()), columns, bin_indices
        ):
            np.add.reduce(
                (values > self.edges[start : end - 1, None]).view(np.uint8),
                out=feature_bins,
            )
        bin_indices[np.isnan(columns)] = MISSING_BIN
        return bin_indices

    def only(self, features: np.ndarray) -> Bins:
        """Return a copy that allows splits only on the given features."""
        return replace(
            self,
            born=np.where(
                np.isin(self.feature, features), self.born, UNREACHABLE_STAGE
            ),
        )


def _feature_edges(
    values: np.ndarray, stages: np.ndarray, weights: np.ndarray
) -> dict[float, int]:
    """Map one feature's bin edges to their first stage. Each stage adds the quantiles that have no edge nearby."""
    order = np.argsort(values)
    order = order[np.isfinite(values[order])]
    values = values[order].astype(float)
    stages = stages[order]
    weights = weights[order]
    edge_stages = {}
    for stage in np.flatnonzero(np.bincount(stages)):
        train_rows = np.flatnonzero(stages <= int(stage))
        train_values = values.take(train_rows)
        cdf = np.zeros(len(train_rows) + 1)
        cdf[1:] = weights.take(train_rows).cumsum()
        cdf = cdf / cdf[-1]
        splits = np.flatnonzero(train_values[1:] != train_values[:-1]) + 1
        if len(splits) >= BINS:
            splits = np.unique(
                splits.take(
                    np.searchsorted(cdf.take(splits), np.arange(1, BINS) / BINS),
                    mode="clip",
                )
            )
        edge_quantiles = cdf[np.searchsorted(train_values, list(edge_stages), "right")]
        splits = splits[
            (np.abs(cdf[splits, None] - edge_quantiles) > 1 / BINS).all(axis=1)
        ][: MISSING_BIN - 1 - len(edge_stages)]
        midpoints = ((train_values[splits - 1] + train_values[splits]) / 2).astype(
            np.float32
        )
        edge_stages = (
            dict.fromkeys(
                np.where(
                    midpoints < train_values[splits],
                    midpoints,
                    train_values[splits - 1],
                ).tolist(),
                int(stage),
            )
            | edge_stages
        )
    return dict(sorted(edge_stages.items())) | {math.inf: UNREACHABLE_STAGE}


def _compute_bin_edges(relative: RelativeFeatures, sample: pa.Table) -> pa.Table:
    stages = sample["stage"].to_numpy()
    weights = sample["weight"].to_numpy()
    x = inputs(sample, relative.get(sample["task"][0].as_py(), ()))
    edges_by_feature = [
        _feature_edges(values, stages, weights) for values in np.ascontiguousarray(x.T)
    ]
    edges, first_stages = zip(
        *(entry for edge_stages in edges_by_feature for entry in edge_stages.items())
    )
    return pa.table(
        {"task": sample["task"][:1], "edges": [edges], "born": [first_stages]}
    )


def _task_bins(
    examples: DataFrame, sizes: list[tuple[int, int, int]], relative: RelativeFeatures
) -> dict[int, Bins]:
    task_ids, stages, row_counts = np.array(sizes).T
    weights = np.ones((task_ids.max() + 1, stages.max() + 1), int)
    weights[task_ids, stages] = np.ceil(row_counts / EDGE_SAMPLE_SIZE)
    weights_sql = ", ".join(
        f"array({', '.join(map(str, task_weights))})" for task_weights in weights
    )
    weighted_df = examples.selectExpr(
        "*", f"get(get(array({weights_sql}), task), stage) AS weight"
    )
    sample_df = weighted_df.filter("key % weight = 0").repartitionById(
        len(weights), "task"
    )
    schema = "task int, edges array<double>, born array<bigint>"
    edges_df = sample_df.groupBy("task").applyInArrow(
        lambda group: _compute_bin_edges(relative, group), schema
    )
    return {
        task_id: Bins.of(edges, first_stages)
        for task_id, edges, first_stages in edges_df.collect()
    }


def stage_medians(
    examples: DataFrame,
    stages: Mapping[int, int],
    relative: RelativeFeatures | None = None,
) -> dict[tuple[int, int, int], float]:
    """Return exact medians by (task, stage, feature) for the tasks in ``stages``, using examples up to each stage.

    If ``relative`` is given, features are first normalized as in :func:`inputs`.
    """
    if not stages:
        return {}
    settings = [
        (task_id, num_stages, list(relative[task_id]) if relative else [])
        for task_id, num_stages in stages.items()
    ]
    settings_df = literal_frame(
        examples.sparkSession, settings, "task int, stages int, relative array<int>"
    )
    staged_df = staged(examples.filter(F.col("task").isin(*stages)), "gappy-examples")
    exploded_df = staged_df.join(settings_df, "task").selectExpr(
        "*", "posexplode(x) AS (place, value)"
    )
    if relative:
        exploded_df = exploded_df.withColumn(
            "value",
            F.expr("float(IF(array_contains(relative, place), value / scale, value))"),
        )
    values_df = exploded_df.selectExpr(
        "task", "stage", "stages - 1 AS last_stage", "place", "value"
    )
    medians = exact_medians(
        values_df, ["task", "place", "stage"], until="last_stage"
    ).collect()
    return {
        (task_id, stage, feature_idx): median
        for task_id, feature_idx, stage, median in medians
    }


@dataclass(frozen=True)
class Task:
    """A learner with its bins and per-stage statistics.

    ``rows`` is the cumulative row count, ``constant`` the base score, ``step`` the quantization step, and ``medians``
    the imputation values, if any.
    """

    learner: Ensemble
    bins: Bins
    rows: np.ndarray
    constant: np.ndarray
    step: np.ndarray
    medians: np.ndarray
    blocks: int

    @property
    def stages(self) -> list[int]:
        """The stages that have training data."""
        return np.flatnonzero(self.rows).tolist()


def _build_task(
    learner: Ensemble,
    bins: Bins,
    stage_stats: list[tuple],
    medians: np.ndarray,
    block_rows: int,
) -> Task:
    counts, y_sums, y_mins, y_maxes = np.array(stage_stats).T
    cum_counts = counts.cumsum().astype(int)
    y_range = np.maximum.accumulate(y_maxes) - np.minimum.accumulate(y_mins)
    step = 2 ** np.ceil(np.log2(np.where(y_range > 0, y_range, 1))) / QUANTIZATION_STEPS
    # Round the mean so floating-point noise from the distributed sum does not affect the trees.
    base_score = learner.constant(
        np.rint(y_sums.cumsum() / np.maximum(cum_counts, 1) / step) * step
    ).astype(np.float32)
    return Task(
        learner,
        bins,
        cum_counts,
        base_score,
        step,
        medians,
        math.ceil(cum_counts[-1] / block_rows),
    )


def _bin_into_chunks(
    tasks: Mapping[int, Task], relative: RelativeFeatures, size: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Bin examples map-side and assign them to blocks in chunks of up to ``size`` rows."""
    for batch in batches:
        task_ids = batch["task"].to_numpy()
        for task_id in np.unique(task_ids).tolist():
            task_batch = batch.filter(task_ids == task_id)
            task = tasks[task_id]
            chunks = []
            columns = {
                "stages": task_batch["stage"],
                "keys": task_batch["key"],
                "y": task_batch["y"],
            }
            arrays = {name: column.to_numpy() for name, column in columns.items()}
            arrays["bins"] = task.bins.numbers(
                inputs(task_batch, relative.get(task_id, ()))
            ).T
            for start in range(0, len(task_batch), size):
                payload = {
                    name: values[start : start + size].tobytes()
                    for name, values in arrays.items()
                }
                chunks.append(
                    {
                        "task": task_id,
                        "block": int(arrays["keys"][start]) % task.blocks,
                        **payload,
                    }
                )
            yield pa.RecordBatch.from_pylist(chunks)


def _block(folder: str | None, chunks: pa.Table) -> pa.Table:
    """Merge chunks into one block, sorted by stage so that each model trains on a prefix of the rows."""
    dtypes = {"stages": np.int32, "keys": np.int64, "y": np.float32, "bins": np.uint8}
    arrays = (
        [np.frombuffer(chunk.as_buffer(), dtype) for chunk in chunks[name]]
        for name, dtype in dtypes.items()
    )
    stages, keys, y, bins = map(np.concatenate, arrays)
    order = np.lexsort((keys, stages))
    bins = bins.reshape(len(order), -1)[order]
    metadata = {
        "task": chunks["task"][:1],
        "block": chunks["block"][:1],
        "sizes": [np.bincount(stages)],
    }
    return pa.table(
        metadata | stored(folder, keys=keys[order], y=y[order], bins=bins.T)
    )


@dataclass(frozen=True)
class BinnedDataset:
    """The non-empty ``tasks`` keyed by ID, and a DataFrame of their ``blocks`` of up to about ``block_rows`` rows.

    If ``in_files`` is true, the arrays are stored in sidecar files and the DataFrame holds only metadata.
    """

    tasks: Mapping[int, Task]
    blocks: DataFrame
    block_rows: int = BLOCK_ROWS
    in_files: bool = False

    def of_kind(self, kind: type) -> BinnedDataset:
        """Filter to the tasks whose learner is an instance of ``kind``."""
        return replace(
            self,
            tasks={
                task_id: task
                for task_id, task in self.tasks.items()
                if isinstance(task.learner, kind)
            },
        )

    def dealt(
        self, members: Callable[[Task], int], max_per_lane: int
    ) -> tuple[DataFrame, int]:
        """Replicate each block per ``lane`` (a shard of its task's members) and assign each a partition (``part``).

        A task gets more lanes than ``max_per_lane`` requires only if cores would otherwise be idle. Partitions are
        balanced by estimated cost. Return the replicated blocks and the number of partitions.
        """
        spark, work_units = self.blocks.sparkSession, []
        task_costs = {
            task_id: float((task.rows + _OVERHEAD_ROWS).sum())
            * len(task.bins.widths)
            * task.learner.depth
            for task_id, task in self.tasks.items()
        }
        num_cores = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(sum(task_costs.values()) / _MIN_WORK),
        )
        for task_id, task in self.tasks.items():
            fair_share = round(
                num_cores * task_costs[task_id] / sum(task_costs.values()) / task.blocks
            )
            num_lanes = min(
                members(task), max(math.ceil(members(task) / max_per_lane), fair_share)
            )
            cost = task_costs[task_id] / num_lanes / task.blocks
            work_units += [
                (cost, task_id, block, lane, num_lanes)
                for block in range(task.blocks)
                for lane in range(num_lanes)
            ]
        total_rows = sum(
            self.tasks[task_id].rows[-1] / self.tasks[task_id].blocks
            for _, task_id, *_ in work_units
        )
        num_partitions = (
            num_cores
            if self.in_files
            else max(num_cores, math.ceil(total_rows / BLOCK_ROWS))
        )
        load_heap = [
            (0.0, partition_id)
            for partition_id in range(min(len(work_units), num_partitions))
        ]
        assignments = []
        for cost, *work_unit in sorted(work_units, reverse=True):
            load, partition_id = load_heap[0]
            heapq.heapreplace(load_heap, (load + cost, partition_id))
            assignments.append((*work_unit, partition_id))
        schema = "task bigint, block bigint, lane int, lanes int, part int"
        return self.blocks.join(
            literal_frame(spark, assignments, schema), ["task", "block"]
        ), len(load_heap)


def bin_examples(
    examples: DataFrame,
    learners: Mapping[int, Ensemble],
    stages: Mapping[int, int],
    block_rows: int = BLOCK_ROWS,
    relative: RelativeFeatures | None = None,
    lenders: Mapping[int, int] | None = None,
) -> BinnedDataset:
    """Bin examples into blocks. ``learners`` and ``stages`` map each task ID to its learner and number of stages.

    With ``relative`` features, every example needs a positive ``scale``. ``lenders`` maps a task with no examples to
    the source task whose blocks it reuses. Both must have the same stage count and ``accepts_gaps`` setting.
    """
    spark, relative, lenders = examples.sparkSession, relative or {}, lenders or {}
    if any(
        len({(stages[task_id], learners[task_id].accepts_gaps) for task_id in pair}) > 1
        for pair in lenders.items()
    ):
        raise ValueError(
            "Tasks that share their examples must agree in their stages and in accepting gaps"
        )
    summary = (
        examples.groupBy("task", "stage")
        .agg(F.count("*"), F.sum("y"), F.min("y"), F.max("y"))
        .collect()
    )
    if not summary:
        return BinnedDataset({}, examples)
    stages_to_impute = {
        task_id: stages[task_id] for task_id in stages if learners[task_id].accepts_gaps
    }
    bins, medians = run_concurrently(
        spark,
        partial(_task_bins, examples, [row[:3] for row in summary], relative),
        partial(stage_medians, examples, stages_to_impute, relative),
    )
    stats = {row[:2]: row[2:] for row in summary}
    tasks = {}
    task_sources = [
        (task_id, source_id)
        for task_id in learners
        if (source_id := lenders.get(task_id, task_id)) in bins
    ]
    for task_id, source_id in task_sources:
        feature_indices, task_stages = range(
            len(bins[source_id].widths) * learners[task_id].accepts_gaps
        ), range(stages[task_id])
        fill_values = np.array(
            [
                [medians.get((source_id, stage, idx), 0) for idx in feature_indices]
                for stage in task_stages
            ],
            "f4",
        )
        stage_stats = [
            stats.get((source_id, stage), (0, 0, math.inf, -math.inf))
            for stage in task_stages
        ]
        tasks[task_id] = _build_task(
            learners[task_id], bins[source_id], stage_stats, fill_values, block_rows
        )
    bin_partition = partial(
        _bin_into_chunks, tasks, relative, math.ceil(block_rows / _CHUNKS_PER_BLOCK)
    )
    chunks_df = examples.mapInArrow(
        bin_partition, f"task bigint, block bigint, stages binary, {_ARRAYS_SCHEMA}"
    )
    schema = f"task bigint, block bigint, sizes array<bigint>, {_ARRAYS_SCHEMA}, {_FILES_SCHEMA}"
    scratch_dir = create_scratch_dir(spark, "blocks")
    mounted_dir = mounted_path(spark, scratch_dir)
    blocks_df = chunks_df.groupBy("task", "block").applyInArrow(
        lambda group: _block(mounted_dir, group), schema
    )
    blocks_df = save(blocks_df, f"{scratch_dir}/rows")
    if lenders:
        sources_df = literal_frame(spark, task_sources, "task bigint, owner bigint")
        blocks_df = (
            blocks_df.withColumnRenamed("task", "owner")
            .join(sources_df, "owner")
            .select(blocks_df.columns)
        )
    return BinnedDataset(tasks, blocks_df, block_rows, in_files=mounted_dir is not None)
