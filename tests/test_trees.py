"""Tests for level-wise tree training: parity with a reference implementation, determinism and Spark job count."""

import numpy as np
import pyarrow as pa
import pytest

from lotcast.models.ensembles import BoostedClassifier, BoostedTrees, Forest
from lotcast.models.trees import boosting, forests, histograms
from lotcast.models.trees.binning import QUANTIZATION_STEPS, Bins, Task, bin_examples
from lotcast.models.trees.groves import TreeGroup, fit_tree_groups
from lotcast.operators.medians import exact_medians
from tests.abreast import run_and_count_jobs

ROWS = 3000
LEARNERS = {
    0: BoostedTrees(trees=4, depth=3, rate=0.3, min_leaf=20, head_start=3),
    1: BoostedTrees(trees=8, depth=3, rate=0.3, min_leaf=20),
    2: BoostedClassifier(trees=4, depth=2, rate=0.3, accepts_gaps=True, head_start=2),
    3: Forest(trees=3, depth=7, min_leaf=15),
}


@pytest.fixture(scope="module")
def arrays():
    """Generate two stages of examples per task, including one binary, one constant and one drifting feature."""
    rng = np.random.default_rng(7)
    stage = (np.arange(ROWS) >= ROWS // 2).astype(np.int32)
    arrays_by_task = {}
    for task_id, learner in LEARNERS.items():
        x = rng.normal(size=(ROWS, 5)).astype(np.float32)
        x[:, 2], x[:, 3], x[:, 4] = x[:, 2] > 1, 7, x[:, 4] + 6 * stage
        y = (
            np.sin(2 * x[:, 0])
            + x[:, 1] * x[:, 2]
            + (x[:, 4] > 6)
            + rng.normal(size=ROWS) / 3
        ).astype(np.float32)
        if learner.accepts_gaps:
            x[rng.random(x.shape) < 0.1], y = np.nan, (y > 0.5).astype(np.float32)
        arrays_by_task[task_id] = {
            "stage": stage,
            "key": rng.integers(-(2**63), 2**63, ROWS),
            "x": x,
            "y": y,
        }
    return arrays_by_task


def examples(spark, arrays):
    tables = [
        pa.table(
            {
                "task": np.full(ROWS, task_id, np.int32),
                **columns,
                "x": list(columns["x"]),
            }
        )
        for task_id, columns in arrays.items()
    ]
    return spark.createDataFrame(pa.concat_tables(tables))


def fit_ensembles(examples_df, stages=2, **binning_options):
    binned_data = bin_examples(
        examples_df, LEARNERS, dict.fromkeys(LEARNERS, stages), **binning_options
    )
    return (
        binned_data.tasks,
        fit_tree_groups(binned_data).orderBy("task", "stage").toArrow(),
    )


@pytest.fixture(scope="module")
def in_one_block(spark, arrays):
    return fit_ensembles(examples(spark, arrays))


class ReferenceTree:
    """Decision tree that stores leaves as row masks and splits by exhaustive search over features and bin edges."""

    def __init__(self, weights):
        self.weights = weights
        self.open = [np.ones(len(weights), bool)]
        self.values = np.zeros(len(weights))

    def deepen(self, x, edges, learner, residuals, hessians=1):
        def squared_error(mask):
            mean = np.average(residuals[mask], weights=self.weights[mask])
            return self.weights[mask] @ (residuals[mask] - mean) ** 2

        nodes, self.open = self.open, []
        for mask in nodes:
            splits = [
                (mask & (x[:, feature_idx] <= edge), mask & (x[:, feature_idx] > edge))
                for feature_idx, edge in edges
            ]
            splits = [
                split
                for split in splits
                if min(self.weights[child].sum() for child in split) >= learner.min_leaf
            ]
            for child in min(
                splits,
                key=lambda split: round(
                    squared_error(split[0]) + squared_error(split[1]), 7
                ),
                default=(),
            ):
                residual_sum = (self.weights * residuals)[child].sum()
                self.values[child] = (
                    learner.rate * residual_sum / (self.weights * hessians)[child].sum()
                )
                self.open += [child] * int(
                    self.weights[child].sum() >= 2 * learner.min_leaf
                )


def reference_scores(learner, x, y, keys, edges):
    base_score = learner.constant(y.mean())
    tree_ids = range(learner.trees)
    if isinstance(learner, Forest):
        trees = [
            ReferenceTree(
                forests.bootstrap_weights(keys, learner.seed, n).astype(float)
            )
            for n in tree_ids
        ]
        for tree in trees * learner.depth:
            tree.deepen(x, edges, learner, y - base_score)
    else:
        trees = [ReferenceTree(np.ones(len(y))) for _ in tree_ids]
        for pass_idx in range(learner.passes):
            active_ids = [
                n
                for n in tree_ids
                if 0 <= pass_idx - n * learner.head_start < learner.depth
            ]
            current_scores = (
                base_score
                + sum(tree.values for tree in trees[: active_ids[0]])
                + np.zeros(len(y))
            )
            for n in active_ids:
                trees[n].weights = 1.0 * (
                    histograms.uniform_draws(keys, learner.seed, active_ids[-1])
                    < learner.subsample
                )
                trees[n].deepen(
                    x, edges, learner, *learner.derivatives(y, current_scores)
                )
    return base_score + sum(tree.values for tree in trees)


@pytest.mark.parametrize("number", LEARNERS)
def test_trees_match_exhaustive_split_search(arrays, in_one_block, number):
    (tasks, ensembles), columns = in_one_block, arrays[number]
    for stage in (0, 1):
        x, y, keys = (
            columns[name][columns["stage"] <= stage] for name in ("x", "y", "key")
        )
        x = np.where(np.isnan(x), np.nanmedian(x, axis=0), x)
        bins = tasks[number].bins
        model_idx = 2 * number + stage
        edges = list(
            zip(bins.feature[bins.born <= stage], bins.edges[bins.born <= stage])
        )
        expected = reference_scores(
            LEARNERS[number], x, y.astype(float), keys.view(np.uint64), edges
        )
        actual = ensembles["constant"][model_idx].as_py() + TreeGroup(
            ensembles, model_idx
        ).scores(x)
        np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_trees_are_independent_of_block_size_partitioning_and_rewrite_interval(
    spark, arrays, in_one_block, monkeypatch
):
    monkeypatch.setattr(histograms, "FAN_IN", 2)
    monkeypatch.setattr(boosting, "PASSES_PER_REWRITE", 5)
    tasks, ensembles = fit_ensembles(
        examples(spark, arrays).repartition(3), block_rows=800
    )
    assert tasks[0].blocks == 4 and ensembles.to_pylist() == in_one_block[1].to_pylist()


def test_later_stage_adds_bin_edges_without_changing_earlier_models(
    spark, arrays, in_one_block
):
    tasks, ensembles = in_one_block
    assert (
        fit_ensembles(examples(spark, arrays).filter("stage = 0"), stages=1)[
            1
        ].to_pylist()
        == ensembles.to_pylist()[::2]
    )
    assert set(tasks[0].bins.feature[tasks[0].bins.born == 1]) == {4}


def test_job_count_is_independent_of_model_count(spark, arrays):
    def count_jobs(num_models: int) -> int:
        examples_df = examples(spark, {0: arrays[0]}).selectExpr(
            "* EXCEPT (stage)", f"int(pmod(key, {num_models})) AS stage"
        )
        binned_data = bin_examples(
            examples_df, {0: BoostedTrees(5, 3, 0.1)}, {0: num_models}
        )
        splits, job_count = run_and_count_jobs(
            spark, lambda: boosting.boost(binned_data)
        )
        assert len(splits) == num_models
        return job_count

    assert 7 <= count_jobs(2) == count_jobs(20) <= 12


@pytest.mark.parametrize("count", [0, 1, 900, 150_000])
@pytest.mark.parametrize("crowded", [False, True])
def test_histograms_match_integer_sums_even_with_max_residuals_in_one_bin(
    count, crowded
):
    rng = np.random.default_rng(count)
    bin_counts = (1, 2, 33, 255, 40)
    node_counts = (16, 8, 4, 2, 1)
    edges = np.concatenate([[*range(num_bins - 1), np.inf] for num_bins in bin_counts])
    task = Task(
        LEARNERS[0],
        Bins.of(edges, np.zeros(len(edges))),
        [count],
        [0],
        [1],
        np.empty((1, 0)),
        1,
    )
    bins = np.array(
        [
            rng.integers(1 if crowded else num_bins, size=count)
            for num_bins in bin_counts
        ],
        np.uint8,
    )
    trees = [
        (
            rng.integers(1 if crowded else num_nodes, size=count).astype(np.uint8),
            num_nodes,
        )
        for num_nodes in node_counts
    ]
    weights = rng.choice(np.array([0, 1, 2, 9], np.uint8), count)
    quantized = rng.integers(
        2 * QUANTIZATION_STEPS - 1 if crowded else -2 * QUANTIZATION_STEPS,
        2 * QUANTIZATION_STEPS + 1,
        (2, count),
    )

    expected = np.zeros((3, sum(node_counts), sum(bin_counts)), np.int64)
    for histogram, values in zip(expected, (weights, *quantized * weights)):
        for node_offset, (node_indices, _) in zip(np.cumsum([0, *node_counts]), trees):
            for bin_offset, column in zip(task.bins.offsets, bins):
                flat_indices = (
                    (node_offset + node_indices.astype(int)) * sum(bin_counts)
                    + bin_offset
                    + column
                )
                np.add.at(histogram.ravel(), flat_indices, values.astype(int))
    actual = histograms.BinnedRows(task, bins).histograms(
        0, trees, weights, quantized.astype(np.float32)
    )
    np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("count", [0, 1, 203])
@pytest.mark.parametrize("number, depth", [(0, 3), (5, 4), (40, 9)])
def test_descend_matches_naive_tree_traversal(count, number, depth):
    rng = np.random.default_rng(depth)
    edges = np.tile([*range(199), np.inf], 12)
    task = Task(
        LEARNERS[0],
        Bins.of(edges, np.zeros(len(edges))),
        [count],
        [0],
        [1],
        np.empty((1, 0)),
        1,
    )
    bins = rng.integers(200, size=(12, 250)).astype(np.uint8)
    trees = histograms.init_trees((number,), depth)
    trees["feature"], trees["bin"] = rng.integers(12, size=trees.shape), rng.integers(
        256, size=trees.shape
    )
    expected = np.ones((number, count), int)
    for tree, row, _ in np.ndindex(number, count, depth):
        split = trees[tree, expected[tree, row]]
        expected[tree, row] += expected[tree, row] + (
            bins[split["feature"], row] > split["bin"]
        )
    np.testing.assert_array_equal(
        histograms.BinnedRows(task, bins).descend(trees, depth, count), expected
    )


def test_subsamples_and_bootstrap_weights_have_expected_distributions():
    keys = np.arange(100_000, dtype=np.uint64)
    first_mask, second_mask = (
        histograms.uniform_draws(keys, 42, tree) < 0.8 for tree in (0, 1)
    )
    assert (first_mask.mean(), (first_mask & second_mask).mean()) == pytest.approx(
        (0.8, 0.64), abs=0.01
    )
    weights = forests.bootstrap_weights(keys, 42, 0)
    assert (weights.mean(), weights.var(), (weights == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), abs=0.02
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_exact_medians_match_numpy(spark, partitions):
    rng = np.random.default_rng(partitions)
    groups = [
        [1, 2, 8, 10],
        [5],
        [3, 3],
        [0, -0.0, -1],
        [-1e308, 1e308],
        [1, 1.001, 1.002, 9],
        [1, 1.001, 9],
    ]
    groups += [1 + rng.normal(size=size) / 1e6 for size in (12_000, 12_001)]
    groups += [
        rng.integers(-2, 3, 500),
        rng.standard_cauchy(2000),
        [1, 4, np.nan, np.inf],
        [np.nan],
    ]
    table = pa.table(
        {
            "key": np.repeat(range(len(groups)), list(map(len, groups))),
            "value": np.concatenate(groups),
        }
    )
    actual_df = exact_medians(
        spark.createDataFrame(table).repartition(partitions), ["key"], ranges=64
    )
    finite_values = {
        key: np.array(group)[np.isfinite(group)]
        for key, group in enumerate(groups[:-1])
    }
    assert dict(actual_df.collect()) == {
        key: np.median(values) for key, values in finite_values.items()
    }
