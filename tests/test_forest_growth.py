"""Tests comparing forests whose lower levels are grown from shuffled rows with histogram-only forests."""

from dataclasses import replace

import pytest

from lotcast.models.ensembles import Forest
from lotcast.models.trees import forests, histograms, subtrees
from lotcast.models.trees.binning import bin_examples
from lotcast.models.trees.groves import fit_tree_groups

DEPTH = 9


@pytest.fixture(scope="module")
def data(spark):
    """Binned examples with two stages: one fits in a single block and the other spans three."""
    columns = (
        "0 task",
        "int(id >= 900) stage",
        "xxhash64(id) key",
        "array(sin(id), cos(3 * id), id % 7) x",
    )
    examples = spark.range(4000).selectExpr(
        *columns, "float(sin(id) + cos(3 * id) + sin(id * id) / 9) y"
    )
    return bin_examples(examples, {0: Forest(4, DEPTH, 3)}, {0: 2}, block_rows=1500)


def test_deep_levels_skip_histogram_shuffles_and_produce_identical_trees(
    data, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        forests,
        "level_splits",
        lambda *args: calls.append(1) or histograms.level_splits(*args),
    )
    tree_groups = sorted(fit_tree_groups(data).collect())
    assert 1 <= len(calls) <= 3
    assert len(tree_groups[1].value) > 4 * 8 * subtrees._PARENTS_PER_BATCH

    calls.clear()
    assert (
        sorted(fit_tree_groups(replace(data, block_rows=0)).collect()) == tree_groups
        and len(calls) == DEPTH
    )
    monkeypatch.setattr(forests, "BYTES_PER_CORE", 20_000)
    assert sorted(fit_tree_groups(data).collect()) == tree_groups


def test_identical_nodes_share_rows_and_batches_fit_in_one_block(data):
    upper_trees = forests._grow_upper_trees(
        data, data.dealt(lambda task: task.learner.trees, 100)[0]
    )
    batches = forests._batch_small_nodes(data.tasks, upper_trees, parts=1)
    assert (
        len(batches)
        < sum(len(batch.nodes) for batch in batches)
        == sum(len(tree.small) for tree in upper_trees.values())
    )
    assert (
        max(n_rows for tree in upper_trees.values() for *_, n_rows in tree.small)
        <= data.block_rows
    )
