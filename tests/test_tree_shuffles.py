"""Tests for cleanup of the shuffle files written during tree training."""

import time
from pathlib import Path

from lotcast.models.ensembles import BoostedClassifier, BoostedTrees, Forest
from lotcast.models.trees import boosting, forests, histograms
from lotcast.models.trees.binning import bin_examples
from lotcast.models.trees.groves import fit_tree_groups
from lotcast.sources import files
from tests.compare import get_physical_plan


def test_no_level_leaves_its_histograms_on_disk(spark, monkeypatch):
    local_dirs = [
        Path(java_dir.getPath())
        for java_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]
    examples_df = spark.range(800).selectExpr(
        "int(id % 2) task", "0 stage", "xxhash64(id) key", "array(sin(id)) x"
    )
    learners = {0: BoostedTrees(2, 2, 0.1), 1: Forest(2, 2, 5)}
    levels = []
    binned_data = bin_examples(
        examples_df.selectExpr("*", "float(x[0]) y"),
        learners,
        {0: 1, 1: 1},
        block_rows=200,
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def retain_level_splits(*args):
        levels.append(histograms.level_splits(*args))
        return levels[-1]

    for module in (boosting, forests):
        monkeypatch.setattr(module, "level_splits", retain_level_splits)
    initial_files = list_shuffle_files()
    fit_tree_groups(binned_data)
    deadline = time.monotonic() + 20
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert len(levels) == 5 and not list_shuffle_files() - initial_files


def test_cleans_up_shuffle_files_for_histograms_too_large_to_collect(
    spark, monkeypatch
):
    monkeypatch.setattr(histograms, "FETCHED_BYTES", 0)
    test_no_level_leaves_its_histograms_on_disk(spark, monkeypatch)


def test_small_histograms_skip_shuffle_and_produce_identical_trees(spark, monkeypatch):
    columns = (
        "int(id % 2) task",
        "int(id > 500) stage",
        "xxhash64(id) key",
        "array(sin(id), cos(id)) x",
    )
    examples_df = spark.range(800).selectExpr(*columns, "float(sin(id + 1) > 0) y")
    shuffle_flags = []
    binned_data = bin_examples(
        examples_df,
        {0: BoostedTrees(2, 2, 0.1), 1: BoostedClassifier(2, 2, 0.1)},
        {0: 2, 1: 2},
        block_rows=150,
    )

    def spy_level_splits(*args):
        level = histograms.level_splits(*args)
        shuffle_flags.append("Exchange" in get_physical_plan(level.plan))
        return level

    monkeypatch.setattr(boosting, "level_splits", spy_level_splits)
    trees_without_shuffle = sorted(fit_tree_groups(binned_data).collect())
    monkeypatch.setattr(histograms, "FETCHED_BYTES", 1000)
    assert (
        len(trees_without_shuffle) == 4
        and sorted(fit_tree_groups(binned_data).collect()) == trees_without_shuffle
    )
    assert shuffle_flags == [False] * 3 + [True] * 3


def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(spark):
    first_context = files.freeing_shuffles(spark)
    second_context = files.freeing_shuffles(spark)
    cleanup_settings = []
    first_context.__enter__()
    second_context.__enter__()
    for context in (first_context, second_context):
        context.__exit__(None, None, None)
        cleanup_settings.append(
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        )
    assert cleanup_settings == ["true", "false"]
