"""Tests for storing blocks in memory-mapped files or inline in the DataFrame."""

from lotcast.models.ensembles import BoostedTrees, Forest
from lotcast.models.trees import binning, boosting, histograms
from lotcast.models.trees.groves import fit_tree_groups


def test_arrays_pass_through_spark_only_with_remote_storage(spark, monkeypatch):
    examples = spark.range(800).selectExpr(
        "int(id % 2) task", "0 stage", "xxhash64(id) key", "array(sin(id)) x"
    )
    learners = {0: BoostedTrees(3, 2, 0.1), 1: Forest(2, 4, 5)}
    bytes_per_pass = []

    def level_splits_spy(blocks, *args):
        bytes_per_pass.append(
            blocks.selectExpr("sum(length(concat(keys, y, bins, scores)))").first()[0]
        )
        return histograms.level_splits(blocks, *args)

    def fit_trees():
        data = binning.bin_examples(
            examples.selectExpr("*", "float(x[0]) y"),
            learners,
            {0: 1, 1: 1},
            block_rows=200,
        )
        return sorted(fit_tree_groups(data).collect())

    monkeypatch.setattr(boosting, "level_splits", level_splits_spy)
    monkeypatch.setattr(boosting, "PASSES_PER_REWRITE", 2)
    trees_from_files = fit_trees()
    assert bytes_per_pass == [0] * 4

    for module in (binning, boosting):
        monkeypatch.setattr(module, "mounted_path", lambda *_: None)
    assert fit_trees() == trees_from_files and 0 < bytes_per_pass[4] < bytes_per_pass[7]
