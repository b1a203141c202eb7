"""Tests for a boosting task's memory overhead beyond its input block."""

import tracemalloc

import numpy as np
import pyarrow as pa

from lotcast.models.ensembles import BoostedClassifier
from lotcast.models.trees import boosting, histograms
from lotcast.models.trees.binning import (
    BLOCK_ROWS,
    MISSING_BIN,
    QUANTIZATION_STEPS,
    Bins,
    Task,
)


def make_full_block():
    """Build a full block of 35 features with missing values, in three stages with four partially grown trees each."""
    rng = np.random.default_rng(1)
    edges = np.tile([*range(31), np.inf], 35)
    sizes = [50, 99_950, BLOCK_ROWS - 100_000]
    learner = BoostedClassifier(10, 3, 0.1, accepts_gaps=True)
    bins = rng.integers(33, size=35 * BLOCK_ROWS, dtype="u1")
    stage_stats = (
        np.cumsum(sizes),
        np.zeros(3, "f4"),
        np.full(3, 1 / QUANTIZATION_STEPS),
        rng.uniform(0, 30, (3, 35)).astype("f4"),
    )
    trees = histograms.init_trees((3, 4), 3)
    trees["feature"], trees["bin"] = rng.integers(30, size=(2, *trees.shape))
    trees["open"], trees["value"], bins[bins == 32] = (
        True,
        rng.normal(size=trees.shape),
        MISSING_BIN,
    )
    arrays = {
        "keys": rng.integers(2**63, size=BLOCK_ROWS),
        "y": rng.integers(2, size=BLOCK_ROWS).astype("f4"),
    }
    arrays |= {
        "bins": bins,
        "scores": rng.normal(size=sum(stage_stats[0])).astype("f4"),
    }
    block = {"task": 0, "block": 0, "lane": 0, "lanes": 1, "sizes": sizes}
    block |= {name: values.tobytes() for name, values in arrays.items()}
    task = Task(learner, Bins.of(edges, np.zeros(len(edges))), *stage_stats, 1)
    return {0: task}, {0: boosting.RecentTrees(0, trees, [3, 2, 1, 0])}, block


def test_boosting_pass_peak_memory_is_below_block_size():
    tasks, recent_trees, block = make_full_block()
    tracemalloc.start()
    sums = list(boosting._sums(tasks, recent_trees, block))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(sums) == 3 and peak_bytes < sum(
        len(block[name]) for name in ("keys", "y", "bins", "scores")
    )


def test_chunk_size_does_not_affect_histograms_or_scores(monkeypatch):
    tasks, recent_trees, block = make_full_block()

    def compute_scores_and_histograms():
        (rescored,) = boosting._update_block_scores(
            tasks, recent_trees, [pa.RecordBatch.from_pylist([block])]
        )
        return rescored["scores"], [
            sums.histograms.tobytes()
            for sums in boosting._sums(tasks, recent_trees, block)
        ]

    chunked_result = compute_scores_and_histograms()
    monkeypatch.setattr(boosting, "ROWS_AT_ONCE", BLOCK_ROWS)
    assert compute_scores_and_histograms() == chunked_result
