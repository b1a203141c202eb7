"""Connected components for graphs of any size, using iterative local contraction.

In each iteration, every task finds the components of its own bounded partition of the edges. Each node then
takes the best representative found by any task, and the resulting self-loops are dropped. Priorities are
re-randomized every iteration, so the graph is expected to shrink by a constant factor (Lacki, Mirrokni and
Wlodarczyk, 2018). No step requires a whole component, or all edges of a node, in a single partition.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.llm.arrays import mix64
from lotcast.llm.frames import materialized


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _find_representatives(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Map each ``node`` to a ``label``: the node of the same component that represents it in later iterations."""

    def contract_partition(batches):
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        nodes = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])
        hashes = mix64(mix64(nodes) + np.uint64(seed)).view(np.int64)
        priorities, first_idx, local_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = find_component_roots(len(first_idx), *np.split(local_ids, 2))
        yield pa.record_batch(
            {
                "node": nodes[first_idx],
                "label": nodes[first_idx[roots]],
                "priority": priorities[roots],
            }
        )

    candidates = edges.repartition(num_partitions).mapInArrow(
        contract_partition, "node long, label long, priority long"
    )
    return candidates.groupBy("node").agg(F.min_by("label", "priority").alias("label"))


def _relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels.toDF(column, "new"), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).select(rows.columns)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialized(normalized.distinct(), "edges")


def connected_components(edges: DataFrame, edges_per_task: int = 500_000) -> DataFrame:
    """Return each ``node`` of the bigint edges ``(a, b)`` with its component ``label``, a node in that component.

    Edges are deduplicated. Self-loops and edges with a null endpoint are ignored.
    """
    edges = _deduplicate_edges(edges)
    label_history = []
    for seed in count():
        if not (num_edges := edges.count()):
            break
        label_history.append(
            materialized(
                _find_representatives(
                    edges, math.ceil(num_edges / edges_per_task), seed
                ),
                "labels",
            )
        )
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "a", label_history[-1]), "b", label_history[-1])
        )
    labels = label_history.pop() if label_history else edges.toDF("node", "label")
    for prev_labels in reversed(label_history):
        labels = materialized(_relabel(prev_labels, "label", labels), "labels")
    return labels
