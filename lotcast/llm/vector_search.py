"""Exact top-k search by integer inner product, over a forest of M-trees.

Each vector is assigned to the *cell* of its nearest pivot. Cells are hash-partitioned into trees of bounded size, so
dense regions and duplicate vectors do not cause skew. The index is a regular table with one row per page
entry, so it can be persisted and reused. Its root page holds each cell's pivot and covering radius.

A query searches its most promising cell first. It then probes only the cells whose radius allows a score at least
as high as its k-th result so far. Queries are cogrouped with the trees in blocks, and Spark merges the results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.llm.arrays import lengths_to_offsets
from lotcast.llm.frames import (
    ScratchTable,
    compute_group_count,
    repartition_and_group,
    materialized,
)
from lotcast.llm.mtree import (
    NO_FLOOR,
    Entries,
    MTree,
    bulk_load,
    compute_inner_product_bounds,
    find_nearest_pivots,
    select_farthest_pivots,
)
from lotcast.sources.tables import literal_frame

INDEX_SCHEMA = (
    "cell bigint, tree bigint, id bigint, vector array<bigint>, "
    "page bigint, child bigint, radius double, parent_distance double"
)
# Each root page entry represents a cell, whose tree ids run from ``tree`` up to, but excluding, ``child``.
ROOT_PAGE = -1
# The root page is sent to every task, so cap its size. Larger inputs get more trees per cell instead.
MAX_CELLS = 1024
_SAMPLES_PER_CELL = 16


def quantize_vectors(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
) -> DataFrame:
    """Return ``id`` and ``vector``, with each component x quantized to the bigint ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, or if any component is null, NaN or infinite.
    """
    vectors = df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<double>").alias("x"),
    )
    is_valid = F.col("id").isNotNull() & F.forall("x", lambda x: F.abs(x) < math.inf)
    return vectors.filter(is_valid).select(
        "id", F.transform("x", lambda x: F.floor(x * scale)).alias("vector")
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (by default, the longest vector's length)."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix[:, :width]


def _lookup_by_cell(values: Sequence[int]) -> Column:
    return F.get(
        F.lit([int(value) for value in values]).cast("array<bigint>"),
        F.col("cell").cast("int"),
    )


def _select_pivots(vectors: DataFrame, tree_size: int) -> np.ndarray:
    num_vectors = vectors.count()
    num_cells = min(
        compute_group_count(vectors.sparkSession, num_vectors, tree_size), MAX_CELLS
    )
    sample_size = num_cells * _SAMPLES_PER_CELL
    sample = (
        vectors.select("vector")
        .sample(sample_size / max(num_vectors, sample_size), seed=0)
        .limit(2 * sample_size)
        .toArrow()
    )
    return (
        select_farthest_pivots(_to_matrix(sample["vector"]), num_cells)
        if len(sample)
        else np.zeros((1, 1), np.int64)
    )


def build_index(
    vectors: DataFrame, tree_size: int = 16_384, page_size: int = 128
) -> DataFrame:
    """Build an M-tree index over the output of :func:`quantize_vectors`, with up to about ``tree_size`` vectors per tree.

    Pivots are chosen from about 16 sampled vectors per cell. They affect search cost but not the results.
    """
    if page_size < 2:
        raise ValueError("page_size must be at least 2")
    pivots = _select_pivots(vectors, tree_size)

    def assign_cells(batches):
        for batch in batches:
            cells, distances = find_nearest_pivots(_to_matrix(batch["vector"]), pivots)
            yield batch.append_column("cell", pa.array(cells)).append_column(
                "distance", pa.array(distances)
            )

    def build_tree(table):
        table = table.sort_by([("id", "ascending"), ("serial", "ascending")])
        entries = bulk_load(_to_matrix(table["vector"]), page_size)._asdict()
        entry_rows = table.select(["cell", "tree", "id", "vector"]).take(
            entries.pop("row")
        )
        return pa.table(
            {**dict(zip(entry_rows.column_names, entry_rows.columns)), **entries}
        )

    assignment_schema = "id bigint, vector array<bigint>, cell bigint, distance double"
    with_cells = vectors.select("id", "vector").mapInArrow(
        assign_cells, assignment_schema
    )
    # Only the serial number distinguishes duplicate rows. Materialize it so that it stays stable.
    assignments = ScratchTable(
        with_cells.withColumn("serial", F.monotonically_increasing_id()), "cells"
    )
    sizes, radii = np.zeros((2, len(pivots)))
    for cell, size, radius in (
        assignments.rows.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    tree_counts = np.ceil(sizes / tree_size).astype(np.int64)
    tree_offsets = lengths_to_offsets(tree_counts).tolist()
    with_trees = assignments.rows.withColumn(
        "tree",
        _lookup_by_cell(tree_offsets)
        + F.pmod(F.xxhash64("serial"), _lookup_by_cell(tree_counts)),
    )
    root_page = [
        (
            cell,
            tree_offsets[cell],
            None,
            pivot,
            ROOT_PAGE,
            tree_offsets[cell + 1],
            radius,
            0.0,
        )
        for cell, (pivot, radius) in enumerate(zip(pivots.tolist(), radii.tolist()))
    ]
    pages = repartition_and_group(with_trees, "tree", tree_offsets[-1]).applyInArrow(
        build_tree, INDEX_SCHEMA
    )
    index = materialized(
        pages.unionByName(literal_frame(vectors.sparkSession, root_page, INDEX_SCHEMA)),
        "m-trees",
    )
    assignments.discard()
    return index


def _search_tree(
    entries: pa.Table, query_block: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    """Return one tree's top-k matches for each query in a block."""
    results = [np.zeros((4, 0), np.int64)]
    if len(entries) and len(query_block):
        entries = entries.sort_by("page").append_column(
            "row", pa.array(np.arange(len(entries)))
        )
        tree_entries = Entries(*(entries[name].to_numpy() for name in Entries._fields))
        vectors = _to_matrix(entries["vector"])
        tree = MTree(tree_entries, vectors, entries["id"].to_numpy())
        queries = _to_matrix(query_block["vector"], vectors.shape[1])
        for query, query_id, digest, min_score in zip(
            queries,
            *(query_block[name].to_numpy() for name in ("id", "digest", "floor")),
        ):
            matches = tree.search(
                query, k, query_id if exclude_own else None, min_score
            )
            results.append(np.stack(np.broadcast_arrays(query_id, digest, *matches)))
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "digest", "id", "score"]
    )


class _IndexSearch:
    """A single search over an index. Queries have ``id``, ``vector``, ``digest`` and a minimum score (``floor``)."""

    def __init__(self, index: DataFrame, k: int, exclude_own: bool, block_size: int):
        self.pages = index.filter(F.col("page") != ROOT_PAGE)
        self.k = k
        self.exclude_own = exclude_own
        self.block_size = block_size
        root_page = index.filter(F.col("page") == ROOT_PAGE).toArrow().sort_by("cell")
        self.pivots = _to_matrix(root_page["vector"])
        self.radii = root_page["radius"].to_numpy()
        self.firsts = root_page["tree"].to_numpy()
        self.ends = root_page["child"].to_numpy()

    def first_visits(self, queries: DataFrame) -> DataFrame:
        """Route each query to the ``cell`` whose pivot has the highest inner product with it."""
        pivots = self.pivots

        def find_best_cell(vectors: pa.Array) -> pa.Array:
            products = compute_inner_product_bounds(
                _to_matrix(vectors), pivots, np.zeros(len(pivots))
            )
            return pa.array(products.argmax(axis=1))

        return queries.withColumn(
            "cell", F.arrow_udf(find_best_cell, "bigint")("vector")
        )

    def further_visits(self, probes: DataFrame) -> DataFrame:
        """Return one row per query and remaining ``cell`` whose upper bound reaches the query's minimum score."""
        pivots, radii = self.pivots, self.radii

        def find_candidate_cells(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            upper_bounds = compute_inner_product_bounds(
                _to_matrix(vectors), pivots, radii
            )
            is_candidate = upper_bounds >= min_scores.to_numpy()[:, None]
            return pa.ListArray.from_arrays(
                lengths_to_offsets(is_candidate.sum(axis=1)).astype(np.int32),
                is_candidate.nonzero()[1],
            )

        remaining_cells = F.array_remove(
            F.arrow_udf(find_candidate_cells, "array<bigint>")("vector", "floor"),
            F.col("cell"),
        )
        return materialized(
            probes.withColumn("cell", remaining_cells), "routes"
        ).withColumn("cell", F.explode("cell"))

    def answers(self, probes: DataFrame) -> DataFrame:
        """Search each cell's trees for the queries routed to it. Each tree is shuffled once per query block."""
        k = self.k
        exclude_own = self.exclude_own
        block_counts = np.zeros(len(self.pivots), np.int64)
        for cell, num_queries in probes.groupBy("cell").count().collect():
            block_counts[cell] = math.ceil(num_queries / self.block_size)

        def search_block(entries, query_block):
            return _search_tree(entries, query_block, k, exclude_own)

        def group_by_tree_and_block(df: DataFrame):
            keyed = df.withColumn(
                "meeting", F.col("tree") * int(block_counts.max()) + F.col("block")
            )
            return repartition_and_group(
                keyed, "meeting", int(block_counts @ (self.ends - self.firsts))
            )

        num_blocks = _lookup_by_cell(block_counts)
        tree_ids = F.sequence(
            _lookup_by_cell(self.firsts), _lookup_by_cell(self.ends - 1)
        )
        entries = self.pages.filter(num_blocks > 0).withColumn(
            "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
        )
        queries = probes.filter(
            _lookup_by_cell(self.ends - self.firsts) > 0
        ).withColumn("block", F.pmod("digest", num_blocks))
        cogrouped = group_by_tree_and_block(entries).cogroup(
            group_by_tree_and_block(queries.withColumn("tree", F.explode(tree_ids)))
        )
        return cogrouped.applyInArrow(
            search_block, "query_id bigint, digest bigint, id bigint, score bigint"
        )

    def best(self, matches: DataFrame) -> DataFrame:
        """Return each query's top ``k`` matches with their ``rank``."""
        rank = F.row_number().over(
            Window.partitionBy("query_id", "digest").orderBy(F.desc("score"), "id")
        )
        return matches.withColumn("rank", rank).filter(F.col("rank") <= self.k)


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_own: bool = True,
    block_size: int = 4096,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``id`` and ``score``.

    ``queries`` is the output of :func:`quantize_vectors`. Ties prefer the smaller id. ``exclude_own`` skips candidates
    with the query's id. Queries are deduplicated, but different vectors sharing an id are searched separately.
    Duplicate candidates each take a rank. Missing vector components are treated as 0, and inner products
    saturate at the bigint limits. If there are no queries or no candidates, no rows are returned.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    search = _IndexSearch(index, k, exclude_own, block_size)
    initial_columns = {"digest": F.xxhash64("id", "vector"), "floor": F.lit(NO_FLOOR)}
    initial_probes = materialized(
        search.first_visits(
            queries.select("id", "vector").distinct().withColumns(initial_columns)
        ),
        "queries",
    )
    initial_matches = materialized(
        search.best(search.answers(initial_probes)), "first-answers"
    )
    min_scores = initial_matches.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "digest", "score"
    )
    bounded_probes = initial_probes.join(
        min_scores, ["id", "digest"], "left"
    ).withColumn("floor", F.coalesce("score", "floor"))
    additional_matches = search.answers(
        search.further_visits(bounded_probes.drop("score"))
    )
    return search.best(
        initial_matches.drop("rank").unionByName(additional_matches)
    ).select("query_id", "rank", "id", "score")
