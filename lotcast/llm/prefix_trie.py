"""Build a trie of conversation prefixes to measure the savings from prefix caching or shared context.

The trie is a z-fast trie (Belazzougui, Boldi and Vigna, 2010) stored in DataFrames. Prefixes are identified by
128-bit hashes. A compacted node covers the depth range ``(top, depth]``, and its *handle* is its prefix at the
2-fattest depth in that range: the one with the most trailing zeros. Fat binary search finds where a conversation
exits the trie using one lookup per bit of its length, with each lookup implemented as a join.

Conversations are inserted in batches. When several share an exit point and next turn, one is selected by hash and
the rest are retried, so the number of batches is logarithmic in the number of conversations. Identical
conversations are deduplicated, text is never shuffled, and lookups are salted to handle skew on common prefixes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.llm.frames import ScratchTable, salted_left_join, materialized
from lotcast.llm.turns import (
    SEGMENT_ROWS,
    NON_WHITESPACE_PATTERN,
    compute_running_totals,
    sequence_turns,
    normalize_turns,
)

ROOT = bytes(16)


def two_fattest_number(lower: str, upper: str) -> Column:
    """Return the integer in ``(lower, upper]`` with the most trailing zero bits."""
    return F.expr(f"({upper}) & shiftleft(-1L, length(bin(({lower}) ^ ({upper}))) - 1)")


def _compute_prefix_hashes(turns: DataFrame, segment_rows: int) -> DataFrame:
    """Compute the ``prefix`` hash, turn ``digest``, ``words`` and running ``total`` per conversation and ``depth``.

    The prefix hash is the XOR of one hash per (turn, depth), so segments can be hashed independently.
    """
    word_count = (
        F.regexp_count("text", F.lit(f"{NON_WHITESPACE_PATTERN}+"))
        .cast("bigint")
        .alias("words")
    )
    sequenced = sequence_turns(
        turns, word_count, segment_rows=segment_rows
    ).withColumns({"depth": F.lit(1), "total": F.col("words")})
    hash_halves = {
        half: F.xxhash64(F.lit(half), "depth", "digest") for half in ("high", "low")
    }
    with_depths = materialized(
        compute_running_totals(sequenced, sums=["depth", "total"]).withColumns(
            hash_halves
        ),
        "depths",
    )
    prefix = F.unhex(
        F.concat(*(F.lpad(F.hex(half), 16, "0") for half in hash_halves))
    ).alias("prefix")
    hashed = compute_running_totals(with_depths, xors=list(hash_halves))
    return materialized(
        hashed.select("conv_id", "depth", prefix, "digest", "words", "total"),
        "prefixes",
    )


def _with_prefix(
    df: DataFrame,
    prefixes: DataFrame,
    depth: Column,
    output_col: str,
    of: str = "conv_id",
) -> DataFrame:
    """Add ``output_col``: the prefix hash at ``depth`` for the conversation in column ``of``, or null past its end."""
    lookup = prefixes.select(
        F.col("conv_id").alias(of),
        F.col("depth").alias("at"),
        F.col("prefix").alias(output_col),
    )
    joined = df.withColumn("at", depth).join(lookup, [of, "at"], "left")
    return joined.withColumn(
        output_col, F.when(F.col("at") == 0, ROOT).otherwise(F.col(output_col))
    ).drop("at")


def _build_handle_lookup(nodes: DataFrame) -> DataFrame:
    return nodes.select("handle", F.struct("node", "depth", "owner").alias("hit"))


def _fat_binary_search(
    pending: DataFrame, prefixes: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add ``found``: the deepest node whose handle is a prefix of the conversation, or null for the root."""
    null_hit = F.lit(None).cast(_build_handle_lookup(nodes).schema["hit"].dataType)
    active = pending.withColumns(
        {"low": F.lit(0).cast("bigint"), "high": F.col("length"), "found": null_hit}
    )
    probe_depth = two_fattest_number("low", "high")
    finished = active.limit(0)
    search_updates = {
        "low": F.coalesce("hit.depth", "low"),
        "high": F.when(F.isnull("hit"), probe_depth - 1).otherwise(F.col("high")),
        "found": F.coalesce("hit", "found"),
    }
    while not active.isEmpty():
        probed = salted_left_join(
            _with_prefix(active, prefixes, probe_depth, "handle"),
            _build_handle_lookup(nodes),
            ["handle"],
            "conv_id",
        )
        updated = materialized(
            probed.withColumns(search_updates).select(finished.columns), "searches"
        )
        active = updated.filter("low < high")
        finished = finished.union(updated.filter("low >= high"))
    return finished.drop("low", "high")


def _find_exit_nodes(
    pending: DataFrame, prefixes: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Find each conversation's exit ``node`` and ``shared``, the length of its longest common prefix with the trie.

    The search ends at the exit node or its parent. A node's ``owner`` is a conversation that passes through it,
    and is used to look up the prefixes along its edge.
    """
    pending_prefixes = materialized(
        prefixes.join(pending, "conv_id", "left_semi").select(
            "conv_id", "depth", "prefix"
        ),
        "probes",
    )
    next_depth = F.coalesce("found.depth", F.lit(0)) + 1
    search_results = _with_prefix(
        _fat_binary_search(pending, pending_prefixes, nodes),
        pending_prefixes,
        next_depth,
        "entry",
    )
    children = nodes.select("entry", F.struct("node", "depth", "owner").alias("child"))
    exit_node = F.coalesce("child", "found").alias("exit")
    exits = salted_left_join(search_results, children, ["entry"], "conv_id").select(
        *pending.columns, exit_node
    )
    exits = materialized(
        exits.select(*pending.columns, "exit.*").withColumnRenamed("depth", "end"),
        "exits",
    )

    candidate_prefixes = exits.join(pending_prefixes, "conv_id").filter("depth <= end")
    owner_prefixes = prefixes.selectExpr(
        "conv_id AS owner", "prefix", "depth AS shared"
    )
    matches = salted_left_join(
        candidate_prefixes, owner_prefixes, ["owner", "prefix"], "conv_id"
    )
    return matches.groupBy(*pending.columns, "node").agg(
        F.max("shared").alias("shared")
    )


def _insert(
    exits: DataFrame, prefixes: DataFrame, nodes: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split edges at the exit points and add one leaf per new branch. Return the nodes and the inserted exits."""
    exit_points = _with_prefix(exits, prefixes, F.col("shared"), "point")
    exit_points = materialized(
        _with_prefix(exit_points, prefixes, F.col("shared") + 1, "way"), "exit-points"
    )
    min_hash_row = F.min_by(
        F.struct("*"), F.struct(F.xxhash64("whole"), "whole")
    ).alias("drawn")
    representatives = materialized(
        exit_points.dropna(subset="way")
        .groupBy("way")
        .agg(min_hash_row)
        .select("drawn.*"),
        "leaders",
    )
    new_nodes = representatives.selectExpr(
        "whole AS node",
        "point AS parent",
        "shared AS top",
        "length AS depth",
        "conv_id AS owner",
    )
    if nodes is not None:
        splits = (
            exit_points.select("node", "point", "shared")
            .distinct()
            .join(nodes, "node")
            .filter("shared < depth")
        )
        edge_ends = nodes.join(splits, "node", "left_semi").selectExpr(
            "*", "node AS point", "depth AS shared"
        )
        edge_window = Window.partitionBy("node").orderBy("shared")
        parent, top = (
            F.coalesce(F.lag(split_col).over(edge_window), fallback_col)
            for split_col, fallback_col in (("point", "parent"), ("shared", "top"))
        )
        new_nodes = new_nodes.union(
            splits.unionByName(edge_ends).select(
                "point", parent, top, "shared", "owner"
            )
        )
        nodes = nodes.join(splits, "node", "left_anti")
    new_nodes = _with_prefix(
        new_nodes, prefixes, two_fattest_number("top", "depth"), "handle", of="owner"
    )
    new_nodes = _with_prefix(new_nodes, prefixes, F.col("top") + 1, "entry", of="owner")
    return (
        new_nodes if nodes is None else new_nodes.unionByName(nodes)
    ), exit_points.filter("way IS NULL").unionByName(representatives)


def _build_compacted_trie(
    sequences: DataFrame, prefixes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the compacted non-root nodes and each conversation's ``shared`` prefix length at insertion time."""
    pending = sequences.select("conv_id", "length", "whole")
    trie = None
    all_inserted = None
    exits = pending.withColumns(
        {"node": F.lit(ROOT), "shared": F.lit(0).cast("bigint")}
    )
    while True:
        nodes, inserted = _insert(exits, prefixes, trie and trie.rows)
        previous_trie = trie
        trie = ScratchTable(nodes, "trie")
        if previous_trie:
            previous_trie.discard()
        all_inserted = (
            inserted if all_inserted is None else all_inserted.unionByName(inserted)
        )
        pending = materialized(
            pending.join(inserted, "conv_id", "left_anti"), "waiting"
        )
        if pending.isEmpty():
            return trie.rows, all_inserted.select("conv_id", "shared")
        exits = _find_exit_nodes(pending, prefixes, trie.rows)


def _expand_nodes(
    nodes: DataFrame, sequences: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Aggregate the conversations under each compacted node, then expand its edge to one row per depth.

    A conversation passes through every node whose handle is one of its prefixes. Below a node, it saves the words
    it shared with the trie at insertion time, and each duplicate saves all of its words.
    """
    child_counts = materialized(
        nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("forks")),
        "forks",
    )
    shared_words = prefixes.selectExpr("conv_id", "depth AS shared", "total AS reused")
    members = sequences.join(shared_words, ["conv_id", "shared"], "left")
    members = members.join(
        child_counts.withColumnRenamed("node", "whole"), "whole", "left"
    )
    saved_words = F.expr(
        "(copies - 1) * (all_words - total) + greatest(reused - total, 0)"
    )
    totals = (
        members.join(prefixes, "conv_id")
        .groupBy(F.col("prefix").alias("handle"))
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("copies").alias("n_convs"),
            F.count_if(F.isnull("forks")).alias("n_leaves"),
            F.sum(saved_words).alias("saved_below"),
            F.max("total").alias("handle_total"),
        )
    )
    node_stats = materialized(
        nodes.join(totals, "handle").join(child_counts, "node", "left"), "counted-nodes"
    )
    with_parents = salted_left_join(
        node_stats,
        node_stats.selectExpr("node AS parent", "conv_id AS parent_conv_id"),
        ["parent"],
        "node",
    )

    depth_buckets = F.expr(
        f"explode(sequence((top + 1) DIV {SEGMENT_ROWS}, end DIV {SEGMENT_ROWS})) AS stretch"
    )
    turns = prefixes.withColumnRenamed("conv_id", "owner").withColumn(
        "stretch", F.expr(f"depth DIV {SEGMENT_ROWS}")
    )
    edges = with_parents.withColumnRenamed("depth", "end").select("*", depth_buckets)
    return (
        edges.join(turns, ["owner", "stretch"])
        .filter("depth > top AND depth <= end")
        .selectExpr(
            "prefix AS node",
            "digest",
            "conv_id",
            "depth",
            "IF(depth = top + 1, parent_conv_id, conv_id) AS parent_conv_id",
            "n_convs",
            "IF(depth = end, coalesce(forks, 0), 1) AS n_children",
            "n_leaves",
            "saved_below + (n_convs - 1) * (handle_total - total + words) AS saved_tokens",
        )
    )


def _with_root(non_root_nodes: DataFrame, ends: DataFrame) -> DataFrame:
    min_conv_id, n_convs = ends.select(F.min("conv_id"), F.count("*")).first()
    root_conv_id = F.lit(min_conv_id).cast(ends.schema["conv_id"].dataType)
    root = non_root_nodes.filter("depth = 1").select(
        F.lit(ROOT).alias("node"),
        root_conv_id.alias("conv_id"),
        F.lit(0).alias("depth"),
        F.lit(n_convs).alias("n_convs"),
        F.count("*").alias("n_children"),
        F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
    )
    with_parents = non_root_nodes.withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", root_conv_id)
    )
    return with_parents.unionByName(
        root.filter("n_convs > 0"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as three DataFrames.

    ``nodes`` has one ``node`` per distinct conversation prefix, with the root at ``depth`` 0. ``n_convs`` counts
    the conversations with that prefix, ``conv_id`` is their minimum id, and ``parent_conv_id`` is the parent's
    ``conv_id``. ``n_children`` counts direct children. ``n_leaves`` and ``saved_tokens`` cover the node and its
    subtree; ``saved_tokens`` counts the words that would be reread if each conversation were read separately.

    ``compacted`` contains only the nodes where conversations diverge or end, and ``ends`` maps each ``conv_id``
    to its terminal ``node``.
    """

    nodes: DataFrame
    compacted: DataFrame
    ends: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root)."""
        texts = (
            normalize_turns(turns).drop("turn").dropDuplicates(["conv_id", "digest"])
        )
        return salted_left_join(self.nodes, texts, ["conv_id", "digest"], "node")


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_rows: int = SEGMENT_ROWS,
) -> PrefixTrie:
    """Build a trie from the ``conv_id``, ``turn``, ``role`` and ``text`` of ``turns``; other columns are ignored.

    Turns are ordered by number (nulls first), then by role and text. Duplicate rows count as separate turns. A
    null role or text is treated as empty, and texts are compared in full regardless of length. Rows with a null
    ``conv_id`` are dropped. ``conversations`` may supply additional ids that have no turns; these end at the
    root. If there are no conversations, the trie has no nodes, not even a root.
    """
    prefixes = _compute_prefix_hashes(turns.dropna(subset="conv_id"), segment_rows)
    summary_aggs = (
        F.max("depth").alias("length"),
        F.max_by("prefix", "depth").alias("whole"),
        F.max("total").alias("all_words"),
    )
    conv_summaries = materialized(
        prefixes.groupBy("conv_id").agg(*summary_aggs), "conversations"
    )
    by_content = conv_summaries.groupBy("whole", "length", "all_words")
    sequences = materialized(
        by_content.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")),
        "sequences",
    )
    compacted, shared_lengths = _build_compacted_trie(sequences, prefixes)

    ends = conv_summaries.selectExpr("conv_id", "whole AS node")
    if conversations is not None:
        empty_convs = (
            conversations.select("conv_id")
            .dropna()
            .distinct()
            .join(conv_summaries, "conv_id", "left_anti")
        )
        ends = ends.union(
            materialized(empty_convs, "turnless").withColumn("node", F.lit(ROOT))
        )
    non_root_nodes = materialized(
        _expand_nodes(compacted, sequences.join(shared_lengths, "conv_id"), prefixes),
        "nodes",
    )
    return PrefixTrie(_with_root(non_root_nodes, ends), compacted, ends)
