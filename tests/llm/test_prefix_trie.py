"""Tests for the z-fast trie against a dictionary-based reference implementation, using synthetic turns."""

import pytest
from pyspark.sql import functions as F

from lotcast.llm.prefix_trie import build_trie, two_fattest_number
from lotcast.llm.queries import summarize_trie
from tests.llm.dialogues import (
    COLLIDING_COLUMNS,
    TURNS_SCHEMA,
    group_sorted_turns,
    reference_trie_summary,
    random_turns,
)

EMPTY_CONVERSATION_IDS = (-77, 5000)


def make_long_shared_prefixes() -> list[tuple]:
    """Build conversations that share a long prefix and branch or end both mid-edge and at edge boundaries."""
    rows = []
    for conv_id, (num_shared, num_suffix) in enumerate(
        [(13, 0), (13, 0), (12, 3), (9, 0), (8, 2), (3, 11)], start=6000
    ):
        texts = [f"shared line {n}" for n in range(num_shared)] + [
            f"own {conv_id}"
        ] * num_suffix
        rows += [
            (conv_id, turn * 10**12, "user", text) for turn, text in enumerate(texts)
        ]
    return rows


@pytest.fixture(scope="module")
def rows():
    branching_rows = random_turns(
        1, 24, 4, ["user", "user", None], ["one two\tthree", "one two\tthree", "", None]
    )
    long_text_rows = [
        (7000 + n, 0, "user", "long " * 200_000 + "ab"[n % 2]) for n in range(3)
    ]
    return [*branching_rows, *make_long_shared_prefixes(), *long_text_rows]


@pytest.fixture(scope="module")
def turns(frame, rows):
    return frame([*rows, (None, 0, "user", "stray")], TURNS_SCHEMA).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.lit("clash"))
    )


@pytest.fixture(scope="module")
def trie(frame, turns):
    return build_trie(
        turns,
        frame([(n,) for n in (*EMPTY_CONVERSATION_IDS, 6000)], "conv_id bigint"),
        segment_rows=4,
    )


def test_all_nodes_match_reference(trie, rows):
    assert sorted(map(tuple, summarize_trie(trie).collect())) == reference_trie_summary(
        group_sorted_turns(rows, EMPTY_CONVERSATION_IDS)
    )


def test_compaction_keeps_only_branching_and_terminal_nodes_with_two_fattest_handles(
    trie,
):
    nodes = {row.node: row for row in trie.nodes.collect()}
    terminals = {row.node for row in trie.ends.collect()}
    compacted_rows = trie.compacted.collect()
    expected_nodes = [
        key
        for key, row in nodes.items()
        if row.depth and (row.n_children != 1 or key in terminals)
    ]
    assert sorted(row.node for row in compacted_rows) == sorted(expected_nodes)
    for row in compacted_rows:
        assert nodes[row.parent].depth == row.top
        assert nodes[row.handle].depth == max(
            range(row.top + 1, row.depth + 1), key=lambda depth: depth & -depth
        )


def test_with_turns_joins_text_to_nodes(trie, turns):
    joined_rows = (
        trie.with_turns(turns)
        .filter("conv_id = 6000 OR depth = 0")
        .orderBy("depth")
        .collect()
    )
    assert [row.text for row in joined_rows] == [
        None,
        *(f"shared line {n}" for n in range(13)),
    ]


def test_two_fattest_numbers(frame):
    ranges = [(low, high) for high in range(1, 40) for low in range(high)] + [
        (2**40 - 3, 2**40 + 9)
    ]
    actual = (
        frame(ranges, "low bigint, high bigint")
        .select("*", two_fattest_number("low", "high"))
        .collect()
    )
    assert all(
        fattest == max(range(low + 1, high + 1), key=lambda n: n & -n)
        for low, high, fattest in actual
    )


def test_empty_turns_yield_root_only_if_conversations_exist(frame):
    empty_df = frame([], TURNS_SCHEMA)
    assert summarize_trie(build_trie(empty_df)).count() == 0
    root_only_df = summarize_trie(
        build_trie(empty_df, frame([(3,), (2,)], "conv_id bigint"))
    )
    assert list(map(tuple, root_only_df.collect())) == reference_trie_summary(
        {2: [], 3: []}
    )
