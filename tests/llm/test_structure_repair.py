"""Test conversation repair against an exhaustive search of edits. All turns are synthetic."""

import itertools

import pytest
from pyspark.sql import functions as F

from lotcast.llm.queries import summarize_repairs
from lotcast.llm.role_grammar import ACCEPTED, RepairRules, RoleParser
from lotcast.llm.structure_repair import repair_conversations
from tests.llm.dialogues import (
    COLLIDING_COLUMNS,
    TURNS_SCHEMA,
    group_sorted_turns,
    reference_repair_summary,
    random_turns,
)

ROLES = [*["user", "assistant"] * 4, "system", "tool", "unknown", "User", "", None]
TEXTS = [
    *(f"Line {n}{suffix}" for n in range(12) for suffix in (".", "?\n", "! ", "")),
    "",
    " \t",
    None,
    " ",
    "Fin. ",
]


def test_parser_matches_brute_force_on_all_short_conversations():
    parser = RoleParser(RepairRules())
    text_templates = {"-": "{}.", "t": "{}", "b": ""}
    turn_types = [*itertools.product("suax", "-t"), ("u", "b")]
    for rows in itertools.chain.from_iterable(
        itertools.product(turn_types, repeat=size) for size in range(5)
    ):
        turns = [
            (position, role, text_templates[defect].format(position))
            for position, (role, defect) in enumerate(rows)
        ]
        role_codes, defect_codes = (
            "".join(row[field_index] for row in rows) for field_index in (0, 1)
        )
        assert (
            parser.parse(0, role_codes, defect_codes, closes=True)[ACCEPTED][:2]
            == reference_repair_summary(turns)[5:7]
        )


@pytest.mark.parametrize("segment_rows", [3, 1024])
def test_reports_and_repaired_turns_match_brute_force(frame, segment_rows):
    rows = random_turns(2, 300, 9, ROLES, TEXTS)
    rows += [(None, turn, "user", f"Unowned {turn}.") for turn in range(120)]
    rows += [(9000, None, "user", "Same.")] * 50
    rows += [(9001, 3 * 10**15, "user", "long " * 200_000), (9001, 0, None, None)]
    turns_df = frame(rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.lit("clash"))
    )
    repairs = repair_conversations(
        turns_df, frame([(9000,), (9002,)], "conv_id bigint"), segment_rows=segment_rows
    )
    actual = summarize_repairs(repairs).collect()
    expected = {
        conv_id: reference_repair_summary(conv_turns)
        for conv_id, conv_turns in group_sorted_turns(rows, also=(9002,)).items()
    }
    assert (
        len(actual) == len(expected) and {row[0]: row[1:] for row in actual} == expected
    )


def test_repair_matches_hand_computed_example(frame):
    messages = [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("user", "Hello?"),
        ("user", "Good day."),
        ("user", "Price?"),
    ]
    repairs = repair_conversations(
        frame([(1, 2 * turn, *row) for turn, row in enumerate(messages)], TURNS_SCHEMA)
    )
    assert tuple(repairs.report.first()) == (1, 4, 0, 1, 0, 3, 5, "KDDKR")
    assert [tuple(row)[1:] for row in repairs.turns.orderBy("position").collect()] == [
        (0, 0, "system", "Be brief.", "K"),
        (1, 6, "user", "Good day.", "K"),
        (2, 8, "assistant", "Price?", "R"),
    ]


def test_custom_grammar_with_conflict_and_custom_edit_costs():
    tool_grammar = (("C", "E"), ("C", "CE"), ("E", "ua"), ("E", "uata"))
    parser = RoleParser(RepairRules(tool_grammar, rerole=9, delete=9, insert=1))
    assert parser.legal_pairs() == ["at", "au", "ta", "ua"]
    assert parser.parse(0, "uatauat", "-" * 7, closes=True) == {
        ACCEPTED: (1, "KKKKKKKI", "uatauata")
    }
    with pytest.raises(ValueError, match="left recursion"):
        RoleParser(RepairRules((("C", "ua"), ("C", "uaC"))))


def test_empty_input_returns_no_rows(frame):
    assert summarize_repairs(repair_conversations(frame([], TURNS_SCHEMA))).count() == 0
