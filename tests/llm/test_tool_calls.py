"""Test tool call linking, ordering and validation. All conversations are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from lotcast.llm.json_rules import canonical, parse, iter_schema_violations
from lotcast.llm.tool_calls import MESSAGE_COLUMNS, format_conversations

MESSAGES_SCHEMA = "conv_id bigint, " + ", ".join(
    f"{name} {data_type}" for name, data_type in MESSAGE_COLUMNS.items()
)
TOOL_SCHEMA = {
    "type": "object",
    "properties": {
        "n": {"type": "integer", "minimum": 1},
        "tags": {"type": "array", "items": {"enum": ["a", 1]}, "maxItems": 2},
        "code": {"anyOf": [{"type": "null"}, {"type": "string", "pattern": "^x"}]},
    },
    "required": ["n"],
    "additionalProperties": False,
}
TOOLS = [
    ("count", json.dumps(TOOL_SCHEMA)),
    ("free", None),
    ("free", None),
    ("broken", '{"type": 5}'),
    (None, "false"),
]


def call(conv_id, turn, call_id, *dependencies, tool="free", arguments=None):
    return conv_id, turn, "tool_call", arguments, call_id, tool, list(dependencies)


def result(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"result {turn}", call_id, None, None


def make_message(conv_id, turn, text, role="user"):
    return conv_id, turn, role, text, None, None, None


def formatted(frame, rows, **options):
    messages_df = frame(rows, MESSAGES_SCHEMA).withColumns(
        {name: F.lit("clash") for name in ("origin", "part", "document")}
    )
    records = format_conversations(
        messages_df, frame(TOOLS, "name string, schema string"), **options
    ).collect()
    assert all(
        record.document == canonical(json.loads(record.document)) for record in records
    )
    return sorted(records, key=lambda record: (str(record.conv_id), str(record.part)))


def summarize_messages(record):
    """Return one label per message: "<id>" for tool calls, "=<id>" for tool results, and the role otherwise."""
    prefixes = {"tool_call": "", "tool": "="}
    return [
        f"{prefixes[m['role']]}{m['id']}" if "id" in m else m["role"]
        for m in json.loads(record.document)["messages"]
    ]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ('{"n": 2.0, "tags": ["a", 1.0], "code": null}', []),
        ('{"n": true}', ["$.n: type"]),
        ('{"n": 0, "more": 1}', ["$.more: not allowed", "$.n: minimum"]),
        ('{"code": "y"}', ["$.n: required", "$.code: anyOf"]),
        ('{"n": 1, "tags": [true, 1, 1]}', ["$.tags: maxItems", "$.tags[0]: enum"]),
        ("[]", ["$: type"]),
    ],
)
def test_arguments_are_validated(arguments, expected):
    assert list(iter_schema_violations(parse(arguments), TOOL_SCHEMA)) == expected


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", '"\\ud800"', "[" * 100_000, "{} {}"],
    ids=lambda text: text[:8],
)
def test_strict_parsing_rejects_invalid_json(text):
    with pytest.raises(ValueError):
        parse(text)


def test_conversations_are_linked_ordered_and_validated(frame):
    rows = [
        make_message(1, 0, 'Hé "you"\n\x1f\\u001F🙂'),
        call(1, 1, "b", "a", "a", None),
        result(1, 2, "b"),
        *[call(1, 3, "a", tool="count", arguments='{ "tags": [], "n": 1.0 }')] * 2,
        make_message(1, 4, "done " * 50_000, "assistant"),
        result(1, 5, "a"),
        *(
            call(2, 0, "a", "b"),
            call(2, 1, "b", "a"),
            call(2, 2, "c", "gone"),
            result(2, 3, "z"),
        ),
        *(call(3, 0, "a"), call(3, 1, "a"), result(3, 2, "a"), result(3, 3, "a")),
        *(
            call(4, 0, "a", tool="other", arguments="{"),
            call(4, 1, "b", tool="broken"),
            call(4, 2, "c", tool="count"),
        ),
        *(
            call(5, 0, None, tool=None),
            result(5, 1, None),
            make_message(5, 2, None, None),
            make_message(5, 2, "", None),
        ),
        *(
            make_message(6, None, "when?"),
            make_message(None, 0, "where?"),
            make_message(None, 1, "and where?"),
        ),
    ]
    valid, cyclic, duplicated, invalid, nulls, *unplaced = formatted(frame, rows)
    assert summarize_messages(valid) == ["user", "a", "=a", "b", "=b", "assistant"]
    assert (valid.valid, valid.n_messages, valid.n_calls) == (True, 6, 2)
    first_call = '{"arguments":{"n":1,"tags":[]},"depends_on":[],"id":"a","name":"count","role":"tool_call"}'
    assert first_call in valid.document
    assert summarize_messages(cyclic) == ["a", "b", "c", "=z"]
    assert cyclic.problems == [
        "cyclic_dependency",
        "missing_result",
        "orphan_result",
        "unknown_dependency",
    ]
    assert (summarize_messages(duplicated), duplicated.problems) == (
        ["a", "=a", "a", "=a"],
        ["duplicate_call", "duplicate_result"],
    )
    argument_errors = ["invalid_arguments $.n: required", "malformed_arguments"]
    assert invalid.problems == [
        *argument_errors,
        "missing_result",
        "unknown_tool",
        "unusable_schema",
    ]
    assert (nulls.n_messages, nulls.problems) == (
        4,
        ["missing_result", "orphan_result", "unknown_tool"],
    )
    assert [(record.part, record.problems) for record in unplaced] == [
        (None, ["unplaced"])
    ] * 3


def test_dependency_chains_are_ordered_across_conversation_parts(frame):
    rows = [
        call(1, 0, "d", "c"),
        call(1, 1, "b", "a"),
        make_message(1, 2, "hi"),
        call(1, 11, "c", "b"),
        call(1, 12, "a"),
    ]
    parts = formatted(frame, [*rows, result(1, 3, "d")], part_size=2)
    expected = [(0, 3, ["user", "a"]), (1, 3, ["b", "c"]), (2, 3, ["d", "=d"])]
    assert [
        (record.part, record.n_parts, summarize_messages(record)) for record in parts
    ] == expected


def reference_call_order(calls: dict[str, tuple[int, list[str]]]) -> list[str]:
    """Return the calls in dependency order, each followed by its result.

    A call sorts at its own turn or right after its last dependency, whichever is later.
    Calls in or downstream of a cycle keep their original turn.
    """

    def get_sort_key(call_id: str, path: tuple = ()) -> tuple | None:
        dependency_keys = [
            (
                None
                if dep_id in (*path, call_id)
                else get_sort_key(dep_id, (*path, call_id))
            )
            for dep_id in calls[call_id][1]
        ]
        return (
            None
            if None in dependency_keys
            else max(
                [
                    (calls[call_id][0], 0),
                    *((turn, depth + 1) for turn, depth in dependency_keys),
                ]
            )
        )

    sorted_ids = sorted(
        calls,
        key=lambda call_id: (
            get_sort_key(call_id) or (calls[call_id][0], 0),
            calls[call_id][0],
        ),
    )
    return [prefix + call_id for call_id in sorted_ids for prefix in ("", "=")]


def test_random_call_graphs_match_reference_for_dense_and_sparse_turns(frame):
    rng, rows, expected = random.Random(4), [], {}
    for graph_index in range(40):
        turns = dict(zip("abcdef", rng.sample(range(6), 6)))
        calls = {
            call_id: (turn, rng.sample("abcdef", rng.choice([0, 0, 1, 2])))
            for call_id, turn in turns.items()
        }
        for conv_id, stride in (
            (2 * graph_index, 1),
            (2 * graph_index + 1, 300_000_000),
        ):
            rows += [
                call(conv_id, stride * turn, call_id, *dependencies)
                for call_id, (turn, dependencies) in calls.items()
            ]
            rows += [
                result(conv_id, stride * rng.randrange(6), call_id) for call_id in calls
            ]
            expected[conv_id, 0] = reference_call_order(calls)
    assert {
        (record.conv_id, record.part): summarize_messages(record)
        for record in formatted(frame, rows)
    } == expected


def test_many_messages_in_one_turn_are_split_into_parts(frame):
    parts = formatted(frame, [make_message(1, 7, f"line {n}") for n in range(50_000)])
    assert {record.part: record.n_messages for record in parts} == {
        **dict.fromkeys(range(48), 1024),
        48: 848,
    }


def test_empty_input_returns_no_records(frame):
    empty_df = frame([], "conv_id bigint, turn int, role string, text string")
    assert (
        format_conversations(
            empty_df, frame([], "name string, schema string")
        ).collect()
        == []
    )
