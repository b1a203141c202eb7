"""Convert tool-calling conversation logs into canonical training records.

Calls and results are hash-joined on conversation and call id. Calls are sorted topologically, so each call
comes after its dependencies, and each result follows its call. Arguments are validated against the tool's
schema. Invalid messages are never dropped: their errors are listed in the ``problems`` column.

Conversations are processed in *parts* with a fixed number of messages, so a task never holds more than one part
of a conversation, regardless of its length. Only the relative order of turn numbers matters, not their magnitude.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.llm.frames import (
    join_results,
    compute_group_count,
    repartition_and_group,
    materialized,
    same_name_keys,
)
from lotcast.llm.json_rules import canonical, parse, iter_schema_violations
from lotcast.llm.turns import compute_running_totals, add_serial_numbers

CALL_ROLE, RESULT_ROLE = "tool_call", "tool"
MESSAGE_COLUMNS = {
    "turn": "bigint",
    "role": "string",
    "text": "string",
    "call_id": "string",
    "tool": "string",
    "depends_on": "array<string>",
}
_CALL_KEY = ["conv_id", "call_id"]
_EDGES_PER_GROUP = 100_000


def _validate_arguments(text: str | None, schema: str | None) -> tuple[Any, list[str]]:
    """Return a call's parsed arguments and validation errors. Malformed JSON is kept as a string."""
    try:
        arguments = parse(text or "{}")
    except ValueError:
        return text, ["malformed_arguments"]
    try:
        return arguments, [
            f"invalid_arguments {error}"
            for error in iter_schema_violations(arguments, parse(schema or "true"))
        ]
    except (AttributeError, KeyError, RecursionError, TypeError, ValueError, re.error):
        return arguments, ["unusable_schema"]


def _serialise_message(message: dict) -> dict:
    """Return a message's canonical ``json`` and its argument validation errors (``faults``)."""
    record, errors = {"role": message["role"]}, []
    if message["role"] == CALL_ROLE:
        record["arguments"], errors = _validate_arguments(
            message["text"], message["schema"]
        )
        record |= {"name": message["tool"], "depends_on": message["depends_on"]}
    else:
        record["content"] = message["text"]
    if message["role"] in (CALL_ROLE, RESULT_ROLE):
        record["id"] = message["call_id"]
    return {"json": canonical(record), "faults": errors}


def _serialise_messages(messages):
    result_type = pa.struct({"json": pa.string(), "faults": pa.list_(pa.string())})
    return pa.array(map(_serialise_message, messages.to_pylist()), result_type)


def _topological_sort_group(edges: pa.Table) -> pa.Table:
    """Run Kahn's algorithm on one group, returning ``at`` and ``depth`` for calls whose dependencies all resolve."""
    positions = {}
    in_degree = defaultdict(int)
    dependents = defaultdict(list)
    for edge in edges.to_pylist():
        call = edge["conv_id"], edge["call_id"]
        positions.setdefault(call, (edge["turn"], 0))
        if edge["at"] is None:
            in_degree[call] += 1
            dependents[edge["conv_id"], edge["needs"]].append(call)
        else:
            positions[call] = max(positions[call], (edge["at"], edge["depth"] + 1))
    ready = [call for call in positions if not in_degree[call]]
    for call in ready:
        turn, depth = positions[call]
        for dependent in dependents[call]:
            positions[dependent], in_degree[dependent] = (
                max(positions[dependent], (turn, depth + 1)),
                in_degree[dependent] - 1,
            )
            if not in_degree[dependent]:
                ready.append(dependent)
    schema = edges.select([*_CALL_KEY, "at", "depth"]).schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, (*call, *positions[call]))) for call in ready], schema
    )


def _compute_topological_order(calls: DataFrame, edges: DataFrame) -> DataFrame:
    """For each call, compute the turn ``at`` which all its dependencies have been called and its ``depth`` in that turn.

    Calls in or downstream of a cycle are omitted. Each iteration sorts every part of a conversation as far as its
    cross-part dependencies are resolved, so only dependency chains that span parts need further iterations.
    """
    root_calls = calls.join(edges, _CALL_KEY, "left_anti").selectExpr(
        *_CALL_KEY, "turn AS at", "0L AS depth"
    )
    resolved = materialized(root_calls, "placed-calls")
    while num_edges := edges.count():
        num_groups = compute_group_count(
            calls.sparkSession, num_edges, _EDGES_PER_GROUP
        )
        joined_edges = edges.join(
            resolved.withColumnRenamed("call_id", "needs"), ["conv_id", "needs"], "left"
        )
        bucketed = joined_edges.withColumn(
            "group", F.pmod(F.xxhash64("conv_id", "part"), F.lit(num_groups))
        )
        newly_resolved = materialized(
            repartition_and_group(bucketed, "group", num_groups).applyInArrow(
                _topological_sort_group, resolved.schema
            ),
            "placed-calls",
        )
        if newly_resolved.isEmpty():
            break
        resolved = resolved.union(newly_resolved)
        edges = materialized(
            edges.join(newly_resolved, _CALL_KEY, "left_anti"), "waiting-calls"
        )
        cross_part_edges = edges.filter("part != needed_part")
        if cross_part_edges.join(
            newly_resolved.withColumnRenamed("call_id", "needs"),
            ["conv_id", "needs"],
            "left_semi",
        ).isEmpty():
            break
    return resolved


def _split_into_parts(df: DataFrame, order: str, part_size: int) -> DataFrame:
    """Split each conversation into ``n_parts`` and add each row's ``part``. ``order`` must be unique per conversation."""
    part_counts = df.groupBy("conv_id").agg(
        F.ceil(F.count("*") / part_size).alias("n_parts")
    )
    if (
        long_conversations := materialized(
            part_counts.filter("n_parts > 1"), "long-conversations"
        )
    ).isEmpty():
        return df.selectExpr("*", "0L AS part", "1L AS n_parts")
    ordered = add_serial_numbers(
        df.select("conv_id", order).join(long_conversations, "conv_id"), [order]
    )
    ranked = compute_running_totals(ordered.withColumn("rank", F.lit(1)), sums=["rank"])
    parts = materialized(
        ranked.selectExpr(
            "conv_id", order, f"(rank - 1) DIV {part_size} AS part", "n_parts"
        ),
        "parts",
    )
    return join_results(df, parts, same_name_keys("conv_id", order)).fillna(
        {"part": 0, "n_parts": 1}
    )


def _collect_problems(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Cast messages to the standard schema, deduplicate them, and add ``origin`` as a sort key and identifier."""
    input_columns = {name.lower() for name in messages.columns}
    missing_columns = {
        name: F.lit(None)
        for name in ("call_id", "tool", "depends_on")
        if name not in input_columns
    }
    fields = [
        F.col(name).cast(data_type).alias(name)
        for name, data_type in MESSAGE_COLUMNS.items()
    ]
    unique_dependencies = F.sort_array(
        F.array_distinct(F.array_compact(F.coalesce("depends_on", F.array())))
    )
    normalized_columns = {
        "text": F.make_valid_utf8("text"),
        "depends_on": unique_dependencies,
    }
    deduplicated = (
        messages.withColumns(missing_columns)
        .select("conv_id", *fields)
        .withColumns(normalized_columns)
        .distinct()
    )
    digest = F.xxhash64(F.to_json(F.struct(*MESSAGE_COLUMNS).dropFields("turn")))
    return materialized(
        deduplicated.withColumn("origin", F.struct("turn", digest.alias("digest"))),
        "messages",
    )


def _build_call_links(df: DataFrame, part_size: int) -> DataFrame:
    """Return each call id's first ``call`` and ``result`` origins, topological position and ``unmet`` dependency flag."""
    linkable = df.dropna(subset=[*_CALL_KEY, "turn"])
    calls, results = (
        linkable.filter(F.col("role") == role).groupBy(_CALL_KEY)
        for role in (CALL_ROLE, RESULT_ROLE)
    )
    calls = calls.agg(
        F.min(F.struct(F.col("origin").alias("call"), "turn", "depends_on")).alias(
            "first"
        )
    )
    calls = materialized(calls.select(*_CALL_KEY, "first.*"), "calls")

    calls_with_parts = _split_into_parts(calls, "call", part_size)
    dependencies = calls_with_parts.select(
        *_CALL_KEY, "turn", "part", F.explode("depends_on").alias("needs")
    )
    upstream_calls = calls_with_parts.selectExpr(
        "conv_id", "call_id AS needs", "part AS needed_part"
    )
    dependencies = materialized(
        dependencies.join(upstream_calls, ["conv_id", "needs"], "left"), "dependencies"
    )
    unmet = (
        dependencies.filter("needed_part IS NULL")
        .selectExpr(*_CALL_KEY, "true AS unmet")
        .distinct()
    )
    positions = _compute_topological_order(
        calls, dependencies.dropna(subset="needed_part")
    )

    first_results = results.agg(F.min("origin").alias("result")).hint("shuffle_hash")
    call_links = (
        calls.select(*_CALL_KEY, "call")
        .join(positions, _CALL_KEY, "left")
        .join(unmet, _CALL_KEY, "left")
    )
    return call_links.join(first_results, _CALL_KEY, "full")


def link_tool_calls(
    messages: DataFrame, tools: DataFrame, part_size: int = 1024
) -> DataFrame:
    """Return one row per distinct message: ``conv_id``, ``role``, sort key ``place``, canonical ``json`` and ``problems``.

    ``messages`` must have ``conv_id`` and the :data:`MESSAGE_COLUMNS`, of which the last three are optional; other
    columns are ignored. A ``tool_call`` stores its JSON arguments in ``text`` and lists the calls whose results it
    uses in ``depends_on``. A ``tool`` message is the result of the call with the same ``call_id``. ``tools`` maps each
    ``name`` to a JSON ``schema``; a null schema accepts anything, and duplicate names use the lexicographic maximum.

    The earliest call and result for each id are linked. The possible problems are ``duplicate_call``,
    ``duplicate_result``, ``missing_result``, ``orphan_result``, ``unknown_dependency``, ``cyclic_dependency``,
    ``unknown_tool``, ``unusable_schema``, ``malformed_arguments``, ``invalid_arguments`` (with the path and rule)
    and ``unplaced`` (null conversation or turn). Unplaced messages and messages with a null call id are never
    linked. Null or empty arguments are treated as ``{}``. Messages that cannot be sorted topologically keep their
    original turn, and ties are broken by content hash.
    """
    deduplicated = _deduplicate_messages(messages)
    named_tools = tools.select(
        F.col("name").alias("tool"), F.coalesce("schema", F.lit("true")).alias("schema")
    ).dropna()
    schemas = materialized(
        named_tools.groupBy("tool").agg(F.max("schema").alias("schema")), "tool-schemas"
    )
    is_call, is_result = (
        F.col("role").eqNullSafe(role) for role in (CALL_ROLE, RESULT_ROLE)
    )
    joined = (
        deduplicated.filter(is_call | is_result)
        .join(schemas, "tool", "left")
        .join(_build_call_links(deduplicated, part_size), _CALL_KEY, "left")
    )
    joined = joined.unionByName(
        deduplicated.filter(~is_call & ~is_result), allowMissingColumns=True
    )

    # A linked call and its result both sort at the call's position; other messages keep their original position.
    is_first_call = F.col("origin") == F.col("call")
    is_first_result = F.col("origin") == F.col("result")
    is_linked = is_first_call | (is_first_result & F.isnotnull("call"))
    sort_key = F.struct(
        F.when(is_linked, F.coalesce("at", "call.turn"))
        .otherwise(F.col("turn"))
        .alias("at"),
        F.when(is_linked, F.coalesce("depth", F.lit(0))).otherwise(-1).alias("depth"),
        F.when(is_linked, F.col("call")).otherwise(F.col("origin")).alias("origin"),
        is_result.alias("is_result"),
    )
    problems = _collect_problems(
        unplaced=F.isnull("conv_id") | F.isnull("turn"),
        duplicate_call=is_call & ~is_first_call,
        duplicate_result=is_result & ~is_first_result,
        missing_result=is_call & F.isnull("result"),
        orphan_result=is_result & F.isnull("call"),
        unknown_dependency=is_first_call & F.col("unmet"),
        cyclic_dependency=is_first_call & F.isnull("at"),
        unknown_tool=is_call & F.isnull("schema"),
    )
    serialised = F.arrow_udf(_serialise_messages, "json string, faults array<string>")(
        F.struct(*MESSAGE_COLUMNS, "schema")
    )
    return joined.withColumn("written", serialised).select(
        "conv_id",
        "role",
        sort_key.alias("place"),
        "written.json",
        F.concat(problems, "written.faults").alias("problems"),
    )


def format_conversations(
    messages: DataFrame, tools: DataFrame, part_size: int = 1024
) -> DataFrame:
    """Build one canonical JSON ``document`` per ``conv_id`` and ``part`` from the output of :func:`link_tool_calls`.

    The document is ``{"messages":[...]}`` with sorted keys and no extra whitespace, so identical conversations
    produce identical text. Each row also has ``n_messages``, ``n_calls``, the distinct ``problems``, and ``valid``
    (true if there are none). Conversations longer than ``part_size`` messages are split into ``n_parts`` of that size,
    numbered from 0. Each unplaced message becomes its own document with a null part. Empty input returns no rows.
    """
    linked = link_tool_calls(messages, tools, part_size)
    is_unplaced = F.array_contains("problems", "unplaced")
    linked = materialized(linked, "linked-messages")
    with_parts = _split_into_parts(
        linked.filter(~is_unplaced), "place", part_size
    ).unionByName(linked.filter(is_unplaced), True)
    sorted_json = F.sort_array(F.collect_list(F.struct("place", "json")))["json"]
    records = with_parts.groupBy(
        "conv_id", "part", "n_parts", F.when(is_unplaced, F.col("place")).alias("alone")
    ).agg(
        F.concat(
            F.lit('{"messages":['), F.array_join(sorted_json, ","), F.lit("]}")
        ).alias("document"),
        F.count("*").alias("n_messages"),
        F.count_if(F.col("role") == CALL_ROLE).alias("n_calls"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
    )
    return records.drop("alone").withColumn("valid", F.size("problems") == 0)
