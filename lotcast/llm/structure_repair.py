"""Detect faults in conversations and find the minimum-cost edits that restore a valid role sequence.

Spark detects the faults and encodes each conversation segment as two characters per row. Segments are parsed
independently by :mod:`lotcast.llm.role_grammar`, from every possible initial stack state, and the minimum-cost
chain of those parses is the conversation's repair. A long conversation is therefore parsed by many tasks, and
no task collects more of it than its audit string (the edit script).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.llm.frames import join_results, materialized, same_name_keys
from lotcast.llm.role_grammar import (
    ACCEPTED,
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    RepairRules,
    RoleParser,
)
from lotcast.llm.turns import (
    SEGMENT_ROWS,
    NON_WHITESPACE_PATTERN,
    sequence_turns,
    normalize_turns,
)

FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
SENTENCE_ENDS = (".", "!", "?")

_WHITE_SPACE = " \t\n\v\f\r"
_REPAIR_CACHE_SIZE = 1 << 12
_EDITS_ARROW_TYPES = {"cost": pa.int64(), "audit": pa.string(), "roles": pa.string()}
_EDITS_DDL = "cost bigint, audit string, roles string"


def _diagnose_turns(
    turns: DataFrame, rules: RepairRules, segment_rows: int
) -> DataFrame:
    """Sequence the turns, dropping the text and adding each turn's role ``initial`` and first ``fault``."""
    initial = F.substring("role", 1, 1)
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = (
        F.when(~F.col("text").rlike(NON_WHITESPACE_PATTERN), BLANK)
        .when(last_char.isin(*SENTENCE_ENDS), SOUND)
        .otherwise(TRUNCATED)
    )
    initial = F.when(initial.isin(rules.terminals), initial).otherwise(" ")
    sequenced = sequence_turns(
        turns, initial.alias("initial"), fault.alias("fault"), segment_rows=segment_rows
    )
    first_seen = (
        sequenced.groupBy("conv_id", "digest")
        .agg(F.min("serial").alias("serial"))
        .selectExpr("serial", "true AS new")
    )
    is_duplicate = F.isnull("new") & (F.col("fault") != BLANK)
    return sequenced.join(first_seen, "serial", "left").withColumn(
        "fault", F.when(is_duplicate, DUPLICATE).otherwise(F.col("fault"))
    )


def _aggregate_segments(diagnosed: DataFrame, parser: RoleParser) -> DataFrame:
    """Aggregate by conversation and segment into role and fault codes, counts, and ``opens``/``closes`` flags."""
    aggregated = diagnosed.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(F.struct("serial", "initial", "fault"))).alias(
            "rows"
        ),
        F.min("serial").alias("serial"),
        F.min("turn").cast("bigint").alias("first_turn"),
        F.max("turn").cast("bigint").alias("last_turn"),
        F.size(F.collect_set("turn")).alias("numbers"),
    )
    code_cols = {
        "initials": F.array_join("rows.initial", ""),
        "faults": F.array_join("rows.fault", ""),
    }
    conv_window = Window.partitionBy("conv_id").orderBy("segment")
    initials_with_prev = F.concat_ws(
        "", F.lag(F.right("initials", F.lit(1))).over(conv_window), "initials"
    )
    legal_count = sum(
        F.regexp_count(initials_with_prev, F.lit(rf"(?=\Q{pair}\E)"))
        for pair in parser.legal_pairs()
    )
    turn_spans_boundary = F.lag("last_turn").over(conv_window) == F.col("first_turn")
    window_cols = {
        "opens": F.lag("segment").over(conv_window).isNull(),
        "closes": F.lead("segment").over(conv_window).isNull(),
        "illegal": F.length(initials_with_prev) - 1 - legal_count,
        "numbers": F.col("numbers") - F.when(turn_spans_boundary, 1).otherwise(0),
    }
    return aggregated.withColumns(code_cols).drop("rows").withColumns(window_cols)


def _parses(rules: RepairRules) -> Column:
    """Compute a segment's minimum-cost repair for each possible pair of source and target stack states."""
    arrow_type = pa.list_(
        pa.struct({"source": pa.int32(), "target": pa.int32(), **_EDITS_ARROW_TYPES})
    )

    def parse_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        parser = RoleParser(rules)

        @lru_cache(_REPAIR_CACHE_SIZE)
        def parse_segment(
            initials: str, faults: str, is_first: bool, is_last: bool
        ) -> list[tuple]:
            sources = range(1 if is_first else len(parser.vertices))
            repairs = {
                source: parser.parse(source, initials, faults, is_last)
                for source in sources
            }
            return [
                (source, target, *repair)
                for source in sources
                for target, repair in repairs[source].items()
            ]

        for columns in batches:
            yield pa.array(
                list(map(parse_segment, *(column.to_pylist() for column in columns))),
                arrow_type,
            )

    parse_udf = F.arrow_udf(
        parse_batches, f"array<struct<source int, target int, {_EDITS_DDL}>>"
    )
    return parse_udf("initials", "faults", "opens", "closes")


def cheapest_chain(segments: list[dict]) -> list[dict]:
    """Select one parse per segment so that adjacent stack states match and (cost, audit) is minimized.

    Each parse is returned with the ``serial`` of its first row and the ``position`` of its first output turn.
    """
    best_paths = [{ACCEPTED: (0, 0, None)}]
    for segment in reversed(segments):
        next_best, best_by_state = best_paths[-1], {}
        candidates = [
            (parse, *next_best[parse["target"]][:2])
            for parse in segment["parses"]
            if parse["target"] in next_best
        ]
        candidates.sort(
            key=lambda path: (path[0]["cost"] + path[1], path[0]["audit"], path[2])
        )
        for rank, (parse, remaining_cost, _) in enumerate(candidates):
            best_by_state.setdefault(
                parse["source"], (parse["cost"] + remaining_cost, rank, parse)
            )
        best_paths.append(best_by_state)
    chain, state, position = [], 0, 0
    for segment, best_by_state in zip(segments, reversed(best_paths)):
        parse = best_by_state[state][2]
        chain.append({**parse, "serial": segment["serial"], "position": position})
        state = parse["target"]
        position = position + len(parse["audit"].replace("D", ""))
    return chain


def _chains(conversations):
    arrow_type = pa.list_(
        pa.struct({"serial": pa.int64(), "position": pa.int64(), **_EDITS_ARROW_TYPES})
    )
    return pa.array(list(map(cheapest_chain, conversations.to_pylist())), arrow_type)


def _plans(diagnosed: DataFrame, rules: RepairRules) -> DataFrame:
    """Build each conversation's repair plan: its fault counts and the ``chain`` of per-segment edits."""
    segments = _aggregate_segments(diagnosed, RoleParser(rules)).repartition("segment")
    parsed = materialized(
        segments.withColumn("parses", _parses(rules)), "parsed-segments"
    )
    gap_count = F.try_add(
        F.try_subtract(F.max("last_turn"), F.min("first_turn")), 1 - F.sum("numbers")
    )
    aggregated = parsed.groupBy("conv_id").agg(
        F.when(F.sum("numbers") > 0, F.coalesce(gap_count, F.lit(2**63 - 1)))
        .otherwise(0)
        .alias("gaps"),
        *(
            F.sum(F.regexp_count("faults", F.lit(code))).alias(name)
            for name, code in FAULTS.items()
        ),
        F.sum("illegal").alias("illegal"),
        F.sort_array(F.collect_list(F.struct("serial", "parses"))).alias("chain"),
    )
    chain_udf = F.arrow_udf(
        _chains, f"array<struct<serial bigint, position bigint, {_EDITS_DDL}>>"
    )
    return materialized(
        aggregated.withColumn("chain", chain_udf("chain")), "repair-plans"
    )


def _edited(
    plans: DataFrame, diagnosed: DataFrame, turns: DataFrame, rules: RepairRules
) -> DataFrame:
    """Apply the repair plans. Retained rows are unique within a conversation, so texts are joined back by digest."""
    edits = plans.select("conv_id", F.inline("chain")).selectExpr(
        "*", "posexplode(split(audit, '')) AS (step, edit)"
    )
    positioned = edits.filter("edit != 'D'").selectExpr(
        "conv_id",
        "position + length(replace(left(audit, step), 'D')) AS position",
        "serial + length(replace(left(audit, step), 'I')) AS serial",
        "edit",
        "substring(roles, step + 1, 1) AS initial",
    )
    retained = positioned.filter("edit != 'I'").join(
        diagnosed.select("serial", "turn", "digest"), "serial"
    )
    texts = normalize_turns(turns).drop("turn").distinct()
    repaired = join_results(
        retained, texts, same_name_keys("conv_id", "digest")
    ).unionByName(positioned.filter("edit = 'I'"), True)
    role_map = F.create_map(
        *(F.lit(item) for entry in rules.roles.items() for item in entry)
    )
    role = (
        F.when(F.col("edit") == "K", F.col("role"))
        .otherwise(F.try_element_at(role_map, "initial"))
        .alias("role")
    )
    return repaired.select(
        "conv_id",
        "position",
        "turn",
        role,
        F.coalesce("text", F.lit("")).alias("text"),
        "edit",
    )


@dataclass(frozen=True)
class Repairs:
    """A per-conversation fault report and the repaired turns.

    ``report`` has one row per ``conv_id``, with counts of missing turn numbers (``gaps``), of ``blank``,
    ``duplicate`` and ``truncated`` rows, and of ``illegal`` adjacent role pairs, plus the repair's ``cost`` and
    ``audit``. The audit has one letter per edit: Keep, Rerole (change the role), Delete or Insert. Ties on cost
    are broken by the lexicographically smallest audit.

    ``turns`` has the repaired ``role`` and ``text`` at each zero-based ``position``, with the ``edit`` that
    produced it and its original ``turn``. Inserted turns have empty text.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    rules: RepairRules = RepairRules(),
    segment_rows: int = SEGMENT_ROWS,
) -> Repairs:
    """Repair ``turns``, which must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Only a row's first fault counts. It is blank if it has only whitespace, a duplicate if its role and text occur
    earlier in the conversation, and truncated if it lacks terminal punctuation. The first two are always deleted.

    Turns are ordered by number, nulls first, then by role and text, so a repeated row is a duplicate. A null role
    or text is treated as empty, texts of any length are checked in full, and a null ``conv_id`` is an ordinary id.
    ``conversations`` may list additional ids with no turns, which are reported with zero counts and an empty audit.
    Empty input produces no rows.
    """
    diagnosed = materialized(
        _diagnose_turns(turns, rules, segment_rows), "diagnosed-turns"
    )
    plans = _plans(diagnosed, rules)
    cost = F.aggregate("chain.cost", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    report = plans.withColumns(
        {"cost": cost, "audit": F.array_join("chain.audit", "")}
    ).drop("chain")
    if conversations is not None:
        empty_conversations = conversations.select("conv_id").subtract(
            report.select("conv_id")
        )
        report = report.unionByName(empty_conversations, True).fillna(
            {**dict.fromkeys(COUNT_COLUMNS, 0), "audit": ""}
        )
    return Repairs(report, _edited(plans, diagnosed, turns, rules))
