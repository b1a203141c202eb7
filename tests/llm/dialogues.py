"""Synthetic conversations and brute-force reference implementations of the conversation operators."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COLLIDING_COLUMNS = "digest serial segment depth prefix salt tie tied fault initial node position edit".split()
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_turns(
    seed: int, num_conversations: int, max_turns: int, roles: list, texts: list
) -> list[tuple]:
    """Generate shuffled turns whose turn numbers include gaps, duplicates and nulls."""
    rng, rows = random.Random(seed), []
    for conv_id in rng.sample(range(-5, 10 * num_conversations), num_conversations):
        for turn in range(rng.randint(1, max_turns)):
            turn_number = rng.choices([2 * turn, 2 * turn + 2, None], [20, 2, 1])[0]
            rows.append((conv_id, turn_number, rng.choice(roles), rng.choice(texts)))
    return rng.sample(rows, len(rows))


def group_sorted_turns(rows: list[tuple], also: tuple = ()) -> dict[int, list[tuple]]:
    """Group sorted (turn, role, text) tuples by conversation. ``also`` adds IDs of conversations with no turns."""
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in also})
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        for key, turns in turns_by_conv.items()
    }


def reference_trie_summary(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Compute the expected trie summary rows using nested dictionaries."""
    nodes = [
        {
            "members": [],
            "ends": [],
            "children": {},
            "depth": 0,
            "words": 0,
            "parent": None,
        }
    ]
    for conv_id, turns in sorted(conversations.items()):
        node = nodes[0]
        node["members"].append(conv_id)
        for _, role, text in turns:
            if (role, text) not in node["children"]:
                attrs = {
                    "depth": node["depth"] + 1,
                    "words": len(WORD_PATTERN.findall(text)),
                    "parent": node["members"][0],
                }
                nodes.append({"members": [], "ends": [], "children": {}, **attrs})
                node["children"][role, text] = nodes[-1]
            node = node["children"][role, text]
            node["members"].append(conv_id)
        node["ends"].append(str(conv_id))
    rows = []
    for node in reversed(nodes if conversations else []):
        members, children = node["members"], node["children"].values()
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (len(members) - 1) * node["words"] + sum(
            child["saved"] for child in children
        )
        metrics = len(members), len(children), node["leaves"], node["saved"]
        rows.append(
            (
                members[0],
                node["depth"],
                node["parent"],
                *metrics,
                sha256(",".join(node["ends"])),
            )
        )
    return sorted(rows)


def reference_repair_summary(turns: list[tuple]) -> tuple:
    """Compute one conversation's expected repair summary row by trying every edit at every position."""
    defects = []
    for pos, (_, role, text) in enumerate(turns):
        words = WORD_PATTERN.findall(text)
        is_duplicate = (role, text) in [row[1:] for row in turns[:pos]]
        defects.append(
            "blank"
            if not words
            else (
                "duplicate"
                if is_duplicate
                else "cut" if words[-1][-1] not in ".!?" else ""
            )
        )
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def find_min_cost_repair(pos: int, state: str, insertions: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if pos == len(turns) and state in ("", "a")
            else [(float("inf"), "", ())]
        )
        steps = [
            (5, "I", role, "", pos, insertions + 1)
            for role in ("user", "assistant")
            if insertions < 3
        ]
        if pos < len(turns):
            cost, edit_script, lines = find_min_cost_repair(pos + 1, state, 0)
            candidates.append((cost + 2, "D" + edit_script, lines))
            (_, role, text), penalty = turns[pos], 5 * (defects[pos] == "cut")
            if defects[pos] in ("", "cut"):
                steps += [
                    (penalty + 1, "R", new_role, text, pos + 1, 0)
                    for new_role in ("user", "assistant")
                ]
                steps.append((penalty, "K", role, text, pos + 1, 0))
        for edit_cost, edit, role, text, next_pos, next_insertions in steps:
            if role and role[0] in transitions[state]:
                cost, edit_script, lines = find_min_cost_repair(
                    next_pos, role[0], next_insertions
                )
                candidates.append(
                    (edit_cost + cost, edit + edit_script, (f"{role}:{text}", *lines))
                )
        return min(candidates)

    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in zip(turns, turns[1:])
    )
    cost, edit_script, lines = find_min_cost_repair(0, "", 0)
    return (
        gaps,
        *map(defects.count, ("blank", "duplicate", "cut")),
        invalid_transitions,
        cost,
        edit_script,
        sha256("\n".join(lines)),
    )
