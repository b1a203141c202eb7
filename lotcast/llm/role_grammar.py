"""Find the minimum-cost edits that make a role sequence match a grammar, using GLR parsing (Tomita, 1985).

Each edit forks the parse. Forks are stored in a graph-structured stack: each vertex is a (state, parent vertex)
pair shared by all stacks that contain it, and stacks with the same top state are merged. Each link from a stack
top keeps only the minimum ``(cost, audit)`` that reaches it, so the work per row is bounded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

# Single-character fault codes for a row; SOUND means no fault.
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
# Sentinel stack id for a completed, accepted parse.
ACCEPTED = -1

_MAX_STACK_DEPTH = 16

# (cost, edit codes, initial of the resulting role for each edit or "-" for a deletion).
Repair = tuple[int, str, str]
# Maps top state -> parent vertex -> best repair for that link.
StackTops = dict[int, dict[int, Repair]]


@dataclass(frozen=True)
class RepairRules:
    """A grammar over role initials, with the cost of each edit.

    The first production's left-hand side is the start symbol, and an empty conversation is always valid.
    Repetition must be left-recursive to bound stack depth. ``roles`` lists the roles that an edit may assign.
    """

    productions: tuple[tuple[str, str], ...] = (
        ("C", "E"),
        ("C", "sE"),
        ("E", "ua"),
        ("E", "Eua"),
    )
    roles: Mapping[str, str] = field(
        default_factory=lambda: {"u": "user", "a": "assistant"}
    )
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    keep_truncated: int = 5

    @property
    def terminals(self) -> list[str]:
        return sorted(
            {symbol for _, rhs in self.productions for symbol in rhs}
            - set(dict(self.productions))
        )


def _build_lr_states(
    productions: Iterable[tuple[str, str]], start_symbol: str
) -> tuple[list[dict], list[list]]:
    """Build the LR(0) automaton, returning each state's transitions by symbol and its completed productions."""

    def closure(items: set) -> frozenset:
        next_symbols = {rhs[dot : dot + 1] for _, rhs, dot in items}
        predicted_items = {
            (lhs, rhs, 0) for lhs, rhs in productions if lhs in next_symbols
        }
        return (
            frozenset(items)
            if predicted_items <= items
            else closure(items | predicted_items)
        )

    states = [closure({("", start_symbol, 0)})]
    transitions = []
    for items in states:
        transitions.append({})
        for symbol in sorted({rhs[dot] for _, rhs, dot in items if dot < len(rhs)}):
            next_state = closure(
                {
                    (lhs, rhs, dot + 1)
                    for lhs, rhs, dot in items
                    if rhs[dot : dot + 1] == symbol
                }
            )
            if next_state not in states:
                states.append(next_state)
            transitions[-1][symbol] = states.index(next_state)
    return transitions, [
        sorted((lhs, dot) for lhs, rhs, dot in items if dot == len(rhs))
        for items in states
    ]


class RoleParser:
    """Error-correcting GLR parser. A stack is identified by the index of its top vertex; 0 is the empty stack."""

    def __init__(self, rules: RepairRules):
        if (
            not all(rhs for _, rhs in rules.productions)
            or min(rules.rerole, rules.delete, rules.insert) <= 0
        ):
            raise ValueError(
                "Productions must not be empty, and edits must cost something"
            )
        self.rules, terminals = rules, rules.terminals
        self.moves, self.completed = _build_lr_states(
            rules.productions, rules.productions[0][0]
        )
        self.vertices: list[tuple[int, int]] = [(0, ACCEPTED)]
        self.shifts: list[dict[str, list[tuple[int, int]]]] = []
        self.accepting = {0}
        for stack, _ in enumerate(self.vertices):
            forks = [(self.vertices[fork][0], fork) for fork in self._reduced(stack)]
            if any(lhs == "" for state, _ in forks for lhs, _ in self.completed[state]):
                self.accepting.add(stack)
            self.shifts.append(defaultdict(list))
            for state, fork in forks:
                for role in filter(self.moves[state].__contains__, terminals):
                    self.shifts[stack][role].append(
                        self.vertices[self._push(self.moves[state][role], fork)]
                    )

    def _popped(self, stack: int, count: int) -> int:
        while count and stack != ACCEPTED:
            stack, count = self.vertices[stack][1], count - 1
        return stack

    def _push(self, state: int, parent: int) -> int:
        if (state, parent) not in self.vertices:
            if self._popped(parent, _MAX_STACK_DEPTH) != ACCEPTED:
                raise ValueError(
                    "The grammar nests too deeply; write repetition with left recursion"
                )
            self.vertices.append((state, parent))
        return self.vertices.index((state, parent))

    def _reduced(self, stack: int) -> list[int]:
        """Return the stack and all stacks reachable from it by reductions. Conflicts fork the parse."""
        forks = [stack]
        for fork in forks:
            for lhs, rhs_length in self.completed[self.vertices[fork][0]]:
                parent = self._popped(fork, rhs_length)
                if (
                    lhs
                    and (
                        reduced := self._push(
                            self.moves[self.vertices[parent][0]][lhs], parent
                        )
                    )
                    not in forks
                ):
                    forks.append(reduced)
        return forks

    def legal_pairs(self) -> list[str]:
        """Return the pairs of role initials that may be adjacent."""
        shift_targets = [
            (role, top)
            for shifts in self.shifts
            for role, tops in shifts.items()
            for top in tops
        ]
        return sorted(
            {
                role + next_role
                for role, top in shift_targets
                for next_role in self.shifts[self.vertices.index(top)]
            }
        )

    def _stacks(self, tops: StackTops) -> Iterator[tuple[int, Repair]]:
        for state, links in tops.items():
            yield from (
                (self.vertices.index((state, parent)), repair)
                for parent, repair in links.items()
            )

    @staticmethod
    def _merge(tops: StackTops, state: int, parent: int, repair: Repair) -> bool:
        """Store the repair if the link is new or the repair is strictly better. Return whether it was stored."""
        links = tops.setdefault(state, {})
        if is_better := parent not in links or repair < links[parent]:
            links[parent] = repair
        return is_better

    def _with_insertions(self, tops: StackTops) -> StackTops:
        worklist = list(self._stacks(tops))
        for stack, (cost, audit, roles) in worklist:
            for role in self.rules.roles:
                for top in self.shifts[stack].get(role, ()):
                    if self._merge(
                        tops,
                        *top,
                        candidate := (
                            cost + self.rules.insert,
                            audit + "I",
                            roles + role,
                        ),
                    ):
                        worklist.append((self.vertices.index(top), candidate))
        return tops

    def _after_row(self, tops: StackTops, role_initial: str, fault: str) -> StackTops:
        """Delete the row or shift it with its own or a new role. Blank and duplicate rows are always deleted."""
        rules, next_tops = self.rules, {}
        penalty = rules.keep_truncated if fault == TRUNCATED else 0
        edits = {
            **dict.fromkeys(rules.roles, (penalty + rules.rerole, "R")),
            role_initial: (penalty, "K"),
        }
        for stack, (cost, audit, roles) in self._stacks(tops):
            self._merge(
                next_tops,
                *self.vertices[stack],
                (cost + rules.delete, audit + "D", roles + "-"),
            )
            for role, (edit_cost, edit) in (
                () if fault in (BLANK, DUPLICATE) else edits.items()
            ):
                for top in self.shifts[stack].get(role, ()):
                    self._merge(
                        next_tops, *top, (cost + edit_cost, audit + edit, roles + role)
                    )
        return next_tops

    def parse(
        self, stack: int, role_initials: str, faults: str, closes: bool
    ) -> dict[int, Repair]:
        """Parse rows starting from ``stack`` and return the minimum-cost repair for each reachable final stack.

        If ``closes`` is true, the rows end the conversation and the only possible key is :data:`ACCEPTED`.
        """
        tops: StackTops = {}
        self._merge(tops, *self.vertices[stack], (0, "", ""))
        for role_initial, fault in zip(role_initials, faults):
            tops = self._after_row(self._with_insertions(tops), role_initial, fault)
        if not closes:
            return dict(self._stacks(tops))
        accepted_repairs = [
            repair
            for final_stack, repair in self._stacks(self._with_insertions(tops))
            if final_stack in self.accepting
        ]
        return {ACCEPTED: min(accepted_repairs)} if accepted_repairs else {}
