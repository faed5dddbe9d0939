"""Find minimum-cost edits for a sequence of turns using Knuth's lightest-derivation algorithm.

See Knuth, "A Generalization of Dijkstra's Algorithm", 1977. An item ``(i, r)`` states that the first ``i``
rows can be repaired so that they end with the role initial ``r``. Every deduction has two premises:

    item (i, r)   and   span from (i, r) to (j, s)   give   item (j, s)

Spans are finalized before the agenda is processed. Each is either a single edit or the minimum-cost repair
of a whole segment, derived by another task. Weights are ``(cost, audit)``, where the audit is the edit
script; a deduction adds the costs and concatenates the audits. This never lowers a weight, so it is a
superior function in Knuth's sense. It is also monotone: of two equal-cost audits for one item, neither can
be a prefix of the other, since only inserts could be appended and they have a positive cost.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

KEEP, REROLE, DELETE, INSERT = "KRDI"
EDIT_COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATION_COST = 3

# Valid pairs of consecutive role initials. With the start and end markers they accept (s?(ua)+)?.
VALID_ROLE_PAIRS = ("su", "ua", "au")
ROLES = "sua"
START, END = "^$"
_TRANSITIONS = (*VALID_ROLE_PAIRS, "^s", "^u", "^$", "a$")
_STATES = START + ROLES

# A pattern has one letter per row: its role initial or OTHER_ROLE, in uppercase if the text is truncated.
OTHER_ROLE, UNWANTED = "ox"

Item = tuple[int, str]


class Span(NamedTuple):
    """A sequence of edits that leads from one item to another."""

    origin: Item
    target: Item
    cost: int
    audit: str


def find_min_cost_derivations(
    spans: Iterable[Span], axiom: Item, goals: set[Item]
) -> list[Span]:
    """Return the minimum-cost path from the axiom to each reachable goal. An item is final once popped."""
    outgoing = defaultdict(list)
    for span in spans:
        outgoing[span.origin].append(span)
    agenda, finalized = [(0, "", axiom)], {}
    while agenda and not goals <= finalized.keys():
        cost, audit, item = heapq.heappop(agenda)
        if item not in finalized:
            finalized[item] = Span(axiom, item, cost, audit)
            for span in outgoing[item]:
                if span.target not in finalized:
                    heapq.heappush(
                        agenda, (cost + span.cost, audit + span.audit, span.target)
                    )
    return [finalized[goal] for goal in sorted(goals & finalized.keys())]


def _next_role(state: str) -> str:
    """Return the role for an insert or role change. It is unique, so an audit determines its repair."""
    return "assistant" if state == "u" else "user"


def _candidate_edits(pattern: str, closes: bool) -> Iterator[Span]:
    """Yield all single edits. Inserts belong to the next row, so only the last segment can end with one."""
    for state in _STATES:
        next_state = _next_role(state)[0]
        for position in range(len(pattern) + closes):
            yield Span(
                (position, state), (position, next_state), EDIT_COSTS[INSERT], INSERT
            )
        for position, role_code in enumerate(pattern):
            origin = (position, state)
            penalty = TRUNCATION_COST * role_code.isupper()
            yield Span(origin, (position + 1, state), EDIT_COSTS[DELETE], DELETE)
            if role_code != UNWANTED:
                yield Span(
                    origin,
                    (position + 1, next_state),
                    EDIT_COSTS[REROLE] + penalty,
                    REROLE,
                )
            if state + role_code.lower() in _TRANSITIONS:
                yield Span(
                    origin,
                    (position + 1, role_code.lower()),
                    EDIT_COSTS[KEEP] + penalty,
                    KEEP,
                )
        if closes and state + END in _TRANSITIONS:
            yield Span((len(pattern), state), (len(pattern), END), 0, "")


def _trace_turn_sources(pattern: str, state: str, audit: str) -> Iterator[dict]:
    """Yield each repaired turn's source ``row`` (None if inserted) and new ``role`` (None if kept)."""
    row_index = 0
    for edit in audit:
        if edit != DELETE:
            role = None if edit == KEEP else _next_role(state)
            state = role[0] if role else pattern[row_index].lower()
            yield {"row": None if edit == INSERT else row_index, "role": role}
        row_index += edit != INSERT


def segment_repairs(pattern: str, opens: bool, closes: bool) -> list[dict]:
    """Return a segment's minimum-cost repair for each pair of role initials ``before`` and ``after`` it.

    A segment that both opens and closes its conversation has exactly one repair.
    """
    edits = list(_candidate_edits(pattern, closes))
    goals = {(len(pattern), state) for state in (END if closes else _STATES)}
    return [
        {"before": before, "after": after, "cost": cost, "audit": audit}
        | {"sources": list(_trace_turn_sources(pattern, before, audit))}
        for before in (START if opens else _STATES)
        for _, (_, after), cost, audit in find_min_cost_derivations(
            edits, (0, before), goals
        )
    ]


def chain_repairs(repairs: list[dict]) -> Iterator[dict]:
    """Yield the minimum-cost combined repairs of consecutive segments, each with its component ``parts``.

    The audits of one segment cover the same rows and end with a row's edit, so none is a prefix of
    another. Encoding each audit's rank as one character therefore orders chains as the full audits would.
    """
    segment_positions = {
        segment: position
        for position, segment in enumerate(
            sorted({repair["segment"] for repair in repairs})
        )
    }
    ranked = sorted(
        repairs,
        key=lambda repair: (repair["segment"], repair["before"], repair["audit"]),
    )
    spans = []
    for rank, repair in enumerate(ranked):
        position = segment_positions[repair["segment"]]
        rank_code = chr(ord("A") + rank)
        spans.append(
            Span(
                (position, repair["before"]),
                (position + 1, repair["after"]),
                repair["cost"],
                rank_code,
            )
        )
    goals = {span.target for span in spans if span.target[0] == len(segment_positions)}
    for axiom in sorted({span.origin for span in spans if span.origin[0] == 0}):
        for (_, before), (_, after), cost, rank_codes in find_min_cost_derivations(
            spans, axiom, goals
        ):
            parts = [ranked[ord(rank_code) - ord("A")] for rank_code in rank_codes]
            yield {
                "before": before,
                "after": after,
                "cost": cost,
                "audit": rank_codes,
                "parts": parts,
            }
