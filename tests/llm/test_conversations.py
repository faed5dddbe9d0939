"""Test conversation repair against an exhaustive search over edit scripts. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise, product

import pytest

from reelmill.llm import queries
from reelmill.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from reelmill.llm.repair_agenda import segment_repairs
from reelmill.llm.tables import SCHEMAS
from tests.compare import get_physical_plan, rows_of
from tests.llm.rows import EDGE_CASE_TEXTS, with_clashing_columns

pytestmark = pytest.mark.side_by_side

ROLE_SEQUENCE_PATTERN = re.compile("(s?(ua)+)?")
NEW_ROLES = ("user", "assistant")


def is_valid_role_prefix(initials: str) -> bool:
    return any(
        ROLE_SEQUENCE_PATTERN.fullmatch(initials + suffix) for suffix in ("", "a", "ua")
    )


def candidate_edits(rows: tuple) -> Iterator[tuple]:
    """Yield ``(cost, opcode, messages, rest)`` for each possible first edit of ``(role, text, defect)`` rows."""
    yield from ((3, "I", ((role, ""),), rows) for role in NEW_ROLES)
    if rows:
        (role, text, defect), rest = rows[0], rows[1:]
        yield 4, "D", (), rest
        if defect in (None, "truncated"):
            yield 3 * bool(defect), "K", ((role, text),), rest
            yield from (
                (3 + 3 * bool(defect), "R", ((new_role, text),), rest)
                for new_role in NEW_ROLES
            )


def enumerate_edit_scripts(
    rows: tuple, budget: int, initials: str = ""
) -> Iterator[tuple]:
    """Yield ``(cost, audit)`` for every edit script within budget that produces a valid role sequence."""
    if not rows and ROLE_SEQUENCE_PATTERN.fullmatch(initials):
        yield 0, ""
    for cost, opcode, messages, rest in candidate_edits(rows):
        prefix = initials + "".join(role[:1] or "?" for role, _ in messages)
        if cost <= budget and is_valid_role_prefix(prefix):
            yield from (
                (cost + rest_cost, opcode + audit)
                for rest_cost, audit in enumerate_edit_scripts(
                    rest, budget - cost, prefix
                )
            )


@cache
def best_script(rows: tuple, initials: str = "", n_inserted: int = 0) -> tuple:
    """Return the cheapest ``(cost, audit, messages)`` using memoized recursion over suffixes.

    More than three consecutive inserts are never optimal.
    """
    candidates = (
        [(0, "", ())]
        if not rows and ROLE_SEQUENCE_PATTERN.fullmatch(initials)
        else [(10**9, "", ())]
    )
    for cost, opcode, messages, rest in candidate_edits(rows):
        prefix = (initials + "".join(role[:1] or "?" for role, _ in messages)).replace(
            "uaua", "ua"
        )
        consecutive_inserts = n_inserted + 1 if opcode == "I" else 0
        if is_valid_role_prefix(prefix) and consecutive_inserts <= 3:
            rest_cost, audit, rest_messages = best_script(
                rest, prefix, consecutive_inserts
            )
            candidates.append(
                (cost + rest_cost, opcode + audit, messages + rest_messages)
            )
    return min(candidates)


def reference_report(
    rows: Iterable[tuple], conv_ids: Iterable[int] = ()
) -> list[tuple]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    report = []
    for conv_id, turn, *fields in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn, *(" " if field is None else field for field in fields))
            )
    for conv_id, turns in sorted(conversations.items()):
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        annotated, seen = [], set()
        for _, role, text in turns:
            non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
            defect = (
                "blank"
                if not non_whitespace
                else "duplicate" if (role, text) in seen else None
            )
            annotated.append(
                (
                    role,
                    text,
                    defect or (None if non_whitespace[-1] in ".!?" else "truncated"),
                )
            )
            seen.add((role, text))
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        defect_counts = [
            [row[2] for row in annotated].count(name)
            for name in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        cost, audit, messages = best_script(tuple(annotated))
        digest = hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
        report.append(
            (
                conv_id,
                gaps if gaps < 2**63 else None,
                *defect_counts,
                invalid_transitions,
                cost,
                audit,
                digest,
            )
        )
    return report


def make_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, SCHEMAS["conversations"]).coalesce(3)
    )


def test_segment_repairs_finds_minimum_cost_edit_script():
    for pattern in (
        "".join(letters) for n in range(5) for letters in product("suaoxUA", repeat=n)
    ):
        defects = (
            "blank" if code == "x" else "truncated" if code.isupper() else None
            for code in pattern
        )
        rows = tuple(zip(pattern.lower(), pattern, defects))
        (repair,) = segment_repairs(pattern, True, True)
        optimal = min(enumerate_edit_scripts(rows, repair["cost"]))
        assert (repair["cost"], repair["audit"]) == optimal == best_script(rows)[:2]


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi?"),
        ("user", "Hello."),
        ("user", "Hi?"),
        ("user", "And the"),
    ]
    turns = make_turns_df(
        spark, [(1, 2 * i, *message) for i, message in enumerate(messages)]
    )
    (repaired,) = repair_conversations(turns).collect()
    assert tuple(repaired)[:-1] == (1, 0, True, 4, 0, 1, 1, 3, 11, "KKRDD")
    assert list(map(tuple, repaired.messages)) == [
        *messages[:2],
        ("assistant", "Hello."),
    ]


@pytest.mark.parametrize("segment_turns", [256, 4])
def test_edge_case_repairs_match_reference_regardless_of_segment_size(
    strained, segment_turns
):
    rng = random.Random(0)
    roles = [*NEW_ROLES * 4, "system", "tool", "User", "unknown", "", None]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "Why? \n",
        "é! ",
        *(f"Sentence {i}." for i in range(30)),
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-2, n_turns)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, n_turns in enumerate([70, *range(1, 12), *range(1, 30)])
        for _ in range(n_turns)
    ]
    rows += [
        (0, 5, "user", EDGE_CASE_TEXTS[-1]),
        *[(-1, 0, "user", "Again.")] * 20,
        (None, 0, "user", "Whose?"),
    ]
    rows += [(-2, None, None, None)] * 9 + [
        (-3, turn, "user", "Far.") for turn in (-(2**63), 2**63 - 1)
    ] * 3
    conv_ids_df = strained.createDataFrame(
        [(0,), (99,), (99,), (None,)], "conv_id bigint"
    )
    report = build_repair_report(
        repair_conversations(make_turns_df(strained, rows), segment_turns), conv_ids_df
    )
    assert rows_of(report) == reference_report(rows, [99])


def test_long_conversation_is_split_into_bounded_segments(spark):
    rows = [
        (7, turn, NEW_ROLES[turn % 2], f"Turn {turn}.")
        for turn in range(6000)
        if turn != 3001
    ]
    segments = (
        repair_conversations(make_turns_df(spark, rows), 100)
        .orderBy("segment")
        .collect()
    )
    assert max(len(segment.messages) for segment in segments) <= 101
    assert (
        "".join(segment.audit for segment in segments) == "K" * 3001 + "I" + "K" * 2998
    )


def test_repaired_turns_are_numbered_consecutively_across_segments(spark):
    rng = random.Random(2)
    rows = [
        (
            conv_id,
            3 * turn,
            rng.choice(NEW_ROLES),
            rng.choice([f"Turn {turn}.", f"Turn {turn}?", None]),
        )
        for conv_id, n_turns in enumerate([60, 25, 5, 1])
        for turn in range(n_turns)
    ]
    rows += [(4, turn, "user", " ") for turn in range(20)]
    turns = explode_repaired_turns(repair_conversations(make_turns_df(spark, rows), 8))
    assert ", ".join(map(" ".join, turns.dtypes)) == SCHEMAS["conversations"]
    transcripts = defaultdict(list)
    for conv_id, turn, role, text in rows_of(turns):
        assert turn == len(transcripts[conv_id])
        transcripts[conv_id].append(f"{role}:{text}")
    digests = [
        hashlib.sha256("\n".join(transcripts[conv_id]).encode()).hexdigest()
        for conv_id in range(5)
    ]
    assert digests == [row[-1] for row in reference_report(rows)]


def test_short_conversations_are_shuffled_once(spark, sample_dir):
    repaired = queries.repaired_conversations(spark, sample_dir)
    assert get_physical_plan(repaired).count("Exchange hashpartitioning") == 1
    assert all(
        ROLE_SEQUENCE_PATTERN.fullmatch("".join(role[0] for role in roles))
        for (roles,) in rows_of(repaired, "messages.role")
    )


def test_empty_input_produces_no_conversations(spark):
    segments = repair_conversations(make_turns_df(spark, []))
    assert (
        rows_of(build_repair_report(segments))
        == rows_of(explode_repaired_turns(segments))
        == []
    )
