"""Tests for note service validation, reruns, and write-back to a live database."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime

import pytest

from reelmill.functions.clock import timestamp_literal, format_minute_timestamp
from reelmill.operators.note_calls import parse_payloads
from reelmill.operators.note_store import NoteStore
from reelmill.sources.tables import SCHEMAS
from tests.compare import rows_of

pytestmark = pytest.mark.side_by_side

NOW = datetime(2024, 1, 1, 22, 30, 59, tzinfo=UTC)
FORMATTED_NOW = "2024-01-01 22:30"
STORED_NOTES = [
    (1, "first", "stored", "True", "2023-05-06 07:08"),
    (2, "second", "stored", "False", None),
]


def make_payload(title="abc", **fields):
    return json.dumps({"title": title, "description": "text", **fields})


def make_calls_df(spark, *calls, first_call_id=1):
    rows = [
        (call_id, NOW, *call) for call_id, call in enumerate(calls, start=first_call_id)
    ]
    return spark.createDataFrame(rows, SCHEMAS["note_calls"])


@pytest.fixture
def stored(spark):
    return spark.createDataFrame(STORED_NOTES, SCHEMAS["notes"])


def test_payloads_are_parsed_strictly(spark):
    # The malformed payloads are synthetic.
    cases = [
        (make_payload(), [], "False"),
        (make_payload(completed=False), [], "False"),
        (make_payload(completed=True), [], "True"),
        (make_payload(completed="false"), [], "false"),
        (make_payload("   ", completed=""), [], ""),
        (make_payload("😀" * 50), [], "False"),
        (make_payload()[:-1] + ', "completed": null, "completed": "last"}', [], "last"),
        (make_payload("ab"), ["title"], None),
        (make_payload("x" * 51), ["title"], None),
        (make_payload(12345), ["title"], None),
        (make_payload(completed=None), ["completed"], None),
        (make_payload(completed="123456789"), ["completed"], None),
        (make_payload()[:-1] + ', "completed": {"a": 1, "a": 2}}', ["completed"], None),
        (
            '{"Title": "abc", "name": {"description": "abc"}}',
            ["title", "description"],
            None,
        ),
        *(
            (malformed, ["payload"], None)
            for malformed in (
                None,
                "",
                "null",
                "5",
                f"[{make_payload()}]",
                make_payload()[:-1],
            )
        ),
        *(
            (make_payload() + suffix, ["payload"], None)
            for suffix in (" x", make_payload(), f",{make_payload()}", ',{"seal": 1}]')
        ),
        *(
            (make_payload()[:-1] + suffix, ["payload"], None)
            for suffix in (",}", ', "x": NaN}', ", 'x': 1}")
        ),
    ]
    parsed_df = parse_payloads(
        make_calls_df(spark, *(("POST", None, payload) for payload, _, _ in cases))
    )
    assert [
        row[1:]
        for row in rows_of(parsed_df, "call_id", "payload", "errors", "completed")
    ] == cases


def test_formatted_timestamps_are_truncated_to_the_minute(spark):
    timestamps_df = spark.range(1).select(
        *(
            format_minute_timestamp(timestamp_literal(NOW), zone)
            for zone in ("UTC", "Africa/Nairobi")
        )
    )
    assert rows_of(timestamps_df) == [(FORMATTED_NOW, "2024-01-02 01:30")]


def test_late_calls_are_replayed_in_order_and_correct_later_results(
    spark, stored, tmp_path
):
    initial_calls_df = make_calls_df(
        spark,
        ("POST", None, make_payload("made")),
        ("DELETE", "3", None),
        ("PUT", "1", make_payload("new")),
        ("PUT", "9", "{"),
        ("PUT", "2", make_payload("void")),
        ("PUT", "4", make_payload("found")),
    )
    store = NoteStore(spark, str(tmp_path))
    store.create_if_missing(stored)
    store.apply(initial_calls_df)
    assert rows_of(store.notes(), "id", "title") == [(1, "new"), (2, "void")]

    reopened = NoteStore(spark, str(tmp_path))
    reopened.create_if_missing(stored)
    reopened.apply(
        initial_calls_df.union(
            make_calls_df(spark, ("POST", None, make_payload()), first_call_id=9)
        )
    )
    assert rows_of(reopened.notes(), "id", "title") == [
        (1, "new"),
        (2, "void"),
        (4, "abc"),
    ]

    reopened.apply(
        make_calls_df(
            spark,
            ("DELETE", "2", None),
            ("POST", None, make_payload("early")),
            first_call_id=-1,
        )
    )
    reopened.apply(initial_calls_df)
    assert rows_of(reopened.notes()) == [
        (1, "new", "text", "False", FORMATTED_NOW),
        (4, "found", "text", "False", FORMATTED_NOW),
        (5, "abc", "text", "False", FORMATTED_NOW),
    ]
    rejected = rows_of(
        reopened.rejected_calls(), "call_id", "outcome", "id_text", "payload"
    )
    assert rejected == [
        (4, "invalid", "9", "{"),
        (5, "not_found", "2", make_payload("void")),
    ]
