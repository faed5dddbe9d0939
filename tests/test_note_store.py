"""Test the note store's per-batch cost: replayed calls, shuffle volume and bucket pruning."""

from __future__ import annotations

import random

import pytest

from reelmill.operators.joins import MAX_IN_LIST_KEYS
from reelmill.operators.note_store import NoteStore
from reelmill.sources.tables import SCHEMAS, read_table
from tests.compare import get_physical_plan, rows_of, measure_shuffles
from tests.test_notes import NOW, STORED_NOTES, make_payload

pytestmark = pytest.mark.side_by_side


def make_calls_df(spark, *calls):
    rows = [(call_id, NOW, *rest) for call_id, *rest in calls]
    return spark.createDataFrame(rows, SCHEMAS["note_calls"]).coalesce(1)


def test_late_call_replays_only_affected_calls(spark, tmp_path):
    def apply_and_get_replayed_ids(*calls) -> list[int]:
        store.apply(make_calls_df(spark, *calls))
        journal = spark.read.parquet(
            str(tmp_path / "calls" / f"version={store.table.version}")
        )
        return [call_id for (call_id,) in rows_of(journal, "call_id")]

    store = NoteStore(spark, str(tmp_path))
    store.create_if_missing(spark.createDataFrame(STORED_NOTES, SCHEMAS["notes"]))
    initial_calls = [
        (10, "POST", None, make_payload("third")),
        (20, "PUT", "1", make_payload("last word")),
        (30, "PUT", "2", make_payload("doomed")),
        (40, "POST", "2", make_payload("fourth")),
        (50, "DELETE", "3", None),
        (60, "PUT", "4", make_payload("renamed")),
    ]
    assert apply_and_get_replayed_ids(*initial_calls) == [10, 20, 30, 40, 50, 60]

    reads = [(5, "GET", "3", None), (15, "GET", "3", None), (55, "GET", "3", None)]
    writes = [
        (6, "POST", None, "{"),
        (16, "PUT", "1", make_payload("outdated")),
        (17, "PUT", "3", make_payload("in vain")),
    ]
    assert apply_and_get_replayed_ids(*reads, *writes, initial_calls[0]) == [
        5,
        6,
        15,
        16,
        17,
        55,
    ]
    assert apply_and_get_replayed_ids((25, "DELETE", "2", None)) == [25, 30]
    assert rows_of(store.notes(), "id", "title") == [(1, "last word"), (4, "renamed")]

    assert apply_and_get_replayed_ids(
        (35, "POST", None, make_payload("squeezed in"))
    ) == [35, 40, 60]
    assert rows_of(store.notes(), "id", "title") == [
        (1, "last word"),
        (4, "renamed"),
        (5, "fourth"),
    ]
    assert rows_of(store.rejected_calls(), "call_id") == [(5,), (6,), (30,), (55,)]


@pytest.fixture(scope="module")
def large_store(strained, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("notes"))
    column_exprs = (
        f"'{name}' AS {name}"
        for name in ("title", "description", "completed", "created_date")
    )
    NoteStore(strained, store_dir).create_if_missing(
        strained.range(1, 200_001).selectExpr("id", *column_exprs)
    )
    changes = make_calls_df(
        strained, (1, "DELETE", "30", None), (2, "PUT", "60", make_payload("changed"))
    )
    NoteStore(strained, store_dir).apply(changes)
    return NoteStore(strained, store_dir)


def test_lookup_of_many_scattered_ids_does_not_shuffle_notes_table(
    strained, large_store
):
    ids = strained.range(30, 200_000, 30)
    notes = large_store.notes(ids)
    assert notes.count() == ids.count() - 1 > MAX_IN_LIST_KEYS
    assert measure_shuffles(notes).rows == ids.count()
    assert measure_shuffles(large_store.notes().filter("title = 'changed'")).rows == 0


def test_point_lookup_reads_one_bucket(strained, large_store):
    assert "SelectedBucketsCount: 1 out of" in get_physical_plan(
        large_store.notes(strained.range(60, 61))
    )
    reads = make_calls_df(
        strained,
        *((i, "GET", raw_id, None) for i, raw_id in enumerate(["60", "30", "x", "7"])),
    )
    responses = [
        row[1:]
        for row in rows_of(large_store.lookup(reads), "call_id", "outcome", "title")
    ]
    assert responses == [
        ("ok", "changed"),
        ("not_found", None),
        ("invalid", None),
        ("ok", "title"),
    ]
