"""Test reconciling a batch of API calls with the service's live writes. All notes and calls are synthetic."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from reelmill.plans.notes.reconciliation import reconcile_live_notes
from reelmill.sources.runs import latest_finished_run
from reelmill.sources.tables import SCHEMAS, read_table
from tests.compare import rows_of
from tests.test_notes import FORMATTED_NOW, make_payload

pytestmark = pytest.mark.side_by_side

TOMBSTONE = (True, None, None, None, None)


def fields(title: str) -> tuple:
    return title, "text", "False", FORMATTED_NOW


NOTES = [(note_id, *fields(f"note {note_id}")) for note_id in range(1, 9)]
LIVE_WRITES = [
    (2, False, *fields("edited")),
    (3, *TOMBSTONE),
    (4, *TOMBSTONE),
    (5, False, *fields("edited")),
    (6, False, *fields("agreed")),
    (7, False, *fields("note 7")),
    (9, False, *fields("added")),
    (10, *TOMBSTONE),
]
# Each call is followed by its expected outcome and resolved note ID.
CALLS = [
    ("PUT", "1", make_payload("lost"), "superseded", 1),
    ("PUT", "1", make_payload("won"), "applied", 1),
    ("PUT", "1", make_payload("x"), "invalid", None),
    ("PUT", "2", make_payload("outdated"), "conflict", 2),
    ("PUT", "3", make_payload("revived"), "conflict", 3),
    ("DELETE", "4", None, "applied", 4),
    ("DELETE", "5", None, "conflict", 5),
    ("PUT", "6", make_payload("agreed"), "applied", 6),
    ("DELETE", "7", None, "applied", 7),
    ("DELETE", "9", None, "not_found", 9),
    ("POST", None, make_payload("first"), "superseded", 11),
    ("POST", None, make_payload("second"), "superseded", 12),
    ("POST", None, make_payload("third"), "applied", 13),
    ("PUT", "9", make_payload("renamed"), "applied", 11),
    ("DELETE", "10", None, "applied", 12),
]
EXPECTED_MERGED_NOTES = [
    (1, "won", "batch"),
    (2, "edited", "service"),
    (5, "edited", "service"),
    (6, "agreed", "service"),
    (8, "note 8", None),
    (9, "added", "service"),
    (11, "renamed", "batch"),
    (13, "third", "batch"),
]


def test_applying_changes_to_live_table_reproduces_merged_table(
    spark, sample_dir, tmp_path
):
    merged = reconcile_live_notes(spark, sample_dir, str(tmp_path))
    changes, outcomes, conflicts = (
        spark.read.parquet(f"{latest_finished_run(spark, str(tmp_path))}/{name}")
        for name in ("changes", "outcomes", "conflicts")
    )
    notes_by_id = {
        note[0]: note for note in rows_of(read_table(spark, sample_dir, "notes"))
    }
    writes = rows_of(read_table(spark, sample_dir, "note_live_writes")) + rows_of(
        changes
    )
    assert len({write[0] for write in writes}) == len(writes)
    for note_id, is_deleted, *content in writes:
        notes_by_id[note_id] = None if is_deleted else (note_id, *content)
    assert rows_of(merged.drop("written_by")) == sorted(
        filter(None, notes_by_id.values())
    )
    assert Counter(rows_of(outcomes, "outcome"))[("conflict",)] == conflicts.count() > 0
