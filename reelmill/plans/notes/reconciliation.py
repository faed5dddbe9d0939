"""Reconcile a batch of API calls with the live service's writes since the notes snapshot.

These jobs do not connect to the service's database. They read its writes from the
``note_live_writes`` table, such as a change data capture (CDC) feed, and output the pending changes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.note_reconciliation import Reconciliation
from reelmill.session import run_concurrently
from reelmill.sources.files import write_table
from reelmill.sources.runs import start_run
from reelmill.sources.storage import (
    join_path,
    mark_finished,
    resolve_output_folder,
    scratch_scope,
)
from reelmill.sources.tables import read_table


def _load_reconciliation(spark: SparkSession, data_dir: str) -> Reconciliation:
    table_names = "notes", "note_calls", "note_live_writes"
    return Reconciliation(*(read_table(spark, data_dir, name) for name in table_names))


def reconcile_live_notes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the logged writes into the notes without losing the service's concurrent writes.

    Each run writes the merged ``notes``, the ``changes`` not yet applied to the service's table, the
    ``outcomes`` of the write calls, and both versions of any ``conflicts``. These tables replace the
    previous run's output atomically.
    """
    with scratch_scope(spark):
        reconciliation = _load_reconciliation(spark, data_dir)
        tables = {
            "notes": reconciliation.notes(),
            "changes": reconciliation.changes(),
            "outcomes": reconciliation.outcomes(),
            "conflicts": reconciliation.conflicts(),
        }
        run_dir = start_run(
            spark, resolve_output_folder(spark, output_dir, "reconcile_live_notes")
        )
        write_tasks = (
            partial(write_table, df, join_path(run_dir, name))
            for name, df in tables.items()
        )
        notes, *_ = run_concurrently(spark, *write_tasks)
    mark_finished(spark, run_dir)
    return notes


def preview_note_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a sync, returning the outcome and resulting note id of each write call."""
    return _load_reconciliation(spark, data_dir).outcomes()
