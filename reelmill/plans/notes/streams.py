"""Streaming jobs that update the notes table as API calls arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.sources.storage import resolve_output_folder
from reelmill.sources.tables import read_table, stream_table
from reelmill.streaming.notes import NoteChanges, NoteMerge


def notes_change_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the notes from an unordered API call log, keeping ids stable across restarts."""
    folder = resolve_output_folder(spark, output_dir, "notes_change_stream")
    changes = NoteChanges(spark, folder, read_table(spark, data_dir, "notes"))
    return changes.run(
        stream_table(spark, data_dir, "note_calls", files_per_batch), follow
    )


def stream_note_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge updates and deletes into the stored notes, handling late, duplicate and out-of-order events."""
    folder = resolve_output_folder(spark, output_dir, "stream_note_merge")
    merge = NoteMerge(spark, folder, read_table(spark, data_dir, "notes"))
    return merge.run(
        stream_table(spark, data_dir, "note_calls", files_per_batch), follow
    )
