"""Streaming jobs that update the notes table from the API call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from reelmill.operators.note_calls import NOTE_FIELDS, is_method, filter_valid_changes
from reelmill.operators.note_store import NoteStore
from reelmill.sources.bucketed import KeyedTable
from reelmill.sources.tables import SCHEMAS
from reelmill.streaming.base import TableStream


class NoteChanges(TableStream):
    """Applies inserts, updates and deletes from a log that may arrive out of order (see ``NoteStore``)."""

    def __init__(self, spark: SparkSession, folder: str, notes: DataFrame) -> None:
        super().__init__(spark, folder)
        self.store = NoteStore(spark, folder)
        self.store.create_if_missing(notes)
        self.table = self.store.table

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.apply(batch_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.store.notes()


class NoteMerge(TableStream):
    """Applies updates and deletes to existing notes from a log that may arrive out of order.

    The update with the highest ``call_id`` wins, and a delete leaves a tombstone that no update
    can clear. Both rules are order-independent and idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, notes: DataFrame) -> None:
        super().__init__(spark, folder)
        schema = (
            f"{SCHEMAS['notes']}, last_call_id bigint, stored boolean, deleted boolean"
        )
        self.table = KeyedTable(spark, self.path("notes"), schema, self._per_note, "id")
        if self.table.version == 0:
            metadata_columns = {
                "last_call_id": lit(None),
                "stored": lit(True),
                "deleted": lit(False),
            }
            self.table.replace(notes.withColumns(metadata_columns))

    @staticmethod
    def _per_note(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("id")
            .agg(
                F.max(struct("last_call_id", *NOTE_FIELDS)).alias("last"),
                bool_or("stored").alias("stored"),
                bool_or("deleted").alias("deleted"),
            )
            .select("id", "last.*", "stored", "deleted")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "last_call_id": col("call_id"),
            "stored": lit(False),
            "deleted": is_method("DELETE"),
        }
        self.table.upsert(
            filter_valid_changes(batch_df).withColumns(metadata_columns),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        active_df = self.table.read().filter(col("stored") & ~col("deleted"))
        return active_df.select("id", *NOTE_FIELDS, "last_call_id")
