"""Maintain a replica of the service's notes table from batches of logged calls that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, max_by, struct, when

from reelmill.operators.joins import build_pushdown_filter, lookup_join
from reelmill.operators.note_calls import NOTE_FIELDS, OK, is_method, validate_keys
from reelmill.operators.note_replay import check_calls, creates_note, replay_checked
from reelmill.operators.notes import highest_id, lookup_records
from reelmill.sources import storage
from reelmill.sources.bucketed import KeyedTable
from reelmill.sources.files import write_table
from reelmill.sources.tables import SCHEMAS
from reelmill.sources.versioned import VersionedTable

_ROW_SCHEMA = f"{SCHEMAS['notes']}, born bigint, call_id bigint, deleted boolean"
_LOG_SCHEMA = (
    f"{SCHEMAS['note_calls']}, {SCHEMAS['notes']}, fault string, landing bigint"
)
_OUTCOME_SCHEMA = (
    "call_id bigint, outcome string, reason string, id_text string, payload string"
)


def _resolve_write_conflicts(rows: DataFrame) -> DataFrame:
    """For each id, keep the first delete, or else the latest write, of the note that currently owns the id.

    A late create can only reassign an id to a note created earlier, so the lowest ``born`` owns the id.
    """
    call_priority = when(col("deleted"), bitwise_not("call_id")).otherwise(
        col("call_id")
    )
    precedence = struct(bitwise_not("born"), "deleted", call_priority)
    winning_row = max_by(struct(*NOTE_FIELDS, "born", "call_id", "deleted"), precedence)
    return (
        rows.groupBy("id").agg(winning_row.alias("deciding")).select("id", "deciding.*")
    )


class NoteStore:
    """Stores notes under ``<folder>/notes``, the call log under ``log``, and call outcomes under ``calls``.

    Calls take effect in ``call_id`` order, regardless of when they arrive. Each note records the calls that
    created and deleted it, so a late call can be resolved without reading other calls. Previously applied
    calls are replayed only if their outcome can change:

    * A late delete replays the subsequent calls that reference its note.
    * A late create shifts the ids of later notes, so it replays their creates and the calls that reference them.

    Notes are bucketed by id, so a batch reads the notes it references without shuffling the table.
    The highest assigned id and the last applied log version (``landing``) are committed atomically with
    the notes. As a result, deleted ids are never reused and applying calls is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._journal = storage.join_path(folder, "calls")
        self._log = VersionedTable(
            spark, storage.join_path(folder, "log"), _LOG_SCHEMA, sorted_by="call_id"
        )
        self.table = KeyedTable(
            spark,
            storage.join_path(folder, "notes"),
            _ROW_SCHEMA,
            _resolve_write_conflicts,
            "id",
        )

    def create_if_missing(self, notes: DataFrame) -> None:
        """Initialize the table with the given notes, unless it already exists."""
        if self.table.version == 0:
            null_call_id = lit(None).cast("bigint")
            initial_rows = notes.withColumns(
                {"born": null_call_id, "call_id": null_call_id, "deleted": lit(False)}
            )
            self.table.replace(initial_rows, last_id=highest_id(notes), landing=0)

    def notes(self, ids: DataFrame | None = None) -> DataFrame:
        """Return the current, non-deleted notes, optionally filtered to the given ``id`` values."""
        rows = self.table.read() if ids is None else self._rows_of(ids)
        return rows.filter(~col("deleted")).select("id", *NOTE_FIELDS)

    def lookup(self, calls: DataFrame) -> DataFrame:
        """Resolve the GET-by-id calls against the current notes."""
        return lookup_records(
            self.notes(validate_keys(calls.filter(is_method("GET")))), calls
        )

    def calls(self) -> DataFrame:
        """Return the latest ``outcome`` of every call, with the ``reason`` and raw text of rejected calls."""
        paths = [self._journal] if storage.exists(self._spark, self._journal) else []
        outcomes = self._spark.read.schema(
            f"{_OUTCOME_SCHEMA}, version bigint"
        ).parquet(*paths)
        # An interrupted run may have written outcomes for a version that it never committed.
        committed = outcomes.filter(col("version") <= self.table.version)
        latest = max_by(struct(*outcomes.drop("version").columns), "version")
        return (
            committed.groupBy("call_id").agg(latest.alias("latest")).select("latest.*")
        )

    def rejected_calls(self) -> DataFrame:
        """Return the calls that had no effect because they were invalid or their note was not found."""
        return self.calls().filter(col("outcome") != OK)

    def apply(self, calls: DataFrame, **properties: int) -> None:
        """Ingest the calls and commit the notes resulting from all calls so far as a single version."""
        self._land(calls)
        checkpoint = self.table.properties["landing"]
        last_id = self.table.properties["last_id"]
        batch = self._log.read(where=col("landing") > checkpoint)
        if checkpoint:
            affected, last_id = _find_affected_calls(
                batch, self._log.read(where=col("landing") <= checkpoint), last_id
            )
            batch = storage.materialize(batch.unionByName(affected))
        note_rows = (
            self._rows_of(batch.filter(col("id") <= last_id))
            if checkpoint
            else self.table.read()
        )
        lifetimes = note_rows.select(
            "id", "born", when(col("deleted"), col("call_id")).alias("died")
        )

        outcomes, last_id = replay_checked(lifetimes, last_id, batch)
        saved_outcomes = write_table(
            outcomes,
            storage.join_path(self._journal, f"version={self.table.version + 1}"),
        )
        successful_writes = saved_outcomes.filter(
            (col("outcome") == OK) & ~is_method("GET")
        )
        changes = successful_writes.withColumns(
            {"id": col("note_id"), "deleted": is_method("DELETE")}
        )
        self.table.upsert(
            changes, last_id=last_id, landing=self._log.version, **properties
        )

    def _land(self, calls: DataFrame) -> None:
        """Parse the calls that are not yet in the log and add them to it."""
        if self._log.version:
            call_ids = storage.materialize(calls.select("call_id").distinct())
            calls = calls.join(
                self._log.read(call_ids, build_pushdown_filter(call_ids)),
                "call_id",
                "left_anti",
            )
        self._log.upsert(
            check_calls(calls).withColumn("landing", lit(self._log.version + 1))
        )

    def _rows_of(self, df: DataFrame) -> DataFrame:
        ids = storage.materialize(df.select("id").dropna().distinct())
        return self.table.read(ids, build_pushdown_filter(ids))


def _find_affected_calls(
    new_calls: DataFrame, applied_calls: DataFrame, last_id: int
) -> tuple[DataFrame, int]:
    """Return the applied calls whose outcome the new calls may change, and the highest id that does not shift."""
    call_id = col("call_id")
    is_delete = is_method("DELETE") & col("fault").isNull()
    min_call_ids = (
        F.min(when(condition, call_id)) for condition in (creates_note(), is_delete)
    )
    first_create, first_delete = new_calls.agg(*min_call_ids).first()
    after_create = applied_calls.filter(call_id > lit(first_create))
    last_id -= after_create.filter(creates_note()).count()
    shifted = after_create.filter(
        creates_note() | (col("fault").isNull() & (col("id") > last_id))
    )

    deletions = (
        new_calls.filter(is_delete & (col("id") <= last_id))
        .groupBy("id")
        .agg(F.min(call_id).alias("died"))
    )
    after_delete = applied_calls.filter(
        (call_id > lit(first_delete)) & col("fault").isNull() & ~creates_note()
    )
    orphaned = lookup_join(after_delete, deletions, "id", spread_by=["call_id"]).filter(
        call_id > col("died")
    )
    return shifted.unionByName(orphaned.drop("died")), last_id
