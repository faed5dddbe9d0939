"""Versioned prediction tables, sorted by user for efficient point lookups."""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit, when

from reelmill.functions.clock import to_micros
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import with_running_total
from reelmill.operators.predictions import get_distinct_users
from reelmill.operators.rating_files import with_row_ids
from reelmill.sources import storage
from reelmill.sources.files import read_predictions, write_table
from reelmill.sources.runs import finished_runs, start_run

_SCHEMA = (
    "pos bigint, user_id bigint, movie_id bigint, rating float, rated_at int, prediction float, "
    "place bigint, is_answer boolean, list_pos bigint"
)
_METADATA_FILE = "publication.json"


class Publication(NamedTuple):
    """A full snapshot of predictions, numbered from 1. ``effective_from``, if set, is in microseconds."""

    folder: str
    number: int
    n_users: int
    effective_from: int | None


class PredictionStore:
    """A versioned store in which each publication holds one row per input row with a non-null user ID.

    Every read resolves the latest committed publication, so an open store sees commits from other writers.
    The returned DataFrame is pinned to that publication, and uncommitted publications are never visible.

    ``pos`` is the row's position among all input rows, ``place`` its 1-based rank within the user, and
    ``list_pos`` the user's position in order of first appearance. ``is_answer`` marks a user's top-ranked
    row if it has a prediction.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark, self._folder = spark, base_dir

    def load(self, csv_path: str, effective_from: datetime | None = None) -> None:
        """Publish the CSV part files at ``csv_path`` in file name order. Fails on an invalid header."""
        with storage.scratch_scope(self._spark):
            predictions = with_row_ids(
                read_predictions(self._spark, csv_path, file_order=True)
            )
            self.publish(predictions, effective_from)

    def publish(
        self, predictions: DataFrame, effective_from: datetime | None = None
    ) -> None:
        """Commit the predictions as the next publication, using ``row_id`` as the input order.

        Requests logged before ``effective_from`` are still served from earlier publications.
        """
        valid_rows = predictions.dropna(subset="user_id")
        is_scored = col("prediction").isNotNull() & ~isnan("prediction")
        order = {
            "unscored": ~is_scored,
            "lowness": when(is_scored, 0 - col("prediction")),
        }
        with storage.scratch_scope(self._spark):
            ranked = with_running_total(
                valid_rows.withColumns(order), [*order, "row_id"], lit(1), ["user_id"]
            )
            users = get_distinct_users(valid_rows).select(
                "user_id", col("pos").alias("list_pos")
            )
            rows = lookup_join(ranked, users, "user_id", spread_by=["row_id"]).select(
                col("row_id").alias("pos"),
                *("user_id", "movie_id", "rating", "rated_at", "prediction"),
                (col("total_before") + 1).alias("place"),
                ((col("total_before") == 0) & is_scored).alias("is_answer"),
                "list_pos",
            )
            # Materialize first: range partitioning samples its input, which would compute the rows twice.
            sorted_rows = storage.materialize(rows).orderBy("user_id", "place")
            run_dir = start_run(self._spark, self._folder)
            stored = write_table(sorted_rows, storage.join_path(run_dir, "rows"))
        n_users = write_table(
            stored.filter("place = 1"), storage.join_path(run_dir, "first_places")
        ).count()
        version = 1 + next((previous.number for previous in self.publications()), 0)
        metadata = {
            "number": version,
            "n_users": n_users,
            "effective_from": effective_from and to_micros(effective_from),
        }
        storage.write_text(
            self._spark,
            storage.join_path(run_dir, _METADATA_FILE),
            json.dumps(metadata),
        )
        storage.mark_finished(self._spark, run_dir)

    def publications(self) -> Iterator[Publication]:
        """Yield the currently committed publications, latest first."""
        for run in finished_runs(self._spark, self._folder):
            yield Publication(
                run,
                **json.loads(
                    storage.read_text(
                        self._spark, storage.join_path(run, _METADATA_FILE)
                    )
                ),
            )

    def rows(self) -> DataFrame:
        """Return all rows of the latest publication."""
        return self._read("rows")

    def first_places(self, publication: Publication | None = None) -> DataFrame:
        """Return each user's top-ranked row in a publication, by default the latest."""
        return self._read("first_places", publication)

    def user_list(self) -> DataFrame:
        """Return ``(list_pos, user_id)`` for each user."""
        return self.first_places().select("list_pos", "user_id")

    def of_user(self, user_id: int) -> DataFrame:
        """Return one user's rows. Parquet statistics let the scan skip nearly all other data."""
        return self.rows().filter(col("user_id") == user_id)

    def best_of(self, user_id: int) -> DataFrame:
        """Return the user's top prediction, or an empty DataFrame if there is none."""
        return self.first_places().filter(
            (col("user_id") == user_id) & col("is_answer")
        )

    def _read(self, table: str, publication: Publication | None = None) -> DataFrame:
        publication = publication or next(self.publications(), None)
        paths = [storage.join_path(publication.folder, table)] if publication else []
        return self._spark.read.schema(_SCHEMA).parquet(*paths)
