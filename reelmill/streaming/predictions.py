"""Serve prediction requests while new predictions are being published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, unix_micros, when

from reelmill.operators.joins import lookup_join
from reelmill.operators.prediction_store import PredictionStore, Publication
from reelmill.operators.predictions import LISTING_PATH, extract_requested_user_id
from reelmill.sources.hourly import BatchLog
from reelmill.sources.storage import materialize
from reelmill.sources.versioned import VersionedTable
from reelmill.streaming.base import make_sum_merge
from reelmill.streaming.monitoring import RequestStream

_BEST_PREDICTION_COLUMNS = ("movie_id", "rating", "prediction")
_RESPONSE_SCHEMA = (
    "request_id bigint, publication int, outcome string, user_id bigint, movie_id bigint, rating float, "
    "prediction float, n_users bigint, logged_at timestamp"
)


class PredictionService(RequestStream):
    """Writes one response to ``answers`` per request for the user list or a user's top prediction.

    Every batch checks for completed publications, so new ones are served without a restart. Each request
    uses the latest publication in effect when it was logged, falling back to the earliest. The ``served``
    table counts outcomes per publication.
    """

    columns = ("logged_at", "user_id")

    def __init__(
        self, spark: SparkSession, folder: str, store: PredictionStore
    ) -> None:
        super().__init__(spark, folder)
        self._store = store
        self._answers = BatchLog(
            spark, self.path("answers"), _RESPONSE_SCHEMA, "logged_at"
        )
        self.table = VersionedTable(
            spark, self.path("served"), "publication int, outcome string, n bigint"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        requests_df = stream_df.filter(
            (col("http_method") == "GET") & col("url_path").startswith(LISTING_PATH)
        )
        is_valid_path = (col("url_path") == LISTING_PATH) | isnotnull("user_id")
        return requests_df.withColumn("user_id", extract_requested_user_id()).filter(
            is_valid_path
        )

    def add(self, requests_df: DataFrame, batch_id: int) -> None:
        responses_df = materialize(
            reduce(DataFrame.union, self._by_publication(requests_df))
        )
        self._answers.add(responses_df, batch_id)
        outcomes_df = self.table.read().union(
            responses_df.select("publication", "outcome", lit(1))
        )
        self.table.replace(
            make_sum_merge(["publication", "outcome"], ["n"])(outcomes_df),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        n_batches = self.table.properties.get("batch_id", -1) + 1
        return self._answers.read(self._answers.hours(), n_batches).drop("logged_at")

    def _by_publication(self, requests_df: DataFrame) -> list[DataFrame]:
        """Return one response DataFrame per publication, going back only as far as the oldest request."""
        publications = self._store.publications()
        response_dfs = []
        if (current := next(publications, None)) is None:
            raise FileNotFoundError("No predictions have been published yet")
        logged_at = unix_micros("logged_at")
        min_logged_at = requests_df.agg(F.min(logged_at)).first()[0]
        while (
            None not in (min_logged_at, start := current.effective_from)
            and min_logged_at < start
        ):
            if (previous := next(publications, None)) is None:
                break
            response_dfs.append(
                self._answered(requests_df.filter(logged_at >= start), current)
            )
            requests_df = requests_df.filter(logged_at < start)
            current = previous
        return [*response_dfs, self._answered(requests_df, current)]

    def _answered(self, requests_df: DataFrame, publication: Publication) -> DataFrame:
        best_df = (
            self._store.first_places(publication)
            .filter("is_answer")
            .select("user_id", *_BEST_PREDICTION_COLUMNS)
        )
        is_listing = isnull("user_id")
        outcome = (
            when(is_listing, "list")
            .when(isnull("prediction"), "not_found")
            .otherwise("ok")
        )
        return lookup_join(
            requests_df, best_df, "user_id", "left", spread_by=["request_id"]
        ).select(
            "request_id",
            lit(publication.number).alias("publication"),
            outcome.alias("outcome"),
            "user_id",
            *_BEST_PREDICTION_COLUMNS,
            when(is_listing, publication.n_users).cast("long").alias("n_users"),
            "logged_at",
        )
