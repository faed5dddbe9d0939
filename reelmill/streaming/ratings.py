"""Streaming jobs for incoming archives and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sha2,
    sqrt,
    try_divide,
    when,
)

from reelmill.functions.clock import format_month
from reelmill.functions.ratings import prediction_error, is_valid_rating
from reelmill.operators.factorization import FactorModel, score_pairs
from reelmill.operators.rating_files import count_rating_lines, extract_rating_lines
from reelmill.operators.rating_reports import get_latest_ratings
from reelmill.sources.archives import UNREADABLE_MEMBER_NO, unpack_archives
from reelmill.sources.storage import materialize
from reelmill.sources.tables import SCHEMAS
from reelmill.sources.versioned import VersionedTable
from reelmill.streaming.base import TableStream, make_sum_merge


class ArchiveIngest(TableStream):
    """Deduplicates archives by hash, appends their rating lines to ``lines``, and maintains an ingestion ledger."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        schema = "sha256 string, first_archive_id bigint, n_deliveries bigint, outcome string, n_lines bigint"
        self.table = VersionedTable(
            spark, self.path("ledger"), schema, self._per_download
        )

    @staticmethod
    def _per_download(entries_df: DataFrame) -> DataFrame:
        # Only the ingested copy of an archive has an outcome and a line count.
        return entries_df.groupBy("sha256").agg(
            F.min("first_archive_id").alias("first_archive_id"),
            F.sum("n_deliveries").alias("n_deliveries"),
            F.max("outcome").alias("outcome"),
            F.max("n_lines").alias("n_lines"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate on the content hash alone to avoid shuffling the archive bytes.
        content_hash = sha2(coalesce("zip_bytes", lit(b"")), 256)
        batch_hashes_df = materialize(
            batch_df.groupBy(content_hash.alias("sha256")).agg(
                F.min("archive_id").alias("archive_id"),
                count("*").alias("n_deliveries"),
            )
        )
        existing_df = self.table.read(batch_hashes_df.select("sha256")).select(
            "sha256", lit(False).alias("is_new")
        )
        archives_df = batch_hashes_df.join(existing_df, "sha256", "left").fillna(
            {"is_new": True}
        )
        new_ids_df = archives_df.filter("is_new").select("archive_id")
        chunks_df = materialize(
            unpack_archives(batch_df.join(new_ids_df, "archive_id", "left_semi"))
        )
        self.append("lines", extract_rating_lines(chunks_df), batch_id)

        line_counts_df = (
            count_rating_lines(chunks_df)
            .groupBy("archive_id")
            .agg(F.sum("n_lines").alias("n_lines"))
        )
        unreadable_df = chunks_df.filter(
            col("member_no") == UNREADABLE_MEMBER_NO
        ).select("archive_id", "member_no")
        outcome = (
            when(col("member_no").isNotNull(), "unreadable")
            .when(col("n_lines") == 0, "no_ratings")
            .otherwise("loaded")
        )
        entries_df = (
            archives_df.join(line_counts_df, "archive_id", "left")
            .join(unreadable_df, "archive_id", "left")
            .fillna({"n_lines": 0})
            .withColumn("outcome", when(col("is_new"), outcome))
            .withColumnRenamed("archive_id", "first_archive_id")
        )
        self.table.upsert(entries_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class CurrentRatings(TableStream):
    """Maintains the latest rating per user and movie. Invalid rows are appended to ``invalid``."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir)
        schema = f"{SCHEMAS['ratings']}, n_rows bigint"
        self.table = VersionedTable(
            spark,
            self.path("current"),
            schema,
            lambda df: get_latest_ratings(df, n_rows=F.sum("n_rows")),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append("invalid", batch_df.filter(~is_valid_rating()), batch_id)
        self.table.upsert(
            batch_df.filter(is_valid_rating()).withColumn("n_rows", lit(1)),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        """Return each movie's count and mean of current ratings, and its count of superseded ratings."""
        return (
            self.table.read()
            .groupBy("movie_id")
            .agg(
                count("*").alias("n_users"),
                avg("rating").alias("mean_rating"),
                F.sum(col("n_rows") - 1).alias("n_replaced"),
            )
        )


class ModelErrorMetrics(TableStream):
    """Tracks a model's RMSE and cold-start rate on incoming ratings, by rating month."""

    def __init__(self, spark: SparkSession, base_dir: str, model: FactorModel) -> None:
        super().__init__(spark, base_dir)
        self._model = model
        schema = "rated_month string, n_ratings bigint, n_scored bigint, squared_error double"
        merge_fn = make_sum_merge(
            ["rated_month"], ["n_ratings", "n_scored", "squared_error"]
        )
        self.table = VersionedTable(spark, self.path("months"), schema, merge_fn)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter(is_valid_rating() & col("rated_at").isNotNull())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = score_pairs(
            self._model, batch_df, data_type="double", keep_cold=True
        ).select(
            format_month("rated_at").alias("rated_month"),
            lit(1).alias("n_ratings"),
            col("prediction").isNotNull().cast("int").alias("n_scored"),
            F.pow(prediction_error(), 2).alias("squared_error"),
        )
        self.table.upsert(increments_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        n_ratings = col("n_ratings")
        n_scored = col("n_scored")
        return self.table.read().select(
            "rated_month",
            n_ratings,
            n_scored,
            ((n_ratings - n_scored) / n_ratings).alias("cold_share"),
            sqrt(try_divide("squared_error", n_scored)).alias("rmse"),
        )
