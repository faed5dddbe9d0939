"""Profile and validate the ratings before training, and maintain the current ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from reelmill.functions.ratings import is_valid_rating
from reelmill.operators import graphs, rating_reports
from reelmill.operators.splits import TRAIN_FRACTION, split_train_test
from reelmill.sources.files import write_table
from reelmill.sources.storage import join_path, resolve_output_folder
from reelmill.sources.tables import SCHEMAS, read_table, stream_table
from reelmill.sources.versioned import VersionedTable
from reelmill.streaming.ratings import CurrentRatings


def _read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings").filter(is_valid_rating())


def ratings_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count data quality failures by type, and write the failing rows to ``faulty_ratings``."""
    folder = resolve_output_folder(spark, output_dir, "ratings_quality_report")
    ratings = read_table(spark, data_dir, "ratings")
    failures = rating_reports.find_quality_failures(
        ratings, read_table(spark, data_dir, "movies")
    )
    report = rating_reports.count_quality_failures(
        write_table(failures, join_path(folder, "faulty_ratings"))
    )
    return report.withColumn("n_total", ratings.agg(count("*")).scalar())


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each movie's valid ratings: count, distinct users, average and spread."""
    return rating_reports.compute_movie_stats(
        _read_valid_ratings(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's valid ratings to identify accounts active enough to skew a model."""
    return rating_reports.build_user_profiles(_read_valid_ratings(spark, data_dir))


def approx_active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts in the valid ratings per month, per year and overall."""
    return rating_reports.estimate_active_raters(_read_valid_ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-movie graph. No data supports predictions across them."""
    return graphs.find_connected_components(_read_valid_ratings(spark, data_dir))


def rating_support_core(
    spark: SparkSession, data_dir: str, *, least_links: int = 5
) -> DataFrame:
    """Compute the k-core: users and movies with at least ``least_links`` ratings each within the core."""
    return graphs.compute_k_core(_read_valid_ratings(spark, data_dir), least_links)


def open_current_ratings_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table holding the latest rating for each user-movie pair.

    ``first_delivery`` is the batch that inserted the pair, and ``delivery`` is the current row's batch.
    """
    return VersionedTable(
        spark,
        path,
        f"{SCHEMAS['ratings']}, delivery int, first_delivery int",
        lambda df: rating_reports.get_latest_ratings(
            df, "delivery", first_delivery=F.min("first_delivery")
        ),
    )


def upsert_delivery(table: VersionedTable, ratings: DataFrame, batch_id: int) -> None:
    """Upsert the valid ratings from a numbered batch. The operation is idempotent."""
    batch_cols = dict.fromkeys(("delivery", "first_delivery"), lit(batch_id))
    table.upsert(ratings.filter(is_valid_rating()).withColumns(batch_cols))


def merge_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    earlier_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Build ``current_ratings`` from an initial batch of ratings, then upsert the rest as a second batch.

    ``merge_result`` indicates whether the second batch inserted a pair, updated it or left it unchanged.
    """
    folder = resolve_output_folder(spark, output_dir, "merge_latest_ratings")
    table = open_current_ratings_table(spark, join_path(folder, "current_ratings"))
    initial, incremental = split_train_test(
        read_table(spark, data_dir, "ratings"), train_share=earlier_share
    )
    upsert_delivery(table, initial, 1)
    upsert_delivery(table, incremental, 2)
    merge_result = (
        when(col("first_delivery") == 2, "inserted")
        .when(col("delivery") == 2, "updated")
        .otherwise("kept")
    )
    return table.read().select(
        "user_id",
        "movie_id",
        "row_id",
        "rating",
        "rated_at",
        merge_result.alias("merge_result"),
    )


def stream_rating_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest rating per user-movie pair as ratings arrive, and return per-movie means."""
    current_ratings = CurrentRatings(
        spark, resolve_output_folder(spark, output_dir, "stream_rating_upserts")
    )
    return current_ratings.run(
        stream_table(spark, data_dir, "ratings", files_per_batch), follow
    )
