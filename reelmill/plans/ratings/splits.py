"""Split the ratings into train and test sets, and report how much of each test set a model can score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.ratings import is_valid_rating
from reelmill.operators import splits
from reelmill.operators.rating_files import RATING_FIELDS
from reelmill.operators.splits import (
    ORDER_BY_ROW,
    ORDER_BY_TIME,
    ORDER_BY_USER,
    TRAIN_FRACTION,
)
from reelmill.sources.tables import read_table


def positional_split(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Split the ratings by file position. By default, the first 80 percent form the training set."""
    split_df = splits.positional_split(
        read_table(spark, data_dir, "ratings"), ORDER_BY_ROW, train_share
    )
    return split_df.select("row_id", "pos", "split", *RATING_FIELDS)


def time_ordered_split(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Split the ratings chronologically, so that a model is tested on later data than it was trained on."""
    split_df = splits.positional_split(
        read_table(spark, data_dir, "ratings"), ORDER_BY_TIME, train_share
    )
    return split_df.select("row_id", "pos", "split", *RATING_FIELDS)


def per_user_split(spark: SparkSession, data_dir: str, *, one_in: int = 5) -> DataFrame:
    """Hold out the latest fifth of each user's valid ratings, so every test user is in the training set."""
    ratings = read_table(spark, data_dir, "ratings").filter(is_valid_rating())
    return splits.per_user_split(ratings, one_in).select(
        "row_id", "user_pos", "split", *RATING_FIELDS
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 42,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Split the valid ratings randomly but reproducibly, with no user-movie pair in both sets."""
    ratings = read_table(spark, data_dir, "ratings").filter(is_valid_rating())
    return splits.random_split(ratings.drop("rated_at"), seed, train_share)


def drop_cold_start(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Return the scorable test ratings, whose user and movie both appear in the training set."""
    return splits.drop_cold_start(
        *splits.split_train_test(
            read_table(spark, data_dir, "ratings"), ORDER_BY_ROW, train_share
        )
    )


def split_coverage_report(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Compare the number of scorable test ratings when splitting by file, user or time order."""
    sort_orders = {"file": ORDER_BY_ROW, "user": ORDER_BY_USER, "time": ORDER_BY_TIME}
    return splits.compute_split_coverage(
        read_table(spark, data_dir, "ratings"), sort_orders, train_share
    )
