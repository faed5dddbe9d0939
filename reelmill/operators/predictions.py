"""Prediction service queries over the table of scored holdout ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnan,
    lit,
    max_by,
    regexp_extract,
    struct,
    when,
)

from reelmill.functions.ratings import max_by_ordering
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import number_rows
from reelmill.operators.requests import deduplicate_requests

LISTING_PATH = "/predictions/"

_PREDICTION_PATH_PATTERN = r"\A/predictions/([^/]+)/?\z"
_USER_ID_PATTERN = r"\A-?[0-9]{1,18}\z"


def get_user_predictions(predictions: DataFrame, user_id: int | None) -> DataFrame:
    """Return all rows for a user, or an empty DataFrame if the user is unknown."""
    return predictions.filter(col("user_id") == lit(user_id))


def find_most_active_user(predictions: DataFrame) -> int | None:
    """Return the ID of the user with the most rows, breaking ties by lowest ID."""
    counts = predictions.filter(col("user_id").isNotNull()).groupBy("user_id").count()
    top_user = counts.orderBy(desc("count"), "user_id").first()
    return top_user.user_id if top_user else None


def get_top_prediction_per_user(predictions: DataFrame) -> DataFrame:
    """Return each user's row with the highest prediction, plus their scored row count ``n_scored``.

    Ties are broken by lowest ``row_id``. NaN is excluded, as Spark would rank it above every number.
    """
    record = struct("row_id", "movie_id", "rating", "prediction")
    is_scored = col("prediction").isNotNull() & ~isnan("prediction")
    return (
        predictions.filter(col("user_id").isNotNull() & is_scored)
        .groupBy("user_id")
        .agg(
            count("*").alias("n_scored"),
            max_by(record, max_by_ordering("prediction")).alias("best"),
        )
        .select("user_id", "n_scored", "best.*")
    )


def get_distinct_users(predictions: DataFrame) -> DataFrame:
    """Return the distinct users, numbered in order of first appearance."""
    by_user = predictions.filter(col("user_id").isNotNull()).groupBy("user_id")
    return number_rows(
        by_user.agg(F.min("row_id").alias("first_row_id")), ["first_row_id"]
    ).rows


def preview(predictions: DataFrame, n_rows: int = 20) -> DataFrame:
    """Return the first ``n_rows`` rows by ``row_id``, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.orderBy("row_id")).alias("place")
    return predictions.orderBy("row_id").limit(n_rows).select(row_number, "*")


def extract_requested_user_id() -> Column:
    """Extract the user ID from a prediction request's path, or null if it has no valid ID."""
    segment = regexp_extract("url_path", _PREDICTION_PATH_PATTERN, 1)
    return when(segment.rlike(_USER_ID_PATTERN), segment.try_cast("bigint"))


def parse_prediction_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated prediction requests, with a null ``user_id`` if the path has no valid ID."""
    prediction_requests = requests.filter(
        (col("http_method") == "GET")
        & col("url_path").startswith(LISTING_PATH)
        & col("url_path").rlike(_PREDICTION_PATH_PATTERN)
    )
    return deduplicate_requests(
        prediction_requests.withColumn("user_id", extract_requested_user_id()),
        "ts",
        "user_id",
    )


def answer_requests(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join each request to its user's top prediction, marking unmatched ones ``invalid`` or ``not_found``."""
    top_predictions = get_top_prediction_per_user(predictions)
    outcome = (
        when(col("user_id").isNull(), "invalid")
        .when(col("prediction").isNull(), "not_found")
        .otherwise("ok")
    )
    return lookup_join(
        requests, top_predictions, "user_id", "left", spread_by=["request_id"]
    ).select(
        "request_id",
        outcome.alias("outcome"),
        "user_id",
        "movie_id",
        "rating",
        "prediction",
    )


def find_missing_users(
    requests: DataFrame, predictions: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return requested users that are missing from the predictions, flagging those that have ratings."""
    request_stats = (
        requests.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("n_requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    prediction_counts = predictions.groupBy("user_id").agg(
        count("*").alias("n_predictions")
    )
    raters = ratings.select("user_id").distinct().withColumn("has_ratings", lit(True))
    return (
        request_stats.join(prediction_counts, "user_id", "left_anti")
        .join(raters, "user_id", "left")
        .fillna({"has_ratings": False})
    )
