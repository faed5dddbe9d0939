"""Evaluate served predictions and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import evaluation
from reelmill.operators.factorization import load_model
from reelmill.operators.splits import ORDER_BY_ROW, TRAIN_FRACTION, split_train_test
from reelmill.sources.files import write_json
from reelmill.sources.storage import join_path, resolve_output_folder
from reelmill.sources.tables import read_table, stream_table
from reelmill.streaming.ratings import ModelErrorMetrics


def holdout_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the RMSE of the predictions and write it to ``metrics`` as JSON."""
    output_path = resolve_output_folder(spark, output_dir, "holdout_rmse")
    return write_json(
        evaluation.rmse(read_table(spark, data_dir, "predictions")),
        join_path(output_path, "metrics"),
    )


def error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error by genre."""
    predictions, movies = (
        read_table(spark, data_dir, name) for name in ("predictions", "movies")
    )
    return evaluation.compute_error_by_genre(predictions, movies)


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error by user activity, measured as the number of ratings per user."""
    predictions, ratings = (
        read_table(spark, data_dir, name) for name in ("predictions", "ratings")
    )
    return evaluation.compute_error_by_activity(predictions, ratings)


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual ratings in half-star buckets, and count out-of-range predictions."""
    return evaluation.compute_calibration(read_table(spark, data_dir, "predictions"))


def ranking_quality(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Compute per-user ranking metrics for the holdout predictions."""
    return evaluation.compute_ranking_metrics(
        read_table(spark, data_dir, "predictions"), k
    )


def top_ten_recall(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Compute recall@10 against the movies each user liked in the test period."""
    train, test = split_train_test(
        read_table(spark, data_dir, "ratings"), ORDER_BY_ROW, train_share
    )
    return evaluation.compute_recall_at_k(
        load_model(spark, model_dir or data_dir), train, test, k=10
    )


def compare_model_with_served(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare a saved model with the served predictions on the same rows, before promoting it."""
    model = load_model(spark, model_dir or data_dir)
    return evaluation.compare_with_model(
        read_table(spark, data_dir, "predictions"), model
    )


def stream_model_error(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor monthly model error and cold-start rate on the ratings stream to decide when to retrain."""
    output_path = resolve_output_folder(spark, output_dir, "stream_model_error")
    error_metrics = ModelErrorMetrics(
        spark, output_path, load_model(spark, model_dir or data_dir)
    )
    return error_metrics.run(
        stream_table(spark, data_dir, "ratings", files_per_batch), follow
    )
