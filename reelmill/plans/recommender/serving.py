"""Serve precomputed predictions to all users in bulk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import predictions
from reelmill.operators.factorization import FactorModel, score_pairs
from reelmill.operators.prediction_store import PredictionStore
from reelmill.operators.splits import ORDER_BY_ROW, TRAIN_FRACTION, split_train_test
from reelmill.sources.files import write_table
from reelmill.sources.storage import (
    join_path,
    materialize,
    resolve_output_folder,
    scratch_scope,
)
from reelmill.sources.tables import read_table, stream_table
from reelmill.streaming.predictions import PredictionService


def best_prediction_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table: the holdout movie with the highest predicted rating for each user."""
    return predictions.get_top_prediction_per_user(
        read_table(spark, data_dir, "predictions")
    ).drop("n_scored")


def prediction_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users that have predictions, in order of first appearance."""
    return predictions.get_distinct_users(read_table(spark, data_dir, "predictions"))


def user_predictions(
    spark: SparkSession, data_dir: str, *, user_id: int | None = None
) -> DataFrame:
    """Return all predictions for ``user_id``, defaulting to the user with the most predictions."""
    predictions_df = read_table(spark, data_dir, "predictions")
    return predictions.get_user_predictions(
        predictions_df,
        (
            predictions.find_most_active_user(predictions_df)
            if user_id is None
            else user_id
        ),
    )


def preview_predictions(
    spark: SparkSession, data_dir: str, *, n_rows: int = 20
) -> DataFrame:
    """Return the first ``n_rows`` predictions unchanged, as a sanity check after a run."""
    return predictions.preview(read_table(spark, data_dir, "predictions"), n_rows)


def serve_prediction_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a prediction or a failure reason to ``responses`` for each logged prediction request."""
    output_path = resolve_output_folder(spark, output_dir, "serve_prediction_requests")
    requests = predictions.parse_prediction_requests(
        read_table(spark, data_dir, "requests")
    )
    responses = predictions.answer_requests(
        requests, read_table(spark, data_dir, "predictions")
    )
    return write_table(responses, join_path(output_path, "responses"))


def missing_prediction_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested users that have no predictions, and whether they have ratings to train on."""
    requests = predictions.parse_prediction_requests(
        read_table(spark, data_dir, "requests")
    )
    predictions_df, ratings = (
        read_table(spark, data_dir, name) for name in ("predictions", "ratings")
    )
    return predictions.find_missing_users(requests, predictions_df, ratings)


def store_published_predictions(
    spark: SparkSession, predictions_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load a training run's prediction files into the ``store`` that the service reads from."""
    store = PredictionStore(
        spark,
        join_path(
            resolve_output_folder(spark, output_dir, "published_predictions"), "store"
        ),
    )
    store.load(predictions_path)
    return store.rows()


def publish_scored_holdout(
    model: FactorModel,
    ratings: DataFrame,
    store_dir: str,
    effective_from: datetime | None = None,
    train_share: float = TRAIN_FRACTION,
) -> None:
    """Score the holdout split (the last 20% of ratings by default) and publish it to the prediction store."""
    _, holdout = split_train_test(ratings, ORDER_BY_ROW, train_share)
    with scratch_scope(ratings.sparkSession):
        scored = materialize(score_pairs(model, holdout))
        PredictionStore(ratings.sparkSession, store_dir).publish(scored, effective_from)


def serve_across_publications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    store_dir: str | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Serve a stream of user-list and top-prediction requests while other jobs publish to the store.

    If ``store_dir`` is omitted, the store is located in the output directory and seeded from the
    ``predictions`` table on first use.
    """
    output_path = resolve_output_folder(spark, output_dir, "serve_across_publications")
    store = PredictionStore(spark, store_dir or join_path(output_path, "store"))
    if store_dir is None and not any(store.publications()):
        store.publish(read_table(spark, data_dir, "predictions"))
    service = PredictionService(spark, output_path, store)
    return service.run(
        stream_table(spark, data_dir, "requests", files_per_batch), follow
    )
