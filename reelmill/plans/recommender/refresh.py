"""End-to-end pipeline from source archives to a trained model, predictions and metrics.

Each run writes to a new, empty directory under the output root and is marked finished as its last
step. Readers use ``runs.latest_finished_run``, so they see a complete set of outputs even if a run is
interrupted, and existing predictions are served while new ones are computed. Each stage operates on a
run directory and can run independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.factorization import FitSettings, load_model
from reelmill.operators.predictions import (
    get_top_prediction_per_user,
    get_distinct_users,
)
from reelmill.operators.rating_files import with_row_ids
from reelmill.operators.splits import TEST, TRAIN, TRAIN_FRACTION
from reelmill.plans.ingest.archives import read_delivered_archives, publish_splits
from reelmill.plans.recommender.training import (
    fit_and_save,
    score_holdout,
    quarantine_invalid_ratings,
)
from reelmill.session import run_concurrently
from reelmill.sources import storage
from reelmill.sources.files import read_predictions, read_ratings, write_table
from reelmill.sources.runs import start_run


def _read_published_splits(
    spark: SparkSession, run_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_ratings(spark, storage.join_path(run_dir, TRAIN)), read_ratings(
        spark, storage.join_path(run_dir, TEST)
    )


def train_stage(
    spark: SparkSession, run_dir: str, settings: FitSettings = FitSettings()
) -> int:
    """Fit and save a model on the published training split. Returns the invalid row count across both splits."""
    train, test = _read_published_splits(spark, run_dir)
    _, n_invalid = run_concurrently(
        spark,
        lambda: fit_and_save(train, run_dir, settings),
        lambda: quarantine_invalid_ratings(train.union(test), run_dir),
    )
    return n_invalid


def score_stage(spark: SparkSession, run_dir: str) -> DataFrame:
    """Score the published test split with the saved model and return the metrics as a single row."""
    model = load_model(spark, storage.join_path(run_dir, "model"))
    return score_holdout(model, *_read_published_splits(spark, run_dir), run_dir)[1]


def serve_stage(spark: SparkSession, run_dir: str) -> DataFrame:
    """Build the serving table from the published predictions, read in file order to match the service.

    Writes each user's top prediction and position in the user list (``pos``) to ``best_predictions``.
    """
    predictions = with_row_ids(
        read_predictions(
            spark, storage.join_path(run_dir, "predictions"), file_order=True
        )
    )
    top_predictions = (
        get_distinct_users(predictions)
        .select("pos", "user_id")
        .join(get_top_prediction_per_user(predictions), "user_id")
    )
    return write_table(
        top_predictions.drop("row_id"), storage.join_path(run_dir, "best_predictions")
    )


def _build_run(
    archives: DataFrame, output_root: str, seed: int, train_share: float
) -> tuple[str, DataFrame]:
    """Split, train and score in a new run, and return its path and metrics without marking it finished."""
    spark = archives.sparkSession
    run_dir = start_run(spark, output_root)
    publish_splits(archives, run_dir, train_share)
    train_stage(spark, run_dir, FitSettings(seed=seed))
    return run_dir, score_stage(spark, run_dir)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = FitSettings.seed,
    train_share: float = TRAIN_FRACTION,
    zip_files: bool = False,
) -> DataFrame:
    """Ingest the source archives and publish the splits, model, predictions and metrics in one run."""
    output_root = storage.resolve_output_folder(spark, output_dir, "full_refresh")
    run_dir, metrics = _build_run(
        read_delivered_archives(spark, data_dir, zip_files),
        output_root,
        seed,
        train_share,
    )
    storage.mark_finished(spark, run_dir)
    return metrics


def refresh_and_serve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = FitSettings.seed,
    train_share: float = TRAIN_FRACTION,
    zip_files: bool = False,
) -> DataFrame:
    """Run a full refresh and write each user's top prediction before marking the run finished."""
    output_root = storage.resolve_output_folder(spark, output_dir, "refresh_and_serve")
    run_dir, _ = _build_run(
        read_delivered_archives(spark, data_dir, zip_files),
        output_root,
        seed,
        train_share,
    )
    top_predictions = serve_stage(spark, run_dir)
    storage.mark_finished(spark, run_dir)
    return top_predictions
