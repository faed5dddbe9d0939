"""Train and evaluate the recommender model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from reelmill.functions.ratings import is_valid_rating
from reelmill.operators.evaluation import compute_rmse_with_baseline
from reelmill.operators.factorization import (
    FactorModel,
    FitSettings,
    fit_als,
    save_model,
    score_pairs,
)
from reelmill.operators.predictions import get_top_prediction_per_user
from reelmill.operators.rating_files import (
    extract_file_headers,
    infer_column_types,
    read_file_lines,
    parse_ratings_by_header,
)
from reelmill.operators.recommendations import recommend_unseen
from reelmill.operators.sides import union_sides, count_ratings_by_side
from reelmill.operators.splits import (
    ORDER_BY_ROW,
    ORDER_BY_TIME,
    TEST,
    TRAIN,
    TRAIN_FRACTION,
    split_train_test,
)
from reelmill.session import run_concurrently
from reelmill.sources.files import (
    read_ratings,
    write_json,
    write_predictions,
    write_ratings,
    write_table,
)
from reelmill.sources.storage import join_path, materialize, resolve_output_folder
from reelmill.sources.tables import read_table

log = logging.getLogger(__name__)


def quarantine_invalid_ratings(ratings: DataFrame, output_path: str) -> int:
    """Write rows that fail validation to ``invalid_ratings``, then log and return their count."""
    quarantine_path = join_path(output_path, "invalid_ratings")
    n_invalid = write_table(ratings.filter(~is_valid_rating()), quarantine_path).count()
    log.info("Set %d invalid ratings aside in %s", n_invalid, quarantine_path)
    return n_invalid


def fit_and_save(
    ratings: DataFrame, output_path: str, settings: FitSettings
) -> FactorModel:
    """Fit a model on the valid ratings, overwrite ``model``, and return the reloaded model."""
    model = fit_als(ratings.filter(is_valid_rating()), settings)
    return save_model(model, join_path(output_path, "model"), settings)


def score_holdout(
    model: FactorModel,
    train: DataFrame,
    test: DataFrame,
    output_path: str,
    data_type: str = "float",
) -> tuple[DataFrame, DataFrame]:
    """Score the valid test rows, dropping cold-start rows, and return the predictions and metrics.

    Writes ``predictions`` as CSV with a header, and ``metrics`` as one JSON object with the ``rmse``, the
    baseline RMSE of predicting the training mean, and the train, test and scored row counts. The counts
    matter because a split can leave too few scorable rows for the RMSE to be meaningful.
    """
    spark = test.sparkSession
    predictions, (n_train, train_mean), n_test = run_concurrently(
        spark,
        lambda: materialize(
            score_pairs(model, test.filter(is_valid_rating()), data_type=data_type)
        ),
        train.agg(count("*"), avg(when(is_valid_rating(), col("rating")))).first,
        test.count,
    )
    summary = compute_rmse_with_baseline(predictions, train_mean).select(
        lit(n_train).cast("long").alias("n_train"),
        lit(n_test).cast("long").alias("n_test"),
        "*",
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: write_json(summary, join_path(output_path, "metrics")),
        lambda: write_predictions(predictions, join_path(output_path, "predictions")),
    )
    return predictions, metrics


def train_score_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = FitSettings.seed,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Fit and save a model on the first ``train_share`` of the ratings (80% by default), and score the rest.

    Writes ``model``, ``predictions``, ``metrics`` and ``invalid_ratings``; returns the predictions.
    """
    output_path = resolve_output_folder(spark, output_dir, "train_score_evaluate")
    ratings = read_table(spark, data_dir, "ratings")
    train, test = split_train_test(ratings, ORDER_BY_ROW, train_share)
    model, _ = run_concurrently(
        spark,
        lambda: fit_and_save(train, output_path, FitSettings(seed=seed)),
        lambda: quarantine_invalid_ratings(ratings, output_path),
    )
    return score_holdout(model, train, test, output_path)[0]


def train_from_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = FitSettings.seed,
    train_share: float = TRAIN_FRACTION,
    csv_files: bool = False,
) -> DataFrame:
    """Parse raw rating files using each file's header, fit and save a model, and score the holdout.

    Reads the ``rating_lines`` table unless ``csv_files`` is set, in which case ``data_dir`` is a CSV file or a
    directory of CSV files. Writes ``column_types``, ``skipped_files``, ``invalid_lines`` and the valid rows as
    ``train`` and ``test``, followed by ``model``, ``predictions`` and ``metrics``.
    """
    output_path = resolve_output_folder(spark, output_dir, "train_from_csv_files")
    if csv_files:
        lines = materialize(read_file_lines(spark, data_dir))
    else:
        lines = read_table(spark, data_dir, "rating_lines")
    headers = materialize(extract_file_headers(lines))
    parsed = materialize(parse_ratings_by_header(lines, headers))
    splits = split_train_test(parsed, ["file_id", "line_no"], train_share)
    train, test = (
        split.filter(is_valid_rating()).drop("line_text") for split in splits
    )
    skipped_files = headers.filter(~col("usable")).select("file_id", "header")
    invalid_lines = parsed.filter(~is_valid_rating()).select(
        "file_id", "line_no", "line_text"
    )
    run_concurrently(
        spark,
        lambda: write_table(
            infer_column_types(lines), join_path(output_path, "column_types")
        ),
        lambda: write_table(skipped_files, join_path(output_path, "skipped_files")),
        lambda: write_table(invalid_lines, join_path(output_path, "invalid_lines")),
        lambda: write_ratings(train, join_path(output_path, TRAIN)),
        lambda: write_ratings(test, join_path(output_path, TEST)),
    )
    published_train = read_ratings(spark, join_path(output_path, TRAIN))
    model = fit_and_save(published_train, output_path, FitSettings(seed=seed))
    return score_holdout(model, published_train, test, output_path)[0].drop("rated_at")


def train_and_serve_best(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = FitSettings.seed,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Train on a chronological split of the ratings and return each user's top holdout prediction.

    Writes the scored holdout to ``predictions``, ordered by user, and the result to ``best_predictions``.
    """
    output_path = resolve_output_folder(spark, output_dir, "train_and_serve_best")
    train, test = split_train_test(
        read_table(spark, data_dir, "ratings"), ORDER_BY_TIME, train_share
    )
    model = fit_and_save(train, output_path, FitSettings(seed=seed))
    scored = materialize(score_pairs(model, test.filter(is_valid_rating())))
    predictions = write_table(
        scored.orderBy("user_id", "row_id"), join_path(output_path, "predictions")
    )
    return write_table(
        get_top_prediction_per_user(predictions),
        join_path(output_path, "best_predictions"),
    )


def fit_factor_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = FitSettings.seed,
) -> DataFrame:
    """Fit and save a model on all valid ratings, and return the reloaded factors with their rating counts."""
    output_path = resolve_output_folder(spark, output_dir, "fit_factor_model")
    ratings = read_table(spark, data_dir, "ratings")
    model, _ = run_concurrently(
        spark,
        lambda: fit_and_save(ratings, output_path, FitSettings(seed=seed)),
        lambda: quarantine_invalid_ratings(ratings, output_path),
    )
    rating_counts = count_ratings_by_side(ratings.filter(is_valid_rating())).select(
        "side", "id", "n_ratings"
    )
    return rating_counts.join(union_sides(model.users, model.movies), ["side", "id"])


def train_and_recommend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = FitSettings.seed,
    k: int = 10,
) -> DataFrame:
    """Fit and save a model on all valid ratings, and publish each user's top ``k`` unrated movies."""
    output_path = resolve_output_folder(spark, output_dir, "train_and_recommend")
    ratings = read_table(spark, data_dir, "ratings").filter(is_valid_rating())
    model = fit_and_save(ratings, output_path, FitSettings(seed=seed))
    return write_table(
        recommend_unseen(model, ratings, k), join_path(output_path, "recommendations")
    )
