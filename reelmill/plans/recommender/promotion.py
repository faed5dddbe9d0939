"""Retrain the recommender and promote the candidate only if it outperforms the serving model.

Candidates are stored under ``candidates`` and serving artifacts under ``service``. Both hold numbered
runs, and readers use the latest finished one (see ``sources.runs``). A model, its predictions and its
metrics are therefore published atomically, and an interrupted run does not affect readers. Each stage
can run independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from reelmill.functions.numbers import root_mean_square
from reelmill.functions.ratings import is_valid_rating
from reelmill.operators.factorization import (
    FactorModel,
    FitSettings,
    load_model,
    save_model,
    score_pairs,
)
from reelmill.operators.splits import ORDER_BY_ROW, TRAIN_FRACTION, split_train_test
from reelmill.plans.recommender.training import fit_and_save, score_holdout
from reelmill.sources.files import write_json
from reelmill.sources.runs import latest_finished_run, start_run
from reelmill.sources.storage import join_path, mark_finished, resolve_output_folder
from reelmill.sources.tables import read_table

SERVICE_DIR = "service"


def load_serving_model(
    spark: SparkSession, output_root: str, fallback_model_dir: str
) -> FactorModel:
    """Load the latest model published under ``output_root``, or ``fallback_model_dir`` if there is none."""
    run_dir = latest_finished_run(spark, join_path(output_root, SERVICE_DIR))
    return load_model(
        spark, join_path(run_dir, "model") if run_dir else fallback_model_dir
    )


def train_candidate(
    train: DataFrame, output_root: str, settings: FitSettings = FitSettings()
) -> str:
    """Fit a model, save it in a new candidate directory, and return that directory's path."""
    candidate_dir = start_run(train.sparkSession, join_path(output_root, "candidates"))
    fit_and_save(train, candidate_dir, settings)
    mark_finished(train.sparkSession, candidate_dir)
    return candidate_dir


def validate_candidate(
    candidate_dir: str, serving_model: FactorModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compare the candidate and serving models on the test rows both can score, and write ``decision``."""
    train_mean = train.filter(is_valid_rating()).agg(avg("rating")).first()[0]
    scored = test.filter(is_valid_rating())
    candidate_model = load_model(test.sparkSession, join_path(candidate_dir, "model"))
    for prediction_col, model in (("saved", serving_model), ("fresh", candidate_model)):
        scored = score_pairs(model, scored, prediction_col, "double", keep_cold=True)
    is_scored_by_both = col("saved").isNotNull() & col("fresh").isNotNull()

    def compute_rmse(prediction: Column) -> Column:
        return root_mean_square(when(is_scored_by_both, prediction - col("rating")))

    metrics = scored.agg(
        count("saved").alias("n_saved"),
        count("fresh").alias("n_fresh"),
        count_if(is_scored_by_both).alias("n_common"),
        compute_rmse(col("saved")).alias("saved_rmse"),
        compute_rmse(col("fresh")).alias("fresh_rmse"),
        compute_rmse(lit(train_mean).cast("double")).alias("baseline_rmse"),
    )
    should_promote = coalesce(col("fresh_rmse") < col("saved_rmse"), lit(False))
    return write_json(
        metrics.withColumn("promoted", should_promote),
        join_path(candidate_dir, "decision"),
    )


def publish_selected_model(
    candidate_dir: str,
    serving_model: FactorModel,
    train: DataFrame,
    test: DataFrame,
    output_root: str,
) -> str:
    """Publish the model selected in the candidate's ``decision``, with its predictions and metrics."""
    spark = test.sparkSession
    should_promote = (
        spark.read.schema("promoted boolean")
        .json(join_path(candidate_dir, "decision"))
        .first()
        .promoted
    )
    selected_model = (
        load_model(spark, join_path(candidate_dir, "model"))
        if should_promote
        else serving_model
    )
    run_dir = start_run(spark, join_path(output_root, SERVICE_DIR))
    score_holdout(
        save_model(selected_model, join_path(run_dir, "model")), train, test, run_dir
    )
    mark_finished(spark, run_dir)
    return run_dir


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    seed: int = FitSettings.seed,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Train a candidate model and promote it if its holdout RMSE is lower than the serving model's.

    Trains on the first ``train_share`` of the ratings (80% by default). Until a model has been
    published, the serving model is loaded from ``model_dir``, which may be in MLlib format.
    """
    output_root = resolve_output_folder(spark, output_dir, "retrain_and_promote")
    train, test = split_train_test(
        read_table(spark, data_dir, "ratings"), ORDER_BY_ROW, train_share
    )
    serving_model = load_serving_model(spark, output_root, model_dir or data_dir)
    candidate_dir = train_candidate(train, output_root, FitSettings(seed=seed))
    decision = validate_candidate(candidate_dir, serving_model, train, test)
    publish_selected_model(candidate_dir, serving_model, train, test, output_root)
    return decision
