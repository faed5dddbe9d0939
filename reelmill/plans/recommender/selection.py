"""Model selection: bias baseline, hyperparameter tuning and backtesting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelmill.functions.ratings import is_valid_rating
from reelmill.operators.baseline import fit_biases
from reelmill.operators.evaluation import compute_rmse_with_baseline
from reelmill.operators.factorization import (
    FactorModel,
    FitSettings,
    TrainingSet,
    save_model,
    score_pairs,
)
from reelmill.operators.ordering import SplitPointFinder
from reelmill.operators.splits import ORDER_BY_ROW, compute_train_size
from reelmill.session import run_concurrently
from reelmill.sources.storage import join_path, materialize, resolve_output_folder
from reelmill.sources.tables import read_table

# Upper bounds of the training and validation splits, as cumulative fractions of all ratings.
TUNING_SPLIT_FRACTIONS = (0.6, 0.8)

# Up to this size one fit leaves cores idle, so trials run concurrently; above it, sequentially to limit memory use.
_MAX_RATINGS_FOR_CONCURRENT_TRIALS = 20_000_000


class _Trial(NamedTuple):
    settings: FitSettings
    model: FactorModel
    scores: DataFrame


def _run_trial(training: TrainingSet, test: DataFrame, settings: FitSettings) -> _Trial:
    model = training.fit(settings)
    metrics = compute_rmse_with_baseline(score_pairs(model, test), training.mean_rating)
    return _Trial(settings, model, materialize(metrics))


def _run_trials(
    spark: SparkSession, n_ratings: int, trials: Iterable[Callable[[], _Trial]]
) -> list[_Trial]:
    return (
        run_concurrently(spark, *trials)
        if n_ratings <= _MAX_RATINGS_FOR_CONCURRENT_TRIALS
        else [trial() for trial in trials]
    )


def bias_baseline(
    spark: SparkSession, data_dir: str, *, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit the baseline model: the global mean rating plus user and movie biases."""
    return fit_biases(
        read_table(spark, data_dir, "ratings").filter(is_valid_rating()),
        iterations,
        damping,
    )


def tune_factor_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = FitSettings.seed,
    ranks: Sequence[int] = (5, 10),
    regularisations: Sequence[float] = (0.01, 0.1, 0.3),
) -> DataFrame:
    """Run a grid search over rank and regularisation, and save the best model to ``model``.

    The first 60% of the ratings are used for training and the next 20% for validation. The rest are
    held out as an unbiased test set.
    """
    output_path = resolve_output_folder(spark, output_dir, "tune_factor_model")
    ratings = read_table(spark, data_dir, "ratings")
    splitter = SplitPointFinder(ratings, ORDER_BY_ROW)
    is_train, is_train_or_val = (
        splitter.is_among_first(compute_train_size(splitter.count, fraction))
        for fraction in TUNING_SPLIT_FRACTIONS
    )
    training = TrainingSet(ratings.filter(is_train & is_valid_rating()))
    validation = ratings.filter(is_train_or_val & ~is_train & is_valid_rating())

    grid = (
        FitSettings(rank, regularisation=reg, seed=seed)
        for rank, reg in product(ranks, regularisations)
    )
    trials = _run_trials(
        spark,
        splitter.count,
        (partial(_run_trial, training, validation, settings) for settings in grid),
    )
    # All trials score the same rows, so RMSE is null for either all of them or none.
    best_trial = min(trials, key=lambda trial: trial.scores.first().rmse or 0.0)
    save_model(best_trial.model, join_path(output_path, "model"), best_trial.settings)

    def summarise_trial(trial: _Trial) -> DataFrame:
        return trial.scores.select(
            lit(trial.settings.rank).alias("factor_rank"),
            lit(str(trial.settings.regularisation)).alias("regularisation"),
            lit(training.n_ratings).cast("long").alias("n_fit"),
            "*",
            lit(trial is best_trial).alias("is_best"),
        )

    return reduce(DataFrame.union, map(summarise_trial, trials))


def rolling_backtest(
    spark: SparkSession, data_dir: str, *, seed: int = FitSettings.seed, folds: int = 4
) -> DataFrame:
    """Run an expanding-window backtest and return the metrics for each fold.

    Valid ratings with a timestamp are split chronologically into ``folds + 1`` equal segments. Fold ``f``
    trains on the first ``f`` segments and tests on the next one.
    """
    ratings = read_table(spark, data_dir, "ratings").filter(
        is_valid_rating() & col("rated_at").isNotNull()
    )
    splitter = SplitPointFinder(ratings, ("rated_at", "row_id"))
    boundaries = [
        segment * splitter.count // (folds + 1) for segment in range(1, folds + 2)
    ]
    cutoff_filters = [splitter.is_among_first(boundary) for boundary in boundaries]

    def run_fold(is_train: Column, is_train_or_test: Column) -> _Trial:
        test = ratings.filter(is_train_or_test & ~is_train)
        return _run_trial(
            TrainingSet(ratings.filter(is_train)), test, FitSettings(seed=seed)
        )

    def summarise_fold(fold: int, trial: _Trial) -> DataFrame:
        return trial.scores.select(
            lit(fold).alias("fold"),
            lit(boundaries[fold - 1]).cast("long").alias("n_train"),
            lit(boundaries[fold] - boundaries[fold - 1]).cast("long").alias("n_test"),
            "*",
        )

    trials = _run_trials(
        spark,
        splitter.count,
        (partial(run_fold, *filters) for filters in pairwise(cutoff_filters)),
    )
    return reduce(
        DataFrame.union,
        (summarise_fold(fold, trial) for fold, trial in enumerate(trials, start=1)),
    )
