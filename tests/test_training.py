"""Tests for model training, persistence and scoring, evaluated on held-out ratings."""

from __future__ import annotations

import json
import random
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.recommendation import ALS

from reelmill.functions.ratings import is_valid_rating
from reelmill.operators import alternation
from reelmill.operators.evaluation import compute_rmse_with_baseline
from reelmill.operators.factorization import (
    FactorModel,
    FitSettings,
    TrainingSet,
    load_model,
    save_model,
    score_pairs,
)
from reelmill.operators.splits import split_train_test
from reelmill.plans.recommender import refresh, selection, training
from reelmill.session import run_concurrently
from reelmill.sources import runs
from reelmill.sources.files import read_predictions
from reelmill.sources.tables import read_table
from tests import awkward, by_hand
from tests.compare import assert_same_table, rows_of

pytestmark = pytest.mark.side_by_side


def make_synthetic_ratings():
    """Generate ratings from a single latent factor, including 64-bit IDs, duplicates and invalid rows."""
    rng = random.Random(0)
    rows = [
        (2**40 + user, movie - 20, (1 + user % 5 / 4) * (1 + movie % 7 / 6))
        for user in range(60)
        for movie in range(40)
        if rng.random() < 0.7
    ]
    rows += (
        rows[:50]
        + [
            (None, 1, 3.0),
            (1, None, 3.0),
            (1, 1, None),
            (1, 1, float("nan")),
            (1, 1, 9.0),
        ]
        * 4
    )
    rng.shuffle(rows)
    rows += [(5, 0, 3.0), (2**40, 999, 3.0)]
    return [(3 * i, *row, rng.choice([None, *range(50)])) for i, row in enumerate(rows)]


SYNTHETIC_RATINGS = make_synthetic_ratings()


def filter_valid_ratings(rows):
    return [row for row in rows if by_hand.is_valid(*row[1:4])]


def filter_scorable_ratings(train_rows, test_rows):
    user_ids, movie_ids = (
        {row[col_idx] for row in filter_valid_ratings(train_rows)} for col_idx in (1, 2)
    )
    return [
        row
        for row in filter_valid_ratings(test_rows)
        if row[1] in user_ids and row[2] in movie_ids
    ]


def read_metrics(output_dir):
    (path,) = Path(output_dir, "metrics").glob("*.json")
    return json.loads(path.read_text())


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("planted"), {"ratings": SYNTHETIC_RATINGS}
    )


def test_training_writes_model_predictions_metrics_and_invalid_rows(
    spark, planted_dir, tmp_path
):
    predictions_df = training.train_score_evaluate(spark, planted_dir, str(tmp_path))
    n_train = len(SYNTHETIC_RATINGS) * 4 // 5
    expected = filter_scorable_ratings(
        SYNTHETIC_RATINGS[:n_train], SYNTHETIC_RATINGS[n_train:]
    )
    assert rows_of(predictions_df, "row_id", "user_id", "movie_id") == [
        row[:3] for row in expected
    ]

    pdf = predictions_df.toPandas()
    metrics = read_metrics(tmp_path)
    assert (metrics["n_test"], metrics["n_scored"]) == (
        len(SYNTHETIC_RATINGS) - n_train,
        len(expected),
    )
    assert metrics["rmse"] == pytest.approx(
        np.sqrt(np.mean((pdf.prediction - pdf.rating) ** 2)), rel=1e-5
    )
    assert metrics["rmse"] < 0.3 * metrics["baseline_rmse"]
    assert_same_table(
        read_predictions(spark, str(tmp_path / "predictions")),
        predictions_df.drop("row_id"),
    )
    loaded_model = load_model(spark, str(tmp_path / "model"))
    assert_same_table(
        score_pairs(loaded_model, predictions_df.drop("prediction")), predictions_df
    )
    assert spark.read.parquet(str(tmp_path / "invalid_ratings")).count() == len(
        SYNTHETIC_RATINGS
    ) - len(filter_valid_ratings(SYNTHETIC_RATINGS))


def test_every_user_and_movie_has_nonnegative_factors(spark, planted_dir):
    factors = training.fit_factor_model(spark, planted_dir).collect()
    expected_counts = Counter(
        key
        for row in filter_valid_ratings(SYNTHETIC_RATINGS)
        for key in (("user", row[1]), ("movie", row[2]))
    )
    assert {(row.side, row.id): row.n_ratings for row in factors} == expected_counts
    assert all(len(row.features) == 10 and min(row.features) >= 0 for row in factors)


def test_seeded_fit_is_deterministic_across_partitioning_and_query_plans(
    spark, strained
):
    schema = "user_id bigint, movie_id bigint, rating float"
    rows = [row[1:4] for row in filter_valid_ratings(SYNTHETIC_RATINGS)]

    def fit_and_predict(session, n_partitions, seed=42):
        train_df = session.createDataFrame(rows[:1300], schema).repartition(
            n_partitions
        )
        training_set = TrainingSet(train_df)
        scored_df = score_pairs(
            training_set.fit(FitSettings(seed=seed)),
            session.createDataFrame(rows[1300:], schema),
        )
        metrics = compute_rmse_with_baseline(
            scored_df, training_set.mean_rating
        ).first()
        assert metrics.rmse < 0.3 * metrics.baseline_rmse
        return [row[-1] for row in rows_of(scored_df)]

    cases = [(spark, 1), (spark, 4), (spark, 7), (strained, 4), (spark, 4, 43)]
    expected, *same_seed_results, reseeded_result = run_concurrently(
        spark, *(partial(fit_and_predict, *case) for case in cases)
    )
    for result in same_seed_results:
        np.testing.assert_allclose(result, expected, atol=1e-4)
    assert not np.allclose(reseeded_result, expected, atol=1e-4)


def test_driver_and_shuffle_aggregation_of_normal_equations_match(spark, monkeypatch):
    ratings_df = spark.createDataFrame(
        [row[1:4] for row in filter_valid_ratings(SYNTHETIC_RATINGS)],
        "user_id bigint, movie_id bigint, rating float",
    )
    original_row_per_user = alternation._row_per_user
    monkeypatch.setattr(
        alternation,
        "_row_per_user",
        lambda df: original_row_per_user(df).repartition(5),
    )
    training_set = TrainingSet(ratings_df)
    settings = FitSettings(rank=3, iterations=2)
    driver_factors = rows_of(training_set.fit(settings).movies)
    # Force a shuffle: the limit fits one copy of all movies' normal equations, but not one per task.
    monkeypatch.setattr(
        alternation,
        "_MOST_EQUATION_BYTES",
        len(driver_factors) * 8 * alternation.count_equation_terms(3),
    )
    shuffle_factors = rows_of(training_set.fit(settings).movies)
    np.testing.assert_allclose(
        [row[1] for row in shuffle_factors],
        [row[1] for row in driver_factors],
        atol=1e-5,
    )


def test_model_is_as_accurate_as_mllib_als(spark, sample_dir, tmp_path):
    training.train_score_evaluate(spark, sample_dir, str(tmp_path))
    metrics = read_metrics(tmp_path)
    assert metrics["rmse"] < 0.85 * metrics["baseline_rmse"]

    train_df, test_df = (
        df.where(is_valid_rating())
        for df in split_train_test(read_table(spark, sample_dir, "ratings"))
    )
    als = ALS(
        userCol="user_id",
        itemCol="movie_id",
        nonnegative=True,
        coldStartStrategy="drop",
        seed=42,
    )
    mllib_metrics = compute_rmse_with_baseline(
        als.setNumBlocks(1).fit(train_df).transform(test_df), 0.0
    ).first()
    assert metrics["rmse"] < 1.02 * mllib_metrics.rmse


def test_training_rmse_beats_mean_baseline(spark, sample_dir, tmp_path):
    training.fit_factor_model(spark, sample_dir, str(tmp_path))
    ratings_df = read_table(spark, sample_dir, "ratings").where(is_valid_rating())
    scored_pdf = score_pairs(
        load_model(spark, str(tmp_path / "model")), ratings_df
    ).toPandas()
    assert (
        np.sqrt(np.mean((scored_pdf.prediction - scored_pdf.rating) ** 2))
        < 0.75 * scored_pdf.rating.std()
    )


def test_saved_model_predictions_match_mllib(spark, tmp_path):
    rows = [
        (user, movie, 1.0 + (user * movie) % 4)
        for user in range(6)
        for movie in range(5)
    ]
    ratings_df = spark.createDataFrame(rows, "user_id int, movie_id int, rating float")
    als = ALS(
        userCol="user_id",
        itemCol="movie_id",
        rank=3,
        maxIter=2,
        numUserBlocks=1,
        numItemBlocks=1,
    )
    als_model = als.fit(ratings_df)
    user_factors_df = als_model.userFactors
    movie_factors_df = als_model.itemFactors
    model = FactorModel(
        user_factors_df.toDF("user_id", "features"),
        movie_factors_df.toDF("movie_id", "features"),
        rank=3,
    )
    scored_df = score_pairs(save_model(model, str(tmp_path)), ratings_df)
    np.testing.assert_allclose(
        rows_of(scored_df), rows_of(als_model.transform(ratings_df)), rtol=1e-5
    )


def test_partially_overwritten_model_fails_to_load(spark, awkward_dir, tmp_path):
    model = load_model(spark, awkward_dir)
    save_model(model, str(tmp_path))
    failing_df = model.movies.where("raise_error('stopped') IS NULL")
    with pytest.raises(Exception, match="stopped"):
        save_model(FactorModel(model.users, failing_df, model.rank), str(tmp_path))
    with pytest.raises(RuntimeError, match="not been saved completely"):
        load_model(spark, str(tmp_path))


def test_served_movies_have_top_prediction_and_above_average_rating(
    spark, sample_dir, tmp_path
):
    served_pdf = (
        training.train_and_serve_best(spark, sample_dir, str(tmp_path))
        .toPandas()
        .set_index("user_id")
    )
    scored_pdf = pd.read_parquet(tmp_path / "predictions")
    ranked_by_user = scored_pdf.sort_values(
        ["prediction", "row_id"], ascending=[False, True]
    ).groupby("user_id")
    assert served_pdf.row_id.to_dict() == ranked_by_user.row_id.first().to_dict()
    assert served_pdf.n_scored.to_dict() == ranked_by_user.size().to_dict()
    assert served_pdf.rating.mean() >= ranked_by_user.rating.mean().mean() + 0.2


def test_recommendations_are_unseen_highly_rated_and_personalised(spark, sample_dir):
    recs_pdf = (
        training.train_and_recommend(spark, sample_dir)
        .toPandas()
        .sort_values(["user_id", "place"])
    )
    ratings_pdf = (
        read_table(spark, sample_dir, "ratings")
        .where("rating BETWEEN 0.5 AND 5")
        .dropna(subset=["user_id", "movie_id"])
        .toPandas()
    )
    assert set(recs_pdf.user_id) == set(ratings_pdf.user_id)
    assert recs_pdf.merge(ratings_pdf, on=["user_id", "movie_id"]).empty
    assert recs_pdf.groupby("user_id").score.is_monotonic_decreasing.all()
    assert (
        recs_pdf.movie_id.map(ratings_pdf.groupby("movie_id").rating.mean()).mean()
        > ratings_pdf.rating.mean()
    )
    assert (
        recs_pdf.groupby("user_id")
        .movie_id.agg(tuple)
        .value_counts(normalize=True)
        .max()
        < 0.5
    )


def test_tuning_saves_model_with_lowest_rmse(spark, planted_dir, tmp_path):
    trials = selection.tune_factor_model(
        spark, planted_dir, str(tmp_path), ranks=(2,), regularisations=(1.0, 0.01)
    ).collect()
    train_end, validation_end = (
        fifths * len(SYNTHETIC_RATINGS) // 5 for fifths in (3, 4)
    )
    train_rows = filter_valid_ratings(SYNTHETIC_RATINGS[:train_end])
    scorable_rows = filter_scorable_ratings(
        train_rows, SYNTHETIC_RATINGS[train_end:validation_end]
    )
    assert {(row.n_fit, row.n_scored) for row in trials} == {
        (len(train_rows), len(scorable_rows))
    }
    assert [row for row in trials if row.is_best] == [
        min(trials, key=lambda row: row.rmse)
    ]
    settings = json.loads((tmp_path / "model" / "settings.json").read_text())
    assert (settings["rank"], settings["regularisation"]) == (2, 0.01)


def test_backtest_trains_only_on_earlier_ratings(spark, planted_dir):
    rows_by_time = sorted(
        (row for row in filter_valid_ratings(SYNTHETIC_RATINGS) if row[4] is not None),
        key=lambda row: (row[4], row[0]),
    )
    for fold in selection.rolling_backtest(spark, planted_dir, folds=2).collect():
        start, end = (
            split_idx * len(rows_by_time) // 3
            for split_idx in (fold.fold, fold.fold + 1)
        )
        scorable_rows = filter_scorable_ratings(
            rows_by_time[:start], rows_by_time[start:end]
        )
        assert (fold.n_train, fold.n_test, fold.n_scored) == (
            start,
            end - start,
            len(scorable_rows),
        )
        baseline_errors = np.array([row[3] for row in scorable_rows]) - np.mean(
            [row[3] for row in rows_by_time[:start]]
        )
        assert fold.baseline_rmse == pytest.approx(
            np.sqrt(np.mean(baseline_errors**2)), rel=1e-5
        )
        assert fold.rmse < 0.5 * fold.baseline_rmse


def test_refresh_after_interrupted_run_publishes_one_current_run(spark, tmp_path):
    lines = (
        ",".join("" if value is None else str(value) for value in row[1:])
        for row in SYNTHETIC_RATINGS
    )
    archive = awkward.make_zip({"ratings.csv": "\n".join([awkward.HEADER, *lines])})
    awkward.add_file(
        tmp_path,
        "dataset_archives",
        [(1, "a.zip", archive), (2, "b.zip", archive[:99])],
    )
    root = str(tmp_path / "new" / "root")
    interrupted_run = runs.start_run(spark, root)
    assert runs.latest_finished_run(spark, root) is None

    report = refresh.full_refresh(spark, str(tmp_path), root).first()
    finished_run = runs.latest_finished_run(spark, root)
    assert (
        finished_run != interrupted_run
        and read_metrics(finished_run) == report.asDict()
    )
    n_train = len(SYNTHETIC_RATINGS) * 4 // 5
    n_scored = len(
        filter_scorable_ratings(
            SYNTHETIC_RATINGS[:n_train], SYNTHETIC_RATINGS[n_train:]
        )
    )
    assert (report.n_train, report.n_test, report.n_scored) == (
        n_train,
        len(SYNTHETIC_RATINGS) - n_train,
        n_scored,
    )
    assert report.rmse < 0.3 * report.baseline_rmse

    runs.start_run(spark, root)
    assert runs.latest_finished_run(spark, root) == finished_run
    assert refresh.score_stage(spark, finished_run).first() == pytest.approx(report)


def test_served_results_preserve_published_prediction_order(
    spark, sample_dir, tmp_path
):
    served_df = refresh.refresh_and_serve(spark, sample_dir, str(tmp_path))
    files = sorted(
        Path(runs.latest_finished_run(spark, str(tmp_path)), "predictions").glob(
            "*.csv"
        )
    )
    predictions_pdf = pd.concat(map(pd.read_csv, files), ignore_index=True)
    top_per_user_pdf = predictions_pdf.loc[
        predictions_pdf.groupby("userId", sort=False).prediction.idxmax()
    ]
    expected = [
        (pos, row.userId, row.movieId, row.rating)
        for pos, row in enumerate(top_per_user_pdf.itertuples())
    ]
    assert rows_of(served_df, "pos", "user_id", "movie_id", "rating") == [
        (*row[:3], pytest.approx(row[3])) for row in expected
    ]


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (training.train_score_evaluate, 0),
        (training.train_and_recommend, 0),
        (selection.tune_factor_model, 6),
        (refresh.full_refresh, 1),
        (refresh.refresh_and_serve, 0),
    ],
)
def test_jobs_handle_empty_ratings(spark, empty_dir, job, n_rows):
    rows = job(spark, empty_dir).collect()
    assert len(rows) == n_rows and all(
        row.rmse is None and row.n_scored == 0 for row in rows
    )
