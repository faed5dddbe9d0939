"""Test fold-in and warm-start refitting against brute-force reference solutions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from reelmill.operators.factorization import load_model
from reelmill.operators.least_squares import solve_nonnegative
from reelmill.plans.recommender.saved_model import (
    fold_in_new_movies,
    fold_in_new_users,
    warm_start_refit,
)
from tests import awkward, by_hand
from tests.compare import rows_of

pytestmark = pytest.mark.side_by_side

TABLES = awkward.tables()
USERS, MOVIES = (
    by_hand.vectors(TABLES[name]) for name in ("user_factors", "movie_factors")
)
RATINGS = [
    (user, movie, float(np.float32(rating)))
    for _, user, movie, rating, _ in TABLES["ratings"]
    if by_hand.is_valid(user, movie, rating) and movie in MOVIES
]


def test_solver_finds_minimum_of_ill_conditioned_systems():
    rng = np.random.default_rng(0)
    factors = rng.normal(size=(300, 3, 6)) * rng.choice(
        [0, 0.01, 1, 100], size=(300, 1, 6)
    )
    matrices = factors.transpose(0, 2, 1) @ factors + 1e-3 * np.eye(6)
    targets = rng.normal(size=(300, 6)) * rng.choice(
        [0, 1], size=(300, 6), p=[0.2, 0.8]
    )
    expected = [
        by_hand.solve_nonnegative_qp(*system) for system in zip(matrices, targets)
    ]
    np.testing.assert_allclose(
        solve_nonnegative(matrices, targets), expected, rtol=1e-5, atol=1e-6
    )


def test_fold_in_solves_new_user_factors_and_preserves_existing_ones(
    strained, awkward_dir, tmp_path
):
    ratings = [row for row in RATINGS if row[0] not in USERS]
    expected = by_hand.solve_factors(ratings, MOVIES)
    new_users = fold_in_new_users(strained, awkward_dir, str(tmp_path)).collect()
    assert {row.user_id for row in new_users} == set(expected) != set()
    for row in new_users:
        vector, user_ratings = expected[row.user_id], [
            record for record in ratings if record[0] == row.user_id
        ]
        loss = sum(
            (rating - vector @ MOVIES[movie]) ** 2 + 0.1 * vector @ vector
            for _, movie, rating in user_ratings
        )
        assert (row.n_ratings, row.loss) == (len(user_ratings), pytest.approx(loss))
        np.testing.assert_allclose(row.features, vector, atol=1e-5)

    saved = by_hand.vectors(
        load_model(strained, str(tmp_path / "model")).users.collect()
    )
    assert set(saved) == set(USERS) | set(expected)
    assert all((saved[user] == vector).all() for user, vector in USERS.items())


def test_fold_in_solves_new_movie_factors_and_adds_them_to_saved_model(
    strained, awkward_dir, tmp_path
):
    ratings = [
        (movie, user, float(np.float32(rating)))
        for _, user, movie, rating, _ in TABLES["ratings"]
        if by_hand.is_valid(user, movie, rating)
        and user in USERS
        and movie not in MOVIES
    ]
    new_movies = fold_in_new_movies(strained, awkward_dir, str(tmp_path))
    assert (
        dict(rows_of(new_movies, "movie_id", "n_ratings"))
        == Counter(row[0] for row in ratings)
        != {}
    )
    expected = MOVIES | by_hand.solve_factors(ratings, USERS)
    saved = by_hand.vectors(
        load_model(strained, str(tmp_path / "model")).movies.collect()
    )
    assert saved.keys() == expected.keys()
    np.testing.assert_allclose(
        [saved[movie] for movie in expected], list(expected.values()), atol=1e-5
    )


def test_overwriting_input_model_raises(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="being read"):
        fold_in_new_users(
            spark, awkward_dir, str(tmp_path), model_dir=f"file:{tmp_path}/model/"
        )


def test_refit_reports_losses_and_resumes_from_last_checkpoint(
    spark, awkward_dir, tmp_path
):
    movies, expected = MOVIES, []
    for iteration in (1, 2):
        users = by_hand.solve_factors(RATINGS, movies)
        movies = by_hand.solve_factors(
            [(movie, user, rating) for user, movie, rating in RATINGS], users
        )
        squared_error = sum(
            (rating - users[user] @ movies[movie]) ** 2
            for user, movie, rating in RATINGS
        )
        l2_penalty = sum(
            users[user] @ users[user] + movies[movie] @ movies[movie]
            for user, movie, _ in RATINGS
        )
        expected.append(
            (
                iteration,
                len(RATINGS),
                squared_error + 0.1 * l2_penalty,
                (squared_error / len(RATINGS)) ** 0.5,
            )
        )

    warm_start_refit(spark, awkward_dir, str(tmp_path), iterations=1)
    checkpoint_files = sorted(tmp_path.glob("iterations/*/1/*/*.parquet"))
    losses = warm_start_refit(spark, awkward_dir, str(tmp_path), iterations=2)
    np.testing.assert_allclose(rows_of(losses), expected, rtol=1e-9)
    assert sorted(tmp_path.glob("iterations/*/1/*/*.parquet")) == checkpoint_files != []
    for movie, features in load_model(spark, str(tmp_path / "model")).movies.collect():
        np.testing.assert_allclose(features, movies[movie], atol=1e-5)


def test_blocked_refit_matches_broadcast_refit(spark, strained, awkward_dir, tmp_path):
    def run_refit(session, name: str) -> tuple[list, dict]:
        losses = rows_of(
            warm_start_refit(session, awkward_dir, str(tmp_path / name), iterations=2)
        )
        return losses, dict(
            rows_of(load_model(session, str(tmp_path / name / "model")).users)
        )

    (losses, users), (block_losses, block_users) = run_refit(
        spark, "broadcast"
    ), run_refit(strained, "blocks")
    np.testing.assert_allclose(block_losses, losses, rtol=1e-9)
    assert list(block_users) == list(users) != []
    np.testing.assert_allclose(
        list(block_users.values()), list(users.values()), atol=1e-6
    )


def test_refit_ignores_existing_checkpoints_when_ratings_change(
    spark, awkward_dir, tmp_path
):
    warm_start_refit(spark, awkward_dir, str(tmp_path / "out"), iterations=1)
    movie = next(iter(MOVIES))
    changed_tables = {
        "ratings": [(1, 77, movie, 4.0, 0)],
        "movie_factors": TABLES["movie_factors"],
    }
    losses = warm_start_refit(
        spark,
        awkward.write_tables(tmp_path, changed_tables),
        str(tmp_path / "out"),
        iterations=1,
    )
    assert rows_of(losses, "n_ratings") == [(1,)]
    assert rows_of(
        load_model(spark, str(tmp_path / "out" / "model")).users, "user_id"
    ) == [(77,)]


@pytest.mark.parametrize(
    "job", [fold_in_new_users, fold_in_new_movies, warm_start_refit]
)
def test_empty_input_returns_no_rows(spark, strained, empty_dir, job):
    assert job(spark, empty_dir).isEmpty() and job(strained, empty_dir).isEmpty()
