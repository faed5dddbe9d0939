"""Tests that the block solver produces the same factors as the join solver with far less shuffling."""

from __future__ import annotations

import numpy as np
import pytest

from reelmill.operators.joins import FactTable
from reelmill.operators.least_squares import aggregate_rating_pairs, solve_side
from reelmill.operators.rating_blocks import RatingBlocks, SideSolver
from reelmill.operators.sides import OTHER_KEY
from reelmill.sources.storage import materialize
from tests.compare import rows_of, measure_shuffles

RANK = 10


@pytest.fixture(scope="module")
def pairs(strained):
    """Return synthetic rating pairs, with a third of the ratings on one movie and IDs exceeding 32 bits."""
    user_expr = "pmod(xxhash64(id), 2000) * 4294967296 AS user_id"
    movie_expr = "if(id % 3 = 0, -7, pmod(xxhash64(id, 1), 300)) AS movie_id"
    return materialize(
        aggregate_rating_pairs(
            strained.range(60_000).selectExpr(
                user_expr, movie_expr, "id % 10 / 2 + 0.5 AS rating"
            )
        )
    )


def make_factors_df(pairs_df, key):
    features_expr = f"transform(sequence(1, {RANK}), i -> float(pmod(xxhash64({key}, i), 997) / 997)) AS features"
    return materialize(pairs_df.select(key).distinct().selectExpr(key, features_expr))


@pytest.mark.parametrize("key", OTHER_KEY)
def test_block_factors_match_join_solver_including_ids_split_across_blocks(pairs, key):
    fixed_factors_df = make_factors_df(pairs, OTHER_KEY[key])
    blocks = RatingBlocks(pairs, key, block_pairs=3000)
    actual = rows_of(blocks.solve(fixed_factors_df, RANK, 0.1))
    expected = rows_of(
        solve_side(FactTable(pairs, OTHER_KEY), key, fixed_factors_df, RANK, 0.1),
        key,
        "features",
    )
    assert [row[0] for row in actual] == [row[0] for row in expected]
    np.testing.assert_allclose(
        [row[1] for row in actual], [row[1] for row in expected], atol=1e-5
    )
    split_ids = rows_of(
        blocks.in_blocks(fixed_factors_df, RANK, 0.1).dropna(subset="terms"), "id"
    )
    assert (
        set(split_ids) == ({(-7,)} if key == "movie_id" else set())
        and len(split_ids) != 1
    )


def test_block_losses_match_join_solver_including_ids_split_across_blocks(pairs):
    fixed_factors_df = make_factors_df(pairs, "user_id")
    metric_cols = ("n_ratings", "squared_error", "loss", "other_penalty")
    actual_df = RatingBlocks(pairs, "movie_id", block_pairs=9000).solutions(
        fixed_factors_df, RANK, 0.1
    )
    expected_df = solve_side(
        FactTable(pairs, OTHER_KEY), "movie_id", fixed_factors_df, RANK, 0.1
    )
    assert actual_df.dtypes == expected_df.dtypes
    np.testing.assert_allclose(
        *(rows_of(df, "movie_id", *metric_cols) for df in (actual_df, expected_df)),
        rtol=1e-9,
    )


def test_iteration_shuffles_each_vector_once_per_block_and_no_ratings(pairs):
    fixed_factors_df = make_factors_df(pairs, "movie_id")
    blocks = RatingBlocks(pairs, "user_id")
    routes = rows_of(blocks.routed(fixed_factors_df), "block", "partner")
    block_shuffle = measure_shuffles(blocks.in_blocks(fixed_factors_df, RANK, 0.1))
    assert block_shuffle.rows == fixed_factors_df.count() + len(set(routes))
    with FactTable(pairs, OTHER_KEY).reusing_shuffles() as fact_table:
        assert (
            block_shuffle.bytes
            < measure_shuffles(
                solve_side(fact_table, "user_id", fixed_factors_df, RANK, 0.1)
            ).bytes
            / 2
        )


@pytest.mark.parametrize("block_pairs", [20_000, 160])
def test_iteration_over_user_blocks_matches_movie_factors_from_two_joins(
    pairs, block_pairs
):
    """Every ninth movie is split into a long tail. With small blocks, high-volume users span several blocks."""
    long_tail_expr = "if(movie_id % 9 = 0, 1000 + pmod(xxhash64(user_id, movie_id), 300), movie_id) AS movie_id"
    subset_df = pairs.filter(f"user_id < {100 << 32}").selectExpr(
        "user_id", long_tail_expr, "stars / n AS rating"
    )
    subset_df = materialize(aggregate_rating_pairs(subset_df))
    initial_factors_df = make_factors_df(subset_df, "movie_id")
    fact_table = FactTable(subset_df, OTHER_KEY)
    actual = rows_of(
        RatingBlocks(subset_df, "user_id", block_pairs).next_partners(
            initial_factors_df, RANK, 0.1
        )
    )
    user_factors_df = solve_side(fact_table, "user_id", initial_factors_df, RANK, 0.1)
    expected = rows_of(
        solve_side(fact_table, "movie_id", user_factors_df, RANK, 0.1),
        "movie_id",
        "features",
    )
    assert [row[0] for row in actual] == [row[0] for row in expected]
    np.testing.assert_allclose(
        [row[1] for row in actual], [row[1] for row in expected], atol=1e-5
    )


def test_solving_movies_routes_each_user_vector_once_and_matches_join_losses(pairs):
    ratings_df = pairs.selectExpr("user_id", "movie_id", "stars / n AS rating")
    user_factors_df = make_factors_df(pairs, "user_id")
    shuffled_row_counts = []

    def measure_and_materialize(solved_df):
        shuffled_row_counts.append(measure_shuffles(solved_df).rows)
        return materialize(solved_df)

    actual_df = SideSolver(ratings_df, RANK, 0.1).solve(
        "movie_id", user_factors_df, measure_and_materialize
    )
    expected_df = solve_side(
        FactTable(aggregate_rating_pairs(ratings_df), OTHER_KEY),
        "movie_id",
        user_factors_df,
        RANK,
        0.1,
    )
    compared_cols = ("movie_id", "n_ratings", "squared_error", "loss", "other_penalty")
    np.testing.assert_allclose(
        rows_of(actual_df, *compared_cols),
        rows_of(expected_df, *compared_cols),
        rtol=1e-9,
    )
    # Users are joined to the hot keys, then partitioned. Each movie shuffles its sum of squares and a partial sum per block.
    n_blocks = pairs.sparkSession.sparkContext.defaultParallelism
    assert (
        shuffled_row_counts[0]
        <= 2 * user_factors_df.count() + (1 + n_blocks) * actual_df.count()
    )
