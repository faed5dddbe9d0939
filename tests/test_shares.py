"""Tests that per-task partial sums add up to each movie's normal equations and are compact for rare movies."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelmill.operators.equations import PairBatch, to_matrix, count_equation_terms
from reelmill.operators.shares import merge_partial_sums, compute_partial_sums

RANK = 10


def test_partial_sums_merge_into_normal_equations_and_list_raters_of_rare_movies():
    rng = np.random.default_rng(0)
    movie_ids = np.arange(400) * 7 - 50
    expected = np.zeros((len(movie_ids), count_equation_terms(RANK)))
    tasks = [[], [], []]
    for batch_index in range(12):
        n_pairs = rng.integers(1, 9, size=30)
        user_factors = rng.random((30, RANK))
        movie_indices = (rng.random(n_pairs.sum()) ** 4 * len(movie_ids)).astype(
            np.int64
        )
        rating_counts = rng.integers(1, 4, size=len(movie_indices))
        rating_sums = rng.random(len(movie_indices))
        tasks[batch_index % 2].append(
            (
                PairBatch(None, n_pairs, movie_indices, rating_counts, rating_sums),
                user_factors,
            )
        )
        for movie_index, count, total, vector in zip(
            movie_indices,
            rating_counts,
            rating_sums,
            np.repeat(user_factors, n_pairs, axis=0),
        ):
            expected[movie_index] += [
                count,
                *(total * vector),
                *(count * np.outer(vector, vector))[np.triu_indices(RANK)],
            ]

    partial_sums = [compute_partial_sums(task, movie_ids, RANK) for task in tasks]
    merged = merge_partial_sums(pa.concat_tables(partial_sums), RANK)
    has_ratings = expected[:, 0] > 0
    assert merged["id"].to_pylist() == movie_ids[has_ratings].tolist()
    np.testing.assert_allclose(
        to_matrix(merged["terms"], count_equation_terms(RANK)), expected[has_ratings]
    )
    n_raters = np.bincount(np.concatenate([pairs.places for pairs, _ in tasks[0]]))
    lengths = [
        len(row["terms"]) + len(row["raters"]) for row in partial_sums[0].to_pylist()
    ]
    assert (
        lengths
        == np.minimum(
            n_raters[n_raters > 0] * (2 + RANK), count_equation_terms(RANK)
        ).tolist()
    )
