"""Alternating least squares (ALS): solve user factors with movie factors fixed, then the reverse, and repeat.

The factors depend only on the ratings, the initial factors and the regularisation. There are two
equivalent execution plans, selected by the size of the movie catalogue:

* If the movie factors are small enough to broadcast, an iteration is one pass over the ratings without
  shuffling them. A user has at most one pair per movie, so even the most active user fits in one row.
  A movie's normal equations are summed across tasks, so popular movies do not cause skew.
* Otherwise, users are partitioned into blocks, and each movie vector is sent once to every block that
  needs it (``RatingBlocks``).

In both plans, user factors stay local to the task that solves them, which emits only partial sums of the
movies' normal equations. Data transfer per iteration therefore grows at most linearly with the ratings.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from reelmill.operators.equations import (
    to_list_array,
    to_matrix,
    count_equation_terms,
    pack_ratings,
    solve_rows,
    solve_terms_batch,
)
from reelmill.operators.least_squares import aggregate_rating_pairs
from reelmill.operators.rating_blocks import RatingBlocks
from reelmill.operators.shares import (
    PARTIAL_SUMS_SCHEMA,
    merge_partial_sums,
    estimate_max_partial_sum_bytes,
    compute_partial_sums,
    solve_partial_sums,
)
from reelmill.session import get_broadcast_threshold
from reelmill.sources.storage import materialize, release

# The movies' normal equations are collected to the driver, so cap their size regardless of session config.
_MOST_EQUATION_BYTES = 64 << 20
_FACTORS_SCHEMA_TEMPLATE = "{} bigint, features array<float>"


class AlsTrainer:
    """ALS trainer that reuses prepared ratings across fits. ``counts`` has ``n`` for each of ``n_movies``."""

    def __init__(self, ratings: DataFrame, counts: DataFrame, n_movies: int) -> None:
        self._ratings = ratings
        self._counts = counts
        self._n_movies = n_movies
        self._layouts: dict[Callable, Any] = {}
        self._storing = threading.Lock()

    def run(
        self, movies: DataFrame, rank: int, iterations: int, regularisation: float
    ) -> tuple[DataFrame, DataFrame]:
        """Run ALS and return the user and movie factors. ``movies`` has an initial vector for every movie."""
        vector_bytes = 8 + 4 * rank
        equation_bytes = 8 * count_equation_terms(rank)
        can_broadcast = self._n_movies * vector_bytes <= get_broadcast_threshold(
            movies.sparkSession
        )
        can_broadcast &= self._n_movies * equation_bytes <= _MOST_EQUATION_BYTES
        return (self._by_broadcast if can_broadcast else self._by_blocks)(
            movies, rank, iterations, regularisation
        )

    def _stored(self, build_layout: Callable[[DataFrame], Any]) -> Any:
        """Return the cached ratings layout, building it only once even across concurrent fits."""
        with self._storing:
            if build_layout not in self._layouts:
                self._layouts[build_layout] = build_layout(self._ratings)
            return self._layouts[build_layout]

    def _by_blocks(
        self, movies: DataFrame, rank: int, iterations: int, regularisation: float
    ) -> tuple[DataFrame, ...]:
        user_blocks = self._stored(_build_user_blocks)
        previous_movies = None
        movies = materialize(movies)
        for _ in range(iterations):
            release(previous_movies)
            previous_movies = movies
            movies = user_blocks.next_partners(movies, rank, regularisation)
        users = user_blocks.solve(previous_movies, rank, regularisation)
        release(previous_movies)
        return users, movies

    def _by_broadcast(
        self, movies: DataFrame, rank: int, iterations: int, regularisation: float
    ) -> tuple[DataFrame, DataFrame]:
        spark = movies.sparkSession
        initial = movies.toArrow().sort_by("movie_id")
        movie_ids = initial["movie_id"].to_numpy()
        movie_factors = to_matrix(initial["features"], rank)
        user_ratings = self._stored(_row_per_user)
        iteration = None
        n_tasks = user_ratings.rdd.getNumPartitions()
        # Collect small partial sums directly to the driver to avoid a shuffle in every iteration.
        solve_on_driver = self._shares_are_small(n_tasks, rank)
        for _ in range(iterations):
            if iteration:
                iteration.catalogue.destroy()
            iteration = _AlsIteration(
                spark.sparkContext.broadcast((movie_ids, movie_factors)), regularisation
            )
            partial_sums = user_ratings.mapInArrow(
                iteration.movie_shares, PARTIAL_SUMS_SCHEMA
            )
            if solve_on_driver:
                solved = solve_terms_batch(
                    merge_partial_sums(partial_sums.toArrow(), rank),
                    rank,
                    regularisation,
                )
            else:
                solved = (
                    solve_partial_sums(partial_sums, n_tasks, rank, regularisation)
                    .toArrow()
                    .sort_by("id")
                )
            movie_factors = to_matrix(solved["features"], rank).astype(np.float32)
        users = user_ratings.mapInArrow(
            iteration.user_vectors, _FACTORS_SCHEMA_TEMPLATE.format("user_id")
        )
        movies = pa.table(
            {"movie_id": movie_ids, "features": to_list_array(movie_factors)}
        )
        return materialize(users), spark.createDataFrame(
            movies, _FACTORS_SCHEMA_TEMPLATE.format("movie_id")
        )

    def _shares_are_small(self, n_tasks: int, rank: int) -> bool:
        if (
            n_tasks * self._n_movies * 8 * count_equation_terms(rank)
            <= _MOST_EQUATION_BYTES
        ):
            return True
        (max_bytes,) = self._counts.agg(
            F.sum(estimate_max_partial_sum_bytes(col("n"), n_tasks, rank))
        ).first()
        return max_bytes <= _MOST_EQUATION_BYTES


def _build_user_blocks(ratings: DataFrame) -> RatingBlocks:
    pairs = materialize(aggregate_rating_pairs(ratings))
    blocks = RatingBlocks(pairs, "user_id")
    release(pairs)
    return blocks


def _row_per_user(ratings: DataFrame) -> DataFrame:
    rated = collect_list(struct("movie_id", "n", "stars")).alias("rated")
    return materialize(
        pack_ratings(aggregate_rating_pairs(ratings).groupBy("user_id").agg(rated))
    )


class _AlsIteration:
    """Executor-side functions for one ALS iteration, using the broadcast movie ids and factors."""

    def __init__(self, catalogue: Broadcast, regularisation: float) -> None:
        self.catalogue = catalogue
        self._regularisation = regularisation

    def user_vectors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for users, factors in solve_rows(
            batches, *self.catalogue.value, self._regularisation
        ):
            yield pa.record_batch(
                {"user_id": users.rows["user_id"], "features": to_list_array(factors)}
            )

    def movie_shares(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        movie_ids, movie_factors = self.catalogue.value
        users = solve_rows(batches, movie_ids, movie_factors, self._regularisation)
        yield from compute_partial_sums(
            users, movie_ids, movie_factors.shape[1]
        ).to_batches()
