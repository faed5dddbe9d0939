"""Non-negative least squares for the user or movie factors, with the other side held fixed.

MLlib's ALS does not expose this step: it cannot warm-start from saved factors, fit only new users,
or split a user or movie that is too large for one task. Here Spark builds the normal equations per
user or movie with a regular aggregation, and NumPy solves the resulting small systems.

The loss of a factor vector is its squared error over its ratings plus ``regularisation`` times the
rating count times its squared norm, as in Zhou et al., "Large-Scale Parallel Collaborative Filtering
for the Netflix Prize" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt

from reelmill.functions.vectors import element_sql
from reelmill.operators.joins import FactTable
from reelmill.operators.sides import OTHER_KEY
from reelmill.session import estimate_size_bytes
from reelmill.sources.storage import materialize

_MAX_FULL_EXCHANGES = 3
_TOLERANCE = 1e-12


def aggregate_rating_pairs(ratings: DataFrame) -> DataFrame:
    """Return the count, sum and sum of squares of the ratings for each user-movie pair.

    These sufficient statistics give the same fit as the raw ratings, including duplicates.
    """
    rating = col("rating").cast("double")
    return ratings.groupBy("user_id", "movie_id").agg(
        count("*").alias("n"),
        F.sum(rating).alias("stars"),
        F.sum(rating * rating).alias("squares"),
    )


def materialize_rating_pairs(ratings: DataFrame) -> FactTable:
    """Materialize the output of ``aggregate_rating_pairs`` for the repeated joins of an iterative fit.

    The pairs are range-partitioned by user first, so most users' sums are complete before any shuffle.
    """
    pair_cols = ["user_id", "movie_id"]
    return FactTable(
        materialize(aggregate_rating_pairs(ratings).repartitionByRange(*pair_cols)),
        pair_cols,
    )


def solution_schema(key: str) -> str:
    """Return the output schema of ``solve_side``."""
    return (
        f"{key} bigint, n_ratings bigint, features array<double>, "
        "squared_error double, loss double, other_penalty double"
    )


def solve_side(
    pairs: FactTable,
    key: str,
    fixed_factors: DataFrame,
    rank: int,
    regularisation: float,
) -> DataFrame:
    """Solve for the factors of each ``key`` (``user_id`` or ``movie_id``), given ``fixed_factors``.

    Only pairs with a fixed factor vector are used. Besides ``features`` and ``n_ratings``, each row
    has its ``squared_error``, its ``loss`` (that error plus its own penalty) and ``other_penalty``
    (the penalty of the fixed factors over its ratings).
    """
    if regularisation <= 0:
        raise ValueError(
            "The regularisation must be positive for the solution to be unique"
        )
    join_key = OTHER_KEY[key]
    element_exprs = (f"{element_sql('features', i)} AS v{i}" for i in range(rank))
    gram_sql = ", ".join(
        f"sum(n * v{i} * v{j})" for i, j in zip(*np.triu_indices(rank))
    )
    target_sql = ", ".join(f"sum(stars * v{i})" for i in range(rank))
    normal_equations = (
        pairs.join(
            fixed_factors.select(join_key, "features"),
            join_key,
            lookup_bytes=estimate_size_bytes(fixed_factors),
        )
        .selectExpr(key, "n", "stars", "squares", *element_exprs)
        .groupBy(key)
        .agg(
            F.sum("n").alias("n_ratings"),
            F.sum("squares").alias("squares"),
            expr(f"array({gram_sql})").alias("gram"),
            expr(f"array({target_sql})").alias("target"),
        )
    )
    solve = partial(_solve_batches, key=key, rank=rank, regularisation=regularisation)
    return normal_equations.mapInArrow(solve, solution_schema(key))


def compute_total_loss(solutions: DataFrame) -> DataFrame:
    """Aggregate ``solve_side`` output into one row with the model's ``n_ratings``, ``loss`` and ``rmse``."""
    return solutions.agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum(col("loss") + col("other_penalty")).alias("loss"),
        sqrt(F.sum("squared_error") / F.sum("n_ratings")).alias("rmse"),
    )


def _solve_batches(
    batches: Iterator[pa.RecordBatch], key: str, rank: int, regularisation: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch_size = batch.num_rows
        gram_upper = (
            batch["gram"]
            .flatten()
            .to_numpy()
            .reshape(batch_size, rank * (rank + 1) // 2)
        )
        targets = batch["target"].flatten().to_numpy().reshape(batch_size, rank)
        n_ratings = batch["n_ratings"].to_numpy()
        sum_squares = batch["squares"].to_numpy()
        solution_columns = compute_solution_columns(
            n_ratings, sum_squares, gram_upper, targets, regularisation
        )
        yield pa.record_batch({key: batch[key], **solution_columns})


def compute_solution_columns(
    n_ratings: np.ndarray,
    sum_squares: np.ndarray,
    gram_upper: np.ndarray,
    targets: np.ndarray,
    regularisation: float,
) -> dict[str, np.ndarray | pa.Array]:
    """Compute the non-key columns of ``solution_schema``, deriving the errors from the aggregates alone."""
    (batch_size, rank), penalties = targets.shape, regularisation * n_ratings
    factors, gram = solve_equations(gram_upper, targets, penalties)
    explained = 2 * np.einsum("ni,ni->n", factors, targets) - np.einsum(
        "ni,nij,nj->n", factors, gram, factors
    )
    squared_error = np.maximum(sum_squares - explained, 0)
    return {
        "n_ratings": n_ratings,
        "features": pa.ListArray.from_arrays(
            np.arange(batch_size + 1) * rank, factors.ravel()
        ),
        "squared_error": squared_error,
        "loss": squared_error + penalties * np.square(factors).sum(axis=1),
        "other_penalty": regularisation * np.trace(gram, axis1=1, axis2=2),
    }


def solve_equations(
    gram_upper: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the non-negative solutions and the full Gram matrices, given their row-major upper triangles."""
    batch_size, rank = targets.shape
    row_idx, col_idx = np.triu_indices(rank)
    gram = np.empty((batch_size, rank, rank))
    gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = gram_upper
    return (
        solve_nonnegative(gram + penalties[:, None, None] * np.eye(rank), targets),
        gram,
    )


def solve_nonnegative(matrices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise ``x'Ax - 2b'x`` over ``x >= 0`` for a batch of positive definite ``A`` and vectors ``b``.

    Uses block principal pivoting (Kim and Park, 2011): solve for the current set of free variables,
    then exchange every infeasible variable. If that stalls, fall back to exchanging one variable
    at a time, which is slower but guaranteed to terminate.
    """
    batch_size, rank = targets.shape
    solutions = np.zeros((batch_size, rank))
    free_masks = np.ones((batch_size, rank), dtype=bool)
    min_infeasible = np.full(batch_size, rank + 1)
    n_stalls = np.zeros(batch_size, dtype=int)
    pending = np.arange(batch_size)
    while pending.size:
        a = matrices[pending]
        b = targets[pending]
        is_free = free_masks[pending]
        reduced = np.where(is_free[:, :, None] & is_free[:, None, :], a, np.eye(rank))
        x = np.linalg.solve(reduced, (b * is_free)[:, :, None])[:, :, 0]
        gradient = np.einsum("nij,nj->ni", a, x) - b
        infeasible = np.where(
            is_free,
            x < -_TOLERANCE * np.abs(x).max(axis=1, keepdims=True),
            gradient < -_TOLERANCE * np.abs(b).max(axis=1, keepdims=True),
        )
        solutions[pending] = np.maximum(x, 0)

        n_infeasible = infeasible.sum(axis=1)
        n_stalls[pending] = np.where(
            n_infeasible < min_infeasible[pending], 0, n_stalls[pending] + 1
        )
        min_infeasible[pending] = np.minimum(min_infeasible[pending], n_infeasible)
        last_infeasible = infeasible & (
            np.cumsum(infeasible, axis=1) == n_infeasible[:, None]
        )
        free_masks[pending] ^= np.where(
            (n_stalls[pending] > _MAX_FULL_EXCHANGES)[:, None],
            last_infeasible,
            infeasible,
        )
        pending = pending[n_infeasible > 0]
    return solutions
