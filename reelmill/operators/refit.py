"""Warm-start ALS from saved movie factors, checkpointing each iteration."""

from __future__ import annotations

import hashlib
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from reelmill.operators.factorization import FactorModel
from reelmill.operators.joins import lookup_join
from reelmill.operators.least_squares import solution_schema, compute_total_loss
from reelmill.operators.rating_blocks import SideSolver
from reelmill.operators.sides import SIDES
from reelmill.sources import storage
from reelmill.sources.files import write_table


def refit(
    initial_factors: DataFrame,
    rank: int,
    ratings: DataFrame,
    base_dir: str,
    iterations: int,
    regularisation: float,
) -> tuple[FactorModel, DataFrame]:
    """Run ALS from the initial movie factors and return the model and its error after each iteration.

    Each iteration solves for the user factors with the movies fixed, then for the movie factors with the
    users fixed, so the loss never increases. Ratings of movies without an initial vector are ignored.
    Iterations are checkpointed in ``base_dir`` under a fingerprint of the inputs and hyperparameters, and
    completed iterations are skipped on a rerun.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    spark = ratings.sparkSession
    base_dir = storage.join_path(
        base_dir, _compute_fingerprint(initial_factors, ratings, rank, regularisation)
    )
    checkpoints = [
        storage.join_path(base_dir, str(iteration))
        for iteration in range(1, iterations + 1)
    ]

    def read_checkpoint(checkpoint: str, side: str) -> DataFrame:
        return spark.read.schema(solution_schema(SIDES[side])).parquet(
            storage.join_path(checkpoint, side)
        )

    def solve(
        solver: SideSolver, checkpoint: str, side: str, fixed_factors: DataFrame
    ) -> DataFrame:
        return solver.solve(
            SIDES[side],
            fixed_factors,
            partial(write_table, path=storage.join_path(checkpoint, side)),
        )

    completed = list(
        takewhile(
            lambda checkpoint: storage.is_finished(spark, checkpoint), checkpoints
        )
    )
    if completed != checkpoints:
        movie_factors = (
            read_checkpoint(completed[-1], "movie") if completed else initial_factors
        )
        known_movies = initial_factors.select("movie_id")
        train_ratings = lookup_join(
            ratings, known_movies, "movie_id", "left_semi", spread_by=["row_id"]
        )
        solver = SideSolver(train_ratings, rank, regularisation)
        for checkpoint in checkpoints[len(completed) :]:
            movie_factors = solve(
                solver,
                checkpoint,
                "movie",
                solve(solver, checkpoint, "user", movie_factors),
            )
            storage.mark_finished(spark, checkpoint)

    losses = (
        compute_total_loss(read_checkpoint(checkpoint, "movie")).select(
            lit(iteration).alias("round_no"), "*"
        )
        for iteration, checkpoint in enumerate(checkpoints, start=1)
    )
    model = FactorModel(
        read_checkpoint(checkpoints[-1], "user"),
        read_checkpoint(checkpoints[-1], "movie"),
        rank,
    )
    return model, reduce(DataFrame.union, losses).filter(col("n_ratings") > 0)


def _compute_fingerprint(
    factors: DataFrame, ratings: DataFrame, *hyperparams: float
) -> str:
    """Hash the initial factors, ratings and hyperparameters, independently of row order."""

    def checksum(df: DataFrame, *columns: str) -> tuple:
        return tuple(
            df.agg(count("*"), F.sum(xxhash64(*columns).cast("decimal(20)"))).first()
        )

    components = (
        checksum(factors, "movie_id", "features"),
        checksum(ratings, *SIDES.values(), "rating"),
        hyperparams,
    )
    return hashlib.sha256(repr(components).encode()).hexdigest()[:16]
