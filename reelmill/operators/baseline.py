"""Baseline recommender: the global mean plus per-user and per-movie biases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from reelmill.operators.least_squares import materialize_rating_pairs
from reelmill.operators.sides import OTHER_KEY, SIDES, union_sides
from reelmill.sources.storage import materialize, release

# Size of one lookup row: an id and its bias.
_OFFSET_BYTES = 16


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Return ``n_ratings`` and ``estimate`` (global mean plus bias) per ``side`` and ``id``.

    Movie and user biases are updated alternately. Each bias is the sum of the residuals after subtracting
    the mean and the other side's biases, divided by ``n_ratings + damping``.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    with materialize_rating_pairs(ratings).reusing_shuffles() as pairs:
        counts = (count_distinct(key).alias(key) for key in SIDES.values())
        stats = pairs.rows.agg(
            (F.sum("stars") / F.sum("n")).alias("mean"), *counts
        ).first()
        mean = stats.mean or 0.0
        n_ratings = F.sum("n")
        residual_sum = F.sum(col("stars") - col("n") * (col("offset") + mean))
        bias_aggs = n_ratings.alias("n_ratings"), (
            residual_sum / (n_ratings + damping)
        ).alias("offset")

        def update_biases(key: str, fixed: DataFrame) -> DataFrame:
            join_key = OTHER_KEY[key]
            joined = pairs.join(
                fixed.select(join_key, "offset"),
                join_key,
                lookup_bytes=_OFFSET_BYTES * stats[join_key],
            )
            return joined.groupBy(key).agg(*bias_aggs)

        movies = (
            pairs.rows.withColumn("offset", lit(0.0))
            .groupBy("movie_id")
            .agg(*bias_aggs)
        )
        for _ in range(iterations - 1):
            previous, movies = movies, materialize(
                update_biases("movie_id", update_biases("user_id", movies))
            )
            release(previous)
        users = materialize(update_biases("user_id", movies))

    estimate = (col("offset") + mean).alias("estimate")
    return union_sides(users, movies).select("side", "id", "n_ratings", estimate)
