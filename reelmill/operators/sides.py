"""Helpers for the user and movie sides of the ratings matrix. User and movie ids may overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

SIDES = {"user": "user_id", "movie": "movie_id"}
OTHER_KEY = {"user_id": "movie_id", "movie_id": "user_id"}


def union_sides(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie rows into one DataFrame keyed by ``side`` and ``id``."""
    user_rows, movie_rows = (
        df.select(lit(side).alias("side"), col(key).alias("id"), *df.drop(key).columns)
        for df, (side, key) in zip((users, movies), SIDES.items())
    )
    return user_rows.unionByName(movie_rows)


def explode_sides(pairs: DataFrame) -> DataFrame:
    """Unpivot each row into one user row and one movie row, keyed by ``side`` and ``id``."""
    side_cols = [col(key).alias(side) for side, key in SIDES.items()]
    return pairs.unpivot(pairs.drop(*SIDES.values()).columns, side_cols, "side", "id")


def count_ratings_by_side(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and the rating sum (``stars``) for each ``side`` (user or movie) and ``id``."""
    unpivoted = explode_sides(ratings.select(*SIDES.values(), "rating"))
    return unpivoted.groupBy("side", "id").agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("stars")
    )
