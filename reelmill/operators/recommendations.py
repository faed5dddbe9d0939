"""Top-k recommendations and nearest-neighbour search for users and movies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    least,
    lit,
    sequence,
)

from reelmill.functions.ratings import is_like
from reelmill.operators.factorization import FactorModel
from reelmill.operators.joins import lookup_join
from reelmill.operators.matching import (
    find_approximate_neighbours,
    find_top_matches,
    normalize_vectors,
)
from reelmill.operators.ordering import number_rows, top_k
from reelmill.operators.tile_scores import RankingSettings
from reelmill.sources.storage import materialize

SIMILARITY_DECIMALS = 9


def _find_top_unrated(
    queries: DataFrame,
    query_key: str,
    items: DataFrame,
    item_key: str,
    ratings: DataFrame,
    k: int,
) -> DataFrame:
    column_mapping = {query_key: "query_id", item_key: "item_id"}
    matches = find_top_matches(
        queries.select(query_key, "features").withColumnsRenamed(column_mapping),
        items.select(item_key, "features").withColumnsRenamed(column_mapping),
        RankingSettings(k),
        excluded=ratings.select(query_key, item_key).withColumnsRenamed(column_mapping),
    )
    return matches.toDF(query_key, "place", item_key, "score")


def recommend_unseen(model: FactorModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """For each user in the model, return the ``k`` highest-scoring movies they have not rated."""
    return _find_top_unrated(
        model.users, "user_id", model.movies, "movie_id", ratings, k
    )


def find_audiences(model: FactorModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """For each movie in the model, return the ``k`` highest-scoring users who have not rated it."""
    return _find_top_unrated(
        model.movies, "movie_id", model.users, "user_id", ratings, k
    )


def with_titles(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Add each movie's ``title``; null if the catalogue does not list it."""
    titles = movies.select("movie_id", "title")
    joined = lookup_join(
        recommendations, titles, "movie_id", "left", spread_by=["user_id"]
    )
    return joined.select(*recommendations.columns, "title")


def find_similar_movies(movie_factors: DataFrame, rank: int, k: int = 10) -> DataFrame:
    """Find each movie's exact ``k`` nearest neighbours by cosine similarity, excluding itself."""
    unit_vectors = normalize_vectors(movie_factors.select("movie_id", "features"), rank)
    matches = find_top_matches(
        unit_vectors.toDF("query_id", "features"),
        unit_vectors.toDF("item_id", "features"),
        RankingSettings(k, SIMILARITY_DECIMALS, skip_self=True),
    )
    return matches.toDF("movie_id", "place", "similar_movie_id", "similarity")


def find_similar_users(user_factors: DataFrame, rank: int, k: int = 10) -> DataFrame:
    """Find each user's approximate ``k`` nearest neighbours by cosine; an all-pairs search is too costly."""
    unit_vectors = normalize_vectors(
        user_factors.select(col("user_id").alias("id"), "features"), rank
    )
    return find_approximate_neighbours(unit_vectors, k).toDF(
        "user_id", "place", "neighbour_id", "similarity"
    )


def recommend_popular_unseen(
    ratings: DataFrame, known_users: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend the ``k`` most-liked unrated movies to each cold-start user (one not in ``known_users``).

    For a user who has rated ``n`` of the ranked movies, only the top ``n + k`` need to be considered,
    so the candidate count is bounded by the number of ratings plus ``k`` per user.
    """
    likes_by_movie = ratings.filter(is_like()).groupBy("movie_id")
    popularity = likes_by_movie.agg((-count_distinct("user_id")).alias("minus_fans"))
    ranked_movies, n_ranked = number_rows(
        popularity, ["minus_fans", "movie_id"], "chart_no"
    )

    with_user = ratings.filter(col("user_id").isNotNull())
    cold_start = lookup_join(
        with_user,
        known_users.select("user_id"),
        "user_id",
        "left_anti",
        spread_by=["row_id"],
    )
    pairs = cold_start.select("user_id", "movie_id").distinct()
    ranked_pairs = lookup_join(
        pairs, ranked_movies, "movie_id", "left", spread_by=["user_id"]
    )
    rated_ranks = materialize(ranked_pairs.select("user_id", "chart_no"))
    candidates = (
        rated_ranks.groupBy("user_id")
        .agg(least(count("chart_no") + k, lit(n_ranked)).alias("depth"))
        .filter(col("depth") > 0)
        .select(
            "user_id", explode(sequence(lit(0), col("depth") - 1)).alias("chart_no")
        )
        .join(rated_ranks, ["user_id", "chart_no"], "left_anti")
    )
    top_candidates = top_k(candidates, ["user_id"], ["chart_no"], k)
    return lookup_join(
        top_candidates, ranked_movies, "chart_no", spread_by=["user_id"]
    ).select("user_id", "place", "movie_id", (-col("minus_fans")).alias("n_fans"))
