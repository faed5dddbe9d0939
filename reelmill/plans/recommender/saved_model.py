"""Batch inference and incremental updates for a saved model.

The model is loaded from ``model_dir``, such as a training job's ``model`` directory. By default it
is loaded from ``user_factors`` and ``movie_factors`` in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmill.functions.ratings import is_valid_rating
from reelmill.operators import clusters, recommendations
from reelmill.operators.cooccurrence import find_co_liked_movies as co_liked
from reelmill.operators.factorization import (
    FactorModel,
    FitSettings,
    fold_in_movies,
    fold_in_users,
    load_model,
    load_vectors,
    save_model,
    score_pairs,
)
from reelmill.operators.refit import refit
from reelmill.sources.files import write_table
from reelmill.sources.storage import join_path, resolve_output_folder, is_same_path
from reelmill.sources.tables import read_table


def score_with_saved_model(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score the ratings with a saved model, dropping rows with a cold-start user or movie."""
    return score_pairs(
        load_model(spark, model_dir or data_dir), read_table(spark, data_dir, "ratings")
    )


def recommend_unseen_movies(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend the top ``k`` unrated movies, with titles, for each user in the model."""
    model = load_model(spark, model_dir or data_dir)
    top_movies = recommendations.recommend_unseen(
        model, read_table(spark, data_dir, "ratings"), k
    )
    return recommendations.with_titles(
        top_movies, read_table(spark, data_dir, "movies")
    )


def movie_audiences(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """For each movie in the model, find the ``k`` highest-scoring users who have not rated it."""
    model = load_model(spark, model_dir or data_dir)
    return recommendations.find_audiences(
        model, read_table(spark, data_dir, "ratings"), k
    )


def similar_movies(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours by cosine similarity of their factor vectors."""
    return recommendations.find_similar_movies(
        *load_vectors(spark, model_dir or data_dir, "movie"), k
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Find each user's ``k`` approximate nearest neighbours in the model's latent factor space."""
    return recommendations.find_similar_users(
        *load_vectors(spark, model_dir or data_dir, "user"), k
    )


def cold_user_fallback(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend the ``k`` most-liked movies that each cold-start user has not rated."""
    known_users = read_table(spark, model_dir or data_dir, "user_factors")
    return recommendations.recommend_popular_unseen(
        read_table(spark, data_dir, "ratings"), known_users, k
    )


def co_liked_movies(
    spark: SparkSession, data_dir: str, *, k: int = 10, least_common: int = 3
) -> DataFrame:
    """For each movie, find the ``k`` movies most often liked by the same users. No model is required."""
    return co_liked(read_table(spark, data_dir, "ratings"), k, least_common)


def user_taste_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    n_clusters: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Cluster users by their factor vectors and write the centroids to ``centres``."""
    output_path = resolve_output_folder(spark, output_dir, "user_taste_clusters")
    user_factors, rank = load_vectors(spark, model_dir or data_dir, "user")
    assignments = clusters.assign_clusters(user_factors, n_clusters, seed)
    centroids = write_table(
        clusters.compute_centroids(assignments, rank), join_path(output_path, "centres")
    )
    return clusters.compute_centroid_distances(assignments, centroids, rank)


def _load_base_model(
    spark: SparkSession, model_dir: str, target_dir: str
) -> FactorModel:
    if is_same_path(spark, model_dir, target_dir):
        raise ValueError(
            f"The model in {target_dir} cannot be replaced while it is being read"
        )
    return load_model(spark, model_dir)


def fold_in_new_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    regularisation: float = FitSettings.regularisation,
) -> DataFrame:
    """Compute factors for new users without retraining, and save the updated model to ``model``."""
    target_dir = join_path(
        resolve_output_folder(spark, output_dir, "fold_in_new_users"), "model"
    )
    model = _load_base_model(spark, model_dir or data_dir, target_dir)
    ratings = read_table(spark, data_dir, "ratings").filter(is_valid_rating())
    fold_in_result = fold_in_users(model, ratings, regularisation)
    new_factors = fold_in_result.select(
        "user_id", "n_ratings", "loss", col("features").cast("array<float>")
    )
    user_factors = model.users.unionByName(new_factors.select("user_id", "features"))
    save_model(FactorModel(user_factors, model.movies, model.rank), target_dir)
    return new_factors


def fold_in_new_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    regularisation: float = FitSettings.regularisation,
) -> DataFrame:
    """Compute factors for new movies without retraining, and save the updated model to ``model``."""
    target_dir = join_path(
        resolve_output_folder(spark, output_dir, "fold_in_new_movies"), "model"
    )
    model = _load_base_model(spark, model_dir or data_dir, target_dir)
    ratings = read_table(spark, data_dir, "ratings").filter(is_valid_rating())
    fold_in_result = fold_in_movies(model, ratings, regularisation)
    new_factors = fold_in_result.select(
        "movie_id", "n_ratings", col("features").cast("array<float>")
    )
    movie_factors = model.movies.unionByName(new_factors.select("movie_id", "features"))
    save_model(FactorModel(model.users, movie_factors, model.rank), target_dir)
    return new_factors


def warm_start_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    iterations: int = 3,
    regularisation: float = FitSettings.regularisation,
) -> DataFrame:
    """Refit on current ratings, warm-starting from the saved movie factors, and return the loss per iteration.

    Writes ``model``. A rerun with the same ``output_dir`` resumes after the last completed iteration if
    the ratings, initial factors and settings are unchanged; otherwise it restarts from the beginning.
    """
    output_path = resolve_output_folder(spark, output_dir, "warm_start_refit")
    ratings = read_table(spark, data_dir, "ratings").filter(is_valid_rating())
    initial_factors, rank = load_vectors(spark, model_dir or data_dir, "movie")
    model, losses = refit(
        initial_factors,
        rank,
        ratings,
        join_path(output_path, "iterations"),
        iterations,
        regularisation,
    )
    save_model(model, join_path(output_path, "model"))
    return losses
