"""Evaluate predictions: overall error, error by segment, ranking metrics and model comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    min_by,
    sqrt,
    when,
)

from reelmill.functions.numbers import is_finite, root_mean_square
from reelmill.functions.ratings import (
    MAX_RATING,
    LIKE_THRESHOLD,
    RATING_STEP,
    prediction_error,
    parse_genres,
    max_by_ordering,
    is_like,
    is_on_rating_scale,
    is_scored,
    is_valid_rating,
)
from reelmill.operators.factorization import FactorModel, score_pairs
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import top_k
from reelmill.operators.recommendations import recommend_unseen
from reelmill.sources.storage import materialize

# Minimum rating count of each user activity band.
ACTIVITY_BANDS = (0, 1, 20, 100, 500)
UNKNOWN_GENRE = "unknown"


def rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with ``n_rows``, ``n_scored`` and the scored rows' ``rmse`` (null if there are none)."""
    return predictions.agg(
        count("*").alias("n_rows"),
        count_if(is_scored()).alias("n_scored"),
        root_mean_square(when(is_scored(), prediction_error())).alias("rmse"),
    )


def compute_rmse_with_baseline(
    predictions: DataFrame, train_mean: float | None
) -> DataFrame:
    """Return one row with ``n_scored``, ``rmse`` and the ``baseline_rmse`` of predicting the training mean."""
    return predictions.filter(is_scored()).agg(
        count("*").alias("n_scored"),
        root_mean_square(prediction_error()).alias("rmse"),
        root_mean_square(prediction_error(lit(train_mean))).alias("baseline_rmse"),
    )


def _sum_errors_by_key(predictions: DataFrame, key: str) -> DataFrame:
    """Pre-aggregate errors to one row per key, so that hot users or movies do not skew downstream joins."""
    error = prediction_error()
    return (
        predictions.filter(is_scored())
        .groupBy(key)
        .agg(
            count("*").alias("n"),
            F.sum(error).alias("signed"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
    )


def _mean_error(error_sum_col: str) -> Column:
    return F.sum(error_sum_col) / F.sum("n")


def compute_error_by_genre(predictions: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute RMSE per genre. A row has full weight in each of its movie's genres."""
    genres = explode_outer(parse_genres("genres"))
    return (
        _sum_errors_by_key(predictions, "movie_id")
        .join(movies, "movie_id", "left")
        .withColumn("genre", genres)
        .fillna({"genre": UNKNOWN_GENRE})
        .groupBy("genre")
        .agg(
            count("movie_id").alias("n_movies"),
            F.sum("n").alias("n_scored"),
            sqrt(_mean_error("squared")).alias("rmse"),
        )
    )


def compute_error_by_activity(
    predictions: DataFrame, ratings: DataFrame, bands: Sequence[int] = ACTIVITY_BANDS
) -> DataFrame:
    """Compute error metrics per activity band, binning users by their rating count."""
    rating_count = coalesce("count", lit(0))
    band_from = array_max(
        array(
            *(when(rating_count >= lower_bound, lower_bound) for lower_bound in bands)
        )
    )
    return (
        _sum_errors_by_key(predictions, "user_id")
        .join(ratings.groupBy("user_id").count(), "user_id", "left")
        .groupBy(band_from.alias("band_from"))
        .agg(
            count("user_id").alias("n_users"),
            F.sum("n").alias("n_scored"),
            sqrt(_mean_error("squared")).alias("rmse"),
            _mean_error("absolute").alias("mae"),
            _mean_error("signed").alias("mean_error"),
        )
    )


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compute the mean prediction and mean rating per half-star prediction band."""
    prediction = col("prediction").cast("double")
    clipped = least(greatest(prediction, lit(0.0)), lit(MAX_RATING))
    return (
        predictions.filter(is_scored())
        .groupBy(floor(clipped / RATING_STEP).cast("int").alias("band"))
        .agg(
            count("*").alias("n_scored"),
            avg(prediction).alias("mean_prediction"),
            avg("rating").alias("mean_rating"),
            count_if(~is_on_rating_scale(prediction)).alias("n_off_scale"),
        )
    )


def compute_ranking_metrics(predictions: DataFrame, k: int = 10) -> DataFrame:
    """Compute precision and NDCG over each user's top ``k`` predictions."""
    unique_pairs = materialize(
        predictions.filter(is_valid_rating() & is_finite("prediction"))
        .groupBy("user_id", "movie_id")
        .agg(
            F.min("row_id").alias("row_id"),
            min_by("rating", "row_id").alias("rating"),
            min_by("prediction", "row_id").alias("prediction"),
        )
    )
    # Join three small aggregates, since a single window would put all of a user's rows in one task.
    dcg = F.sum(col("rating") / log2(col("place") + 1))
    movie_counts = unique_pairs.groupBy("user_id").agg(count("*").alias("n_movies"))
    top_k_metrics = (
        top_k(unique_pairs, ["user_id"], [desc("prediction"), "row_id"], k)
        .groupBy("user_id")
        .agg(
            dcg.alias("gain"),
            avg((col("rating") >= LIKE_THRESHOLD).cast("int")).alias("liked"),
        )
    )
    ideal_dcg = (
        top_k(unique_pairs, ["user_id"], [desc("rating")], k)
        .groupBy("user_id")
        .agg(dcg.alias("ideal"))
    )
    return (
        movie_counts.join(top_k_metrics, "user_id")
        .join(ideal_dcg, "user_id")
        .select(
            "user_id",
            "n_movies",
            col("liked").alias(f"precision_at_{k}"),
            least(col("gain") / col("ideal"), lit(1.0)).alias(f"ndcg_at_{k}"),
        )
    )


def compute_recall_at_k(
    model: FactorModel, train: DataFrame, test: DataFrame, k: int = 10
) -> DataFrame:
    """Compute each user's recall at ``k``, treating unseen movies they liked in ``test`` as relevant.

    Candidates are the movies that occur in ``train``, but not in the user's own training rows.
    """
    pair_key = ["user_id", "movie_id"]
    seen = materialize(train.select(*pair_key).distinct())
    candidates = materialize(
        model.movies.join(seen.select("movie_id").distinct(), "movie_id")
    )
    unseen_likes = (
        test.filter(is_like())
        .select(*pair_key)
        .distinct()
        .join(seen, pair_key, "left_anti")
    )
    relevant = materialize(
        lookup_join(
            unseen_likes, candidates, "movie_id", "left_semi", spread_by=pair_key
        )
    )
    # Generate recommendations only for users with at least one relevant movie.
    users = model.users.join(relevant.select("user_id").distinct(), "user_id")
    recommendations = recommend_unseen(
        FactorModel(users, candidates, model.rank), seen, k
    )
    recall_by_user = (
        relevant.join(recommendations, pair_key, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_relevant"),
            count("place").alias("n_hits"),
            (count("place") / count("*")).alias("recall"),
            F.min("place").alias("first_hit"),
        )
    )
    return recall_by_user.join(model.users, "user_id", "left_semi")


def compare_with_model(predictions: DataFrame, model: FactorModel) -> DataFrame:
    """Return one summary row comparing served predictions with a model's scores for the same rows."""
    scored = score_pairs(model, predictions.filter(is_scored()), "score", "double")

    def get_top_movie(score_col: str) -> Column:
        return max_by("movie_id", max_by_ordering(score_col))

    user_stats = scored.groupBy("user_id").agg(
        count("*").alias("n"),
        F.sum(F.pow(prediction_error("prediction"), 2)).alias("served"),
        F.sum(F.pow(prediction_error("score"), 2)).alias("model"),
        F.sum(F.abs(col("score") - col("prediction"))).alias("gap"),
        (get_top_movie("prediction") != get_top_movie("score")).alias("changed"),
    )
    return user_stats.agg(
        coalesce(F.sum("n"), lit(0)).alias("n_compared"),
        count("*").alias("n_users"),
        sqrt(_mean_error("served")).alias("rmse_served"),
        sqrt(_mean_error("model")).alias("rmse_model"),
        _mean_error("gap").alias("mean_gap"),
        count_if("changed").alias("n_changed"),
    )
