"""Data quality checks, summary statistics and deduplication for ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    percentile,
    stddev_pop,
    struct,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from reelmill.functions.clock import format_month
from reelmill.functions.ratings import (
    RATING_STEP,
    has_user_and_movie_ids,
    is_on_rating_scale,
)
from reelmill.operators.joins import lookup_join

# A theta sketch keeps the 2**14 lowest hashes: exact up to that cardinality, with about 0.8% error above it.
_SKETCH_BITS = 14


def _build_quality_checks() -> dict[str, Column]:
    rating = col("rating")
    return {
        "null_user": col("user_id").isNull(),
        "null_movie": col("movie_id").isNull(),
        "null_rating": rating.isNull(),
        "null_time": col("rated_at").isNull(),
        "out_of_range": rating.isNotNull() & ~is_on_rating_scale(rating),
        "off_step": is_on_rating_scale(rating) & (rating % RATING_STEP != 0),
        "unlisted_movie": col("movie_id").isNotNull() & col("listed").isNull(),
        "repeated_pair": has_user_and_movie_ids() & col("first_of_pair").isNull(),
        "repeated_row": col("first_of_row").isNull(),
    }


def find_quality_failures(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ratings that fail any quality check, with the check names in ``failed_checks``.

    Duplicates are detected by joining the first row of each group back on its unique ``row_id``. This
    avoids skew: a heavily duplicated user-movie pair is never shuffled to a single task.
    """

    def flag_first_rows(flag_col: str, *group_cols: str) -> DataFrame:
        first_rows = ratings.groupBy(*group_cols).agg(F.min("row_id").alias("row_id"))
        return first_rows.select("row_id", lit(True).alias(flag_col))

    listed_movies = movies.select("movie_id", lit(True).alias("listed"))
    failed_checks = array(
        *(when(condition, name) for name, condition in _build_quality_checks().items())
    )
    return (
        lookup_join(ratings, listed_movies, "movie_id", "left", spread_by=["row_id"])
        .join(flag_first_rows("first_of_pair", "user_id", "movie_id"), "row_id", "left")
        .join(
            flag_first_rows(
                "first_of_row", "user_id", "movie_id", "rating", "rated_at"
            ),
            "row_id",
            "left",
        )
        .filter(greatest(*_build_quality_checks().values()))
        .select(*ratings.columns, array_compact(failed_checks).alias("failed_checks"))
    )


def count_quality_failures(failures: DataFrame) -> DataFrame:
    """Count the failing rows per quality check, including checks with no failures."""
    counts = (
        count_if(array_contains("failed_checks", name)).alias(name)
        for name in _build_quality_checks()
    )
    return failures.agg(*counts).unpivot(
        [], list(_build_quality_checks()), "check_name", "n_rows"
    )


def compute_movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute rating count, distinct users, mean and standard deviation for every listed or rated movie."""
    stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        avg("rating").alias("mean_rating"),
        stddev_pop("rating").alias("stddev_rating"),
    )
    return (
        stats.join(
            movies.select("movie_id", lit(True).alias("listed"), "title"),
            "movie_id",
            "full",
        )
        .fillna({"listed": False, "n_ratings": 0, "n_users": 0})
        .select("movie_id", "listed", "title", *stats.columns[1:])
    )


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating and movie counts, share of all ratings, mean, exact median and time range."""
    movie_counts = (
        ratings.select("user_id", "movie_id")
        .distinct()
        .groupBy("user_id")
        .agg(count("*").alias("n_movies"))
    )
    # Pre-aggregate so the median uses one weighted row per rating value, however many ratings a user has.
    histogram = ratings.groupBy("user_id", "rating").agg(
        count("*").alias("n"),
        F.min("rated_at").alias("first"),
        F.max("rated_at").alias("last"),
    )
    rating = col("rating").cast("double")
    profiles = histogram.groupBy("user_id").agg(
        F.sum("n").alias("n_ratings"),
        (F.sum("n") / lit(ratings.count())).alias("row_share"),
        (F.sum(rating * col("n")) / F.sum("n")).alias("mean_rating"),
        percentile(rating, 0.5, col("n")).alias("median_rating"),
        F.min("first").alias("first_rated_at"),
        F.max("last").alias("last_rated_at"),
    )
    return profiles.join(movie_counts, "user_id").select(
        "user_id", "n_ratings", "n_movies", *profiles.columns[2:]
    )


def estimate_active_raters(ratings: DataFrame) -> DataFrame:
    """Estimate distinct users and movies per month, per year and overall.

    The ratings are scanned once into monthly theta sketches, which are merged for longer periods. Unlike
    Spark's HyperLogLog sketches, these give the same estimate regardless of row order or partitioning.
    """
    monthly_sketches = (
        ratings.filter(col("rated_at").isNotNull())
        .groupBy(format_month("rated_at").alias("month"))
        .agg(
            count("*").alias("n"),
            theta_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
            theta_sketch_agg("movie_id", _SKETCH_BITS).alias("movies"),
        )
    )
    periods = array("month", substring_index("month", "-", 1), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n").alias("n_ratings"),
            theta_sketch_estimate(theta_union_agg("users", _SKETCH_BITS)).alias(
                "approx_users"
            ),
            theta_sketch_estimate(theta_union_agg("movies", _SKETCH_BITS)).alias(
                "approx_movies"
            ),
        )
    )


def get_latest_ratings(
    ratings: DataFrame, *extra_cols: str, **agg_exprs: Column
) -> DataFrame:
    """Return the latest rating per user and movie by ``rated_at`` (nulls lowest), then ``row_id``.

    ``extra_cols`` are additional columns to keep from that row; ``agg_exprs`` aggregate the whole group.
    """
    latest = F.max(struct("rated_at", "row_id", "rating", *extra_cols)).alias("latest")
    return (
        ratings.groupBy("user_id", "movie_id")
        .agg(latest, *(expr.alias(name) for name, expr in agg_exprs.items()))
        .select("user_id", "movie_id", "latest.*", *agg_exprs)
    )
