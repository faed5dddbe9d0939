"""Column expressions for validating ratings, identifying likes and evaluating predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bitwise_not,
    col,
    lower,
    split,
    struct,
    transform,
    trim,
)

from reelmill.functions.numbers import is_finite

# The rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
LIKE_THRESHOLD = 4.0


def has_user_and_movie_ids() -> Column:
    """Check whether ``user_id`` and ``movie_id`` are both non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def is_on_rating_scale(rating: Column) -> Column:
    """Check whether the rating is in the allowed range; return false for null and NaN."""
    return rating.isNotNull() & rating.between(MIN_RATING, MAX_RATING)


def is_valid_rating() -> Column:
    """Check whether the row has both ids and an in-range rating. Never null, so it is safe to negate."""
    return has_user_and_movie_ids() & is_on_rating_scale(col("rating"))


def is_like() -> Column:
    """Check whether the row is a valid rating of four stars or more."""
    return is_valid_rating() & (col("rating") >= LIKE_THRESHOLD)


def is_scored() -> Column:
    """Check whether ``rating`` and ``prediction`` are both finite."""
    return is_finite("rating") & is_finite("prediction")


def prediction_error(prediction: Column | str = "prediction") -> Column:
    """Return the prediction minus the actual rating, in double precision."""
    prediction = col(prediction) if isinstance(prediction, str) else prediction
    return prediction.cast("double") - col("rating").cast("double")


def max_by_ordering(value: Column | str) -> Column:
    """Build a ``max_by`` sort key that selects the highest value, breaking ties by lowest ``row_id``."""
    return struct(value, bitwise_not("row_id"))


def parse_genres(genres: Column | str) -> Column:
    """Split a pipe-delimited string into distinct, trimmed, lowercase genres. The result may be null or empty."""
    normalized_genres = transform(
        split(genres, r"\|"), lambda genre: lower(trim(genre))
    )
    return array_distinct(array_remove(normalized_genres, ""))
