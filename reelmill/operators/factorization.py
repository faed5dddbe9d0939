"""Non-negative matrix factorization: the dot product of user and movie factors predicts a rating."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from reelmill.functions.numbers import uniform_hash
from reelmill.functions.vectors import dot, is_valid_vector
from reelmill.operators.alternation import AlsTrainer
from reelmill.operators.joins import FactTable, lookup_join
from reelmill.operators.rating_blocks import SideSolver
from reelmill.operators.sides import OTHER_KEY, SIDES
from reelmill.session import run_concurrently
from reelmill.sources import storage
from reelmill.sources.mllib import is_mllib_folder, read_als_folder
from reelmill.sources.tables import read_table, table_path

_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class FitSettings:
    """ALS hyperparameters. ``regularisation`` is scaled by each user's or movie's rating count."""

    rank: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularisation <= 0:
            raise ValueError(
                f"Rank, iterations and regularisation must be positive: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """Factors as ``(user_id, features)`` and ``(movie_id, features)``, with ``rank`` finite values each."""

    users: DataFrame
    movies: DataFrame
    rank: int
    settings: FitSettings | None = None


def save_model(
    model: FactorModel, path: str, settings: FitSettings | None = None
) -> FactorModel:
    """Overwrite the model at ``path`` and return the reloaded model.

    The output uses the data directory layout, so any job can use it as its saved model.
    """
    spark = model.users.sparkSession
    settings = settings or model.settings

    def write_factors(vectors: DataFrame, side: str) -> None:
        factors = vectors.select(SIDES[side], col("features").cast("array<float>"))
        factors.write.mode("overwrite").parquet(table_path(path, f"{side}_factors"))

    # The settings file is the commit marker: it stays empty until both factor tables are written,
    # so readers never load a mix of old and new factors.
    settings_path = storage.join_path(path, _SETTINGS_FILE)
    storage.write_text(spark, settings_path, "")
    run_concurrently(
        spark,
        lambda: write_factors(model.users, "user"),
        lambda: write_factors(model.movies, "movie"),
    )
    metadata = asdict(settings) if settings else {"rank": model.rank}
    storage.write_text(spark, settings_path, json.dumps(metadata))
    return load_model(spark, path)


def load_vectors(spark: SparkSession, path: str, side: str) -> tuple[DataFrame, int]:
    """Load the ``user`` or ``movie`` vectors and the rank of a model saved by this library or MLlib.

    Vectors that do not consist of exactly ``rank`` finite values are dropped.
    """
    if not storage.exists(
        spark, table_path(path, f"{side}_factors")
    ) and is_mllib_folder(spark, path):
        vectors_by_side, rank = read_als_folder(spark, path)
        vectors = vectors_by_side[side].withColumnRenamed("id", SIDES[side])
    else:
        rank = _read_model_metadata(spark, path).get("rank", FitSettings.rank)
        vectors = read_table(spark, path, f"{side}_factors")
    return vectors.filter(is_valid_vector("features", rank)), rank


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model's user and movie factors, along with its fit settings if they were saved."""
    users, rank = load_vectors(spark, path, "user")
    movies, _ = load_vectors(spark, path, "movie")
    metadata = _read_model_metadata(spark, path)
    return FactorModel(
        users, movies, rank, FitSettings(**metadata) if "seed" in metadata else None
    )


def _read_model_metadata(spark: SparkSession, path: str) -> dict:
    settings_path = storage.join_path(path, _SETTINGS_FILE)
    if not storage.exists(spark, settings_path):
        return {}
    if not (metadata_json := storage.read_text(spark, settings_path)):
        raise RuntimeError(f"The model in {path} has not been saved completely")
    return json.loads(metadata_json)


def score_pairs(
    model: FactorModel,
    pairs: DataFrame,
    output_col: str = "prediction",
    data_type: str = "float",
    keep_cold: bool = False,
) -> DataFrame:
    """Add a column with the unclipped dot product of each row's user and movie factors.

    Cold-start rows (unknown user or movie) are dropped, or get a null score if ``keep_cold`` is set.
    """
    factor_lookups = [
        (model.users.select("user_id", col("features").alias("_user")), "user_id"),
        (model.movies.select("movie_id", col("features").alias("_movie")), "movie_id"),
    ]
    joined = FactTable(pairs, pairs.columns).join_all(
        factor_lookups, "left" if keep_cold else "inner"
    )
    return joined.select(
        *pairs.columns,
        dot("_user", "_movie", model.rank).cast(data_type).alias(output_col),
    )


class TrainingSet:
    """Valid ratings and their summary statistics, prepared once for reuse across model fits.

    Each movie's vector is initialised deterministically from its id and the seed. The same seed therefore
    gives the same model, up to floating-point rounding, for any partitioning and on any cluster.
    """

    def __init__(self, ratings: DataFrame) -> None:
        ratings = ratings.select(
            *(col(key).cast("long") for key in SIDES.values()), "rating"
        )
        movie_aggs = count("*").alias("n"), F.sum("rating").alias("stars")
        self._movies = storage.materialize(ratings.groupBy("movie_id").agg(*movie_aggs))
        n_movies, n_ratings, rating_sum = self._movies.agg(
            count("*"), F.sum("n"), F.sum("stars")
        ).first()
        self.n_ratings: int = n_ratings or 0
        self.mean_rating: float | None = rating_sum / n_ratings if n_ratings else None
        self._alternation = AlsTrainer(ratings, self._movies, n_movies)

    def fit(self, settings: FitSettings = FitSettings()) -> FactorModel:
        """Fit non-negative factors with explicit-feedback ALS. Repeated ratings are not deduplicated."""
        initial_features = array(
            *(
                uniform_hash(settings.seed, "movie_id", lit(i))
                for i in range(settings.rank)
            )
        )
        initial_factors = self._movies.select(
            "movie_id", initial_features.cast("array<float>").alias("features")
        )
        if self.n_ratings == 0:
            return FactorModel(
                initial_factors.toDF("user_id", "features"),
                initial_factors,
                settings.rank,
            )
        users, movies = self._alternation.run(
            initial_factors, settings.rank, settings.iterations, settings.regularisation
        )
        return FactorModel(users, movies, settings.rank)


def fit_als(ratings: DataFrame, settings: FitSettings = FitSettings()) -> FactorModel:
    """Fit an ALS model. Every row must have a user id, a movie id and a rating on the rating scale."""
    return TrainingSet(ratings).fit(settings)


def fold_in_users(
    model: FactorModel,
    ratings: DataFrame,
    regularisation: float = FitSettings.regularisation,
) -> DataFrame:
    """Compute factors for users missing from the model, using their ratings of known movies."""
    eligible_ratings = _filter_fold_in_ratings(
        ratings, "user_id", model.users, model.movies
    )
    return SideSolver(eligible_ratings, model.rank, regularisation).solve(
        "user_id", model.movies
    )


def fold_in_movies(
    model: FactorModel,
    ratings: DataFrame,
    regularisation: float = FitSettings.regularisation,
) -> DataFrame:
    """Compute factors for movies missing from the model, using their ratings by known users.

    A new release may be rated by a large share of all users, so its equations are summed across many tasks.
    """
    eligible_ratings = _filter_fold_in_ratings(
        ratings, "movie_id", model.movies, model.users
    )
    return SideSolver(eligible_ratings, model.rank, regularisation).solve(
        "movie_id", model.users
    )


def _filter_fold_in_ratings(
    ratings: DataFrame, key: str, existing_factors: DataFrame, other_factors: DataFrame
) -> DataFrame:
    """Return the ratings whose ``key`` has no factor vector, but whose other id has one."""
    other_key = OTHER_KEY[key]
    cold_start_ratings = lookup_join(
        ratings, existing_factors.select(key), key, "left_anti", spread_by=["row_id"]
    )
    return lookup_join(
        cold_start_ratings,
        other_factors.select(other_key),
        other_key,
        "left_semi",
        spread_by=["row_id"],
    )
