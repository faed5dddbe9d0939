"""Train/test split strategies for ratings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    get,
    least,
    lit,
    posexplode,
    when,
)

from reelmill.functions.numbers import floor_div, uniform_hash
from reelmill.operators.joins import FactTable
from reelmill.operators.ordering import (
    SplitPointFinder,
    number_rows,
    with_running_total,
)
from reelmill.session import run_concurrently

TRAIN_FRACTION = 0.8
TRAIN, TEST = "train", "test"

ORDER_BY_ROW = ("row_id",)
ORDER_BY_USER = ("user_id", "movie_id", "row_id")
ORDER_BY_TIME = ("rated_at", "user_id", "movie_id", "row_id")


def compute_train_size(n_rows: int, train_share: float = TRAIN_FRACTION) -> int:
    """Return the number of training rows: ``train_share`` of ``n_rows``, rounded down."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    return int(train_share * n_rows)


def split_label(is_train: Column) -> Column:
    """Return ``train`` where the condition is true, otherwise ``test``."""
    return when(is_train, TRAIN).otherwise(TEST)


def positional_split(
    df: DataFrame,
    order: Sequence[str] = ORDER_BY_ROW,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Add each row's sort position ``pos`` and ``split`` label: train for the first rows, test for the rest."""
    numbered, n_rows = number_rows(df, order)
    return numbered.withColumn(
        "split", split_label(col("pos") < compute_train_size(n_rows, train_share))
    )


def split_train_test(
    df: DataFrame,
    order: Sequence[str] = ORDER_BY_ROW,
    train_share: float = TRAIN_FRACTION,
) -> tuple[DataFrame, DataFrame]:
    """Return the same train and test sets as ``positional_split``, using two filters to avoid a shuffle."""
    finder = SplitPointFinder(df, order)
    is_train = finder.is_among_first(compute_train_size(finder.count, train_share))
    return df.filter(is_train), df.filter(~is_train)


def per_user_split(ratings: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Hold out the most recent ``1 / holdout_divisor`` of each user's ratings, rounded down."""
    numbered = with_running_total(
        ratings, ["rated_at", "row_id"], lit(1), keys=["user_id"]
    )
    n_train = col("total") - floor_div(col("total"), holdout_divisor)
    return (
        numbered.withColumn("split", split_label(col("total_before") < n_train))
        .withColumnRenamed("total_before", "user_pos")
        .drop("total")
    )


def random_split(
    ratings: DataFrame, seed: int, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Assign each user-movie pair to a split using a deterministic hash of the pair and the seed."""
    random_value = uniform_hash(
        seed, col("user_id").cast("long"), col("movie_id").cast("long")
    )
    return ratings.withColumn("split", split_label(random_value < train_share))


def drop_cold_start(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the test rows whose user and movie both appear in the training set."""
    train_ids = [(train.select(key).distinct(), key) for key in ("user_id", "movie_id")]
    return (
        FactTable(test, test.columns)
        .join_all(train_ids, "left_semi")
        .select(*test.columns)
    )


def compute_split_coverage(
    ratings: DataFrame,
    orders: Mapping[str, Sequence[str]],
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Count the cold-start and scorable test rows produced by splitting on each named sort order.

    Once the split points are found, all sort orders are evaluated in the same passes over the ratings.
    """
    n_rows = ratings.count()
    n_train = compute_train_size(n_rows, train_share)

    def build_train_filter(order: Sequence[str]) -> Column:
        return SplitPointFinder(ratings, order).is_among_first(n_train)

    train_filters = run_concurrently(
        ratings.sparkSession,
        *(partial(build_train_filter, order) for order in orders.values()),
    )
    train_flag_cols = [f"train_{i}" for i in range(len(orders))]
    flagged = ratings.withColumns(dict(zip(train_flag_cols, train_filters)))

    def build_train_lookup(key: str) -> tuple[DataFrame, str]:
        """Return a lookup of whether each id has a training row under each sort order, and its join key."""
        return (
            flagged.groupBy(key).agg(
                array(*map(bool_or, train_flag_cols)).alias(f"{key}_known")
            ),
            key,
        )

    test_rows = FactTable(
        flagged.filter(~least(lit(True), *train_flag_cols)), ["row_id"]
    )
    user_known, movie_known = (
        coalesce(get(f"{key}_known", "order_no"), lit(False))
        for key in ("user_id", "movie_id")
    )
    counts = (
        test_rows.join_all(
            [build_train_lookup("user_id"), build_train_lookup("movie_id")], "left"
        )
        .select("*", posexplode(array(*train_flag_cols)).alias("order_no", "is_train"))
        .filter(~col("is_train"))
        .groupBy("order_no")
        .agg(
            count_if(~user_known).alias("n_cold_user"),
            count_if(~movie_known).alias("n_cold_movie"),
            count_if(user_known & movie_known).alias("n_scorable"),
            count_distinct(when(user_known & movie_known, col("user_id"))).alias(
                "n_scorable_users"
            ),
        )
    )
    split_sizes = ratings.sparkSession.range(1).select(
        posexplode(lit(list(orders))).alias("order_no", "cut_order"),
        lit(n_train).cast("long").alias("n_train"),
        lit(n_rows - n_train).cast("long").alias("n_test"),
    )
    return split_sizes.join(counts, "order_no", "left").fillna(0).drop("order_no")
