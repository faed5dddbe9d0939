"""Tests for row numbering, split points and train/test splits."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from reelmill.operators import splits
from reelmill.operators.ordering import (
    SplitPointFinder,
    number_rows,
    with_running_total,
)
from reelmill.plans.ratings.splits import random_split
from reelmill.sources.storage import materialize
from tests.compare import rows_of


def nulls_first(row):
    return [(value is not None, value) for value in row]


@pytest.fixture(scope="module")
def keys():
    """Return unique rows with a skewed first column: a third share one value and a third are null."""
    rng = random.Random(0)
    bigint_values = [
        -(2**63),
        2**63 - 1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(9)),
    ]
    leading_values = [
        rng.choice([None, 5, rng.choice(bigint_values)]) for _ in range(24_000)
    ]
    return [
        (value, rng.choice([None, 1, 1, 1]), 7 * i)
        for i, value in enumerate(leading_values)
    ]


@pytest.fixture(scope="module")
def keyed(strained, keys):
    return materialize(strained.createDataFrame(keys, "a bigint, b int, c bigint"))


def test_rows_are_numbered_across_range_partitions(keyed, keys):
    numbered_df, count = number_rows(keyed, ["a", "b", "c"])
    assert count == len(keys)
    assert [row[1:] for row in rows_of(numbered_df, "pos", "a", "b", "c")] == sorted(
        keys, key=nulls_first
    )


def test_split_points_handle_ties_nulls_and_extreme_values(keyed, keys):
    sorted_keys = sorted(keys, key=nulls_first)
    finder = SplitPointFinder(keyed, ["a", "b", "c"])
    assert finder.count == len(keys) and finder.key_at(len(keys)) is None
    for position in (0, 5000, 9000, 15_000, 23_999):
        is_before_split = finder.is_among_first(position)
        assert rows_of(keyed.where(is_before_split)) == sorted_keys[:position]
        assert keyed.where(~is_before_split).count() == len(keys) - position


def test_split_point_finder_rejects_non_unique_sort_keys(keyed):
    with pytest.raises(ValueError, match="not unique"):
        SplitPointFinder(keyed, ["b"]).key_at(20_000)


def test_group_running_total_carries_across_range_partitions(keyed, keys):
    totals_df = with_running_total(
        keyed.where("a = 5 OR c < 99").fillna(0), ["c"], col("c"), keys=["a"]
    )
    running_totals = defaultdict(int)
    rows = rows_of(totals_df, "c", "a", "total_before", "total")
    for c, a, total_before, _ in rows:
        assert total_before == running_totals[a]
        running_totals[a] += c
    assert all(total == running_totals[a] for _, a, _, total in rows)


@pytest.mark.parametrize(
    ("n_rows", "share", "n_train"),
    [
        (0, 0.8, 0),
        (1, 0.8, 0),
        (4, 0.8, 3),
        (5, 0.8, 4),
        (6, 0.8, 4),
        (10, 0.8, 8),
        (90, 0.7, 62),
        (3, 1, 3),
    ],
)
def test_train_size_is_rounded_down(spark, n_rows, share, n_train):
    train_df, _ = splits.split_train_test(
        spark.range(n_rows).toDF("row_id"), train_share=share
    )
    assert rows_of(train_df) == [(i,) for i in range(n_train)]


def test_drop_cold_start_checks_users_and_movies_independently(spark):
    schema = "user_id bigint, movie_id bigint"
    train_df = spark.createDataFrame([(1, 10), (2, 20), (None, None)], schema)
    test_df = spark.createDataFrame([(1, 20), (1, 30), (3, 10), (None, 10)], schema)
    assert rows_of(splits.drop_cold_start(train_df, test_df)) == [(1, 20)]


def test_random_split_is_unbiased_and_keeps_pairs_together(spark, sample_dir):
    ratings_pdf = random_split(spark, sample_dir).toPandas()
    assert ratings_pdf.groupby(["user_id", "movie_id"])["split"].nunique().max() == 1
    pairs_pdf = ratings_pdf.drop_duplicates(["user_id", "movie_id"]).assign(everyone=0)
    for key in ("everyone", "user_id", "movie_id"):
        for _, split_labels in pairs_pdf.groupby(key)["split"]:
            assert abs((split_labels == "train").mean() - 0.8) <= 3 / math.sqrt(
                len(split_labels)
            )


def test_random_split_depends_on_seed_but_not_row_count_or_partitioning(spark):
    def get_assignments(n_rows, n_partitions, seed):
        pairs_df = spark.range(n_rows, numPartitions=n_partitions).selectExpr(
            "id AS user_id", "id AS movie_id"
        )
        return rows_of(splits.random_split(pairs_df, seed))[:200]

    assert (
        get_assignments(200, 1, seed=1)
        == get_assignments(999, 7, seed=1)
        != get_assignments(200, 1, seed=2)
    )
