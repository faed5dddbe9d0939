"""Movie similarity based on the co-occurrence of user likes.

A self-join on likes would produce a million rows for a user with a thousand likes. This module uses
the "stripes" pattern from Lin and Dyer, "Data-Intensive Text Processing with MapReduce" (2010): each
task counts co-occurrences within a shard of users and emits one row per movie with all its counts. A
popular movie is thus spread across all shards, each contributing one row to the final aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from reelmill.functions.numbers import hash_bucket
from reelmill.functions.ratings import is_like
from reelmill.operators.joins import lookup_join
from reelmill.session import get_shuffle_partitions, get_task_slots
from reelmill.sources.storage import materialize

LIKES_PER_SHARD = 8_000_000

_COOCCURRENCE_SCHEMA = "movie_id bigint, n_fans bigint, others array<bigint>, other_fans array<bigint>, n_common array<bigint>"
_TOP_SIMILAR_SCHEMA = (
    "movie_id bigint, place int, other_movie_id bigint, n_common bigint, jaccard double"
)
_ENTRIES_PER_BATCH = 1_000_000
# Number of empty bincount bins that can be scanned in the time it takes to sort one value.
_SORT_COST_FACTOR = 16


class _CooccurrenceStripe(NamedTuple):
    """One movie's co-liked movies, sorted by id, with their total and shared fan counts."""

    others: np.ndarray
    other_fans: np.ndarray
    n_common: np.ndarray


def find_co_liked_movies(
    ratings: DataFrame,
    k: int = 10,
    min_common: int = 3,
    likes_per_shard: int = LIKES_PER_SHARD,
) -> DataFrame:
    """Return each movie's top ``k`` other movies by Jaccard similarity of the users who like them (fans).

    Pairs with fewer than ``min_common`` shared fans are dropped. The counts are exact.
    """
    spark = ratings.sparkSession
    likes = materialize(
        ratings.filter(is_like()).select("user_id", "movie_id").distinct()
    )
    n_shards = max(get_task_slots(spark), math.ceil(likes.count() / likes_per_shard))
    # Filter early: a movie with fewer than min_common fans cannot be in a qualifying pair.
    fan_counts = (
        likes.groupBy("movie_id")
        .agg(count("*").alias("n_fans"))
        .filter(col("n_fans") >= min_common)
    )

    def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(
            _count_cooccurrences(pa.Table.from_batches(batches))
        )

    def select_top_k(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        movie_id, n_fans = (value.as_py() for value in key)
        yield _top_k_by_jaccard(movie_id, n_fans, _sum(batches), k, min_common)

    return (
        lookup_join(likes, fan_counts, "movie_id", spread_by=["user_id"])
        .withColumn("shard", hash_bucket(n_shards, "user_id"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(count_shard, _COOCCURRENCE_SCHEMA)
        .repartition(get_shuffle_partitions(spark), "movie_id")
        .groupBy("movie_id", "n_fans")
        .applyInArrow(select_top_k, _TOP_SIMILAR_SCHEMA)
    )


def _count_cooccurrences(
    likes: pa.Table,
) -> Iterator[tuple[int, int, _CooccurrenceStripe]]:
    """Count co-occurrences within a shard, yielding ``(movie_id, n_fans, stripe)`` for each movie."""
    likes = likes.sort_by("user_id")
    movie_ids, first_idx, movie_idx = np.unique(
        likes["movie_id"].to_numpy(), return_index=True, return_inverse=True
    )
    n_fans = likes["n_fans"].to_numpy()[first_idx]
    _, user_starts, user_idx, user_counts = np.unique(
        likes["user_id"].to_numpy(),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    fans_by_movie = np.split(
        user_idx[np.argsort(movie_idx)], np.cumsum(np.bincount(movie_idx))[:-1]
    )
    for movie, fans in enumerate(fans_by_movie):
        co_liked = movie_idx[_concat_ranges(user_starts[fans], user_counts[fans])]
        others, counts = _count(co_liked[co_liked != movie], len(movie_ids))
        yield movie_ids[movie], n_fans[movie], _CooccurrenceStripe(
            movie_ids[others], n_fans[others], counts
        )


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def _count(values: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values (all below ``upper_bound``) and counts. Sort if sparse, else use bincount."""
    if len(values) * _SORT_COST_FACTOR < upper_bound:
        return np.unique(values, return_counts=True)
    counts = np.bincount(values)
    distinct = np.flatnonzero(counts)
    return distinct, counts[distinct]


def _to_record_batches(
    stripes: Iterable[tuple[int, int, _CooccurrenceStripe]],
) -> Iterator[pa.RecordBatch]:
    list_fields = dict.fromkeys(_CooccurrenceStripe._fields, pa.list_(pa.int64()))
    schema = pa.schema({"movie_id": pa.int64(), "n_fans": pa.int64(), **list_fields})
    rows, n_entries = [], 0
    for movie_id, n_fans, stripe in stripes:
        rows.append({"movie_id": movie_id, "n_fans": n_fans, **stripe._asdict()})
        n_entries += len(stripe.others)
        if n_entries >= _ENTRIES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, n_entries = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _sum(batches: Iterator[pa.RecordBatch]) -> _CooccurrenceStripe:
    """Sum one movie's stripes, keeping only the running total and one batch in memory."""
    total = _CooccurrenceStripe(
        *(np.empty(0, dtype=np.int64) for _ in _CooccurrenceStripe._fields)
    )
    for batch in batches:
        others, other_fans, n_common = (
            np.concatenate([acc, batch[field].flatten().to_numpy()])
            for field, acc in total._asdict().items()
        )
        distinct, first_idx, inverse = np.unique(
            others, return_index=True, return_inverse=True
        )
        total = _CooccurrenceStripe(
            distinct,
            other_fans[first_idx],
            np.bincount(inverse, n_common).astype(np.int64),
        )
    return total


def _top_k_by_jaccard(
    movie_id: int, n_fans: int, stripe: _CooccurrenceStripe, k: int, min_common: int
) -> pa.RecordBatch:
    others, other_fans, n_common = (
        values[stripe.n_common >= min_common] for values in stripe
    )
    jaccard = n_common / (n_fans + other_fans - n_common)
    top_idx = np.argsort(-jaccard, kind="stable")[:k]
    return pa.record_batch(
        {
            "movie_id": np.full(len(top_idx), movie_id, dtype=np.int64),
            "place": np.arange(1, len(top_idx) + 1, dtype=np.int32),
            "other_movie_id": others[top_idx],
            "n_common": n_common[top_idx],
            "jaccard": jaccard[top_idx],
        }
    )
