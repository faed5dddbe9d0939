"""Skew-aware joins between a large fact table and lookup tables with one row per key."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from reelmill.functions.numbers import hash_bucket
from reelmill.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from reelmill.sources.storage import materialize

# Up to this many keys are pushed down as an IN list; larger sets use a range predicate.
MAX_IN_LIST_KEYS = 5000

_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 1000
# Use more salts than partitions so that a hot key's rows are distributed evenly.
_SALTS_PER_PARTITION = 4
_SALT_COLUMN = "_salt"
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Aggregate|Window|Join|Sort|Repartition|Rebalance|\w*InArrow)", re.M
)


def ensure_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get an accurate size, unless its estimate is within the broadcast threshold.

    Spark estimates a filter or an aggregate to be as large as its input. Materializing a lookup table
    gives its actual size, and is far cheaper than an unnecessary shuffle of the fact table.
    """
    return (
        df
        if estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)
        else materialize(df)
    )


def is_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain scan, which can be re-read cheaply and in the same row order."""
    return not _EXPENSIVE_OPERATOR_PATTERN.search(
        df._jdf.queryExecution().optimizedPlan().treeString()
    )


class FactTable:
    """A large table that joins to lookup tables without sending all rows of a hot key to one task.

    A lookup table within the session's broadcast threshold is broadcast, which avoids shuffling the
    fact table. Larger lookups use a salted join: hot keys are detected by sampling, their rows are
    spread over all partitions by a hash of ``spread_by``, and only their lookup rows are replicated.
    Sampling affects the partitioning but never the result. A fact table that is not a plain scan is
    materialized first, so that sampling does not recompute it.

    Spark's own skew handling does not cover these joins: it skips any join that has an aggregate
    as a direct child, or whose output partitioning is reused.
    """

    def __init__(self, df: DataFrame, spread_by: Sequence[str]) -> None:
        self.rows = df
        self._spread_by = list(spread_by)
        self._limit = get_broadcast_threshold(df.sparkSession)
        self._partitions = get_shuffle_partitions(df.sparkSession)
        self._salts = _SALTS_PER_PARTITION * self._partitions
        self._hot_keys: dict[str, list] = {}
        self._shuffled: dict[str, DataFrame] | None = None

    def join(
        self,
        lookup: DataFrame,
        key: str,
        how: str = "inner",
        lookup_bytes: int | None = None,
    ) -> DataFrame:
        """Join on one column; ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        Pass ``lookup_bytes`` to skip size estimation when the lookup's size is already known.
        """
        return self._join_sized([self._sized(lookup, key, lookup_bytes)], how)

    def join_all(
        self, lookups: Sequence[tuple[DataFrame, str]], how: str = "inner"
    ) -> DataFrame:
        """Join each ``(lookup, key)`` in order. Every join key must be a column of this table."""
        return self._join_sized(
            [self._sized(lookup, key, None) for lookup, key in lookups], how
        )

    @contextmanager
    def reusing_shuffles(self) -> Iterator[FactTable]:
        """Cache shuffles within the block, so repeated joins shuffle the table at most once per join key."""
        self._shuffled = {}
        try:
            yield self
        finally:
            for cached in self._shuffled.values():
                cached.unpersist()
            self._shuffled = None

    def _sized(
        self, lookup: DataFrame, key: str, lookup_bytes: int | None
    ) -> tuple[DataFrame, str, bool]:
        """Return the lookup, its join key, and whether it can be broadcast."""
        if lookup_bytes is None:
            lookup = ensure_size_estimate(self._needed_part(lookup, key))
            lookup_bytes = estimate_size_bytes(lookup)
        return lookup, key, lookup_bytes <= self._limit

    def _join_sized(
        self, lookups: Sequence[tuple[DataFrame, str, bool]], how: str
    ) -> DataFrame:
        if not all(can_broadcast for _, _, can_broadcast in lookups) and not is_scan(
            self.rows
        ):
            self.rows = materialize(self.rows)
        joined = self.rows
        for lookup, key, can_broadcast in lookups:
            if can_broadcast:
                joined = joined.join(broadcast(lookup), key, how)
            else:
                n_salts = when(self._is_hot(key), self._salts).otherwise(1)
                replicated = lookup.withColumn(
                    _SALT_COLUMN, explode(sequence(lit(0), n_salts - 1))
                )
                joined = (
                    self._salted(joined, key)
                    .join(replicated, [key, _SALT_COLUMN], how)
                    .drop(_SALT_COLUMN)
                )
        return joined

    def _needed_part(self, lookup: DataFrame, key: str) -> DataFrame:
        """Prune a large lookup with a semi join when the fact table's keys are small enough to broadcast."""
        fact_keys = self.rows.select(key)
        if estimate_size_bytes(lookup) > self._limit >= estimate_size_bytes(fact_keys):
            return lookup.join(broadcast(fact_keys), key, "left_semi")
        return lookup

    def _salted(self, df: DataFrame, key: str) -> DataFrame:
        # Salt null keys too: an outer join keeps those rows, and they would all go to one task.
        needs_salt = self._is_hot(key) | col(key).isNull()
        salt = when(needs_salt, hash_bucket(self._salts, *self._spread_by)).otherwise(0)
        salted = df.withColumn(_SALT_COLUMN, salt)
        if self._shuffled is None or df is not self.rows:
            return salted
        if key not in self._shuffled:
            shuffled = salted.repartition(
                self._partitions, key, _SALT_COLUMN
            ).sortWithinPartitions(key, _SALT_COLUMN)
            self._shuffled[key] = shuffled.persist()
            # Spark only uses a cache's ordering and partitioning once the cache is populated.
            shuffled.count()
        return self._shuffled[key]

    def _is_hot(self, key: str) -> Column:
        if key not in self._hot_keys:
            sample = self.rows.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0)
            key_counts = sample.rollup(key).count().orderBy(desc("count"), key)
            # The rollup total sorts first. Only a few keys can exceed half of one partition's share of it.
            top_counts = key_counts.take(1 + min(2 * self._partitions, _MAX_HOT_KEYS))
            threshold = (
                top_counts[0]["count"] / (2 * self._partitions) if top_counts else 0
            )
            self._hot_keys[key] = [
                row[key] for row in top_counts[1:] if row["count"] > threshold
            ]
        return col(key).isin(self._hot_keys[key])


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a single ``FactTable`` join. ``spread_by`` should distinguish rows that share a join key."""
    return FactTable(facts, spread_by).join(lookup, key, how)


def build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a predicate that covers all the integer keys and can be checked against Parquet statistics."""
    (key,) = keys.columns
    key_values = [row[0] for row in keys.take(MAX_IN_LIST_KEYS + 1)]
    if len(key_values) > MAX_IN_LIST_KEYS:
        return col(key).between(*keys.agg(F.min(key), F.max(key)).first())
    return (
        expr(f"{key} IN ({', '.join(map(str, key_values))})")
        if key_values
        else lit(False)
    )
