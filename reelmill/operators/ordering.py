"""Row numbers, running totals and split points over a total order, without a single-partition sort.

Ordering is always ascending with nulls first, and the sort columns must form a unique key.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from reelmill.sources.storage import materialize

# monotonically_increasing_id stores the row offset in this many low bits and the partition id above them.
_ROW_OFFSET_BITS = 33
_HISTOGRAM_BITS = 12
_SMALL_ROW_THRESHOLD = 4096


class NumberedRows(NamedTuple):
    """A DataFrame with a row number column, and its row count."""

    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str = "pos"
) -> NumberedRows:
    """Assign consecutive row numbers starting at 0.

    Each range partition is sorted and numbered independently, then offset by the row count of the
    preceding partitions. Spark picks the range boundaries by sampling, so the partitions are
    materialized before they are counted.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized = materialize(
        partitioned.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=-1) + 1)
        ),
    ]
    partition_offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    row_offset = col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return NumberedRows(
        materialized.withColumn(output_col, partition_offset + row_offset), offsets[-1]
    )


def with_running_total(
    df: DataFrame, order: Sequence[str], weight: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``weight`` over a group's preceding rows as ``total_before``, and over all its rows as ``total``.

    Groups are defined by ``keys``, which must not be null. A large group can span several range
    partitions, each of which is offset by the group's total in the preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    materialized = materialize(
        partitioned.withColumns({"_range": spark_partition_id(), "_weight": weight})
    )
    subtotal_keys = [*keys, "_range"]
    group_window = Window.partitionBy(*keys)
    subtotals = materialized.groupBy(*subtotal_keys).agg(
        F.sum("_weight").alias("_weight")
    )
    offsets = subtotals.select(
        *subtotal_keys,
        (F.sum("_weight").over(group_window.orderBy("_range")) - col("_weight")).alias(
            "_carried"
        ),
        F.sum("_weight").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy(*subtotal_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialized.withColumn(
            "total_before", F.sum("_weight").over(running_window) - col("_weight")
        )
        .join(offsets, subtotal_keys)
        .withColumn("total_before", col("total_before") + col("_carried"))
        .drop("_range", "_weight", "_carried")
    )


class SplitPointFinder:
    """Finds split points in an ordering of integer columns, without sorting or shuffling the rows.

    Each pass builds a histogram of about 4,000 bins over one column and narrows to the bin containing
    the target position, until the remaining rows are few or share one value in that column.
    Histograms are cached and reused across split points.
    """

    def __init__(self, df: DataFrame, order: Sequence[str]) -> None:
        self._keys = df.select(*order)
        self._order = list(order)
        self._histograms: dict[tuple, list[Row]] = {}
        self.count: int = sum(
            bin_stats.size
            for bin_stats in self._histogram(self._keys, (), order[0], lit(0))
        )

    def key_at(self, position: int) -> Row | None:
        """Return the sort key at a zero-based position, or ``None`` if the position is past the end."""
        if position >= self.count:
            return None
        keys, path = self._keys, ()
        for col_name in self._order:
            column, bin_id = col(col_name), lit(0)
            while True:
                for bin_stats in self._histogram(keys, path, col_name, bin_id):
                    if position < bin_stats.size:
                        break
                    position -= bin_stats.size
                in_bin = (
                    column.isNull()
                    if bin_stats.low is None
                    else column.between(bin_stats.low, bin_stats.high)
                )
                keys = keys.filter(in_bin)
                path = (*path, bin_stats)
                if bin_stats.size <= _SMALL_ROW_THRESHOLD:
                    return keys.orderBy(*self._order).offset(position).first()
                if bin_stats.low == bin_stats.high:
                    break
                bin_id = shiftright(
                    column,
                    max(
                        (bin_stats.high - bin_stats.low).bit_length() - _HISTOGRAM_BITS,
                        0,
                    ),
                )
        raise ValueError(
            f"The columns {self._order} are not unique, so they define no order"
        )

    def is_among_first(self, n_rows: int) -> Column:
        """Return a predicate matching the first ``n_rows`` rows. It is never null and supports pushdown."""
        boundary = self.key_at(n_rows)
        if boundary is None:
            return lit(True)
        is_before = lit(False)
        for col_name in reversed(self._order):
            column = col(col_name)
            value = boundary[col_name]
            is_lower = (
                lit(False) if value is None else column.isNull() | (column < value)
            )
            is_before = is_lower | (column.eqNullSafe(value) & is_before)
        return is_before

    def _histogram(
        self, keys: DataFrame, path: tuple, col_name: str, bin_id: Column
    ) -> list[Row]:
        """Return the ``low``, ``high`` and ``size`` of each bin of the keys selected by ``path``, nulls first."""
        if path not in self._histograms:
            bins = keys.groupBy(when(col(col_name).isNotNull(), bin_id)).agg(
                F.min(col_name).alias("low"),
                F.max(col_name).alias("high"),
                F.count("*").alias("size"),
            )
            self._histograms[path] = sorted(
                bins.collect(), key=lambda row: (row.low is not None, row.low)
            )
        return self._histograms[path]


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group in the given order, with a one-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k)
