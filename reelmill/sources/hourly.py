"""Parquet tables partitioned by hour, so jobs list and read only the partitions they need."""

from __future__ import annotations

import json
import math
from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, from_json, lit
from pyspark.sql.types import StructType

from reelmill.functions.clock import HOUR, to_micros, period_index
from reelmill.functions.numbers import hash_bucket
from reelmill.sources import storage

HOUR_COLUMN = "epoch_hour"
MOST_BATCHES_PER_HOUR = 32
# Retain superseded directories for in-flight readers: one hour at a ten-second batch interval.
KEPT_BATCHES = 360
# Each task sorts the rows it writes. Samples compress so well that byte size is a poor proxy for sort cost.
ROWS_PER_TASK = 500_000


def distinct_hours(df: DataFrame, time_column: str) -> list[int]:
    """Return the distinct epoch hours in ``time_column``."""
    return df.agg(collect_set(period_index(time_column, HOUR))).first()[0]


def count_rows_by_hour(df: DataFrame, time_column: str) -> dict[int, int]:
    """Return the row count for each epoch hour."""
    return dict(df.groupBy(period_index(time_column, HOUR)).count().collect())


def _list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the values of the ``<column>=<number>`` partitions in ``folder``, in ascending order."""
    split_names = (name.partition("=") for name in storage.list_folder(spark, folder))
    return sorted(int(value) for name, _, value in split_names if name == column)


class HourlyTable:
    """A table partitioned by the hour of ``time_column`` and subpartitioned by the ``inner`` columns.

    An hour that is too large for one task is split by a hash of ``spread_by`` (all columns by default).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str,
        inner: Sequence[str] = (),
        spread_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._time_column = time_column
        self._schema = StructType.fromDDL(schema)
        self._partitions = [HOUR_COLUMN, *inner]
        self._spread_by = list(spread_by or self._schema.names)

    def hours(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> list[int]:
        """List the epoch hours that have data, optionally limited to those overlapping ``[start, end]``."""
        return [
            hour
            for hour in _list_partition_values(self._spark, self._path, HOUR_COLUMN)
            if start is None or hour >= to_micros(start) // to_micros(HOUR)
            if end is None or hour <= to_micros(end) // to_micros(HOUR)
        ]

    def folder_of(self, hour: int) -> str:
        """Return the partition path for ``hour``."""
        return storage.join_path(self._path, f"{HOUR_COLUMN}={hour}")

    def read(self, hours: Iterable[int]) -> DataFrame:
        """Read the current contents of the given hourly partitions."""
        paths = map(self.folder_of, sorted(set(hours).intersection(self.hours())))
        reader = self._spark.read.schema(self._schema)
        if storage.exists(self._spark, self._path):
            reader = reader.option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def append(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Append files sorted by the ``order`` columns. Each file is committed atomically."""
        self._writer(df, order).mode("append").parquet(self._path)

    def replace_hours(self, df: DataFrame) -> list[int]:
        """Overwrite only the partitions present in ``df`` and return the affected hours.

        ``df`` is evaluated twice (to count, then to write), so it should be materialized.
        """
        sizes = count_rows_by_hour(df, self._time_column)
        writer = self._writer(df, sizes=sizes)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self._path
        )
        return sorted(hour for hour in sizes if hour is not None)

    def _writer(
        self,
        df: DataFrame,
        order: Sequence[str] = (),
        sizes: Mapping[int, int] | None = None,
    ) -> DataFrameWriter:
        """Build a writer that shuffles each table partition into few tasks, splitting large partitions.

        Spark rebalances by shuffle bytes. Given per-hour ``sizes``, large inputs are split by row count.
        """
        hourly = df.select(
            *self._schema.names,
            period_index(self._time_column, HOUR).alias(HOUR_COLUMN),
        )
        if sizes and sum(sizes.values()) > ROWS_PER_TASK:
            partitioned = self._dealt(hourly, sizes)
        else:
            partitioned = hourly.hint("rebalance", *self._partitions)
        return partitioned.sortWithinPartitions(
            *self._partitions, *order
        ).write.partitionBy(*self._partitions)

    def _dealt(self, hourly: DataFrame, sizes: Mapping[int, int]) -> DataFrame:
        """Repartition to about ``ROWS_PER_TASK`` rows per task, splitting large hours and packing small ones."""
        task_ranges, n_tasks, capacity = {}, 0, 0
        for hour, n_rows in sizes.items():
            n_splits = math.ceil(n_rows / ROWS_PER_TASK)
            if n_rows > capacity:
                n_tasks = n_tasks + n_splits
                capacity = ROWS_PER_TASK
            task_ranges[hour], capacity = [
                n_tasks - n_splits,
                n_splits,
            ], capacity - n_rows
        ranges_by_hour = from_json(
            lit(json.dumps(task_ranges)), "map<string, array<int>>"
        )
        task_range = ranges_by_hour[
            coalesce(col(HOUR_COLUMN).cast("string"), lit("null"))
        ]
        return hourly.repartitionById(
            n_tasks,
            (task_range[0] + hash_bucket(task_range[1], *self._spread_by)).cast("int"),
        )


class BatchLog:
    """A log of streaming micro-batches, partitioned by hour. Replaying a batch overwrites its rows.

    An hour's batches are compacted when a later hour starts or when too many accumulate. Readers use a
    compacted directory once it is marked finished, so an interruption loses no data. Superseded directories
    written by this run are deleted later; those from earlier runs are just no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_column: str,
        spread_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._time_column = time_column
        schema_with_batch_id = f"{schema}, batch_id bigint"
        self._table = HourlyTable(
            spark, path, schema_with_batch_id, time_column, ["batch_id"], spread_by
        )
        self._written: set[str] = set()
        self._replaced: deque[tuple[int, str]] = deque()
        self._newest_hour: int | None = None
        self.hours = self._table.hours

    def read(self, hours: Iterable[int], before_batch: int) -> DataFrame:
        """Read the rows written to ``hours`` by batches earlier than ``before_batch``."""
        return self._read(
            [path for hour in hours for path in self._folders(hour, before_batch)]
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. All earlier batches must have been committed."""
        hours = self._table.replace_hours(df.withColumn("batch_id", lit(batch_id)))
        while self._replaced and self._replaced[0][0] + KEPT_BATCHES <= batch_id:
            storage.delete_owned_path(self._spark, self._replaced.popleft()[1])

        for hour in hours:
            self._written.add(
                storage.join_path(self._table.folder_of(hour), f"batch_id={batch_id}")
            )
            if self._newest_hour is None or hour > self._newest_hour:
                if self._newest_hour is not None:
                    self._merge(self._newest_hour, batch_id, 1)
                self._newest_hour = hour
            self._merge(hour, batch_id, MOST_BATCHES_PER_HOUR)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _folders(self, hour: int, before_batch: int) -> list[str]:
        """Return the hour's latest compacted directory and later batch directories before ``before_batch``."""
        hour_path, compacted_paths, first_batch = self._table.folder_of(hour), [], 0
        for batch_id in reversed(
            _list_partition_values(self._spark, hour_path, "before_batch")
        ):
            candidate = storage.join_path(hour_path, f"before_batch={batch_id}")
            if batch_id <= before_batch and storage.is_finished(self._spark, candidate):
                compacted_paths, first_batch = [candidate], batch_id
                break
        batch_ids = (
            n
            for n in _list_partition_values(self._spark, hour_path, "batch_id")
            if first_batch <= n < before_batch
        )
        return [
            *compacted_paths,
            *(
                storage.join_path(hour_path, f"batch_id={batch_id}")
                for batch_id in batch_ids
            ),
        ]

    def _merge(self, hour: int, before_batch: int, max_dirs: int) -> None:
        if len(paths := self._folders(hour, before_batch)) > max_dirs:
            compacted_path = storage.join_path(
                self._table.folder_of(hour), f"before_batch={before_batch}"
            )
            self._read(paths).orderBy(self._time_column).write.mode(
                "overwrite"
            ).parquet(compacted_path)
            storage.mark_finished(self._spark, compacted_path)
            self._replaced += [
                (before_batch, path) for path in self._written.intersection(paths)
            ]
            self._written = self._written.difference(paths) | {compacted_path}
