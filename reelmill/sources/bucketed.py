"""Bucketed Parquet tables that can be joined and grouped on the bucket key without a shuffle.

Spark tracks bucketing only in its catalog. A directory is registered as a randomly named external table just
long enough to write it or plan its scan, so no catalog entries are left behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmill.sources import storage
from reelmill.sources.versioned import MergeFunction, VersionedTable

_ROWS_PER_BUCKET = 2_000_000
_LEAST_BUCKETS, _MOST_BUCKETS = 8, 100_000


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> DataFrame:
    """Write a new directory with one file per bucket, sorted by ``key``, and read it back."""
    spark = df.sparkSession
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=storage.qualified_path(spark, path)
        )
        return spark.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, n_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed``. Filters on ``key`` benefit from bucket pruning."""
    location = (
        storage.qualified_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


def materialize_bucketed(df: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Materialize ``df`` as a bucketed table, for loops that join on the same key in every iteration."""
    return write_bucketed(
        df,
        storage.new_scratch_path(df.sparkSession),
        key,
        min(n_buckets, _MOST_BUCKETS),
    )


class KeyedTable(VersionedTable):
    """A ``VersionedTable`` whose parts share the same bucketing, so reading by key needs no shuffle.

    The bucket count is recomputed from the row count on each full overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFunction,
        key: str,
    ) -> None:
        super().__init__(spark, path, schema, merge_fn)
        self._key, self._n_buckets = key, self.properties.get("n_buckets", 1)

    def replace(self, df: DataFrame, **properties: Any) -> None:
        self._n_buckets = min(
            _LEAST_BUCKETS + df.count() // _ROWS_PER_BUCKET, _MOST_BUCKETS
        )
        super().replace(df, n_buckets=self._n_buckets, **properties)

    def _save(self, df: DataFrame, path: str) -> None:
        write_bucketed(df, path, self._key, self._n_buckets)

    def _read_parts(self, names: list[str]) -> DataFrame:
        if not names:
            return super()._read_parts(names)
        # Use a single glob scan so each task reads the same bucket from every part.
        parts_glob = self._part_folder(f"{{{','.join(names)}}}")
        return read_bucketed(
            self._spark, parts_glob, self._schema, self._key, self._n_buckets
        )
