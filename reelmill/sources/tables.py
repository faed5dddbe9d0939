"""Input table schemas and I/O. Each table is a file or folder named ``<table>.parquet`` in a data folder."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import StructType

from reelmill.sources.storage import join_path, exists

_RATING_SCHEMA = (
    "row_id bigint, user_id bigint, movie_id bigint, rating float, rated_at int"
)
_NOTE_SCHEMA = "title string, description string, completed string, created_date string"

SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "predictions": f"{_RATING_SCHEMA}, prediction float",
    "movies": "movie_id bigint, title string, genres string",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "dataset_archives": "archive_id bigint, file_name string, zip_bytes binary",
    "rating_lines": "file_id bigint, line_no bigint, line_text string",
    "notes": f"id bigint, {_NOTE_SCHEMA}",
    "note_live_writes": f"id bigint, deleted boolean, {_NOTE_SCHEMA}",
    "note_calls": (
        "call_id bigint, called_at timestamp, http_method string, id_text string, payload string"
    ),
    "requests": (
        "request_id bigint, ts timestamp, logged_at timestamp, instance string, "
        "http_method string, url_path string, endpoint string, http_status int, "
        "duration_s double, request_bytes bigint, response_bytes bigint"
    ),
    "metric_series": (
        "series_id bigint, metric string, "
        "label_set array<struct<label_name: string, label_value: string>>"
    ),
    "metric_samples": "series_id bigint, ts timestamp, val double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, dropping any extra partition columns."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )


@contextmanager
def unread_rows(
    spark: SparkSession, data_dir: str, name: str, ledger: str
) -> Iterator[DataFrame]:
    """Read a table incrementally, yielding the rows of new or modified files.

    Processed files are tracked in ``ledger``, which is updated only if the block exits without an error.
    """
    listing_df = spark.read.load(
        table_path(data_dir, name), "binaryFile", recursiveFileLookup=True
    )
    files_df = listing_df.select(
        "path", "length", unix_micros("modificationTime").alias("modified")
    )
    if exists(spark, ledger):
        files_df = files_df.subtract(spark.read.schema(files_df.schema).parquet(ledger))
    pending_files = files_df.toArrow()
    escaped_paths = (
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        for path in pending_files["path"].to_pylist()
    )
    yield spark.read.schema(SCHEMAS[name]).parquet(*escaped_paths)
    if len(pending_files):
        spark.createDataFrame(pending_files).coalesce(1).write.mode("append").parquet(
            ledger
        )


def add_new_series(series_df: DataFrame, data_dir: str) -> None:
    """Append series whose IDs are not yet in ``metric_series``. Existing series are never updated."""
    spark = series_df.sparkSession
    path = table_path(data_dir, "metric_series")
    new_df = series_df.select("series_id", "metric", "label_set").distinct()
    if exists(spark, path):
        new_df = new_df.join(
            read_table(spark, data_dir, "metric_series"), "series_id", "left_anti"
        )
        if new_df.isEmpty():
            return
    new_df.write.mode("append").parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream, oldest first, with its declared schema."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(
            f"The table {table_path(data_dir, name)} does not exist"
        )
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The file source accepts a folder or a glob, but not a single file. This glob matches a file or folder.
    return reader.parquet(join_path(data_dir, f"{{{name}.parquet}}"))
