"""CSV, JSON and Parquet readers and writers. Executors write in parallel, so each output is a directory."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from reelmill.functions.clock import HOUR, timestamp_literal, period_index
from reelmill.session import run_concurrently
from reelmill.sources.hourly import HOUR_COLUMN
from reelmill.sources.storage import join_path, require_folder

# Column specs for rating and prediction files, in file order: (CSV header, column name, data type).
RATING_FILE_COLUMNS = (
    ("userId", "user_id", "bigint"),
    ("movieId", "movie_id", "bigint"),
    ("rating", "rating", "float"),
    ("timestamp", "rated_at", "int"),
)
PREDICTION_FILE_COLUMNS = (*RATING_FILE_COLUMNS, ("prediction", "prediction", "float"))
RATING_HEADER = ",".join(header for header, _, _ in RATING_FILE_COLUMNS)

FILE_ORDER_COLUMNS = ("file_path", "block_start", "place_in_block")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with JSON Lines, including null fields, and read it back."""
    rows.write.mode("overwrite").json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path, mode="FAILFAST")


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV files with headers, preserving quotes and surrounding whitespace."""
    rows.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv_inferred(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read CSV files with headers, inferring the schema from all rows.

    Enable ``multiline`` only if fields contain newlines, because it makes the files non-splittable.
    """
    return spark.read.csv(
        path, header=True, inferSchema=True, escape='"', multiLine=multiline
    )


def _write_columns(rows: DataFrame, path: str, column_specs: tuple) -> None:
    write_csv(
        rows.select(*(col(name).alias(header) for header, name, _ in column_specs)),
        path,
    )


def _read_columns(
    spark: SparkSession, path: str, column_specs: tuple, file_order: bool
) -> DataFrame:
    schema = ", ".join(
        f"`{header}` {data_type}" for header, _, data_type in column_specs
    )
    # Without enforceSchema=False, a file with swapped headers would silently swap user and movie IDs.
    rows = spark.read.csv(path, schema, header=True, enforceSchema=False, escape='"')
    if file_order:
        metadata_columns = col("_metadata.file_path"), col("_metadata.file_block_start")
        rows = rows.withColumns(
            dict(
                zip(
                    FILE_ORDER_COLUMNS,
                    (*metadata_columns, monotonically_increasing_id()),
                )
            )
        )
    return rows.withColumnsRenamed({header: name for header, name, _ in column_specs})


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Replace ``path`` with the ratings as ``userId,movieId,rating,timestamp`` files."""
    _write_columns(ratings, path, RATING_FILE_COLUMNS)


def read_ratings(spark: SparkSession, path: str, file_order: bool = False) -> DataFrame:
    """Read rating files with a fixed schema. Malformed values become null; a header mismatch is an error.

    If ``file_order`` is set, also add ``FILE_ORDER_COLUMNS``, which order rows by file name
    and line regardless of how Spark splits the files.
    """
    return _read_columns(spark, path, RATING_FILE_COLUMNS, file_order)


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the CSV files consumed by the prediction service."""
    _write_columns(predictions, path, PREDICTION_FILE_COLUMNS)


def read_predictions(
    spark: SparkSession, path: str, file_order: bool = False
) -> DataFrame:
    """Read prediction files with the same parsing rules and options as ``read_ratings``."""
    return _read_columns(spark, path, PREDICTION_FILE_COLUMNS, file_order)


def publish_tables(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each table by name under an existing ``root`` and return its row, column and null counts."""
    spark = next(iter(tables.values())).sparkSession
    require_folder(spark, root)
    writes = (
        partial(write_table, rows, join_path(root, name))
        for name, rows in tables.items()
    )

    def compute_stats(name: str, published: DataFrame) -> DataFrame:
        return published.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            lit(len(published.columns)).alias("n_columns"),
            sum(
                count_if(published[column].isNull()) for column in published.columns
            ).alias("n_nulls"),
        )

    return reduce(
        DataFrame.unionByName,
        map(compute_stats, tables, run_concurrently(spark, *writes)),
    )


def write_by_hour(
    rows: DataFrame, path: str, time_column: str, rebalance: bool = True
) -> DataFrame:
    """Overwrite only the hourly partitions present in ``rows`` and return the full table.

    Each task writes one file per hour it holds, so rows are rebalanced by hour first. Disable
    ``rebalance`` if they are already partitioned by time.
    """
    hourly = rows.withColumn(HOUR_COLUMN, period_index(time_column, HOUR))
    writer = (hourly.hint("rebalance", HOUR_COLUMN) if rebalance else hourly).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", HOUR_COLUMN
    )
    return read_by_hour(rows.sparkSession, path, time_column, schema=rows.schema)


def read_by_hour(
    spark: SparkSession,
    path: str,
    time_column: str,
    start: datetime | None = None,
    end: datetime | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read rows in ``[start, end]`` from a table written by ``write_by_hour``, with partition pruning."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType(list(schema.fields)).add(HOUR_COLUMN, "long"))
    rows = reader.parquet(path)
    hour = col(HOUR_COLUMN)
    time = col(time_column)
    if start is not None:
        rows = rows.filter(
            (hour >= period_index(timestamp_literal(start), HOUR))
            & (time >= timestamp_literal(start))
        )
    if end is not None:
        rows = rows.filter(
            (hour <= period_index(timestamp_literal(end), HOUR))
            & (time <= timestamp_literal(end))
        )
    return rows.drop(HOUR_COLUMN)
