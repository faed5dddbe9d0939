"""Ingest standalone CSV files, publish tables and export predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.rating_files import (
    infer_column_types,
    parse_rating_lines,
    rejected_files,
)
from reelmill.session import run_concurrently
from reelmill.sources import files
from reelmill.sources.storage import join_path, resolve_output_folder
from reelmill.sources.tables import read_table

PUBLISHED_TABLES = ("ratings", "movies", "predictions")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types from all of its lines to detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "rating_lines"))


def read_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read rating files with the fixed four-column schema, flagging malformed lines.

    Files with an unexpected header are listed in ``rejected_files``, and the raw text of lines that
    do not match the schema is written to ``malformed_lines``.
    """
    folder = resolve_output_folder(spark, output_dir, "read_ratings_csv")
    lines = read_table(spark, data_dir, "rating_lines")
    parsed = parse_rating_lines(lines)
    malformed = parsed.filter("malformed").select("file_id", "line_no", "line_text")
    run_concurrently(
        spark,
        lambda: files.write_table(
            rejected_files(lines), join_path(folder, "rejected_files")
        ),
        lambda: files.write_table(malformed, join_path(folder, "malformed_lines")),
    )
    return parsed.drop("line_text")


def export_predictions_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the CSV files used by the prediction service, and read them back."""
    path = join_path(
        resolve_output_folder(spark, output_dir, "export_predictions_csv"),
        "predictions",
    )
    files.write_predictions(read_table(spark, data_dir, "predictions"), path)
    return files.read_predictions(spark, path)


def publish_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ratings, movies and predictions under an existing root, and return output statistics."""
    root = resolve_output_folder(spark, output_dir, "publish_tables")
    return files.publish_tables(
        {name: read_table(spark, data_dir, name) for name in PUBLISHED_TABLES}, root
    )
