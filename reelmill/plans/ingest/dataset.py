"""Load all CSV files in a dataset as typed data, regardless of their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, lit, md5, row_number, struct, to_json

from reelmill.operators.csv_records import infer_types, read_records, cast_values
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import number_rows
from reelmill.plans.ingest.archives import read_delivered_archives
from reelmill.session import run_concurrently
from reelmill.sources.archives import UNREADABLE_MEMBER_NO, unpack_archives
from reelmill.sources.files import write_table
from reelmill.sources.landed import read_landed_files, split_into_line_chunks
from reelmill.sources.storage import (
    join_path,
    materialize,
    resolve_output_folder,
    scratch_scope,
)

_FILE_KEY = ("archive_id", "file_no")


def load_csv_files(
    members: DataFrame, standalone_chunks: DataFrame | None, folder: str
) -> DataFrame:
    """Load ``*.csv`` members from ``unpack_archives`` and standalone files from ``split_into_line_chunks``.

    Files are numbered from 1 within each archive in member order. Standalone files have no
    ``archive_id`` and are numbered by path. Overwrites ``values``, ``column_types`` and ``problems`` in
    the folder, and returns the written values. Unreadable archives and skipped files are recorded in
    ``problems`` instead of raising an error.
    """
    spark = members.sparkSession
    is_unreadable = col("member_no") == UNREADABLE_MEMBER_NO
    chunks = members.filter(col("member_name").endswith(".csv") | is_unreadable).select(
        "archive_id",
        "member_no",
        col("member_name").alias("path"),
        "chunk_no",
        "content",
    )
    if standalone_chunks is not None:
        chunks = chunks.unionByName(standalone_chunks, allowMissingColumns=True)

    with scratch_scope(spark):
        # Use a hash as a compact surrogate key for the file on every record.
        file_id = md5(to_json(struct("archive_id", "member_no", "path")))
        chunks = materialize(chunks.withColumn("file_id", file_id))
        readable = chunks.dropna(subset="path")
        files, (records, skipped) = run_concurrently(
            spark,
            lambda: materialize(_number_files(readable)),
            lambda: read_records(readable),
        )
        records = materialize(records)
        types = materialize(infer_types(records))

        def write_with_file_key(
            name: str, df: DataFrame, salt_col: str, *metadata_cols: str
        ) -> DataFrame:
            enriched = lookup_join(
                df,
                files.select("file_id", *_FILE_KEY, *metadata_cols),
                "file_id",
                spread_by=[salt_col],
            )
            return write_table(
                enriched.select(*_FILE_KEY, *metadata_cols, *df.columns[1:]),
                join_path(folder, name),
            )

        unreadable = chunks.filter(is_unreadable).select(
            "archive_id", lit("unreadable").alias("problem")
        )
        problems = (
            files.join(skipped, "file_id").drop("file_id").unionByName(unreadable, True)
        )
        values, *_ = run_concurrently(
            spark,
            lambda: write_with_file_key(
                "values", cast_values(records, types), "record_no"
            ),
            lambda: write_with_file_key("column_types", types, "column_no", "path"),
            lambda: write_table(problems, join_path(folder, "problems")),
        )
    return values


def _number_files(chunks: DataFrame) -> DataFrame:
    """Assign file numbers and return ``(file_id, archive_id, path, file_no)``."""
    files = chunks.filter("chunk_no = 0")
    file_cols = ("file_id", "archive_id", "path")
    file_no = (
        row_number()
        .over(Window.partitionBy("archive_id").orderBy("member_no"))
        .alias("file_no")
    )
    standalone = number_rows(
        files.filter(isnull("member_no")).select(*file_cols), ["path"]
    ).rows
    archived = files.dropna(subset="member_no").select(*file_cols, file_no)
    return archived.union(standalone.select(*file_cols, (col("pos") + 1).cast("int")))


def load_dataset_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    loose_files: str | None = None,
    zip_files: bool = False,
) -> DataFrame:
    """Load every CSV file in the dataset as typed ``values``, preserving quoted commas and line breaks.

    Reads the input archives, plus the CSV file or folder of CSV files at ``loose_files``. If
    ``zip_files`` is set, ``data_dir`` is a folder of raw ZIP and CSV files of any size.
    """
    folder = resolve_output_folder(spark, output_dir, "load_dataset_files")
    loose_files = loose_files or (data_dir if zip_files else None)
    chunks = (
        split_into_line_chunks(read_landed_files(spark, loose_files, "*.csv"))
        if loose_files
        else None
    )
    return load_csv_files(
        unpack_archives(read_delivered_archives(spark, data_dir, zip_files)),
        chunks,
        folder,
    )
