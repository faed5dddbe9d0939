"""Extract incoming ZIP archives and split their ratings into train and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmill.operators.rating_files import find_archive_errors, split_archived_ratings
from reelmill.operators.splits import TEST, TRAIN, TRAIN_FRACTION
from reelmill.session import run_concurrently
from reelmill.sources.archives import list_members, read_archives, unpack_archives
from reelmill.sources.files import write_ratings, write_table
from reelmill.sources.storage import (
    join_path,
    materialize,
    resolve_output_folder,
    require_folder,
)
from reelmill.sources.tables import read_table, stream_table
from reelmill.streaming.ratings import ArchiveIngest


def read_delivered_archives(
    spark: SparkSession, folder: str, zip_files: bool = False
) -> DataFrame:
    """Read the folder's ``dataset_archives`` table, or its raw ZIP files if ``zip_files`` is set."""
    return (
        read_archives(spark, folder)
        if zip_files
        else read_table(spark, folder, "dataset_archives")
    )


def publish_splits(
    archives: DataFrame, root: str, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Extract ``(archive_id, zip_bytes)`` rows under an existing root, and return the numbered ratings.

    Writes every file and its content to ``members``, unreadable archives and rating files with an
    invalid header to ``problems``, and the ratings to ``train`` and ``test`` as CSV with a header row.
    """
    spark = archives.sparkSession
    require_folder(spark, root)
    members = write_table(unpack_archives(archives), join_path(root, "members"))
    ratings, _ = run_concurrently(
        spark,
        lambda: materialize(split_archived_ratings(members, train_share)),
        lambda: write_table(find_archive_errors(members), join_path(root, "problems")),
    )
    run_concurrently(
        spark,
        lambda: write_ratings(
            ratings.filter(col("split") == TRAIN), join_path(root, TRAIN)
        ),
        lambda: write_ratings(
            ratings.filter(col("split") == TEST), join_path(root, TEST)
        ),
    )
    return ratings


def ingest_split_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_share: float = TRAIN_FRACTION,
    zip_files: bool = False,
) -> DataFrame:
    """Extract the archives, split their ratings by position, and publish the files and both splits."""
    root = resolve_output_folder(spark, output_dir, "ingest_split_publish")
    return publish_splits(
        read_delivered_archives(spark, data_dir, zip_files), root, train_share
    )


def extract_archive_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zip_files: bool = False,
) -> DataFrame:
    """Extract all archived files to the ``members`` table, and list them with their size and hash.

    An archive that cannot be fully read is listed once, as member 0.
    """
    folder = resolve_output_folder(spark, output_dir, "extract_archive_members")
    chunks = unpack_archives(read_delivered_archives(spark, data_dir, zip_files))
    return list_members(write_table(chunks, join_path(folder, "members")))


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest archives as they arrive, skipping duplicates, and return the ingestion log."""
    ingest = ArchiveIngest(
        spark, resolve_output_folder(spark, output_dir, "stream_archive_ingest")
    )
    return ingest.run(
        stream_table(spark, data_dir, "dataset_archives", files_per_batch), follow
    )
