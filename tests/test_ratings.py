"""Tests for the side outputs of the rating jobs."""

from __future__ import annotations

from reelmill.plans.ratings import reports
from reelmill.sources.tables import read_table
from tests import awkward
from tests.compare import assert_same_table, rows_of


def test_invalid_ratings_are_quarantined_with_failed_checks(spark, tmp_path):
    ratings = [
        (1, 1, 1, 4.0, 5),
        (2, 1, 1, 4.0, 5),
        (3, None, 9, 3.7, 5),
        (4, 2, 1, float("nan"), None),
    ]
    awkward.write_tables(
        tmp_path, {"ratings": ratings, "movies": [(1, "Listed", None)]}
    )
    reports.ratings_quality_report(spark, str(tmp_path), str(tmp_path))
    assert rows_of(
        spark.read.parquet(str(tmp_path / "faulty_ratings")), "row_id", "failed_checks"
    ) == [
        (2, ["repeated_pair", "repeated_row"]),
        (3, ["null_user", "off_step", "unlisted_movie"]),
        (4, ["null_time", "out_of_range"]),
    ]


def test_merge_latest_ratings_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_df = reports.merge_latest_ratings(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        reports.merge_latest_ratings(spark, awkward_dir, str(tmp_path)), first_run_df
    )


def test_stream_keeps_latest_ratings_and_quarantines_invalid_rows(spark, tmp_path):
    awkward.add_file(
        tmp_path, "ratings", [(1, 1, 1, 4.0, 9), (2, 1, 1, 2.0, 3), (3, 1, 1, 45.0, 99)]
    )
    means_df = reports.stream_rating_upserts(
        spark, str(tmp_path), str(tmp_path / "output")
    )
    assert rows_of(means_df) == [(1, 1, 4.0, 1)]
    assert rows_of(
        spark.read.parquet(str(tmp_path / "output" / "invalid")), "row_id"
    ) == [(3,)]


def test_read_table_ignores_extra_partition_columns(spark, awkward_dir, tmp_path):
    ratings_df = read_table(spark, awkward_dir, "ratings")
    with_day_df = ratings_df.selectExpr("*", "row_id % 2 AS day")
    with_day_df.write.partitionBy("day").parquet(str(tmp_path / "ratings.parquet"))
    assert_same_table(read_table(spark, str(tmp_path), "ratings"), ratings_df)
