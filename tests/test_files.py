"""Test reading and writing CSV, JSON and hourly partitioned tables."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from reelmill.operators.splits import positional_split
from reelmill.plans.ingest.files import (
    export_predictions_csv,
    publish_tables,
    read_ratings_csv,
)
from reelmill.plans.monitoring.series import downsample_samples
from reelmill.plans.recommender.evaluation import holdout_rmse
from reelmill.sources import files
from reelmill.sources.tables import read_table
from tests import awkward
from tests.awkward import BASE_TIME, HEADER
from tests.compare import assert_same_table, rows_of


def test_malformed_fields_become_null(spark, tmp_path):
    (tmp_path / "r.csv").write_text(f"{HEADER}\n1,2,3.5,4\n5,four,,6\n{2**40},7,1,8\n")
    expected = [(1, 2, 3.5, 4), (5, None, None, 6), (2**40, 7, 1.0, 8)]
    assert rows_of(files.read_ratings(spark, str(tmp_path))) == expected


def test_swapped_header_columns_raise(spark, tmp_path):
    (tmp_path / "r.csv").write_text("movieId,userId,rating,timestamp\n1,2,3.5,4\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        files.read_ratings(spark, str(tmp_path)).collect()


def test_row_order_is_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    for name, users in (("a.csv", range(100)), ("b.csv", range(100, 400))):
        (tmp_path / name).write_text(
            "\n".join([HEADER, *(f"{user},1,3.0,5" for user in users)])
        )
    ratings = files.read_ratings(session, str(tmp_path), file_order=True)
    split = positional_split(ratings, files.FILE_ORDER_COLUMNS)
    expected = [(i, i, "train" if i < 320 else "test") for i in range(400)]
    assert rows_of(split, "pos", "user_id", "split") == expected


def test_csv_round_trip_preserves_types_and_special_characters(spark, tmp_path):
    rows = [(1, 0.5, ' padded, "quoted" '), (2, None, "two\nlines")]
    files.write_csv(
        spark.createDataFrame(rows, "n int, x double, text string"), str(tmp_path)
    )
    reloaded = files.read_csv_inferred(spark, str(tmp_path), multiline=True)
    assert reloaded.dtypes == [("n", "int"), ("x", "double"), ("text", "string")]
    assert rows_of(reloaded) == rows


def test_export_overwrites_previous_output_and_writes_integer_ids(
    spark, awkward_dir, tmp_path
):
    awkward.add_file(tmp_path, "predictions", [(1, 2, None, 3.5, 4, float("nan"))])
    export_predictions_csv(spark, awkward_dir, str(tmp_path))
    export_predictions_csv(spark, str(tmp_path), str(tmp_path))
    written = [path.read_text() for path in (tmp_path / "predictions").glob("*.csv")]
    assert written == [f"{HEADER},prediction\n2,,3.5,4,NaN\n"]


def test_metrics_file_contains_rmse(spark, tmp_path):
    awkward.add_file(
        tmp_path, "predictions", [(1, 1, 1, 4.0, 0, 3.0), (2, 1, 1, 2.0, 0, 4.0)]
    )
    holdout_rmse(spark, str(tmp_path), str(tmp_path))
    (metrics_path,) = (tmp_path / "metrics").glob("*.json")
    assert json.loads(metrics_path.read_text())["rmse"] == pytest.approx(2.5**0.5)


def test_publish_requires_existing_root_and_copies_tables_unchanged(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(FileNotFoundError):
        publish_tables(spark, awkward_dir, str(tmp_path / "mistyped"))
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        publish_tables(spark, awkward_dir, str(tmp_path))
    for name in ("ratings", "movies", "predictions"):
        assert_same_table(
            spark.read.parquet(str(tmp_path / name)),
            read_table(spark, awkward_dir, name),
        )


def test_rejected_files_and_malformed_lines_are_quarantined(spark, tmp_path):
    lines = [
        (1, 1, HEADER),
        (1, 2, "1,2,3,4"),
        (1, 3, "12.0,2,3,4\r"),
        (2, 1, "a,b"),
        (2, 2, "1,2"),
    ]
    awkward.add_file(tmp_path, "rating_lines", lines)
    read_ratings_csv(spark, str(tmp_path), str(tmp_path))
    assert rows_of(spark.read.parquet(str(tmp_path / "rejected_files"))) == [
        (2, "a,b", 2)
    ]
    assert rows_of(spark.read.parquet(str(tmp_path / "malformed_lines"))) == [lines[2]]


def test_late_samples_overwrite_only_affected_hourly_partitions(spark, tmp_path):
    next_hour = BASE_TIME + timedelta(hours=1)
    awkward.add_file(
        tmp_path, "metric_samples", [(1, BASE_TIME, 1.0), (1, next_hour, 2.0)]
    )
    downsample_samples(spark, str(tmp_path), str(tmp_path))
    first_partition = min((tmp_path / "summaries").glob("epoch_hour=*"))
    original_files = sorted(first_partition.iterdir())

    late_ts = next_hour + timedelta(seconds=1)
    awkward.add_file(tmp_path, "metric_samples", [(1, late_ts, 4.0)])
    summaries = downsample_samples(spark, str(tmp_path), str(tmp_path), since=late_ts)
    assert rows_of(summaries, "n_samples", "mean_val") == [(1, 1.0), (2, 3.0)]
    assert sorted(first_partition.iterdir()) == original_files
    in_range = files.read_by_hour(
        spark, str(tmp_path / "summaries"), "window_start", next_hour, late_ts
    )
    assert rows_of(in_range, "last_val") == [(4.0,)]
