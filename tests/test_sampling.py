"""Tests that incremental counter sampling matches a full recompute and leaves earlier partitions untouched."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmill.functions.clock import HOUR, to_micros
from reelmill.operators.scraped_log import ScrapedLog
from reelmill.plans import load_equivalent_sql
from reelmill.plans.monitoring.requests import (
    sample_request_counters,
    scrape_request_log,
)
from reelmill.plans.monitoring.streams import stream_counter_samples
from reelmill.sources import hourly
from reelmill.sources.hourly import BatchLog
from reelmill.sources.tables import SCHEMAS, read_table
from reelmill.streaming.counters import CounterSamples
from tests import awkward
from tests.compare import assert_same_table, get_parquet_mtimes, rows_of, run_sql

pytestmark = pytest.mark.side_by_side

REQUESTS = awkward.tables()["requests"]
# This interval does not divide an hour evenly.
INTERVAL = timedelta(seconds=70)
FIRST_HOUR = to_micros(awkward.BASE_TIME) // to_micros(HOUR)


def make_request_row(
    request_id: int,
    offset_seconds: float,
    instance: str = "main",
    logged_after: float = 0,
) -> tuple:
    ts = awkward.BASE_TIME + timedelta(seconds=offset_seconds)
    logged_at = ts + timedelta(seconds=logged_after)
    return request_id, ts, logged_at, instance, "GET", "/", "/notes", 200, 0.25, 1, 1


def scrape(
    spark, folder: Path, rows: list[tuple], interval: timedelta = INTERVAL
) -> None:
    ScrapedLog(spark, str(folder), "api", interval).add(
        spark.createDataFrame(rows, SCHEMAS["requests"])
    )


def assert_same_series(spark, folder: Path, other_folder: Path) -> None:
    for table in ("metric_series", "metric_samples"):
        assert_same_table(
            *(
                read_table(spark, str(store_dir), table)
                for store_dir in (folder, other_folder)
            )
        )


@contextmanager
def unreadable_before(folder: Path, hour: int) -> Iterator[None]:
    """Temporarily corrupt files in partitions before `hour` so that reads fail and rewrites are detected."""
    partitions = (
        partition
        for partition in folder.glob("*/epoch_hour=*")
        if int(partition.name.split("=")[1]) < hour
    )
    original_contents = {
        path: path.read_bytes()
        for partition in partitions
        for path in get_parquet_mtimes(partition)
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"spoiled")
    yield
    for path, content in original_contents.items():
        assert path.read_bytes() == b"spoiled"
        path.write_bytes(content)


def test_incremental_runs_do_not_read_or_rewrite_earlier_partitions(spark, tmp_path):
    store_dir = tmp_path / "store"
    seconds_per_day = 24 * 3600
    next_day_rows = [
        make_request_row(1, seconds_per_day),
        make_request_row(2, seconds_per_day + 5000, "early"),
        make_request_row(3, seconds_per_day + 9000, "new"),
    ]
    late_rows = [
        make_request_row(4, 6100),
        make_request_row(5, 6200, "gone"),
        next_day_rows[0],
    ]

    def ingest(rows: list[tuple]) -> None:
        awkward.add_file(tmp_path, "requests", rows)
        scrape_request_log(
            spark, str(tmp_path), str(store_dir), interval=INTERVAL
        ).collect()

    ingest(REQUESTS)
    with unreadable_before(store_dir, FIRST_HOUR + 24):
        ingest(next_day_rows)
    with unreadable_before(store_dir, FIRST_HOUR + 1):
        ingest(late_rows)
    mtimes_before = get_parquet_mtimes(store_dir)
    scrape(spark, store_dir, late_rows + REQUESTS)
    assert get_parquet_mtimes(store_dir) == mtimes_before

    scrape(spark, tmp_path / "at once", [*REQUESTS, *next_day_rows, *late_rows])
    assert_same_series(spark, store_dir, tmp_path / "at once")
    with pytest.raises(ValueError, match="sampled with"):
        scrape(spark, store_dir, late_rows, timedelta(seconds=10))


def test_out_of_order_ingestion_matches_full_recompute(strained, tmp_path):
    for hour_parity in range(2):
        awkward.add_file(
            tmp_path,
            "requests",
            [row for row in REQUESTS if row[1].hour % 2 == hour_parity],
        )
        result_df = scrape_request_log(strained, str(tmp_path), str(tmp_path / "store"))
    assert_same_table(
        result_df, run_sql(load_equivalent_sql(scrape_request_log), str(tmp_path))
    )


def test_next_run_completes_partitions_of_interrupted_run(spark, tmp_path, monkeypatch):
    batches = (
        [make_request_row(1, 0), make_request_row(2, 30, "other")],
        [make_request_row(3, 9000)],
        [make_request_row(4, 20_000, "other")],
    )
    scrape(spark, tmp_path / "store", batches[0])
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(ScrapedLog, "_extended", None)
        scrape(spark, tmp_path / "store", batches[1])
    scrape(spark, tmp_path / "store", batches[2])
    scrape(spark, tmp_path / "at once", sum(batches, []))
    assert_same_series(spark, tmp_path / "store", tmp_path / "at once")


def test_counter_samples_handle_idle_intervals_and_late_request(spark, tmp_path):
    for rows in (
        [make_request_row(1, 1), make_request_row(2, 45)],
        [],
        [make_request_row(3, 2, logged_after=50), make_request_row(1, 1)],
    ):
        awkward.add_file(tmp_path, "requests", rows)
        time.sleep(0.05)
    output_dir = str(tmp_path / "output")
    delay = timedelta(seconds=10)
    result_df = stream_counter_samples(
        spark, str(tmp_path), output_dir, files_per_batch=1, allowed_delay=delay
    )
    assert [row[1:] for row in rows_of(result_df, "tick", "total", "n_late")] == [
        (1, 0)
    ] * 4 + [(2, 0), (3, 1)]
    start_time = awkward.BASE_TIME + timedelta(seconds=20)
    assert (
        CounterSamples(spark, output_dir, allowed_delay=delay)
        .final_samples(start_time, start_time + HOUR)
        .count()
        == 3
    )


def test_stream_matches_batch_job_without_late_requests(strained, tmp_path):
    on_time_rows = [(row[0], row[1], row[1], *row[3:]) for row in REQUESTS]
    for batch in (on_time_rows[:400], on_time_rows[400:]):
        awkward.add_file(tmp_path, "requests", batch)
        result_df = stream_counter_samples(
            strained, str(tmp_path), str(tmp_path / "output")
        )
    assert_same_table(
        result_df.drop("n_late"), sample_request_counters(strained, str(tmp_path))
    )


def test_batches_in_hourly_partition_are_compacted(spark, tmp_path, monkeypatch):
    def open_log() -> BatchLog:
        return BatchLog(spark, str(tmp_path), "number bigint, ts timestamp", "ts")

    def add_batch(log: BatchLog, batch_id: int, offset_hours: int = 0) -> None:
        ts_expr = f"timestamp_seconds({(FIRST_HOUR + offset_hours) * 3600}) AS ts"
        log.add(
            spark.range(batch_id, batch_id + 1, 1, 1).selectExpr(
                "id AS number", ts_expr
            ),
            batch_id,
        )

    monkeypatch.setattr(hourly, "MOST_BATCHES_PER_HOUR", 2)
    monkeypatch.setattr(hourly, "KEPT_BATCHES", 1)
    add_batch(open_log(), 0)
    log = open_log()
    for batch_id, offset_hours in [(1, 0), (2, 0), (3, 0), (3, 0), (4, 1), (5, 1)]:
        add_batch(log, batch_id, offset_hours)
        assert rows_of(open_log().read(log.hours(), batch_id), "number") == list(
            zip(range(batch_id))
        )
    assert len(log.read([FIRST_HOUR], 6).inputFiles()) == 1
    remaining_dirs = sorted(
        path.name for path in (tmp_path / f"epoch_hour={FIRST_HOUR}").iterdir()
    )
    assert remaining_dirs == ["batch_id=0", "before_batch=4"]


def test_large_partition_is_written_by_multiple_tasks_regardless_of_compression(
    spark, tmp_path
):
    hour_expr = f"{FIRST_HOUR} + greatest(id - 1199997, 0)"
    input_df = spark.range(0, 1_200_000, 1, 1).selectExpr(
        "id div 360 AS series",
        f"timestamp_seconds(({hour_expr}) * 3600 + id % 360 * 10) AS ts",
    )
    log = BatchLog(spark, str(tmp_path), "series bigint, ts timestamp", "ts")
    log.add(input_df, 0)
    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in get_parquet_mtimes(tmp_path / f"epoch_hour={FIRST_HOUR}")
    ]
    assert sum(rows_per_file) == 1_199_998 and max(rows_per_file) <= 500_000
    assert log.hours() == [FIRST_HOUR, FIRST_HOUR + 1, FIRST_HOUR + 2]
    checksum_exprs = "count(*)", "bit_xor(xxhash64(series, ts))"
    assert (
        log.read(log.hours(), 1).selectExpr(*checksum_exprs).first()
        == input_df.selectExpr(*checksum_exprs).first()
    )
