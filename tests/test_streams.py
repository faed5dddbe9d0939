"""Tests that streams produce the same tables regardless of batch boundaries, restarts and duplicates."""

from __future__ import annotations

import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelmill.plans import discover_jobs, load_equivalent_sql
from reelmill.plans.ingest.archives import stream_archive_ingest
from reelmill.plans.monitoring.streams import (
    service_metrics_stream,
    stream_error_alerts,
)
from reelmill.sources.tables import SCHEMAS, stream_table
from reelmill.streaming.monitoring import IntervalCounts, ServiceMetrics
from tests import awkward, by_hand
from tests.compare import assert_same_table, rows_of, run_sql
from tests.parallel import started_cases

pytestmark = pytest.mark.side_by_side

STREAMED_TABLES = {
    "service_metrics_stream": "requests",
    "stream_counter_samples": "requests",
    "stream_interval_counts": "requests",
    "stream_error_alerts": "requests",
    "stream_latest_samples": "metric_samples",
    "stream_rating_upserts": "ratings",
    "stream_model_error": "ratings",
    "stream_note_merge": "note_calls",
    "notes_change_stream": "note_calls",
}


def make_request_row(request_id, offset_seconds=0, status=200, logged_after=0):
    ts = awkward.BASE_TIME + timedelta(seconds=offset_seconds)
    logged_at = ts + timedelta(seconds=logged_after)
    return (
        request_id,
        ts,
        logged_at,
        "main",
        "GET",
        "/notes",
        "/notes",
        status,
        0.1,
        1,
        1,
    )


def delete_last_checkpoint_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between the table commit and Spark's commit."""
    commits_dir = Path(output_dir) / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)


def run_in_pieces(spark, name, folder):
    job = discover_jobs()[name]
    source_table = STREAMED_TABLES[name]
    tables = awkward.tables()
    rows = tables.pop(source_table)
    data_dir = awkward.write_tables(folder / "tables", tables)
    output_dir = str(folder / "output")
    batch_size = len(rows) // 3
    awkward.add_file(data_dir, source_table, rows[:batch_size])
    job(spark, data_dir, output_dir)
    delete_last_checkpoint_commit(output_dir)
    awkward.add_file(data_dir, source_table, rows[batch_size : 2 * batch_size])
    time.sleep(0.05)
    awkward.add_file(data_dir, source_table, rows[2 * batch_size :])
    result_df = job(spark, data_dir, output_dir, files_per_batch=1)
    assert_same_table(result_df, run_sql(load_equivalent_sql(job), data_dir))


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    def prepare_case(name):
        return partial(run_in_pieces, spark, name, tmp_path_factory.mktemp(name))

    with started_cases(request, prepare_case) as running_cases:
        yield running_cases


def test_each_archive_is_ingested_exactly_once_across_restarts(spark, tmp_path):
    archives = sorted(awkward.tables()["dataset_archives"], reverse=True)
    data_dir = str(tmp_path / "tables")
    output_dir = tmp_path / "output"
    awkward.add_file(data_dir, "dataset_archives", archives[:5])
    stream_archive_ingest(spark, data_dir, str(output_dir))
    delete_last_checkpoint_commit(output_dir)
    awkward.add_file(data_dir, "dataset_archives", archives[5:])
    ledger_df = stream_archive_ingest(spark, data_dir, str(output_dir))

    assert rows_of(ledger_df) == by_hand.ledger(archives)
    distinct_contents = {content for _, _, content in archives}
    expected_lines = sorted(
        line for content in distinct_contents for line in by_hand.rating_lines(content)
    )
    loaded_rows = spark.read.parquet(str(output_dir / "lines")).collect()
    assert sorted(row.line_text for row in loaded_rows) == expected_lines


def test_partially_failed_batch_is_applied_exactly_once(spark, tmp_path):
    class FailingIntervalCounts(IntervalCounts):
        def append(self, name, df, batch_id):
            super().append(name, df, batch_id)
            raise OSError("the storage went away")

    late_row = make_request_row(3, logged_after=601)
    awkward.add_file(
        tmp_path,
        "requests",
        [
            make_request_row(1),
            make_request_row(2, logged_after=600),
            late_row,
            late_row,
        ],
    )
    requests_df = stream_table(spark, str(tmp_path), "requests")
    output_dir = str(tmp_path / "output")
    with pytest.raises(StreamingQueryException, match="the storage went away"):
        FailingIntervalCounts(spark, output_dir).run(requests_df)

    assert rows_of(
        IntervalCounts(spark, output_dir).run(requests_df), "n_requests"
    ) == [(2,)]
    assert rows_of(spark.read.parquet(f"{output_dir}/late"), "request_id") == [(3,)]


def test_later_successful_requests_clear_alert(spark, tmp_path):
    run_stream = partial(
        stream_error_alerts, spark, str(tmp_path), str(tmp_path / "output")
    )
    awkward.add_file(
        tmp_path,
        "requests",
        [make_request_row(i, status=200 if i else 503) for i in range(10)],
    )
    assert (
        rows_of(run_stream(), "n_requests", "n_errors", "error_ratio")
        == [(10, 1, 0.1)] * 5
    )
    awkward.add_file(tmp_path, "requests", [make_request_row(i) for i in range(10, 20)])
    assert run_stream().isEmpty()


def test_deduplicates_request_redelivered_days_later_reading_only_its_partition(
    spark, tmp_path
):
    output_dir = str(tmp_path / "output")
    seconds_per_day = 24 * 3600
    for rows in (
        [make_request_row(1)],
        [make_request_row(2, 5 * seconds_per_day)],
        [make_request_row(1), make_request_row(3, -seconds_per_day)],
    ):
        awkward.add_file(tmp_path, "requests", rows)
        totals_df = service_metrics_stream(spark, str(tmp_path), output_dir)
    assert rows_of(totals_df.filter("metric = 'api_request_counter'"), "val") == [
        (3.0,)
    ]
    assert not Path(output_dir, "checkpoint", "state").exists()

    batch_df = spark.createDataFrame(
        [make_request_row(2, 5 * seconds_per_day)], SCHEMAS["requests"]
    )
    seen_ids_df = ServiceMetrics(spark, output_dir).seen_before(batch_df, batch_id=3)
    assert rows_of(seen_ids_df) == [(2,)] and len(seen_ids_df.inputFiles()) == 1


def test_stream_in_follow_mode_publishes_while_running(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    awkward.add_file(tmp_path, "requests", [make_request_row(1)])
    query = ServiceMetrics(spark, output_dir).start(
        stream_table(spark, str(tmp_path), "requests"), follow=True
    )
    try:
        deadline = time.monotonic() + 120
        while (reader := ServiceMetrics(spark, output_dir)).table.version == 0:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)
        assert query.isActive and reader.result().count() == 1 + 2 + 15
    finally:
        query.stop()


def test_missing_source_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        service_metrics_stream(spark, str(tmp_path))
