"""Test the monitoring operators on worked examples and check the error bounds of approximate aggregates."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import lit, unix_seconds

from reelmill.functions.clock import EPOCH
from reelmill.operators import counters, rating_reports, requests, scraping, series
from reelmill.plans.monitoring.requests import (
    approx_frequent_paths,
    approx_latency_quantiles,
    sample_request_counters,
    scrape_request_log,
)
from reelmill.plans.monitoring.series import dashboard_panel
from reelmill.plans.ratings.reports import approx_active_raters
from tests import awkward
from tests.compare import assert_same_table, rows_of, run_sql

pytestmark = pytest.mark.side_by_side


def at(seconds):
    return EPOCH + timedelta(seconds=seconds)


def make_samples_df(spark, *points):
    rows = [(1, at(seconds), value) for seconds, value in points]
    return spark.createDataFrame(rows, "series_id bigint, ts timestamp, val double")


def test_histogram_buckets_are_cumulative_with_inclusive_upper_bounds(spark):
    timed_requests = spark.range(3).select(
        lit("/notes").alias("endpoint"), lit(0.1).alias("duration_s")
    )
    counts = dict(
        rows_of(
            requests.compute_latency_histogram(timed_requests, ["endpoint"]),
            "le",
            "bucket_count",
        )
    )
    assert (counts["0.075"], counts["0.1"], counts["+Inf"], len(counts)) == (
        0,
        3,
        3,
        15,
    )


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        ([1, 9, 10, 35], {10: 2, 20: 3, 30: 3, 40: 4}),
        ([3575, 3585], {3580: 1, 3590: 2}),
        ([3585, 3590], {3590: 1, 3600: 2}),
        ([-15, 10795], {tick: 1 + (tick == 10800) for tick in range(-10, 10801, 10)}),
    ],
)
def test_counter_includes_only_requests_strictly_before_scrape_time(
    spark, times, expected
):
    request_log = spark.createDataFrame(
        [("a", at(t)) for t in times], "instance string, ts timestamp"
    )
    samples = scraping.sample_counters(request_log, labels=[])
    assert rows_of(samples.select(unix_seconds("tick"), "total")) == list(
        expected.items()
    )


@pytest.mark.parametrize(
    ("step", "lookback", "expected"),
    [
        (20, 30, {0: 1.0, 20: 1.0, 60: 2.0}),
        (20, 10, {0: 1.0}),
        (1, 600, {t: 1.0 if t < 50 else 2.0 for t in range(650)}),
    ],
)
def test_range_query_uses_latest_sample_within_lookback(
    spark, step, lookback, expected
):
    samples = make_samples_df(spark, (0, 1.0), (50, 2.0), (55, float("nan")))
    points = series.range_query(
        samples, timedelta(seconds=step), timedelta(seconds=lookback)
    )
    assert rows_of(points.select(unix_seconds("step_ts"), "val")) == list(
        expected.items()
    )


def test_counter_reset_counts_new_value_as_increase_after_long_gap(spark):
    rates = counters.compute_counter_rates(
        make_samples_df(spark, (0, 5.0), (10, 8.0), (9000, 2.0))
    )
    assert rows_of(
        rates.select(unix_seconds("window_start"), "increase", "n_restarts")
    ) == [
        (0, 3.0, 0),
        (9000, 2.0, 1),
    ]


def test_counter_sampling_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = sample_request_counters(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_table(
        sample_request_counters(spark, awkward_dir, str(tmp_path)), first_run
    )


def test_incremental_scrape_extends_existing_series(spark, tmp_path):
    def make_request(request_id, seconds, instance):
        return (
            request_id,
            at(seconds),
            at(seconds),
            instance,
            "GET",
            "/",
            "/",
            200,
            None,
            0,
            0,
        )

    logs = (
        [make_request(1, 1, "a"), make_request(2, 3599, "b")],
        [
            make_request(2, 3599, "b"),
            make_request(3, 3625, "b"),
            make_request(4, 5, "c"),
        ],
    )
    store_dir = tmp_path / "store"
    for day, log in enumerate(logs):
        awkward.add_file(tmp_path / str(day), "requests", log)
        series_summary = scrape_request_log(
            spark, str(tmp_path / str(day)), str(store_dir)
        )
    assert rows_of(series_summary, "n_samples", "last_val") == [
        (1, 1.0),
        (1, 1.0),
        (4, 2.0),
    ]
    series_index, samples = (
        spark.read.parquet(str(store_dir / f"metric_{name}.parquet"))
        for name in ("series", "samples")
    )
    assert rows_of(samples.select("series_id").distinct()) == rows_of(
        series_index, "series_id"
    )


def test_builds_dashboard_panel_from_access_log(spark, tmp_path):
    def make_request(request_id, seconds):
        return (
            request_id,
            at(seconds),
            at(seconds),
            "a",
            "GET",
            "/",
            "/predictions/",
            200,
            0.2,
            0,
            0,
        )

    awkward.add_file(
        tmp_path,
        "requests",
        [
            make_request(1, 1),
            make_request(1, 1),
            make_request(2, 12),
            make_request(3, 31),
        ],
    )
    store_dir = str(tmp_path / "store")
    scrape_request_log(spark, str(tmp_path), store_dir)
    panel = dashboard_panel(spark, store_dir, start=at(0), end=at(45))
    assert rows_of(
        panel.select("ref_id", "instance", unix_seconds("step_ts"), "val")
    ) == [
        ("A", "a", 15, 1.0),
        ("A", "a", 30, 2.0),
        ("A", "a", 45, 3.0),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_quantile_estimates_are_within_rank_error_bound(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    timed_requests = run_sql(
        """SELECT DISTINCT request_id, coalesce(endpoint, 'none') AS endpoint, duration_s
           FROM requests WHERE isfinite(duration_s) AND duration_s >= 0""",
        data_dir,
    ).to_pandas()
    estimates = approx_latency_quantiles(spark, data_dir).collect()
    assert len(estimates) == 4 * timed_requests.endpoint.nunique()
    for endpoint, permille, n_timed, estimate in estimates:
        durations = timed_requests.duration_s[timed_requests.endpoint == endpoint]
        assert n_timed == len(durations)
        assert (durations < estimate).mean() <= permille / 1000 + 0.002
        assert (durations <= estimate).mean() >= permille / 1000 - 0.002


def test_finds_frequent_paths_when_cardinality_exceeds_sketch_capacity(spark):
    path_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 300 = 1 THEN 'warm'
                   WHEN id % 1200 = 2 THEN 'mild' ELSE id::string END"""
    frequent_paths = requests.find_frequent_paths(
        spark.range(120_000).selectExpr(f"{path_expr} AS url_path")
    )
    assert rows_of(frequent_paths) == [
        ("hot", pytest.approx(40_000, abs=120), 120_000),
        ("warm", pytest.approx(400, abs=120), 120_000),
    ]


def test_frequent_paths_ignore_duplicate_requests(spark, awkward_dir):
    exact_sql = "SELECT url_path, count(DISTINCT request_id) AS n FROM requests GROUP BY 1 HAVING n > 1"
    expected = {
        row["url_path"]: row["n"] for row in run_sql(exact_sql, awkward_dir).to_pylist()
    }
    assert (
        dict(
            rows_of(
                approx_frequent_paths(spark, awkward_dir), "url_path", "approx_requests"
            )
        )
        == expected
    )


def test_active_raters_are_counted_once_per_period(spark, awkward_dir):
    by_period = (
        run_sql(
            """SELECT unnest([month, month[:4], 'all']) AS period, user_id, movie_id
           FROM (SELECT *, strftime(make_timestamp(rated_at::BIGINT * 1000000), '%Y-%m') AS month
                 FROM ratings)
           WHERE rating BETWEEN 0.5 AND 5 AND COLUMNS(['user_id', 'movie_id', 'rated_at']) IS NOT NULL""",
            awkward_dir,
        )
        .to_pandas()
        .groupby("period")
    )
    expected = pd.concat(
        [by_period.size(), by_period.user_id.nunique(), by_period.movie_id.nunique()],
        axis=1,
    )
    assert rows_of(approx_active_raters(spark, awkward_dir)) == list(
        expected.itertuples(name=None)
    )


def test_distinct_rater_estimate_is_within_five_percent_and_ignores_duplicates(spark):
    def estimate_counts(n_rows, n_partitions):
        columns = (
            "id % 200000 AS user_id",
            "id % 50 AS movie_id",
            "id % 200000 * 20 AS rated_at",
        )
        ratings = spark.range(n_rows, numPartitions=n_partitions).selectExpr(*columns)
        return rows_of(
            rating_reports.estimate_active_raters(ratings),
            "period",
            "approx_users",
            "approx_movies",
        )

    baseline = estimate_counts(200_000, 1)
    assert baseline[-1] == ("all", pytest.approx(200_000, rel=0.05), 50)
    assert estimate_counts(500_000, 7) == baseline


@pytest.mark.parametrize(
    "job", [approx_active_raters, approx_frequent_paths, approx_latency_quantiles]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
