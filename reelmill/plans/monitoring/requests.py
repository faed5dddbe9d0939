"""Service metrics computed from the access log. Duplicate requests are counted once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reelmill.functions.labels import label_text
from reelmill.operators import requests
from reelmill.operators.requests import COUNTER_LABELS, ROUTE_LABELS
from reelmill.operators.scraped_log import ScrapedLog
from reelmill.operators.scraping import SCRAPE_INTERVAL, sample_counters
from reelmill.sources.files import write_by_hour
from reelmill.sources.storage import join_path, resolve_output_folder
from reelmill.sources.tables import read_table, unread_rows


def _read_distinct_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return requests.deduplicate_requests(
        read_table(spark, data_dir, "requests"), *columns
    )


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per method, endpoint and status, matching the service's request counter."""
    return requests.count_requests(
        _read_distinct_requests(spark, data_dir, *COUNTER_LABELS)
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative latency histogram per method and endpoint, with count and sum."""
    return requests.compute_latency_histogram(
        _read_distinct_requests(spark, data_dir, *ROUTE_LABELS, "duration_s")
    )


def handler_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request count, duration, and request and response bytes per route and status class."""
    metric_cols = ("duration_s", "request_bytes", "response_bytes")
    return requests.compute_handler_metrics(
        _read_distinct_requests(spark, data_dir, *COUNTER_LABELS, *metric_cols)
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly p50, p95 and p99 latency for each endpoint."""
    return requests.compute_latency_percentiles(
        _read_distinct_requests(spark, data_dir, "endpoint", "ts", "duration_s")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each endpoint's latency quantiles over the full log, with a bounded rank error."""
    return requests.estimate_latency_quantiles(
        _read_distinct_requests(spark, data_dir, "endpoint", "duration_s")
    )


def approx_frequent_paths(
    spark: SparkSession, data_dir: str, *, least_share: float = 0.0015
) -> DataFrame:
    """Find the paths that receive a large share of traffic, such as users and notes worth caching."""
    return requests.find_frequent_paths(
        _read_distinct_requests(spark, data_dir, "url_path"), least_share
    )


def sample_request_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: timedelta = SCRAPE_INTERVAL,
) -> DataFrame:
    """Write each server's cumulative request counts at every interval to ``samples``, partitioned by hour."""
    folder = resolve_output_folder(spark, output_dir, "sample_request_counters")
    samples = sample_counters(
        _read_distinct_requests(spark, data_dir, "ts", "instance", *COUNTER_LABELS),
        interval,
    )
    return write_by_hour(samples, join_path(folder, "samples"), "tick", rebalance=False)


def scrape_request_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    job: str = "api",
    interval: timedelta = SCRAPE_INTERVAL,
) -> DataFrame:
    """Rebuild the servers' per-handler time series from the access log, and list the stored series.

    The output folder can be used as ``data_dir`` for the time series jobs, to backfill dashboards after
    a monitoring outage or to compare against scraped data. Runs are incremental, and the result covers
    the full log. Each run reads only new log files, and only the stored hours from the earliest new
    request onwards.
    """
    folder = resolve_output_folder(spark, output_dir, "scrape_request_log")
    scraped_log = ScrapedLog(spark, folder, job, interval)
    with unread_rows(
        spark, data_dir, "requests", join_path(folder, "read_files")
    ) as new_requests:
        scraped_log.add(new_requests)
    index = read_table(spark, folder, "metric_series")
    series_labels = index.select(
        "series_id", "metric", label_text().alias("label_text")
    )
    return series_labels.join(scraped_log.extents(), "series_id").drop("series_id")
