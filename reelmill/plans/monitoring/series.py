"""Dashboards, rollups and health checks for the scraped time series.

Except in ``select_series`` and ``series_cardinality``, samples without a finite value are ignored,
and samples with the same series and timestamp are deduplicated by keeping the maximum value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmill.functions.clock import timestamp_literal, period_start
from reelmill.operators import counters, health, series
from reelmill.operators.series import FIVE_MINUTES, Selector
from reelmill.operators.series_store import BUCKETS_PER_METRIC, SeriesStore
from reelmill.sources.files import write_by_hour
from reelmill.sources.storage import join_path, resolve_output_folder
from reelmill.sources.tables import read_table

# Settings from the saved dashboard: the panel's two queries, its time range and its alert threshold.
PANEL_TARGETS = {
    "A": Selector("http_request_duration_seconds_count", {"handler": "/predictions/"}),
    "B": Selector("process_cpu_seconds_total", {"instance": "localhost:9090"}),
}
PANEL_START = datetime(2024, 12, 19, 19, 32, 18, 273000, tzinfo=UTC)
PANEL_END = datetime(2024, 12, 19, 20, 51, 55, 745000, tzinfo=UTC)
CPU_ALERT_THRESHOLD = 80.0

_SERVER_ERROR_LABELS = {"job": "api", "status": "5xx"}


def _store(
    spark: SparkSession, data_dir: str, metric: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the series index, optionally filtered to one metric, and all samples."""
    index = read_table(spark, data_dir, "metric_series")
    if metric is not None:
        index = index.filter(Selector(metric).matches())
    return index, read_table(spark, data_dir, "metric_samples")


def _read_series_and_samples(
    spark: SparkSession,
    data_dir: str,
    selectors: Iterable[Selector],
    start: datetime,
    end: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Read the series index and samples. For a ``SeriesStore``, prune data the selectors cannot match."""
    store = SeriesStore(spark, data_dir)
    return (
        store.narrowed(selectors, start, end)
        if store.exists()
        else _store(spark, data_dir)
    )


def load_series_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lanes: int = BUCKETS_PER_METRIC,
) -> DataFrame:
    """Merge scraped samples, including late and duplicate ones, into a store optimised for selectors.

    The output folder can be used as ``data_dir`` for the other time series jobs. Returns the full
    contents of the store.
    """
    store = SeriesStore(
        spark, resolve_output_folder(spark, output_dir, "load_series_store"), lanes
    )
    store.load(*_store(spark, data_dir))
    return store.select()


def select_series(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = "http_requests_total",
    labels: Mapping[str, str] = _SERVER_ERROR_LABELS,
    start: datetime = PANEL_START,
    end: datetime = PANEL_END,
) -> DataFrame:
    """Select raw samples by metric, label values and time range. Defaults to the API's 5xx errors."""
    selector = Selector(metric, labels)
    return series.select_series(
        *_read_series_and_samples(spark, data_dir, [selector], start, end),
        selector,
        start,
        end,
    )


def range_query(
    spark: SparkSession,
    data_dir: str,
    *,
    step: timedelta = timedelta(minutes=1),
    lookback: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Resample all series to a common time grid, using the latest sample in each step's lookback window."""
    return series.range_query(
        read_table(spark, data_dir, "metric_samples"), step, lookback
    )


def dashboard_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    targets: Mapping[str, Selector] = PANEL_TARGETS,
    start: datetime = PANEL_START,
    end: datetime = PANEL_END,
    step: timedelta = timedelta(seconds=15),
) -> DataFrame:
    """Evaluate a dashboard panel. Defaults to user list requests and the monitoring server's CPU seconds."""
    index_and_samples = _read_series_and_samples(
        spark, data_dir, targets.values(), start - FIVE_MINUTES, end
    )
    return series.evaluate_panel(
        *index_and_samples, targets, start, end, step, FIVE_MINUTES
    )


def downsample_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime | None = None,
) -> DataFrame:
    """Downsample to five-minute ``summaries``, partitioned by hour, for queries over long time ranges.

    To process late samples, pass their earliest timestamp as ``since``. Only that hour and later ones
    are read and overwritten.
    """
    folder = resolve_output_folder(spark, output_dir, "downsample_samples")
    samples = read_table(spark, data_dir, "metric_samples")
    if since is not None:
        samples = samples.filter(
            col("ts") >= period_start(timestamp_literal(since), timedelta(hours=1))
        )
    return write_by_hour(
        series.downsample(samples), join_path(folder, "summaries"), "window_start"
    )


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metric and label cardinality to show what drives the size of the store."""
    return series.compute_cardinality(*_store(spark, data_dir))


def counter_rates(
    spark: SparkSession, data_dir: str, *, window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute counter increases and rates per window, handling resets caused by server restarts."""
    index, samples = _store(spark, data_dir)
    return counters.compute_counter_rates(
        series.filter_samples_by_series(samples, index.filter(counters.is_counter())),
        window,
    )


def fleet_error_ratio(
    spark: SparkSession, data_dir: str, *, window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Aggregate request counters across all servers into traffic and 5xx error ratio per handler."""
    return counters.compute_error_ratios(
        *_store(spark, data_dir, "http_requests_total"), window
    )


def bucket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each handler's hourly p50 and p95 latency from all servers' histogram buckets."""
    return counters.compute_histogram_quantiles(
        *_store(spark, data_dir, "http_request_duration_seconds_bucket")
    )


def target_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a target could not be scraped."""
    return health.find_outages(*_store(spark, data_dir, "up"))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series, relative to its job's scrape interval."""
    return health.find_scrape_gaps(*_store(spark, data_dir))


def cpu_threshold_episodes(
    spark: SparkSession, data_dir: str, *, least_percent: float = CPU_ALERT_THRESHOLD
) -> DataFrame:
    """Find the periods in which a process's CPU usage stayed at or above the alert threshold."""
    return health.find_high_cpu_episodes(
        *_store(spark, data_dir, "process_cpu_seconds_total"), least_percent
    )
