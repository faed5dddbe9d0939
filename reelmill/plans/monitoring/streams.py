"""Streaming jobs that update metrics, alerts and latest values as requests and samples arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.scraping import SCRAPE_INTERVAL
from reelmill.sources.storage import resolve_output_folder
from reelmill.sources.tables import read_table, stream_table
from reelmill.streaming.counters import ALLOWED_LATENESS, CounterSamples
from reelmill.streaming.monitoring import (
    ErrorAlerts,
    IntervalCounts,
    LatestSamples,
    ServiceMetrics,
)


def service_metrics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the service's request counter and latency histogram in ``totals``."""
    folder = resolve_output_folder(spark, output_dir, "service_metrics_stream")
    metrics = ServiceMetrics(spark, folder)
    return metrics.run(
        stream_table(spark, data_dir, "requests", files_per_batch), follow
    )


def stream_counter_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
    interval: timedelta = SCRAPE_INTERVAL,
    allowed_delay: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Append each server's request counters to ``samples`` every ten seconds, including idle periods.

    A request logged over ten minutes late only affects subsequent samples, so history is not rewritten.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_counter_samples")
    samples = CounterSamples(spark, folder, interval, allowed_delay)
    return samples.run(
        stream_table(spark, data_dir, "requests", files_per_batch), follow
    )


def stream_interval_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count requests per ten-second window and label set, quarantining those over ten minutes late."""
    folder = resolve_output_folder(spark, output_dir, "stream_interval_counts")
    counts = IntervalCounts(spark, folder)
    return counts.run(
        stream_table(spark, data_dir, "requests", files_per_batch), follow
    )


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag the five-minute sliding windows in which an endpoint's error rate exceeds 5 percent."""
    folder = resolve_output_folder(spark, output_dir, "stream_error_alerts")
    alerts = ErrorAlerts(spark, folder)
    return alerts.run(
        stream_table(spark, data_dir, "requests", files_per_batch), follow
    )


def stream_latest_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest value of each series for instant queries, flagging stale series."""
    folder = resolve_output_folder(spark, output_dir, "stream_latest_samples")
    latest_samples = LatestSamples(
        spark, folder, read_table(spark, data_dir, "metric_series")
    )
    return latest_samples.run(
        stream_table(spark, data_dir, "metric_samples", files_per_batch), follow
    )
