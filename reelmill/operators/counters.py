"""Compute rates, ratios and quantiles from scraped monotonic counters, which reset on server restart."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lag, min_by, try_divide, when

from reelmill.functions.clock import period_start
from reelmill.functions.labels import parse_bucket_bound, label
from reelmill.operators.series import (
    FIVE_MINUTES,
    filter_samples_by_series,
    build_sample_spans,
    join_series_index,
)

# Metric name suffixes that identify a counter.
COUNTER_SUFFIXES = ("_total", "_count", "_sum", "_bucket")


def compute_counter_deltas(samples: DataFrame) -> DataFrame:
    """Compute the delta between consecutive samples. After a reset (``restart``), it is the new value."""
    is_reset = col("next_val") < col("val")
    delta = when(is_reset, col("next_val")).otherwise(col("next_val") - col("val"))
    closed_spans = build_sample_spans(samples).filter(col("next_ts").isNotNull())
    return closed_spans.select(
        "series_id", "ts", "next_ts", delta.alias("gain"), is_reset.alias("restart")
    )


def is_counter() -> Column:
    """Return whether a series index row is a counter, based on its metric name suffix."""
    return greatest(*(col("metric").endswith(suffix) for suffix in COUNTER_SUFFIXES))


def compute_counter_rates(
    samples: DataFrame, window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute each counter's increase and rate per window. A delta falls in its later sample's window."""
    return (
        compute_counter_deltas(samples)
        .groupBy("series_id", period_start("next_ts", window).alias("window_start"))
        .agg(
            F.sum("gain").alias("increase"),
            (F.sum("gain") / window.total_seconds()).alias("per_second"),
            count_if("restart").alias("n_restarts"),
        )
    )


def _compute_series_rates(
    series: DataFrame, samples: DataFrame, window: timedelta
) -> DataFrame:
    """Run ``compute_counter_rates`` for the given series and join their columns to the result."""
    return join_series_index(
        compute_counter_rates(filter_samples_by_series(samples, series), window),
        series,
        "window_start",
    )


def compute_error_ratios(
    series: DataFrame, samples: DataFrame, window: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute request counts and 5xx error ratios per handler and window, across all servers."""
    counters = series.select(
        "series_id",
        label("handler").alias("handler"),
        (label("status") == "5xx").alias("failed"),
    ).filter(col("handler").isNotNull())
    return (
        _compute_series_rates(counters, samples, window)
        .groupBy("handler", "window_start")
        .agg(
            F.sum("increase").alias("n_requests"),
            F.sum(when(col("failed"), col("increase")).otherwise(0.0)).alias(
                "n_errors"
            ),
        )
        .withColumn("error_ratio", try_divide("n_errors", "n_requests"))
    )


def compute_histogram_quantiles(
    series: DataFrame, samples: DataFrame, percentiles: Sequence[int] = (50, 95)
) -> DataFrame:
    """Compute hourly quantiles per handler by interpolating within cumulative histogram buckets.

    A quantile that falls in the ``+Inf`` bucket is reported as the highest finite bound.
    """
    buckets = series.select(
        "series_id",
        label("handler").alias("handler"),
        parse_bucket_bound(label("le")).alias("bound"),
    ).dropna()
    group_keys = ["handler", "hour_start"]
    bound = col("bound")
    count = col("count")
    n_requests = col("n_requests")
    bucket_window = Window.partitionBy(*group_keys).orderBy("bound")
    bucket_counts = (
        _compute_series_rates(buckets, samples, timedelta(hours=1))
        .groupBy("handler", col("window_start").alias("hour_start"), "bound")
        .agg(F.sum("increase").alias("count"))
        # Enforce monotonic counts: buckets are scraped separately, so a higher one can lag a lower one.
        .withColumn("count", F.max(count).over(bucket_window))
        .withColumns(
            {
                "bound_below": lag(bound, default=0.0).over(bucket_window),
                "count_below": lag(count, default=0.0).over(bucket_window),
                "n_requests": F.max(when(bound == math.inf, count)).over(
                    Window.partitionBy(*group_keys)
                ),
            }
        )
        .filter(n_requests > 0)
    )

    def estimate_quantile(percentile: int) -> Column:
        target_rank = n_requests * percentile / 100
        lower_bound = col("bound_below")
        count_below = col("count_below")
        interpolated = lower_bound + (bound - lower_bound) * try_divide(
            target_rank - count_below, count - count_below
        )
        estimate = when(bound == math.inf, lower_bound).otherwise(interpolated)
        return min_by(estimate, when(count >= target_rank, bound)).alias(
            f"p{percentile}"
        )

    return (
        bucket_counts.groupBy(*group_keys)
        .agg(
            F.max(n_requests).alias("n_requests"),
            *map(estimate_quantile, percentiles),
            F.min(bound).alias("lowest"),
        )
        .filter(col("lowest") < math.inf)
        .drop("lowest")
    )
