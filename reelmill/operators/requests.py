"""Counters, histograms and percentiles from the access log.

The log may contain exact duplicates of a request. ``deduplicate_requests`` removes them; the
aggregations expect its output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from reelmill.functions.clock import period_start
from reelmill.functions.labels import (
    format_bucket_bound,
    endpoint_label,
    valid_duration,
    status_class,
)
from reelmill.operators.ordering import with_running_total

# Upper bounds of the duration histogram buckets, in seconds.
DURATION_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
    math.inf,
)
ROUTE_LABELS = ("http_method", "endpoint")
COUNTER_LABELS = (*ROUTE_LABELS, "http_status")

_MAX_TRACKED_PATHS = 10_000


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Return one row per request, with ``request_id`` and the given columns.

    A missing ``endpoint`` becomes ``none``, and an invalid ``duration_s`` becomes null.
    """
    cleaned = {"endpoint": endpoint_label(), "duration_s": valid_duration()}
    # Duplicates match on every column, so distinct() can drop them by hash aggregation before the shuffle.
    return requests.select(
        "request_id", *(cleaned.get(c, col(c)).alias(c) for c in columns)
    ).distinct()


def count_requests(
    requests: DataFrame, labels: Sequence[str] = COUNTER_LABELS
) -> DataFrame:
    """Return ``n_requests`` for each observed label combination."""
    return requests.groupBy(*labels).agg(count("*").alias("n_requests"))


def build_duration_aggregates(
    bounds: Sequence[float] = DURATION_BOUNDS,
) -> list[Column]:
    """Build aggregates for ``total_count``, ``total_sum`` and a ``bucket_<i>`` count at or below each bound."""
    return [
        count("duration_s").alias("total_count"),
        F.sum("duration_s").alias("total_sum"),
        *(
            count_if(col("duration_s") <= bound).alias(f"bucket_{i}")
            for i, bound in enumerate(bounds)
        ),
    ]


def compute_latency_histogram(
    requests: DataFrame,
    labels: Sequence[str] = ROUTE_LABELS,
    bounds: Sequence[float] = DURATION_BOUNDS,
) -> DataFrame:
    """Compute the cumulative duration histogram, count and sum for each label combination.

    Buckets are aggregated as columns and only then exploded into rows.
    """
    buckets = (
        struct(
            lit(format_bucket_bound(bound)).alias("le"),
            col(f"bucket_{i}").alias("bucket_count"),
        )
        for i, bound in enumerate(bounds)
    )
    return (
        requests.filter(col("duration_s").isNotNull())
        .groupBy(*labels)
        .agg(*build_duration_aggregates(bounds))
        .select(*labels, inline(array(*buckets)), "total_count", "total_sum")
    )


def compute_handler_metrics(requests: DataFrame) -> DataFrame:
    """Aggregate request count, duration and bytes transferred by endpoint, method and status class."""
    size_cols = ("request_bytes", "response_bytes")
    return requests.groupBy(
        "endpoint", "http_method", status_class().alias("status_class")
    ).agg(
        count("*").alias("n_requests"),
        count("duration_s").alias("n_timed"),
        coalesce(F.sum("duration_s"), lit(0.0)).alias("duration_sum"),
        *(F.sum(greatest(name, lit(0))).alias(name) for name in size_cols),
    )


def compute_latency_percentiles(
    requests: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    period: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Compute exact nearest-rank duration percentiles per endpoint and period.

    Durations are pre-aggregated into counts, and the running total is range-partitioned, so no single
    task has to sort or hold all rows of a skewed endpoint.
    """
    group_keys = ["endpoint", "hour_start"]
    counts = (
        requests.filter(col("duration_s").isNotNull())
        .groupBy(
            "endpoint", period_start("ts", period).alias("hour_start"), "duration_s"
        )
        .count()
    )
    ranked = with_running_total(counts, ["duration_s"], col("count"), keys=group_keys)

    def build_percentile(percent: int) -> Column:
        reaches_rank = (col("total_before") + col("count")) * 100 >= col(
            "total"
        ) * percent
        return F.min(when(reaches_rank, col("duration_s"))).alias(f"p{percent}")

    return ranked.groupBy(*group_keys).agg(
        F.sum("count").alias("n_timed"),
        *map(build_percentile, percentiles),
        F.max("duration_s").alias("max_s"),
    )


def estimate_latency_quantiles(
    requests: DataFrame,
    permilles: Sequence[int] = (500, 900, 950, 990),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate duration quantiles per endpoint, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx("duration_s", [p / 1000 for p in permilles], accuracy)
    return (
        requests.filter(col("duration_s").isNotNull())
        .groupBy("endpoint")
        .agg(count("*").alias("n_timed"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("index", "estimate_s"))
        .select(
            "endpoint",
            get(lit(list(permilles)), "index").alias("permille"),
            "n_timed",
            "estimate_s",
        )
    )


def find_frequent_paths(requests: DataFrame, min_fraction: float = 0.0015) -> DataFrame:
    """Find paths that account for at least ``min_fraction`` of requests, using a fixed-size sketch.

    The count error is below 0.04 percent of all requests, so fractions too close to that are rejected.
    """
    if min_fraction < 10 / _MAX_TRACKED_PATHS:
        raise ValueError(
            f"The sketch cannot tell shares below {10 / _MAX_TRACKED_PATHS}"
        )
    top_paths = expr(
        f"approx_top_k(url_path, {math.ceil(2 / min_fraction)}, {_MAX_TRACKED_PATHS})"
    )
    return (
        requests.agg(top_paths.alias("top"), count("*").alias("n_total"))
        .select(inline("top").alias("url_path", "approx_requests"), "n_total")
        .filter(col("approx_requests") >= col("n_total") * min_fraction)
    )
