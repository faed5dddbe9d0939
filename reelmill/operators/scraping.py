"""Simulated metric scrapes for each server, computed from the access log."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    timestamp_micros,
    when,
    xxhash64,
)

from reelmill.functions.clock import to_micros, period_index, period_start
from reelmill.functions.labels import format_bucket_bound, status_class
from reelmill.functions.numbers import floor_div
from reelmill.operators.joins import lookup_join
from reelmill.operators.requests import COUNTER_LABELS, build_duration_aggregates
from reelmill.session import get_shuffle_partitions
from reelmill.sources.storage import materialize

SCRAPE_INTERVAL = timedelta(seconds=10)

# Metric names and histogram bucket bounds (in seconds) that every server exposes per handler.
REQUESTS_METRIC = "http_requests_total"
DURATION_METRIC = "http_request_duration_seconds"
HANDLER_BOUNDS = (0.1, 0.5, 1.0, math.inf)

_TICKS_PER_SLICE = 360


def sample_counters(
    events: DataFrame,
    interval: timedelta = SCRAPE_INTERVAL,
    labels: Sequence[str] = COUNTER_LABELS,
    value_col: str | None = None,
) -> DataFrame:
    """Compute the running ``total`` of events, or of ``value_col``, per instance and label combination.

    A series has a row at every ``tick`` from its first event to its instance's last event. Each row
    counts the events strictly before that tick.
    """
    series_keys = ["instance", *labels]
    by_tick = events.groupBy(
        *series_keys, (period_index("ts", interval) + 1).alias("tick")
    )
    counts = by_tick.agg(
        (count("*") if value_col is None else F.sum(value_col)).alias("total")
    )
    return compute_running_totals(counts, series_keys, ["total"], interval)


def compute_running_totals(
    counts: DataFrame,
    series_keys: Sequence[str],
    value_cols: Sequence[str],
    interval: timedelta,
    last_ticks: DataFrame | None = None,
) -> DataFrame:
    """Convert ``value_cols`` per series and ``tick`` index into running totals at every tick timestamp.

    A series ends at the ``last_tick`` of its ``instance``, which defaults to the last tick with a count.
    Time is split into slices, each seeded with the preceding totals, so the running sums and the forward
    fill of empty ticks are parallelised across both series and slices.
    """
    tick, slice_no = col("tick"), col("slice_no")
    if last_ticks is not None:
        with_last_tick = lookup_join(
            counts, last_ticks, "instance", spread_by=[*series_keys, "tick"]
        )
        counts = with_last_tick.filter(tick <= col("last_tick")).drop("last_tick")
    counts = materialize(
        counts.withColumn("slice_no", floor_div(tick, _TICKS_PER_SLICE))
    )
    if last_ticks is None:
        last_ticks = counts.groupBy("instance").agg(F.max(tick).alias("last_tick"))
    changes = counts.unionByName(
        materialize(
            _build_slice_boundaries(counts, series_keys, value_cols, last_ticks)
        )
    )
    # Range partitioning gives each task a short time range, so the result can be written without a reshuffle.
    changes = changes.repartitionByRange(
        get_shuffle_partitions(counts.sparkSession), "slice_no", *series_keys
    )
    slice_window = Window.partitionBy("slice_no", *series_keys).orderBy("tick")
    next_change = coalesce(
        lead(tick).over(slice_window), (slice_no + 1) * _TICKS_PER_SLICE
    )
    fill_end = when(isnotnull(value_cols[0]), next_change - 1).alias("until")
    return (
        changes.select(
            *series_keys,
            tick,
            fill_end,
            *(F.sum(name).over(slice_window).alias(name) for name in value_cols),
        )
        .filter(tick <= col("until"))
        .select(
            *series_keys, explode(sequence(tick, "until")).alias("tick"), *value_cols
        )
        .withColumn("tick", timestamp_micros(tick * to_micros(interval)))
    )


def _build_slice_boundaries(
    counts: DataFrame,
    series_keys: Sequence[str],
    value_cols: Sequence[str],
    last_ticks: DataFrame,
) -> DataFrame:
    """Build rows that carry each series' running totals into its later slices, plus an end marker.

    The end marker has null values and is placed one tick after the instance's last tick.
    """
    slice_no = col("slice_no")
    end_tick = col("last_tick") + 1
    slice_totals = counts.groupBy(*series_keys, "slice_no").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    series_window = Window.partitionBy(*series_keys).orderBy("slice_no")
    running_totals = slice_totals.select(
        *series_keys,
        "slice_no",
        *(F.sum(name).over(series_window).alias(name) for name in value_cols),
        lead(slice_no).over(series_window).alias("next_busy"),
    ).join(last_ticks, "instance")

    fill_end_slice = coalesce("next_busy", floor_div(end_tick - 1, _TICKS_PER_SLICE))
    opening_totals = (
        running_totals.filter(slice_no < fill_end_slice)
        .select(
            *series_keys,
            *value_cols,
            explode(sequence(slice_no + 1, fill_end_slice)).alias("slice_no"),
        )
        .withColumn("tick", slice_no * _TICKS_PER_SLICE)
    )
    end_markers = running_totals.filter(col("next_busy").isNull()).select(
        *series_keys,
        floor_div(end_tick, _TICKS_PER_SLICE).alias("slice_no"),
        end_tick.alias("tick"),
    )
    return opening_totals.unionByName(end_markers, allowMissingColumns=True)


def compute_handler_increments(
    requests: DataFrame, job: str, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Compute the per-interval increment (``amount``) of each server's request counter and duration histogram.

    ``series_id`` is a hash of the metric and its labels, so it is stable across runs.
    """

    def build_metric(metric: str, value_col: str, **labels: Column) -> Column:
        labels.update(
            job=lit(job),
            instance=col("instance"),
            handler=col("endpoint"),
            method=col("http_method"),
        )
        entries = (
            struct(lit(name).alias("label_name"), value.alias("label_value"))
            for name, value in labels.items()
        )
        return struct(
            lit(metric).alias("metric"),
            array(*entries).alias("label_set"),
            col(value_col).cast("double").alias("amount"),
        )

    counter = array(build_metric(REQUESTS_METRIC, "n_requests", status=col("status")))
    histogram = array(
        build_metric(f"{DURATION_METRIC}_count", "total_count"),
        build_metric(f"{DURATION_METRIC}_sum", "total_sum"),
        *(
            build_metric(
                f"{DURATION_METRIC}_bucket",
                f"bucket_{i}",
                le=lit(format_bucket_bound(bound)),
            )
            for i, bound in enumerate(HANDLER_BOUNDS)
        ),
    )
    metrics = when(col("total_count") > 0, concat(counter, histogram)).otherwise(
        counter
    )
    group_keys = ("instance", "endpoint", "http_method", status_class().alias("status"))
    return (
        requests.groupBy(*group_keys, period_start("ts", interval).alias("ts"))
        .agg(count("*").alias("n_requests"), *build_duration_aggregates(HANDLER_BOUNDS))
        .select("instance", "ts", inline(metrics))
        .withColumn("series_id", xxhash64("metric", "label_set"))
    )
