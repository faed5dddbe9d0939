"""Selecting, aligning and summarising time series.

The store consists of a ``(series_id, metric, label_set)`` index and ``(series_id, ts, val)`` samples.
Window functions are partitioned by time slice, so no operator sorts a whole series in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from reelmill.functions.clock import (
    timestamp_literal,
    to_micros,
    period_index,
    period_start,
)
from reelmill.functions.labels import label, label_text, non_empty_labels
from reelmill.functions.numbers import floor_div, is_finite
from reelmill.operators.joins import lookup_join

FIVE_MINUTES = timedelta(minutes=5)
SLICE_DURATION = timedelta(minutes=15)

_STEPS_PER_SLICE = 256


@dataclass(frozen=True)
class Selector:
    """A metric name and label values that a series must match exactly; additional labels are allowed."""

    metric: str
    labels: Mapping[str, str] = field(default_factory=dict)

    def matches(self) -> Column:
        """Return the filter predicate for the series index."""
        condition = col("metric") == self.metric
        for name, value in self.labels.items():
            condition &= label(name) == value
        return condition


def join_series_index(
    df: DataFrame, series: DataFrame, time_col: str = "ts", how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with ``series_id`` and a timestamp column to a projection of the series index."""
    return lookup_join(df, series, "series_id", how, spread_by=[time_col])


def filter_samples_by_series(samples: DataFrame, series: DataFrame) -> DataFrame:
    """Return the samples that belong to the given series."""
    return join_series_index(samples, series.select("series_id"), how="left_semi")


def clean_samples(samples: DataFrame) -> DataFrame:
    """Drop non-finite values and deduplicate by series and timestamp, keeping the maximum value."""
    return (
        samples.filter(is_finite("val"))
        .groupBy("series_id", "ts")
        .agg(F.max("val").alias("val"))
    )


def select_series(
    series: DataFrame,
    samples: DataFrame,
    selector: Selector,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return the raw samples of the matching series from ``start`` to ``end``, inclusive."""
    selected = series.filter(selector.matches()).select(
        "series_id", label_text().alias("label_text")
    )
    in_range = samples.filter(
        col("ts").between(timestamp_literal(start), timestamp_literal(end))
    )
    return join_series_index(in_range, selected).select(
        "series_id", "label_text", "ts", "val"
    )


def range_query(
    samples: DataFrame,
    step: timedelta = timedelta(minutes=1),
    lookback: timedelta = FIVE_MINUTES,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each series' latest sample at every step, provided it is less than ``lookback`` old.

    Steps run from ``start`` to ``end``, inclusive; without a start they are aligned to the epoch.
    Steps with no recent sample are omitted. Samples are first reduced to one per step and then
    forward-filled up to the next one, which avoids joining the step grid to the samples.
    """
    origin_us = to_micros(start) if start else 0
    step_us = to_micros(step)
    if step_us <= 0 or lookback <= timedelta(0):
        raise ValueError("step and lookback must be positive")
    samples = samples.filter(is_finite("val"))
    offset_us = unix_micros("ts") - origin_us
    first_step = floor_div(offset_us + (step_us - 1), step_us)
    last_step = floor_div(offset_us + (to_micros(lookback) - 1), step_us)
    if start is not None:
        samples = samples.filter(col("ts") > timestamp_literal(start - lookback))
        first_step = greatest(first_step, lit(0))
    if end is not None:
        samples = samples.filter(col("ts") <= timestamp_literal(end))
        last_step = least(last_step, lit((to_micros(end) - origin_us) // step_us))

    first = col("first")
    last = col("last")
    slice_no = col("slice_no")
    slices = sequence(
        floor_div(first, _STEPS_PER_SLICE), floor_div(last, _STEPS_PER_SLICE)
    )
    slice_window = Window.partitionBy("series_id", "slice_no").orderBy("first")
    fill_start = greatest(first, slice_no * _STEPS_PER_SLICE)
    fill_end = least(
        last, lead(first).over(slice_window) - 1, (slice_no + 1) * _STEPS_PER_SLICE - 1
    )
    return (
        samples.groupBy("series_id", first_step.alias("first"))
        .agg(F.max(struct("ts", "val")).alias("latest"))
        .select("series_id", "first", "latest.*")
        .withColumn("last", last_step)
        .filter(first <= last)
        .withColumn("slice_no", explode(slices))
        .withColumns({"since": fill_start, "until": fill_end})
        .filter(col("since") <= col("until"))
        .withColumn("step_no", explode(sequence("since", "until")))
        .select(
            "series_id",
            timestamp_micros(col("step_no") * step_us + origin_us).alias("step_ts"),
            col("ts").alias("sample_ts"),
            "val",
        )
    )


def evaluate_panel(
    series: DataFrame,
    samples: DataFrame,
    targets: Mapping[str, Selector],
    start: datetime,
    end: datetime,
    step: timedelta,
    lookback: timedelta = FIVE_MINUTES,
) -> DataFrame:
    """Run ``range_query`` for several selectors at once; ``ref_id`` is the name of the selector."""
    ref_ids = array(
        *(when(selector.matches(), name) for name, selector in targets.items())
    )
    selected = series.select(
        "series_id",
        array_compact(ref_ids).alias("ref_ids"),
        label("instance").alias("instance"),
    ).filter(size("ref_ids") > 0)
    points = range_query(
        filter_samples_by_series(samples, selected), step, lookback, start, end
    )
    return join_series_index(points, selected, "step_ts").select(
        explode("ref_ids").alias("ref_id"), "series_id", "instance", "step_ts", "val"
    )


def downsample(samples: DataFrame, window: timedelta = FIVE_MINUTES) -> DataFrame:
    """Compute the count, min, max, mean and last value per series and epoch-aligned window."""
    return (
        clean_samples(samples)
        .groupBy("series_id", period_start("ts", window).alias("window_start"))
        .agg(
            count("*").alias("n_samples"),
            F.min("val").alias("min_val"),
            F.max("val").alias("max_val"),
            avg("val").alias("mean_val"),
            max_by("val", "ts").alias("last_val"),
        )
    )


def compute_cardinality(series: DataFrame, samples: DataFrame) -> DataFrame:
    """Count series, distinct label values and samples per metric and label name."""
    sample_counts = (
        samples.select("series_id", "ts").distinct().groupBy("series_id").count()
    )
    return (
        series.join(sample_counts, "series_id", "left")
        .select(
            "metric", coalesce("count", lit(0)).alias("n"), inline(non_empty_labels())
        )
        .groupBy("metric", "label_name")
        .agg(
            count("*").alias("n_series"),
            count_distinct("label_value").alias("n_values"),
            F.sum("n").alias("n_samples"),
        )
    )


def build_sample_spans(samples: DataFrame) -> DataFrame:
    """Return cleaned samples with ``next_ts`` and ``next_val``, which are null for a series' last sample.

    The successor of each slice's last sample comes from a summary with one row per slice, so only that
    summary is sorted per series. Samples are shuffled once and deduplicated within their slices.
    """
    slice_keys = ["series_id", "slice_no"]
    with_slice = samples.filter(is_finite("val")).withColumn(
        "slice_no", period_index("ts", SLICE_DURATION)
    )
    deduplicated = (
        with_slice.repartition(*slice_keys)
        .groupBy(*slice_keys, "ts")
        .agg(F.max("val").alias("val"))
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy("ts")
    intra_slice_spans = deduplicated.select(
        "series_id",
        "ts",
        "val",
        lead("ts").over(slice_window).alias("next_ts"),
        lead("val").over(slice_window).alias("next_val"),
    ).filter(col("next_ts").isNotNull())

    series_window = Window.partitionBy("series_id").orderBy("slice_no")
    slice_boundaries = deduplicated.groupBy(*slice_keys).agg(
        F.min("ts").alias("first_ts"),
        min_by("val", "ts").alias("first_val"),
        F.max("ts").alias("last_ts"),
        max_by("val", "ts").alias("last_val"),
    )
    cross_slice_spans = slice_boundaries.select(
        "series_id",
        "last_ts",
        "last_val",
        lead("first_ts").over(series_window),
        lead("first_val").over(series_window),
    )
    return intra_slice_spans.union(cross_slice_spans)
