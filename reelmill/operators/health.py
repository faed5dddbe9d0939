"""Detect unhealthy periods in time series: scrape gaps, outages and high CPU usage."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, max_by, when

from reelmill.functions.clock import to_micros, micros_between, period_index
from reelmill.functions.labels import label
from reelmill.operators.counters import compute_counter_deltas
from reelmill.operators.series import (
    SLICE_DURATION,
    filter_samples_by_series,
    build_sample_spans,
    join_series_index,
)

# Expected scrape interval for each job's targets.
SCRAPE_INTERVALS = {"api": timedelta(seconds=10)}
DEFAULT_SCRAPE_INTERVAL = timedelta(seconds=15)


def find_scrape_gaps(
    series: DataFrame,
    samples: DataFrame,
    intervals: Mapping[str, timedelta] = SCRAPE_INTERVALS,
    default_interval: timedelta = DEFAULT_SCRAPE_INTERVAL,
) -> DataFrame:
    """Find consecutive samples more than 1.5 scrape intervals apart and count the missed scrapes."""
    job_intervals = (
        when(label("job") == job, to_micros(interval))
        for job, interval in intervals.items()
    )
    expected_intervals = series.select(
        "series_id",
        coalesce(*job_intervals, lit(to_micros(default_interval)))
        .cast("long")
        .alias("every"),
    )
    min_interval_micros = to_micros(min([default_interval, *intervals.values()]))
    spans = build_sample_spans(samples).withColumn(
        "apart", micros_between("ts", "next_ts")
    )
    return (
        join_series_index(
            spans.filter(2 * col("apart") > 3 * min_interval_micros), expected_intervals
        )
        .filter(2 * col("apart") > 3 * col("every"))
        .select(
            "series_id",
            col("ts").alias("gap_start"),
            col("next_ts").alias("gap_end"),
            expr("(2 * apart + every) DIV (2 * every) - 1").alias("n_missed"),
        )
    )


def merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge spans ``(series_id, ts, next_ts, level)`` into contiguous runs (gaps and islands).

    Each run has ``started_at``, ``last_ts``, ``ended_at``, ``n_spans`` and its ``peak`` level.
    """

    def merge_runs(runs: DataFrame, partition_cols: list[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("started_at")
        is_run_start = ~lag("ended_at").over(window).eqNullSafe(col("started_at"))
        return (
            runs.withColumn("begins", is_run_start.cast("int"))
            .withColumn("run_no", F.sum("begins").over(window))
            .groupBy(*partition_cols, "run_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("last_ts").alias("last_ts"),
                max_by("ended_at", "started_at").alias("ended_at"),
                F.sum("n_spans").alias("n_spans"),
                F.max("peak").alias("peak"),
            )
        )

    single_span_runs = spans.select(
        "series_id",
        period_index("ts", SLICE_DURATION).alias("part"),
        col("ts").alias("started_at"),
        col("ts").alias("last_ts"),
        col("next_ts").alias("ended_at"),
        lit(1).alias("n_spans"),
        col("level").alias("peak"),
    )
    slice_runs = merge_runs(single_span_runs, ["series_id", "part"])
    # Only a slice's first run and a run ending outside it can merge across slices. These get a null part
    # so they are grouped per series; all others keep their part and are unchanged by the second merge.
    is_interior_run = (col("run_no") > 1) & (
        period_index("ended_at", SLICE_DURATION) == col("part")
    )
    regrouped = slice_runs.withColumn("part", when(is_interior_run, col("part")))
    return merge_runs(regrouped, ["series_id", "part"]).drop("part", "run_no")


def _with_instance(runs: DataFrame, series: DataFrame) -> DataFrame:
    return join_series_index(
        runs,
        series.select("series_id", label("instance").alias("instance")),
        "started_at",
    )


def find_outages(series: DataFrame, samples: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive zero-valued samples in each series."""
    down_spans = build_sample_spans(filter_samples_by_series(samples, series)).filter(
        col("val") == 0
    )
    return _with_instance(
        merge_adjacent_spans(down_spans.withColumnRenamed("val", "level")), series
    ).select(
        "series_id",
        "started_at",
        "instance",
        col("last_ts").alias("last_down_at"),
        col("ended_at").alias("recovered_at"),
        col("n_spans").alias("n_failed"),
    )


def find_high_cpu_episodes(
    series: DataFrame, samples: DataFrame, min_percent: float
) -> DataFrame:
    """Find the maximal runs of spans where CPU-seconds counters show at least ``min_percent`` usage."""
    usage_percent = 100 * col("gain") / (micros_between("ts", "next_ts") / 1e6)
    cpu_spans = compute_counter_deltas(
        filter_samples_by_series(samples, series)
    ).withColumn("level", usage_percent)
    return _with_instance(
        merge_adjacent_spans(cpu_spans.filter(col("level") >= min_percent)), series
    ).select(
        "series_id",
        "started_at",
        "instance",
        "ended_at",
        "n_spans",
        col("peak").alias("peak_usage"),
    )
