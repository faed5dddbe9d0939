"""A time series store that uses partition pruning to read only the files for the selected series and hours."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, when

from reelmill.functions.clock import is_within
from reelmill.functions.labels import label_text
from reelmill.functions.numbers import hash_bucket, is_finite
from reelmill.operators.joins import build_pushdown_filter
from reelmill.operators.series import Selector, join_series_index
from reelmill.session import run_concurrently
from reelmill.sources import storage
from reelmill.sources.hourly import HourlyTable, distinct_hours
from reelmill.sources.tables import SCHEMAS, add_new_series, read_table, table_path

BUCKETS_PER_METRIC = 4

_METRIC_BUCKETS = 64
_BUCKET_CONFIG_FILE = "series_lanes"
_SAMPLE_COLUMNS = ["series_id", "ts", "val"]


class SeriesStore:
    """A data folder whose ``metric_samples`` are partitioned by hour and ``bucket``, and sorted by series.

    Each metric's series are hashed into ``buckets_per_metric`` buckets; that number is fixed when the store
    is created. Selectors are first resolved against the small ``metric_series`` index to determine which
    buckets and ids to scan.

    Loads are append-only and write only samples that are not already stored, so reloading a batch is
    idempotent. They are not atomic: an interrupted load may leave part of its batch in the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets_per_metric: int = BUCKETS_PER_METRIC,
    ) -> None:
        self._spark, self._folder = spark, folder
        config_path = storage.join_path(folder, _BUCKET_CONFIG_FILE)
        sample_schema = SCHEMAS["metric_samples"]
        self._lanes = (
            int(storage.read_text(spark, config_path))
            if self.exists()
            else buckets_per_metric
        )
        path = table_path(folder, "metric_samples")
        self._samples = HourlyTable(
            spark, path, f"{sample_schema}, bucket int", "ts", ["bucket"]
        )
        self._unusable = HourlyTable(
            spark,
            storage.join_path(folder, "unusable"),
            f"{sample_schema}, reason string",
            "ts",
        )

    def exists(self) -> bool:
        """Return whether the folder has been initialised as a series store."""
        return storage.exists(
            self._spark, storage.join_path(self._folder, _BUCKET_CONFIG_FILE)
        )

    def load(self, series: DataFrame, samples: DataFrame) -> None:
        """Merge a batch, quarantining samples with an unknown series or a null or non-finite value."""
        add_new_series(series, self._folder)
        if not self.exists():
            storage.create_atomically(
                self._spark, self._folder, _BUCKET_CONFIG_FILE, str(self._lanes)
            )
        hours = distinct_hours(samples, "ts")
        reason = when(isnull("bucket"), "unlisted series").when(
            isnull("val"), "no value"
        )
        bucketed = join_series_index(
            samples, self.series().select("series_id", self._bucket()), how="left"
        )
        validated = bucketed.withColumn(
            "reason", reason.when(~is_finite("val"), "not finite")
        )

        def append_new_rows(table: HourlyTable, df: DataFrame) -> None:
            existing = table.read(hours)
            table.append(
                df.select(*existing.columns).subtract(existing),
                order=["series_id", "ts"],
            )

        run_concurrently(
            self._spark,
            lambda: append_new_rows(self._samples, validated.filter(isnull("reason"))),
            lambda: append_new_rows(self._unusable, validated.dropna(subset="reason")),
        )

    def series(self) -> DataFrame:
        """Return the index of all series."""
        return read_table(self._spark, self._folder, "metric_series")

    def unusable(self) -> DataFrame:
        """Return the quarantined samples with their rejection ``reason``."""
        return self._unusable.read(self._unusable.hours())

    def narrowed(
        self,
        selectors: Iterable[Selector],
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return the series matching any selector and a superset of their raw samples in the time range."""
        selected = self.series().filter(
            reduce(or_, map(Selector.matches, selectors), lit(False))
        )
        buckets = selected.agg(collect_set(self._bucket())).first()[0]
        scan_filter = col("bucket").isin(buckets) & build_pushdown_filter(
            selected.select("series_id")
        )
        return selected, self._in_range(start, end).filter(scan_filter).select(
            *_SAMPLE_COLUMNS
        )

    def select(
        self,
        selector: Selector | None = None,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Return one row per matching series and timestamp in the inclusive range; by default, the whole store.

        ``val`` is the maximum ingested value, and ``disputed`` flags timestamps with conflicting values.
        """
        if selector is None:
            series = self.series()
            samples = self._in_range(start, end)
        else:
            series, samples = self.narrowed([selector], start, end)
        deduplicated = samples.groupBy("series_id", "ts").agg(
            F.max("val").alias("val"), (F.min("val") < F.max("val")).alias("disputed")
        )
        metadata = series.select(
            "series_id", "metric", label_text().alias("label_text")
        )
        return join_series_index(deduplicated, metadata).select(
            "series_id", "ts", "metric", "label_text", "val", "disputed"
        )

    def _in_range(self, start: datetime | None, end: datetime | None) -> DataFrame:
        return self._samples.read(self._samples.hours(start, end)).filter(
            is_within("ts", start, end)
        )

    def _bucket(self) -> Column:
        bucket_offset = hash_bucket(_METRIC_BUCKETS, "metric") * self._lanes
        return (bucket_offset + hash_bucket(self._lanes, "series_id")).alias("bucket")
