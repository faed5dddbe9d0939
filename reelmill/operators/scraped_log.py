"""Incremental time series built from the access log, reprocessing only the hours affected by new requests."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from reelmill.functions.clock import HOUR, to_micros, period_index, period_start
from reelmill.operators.joins import lookup_join
from reelmill.operators.requests import COUNTER_LABELS, deduplicate_requests
from reelmill.operators.scraping import (
    SCRAPE_INTERVAL,
    compute_handler_increments,
    sample_counters,
)
from reelmill.session import run_concurrently
from reelmill.sources import storage
from reelmill.sources.hourly import HourlyTable, distinct_hours
from reelmill.sources.tables import SCHEMAS, add_new_series, table_path
from reelmill.sources.versioned import VersionedTable

_LOGGED_REQUESTS_SCHEMA = (
    "request_id bigint, instance string, http_method string, endpoint string, http_status int, "
    "duration_s double, tick timestamp"
)
_SERIES_EXTENTS_SCHEMA = "series_id bigint, instance string, first_ts timestamp, last_ts timestamp, last_val double"


class ScrapedLog:
    """A data folder of simulated scrape samples, updated incrementally from access log batches.

    Alongside ``metric_series`` and ``metric_samples`` it stores the ``logged`` requests and each series'
    ``closing_totals``, both partitioned by hour, and the series' ``extents``. New requests never affect
    earlier samples, so sampling resumes at the hour of the earliest one, from the previous hour's closing
    totals. Earlier sample files are neither read nor rewritten. When an idle server becomes active again,
    the forward-filled samples for its gap are only appended to the earlier partitions.

    Before writing data, a run writes a recovery marker with the first affected hour. If the run fails,
    the next one resumes from that hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job: str,
        interval: timedelta = SCRAPE_INTERVAL,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._job = job
        self._interval = interval
        sample_schema = SCHEMAS["metric_samples"]
        self._logged = HourlyTable(
            spark, storage.join_path(folder, "logged"), _LOGGED_REQUESTS_SCHEMA, "tick"
        )
        self._samples = HourlyTable(
            spark, table_path(folder, "metric_samples"), sample_schema, "ts"
        )
        self._closing_totals = HourlyTable(
            spark, storage.join_path(folder, "closing_totals"), sample_schema, "ts"
        )
        self._extents = VersionedTable(
            spark, storage.join_path(folder, "extents"), _SERIES_EXTENTS_SCHEMA
        )
        self._settings = {"job": job, "interval_us": to_micros(interval)}
        if self._extents.version and self._extents.properties != self._settings:
            raise ValueError(
                f"The series in {folder} were sampled with {self._extents.properties}"
            )

    def extents(self) -> DataFrame:
        """Return each series' ``n_samples``, first and last sample timestamps, and ``last_val``."""
        first_tick, last_tick = (
            period_index(name, self._interval) for name in ("first_ts", "last_ts")
        )
        n_samples = (last_tick - first_tick + 1).alias("n_samples")
        return self._extents.read().select(
            "series_id", n_samples, "first_ts", "last_ts", "last_val"
        )

    def add(self, requests: DataFrame) -> None:
        """Update the series with a batch of requests. Idempotent: each request is counted only once."""
        with storage.scratch_scope(self._spark):
            new_requests = self._not_yet_logged(requests)
            if start_hours := [
                *distinct_hours(new_requests, "tick"),
                *map(int, storage.list_folder(self._spark, self._notes())),
            ]:
                self._resume(min(start_hours), new_requests)
            else:
                add_new_series(
                    self._spark.createDataFrame([], SCHEMAS["metric_series"]),
                    self._folder,
                )

    def _not_yet_logged(self, requests: DataFrame) -> DataFrame:
        with_tick = requests.withColumn(
            "tick", self._shifted(period_start("ts", self._interval), 1)
        )
        incoming = deduplicate_requests(
            with_tick, "instance", *COUNTER_LABELS, "duration_s", "tick"
        )
        if self._logged.hours():
            incoming = incoming.join(
                self._logged.read(distinct_hours(with_tick, "tick")),
                "request_id",
                "left_anti",
            )
        return storage.materialize(incoming)

    def _resume(self, first_hour: int, new_requests: DataFrame) -> None:
        """Append the new requests to the log and recompute all samples from ``first_hour`` onward."""
        replay_hours = [hour for hour in self._logged.hours() if hour >= first_hour]
        requests = new_requests.unionByName(self._logged.read(replay_hours))
        requests = requests.withColumn("ts", self._shifted(col("tick"), -1))
        increments = storage.materialize(
            compute_handler_increments(requests, self._job, self._interval)
        )
        events, affected_hours = increments.select(
            "instance", "series_id", "ts", "amount"
        ), [first_hour]
        if self._extents.version:
            opening_totals = storage.materialize(
                self._opening_totals(first_hour, events.select("instance").distinct())
            )
            events = events.unionByName(opening_totals)
            affected_hours += distinct_hours(
                opening_totals.withColumn("ts", self._shifted(col("ts"), 1)), "ts"
            )
        totals = sample_counters(events, self._interval, ["series_id"], "amount")
        samples = storage.materialize(
            totals.withColumnsRenamed({"tick": "ts", "total": "val"})
        )

        storage.write_text(
            self._spark, storage.join_path(self._notes(), str(min(affected_hours))), ""
        )
        self._logged.append(new_requests)
        hour = period_index("ts", HOUR)

        def write_partitions(table: HourlyTable, df: DataFrame) -> None:
            table.replace_hours(df.filter(hour >= first_hour))
            if min(affected_hours) < first_hour:
                table.append(df.filter(hour < first_hour))

        closing_totals = samples.filter(
            period_index(self._shifted(col("ts"), 1), HOUR) > hour
        )
        run_concurrently(
            self._spark,
            lambda: add_new_series(increments, self._folder),
            lambda: write_partitions(self._samples, samples),
            lambda: write_partitions(self._closing_totals, closing_totals),
        )
        self._extents.replace(self._extended(samples), **self._settings)

    def _opening_totals(self, first_hour: int, instances: DataFrame) -> DataFrame:
        """Return each series' last sample before ``first_hour`` as an event that seeds the next tick's total."""
        interval_us = to_micros(self._interval)
        cutoff_us = (first_hour * to_micros(HOUR) - 1) // interval_us * interval_us
        has_ended = unix_micros("last_ts") <= cutoff_us
        extents = lookup_join(
            self._extents.read(),
            instances,
            "instance",
            "left_semi",
            spread_by=["series_id"],
        )
        opening_totals = extents.filter(has_ended).select(
            "instance", "series_id", "last_ts", "last_val"
        )
        if not (active_series := extents.filter(~has_ended)).isEmpty():
            closing_totals = active_series.join(
                self._closing_totals.read([cutoff_us // to_micros(HOUR)]), "series_id"
            )
            opening_totals = opening_totals.union(
                closing_totals.select("instance", "series_id", "ts", "val")
            )
        return opening_totals.toDF("instance", "series_id", "ts", "amount")

    def _extended(self, samples: DataFrame) -> DataFrame:
        """Return the stored extents merged with ``samples``, which must run to the end of their series."""
        new_extents = samples.select(
            "series_id", "instance", "ts", "ts", "val", lit(True)
        )
        combined = (
            self._extents.read().withColumn("is_new", lit(False)).union(new_extents)
        )
        latest_new_val = max_by("last_val", when(col("is_new"), col("last_ts")))
        return combined.groupBy("series_id", "instance").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            coalesce(latest_new_val, max_by("last_val", "last_ts")).alias("last_val"),
        )

    def _notes(self) -> str:
        """Return the folder of recovery markers written since the last successful run."""
        return storage.join_path(
            self._folder, "started", str(self._extents.version + 1)
        )

    def _shifted(self, tick: Column, n_ticks: int) -> Column:
        return timestamp_micros(unix_micros(tick) + n_ticks * to_micros(self._interval))
