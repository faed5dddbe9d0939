"""Sample each server's request counters from the live access log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    unix_micros,
    when,
)

from reelmill.functions.clock import is_within, to_micros, micros_between, period_index
from reelmill.operators.joins import lookup_join
from reelmill.operators.requests import COUNTER_LABELS
from reelmill.operators.scraping import SCRAPE_INTERVAL, compute_running_totals
from reelmill.sources.hourly import BatchLog
from reelmill.sources.storage import materialize
from reelmill.sources.versioned import VersionedTable
from reelmill.streaming.base import make_sum_merge
from reelmill.streaming.monitoring import RequestStream

ALLOWED_LATENESS = timedelta(minutes=10)

_SERIES_KEYS = ["instance", *COUNTER_LABELS]
_TOTAL_COLUMNS = ["total", "n_late"]
_SCHEMA_TEMPLATE = "instance string, http_method string, endpoint string, http_status int, {}, total bigint, n_late bigint"
_sum_per_tick = make_sum_merge([*_SERIES_KEYS, "tick"], _TOTAL_COLUMNS)


class CounterSamples(RequestStream):
    """Tracks running counts of all requests (``total``) and late requests (``n_late``) per series and tick.

    A request is counted at ``ts``, or at ``logged_at`` if that is more than ``allowed_delay`` later.
    Ticks up to the watermark (the latest ``logged_at`` minus that delay) are therefore final. Each batch
    appends them to ``samples``, including ticks with no requests, up to each server's last active tick.

    The state holds one row per series with its totals at the last emitted tick, plus the counts for later
    ticks. No other history is reread. Spark's built-in watermark would drop out-of-order requests that
    arrive behind it. Here they are written to ``corrections`` and added to the samples on read.
    """

    columns = ("logged_at", *_SERIES_KEYS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: timedelta = SCRAPE_INTERVAL,
        allowed_delay: timedelta = ALLOWED_LATENESS,
    ) -> None:
        super().__init__(spark, folder)
        self._interval = interval
        self._delay = to_micros(allowed_delay)
        self._samples, self._corrections = (
            BatchLog(
                spark,
                self.path(name),
                _SCHEMA_TEMPLATE.format("tick timestamp"),
                "tick",
                _SERIES_KEYS,
            )
            for name in ("samples", "corrections")
        )
        self.table = VersionedTable(
            spark, self.path("state"), _SCHEMA_TEMPLATE.format("tick bigint")
        )
        self._settings = [to_micros(interval), self._delay]
        if self.table.properties.get("settings", self._settings) != self._settings:
            raise ValueError(
                f"The samples in {folder} have another interval or allowed delay"
            )

    def add(self, requests_df: DataFrame, batch_id: int) -> None:
        is_late = micros_between("ts", "logged_at") > self._delay
        tick = (
            period_index(
                when(is_late, col("logged_at")).otherwise(col("ts")), self._interval
            )
            + 1
        )
        counts_df = requests_df.groupBy(*_SERIES_KEYS, tick.alias("tick")).agg(
            count("*").alias("total"), count_if(is_late).alias("n_late")
        )
        state_df = self.table.read()
        watermark = self.table.properties.get("watermark")
        new_state_df = materialize(_sum_per_tick(state_df.unionByName(counts_df)))
        last_emitted_df = self._last_ticks(state_df, watermark)
        if (
            watermark is not None
            and not requests_df.filter(tick <= watermark).isEmpty()
        ):
            self._corrections.add(
                materialize(self._sampled(counts_df, None, last_emitted_df)), batch_id
            )

        if (
            max_logged_at := requests_df.agg(F.max(unix_micros("logged_at"))).first()[0]
        ) is not None:
            batch_watermark = (max_logged_at - self._delay) // to_micros(self._interval)
            watermark = (
                batch_watermark
                if watermark is None
                else max(watermark, batch_watermark)
            )
            emit_until_df = self._last_ticks(new_state_df, watermark)
            self._samples.add(
                materialize(
                    self._sampled(new_state_df, last_emitted_df, emit_until_df)
                ),
                batch_id,
            )
            new_state_df = _roll_forward_counts(new_state_df, emit_until_df, 0)
        self.table.replace(
            new_state_df,
            batch_id=batch_id,
            watermark=watermark,
            settings=self._settings,
        )

    def final_samples(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return samples up to the watermark, pruning hourly partitions outside the optional time range."""
        n_batches = self.table.properties.get("batch_id", -1) + 1
        samples_df = self._samples.read(self._samples.hours(start, end), n_batches)
        if correction_hours := self._corrections.hours(start, end):
            samples_df = _sum_per_tick(
                samples_df.union(self._corrections.read(correction_hours, n_batches))
            )
        return samples_df.filter(is_within("tick", start, end))

    def result(self) -> DataFrame:
        """Return the final samples plus provisional ones past the watermark, assuming no further requests."""
        state_df = self.table.read()
        last_emitted_df = self._last_ticks(
            state_df, self.table.properties.get("watermark")
        )
        return self.final_samples().union(
            self._sampled(state_df, last_emitted_df, self._last_ticks(state_df, None))
        )

    @staticmethod
    def _last_ticks(counts_df: DataFrame, watermark: int | None) -> DataFrame:
        last_tick = least(F.max("tick"), lit(watermark).cast("long"))
        return counts_df.groupBy("instance").agg(last_tick.alias("last_tick"))

    def _sampled(
        self, counts_df: DataFrame, after_df: DataFrame | None, until_df: DataFrame
    ) -> DataFrame:
        """Compute each server's samples after its tick in ``after_df``, through its tick in ``until_df``."""
        counts_df = (
            counts_df
            if after_df is None
            else _roll_forward_counts(counts_df, after_df, 1)
        )
        return compute_running_totals(
            counts_df, _SERIES_KEYS, _TOTAL_COLUMNS, self._interval, until_df
        )


def _roll_forward_counts(
    counts_df: DataFrame, last_ticks_df: DataFrame, offset: int
) -> DataFrame:
    """Sum each series' counts up to its server's ``last_tick + offset`` into a single row at that tick."""
    joined_df = lookup_join(
        counts_df,
        last_ticks_df,
        "instance",
        "left",
        spread_by=[*COUNTER_LABELS, "tick"],
    )
    return _sum_per_tick(
        joined_df.withColumn("tick", greatest("tick", col("last_tick") + offset))
    )
