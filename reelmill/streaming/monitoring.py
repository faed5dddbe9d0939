"""Streaming jobs for the access log and scraped metric samples."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from reelmill.functions.clock import (
    HOUR,
    to_micros,
    micros_between,
    period_index,
    period_start,
)
from reelmill.functions.labels import format_bucket_bound
from reelmill.functions.numbers import is_finite
from reelmill.operators.requests import (
    COUNTER_LABELS,
    DURATION_BOUNDS,
    ROUTE_LABELS,
    deduplicate_requests,
    build_duration_aggregates,
    count_requests,
)
from reelmill.operators.series import FIVE_MINUTES
from reelmill.sources import storage
from reelmill.sources.hourly import BatchLog
from reelmill.sources.tables import SCHEMAS
from reelmill.sources.versioned import VersionedTable
from reelmill.streaming.base import TableStream, make_sum_merge

# Metric names that the service exposes for its request counter and duration histogram.
COUNTER_METRIC = "api_request_counter"
HISTOGRAM_METRIC = "api_request_summary"


class RequestStream(TableStream):
    """Base class for streams that process each request once, however late it or its duplicates arrive.

    Processed IDs are stored in ``seen``, partitioned by the hour of ``ts``, instead of Spark's state store.
    Duplicates are exact copies, so each batch only needs to check the hours that it covers.
    """

    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._seen = BatchLog(
            spark, self.path("seen"), "request_id bigint, ts timestamp", "ts"
        )

    @abstractmethod
    def add(self, requests_df: DataFrame, batch_id: int) -> None:
        """Process new, deduplicated requests, ending with a commit that records ``batch_id``."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = deduplicate_requests(batch_df, "ts", *self.columns)
        if (seen_ids_df := self.seen_before(batch_df, batch_id)) is not None:
            requests_df = requests_df.join(seen_ids_df, "request_id", "left_anti")
        requests_df = storage.materialize(requests_df)
        self._seen.add(requests_df, batch_id)
        self.add(requests_df, batch_id)

    def seen_before(self, batch_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return IDs from earlier batches within this batch's time range, or ``None`` for the first batch.

        IDs written by a failed attempt at the current batch are excluded.
        """
        if batch_id == 0:
            return None
        micros = unix_micros("ts")
        hours, *bounds = batch_df.agg(
            collect_set(period_index("ts", HOUR)), F.min(micros), F.max(micros)
        ).first()
        in_range = col("ts").between(
            *(timestamp_micros(lit(bound).cast("long")) for bound in bounds)
        )
        return self._seen.read(hours, batch_id).filter(in_range).select("request_id")


class ServiceMetrics(RequestStream):
    """Publishes a full snapshot of the request counter and duration histogram after every batch.

    The table size depends on label cardinality, which is bounded because endpoints are route templates.
    """

    columns = (*COUNTER_LABELS, "duration_s")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "metric string, http_method string, endpoint string, detail string, val double"
        self.table = VersionedTable(spark, self.path("totals"), schema)

    def add(self, requests_df: DataFrame, batch_id: int) -> None:
        def build_sample(metric: str, detail: Column, value_column: str) -> Column:
            val = col(value_column).cast("double").alias("val")
            return struct(lit(metric).alias("metric"), detail.alias("detail"), val)

        counter = array(
            build_sample(
                COUNTER_METRIC, col("http_status").cast("string"), "n_requests"
            )
        )
        histogram = array(
            build_sample(f"{HISTOGRAM_METRIC}_count", lit(""), "total_count"),
            build_sample(f"{HISTOGRAM_METRIC}_sum", lit(""), "total_sum"),
            *(
                build_sample(
                    f"{HISTOGRAM_METRIC}_bucket",
                    lit(format_bucket_bound(bound)),
                    f"bucket_{i}",
                )
                for i, bound in enumerate(DURATION_BOUNDS)
            ),
        )
        sample_array = when(
            col("total_count") > 0, concat(counter, histogram)
        ).otherwise(counter)
        # The histogram has no status label, so its samples are summed across statuses.
        agg_df = requests_df.groupBy(*COUNTER_LABELS).agg(
            count("*").alias("n_requests"), *build_duration_aggregates()
        )
        samples_df = agg_df.select(*ROUTE_LABELS, inline(sample_array)).unionByName(
            self.table.read()
        )
        totals_df = make_sum_merge(["metric", *ROUTE_LABELS, "detail"], ["val"])(
            samples_df
        )
        self.table.replace(totals_df.coalesce(1), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class IntervalCounts(RequestStream):
    """Counts requests per interval and label set. Requests exceeding ``allowed_delay`` go to ``late``."""

    columns = ("logged_at", "instance", "url_path", *COUNTER_LABELS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: timedelta = timedelta(seconds=10),
        allowed_delay: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, folder)
        self._interval = interval
        self._allowed_delay = allowed_delay
        self._keys = ["window_start", *COUNTER_LABELS]
        schema = (
            "window_start timestamp, http_method string, endpoint string, http_status int, "
            "n_requests bigint"
        )
        self.table = VersionedTable(
            spark,
            self.path("counts"),
            schema,
            make_sum_merge(self._keys, ["n_requests"]),
        )

    def add(self, requests_df: DataFrame, batch_id: int) -> None:
        is_late = micros_between("ts", "logged_at") > to_micros(self._allowed_delay)
        self.append("late", requests_df.filter(is_late), batch_id)
        on_time_df = requests_df.filter(~is_late).withColumn(
            "window_start", period_start("ts", self._interval)
        )
        self.table.upsert(count_requests(on_time_df, self._keys), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class ErrorAlerts(RequestStream):
    """Flags sliding windows in which an endpoint's server error rate exceeds a threshold.

    A late request can update any window, so the table stores request and error counts for all of them.
    Each batch increments the counts of the affected windows.
    """

    columns = ("endpoint", "http_status")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: str = "5 minutes",
        slide: str = "1 minute",
        min_requests: int = 10,
        max_error_percent: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self._window = F.window("ts", window, slide)
        exceeds_threshold = (
            col("n_errors") * 100 > col("n_requests") * max_error_percent
        )
        self._is_flagged = (col("n_requests") >= min_requests) & exceeds_threshold
        schema = "endpoint string, window_start timestamp, n_requests bigint, n_errors bigint"
        merge = make_sum_merge(["endpoint", "window_start"], ["n_requests", "n_errors"])
        self.table = VersionedTable(spark, self.path("windows"), schema, merge)

    def add(self, requests_df: DataFrame, batch_id: int) -> None:
        count_exprs = count("*").alias("n_requests"), count_if(
            col("http_status") >= 500
        ).alias("n_errors")
        windows_df = requests_df.groupBy("endpoint", self._window).agg(*count_exprs)
        self.table.upsert(
            windows_df.withColumn("window_start", col("window.start")),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        flagged_df = self.table.read().filter(self._is_flagged)
        return flagged_df.withColumn("error_ratio", col("n_errors") / col("n_requests"))


class LatestSamples(TableStream):
    """Tracks the latest sample per series and flags those that are stale relative to the newest overall."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        series_df: DataFrame,
        stale_after: timedelta = FIVE_MINUTES,
    ) -> None:
        super().__init__(spark, folder)
        self._series = series_df
        self._stale_after = stale_after
        self.table = VersionedTable(
            spark, self.path("latest"), SCHEMAS["metric_samples"], self._latest
        )

    @staticmethod
    def _latest(samples_df: DataFrame) -> DataFrame:
        latest_sample = F.max(struct("ts", "val")).alias("latest")
        return (
            samples_df.groupBy("series_id")
            .agg(latest_sample)
            .select("series_id", "latest.*")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_finite("val"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        latest_df = self.table.read()
        max_ts = latest_df.agg(F.max("ts")).scalar()
        is_stale = micros_between("ts", max_ts) >= to_micros(self._stale_after)
        return latest_df.join(self._series, "series_id", "left").select(
            "series_id", "metric", "ts", "val", is_stale.alias("stale")
        )
