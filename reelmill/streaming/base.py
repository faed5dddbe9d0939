"""Shared streaming logic: triggers, checkpointing and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelmill.sources import storage
from reelmill.sources.files import write_table
from reelmill.sources.versioned import MergeFunction, VersionedTable

TRIGGER_INTERVAL = "10 seconds"


def make_sum_merge(
    key_columns: Sequence[str], sum_columns: Sequence[str]
) -> MergeFunction:
    """Return a merge function that sums ``sum_columns`` per key."""
    return lambda df: df.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


class TableStream(ABC):
    """Base class for streams that update ``self.table``, with the checkpoint and outputs in one folder.

    On restart, Spark replays the unfinished batch. Each table commit records its batch ID, so a
    replayed batch is applied only if it has not already been committed.
    """

    table: VersionedTable

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch, ending with a single table commit that records ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the current table version."""

    def start(
        self,
        stream_df: DataFrame,
        follow: bool = False,
        interval: str = TRIGGER_INTERVAL,
    ) -> StreamingQuery:
        """Start processing the available data. If ``follow`` is set, keep triggering every ``interval``."""
        trigger = {"processingTime": interval} if follow else {"availableNow": True}
        writer = self.transform(stream_df).writeStream.option(
            "checkpointLocation", self.path("checkpoint")
        )
        return writer.trigger(**trigger).foreachBatch(self._apply_once).start()

    def run(self, stream_df: DataFrame, follow: bool = False) -> DataFrame:
        """Start the query, wait for it to terminate, and return ``result()``."""
        self.start(stream_df, follow).awaitTermination()
        return self.result()

    def path(self, name: str) -> str:
        """Return the path of the named output in the stream's folder."""
        return storage.join_path(self.folder, name)

    def append(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Append rows to a side output, overwriting any earlier attempt at the same batch."""
        return write_table(
            df, storage.join_path(self.path(name), f"batch_id={batch_id}")
        )

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = self.table.properties.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint in {self.folder} is older than the table beside it"
            )
        if batch_id > last_batch_id:
            with storage.scratch_scope(self.spark):
                self.apply(batch_df, batch_id)
