"""Utilities to limit Python worker memory overhead and scratch disk usage."""

from __future__ import annotations

import ctypes
import gc
import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_600_000
# Spark copies each row several times when collecting it, so a model is returned in small chunks.
_PART_BYTES = 1 << 16
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few MB. Call once, at the start of a job.

    By default, batches of 10,000 documents would be copied several times in transit. An existing
    ``spark.sql.execution.arrow.maxBytesPerBatch`` setting is preserved. Operators never change it.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files when each query ends instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def release_unused_memory() -> None:
    """Release freed memory to the OS. Workers are reused, and each allocator would retain its peak usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def fit_on_sample(
    sample: DataFrame, fit_fn: Callable[[pa.Table], Any], order: Sequence[str] = ()
) -> Any:
    """Run ``fit_fn(sample)`` in a single task. The sample must be bounded, and the result must be plain arrays."""
    schema = to_arrow_schema(sample.schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_unused_memory()
        if batches := list(batches):
            model_bytes = pickle.dumps(fit_fn(pa.Table.from_batches(batches)))
            batches.clear()
            release_unused_memory()
            for start in range(0, len(model_bytes), _PART_BYTES):
                yield pa.record_batch(
                    {"learned": [model_bytes[start : start + _PART_BYTES]]}
                )

    single_partition = (
        sample.repartition(1).sortWithinPartitions(*order)
        if order
        else sample.repartition(1)
    )
    parts = single_partition.mapInArrow(fit_partition, "learned binary").collect()
    return (
        pickle.loads(b"".join(part.learned for part in parts))
        if parts
        else fit_fn(schema.empty_table())
    )
