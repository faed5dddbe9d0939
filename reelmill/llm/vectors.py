"""Helpers for embedding DataFrames and for converting vectors to matrices within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, size, when

from reelmill.functions.numbers import is_finite


def is_finite_vector(vector: Column | str) -> Column:
    """Return true if the vector is not null and all its components are finite numbers."""
    return coalesce(forall(vector, lambda x: is_finite(x.cast("double"))), lit(False))


def deduplicate_by_id(embeddings: DataFrame, is_valid: Column) -> DataFrame:
    """Return one ``(vec_id, embedding)`` per id, with its smallest valid vector or null if it has none."""
    grouped = embeddings.dropna(subset="vec_id").groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.min(when(is_valid, col("embedding"))).alias("embedding"))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``embedding`` length (at least 1)."""
    count, width = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
    return count, width or 1
