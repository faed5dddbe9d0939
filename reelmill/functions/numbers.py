"""Numeric expressions for data that may contain nulls, NaN and infinities."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    lit,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null input."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def floor_div(value: Column, divisor: int) -> Column:
    """Compute exact integer floor division, including for negative values and values beyond 2**53."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def root_mean_square(value: Column) -> Column:
    """Aggregate non-null values into their root mean square; return null if there are none."""
    return sqrt(avg(value * value))


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    mantissa_bits = 53
    hashed = xxhash64(lit(seed).cast("long"), *cols)
    return shiftrightunsigned(hashed, 64 - mantissa_bits) / float(2**mantissa_bits)


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash the columns uniformly into buckets ``0 .. n_buckets - 1``. Deterministic across retries."""
    return pmod(xxhash64(*cols), lit(n_buckets)).cast("int")
