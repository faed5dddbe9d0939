"""Column expressions for request and time series labels."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    transform,
    when,
)

from reelmill.functions.numbers import is_finite

NO_ENDPOINT = "none"
INFINITE_BOUND = "+Inf"


def endpoint_label() -> Column:
    """Return the request's route template, or ``none`` if no route matched."""
    return coalesce("endpoint", lit(NO_ENDPOINT))


def status_class() -> Column:
    """Return the request's HTTP status class, such as ``2xx``."""
    return concat(expr("http_status DIV 100"), lit("xx"))


def valid_duration() -> Column:
    """Return the request duration if it is finite and non-negative, otherwise null."""
    duration = col("duration_s")
    return when(is_finite(duration) & (duration >= 0), duration)


def non_empty_labels() -> Column:
    """Return the ``label_set`` entries whose name and value are both non-null."""
    return F.filter(
        "label_set",
        lambda e: e["label_name"].isNotNull() & e["label_value"].isNotNull(),
    )


def label(name: str) -> Column:
    """Return the series' value for the given label, or null if it is missing."""
    entries = F.filter("label_set", lambda entry: entry["label_name"] == name)
    return get(entries, 0)["label_value"]


def label_text() -> Column:
    """Format the series' labels as comma-separated ``name=value`` pairs, sorted by name."""
    pairs = transform(
        array_sort(non_empty_labels()),
        lambda e: concat_ws("=", e["label_name"], e["label_value"]),
    )
    return array_join(pairs, ",")


def format_bucket_bound(bound: float) -> str:
    """Format a histogram bucket's upper bound as an ``le`` label value."""
    return INFINITE_BOUND if math.isinf(bound) else repr(float(bound))


def parse_bucket_bound(le: Column) -> Column:
    """Parse an ``le`` label as a numeric bucket bound; return null if it is invalid."""
    is_number = le.rlike(r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z")
    return when(le == INFINITE_BOUND, math.inf).when(is_number, le.try_cast("double"))
