"""Timestamp arithmetic in epoch microseconds, independent of time zone settings."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from reelmill.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)


def to_micros(value: timedelta | datetime) -> int:
    """Convert a timedelta to microseconds, or a datetime to epoch microseconds (assuming UTC if naive)."""
    if isinstance(value, datetime):
        value = (value if value.tzinfo else value.replace(tzinfo=UTC)) - EPOCH
    return value // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return timestamp_micros(lit(to_micros(dt)))


def period_index(ts: Column | str, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length ``interval`` containing the timestamp."""
    return floor_div(unix_micros(ts), to_micros(interval))


def period_start(ts: Column | str, interval: timedelta) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period."""
    return timestamp_micros(period_index(ts, interval) * to_micros(interval))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference ``end - start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def format_minute_timestamp(ts: Column | str, time_zone: str = "UTC") -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm`` in ``time_zone``."""
    # Avoid date_format, which uses the session time zone and is affected by its DST transitions.
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    local_ts = timestamp_add("MICROSECOND", unix_micros(ts), epoch)
    if time_zone != "UTC":
        local_ts = convert_timezone(lit("UTC"), lit(time_zone), local_ts)
    return substring(local_ts.cast("string"), 1, len("yyyy-MM-dd HH:mm"))


def is_minute_timestamp(text: Column) -> Column:
    """Check whether the string is a valid date and time in exactly the format ``yyyy-MM-dd HH:mm``."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]\z"
    parsed_date = substring(text, 1, len("yyyy-MM-dd")).try_cast("date")
    return text.isNotNull() & text.rlike(pattern) & parsed_date.isNotNull()


def format_month(epoch_seconds: Column | str) -> Column:
    """Format epoch seconds as ``yyyy-MM`` in UTC."""
    epoch_days = period_index(timestamp_seconds(epoch_seconds), timedelta(days=1))
    return substring(
        date_from_unix_date(epoch_days.cast("int")).cast("string"), 1, len("yyyy-MM")
    )


def is_within(ts: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether the timestamp is between ``start`` and ``end``, inclusive. ``None`` means unbounded."""
    start_condition = (
        lit(True) if start is None else col(ts) >= timestamp_literal(start)
    )
    return (
        start_condition
        if end is None
        else start_condition & (col(ts) <= timestamp_literal(end))
    )
