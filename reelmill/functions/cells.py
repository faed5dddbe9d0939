"""Strict parsing of CSV lines and numeric fields.

Spark's casts accept padding, plus signs and exponents. These parsers validate the format
before casting, so malformed values in an export are not silently accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
# Matches a field and its trailing comma: either fully quoted, or anything up to the next comma.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'\A"(?:[^"]++|"")*+"\z'


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields without trimming. Quoted fields may contain commas and are unquoted."""

    def unquote(field: Column) -> Column:
        unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(_QUOTED_FIELD_PATTERN), unquoted).otherwise(field)

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_integer(field: Column, data_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign as an integer; return null if malformed or out of range."""
    return when(field.rlike(_INTEGER_PATTERN), field.try_cast(data_type))


def is_decimal(field: Column) -> Column:
    """Check whether the field consists of digits with an optional minus sign and optional fractional part."""
    return field.rlike(_DECIMAL_PATTERN)


def parse_decimal(field: Column, data_type: str = "float") -> Column:
    """Parse the field as a floating-point number; return null unless it is in plain decimal notation."""
    return when(is_decimal(field), field.try_cast(data_type))
