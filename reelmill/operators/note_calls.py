"""Parse and validate the note ids and payloads in the note service's call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
)

from reelmill.functions import payloads
from reelmill.functions.clock import format_minute_timestamp

# A call is invalid if its id or body fails validation. This is checked before whether its note exists.
OK = "ok"
INVALID = "invalid"
NOT_FOUND = "not_found"

BODY_FIELDS = tuple(payloads.FIELD_LENGTHS)
NOTE_FIELDS = (*BODY_FIELDS, "created_date")


def is_method(*methods: str) -> Column:
    """Return a predicate matching calls that use any of the given HTTP methods."""
    return col("http_method").isin(*methods)


def has_valid_body() -> Column:
    """Return a predicate matching rows whose ``errors`` array is empty."""
    return size("errors") == 0


def validate_keys(calls: DataFrame) -> DataFrame:
    """Parse ``id_text`` into an ``id`` column, which is null if the text is not a valid id."""
    return calls.withColumn("id", payloads.note_id(col("id_text")))


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``errors``, listing which of title, description and completed are missing or have an invalid length."""
    field_errors = (
        when(~payloads.has_allowed_length(field), field) for field in BODY_FIELDS
    )
    return records.withColumn("errors", array_compact(array(*field_errors)))


def parse_payloads(calls: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding its validation ``errors`` and, if it is valid, its typed fields.

    ``errors`` is ``["payload"]`` if the payload is not a single JSON object, and otherwise lists the invalid fields.
    """
    payload = col("payload")
    body = payloads.extract_single_object(col("_documents"), payload)
    fields = struct(
        body.isNotNull().alias("_is_object"),
        *payloads.extract_text_fields(body, payload),
    )
    # Generators (explode, inline) stop Spark from duplicating the parsing in every downstream filter.
    parsed = calls.withColumn(
        "_documents", explode(array(payloads.parse_json_documents(payload)))
    )
    typed = parsed.select(*calls.columns, inline(array(fields)))

    errors = when(col("_is_object"), col("errors")).otherwise(array(lit("payload")))
    return (
        validate_records(typed)
        .withColumn("errors", errors)
        .withColumns(
            {field: when(has_valid_body(), col(field)) for field in BODY_FIELDS}
        )
        .drop("_is_object")
    )


def parse_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate the calls and add the ``id``, body fields and ``created_date`` that each would store."""
    parsed = parse_payloads(validate_keys(calls.distinct()))
    return parsed.withColumn("created_date", format_minute_timestamp("called_at"))


def filter_valid_creates(calls: DataFrame) -> DataFrame:
    """Return the parsed POST calls that have a valid body."""
    return parse_calls(calls.filter(is_method("POST"))).filter(has_valid_body())


def filter_valid_changes(calls: DataFrame) -> DataFrame:
    """Return the parsed PUT and DELETE calls that pass validation, whether or not their note exists."""
    is_change_with_id = (
        is_method("PUT", "DELETE") & payloads.note_id(col("id_text")).isNotNull()
    )
    return parse_calls(calls.filter(is_change_with_id)).filter(
        is_method("DELETE") | has_valid_body()
    )
