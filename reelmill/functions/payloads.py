"""Parsing and validation of the note service's ids and JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

# Minimum and maximum length of each note field, in code points.
FIELD_LENGTHS = {"title": (3, 50), "description": (3, 50), "completed": (0, 8)}
DEFAULT_COMPLETED = "False"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BODY_SCHEMA = (
    "array<struct<title:variant, description:variant, completed:variant, seal:bigint>>"
)


def note_id(id_text: Column) -> Column:
    """Parse a path parameter as a note id; return null unless it is a positive integer of 1-18 ASCII digits."""
    value = when(id_text.rlike(r"\A[0-9]{1,18}\z"), id_text.try_cast("bigint"))
    return when(value > 0, value)


def has_allowed_length(field: str) -> Column:
    """Check whether the named column is non-null and within the service's length limits."""
    return col(field).isNotNull() & length(field).between(*FIELD_LENGTHS[field])


def parse_json_documents(payload: Column) -> Column:
    """Parse a payload with an appended checksum so that ``extract_single_object`` can validate it.

    Spark's JSON readers stop after the first value and ignore trailing content. To detect this, the
    payload is wrapped in an array whose second element is a sentinel containing the payload's hash.
    The sentinel is parsed intact only if the payload is exactly one JSON value.
    """
    wrapped = concat(lit("["), payload, lit(',{"seal":'), xxhash64(payload), lit("}]"))
    return from_json(wrapped, _BODY_SCHEMA, _STRICT_JSON_OPTIONS)


def extract_single_object(documents: Column, payload: Column) -> Column:
    """Return the payload's fields as variants, or null unless it is exactly one JSON object."""
    is_valid = (size(documents) == 2) & (get(documents, 1)["seal"] == xxhash64(payload))
    return when(is_valid, get(documents, 0))


def extract_text_fields(body: Column, payload: Column) -> list[Column]:
    """Convert the fields from ``extract_single_object`` to strings, defaulting ``completed`` if omitted.

    Strings are unchanged, booleans become ``True`` or ``False``, and all other values become null.
    """

    def variant_to_string(value: Column) -> Column:
        variant_type = schema_of_variant(value)
        text = value.try_cast("string")
        bool_text = when(text == "true", "True").otherwise("False")
        return when(variant_type == "STRING", text).when(
            variant_type == "BOOLEAN", bool_text
        )

    text_cols = {field: variant_to_string(body[field]) for field in FIELD_LENGTHS}
    # Values that a variant cannot represent also parse as null, so confirm that the JSON key is absent.
    is_omitted = body["completed"].isNull() & ~array_contains(
        json_object_keys(payload), "completed"
    )
    text_cols["completed"] = when(is_omitted, DEFAULT_COMPLETED).otherwise(
        text_cols["completed"]
    )
    return [text.alias(field) for field, text in text_cols.items()]
