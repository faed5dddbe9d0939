"""Parse CSV files of any schema and size in parallel, including files with multiline cells.

Whether a line feed ends a record depends on the number of preceding quotes in the file. Each chunk is
therefore scanned speculatively for both initial states: outside and inside a quoted cell. A running total
of quotes selects the actual state, and a second running total numbers the records. Only this small
per-chunk metadata is sorted.
(Based on Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019.)
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    bool_and,
    col,
    collect_list,
    concat,
    get,
    inline,
    is_valid_utf8,
    length,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import with_running_total
from reelmill.session import get_shuffle_partitions
from reelmill.sources.storage import materialize

STRAY_QUOTE = "stray_quote"
INVALID_UTF8 = "invalid_utf8"
INTEGER, REAL, TEXT = "int", "real", "text"

_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'
_CHUNK_KEY = ["file_id", "chunk_no"]
_CHUNK_SCAN_SCHEMA = "n_records bigint, head_bytes int, body_bytes int, sound boolean"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_CELL_PATTERN = r',((?:[^",]++|"[^"]*+")*+)'


class CsvParseResult(NamedTuple):
    """Parsed ``(file_id, record_no, cells)`` rows (header is record 0) and each skipped file's ``problem``."""

    records: DataFrame
    skipped: DataFrame


def read_records(chunks: DataFrame) -> CsvParseResult:
    """Parse records from stored ``(file_id, chunk_no, content)`` chunks, which may end at any line feed.

    Records end in LF or CRLF, and empty lines are skipped. Cells are not trimmed. Quoted cells may contain
    commas, line breaks and doubled quotes, and their enclosing quotes are removed. A file with any other
    quote, or with invalid UTF-8, is skipped entirely.
    """
    content = col("content")
    n_quotes = length(content) - octet_length(replace(content.cast("string"), lit('"')))
    scans = chunks.select(
        *_CHUNK_KEY,
        n_quotes.alias("n_quotes"),
        is_valid_utf8(content.cast("string")).alias("is_utf8"),
        _scan_chunks(content).alias("readings"),
    )
    quote_totals = with_running_total(
        materialize(scans), ["chunk_no"], col("n_quotes"), ["file_id"]
    )
    resolved_scan = get("readings", (col("total_before") % 2).cast("int"))
    chunk_stats = materialize(
        quote_totals.select(
            *_CHUNK_KEY, "n_quotes", "is_utf8", inline(array(resolved_scan))
        )
    )

    has_stray_quote = ~bool_and("sound") | (F.sum("n_quotes") % 2 == 1)
    skip_reason = when(~bool_and("is_utf8"), INVALID_UTF8).when(
        has_stray_quote, STRAY_QUOTE
    )
    skipped = materialize(
        chunk_stats.groupBy("file_id").agg(skip_reason.alias("problem")).dropna()
    )
    valid_stats = lookup_join(
        chunk_stats, skipped, "file_id", "left_anti", spread_by=["chunk_no"]
    )
    record_offsets = with_running_total(
        valid_stats, ["chunk_no"], col("n_records"), ["file_id"]
    )

    # A large file's chunks are colocated, so repartition them before parsing to avoid skew.
    repartitioned = chunks.select(*_CHUNK_KEY, content).repartition(
        get_shuffle_partitions(chunks.sparkSession), *_CHUNK_KEY
    )
    records = _reassemble_records(
        repartitioned.join(record_offsets, _CHUNK_KEY)
    ).select(
        "file_id",
        "first_no",
        posexplode(regexp_extract_all(content.cast("string"), lit(_RECORD_PATTERN), 0)),
    )
    cells = transform(
        regexp_extract_all(concat(lit(","), "col"), lit(_CELL_PATTERN)), _unquote
    )
    record_no = col("first_no") + col("pos")
    return CsvParseResult(
        records.select("file_id", record_no.alias("record_no"), cells.alias("cells")),
        skipped,
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer ``(file_id, column_no, column_name, column_type)`` from all records of each file.

    A column is ``int`` if all its non-empty cells are 64-bit integers, else ``real`` if all are plain
    decimal numbers, else ``text``.
    """
    cell = col("cell")
    is_integer = cell.rlike(r"\A-?[0-9]++\z") & cell.try_cast("bigint").isNotNull()
    is_real = cell.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z")
    is_header = col("record_no") == 0

    def all_values_match(condition: Column) -> Column:
        return bool_and(is_header | (cell == "") | condition)

    column_type = (
        when(all_values_match(is_integer), INTEGER)
        .when(all_values_match(is_real), REAL)
        .otherwise(TEXT)
    )
    cells = records.select(
        "file_id", "record_no", posexplode("cells").alias("place", "cell")
    )
    cells_by_column = cells.groupBy("file_id", (col("place") + 1).alias("column_no"))
    column_name = F.max(when(is_header, cell))
    return cells_by_column.agg(
        column_name.alias("column_name"), column_type.alias("column_type")
    ).dropna()


def cast_values(records: DataFrame, column_types: DataFrame) -> DataFrame:
    """Return one row per data record and column, with the cell cast into the value column for its type.

    Missing and empty cells become null, and cells beyond the header's last column are ignored.
    """
    column_spec = struct("column_no", "column_name", "column_type")
    file_schemas = column_types.groupBy("file_id").agg(
        collect_list(column_spec).alias("columns")
    )
    data_rows = lookup_join(
        records.where("record_no > 0"), file_schemas, "file_id", spread_by=["record_no"]
    )
    cell = nullif(try_element_at("cells", col("column_no")), lit(""))
    value_columns = (
        when(col("column_type") == type_name, cell.try_cast(data_type)).alias(
            f"{type_name}_value"
        )
        for type_name, data_type in (
            (INTEGER, "bigint"),
            (REAL, "double"),
            (TEXT, "string"),
        )
    )
    exploded = data_rows.select("file_id", "record_no", "cells", inline("columns"))
    return exploded.select(
        "file_id", "record_no", "column_no", "column_name", *value_columns
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _reassemble_records(chunks: DataFrame) -> DataFrame:
    """Return blocks of complete records, numbered from ``first_no``: chunk bodies and cross-chunk records."""
    content = col("content")
    head_bytes = col("head_bytes")
    body_bytes = col("body_bytes")
    first_record_no = col("total_before")
    bodies = chunks.select(
        "file_id",
        first_record_no.alias("first_no"),
        substr(content, head_bytes + 1, body_bytes).alias("content"),
    )

    def build_fragment(record_no: Column, text: Column) -> Column:
        return struct(record_no.alias("record_no"), text.alias("fragment"))

    head_and_tail = array(
        build_fragment(first_record_no - 1, substr(content, lit(1), head_bytes)),
        build_fragment(
            first_record_no + col("n_records") - 1,
            substr(content, head_bytes + body_bytes + 1),
        ),
    )
    has_partial_record = (head_bytes > 0) | (col("n_quotes") % 2 == 1)
    fragments = (
        chunks.where(has_partial_record)
        .select(*_CHUNK_KEY, inline(head_and_tail))
        .where(length("fragment") > 0)
    )
    sorted_fragments = sort_array(collect_list(struct("chunk_no", "fragment")))[
        "fragment"
    ].cast("array<string>")
    return bodies.union(
        fragments.groupBy("file_id", "record_no").agg(
            array_join(sorted_fragments, "").cast("binary")
        )
    )


def _scan_chunks(content: Column) -> Column:
    schema = StructType.fromDDL(_CHUNK_SCAN_SCHEMA)
    arrow_type = pa.list_(pa.struct(to_arrow_schema(schema)))

    def scan_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [list(_scan_quote_states(chunk.as_py())) for chunk in contents], arrow_type
        )

    return arrow_udf(scan_batch, f"array<{schema.simpleString()}>")(content)


def _scan_quote_states(content: bytes) -> Iterator[tuple[int, int, int, bool]]:
    """Yield a chunk's scan result for each initial state: first outside a quoted cell, then inside one.

    The head continues a record from an earlier chunk, and the body holds only complete records.
    ``n_records`` counts the records that start in this chunk.
    """
    padded = np.frombuffer(b"\n" + content + b",,", np.uint8)
    prev_byte = padded[:-3]
    data = padded[1:-2]
    next_byte = padded[2:-1]
    second_next_byte = padded[3:]
    quotes = np.flatnonzero(data == _QUOTE)
    line_feeds = np.flatnonzero(data == _LINE_FEED)
    is_line_content = (data != _LINE_FEED) & (
        (data != _RETURN) | (next_byte != _LINE_FEED)
    )
    line_starts = np.flatnonzero((prev_byte == _LINE_FEED) & is_line_content)
    can_open, can_close = (
        np.isin(adjacent[quotes], (_QUOTE, _COMMA, _LINE_FEED))
        for adjacent in (prev_byte, next_byte)
    )
    can_close |= (next_byte[quotes] == _RETURN) & (
        second_next_byte[quotes] == _LINE_FEED
    )
    for starts_quoted in (0, 1):
        n_records = np.count_nonzero(
            np.searchsorted(quotes, line_starts) % 2 == starts_quoted
        )
        boundaries = np.concatenate([[0], line_feeds + 1, [len(content)]])
        boundaries = boundaries[
            np.searchsorted(quotes, boundaries) % 2 == starts_quoted
        ].tolist() or [len(content)]
        has_valid_quotes = (
            can_open[starts_quoted::2].all() and can_close[1 - starts_quoted :: 2].all()
        )
        yield n_records, boundaries[0], boundaries[-1] - boundaries[0], bool(
            has_valid_quotes
        )
