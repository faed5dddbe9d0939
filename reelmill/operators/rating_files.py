"""Parse CSV ratings from standalone files stored as one row per line, and from unpacked archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from reelmill.functions.cells import (
    split_csv_line,
    parse_decimal,
    parse_integer,
    is_decimal,
    strip_carriage_return,
)
from reelmill.functions.ratings import is_valid_rating
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import number_rows, with_running_total
from reelmill.operators.splits import TRAIN_FRACTION, split_label, compute_train_size
from reelmill.session import get_shuffle_partitions
from reelmill.sources.archives import UNREADABLE_MEMBER_NO
from reelmill.sources.files import (
    FILE_ORDER_COLUMNS,
    RATING_FILE_COLUMNS,
    RATING_HEADER,
)
from reelmill.sources.storage import materialize

RATING_FILE_NAME = "ratings.csv"
RATING_FIELDS = tuple(name for _, name, _ in RATING_FILE_COLUMNS)

_REQUIRED_HEADERS = ("userId", "movieId", "rating")
_CHUNK_KEY = ["archive_id", "member_no", "chunk_no"]


def parse_rating_cells(cells: Column, id_type: str = "bigint") -> list[Column]:
    """Parse a line's cells into four typed columns. Missing, empty or unparsable cells become null."""
    return [
        parse_integer(get(cells, 0), id_type).alias("user_id"),
        parse_integer(get(cells, 1), id_type).alias("movie_id"),
        parse_decimal(get(cells, 2)).alias("rating"),
        parse_integer(get(cells, 3), "int").alias("rated_at"),
    ]


def with_row_ids(df: DataFrame) -> DataFrame:
    """Replace the ``FILE_ORDER_COLUMNS`` of rows read from files with a 0-based ``row_id``."""
    return number_rows(df, FILE_ORDER_COLUMNS, "row_id").rows.drop(*FILE_ORDER_COLUMNS)


def _filter_non_empty_lines(lines: DataFrame) -> DataFrame:
    text = strip_carriage_return(col("line_text"))
    return lines.filter(~col("line_text").isin("", "\r")).withColumn("text", text)


def _is_rating_header() -> Column:
    return (col("line_no") == 1) & col("line_text").isin(
        RATING_HEADER, f"{RATING_HEADER}\r"
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Return the files in ``(file_id, line_no, line_text)`` rows whose first line is not the rating header."""
    return (
        lines.groupBy("file_id")
        .agg(
            F.max(when(col("line_no") == 1, col("line_text"))).alias("first_line"),
            count("*").alias("n_lines"),
            count_if(_is_rating_header()).alias("n_headers"),
        )
        .filter(col("n_headers") == 0)
        .drop("n_headers")
    )


def parse_rating_lines(lines: DataFrame, id_type: str = "int") -> DataFrame:
    """Parse each non-empty line after a rating header into a typed row, keeping the raw ``line_text``.

    A line is ``malformed`` unless it has exactly four cells, each of them empty or parsable.
    """
    valid_files = lines.filter(_is_rating_header()).select("file_id")
    data_lines = _filter_non_empty_lines(lines.filter(col("line_no") > 1))
    parsed = (
        lookup_join(
            data_lines, valid_files, "file_id", "left_semi", spread_by=["line_no"]
        )
        # Wrap the split in explode so it is evaluated only once, regardless of downstream filters.
        .withColumn("cells", explode(array(split_csv_line(col("text"))))).select(
            "file_id",
            "line_no",
            "line_text",
            "cells",
            *parse_rating_cells(col("cells"), id_type),
        )
    )
    is_malformed = size("cells") != len(RATING_FIELDS)
    for index, field in enumerate(RATING_FIELDS):
        is_malformed |= col(field).isNull() & (get("cells", index) != "")
    return parsed.select(
        "file_id",
        "line_no",
        *RATING_FIELDS,
        is_malformed.alias("malformed"),
        "line_text",
    )


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as ``(file_id, line_no, line_text)``, numbering files from 1 by name."""
    order_exprs = (
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id(),
    )
    lines = spark.read.text(path, lineSep="\n").withColumns(
        dict(zip(FILE_ORDER_COLUMNS, order_exprs))
    )
    numbered = with_running_total(
        lines, FILE_ORDER_COLUMNS[1:], lit(1), keys=FILE_ORDER_COLUMNS[:1]
    )
    files = number_rows(lines.select("file_path").distinct(), ["file_path"]).rows
    return lookup_join(numbered, files, "file_path", spread_by=["total_before"]).select(
        (col("pos") + 1).alias("file_id"),
        (col("total_before") + 1).alias("line_no"),
        col("value").alias("line_text"),
    )


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Extract and validate each file's ``header``, which is its first non-empty line.

    A file is ``usable`` if its header contains userId, movieId and rating exactly once each, in any order.
    """
    first_line = F.min(struct("line_no", "text")).alias("first")
    headers = _filter_non_empty_lines(lines).groupBy("file_id").agg(first_line)
    headers = headers.withColumn("names", split_csv_line(col("first.text")))
    occurrences = (
        size("names") - size(array_remove("names", name)) for name in _REQUIRED_HEADERS
    )
    column_indices = (
        array_position("names", name) - 1 for name, _, _ in RATING_FILE_COLUMNS
    )
    return (
        lines.select("file_id")
        .distinct()
        .join(headers, "file_id", "left")
        .select(
            "file_id",
            col("first.line_no").alias("header_line_no"),
            col("first.text").alias("header"),
            array(*column_indices).alias("columns"),
            coalesce(forall(array(*occurrences), lambda n: n == 1), lit(False)).alias(
                "usable"
            ),
        )
    )


def parse_ratings_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each non-empty line after a usable header, resolving columns by header name.

    IDs may end in ``.0``, as happens in exports of tables with missing values. A line without both IDs
    and a plain decimal rating within range gets a null ``rating`` and keeps its raw ``line_text``.
    """
    usable_headers = headers.filter("usable").select(
        "file_id", "header_line_no", "columns"
    )
    usable_lines = lookup_join(
        _filter_non_empty_lines(lines), usable_headers, "file_id", spread_by=["line_no"]
    )
    split_lines = usable_lines.filter(
        col("line_no") > col("header_line_no")
    ).withColumn("cells", explode(array(split_csv_line(col("text")))))
    raw_user, raw_movie, raw_rating, raw_timestamp = (
        get("cells", col("columns")[i].cast("int")) for i in range(len(RATING_FIELDS))
    )
    user_id, movie_id = (
        parse_integer(regexp_replace(cell, r"\.0\z", ""))
        for cell in (raw_user, raw_movie)
    )
    rating = parse_decimal(raw_rating, "double")
    parsed = split_lines.withColumns(
        {
            "user_id": user_id,
            "movie_id": movie_id,
            "rating": rating,
            "rated_at": parse_integer(raw_timestamp, "int"),
        }
    )
    is_valid = is_valid_rating()
    return parsed.select(
        "file_id",
        "line_no",
        "user_id",
        "movie_id",
        when(is_valid, col("rating").cast("float")).alias("rating"),
        "rated_at",
        when(is_valid, None).otherwise(col("line_text")).alias("line_text"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file with a header.

    Per-column counts include the header, whose contribution is subtracted afterwards. This avoids
    joining the lines to their header, so only counts are shuffled.
    """
    lines = _filter_non_empty_lines(lines)
    cell = col("cell")
    predicates = {
        "filled": cell != "",
        "bigint": parse_integer(cell).isNotNull(),
        "double": is_decimal(cell),
    }

    def explode_cells(df: DataFrame) -> DataFrame:
        return df.select(
            "*", posexplode(split_csv_line(col("text"))).alias("index", "cell")
        )

    headers = lines.groupBy("file_id").agg(
        min_by("text", "line_no").alias("text"), (count("*") - 1).alias("n_lines")
    )
    counts = (
        explode_cells(lines)
        .groupBy("file_id", "index")
        .agg(
            *(count_if(predicate).alias(name) for name, predicate in predicates.items())
        )
    )
    data_counts = {
        name: col(name) - predicate.cast("long")
        for name, predicate in predicates.items()
    }
    inferred_type = (
        when(data_counts["filled"] == 0, "string")
        .when(data_counts["bigint"] == data_counts["filled"], "bigint")
        .when(data_counts["double"] == data_counts["filled"], "double")
        .otherwise("string")
    )
    return (
        explode_cells(headers)
        .join(counts, ["file_id", "index"])
        .select(
            "file_id",
            (col("index") + 1).alias("column_no"),
            cell.alias("column_name"),
            inferred_type.alias("inferred_type"),
            data_counts["filled"].alias("n_values"),
            (col("n_lines") - data_counts["filled"]).alias("n_nulls"),
        )
    )


def _has_rating_file_name() -> Column:
    return substring_index("member_name", "/", -1) == RATING_FILE_NAME


def _filter_rating_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.filter(_has_rating_file_name() & (col("header") == RATING_HEADER))


def _split_chunk_lines() -> Column:
    """Split a rating file chunk into non-empty lines, excluding the file's header."""
    text = replace(col("content").cast("string"), lit("\r\n"), lit("\n"))
    start_index = when(col("chunk_no") == 0, 2).otherwise(1)
    return F.slice(array_remove(split(text, "\n"), ""), start_index, length("content"))


def find_archive_errors(chunks: DataFrame) -> DataFrame:
    """Return unreadable archives and archived rating files with an invalid header."""
    is_unreadable = col("member_no") == UNREADABLE_MEMBER_NO
    has_invalid_header = _has_rating_file_name() & (col("header") != RATING_HEADER)
    error_type = when(is_unreadable, "unreadable").otherwise("wrong_header")
    return chunks.filter(
        (col("chunk_no") == 0) & (is_unreadable | has_invalid_header)
    ).select("archive_id", error_type.alias("problem"), "member_name", "header")


def count_rating_lines(chunks: DataFrame) -> DataFrame:
    """Count the data lines in each rating file chunk as ``n_lines``."""
    n_lines = size(_split_chunk_lines()).cast("long")
    return _filter_rating_chunks(chunks).select(
        *_CHUNK_KEY, "member_name", n_lines.alias("n_lines")
    )


def extract_rating_lines(chunks: DataFrame) -> DataFrame:
    """Explode the rating files in unpacked archives into one row per non-empty data line."""
    lines = posexplode(_split_chunk_lines()).alias("place_in_chunk", "line_text")
    return (
        _filter_rating_chunks(chunks)
        .select("*", lines)
        .drop("content", "header", "size_bytes", "sha256")
    )


def split_archived_ratings(
    chunks: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Number archived ratings by archive, member name and line, then split them into train and holdout sets.

    Only the per-chunk line counts are sorted. A rating's position is its chunk's offset plus its
    index within the chunk, which avoids a global sort of the ratings.
    """
    counts = materialize(count_rating_lines(chunks))
    order_cols = ["archive_id", "member_name", "member_no", "chunk_no"]
    offsets = with_running_total(counts, order_cols, col("n_lines"))
    n_train = compute_train_size(
        counts.agg(F.sum("n_lines")).first()[0] or 0, train_fraction
    )
    # A large archive's chunks are co-located, so repartition them to parse in parallel.
    repartitioned = _filter_rating_chunks(chunks).repartition(
        get_shuffle_partitions(chunks.sparkSession), *_CHUNK_KEY
    )
    with_offsets = repartitioned.join(
        offsets.select(*_CHUNK_KEY, "total_before"), _CHUNK_KEY
    )
    pos = col("total_before") + col("place_in_chunk")
    return (
        extract_rating_lines(with_offsets)
        .select(pos.alias("pos"), split("line_text", ",").alias("cells"))
        .select(
            "pos",
            split_label(col("pos") < n_train).alias("split"),
            *parse_rating_cells(col("cells")),
        )
    )
