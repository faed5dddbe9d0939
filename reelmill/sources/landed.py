"""Read files of any size from a landing directory.

Spark reads a small file into a single binary value. Values are limited to 2 GB, so tasks open large files
directly and read only the byte range they need. Range reads use ``pyarrow.fs``, which supports local and
mounted disks, HDFS, S3 and other object stores with credentials from the executor environment. On any other
Hadoop-compatible filesystem, Spark reads each file in full as long as it fits in a single value.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.sources.storage import qualified_path

MAX_WHOLE_FILE_BYTES = 64 * 1024 * 1024
# Spark reads stored rows in batches of 4,096, so a batch of chunks this size fits easily in task memory.
CHUNK_BYTES = 64 * 1024

_BATCH_BYTES = 16 * 1024 * 1024
_BATCH_ROWS = 4096
_READ_AHEAD_BYTES = 4 * 1024 * 1024
# 2 GB, minus headroom for the rest of the row.
_MAX_VALUE_BYTES = 2**31 - 2**20
# Hadoop URI schemes that ``pyarrow.fs`` also supports, mapped to their PyArrow equivalents.
_RANGE_READ_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def read_landed_files(
    spark: SparkSession,
    path: str,
    pattern: str,
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return ``(path, length, is_large, content)`` for each matching file. Large files have null content."""
    if qualified_path(spark, path).partition(":")[0] not in _RANGE_READ_SCHEMES:
        max_whole_file_bytes = _MAX_VALUE_BYTES
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    # ``is_large`` is a literal in each union branch, so filtering on it prunes the other branch's scan.
    small = files.where(col("length") <= max_whole_file_bytes).select(
        "path", "length", lit(False), "content"
    )
    large = files.where(col("length") > max_whole_file_bytes).select(
        "path", "length", lit(True), lit(None)
    )
    return small.union(large).toDF("path", "length", "is_large", "content")


class StorageError(RuntimeError):
    """A range read failed in the storage layer. This does not imply that the file is corrupt."""


class _RemoteFile(io.RawIOBase):
    """A seekable file that raises ``StorageError`` on read failures to distinguish them from corruption."""

    def __init__(self, path: str) -> None:
        scheme, authority, file_path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(/.*)", path, re.S
        ).groups("")
        if scheme not in _RANGE_READ_SCHEMES:
            raise StorageError(
                f"{path} is too large to be read whole, and its store offers no ranges"
            )
        file_system, root = FileSystem.from_uri(
            f"{_RANGE_READ_SCHEMES[scheme]}://{authority}/"
        )
        self._file = file_system.open_input_file(root.rstrip("/") + file_path)
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._place, self._file.size())[whence]) < 0:
            raise OSError("There is nothing before the start of a file")
        self._place = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self._file.read_at(len(buffer), min(self._place, self._file.size()))
        except OSError as error:
            raise StorageError(error) from error
        buffer[: len(data)] = data
        self._place += len(data)
        return len(data)


def open_range_reader(path: str) -> io.BufferedReader:
    """Open a path from ``read_landed_files`` inside a task, fetching byte ranges on demand."""
    return io.BufferedReader(_RemoteFile(path), _READ_AHEAD_BYTES)


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches, bounded by row count and the size of any ``content``."""
    buffered_rows, n_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        n_bytes += len(row.get("content") or b"")
        if n_bytes >= _BATCH_BYTES or len(buffered_rows) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def split_into_line_chunks(
    files: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    range_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Split ``read_landed_files`` output losslessly into line-aligned ``(path, chunk_no, content)`` chunks.

    ``chunk_no`` is the chunk's byte offset in the file. Each byte range of a large file gets its own task,
    which reads the lines that start in that range.
    """
    schema = StructType.fromDDL("path string, chunk_no bigint, content binary")
    arrow_schema = to_arrow_schema(schema)

    def read_chunks(
        path: str, content: bytes | None, start: int, stop: int
    ) -> Iterator[dict]:
        with (
            open_range_reader(path) if content is None else io.BytesIO(content)
        ) as file:
            if start:
                file.seek(start - 1)
                file.readline()
            while (offset := file.tell()) < stop:
                if not (
                    lines := file.read(min(chunk_bytes, stop - offset) - 1)
                    + file.readline()
                ):
                    raise EOFError(f"{path} has shrunk since it was listed")
                yield {"path": path, "chunk_no": offset, "content": lines}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (row for batch in batches for row in batch.to_pylist())
        return to_record_batches(
            (chunk for row in ranges for chunk in read_chunks(**row)), arrow_schema
        )

    length, start = col("length"), col("start")
    start_offsets = explode(sequence(lit(0), length - 1, lit(range_bytes))).alias(
        "start"
    )
    ranges = files.where("is_large").select("*", start_offsets)
    ranges = ranges.select(
        "path", "content", start, least(start + range_bytes, length).alias("stop")
    )
    small_files = files.where("NOT is_large").select("path", "content", lit(0), length)
    return (
        ranges.repartition(max(1, ranges.count()))
        .union(small_files)
        .mapInArrow(process_batches, schema)
    )
