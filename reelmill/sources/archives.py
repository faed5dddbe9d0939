"""Read ZIP archives into DataFrames.

A small archive is decompressed by a single task. For a large archive, the central directory is read first
and the members are then distributed across tasks. Those tasks only decompress: they emit small chunks that
any executor can parse. Member names are always treated as data and never used as filesystem paths.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, try_sum, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.session import estimate_size_bytes, get_task_slots
from reelmill.sources.landed import (
    CHUNK_BYTES,
    MAX_WHOLE_FILE_BYTES,
    StorageError,
    to_record_batches,
    read_landed_files,
    open_range_reader,
)
from reelmill.sources.storage import materialize

UNREADABLE_MEMBER_NO = 0

_SMALL_INPUT_BYTES_PER_SLOT = 128 * 1024 * 1024
_KEPT_BYTES = 64 * 1024 * 1024
_MAX_HEADER_LENGTH = 1024
_CHUNK_FIELDS = (
    "member_no int, member_name string, size_bytes bigint, sha256 string, "
    "header string, chunk_no int, content binary"
)
_CORRUPT_ARCHIVE_FIELDS = {"member_no": UNREADABLE_MEMBER_NO, "chunk_no": 0}


def read_archives(
    spark: SparkSession,
    path: str,
    pattern: str = "*.zip",
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the archives in a landing directory, using each file's path as its ``archive_id``.

    Archives over ``whole_bytes`` are flagged ``is_large``, have null ``zip_bytes`` and need range reads.
    """
    files = read_landed_files(spark, path, pattern, whole_bytes)
    return files.select(
        col("path").alias("archive_id"), col("content").alias("zip_bytes"), "is_large"
    )


def unpack_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Unpack ``(archive_id, zip_bytes)`` rows or ``read_archives`` output into one row per member chunk.

    Members are numbered from 1 in archive order and their chunks from 0; an empty member has one empty
    chunk. CSV chunks end on line boundaries and all include the file's ``header``. An archive that
    cannot be read in full produces a single row whose ``member_no`` is ``UNREADABLE_MEMBER_NO``.
    """
    if "is_large" in archives.columns:
        small = archives.where("NOT is_large").drop("is_large")
        large = archives.where("is_large")
        chunks = unpack_archives(small, chunk_bytes)
        return (
            chunks
            if large.isEmpty()
            else chunks.union(_unpack_in_ranges(large, chunk_bytes))
        )

    def unpack(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            chunks = _chunks(row["zip_bytes"] or b"", chunk_bytes)
            yield from ({"archive_id": row["archive_id"], **chunk} for chunk in chunks)

    archives = archives.select("archive_id", "zip_bytes")
    slots = get_task_slots(archives.sparkSession)
    if estimate_size_bytes(archives) < slots * _SMALL_INPUT_BYTES_PER_SLOT:
        # Repartition small inputs; otherwise one or two tasks would do all the decompression.
        archives = archives.repartition(slots, "archive_id")
    return _map_partitions(archives, unpack)


def list_members(chunks: DataFrame) -> DataFrame:
    """Return one row per member of the unpacked archives, plus one per unreadable archive."""
    first_chunks = chunks.where(col("chunk_no") == 0)
    return first_chunks.select(
        "archive_id", "member_no", "member_name", "size_bytes", "sha256"
    )


def _map_partitions(
    df: DataFrame, work: Callable[[Iterator[dict]], Iterator[dict]]
) -> DataFrame:
    """Stream each partition's rows through ``work``, which yields rows with a subset of the chunk columns."""
    schema = StructType([df.schema["archive_id"], *StructType.fromDDL(_CHUNK_FIELDS)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return to_record_batches(work(input_rows), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def _unpack_in_ranges(archives: DataFrame, chunk_bytes: int) -> DataFrame:
    """List and verify all members, then decompress the valid archives again to emit their chunks."""
    entries = materialize(
        _map_partitions(archives.select("archive_id"), _list_archive_entries)
    )
    n_members, n_bytes = entries.agg(count("*"), try_sum("size_bytes")).first()
    n_tasks = min(
        n_members or 1,
        get_task_slots(archives.sparkSession) + (n_bytes or 0) // MAX_WHOLE_FILE_BYTES,
    )

    def process_members(
        members: DataFrame, work: Callable[..., Iterator[dict]]
    ) -> DataFrame:
        partitioned = members.repartitionByRange(
            n_tasks, xxhash64("archive_id", "member_no")
        )
        return _map_partitions(
            partitioned.sortWithinPartitions("archive_id", "member_no"),
            partial(_map_members, work),
        )

    def verify(
        row: dict, archive: zipfile.ZipFile, entry: zipfile.ZipInfo
    ) -> Iterator[dict]:
        summary = _read_or_none_if_corrupt(
            lambda: _verify_member(archive.open(entry), entry)
        )
        yield (
            {**row, **summary}
            if summary
            else {"archive_id": row["archive_id"], **_CORRUPT_ARCHIVE_FIELDS}
        )

    def decompress(
        row: dict, archive: zipfile.ZipFile, entry: zipfile.ZipInfo
    ) -> Iterator[dict]:
        with archive.open(entry) as member:
            for chunk_no, content in enumerate(
                _read(member, chunk_bytes, _is_csv(entry))
            ):
                yield {**row, "chunk_no": chunk_no, "content": content}

    is_corrupt = col("member_no") == UNREADABLE_MEMBER_NO
    verified = materialize(process_members(entries.where(~is_corrupt), verify))
    unreadable = entries.union(verified).where(is_corrupt).distinct()
    return process_members(
        verified.join(unreadable, "archive_id", "left_anti"), decompress
    ).union(unreadable)


def _list_archive_entries(archives: Iterator[dict]) -> Iterator[dict]:
    for row in archives:
        with open_range_reader(row["archive_id"]) as file:
            if (
                entries := _read_or_none_if_corrupt(
                    lambda: _file_entries(zipfile.ZipFile(file))
                )
            ) is None:
                yield {**row, **_CORRUPT_ARCHIVE_FIELDS}
        for member_no, entry in enumerate(entries or [], start=1):
            yield {
                **row,
                "member_no": member_no,
                "size_bytes": min(entry.file_size, 2**63 - 1),
            }


def _map_members(
    work: Callable[..., Iterator[dict]], members: Iterator[dict]
) -> Iterator[dict]:
    """Apply ``work`` to members already grouped by archive, reading each central directory once per task."""
    for path, rows in groupby(members, itemgetter("archive_id")):
        with open_range_reader(path) as file, zipfile.ZipFile(file) as archive:
            entries = _file_entries(archive)
            for row in rows:
                yield from work(row, archive, entries[row["member_no"] - 1])


def _file_entries(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [
        entry for entry in archive.infolist() if not entry.orig_filename.endswith("/")
    ]


def _read_or_none_if_corrupt(read_fn: Callable[[], Any]) -> Any:
    """Return ``read_fn()``, or ``None`` for corrupt data, which raises many codec-specific exception types.

    Memory and storage errors do not indicate corruption. They are re-raised so that Spark retries the task.
    """
    try:
        return read_fn()
    except (MemoryError, StorageError):
        raise
    except Exception:
        return None


def _chunks(zip_bytes: bytes, chunk_bytes: int) -> Iterator[dict]:
    def verify_archive() -> tuple:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
        entries = _file_entries(archive)
        open_member = _make_member_opener(archive, entries)
        return (
            entries,
            open_member,
            [_verify_member(open_member(entry), entry) for entry in entries],
        )

    # Verify every member before emitting any, so a corrupt archive produces no partial output.
    if (verified := _read_or_none_if_corrupt(verify_archive)) is None:
        yield _CORRUPT_ARCHIVE_FIELDS
        return
    entries, open_member, summaries = verified
    for member_no, (entry, summary) in enumerate(zip(entries, summaries), start=1):
        with open_member(entry) as member:
            for chunk_no, content in enumerate(
                _read(member, chunk_bytes, _is_csv(entry))
            ):
                yield {
                    "member_no": member_no,
                    **summary,
                    "chunk_no": chunk_no,
                    "content": content,
                }


def _make_member_opener(
    archive: zipfile.ZipFile, entries: list[zipfile.ZipInfo]
) -> Callable[[zipfile.ZipInfo], io.BufferedIOBase]:
    """Return a reusable member opener. Small archives are cached; large ones are decompressed per read."""
    if sum(entry.file_size for entry in entries) > _KEPT_BYTES:
        return archive.open
    contents = {}
    for entry in entries:
        with archive.open(entry) as member:
            # Read one byte past the declared size to reach EOF, which triggers the CRC check.
            contents[entry] = member.read(entry.file_size + 1)
    return lambda entry: io.BufferedReader(io.BytesIO(contents[entry]))


def _is_csv(entry: zipfile.ZipInfo) -> bool:
    return entry.orig_filename.lower().endswith(".csv")


def _verify_member(member: io.BufferedIOBase, entry: zipfile.ZipInfo) -> dict:
    """Read a member to EOF to verify its CRC, and return its metadata."""
    with member:
        first_line = member.readline(_MAX_HEADER_LENGTH)
        digest, size = hashlib.sha256(first_line), len(first_line)
        while block := member.read(CHUNK_BYTES):
            digest.update(block)
            size += len(block)
    header = (
        first_line.removesuffix(b"\r\n").removesuffix(b"\n").decode(errors="replace")
    )
    return {
        "member_name": entry.orig_filename,
        "size_bytes": size,
        "sha256": digest.hexdigest(),
        "header": header if _is_csv(entry) else None,
    }


def _read(
    member: io.BufferedIOBase, chunk_bytes: int, align_to_lines: bool
) -> Iterator[bytes]:
    while True:
        yield member.read(chunk_bytes) + (member.readline() if align_to_lines else b"")
        if not member.peek(1):
            return
