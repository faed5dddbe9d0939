"""Store token ids in memory-mappable binary files for training, with Elias-Fano document boundaries.

The output directory contains a Parquet table ``manifest`` and two files per manifest row under ``shards``:

``<name>.ids``
    The concatenated token ids of consecutive documents, as little-endian unsigned integers of 2 or 4 bytes.
``<name>.index``
    A header (``RMTK``, bytes per token id, null ``doc_id`` count, first ``doc_id``), then two Elias-Fano
    sequences: the document boundaries, and each ``doc_id`` relative to the first.

Each task attempt writes uniquely named files, and only those listed in the manifest are committed. A lost
executor therefore leaves at most orphan files that are never read.
"""

from __future__ import annotations

import re
import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from reelmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slices_by_size,
    iter_text_slices,
)
from reelmill.llm.corpus import select_texts
from reelmill.llm.elias_fano import EliasFano
from reelmill.llm.vocabulary import Encoder, BroadcastTokenizer
from reelmill.operators.ordering import with_running_total
from reelmill.session import get_task_slots
from reelmill.sources.storage import (
    join_path,
    exists,
    qualified_uri,
    make_folder,
    materialize,
)

SHARD_TOKENS = 1 << 26
_TOKENS_PER_READ = 1 << 21
_MAGIC = b"RMTK"
_HEADER_FORMAT = "<4sBIq"
_SHARDS_SCHEMA = pa.schema(
    {"name": pa.string()}
    | dict.fromkeys(
        ["task", "number", "first_doc_id", "n_documents", "n_tokens"], pa.int64()
    )
)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Write each document's token ids plus ``eos_id`` in ascending ``doc_id`` order, and return the manifest.

    The manifest lists each shard's ``name``, ``first_doc_id``, ``n_documents``, ``n_tokens`` and ``start``
    (its global token offset). A shard is closed once it reaches ``shard_tokens``. ``output_dir`` must not
    already contain a manifest, and must be accessible to executors through ``pyarrow.fs``.

    A null or empty text is written as just ``eos_id``. Long texts are not truncated, and rows are not
    deduplicated. Rows with a null ``doc_id`` sort first, and ties are broken by a hash of the text.
    """
    spark = docs.sparkSession
    if exists(spark, join_path(output_dir, "manifest")):
        raise FileExistsError(f"{output_dir} already holds token files")
    tokenizer = BroadcastTokenizer(spark, tokenizer_file)
    id_type = np.dtype(
        "<u2" if max(tokenizer.vocabulary_size - 1, eos_id) < 2**16 else "<u4"
    )
    shards_uri = qualified_uri(
        spark, make_folder(spark, join_path(output_dir, "shards"))
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.in_task(Encoder)
        partition_id = TaskContext.get().partitionId()
        slices = iter_text_slices(batches)
        for shard_number, batch in enumerate(slices):
            name = f"{partition_id:06d}-{shard_number:04d}-{uuid.uuid4().hex}"
            fs, path = _resolve_filesystem(join_path(shards_uri, name))
            doc_ids, lengths, n_tokens = [], [], 0
            with fs.open_output_stream(f"{path}.ids") as file:
                while batch is not None:
                    token_ids, offsets = encoder.encode(batch["text"], eos_id)
                    file.write(token_ids.astype(id_type))
                    doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
                    lengths.append(np.diff(offsets))
                    n_tokens += len(token_ids)
                    batch = next(slices, None) if n_tokens < shard_tokens else None
            doc_ids = pa.concat_arrays(doc_ids)
            with fs.open_output_stream(f"{path}.index") as file:
                file.write(_encode_index(doc_ids, np.concatenate(lengths), id_type))
            row = (
                name,
                partition_id,
                shard_number,
                doc_ids[0].as_py(),
                len(doc_ids),
                n_tokens,
            )
            yield pa.record_batch([[value] for value in row], schema=_SHARDS_SCHEMA)

    texts = select_texts(docs)
    sort_keys = "doc_id", xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = materialize(
        sorted_texts.mapInArrow(write_shards, from_arrow_schema(_SHARDS_SCHEMA))
    )
    shards_with_offsets = with_running_total(
        shards, ["task", "number"], col("n_tokens")
    )
    manifest = shards_with_offsets.select(
        "name",
        "first_doc_id",
        "n_documents",
        "n_tokens",
        col("total_before").alias("start"),
    )
    manifest.write.parquet(join_path(output_dir, "manifest"))
    return spark.read.parquet(join_path(output_dir, "manifest"))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, token_ids)`` for each document, using only the stored files.

    ``start`` is the document's global token offset. ``token_ids`` holds its token ids as little-endian
    unsigned 32-bit integers.
    """
    shards_uri = qualified_uri(spark, join_path(input_dir, "shards"))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            shard = TokenShard(join_path(shards_uri, entry["name"]))
            doc_ids = shard.doc_ids()
            for doc_slice in slices_by_size(
                np.diff(shard.offsets(0, len(shard))), _TOKENS_PER_READ
            ):
                offsets = shard.offsets(doc_slice.start, doc_slice.stop)
                token_ids = shard.read(doc_slice.start, doc_slice.stop).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_binary_array(token_ids, offsets - offsets[0]),
                    }
                )

    manifest = spark.read.parquet(join_path(input_dir, "manifest")).select(
        "name", "start"
    )
    partitioned = manifest.repartition(
        max(1, min(manifest.count(), 4 * get_task_slots(spark)))
    )
    return partitioned.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a URI, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _encode_index(doc_ids: pa.Array, lengths: np.ndarray, id_type: np.dtype) -> bytes:
    non_null_ids = doc_ids.drop_null().to_numpy()
    first_id = non_null_ids[0] if len(non_null_ids) else 0
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, id_type.itemsize, doc_ids.null_count, first_id
    )
    return (
        header
        + EliasFano.encode(lengths_to_offsets(lengths))
        + EliasFano.encode((non_null_ids - first_id).view(np.uint64))
    )


class TokenShard:
    """Random-access reader for the documents in a shard, given its URI without the file extension."""

    def __init__(self, uri: str) -> None:
        self._storage, self._path = _resolve_filesystem(uri)
        with self._storage.open_input_stream(f"{self._path}.index") as file:
            index = memoryview(file.read())
        magic, id_bytes, self._n_unnamed, self._first_id = struct.unpack_from(
            _HEADER_FORMAT, index
        )
        if magic != _MAGIC:
            raise ValueError(f"{uri}.index is not an index of token ids")
        self._id_type = np.dtype(f"<u{id_bytes}")
        sequences = index[struct.calcsize(_HEADER_FORMAT) :]
        self._boundaries = EliasFano(sequences)
        self._doc_ids = EliasFano(sequences[self._boundaries.n_bytes :])

    def __len__(self) -> int:
        return len(self._boundaries) - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offset of each document in ``[start, stop)``, plus the last one's end offset."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids of the documents in ``[start, stop)``."""
        start_byte, end_byte = (
            self._boundaries[i] * self._id_type.itemsize for i in (start, stop)
        )
        with self._storage.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at(end_byte - start_byte, start_byte)
        if len(data) != end_byte - start_byte:
            raise ValueError(f"{self._path}.ids is shorter than its index says")
        return np.frombuffer(data, self._id_type)

    def doc_ids(self) -> pa.Array:
        """Return all document ids in storage order."""
        non_null_ids = (
            self._doc_ids.select(0, len(self._doc_ids)).view(np.int64) + self._first_id
        )
        return pa.concat_arrays(
            [pa.nulls(self._n_unnamed, pa.int64()), pa.array(non_null_ids)]
        )

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with this ``doc_id``, or ``None`` if not found."""
        position = bisect_left(self._doc_ids, doc_id - self._first_id)
        if (
            position == len(self._doc_ids)
            or self._doc_ids[position] != doc_id - self._first_id
        ):
            return None
        return self.read(self._n_unnamed + position, self._n_unnamed + position + 1)
