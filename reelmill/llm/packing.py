"""Pack documents into training sequences of several context lengths."""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelmill.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    offsets_to_run_ids,
    iter_sorted_groups,
    iter_text_slices,
)
from reelmill.llm.corpus import select_texts
from reelmill.llm.vocabulary import Encoder, BroadcastTokenizer

TIERS = (256, 512, 1024)
STEP_TOKENS = 65_536
SHARD_BYTES = 16 << 20

_ROW_BYTES = 64
_SHARD_SHIFT = 32
_DOCUMENTS_SCHEMA = (
    "doc_id bigint, digest bigint, shard bigint, doc_tokens bigint, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, context bigint, step_id bigint, token_ids binary"
)


class Piece(NamedTuple):
    """A slice of ``length`` tokens, beginning at ``start``, of the document at index ``document``."""

    length: int
    document: int
    start: int


class Window(NamedTuple):
    """The pieces packed into one sequence of length ``context``."""

    context: int
    pieces: list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    step_tokens: int = STEP_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document piece, with its sequence position and the sequence's training step.

    A document's token ids, followed by ``eos_id``, are split into pieces ``(start, length)``, each placed
    at ``offset`` in sequence ``sequence_id`` of length ``context``. ``token_ids`` holds a piece's ids as
    little-endian unsigned 32-bit integers. See ``fill_windows`` and ``balance_steps`` for the algorithm.

    Documents are hash-partitioned into shards of about ``shard_bytes`` of text. Each shard is packed
    independently and has at most one padded sequence. The result does not depend on the input
    partitioning. Sequence and step ids are unique but not consecutive.

    Texts are tokenized before the shuffle. A shard's task first receives the document lengths and plans
    the packing from those alone. It then streams and splits the token ids, never holding all in memory.

    A null or empty text yields only the EOS token. Long texts are never truncated. Duplicate rows are
    packed once per occurrence, and rows with a null ``doc_id`` are packed like any other.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError(
            "Tiers must be positive, and a step must hold a sequence of the longest"
        )
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_file)
    texts = select_texts(docs)
    n_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    id_dtype = np.min_scalar_type(max(tokenizer.vocabulary_size - 1, eos_id))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            ids, offsets = tokenizer.in_task(Encoder).encode(batch["text"], eos_id)
            metadata = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(np.diff(offsets))
            )
            yield metadata.append_column("ids", pa.nulls(len(batch), pa.binary()))
            yield metadata.append_column(
                "ids", to_binary_array(ids.astype(id_dtype), offsets)
            )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in iter_sorted_groups(batches, "shard"):
            lengths_then_ids = iter_sorted_groups(shard_batches, "has_ids")
            doc_lengths = np.concatenate(
                [batch["doc_tokens"] for batch in next(lengths_then_ids)[1]]
            )
            pieces, piece_offsets = _plan_shard(shard, doc_lengths, tiers, step_tokens)
            for batch in next(lengths_then_ids)[1]:
                offsets = piece_offsets[: len(batch) + 1]
                piece_offsets = piece_offsets[len(batch) :]
                batch_pieces = pieces[offsets[0] : offsets[-1]]
                ids = get_bytes_and_offsets(batch["ids"])[0].view(id_dtype)
                batch_pieces = batch_pieces.add_column(
                    0, "doc_id", batch["doc_id"].take(offsets_to_run_ids(offsets))
                )
                yield batch_pieces.append_column(
                    "token_ids",
                    to_binary_array(
                        ids.astype("<u4"), lengths_to_offsets(batch_pieces["length"])
                    ),
                )

    digest = xxhash64("doc_id", "text")
    sharded = texts.withColumns(
        {"digest": digest, "shard": pmod(digest, math.ceil(n_bytes / shard_bytes))}
    )
    tokenized = sharded.mapInArrow(tokenize, _DOCUMENTS_SCHEMA).withColumn(
        "has_ids", isnotnull("ids").cast("int")
    )
    sorted_rows = tokenized.repartition("shard").sortWithinPartitions(
        "shard", "has_ids", "doc_id", "digest", "doc_tokens"
    )
    return sorted_rows.mapInArrow(split_into_pieces, _PIECES_SCHEMA)


def _plan_shard(
    shard: int, doc_lengths: np.ndarray, tiers: Sequence[int], step_tokens: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Plan a shard's packing. Return the pieces in text order and each document's offsets into them."""
    windows = list(fill_windows(doc_lengths.tolist(), tiers))
    lengths, doc_indices, starts = np.array(
        [piece for window in windows for piece in window.pieces]
    ).T
    window_offsets = lengths_to_offsets([len(window.pieces) for window in windows])
    window_ids = offsets_to_run_ids(window_offsets)
    token_offsets = lengths_to_offsets(lengths)
    base_id = shard << _SHARD_SHIFT
    pieces = pa.record_batch(
        {
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": base_id + window_ids,
            "offset": token_offsets[:-1] - token_offsets[window_offsets[window_ids]],
            "context": np.array([window.context for window in windows])[window_ids],
            "step_id": base_id + balance_steps(windows, step_tokens)[window_ids],
        }
    )
    return pieces.take(np.lexsort((starts, doc_indices))), lengths_to_offsets(
        np.bincount(doc_indices)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: unpadded ``token_ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("step_id", "sequence_id", "context").agg(sorted_pieces)
    return sequences.select(
        "step_id",
        "sequence_id",
        "context",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
    )


def fill_windows(doc_lengths: Sequence[int], tiers: Sequence[int]) -> Iterator[Window]:
    """Bin-pack documents of the given lengths into windows. ``tiers`` lists the sizes in ascending order.

    Full windows are first split off any document longer than the largest tier. The remainder belongs to
    the smallest tier that fits it. Tiers are packed in descending order, longest piece first. A window's
    remaining capacity is filled with the longest pieces that fit, mostly from smaller tiers, or with a
    prefix of the shortest piece if none fits. Every window except the last is therefore full.
    """
    pending: list[Piece] = []
    for doc_index, length in enumerate(doc_lengths):
        n_full, remainder = divmod(length, tiers[-1])
        for window_index in range(n_full):
            yield Window(
                tiers[-1], [Piece(tiers[-1], doc_index, window_index * tiers[-1])]
            )
        if remainder:
            pending.append(Piece(remainder, doc_index, length - remainder))
    pending.sort()

    while pending:
        context = next(tier for tier in tiers if tier >= pending[-1].length)
        pieces, capacity = [], context
        while capacity and pending:
            n_fitting = bisect_right(pending, (capacity, math.inf))
            piece = pending.pop(max(n_fitting - 1, 0))
            if piece.length > capacity:
                insort(
                    pending,
                    Piece(
                        piece.length - capacity, piece.document, piece.start + capacity
                    ),
                )
                piece = piece._replace(length=capacity)
            pieces.append(piece)
            capacity -= piece.length
        yield Window(context, pieces)


def balance_steps(windows: Sequence[Window], step_tokens: int) -> np.ndarray:
    """Assign each window to a training step of same-size windows totaling at most ``step_tokens``.

    Attention cost is quadratic in piece length. A tier's windows are assigned to its steps by descending
    cost in snake order (alternating round-robin), so that the steps take roughly equal time.
    """
    contexts = np.array([window.context for window in windows])
    costs = np.array(
        [sum(piece.length**2 for piece in window.pieces) for window in windows]
    )
    steps = np.zeros(len(windows), np.int64)
    first_step = 0
    for context in np.unique(contexts):
        window_ids = np.flatnonzero(contexts == context)
        n_steps = math.ceil(len(window_ids) / (step_tokens // context))
        rounds, positions = np.divmod(np.arange(len(window_ids)), n_steps)
        step_offsets = np.where(rounds % 2, n_steps - 1 - positions, positions)
        steps[window_ids[np.argsort(-costs[window_ids], kind="stable")]] = (
            first_step + step_offsets
        )
        first_step += n_steps
    return steps
