"""Helpers for the ragged NumPy arrays and Arrow batches that corpus operators process on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmill.llm.memory import release_unused_memory

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each run. Empty runs sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` present in ``sorted_keys``, and their indices in ``sorted_keys``."""
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_bytes_array(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings to a NumPy array of ``bytes`` objects."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_array(strings)), np.uint64, len(strings)
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as one contiguous byte array, along with their offsets into it."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per run of values."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches by total ``text`` size to limit working memory. Individual texts are never split."""
    release_unused_memory()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slices_by_size(
            np.maximum(sizes, -(-max_bytes // SLICE_ROWS)), max_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that all rows with the same key are in one batch."""
    release_unused_memory()
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_run_start = int(run_offsets(keys)[-2])
        if last_run_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending = []
        pending.append(batch[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Group input sorted by ``key``, yielding each key value with an iterator over its batches."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch[key].to_numpy()))
    )
    return groupby(runs, lambda run: run[key][0].as_py())


class Words(NamedTuple):
    """Dictionary-encoded words: the vocabulary, each occurrence's index into it, and per-text offsets."""

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
    encoded = words.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)
