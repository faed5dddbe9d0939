"""Serialize integer arrays as one binary value per shard instead of one row per integer.

A corpus has several times as many n-grams as words, so shuffling them as rows would take many times the
size of the corpus. Conversion between binary values and flat arrays is vectorized, so a task's cost per
integer is nearly independent of the number of shards it writes to.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from reelmill.llm.arrays import to_binary_array, get_bytes_and_offsets, run_offsets


def encode_fixed_width(values: np.ndarray, offsets: np.ndarray, width: int) -> pa.Array:
    """Encode each offset range as one binary value, keeping the lowest ``width`` bytes of each integer."""
    low_bytes = np.ndarray(
        len(values), f"V{width}", np.ascontiguousarray(values, "<i8"), strides=8
    )
    return to_binary_array(low_bytes.copy().view(np.uint8), np.asarray(offsets) * width)


def decode_fixed_width(encoded: pa.Array, width: int) -> np.ndarray:
    """Decode binary values of ``width``-byte integers into one flat array."""
    low_bytes = get_bytes_and_offsets(encoded)[0]
    # Read eight bytes per integer, then mask out the bytes beyond its width.
    padded = np.concatenate([low_bytes, np.zeros(8, np.uint8)])
    overlapping = np.ndarray(len(low_bytes) // width, "<u8", padded, strides=width)
    return (overlapping & np.uint64(256**width - 1)).view(np.int64)


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute ``argsort``, optimized for uniformly distributed, non-negative keys.

    Sorting plain integers is much faster, so each key's index is packed below its leading bits. The
    result is nearly sorted, which makes the second, stable sort cheap.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 63)
    order = keys >> dropped_bits
    order <<= index_bits
    order |= np.arange(len(keys), dtype=np.min_scalar_type(-len(keys)))
    order.sort()
    order &= (1 << index_bits) - 1
    return order[keys[order].argsort(kind="stable")] if dropped_bits else order


def fast_searchsorted(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Run ``searchsorted`` on many uniform, non-negative keys, in ascending order for cache locality."""
    order = fast_argsort(keys)
    indices = np.empty(len(keys), np.int64)
    indices[order] = np.searchsorted(sorted_keys, keys[order])
    return indices


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return one representative index per key and each column's per-key sums, in ascending key order."""
    order = fast_argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    return order[starts], *(
        np.add.reduceat(column[order], starts, dtype=np.int64) for column in columns
    )


def pack(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time. Small non-negative values compress best."""
    values = values.astype("<u8")
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [bytes([width])]
    for plane in planes:
        # Flush a block after each plane so that it gets its own entropy code.
        blocks += [
            stream.compress(plane.copy()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into 64-bit integers."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed[1:])
    planes = np.frombuffer(data, np.uint8).reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and compress integers that are mostly ascending."""
    return pack(np.diff(values, prepend=0))


def unpack_steps(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_deltas`` into the original integers."""
    return np.cumsum(unpack(packed))


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches, since each row may be large."""
    return (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(len(batch))
    )
