"""Elias-Fano encoding of sorted integers, with select support (Vigna, "Quasi-Succinct Indices", 2013).

Encoding n values up to u takes about 2 + log2(u / n) bits per value. The low bits are stored verbatim.
The high bits are stored in unary: the i-th value sets the bit at i plus its high part. The position of
every 256th set bit is sampled, so looking up a value scans only a few dozen bytes.
"""

from __future__ import annotations

import struct

import numpy as np

_SAMPLE_INTERVAL = 256
_HEADER_FORMAT = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def _unpack_bits(data: np.ndarray, count: int | None = None) -> np.ndarray:
    return np.unpackbits(data, count=count, bitorder="little")


class EliasFano:
    """A read-only view of the encoded sequence at the start of ``data``."""

    def __init__(self, data: bytes | memoryview) -> None:
        self._count, n_high_bytes, self._low_width = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        n_samples = -(-self._count // _SAMPLE_INTERVAL)
        n_low_bytes = -(-self._count * self._low_width // 8)
        self._samples = np.frombuffer(data, "<u4", n_samples, _HEADER_BYTES)
        low_start = _HEADER_BYTES + self._samples.nbytes
        self._low = np.frombuffer(data, np.uint8, n_low_bytes, low_start)
        self._high = np.frombuffer(
            data, np.uint8, n_high_bytes, low_start + n_low_bytes
        )
        self.n_bytes = low_start + n_low_bytes + n_high_bytes

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode a non-decreasing sequence of fewer than a billion unsigned 64-bit integers."""
        values, count = np.asarray(values, "<u8"), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The numbers must not descend")
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        low = _unpack_bits(values.view(np.uint8)).reshape(count, 64)[:, :low_width]
        positions = (values >> low_width).astype(np.int64) + np.arange(count)
        high = np.zeros(positions.max(initial=0) + 1, np.uint8)
        high[positions] = 1
        low_bytes, high_bytes = (
            np.packbits(bits, bitorder="little").tobytes() for bits in (low, high)
        )
        samples = positions[::_SAMPLE_INTERVAL].astype("<u4").tobytes()
        return (
            struct.pack(_HEADER_FORMAT, count, len(high_bytes), low_width)
            + samples
            + low_bytes
            + high_bytes
        )

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices ``[start, stop)``, decoding only the bytes needed."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start} to {stop} is not within {self._count} numbers")
        if start == stop:
            return np.zeros(0, np.uint64)
        sample, n_skipped = divmod(start, _SAMPLE_INTERVAL)
        first_bit = int(self._samples[sample])
        next_sample = -(-stop // _SAMPLE_INTERVAL)
        end = (
            int(self._samples[next_sample]) // 8 + 1
            if next_sample < len(self._samples)
            else None
        )
        positions = first_bit + np.flatnonzero(
            _unpack_bits(self._high[first_bit // 8 : end])[first_bit % 8 :]
        )
        high = positions[n_skipped : n_skipped + stop - start] - np.arange(start, stop)

        first_byte, bit_offset = divmod(start * self._low_width, 8)
        low = _unpack_bits(
            self._low[first_byte:], bit_offset + (stop - start) * self._low_width
        )[bit_offset:]
        weights = np.uint64(1) << np.arange(self._low_width, dtype=np.uint64)
        low = low.reshape(stop - start, self._low_width) @ weights
        return high.astype(np.uint64) << self._low_width | low
