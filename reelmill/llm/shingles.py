"""Represent texts as sets of word shingles, stored as sorted 64-bit hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.arrays import (
    to_binary_array,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_run_ids,
    mix64,
    split_words,
    iter_text_slices,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_BUCKETS = 1 << 20
_SHINGLE_BUCKETS = 1 << 22
_RARITY_BITS = 7
_MAX_RARITY = (1 << _RARITY_BITS) - 1
_FREQUENT_THRESHOLD = 3
_MAX_PER_FINE_GROUP = 4


class RarityModel(NamedTuple):
    """Surprisal, in bits, of hashed words and shingles, estimated from a sample of texts (5 MB).

    A shingle's surprisal is the sum over its words, unless the shingle occurs several times in the sample.
    """

    words: np.ndarray
    shingles: np.ndarray

    @classmethod
    def of(cls, sample: pa.Array | pa.ChunkedArray, size: int) -> RarityModel:
        """Fit the model on the sample, using shingles of ``size`` words."""
        word_counts = np.zeros(_WORD_BUCKETS, np.int32)
        shingle_counts = np.zeros(_SHINGLE_BUCKETS, np.int32)
        for batch in iter_text_slices(pa.table({"text": sample}).to_batches()):
            windows = _WordWindows(batch["text"], size)
            np.add.at(word_counts, _bucket(windows.words, _WORD_BUCKETS), np.int32(1))
            np.add.at(
                shingle_counts, _bucket(windows.hashes(), _SHINGLE_BUCKETS), np.int32(1)
            )
        surprisal = np.log2(
            (word_counts.sum() + 1)
            / np.arange(1, max(word_counts.max(), shingle_counts.max()) + 2)
        )
        surprisal = surprisal.astype(np.uint8)
        return cls(
            surprisal[word_counts],
            np.where(
                shingle_counts >= _FREQUENT_THRESHOLD,
                surprisal[shingle_counts],
                np.uint8(_MAX_RARITY),
            ),
        )


class ShingleSets(NamedTuple):
    """The distinct shingle hashes of each text, in ascending order, with per-text offsets."""

    keys: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, size: int, rarity: RarityModel | None = None
    ) -> ShingleSets:
        """Lowercase ASCII letters, split on ASCII whitespace, and hash every ``size`` consecutive words.

        A text with fewer words yields one shingle of all its words, and a text with no words yields none.
        If ``rarity`` is given, it is encoded in the top bits of the keys so that rare shingles sort first.
        """
        windows = _WordWindows(texts, size)
        keys, offsets = windows.hashes(), windows.offsets
        if rarity is not None:
            word_surprisal = windows.fold(
                rarity.words[_bucket(windows.words, _WORD_BUCKETS)].astype(np.uint16), 1
            )
            surprisal = np.minimum(
                word_surprisal, rarity.shingles[_bucket(keys, _SHINGLE_BUCKETS)]
            )
            keys = (_MAX_RARITY - surprisal).astype(np.uint64) << (
                64 - _RARITY_BITS
            ) | keys >> _RARITY_BITS
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            keys[start:stop].sort()
        is_first = np.ones(len(keys) + 1, bool)
        is_first[1:-1], is_first[offsets] = keys[1:] != keys[:-1], True
        return cls(keys[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets])

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.offsets)

    def count_vectors(self, n_buckets: int) -> np.ndarray:
        """Count each text's shingles per hash bucket."""
        flat_indices = offsets_to_run_ids(self.offsets) * n_buckets + _bucket(
            self.keys, n_buckets
        )
        return np.bincount(flat_indices, minlength=len(self.sizes) * n_buckets).reshape(
            -1, n_buckets
        )

    def fine_vectors(self, n_buckets: int) -> pa.Array:
        """Return count vectors of one byte per bucket, doubling the buckets until the load factor is low.

        A set for which ``n_buckets`` is already enough gets an empty value.
        """
        doublings = np.ceil(
            np.log2(np.maximum(self.sizes / (_MAX_PER_FINE_GROUP * n_buckets), 1))
        )
        widths = np.where(doublings > 0, n_buckets << doublings.astype(np.int64), 0)
        vector_offsets = lengths_to_offsets(widths)
        counts = np.zeros(widths.sum(), np.uint8)
        for row in np.flatnonzero(widths):
            buckets = _bucket(
                self.keys[self.offsets[row] : self.offsets[row + 1]], widths[row]
            )
            counts[vector_offsets[row] : vector_offsets[row + 1]] = np.bincount(
                buckets, minlength=widths[row]
            )
        return to_binary_array(counts, vector_offsets)


def _bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hashes % np.uint64(n_buckets)).view(np.int64)


class _WordWindows:
    """Sliding windows of ``size`` words over a batch of texts. Shorter texts are zero-padded."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = split_words(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        n_windows = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
        self.words = hash_strings(words.distinct)[words.index]
        self.offsets = lengths_to_offsets(n_windows)
        self._size = size
        self._gaps = np.repeat(words.offsets[1:], size - 1)
        self._starts = concat_ranges(
            words.offsets[:-1] + (size - 1) * np.arange(len(n_words)), n_windows
        )

    def fold(self, values: np.ndarray, base: int | np.uint64) -> np.ndarray:
        """Combine each window's per-word values as the digits of a number in the given ``base``."""
        padded = np.insert(values, self._gaps, 0)
        acc = padded.copy()
        for shift in range(1, self._size):
            acc *= base
            acc[:-shift] += padded[shift:]
        return acc[self._starts]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each window."""
        return mix64(self.fold(self.words, _HASH_MULTIPLIER))
