"""Tokenize texts into materialized slices of hashed words, and compute their n-gram keys."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from reelmill.llm import packed_counts as packed
from reelmill.llm.arrays import (
    hash_strings,
    offsets_to_run_ids,
    run_offsets,
    mix64,
    split_words,
    iter_text_slices,
)
from reelmill.sources.storage import materialize

FINGERPRINT_BYTES = 5

_FINGERPRINT_BITS = 8 * FINGERPRINT_BYTES
_WORD_BITS = 48
# The intermediate results for this many keys fit in the CPU cache.
_KEYS_PER_BATCH = 1 << 13
_SLICES_SCHEMA = (
    "n_words bigint, doc_ids binary, offsets binary, hashes binary, index binary"
)


class KeySpace(NamedTuple):
    """Keys are a shard id followed by a 40-bit fingerprint. More text adds shards, so the space never saturates."""

    n_shards: int

    @property
    def width(self) -> int:
        """The number of bytes needed to encode a key or a count."""
        return FINGERPRINT_BYTES + -(-self.n_shards.bit_length() // 8)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Map unsigned 64-bit hashes to keys."""
        n_keys = np.uint64(self.n_shards << _FINGERPRINT_BITS)
        # In NumPy, division by a constant is several times faster than modulo.
        return (hashes - hashes // n_keys * n_keys).view(np.int64)

    def of_ngrams(self, contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Compute n-gram keys from context keys (all but the last word) and suffix keys (all but the first)."""
        keys = np.empty(len(contexts), np.int64)
        contexts = contexts.view(np.uint64)
        suffixes = suffixes.view(np.uint64)
        for start in range(0, len(keys), _KEYS_PER_BATCH):
            chunk = slice(start, start + _KEYS_PER_BATCH)
            keys[chunk] = self.of(mix64(mix64(~contexts[chunk]) + suffixes[chunk]))
        return keys

    def shards(self, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shards of the keys, and the offsets of each shard's run."""
        shards = sorted_keys >> _FINGERPRINT_BITS
        offsets = run_offsets(shards)
        return shards[offsets[:-1]], offsets


class WordSlice(NamedTuple):
    """A few MB of tokenized texts: their ids and word offsets, and each word's ``index`` into ``hashes``."""

    doc_ids: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    index: np.ndarray

    @classmethod
    def of_row(cls, row: pa.RecordBatch) -> WordSlice:
        """Unpack a row produced by ``build_word_slices``."""
        doc_ids, offsets, hashes, index = (row[name][0].as_py() for name in cls._fields)
        return cls(
            *map(packed.unpack_steps, (doc_ids, offsets)),
            packed.unpack(hashes),
            packed.unpack(index),
        )

    @property
    def starts(self) -> np.ndarray:
        """The position of each text's start token in the output of ``ngrams``."""
        return self.offsets[:-1] + np.arange(len(self.doc_ids))

    def ngrams(
        self, space: KeySpace, order: int, number_repeats: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the contexts, suffixes and keys of the n-grams at all positions, for each length up to ``order``.

        A text has one position for its start token and one per word. N-grams that extend before the first
        word are padded with start tokens. With ``number_repeats``, the n-th consecutive repeat of a word is
        a distinct token, since n-grams could not otherwise tell a long run from a short one.
        """
        hashes = self.hashes[self.index]
        starts = self.starts
        if number_repeats:
            runs = run_offsets(offsets_to_run_ids(self.offsets) << 32 | self.index)
            hashes += np.arange(len(hashes)) - np.repeat(runs[:-1], np.diff(runs))
        suffixes = np.insert(space.of(hashes.view(np.uint64)), self.offsets[:-1], 0)
        contexts = np.zeros_like(suffixes)
        prev_positions = np.arange(len(suffixes)) - 1
        prev_positions[starts] = starts
        for _ in range(order):
            keys = space.of_ngrams(contexts, suffixes)
            yield contexts, suffixes, keys
            contexts, suffixes = keys[prev_positions], keys


def build_word_slices(texts: DataFrame) -> DataFrame:
    """Tokenize ``(doc_id, text)`` once, and materialize one row per slice with a unique ``slice`` id.

    Bucketing the slices by ``turn`` gives groups of nearly equal size.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            words = split_words(batch["text"])
            yield pa.record_batch(
                {
                    "n_words": [len(words.index)],
                    "doc_ids": [
                        packed.pack_deltas(batch["doc_id"].fill_null(0).to_numpy())
                    ],
                    "offsets": [packed.pack_deltas(words.offsets)],
                    "hashes": [
                        packed.pack(hash_strings(words.distinct) >> (64 - _WORD_BITS))
                    ],
                    "index": [packed.pack(words.index)],
                }
            )

    slices = texts.select("doc_id", "text").mapInArrow(
        tokenize_partition, _SLICES_SCHEMA
    )
    slices_with_id = slices.withColumn("slice", monotonically_increasing_id())
    return materialize(
        slices_with_id.withColumn("turn", spark_partition_id() + col("slice") % 2**32)
    )


def count_words(slices: DataFrame) -> int:
    """Return the total number of words in the output of ``build_word_slices``."""
    return slices.agg(F.sum("n_words")).first()[0] or 0
