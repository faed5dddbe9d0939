"""Loading of public tokenizer files, and tokenization with a cache for repeated words.

Texts are split into chunks at word boundaries. The supported pre-tokenizers never look across these
boundaries, so a text's token ids are the concatenation of its chunks' ids, and most chunks are cache hits.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelmill.llm.arrays import (
    Words,
    to_bytes_array,
    to_binary_array,
    find,
    hash_strings,
    lengths_to_offsets,
    get_bytes_and_offsets,
)

_MAX_CACHE_BYTES = 48 << 20
_CHUNKS_PER_CALL = 8192
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_PREFIX_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
_LATIN_1_LEAD, _LATIN_1_SIGNS = 0xC3, (0x97, 0xB7)
_MAY_START_CHUNK = np.isin(np.arange(256), list(b" \n.,!?;:*#$%&"))
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_TEXT = "It's 12 o'clock.\n\nSo,  be  \n good!\r\n\tÉté à 3.5\u00a0 x \n"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def split_chunks(texts: pa.Array) -> Words:
    """Split texts where a space or newline follows visible text, or punctuation follows a Latin letter."""
    data, offsets = get_bytes_and_offsets(texts)
    candidates = np.flatnonzero(_MAY_START_CHUNK[data[1:]]) + 1
    last = data[candidates - 1]
    second_last = data[candidates - 2]
    after_visible = (last > ord(" ")) & (
        (last < 0x80) | ~np.isin(second_last, _UNICODE_SPACE_PREFIX_BYTES)
    )
    after_letter = _IS_ASCII_LETTER[last] | (
        (second_last == _LATIN_1_LEAD) & ~np.isin(last, _LATIN_1_SIGNS)
    )
    boundaries = candidates[
        np.where(data[candidates] <= ord(" "), after_visible, after_letter)
    ]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[boundaries] = is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    encoded = to_binary_array(data, starts).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism defaults to off, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkCache:
    """Size-bounded cache, backed by flat arrays, that memoizes a batched function of text chunks."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]) -> None:
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._chunks, self._values = pa.array([], pa.binary()), self._compute([])
        self._hashes, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        if (
            sum(array.nbytes for array in (self._chunks, self._values, self._hashes))
            > _MAX_CACHE_BYTES
        ):
            self._forget()
        hashes = hash_strings(chunks)
        slots = np.zeros(len(chunks), np.int32)
        is_hit, positions = find(self._hashes, hashes)
        slots[is_hit] = self._slots[positions]
        is_hit[is_hit] = pc.equal(
            self._chunks.take(slots[is_hit]), chunks.filter(is_hit)
        ).to_numpy(False)

        misses = np.flatnonzero(~is_hit)
        misses = misses[np.argsort(hashes[misses])]
        slots[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        values = [self._values]
        for start in range(0, len(new_chunks), _CHUNKS_PER_CALL):
            batch = to_bytes_array(new_chunks.slice(start, _CHUNKS_PER_CALL))
            values.append(
                self._compute([chunk.decode(errors="replace") for chunk in batch])
            )
        self._chunks, self._values = pa.concat_arrays(
            [self._chunks, new_chunks]
        ), pa.concat_arrays(values)
        positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, positions, hashes[misses])
        self._slots = np.insert(self._slots, positions, slots[misses])
        return self._values.take(slots)


class Encoder:
    """Caching encoder whose token ids match the ``tokenizers`` library with ``add_special_tokens=False``."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        self._ids_of = ChunkCache(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids, with ``eos_id`` after each text, and per-text offsets."""
        chunks = split_chunks(texts)
        encoded = pa.concat_arrays(
            [self._ids_of(chunks.distinct), pa.array([np.uint32(eos_id).tobytes()])]
        )
        indices = np.insert(chunks.index, chunks.offsets[1:], len(chunks.distinct))
        data, byte_offsets = get_bytes_and_offsets(encoded.take(indices))
        ids = data.view(np.uint32)
        return (
            ids,
            byte_offsets[lengths_to_offsets(np.diff(chunks.offsets) + 1)]
            // ids.itemsize,
        )


class SharedDefinition:
    """The contents of a tokenizer file (a few MB), broadcast to the executors once."""

    def __init__(self, spark: SparkSession, definition: str | bytes) -> None:
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def in_task(self, encoder_cls: type) -> Any:
        """Return ``encoder_cls(definition)``, built once per Python worker so tasks reuse its cache."""
        worker_state = self._shared.value
        if encoder_cls.__name__ not in worker_state:
            worker_state[encoder_cls.__name__] = encoder_cls(worker_state["definition"])
        return worker_state[encoder_cls.__name__]


class BroadcastTokenizer(SharedDefinition):
    """A broadcast ``tokenizers`` JSON file, checked for compatibility with chunk-by-chunk encoding."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = load_tokenizer(definition)
        probe = _PROBE_TEXT + "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        expected_ids = tokenizer.encode(probe, add_special_tokens=False).ids
        if (
            Encoder(definition).encode(pa.array([probe]), 0)[0][:-1].tolist()
            != expected_ids
        ):
            raise ValueError(f"The tokenizer {path} joins words with what follows them")
        self.vocabulary_size: int = tokenizer.get_vocab_size()
        super().__init__(spark, definition)
