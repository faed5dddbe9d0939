"""Group the spelling variants in a corpus under their most frequent forms.

A single edit changes a word's letter-count vector by a squared distance of at most two. The Gram matrix of
a block's vectors therefore yields all candidate pairs at edit distance 1, and only those are compared as
strings.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from reelmill.functions.numbers import hash_bucket
from reelmill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slices_by_size,
    rebatch_by_key,
)
from reelmill.llm.corpus import text
from reelmill.llm.tiles import TileBlocks, by_tile, assign_tiles
from reelmill.operators.joins import lookup_join
from reelmill.sources.storage import materialize, release

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
BLOCK_WORDS = 1024

_MAX_SQUARED_DISTANCE = 2
# Letters of larger alphabets share columns. Collisions never cause a neighbor pair to be missed.
_MAX_COLUMNS = 128
# Up to this word length, squared distances are exact in float32.
_SHORT_WORD_LENGTH = 2048
_LETTERS_PER_BATCH = 1 << 21
_NEIGHBOR_COUNTS_SCHEMA = (
    "word string, n bigint, n_near bigint, form string, form_n bigint"
)


def extract_word_occurrences(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, word)`` for every match of ``WORD_PATTERN``, lowercasing ASCII letters only.

    Null and empty texts yield no rows. Long texts are not truncated, and rows are not deduplicated.
    """
    raw = col("run")
    matches = docs.select(
        "doc_id", explode(regexp_extract_all(text(), lit(WORD_PATTERN), 0)).alias("run")
    )
    # translate() is slow, so use it only where lower() could also change non-ASCII letters.
    translated = translate(raw, string.ascii_uppercase, string.ascii_lowercase)
    word = when(octet_length(raw) == F.length(raw), lower(raw)).when(
        raw.rlike("[A-Z]"), translated
    )
    return matches.select("doc_id", word.otherwise(raw).alias("word"))


def group_spellings(
    occurrences: DataFrame,
    least_length: int = 5,
    least_count: int = 3,
    min_frequency_ratio: int = 2,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word meeting the minimum length and count.

    ``occurrences`` has one row per occurrence of a ``word``, and ``n`` is their count; null words are
    ignored. Two words are neighbors if they differ by one code point insertion, deletion or substitution.
    A word's ``form`` is its most frequent neighbor, with ties broken by code point order, provided it is
    at least ``min_frequency_ratio`` times as frequent. ``root`` is the last word in the chain of forms.

    All neighbor pairs are found, regardless of ``block_words`` and word length.
    """
    if min_frequency_ratio <= 1 or block_words < 1:
        raise ValueError(
            "A form must be more frequent than its variants, and a block must hold a word"
        )
    eligible = occurrences.filter(F.length("word") >= max(least_length, 1))
    word_counts = eligible.groupBy("word").agg(count("*").alias("n"))
    words = materialize(word_counts.filter(col("n") >= least_count))

    tiles = assign_tiles(
        _block_by_length(words, block_words), "block", "word", lit(1), 2 * block_words
    )
    tile_counts = by_tile(tiles).mapInArrow(_count_neighbors, _NEIGHBOR_COUNTS_SCHEMA)
    sort_key = when(
        isnotnull("form"), struct((-col("form_n")).alias("rank"), "form", "form_n")
    )
    neighbors = tile_counts.unionByName(
        words.withColumn("n_near", lit(0)), allowMissingColumns=True
    )
    neighbors = neighbors.groupBy("word", "n").agg(
        F.sum("n_near").alias("n_near"), F.min(sort_key).alias("best")
    )
    best = when(col("best.form_n") >= min_frequency_ratio * col("n"), col("best"))
    forms = materialize(
        neighbors.withColumns({name: best[name] for name in ("form", "form_n")}).drop(
            "best"
        )
    )

    result = forms.join(_resolve_roots(forms), "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
    return result.select("word", "form", "root", "n", "n_near", "form_n")


def _block_by_length(words: DataFrame, block_words: int) -> DataFrame:
    """Hash words of each ``length`` and ``length + 1`` into blocks of about ``block_words`` words.

    A single edit leaves either the first or the second half of a word unchanged. Groups that need multiple
    blocks are therefore blocked twice, by prefix and by suffix, so neighbors share at least one block. In
    the second pass, ``first_block`` holds the word's first-pass bucket to avoid counting a pair twice.
    """
    word_len = F.length("word")
    exploded = words.withColumn(
        "length", explode(array(word_len, word_len - 1))
    ).filter("length > 0")
    n_blocks = ceil(count("*") / block_words).cast("int").alias("n_blocks")
    sized = lookup_join(
        exploded, exploded.groupBy("length").agg(n_blocks), "length", spread_by=["word"]
    )

    prefix_len = shiftright("length", 1)
    prefix_bucket = hash_bucket(col("n_blocks"), F.left("word", prefix_len))
    suffix_bucket = hash_bucket(
        col("n_blocks"), F.right("word", col("length") - prefix_len)
    )
    is_second_pass = col("deal") == 2
    replicated = sized.withColumn(
        "deal", explode(sequence(lit(1), least("n_blocks", lit(2))))
    )
    block = xxhash64(
        "length", "deal", when(is_second_pass, suffix_bucket).otherwise(prefix_bucket)
    )
    return replicated.select(
        "word",
        "n",
        "length",
        block.alias("block"),
        when(is_second_pass, prefix_bucket).alias("first_block"),
    )


class _WordCodePoints:
    """A batch of words stored as a flat array of code points."""

    def __init__(self, words: pa.Array) -> None:
        self.lengths = pc.utf8_length(words).to_numpy()
        self._offsets = lengths_to_offsets(self.lengths)
        self._points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        )
        self._columns = np.unique(self._points, return_inverse=True)[1] % _MAX_COLUMNS
        self._width = int(self._columns.max()) + 1

    def letter_counts(self, rows: np.ndarray) -> np.ndarray:
        """Return a letter-count matrix with one row per word."""
        lengths = self.lengths[rows]
        flat_indices = np.repeat(np.arange(len(rows)) * self._width, lengths)
        flat_indices += self._columns[concat_ranges(self._offsets[rows], lengths)]
        counts = np.bincount(flat_indices, minlength=len(rows) * self._width).reshape(
            len(rows), -1
        )
        return counts.astype(
            np.float32 if lengths.max() <= _SHORT_WORD_LENGTH else np.float64
        )

    def close_pairs(
        self, left_rows: np.ndarray, right_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs from two blocks whose letter counts could be one edit apart."""
        left_counts = self.letter_counts(left_rows)
        right_counts = self.letter_counts(right_rows)
        distances = -2 * left_counts @ right_counts.T
        distances += np.square(right_counts).sum(axis=1)
        is_candidate = distances <= _MAX_SQUARED_DISTANCE - np.square(left_counts).sum(
            axis=1, keepdims=True
        )
        left, right = np.divmod(np.flatnonzero(is_candidate), len(right_rows))
        return left_rows[left], right_rows[right]

    def are_near(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Check which pairs are at edit distance 1, using their common prefix and suffix.

        The words in each pair must differ, and ``length`` must be the length of the shorter one.
        """
        n_matching = np.zeros(len(left), np.int64)
        for base, steps in (
            (self._offsets[:-1], np.arange(length)),
            (self._offsets[1:], ~np.arange(length)),
        ):
            equal = (
                self._points[base[left, None] + steps]
                == self._points[base[right, None] + steps]
            )
            n_matching += np.logical_and.accumulate(equal, axis=1).sum(axis=1)
        return n_matching >= np.maximum(self.lengths[left], self.lengths[right]) - 1


def _find_neighbor_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of neighbor pairs in a batch of complete tiles. Exactly one tile emits each pair."""
    words = _WordCodePoints(batch["word"])
    lengths = batch["length"].to_numpy()
    # Nulls become NaN, so they never compare equal.
    first_block = batch["first_block"].cast(pa.float64()).to_numpy(zero_copy_only=False)
    for left_rows, right_rows, same_block in TileBlocks(batch):
        (left, right), length = words.close_pairs(left_rows, right_rows), int(
            lengths[left_rows[0]]
        )
        mask = np.minimum(words.lengths[left], words.lengths[right]) == length
        mask &= (first_block[left] != first_block[right]) & (
            (left < right) | (not same_block)
        )
        left, right = left[mask], right[mask]
        for chunk in slices_by_size(np.full(len(left), length), _LETTERS_PER_BATCH):
            is_neighbor = words.are_near(left[chunk], right[chunk], length)
            yield left[chunk][is_neighbor], right[chunk][is_neighbor]


def _count_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the neighbor count and top neighbor per word and tile. Pairs are aggregated within the task."""
    for batch in rebatch_by_key(batches, "tile"):
        order = pc.sort_indices(
            batch, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        rank = order.argsort()
        best_rank = np.full(len(batch), len(batch))
        n_neighbors = np.zeros(len(batch), np.int64)
        for pairs in _find_neighbor_pairs(batch):
            for rows, neighbors in (pairs, pairs[::-1]):
                np.add.at(n_neighbors, rows, 1)
                np.minimum.at(best_rank, rows, rank[neighbors])
        matched = np.flatnonzero(n_neighbors)
        words = batch.take(matched)
        forms = batch.take(order[best_rank[matched]])
        columns = (
            words["word"],
            words["n"],
            pa.array(n_neighbors[matched]),
            forms["word"],
            forms["n"],
        )
        yield pa.record_batch(list(columns), ["word", "n", "n_near", "form", "form_n"])


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each word that has a form, using pointer doubling."""
    links = forms.dropna(subset="form").select(
        "word", col("form").alias("root"), lit(True).alias("moved")
    )
    while not links.filter("moved").isEmpty():
        next_hops = links.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined = lookup_join(links, next_hops, "root", "left", spread_by=["word"])
        updates = coalesce("further", "root").alias("root"), isnotnull("further").alias(
            "moved"
        )
        previous_links = links
        links = materialize(joined.select("word", *updates))
        release(previous_links)
    return links.drop("moved")
