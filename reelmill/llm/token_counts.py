"""Count BPE tokens with vectorized, rank-ordered merges over ragged arrays."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from reelmill.llm.arrays import (
    to_bytes_array,
    find,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_offsets,
    run_sums,
    iter_text_slices,
)
from reelmill.llm.corpus import select_texts
from reelmill.llm.vocabulary import (
    ChunkCache,
    SharedDefinition,
    BroadcastTokenizer,
    load_tokenizer,
    split_chunks,
)

_NO_RANK = np.iinfo(np.int32).max
# Byte-level vocabularies represent each byte as one character below this code point.
_ALPHABET_SIZE = 512
# Matches a word and its leading spaces, which sentencepiece encodes as U+2581.
_SPACED_WORD_PATTERN = re.compile("\u2581*[^\u2581]+|\u2581+")


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each row of ``docs``, without a shuffle.

    ``tokenizer_file`` is a byte-level BPE in the ``tokenizers`` JSON format, or the ``.model`` file of a
    ``sentencepiece`` BPE with byte fallback. Counts match the library's, excluding BOS and EOS tokens. A
    special token in the text is one token with ``tokenizers`` and plain text with ``sentencepiece``.

    Null and empty texts have zero tokens, and long texts are not truncated. Duplicate rows and rows with
    a null ``doc_id`` are counted normally. Each word needs one pass per distinct merge that applies to it,
    so a megabyte of random letters without whitespace takes about half a minute.
    """
    if tokenizer_file.endswith(".model"):
        counter_cls, tokenizer = PieceCounter, SharedDefinition(
            docs.sparkSession, Path(tokenizer_file).read_bytes()
        )
    else:
        counter_cls, tokenizer = TokenCounter, BroadcastTokenizer(
            docs.sparkSession, tokenizer_file
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = tokenizer.in_task(counter_cls)
        for batch in iter_text_slices(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = counter.count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_texts(docs).mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class MergeTable:
    """The merge rules of a BPE model, vectorized over many sequences."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        self._end = max(vocabulary.values()) + 1
        left, right = (
            np.array([vocabulary[pair[side]] for pair in merges], np.int64)
            for side in (0, 1)
        )
        self._merged = np.array(
            [vocabulary[first + second] for first, second in merges], np.int64
        )
        self._pairs, self._ranks = np.unique(
            self._pair_keys(left, right), return_index=True
        )

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (self._end + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found, positions = find(self._pairs, self._pair_keys(left, right))
        ranks = np.full(len(left), _NO_RANK, np.int32)
        ranks[found] = self._ranks[positions]
        return ranks

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the number of symbols in each sequence after all merges are applied.

        Each step merges all occurrences of each sequence's lowest-ranked pair and drops finished
        sequences from the arrays. A sentinel after each sequence prevents merges across boundaries.
        """
        symbols = np.insert(
            symbols.astype(np.int64), lengths_to_offsets(lengths)[1:], self._end
        )
        ranks = self._rank(symbols, np.roll(symbols, -1))
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        while len(active):
            ends = np.flatnonzero(symbols == self._end) + 1
            sizes = np.diff(ends, prepend=0)
            min_ranks = np.minimum.reduceat(ranks, ends - sizes)
            finished = min_ranks == _NO_RANK
            counts[active[finished]] = sizes[finished] - 1
            active = active[~finished]

            keep_mask = np.repeat(~finished, sizes)
            merge_positions = self._merging(ranks, min_ranks, sizes)
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            keep_mask[merge_positions + 1] = False
            new_positions = np.cumsum(keep_mask)[merge_positions] - 1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            affected = np.concatenate([new_positions - 1, new_positions])
            ranks[affected] = self._rank(symbols[affected], symbols[affected + 1])
        return counts

    def _merging(
        self, ranks: np.ndarray, min_ranks: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the positions of the pairs to merge in this step, given each sequence's minimum rank."""
        target_ranks = np.where(min_ranks == _NO_RANK, -1, min_ranks)
        return _drop_overlapping_pairs(
            np.flatnonzero(ranks == np.repeat(target_ranks, sizes))
        )


class PieceMergeTable(MergeTable):
    """Merge rules ordered by the score of the resulting piece, with ties broken left to right.

    Some merged pieces can merge again immediately, preempting equal-score pairs further right. A step stops
    at the first such piece, so a long run of them (e.g. spaces) takes one step per symbol.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        pieces = sorted(scores, key=scores.get, reverse=True)
        splits = (
            [piece[:i], piece[i:]] for piece in pieces for i in range(1, len(piece))
        )
        merges = [pair for pair in splits if pair[0] in scores and pair[1] in scores]
        # The empty piece represents any unknown character and never merges.
        self.symbols = {
            piece: symbol_id for symbol_id, piece in enumerate(["", *pieces])
        }
        super().__init__(self.symbols, merges)
        costs = np.array([-scores[left + right] for left, right in merges])
        self._last_tied = np.searchsorted(costs, costs, side="right") - 1
        min_rank_by_piece = {
            piece: rank
            for rank in reversed(range(len(merges)))
            for piece in merges[rank]
        }
        next_ranks = np.array(
            [min_rank_by_piece.get(left + right, _NO_RANK) for left, right in merges]
        )
        self._overtakes = next_ranks <= self._last_tied

    def _merging(
        self, ranks: np.ndarray, min_ranks: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        max_ranks = np.where(
            min_ranks == _NO_RANK, -1, self._last_tied.take(min_ranks, mode="clip")
        )
        positions = _drop_overlapping_pairs(
            np.flatnonzero(ranks <= np.repeat(max_ranks, sizes))
        )
        sequence_ids = np.searchsorted(np.cumsum(sizes), positions, side="right")
        can_preempt = self._overtakes[ranks[positions]]
        n_before = np.cumsum(can_preempt) - can_preempt
        return positions[
            n_before == n_before[np.searchsorted(sequence_ids, sequence_ids)]
        ]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaaa``), starting from the left."""
    indices = np.arange(len(positions))
    offsets = run_offsets(positions - indices)
    return positions[(indices - offsets[offsets_to_run_ids(offsets)]) % 2 == 0]


class TokenCounter:
    """Counts tokens with a ``MergeTable``, using the library only to normalize and pre-tokenize."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        if (
            model["type"] != "BPE"
            or model.get("ignore_merges")
            or model.get("continuing_subword_prefix")
        ):
            raise ValueError("Only plain byte-level BPE tokenizers can be counted")
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._table = MergeTable(vocabulary, merges)
        self._inner, self._final = (
            np.array(
                [
                    vocabulary.get(chr(code_point) + suffix, -1)
                    for code_point in range(_ALPHABET_SIZE)
                ]
            )
            for suffix in ("", word_suffix)
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        tokenizer = load_tokenizer(definition)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._counts_of = ChunkCache(self._count_chunks)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks = split_chunks(texts)
        counts = self._counts_of(chunks.distinct).to_numpy()
        return run_sums(counts[chunks.index], chunks.offsets)

    def _count_chunks(self, chunks: list[str]) -> pa.Array:
        pre_tokens, offsets, special_counts = [], [0], []
        for chunk in chunks:
            segments = self._special.split(chunk)
            for segment in segments:
                pre_tokens += [
                    piece for piece, _ in self._pre_tokenize(self._normalize(segment))
                ]
            offsets.append(len(pre_tokens))
            special_counts.append(len(segments) - 1)
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = self._inner[code_points]
        last_positions = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_positions] = self._final[code_points[last_positions]]
        counts = self._table.surviving_symbols(symbols, lengths)
        return pa.array(
            run_sums(counts, np.array(offsets)) + np.array(special_counts, np.int64)
        )


class PieceCounter:
    """Counts ``sentencepiece`` tokens with a ``PieceMergeTable``, using the library only to normalize."""

    def __init__(self, definition: bytes) -> None:
        model = SentencePieceProcessor(model_proto=definition)
        ids = range(model.get_piece_size())
        reserved_checks = (model.is_byte, model.is_control, model.is_unknown)
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(fn(i) for fn in reserved_checks)
        }
        self._table = PieceMergeTable(scores)
        self._normalize = model.normalize
        self._counts_of = ChunkCache(self._count_words)
        # Encoding the model's own pieces detects unigram models, user-defined symbols and multi-word pieces.
        probes = [piece.replace("\u2581", " ") for piece in scores]
        expected_counts = [len(model.encode(probe)) for probe in probes]
        if (
            not any(map(model.is_byte, ids))
            or self.count(pa.array(probes)).tolist() != expected_counts
        ):
            raise ValueError("Only plain BPE models with byte fallback can be counted")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        words = [
            _SPACED_WORD_PATTERN.findall(self._normalize(t.decode(errors="replace")))
            for t in to_bytes_array(texts)
        ]
        encoded = pa.array(
            [word for row in words for word in row], pa.binary()
        ).dictionary_encode()
        counts = self._counts_of(encoded.dictionary).to_numpy()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        return run_sums(counts[encoded.indices.to_numpy()], lengths_to_offsets(lengths))

    def _count_words(self, words: list[str]) -> pa.Array:
        chars = "".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.array(
            [self._table.symbols.get(char, 0) for char in chars], np.int64
        )
        n_bytes = np.array([len(char.encode()) for char in chars], np.int64)
        extra_fallback_tokens = run_sums(
            np.where(symbols == 0, n_bytes - 1, 0), lengths_to_offsets(lengths)
        )
        return pa.array(
            self._table.surviving_symbols(symbols, lengths) + extra_fallback_tokens
        )
