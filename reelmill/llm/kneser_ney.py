"""An interpolated modified Kneser-Ney n-gram model, with counts sharded across the cluster.

With the three discounts D of Chen and Goodman ("An Empirical Study of Smoothing Techniques for Language
Modeling", 1998), mass(h) the sum of the discounts applied after the context h, and h' its backoff context:

    P(w | h) = (c(h w) - D + mass(h) P(w | h')) / total(h)

Highest-order n-grams use occurrence counts; lower orders use continuation counts (distinct preceding words).
Unigrams are interpolated with the uniform distribution.

N-grams of every order are sharded by key, without pruning. Each task pre-aggregates by key before the
shuffle, so frequent words do not cause skew. Nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, sequence, try_divide

from reelmill.functions.numbers import hash_bucket
from reelmill.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    run_offsets,
    iter_sorted_groups,
)
from reelmill.llm.corpus import select_texts, select_texts_with_id
from reelmill.llm.memory import shuffles_removed
from reelmill.llm.ngrams import (
    FINGERPRINT_BYTES,
    KeySpace,
    WordSlice,
    count_words,
    build_word_slices,
)
from reelmill.llm.packed_counts import (
    fast_argsort,
    decode_fixed_width,
    pack,
    fast_searchsorted,
    iter_single_rows,
    sum_by_key,
    encode_fixed_width,
    unpack,
)
from reelmill.sources.storage import materialize, scratch_scope

ORDER = 3
# The uniform distribution covers this many out-of-vocabulary words in addition to the vocabulary.
UNSEEN_WORDS = 1 << 22
SHARD_WORDS = 1 << 19
LANE_WORDS = 1 << 22
PASSES = 6

# Discounts are fixed-point integers with this scale, so results do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 16
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_MAX_BUFFERED_KEYS = 1 << 19
_SMALL_SHARD_COUNT = 8
_LISTED, _CONTINUED, _FOLLOWED = range(3)
_BINARY_COLUMNS = ("keys", "contexts", "suffixes", "counts", "totals", "masses")
_MESSAGES_SCHEMA = "shard bigint, kind bigint, " + ", ".join(
    f"{name} binary" for name in _BINARY_COLUMNS
)
_COUNTS_SCHEMA = (
    "shard bigint, n_by_count array<bigint>, total bigint, columns array<binary>"
)


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+, given how many counts are 1, 2, 3 and 4."""
    if counts_of_counts.all():
        n1, n2 = counts_of_counts[:2]
        counts = np.arange(1, 4)
        ratios = counts_of_counts[1:] / counts_of_counts[:-1]
        discounts = counts - (counts + 1) * n1 / (n1 + 2 * n2) * ratios
        if (discounts > 0).all():
            return np.array([0, *discounts])
    return np.array([0, *_FALLBACK_DISCOUNTS])


class _CountSummary(NamedTuple):
    """A histogram of the counts (0 to 4, and 5+) of the n-grams of one order, and the sum of those counts."""

    n_by_count: np.ndarray
    total: int

    @classmethod
    def of(cls, counts: DataFrame) -> _CountSummary:
        sums = counts.agg(
            *(F.sum(col("n_by_count")[count]) for count in range(6)), F.sum("total")
        )
        *n_by_count, total = (value or 0 for value in sums.first())
        return cls(np.array(n_by_count), total)

    def taken(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount for each count, in fixed-point units."""
        return np.ceil(
            _FIXED_POINT_SCALE * estimate_discounts(self.n_by_count[1:5])
        ).astype(np.int64)[np.minimum(counts, 3)]


class Estimator(NamedTuple):
    """Model parameters that tasks need besides the counts. ``word_share`` normalizes discounted unigram counts."""

    space: KeySpace
    order: int
    number_repeats: bool
    word_share: float = 0.0
    uniform_chance: float = 1 / UNSEEN_WORDS

    def keys(self, words: WordSlice) -> np.ndarray:
        """Return the keys of the slice's n-grams, one row per order."""
        return np.stack(
            [
                keys
                for _, _, keys in words.ngrams(
                    self.space, self.order, self.number_repeats
                )
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. One row per shard and order holds each key's discounted count, context total and mass."""

    shards: DataFrame
    estimator: Estimator


def fit_language_model(
    docs: DataFrame,
    order: int = ORDER,
    number_repeats: bool = False,
    shard_words: int = SHARD_WORDS,
) -> LanguageModel:
    """Fit a model on all n-grams of up to ``order`` words, using one shard per ``shard_words`` words.

    Words are split on ASCII whitespace, and keep their case and punctuation. For ``number_repeats``, see
    ``WordSlice.ngrams``. Texts are not deduplicated. An empty corpus gives a uniform distribution.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    with scratch_scope(docs.sparkSession) as scope, shuffles_removed(docs.sparkSession):
        slices = build_word_slices(select_texts(docs))
        space = KeySpace(max(1, math.ceil(count_words(slices) / shard_words)))
        estimator, higher_order_messages, entry_dfs = (
            Estimator(space, order, number_repeats),
            [],
            [],
        )
        for length in range(order, 0, -1):
            ngram_messages = slices.mapInArrow(
                partial(_emit_ngrams, estimator, length), _MESSAGES_SCHEMA
            )
            messages = reduce(DataFrame.union, higher_order_messages, ngram_messages)
            # Intermediate orders receive the most messages, so aggregate them in two passes.
            counts = _materialize_counts(
                messages,
                space,
                2 if 1 < length < order and space.n_shards > _SMALL_SHARD_COUNT else 1,
            )
            summary = _CountSummary.of(counts)
            higher_order_messages = [
                counts.mapInArrow(
                    partial(_emit_lower_order_counts, space, summary), _MESSAGES_SCHEMA
                )
            ]
            encode_entries = partial(_encode_model_entries, space, summary)
            entry_dfs.append(
                counts.mapInArrow(encode_entries, "shard bigint, columns array<binary>")
            )
        shards = scope.keep(materialize(reduce(DataFrame.union, entry_dfs)))
    if summary.total:
        backoff_mass = (
            summary.n_by_count
            @ summary.taken(np.arange(6))
            / _FIXED_POINT_SCALE
            / summary.total
        )
        uniform_prob = backoff_mass / (summary.n_by_count[1:].sum() + UNSEEN_WORDS)
        estimator = estimator._replace(
            word_share=1 / summary.total, uniform_chance=uniform_prob
        )
    return LanguageModel(shards, estimator)


def _build_shard_messages(
    space: KeySpace, kind: int, sorted_keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Encode the columns as one message row for each shard that owns any of the keys."""
    shards, offsets = space.shards(sorted_keys)
    payload = dict.fromkeys(_BINARY_COLUMNS, pa.nulls(len(shards), pa.binary()))
    payload |= {
        name: encode_fixed_width(values, offsets, space.width)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shards, "kind": np.full(len(shards), kind), **payload}
    )


def _emit_ngrams(
    estimator: Estimator, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each slice's distinct n-grams of one length. Occurrences are counted only at the highest order."""
    space = estimator.space
    for words in map(WordSlice.of_row, iter_single_rows(batches)):
        *_, (contexts, suffixes, keys) = words.ngrams(
            space, length, estimator.number_repeats
        )
        is_counted = np.full(len(keys), length == estimator.order)
        is_counted[words.starts] = False
        indices, counts = sum_by_key(keys, is_counted)
        yield _build_shard_messages(
            space,
            _LISTED,
            keys[indices],
            contexts=contexts[indices],
            suffixes=suffixes[indices],
            counts=counts,
        )


def _emit_lower_order_counts(
    space: KeySpace, summary: _CountSummary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit the continuation count per suffix, and the total count and discount mass per context."""
    for row in iter_single_rows(batches):
        contexts, suffixes, counts = islice(_unpack_columns(row), 3)
        indices, n_preceding = sum_by_key(suffixes, counts > 0)
        yield _build_shard_messages(
            space,
            _CONTINUED,
            suffixes[indices],
            keys=suffixes[indices],
            counts=n_preceding,
        )
        indices, totals, masses = sum_by_key(contexts, counts, summary.taken(counts))
        yield _build_shard_messages(
            space,
            _FOLLOWED,
            contexts[indices],
            keys=contexts[indices],
            totals=totals,
            masses=masses,
        )


def _pack_columns(*columns: np.ndarray) -> pa.Array:
    """Pack a shard's columns into a single ``array<binary>`` value for storage."""
    return pa.array([list(map(pack, columns))])


def _unpack_columns(row: pa.RecordBatch) -> Iterator[np.ndarray]:
    return map(unpack, row["columns"][0].as_py())


def _aggregate_ngrams(
    batches: Iterable[pa.RecordBatch], space: KeySpace
) -> list[np.ndarray]:
    """Return contexts, suffixes and summed counts sorted by key, merging incrementally to bound memory."""

    def merge_buffer() -> list[np.ndarray]:
        contexts, suffixes, counts = map(np.concatenate, zip(*buffer))
        buffer.clear()
        indices, counts = sum_by_key(space.of_ngrams(contexts, suffixes), counts)
        return [contexts[indices], suffixes[indices], counts]

    buffer, n_unmerged = [], 0
    for batch in batches:
        buffer.append(
            [
                decode_fixed_width(batch[name], space.width)
                for name in ("contexts", "suffixes", "counts")
            ]
        )
        n_unmerged += len(buffer[-1][0])
        if n_unmerged > max(_MAX_BUFFERED_KEYS, len(buffer[0][0])):
            buffer, n_unmerged = [merge_buffer()], 0
    return merge_buffer()


def _materialize_counts(messages: DataFrame, space: KeySpace, passes: int) -> DataFrame:
    """Aggregate and materialize the messages, splitting the shards across passes to bound scratch space."""
    pass_dfs = (
        messages.filter(col("shard") % passes == pass_index)
        for pass_index in range(passes)
    )
    sorted_dfs = (
        df.repartition("shard").sortWithinPartitions("shard", "kind") for df in pass_dfs
    )
    return reduce(
        DataFrame.union,
        (
            materialize(
                df.mapInArrow(partial(_aggregate_shard_counts, space), _COUNTS_SCHEMA)
            )
            for df in sorted_dfs
        ),
    )


def _aggregate_shard_counts(
    space: KeySpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard, combining its n-grams with the statistics from the next higher order."""
    for shard, messages in iter_sorted_groups(batches, "shard"):
        messages_by_kind = iter_sorted_groups(messages, "kind")
        contexts, suffixes, counts = _aggregate_ngrams(next(messages_by_kind)[1], space)
        keys = space.of_ngrams(contexts, suffixes)
        sums = {
            "counts": counts,
            "totals": np.zeros_like(counts),
            "masses": np.zeros_like(counts),
        }
        for batch in (batch for _, group in messages_by_kind for batch in group):
            positions = fast_searchsorted(
                keys, decode_fixed_width(batch["keys"], space.width)
            )
            for name in (name for name in sums if not batch[name].null_count):
                np.add.at(
                    sums[name], positions, decode_fixed_width(batch[name], space.width)
                )
        stats = {
            "n_by_count": [np.bincount(np.minimum(counts, 5), minlength=6)],
            "total": [counts.sum()],
        }
        columns = _pack_columns(contexts, suffixes, *sums.values())
        yield pa.record_batch({"shard": [shard], **stats, "columns": columns})


def _encode_model_entries(
    space: KeySpace, summary: _CountSummary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_single_rows(batches):
        contexts, suffixes, counts, totals, masses = _unpack_columns(row)
        deltas = np.diff(
            space.of_ngrams(contexts, suffixes) % 256**FINGERPRINT_BYTES, prepend=0
        )
        values = np.array(
            [
                counts - summary.taken(counts) / _FIXED_POINT_SCALE,
                totals,
                masses / _FIXED_POINT_SCALE,
            ],
            "<f4",
        )
        yield pa.record_batch(
            {
                "shard": row["shard"],
                "columns": _pack_columns(deltas, *values.view("<u4")),
            }
        )


def _decode_model_entries(
    rows: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted fingerprints and a row of values for each, ending with a zero-valued sentinel."""
    keys = [np.array([256**FINGERPRINT_BYTES])]
    values = [np.zeros((1, 3), "<u4")]
    for deltas, *columns in map(_unpack_columns, iter_single_rows(rows)):
        keys.append(deltas.cumsum(out=deltas))
        values.append(np.stack(columns, 1, dtype="<u4", casting="unsafe"))
    keys = np.concatenate(keys)
    values = np.concatenate(values)
    order = keys.argsort(kind="stable")
    return keys[order], values.take(order, axis=0).view("<f4")


def compute_log_losses(
    docs: DataFrame,
    model: LanguageModel,
    passes: int = PASSES,
    lane_words: int = LANE_WORDS,
) -> DataFrame:
    """Return ``(doc_id, n_words, cost)`` for each row with an id; ``cost`` is the negative log-likelihood.

    Each text slice looks up its distinct n-grams in the shards that own their keys, and interpolates the
    returned counts. Slices are split across several ``passes``, so only part of that join needs scratch
    space at a time. A shard that would serve more than ``lane_words`` words is replicated into several
    lanes (salted), so that a small model can serve a large corpus. Neither setting affects the result.
    """
    estimator, loss_dfs = model.estimator, []
    with scratch_scope(docs.sparkSession) as scope, shuffles_removed(docs.sparkSession):
        slices = build_word_slices(select_texts_with_id(docs))
        n_words = count_words(slices)
        passes = min(passes, n_words // lane_words + 1)
        n_replicas = n_words // (passes * estimator.space.n_shards * lane_words) + 1
        replicated_shards = model.shards.withColumn(
            "lane", explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        for pass_index in range(passes):
            pass_slices = slices.filter(col("turn") % passes == pass_index)
            requests = pass_slices.mapInArrow(
                partial(_emit_lookup_requests, estimator),
                "shard bigint, slice bigint, keys binary",
            )
            requests = requests.withColumn("lane", hash_bucket(n_replicas, "slice"))
            lookup_input = _union_and_sort_by_keys(
                replicated_shards, requests, "shard", "lane"
            )
            responses = lookup_input.mapInArrow(
                _serve_lookup_requests, "slice bigint, shard bigint, values binary"
            )
            scoring_input = _union_and_sort_by_keys(pass_slices, responses, "slice")
            losses = scoring_input.mapInArrow(
                partial(_score_slices, estimator),
                "doc_id bigint, n_words bigint, cost double",
            )
            loss_dfs.append(scope.keep(materialize(losses)))
    return reduce(DataFrame.union, loss_dfs)


def compute_perplexities(losses: DataFrame) -> DataFrame:
    """Aggregate ``compute_log_losses`` into ``(doc_id, n_words, perplexity)`` per id; null if there are no words."""
    perplexity = exp(try_divide(F.sum("cost"), F.sum("n_words")))
    return losses.groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), perplexity.alias("perplexity")
    )


def _union_and_sort_by_keys(
    leading: DataFrame, following: DataFrame, *keys: str
) -> DataFrame:
    """Union and partition by ``keys``; within each key, sort ``leading`` rows first, then the rest by shard."""
    combined = leading.withColumn("follows", lit(0)).unionByName(
        following.withColumn("follows", lit(1)), True
    )
    return combined.repartition(*keys).sortWithinPartitions(*keys, "follows", "shard")


def _emit_lookup_requests(
    estimator: Estimator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_single_rows(batches):
        keys = np.sort(estimator.keys(WordSlice.of_row(row)), axis=None)
        keys = keys[run_offsets(keys)[:-1]]
        shards, offsets = estimator.space.shards(keys)
        slice_ids = pa.repeat(row["slice"][0], len(shards))
        yield pa.record_batch(
            {
                "shard": shards,
                "slice": slice_ids,
                "keys": encode_fixed_width(keys, offsets, FINGERPRINT_BYTES),
            }
        )


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Look up each requested key's discounted count, total and mass; unknown keys get zeros."""
    lanes = (
        lane
        for _, shard in iter_sorted_groups(batches, "shard")
        for _, lane in iter_sorted_groups(shard, "lane")
    )
    for lane in lanes:
        keys, values = _decode_model_entries([])
        for is_request, rows in iter_sorted_groups(lane, "follows"):
            if not is_request:
                keys, values = _decode_model_entries(rows)
                continue
            for batch in rows:
                requested_keys = decode_fixed_width(batch["keys"], FINGERPRINT_BYTES)
                positions = fast_searchsorted(keys, requested_keys)
                results = values.take(
                    np.where(keys[positions] == requested_keys, positions, -1), axis=0
                )
                payload = to_binary_array(
                    results.ravel(),
                    get_bytes_and_offsets(batch["keys"])[1] // FINGERPRINT_BYTES * 3,
                )
                yield pa.record_batch(
                    {
                        "slice": batch["slice"],
                        "shard": batch["shard"],
                        "values": payload,
                    }
                )


def _decode_values(rows: pa.RecordBatch) -> np.ndarray:
    return get_bytes_and_offsets(rows["values"])[0].view("<f4").reshape(-1, 3)


def _score_slices(
    estimator: Estimator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute log losses, interpolating from unigrams upwards. Responses sorted by shard are in key order."""
    for _, rows in iter_sorted_groups(batches, "slice"):
        rows = list(rows)
        words, values = WordSlice.of_row(rows[0]), np.concatenate(
            list(map(_decode_values, rows))
        )
        rows.clear()
        values_by_order = (
            values.take(ranks, axis=0).T
            for ranks in _dense_ranks(estimator.keys(words))
        )
        discounted, totals, masses = next(values_by_order)
        probs = (
            discounted[1:] * np.float64(estimator.word_share) + estimator.uniform_chance
        )
        for discounted, *context_stats in values_by_order:
            np.divide(
                discounted[1:] + masses[:-1] * probs,
                totals[:-1],
                out=probs,
                where=totals[:-1] > 0,
            )
            totals, masses = context_stats
        probs = np.concatenate([[1], probs])
        probs[words.starts] = 1
        losses = np.add.reduceat(-np.log(probs), words.starts)
        yield pa.record_batch(
            {"doc_id": words.doc_ids, "n_words": np.diff(words.offsets), "cost": losses}
        )


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = fast_argsort(keys.ravel())
    ranks = np.empty(keys.size, np.int32)
    sorted_keys = keys.ravel()[order]
    ranks[order[0]], ranks[order[1:]] = 0, np.cumsum(
        sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32
    )
    return ranks.reshape(keys.shape)
