"""A small convolutional network over hashed word embeddings, implemented in NumPy.

Follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): convolutions with several
kernel widths, max-over-time pooling and a logistic output layer. A word's embedding is the sum of the
vectors for its own hash and its prefix hashes, so the model generalizes to unseen forms of a known stem.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.llm.arrays import (
    find,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_run_ids,
    split_words,
)

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
EMBEDDING_DIM = 8
STEM_LENGTHS = (4, 5, 6)
HASH_BUCKETS = 1 << 32

_MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
_N_FILTERS = len(KERNEL_WIDTHS) * FILTERS_PER_WIDTH
# Filter f covers the first KERNEL_WIDTHS[f // FILTERS_PER_WIDTH] words of a window.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH)[:, None] < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
)[:, None, :].astype(np.float32)
_WINDOWS_AT_ONCE = 1 << 15
_BATCH_TEXTS = 32
_EPOCHS, _LEAST_STEPS = 4, 400
_RATE, _EMBEDDING_RATE = 0.02, 0.02
_PRIOR_TEXTS = 8


class HashedTexts(NamedTuple):
    """Dictionary-encoded texts with hashed word features.

    ``buckets`` holds the hash buckets of each distinct word, ``index`` maps each word occurrence to a row
    of ``buckets``, and ``offsets`` marks the text boundaries in ``index``.
    """

    buckets: np.ndarray
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTexts:
        """Split texts on whitespace and hash the words, ignoring case and surrounding punctuation."""
        words = split_words(texts)
        vocab = pc.utf8_trim(
            pc.utf8_lower(words.distinct), string.punctuation
        ).dictionary_encode()
        forms = [
            vocab.dictionary,
            *(pc.utf8_slice_codeunits(vocab.dictionary, 0, n) for n in STEM_LENGTHS),
        ]
        hashes = np.stack(
            [hash_strings(form) + np.uint64(salt) for salt, form in enumerate(forms)],
            axis=1,
        )
        buckets = (hashes % np.uint64(HASH_BUCKETS)).astype(np.uint32)
        return cls(buckets, vocab.indices.to_numpy()[words.index], words.offsets)

    @classmethod
    def joined(cls, parts: Iterable[HashedTexts]) -> HashedTexts:
        """Concatenate separately hashed parts. Hashing in parts greatly reduces peak memory."""
        buckets, indexes, offsets = zip(cls.of(pa.array([], pa.string())), *parts)
        starts = lengths_to_offsets(list(map(len, buckets))).tolist()
        index = np.concatenate([start + index for start, index in zip(starts, indexes)])
        return cls(
            np.concatenate(buckets),
            index,
            lengths_to_offsets(np.concatenate(list(map(np.diff, offsets)))),
        )


class TextCnn(NamedTuple):
    """Model weights, with an embedding for every bucket seen in at least two training texts (no size cap).

    A bucket seen in only one text could only be overfit, so all other buckets map to row 0, the zero vector.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return each word's row indices in ``embeddings``, followed by an all-zero padding entry."""
        found, positions = find(self.buckets, buckets.ravel())
        rows = np.zeros(buckets.size + buckets.shape[1], np.int32)
        rows[: buckets.size][found] = positions + 1
        return rows.reshape(-1, buckets.shape[1])

    def scores(self, texts: HashedTexts) -> np.ndarray:
        """Return the probability of label 1 for each text. Long texts are not truncated."""
        vectors = self.embeddings[self.rows_of(texts.buckets)].sum(axis=1)
        words, offsets = _pad_texts(texts.index, texts.offsets, len(vectors) - 1)
        text_ids = offsets_to_run_ids(offsets)
        pooled = np.zeros((_N_FILTERS, len(offsets) - 1), np.float32)
        for start in range(0, len(text_ids), _WINDOWS_AT_ONCE):
            batch_ids = text_ids[start : start + _WINDOWS_AT_ONCE]
            responses = self.responses(
                vectors[words[start : start + len(batch_ids) + _MAX_KERNEL_WIDTH - 1]]
            )
            starts = np.maximum(offsets[batch_ids[0] : batch_ids[-1] + 1] - start, 0)
            running_max = pooled[:, batch_ids[0] : batch_ids[-1] + 1]
            np.maximum(
                running_max,
                np.maximum.reduceat(responses, starts, axis=1),
                out=running_max,
            )
        return self.chances(pooled)

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Convolve the filters over the word vectors, returning one response per filter and window."""
        n_windows = len(vectors) - _MAX_KERNEL_WIDTH + 1
        responses = sum(
            self.filters[tap].T @ vectors[tap : tap + n_windows].T
            for tap in range(_MAX_KERNEL_WIDTH)
        )
        return responses + self.filter_bias[:, None]

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the logistic output layer to the max-pooled features."""
        return 0.5 + 0.5 * np.tanh(
            (self.output.astype(np.float64) @ pooled + self.output_bias) / 2
        )


def _pad_texts(
    index: np.ndarray, offsets: np.ndarray, pad_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text so no window spans two texts. Return the word indices and per-text window offsets."""
    words = np.insert(index, np.repeat(offsets, _MAX_KERNEL_WIDTH - 1), pad_index)
    return words, offsets + (_MAX_KERNEL_WIDTH - 1) * np.arange(len(offsets))


def train(texts: HashedTexts, labels: np.ndarray, seed: int = 0) -> TextCnn:
    """Train on 0/1 labels with Adam and logistic loss. Single-class input yields a constant score."""
    rng = np.random.default_rng(seed)
    network = _initialize_network(texts, labels, rng)
    if len(set(labels.tolist())) < 2:
        return network._replace(output=0 * network.output)
    rows = network.rows_of(texts.buckets)
    dense_weights = (
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
    )
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in dense_weights
    ]
    n_steps = max(_LEAST_STEPS, _EPOCHS * len(labels) // _BATCH_TEXTS)
    for step in range(1, n_steps + 1):
        batch = rng.choice(len(labels), min(_BATCH_TEXTS, len(labels)), replace=False)
        grads, embedding_rows, embedding_grads = compute_gradients(
            network, rows, texts, batch, labels[batch]
        )
        lr_scale = min(1.0, 2 * (1 - step / (n_steps + 1)))
        for weights, grad, (m, v) in zip(dense_weights, grads, moments):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            weights -= (
                lr_scale
                * _RATE
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            )
        # Use plain SGD for embeddings: Adam would update rare words enough to overfit a single text.
        np.subtract.at(
            network.embeddings,
            embedding_rows,
            lr_scale * _EMBEDDING_RATE * embedding_grads,
        )
        network.embeddings[0] = 0
    return network


def compute_gradients(
    network: TextCnn,
    rows: np.ndarray,
    texts: HashedTexts,
    batch: np.ndarray,
    labels: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute the gradients of the batch's summed loss.

    Returns the dense weight gradients, the affected embedding rows and their gradients. Max pooling
    backpropagates to one window per filter and text, so the backward pass visits only those windows.
    """
    lengths = texts.offsets[batch + 1] - texts.offsets[batch]
    index = texts.index[concat_ranges(texts.offsets[batch], lengths)]
    words, offsets = _pad_texts(index, lengths_to_offsets(lengths), len(rows) - 1)
    vectors = sum(network.embeddings.take(column, axis=0) for column in rows[words].T)
    responses = network.responses(vectors)
    max_indices = np.stack(
        [
            start + responses[:, start:stop].argmax(axis=1)
            for start, stop in zip(offsets, offsets[1:])
        ],
        1,
    )
    pooled = np.maximum(np.take_along_axis(responses, max_indices, axis=1), 0)

    errors = (network.chances(pooled) - labels).astype(np.float32)
    response_grads = np.outer(network.output, errors) * (pooled > 0)
    windows = max_indices + np.arange(_MAX_KERNEL_WIDTH)[:, None, None]
    filter_grads = (
        np.einsum("ft,sftd->sdf", response_grads, vectors[windows]) * _KERNEL_MASK
    )
    vector_grads = np.einsum("ft,sdf->sftd", response_grads, network.filters)
    grads = [
        filter_grads,
        response_grads.sum(axis=1),
        pooled @ errors,
        errors.sum(keepdims=True),
    ]
    return grads, rows[words[windows]], vector_grads[..., None, :]


def _initialize_network(
    texts: HashedTexts, labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize the weights, seeding embeddings with each bucket's smoothed log-count ratio for label 1.

    Max pooling only trains the highest-scoring window, so random initialization would rarely find the few
    informative words in a long text (Li et al., "Initializing Convolutional Filters with Semantic
    Features for Text Classification", 2017).
    """
    encoded = pa.array(texts.buckets.ravel()).dictionary_encode()
    buckets, ranks = np.unique(encoded.dictionary, return_inverse=True)
    bucket_ids = ranks[encoded.indices].reshape(texts.buckets.shape)
    doc_freq = np.zeros((2, len(buckets)))
    for label, start, stop in zip(labels, texts.offsets, texts.offsets[1:]):
        doc_freq[label, bucket_ids[texts.index[start:stop]]] += 1
    pos_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    log_ratio = np.log(
        (doc_freq[1] / pos_rate + _PRIOR_TEXTS)
        / (doc_freq[0] / (1 - pos_rate) + _PRIOR_TEXTS)
    )
    frequent_ids = np.flatnonzero(doc_freq.sum(axis=0) > 1)

    embeddings = rng.normal(0, 0.01, (len(frequent_ids) + 1, EMBEDDING_DIM))
    embeddings[0], embeddings[1:, 0] = (
        0,
        log_ratio[frequent_ids] / texts.buckets.shape[1],
    )
    filters = rng.normal(0, 0.1, (_MAX_KERNEL_WIDTH, EMBEDDING_DIM, _N_FILTERS))
    filters[0, 0] += 1
    weights = (
        embeddings,
        filters * _KERNEL_MASK,
        np.zeros(_N_FILTERS),
        np.full(_N_FILTERS, 0.1),
    )
    output_bias = np.log([pos_rate / (1 - pos_rate)])
    return TextCnn(
        buckets[frequent_ids],
        *(param.astype(np.float32) for param in (*weights, output_bias)),
    )
