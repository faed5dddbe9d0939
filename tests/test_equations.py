"""Test segmented sums of normal-equation terms against a per-pair reference implementation."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from reelmill.operators.equations import (
    pack_ratings,
    iter_pair_batches,
    sum_terms_by_segment,
)


@pytest.mark.parametrize("rank", [1, 10])
def test_variable_length_segment_sums_exclude_padding(rank):
    rng = np.random.default_rng(0)
    lengths = np.array([*range(1, 70), 9, 1, 5000, 129])
    vectors = rng.random((50, rank), np.float32)
    indices = rng.integers(50, size=lengths.sum())
    counts = rng.integers(1, 4, size=len(indices))
    rating_sums = rng.random(len(indices))
    terms = [
        [
            count,
            *(total * vector),
            *(count * np.outer(vector, vector))[np.triu_indices(rank)],
        ]
        for count, total, vector in zip(
            counts, rating_sums, vectors[indices].astype(np.float64)
        )
    ]
    expected = [
        segment.sum(axis=0)
        for segment in np.split(np.array(terms), np.cumsum(lengths)[:-1])
    ]
    np.testing.assert_allclose(
        sum_terms_by_segment(vectors, lengths, indices, counts, rating_sums).T,
        expected,
        rtol=1e-12,
    )


def test_packed_ratings_round_trip_without_array_columns(spark):
    ratings_by_id = {1: [(-7, 1, 0.5), (1 << 40, 3, 12.5)], 2: [(5, 1 << 33, 4.0)]}
    schema = "id bigint, rated array<struct<partner bigint, n bigint, stars double>>"
    packed = pack_ratings(spark.createDataFrame(list(ratings_by_id.items()), schema))
    assert {dtype for _, dtype in packed.dtypes} == {"bigint", "binary"}
    batches = packed.toArrow().sort_by("id").combine_chunks().to_batches()
    (pairs,) = iter_pair_batches(batches, np.array([-7, 5, 1 << 40]))
    assert [array.tolist() for array in pairs[1:]] == [
        [2, 1],
        [0, 2, 1],
        [1, 3, 1 << 33],
        [0.5, 12.5, 4.0],
    ]


def test_vectors_are_gathered_in_chunks_to_limit_peak_memory():
    lengths = np.full(2000, 100)
    indices = np.arange(200_000) % 50
    vectors = np.ones((50, 10))
    ones = np.ones(len(indices))
    tracemalloc.start()
    try:
        sums = sum_terms_by_segment(vectors, lengths, indices, ones, ones)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (sums == 100).all() and peak_bytes < vectors[indices].nbytes / 4
