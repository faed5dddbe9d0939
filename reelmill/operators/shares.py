"""Per-movie normal equations, built from ratings partitioned by user. Users and movies may also be swapped.

Each task emits one partial sum for every movie its users have rated. It holds either the summed ``terms``
or, when smaller, the raw ``raters``: each one's rating count, rating sum and factor vector. A popular movie
therefore costs one sum per task, and the long tail of rarely rated movies costs no more than its ratings.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import least, lit

from reelmill.functions.numbers import hash_bucket
from reelmill.operators.equations import (
    PairBatch,
    to_list_array,
    to_matrix,
    count_equation_terms,
    solve_terms_batch,
    sum_terms_by_segment,
)
from reelmill.operators.least_squares import solution_schema

PARTIAL_SUMS_SCHEMA = (
    "id bigint, squares double, terms array<double>, raters array<double>"
)


def estimate_max_partial_sum_bytes(
    n_ratings: Column, n_tasks: int, rank: int
) -> Column:
    """Return an upper bound on the payload size of all of a movie's partial sums, in bytes."""
    return 8 * least(n_ratings * (2 + rank), lit(n_tasks * count_equation_terms(rank)))


def compute_partial_sums(
    batches: Iterable[tuple[PairBatch, np.ndarray]], ids: np.ndarray, rank: int
) -> pa.Table:
    """Compute ``PARTIAL_SUMS_SCHEMA`` rows for the opposite side's ``ids`` from pair batches and their factors."""
    sums = np.zeros((len(ids), count_equation_terms(rank)))
    n_raters = np.zeros(len(ids), np.int64)
    max_raw_raters = count_equation_terms(rank) // (2 + rank)
    index_chunks = [np.empty(0, np.int64)]
    rater_chunks = [np.empty((0, 2 + rank))]
    for pairs, vectors in batches:
        src_idx = np.repeat(np.arange(len(vectors)), pairs.n_pairs)
        np.add.at(n_raters, pairs.places, 1)
        is_rare = n_raters[pairs.places] <= max_raw_raters
        rare = np.flatnonzero(is_rare)
        common = np.flatnonzero(~is_rare)
        index_chunks.append(pairs.places[rare])
        rater_chunks.append(
            np.column_stack([pairs.n[rare], pairs.stars[rare], vectors[src_idx[rare]]])
        )
        _accumulate_pair_terms(
            sums,
            pairs.places[common],
            vectors,
            src_idx[common],
            pairs.n[common],
            pairs.stars[common],
        )

    dst_idx = np.concatenate(index_chunks)
    raters = np.concatenate(rater_chunks)
    is_summed = n_raters > max_raw_raters
    exceeds_threshold = is_summed[dst_idx]
    _accumulate_rater_terms(sums, dst_idx[exceeds_threshold], raters[exceeds_threshold])
    raw_raters = raters[~exceeds_threshold][np.argsort(dst_idx[~exceeds_threshold])]
    has_ratings = n_raters > 0
    return pa.table(
        {
            "id": ids[has_ratings],
            "squares": np.zeros(has_ratings.sum()),
            "terms": _split_into_lists(sums[is_summed], is_summed[has_ratings]),
            "raters": _split_into_lists(
                raw_raters, np.where(is_summed, 0, n_raters)[has_ratings]
            ),
        }
    )


def merge_partial_sums(partial_sums: pa.Table, rank: int) -> pa.RecordBatch:
    """Merge partial sums into total ``squares`` and ``terms`` per ``id``, sorted by ascending ``id``."""
    ids, dst_idx = np.unique(partial_sums["id"].to_numpy(), return_inverse=True)
    terms_lengths, raters_lengths = (
        pc.list_value_length(partial_sums[name]).to_numpy()
        for name in ("terms", "raters")
    )
    sums = np.zeros((len(ids), count_equation_terms(rank)))
    summed_idx = dst_idx[terms_lengths > 0]
    for total, term in zip(
        sums.T, to_matrix(partial_sums["terms"], count_equation_terms(rank)).T
    ):
        total += np.bincount(summed_idx, term, len(ids))
    _accumulate_rater_terms(
        sums,
        np.repeat(dst_idx, raters_lengths // (2 + rank)),
        to_matrix(partial_sums["raters"], 2 + rank),
    )
    squares = np.bincount(dst_idx, partial_sums["squares"].to_numpy(), len(ids))
    return pa.record_batch(
        {"id": ids, "squares": squares, "terms": to_list_array(sums)}
    )


def solve_partial_sums(
    partial_sums: DataFrame, n_groups: int, rank: int, regularisation: float
) -> DataFrame:
    """Return a ``solution_schema`` row per ``id``. Ids are hashed into groups that are solved independently."""

    def solve_group(group: pa.Table) -> pa.Table:
        return pa.table(
            solve_terms_batch(merge_partial_sums(group, rank), rank, regularisation)
        )

    grouped = partial_sums.withColumn("group", hash_bucket(n_groups, "id")).groupBy(
        "group"
    )
    return grouped.applyInArrow(solve_group, solution_schema("id"))


def _accumulate_rater_terms(
    sums: np.ndarray, dst_idx: np.ndarray, raters: np.ndarray
) -> None:
    _accumulate_pair_terms(
        sums, dst_idx, raters[:, 2:], np.arange(len(raters)), raters[:, 0], raters[:, 1]
    )


def _accumulate_pair_terms(
    sums: np.ndarray,
    dst_idx: np.ndarray,
    vectors: np.ndarray,
    src_idx: np.ndarray,
    *weights: np.ndarray,
) -> None:
    """Add each pair's terms to its ``dst_idx`` row of ``sums``. ``weights`` are the rating counts and sums."""
    order = np.argsort(dst_idx)
    starts = np.flatnonzero(np.diff(dst_idx[order], prepend=-1))
    lengths = np.diff(starts, append=len(order))
    sums[dst_idx[order[starts]]] += sum_terms_by_segment(
        vectors, lengths, src_idx[order], *(w[order] for w in weights)
    ).T


def _split_into_lists(matrix: np.ndarray, row_counts: np.ndarray) -> pa.Array:
    """Split the matrix into an Arrow list array; list ``i`` holds the next ``row_counts[i]`` rows, flattened."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(row_counts)) * matrix.shape[1], matrix.ravel()
    )
