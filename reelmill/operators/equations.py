"""Accumulate normal equations within a task, for users or movies whose ratings are grouped into a row.

A row's ``rated`` column lists ``(partner, n, stars)``: an id from the opposite side, and the count and sum
of that pair's ratings. It is stored in the binary format of ``pack_ratings``. Equations are passed as
flattened ``terms``, with one matrix column per user or movie.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from reelmill.operators.least_squares import compute_solution_columns, solve_equations

_MAX_PAIRS_PER_BATCH = 1 << 17
_PAIRS_PER_CACHE_BLOCK = 1 << 12
_PACKED_DTYPES = {"partners": "<i8", "n": "<i8", "stars": "<f8"}


class PairBatch(NamedTuple):
    """A batch of rows with their pair counts, and each pair's partner index, rating count and rating sum."""

    rows: pa.RecordBatch
    n_pairs: np.ndarray
    places: np.ndarray
    n: np.ndarray
    stars: np.ndarray


def count_equation_terms(rank: int) -> int:
    """Return the number of terms in one vector's flattened normal equations."""
    return 1 + rank + rank * (rank + 1) // 2


def pack_ratings(df: DataFrame) -> DataFrame:
    """Replace ``rated`` with one packed binary column per field.

    Spark serializes arrays element by element, which costs more than the arithmetic in every iteration.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = (
                np.cumsum(
                    pc.list_value_length(batch["rated"]).to_numpy(), dtype=np.int64
                )
                * 8
            )
            offsets = pa.array(np.append(0, end_offsets), pa.int32())
            output = batch.drop_columns("rated")
            for (name, dtype), values in zip(
                _PACKED_DTYPES.items(), batch["rated"].flatten().flatten()
            ):
                buffers = [
                    None,
                    offsets.buffers()[1],
                    pa.py_buffer(values.to_numpy().astype(dtype)),
                ]
                output = output.append_column(
                    name, pa.Array.from_buffers(pa.binary(), len(batch), buffers)
                )
            yield output

    packed_fields = (f"{name} binary" for name in _PACKED_DTYPES)
    return df.mapInArrow(
        pack_batches, ", ".join([df.drop("rated").schema.toDDL(), *packed_fields])
    )


def get_partner_ids(rows: pa.Table) -> np.ndarray:
    """Return the distinct partner ids of packed rows, in ascending order."""
    return np.sort(pc.unique(_unpack_column(rows, "partners")).to_numpy())


def _unpack_column(rows: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(
        b"".join(rows[name].to_numpy(zero_copy_only=False)), _PACKED_DTYPES[name]
    )


def sum_terms_by_segment(
    vectors: np.ndarray,
    lengths: np.ndarray,
    partner_indices: np.ndarray,
    counts: np.ndarray,
    rating_sums: np.ndarray,
) -> np.ndarray:
    """Sum the terms of each segment of consecutive pairs: count, right-hand side and upper Gram triangle.

    Segments of similar length are padded with zero-weight pairs and summed by batched matrix multiplication.
    """
    rank = vectors.shape[1]
    starts = np.cumsum(lengths) - lengths
    triu_rows, triu_cols = np.triu_indices(rank)
    sums = np.empty((len(lengths), count_equation_terms(rank)))
    sums[:, 0] = np.add.reduceat(counts, starts)
    # Round up to three significant bits, which gives few distinct widths and less than 25% padding.
    alignment = 1 << np.maximum(np.frexp(lengths)[1] - 3, 0)
    widths = -(-lengths // alignment) * alignment
    vectors = vectors.astype(np.float64, copy=False)
    counts = counts.astype(np.float64)
    for width in np.unique(widths):
        segments, block_size = np.flatnonzero(widths == width), max(
            _PAIRS_PER_CACHE_BLOCK // width, 1
        )
        for block in (
            segments[offset : offset + block_size]
            for offset in range(0, len(segments), block_size)
        ):
            mask = np.arange(width) < lengths[block, None]
            pair_indices = starts[block, None] + np.arange(width) * mask
            partner_vectors = vectors.take(partner_indices.take(pair_indices), axis=0)
            weighted = np.einsum(
                "rpi,rp->rpi", partner_vectors, counts.take(pair_indices) * mask
            )
            sums[block, 1 : 1 + rank] = (
                (rating_sums.take(pair_indices) * mask)[:, None, :] @ partner_vectors
            )[:, 0]
            sums[block, 1 + rank :] = (weighted.transpose(0, 2, 1) @ partner_vectors)[
                :, triu_rows, triu_cols
            ]
    return sums.T


def iter_pair_batches(
    batches: Iterable[pa.RecordBatch], partner_ids: np.ndarray
) -> Iterator[PairBatch]:
    """Yield the pairs of packed rows in batches of bounded size. ``partner_ids`` must be sorted."""
    for batch in batches:
        lengths = pc.binary_length(batch["partners"]).to_numpy() // 8
        split_points = np.flatnonzero(
            np.diff(np.cumsum(lengths) // _MAX_PAIRS_PER_BATCH, prepend=-1)
        )
        for start, stop in zip(split_points, [*split_points[1:], len(batch)]):
            rows = batch[start:stop]
            partners, counts, rating_sums = (
                _unpack_column(rows, name) for name in _PACKED_DTYPES
            )
            yield PairBatch(
                rows,
                lengths[start:stop],
                np.searchsorted(partner_ids, partners),
                counts,
                rating_sums,
            )


def build_normal_equations(
    batches: Iterable[pa.RecordBatch], partner_ids: np.ndarray, vectors: np.ndarray
) -> Iterator[tuple[PairBatch, np.ndarray]]:
    """Yield each batch from ``iter_pair_batches`` with the normal equations of its rows."""
    vectors = vectors.astype(np.float64)
    for pairs in iter_pair_batches(batches, partner_ids):
        yield pairs, sum_terms_by_segment(
            vectors, pairs.n_pairs, pairs.places, pairs.n, pairs.stars
        )


def solve_rows(
    batches: Iterable[pa.RecordBatch],
    partner_ids: np.ndarray,
    vectors: np.ndarray,
    regularisation: float,
) -> Iterator[tuple[PairBatch, np.ndarray]]:
    """Yield each batch from ``iter_pair_batches`` with the least-squares solutions of its rows."""
    for pairs, sums in build_normal_equations(batches, partner_ids, vectors):
        yield pairs, solve_summed_terms(sums, vectors.shape[1], regularisation)


def sum_terms(rank: int) -> Column:
    """Return an aggregate expression for the element-wise sum of ``terms``."""
    return expr(
        f"array({', '.join(f'sum(terms[{i}])' for i in range(count_equation_terms(rank)))})"
    ).alias("terms")


def solve_summed_terms(
    sums: np.ndarray, rank: int, regularisation: float
) -> np.ndarray:
    """Solve the summed normal equations and return the vectors in their storage precision, float32."""
    solutions, _ = solve_equations(
        sums[1 + rank :].T, sums[1 : 1 + rank].T, regularisation * sums[0]
    )
    return solutions.astype(np.float32)


def solve_terms_batch(
    batch: pa.RecordBatch, rank: int, regularisation: float
) -> pa.RecordBatch:
    """Solve rows of ``id``, ``terms`` and ``squares`` (sum of squared ratings) into solution columns."""
    terms = to_matrix(batch["terms"], count_equation_terms(rank))
    sum_squares = batch["squares"].to_numpy()
    n_ratings = terms[:, 0].astype(np.int64)
    rhs = terms[:, 1 : 1 + rank]
    gram_upper = terms[:, 1 + rank :]
    solution_columns = compute_solution_columns(
        n_ratings, sum_squares, gram_upper, rhs, regularisation
    )
    return pa.record_batch({"id": batch["id"], **solution_columns})


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(-1, width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
