"""Ball tree for batched branch-and-bound search over one shard of vectors.

Uses the bound from Ram and Gray, "Maximum Inner-Product Search using Cone Trees" (2012): the inner
product of a query q with any point in a ball is at most ``dot(q, centre) + radius * norm(q)``.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np

LEAF_SIZE = 128
# Widens the bounds by far more than their rounding error, so that no tie is pruned.
_BOUND_TOLERANCE = 1e-9
_DOUBLE_EXACT_LIMIT = 2.0**52


class BallNode:
    """Tree node bounding a subset of matrix rows, split into two children if it exceeds ``leaf_size``."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_size: int) -> None:
        node_points = points[rows]
        self.rows = rows
        self.centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - self.centre, axis=1)
        self.radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(self.centre)
        )
        self.halves: list[BallNode] = []
        if len(rows) > leaf_size:
            left_pivot = node_points[distances.argmax()]
            right_pivot = node_points[
                np.linalg.norm(node_points - left_pivot, axis=1).argmax()
            ]
            sorted_rows = rows[
                np.argsort(node_points @ (right_pivot - left_pivot), kind="stable")
            ]
            self.halves = [
                BallNode(points, child_rows, leaf_size)
                for child_rows in np.array_split(sorted_rows, 2)
            ]


class TopKCandidates:
    """Tracks each query's top ``k`` candidates and the score threshold for new candidates."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.to_reach = min_scores.copy()
        self.scores = np.full(
            (len(min_scores), k), sentinel_score(min_scores.dtype), min_scores.dtype
        )
        self.ids = np.zeros((len(min_scores), k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge the candidate ``ids`` into each query's top k. ``scores`` has one row per query."""
        meets_threshold = scores >= self.to_reach[query_indices, None]
        has_candidates = meets_threshold.any(axis=1)
        query_indices = query_indices[has_candidates]
        scores = np.where(
            meets_threshold[has_candidates],
            scores[has_candidates],
            sentinel_score(scores.dtype),
        )
        scores = np.hstack([self.scores[query_indices], scores])
        ids = np.hstack(
            [
                self.ids[query_indices],
                np.broadcast_to(ids, (len(query_indices), len(ids))),
            ]
        )
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[query_indices], self.ids[query_indices] = (
            np.take_along_axis(x, top_k, 1) for x in (scores, ids)
        )
        self.to_reach[query_indices] = np.maximum(
            self.to_reach[query_indices], self.scores[query_indices, -1]
        )


def sentinel_score(dtype: np.dtype) -> float | int:
    """Return the sentinel score that marks an empty candidate slot."""
    return -np.inf if dtype.kind == "f" else -np.iinfo(dtype).max


def overflow_score(dtype: np.dtype) -> float | int:
    """Return the magnitude to which scores are clamped when they overflow ``dtype``."""
    return float(np.finfo(dtype).max) if dtype.kind == "f" else np.iinfo(dtype).max - 1


class BallTree:
    """Exact maximum inner product search. Integer score thresholds require integer-valued vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(np.float64)
        self._root = BallNode(self._points, np.arange(len(ids)), leaf_size)
        self._lengths = np.linalg.norm(self._points, axis=1)
        self.n_scored = 0

    def _scores(
        self, queries: np.ndarray, rows: np.ndarray, dtype: np.dtype
    ) -> np.ndarray:
        """Compute inner products, one row per query. Use Python ints where doubles could round integer scores."""
        query_points = queries.astype(np.float64)
        limit = overflow_score(dtype)
        scores = query_points @ self._points[rows].T
        if dtype.kind == "f":
            return np.nan_to_num(scores, nan=limit)
        needs_exact = (
            np.linalg.norm(query_points, axis=1) * self._lengths[rows].max()
            >= _DOUBLE_EXACT_LIMIT
        )
        scores = np.where(needs_exact[:, None], 0, scores).astype(dtype)
        to_int = np.frompyfunc(int, 1, 1)
        if needs_exact.any():
            scores[needs_exact] = np.clip(
                to_int(queries[needs_exact]) @ to_int(self._vectors[rows]).T,
                -limit,
                limit,
            )
        return scores

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> TopKCandidates:
        """Return each query's top ``k`` matches at or above its minimum score, excluding its own id.

        Ties are broken by smallest id. Nodes are visited best-first by their highest upper bound, and a
        node is pruned for a query when its bound is below that query's current score threshold.
        """
        top_k = TopKCandidates(min_scores, k)
        query_points = queries.astype(np.float64)
        query_norms = np.linalg.norm(query_points, axis=1)
        heap, tiebreaker = [], count()

        def enqueue(node: BallNode, query_indices: np.ndarray) -> None:
            bounds = (
                query_points[query_indices] @ node.centre
                + query_norms[query_indices] * node.radius
            )
            bounds = np.maximum(
                np.nan_to_num(bounds, nan=np.inf),
                -float(overflow_score(min_scores.dtype)),
            )
            heapq.heappush(
                heap, (-bounds.max(), next(tiebreaker), node, query_indices, bounds)
            )

        enqueue(self._root, np.arange(len(queries)))
        while heap:
            _, _, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[bounds >= top_k.to_reach[query_indices]]
            if len(query_indices) and node.halves:
                for child in node.halves:
                    enqueue(child, query_indices)
            elif len(query_indices):
                scores = self._scores(
                    queries[query_indices], node.rows, min_scores.dtype
                )
                scores[query_ids[query_indices, None] == self._ids[node.rows]] = (
                    sentinel_score(min_scores.dtype)
                )
                top_k.offer(query_indices, self._ids[node.rows], scores)
                self.n_scored += scores.size
        return top_k
