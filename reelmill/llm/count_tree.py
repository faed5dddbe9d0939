"""R-tree joins over count vectors to generate candidate pairs for set similarity search.

A set's count vector holds the number of its elements hashed into each group. Two sets share at most the
smaller count in each group, so the sum of element-wise minima is an upper bound on their overlap. The same
holds for the upper corners of two bounding boxes (Zhang et al., "An Efficient Framework for Exact Set
Similarity Search Using Tree Structure Indexes", 2017).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelmill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    offsets_to_run_ids,
    slices_by_size,
)

FANOUT = 8
_PAIRS_PER_BATCH = 1 << 15
_COUNTS_PER_BATCH = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


def meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Check whether Jaccard similarity is at least ``threshold_pct`` percent; ``total_size`` is ``|A| + |B|``."""
    return 100 * overlap >= threshold_pct * (total_size - overlap)


def _positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each ``n`` in ``lengths``."""
    return concat_ranges(np.zeros_like(lengths), lengths)


class _TreeLevel(NamedTuple):
    """Bounding boxes at one tree level: upper corners, minimum and maximum set sizes, and child offsets."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    children: np.ndarray | None

    def may_hold_similar(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        overlap = np.minimum(self.corners[left], self.corners[right]).sum(
            axis=1, dtype=np.int64
        )
        overlap = np.minimum(
            overlap, np.minimum(self.largest[left], self.largest[right])
        )
        return meets_jaccard_threshold(
            overlap, self.smallest[left] + self.smallest[right], threshold_pct
        )


class CountForest:
    """One packed R-tree per contiguous run of points, stored level by level in shared arrays."""

    def __init__(self, points: np.ndarray, tree_offsets: np.ndarray) -> None:
        sizes = points.sum(axis=1, dtype=np.int64)
        self._rows = np.lexsort((points[:, 0], sizes, offsets_to_run_ids(tree_offsets)))
        points = points[self._rows].astype(np.min_scalar_type(points.max(initial=0)))
        self._levels = [_TreeLevel(points, sizes[self._rows], sizes[self._rows], None)]
        while (n_boxes := np.diff(tree_offsets)).max(initial=0) > 1:
            n_parents = -(-n_boxes // FANOUT)
            child_level = self._levels[-1]
            starts = np.repeat(
                tree_offsets[:-1], n_parents
            ) + FANOUT * _positions_within_runs(n_parents)
            self._levels.append(
                _TreeLevel(
                    np.maximum.reduceat(child_level.corners, starts),
                    np.minimum.reduceat(child_level.smallest, starts),
                    np.maximum.reduceat(child_level.largest, starts),
                    np.append(starts, tree_offsets[-1]),
                )
            )
            tree_offsets = lengths_to_offsets(n_parents)

    def surviving_pairs(
        self,
        left_trees: np.ndarray,
        right_trees: np.ndarray,
        threshold_pct: int,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.not_equal,
    ) -> Iterator[Pairs]:
        """Yield batches of point pairs that the overlap bound cannot prune, emitting each pair once.

        ``left_trees[i]`` is joined with ``right_trees[i]``, which may be a self-join. ``pair_filter``
        selects which point pairs to keep before their bound is computed.
        """

        def descend(
            height: int, left: np.ndarray, right: np.ndarray
        ) -> Iterator[Pairs]:
            level = self._levels[height]
            if height == 0:
                mask = pair_filter(self._rows[left], self._rows[right])
                left, right = left[mask], right[mask]
            is_candidate = level.may_hold_similar(left, right, threshold_pct)
            left = left[is_candidate]
            right = right[is_candidate]
            if height == 0:
                yield self._rows[left], self._rows[right]
                return
            n_children = np.diff(level.children)
            n_pairs = n_children[left] * n_children[right]
            for batch in slices_by_size(n_pairs, _PAIRS_PER_BATCH):
                left_box = np.repeat(left[batch], n_pairs[batch])
                right_box = np.repeat(right[batch], n_pairs[batch])
                left_pos, right_pos = np.divmod(
                    _positions_within_runs(n_pairs[batch]), n_children[right_box]
                )
                left_child = level.children[left_box] + left_pos
                right_child = level.children[right_box] + right_pos
                dedup_mask = (left_box != right_box) | (left_child <= right_child)
                yield from descend(
                    height - 1, left_child[dedup_mask], right_child[dedup_mask]
                )

        return descend(len(self._levels) - 1, left_trees, right_trees)


class FineCountVectors:
    """Higher-resolution count vectors for large sets, which a small number of groups cannot distinguish.

    Each length is ``n_groups`` times a power of two, so a longer vector can be folded to match a shorter one.
    """

    def __init__(self, vectors: pa.Array, n_groups: int) -> None:
        counts, offsets = get_bytes_and_offsets(vectors)
        self._layers = counts.reshape(-1, n_groups)
        self._firsts = offsets[:-1] // n_groups
        self._depths = np.diff(offsets) // n_groups

    def _folded(self, rows: np.ndarray, depth: int) -> np.ndarray:
        layers = self._layers[concat_ranges(self._firsts[rows], self._depths[rows])]
        starts = lengths_to_offsets(self._depths[rows] // depth)[:-1]
        return np.add.reduceat(
            layers.reshape(len(layers) // depth, -1), starts, dtype=np.int32
        )

    def surviving(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> Pairs:
        """Return the pairs that the overlap bound cannot prune, including those where either set has no vector."""
        depths = np.minimum(self._depths[left], self._depths[right])
        mask = np.ones(len(left), bool)
        for depth in np.unique(depths[depths > 0]):
            idx = np.flatnonzero(depths == depth)
            for batch in slices_by_size(
                depths[idx] * self._layers.shape[1], _COUNTS_PER_BATCH
            ):
                left_vecs, right_vecs = (
                    self._folded(rows[idx[batch]], depth) for rows in (left, right)
                )
                overlap = np.minimum(left_vecs, right_vecs).sum(axis=1)
                mask[idx[batch]] = meets_jaccard_threshold(
                    overlap, (left_vecs + right_vecs).sum(axis=1), threshold_pct
                )
        return left[mask], right[mask]
