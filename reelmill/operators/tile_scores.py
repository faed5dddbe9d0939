"""Per-task scoring of a ``matching`` tile: a matrix product followed by top-k selection per row.

Each task holds the tile's items in memory and streams the queries, so memory use does not grow with the
number of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCH_SCHEMA = "query_id bigint, place int, item_id bigint, score double"

_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "place": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
    }
)
_SCORES_PER_CACHE_BLOCK = 131_072
_EMPTY_IDS = np.empty(0, np.int64)


@dataclass(frozen=True)
class RankingSettings:
    """Top-k settings: the number of items, the score precision, and whether to skip self-matches."""

    k: int = 10
    decimals: int | None = None
    skip_self: bool = False

    def rounded(self, scores: np.ndarray) -> np.ndarray:
        """Round the scores for comparison if ``decimals`` is set."""
        return scores if self.decimals is None else np.round(scores, self.decimals)


@dataclass(frozen=True)
class _TileItems:
    """A tile's items sorted by id. The vectors at ``copies`` duplicate the earlier ones at ``originals``."""

    ids: np.ndarray
    vectors: np.ndarray
    copies: np.ndarray
    originals: np.ndarray


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def match_tiles(
    batches: Iterable[pa.RecordBatch], tile: Sequence[str], ranking: RankingSettings
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k matches for each tile. The input must be sorted by the ``tile`` columns."""
    for _, tile_batches in groupby(
        _split_batches_by_tile(batches, tile), key=itemgetter(0)
    ):
        yield from match_tile(map(itemgetter(1), tile_batches), ranking)


def match_tile(
    batches: Iterable[pa.RecordBatch], ranking: RankingSettings
) -> Iterator[pa.RecordBatch]:
    """Rank a tile's items for each of its queries, one batch at a time.

    Item rows have a null ``query_id`` and must come first, followed by the remaining rows sorted by
    ``query_id``. Each remaining row is either a query or a list of ``excluded`` items for that query.
    A query has at most one exclusion list.
    """
    items = None
    for rows in _rebatch_by_query(batches):
        if rows["query_id"].null_count:
            items = _read_items(rows)
        elif items is not None:
            yield from _match_queries(rows, items, ranking).to_batches()


def _split_batches_by_tile(
    batches: Iterable[pa.RecordBatch], tile: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches at tile boundaries, yielding ``(tile key, batch slice)`` pairs."""
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in tile])
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries, len(batch)]):
            yield keys[start].tolist(), batch[start:stop]


def _rebatch_by_query(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield all rows with a null ``query_id`` as one table, then the rest without splitting any query."""
    item_batches, pending_batches = [], []
    for batch in batches:
        if n_item_rows := batch["query_id"].null_count:
            item_batches.append(batch[:n_item_rows])
        if n_item_rows == len(batch):
            continue
        if item_batches:
            yield pa.Table.from_batches(item_batches)
            item_batches = []
        rows = pa.Table.from_batches([*pending_batches, batch[n_item_rows:]])
        # Buffer the last query, since its rows may continue in the next batch.
        ids = rows["query_id"].to_numpy()
        last_query_start = np.searchsorted(ids, ids[-1])
        pending_batches = rows[last_query_start:].to_batches()
        if last_query_start:
            yield rows[:last_query_start]
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _read_items(rows: pa.Table) -> _TileItems | None:
    item_rows = rows.select(["item_id", "features"]).filter(rows["item_id"].is_valid())
    if item_rows.num_rows == 0:
        return None
    ids, vectors = _get_sorted_unique_vectors(item_rows, "item_id")
    _, first_idx, inverse_idx = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    duplicate_idx = np.flatnonzero(first_idx[inverse_idx] != np.arange(len(ids)))
    return _TileItems(
        ids, vectors, duplicate_idx, first_idx[inverse_idx[duplicate_idx]]
    )


def _match_queries(
    rows: pa.Table, items: _TileItems, ranking: RankingSettings
) -> pa.Table:
    is_query = pc.list_value_length(rows["excluded"]).to_numpy() == 0
    query_rows = rows.select(["query_id", "features"]).filter(is_query)
    if query_rows.num_rows == 0:
        return _ARROW_SCHEMA.empty_table()
    query_ids, queries = _get_sorted_unique_vectors(query_rows, "query_id")
    exclusions = _get_exclusions_by_query(rows)

    def get_excluded_indices(start: int, stop: int) -> np.ndarray:
        ids = query_ids[start:stop]
        id_lists = [exclusions.get(query_id, _EMPTY_IDS) for query_id in ids.tolist()]
        row_idx = np.repeat(np.arange(len(ids)), list(map(len, id_lists)))
        excluded_ids = np.concatenate(id_lists)
        if ranking.skip_self:
            row_idx = np.append(row_idx, np.arange(len(ids)))
            excluded_ids = np.append(excluded_ids, ids)
        col_idx = np.searchsorted(items.ids, excluded_ids).clip(max=len(items.ids) - 1)
        return (row_idx * len(items.ids) + col_idx)[items.ids[col_idx] == excluded_ids]

    top_idx, is_valid = _find_top_k_indices(
        queries, items, get_excluded_indices, ranking
    )

    # Recompute scores with a fixed-order sum: a matrix product may round a pair differently across tiles.
    scores = ranking.rounded(
        sum(
            queries[:, [i]] * items.vectors[top_idx, i] for i in range(queries.shape[1])
        )
    )
    order = np.lexsort((top_idx, np.where(is_valid, -scores, np.inf)))
    top_idx, is_valid, scores = (
        np.take_along_axis(arr, order, axis=1) for arr in (top_idx, is_valid, scores)
    )
    query_idx, rank = np.nonzero(is_valid)
    columns = [
        query_ids[query_idx],
        rank + 1,
        items.ids[top_idx[is_valid]],
        scores[is_valid],
    ]
    return pa.table(columns, schema=_ARROW_SCHEMA)


def _get_sorted_unique_vectors(
    rows: pa.Table, key: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order, along with their vectors."""
    ids, first_idx = np.unique(rows[key].to_numpy(), return_index=True)
    return ids, to_matrix(rows["features"].combine_chunks())[first_idx]


def _get_exclusions_by_query(rows: pa.Table) -> dict[int, np.ndarray]:
    """Map query ids to their ``excluded`` item ids, using zero-copy views as the lists can be large."""
    exclusions = {}
    for batch in rows.to_batches():
        offsets = batch["excluded"].offsets.to_numpy()
        item_ids = batch["excluded"].values.to_numpy()
        non_empty_idx = np.flatnonzero(np.diff(offsets))
        for query_id, row_idx in zip(
            batch["query_id"].take(non_empty_idx).to_pylist(), non_empty_idx
        ):
            exclusions[query_id] = item_ids[offsets[row_idx] : offsets[row_idx + 1]]
    return exclusions


def _find_top_k_indices(
    queries: np.ndarray,
    items: _TileItems,
    get_excluded_indices: Callable[[int, int], np.ndarray],
    ranking: RankingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices of each query's top-k items, and a mask of the valid entries.

    Scores and excluded indices are computed for one block of queries at a time. Taking the argmax ``k``
    times is faster than sorting, and breaks ties in favour of the leftmost column, which has the
    lowest id.
    """
    n_items = len(items.ids)
    top_idx = np.empty((len(queries), min(ranking.k, n_items)), dtype=np.int64)
    is_valid = np.empty(top_idx.shape, dtype=bool)
    block_size = max(_SCORES_PER_CACHE_BLOCK // n_items, 4)
    for start in range(0, len(queries), block_size):
        stop = min(start + block_size, len(queries))
        scores = ranking.rounded(queries[start:stop] @ items.vectors.T)
        # Duplicate vectors must get identical scores, regardless of their position in the matrix.
        scores[:, items.copies] = scores[:, items.originals]
        np.put(scores, get_excluded_indices(start, stop), -np.inf)
        row_idx = np.arange(stop - start)
        for rank in range(top_idx.shape[1]):
            max_idx = scores.argmax(axis=1)
            top_idx[start:stop, rank] = max_idx
            is_valid[start:stop, rank] = scores[row_idx, max_idx] > -np.inf
            scores[row_idx, max_idx] = -np.inf
    return top_idx, is_valid
