"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
)

from reelmill.operators.joins import lookup_join
from reelmill.sources.storage import materialize, release, scratch_scope

EDGES_PER_TASK = 1_000_000
ROOTS_SCHEMA = "node bigint, root bigint"


class DisjointSets:
    """Union-find over the rows of a single task. Rows with the same id map to the same node."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self._node_of_row = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))

    def apart(self, src_rows: np.ndarray, dst_rows: np.ndarray) -> np.ndarray:
        """Return a mask of the row pairs that are currently in different components."""
        return (
            self._root[self._node_of_row[src_rows]]
            != self._root[self._node_of_row[dst_rows]]
        )

    def connect(self, src_rows: np.ndarray, dst_rows: np.ndarray) -> None:
        """Union each pair's components, linking the larger root to the smaller until all pairs are connected."""
        while (is_disjoint := self.apart(src_rows, dst_rows)).any():
            src_rows = src_rows[is_disjoint]
            dst_rows = dst_rows[is_disjoint]
            src_roots = self._root[self._node_of_row[src_rows]]
            dst_roots = self._root[self._node_of_row[dst_rows]]
            np.minimum.at(
                self._root,
                np.maximum(src_roots, dst_roots),
                np.minimum(src_roots, dst_roots),
            )
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def root_ids(self) -> np.ndarray:
        """Return the smallest id in each row's component."""
        return self._ids[self._root[self._node_of_row]]

    def edges(self) -> pa.RecordBatch:
        """Return a ``(node, root)`` edge for every node except the smallest in each component."""
        is_non_root = self._root != np.arange(len(self._root))
        return pa.record_batch(
            {"node": self._ids[is_non_root], "root": self._ids[self._root[is_non_root]]}
        )


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where ``root`` is the smallest node in its component.

    ``edges`` has two columns of any orderable type. Self-loops, duplicates and edges with a null endpoint are
    ignored. Uses only DataFrame operations, alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) to flatten a chain in a logarithmic number of steps.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = _run_star_contraction(edges)
    return edges


def id_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the same result as ``component_roots`` in fewer passes, for integer ids.

    Switches to union-find in a single task once at most ``edges_per_task`` edges remain.
    """
    edges = materialize(_canonicalize_edges(edges))
    while edges.count() > edges_per_task:
        if _is_star_forest(edges):
            return edges
        edges = _run_star_contraction(edges)
    return materialize(
        edges.coalesce(1).mapInArrow(_find_local_components, ROOTS_SCHEMA)
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        components = DisjointSets(
            np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        )
        components.connect(np.arange(len(edges)), len(edges) + np.arange(len(edges)))
        yield components.edges()


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = map(col, edges.columns)
    ordered_cols = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return edges.filter(src != dst).select(*ordered_cols).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or has a single edge that points to a root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_upper)")
    node_stats = endpoints.groupBy("end").agg(
        bool_or("is_upper").alias("is_upper"), count("*").alias("n_edges")
    )
    return node_stats.filter(col("is_upper") & (col("n_edges") > 1)).isEmpty()


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step, then release the materialized input edges."""

    def join_min_neighbor(df: DataFrame, join_key: str) -> tuple[DataFrame, Column]:
        min_neighbors = df.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")
        return lookup_join(
            df, min_neighbors, join_key, "left", spread_by=["node", "root"]
        ), coalesce("lowest", join_key)

    with scratch_scope(edges.sparkSession) as scope:
        joined, min_neighbor = join_min_neighbor(edges, "root")
        large_star = materialize(
            joined.select("node", min_neighbor.alias("root")).distinct()
        )
        joined, min_neighbor = join_min_neighbor(large_star, "node")
        small_star = joined.select(
            explode(array("node", "root")).alias("end"), min_neighbor.alias("lowest")
        )
        contracted_edges = scope.keep(materialize(_canonicalize_edges(small_star)))
    release(edges)
    return contracted_edges
