"""Find near-duplicate embeddings using a forest of random-projection spill trees.

Each tree recursively splits its rows at the median along a random direction, assigning the rows closest
to a split to both sides (Liu et al., "An Investigation of Practical Approximate Nearest Neighbor
Algorithms", 2004). Rows are compared only within leaves. The upper tree levels partition rows into
cells across the cluster, and each task builds the remaining subtree from its cell.

Each tree needs its own copy of the rows, so vectors are quantized to int8 for the shuffle. Leaf comparisons
allow for quantization error. Candidate pairs are verified at full precision and merged into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    explode,
    lit,
    xxhash64,
)

from reelmill.llm.arrays import to_binary_array, rebatch_by_key
from reelmill.llm.components import ROOTS_SCHEMA, DisjointSets, id_component_roots
from reelmill.llm.corpus import prepare_lookup
from reelmill.llm.tiles import TileBlocks, by_tile, assign_tiles, sum_link_counts
from reelmill.llm.vectors import (
    to_matrix,
    count_and_width,
    is_finite_vector,
    deduplicate_by_id,
)
from reelmill.operators.joins import lookup_join
from reelmill.sources.storage import materialize

_BLOCK_ROWS = 1024
# A row with more candidate neighbors than this in one leaf belongs to a dense cluster.
_MAX_LISTED_NEIGHBORS = 16
_TREE_SHIFT = 48
_LINK_COUNTS_SCHEMA = f"{ROOTS_SCHEMA}, n_links bigint"
# Upper bound on the floating-point rounding error in an angle.
_ANGLE_MARGIN = 1e-5


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the random-projection forest.

    ``spill`` is the fraction of a node's rows assigned to both children. The upper levels estimate their
    splits from a sample of ``sample_rows`` vectors and stop at cells of about ``cell_rows`` rows.
    """

    n_trees: int = 8
    leaf_rows: int = 192
    spill: float = 0.1
    cell_rows: int = 8192
    sample_rows: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.spill <= 0.5 or self.leaf_rows < 8:
            raise ValueError("spill must be from 0 to 0.5, and leaf_rows at least 8")

    def leaves(
        self, points: np.ndarray, rows: np.ndarray, seed: int
    ) -> Iterator[np.ndarray]:
        """Split the rows into leaves. Splits are rank-based, so even identical vectors can be separated."""
        rng = np.random.default_rng([self.seed, seed % 2**64])
        stack = [rows]
        while stack:
            rows = stack.pop()
            if len(rows) <= self.leaf_rows:
                yield rows
            else:
                sorted_rows = rows[
                    np.argsort(points[rows] @ rng.standard_normal(points.shape[1]))
                ]
                child_size = math.ceil(len(rows) * (1 + self.spill) / 2)
                stack += [sorted_rows[:child_size], sorted_rows[-child_size:]]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Cluster near-duplicate vectors and return one ``(vec_id, n_links, component_id, kept)`` row per id.

    Two vectors are linked if they were compared and their double-precision cosine similarity is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and ``kept`` flags that id.
    The search can miss pairs but has no false positives. Each candidate pair from the leaves is verified once.
    Only dense clusters, whose pairs are too many to enumerate, and oversized cells are compared blockwise in
    tiles. Nothing is capped, and the cost of a long chain is proportional to its number of links.

    Vectors that are null, zero or contain a null or non-finite element have no links. Exact duplicates,
    identified by a 128-bit digest, are searched once and linked to each other. Shorter vectors are
    zero-padded. Rows with a null id are dropped, and if several rows share an id, the smallest valid
    vector is used.
    """
    is_valid = is_finite_vector("embedding") & exists("embedding", lambda x: x != 0)
    vectors = materialize(deduplicate_by_id(embeddings, is_valid))
    duplicates = _copies(vectors.dropna())
    redundant_ids = prepare_lookup(duplicates.filter("vec_id != node").select("vec_id"))
    distinct = (
        vectors.dropna()
        .join(redundant_ids, "vec_id", "left_anti")
        .withColumnRenamed("vec_id", "node")
    )
    distinct = materialize(distinct)
    n_distinct, width = count_and_width(distinct)

    candidates = _generate_candidate_edges(
        distinct, n_distinct, width, threshold, forest
    )
    copy_counts = duplicates.filter("vec_id = node").select("node", "n_copies")
    endpoints = candidates.select(
        explode(array("node", "root")).alias("node")
    ).distinct()
    members = distinct.join(
        prepare_lookup(
            endpoints.join(copy_counts, "node", "left").fillna(1, "n_copies")
        ),
        "node",
    )
    link_counts = materialize(
        _verify_candidates(candidates, materialize(members), width, threshold)
    )
    roots = id_component_roots(link_counts.select("node", "root"))

    node_stats = sum_link_counts(link_counts).join(roots, "node", "left")
    nodes = vectors.select("vec_id").join(duplicates, "vec_id", "left")
    nodes = nodes.withColumn("node", coalesce("node", "vec_id"))
    n_links = coalesce("n_copies", lit(1)) - 1 + coalesce("n_links", lit(0))
    component = coalesce("root", "node")
    return lookup_join(nodes, node_stats, "node", "left", spread_by=["vec_id"]).select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        (col("vec_id") == component).alias("kept"),
    )


def _copies(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, node, n_copies)`` for vectors with exact duplicates; ``node`` is the group's smallest id."""
    digest = concat_ws(":", *(xxhash64(lit(salt), "embedding") for salt in range(2)))
    digests = vectors.select("vec_id", digest.alias("digest"))
    groups = digests.groupBy("digest").agg(
        F.min("vec_id").alias("node"), count("*").alias("n_copies")
    )
    joined = lookup_join(
        digests, groups.filter("n_copies > 1"), "digest", spread_by=["vec_id"]
    )
    return materialize(joined.drop("digest"))


def _generate_candidate_edges(
    vectors: DataFrame,
    n_vectors: int,
    width: int,
    threshold: float,
    forest: ForestConfig,
) -> DataFrame:
    """Return the distinct candidate edges ``(node, root, crowded)`` from all leaves (see ``_leaf_edges``).

    By the triangle inequality, the angle between the quantized vectors of a linked pair is at most the
    threshold angle plus the quantization error (``slack``) of both vectors.
    """
    max_angle = math.acos(min(max(threshold, -1), 1))

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            points = decode(batch["code"], width)
            errors = batch["slack"].to_numpy()
            nodes = batch["node"].to_numpy()
            for left_rows, right_rows, _ in TileBlocks(batch):
                seed = batch["tile"][left_rows[0]].as_py()
                edges = []
                for leaf in forest.leaves(
                    points, np.union1d(left_rows, right_rows), seed
                ):
                    cosines = points[leaf] @ points[leaf].T
                    min_cosine = (
                        math.cos(
                            min(max_angle + 2 * float(errors[leaf].max()), math.pi)
                        )
                        - _ANGLE_MARGIN
                    )
                    edges += _leaf_edges(
                        nodes[leaf], *np.nonzero(np.triu(cosines >= min_cosine, 1))
                    )
                yield pa.concat_batches(edges)

    cells = _route_to_cells(vectors, n_vectors, width, forest)
    tiles = assign_tiles(cells, "cell", "node", lit(1), 4 * forest.cell_rows)
    return materialize(
        by_tile(tiles, "node")
        .mapInArrow(generate_edges, f"{ROOTS_SCHEMA}, crowded boolean")
        .distinct()
    )


def _leaf_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield a leaf's candidate pairs as edges, collapsing dense clusters to one ``crowded`` edge per row."""

    def build_edges(
        src_ids: np.ndarray, dst_ids: np.ndarray, dense: bool
    ) -> pa.RecordBatch:
        node = np.maximum(src_ids, dst_ids)
        root = np.minimum(src_ids, dst_ids)
        return pa.record_batch(
            {"node": node, "root": root, "crowded": np.full(len(node), dense)}
        )

    is_dense_node = (
        np.bincount(np.concatenate([left, right]), minlength=len(nodes))
        > _MAX_LISTED_NEIGHBORS
    )
    is_dense_pair = is_dense_node[left] & is_dense_node[right]
    yield build_edges(nodes[left[~is_dense_pair]], nodes[right[~is_dense_pair]], False)
    if is_dense_pair.any():
        union_find = DisjointSets(nodes)
        union_find.connect(left[is_dense_pair], right[is_dense_pair])
        yield build_edges(
            nodes[is_dense_node], union_find.root_ids()[is_dense_node], True
        )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return ``(node, root, n_links)`` for links verified at full precision, each counted once per endpoint."""
    pairs = candidates.filter("NOT crowded")
    if candidates.filter("crowded").isEmpty():
        return _verify_pairs(pairs, members, width, threshold)
    roots = id_component_roots(candidates.filter("crowded").select("node", "root"))
    clusters = materialize(
        roots.union(roots.select("root", "root").distinct()).toDF("node", "crowd")
    )
    pairs = pairs.join(clusters, "node", "left").join(
        clusters.toDF("root", "other_crowd"), "root", "left"
    )
    inter_cluster_pairs = pairs.filter(
        coalesce(col("crowd") != col("other_crowd"), lit(True))
    )

    cells = candidates.select(
        explode(array("node", "root")).alias("node"), col("root").alias("cell")
    )
    tiles = assign_tiles(
        clusters, "crowd", "node", lit(1), _BLOCK_ROWS, cells.distinct()
    )
    intra_cluster_links = _verify_tiles(tiles.join(members, "node"), width, threshold)
    return intra_cluster_links.union(
        _verify_pairs(inter_cluster_pairs, members, width, threshold)
    )


def _verify_pairs(
    pairs: DataFrame, members: DataFrame, width: int, threshold: float
) -> DataFrame:
    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = np.vecdot(
                *(
                    _to_normalized_matrix(batch[f"{side}_vector"], width)
                    for side in ("node", "root")
                )
            )
            linked = batch.filter(cosines >= threshold)
            for src, dst in (("node", "root"), ("root", "node")):
                yield linked.select([src, dst, f"{dst}_copies"]).rename_columns(
                    ["node", "root", "n_links"]
                )

    pairs = pairs.select("node", "root")
    members = members.select("node", "embedding", "n_copies")
    for side in ("node", "root"):
        pairs = pairs.join(members.toDF(side, f"{side}_vector", f"{side}_copies"), side)
    return pairs.mapInArrow(count_links, _LINK_COUNTS_SCHEMA)


def _verify_tiles(tiles: DataFrame, width: int, threshold: float) -> DataFrame:
    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            points = _to_normalized_matrix(batch["embedding"], width)
            n_copies = batch["n_copies"].to_numpy()
            n_links = np.zeros(len(batch), np.int64)
            union_find = DisjointSets(batch["node"].to_numpy())
            for left_rows, right_rows, is_diagonal in TileBlocks(batch):
                linked = points[left_rows] @ points[right_rows].T >= threshold
                linked = np.triu(linked, 1) if is_diagonal else linked
                n_links[left_rows] += linked @ n_copies[right_rows]
                n_links[right_rows] += n_copies[left_rows] @ linked
                left, right = np.nonzero(linked)
                union_find.connect(left_rows[left], right_rows[right])
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "root": union_find.root_ids(),
                    "n_links": n_links,
                }
            )

    return by_tile(tiles).mapInArrow(count_links, _LINK_COUNTS_SCHEMA)


def encode(points: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Quantize unit vectors to int8, returning the codes and an upper bound on each vector's angular error."""
    quantized = np.rint(
        points * (127 / np.abs(points).max(axis=1, keepdims=True))
    ).astype(np.int8)
    codes = to_binary_array(
        quantized.ravel(), np.arange(len(points) + 1) * points.shape[1]
    )
    cosines = (decode(codes, points.shape[1]) * points).sum(axis=1)
    return codes, (np.arccos(np.minimum(cosines, 1)) + _ANGLE_MARGIN).astype(np.float32)


def decode(codes: pa.Array, width: int) -> np.ndarray:
    """Dequantize int8 codes to unit vectors."""
    quantized = (
        np.frombuffer(b"".join(codes.to_pylist()), np.int8)
        .reshape(-1, width)
        .astype(np.float64)
    )
    return quantized / np.linalg.norm(quantized, axis=1, keepdims=True)


def _to_normalized_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    matrix = to_matrix(vectors, width, np.float64)
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _route_to_cells(
    vectors: DataFrame, n_vectors: int, width: int, forest: ForestConfig
) -> DataFrame:
    """Return ``(node, code, slack, cell)`` for every cell a vector is assigned to in each tree, including spill.

    All nodes at the same upper level of a tree share a projection direction and split, so the state
    sent to each task grows only with the tree depth.
    """
    depth = 0
    while n_vectors * ((1 + forest.spill) / 2) ** depth > forest.cell_rows:
        depth += 1
    directions = np.random.default_rng(forest.seed).standard_normal(
        (forest.n_trees, depth, width)
    )
    low = high = np.zeros((forest.n_trees, depth))
    if depth:
        sample = (
            vectors.orderBy(xxhash64("node"), "node")
            .limit(forest.sample_rows)
            .toArrow()
        )
        projected = directions @ _to_normalized_matrix(sample["embedding"], width).T
        low, high = np.quantile(
            projected, [(1 - forest.spill) / 2, (1 + forest.spill) / 2], axis=2
        )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_normalized_matrix(batch["embedding"], width)
            codes, errors = encode(points)
            encoded = pa.record_batch(
                {"node": batch["node"], "code": codes, "slack": errors}
            )
            for tree in range(forest.n_trees):
                rows = np.arange(len(batch))
                cells = np.full(len(batch), tree << _TREE_SHIFT)
                for level, projections in enumerate(directions[tree] @ points.T):
                    in_left = projections[rows] <= high[tree, level]
                    in_right = projections[rows] > low[tree, level]
                    rows = np.concatenate([rows[in_left], rows[in_right]])
                    cells = np.concatenate(
                        [cells[in_left], cells[in_right] | 1 << level]
                    )
                yield encoded.take(rows).append_column("cell", pa.array(cells))

    return vectors.mapInArrow(
        assign_cells, "node bigint, code binary, slack float, cell bigint"
    )
