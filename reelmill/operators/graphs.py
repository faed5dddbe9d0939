"""Compute connected components and the k-core of the bipartite user-movie rating graph."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelmill.functions.numbers import hash_bucket
from reelmill.operators.joins import FactTable, lookup_join
from reelmill.operators.sides import SIDES, explode_sides, union_sides
from reelmill.sources.storage import materialize, release, scratch_scope

MAX_LOCAL_EDGES = 10_000

_NODE_KEY = ["side", "id"]
_ID_BYTES = 8
# Peeling usually converges within this many passes. If not, removals are cascading along a long chain.
_SIMPLE_PEELING_PASSES = 4
_EDGES_PER_TASK = 1_000_000


def find_connected_components(
    ratings: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return each user's and movie's ``component`` (identified by its lowest user id) and its size.

    Each user is first contracted into their anchor, the lowest movie id they rated. This leaves a
    movie-only graph, so users, by far the larger side, are excluded from the iterations.
    """
    rating_edges = ratings.select("user_id", "movie_id")
    anchors = materialize(
        rating_edges.groupBy("user_id").agg(F.min("movie_id").alias("anchor"))
    )
    edges_with_anchor = lookup_join(
        rating_edges.distinct(), anchors, "user_id", spread_by=["movie_id"]
    )
    # Anchors have self-loops, so every movie appears in at least one edge.
    movie_edges = materialize(
        edges_with_anchor.select("anchor", "movie_id").toDF("a", "b").distinct()
    )
    movie_labels = materialize(_label_components(movie_edges, max_local_edges))

    user_labels = lookup_join(
        anchors, movie_labels.toDF("anchor", "label"), "anchor", spread_by=["user_id"]
    )
    nodes = union_sides(
        user_labels.drop("anchor"), movie_labels.toDF("movie_id", "label")
    )
    is_user = col("side") == "user"
    component_sizes = nodes.groupBy("label").agg(
        F.min(when(is_user, col("id"))).alias("component"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_movies"),
    )
    return lookup_join(nodes, component_sizes, "label", spread_by=["id"]).drop("label")


def _label_components(edges: DataFrame, max_local_edges: int) -> DataFrame:
    """Return ``(node, label)`` for the nodes of the edge list ``(a, b)``, with one label per component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the lowest hash, which shrinks even a long chain by a constant factor per iteration. Once at most
    ``max_local_edges`` edges remain, they are processed in a single task.
    """
    contractions = []
    for iteration in count():
        if edges.count() <= max_local_edges:
            break
        # Emit each edge in both directions, plus a self-loop for each node.
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = min_by("neighbour", xxhash64(lit(iteration), "neighbour"))
        contraction = materialize(
            adjacency.groupBy("node").agg(representative.alias("label"))
        )
        contractions.append(contraction)
        label_lookups = [
            (contraction.toDF(endpoint, f"new_{endpoint}"), endpoint)
            for endpoint in ("a", "b")
        ]
        edges = materialize(
            FactTable(edges, ["a", "b"])
            .join_all(label_lookups)
            .filter(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )

    labels = edges.groupBy().applyInArrow(
        _label_components_locally, "node bigint, label bigint"
    )
    for contraction in reversed(contractions):
        next_labels = materialize(labels).toDF("label", "later_label")
        joined = lookup_join(
            contraction, next_labels, "label", "left", spread_by=["node"]
        )
        labels = joined.select("node", coalesce("later_label", "label").alias("label"))
    return labels


def _label_components_locally(edges: pa.Table) -> pa.Table:
    """Label components with union-find, linking each edge's higher root to its lower until convergence."""
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pa.table({"node": nodes, "label": nodes[parent]})


def compute_k_core(ratings: DataFrame, min_degree: int = 5) -> DataFrame:
    """Compute each user's and movie's degree in the full graph and in the k-core for k = ``min_degree``.

    Nodes below ``min_degree`` are peeled until none remain. The edges are materialized once and never
    rewritten: each pass looks up the edges of the removed nodes and decrements their neighbours' degrees.
    """
    edges = FactTable(
        materialize(ratings.select(*SIDES.values()).distinct()), SIDES.values()
    )
    degrees = (
        explode_sides(edges.rows).groupBy(*_NODE_KEY).agg(F.count("*").alias("n_links"))
    )
    nodes = materialize(
        degrees.withColumns({"n_left": col("n_links"), "in_core": lit(True)})
    )

    for n_passes in count():
        remaining = nodes.filter("in_core")
        removals = remaining.filter(col("n_left") < min_degree).select(*_NODE_KEY)
        if n_passes >= _SIMPLE_PEELING_PASSES and not removals.isEmpty():
            removals = materialize(
                removals.union(
                    _find_cascading_removals(edges, remaining, min_degree)
                ).distinct()
            )
        n_removals = removals.count()
        if n_removals == 0:
            break
        with scratch_scope(ratings.sparkSession) as scope:
            updated_nodes = scope.keep(
                materialize(_peel_nodes(nodes, edges, removals, n_removals))
            )
        release(nodes)
        release(removals)
        nodes = updated_nodes
    core_degree = when(col("in_core"), col("n_left")).otherwise(0)
    return nodes.select(
        *_NODE_KEY, "n_links", core_degree.alias("n_core_links"), "in_core"
    )


def _filter_nodes_by_side(nodes: DataFrame, side: str) -> DataFrame:
    return (
        nodes.filter(col("side") == side)
        .drop("side")
        .withColumnRenamed("id", SIDES[side])
    )


def _peel_nodes(
    nodes: DataFrame, edges: FactTable, removals: DataFrame, n_removals: int
) -> DataFrame:
    def get_removed_edges(side: str) -> DataFrame:
        return edges.join(
            _filter_nodes_by_side(removals, side),
            SIDES[side],
            "left_semi",
            _ID_BYTES * n_removals,
        )

    decrements = union_sides(
        get_removed_edges("movie").select("user_id"),
        get_removed_edges("user").select("movie_id"),
    )
    updates = (
        decrements.withColumns({"n_lost": lit(1), "falls": lit(False)})
        .unionByName(removals.withColumns({"n_lost": lit(0), "falls": lit(True)}))
        .groupBy(*_NODE_KEY)
        .agg(F.sum("n_lost").alias("n_lost"), bool_or("falls").alias("falls"))
    )
    return nodes.join(updates, _NODE_KEY, "left").select(
        *_NODE_KEY,
        "n_links",
        (col("n_left") - coalesce("n_lost", lit(0))).alias("n_left"),
        (col("in_core") & ~coalesce("falls", lit(False))).alias("in_core"),
    )


def _find_cascading_removals(
    edges: FactTable, remaining: DataFrame, min_degree: int
) -> DataFrame:
    """Find nodes that drop below ``min_degree`` as their neighbours are removed, at any cascade depth.

    Cascades propagate through low-degree nodes, whose subgraph is small enough to traverse within tasks.
    A task that sees only some of a node's removed edges may miss its removal, which the next pass
    corrects, but it never produces a false positive.
    """
    low_degree_nodes = remaining.filter(col("n_left") < 2 * min_degree).select(
        *_NODE_KEY, "n_left"
    )
    degree_lookups = [
        (_filter_nodes_by_side(low_degree_nodes, side).toDF(key, f"{side}_left"), key)
        for side, key in SIDES.items()
    ]
    n_groups = math.ceil(2 * min_degree * low_degree_nodes.count() / _EDGES_PER_TASK)

    def propagate_removals(local_edges: pa.Table) -> pa.Table:
        degrees, neighbours = {}, defaultdict(list)
        for edge in local_edges.to_pylist():
            user = ("user", edge["user_id"])
            movie = ("movie", edge["movie_id"])
            degrees[user], degrees[movie] = edge["user_left"], edge["movie_left"]
            neighbours[user].append(movie)
            neighbours[movie].append(user)
        removals = [node for node, degree in degrees.items() if degree < min_degree]
        for node in removals:
            for neighbour in neighbours[node]:
                degrees[neighbour] -= 1
                if degrees[neighbour] == min_degree - 1:
                    removals.append(neighbour)
        schema = pa.schema({"side": pa.string(), "id": pa.int64()})
        return pa.Table.from_pylist(
            [dict(zip(_NODE_KEY, node)) for node in removals], schema
        )

    grouped = (
        edges.join_all(degree_lookups)
        .withColumn("group", hash_bucket(n_groups, "user_id"))
        .groupBy("group")
    )
    return grouped.applyInArrow(propagate_removals, "side string, id bigint")
