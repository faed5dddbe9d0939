"""Top-k search for the items with the highest dot product for each query vector.

Queries and items are hashed into blocks of bounded size. Each tile, one query block paired with one
item block, is scored by a single task. The cross product is never materialized as rows, since each
tile returns only its top ``k`` per query. Neither side is broadcast, so either can be arbitrarily
large, and a Python worker holds only one block of items and a batch of queries.

Queries are ``(query_id, features)``, items are ``(item_id, features)``, and results are
``(query_id, place, item_id, score)``, with ties broken by the lowest ``item_id``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from reelmill.functions.numbers import hash_bucket
from reelmill.functions.vectors import dot
from reelmill.operators.ordering import top_k
from reelmill.operators.tile_scores import (
    MATCH_SCHEMA,
    RankingSettings,
    to_matrix,
    match_tiles,
)
from reelmill.session import run_concurrently, get_task_slots
from reelmill.sources.storage import materialize

BLOCK_ROWS = 32_768

_MAX_EXCLUSIONS_PER_TILE = 4_000_000
_MAX_TASKS = 100_000
# The centroids of this many cells take about 20 MB at rank 10. No other vectors are broadcast.
_MAX_CELLS = 262_144
_CELL_SCORES_PER_BATCH = 1_000_000
_DIRECTION_DECIMALS = 7


def normalize_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """L2-normalize ``features`` so that dot products are cosine similarities. Zero vectors are dropped."""
    return (
        vectors.withColumn("_length", sqrt(dot("features", "features", rank)))
        .filter(col("_length") > 0)
        .withColumn("features", transform("features", lambda x: x / col("_length")))
        .drop("_length")
    )


def find_top_matches(
    queries: DataFrame,
    items: DataFrame,
    ranking: RankingSettings,
    excluded: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the exact top-k items for each query, skipping the ``excluded`` ``(query_id, item_id)`` pairs."""
    spark = queries.sparkSession
    n_queries, n_items, n_excluded = run_concurrently(
        spark,
        queries.count,
        items.count,
        lambda: 0 if excluded is None else excluded.count(),
    )
    min_tiles = max(get_task_slots(spark), n_excluded // _MAX_EXCLUSIONS_PER_TILE)
    query_blocks, item_blocks = _compute_grid_shape(
        n_queries, n_items, min_tiles, block_rows
    )

    tiles = _replicate_to_tiles(queries, items, lit(query_blocks), lit(item_blocks))
    if excluded is not None:
        excluded_pairs = excluded.select("query_id", "item_id").dropna()
        # One array per query and tile costs 8 bytes per pair, both in the shuffle and in the task.
        grouped_pairs = excluded_pairs.groupBy(
            "query_id", hash_bucket(item_blocks, "item_id").alias("item_block")
        )
        tile_exclusions = grouped_pairs.agg(
            collect_set("item_id").alias("excluded")
        ).select(
            "*",
            hash_bucket(query_blocks, "query_id").alias("query_block"),
            array().alias("features"),
        )
        # Use empty arrays because Spark takes quadratic time to convert a long run of null arrays to Arrow.
        tiles = tiles.withColumn("excluded", array()).unionByName(
            tile_exclusions, allowMissingColumns=True
        )

    # Tiles are small but compute-heavy, so assign them to tasks round-robin rather than by size.
    n_tasks = min(query_blocks * item_blocks, _MAX_TASKS)
    tile_id = col("query_block").cast("long") * item_blocks + col("item_block")
    partitioned = tiles.withColumn(
        "task", (tile_id % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    matches = _match_tiles(partitioned, "task", ranking)
    return matches if item_blocks == 1 else _merge_tile_matches(matches, ranking.k)


def find_approximate_neighbours(
    vectors: DataFrame,
    k: int = 10,
    cells_per_item: int = 12,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours by cosine similarity for each unit vector ``(id, features)``.

    About ``sqrt(n) / 2`` vectors are sampled as cell centroids. Each vector searches only its nearest
    cell but is indexed in its ``cells_per_item`` nearest cells, so the cost scales with ``n ** 1.5``.
    Scores are exact cosine similarities, and every vector gets ``k`` neighbours if enough exist.
    """
    spark = vectors.sparkSession
    # Vectors with the same direction are interchangeable as neighbours, so k + 1 per direction suffice.
    direction = transform("features", lambda x: F.round(x, _DIRECTION_DECIMALS))
    representatives = top_k(
        vectors.withColumn("direction", direction), ["direction"], ["id"], k + 1
    )
    candidates = materialize(representatives.drop("direction"))
    centres = spark.sparkContext.broadcast(
        _sample_centroids(candidates.filter(col("place") == 1))
    )

    queries, items = run_concurrently(
        spark,
        lambda: _assign_to_cells(vectors, centres, 1).toDF(
            "cell", "query_id", "features"
        ),
        lambda: _assign_to_cells(candidates, centres, cells_per_item).toDF(
            "cell", "item_id", "features"
        ),
    )
    # Add k + 1 fallback items to every cell so that even sparse cells have enough candidates.
    all_cells = explode(sequence(lit(0), lit(max(len(centres.value) - 1, 0))))
    items = items.union(
        candidates.orderBy("id").limit(k + 1).select(all_cells, "id", "features")
    )

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / block_rows).cast("int").alias(output_col)
        )

    # Large cells are split into tiles, as in the exact search. This table has one row per cell.
    grids = broadcast(
        count_blocks(queries, "query_blocks").join(
            count_blocks(items, "item_blocks"), "cell"
        )
    )
    tiles = _replicate_to_tiles(
        queries.join(grids, "cell"),
        items.join(grids, "cell"),
        col("query_blocks"),
        col("item_blocks"),
    )
    n_tasks = max(get_task_slots(spark), min(len(centres.value) // 32, _MAX_TASKS))
    partitioned = tiles.repartition(n_tasks, "cell", "query_block", "item_block")
    return _merge_tile_matches(
        _match_tiles(partitioned, "cell", RankingSettings(k, skip_self=True)), k
    )


def _compute_grid_shape(
    n_queries: int, n_items: int, min_tiles: int, block_rows: int
) -> tuple[int, int]:
    """Return the number of query blocks and the number of item blocks."""
    query_blocks, item_blocks = (
        max(math.ceil(n / block_rows), 1) for n in (n_queries, n_items)
    )
    # Reach min_tiles by splitting the larger side further, so that the smaller side is the one replicated.
    if n_queries >= n_items:
        return max(query_blocks, math.ceil(min_tiles / item_blocks)), item_blocks
    return query_blocks, max(item_blocks, math.ceil(min_tiles / query_blocks))


def _replicate_to_tiles(
    queries: DataFrame, items: DataFrame, query_blocks: Column, item_blocks: Column
) -> DataFrame:
    """Replicate each query to every tile in its grid row, and each item to every tile in its grid column."""

    def explode_block_ids(n_blocks: Column) -> Column:
        return explode(sequence(lit(0), n_blocks - 1))

    query_rows = queries.withColumn(
        "query_block", hash_bucket(query_blocks, "query_id")
    )
    item_rows = items.withColumn("item_block", hash_bucket(item_blocks, "item_id"))
    return query_rows.withColumn(
        "item_block", explode_block_ids(item_blocks)
    ).unionByName(
        item_rows.withColumn("query_block", explode_block_ids(query_blocks)),
        allowMissingColumns=True,
    )


def _match_tiles(
    tiles: DataFrame, group_col: str, ranking: RankingSettings
) -> DataFrame:
    """Return the top matches within each tile. The caller must ensure that no tile spans partitions."""
    tile_cols = [group_col, "query_block", "item_block"]
    excluded = (
        col("excluded")
        if "excluded" in tiles.columns
        else array().cast("array<bigint>")
    )
    tile_rows = tiles.select(
        *tile_cols, "query_id", "item_id", "features", excluded.alias("excluded")
    )
    sorted_rows = tile_rows.sortWithinPartitions(
        *tile_cols, asc_nulls_first("query_id")
    )
    return sorted_rows.mapInArrow(
        partial(match_tiles, tile=tile_cols, ranking=ranking), MATCH_SCHEMA
    )


def _merge_tile_matches(matches: DataFrame, k: int) -> DataFrame:
    return top_k(matches, ["query_id"], [desc("score"), "item_id"], k)


def _sample_centroids(directions: DataFrame) -> np.ndarray:
    """Sample random vectors as centroids, so that dense regions get smaller cells."""
    n_directions = directions.count()
    n_cells = min(math.ceil(math.sqrt(n_directions) / 2), _MAX_CELLS)
    sample = directions.sample(
        min(1.0, 2 * (n_cells + 50) / max(n_directions, 1)), seed=0
    )
    return np.array(
        [row.features for row in sample.orderBy(xxhash64("id")).take(n_cells)]
    )


def _assign_to_cells(
    vectors: DataFrame, centres: Broadcast, n_nearest: int
) -> DataFrame:
    """Return a ``(cell, id, features)`` row for each vector and each of its ``n_nearest`` cells."""
    assign = partial(_find_nearest_cells, centres=centres, n_nearest=n_nearest)
    schema = "id bigint, features array<double>, cells array<int>"
    assignments = materialize(
        vectors.select("id", "features").mapInArrow(assign, schema)
    )
    return assignments.select(explode("cells"), "id", "features")


def _find_nearest_cells(
    batches: Iterator[pa.RecordBatch], centres: Broadcast, n_nearest: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_matrix(batch["features"])
        n_cells = len(centres.value)
        n_assigned = min(n_nearest, n_cells)
        chunks = np.array_split(
            vectors, math.ceil(len(vectors) * n_cells / _CELL_SCORES_PER_BATCH)
        )
        nearest = [
            np.argpartition(chunk @ centres.value.T, -n_assigned)[
                :, -n_assigned:
            ].ravel()
            for chunk in chunks
        ]
        offsets = np.arange(len(vectors) + 1) * n_assigned
        cells = pa.ListArray.from_arrays(
            offsets, np.concatenate(nearest).astype(np.int32)
        )
        yield batch.append_column("cells", cells)
