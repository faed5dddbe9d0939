"""Split pairwise row comparisons within arbitrarily large groups into tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from reelmill.functions.numbers import hash_bucket
from reelmill.llm.arrays import run_offsets
from reelmill.operators.joins import lookup_join
from reelmill.sources.storage import materialize

_WITHIN, _LEFT, _RIGHT = range(3)


def assign_tiles(
    rows: DataFrame,
    group_col: str,
    id_col: str,
    weight: Column,
    block_weight: int,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Replace ``group_col`` with ``tile`` and ``side`` so each pair in a group is compared in exactly one tile.

    A group with total weight up to ``block_weight`` is a single tile. Larger groups are hashed into blocks
    of about that weight, with one tile per block and per pair of blocks. Only their rows are replicated.

    If ``cells`` (columns ``id_col`` and ``cell``) is given, only rows sharing a cell are guaranteed to be
    compared. Each row is replicated only to the tiles it needs, so a long chain's cost scales with its links.
    """
    n_blocks = ceil(F.sum(weight) / block_weight).cast("int").alias("n_blocks")
    large_groups = materialize(
        rows.groupBy(group_col).agg(n_blocks).filter("n_blocks > 1")
    )
    sized = lookup_join(
        rows, large_groups, group_col, "left", spread_by=[id_col]
    ).fillna(1, "n_blocks")
    block = hash_bucket(col("n_blocks"), id_col)
    partner = col("partner")
    if cells is None or large_groups.isEmpty():
        paired = sized.withColumn(
            "partner", explode(sequence(lit(0), col("n_blocks") - 1))
        )
    else:
        assignments = sized.filter("n_blocks > 1").join(cells, id_col)
        assignments = materialize(
            assignments.select(
                id_col, xxhash64(group_col, "cell").alias("cell"), block.alias("block")
            )
        )
        blocks_by_cell = assignments.groupBy("cell").agg(
            collect_set("block").alias("blocks")
        )
        with_blocks = lookup_join(
            assignments, blocks_by_cell, "cell", spread_by=[id_col]
        )
        partners = with_blocks.select(
            id_col, explode("blocks").alias("partner")
        ).distinct()
        paired = sized.join(partners, id_col, "left").withColumn(
            "partner", coalesce(partner, block)
        )
    return paired.withColumns(
        {
            "tile": xxhash64(
                group_col, least(block, partner), greatest(block, partner)
            ),
            "side": when(block == partner, _WITHIN)
            .when(block < partner, _LEFT)
            .otherwise(_RIGHT),
        }
    ).drop(group_col, "n_blocks", "partner")


def by_tile(rows: DataFrame, *order: str) -> DataFrame:
    """Repartition by tile and sort each partition by tile, side and the ``order`` columns."""
    return rows.repartition("tile").sortWithinPartitions("tile", "side", *order)


class TileBlocks:
    """The blocks in a batch of complete tiles, and the ``(left, right)`` block pairs to compare.

    A block paired with itself represents the comparisons within that block.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        tiles = batch["tile"].to_numpy()
        sides = batch["side"].to_numpy()
        self.offsets = np.union1d(run_offsets(tiles), run_offsets(sides))
        tiles = tiles[self.offsets[:-1]]
        sides = sides[self.offsets[:-1]]
        within = np.flatnonzero(sides == _WITHIN)
        cross = np.flatnonzero((sides[:-1] == _LEFT) & (tiles[:-1] == tiles[1:]))
        self.left = np.concatenate([within, cross])
        self.right = np.concatenate([within, cross + 1])

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield the row indices of both blocks in each pair, and whether they are the same block."""
        for left, right in zip(self.left, self.right):
            left_rows, right_rows = (
                np.arange(*self.offsets[block : block + 2]) for block in (left, right)
            )
            yield left_rows, right_rows, left == right


def sum_link_counts(tile_counts: DataFrame) -> DataFrame:
    """Sum the per-tile ``n_links`` counts for each ``node``."""
    return tile_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
