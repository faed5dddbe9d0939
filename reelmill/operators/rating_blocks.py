"""Block-partitioned alternating least squares (ALS) for when the fixed factors are too large to broadcast."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.functions.numbers import hash_bucket
from reelmill.operators.equations import (
    to_list_array,
    to_matrix,
    pack_ratings,
    iter_pair_batches,
    get_partner_ids,
    solve_rows,
    solve_terms_batch,
    sum_terms,
    build_normal_equations,
)
from reelmill.operators.joins import lookup_join
from reelmill.operators.least_squares import (
    solution_schema,
    solve_side,
    materialize_rating_pairs,
)
from reelmill.operators.shares import (
    PARTIAL_SUMS_SCHEMA,
    compute_partial_sums,
    solve_partial_sums,
)
from reelmill.operators.sides import OTHER_KEY
from reelmill.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_task_slots,
)
from reelmill.sources.bucketed import materialize_bucketed
from reelmill.sources.storage import materialize, release

PAIRS_PER_BLOCK = 1 << 20
# A user or movie with more than 1 / _PIECES_PER_BLOCK of a block's pairs is a hot key and is salted.
_PIECES_PER_BLOCK = 8

# Writes a DataFrame to storage and returns the stored result.
Materializer = Callable[[DataFrame], DataFrame]


class RatingBlocks:
    """The output of ``aggregate_rating_pairs``, bucketed once into user or movie blocks and never reshuffled.

    A routing table maps each ID on the other side to the blocks that hold its ratings. Each iteration
    sends a factor vector once to each of those blocks, however many of the block's ratings need it, and
    the block's task builds and solves the normal equations. The only other data shuffled is the partial
    sums of hot keys, which are salted across several blocks.

    The other side is solved from the same blocks, using per-block partial sums of its normal equations.
    Blocking by movie would need nearly one copy of a user's vector per rating once there are more blocks
    than ratings per user.
    """

    def __init__(
        self, pairs: DataFrame, key: str, block_pairs: int = PAIRS_PER_BLOCK
    ) -> None:
        self._key, self._other = key, OTHER_KEY[key]
        n_blocks = max(
            get_task_slots(pairs.sparkSession), math.ceil(pairs.count() / block_pairs)
        )
        n_salts = ceil(count("*") * _PIECES_PER_BLOCK / block_pairs).alias("n_pieces")
        hot_keys = materialize(pairs.groupBy(key).agg(n_salts).where("n_pieces > 1"))
        self._n_blocks = n_blocks
        self._busy = hot_keys
        self._has_pieces = not hot_keys.isEmpty()

        with_salt_counts = lookup_join(
            pairs, hot_keys, key, "left", spread_by=[self._other]
        )
        salt = hash_bucket(coalesce("n_pieces", lit(1)), self._other)
        group_keys = self._block(salt), col(key).alias("id")
        rating_list = collect_list(struct(self._other, "n", "stars")).alias("rated")
        sum_squares = F.sum("squares").alias("squares")
        rows = with_salt_counts.groupBy(
            *group_keys, isnull("n_pieces").alias("whole")
        ).agg(rating_list, sum_squares)
        self._blocks = materialize_bucketed(pack_ratings(rows), "block", n_blocks)
        block_partners = self._blocks.select("block", "partners").groupBy("block")
        block_partners = block_partners.applyInArrow(
            _build_block_routes, "block int, partner bigint"
        )
        routes = (
            block_partners.groupBy("partner")
            .agg(collect_list("block"))
            .toDF(self._other, "blocks")
        )
        self._routes = materialize_bucketed(routes, self._other, n_blocks)

    def routed(self, fixed_factors: DataFrame) -> DataFrame:
        """Replicate the other side's factor vectors, once for each ``block`` that needs them."""
        joined = self._routes.join(fixed_factors, self._other)
        return joined.select(
            explode("blocks").alias("block"),
            col(self._other).alias("partner"),
            "features",
        )

    def in_blocks(
        self, fixed_factors: DataFrame, rank: int, regularisation: float
    ) -> DataFrame:
        """Return the solution for each unsalted ``id``, and partial ``squares`` and ``terms`` for salted ones."""
        schema = StructType.fromDDL(
            f"{solution_schema('id')}, squares double, terms array<double>"
        )
        arrow_schema = to_arrow_schema(schema)

        def solve_block(rows: pa.Table, factors: pa.Table) -> pa.Table:
            tables = [arrow_schema.empty_table()]
            for (batch, *_), sums in build_normal_equations(
                rows.to_batches(), *_to_sorted_vectors(factors, "partner", rank)
            ):
                equations = batch.select(["id", "squares"]).append_column(
                    "terms", to_list_array(sums.T)
                )
                tables.append(
                    pa.table(
                        solve_terms_batch(
                            equations.filter(batch["whole"]), rank, regularisation
                        )
                    )
                )
                tables.append(pa.table(equations.filter(pc.invert(batch["whole"]))))
            return pa.concat_tables(tables, promote_options="default").combine_chunks()

        return self._meet(self.routed(fixed_factors), solve_block, schema)

    def solutions(
        self,
        fixed_factors: DataFrame,
        rank: int,
        regularisation: float,
        materializer: Materializer = materialize,
    ) -> DataFrame:
        """Materialize a ``solution_schema`` row per ID, given a fixed vector for every ID on the other side."""

        def solve_hot_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (solve_terms_batch(batch, rank, regularisation) for batch in batches)

        _validate_regularisation(regularisation)
        block_results = self.in_blocks(fixed_factors, rank, regularisation)
        if self._has_pieces:
            block_results = materialize(block_results)
            agg_exprs = F.sum("squares").alias("squares"), sum_terms(rank)
            hot_key_sums = (
                block_results.dropna(subset="terms").groupBy("id").agg(*agg_exprs)
            )
            unsalted = block_results.where(isnull("terms")).drop("squares", "terms")
            solved = unsalted.union(
                hot_key_sums.mapInArrow(solve_hot_keys, unsalted.schema)
            )
        else:
            solved = block_results.drop("squares", "terms")
        materialized = materializer(solved.withColumnRenamed("id", self._key))
        release(block_results)
        return materialized

    def solve(
        self, fixed_factors: DataFrame, rank: int, regularisation: float
    ) -> DataFrame:
        """Like ``solutions``, but materialize only the key and ``features``, at their saved float precision."""
        return self.solutions(
            fixed_factors,
            rank,
            regularisation,
            lambda df: _materialize_vectors(df, self._key),
        )

    def partner_solutions(
        self,
        key_factors: DataFrame,
        rank: int,
        regularisation: float,
        sum_squares: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``solution_schema`` rows for the other side, given ``key_factors`` for every ID in the blocks.

        Computing errors and losses requires ``sum_squares``, the sum of squared ratings per ID on that side.
        """

        def aggregate_block(rows: pa.Table, factors: pa.Table) -> pa.Table:
            ids, vectors = _to_sorted_vectors(factors, "id", rank)
            partner_ids = get_partner_ids(rows)
            batches = iter_pair_batches(rows.to_batches(), partner_ids)
            with_vectors = (
                (batch, vectors[np.searchsorted(ids, batch.rows["id"].to_numpy())])
                for batch in batches
            )
            return compute_partial_sums(with_vectors, partner_ids, rank)

        _validate_regularisation(regularisation)
        salt = explode(sequence(lit(0), coalesce("n_pieces", lit(1)) - 1))
        salted = key_factors.join(self._busy, self._key, "left").withColumn(
            "piece", salt
        )
        block_factors = salted.select(
            self._block(col("piece")), col(self._key).alias("id"), "features"
        )
        partials = self._meet(block_factors, aggregate_block, PARTIAL_SUMS_SCHEMA)
        if sum_squares is not None:
            partials = partials.union(
                sum_squares.select(self._other, "squares", array(), array())
            )
        return solve_partial_sums(
            partials, self._n_blocks, rank, regularisation
        ).withColumnRenamed("id", self._other)

    def next_partners(
        self, fixed_factors: DataFrame, rank: int, regularisation: float
    ) -> DataFrame:
        """Run one full ALS iteration and materialize the other side's updated factors."""

        def aggregate_block(rows: pa.Table, factors: pa.Table) -> pa.Table:
            ids, vectors = _to_sorted_vectors(factors, "partner", rank)
            return compute_partial_sums(
                solve_rows(rows.to_batches(), ids, vectors, regularisation), ids, rank
            )

        # A salted key can only be solved after the partial sums from all of its blocks are merged.
        if self._has_pieces:
            key_factors = self.solve(fixed_factors, rank, regularisation)
            materialized = _materialize_vectors(
                self.partner_solutions(key_factors, rank, regularisation), self._other
            )
            release(key_factors)
            return materialized
        _validate_regularisation(regularisation)
        partials = self._meet(
            self.routed(fixed_factors), aggregate_block, PARTIAL_SUMS_SCHEMA
        )
        solved = solve_partial_sums(partials, self._n_blocks, rank, regularisation)
        return _materialize_vectors(
            solved.withColumnRenamed("id", self._other), self._other
        )

    def _block(self, salt: Column) -> Column:
        return hash_bucket(
            self._n_blocks, col(self._key).cast("long"), salt.cast("long")
        ).alias("block")

    def _meet(
        self, vectors: DataFrame, func: Callable, schema: StructType | str
    ) -> DataFrame:
        """Cogroup the ratings and ``vectors`` by block and apply ``func`` to each group."""
        return (
            self._blocks.groupBy("block")
            .cogroup(vectors.groupBy("block"))
            .applyInArrow(func, schema)
        )


def _build_block_routes(block: pa.Table) -> pa.Table:
    partner_ids = get_partner_ids(block)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(partner_ids)),
            "partner": partner_ids,
        }
    )


def _to_sorted_vectors(
    vectors: pa.Table, key: str, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    sorted_vectors = vectors.sort_by(key)
    return sorted_vectors[key].to_numpy(), to_matrix(sorted_vectors["features"], rank)


def _materialize_vectors(solutions: DataFrame, key: str) -> DataFrame:
    return materialize(solutions.select(key, col("features").cast("array<float>")))


def _validate_regularisation(regularisation: float) -> None:
    if regularisation <= 0:
        raise ValueError(
            "The regularisation must be positive for the solution to be unique"
        )


class SideSolver:
    """A reusable solver for the user or movie factors of a set of ratings, including the loss per ID.

    Fixed factors within the broadcast threshold are broadcast-joined to the ratings. Above the threshold,
    the ratings are partitioned by user into ``RatingBlocks`` once, and both sides are solved from those
    blocks. Neither plan shuffles a vector or a partial sum per rating.
    """

    def __init__(self, ratings: DataFrame, rank: int, regularisation: float) -> None:
        self._pairs = materialize_rating_pairs(ratings)
        self._rank = rank
        self._regularisation = regularisation
        self._blocks: RatingBlocks | None = None
        self._movie_squares: DataFrame | None = None

    def solve(
        self,
        key: str,
        fixed_factors: DataFrame,
        materializer: Materializer = materialize,
    ) -> DataFrame:
        """Materialize a ``solution_schema`` row per ``key``. Every rating needs a vector in ``fixed_factors``."""
        hyperparams = self._rank, self._regularisation
        if self._blocks is None:
            if estimate_size_bytes(fixed_factors) <= get_broadcast_threshold(
                fixed_factors.sparkSession
            ):
                return materializer(
                    solve_side(self._pairs, key, fixed_factors, *hyperparams)
                )
            self._blocks = RatingBlocks(self._pairs.rows, "user_id")
        if key == "user_id":
            return self._blocks.solutions(fixed_factors, *hyperparams, materializer)
        if self._movie_squares is None:
            sum_squares = F.sum("squares").alias("squares")
            self._movie_squares = materialize(
                self._pairs.rows.groupBy(key).agg(sum_squares)
            )
        return materializer(
            self._blocks.partner_solutions(
                fixed_factors, *hyperparams, self._movie_squares
            )
        )
