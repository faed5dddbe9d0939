"""Exact maximum inner-product search, with a ball tree per shard."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, sequence
from pyspark.sql.types import IntegralType

from reelmill.functions.numbers import hash_bucket
from reelmill.llm.arrays import iter_sorted_groups
from reelmill.llm.ball_tree import BallTree, sentinel_score, overflow_score
from reelmill.llm.vectors import (
    to_matrix,
    count_and_width,
    is_finite_vector,
    deduplicate_by_id,
)
from reelmill.operators.ordering import top_k
from reelmill.session import get_task_slots
from reelmill.sources.storage import materialize, release

SHARD_BYTES = 32 << 20
BLOCK_QUERIES = 8_192
# Each wave searches this many times as many shards as all previous waves combined.
WAVE_GROWTH = 15

_MIN_SHARD_ROWS = 4_096


def search_top_k(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = 10,
    shard_rows: int | None = None,
    block_queries: int = BLOCK_QUERIES,
    whole_numbers: bool = False,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id, and ties go to the
    smaller id. Scores are doubles, or exact 64-bit integers if both inputs have an integer element type
    or ``whole_numbers`` is set. Raises ``OverflowError`` if a score in the result overflows its type.

    Each vector is shuffled once, to a shard of up to ``SHARD_BYTES``, and queries run against that
    shard's tree in blocks. Shards are searched in waves of increasing size. Each wave uses a query's
    k-th best score so far as a lower bound for pruning, and emits only candidates that meet it.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    """
    query_dtype, vector_dtype = map(_embedding_dtype, (queries, embeddings))
    is_integral = whole_numbers or query_dtype == vector_dtype == np.int64
    sql_type, dtype = (
        ("bigint", np.dtype(np.int64))
        if is_integral
        else ("double", np.dtype(np.float64))
    )
    queries, vectors = map(_materialize_valid_embeddings, (queries, embeddings))
    (_, query_width), (n_vectors, vector_width) = map(
        count_and_width, (queries, vectors)
    )
    width = max(query_width, vector_width)
    rows_per_slot = max(
        _MIN_SHARD_ROWS, n_vectors // get_task_slots(vectors.sparkSession)
    )
    n_shards = max(
        1,
        math.ceil(
            n_vectors
            / (shard_rows or min(rows_per_slot, SHARD_BYTES // (8 * width) + 1))
        ),
    )

    def search_block(tree: BallTree, block: pa.RecordBatch) -> pa.RecordBatch:
        query_ids = block["vec_id"].to_numpy()
        min_scores = block["floor"].fill_null(sentinel_score(dtype))
        hits = tree.search(
            query_ids,
            to_matrix(block["embedding"], width, query_dtype),
            min_scores.to_numpy(),
            k,
        )
        valid = hits.scores != sentinel_score(dtype)
        hit_query_ids = np.repeat(query_ids, valid.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": hit_query_ids,
                "vec_id": hits.ids[valid],
                "score": hits.scores[valid],
            }
        )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in iter_sorted_groups(batches, "shard"):
            tree = None
            for is_query, group in iter_sorted_groups(shard_batches, "asks"):
                if not is_query:
                    table = pa.Table.from_batches(list(group))
                    tree = BallTree(
                        table["vec_id"].to_numpy(),
                        to_matrix(table["vector"], width, vector_dtype),
                    )
                elif tree:
                    for batch in group:
                        yield from (
                            search_block(tree, block)
                            for block in pa.table(batch).to_batches(block_queries)
                        )

    shard = hash_bucket(n_shards, "vec_id", lit("shard")).alias("shard")
    vectors = vectors.select(
        shard, lit(0).alias("asks"), "vec_id", col("embedding").alias("vector")
    )
    bounded_queries = queries.withColumn("floor", lit(None).cast(sql_type))
    top_hits = None
    for first, last in _wave_shard_ranges(n_shards):
        shards = explode(sequence(lit(first), lit(last)))
        shard_queries = bounded_queries.withColumn("shard", shards).withColumn(
            "asks", lit(1)
        )
        combined = vectors.filter(col("shard").between(first, last)).unionByName(
            shard_queries, allowMissingColumns=True
        )
        sorted_df = combined.repartition("shard").sortWithinPartitions("shard", "asks")
        wave_hits = sorted_df.mapInArrow(
            search_shards, f"query_id bigint, vec_id bigint, score {sql_type}"
        )
        candidates = (
            wave_hits if top_hits is None else wave_hits.union(top_hits.drop("place"))
        )
        previous = top_hits
        top_hits = materialize(
            top_k(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        )
        release(previous)
        min_scores = (
            top_hits.filter(col("place") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        bounded_queries = queries.join(min_scores, "vec_id", "left")

    if overflow := top_hits.filter(F.abs("score") >= overflow_score(dtype)).first():
        raise OverflowError(
            f"The score of {overflow.vec_id} for the query {overflow.query_id} exceeds a {sql_type}"
        )
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _embedding_dtype(table: DataFrame) -> type:
    is_integer = isinstance(
        table.schema["embedding"].dataType.elementType, IntegralType
    )
    return np.int64 if is_integer else np.float64


def _materialize_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return materialize(
        deduplicate_by_id(embeddings, is_finite_vector("embedding")).dropna()
    )


def _wave_shard_ranges(n_shards: int) -> Iterator[tuple[int, int]]:
    """Yield the inclusive ``(first, last)`` shard range of each wave."""
    first = 0
    while first < n_shards:
        stop = min(max(1, first * (1 + WAVE_GROWTH)), n_shards)
        yield first, stop - 1
        first = stop
