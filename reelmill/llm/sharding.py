"""Split a corpus into shards stratified by source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from reelmill.functions.numbers import floor_div, uniform_hash
from reelmill.operators.joins import lookup_join
from reelmill.operators.ordering import NumberedRows, number_rows, with_running_total
from reelmill.sources.storage import materialize

_ROW_KEY_COLUMNS = ["draw", "copy"]
_SHARD_SLOT_COLUMNS = ["shard", "slot"]


def shard_documents(
    docs: DataFrame, n_shards: int, seed: int = 0, size: Column | None = None
) -> DataFrame:
    """Add each document's ``shard`` and its consecutive ``slot`` within the shard, both zero-based.

    The rows of each ``source`` are ranked in a seeded random order. All rows are then sorted by their
    fractional rank within their source and split into shards whose row counts differ by at most one.
    Every shard, and any long enough range of slots, therefore has the source mix of the whole corpus. Each
    source's fractional ranks get a seeded offset; otherwise the smallest sources would cluster in the middle.

    If ``size`` is given, such as a token count, ranks and shard boundaries are weighted by it. The source
    mix then holds in tokens, and each shard deviates from its target size by less than the largest
    document. A size that is null or below 1 counts as 1.

    Ranks are computed from range partitions and their offsets, so no task holds an entire source. Ranking
    needs only ids and sources; the texts are shuffled once, in the join with their shard assignments. The
    result does not depend on the input partitioning.

    Every row gets its own slot, including duplicates and rows with a null ``doc_id``. Identical texts are
    not co-located, and null, empty and long texts are unchanged. A null ``source`` is a separate source.
    Existing ``shard`` and ``slot`` columns are replaced. With fewer rows than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    weight = lit(1) if size is None else greatest(size.cast("long"), lit(1))
    keyed_docs = _with_unique_row_keys(docs.drop(*_SHARD_SLOT_COLUMNS), seed, weight)
    row_keys = keyed_docs.select("stratum", "size", *_ROW_KEY_COLUMNS)
    ranked = with_running_total(row_keys, _ROW_KEY_COLUMNS, col("size"), ["stratum"])
    fractional_rank = (
        col("total_before") + uniform_hash(seed, "stratum") * col("size")
    ) / col("total")
    sort_keys = materialize(
        ranked.select(fractional_rank.alias("fraction"), "size", *_ROW_KEY_COLUMNS)
    )
    interleaved = number_rows(sort_keys, ["fraction", *_ROW_KEY_COLUMNS])
    assignments = (_assign_shards_by_rows if size is None else _assign_shards_by_size)(
        interleaved, n_shards
    )
    return keyed_docs.join(assignments, _ROW_KEY_COLUMNS).select(
        "document.*", *_SHARD_SLOT_COLUMNS
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``shard=<n>`` directory per shard, with file names following slot order."""
    sorted_docs = sharded.repartitionByRange(*_SHARD_SLOT_COLUMNS).sortWithinPartitions(
        *_SHARD_SLOT_COLUMNS
    )
    sorted_docs.write.parquet(output_dir, partitionBy="shard")


def _assign_shards_by_rows(interleaved: NumberedRows, n_shards: int) -> DataFrame:
    """Compute each row's shard and slot from its position alone."""
    rows, n_rows = interleaved
    shard = floor_div(col("pos") * n_shards, max(n_rows, 1))
    slot = col("pos") - floor_div(shard * n_rows + n_shards - 1, n_shards)
    return rows.select(
        *_ROW_KEY_COLUMNS, shard.cast("int").alias("shard"), slot.alias("slot")
    )


def _assign_shards_by_size(interleaved: NumberedRows, n_shards: int) -> DataFrame:
    """Assign each row a slot in the shard whose range of cumulative ``size`` contains the row's start."""
    running_totals = with_running_total(interleaved.rows, ["pos"], col("size"))
    shard = call_function(
        "div", col("total_before").cast("decimal(20)") * n_shards, col("total")
    )
    sharded = materialize(
        running_totals.select(
            *_ROW_KEY_COLUMNS, "pos", shard.cast("int").alias("shard")
        )
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("pos").alias("start"))
    slot = (col("pos") - col("start")).alias("slot")
    return lookup_join(sharded, shard_starts, "shard", spread_by=["pos"]).select(
        *_ROW_KEY_COLUMNS, "shard", slot
    )


def _with_unique_row_keys(docs: DataFrame, seed: int, size: Column) -> DataFrame:
    """Wrap each row in a ``document`` struct and add its ``stratum``, ``size`` and a unique key.

    The key is a seeded hash, ``draw``, and an index among the rows with that hash, ``copy``.
    """
    stratum = to_json(array(col("source").cast("string")))
    rows = docs.select(
        struct("*").alias("document"),
        stratum.alias("stratum"),
        size.alias("size"),
        xxhash64(lit(seed).cast("long"), col("doc_id").cast("long"), stratum).alias(
            "draw"
        ),
        xxhash64("text").alias("digest"),
    )
    duplicate_keys = materialize(
        rows.groupBy("draw").count().filter("count > 1").select("draw")
    )
    unique_rows, duplicate_rows = (
        lookup_join(rows, duplicate_keys, "draw", how, spread_by=["digest"])
        for how in ("left_anti", "left_semi")
    )
    unique_rows = unique_rows.withColumn("copy", lit(0).cast("long"))
    if duplicate_keys.isEmpty():
        return unique_rows
    # Salt with the partition id so that even exact duplicates can span range partitions.
    salted = duplicate_rows.withColumn("origin", spark_partition_id())
    numbered = with_running_total(salted, ["digest", "origin"], lit(1), ["draw"])
    keyed_duplicates = numbered.select(*rows.columns, col("total_before").alias("copy"))
    return unique_rows.unionByName(materialize(keyed_duplicates))
