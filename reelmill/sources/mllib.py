"""Read and write MLlib's ``ALSModel`` format: JSON ``metadata`` plus user and item factors in Parquet."""

from __future__ import annotations

import json
import math
import re
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    struct,
    when,
)

from reelmill.sources import storage

ALS_CLASS = "org.apache.spark.ml.recommendation.ALSModel"

_METADATA_DIR = "metadata"
_FACTOR_DIRS = {"user": "userFactors", "movie": "itemFactors"}
_FACTOR_TYPES = {"id": "int", "features": "array<float>"}
# Use the CSV header names so an exported model can score rating files directly.
_PARAMETERS = {
    "userCol": "userId",
    "itemCol": "movieId",
    "predictionCol": "prediction",
    "coldStartStrategy": "drop",
}
_PART_FILE_PATTERN = r"^part-(\d+)"
_ID_BATCH_SIZE = 1000
# A block with no part file is reported missing if the probability that it was empty is below this threshold.
_MIN_PROBABILITY = 1e-6


def is_mllib_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a fully or partially saved MLlib model."""
    return not {_METADATA_DIR, *_FACTOR_DIRS.values()}.isdisjoint(
        storage.list_folder(spark, path)
    )


def read_als_folder(spark: SparkSession, path: str) -> tuple[dict[str, DataFrame], int]:
    """Return the ``user`` and ``movie`` factors as ``(id, features)``, and the rank. Nothing is written.

    Raises ``ValueError`` if the model is of another type or any component is missing or incomplete.
    """
    storage.require_folder(spark, path)
    # A cluster may have _SUCCESS markers disabled, in which case the metadata has none either.
    expects_marker = storage.exists(
        spark, storage.join_path(path, _METADATA_DIR, "_SUCCESS")
    )

    def require_complete_dir(name: str) -> str:
        subdir = storage.join_path(path, name)
        has_marker, in_progress = (
            storage.exists(spark, storage.join_path(subdir, x))
            for x in ("_SUCCESS", "_temporary")
        )
        if (
            not storage.list_folder(spark, subdir)
            or not has_marker
            and (expects_marker or in_progress)
        ):
            raise ValueError(
                f"The model in {path} is incomplete: its {name} is missing or unfinished"
            )
        return subdir

    metadata = (
        spark.read.schema("class string, rank int")
        .json(require_complete_dir(_METADATA_DIR))
        .first()
    )
    if (
        metadata is None
        or metadata["class"] != ALS_CLASS
        or (metadata["rank"] or 0) < 1
    ):
        raise ValueError(
            f"{path} holds another kind of model: {metadata and metadata['class']}"
        )
    factors_by_side = {
        side: spark.read.parquet(require_complete_dir(name))
        for side, name in _FACTOR_DIRS.items()
    }
    for side, factors in factors_by_side.items():
        if dict(factors.dtypes) != _FACTOR_TYPES:
            raise ValueError(
                f"{path} holds another kind of model: its {side} factors are {factors.dtypes}"
            )
        factors_by_side[side] = factors.select(col("id").cast("long"), "features")
    return factors_by_side, metadata["rank"]


def find_missing_block(
    spark: SparkSession, path: str, side: str, rated_ids: DataFrame
) -> int | None:
    """Return the index of a missing factor part file for ``side``, or ``None`` if none is detected.

    There is no file manifest, but ALS writes one file per non-empty block and assigns IDs to blocks by
    ``id % n_blocks``. A block with no file is reported missing if it covers so many ``rated_ids``, and the
    model contains so many of the rest, that it is unlikely to be empty by chance. With ten blocks, this
    requires about 130 known IDs. Files partitioned any other way are not checked.
    """
    factors_path = storage.join_path(path, _FACTOR_DIRS[side])
    matches = (
        re.match(_PART_FILE_PATTERN, name)
        for name in storage.list_folder(spark, factors_path)
    )
    part_ids = {int(match[1]) for match in matches if match}
    part_id = regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, 1).try_cast(
        "long"
    )
    saved_ids = spark.read.parquet(factors_path).select(
        col("id").cast("long"), part_id.alias("part")
    )
    n_blocks = _greatest_common_divisor(
        saved_ids.select((col("id") - col("part")).alias("number"))
    )
    if n_blocks <= max([len(part_ids), *part_ids]):
        return None

    rated_with_part = (
        rated_ids.toDF("id").dropna().distinct().join(saved_ids, "id", "left")
    )
    block_counts = rated_with_part.groupBy(
        pmod("id", lit(n_blocks)).alias("block")
    ).agg(count("*").alias("n_rated"), count("part").alias("n_known"))
    absent_block = when(~col("block").isin(part_ids), struct("n_rated", "block"))
    n_rated, n_known, largest_absent = block_counts.agg(
        F.sum("n_rated"), F.sum("n_known"), F.max(absent_block)
    ).first()
    is_missing = (
        largest_absent is not None
        and (1 - largest_absent.n_rated / n_rated) ** n_known < _MIN_PROBABILITY
    )
    return largest_absent.block if is_missing else None


def _greatest_common_divisor(numbers: DataFrame) -> int:
    """Return the GCD of the ``number`` column. Each pass but the first and last at least halves the candidate."""
    divisor = 0
    non_multiples = numbers.filter("number != 0")
    while divisor != 1 and (batch := non_multiples.take(_ID_BATCH_SIZE)):
        divisor = math.gcd(divisor, *(row.number for row in batch))
        non_multiples = numbers.filter(col("number") % divisor != 0)
    return divisor


def write_als_folder(
    factors_by_side: Mapping[str, DataFrame], rank: int, path: str
) -> None:
    """Write the user and movie ``(id, features)`` factors to a new directory that ``ALSModel.load`` accepts.

    IDs must fit in 32 bits. Metadata is written last, so an interrupted write never leaves a loadable model.
    """
    spark = factors_by_side["user"].sparkSession
    for side, name in _FACTOR_DIRS.items():
        overflow_error = raise_error(
            format_string(f"MLlib cannot hold the {side} id %d", "id")
        )
        int_id = coalesce(col("id").try_cast("int"), overflow_error).alias("id")
        factors = (
            factors_by_side[side]
            .toDF("id", "features")
            .select(int_id, col("features").cast("array<float>"))
        )
        factors.write.parquet(storage.join_path(path, name))
    metadata = {
        "class": ALS_CLASS,
        "timestamp": round(1000 * time.time()),
        "sparkVersion": spark.version,
        "uid": f"ALS_{uuid.uuid4().hex[:12]}",
        "paramMap": _PARAMETERS,
        "defaultParamMap": {},
        "rank": rank,
    }
    spark.range(1, numPartitions=1).select(lit(json.dumps(metadata))).write.text(
        storage.join_path(path, _METADATA_DIR)
    )
