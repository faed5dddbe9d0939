"""Import a pretrained MLlib ALS model without retraining it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, when

from reelmill.functions.numbers import root_mean_square
from reelmill.functions.ratings import prediction_error
from reelmill.functions.vectors import is_valid_vector
from reelmill.operators.factorization import load_model, save_model
from reelmill.operators.sides import SIDES, explode_sides, union_sides
from reelmill.operators.splits import ORDER_BY_ROW, TRAIN_FRACTION, split_train_test
from reelmill.plans.recommender.promotion import SERVICE_DIR
from reelmill.plans.recommender.training import score_holdout
from reelmill.sources.files import write_table
from reelmill.sources.mllib import find_missing_block, read_als_folder
from reelmill.sources.runs import start_run
from reelmill.sources.storage import join_path, mark_finished, resolve_output_folder
from reelmill.sources.tables import read_table

log = logging.getLogger(__name__)


def inspect_saved_model(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return ``(side, id, features, fault)`` for each factor vector; ``fault`` is null for valid vectors.

    Raises if the directory is incomplete, contains a different model type, or has duplicate or null IDs.
    """
    factors_by_side, rank = read_als_folder(spark, model_dir)
    vectors = union_sides(
        *(
            factors_by_side[side].withColumnRenamed("id", id_col)
            for side, id_col in SIDES.items()
        )
    )
    if (
        invalid_key := vectors.groupBy("side", "id")
        .count()
        .filter("count > 1 OR id IS NULL")
        .first()
    ):
        raise ValueError(
            f"The model in {model_dir} has {invalid_key['count']} vectors for the {invalid_key.side} {invalid_key.id}"
        )
    reject_reason = when(
        array_size("features").eqNullSafe(rank), "not finite"
    ).otherwise("wrong length")
    return vectors.withColumn(
        "fault", when(is_valid_vector("features", rank), None).otherwise(reject_reason)
    )


def adopt_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Validate a saved MLlib model (``model`` under ``data_dir`` by default) and publish it for serving.

    Creates a run under ``service`` with valid vectors in ``model``, invalid ones in ``rejected_vectors``,
    and the holdout ``predictions`` and ``metrics``. It atomically replaces the previous run and becomes
    the starting point for ``retrain_and_promote``. Returns the scored row count and RMSE for each vector.
    """
    model_dir = model_dir or join_path(data_dir, "model")
    source_vectors = inspect_saved_model(spark, model_dir)
    train, test = split_train_test(
        read_table(spark, data_dir, "ratings"), ORDER_BY_ROW, train_share
    )
    for side, id_col in SIDES.items():
        if (
            block := find_missing_block(spark, model_dir, side, train.select(id_col))
        ) is not None:
            raise ValueError(
                f"The model in {model_dir} is incomplete: its {side} factors lack part {block}"
            )

    run_dir = start_run(
        spark,
        join_path(
            resolve_output_folder(spark, output_dir, "adopt_saved_model"), SERVICE_DIR
        ),
    )
    rejected = write_table(
        source_vectors.dropna(subset="fault"), join_path(run_dir, "rejected_vectors")
    )
    log.info("Left %d vectors of %s out", rejected.count(), model_dir)
    model = save_model(load_model(spark, model_dir), join_path(run_dir, "model"))
    predictions, _ = score_holdout(model, train, test, run_dir, data_type="double")
    mark_finished(spark, run_dir)

    errors = explode_sides(
        predictions.select(*SIDES.values(), prediction_error().alias("error"))
    ).groupBy("side", "id")
    metrics = errors.agg(
        count("*").alias("n_scored"), root_mean_square(col("error")).alias("rmse")
    )
    imported = source_vectors.select("side", "id").join(
        union_sides(model.users, model.movies), ["side", "id"], "left"
    )
    return imported.join(metrics, ["side", "id"], "left").fillna({"n_scored": 0})
