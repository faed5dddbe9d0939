"""Test importing and exporting ALS models in MLlib's saved model format."""

from __future__ import annotations

import json
import math
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel

from reelmill.functions.ratings import is_valid_rating
from reelmill.operators.factorization import FitSettings, load_model
from reelmill.operators.splits import ORDER_BY_ROW, split_train_test
from reelmill.plans.recommender.adoption import adopt_saved_model
from reelmill.plans.recommender.promotion import retrain_and_promote
from reelmill.sources.files import read_predictions
from reelmill.sources.mllib import find_missing_block, write_als_folder
from reelmill.sources.runs import latest_finished_run
from reelmill.sources.tables import read_table
from tests import awkward
from tests.compare import rows_of
from tests.test_training import SYNTHETIC_RATINGS, read_metrics


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Return a data directory containing an underfit MLlib ``model``, and its test set predictions."""
    data_dir = tmp_path_factory.mktemp("mllib")
    awkward.add_file(
        data_dir,
        "ratings",
        [(i, user and user % 2**31, *rest) for i, user, *rest in SYNTHETIC_RATINGS],
    )
    train_df, test_df = (
        df.filter(is_valid_rating())
        for df in split_train_test(
            read_table(spark, str(data_dir), "ratings"), ORDER_BY_ROW
        )
    )
    als = ALS(
        rank=4,
        maxIter=1,
        regParam=2.0,
        userCol="user_id",
        itemCol="movie_id",
        coldStartStrategy="drop",
    )
    model = als.setNonnegative(True).setNumBlocks(2).setSeed(1).fit(train_df)
    model.write().overwrite().save(str(data_dir / "model"))
    return data_dir, model.transform(test_df)


def snapshot_folder(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_imported_model_matches_mllib_scores_and_is_the_retraining_baseline(
    spark, trained, tmp_path
):
    data_dir, predictions = trained
    model_snapshot = snapshot_folder(data_dir / "model")
    vectors = adopt_saved_model(spark, str(data_dir), str(tmp_path))
    run_dir = latest_finished_run(spark, str(tmp_path / "service"))
    rmse = RegressionEvaluator(labelCol="rating").evaluate(predictions)
    assert read_metrics(Path(run_dir))["rmse"] == pytest.approx(rmse)
    n_scored = read_predictions(spark, f"{run_dir}/predictions").count()
    assert (
        n_scored
        == predictions.count()
        == sum(n for (n,) in rows_of(vectors, "n_scored")) / 2
    )
    assert snapshot_folder(data_dir / "model") == model_snapshot

    decision = retrain_and_promote(spark, str(data_dir), str(tmp_path), seed=7).first()
    assert decision.promoted and decision.saved_rmse == pytest.approx(rmse)
    promoted_model = load_model(
        spark, f"{latest_finished_run(spark, str(tmp_path / 'service'))}/model"
    )
    assert promoted_model.settings == FitSettings(seed=7)


@pytest.mark.parametrize(
    "lost",
    [
        "metadata",
        "itemFactors",
        "userFactors/_SUCCESS",
        "userFactors/part-*",
        "userFactors/part-00000-*",
        "userFactors/part-00001-*",
    ],
)
def test_incomplete_model_directory_fails_before_publishing(
    spark, trained, tmp_path, lost
):
    def get_ignored_names(folder: str, names: list[str]) -> list[str]:
        return [name for name in names if Path(folder, name).match(lost)]

    shutil.copytree(trained[0] / "model", tmp_path / "copy", ignore=get_ignored_names)
    with pytest.raises(ValueError, match="incomplete"):
        adopt_saved_model(
            spark,
            str(trained[0]),
            str(tmp_path / "root"),
            model_dir=str(tmp_path / "copy"),
        )
    assert not (tmp_path / "root").exists()


def test_block_without_rated_ids_is_not_reported_missing(spark, tmp_path):
    ratings = spark.range(900).selectExpr(
        "int(2 * id) AS user", "int(id % 3 * 4) AS item", "3.0 AS rating"
    )
    ALS(rank=1, maxIter=1, seed=1).setNumBlocks(4).fit(ratings).save(
        str(tmp_path / "model")
    )
    assert len(list((tmp_path / "model" / "userFactors").glob("part-*"))) == 2
    assert (
        find_missing_block(
            spark, str(tmp_path / "model"), "user", ratings.select("user")
        )
        is None
    )
    # The model's three movies can plausibly share one block, even if many more were rated after training.
    assert (
        find_missing_block(spark, str(tmp_path / "model"), "movie", spark.range(900))
        is None
    )


def test_rejects_unsupported_model_type(spark, trained, tmp_path):
    ALS().save(str(tmp_path / "estimator"))
    with pytest.raises(ValueError, match="another kind"):
        adopt_saved_model(spark, str(trained[0]), model_dir=str(tmp_path / "estimator"))


def test_exported_model_loads_in_mllib_and_invalid_vectors_are_reported(
    spark, trained, tmp_path
):
    def write_model(name: str, rows: list[tuple]) -> str:
        vectors = spark.createDataFrame(
            rows, "id bigint, features array<float>"
        ).coalesce(1)
        write_als_folder(
            {"user": vectors, "movie": vectors.filter("id = 1")},
            2,
            str(tmp_path / name),
        )
        return str(tmp_path / name)

    model_dir = write_model(
        "model", [(1, [1.0, 2.0]), (2, [0.0, 0.0]), (3, [1.0]), (4, [math.nan, 1.0])]
    )
    user_movie_pairs = spark.createDataFrame(
        [(1, 1), (9, 1)], "userId int, movieId int"
    )
    assert rows_of(ALSModel.load(model_dir).transform(user_movie_pairs)) == [
        (1, 1, 5.0)
    ]

    vectors = adopt_saved_model(
        spark, str(trained[0]), str(tmp_path / "root"), model_dir=model_dir
    )
    assert rows_of(vectors.dropna(subset="features"), "side", "id") == [
        ("movie", 1),
        ("user", 1),
        ("user", 2),
    ]
    run_dir = Path(latest_finished_run(spark, str(tmp_path / "root" / "service")))
    rejected_df = spark.read.parquet(str(run_dir / "rejected_vectors"))
    assert rows_of(rejected_df, "id", "fault") == [
        (3, "wrong length"),
        (4, "not finite"),
    ]
    assert json.loads((run_dir / "model" / "settings.json").read_text()) == {"rank": 2}

    with pytest.raises(ValueError, match="2 vectors"):
        adopt_saved_model(
            spark,
            str(trained[0]),
            model_dir=write_model("doubled", [(2, [1.0, 2.0])] * 2),
        )
    with pytest.raises(PySparkException, match="cannot hold"):
        write_model("wide", [(2**31, [1.0, 2.0])])
