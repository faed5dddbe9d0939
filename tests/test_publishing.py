"""Tests for training from CSV files, serving published predictions, and model promotion."""

from __future__ import annotations

import math

import pytest

from reelmill.operators.factorization import load_model
from reelmill.operators.prediction_store import PredictionStore
from reelmill.plans.recommender import promotion, training
from reelmill.sources.files import RATING_HEADER, read_predictions, read_ratings
from reelmill.sources.runs import latest_finished_run, start_run
from tests import awkward
from tests.compare import assert_same_table, get_physical_plan, rows_of
from tests.test_training import SYNTHETIC_RATINGS, read_metrics, filter_valid_ratings

pytestmark = pytest.mark.side_by_side

HEADER = "userId,movieId,rating,timestamp,prediction\n"


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    # The malformed lines are synthetic.
    files = {
        "a.csv": '\nrating,note,movieId,userId\r\n4.5,"x,y",1,10.0\r\n\n5.5,,1,10\n1e0,,1,10\n3,,2,-11\n',
        "b.csv": "userId,movieId,rating,rating\n1,1,1,1\n",
        "c.csv": f'{RATING_HEADER}\n10,2,2,7\n 10,2,2,7\n10,1\n-11,1,1,x\n"10",2,0.5,9\n12,1,5,9',
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    output_dir = tmp_path / "out"
    predictions_df = training.train_from_csv_files(
        spark, str(tmp_path / "in"), str(output_dir), csv_files=True
    )

    assert rows_of(predictions_df.drop("prediction")) == [(3, 6, 10, 2, 0.5)]
    assert rows_of(read_ratings(spark, str(output_dir / "train"))) == [
        (-11, 1, 1.0, None),
        (-11, 2, 3.0, None),
        (10, 1, 4.5, None),
        (10, 2, 2.0, 7),
    ]
    assert rows_of(read_ratings(spark, str(output_dir / "test"))) == [
        (10, 2, 0.5, 9),
        (12, 1, 5.0, 9),
    ]
    assert rows_of(spark.read.parquet(str(output_dir / "invalid_lines"))) == [
        (1, 5, "5.5,,1,10"),
        (1, 6, "1e0,,1,10"),
        (3, 3, " 10,2,2,7"),
        (3, 4, "10,1"),
    ]
    assert rows_of(spark.read.parquet(str(output_dir / "skipped_files"))) == [
        (2, "userId,movieId,rating,rating")
    ]
    assert spark.read.parquet(str(output_dir / "column_types")).count() == 12
    assert read_metrics(output_dir)["rmse"] == pytest.approx(
        abs(predictions_df.first().prediction - 0.5)
    )


def test_trains_on_stored_lines_from_sample_dataset(spark, sample_dir, tmp_path):
    predictions_df = training.train_from_csv_files(spark, sample_dir, str(tmp_path))
    assert predictions_df.columns == [
        "file_id",
        "line_no",
        "user_id",
        "movie_id",
        "rating",
        "prediction",
    ]
    assert predictions_df.count() == read_metrics(tmp_path)["n_scored"]


def test_prediction_store_loads_part_files_in_name_order_and_is_replaced_atomically(
    spark, tmp_path
):
    parts_dir = tmp_path / "first"
    replacement_path = tmp_path / "second.csv"
    parts_dir.mkdir()
    (parts_dir / "part-1.csv").write_text(
        HEADER + "9,3,,,2.5\n4,4,1.0,1,2.5\n4,5,1.0,1,2.5\n6,1,1.0,1,\n"
    )
    (parts_dir / "part-0.csv").write_text(
        HEADER + ",,,,\n9,1,3.0,5,NaN\n9,2,3.0,5,-1.0\n"
    )
    store = PredictionStore(spark, str(tmp_path / "store"))
    store.load(str(parts_dir))
    assert rows_of(
        store.rows(), "pos", "user_id", "place", "is_answer", "list_pos"
    ) == [
        (1, 9, 3, False, 0),
        (2, 9, 2, False, 0),
        (3, 9, 1, True, 0),
        (4, 4, 1, True, 1),
        (5, 4, 2, False, 1),
        (6, 6, 1, False, 2),
    ]
    assert rows_of(store.user_list()) == [(0, 9), (1, 4), (2, 6)]
    assert rows_of(store.best_of(9), "movie_id", "rating", "prediction") == [
        (3, None, 2.5)
    ]
    assert store.best_of(6).isEmpty() and math.isnan(
        store.of_user(9).filter("pos = 1").first().prediction
    )
    assert "EqualTo(user_id,9)" in get_physical_plan(store.of_user(9).select("pos"))

    snapshot_df = PredictionStore(spark, str(tmp_path / "store")).rows()
    replacement_path.write_text(
        HEADER.replace("userId,movieId", "movieId,userId") + "1,2,3.0,4,5.0\n"
    )
    with pytest.raises(Exception, match="header"):
        store.load(str(replacement_path))
    replacement_path.write_text(HEADER + "1,2,3.0,4,5.0\n")
    store.load(str(replacement_path))
    assert (
        snapshot_df.count(),
        PredictionStore(spark, str(tmp_path / "store")).rows().count(),
    ) == (6, 1)


def test_promotes_better_model_and_rejects_worse_model(spark, tmp_path):
    user_ids, movie_ids = (
        {row[col_index] for row in filter_valid_ratings(SYNTHETIC_RATINGS)}
        for col_index in (1, 2)
    )
    tables = {
        "ratings": SYNTHETIC_RATINGS,
        "user_factors": [
            (user_id, [0.5] * (10 if user_id % 2 else 3)) for user_id in user_ids
        ],
        "movie_factors": [(movie_id, [0.5] * 10) for movie_id in movie_ids],
    }
    data_dir = awkward.write_tables(tmp_path / "tables", tables)
    output_dir = str(tmp_path / "out")
    first_run = promotion.retrain_and_promote(spark, data_dir, output_dir).first()
    test_rows = filter_valid_ratings(
        SYNTHETIC_RATINGS[len(SYNTHETIC_RATINGS) * 4 // 5 :]
    )
    common_rows = [row for row in test_rows if row[1] % 2 and row[1] != 5]
    assert (first_run.n_saved, first_run.n_fresh, first_run.n_common) == (
        len(common_rows) + 1,
        len(test_rows) - 2,
        len(common_rows),
    )
    assert first_run.saved_rmse == pytest.approx(
        math.sqrt(sum((row[3] - 2.5) ** 2 for row in common_rows) / len(common_rows))
    )
    assert first_run.promoted and first_run.fresh_rmse < 0.3 * first_run.baseline_rmse
    serving_dir = latest_finished_run(spark, f"{output_dir}/service")
    n_published = read_predictions(spark, f"{serving_dir}/predictions").count()
    assert n_published == read_metrics(serving_dir)["n_scored"] == first_run.n_fresh

    start_run(spark, f"{output_dir}/service")
    assert latest_finished_run(spark, f"{output_dir}/service") == serving_dir
    second_run = promotion.retrain_and_promote(
        spark, data_dir, output_dir, train_share=0.1
    ).first()
    assert not second_run.promoted
    serving_model = promotion.load_serving_model(spark, output_dir, data_dir)
    assert_same_table(
        serving_model.movies, load_model(spark, f"{serving_dir}/model").movies
    )
