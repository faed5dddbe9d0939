"""Test top-k ranking, clustering and graph operators, with size limits lowered to partition small inputs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from reelmill.operators.cooccurrence import find_co_liked_movies
from reelmill.operators.factorization import FactorModel
from reelmill.operators.graphs import find_connected_components, compute_k_core
from reelmill.operators.matching import find_approximate_neighbours, find_top_matches
from reelmill.operators.recommendations import find_audiences, recommend_unseen
from reelmill.operators.tile_scores import RankingSettings
from reelmill.plans import load_equivalent_sql
from reelmill.plans.recommender import saved_model
from reelmill.sources.tables import read_table
from tests import awkward, by_hand
from tests.compare import assert_same_table, rows_of, run_sql, measure_shuffles

pytestmark = pytest.mark.side_by_side


def make_vectors_df(session, key, vectors):
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    return session.createDataFrame(rows, f"{key} bigint, features array<double>")


def check_neighbours_and_get_recall(neighbours, vectors):
    """Validate the neighbour lists and their cosine scores, and return recall against the exact top 10."""
    ids = sorted(key for key, vector in vectors.items() if vector.any())
    unit_vectors = np.array(
        [vectors[key] / np.linalg.norm(vectors[key]) for key in ids]
    )
    cosines = unit_vectors @ unit_vectors.T
    k = min(10, len(ids) - 1)
    np.fill_diagonal(cosines, -np.inf)
    rows = rows_of(neighbours)
    index = {key: i for i, key in enumerate(ids)}
    assert [row[:2] for row in rows] == [
        (key, rank) for key in ids for rank in range(1, k + 1)
    ]
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    exact_scores = np.array(
        [cosines[index[row[0]], index[row[2]]] for row in rows]
    ).reshape(-1, k)
    scores = np.array([row[3] for row in rows]).reshape(-1, k)
    np.testing.assert_allclose(scores, exact_scores, atol=1e-9)
    assert (np.diff(scores) <= 0).all()
    return (exact_scores >= np.sort(cosines)[:, [-k]] - 1e-9).mean()


def test_tiled_top_k_is_exact_and_breaks_ties_by_id(strained):
    rng = np.random.default_rng(0)
    queries = rng.random((40, 10))
    items = rng.random((9, 10))[rng.integers(9, size=70)]
    queries[3] = 0
    excluded = (
        [(0, item) for item in range(70)]
        + [(1, item) for item in range(67)]
        + [(2, 5), (2, 5)]
    )
    excluded += [(99, 1), (4, 99), (None, 1), (4, None)]
    matches = find_top_matches(
        make_vectors_df(strained, "query_id", queries),
        make_vectors_df(strained, "item_id", items),
        RankingSettings(k=12),
        strained.createDataFrame(excluded, "query_id bigint, item_id bigint"),
        block_rows=16,
    )
    expected = []
    for query, vector in enumerate(queries):
        candidates = [item for item in range(70) if (query, item) not in excluded]
        ranked = sorted(candidates, key=lambda item: -sum(vector * items[item]))[:12]
        expected += [(query, rank, item) for rank, item in enumerate(ranked, start=1)]
    assert rows_of(matches, "query_id", "place", "item_id") == expected


def make_model_and_dense_ratings(session):
    """Return a 400-user, 300-movie model and all user-movie pairs whose IDs differ modulo 100."""
    users = make_vectors_df(session, "user_id", np.arange(1.0, 401)[:, None])
    movies = make_vectors_df(session, "movie_id", np.arange(1.0, 301)[:, None])
    pairs = session.range(0, 120_000, 1, 2).selectExpr(
        "id div 300 AS user_id", "id % 300 AS movie_id"
    )
    return FactorModel(users, movies, 1), pairs.where("user_id % 100 != movie_id % 100")


def test_raters_are_shuffled_as_one_list_per_movie_and_tile(spark):
    model, rated_pairs = make_model_and_dense_ratings(spark)
    audiences = find_audiences(model, rated_pairs, k=2)
    assert measure_shuffles(audiences).rows < rated_pairs.count()
    expected = [
        (movie, rank, 400 - 100 * rank + movie % 100)
        for movie in range(300)
        for rank in (1, 2)
    ]
    assert rows_of(audiences, "movie_id", "place", "user_id") == expected


def test_rated_movies_are_shuffled_as_one_list_per_user_and_tile(spark):
    model, rated_pairs = make_model_and_dense_ratings(spark)
    recommendations = recommend_unseen(model, rated_pairs.union(rated_pairs), k=5)
    assert measure_shuffles(recommendations).rows < rated_pairs.count() / 10
    expected = [
        (user, rank, 300 - 100 * rank + user % 100)
        for user in range(400)
        for rank in (1, 2, 3)
    ]
    assert rows_of(recommendations, "user_id", "place", "movie_id") == expected


def with_batch_size(session, n_rows):
    session = session.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", n_rows)
    return session


def test_queries_are_ranked_in_batches_regardless_of_tile_size(spark):
    class BatchSizeCheckingSettings(RankingSettings):
        def rounded(self, scores):
            assert len(scores) <= 100, f"{len(scores)} queries are held at once"
            return scores

    session = with_batch_size(spark, 100)
    n_queries = 2000 * spark.sparkContext.defaultParallelism
    queries = session.range(n_queries).selectExpr(
        "id AS query_id", "array(id + 1D) AS features"
    )
    items = session.range(2000).selectExpr(
        "id AS item_id", "array(id + 1D) AS features"
    )
    excluded = queries.selectExpr("query_id", "1999 - query_id % 2 AS item_id")
    matches = find_top_matches(queries, items, BatchSizeCheckingSettings(k=1), excluded)
    assert rows_of(matches, "query_id", "item_id") == [
        (query, 1998 + query % 2) for query in range(n_queries)
    ]


@pytest.mark.parametrize("batch_rows", [1, 2, 5])
def test_top_k_is_independent_of_batch_boundaries(spark, batch_rows):
    session = with_batch_size(spark, batch_rows)
    base_id = 2**62
    users = [
        (base_id + user, [user + 1.0])
        for user in range(30)
        for _ in range(1 + user % 3)
    ]
    movies = [
        (movie, [float(movie // 2)])
        for movie in range(12)
        for _ in range(1 + movie % 2)
    ]
    rated_pairs = [
        (base_id + user, movie)
        for user in range(-3, 35)
        for movie in range(12)
        if user * movie % 5 == 2
    ]
    matches = find_top_matches(
        session.createDataFrame(
            [*users, (None, [1.0])], "query_id bigint, features array<double>"
        ),
        session.createDataFrame(
            [*movies, (None, [9.0])], "item_id bigint, features array<double>"
        ),
        RankingSettings(k=3),
        session.createDataFrame(rated_pairs, "query_id bigint, item_id bigint"),
        block_rows=16,
    )
    ranked_movies = sorted(range(12), key=lambda movie: -(movie // 2))
    expected = []
    for user in range(base_id, base_id + 30):
        unseen = [movie for movie in ranked_movies if (user, movie) not in rated_pairs]
        expected += [
            (user, rank, movie) for rank, movie in enumerate(unseen[:3], start=1)
        ]
    assert rows_of(matches, "query_id", "place", "item_id") == expected


def test_approximate_neighbours_have_high_recall_with_duplicate_vectors(strained):
    vectors = np.random.default_rng(0).random((4500, 10))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = find_approximate_neighbours(
        make_vectors_df(strained, "id", vectors), block_rows=500
    )
    assert check_neighbours_and_get_recall(neighbours, dict(enumerate(vectors))) >= 0.95


@pytest.mark.parametrize("n_users", [3, None])
def test_approximate_neighbours_are_exact_for_small_input(spark, tmp_path, n_users):
    factors = sorted(awkward.tables()["user_factors"])[:n_users]
    data_dir = awkward.write_tables(tmp_path, {"user_factors": factors})
    neighbours = saved_model.approx_similar_users(spark, data_dir)
    assert check_neighbours_and_get_recall(neighbours, by_hand.vectors(factors)) == 1


def test_sharded_cooccurrence_counts_match_reference_sql(strained, awkward_dir):
    co_liked = find_co_liked_movies(
        read_table(strained, awkward_dir, "ratings"), likes_per_shard=20
    )
    assert_same_table(
        co_liked, run_sql(load_equivalent_sql(saved_model.co_liked_movies), awkward_dir)
    )


def test_users_are_clustered_around_saved_centroids(spark, sample_dir, tmp_path):
    members = saved_model.user_taste_clusters(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    vectors = by_hand.vectors(read_table(spark, sample_dir, "user_factors").collect())
    assert sorted(members.user_id) == sorted(vectors) and set(
        members.cluster_no
    ) == set(range(8))
    points = np.array([vectors[user] for user in members.user_id])
    means = np.array(
        [
            points[members.cluster_no == cluster_no].mean(axis=0)
            for cluster_no in range(8)
        ]
    )
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    np.testing.assert_allclose(
        members.distance, distances[members.index, members.cluster_no]
    )
    assert (
        members.cluster_size == members.groupby("cluster_no").user_id.transform("size")
    ).all()
    assert (distances.argmin(axis=1) == members.cluster_no).mean() >= 0.95
    assert (members.distance**2).sum() < 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    centroids = rows_of(
        spark.read.parquet(str(tmp_path / "centres")), "cluster_no", "centre"
    )
    np.testing.assert_allclose([centroid for _, centroid in centroids], means)


@pytest.mark.parametrize("n_tastes", [1, 2])
def test_equal_vectors_share_a_cluster(spark, tmp_path, n_tastes):
    factors = [(user, [float(user % n_tastes)] * 10) for user in range(20)] + [
        (20, [1.0])
    ]
    data_dir = awkward.write_tables(tmp_path, {"user_factors": factors})
    members = saved_model.user_taste_clusters(spark, data_dir)
    assert rows_of(members, "cluster_size", "distance") == [(20 // n_tastes, 0.0)] * 20


@pytest.mark.parametrize(
    "job", [saved_model.approx_similar_users, saved_model.user_taste_clusters]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("few_edges", [30, 10_000])
def test_long_chain_forms_one_connected_component(spark, few_edges):
    movies = random.Random(0).sample(range(1000), 301)
    chain = [(user, movies[user + offset]) for user in range(300) for offset in (0, 1)]
    edges = spark.createDataFrame(
        [*chain, (400, 2000), (401, 2000)], "user_id bigint, movie_id bigint"
    )
    components = (
        find_connected_components(edges, few_edges)
        .groupBy("component", "n_users", "n_movies")
        .count()
    )
    assert rows_of(components) == [(0, 300, 301, 601), (400, 2, 1, 3)]


def test_k_core_converges_after_cascading_removals(spark):
    band = [(user, user + offset) for user in range(400) for offset in range(5)]
    # The biclique stays in the k-core, along with the end of the band connected to it.
    biclique = [(1000 + user, 1000 + movie) for user in range(6) for movie in range(6)]
    connecting_edges = [
        (1000 + user, movie) for user in range(5) for movie in range(399, 404)
    ]
    core_edges = edges = {*band, *biclique, *connecting_edges}
    while True:
        user_degrees, movie_degrees = (
            Counter(edge[endpoint] for edge in core_edges) for endpoint in (0, 1)
        )
        remaining_edges = {
            (user, movie)
            for user, movie in core_edges
            if user_degrees[user] >= 5 and movie_degrees[movie] >= 5
        }
        if remaining_edges == core_edges:
            break
        core_edges = remaining_edges

    result = compute_k_core(
        spark.createDataFrame(sorted(edges), "user_id bigint, movie_id bigint")
    )
    expected = [
        (side, *node)
        for side, degrees in (("movie", movie_degrees), ("user", user_degrees))
        for node in degrees.items()
    ]
    assert rows_of(result.where("in_core"), "side", "id", "n_core_links") == sorted(
        expected
    )
    assert len(biclique) < len(core_edges) < len(band)
