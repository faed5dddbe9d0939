"""Test top-k search and embedding deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelmill.llm import embedding_dedup, queries
from reelmill.llm.ball_tree import BallTree
from reelmill.llm.embedding_dedup import (
    ForestConfig,
    decode,
    encode,
    find_near_duplicate_vectors,
)
from reelmill.llm.equivalents import TOP_INNER_PRODUCTS_SQL
from reelmill.llm.top_k_search import search_top_k
from tests.compare import assert_same_table, rows_of
from tests.llm.rows import embeddings, run_sql, connected_components

pytestmark = pytest.mark.side_by_side

INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [math.inf, 1.0]),
]


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], vector))
            for i, vector in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        results += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("shard_rows", "block_queries"), [(10_000, 10_000), (150, 8), (4, 100)]
)
def test_search_with_ties_is_exact_for_any_shard_size(
    strained, shard_rows, block_queries
):
    n_vectors = 600 if shard_rows > 4 else 30
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-2, 3, (n_vectors, 3)).tolist())
    )
    vectors |= {
        1000: [0, 0, 0],
        1025: [],
        1050: [5],
        1075: [2**30 + 1, 2**30 + 3, 1],
        1076: [2**30 + 5, 7, 9],
    }
    vectors[2001] = [2**32 + 1, -(2**32), 3]
    df = embeddings(
        strained, [*vectors.items(), (3, vectors[3]), (None, [9])], "bigint"
    )
    result_df = search_top_k(
        df.filter("vec_id % 25 = 0"), df, 10, shard_rows, block_queries
    )
    assert rows_of(result_df) == brute_force_top_k(
        vectors, [i for i in vectors if i % 25 == 0], 10
    )


def test_search_accepts_large_magnitudes_unless_a_result_score_overflows(
    spark, tmp_path
):
    def run_search(name: str, vectors: list[list[float]]) -> list[tuple]:
        df = embeddings(spark, enumerate(vectors), "float")
        df.write.parquet(str(tmp_path / name / "embeddings.parquet"))
        return rows_of(queries.top_inner_products(spark, str(tmp_path / name)))

    actual = run_search(
        "fitting", [[0.5, 0.1], [3e6, 0.0], [0.1, 0.1], [-0.5, 0.0, 3e38]]
    )
    assert actual == [
        (0, 1, 1, 1_572_864_000_000),
        (0, 2, 2, 614 * 102),
        (0, 3, 3, -512 * 512),
    ]
    with pytest.raises(OverflowError):
        run_search("overflowing", [[0.5], [-3e38]])
    df = embeddings(spark, [(0, [1e200, 1.0]), (1, [-1e200, 0.0]), (2, [0.0, 1e300])])
    assert rows_of(search_top_k(df.filter("vec_id = 0"), df, k=1)) == [(0, 1, 2, 1e300)]


def test_each_vector_is_shuffled_once_regardless_of_query_block_count(
    spark, monkeypatch
):
    df = embeddings(
        spark, enumerate(np.random.default_rng(4).random((200, 3)).tolist())
    )
    shuffled_counts = []
    original_repartition = type(df).repartition

    def repartition_spy(input_df, *keys):
        shuffled_counts.append(input_df.filter("asks = 0").count())
        return original_repartition(input_df, *keys)

    monkeypatch.setattr(type(df), "repartition", repartition_spy)
    assert search_top_k(df, df, k=2, shard_rows=10, block_queries=7).count() == 400
    assert len(shuffled_counts) == 3 and sum(shuffled_counts) == 200


def test_search_skips_invalid_vectors_and_returns_all_when_fewer_than_k(spark):
    df = embeddings(spark, [*INVALID_VECTORS, (1, [1.0, 0.5]), (2, [-2.0, 0.5])])
    assert rows_of(search_top_k(df, df)) == [(1, 1, 2, -1.75), (2, 1, 1, -1.75)]
    empty_df = embeddings(spark, [])
    assert (
        rows_of(search_top_k(empty_df, df)) == rows_of(search_top_k(df, empty_df)) == []
    )


def test_ball_tree_pruning_improves_with_shared_lower_bound():
    points = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    tree = BallTree(np.arange(len(points)), points, leaf_size=32)
    query_ids = np.arange(20)
    baseline = tree.search(query_ids, points[query_ids], np.full(20, -(2**62)), 5)
    baseline_n_scored = tree.n_scored
    bounded = tree.search(query_ids, points[query_ids], baseline.scores[:, -1], 5)
    assert (bounded.ids == baseline.ids).all()
    assert (
        tree.n_scored - baseline_n_scored < baseline_n_scored < 0.1 * 20 * len(points)
    )


def test_sample_top_inner_products_match_sql(spark, sample_dir):
    assert_same_table(
        queries.top_inner_products(spark, sample_dir),
        run_sql(TOP_INNER_PRODUCTS_SQL, sample_dir),
    )


def brute_force_adjacency(points: np.ndarray) -> np.ndarray:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(points), dtype=bool)


def test_forest_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    points, orthogonal = rng.standard_normal((2, 2000, 64))
    orthogonal -= (
        points
        * (orthogonal * points).sum(1, keepdims=True)
        / (points**2).sum(1, keepdims=True)
    )
    orthogonal *= np.linalg.norm(points, axis=1, keepdims=True) / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    cosines = np.where(np.arange(2000) % 4, 0.9501, 0.9499)[:, None]
    points = np.vstack(
        [points, 3 * (cosines * points + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    df = embeddings(spark, enumerate(points.tolist()))
    actual = np.array(
        rows_of(
            find_near_duplicate_vectors(
                df, forest=ForestConfig(leaf_rows=16, cell_rows=500)
            )
        )
    )
    expected_degrees = brute_force_adjacency(points).sum(axis=1)
    assert (actual[:, 1] <= expected_degrees).all()
    assert actual[:, 1].sum() >= 0.98 * expected_degrees.sum() > 0
    assert (
        actual[:, 2] == np.where(actual[:, 1], actual[:, 0] % 2000, actual[:, 0])
    ).all()


def test_link_counts_are_exact_for_dense_cluster_duplicates_and_chain(strained):
    rng = np.random.default_rng(3)
    cluster = 1 + 0.17 * rng.standard_normal((1300, 8))
    angles = np.arange(8) * 0.25
    chain = np.pad(
        np.stack([np.cos(angles), -np.sin(angles)], axis=1), [(0, 0), (0, 6)]
    )
    points = np.vstack(
        [
            chain,
            cluster,
            np.tile(-cluster[0], (40, 1)),
            cluster[:5],
            rng.standard_normal((50, 8)),
        ]
    )
    singletons = [*INVALID_VECTORS, (-5, [0.0] * 8), (-6, [])]
    rows = [
        *enumerate(points.tolist()),
        (9, points[9].tolist()),
        (None, [1.0]),
        *singletons,
    ]
    result_df = find_near_duplicate_vectors(
        embeddings(strained, rows), forest=ForestConfig(cell_rows=64, spill=0.2)
    )

    adjacency = brute_force_adjacency(points)
    edges = [
        (row, int(other))
        for row in range(len(points))
        for other in np.flatnonzero(adjacency[row])[:20]
    ]
    component_ids = connected_components(range(len(points)), edges)
    expected = [
        (i, adjacency[i].sum(), component_ids[i], i == component_ids[i])
        for i in range(len(points))
    ]
    assert rows_of(result_df) == sorted(
        [*expected, *((i, 0, i, True) for i, _ in singletons)]
    )


def test_chain_verification_cost_is_linear_in_link_count(spark, monkeypatch):
    original_verify = embedding_dedup._verify_pairs
    candidate_counts = []
    monkeypatch.setattr(embedding_dedup, "_verify_tiles", None)
    monkeypatch.setattr(
        embedding_dedup,
        "_verify_pairs",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    random_walk = np.random.default_rng(5).standard_normal((4030, 64)).cumsum(axis=0)
    for points in (
        (random_walk[30:] - random_walk[:-30])[:n_vectors] for n_vectors in (2000, 4000)
    ):
        actual = np.array(
            rows_of(
                find_near_duplicate_vectors(
                    embeddings(spark, enumerate(points.tolist()))
                )
            )
        )
        n_links = brute_force_adjacency(points).sum() / 2
        assert (
            0.99 * n_links
            <= actual[:, 1].sum() / 2
            <= candidate_counts[-1]
            < 1.5 * n_links
        )
    assert candidate_counts[1] < 2.2 * candidate_counts[0]


@pytest.mark.parametrize("width", [1, 3, 64, 768])
def test_quantization_error_is_within_reported_bound(width):
    points = np.random.default_rng(width).standard_cauchy((500, width))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    codes, error_bounds = encode(points)
    angles = 2 * np.arcsin(np.linalg.norm(decode(codes, width) - points, axis=1) / 2)
    assert {len(code) for code in codes.to_pylist()} == {width}
    assert (angles < error_bounds).all()
    assert (error_bounds < angles + 1e-4).all()


def test_candidate_component_splits_where_exact_similarity_is_below_threshold(strained):
    max_angle = np.arccos(0.95)
    angles = np.cumsum(
        [0.1, max_angle - 1e-7, max_angle + 1e-7, 0, max_angle - 1e-7, max_angle + 1e-7]
    )
    df = embeddings(
        strained, enumerate(np.stack([np.cos(angles), np.sin(angles)], axis=1).tolist())
    )
    actual = rows_of(
        find_near_duplicate_vectors(df), "vec_id", "n_links", "component_id"
    )
    assert actual == [(0, 1, 0), (1, 1, 0), (2, 2, 2), (3, 2, 2), (4, 2, 2), (5, 0, 5)]


def test_dedup_handles_short_vectors_extreme_magnitudes_and_empty_input(spark):
    df = embeddings(spark, [(1, [1e300]), (2, [1e-300, 0.0]), (3, [0.0, 1.0])])
    assert rows_of(find_near_duplicate_vectors(df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
    assert rows_of(find_near_duplicate_vectors(embeddings(spark, []))) == []


def test_sample_dedup_returns_one_row_per_vector(spark, sample_dir):
    table = run_sql(
        "SELECT vec_id, embedding FROM embeddings ORDER BY vec_id", sample_dir
    )
    n_links = brute_force_adjacency(np.array(table["embedding"].to_pylist())).sum(
        axis=1
    )
    actual = rows_of(
        queries.embedding_duplicates(spark, sample_dir), "vec_id", "n_links"
    )
    assert actual == list(zip(table["vec_id"].to_pylist(), n_links))
