"""Test the Jaccard similarity join and its helpers against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from reelmill.llm import jaccard_join, queries
from reelmill.llm.arrays import rebatch_by_key
from reelmill.llm.components import component_roots, id_component_roots
from reelmill.llm.count_tree import CountForest
from reelmill.llm.equivalents import JACCARD_COMPONENTS_SQL
from reelmill.llm.jaccard_join import drop_near_duplicates, find_similar_documents
from reelmill.llm.shingles import RarityModel, ShingleSets
from tests.compare import assert_same_table, rows_of
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    documents,
    generate_zipf_words,
    run_sql,
    connected_components,
)

pytestmark = pytest.mark.side_by_side


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    pairs = combinations(filter(sets.get, sets), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    component = connected_components(sets, edges)
    return sorted(
        (i, len(sets[i]), component[i], sum(i in edge for edge in edges)) for i in sets
    )


def make_corpus() -> dict[int, str | None]:
    """Build a corpus with edge cases, near-duplicates, an edit chain, ties at both thresholds and a shared passage."""
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "A",
        "two Words",
        "TWO\twords",
        "é b",
        "É b",
        "long " * 7 + "end",
    ]
    for n_words, n_edits, chained in [
        (150, 40, False),
        (120, 12, True),
        (12, 4, False),
    ]:
        words = generate_zipf_words(rng, n_words)
        for _ in range(n_edits):
            edited = list(words)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(n_words)] = f"typo{rng.randrange(9)}"
            texts.append(" ".join(edited))
            words = edited if chained else words
    for length in (22, 20, 19, 44, 36, 35):
        texts.append(" ".join(f"{length > 30}{pos}" for pos in range(length)))
    passage = generate_zipf_words(rng, 60, stem="shared")
    texts += [
        " ".join(passage + generate_zipf_words(rng, rng.randrange(30)))
        for _ in range(25)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("size", "percent", "block_texts"), [(3, 90, 1024), (5, 80, 7)]
)
def test_jaccard_join_matches_brute_force(strained, size, percent, block_texts):
    texts = make_corpus()
    rows = [*texts.items(), *list(texts.items())[15:25], (None, "a")]
    joined = find_similar_documents(
        documents(strained, rows), size, percent, block_texts
    )
    assert rows_of(joined) == brute_force_clusters(texts, size, percent)


@pytest.fixture
def texts_shuffled(monkeypatch) -> list[int]:
    """Record how many texts each join shuffles for verification."""
    counts, by_tile = [], jaccard_join.by_tile

    def by_tile_spy(df):
        if "text" in df.columns:
            counts.append(df.count())
        return by_tile(df)

    monkeypatch.setattr(jaccard_join, "by_tile", by_tile_spy)
    return counts


def test_shuffle_volume_scales_linearly_with_chain_length(spark, texts_shuffled):
    for n_texts in (400, 800):
        rows = [
            (i, " ".join(f"w{3 * i + pos}" for pos in range(40)))
            for i in range(n_texts)
        ]
        actual = Counter(
            rows_of(
                find_similar_documents(documents(spark, rows), 5, 80, 8),
                "component_id",
                "n_links",
            )
        )
        assert actual == {(0, 1): 2, (0, 2): n_texts - 2}
    assert texts_shuffled[1] < 2.4 * texts_shuffled[0]


def test_long_texts_sharing_only_a_quote_are_pruned_before_verification(
    spark, texts_shuffled
):
    quote = [f"quoted{pos}" for pos in range(2000)]
    words = [
        [f"w{i}x{pos}" for pos in range(14_000 + 100 * i)] + quote for i in range(8)
    ]
    texts = dict(enumerate(map(" ".join, [*words, words[7][1500:]])))
    assert rows_of(
        find_similar_documents(documents(spark, texts.items()))
    ) == brute_force_clusters(texts, 5, 80)
    assert texts_shuffled == [2]


def test_sample_components_match_sql_reference(spark, sample_dir):
    assert_same_table(
        queries.jaccard_components(spark, sample_dir),
        run_sql(JACCARD_COMPONENTS_SQL, sample_dir),
    )


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark, [(5, "a b c"), (2, "A  b c"), (9, "other"), (1, ""), (3, "")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id") == [(1,), (2,), (3,), (9,)]


def test_empty_input_produces_no_matches(spark):
    assert rows_of(find_similar_documents(documents(spark, []))) == []


def test_rarity_model_only_changes_shingle_order():
    texts = pa.array(["a b c d a b c", "", "x", *["a b c"] * 5], pa.string())
    baseline = ShingleSets.of(texts, 3)
    ordered = ShingleSets.of(texts, 3, RarityModel.of(texts, 3))
    assert baseline.sizes.tolist() == ordered.sizes.tolist() == [4, 0, 1, 1, 1, 1, 1, 1]
    assert ordered.keys[3] == ordered.keys[-1]


def test_count_forest_returns_each_candidate_pair_once_and_prunes_by_bounding_box():
    rng = np.random.default_rng(4)
    points = np.repeat(rng.poisson(np.arange(1, 61)[:, None], (60, 16)), 5, axis=0)
    points += rng.integers(0, 2, points.shape)
    comparison_counts = []

    def is_candidate(rows, other_rows):
        comparison_counts.append(len(rows))
        return rows != other_rows

    pair_batches = CountForest(points, np.array([0, 299, 300])).surviving_pairs(
        np.arange(2), np.arange(2), 90, is_candidate
    )
    pairs = sorted(
        tuple(sorted(pair)) for left, right in pair_batches for pair in zip(left, right)
    )
    intersection = np.minimum(points[:, None], points).sum(2)
    union = np.maximum(points[:, None], points).sum(2)
    assert pairs == [
        (a, b)
        for a, b in combinations(range(299), 2)
        if 100 * intersection[a, b] >= 90 * union[a, b]
    ]
    assert sum(comparison_counts) < 299 * 298 / 2 / 2


def test_groups_are_never_split_between_batches():
    keys = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    for size in range(1, 6):
        batches = pa.table({"key": keys}).to_batches(size)
        rebatched = [
            batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")
        ]
        assert sum(rebatched, []) == keys
        assert all(prev[-1] != curr[0] for prev, curr in zip(rebatched, rebatched[1:]))


@pytest.mark.parametrize(
    "find",
    [component_roots, id_component_roots, lambda edges: id_component_roots(edges, 45)],
)
def test_connected_components_handle_chain_star_and_degenerate_edges(spark, find):
    rng = random.Random(5)
    chain = rng.sample(range(100), 14)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(120, 160)),
        (7000, 7000),
        (150, 121),
    ]
    edges_df = spark.createDataFrame([*edges, (None, 1)], "a bigint, b bigint")
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert rows_of(find(edges_df)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_exact_duplicates_are_distributed_across_partitions(strained):
    rows = [
        (i, "the same few words" if i % 10 else f"text number {i}") for i in range(3000)
    ]
    result = find_similar_documents(documents(strained, rows))
    assignments = rows_of(
        result.withColumn("task", spark_partition_id()),
        "component_id",
        "n_links",
        "task",
    )
    duplicates_per_task = Counter(
        task
        for component, n_links, task in assignments
        if (component, n_links) == (1, 2699)
    )
    assert duplicates_per_task.total() == 2700
    assert max(duplicates_per_task.values()) < 0.7 * 2700
