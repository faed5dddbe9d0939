"""Test hierarchical token budget allocation and quota-based document sampling."""

from __future__ import annotations

import random
import re
from collections import ChainMap, Counter
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from reelmill.llm import queries
from reelmill.llm.mixing import LEVELS, MixConfig, count_words, mix_sources, plan_quotas
from reelmill.llm.tables import read_table
from tests.compare import get_physical_plan, rows_of
from tests.llm.rows import EDGE_CASE_TEXTS, documents

pytestmark = pytest.mark.side_by_side

LEAVES = [
    ("books", "en", "library", 1000),
    ("web", "de", "blog", 20),
    ("web", "de", "forum", 30),
    ("web", "en", "blog", 10),
    ("web", "en", "forum", 1000),
    ("web", "en", "spam", 1000),
    ("web", "en", "wiki", 1000),
]
WEIGHTS = {"domain": {"web": 3}, "source": {"wiki": 3, "spam": 0}}


@pytest.mark.parametrize(
    ("budget", "max_epochs", "wanted"),
    [
        (40, 1, [10, 8, 8, 3, 3, 0, 9]),
        # The English blog shortfall goes only to sibling sources; the German shortfall goes to English.
        (400, 1, [100, 20, 30, 10, 60, 0, 180]),
        (400, 3, [100, 60, 90, 30, 30, 0, 90]),
        # Books exceed their 25% share only once the entire web domain is exhausted.
        (2900, 1, [840, 20, 30, 10, 1000, 0, 1000]),
        (10**9, 1, [1000, 20, 30, 10, 1000, 0, 1000]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, budget, max_epochs, wanted
):
    sizes = spark.createDataFrame(
        LEAVES, "domain string, lang string, source string, tokens bigint"
    )
    quotas = plan_quotas(
        sizes, MixConfig(WEIGHTS, budget_tokens=budget, max_epochs=max_epochs)
    )
    assert [row[-1] for row in rows_of(quotas)] == wanted


def test_each_leaf_samples_shortest_seeded_prefix_that_meets_quota(spark, strained):
    rng = random.Random(0)
    rows = [
        (i, "w " * rng.randrange(1, 20), "en", "big" if i % 10 else "small")
        for i in range(400)
    ]
    config = MixConfig(budget_tokens=2000, max_epochs=5, seed=7)
    mixed = mix_sources(documents(strained, rows), config)
    assert not re.search("Python|Pandas|MapInArrow", get_physical_plan(mixed))

    expected = []
    for source in ("big", "small"):
        source_docs = documents(spark, [row for row in rows if row[3] == source])
        n_tokens = 0
        for epoch in range(3):
            sort_key = xxhash64(lit(7), lit(epoch).cast("long"), "doc_id")
            for doc in source_docs.orderBy(sort_key).collect():
                if n_tokens < 1000:
                    expected.append((doc.doc_id, epoch))
                    n_tokens += len(doc.text.split())
    assert rows_of(mixed, "doc_id", "epoch") == sorted(expected)
    reseeded = mix_sources(documents(spark, rows, parts=1), replace(config, seed=8))
    assert rows_of(reseeded, "doc_id", "epoch") != sorted(expected)


def test_preserves_columns_of_edge_case_rows(spark):
    rows = [
        *((i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (20, "a b"),
        (20, "a b"),
        (None, "c"),
    ]
    docs = documents(spark, rows).withColumn("epoch", lit("old"))
    mixed = mix_sources(docs, MixConfig(budget_share=2, max_epochs=2))
    assert mixed.columns == docs.columns
    non_empty_doc_ids = [None, 3, 4, 5, 6, 7, 8, 20, 20]
    assert Counter(rows_of(mixed, "doc_id", "epoch")) == Counter(
        (i, e) for i in non_empty_doc_ids for e in (0, 1)
    )
    assert rows_of(mixed.select("leaf", "tokens", "domain").distinct()) == [
        ("not mine",) * 3
    ]
    assert rows_of(mix_sources(documents(spark, []), MixConfig())) == []


def test_sample_mix_matches_domain_weights(spark, sample_dir):
    total_words = (
        read_table(spark, sample_dir, "documents").agg(F.sum(count_words())).first()[0]
    )
    by_domain = Counter()
    for source, n_words in (
        queries.source_mix(spark, sample_dir).select("source", count_words()).collect()
    ):
        by_domain[queries.RECIPE.domain_of_source.get(source, "web")] += n_words
    assert 0.8 <= by_domain.total() / total_words < 0.95
    shares = {
        domain: n_words / by_domain.total() for domain, n_words in by_domain.items()
    }
    assert shares == pytest.approx(
        {"web": 0.5, "encyclopedia": 0.3, "news": 0.2}, abs=0.04
    )


def reference_quotas(
    leaves: list[tuple], config: MixConfig, budget: float, depth: int = 0
) -> dict:
    """Allocate the budget among siblings by iterative water-filling, removing exhausted nodes each round."""
    if depth == len(LEVELS):
        return {leaves[0][:-1]: budget}
    subtrees = {
        leaf[depth]: [other for other in leaves if other[depth] == leaf[depth]]
        for leaf in leaves
    }
    capacity = {
        name: config.max_epochs * sum(leaf[-1] for leaf in subtree)
        for name, subtree in subtrees.items()
    }
    active_weights, shares = {
        name: config.weights[LEVELS[depth]][name] for name in subtrees
    }, {}
    while active_weights:
        rate = (budget - sum(shares.values())) / sum(active_weights.values())
        exhausted = [
            name
            for name, weight in active_weights.items()
            if capacity[name] <= rate * weight
        ]
        shares |= {
            name: min(capacity[name], rate * active_weights.pop(name))
            for name in exhausted or list(active_weights)
        }
    return dict(
        ChainMap(
            *(
                reference_quotas(subtrees[name], config, shares[name], depth + 1)
                for name in subtrees
            )
        )
    )


@pytest.mark.parametrize("share", [0.3, 1.5])
def test_random_tree_quotas_match_water_filling_reference(spark, share):
    rng = random.Random(1)
    paths = rng.sample(list(product("abcde", repeat=3)), 70)
    leaves = [(*path, int(10 ** rng.uniform(0, 5))) for path in paths]
    weights = {
        level: {name: rng.uniform(0.1, 5) for name in "abcde"} for level in LEVELS
    }
    config = MixConfig(weights, budget_share=share, max_epochs=2)
    actual = rows_of(
        plan_quotas(spark.createDataFrame(leaves, [*LEVELS, "tokens"]), config)
    )
    expected = reference_quotas(
        leaves, config, share * sum(leaf[-1] for leaf in leaves)
    )
    assert {row[:3]: row[-1] for row in actual} == pytest.approx(expected, abs=0.501)
