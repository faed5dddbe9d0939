"""Test skewed joins where one hot key accounts for a third of the rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from reelmill.operators.joins import FactTable, lookup_join
from tests.compare import assert_same_table, get_physical_plan, rows_of


@pytest.fixture(scope="module")
def wide(strained):
    session = strained.newSession()
    for conf_key in (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ):
        session.conf.set(conf_key, strained.conf.get(conf_key))
    session.conf.set("spark.sql.shuffle.partitions", "12")
    return session


def make_fact_and_lookup_dfs(session):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    return session.range(30_000).selectExpr("id", key_expr), session.range(
        500
    ).selectExpr("id AS key", "-id AS v")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(wide, how):
    facts, lookup = make_fact_and_lookup_dfs(wide)
    salted = lookup_join(facts, lookup, "key", how, spread_by=["id"])
    assert_same_table(salted, facts.join(lookup, "key", how))


def test_hot_and_null_keys_are_spread_across_partitions(wide):
    facts, lookup = make_fact_and_lookup_dfs(wide)
    joined = lookup_join(facts, lookup, "key", "left", spread_by=["id"])
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)
    assert "Broadcast" not in get_physical_plan(joined)


def test_lookup_is_broadcast_when_small_at_runtime(spark):
    facts, _ = make_fact_and_lookup_dfs(spark)
    lookup = spark.range(5_000_000).groupBy((col("id") % 9).alias("key")).count()
    plan = get_physical_plan(lookup_join(facts, lookup, "key", spread_by=["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_is_filtered_to_join_keys_of_small_batch(spark):
    lookup = spark.range(5_000_000).selectExpr("id AS key", "-id AS v")
    joined = lookup_join(
        spark.range(-1, 2).toDF("key"), lookup, "key", "left", spread_by=["key"]
    )
    assert rows_of(joined) == [(-1, None), (0, 0), (1, -1)]
    assert spark.read.parquet(*joined.inputFiles()).count() == 2


def test_repeated_joins_shuffle_only_the_lookup(wide):
    facts, lookup = make_fact_and_lookup_dfs(wide)
    with FactTable(facts, ["id"]).reusing_shuffles() as fact_table:
        fact_table.join(lookup, "key").count()
        second_join = fact_table.join(lookup, "key")
        assert_same_table(second_join, facts.join(lookup, "key"))
        assert get_physical_plan(second_join).count("ENSURE_REQUIREMENTS") == 1


def test_expensive_input_is_computed_once_and_only_hot_keys_are_salted(wide):
    facts, lookup = make_fact_and_lookup_dfs(wide)
    n_computed = wide.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    joined = lookup_join(
        facts.mapInArrow(count_rows, facts.schema), lookup, "key", spread_by=["id"]
    )
    assert_same_table(joined, facts.join(lookup, "key"))
    assert n_computed.value == 30_000
    assert re.search(r"CASE WHEN \(key#\d+L = 7\) THEN", get_physical_plan(joined))
