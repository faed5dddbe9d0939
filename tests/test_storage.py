"""Tests for scratch tables and versioned tables."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error

from reelmill.sources.storage import materialize, scratch_scope
from reelmill.sources.versioned import VersionedTable
from reelmill.streaming.base import make_sum_merge
from tests.compare import get_physical_plan, rows_of


@pytest.fixture
def open_counts(spark, tmp_path):
    return lambda: VersionedTable(
        spark, str(tmp_path), "id bigint, n bigint", make_sum_merge(["id"], ["n"])
    )


def make_unit_counts_df(spark, n_ids):
    return spark.range(n_ids, numPartitions=1).withColumn("n", lit(1))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        path = urlparse(materialize(spark.range(3)).inputFiles()[0]).path
        assert path.startswith(
            spark.conf.get("spark.checkpoint.dir")
        ) and os.path.exists(path)
    assert not os.path.exists(path)


def test_reads_are_snapshot_isolated_and_failed_write_is_not_committed(
    spark, open_counts
):
    table = open_counts()
    assert table.read().isEmpty()
    table.replace(make_unit_counts_df(spark, 2), progress=1)
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            make_unit_counts_df(spark, 2).withColumn(
                "n", raise_error("stopped").cast("long")
            ),
            progress=2,
        )
    assert open_counts().properties == {"progress": 1}
    table.upsert(make_unit_counts_df(spark, 1), progress=2)
    assert rows_of(snapshot_df) == [(0, 1), (1, 1)]
    assert rows_of(open_counts().read()) == [(0, 2), (1, 1)]


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, open_counts):
    table = open_counts()
    table.replace(make_unit_counts_df(spark, 50_000))
    base_files = set(table.read().inputFiles())
    for _ in range(9):
        table.upsert(make_unit_counts_df(spark, 1))
    current_files = set(table.read().inputFiles())
    assert (
        base_files < current_files
        and len({os.path.dirname(path) for path in current_files}) <= 4
    )
    assert rows_of(table.read().filter("id < 2")) == [(0, 10), (1, 1)]


def test_small_key_lookup_filters_table_before_shuffle(spark, open_counts):
    table = open_counts()
    for _ in range(2):
        table.upsert(make_unit_counts_df(spark, 100))
    filtered_df = table.read(spark.range(99, 102))
    assert rows_of(filtered_df) == [(99, 2)]
    plan = get_physical_plan(filtered_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    previous_run_paths = set(tmp_path.glob("*/[!.]*"))
    table = VersionedTable(spark, str(tmp_path), "id bigint", kept_versions=2)
    for n_rows in range(2, 6):
        table.replace(spark.range(n_rows))
    current_paths = set(tmp_path.glob("*/[!.]*"))
    assert previous_run_paths < current_paths and len(current_paths) == 3 * len(
        previous_run_paths
    )
    assert VersionedTable(spark, str(tmp_path), "id bigint").read().count() == 5


def test_concurrent_writer_is_rejected(spark, open_counts):
    first_writer = open_counts()
    second_writer = open_counts()
    first_writer.replace(make_unit_counts_df(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.replace(make_unit_counts_df(spark, 2))
    assert rows_of(open_counts().read()) == [(0, 1)]
