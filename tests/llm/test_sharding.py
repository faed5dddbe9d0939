"""Test stratified sharding against an in-memory global sort."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, length, lit, to_json, xxhash64

from reelmill.functions.numbers import uniform_hash
from reelmill.llm import queries
from reelmill.llm.sharding import shard_documents, write_shards
from reelmill.llm.tables import read_table
from tests.compare import get_physical_plan, rows_of
from tests.llm.rows import EDGE_CASE_TEXTS, documents

pytestmark = pytest.mark.side_by_side

SOURCE_SIZES = {"hot": 700, "middling": 333, None: 90, "null": 17, "": 8, "rare": 3}


def make_corpus() -> list[tuple]:
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    random.Random(0).shuffle(sources)
    return [
        (3 * i - 50, f"text {i % 100}", "en", source)
        for i, source in enumerate(sources)
    ]


def assert_balanced_and_contiguous(assignments: list[tuple], n_shards: int) -> None:
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1


def test_rows_are_ordered_by_fractional_rank(strained):
    docs = documents(strained, make_corpus())
    stratum = to_json(array("source"))
    hashes = docs.select(
        uniform_hash(5, stratum),
        xxhash64(lit(5).cast("long"), "doc_id", stratum),
        "doc_id",
    )
    ids_by_offset = defaultdict(list)
    for offset, _, doc_id in rows_of(hashes):
        ids_by_offset[offset].append(doc_id)
    fractional_ranks = [
        ((rank + offset) / len(ids), i)
        for offset, ids in ids_by_offset.items()
        for rank, i in enumerate(ids)
    ]
    assignments = rows_of(shard_documents(docs, 7, seed=5), "shard", "slot", "doc_id")
    assert [row[2] for row in assignments] == [
        doc_id for _, doc_id in sorted(fractional_ranks)
    ]
    assert_balanced_and_contiguous([row[:2] for row in assignments], 7)


def test_shards_are_stratified_and_deterministic_per_seed(spark):
    def assign_shards(rows: list[tuple], n_partitions: int, seed: int) -> list[tuple]:
        return rows_of(
            shard_documents(documents(spark, rows, n_partitions), 8, seed),
            "source",
            "shard",
            "slot",
            "doc_id",
        )

    baseline = assign_shards(make_corpus(), 3, 1)
    counts = Counter(row[:2] for row in baseline)
    assert all(
        abs(counts[source, shard] - size / 8) < 2
        for source, size in SOURCE_SIZES.items()
        for shard in range(8)
    )
    assert (
        assign_shards(make_corpus()[::-1], 1, 1)
        == baseline
        != assign_shards(make_corpus(), 3, 2)
    )


def test_size_weighted_shards_are_balanced_and_stratified(strained):
    rng = random.Random(1)
    max_lengths = {"hot": 20, "middling": 200}
    rows = [
        (
            doc_id,
            "x" * rng.randint(0, max_lengths.get(source, 60)) or None,
            lang,
            source,
        )
        for doc_id, _, lang, source in make_corpus()
    ]
    sharded = shard_documents(
        documents(strained, rows + rows[:5]), 4, size=length("text")
    )
    assignments = [
        (*row[:3], len(row[3] or "x"))
        for row in rows_of(sharded, "shard", "slot", "source", "text")
    ]
    total = sum(row[3] for row in assignments)
    n_rows = Counter(row[0] for row in assignments)
    starts = accumulate((row[3] for row in assignments[:-1]), initial=0)
    assert len(assignments) == len(rows) + 5
    assert [row[0] for row in assignments] == [start * 4 // total for start in starts]
    assert [row[1] for row in assignments] == [
        slot for shard in range(4) for slot in range(n_rows[shard])
    ]
    for source in SOURCE_SIZES:
        shares = [
            sum(row[3] for row in assignments if (row[0], row[2]) == (shard, source))
            for shard in range(4)
        ]
        assert max(
            abs(share - sum(shares) / 4) for share in shares
        ) < 2 * max_lengths.get(source, 60)


def test_oversized_document_or_empty_input_leaves_shards_empty(spark):
    docs = documents(spark, [(1, "x" * 1000)])
    assert rows_of(shard_documents(docs, 4, size=length("text")), "shard", "slot") == [
        (0, 0)
    ]
    assert rows_of(shard_documents(documents(spark, []), 4, size=length("text"))) == []


def test_large_source_stays_balanced_among_many_tiny_sources(spark):
    rows = [(i, "text", "en", "large" if i % 2 else f"site {i}") for i in range(4000)]
    large_source_docs = shard_documents(documents(spark, rows), 4).filter(
        "source = 'large'"
    )
    assert all(
        450 < size < 550
        for size in Counter(rows_of(large_source_docs, "shard")).values()
    )


def test_edge_case_and_duplicate_rows_get_unique_slots_and_are_written(
    strained, tmp_path
):
    rows = [
        *((i % 4, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        *[(None, "copy")] * 30,
        (9, "x"),
    ]
    docs = documents(strained, rows).withColumns(
        {name: lit(1) for name in ("slot", "draw", "copy", "pos")}
    )
    sharded = shard_documents(docs, 3)
    assert rows_of(sharded.drop("shard", "slot")) == rows_of(docs.drop("shard", "slot"))
    assert_balanced_and_contiguous(rows_of(sharded, "shard", "slot"), 3)

    write_shards(sharded, str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        stored = [
            (row["slot"], row["text"])
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert stored == rows_of(sharded.filter(col("shard") == shard), "slot", "text")


def test_fewer_rows_than_shards(spark):
    assert rows_of(shard_documents(documents(spark, []), 8)) == []
    sharded = shard_documents(documents(spark, [(1, "a"), (2, None)]), 8)
    assert_balanced_and_contiguous(rows_of(sharded, "shard", "slot"), 8)
    with pytest.raises(ValueError):
        shard_documents(sharded, 0)


def test_shards_entire_sample_without_single_partition_exchange(spark, sample_dir):
    sharded = queries.interleaved_shards(spark, sample_dir)
    texts = {
        i: text.encode()
        for i, text in rows_of(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert rows_of(sharded, "doc_id", "size", "text_crc32") == expected
    assert_balanced_and_contiguous(rows_of(sharded, "shard", "slot"), 8)
    assert "SinglePartition" not in get_physical_plan(sharded)
