"""Test archive extraction and the train/test split of the extracted ratings."""

from __future__ import annotations

import hashlib
import zipfile
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from reelmill.operators.rating_files import split_archived_ratings
from reelmill.plans.ingest.archives import extract_archive_members, ingest_split_publish
from reelmill.sources import archives as zip_source
from reelmill.sources.archives import read_archives, unpack_archives
from reelmill.sources.files import read_ratings
from reelmill.sources.landed import StorageError, open_range_reader
from reelmill.sources.storage import materialize
from reelmill.sources.tables import read_table
from tests import awkward, by_hand
from tests.compare import rows_of

pytestmark = pytest.mark.side_by_side

ARCHIVES = awkward.tables()["dataset_archives"]


def reference_train_test_split(archives):
    ratings = by_hand.archived_ratings(archives)
    n_train = len(ratings) * 4 // 5
    return [
        (pos, "train" if pos < n_train else "test", *rating)
        for pos, rating in enumerate(ratings)
    ]


def test_lists_each_member_and_each_unreadable_archive_once(spark, awkward_dir):
    expected = []
    for archive_id, _, content in sorted(ARCHIVES):
        members = by_hand.members(content)
        if members is None:
            expected.append((archive_id, 0, None, None, None))
        for member_no, (name, data) in enumerate(members or [], start=1):
            expected.append(
                (
                    archive_id,
                    member_no,
                    name,
                    len(data),
                    hashlib.sha256(data).hexdigest(),
                )
            )
    assert rows_of(extract_archive_members(spark, awkward_dir)) == expected


def test_small_chunks_preserve_content_and_rating_order(strained, awkward_dir):
    archives = read_table(strained, awkward_dir, "dataset_archives")
    chunks = materialize(unpack_archives(archives, chunk_bytes=40))
    content_by_member = defaultdict(bytes)
    for archive_id, name, _, content in rows_of(
        chunks.filter("member_no > 0"),
        "archive_id",
        "member_name",
        "chunk_no",
        "content",
    ):
        content_by_member[archive_id, name] += content
    assert content_by_member == {
        (key, name): data
        for key, _, content in ARCHIVES
        for name, data in by_hand.members(content) or []
    }
    assert rows_of(split_archived_ratings(chunks)) == reference_train_test_split(
        ARCHIVES
    )


def test_buffered_and_two_pass_decompression_produce_same_chunks(monkeypatch):
    def read_all_chunks():
        return [
            list(zip_source._chunks(content or b"", 40)) for _, _, content in ARCHIVES
        ]

    buffered_chunks = read_all_chunks()
    monkeypatch.setattr(zip_source, "_KEPT_BYTES", -1)
    assert read_all_chunks() == buffered_chunks


def test_republishing_overwrites_splits_and_writes_only_under_root(
    spark, awkward_dir, tmp_path
):
    root = tmp_path / "root"
    root.mkdir()
    ingest_split_publish(spark, awkward_dir, str(root), train_share=0.1)
    expected = reference_train_test_split(ARCHIVES)
    assert rows_of(ingest_split_publish(spark, awkward_dir, str(root))) == expected

    for split in ("train", "test"):
        published = Counter(
            map(tuple, read_ratings(spark, str(root / split)).collect())
        )
        assert published == Counter(row[2:] for row in expected if row[1] == split)
    assert [path.name for path in tmp_path.iterdir()] == ["root"]
    assert sorted(path.name for path in root.iterdir()) == [
        "members",
        "problems",
        "test",
        "train",
    ]
    problem_counts = Counter(
        row.problem for row in spark.read.parquet(str(root / "problems")).collect()
    )
    assert problem_counts == {"unreadable": 5, "wrong_header": 2}


def test_missing_root_raises_file_not_found(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_split_publish(spark, awkward_dir, str(tmp_path / "mistyped"))
    assert not list(tmp_path.iterdir())


def test_ingests_zip_files_from_directory(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    for name, line in (("b.zip", "2,20,4.5,9"), ("a.zip", "1,10,3.0,8")):
        (landing_dir / name).write_bytes(
            awkward.make_zip({"ratings.csv": f"{awkward.HEADER}\n{line}"})
        )
    (landing_dir / "notes.txt").write_text("not an archive")
    ratings = ingest_split_publish(spark, str(landing_dir), zip_files=True)
    assert rows_of(ratings) == [(0, "train", 1, 10, 3.0, 8), (1, "test", 2, 20, 4.5, 9)]


def test_empty_input_returns_no_ratings(spark, empty_dir):
    assert ingest_split_publish(spark, empty_dir).isEmpty()


def test_range_reads_and_full_reads_produce_same_chunks(strained, tmp_path):
    landing_dir = tmp_path / "100% landed"
    landing_dir.mkdir()
    for archive_id, _, content in ARCHIVES:
        (landing_dir / f"no {archive_id}.zip").write_bytes(content or b"")
    full_read_df, range_read_df = (
        read_archives(strained, str(landing_dir), whole_bytes=limit)
        for limit in (10**6, 5)
    )
    assert (
        range_read_df.dropna().isEmpty() and full_read_df.filter("is_large").isEmpty()
    )
    assert rows_of(unpack_archives(range_read_df, 40)) == rows_of(
        unpack_archives(full_read_df, 40)
    )


def test_archive_over_4gb_uses_one_task_per_member(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "huge.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        for i in range(3):
            archive.writestr(f"{i}/ratings.csv", f"{awkward.HEADER}\n{i},10,3.0,8")
            # Leave gaps between members to create a large sparse file that uses little disk space.
            archive.start_dir += 2**31
    chunks = unpack_archives(read_archives(spark, str(tmp_path))).withColumn(
        "task", spark_partition_id()
    )
    assert len(set(rows_of(chunks, "task"))) == 3
    ratings = ingest_split_publish(spark, str(tmp_path), zip_files=True)
    assert rows_of(ratings, "pos", "user_id") == [(0, 0), (1, 1), (2, 2)]


def test_large_archives_fall_back_to_full_reads_on_hadoop_only_filesystems(
    spark, tmp_path
):
    (tmp_path / "a.zip").write_bytes(awkward.make_zip({"a": "content"}))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.deliveries.link./landed", tmp_path.as_uri()
    )
    archives = read_archives(spark, "viewfs://deliveries/landed", whole_bytes=5)
    assert rows_of(unpack_archives(archives), "member_name", "content") == [
        ("a", b"content")
    ]
    with pytest.raises(StorageError, match="no ranges"):
        open_range_reader("viewfs://deliveries/landed/a.zip")


def test_storage_error_is_not_treated_as_corrupt_archive(tmp_path):
    (tmp_path / "a.zip").write_bytes(awkward.make_zip({"a": "content"}))
    reader = open_range_reader(f"file:{tmp_path}/a.zip")
    reader.raw._file = Mock(
        size=reader.raw._file.size, read_at=Mock(side_effect=OSError("timed out"))
    )
    with pytest.raises(StorageError):
        zip_source._read_or_none_if_corrupt(lambda: zipfile.ZipFile(reader))
