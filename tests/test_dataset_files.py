"""Test generic CSV parsing against a sequential reference parser. Edge-case and corrupt files are synthetic."""

from __future__ import annotations

import csv
import io
import random

import pytest

from reelmill.operators.csv_records import read_records
from reelmill.plans.ingest.dataset import load_dataset_files
from reelmill.sources.landed import read_landed_files, split_into_line_chunks
from reelmill.sources.storage import materialize
from tests import awkward, by_hand
from tests.compare import rows_of

pytestmark = pytest.mark.side_by_side

CELLS = [
    "",
    "plain",
    " é ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "\r\n\n\n",
    '\n","\n',
    "\r",
    "-7",
    "1,2\n3,4",
]


def to_csv_bytes(rows: list[list[str]], line_terminator: str = "\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode()


def make_csv_files() -> dict[str, bytes]:
    rng = random.Random(0)
    tables = [
        [rng.choices(CELLS, k=rng.randint(1, 4)) for _ in range(12)] for _ in range(12)
    ]
    valid_files = [
        to_csv_bytes(rows, rng.choice(["\n", "\r\n", "\n\r\n"])) for rows in tables
    ]
    assert list(map(by_hand.csv_records, valid_files)) == tables
    fuzzed_files = [
        bytes(rng.choices(b'"",\n\n\ra', k=rng.randint(1, 9))) for _ in range(400)
    ]
    edge_cases = [
        b'a\n"open\nto the end\n',
        b'"a"\r',
        b"a\n\xff\n",
        b'"' + b'long ""cell""\n' * 9000 + b'"',
    ]
    return {
        f"{i:03}.csv": content
        for i, content in enumerate([*valid_files, *fuzzed_files, *edge_cases])
    }


def assert_records_match_reference(chunks, files: dict[str, bytes]) -> None:
    records, skipped = read_records(materialize(chunks))
    expected = {name: by_hand.csv_records(content) for name, content in files.items()}
    assert rows_of(skipped, "file_id") == [
        (name,) for name in files if expected[name] is None
    ]
    assert rows_of(records) == [
        (name, *record) for name in files for record in enumerate(expected[name] or [])
    ]


@pytest.mark.parametrize("share_of_cuts", [0, 0.4, 1])
def test_records_are_independent_of_chunk_boundaries(strained, share_of_cuts):
    rng = random.Random(1)
    files = make_csv_files()
    rows = []
    for name, content in files.items():
        offsets = [
            i + 1
            for i, byte in enumerate(content[:-1])
            if byte == 10 and rng.random() < share_of_cuts
        ]
        rows += [
            (name, start, content[start:stop])
            for start, stop in zip([0, *offsets], [*offsets, None])
        ]
    assert_records_match_reference(
        strained.createDataFrame(rows, ["file_id", "chunk_no", "content"]), files
    )


def test_reads_large_file_with_range_boundaries_inside_quoted_fields(spark, tmp_path):
    files = {
        "large.csv": to_csv_bytes([CELLS, *[CELLS[::-1]] * 5, ["x" * 300]]),
        "small.csv": b'"a\nb"',
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    chunks = split_into_line_chunks(
        read_landed_files(spark, str(tmp_path), "*.csv", 100),
        chunk_bytes=20,
        range_bytes=97,
    )
    assert chunks.rdd.getNumPartitions() > 8
    assert_records_match_reference(
        chunks.selectExpr("substring_index(path, '/', -1) AS file_id", "*"), files
    )


def test_loading_archives_and_files_overwrites_previous_load(
    spark, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "landed"
    output_dir = tmp_path / "output"
    expected = by_hand.archived_values(awkward.tables()["dataset_archives"])
    assert rows_of(load_dataset_files(spark, awkward_dir, str(output_dir))) == expected

    landing_dir.mkdir()
    numeric_csv = f"n,x,big,odd,none\n007,1,{2**63},1.\n{-(2**63)},-2.5,1,2,,extra\n\n3"
    (landing_dir / "a.zip").write_bytes(
        awkward.make_zip({"bad.csv": 'a"', "notes.txt": "", "n.csv": numeric_csv})
    )
    (landing_dir / "b.zip").write_bytes(b"no archive")
    (landing_dir / "latin.csv").write_bytes(b"caf\xe9")
    (landing_dir / "tags.csv").write_bytes(to_csv_bytes([["tag"], ['a "b",\nc']]))
    values = rows_of(
        load_dataset_files(spark, str(landing_dir), str(output_dir), zip_files=True)
    )
    typed_cells = by_hand.typed_cells(by_hand.csv_records(numeric_csv.encode()))
    unarchived_row = (None, 2, 1, 1, "tag", None, None, 'a "b",\nc')
    assert values == [
        unarchived_row,
        *((f"file:{landing_dir}/a.zip", 2, *value) for value in typed_cells),
    ]

    types, problems = (
        spark.read.parquet(str(output_dir / name))
        for name in ("column_types", "problems")
    )
    expected_types = {
        "n": "int",
        "x": "real",
        "big": "real",
        "odd": "text",
        "none": "int",
        "tag": "text",
    }
    assert dict(rows_of(types, "column_name", "column_type")) == expected_types
    expected_problems = [(None, "unreadable"), (1, "invalid_utf8"), (1, "stray_quote")]
    assert rows_of(problems, "file_no", "problem") == expected_problems


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert load_dataset_files(spark, empty_dir).isEmpty()
