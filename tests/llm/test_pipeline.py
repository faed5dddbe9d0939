"""Test the corpus pipeline stages individually and end to end."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelmill.llm.jaccard_join import find_similar_documents
from reelmill.llm.queries import BYTE_TOKENIZER
from reelmill.llm.tables import SCHEMAS, read_table
from reelmill.llm.vocabulary import tokenizer_path
from reelmill.sources.storage import materialize
from tests.compare import rows_of
from tests.llm.rows import EDGE_CASE_TEXTS, documents

pytestmark = pytest.mark.side_by_side

FILTERS = dict(corpus_pipeline.STAGES[:-1])


def test_each_stage_filters_previous_stage_output(spark, sample_dir):
    docs, ids = read_table(spark, sample_dir, "documents"), []
    for stage in FILTERS.values():
        input_docs, docs = docs, materialize(stage(spark, docs, sample_dir))
        assert docs.schema == input_docs.schema
        assert docs.exceptAll(input_docs).isEmpty()
        ids.append({doc_id for (doc_id,) in rows_of(docs, "doc_id")})
    assert len(ids[0]) > len(ids[1]) > len(ids[2]) > len(ids[3])

    labels = rows_of(read_table(spark, sample_dir, "labels"))
    outcomes = Counter(
        (quality, toxic, doc_id in ids[1]) for doc_id, quality, toxic in labels
    )
    assert outcomes[1, 0, False] <= 0.02 * outcomes[1, 0, True]
    assert outcomes[1, 1, True] <= 0.2 * outcomes[1, 1, False]
    assert outcomes[0, 0, True] <= 0.4 * outcomes[0, 0, False]
    assert find_similar_documents(docs).filter("n_links > 0").isEmpty()
    assert {
        doc_id
        for (doc_id,) in rows_of(corpus_pipeline.run(spark, sample_dir), "doc_id")
    } == ids[-1]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return edge-case documents.

    Includes a text larger than a task's slice, a duplicate row, two identical texts and a null ID.
    """
    rows = [
        (-1 - i, text, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "very long " * 450_000])
    ]
    return materialize(
        documents(spark, [*rows, rows[4], (-31, "b c"), (-32, "b c"), (None, "no id")])
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("toxicity", []),
        ("quality", [0, 1, 2]),
        ("near_duplicates", [30]),
        ("mixing", [0, 1, 2]),
    ],
)
def test_stage_leaves_retained_edge_case_rows_unchanged(
    spark, sample_dir, odd_docs, monkeypatch, name, gone
):
    monkeypatch.setattr(
        corpus_pipeline, "RECIPE", replace(corpus_pipeline.RECIPE, budget_share=1.0)
    )
    filtered = FILTERS[name](spark, odd_docs, sample_dir)
    assert filtered.columns == odd_docs.columns
    dropped = Counter(rows_of(odd_docs)) - Counter(rows_of(filtered))
    assert filtered.count() == odd_docs.count() - dropped.total()
    assert sorted(-1 - row[0] for row in dropped) == gone


def test_packing_preserves_token_counts_of_edge_case_rows(spark, sample_dir, odd_docs):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    expected = Counter()
    for doc_id, text in rows_of(odd_docs, "doc_id", "text"):
        expected[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    packed = corpus_pipeline.pack(spark, odd_docs, sample_dir)
    assert dict(rows_of(packed.groupBy("doc_id").sum("length"))) == expected


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
