"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is
the input table directory. All stages except the last preserve the input schema. Filters are applied by
``doc_id``, so rows with the same id are kept or dropped together and rows with a null id pass through.
Every stage accepts extra columns with any name and returns an empty result for empty input.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.corpus import exclude_documents
from reelmill.llm.jaccard_join import drop_near_duplicates
from reelmill.llm.memory import use_small_batches
from reelmill.llm.mixing import mix_sources
from reelmill.llm.packing import pack_documents
from reelmill.llm.quality import classify_quality
from reelmill.llm.queries import (
    BYTE_TOKENIZER,
    PACKING_END_ID,
    RECIPE,
    trusted_documents,
)
from reelmill.llm.tables import read_table
from reelmill.llm.toxicity import classify_toxicity
from reelmill.llm.vocabulary import tokenizer_path
from reelmill.sources.storage import materialize, release, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity classifier.

    Null or empty texts are scored as having no informative words, and long texts are not truncated.
    Unless the labels include both classes, all documents get the same score.
    """
    use_small_batches(spark)
    return exclude_documents(
        docs,
        classify_toxicity(docs, read_table(spark, sf_dir, "labels")).filter("rejected"),
    )


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is too high for their language.

    Null, empty and blank texts are also dropped, and long texts are not truncated. A null ``lang`` is
    treated as a separate language. Without trusted documents, every text with at least one word is kept.
    """
    use_small_batches(spark)
    return exclude_documents(
        docs,
        classify_quality(docs, trusted_documents(spark, sf_dir)).filter("rejected"),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping each cluster's smallest id.

    Null, empty and blank texts are never treated as duplicates. Long texts are not truncated.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources to their target weights without replacement, so ids stay unique.

    Null, empty and blank texts have no tokens and are dropped. Long texts are never truncated, and a null
    ``lang`` or ``source`` is treated as an empty string.
    """
    return mix_sources(docs, replace(RECIPE, max_epochs=1), epoch_column=None)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document's token ids into chunks and pack them into sequences.

    A null or empty text yields only the end-of-document token, and a long text spans multiple sequences.
    Every row is packed, including duplicates and rows with a null id.
    """
    use_small_batches(spark)
    return pack_documents(docs, tokenizer_path(BYTE_TOKENIZER), PACKING_END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as scope:
            stage_output = scope.keep(materialize(stage(spark, docs, sf_dir)))
        release(docs)
        docs = stage_output
    return docs
