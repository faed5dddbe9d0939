"""Document DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from reelmill.sources.storage import materialize

# Broadcast row limit for ids plus a few narrow columns: roughly 100 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000
SAMPLE_BYTES = 16 << 20
_MAX_SAMPLED_TEXT_LENGTH = 1 << 16


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` as a non-null string and any extra columns, for use in Python UDFs."""
    return docs.select(col("doc_id").cast("long"), text().alias("text"), *extra_cols)


def select_texts_with_id(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null ``doc_id``."""
    return select_texts(docs, *extra_cols).dropna(subset="doc_id")


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def sample_texts(docs: DataFrame) -> DataFrame:
    """Randomly sample about ``SAMPLE_BYTES`` of text for frequency estimation.

    Operators use the sample only for partitioning; their results do not depend on it.
    """
    short_texts = docs.select("text").filter(
        octet_length("text") <= _MAX_SAMPLED_TEXT_LENGTH
    )
    fraction = min(1.0, SAMPLE_BYTES / max(count_text_bytes(short_texts), 1))
    return short_texts.sample(fraction, seed=0)


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for joining to documents on ``doc_id``.

    Tables of up to ``MAX_BROADCAST_IDS`` rows are broadcast to avoid shuffling the texts.
    For larger tables, the join shuffles both sides.
    """
    materialized = materialize(lookup)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_IDS
        else materialized
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_docs``, preserving all columns."""
    ids = prepare_lookup(excluded_docs.select(col("doc_id").alias("unwanted_id")))
    return docs.join(ids, docs["doc_id"] == ids["unwanted_id"], "left_anti")
