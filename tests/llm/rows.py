"""Small test tables for the corpus operators. All texts and vectors are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelmill.llm.tables import SCHEMAS

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "node root tile side cell digest shard block part score rank tokens leaf language threshold "
    "rejected n_tokens address links host rule verdict document start prefix toxic domain unwanted_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "It's 12:30, isn't it?  Two  spaces,\n\nblank lines \n and\ttabs. ",
    "ÉTÉ à Köln\u00a0 \u2003 naïve e\u0301 \u0301 ΟΔΟΣ 東京 🙂\u0085 x \x1c y\x00z",
    "before<|endoftext|>after <|endoftext|> <|startoftext|>\n<|endoftext|",
    "aaaaaaaaaaaaa" * 40 + " " + "=" * 301 + " " * 77 + "1234567890" * 9,
    "long " * 30_000 + "end",
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns to expose name collisions."""
    return df.withColumns({name: lit("not mine") for name in CLASHING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[Sequence], parts: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows, with clashing columns."""
    padded_rows = [(*row, "en", "crawl")[:4] for row in rows]
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in padded_rows], pa.schema(columns)
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(parts))


def embeddings(
    spark: SparkSession, rows: Iterable[Sequence], element_type: str = "double"
) -> DataFrame:
    """Build a DataFrame from ``(vec_id, embedding)`` rows, with clashing columns."""
    df = spark.createDataFrame(
        list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )
    return with_clashing_columns(df.coalesce(3))


def generate_zipf_words(
    rng: random.Random, n_words: int, vocab_size: int = 400, stem: str = "w"
) -> list[str]:
    """Generate words with a Zipf-like frequency distribution, as in natural text."""
    return [f"{stem}{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component by propagating the minimum label until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with a view for each corpus table in the data directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()
