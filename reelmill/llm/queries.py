"""Jobs that apply each corpus operator to a full table with production settings.

Each job takes ``(spark, data_dir)`` and returns its full result. See ``equivalents`` for the SQL
equivalent, where one exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, lit, octet_length, transform, when

from reelmill.llm.conversation_repair import repair_conversations
from reelmill.llm.corpus import text
from reelmill.llm.embedding_dedup import find_near_duplicate_vectors
from reelmill.llm.jaccard_join import find_similar_documents
from reelmill.llm.memory import use_small_batches
from reelmill.llm.mixing import MixConfig, mix_sources
from reelmill.llm.packing import pack_documents
from reelmill.llm.quality import classify_quality
from reelmill.llm.sharding import shard_documents
from reelmill.llm.spelling import group_spellings, extract_word_occurrences
from reelmill.llm.tables import read_table
from reelmill.llm.token_counts import count_tokens
from reelmill.llm.token_files import read_token_files, write_token_files
from reelmill.llm.top_k_search import search_top_k
from reelmill.llm.toxicity import classify_toxicity
from reelmill.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from reelmill.llm.vectors import is_finite_vector
from reelmill.llm.vocabulary import tokenizer_path
from reelmill.sources.storage import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
TOKEN_LIMIT = 512
N_SHARDS, SHARD_SEED = 8, 42

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

RECIPE = MixConfig(
    domain_of_source={f"src{index}": "encyclopedia" for index in range(1, 6)}
    | {f"src{index}": "news" for index in range(6, 12)},
    weights={
        "domain": {"web": 5, "encyclopedia": 3, "news": 2},
        "lang": {"en": 5, "de": 2, "fr": 2, "es": 1},
        "source": {"src0": 3},
    },
    budget_share=0.8,
    max_epochs=2,
    seed=42,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable small batches and read the documents table, for jobs that pass text to Python workers."""
    use_small_batches(spark)
    return read_table(spark, data_dir, "documents")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context."""
    counts = count_tokens(_documents(spark, data_dir), tokenizer_path(BYTE_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to its aliases."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mix, with one row per document for each epoch that uses it."""
    return mix_sources(read_table(spark, data_dir, "documents"), RECIPE)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors for every 100th id, by fixed-point inner product (10 fractional bits)."""
    embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    vectors = embeddings.select(
        "vec_id", transform("embedding", _to_fixed_point).alias("embedding")
    )
    return search_top_k(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10, whole_numbers=True
    )


def _to_fixed_point(component: Column) -> Column:
    """Return ``floor(1024 * component)`` as a double. Very large doubles are already integral."""
    scaled = 1024 * component.cast("double")
    return when(F.abs(scaled) < 2.0**53, floor(scaled)).otherwise(scaled)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 90 percent Jaccard similarity of three-word shingles."""
    return find_similar_documents(
        _documents(spark, data_dir), shingle_words=3, percent=90
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and rejection flag, using a model of the trusted documents."""
    return classify_quality(
        _documents(spark, data_dir), trusted_documents(spark, data_dir)
    )


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label rows that mark a document as high quality."""
    return read_table(spark, data_dir, "labels").filter(col("quality") == 1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens and return each piece's position and checksum."""
    documents = _documents(spark, data_dir)
    pieces = pack_documents(documents, tokenizer_path(BYTE_TOKENIZER), PACKING_END_ID)
    layout_columns = "doc_tokens", "sequence_id", "offset", "context", "step_id"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        *layout_columns,
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read back each document's position and checksum."""
    folder = resolve_output_folder(spark, output_dir, "stored_tokens")
    documents = _documents(spark, data_dir)
    write_token_files(documents, folder, tokenizer_path(WORD_TOKENIZER), FILE_END_ID)
    stored = read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20 percent of ids held out to evaluate the toxicity classifier."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = classify_toxicity(_documents(spark, data_dir), train_labels)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors at cosine similarity 0.95 and select one to keep per group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards, balanced by row count and stratified by source."""
    return shard_documents(
        read_table(spark, data_dir, "documents"), N_SHARDS, SHARD_SEED
    ).select(
        "doc_id",
        (octet_length(text()).cast("long") + 1).alias("size"),
        crc32(text().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's messages after the minimum-cost repair, with the defects found."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with at least five letters and three occurrences to its canonical form and root."""
    return group_spellings(
        extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )
