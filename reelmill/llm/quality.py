"""Classify document quality by perplexity under a language model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    lit,
    log,
    percentile,
    to_json,
    try_divide,
)

from reelmill.functions.numbers import hash_bucket
from reelmill.llm.corpus import prepare_lookup, select_texts_with_id
from reelmill.llm.kneser_ney import (
    ORDER,
    fit_language_model,
    compute_perplexities,
    compute_log_losses,
)
from reelmill.operators.joins import lookup_join
from reelmill.sources.storage import materialize, release

# Weight of the quantiles pooled over all languages, as an equivalent document count for one language.
POOLED_DOCUMENTS = 10
# Tukey's fence for outliers that are "far out", in interquartile ranges above the upper quartile.
OUTLIER_FENCE = 3.0
PRIOR_WORDS = 8

_ALL_LANGUAGES = "all"


def classify_quality(
    docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, order: int = ORDER
) -> DataFrame:
    """Return one row ``(doc_id, lang, n_words, perplexity, threshold, rejected)`` per document.

    ``trusted`` lists the ``doc_id`` of known high-quality documents. Texts are hashed into two folds, and
    each fold is scored by a model trained on the trusted texts of the other. All scores are therefore
    out-of-fold, and every trusted text helps calibrate the thresholds (see ``with_thresholds``).
    A document whose perplexity exceeds its threshold is rejected.

    A null ``lang`` is treated as a separate language. Texts that are null or have no words have no
    perplexity and are rejected; if there are no trusted words, nothing else is rejected. Long texts are
    not truncated. Rows with a null ``doc_id`` are dropped, and rows that share a ``doc_id`` are scored as
    one document, using their minimum ``lang``.
    """
    texts = select_texts_with_id(docs, col("lang").cast("string"))
    trusted_ids = prepare_lookup(trusted.select("doc_id").distinct())

    def compute_fold_losses(fold: int) -> DataFrame:
        # Hash on the text so that duplicates land in the same fold.
        is_held_out = hash_bucket(2, "text") == fold
        train_texts = texts.filter(~is_held_out).join(
            trusted_ids, "doc_id", "left_semi"
        )
        model = fit_language_model(train_texts, order, number_repeats=True)
        log_losses = compute_log_losses(texts.filter(is_held_out), model)
        release(model.shards)
        return log_losses

    languages = texts.groupBy("doc_id").agg(F.min("lang").alias("lang"))
    scored = materialize(
        compute_perplexities(compute_fold_losses(0).union(compute_fold_losses(1))).join(
            languages, "doc_id"
        )
    )
    thresholded = with_thresholds(
        scored, scored.join(trusted_ids, "doc_id", "left_semi"), quantile
    )
    is_rejected = (col("n_words") == 0) | coalesce(
        col("perplexity") > col("threshold"), lit(False)
    )
    return thresholded.select(
        "doc_id",
        "lang",
        "n_words",
        "perplexity",
        "threshold",
        is_rejected.alias("rejected"),
    )


def with_thresholds(
    scored: DataFrame, trusted: DataFrame, quantile: float
) -> DataFrame:
    """Add a perplexity ``threshold`` per document, calibrated on the ``trusted`` rows of its ``lang``.

    A few rare words are weak evidence, so each document is smoothed with a prior of eight words of median
    perplexity. A language's fence is the greater of its trusted documents' ``quantile`` and their Tukey
    far-out fence. The median and fence are shrunk toward the values pooled over all languages, with less
    shrinkage for languages that have more trusted documents.

    Log perplexities are rounded up to two decimals, so that exact quantiles need only a small histogram.
    """

    def compute_quantiles(column: Column, *probabilities: float) -> list[Column]:
        quantiles = percentile(ceil(100 * column) / 100, list(probabilities))
        return [quantiles[index] for index in range(len(probabilities))]

    language_key = to_json(array("lang"))
    log_perplexity = log("perplexity")
    n_words = col("n_words")
    trusted = trusted.dropna(subset="perplexity").withColumn(
        "language", explode(array(language_key, lit(_ALL_LANGUAGES)))
    )
    trusted = materialize(trusted)
    medians = materialize(
        trusted.groupBy("language").agg(
            compute_quantiles(log_perplexity, 0.5)[0].alias("median")
        )
    )
    smoothed = (n_words * log_perplexity + PRIOR_WORDS * col("median")) / (
        n_words + PRIOR_WORDS
    )
    q1, q3, tail_quantile = compute_quantiles(smoothed, 0.25, 0.75, quantile)
    fence = greatest(tail_quantile, q3 + OUTLIER_FENCE * (q3 - q1)).alias("fence")
    by_language = lookup_join(
        trusted, medians, "language", spread_by=["doc_id"]
    ).groupBy("language", "median")
    language_stats = materialize(by_language.agg(count("*").alias("n_good"), fence))
    pooled_stats = language_stats.filter(col("language") == _ALL_LANGUAGES).first()

    def shrink_toward_pooled(stat_name: str) -> Column:
        prior = lit(pooled_stats and pooled_stats[stat_name]).cast("double")
        n_trusted = col("n_good")
        return prior + coalesce(
            (col(stat_name) - prior) * n_trusted / (n_trusted + POOLED_DOCUMENTS),
            lit(0),
        )

    median = shrink_toward_pooled("median")
    fence = shrink_toward_pooled("fence")
    threshold = exp(fence + try_divide(PRIOR_WORDS * (fence - median), n_words))
    keyed = scored.withColumn("language", language_key)
    joined = lookup_join(
        keyed, language_stats, "language", "left", spread_by=["doc_id"]
    )
    return joined.select(*scored.columns, threshold.alias("threshold"))
