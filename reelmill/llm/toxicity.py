"""Document toxicity scoring with a convolutional classifier and per-language thresholds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from reelmill.functions.numbers import hash_bucket
from reelmill.llm.arrays import iter_text_slices
from reelmill.llm.corpus import select_texts, text
from reelmill.llm.memory import release_unused_memory, fit_on_sample
from reelmill.llm.text_cnn import HashedTexts, TextCnn, train
from reelmill.operators.joins import lookup_join
from reelmill.sources.storage import materialize

SAMPLE_DOCUMENTS = 8_000
SAMPLE_BYTES = 32 << 20
CALIBRATION_FOLDS = 10
# Weight of a threshold's prior, as a pseudo-count of minority-class documents.
PRIOR_DOCUMENTS = 20
DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 20


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, lang, score, threshold, rejected)`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The model is trained on a seeded sample of the
    labelled documents, capped at ``sample_documents`` and ``sample_bytes`` of text, with each class
    limited to half of each cap. Scores depend only on the text. The held-out labelled documents, at
    least a tenth, are used to calibrate the thresholds (see ``calibrate_thresholds``). A document is
    rejected if its score is at or above its language's threshold.

    Null or empty text scores the same as text with no informative words, and long text is not
    truncated. Duplicate rows and rows with a null ``doc_id`` are scored normally. Null labels are
    ignored, and a document with conflicting labels counts as toxic. Unless both classes have examples,
    all documents get the same score; with no labels at all, that score is low.
    """
    texts = select_texts(docs, col("lang").cast("string"))
    doc_labels = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = materialize(
        doc_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    sample = _select_training_sample(
        texts, doc_labels, sample_documents, sample_bytes, seed
    )
    scores = materialize(
        score_documents(texts, _fit_classifier(texts, doc_labels, sample, seed))
    )

    scores = scores.withColumn("language", to_json(array("lang")))
    holdout = scores.join(doc_labels.join(sample, "doc_id", "left_anti"), "doc_id")
    thresholds, global_threshold = calibrate_thresholds(holdout)
    joined = lookup_join(scores, thresholds, "language", "left", spread_by=["doc_id"])
    threshold = coalesce("threshold", lit(global_threshold))
    rejected = col("score") >= threshold
    return joined.select(
        "doc_id",
        "lang",
        "score",
        threshold.alias("threshold"),
        rejected.alias("rejected"),
    )


def score_documents(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``(doc_id, lang, score)`` for each row, without a shuffle.

    The model is broadcast. Its size is bounded by the training sample: 36 bytes per recurring word or stem.
    """
    weights = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            scores = TextCnn(*weights.value).scores(HashedTexts.of(batch["text"]))
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    texts = docs.select("doc_id", "lang", make_valid_utf8(text()).alias("text"))
    return texts.mapInArrow(score_batches, "doc_id bigint, lang string, score double")


def calibrate_thresholds(holdout: DataFrame) -> tuple[DataFrame, float]:
    """Return a ``threshold`` per ``language`` and a global fallback, fitted on ``score`` and ``toxic``.

    The best threshold is the multiple of 0.05 with the fewest misclassifications, with ties going to the
    one closest to 0.5. The global threshold is shrunk towards 0.5, and each language's threshold towards
    the global result. The prior's weight decreases as the minority class grows.
    """

    def shrink_to_prior(prior: float) -> Column:
        weight = col("n_rarer") / (col("n_rarer") + PRIOR_DOCUMENTS)
        return (prior + weight * (col("best") - prior)).alias("threshold")

    is_toxic = col("toxic") == 1
    binned = holdout.withColumn("bin", floor(col("score") * _THRESHOLD_STEPS))
    histogram = binned.groupingSets(
        [["language", "bin"], ["bin"]], "language", "bin"
    ).agg(count_if(is_toxic).alias("n_toxic"), count_if(~is_toxic).alias("n_clean"))
    candidates = histogram.withColumn(
        "step", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    n_errors = when(col("bin") >= col("step"), col("n_clean")).otherwise(col("n_toxic"))
    errors = candidates.groupBy(
        "language", (col("step") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        F.sum(n_errors).alias("n_wrong"),
        least(F.sum("n_toxic"), F.sum("n_clean")).alias("n_rarer"),
    )
    sort_key = struct(
        "n_wrong", F.round(F.abs(col("threshold") - DEFAULT_THRESHOLD), 6), "threshold"
    )
    best = errors.groupBy("language", "n_rarer").agg(
        min_by("threshold", sort_key).alias("best")
    )
    best = materialize(best)
    global_row = (
        best.filter(isnull("language"))
        .select(shrink_to_prior(DEFAULT_THRESHOLD))
        .first()
    )
    global_threshold = global_row.threshold if global_row else DEFAULT_THRESHOLD
    return (
        best.dropna(subset="language").select(
            "language", shrink_to_prior(global_threshold)
        ),
        global_threshold,
    )


def _select_training_sample(
    texts: DataFrame, doc_labels: DataFrame, max_docs: int, max_bytes: int, seed: int
) -> DataFrame:
    """Select ``(doc_id, toxic)`` for the training documents. Only ids and sizes are shuffled."""
    sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("n_bytes"))
    eligible = doc_labels.filter(
        hash_bucket(CALIBRATION_FOLDS, "doc_id", lit(seed)) > 0
    ).join(sizes, "doc_id")
    candidates = materialize(eligible.filter(col("n_bytes") <= max_bytes // 2))
    order = xxhash64(lit(seed), "doc_id"), "doc_id"
    clean, toxic = (
        candidates.filter(f"toxic = {label}").orderBy(*order).limit(max_docs // 2)
        for label in (0, 1)
    )
    running_bytes = F.sum("n_bytes").over(Window.partitionBy("toxic").orderBy(*order))
    return materialize(
        clean.union(toxic)
        .withColumn("so_far", running_bytes)
        .filter(f"so_far <= {max_bytes // 2}")
    )


def _fit_classifier(
    texts: DataFrame, doc_labels: DataFrame, sample: DataFrame, seed: int
) -> TextCnn:
    sampled_texts = texts.join(broadcast(sample), "doc_id").groupBy("doc_id", "toxic")

    def train_model(examples: pa.Table) -> tuple[tuple, np.ndarray]:
        hashed = HashedTexts.joined(
            HashedTexts.of(batch["text"])
            for batch in iter_text_slices(examples.to_batches())
        )
        labels = examples["toxic"].to_numpy()
        release_unused_memory()
        return tuple(train(hashed, labels, seed)), labels

    examples = sampled_texts.agg(make_valid_utf8(F.max("text")).alias("text"))
    weights, labels = fit_on_sample(examples, train_model, order=["doc_id"])
    model = TextCnn(*weights)

    # The sample's class balance differs from that of the full label set, so correct the log-odds.
    n_toxic, n_clean = doc_labels.agg(
        count_if(col("toxic") == 1), count_if(col("toxic") == 0)
    ).first()
    sample_odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
    bias_correction = np.log((n_toxic + 0.5) / (n_clean + 1.5) / sample_odds)
    return model._replace(output_bias=model.output_bias + np.float32(bias_correction))
