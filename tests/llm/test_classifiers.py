"""Test the quality and toxicity classifiers against reference implementations and held-out labels."""

from __future__ import annotations

import math
import random
from collections import Counter
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from reelmill.llm import queries, text_cnn
from reelmill.llm.kneser_ney import (
    UNSEEN_WORDS,
    fit_language_model,
    compute_perplexities,
    compute_log_losses,
)
from reelmill.llm.packed_counts import (
    decode_fixed_width,
    pack_deltas,
    encode_fixed_width,
    unpack_steps,
)
from reelmill.llm.quality import classify_quality, with_thresholds
from reelmill.llm.tables import read_table
from reelmill.llm.text_cnn import HashedTexts
from reelmill.llm.toxicity import calibrate_thresholds, classify_toxicity
from tests.compare import rows_of
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    documents,
    generate_zipf_words,
    with_clashing_columns,
)

pytestmark = pytest.mark.side_by_side


def ngrams_of(
    text: str | None, order: int, number_repeats: bool = False
) -> list[tuple]:
    runs = groupby((text or "").encode().split())
    words = [None] * (order - 1) + [
        (word, n * number_repeats) for _, run in runs for n, word in enumerate(run)
    ]
    return [
        tuple(words[start : start + order]) for start in range(len(words) - order + 1)
    ]


class ReferenceKneserNey:
    """Textbook implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, counts: Counter) -> None:
        self.counts = counts
        self.total = Counter()
        self.taken = Counter()
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        self.discount = [
            0,
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]
        if not n[4] or min(self.discount[1:]) <= 0:
            self.discount = [0, 0.5, 1, 1.5]
        for ngram, count in counts.items():
            self.total[ngram[:-1]] += count
            self.taken[ngram[:-1]] += self.discount[min(count, 3)]
        self.shorter = (
            None
            if () in self.total
            else ReferenceKneserNey(Counter(ngram[1:] for ngram in counts))
        )

    def chance(self, ngram: tuple) -> float:
        backoff_prob = (
            self.shorter.chance(ngram[1:])
            if self.shorter
            else 1 / (len(self.counts) + UNSEEN_WORDS)
        )
        count, context = self.counts[ngram], ngram[:-1]
        if not self.total[context]:
            return backoff_prob
        return (
            count - self.discount[min(count, 3)] + self.taken[context] * backoff_prob
        ) / self.total[context]

    def perplexity(self, ngrams: list[tuple]) -> float:
        return math.exp(
            -sum(math.log(self.chance(ngram)) for ngram in ngrams) / len(ngrams)
        )


@pytest.mark.parametrize(
    ("order", "number_repeats"), [(1, False), (2, False), (3, False), (4, True)]
)
def test_perplexities_match_reference_regardless_of_partitioning(
    strained, order, number_repeats
):
    rng = random.Random(0)
    ngrams = partial(ngrams_of, order=order, number_repeats=number_repeats)
    trusted = [" ".join(generate_zipf_words(rng, 60, 700)) for _ in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *trusted[:3],
        *(" ".join(generate_zipf_words(rng, 40, 900)) for _ in range(30)),
    ]
    reference = ReferenceKneserNey(
        Counter(ngram for text in trusted for ngram in ngrams(text))
    )
    context = ngrams(trusted[0])[5][:-1]
    words = {ngram[-1] for ngram in reference.counts}
    vocab_prob = sum(reference.chance((*context, word)) for word in words)
    assert vocab_prob + UNSEEN_WORDS * reference.chance(
        (*context, "unseen")
    ) == pytest.approx(1)

    model = fit_language_model(
        documents(strained, enumerate([*trusted, None])), order, number_repeats, 500
    )
    rows = [*enumerate(texts), (None, "w1")]
    actual = rows_of(
        compute_perplexities(
            compute_log_losses(
                documents(strained, rows), model, passes=2, lane_words=500
            )
        )
    )
    assert actual == rows_of(
        compute_perplexities(
            compute_log_losses(documents(strained, rows, parts=1), model)
        )
    )
    assert [row[:2] for row in actual] == [
        (i, len(ngrams(text))) for i, text in enumerate(texts)
    ]
    assert [row[2] for row in actual[:3]] == [None] * 3
    expected = [reference.perplexity(ngrams(text)) for text in texts[3:]]
    assert [row[2] for row in actual[3:]] == pytest.approx(expected, rel=1e-3)


def test_fixed_width_encoding_keeps_low_bytes_of_each_run():
    encoded = encode_fixed_width(np.array([1, 2**40 + 7, 2**39]), [0, 2, 2, 3], 5)
    assert [decode_fixed_width(encoded[i : i + 1], 5).tolist() for i in range(3)] == [
        [1, 7],
        [],
        [2**39],
    ]


def test_delta_encoding_round_trips():
    for values in ([], [0], [5, 5, 2**40], [2**63 - 1, -(2**63), -1, 3]):
        assert unpack_steps(pack_deltas(np.array(values, np.int64))).tolist() == values


def test_each_language_has_its_own_quality_threshold(spark):
    rng = random.Random(1)
    small_vocab_rows = [
        (i, " ".join(generate_zipf_words(rng, 80, 20, "p")), "plain", None)
        for i in range(250)
    ]
    large_vocab_rows = [
        (i, " ".join(generate_zipf_words(rng, 80, 3000, "r")), None, None)
        for i in range(250, 500)
    ]
    test_text = " ".join(generate_zipf_words(rng, 80, 3000, "r"))
    test_rows = [
        (500, test_text, "plain", None),
        (501, test_text, None, None),
        (502, test_text, "rare", None),
    ]
    junk_rows = [
        (503, "NO!! SUCH!! WORDS!! " * 20, None, None),
        (504, None),
        (505, " "),
        (None, "p1"),
    ]
    docs = documents(
        spark,
        [
            *small_vocab_rows,
            *large_vocab_rows,
            *test_rows,
            *junk_rows,
            small_vocab_rows[0],
        ],
    )
    trusted = with_clashing_columns(
        spark.createDataFrame([(i,) for i in [None, 0, *range(500)]], "doc_id bigint")
    )
    actual = rows_of(classify_quality(docs, trusted), "doc_id", "rejected")
    assert actual == [(i, i in (500, 503, 504, 505)) for i in range(506)]


def test_without_trusted_text_only_empty_documents_are_rejected(spark):
    empty_df = documents(spark, [])
    classified = classify_quality(
        documents(spark, [(1, "some words"), (2, "")]), empty_df
    )
    assert rows_of(classified, "doc_id", "threshold", "rejected") == [
        (1, None, False),
        (2, None, True),
    ]
    assert rows_of(classify_quality(empty_df, empty_df)) == []


def test_quality_thresholds_blend_language_and_global_quantiles(spark):
    rng = random.Random(4)
    sizes = {"en": 400, None: 31, "fr": 29, "de": 1}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    trusted = [
        (0, lang, rng.randint(1, 300), rng.lognormvariate(sizes[lang] % 7, 1))
        for lang in langs
    ]

    def compute_median_and_fence(rows: list[tuple]) -> np.ndarray:
        n_words = np.array([row[2] for row in rows])
        log_perplexities = np.log([row[3] for row in rows])
        median = np.median(np.ceil(100 * log_perplexities) / 100)
        smoothed = (n_words * log_perplexities + 8 * median) / (n_words + 8)
        q1, q3, p99 = np.quantile(np.ceil(100 * smoothed) / 100, [0.25, 0.75, 0.99])
        return np.array([median, max(p99, q3 + 3 * (q3 - q1))])

    def compute_threshold(lang: str | None, n_words: int) -> float:
        lang_rows = [row for row in trusted if row[1] == lang]
        median, fence = np.average(
            [
                compute_median_and_fence(lang_rows or trusted),
                compute_median_and_fence(trusted),
            ],
            0,
            [len(lang_rows), 10],
        )
        return math.exp(fence + 8 * (fence - median) / n_words)

    test_rows = [(i, lang, 5 + 50 * i, 1.0) for i, lang in enumerate([*sizes, "other"])]
    schema = "doc_id bigint, lang string, n_words bigint, perplexity double"
    actual = with_thresholds(
        spark.createDataFrame(test_rows, schema),
        spark.createDataFrame(trusted, schema),
        0.99,
    )
    expected = {
        i: compute_threshold(lang, n_words) for i, lang, n_words, _ in test_rows
    }
    assert dict(rows_of(actual, "doc_id", "threshold")) == pytest.approx(expected)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_rejects_most_low_quality_samples_and_keeps_held_out_good_text(
    spark, sample_dir, size
):
    data_dir = str(Path(sample_dir).with_name(size))
    trusted = queries.trusted_documents(spark, data_dir).filter(~queries.is_held_out())
    classified = classify_quality(read_table(spark, data_dir, "documents"), trusted)
    held_out = read_table(spark, data_dir, "labels").join(
        trusted, "doc_id", "left_anti"
    )
    confusion = Counter(
        rows_of(classified.join(held_out, "doc_id"), "quality", "rejected")
    )
    assert confusion[1, True] <= 0.01 * confusion[1, False]
    assert confusion[0, True] >= 3 * confusion[0, False]


def make_toxicity_dataset(
    rng: random.Random, n_texts: int
) -> tuple[list[str], np.ndarray]:
    """Generate synthetic texts and labels. Every fifth text is toxic and contains variants of ``grumb``."""
    labels = (np.arange(n_texts) % 5 == 0).astype(int)
    texts = []
    for label in labels:
        words = generate_zipf_words(rng, rng.randrange(5, 200))
        for _ in range(3 * label):
            words.insert(
                rng.randrange(len(words)),
                f"Grumb{rng.choice('aeiou')}{rng.randrange(99)}!",
            )
        texts.append(" ".join(words))
    return texts, labels


def test_cnn_scores_match_naive_convolution(monkeypatch):
    texts, labels = make_toxicity_dataset(random.Random(5), 20)
    network = text_cnn.train(HashedTexts.of(pa.array(texts)), labels)
    embedding_by_bucket = dict(
        zip(network.buckets.tolist(), network.embeddings[1:].astype(float))
    )
    padding = np.zeros(text_cnn.EMBEDDING_DIM)

    def embed(word: str) -> np.ndarray:
        (buckets,) = HashedTexts.of(pa.array([word])).buckets.tolist()
        return sum(embedding_by_bucket.get(bucket, padding) for bucket in buckets)

    def score(text: str | None) -> float:
        vectors = [
            padding,
            padding,
            *(embed(word.decode()) for word in (text or "").encode().split()),
            padding,
            padding,
        ]
        logit = float(network.output_bias[0])
        for filter_idx, width in enumerate(
            np.repeat(text_cnn.KERNEL_WIDTHS, text_cnn.FILTERS_PER_WIDTH)
        ):
            kernel = network.filters[:width, :, filter_idx]
            max_pooled = max(
                sum(map(np.dot, kernel, vectors[start:]))
                for start in range(len(vectors) - 2)
            )
            logit += network.output[filter_idx] * max(
                max_pooled + network.filter_bias[filter_idx], 0
            )
        return 1 / (1 + math.exp(-logit))

    test_texts = [*texts[:7], *EDGE_CASE_TEXTS[:-1], "GRUMBy, w1"]
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 50)
    hashed = HashedTexts.joined(
        HashedTexts.of(pa.array(batch)) for batch in (test_texts[:3], test_texts[3:])
    )
    assert network.scores(hashed).tolist() == pytest.approx(
        list(map(score, test_texts)), rel=1e-3
    )


def test_gradients_match_finite_differences():
    texts, labels = make_toxicity_dataset(random.Random(2), 12)
    hashed = HashedTexts.of(pa.array(texts))
    network, rng = text_cnn.train(hashed, labels), np.random.default_rng(0)
    weights = [
        0.3 * rng.standard_normal(param.shape) * (param != 0) for param in network[1:]
    ]
    network = network._make([network.buckets, *weights])
    rows = network.rows_of(hashed.buckets)
    grads, active_rows, row_grads = text_cnn.compute_gradients(
        network, rows, hashed, np.arange(12), labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, active_rows, row_grads)

    def compute_loss(param_idx: int, delta: np.ndarray) -> float:
        perturbed = [
            param + delta if i == param_idx else param
            for i, param in enumerate(weights)
        ]
        scores = network._make([network.buckets, *perturbed]).scores(hashed)
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    for param_idx, grad in enumerate([embedding_grads, *grads]):
        delta = 1e-4 * rng.standard_normal(grad.shape) * (weights[param_idx] != 0)
        central_diff = (
            compute_loss(param_idx, delta) - compute_loss(param_idx, -delta)
        ) / 2
        assert central_diff == pytest.approx((grad * delta).sum(), rel=0.05, abs=1e-6)


def test_detects_unseen_toxic_variants_in_long_text(spark):
    rng = random.Random(3)
    texts, labels = make_toxicity_dataset(rng, 400)
    filler = " ".join(generate_zipf_words(rng, 50_000))
    test_texts = [
        *EDGE_CASE_TEXTS,
        filler,
        f"{filler} grumbazz w1 GRUMBOLD, grumbier",
        "grumbazz w1 GRUMBOLD, grumbier",
    ]
    rows = [
        *enumerate(texts),
        *((1000 + i, text, None, None) for i, text in enumerate(test_texts)),
        (None, "w1"),
    ]
    labels_df = spark.createDataFrame(
        [*enumerate(labels.tolist()), (0, 0), (1, None)], "doc_id bigint, toxic int"
    )
    classified = classify_toxicity(
        documents(spark, [*rows, rows[0]]), labels_df, sample_documents=200
    )
    rejected = [
        doc_id
        for doc_id, is_rejected in rows_of(classified, "doc_id", "rejected")
        if is_rejected
    ]
    assert rejected == [0, *np.flatnonzero(labels), 1010, 1011]
    assert classified.filter("score BETWEEN 0 AND 1").count() == len(rows) + 1


def test_without_both_classes_all_scores_are_equal(spark):
    docs = documents(spark, [(1, "w1 w2"), (2, None), (3, "w3")])
    for label_rows in ([], [(1, 0), (3, 0)]):
        classified = classify_toxicity(
            docs, spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
        )
        assert len(set(rows_of(classified, "score"))) == 1
        assert rows_of(classified, "rejected") == [(False,)] * 3
    one_label = spark.createDataFrame([(1, 1)], ["doc_id", "toxic"])
    assert rows_of(classify_toxicity(documents(spark, []), one_label)) == []


def test_toxicity_thresholds_are_calibrated_per_language(spark):
    scores = {"shy": (0.02, 0.31), "bold": (0.72, 0.99), "even": (0.1, 0.9)}
    rows = [
        (lang, score, toxic)
        for lang, pair in scores.items()
        for toxic, score in enumerate(pair)
    ] * 20
    held_out = spark.createDataFrame(
        [*rows, ("rare", 0.1, 1)], "language string, score double, toxic int"
    )
    thresholds, pooled = calibrate_thresholds(held_out)
    assert pooled == pytest.approx((60 * 0.3 + 20 * 0.5) / 80)
    optimal = {"bold": 0.75, "even": 0.5, "shy": 0.3, "rare": pooled}
    expected = {lang: (threshold + pooled) / 2 for lang, threshold in optimal.items()}
    assert dict(rows_of(thresholds)) == pytest.approx(expected)


def test_toxicity_threshold_varies_smoothly_with_sample_size(spark):
    sizes = [1, 18, 19, 20, 21, 2000]
    rows = [
        (f"{size:04}", score, toxic)
        for size in sizes
        for toxic, score in [(0, 0.72), (1, 0.99)] * size
    ]
    rows += [("shy", 0.02, 0), ("shy", 0.31, 1)] * 5000
    thresholds, pooled = calibrate_thresholds(
        spark.createDataFrame(rows, "language string, score double, toxic int")
    )
    *actual, majority_threshold = (threshold for _, threshold in rows_of(thresholds))
    assert [pooled, majority_threshold, actual[-1]] == pytest.approx(
        [0.3, 0.3, 0.75], abs=0.01
    )
    assert (
        pooled < actual[0]
        and (np.diff(actual) > 0).all()
        and np.diff(actual[1:-1]).max() < 0.01
    )


def test_toxicity_classifier_generalizes_to_held_out_documents(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion = Counter(rows_of(scored.filter("held_out"), "toxic", "predicted"))
    assert confusion[1, 1] >= 2 * (confusion[1, 0] + confusion[0, 1])
