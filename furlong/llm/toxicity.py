"""A toxicity classifier on bags of subwords (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is represented by its hashed character n-grams. A text's vector is the mean of all its n-gram
embeddings, and a linear softmax layer classifies that vector. The embeddings and the layer are trained jointly.
An unseen misspelling still shares most of its n-grams, and therefore their embeddings, with the original word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.llm.frames import (
    SLICE_BYTES,
    with_text_metrics,
    sample_per_key,
    prepare_workers,
    sample_texts,
    iter_text_slices,
)
from furlong.llm.probability import sigmoid
from furlong.llm.texts import (
    GOLDEN_RATIO_64,
    EncodedWords,
    from_utf8_buffer,
    segment_ids,
    segment_positions,
    segment_sums,
    to_utf8_buffer,
)
from furlong.operators.arrow import to_list_array, values
from furlong.operators.bounded import broadcast_model
from furlong.operators.skew import broadcast_or_salted_join

TEXTS_PER_CLASS = 5_000
BUCKET_BITS = 21
NGRAM_SIZES = range(3, 7)

# An n-gram gets an embedding if its association with the toxic class reaches this many standard errors. The test
# treats each text as having at least `_SMOOTHING_NGRAMS` n-grams, so that short texts do not dominate.
_SIGNIFICANCE_THRESHOLD = 3.0
_SMOOTHING_NGRAMS = 3_000

# Training uses frequencies per thousand n-grams. The learning rates are for the embeddings, weights and bias.
_FREQUENCY_SCALE = 1_000
_LEARNING_RATES = (0.01, 0.02, 0.1)
_EMBEDDING_DECAY, _WEIGHT_DECAY = 1e-4, 1e-2

# ASCII punctuation separates words, except for symbols commonly substituted for letters.
_PUNCTUATION_TO_SPACE = np.array(
    [
        byte if byte > 0x7F or chr(byte).isalnum() or chr(byte) in "@$*" else ord(" ")
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """The n-gram ``buckets`` that have a non-zero vector, their ``embeddings``, and the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of the toxic class. The layer is linear, so it is applied before mean pooling."""
        bucket_logits = np.zeros(2**BUCKET_BITS, np.float32)
        bucket_logits[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        words = _split_normalised_words(texts)
        ngrams, ngrams_per_word = hash_subwords(words.vocabulary)
        logit_sum = segment_sums(
            segment_sums(bucket_logits[ngrams].astype(float), ngrams_per_word)[
                words.codes
            ],
            words.counts,
        )
        mean_logit = logit_sum / np.maximum(
            segment_sums(ngrams_per_word[words.codes], words.counts), 1
        )
        return sigmoid(mean_logit + self.bias[1] - self.bias[0])


def sample_per_class(
    docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS
) -> DataFrame:
    """Sample up to ``texts_per_class`` ids per ``toxic`` label and join their texts, without shuffling the other texts."""
    valid_labels = labels.filter("doc_id is not null and toxic in (0, 1)").select(
        "doc_id", "toxic"
    )
    sampled_labels = sample_per_key(
        valid_labels, "toxic", F.xxhash64("doc_id"), texts_per_class
    )
    return broadcast_or_salted_join(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"]
    )


def fit_toxicity(
    labelled: DataFrame,
    texts_per_class: int = TEXTS_PER_CLASS,
    chars_per_class: int = 12_000_000,
    max_vectors: int = 10_000,
    dimensions: int = 8,
    epochs: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train on ``text`` and ``toxic`` (0 or 1) with balanced class weights.

    The sample is bounded: each class has at most ``texts_per_class`` distinct, untruncated texts, and sampling
    stops after ``chars_per_class`` characters. Only the ``max_vectors`` n-grams most significantly associated
    with the toxic class get a non-zero embedding, because using all of them would overfit the sample.
    Rows with any other label or a null or empty text are ignored. If a class is missing or no n-gram
    is associated with the toxic class, the model predicts non-toxic for every text.
    """
    prepare_workers(labelled.sparkSession)
    examples = labelled.filter("toxic in (0, 1)").select(
        F.col("toxic").cast("int").alias("label"), "text"
    )
    sample = sample_texts(examples, texts_per_class, chars_per_class)
    text_keys = (
        sample.select("digest", "label")
        .toArrow()
        .sort_by([("label", "ascending"), ("digest", "ascending")])
    )
    labels = values(text_keys, "label")
    buckets = (
        _select_significant_buckets(sample, labels, max_vectors)
        if len(np.unique(labels)) == 2
        else np.zeros(0, int)
    )
    if not len(buckets):
        return ToxicityModel(
            buckets,
            np.zeros((0, dimensions)),
            np.zeros((dimensions, 2)),
            np.array([np.inf, 0.0]),
        )

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, row_index, bucket, count, total in _iter_ngram_counts(batches):
            is_selected = np.isin(bucket, buckets, kind="table")
            features = rows.select(["digest", "label"]).take(row_index[is_selected])
            features = features.append_column(
                "vector", pa.array(np.searchsorted(buckets, bucket[is_selected]))
            )
            yield features.append_column(
                "share", pa.array(count[is_selected] / total[is_selected])
            )

    features = sample.mapInArrow(
        extract_features, "digest long, label int, vector long, share double"
    ).toArrow()
    features = features.join(
        text_keys.append_column("row", [np.arange(len(text_keys))]), ["digest", "label"]
    )
    features = features.sort_by([("row", "ascending"), ("vector", "ascending")])
    coo_arrays = [values(features, name) for name in ("row", "vector", "share")]
    return ToxicityModel(
        buckets, *_train(*coo_arrays, labels, (len(buckets), dimensions), epochs, seed)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each full text's ``score``, from 0 to 1, and ``predicted``: 1 if the score is at least 0.5, else 0.

    A text that is null or has no words gets the score of the zero vector. Rows are scored independently.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> tuple:
        score = model_broadcast.value.score(texts)
        return score, (score >= 0.5).astype(np.int32)

    return with_text_metrics(docs, "text", score_batch, "score double, predicted int")


def hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated hash buckets of the n-grams of each ``<word>``, and the n-gram count per word."""
    data, offsets = to_utf8_buffer(vocabulary)
    boundary_markers = np.tile(np.frombuffer(b"<>", np.uint8), len(vocabulary))
    padded = np.r_[
        np.insert(data, np.repeat(offsets, 2)[1:-1], boundary_markers),
        np.zeros(NGRAM_SIZES[-1], np.uint8),
    ]
    lengths = np.diff(offsets) + 2
    remaining_bytes = np.repeat(lengths, lengths) - segment_positions(lengths)
    buckets = np.empty((len(remaining_bytes), len(NGRAM_SIZES)), np.int32)
    ngram = np.zeros(len(remaining_bytes), np.uint64)
    for size in range(1, NGRAM_SIZES[-1] + 1):
        ngram = (
            ngram << np.uint64(8) | padded[size - 1 : size - 1 + len(remaining_bytes)]
        )
        if size in NGRAM_SIZES:
            buckets[:, size - NGRAM_SIZES[0]] = ngram * GOLDEN_RATIO_64 >> np.uint64(
                64 - BUCKET_BITS
            )
    counts = sum(np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES)
    return buckets[remaining_bytes[:, None] >= np.array(NGRAM_SIZES)], counts


def _iter_ngram_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each slice of rows and, per text and bucket: the row index, bucket, n-gram count and the text's total."""
    for rows, texts in iter_text_slices(batches, SLICE_BYTES // 8):
        words = _split_normalised_words(texts)
        ngrams, ngrams_per_word = hash_subwords(words.vocabulary)
        totals = segment_sums(ngrams_per_word[words.codes], words.counts)
        text_ngrams = (
            to_list_array(ngrams, ngrams_per_word)
            .take(words.codes)
            .flatten()
            .to_numpy()
        )
        keys, counts = np.unique(
            segment_ids(totals) << BUCKET_BITS | text_ngrams, return_counts=True
        )
        row_index, bucket = np.divmod(keys, 2**BUCKET_BITS)
        yield rows, row_index, bucket, counts, totals[row_index]


def _select_significant_buckets(
    sample: DataFrame, labels: np.ndarray, limit: int
) -> np.ndarray:
    """Return the buckets whose relative frequency correlates most significantly with the toxic label, sorted by id."""
    num_texts = len(labels)
    toxic_rate = float(labels.mean())
    label_variance = float(labels.var())

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, row_index, bucket, count, total in _iter_ngram_counts(batches):
            frequency = count / np.maximum(total, _SMOOTHING_NGRAMS)
            terms = {
                "linear": frequency,
                "square": frequency**2,
                "lean": frequency * (values(rows, "label")[row_index] - toxic_rate),
            }
            unique_buckets, inverse = np.unique(bucket, return_inverse=True)
            totals = {
                name: np.bincount(inverse, term).astype(float)
                for name, term in terms.items()
            }
            yield pa.record_batch({"bucket": unique_buckets} | totals)

    sum_sq_deviations = F.sum("square") - F.sum("linear") ** 2 / num_texts
    significance = F.round(
        F.sum("lean")
        / F.sqrt(F.greatest(sum_sq_deviations, F.lit(1e-18)) * label_variance),
        6,
    )
    significant_buckets = (
        sample.mapInArrow(
            compute_partial_sums,
            "bucket long, linear double, square double, lean double",
        )
        .groupBy("bucket")
        .agg(significance.alias("significance"))
        .filter(
            F.col("significance") >= min(_SIGNIFICANCE_THRESHOLD, num_texts**0.5 / 3)
        )
    )
    return np.sort(
        values(
            significant_buckets.orderBy(F.desc("significance"), "bucket")
            .limit(limit)
            .toArrow(),
            "bucket",
        )
    )


def _train(
    row_index: np.ndarray,
    embedding_index: np.ndarray,
    frequency: np.ndarray,
    labels: np.ndarray,
    shape: tuple,
    epochs: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise the softmax loss jointly over the embeddings, weights and bias using full-batch Adam.

    With two classes only the difference of the logits matters, so each gradient is an outer product.
    """
    frequency = frequency * _FREQUENCY_SCALE
    sample_weight = 0.5 / np.bincount(labels)[labels]
    parameters = [
        np.zeros(shape),
        np.random.default_rng(seed).normal(0, 0.3, (shape[1], 2)),
        np.zeros(2),
    ]
    embeddings, weights, bias = parameters
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    class_signs = np.array([-1.0, 1.0])
    for epoch in range(1, epochs + 1):
        weight_diff = weights @ class_signs
        margin = (
            np.bincount(
                row_index,
                frequency * (embeddings @ weight_diff)[embedding_index],
                len(labels),
            )
            + bias @ class_signs
        )
        error = (sigmoid(margin) - labels) * sample_weight
        bucket_gradient = np.bincount(
            embedding_index, frequency * error[row_index], shape[0]
        )
        gradients = [
            np.outer(bucket_gradient, weight_diff) + _EMBEDDING_DECAY * embeddings,
            np.outer(bucket_gradient @ embeddings, class_signs)
            + _WEIGHT_DECAY * weights,
            error.sum() * class_signs,
        ]
        for parameter, gradient, m, v, lr in zip(
            parameters,
            gradients,
            first_moments,
            second_moments,
            _LEARNING_RATES,
            strict=True,
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            step = m / (1 - 0.9**epoch) / (np.sqrt(v / (1 - 0.99**epoch)) + 1e-8)
            parameter -= lr * (1 - (epoch - 1) / epochs) * step
    return embeddings * _FREQUENCY_SCALE, weights, bias


def _split_normalised_words(texts: pa.Array) -> EncodedWords:
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    return EncodedWords.of(from_utf8_buffer(_PUNCTUATION_TO_SPACE[data], offsets))
