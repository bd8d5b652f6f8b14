"""Score text quality with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features: word unigrams and bigrams, plus word
shape 1- to 4-grams, which generalize to unseen words. Each feature is scaled by its log-count ratio
between good and bad texts, and a linear SVM is fitted on the result.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from casetrends.llm.frames import store
from casetrends.llm.linear_svm import SparseRow, fit_sigmoid, fit_svm, sigmoid
from casetrends.llm.texts import (
    HASH_BASE,
    TokenizedTexts,
    list_array,
    map_texts,
    mix64,
    split_words,
    text_slices,
)
from casetrends.workspace import broadcast_if_small

WORD_NGRAMS = 2
SHAPE_NGRAMS = 4
CALIBRATION_FOLDS = 3


class QualityModel(NamedTuple):
    """Linear model: the log odds that a text is good are ``bias`` plus its features' ``weights``."""

    weights: np.ndarray
    bias: float


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    feature_bits: int = 18,
    cost: float = 1.0,
    max_fit_rows: int = 10_000,
    max_fit_features: int = 10_000_000,
) -> QualityModel:
    """Train a model on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Log-count ratios are computed over all labelled documents. The SVM and its calibration are
    fitted on a deduplicated, hash-based sample of at most ``max_fit_rows`` texts, or fewer if the
    sample would have more than ``max_fit_features`` features in total.

    Other label values and null ids are ignored. Multiple labels for one id are resolved by majority
    vote, and ties are dropped. If either class has no examples, every text gets the same score: the
    smoothed prior of the good class.
    """
    examples = _build_training_examples(docs, labels)
    counts, class_sizes = _count_features(examples, feature_bits)
    sample_fraction = min(
        max_fit_rows / max(class_sizes.sum(), 1),
        max_fit_features / max(counts.sum(), 1),
        1.0,
    )
    sample = _sample_examples(examples, feature_bits, sample_fraction, max_fit_rows)
    sample_labels = sample["label"].to_numpy()
    if len(set(sample_labels)) < 2:
        prior_log_odds = np.log((class_sizes[1] + 1) / (class_sizes[0] + 1))
        return QualityModel(np.zeros(2**feature_bits), float(prior_log_odds))

    rows = _build_scaled_rows(
        sample["features"].combine_chunks(), sample_labels, counts
    )
    weights = _fit_calibrated(rows, 2.0 * sample_labels - 1, 2**feature_bits + 1, cost)
    return QualityModel(weights[:-1] * _log_count_ratios(counts), float(weights[-1]))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Set ``score`` to the probability that each ``text`` is good, preserving other columns.

    The score depends only on the full text. A null text is treated as empty, so only the bias applies.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    feature_bits = len(model.weights).bit_length() - 1
    bias = model.bias

    def predict_proba(texts: pa.Array) -> pa.Array:
        text_indices, features = _extract_features(texts, feature_bits)
        return pa.array(
            sigmoid(
                np.bincount(text_indices, weights.value[features], len(texts)) + bias
            )
        )

    return docs.withColumn("score", map_texts(col("text"), predict_proba, "double"))


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    majority_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("vote"))
        .filter(col("vote") != 0.5)
        .select("doc_id", (col("vote") > 0.5).cast("int").alias("label"))
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    return texts.join(
        broadcast_if_small(store(majority_labels, "labels")), "doc_id"
    ).select("text", "label")


def _extract_features(
    texts: pa.Array, feature_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    words = split_words(texts)
    keys = []
    for unigram_hashes, max_n in (
        (words.hashes(), WORD_NGRAMS),
        (_hash_word_shapes(words), SHAPE_NGRAMS),
    ):
        hashes = unigram_hashes
        for n in range(1, max_n + 1):
            text_indices = words.owners[n - 1 :]
            features = ((hashes * HASH_BASE) >> (64 - feature_bits)).view(np.int64)
            keys.append(
                (text_indices << feature_bits | features)[
                    text_indices == words.owners[: len(text_indices)]
                ]
            )
            hashes = hashes[:-1] * HASH_BASE + unigram_hashes[n:]
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[np.diff(sorted_keys, prepend=-1) > 0]
    return distinct_keys >> feature_bits, (
        distinct_keys & (2**feature_bits - 1)
    ).astype(np.int32)


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's casing, character classes and whether it repeats the previous word."""
    predicates = (
        pc.utf8_is_lower,
        pc.utf8_is_upper,
        pc.utf8_is_title,
        pc.utf8_is_alpha,
        pc.utf8_is_alnum,
    )
    shape_flags = np.zeros(len(words.vocabulary), np.uint8)
    for predicate in predicates:
        shape_flags = 2 * shape_flags + predicate(words.vocabulary).to_numpy(
            zero_copy_only=False
        )
    repeats_previous = np.diff(words.owners << 32 | words.codes, prepend=-1) == 0
    return mix64(np.arange(2 ** (len(predicates) + 1)))[
        2 * shape_flags[words.codes] + repeats_previous
    ]


def _count_features(
    examples: DataFrame, feature_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's document frequency per class, and the number of texts per class."""
    n_columns = 2**feature_bits + 1

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column holds the number of texts in each class.
        totals = np.zeros((2, n_columns), np.int64)
        for batch in batches:
            for label in (0, 1):
                for texts in text_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    totals[label] += np.bincount(
                        _extract_features(texts, feature_bits)[1], minlength=n_columns
                    )
                    totals[label, -1] += len(texts)
        seen_features = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [seen_features, *totals[:, seen_features]], ["feature", "bad", "good"]
        )

    aggregated = (
        examples.mapInArrow(count_partition, "feature bigint, bad bigint, good bigint")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    counts = np.zeros((2, n_columns), np.int64)
    counts[:, aggregated["feature"].to_numpy()] = (
        aggregated["bad"].to_numpy(),
        aggregated["good"].to_numpy(),
    )
    return counts[:, :-1], counts[:, -1]


def _sample_examples(
    examples: DataFrame, feature_bits: int, fraction: float, max_rows: int
) -> pa.Table:
    def extract_feature_lists(texts: pa.Array) -> pa.Array:
        text_indices, features = _extract_features(texts, feature_bits)
        return list_array(
            features, np.searchsorted(text_indices, np.arange(len(texts) + 1))
        )

    candidates = (
        examples.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
        .filter(col("draw") <= float(fraction) * 2**63)
        .select(
            "draw", "label", map_texts(col("text"), extract_feature_lists, "array<int>")
        )
        .toDF("draw", "label", "features")
    )
    deduplicated = store(candidates.distinct(), "fit-sample")
    sample_keys = (
        deduplicated.select("draw", "label").orderBy("draw", "label").limit(max_rows)
    )
    sample = deduplicated.join(broadcast(sample_keys), ["draw", "label"]).toArrow()
    return sample.sort_by([("label", "ascending"), ("draw", "ascending")])


def _log_count_ratios(
    counts: np.ndarray, held_out_label: int | None = None
) -> np.ndarray:
    """Return smoothed log-count ratios, optionally leaving out one text of class ``held_out_label``.

    Smoothing is proportional to class size, so an unseen feature has a log ratio of zero.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    is_held_out = (np.arange(2) == held_out_label)[:, None]
    bad_rates, good_rates = (
        np.maximum(counts - is_held_out, 0) / totals + 2 / totals.sum()
    )
    return np.log(good_rates / bad_rates)


def _build_scaled_rows(
    feature_lists: pa.ListArray, labels: np.ndarray, counts: np.ndarray
) -> list[SparseRow]:
    """Scale each text's features by their log-count ratios and append a constant bias feature.

    The ratios are leave-one-out; otherwise a text's rare n-grams would leak its label.
    """
    ratios = [
        np.append(_log_count_ratios(counts, label), 1).astype(np.float32)
        for label in (0, 1)
    ]
    flat_features = feature_lists.values.to_numpy()
    rows = []
    for (start, end), label in zip(
        pairwise(feature_lists.offsets.to_numpy()), labels, strict=True
    ):
        features = np.append(flat_features[start:end], np.int32(counts.shape[1]))
        rows.append((features, ratios[label][features]))
    return rows


def _fit_calibrated(
    rows: list[SparseRow], signed_labels: np.ndarray, n_features: int, cost: float
) -> np.ndarray:
    """Average the cross-validation models and calibrate to log odds using out-of-fold margins."""
    folds = np.arange(len(rows)) % CALIBRATION_FOLDS
    margins = np.zeros(len(rows))
    weights = np.zeros(n_features)
    for fold in range(CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        fold_weights = fit_svm(
            [rows[i] for i in train_indices],
            signed_labels[train_indices],
            n_features,
            cost,
        )
        margins[folds == fold] = [
            fold_weights[features] @ values
            for features, values in rows[fold::CALIBRATION_FOLDS]
        ]
        weights += fold_weights / CALIBRATION_FOLDS
    slope, intercept = fit_sigmoid(margins, signed_labels)
    if slope < 0:
        # Worse-than-chance margins are noise, so fit only the intercept instead of inverting them.
        slope, intercept = fit_sigmoid(np.zeros(len(rows)), signed_labels)
    weights *= slope
    weights[-1] += intercept
    return weights
