"""Grade the toxicity of texts by cumulative-link ordinal regression on sparse word features.

A single weight vector gives each text a latent score, and ordered thresholds map it to grades:
P(grade > k) = sigmoid(score - threshold k), as in McCullagh, "Regression models for ordinal data"
(1980). Features are whole words and their prefixes, so a stem generalizes to its inflections.
Weights are non-negative, and long texts are scored both whole and in overlapping passages, so
benign words can neither offset a toxic term nor dilute the passage that contains it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    exp,
    greatest,
    lit,
    sqrt,
    when,
    xxhash64,
)

from linguapath.llm import buffers
from linguapath.llm.frames import (
    pack_columns,
    unpack_columns,
    configure_arrow_batch_size,
    workspace,
)

SEPARATORS = buffers.WHITESPACE + string.punctuation.encode()
# The Latin-1, general and CJK punctuation blocks.
UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"
STEM_BYTES = (4, 5, 6, 7, 8, 10)
PASSAGE_WORDS = 300
PASSAGE_FALSE_POSITIVE_RATE = 0.01
MIN_TEXTS_PER_FEATURE = 2
MAX_GRADES = 32
_FEATURE_BITS = 44
_PREFILTER_BITS = 20
_SCORE_SCALE = 1 << 32


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted ``features``, their ``weights``, and the ``thresholds`` between adjacent ``grades``.

    The maximum score over many passages is biased upward, so ``passage_margin`` is subtracted.
    """

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray
    passage_margin: float = 0.0


class SparseMatrix(NamedTuple):
    """A text-by-feature matrix in coordinate (COO) format, sorted by text index."""

    text: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 30_000,
    max_features: int = 2048,
    penalty: float = 0.1,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model to predict the numeric, ordinal ``label_col`` from texts joined on ``doc_id``.

    Samples at most ``max_examples`` labelled ids. Spark counts all features of their texts and
    selects the ``max_features`` most associated with high grades. Only those are fitted, and the L1
    ``penalty`` zeroes most of them. Null ids, grades and texts are dropped. Duplicate ids and texts
    are deduplicated, keeping the highest grade. If the examples have fewer than two grades, the
    model always predicts the one observed grade, or 0. The passage margin is the smallest for which
    passage scoring misclassifies at most ``PASSAGE_FALSE_POSITIVE_RATE`` of the long examples of
    the lowest grade.
    """
    configure_arrow_batch_size(documents.sparkSession)
    sampled_labels = (
        labels.select("doc_id", col(label_col).cast("double").alias("grade"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    with workspace(documents.sparkSession) as stage:
        examples = stage(
            documents.select("doc_id", "text")
            .dropna()
            .join(broadcast(sampled_labels), "doc_id")
            .groupBy("text")
            .agg(F.max("grade").alias("grade"))
        )
        features = _select_top_features(examples, max_features)
        training_data = (
            _featurize_examples(examples, features)
            .orderBy("draw")
            .limit(max_examples)
            .toArrow()
        )
        model = _fit_model(training_data, features, penalty)
        return replace(model, passage_margin=_calibrate_passage_margin(examples, model))


def _fit_model(
    training_data: pa.Table, features: np.ndarray, penalty: float
) -> ToxicityModel:
    grades, ranks = np.unique(np.asarray(training_data["grade"]), return_inverse=True)
    if len(grades) < 2:
        empty = np.zeros(0)
        return ToxicityModel(
            features[:0], empty, grades if len(grades) else np.zeros(1), empty
        )
    columns, sizes = buffers.flatten_list_array(training_data["columns"])
    matrix = SparseMatrix(
        buffers.segment_ids(sizes),
        columns,
        buffers.flatten_list_array(training_data["values"])[0],
    )
    weights, thresholds = fit_cumulative_logit(matrix, ranks, len(features), penalty)
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], grades, thresholds
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, severity_threshold: float = 0.5
) -> DataFrame:
    """Add the expected ``severity``, the median ``grade`` and a ``rejected`` flag to each row.

    A text is rejected if its severity is at least ``severity_threshold``. Texts are not truncated,
    and null is treated as empty. Each input row is returned once; existing columns with these three
    names are overwritten. A text longer than ``PASSAGE_WORDS`` words is graded by the greater of
    its whole-text score and its maximum passage score minus the model's margin.
    """
    configure_arrow_batch_size(documents.sparkSession)

    @arrow_udf("double")
    def latent_score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for chunk in buffers.iter_chunks([pa.record_batch({"text": texts})]):
            text_scores, max_passage_scores = _compute_latent_scores(
                chunk["text"], model
            )
            scores.append(
                np.maximum(text_scores, max_passage_scores - model.passage_margin)
            )
        return pa.array(np.concatenate(scores))

    severity = grade = lit(float(model.grades[0]))
    for threshold, increment in zip(
        model.thresholds.tolist(), np.diff(model.grades).tolist()
    ):
        severity += increment / (1 + exp(threshold - col("latent")))
        grade += when(col("latent") >= threshold, increment).otherwise(0.0)
    scored = pack_columns(documents, latent_score("text").alias("latent"))
    return unpack_columns(
        scored, severity=severity, grade=grade, rejected=severity >= severity_threshold
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, severity_threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` rejects, preserving the input columns."""
    scored = score_toxicity(
        pack_columns(documents, col("text")), model, severity_threshold
    )
    return unpack_columns(scored.filter(~col("rejected")))


def extract_text_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> SparseMatrix:
    """Extract word and stem features as hashes, or as indices into the sorted ``vocabulary`` hashes.

    Values are log(1 + count). Counts in long texts are normalized to ``PASSAGE_WORDS`` words so
    that spurious matches do not accumulate with length.
    """
    return _build_feature_matrix(*_find_feature_occurrences(texts, vocabulary))


def _find_feature_occurrences(
    texts: pa.Array, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each feature occurrence, its word index across all texts, and per-text word counts."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
    )
    words = buffers.split_words(normalized, SEPARATORS)
    hashes = [words.hashes()]
    word_indices = [np.arange(len(words.starts))]
    for size in STEM_BYTES:
        long_enough = np.flatnonzero(words.lengths >= size)
        sizes = np.full(len(long_enough), size)
        hashes.append(~buffers.hash_spans(words.data, words.starts[long_enough], sizes))
        word_indices.append(long_enough)
    feature = np.concatenate(hashes) >> np.uint64(64 - _FEATURE_BITS)
    word = np.concatenate(word_indices)

    if vocabulary is not None:
        # A small hash-prefix lookup table filters out most features before the binary search.
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[vocabulary >> (_FEATURE_BITS - _PREFILTER_BITS)] = True
        candidate_indices = np.flatnonzero(
            prefilter[feature.view(np.int64) >> (_FEATURE_BITS - _PREFILTER_BITS)]
        )
        candidates = feature[candidate_indices].view(np.int64)
        position = np.minimum(vocabulary.searchsorted(candidates), len(vocabulary) - 1)
        is_match = vocabulary[position] == candidates
        feature = position[is_match].astype(np.uint64)
        word = word[candidate_indices[is_match]]
    return feature, word, words.counts()


def _build_feature_matrix(
    feature: np.ndarray, word: np.ndarray, n_words: np.ndarray
) -> SparseMatrix:
    text = buffers.segment_ids(n_words).astype(np.uint64)[word]
    packed_keys, counts = np.unique(
        text << np.uint64(_FEATURE_BITS) | feature, return_counts=True
    )
    text, feature = (
        part.astype(np.int64) for part in np.divmod(packed_keys, 1 << _FEATURE_BITS)
    )
    length_norm = np.maximum(n_words / PASSAGE_WORDS, 1)
    return SparseMatrix(text, feature, np.log1p(counts / length_norm[text]))


def _compute_latent_scores(
    texts: pa.Array, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's whole-text score and maximum passage score (-inf for short texts).

    A passage is a sliding window of ``PASSAGE_WORDS`` words. Its score changes only when a feature
    enters or leaves the window, so a cumulative sum over those events covers every passage.
    """
    feature, word, n_words = _find_feature_occurrences(texts, model.features)
    matrix = _build_feature_matrix(feature, word, n_words)
    text_scores = np.bincount(
        matrix.text, model.weights[matrix.feature] * matrix.value, len(texts)
    )

    text, is_long = buffers.segment_ids(n_words)[word], n_words > PASSAGE_WORDS
    feature, word, text = (
        array[is_long[text]].astype(np.int64) for array in (feature, word, text)
    )
    # Space texts one window apart, and order each exit just before the next word's entry events.
    entry_time = 2 * (word + PASSAGE_WORDS * text)
    event_time = np.concatenate([entry_time, entry_time + 2 * PASSAGE_WORDS - 1])
    delta, feature, text = (
        np.repeat([1, -1], len(word)),
        np.tile(feature, 2),
        np.tile(text, 2),
    )
    order = np.lexsort((event_time, feature))
    event_time, delta, feature, text = (
        array[order] for array in (event_time, delta, feature, text)
    )
    count = np.cumsum(delta)
    # Fixed-point integers cancel exactly, so a text's score does not depend on preceding texts.
    after, before = (
        np.rint(model.weights[feature] * np.log1p(window_count) * _SCORE_SCALE).astype(
            np.int64
        )
        for window_count in (count, count - delta)
    )
    order, max_passage_scores = np.argsort(event_time), np.where(is_long, 0.0, -np.inf)
    np.maximum.at(
        max_passage_scores,
        text[order],
        np.cumsum((after - before)[order]) / _SCORE_SCALE,
    )
    return text_scores, max_passage_scores


def _calibrate_passage_margin(examples: DataFrame, model: ToxicityModel) -> float:
    if not len(model.thresholds):
        return 0.0

    def score_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches):
            max_scores = _compute_latent_scores(chunk["text"], model)[1]
            yield pa.record_batch({"worst": max_scores[np.isfinite(max_scores)]})

    negative_examples = examples.filter(col("grade") == float(model.grades[0]))
    max_scores = np.asarray(
        negative_examples.mapInArrow(score_passages, "worst double").toArrow()["worst"]
    )
    if not len(max_scores):
        return 0.0
    cutoff = (
        np.quantile(max_scores, 1 - PASSAGE_FALSE_POSITIVE_RATE, method="higher")
        + 1 / _SCORE_SCALE
    )
    return max(0.0, float(cutoff - model.thresholds[0]))


def fit_cumulative_logit(
    matrix: SparseMatrix,
    ranks: np.ndarray,
    n_features: int,
    penalty: float,
    n_steps: int = 600,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ordered thresholds by maximizing the L1-penalized likelihood.

    ``ranks`` holds zero-based grade indices. Uses Adam, projecting onto the constraints each step.
    """
    cumulative_share = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    parameters = np.concatenate(
        [np.zeros(n_features), np.log(cumulative_share / (1 - cumulative_share))]
    )
    weights = parameters[:n_features]
    thresholds = parameters[n_features:]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, n_steps + 1):
        latent = np.bincount(
            matrix.text, weights[matrix.feature] * matrix.value, len(ranks)
        )
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower_cdf, upper_cdf = (
            0.5 + 0.5 * np.tanh((bounds[ranks + k] - latent) / 2) for k in (0, 1)
        )
        likelihood = np.maximum(upper_cdf - lower_cdf, 1e-12)
        bounds_grad = np.bincount(
            ranks + 1, upper_cdf * (1 - upper_cdf) / likelihood, len(bounds)
        )
        bounds_grad -= np.bincount(
            ranks, lower_cdf * (1 - lower_cdf) / likelihood, len(bounds)
        )
        weights_grad = np.bincount(
            matrix.feature,
            (upper_cdf + lower_cdf - 1)[matrix.text] * matrix.value,
            n_features,
        )
        gradient = np.concatenate([weights_grad - penalty, bounds_grad[1:-1]])

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        parameters += 0.3 * (1 - step / n_steps) * direction
        np.maximum(weights, 0, out=weights)
        thresholds.sort()
    return weights, thresholds


def _select_top_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the features with the highest score statistic for exceeding any grade, sorted by hash."""
    grade_counts = (
        examples.groupBy("grade").count().orderBy("grade").take(MAX_GRADES + 1)
    )
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"labels may have {MAX_GRADES} grades; round finer ones first")
    if len(grade_counts) < 2:
        return np.zeros(0, np.int64)
    grades, counts = np.array(grade_counts).T
    share_above = 1 - np.cumsum(counts)[:-1] / counts.sum()
    excess_cols = [f"excess_{k}" for k in range(len(share_above))]

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches):
            matrix = extract_text_features(chunk["text"])
            is_above = chunk["grade"].to_numpy()[:, None] > grades[:-1]
            residuals = (is_above - share_above) / np.sqrt(
                share_above * (1 - share_above)
            )
            terms = [
                matrix.value**2,
                *(matrix.value * residual[matrix.text] for residual in residuals.T),
            ]
            features, position = np.unique(matrix.feature, return_inverse=True)
            sums = [np.bincount(position, term).astype(float) for term in terms]
            columns = [features, np.bincount(position), *sums]
            yield pa.record_batch(columns, ["feature", "texts", "energy", *excess_cols])

    sums_schema = ", ".join(f"{name} double" for name in ("energy", *excess_cols))
    score_statistic = greatest(lit(0.0), *map(F.sum, excess_cols)) / sqrt(
        F.sum("energy")
    )
    top_features = (
        examples.mapInArrow(
            compute_partial_stats, f"feature long, texts long, {sums_schema}"
        )
        .groupBy("feature")
        # Round so that floating-point summation order cannot affect tie-breaking.
        .agg(
            F.sum("texts").alias("texts"), F.round(score_statistic, 8).alias("strength")
        )
        .filter((col("texts") >= MIN_TEXTS_PER_FEATURE) & (col("strength") > 0))
        .orderBy(desc("strength"), "feature")
        .limit(max_features)
    )
    return np.sort(np.asarray(top_features.toArrow()["feature"]))


def _featurize_examples(examples: DataFrame, features: np.ndarray) -> DataFrame:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches):
            matrix = extract_text_features(chunk["text"], features)
            sizes = np.bincount(matrix.text, minlength=chunk.num_rows)
            yield (
                chunk.select(["draw", "grade"])
                .append_column(
                    "columns",
                    buffers.to_list_array(matrix.feature.astype(np.int32), sizes),
                )
                .append_column(
                    "values",
                    buffers.to_list_array(matrix.value.astype(np.float32), sizes),
                )
            )

    schema = "draw long, grade double, columns array<int>, values array<float>"
    return examples.withColumn("draw", xxhash64("text")).mapInArrow(
        featurize_batches, schema
    )
