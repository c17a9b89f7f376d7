"""Identify the language of a text from the mean embedding of its hashed character n-grams.

The classifier follows Joulin et al., "Bag of tricks for efficient text classification" (2016).
A small model is trained on every n-gram of a bounded sample of full texts, and executors then
score each text without truncating it.
"""

from __future__ import annotations

import itertools
import math
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    length,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from linguapath.llm.buffers import (
    SPACE_BYTE,
    sizes_to_offsets,
    segment_ids,
    segment_positions,
)
from linguapath.llm.frames import pack_columns, unpack_columns, workspace
from linguapath.operators.ranking import running_total

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18
WINDOW_CHARACTERS = 8192
SPAN_CHARACTERS = 32
MIN_STEPS, MIN_STEPS_PER_LANGUAGE = 2000, 40
SNIPPET_WORD_COUNTS = (1, 2, 4, 8)
CALIBRATION_ONE_IN = 5
BATCH_SIZE = 32
_MARK, _LETTER = 1, 2


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. A text of n n-grams has its logits scaled by ``sharpness * n / (n +
    half_length)``, and a prediction whose probability is below ``min_score`` is rejected.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_score: float = 0.5


def train_language_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    max_characters: int = 1 << 23,
    dimensions: int = 16,
    epochs: int = 1,
    precision: float = 0.99,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``; raise if languages exceed ``max_examples``.

    Distinct, full texts are sampled round-robin across languages, until the sample has
    ``max_examples`` or each language has used its share of ``max_characters``. Rows with a null
    language or no letters are dropped. An epoch covers every n-gram of the sample, and a small
    sample is trained for more than ``epochs``. A fifth of the examples is held out to calibrate the
    probabilities and to set ``min_score`` so that accepted predictions reach the target
    ``precision``. If there are no examples, the model has no languages.
    """
    char_classes = _build_character_classes()
    rng = np.random.default_rng(seed)
    sample = _sample_examples(labelled_df, max_examples, max_characters, seed)
    sample = [
        (lang, code_points)
        for lang, text in sample
        if len(code_points := _normalise_text(text, char_classes))
    ]
    if not sample:
        return LanguageModel((), np.zeros((0, dimensions)), np.zeros((dimensions, 0)))
    label_names, texts = zip(*sample)
    languages = tuple(sorted(set(label_names)))
    labels = np.array(list(map(languages.index, label_names)))
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_ONE_IN - 1 :: CALIBRATION_ONE_IN
            ]
        ] = True
    train_texts = list(itertools.compress(texts, ~is_holdout))
    embeddings, output_weights = _train_sgd(
        train_texts, labels[~is_holdout], dimensions, epochs, rng
    )
    if not is_holdout.any():
        return LanguageModel(languages, embeddings, output_weights)

    holdout_texts = itertools.compress(texts, is_holdout)
    calibration_texts = [
        part
        for code_points in holdout_texts
        for part in (code_points, *_sample_snippets(code_points, rng))
    ]
    embedding_sums, ngram_counts = map(
        np.array,
        zip(
            *(
                _sum_embeddings(embeddings, code_points)
                for code_points in calibration_texts
            )
        ),
    )
    logits = embedding_sums / ngram_counts[:, None] @ output_weights
    calibration_labels = labels[is_holdout].repeat(1 + len(SNIPPET_WORD_COUNTS))
    calibration = _calibrate(logits, ngram_counts, calibration_labels, precision)
    return LanguageModel(languages, embeddings, output_weights, *calibration)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language ``lang_pred``, its probability ``score``, and ``rejected``.

    Only ``text`` is read. A text that is null or has no letters gets ``und`` with score 0 and is
    rejected, as is every text if the model has no languages. Ties go to the first language in code
    point order. Each input row is returned once; existing columns with the three output names are
    replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (vars(model), _build_character_classes())
    )

    @arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value[0])
        char_classes = broadcast_model.value[1]
        predictions = [
            _predict_language(local_model, _normalise_text(text.as_py(), char_classes))
            for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return unpack_columns(
        pack_columns(documents, predict_batch("text").alias("answer")),
        lang_pred=col("answer.lang_pred"),
        score=col("answer.score"),
        rejected=col("answer.score") < model.min_score,
    )


@cache
def _build_character_classes() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], 0) for category in categories), np.uint8
    )


def _normalise_text(text: str | None, char_classes: np.ndarray) -> np.ndarray:
    """Return the code points of the lower-cased words between single spaces; empty if no letters."""
    code_points = np.frombuffer(
        f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32
    )
    classes = char_classes.take(code_points)
    if classes.max() < _LETTER:
        return code_points[:0]
    is_word_char = classes > 0
    return np.where(is_word_char, code_points, np.uint32(SPACE_BYTE))[
        is_word_char | np.append(True, is_word_char[:-1])
    ]


def _iter_ngram_buckets(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams of 1 to 4 characters, one text window at a time."""
    for start in range(0, len(code_points), WINDOW_CHARACTERS):
        window = code_points[start : start + WINDOW_CHARACTERS + MAX_NGRAM_LENGTH - 1]
        yield np.concatenate(
            [buckets[:WINDOW_CHARACTERS] for buckets in _hash_ngrams(window)]
        )


def _hash_ngrams(code_points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the n-grams along the last axis, one array per n-gram length."""
    hashes = np.ones(code_points.shape, np.uint32)
    size = code_points.shape[-1]
    for offset in range(min(MAX_NGRAM_LENGTH, size)):
        hashes = (hashes[..., : size - offset] ^ code_points[..., offset:]) * np.uint32(
            0x9E3779B1
        )
        yield (hashes >> np.uint32(32 - BUCKET_BITS)).view(np.int32)


def _sum_embeddings(
    embeddings: np.ndarray, code_points: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the sum of all n-gram embeddings and the n-gram count."""
    embedding_sum = np.zeros(embeddings.shape[1])
    ngram_count = 0
    for ngrams in _iter_ngram_buckets(code_points):
        embedding_sum += np.ones(len(ngrams), np.float32) @ embeddings.take(
            ngrams, axis=0
        )
        ngram_count += len(ngrams)
    return embedding_sum, ngram_count


def _predict_language(
    model: LanguageModel, code_points: np.ndarray
) -> tuple[str, float]:
    if not len(code_points) or not model.languages:
        return UNDETERMINED, 0.0
    embedding_sum, ngram_count = _sum_embeddings(model.embeddings, code_points)
    probabilities = _softmax(
        embedding_sum
        @ model.output
        * model.sharpness
        / (ngram_count + model.half_length)
    )
    return model.languages[probabilities.argmax()], float(probabilities.max())


def _sample_snippets(
    code_points: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield a random snippet per length in ``SNIPPET_WORD_COUNTS``, as short texts are error-prone."""
    space_positions = np.flatnonzero(code_points == SPACE_BYTE)
    for word_count in SNIPPET_WORD_COUNTS:
        boundaries = space_positions[rng.integers(len(space_positions) - 1) :][
            : word_count + 1
        ]
        yield code_points[boundaries[0] : boundaries[-1] + 1]


def _sample_examples(
    labelled_df: DataFrame, max_examples: int, max_characters: int, seed: int
) -> list[tuple[str, str]]:
    """Return ``(lang, text)`` examples. Texts are sampled by hash, so duplicates count once."""
    rows = labelled_df.select(col("lang").cast("string").alias("lang"), "text").dropna()
    rows = rows.withColumn("draw", shiftrightunsigned(xxhash64(lit(seed), "text"), 1))
    sample_hash = col("draw")
    text_length = length("text").alias("size")
    with workspace(labelled_df.sparkSession) as stage:
        eligible_rows = stage(
            rows.filter(col("text").rlike(r"\p{L}")).select("lang", "draw", text_length)
        )
        language_stats = stage(
            eligible_rows.groupBy("lang").agg(
                approx_count_distinct(sample_hash).alias("texts"),
                F.min(sample_hash).alias("least"),
            )
        )
        if (n_languages := max(language_stats.count(), 1)) > max_examples:
            raise ValueError(
                f"{n_languages} languages need more than {max_examples} examples"
            )
        hash_range = 1.25 * max_examples / n_languages * 2.0**63 / col("texts")
        language_window = Window.partitionBy("lang").orderBy(sample_hash)
        preceding_chars = running_total("size", ["lang"], [sample_hash]) - col("size")
        sampled_keys = stage(
            eligible_rows.join(broadcast(language_stats), "lang")
            .filter(sample_hash - col("least") <= hash_range)
            .distinct()
            .withColumns(
                {"turn": row_number().over(language_window), "earlier": preceding_chars}
            )
            .filter(col("earlier") < max_characters / n_languages)
            .orderBy("turn", "lang")
            .limit(max_examples)
        )
        sampled_rows = (
            rows.join(broadcast(sampled_keys), ["lang", "draw"], "left_semi")
            .distinct()
            .collect()
        )
    return [
        (row.lang, row.text)
        for row in sorted(sampled_rows, key=lambda row: (row.draw, row.lang))
    ]


def _train_sgd(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    dimensions: int,
    epochs: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy by stochastic gradient descent with linear learning rate decay.

    Texts are split into spans, the last of which wraps around to the start. Each step splits its
    spans into examples of a random length, so that the model also learns to classify short texts.
    """
    sizes = np.array(list(map(len, texts)))
    code_points = np.concatenate(texts)
    n_spans = -(-sizes // SPAN_CHARACTERS)
    text_offsets = sizes_to_offsets(sizes)
    span_text_ids = segment_ids(n_spans)[:, None]
    span_starts = segment_positions(n_spans)[:, None] * SPAN_CHARACTERS
    min_steps = max(MIN_STEPS, MIN_STEPS_PER_LANGUAGE * (labels.max() + 1))
    epochs = max(epochs, math.ceil(min_steps * BATCH_SIZE / len(span_starts)))
    span_order = rng.permuted(
        np.tile(np.arange(len(span_starts)), (epochs, 1)), axis=1
    ).ravel()

    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(
        0, dimensions**-0.5, (dimensions, labels.max() + 1)
    ).astype(np.float32)
    char_offsets = np.arange(SPAN_CHARACTERS + MAX_NGRAM_LENGTH - 1)
    for batch_start in range(0, len(span_order), BATCH_SIZE):
        batch = span_order[batch_start : batch_start + BATCH_SIZE]
        n_splits = 1 << int(rng.integers(5))
        text_ids = span_text_ids[batch]
        learning_rate = 0.5 * (1 - batch_start / len(span_order)) / n_splits
        spans = code_points[
            text_offsets[text_ids]
            + (span_starts[batch] + char_offsets) % sizes[text_ids]
        ]
        ngrams = np.stack(
            [buckets[:, :SPAN_CHARACTERS] for buckets in _hash_ngrams(spans)], axis=-1
        )
        ngrams = ngrams.reshape(len(batch) * n_splits, -1)
        hidden = embeddings[ngrams].mean(axis=1)
        ngram_count = ngrams.shape[1]
        logit_grad = _softmax(hidden @ output_weights)
        logit_grad[np.arange(len(logit_grad)), labels[text_ids].repeat(n_splits)] -= 1
        updates = np.repeat(
            -learning_rate / ngram_count * logit_grad @ output_weights.T,
            ngram_count,
            axis=0,
        ).astype(np.float32)
        flat_indices = ngrams.reshape(-1, 1) * dimensions + np.arange(dimensions)
        np.add.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        output_weights -= learning_rate / BATCH_SIZE * hidden.T @ logit_grad
    return embeddings, output_weights


def _calibrate(
    logits: np.ndarray, ngram_counts: np.ndarray, labels: np.ndarray, precision: float
) -> tuple[float, float, float]:
    """Return the maximum-likelihood ``sharpness`` and ``half_length``, and the score threshold."""

    def compute_probabilities(sharpness: float, half_length: float) -> np.ndarray:
        return _softmax(
            logits * (sharpness * ngram_counts / (ngram_counts + half_length))[:, None]
        )

    def log_likelihood(params: tuple[float, float]) -> float:
        # The epsilon keeps a few mislabelled examples from flattening every probability.
        return np.log(
            compute_probabilities(*params)[np.arange(len(labels)), labels] + 1e-3
        ).sum()

    param_grid = itertools.product(
        np.geomspace(0.25, 16, 13).tolist(), (0.0, 10.0, 30.0, 100.0, 300.0)
    )
    best_params = max(param_grid, key=log_likelihood)
    scores = compute_probabilities(*best_params).max(axis=1)
    order = np.argsort(-scores, kind="stable")
    cumulative_correct = np.cumsum((logits.argmax(axis=1) == labels)[order])
    meets_precision = cumulative_correct >= precision * np.arange(1, len(order) + 1)
    return *best_params, max(
        0.5, float(scores[order][meets_precision].min(initial=1.0))
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
