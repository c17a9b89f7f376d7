"""Unigram model with additive smoothing, used as the baseline for other language models.

Counts are exact and cover the full vocabulary. The most frequent words are broadcast for a map-side
lookup; only occurrences of the remaining rare words are shuffled to join with their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log10, zeroifnull

from linguapath.llm import buffers
from linguapath.llm.frames import (
    get_most_frequent_keys,
    row_key,
    configure_arrow_batch_size,
    workspace,
)
from linguapath.sinks.tables import checkpoint_rows

SCORE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def score_unigrams(
    documents: DataFrame,
    training: DataFrame,
    smoothing: float = 0.5,
    max_broadcast_words: int = 1 << 20,
) -> DataFrame:
    """Return one checkpointed row of ``SCORE_COLUMNS`` per ``row_key`` in ``documents``.

    Texts are split on ASCII whitespace, A-Z is lower-cased, and an end-of-text token is appended;
    null is treated as empty. ``base_score`` sums log10((c + smoothing) / (N + smoothing * (V + 1)))
    over the tokens, where c is a token's count in ``training``, which has N total and V distinct
    tokens. Training rows are not deduplicated. Words are identified by their 64-bit hashes.
    """
    configure_arrow_batch_size(documents.sparkSession)
    with workspace(documents.sparkSession) as stage:
        word_counts = stage(count_words(training))
        n_end_tokens = training.count()
        total_words, distinct_words = word_counts.agg(
            F.sum("n_facts"), count("*")
        ).first()
        total_tokens = (total_words or 0) + n_end_tokens
        log_norm = math.log10(
            total_tokens + smoothing * (distinct_words + (n_end_tokens > 0) + 1)
        )

        common_words = get_most_frequent_keys(
            word_counts, max_broadcast_words
        ).toArrow()
        partial_scores = stage(
            _score_common_words(documents, common_words, smoothing).dropDuplicates(
                ["row_key"]
            )
        )
        gain = log10(col("n_facts") + smoothing) - math.log10(smoothing)
        rare_word_scores = (
            partial_scores.select("row_key", explode("rare").alias("word"))
            .join(word_counts, "word")
            .groupBy("row_key")
            # Sum as decimal so that the result does not depend on row order.
            .agg(
                count("*").alias("n_rare"),
                F.sum(gain.cast("decimal(16,13)")).alias("gain"),
            )
        )
        n_tokens = col("n_words") + 1
        log_counts = (
            col("log_counts")
            + zeroifnull("gain")
            + math.log10(n_end_tokens + smoothing)
        )
        scores = partial_scores.join(rare_word_scores, "row_key", "left").select(
            "row_key",
            n_tokens.alias("n_tokens"),
            (col("n_common") + zeroifnull("n_rare") + int(n_end_tokens > 0)).alias(
                "n_known"
            ),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * log_norm).alias("base_score"),
        )
        return checkpoint_rows(stage(scores))


def count_words(documents: DataFrame) -> DataFrame:
    """Count each ``word`` hash as ``n_facts``, pre-aggregating per batch before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.iter_chunks(batches, 16 * buffers.CHUNK_BYTES):
            hashes = [
                buffers.split_words(chunk["text"]).hashes()
                for chunk in buffers.iter_chunks([batch])
            ]
            value_counts = np.unique(
                np.concatenate(hashes).view(np.int64), return_counts=True
            )
            yield pa.record_batch(list(value_counts), ["word", "n_facts"])

    partial_counts = documents.select("text").mapInArrow(
        count_batches, "word long, n_facts long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n_facts").alias("n_facts"))


def _score_common_words(
    documents: DataFrame, common_words: pa.Table, smoothing: float
) -> DataFrame:
    """Sum each text's log counts, treating rare words as unseen and listing them in ``rare``."""
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        (
            np.asarray(common_words["word"]),
            np.log10(np.append(common_words["n_facts"], 0) + smoothing),
        )
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(broadcast_lookup.value[0])
        log_counts = broadcast_lookup.value[1]
        for chunk in buffers.iter_chunks(batches):
            words = buffers.split_words(chunk["text"])
            hashes = words.hashes().view(np.int64)
            sizes = words.counts()
            position = index.get_indexer(hashes)
            n_rare = buffers.segment_sums((position < 0).astype(np.int64), sizes)
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"],
                    "n_words": sizes,
                    "n_common": sizes - n_rare,
                    "log_counts": buffers.segment_sums(log_counts[position], sizes),
                    "rare": buffers.to_list_array(hashes[position < 0], n_rare),
                }
            )

    schema = "row_key string, n_words long, n_common long, log_counts double, rare array<long>"
    return documents.select(row_key(), "text").mapInArrow(score_batches, schema)
