"""Score texts bit by bit with logistic context mixing, as used in high-ratio data compressors.

The model follows Mahoney, "Adaptive weighing of context models for lossless data compression"
(2005). Each predictor hashes one context of a byte to next-byte counts. A mixer sums the
predictors' log-odds with weights selected by a gate, and an adaptive probability map (APM)
calibrates the sum.

A compressor learns all of this in one sequential pass. Here training is split into additive steps:
tasks compute partial counts that are summed in a shuffle, then each shard trains the mixer and APM
online on held-out texts, and the results are merged. Scoring does not update the model, so a score
is independent of the other scored texts and of partitioning.

Every context has its own counts in the ``context_counts`` table. The most frequent keys are
broadcast for map-side lookup; a byte that needs any other key is shuffled to its shard.

Each byte is processed as two nibbles. A nibble has 16 cells per context, and a single cell lookup
returns the log-odds of its four bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, xxhash64

from linguapath.llm import buffers
from linguapath.llm.context_counts import (
    BYTES,
    COUNTS,
    EMPTY_COUNTS,
    MESSAGE_SCHEMA,
    NUM_PREDICTORS,
    KeyCounts,
    apply_per_shard,
    build_byte_messages,
    compute_context_keys,
    count_contexts,
    build_count_messages,
    opened,
    run_length_encode,
    num_short_context_shards,
    aggregate_counts,
    aggregate_totals,
    build_total_messages,
)
from linguapath.llm.frames import (
    pack_columns,
    unpack_columns,
    configure_arrow_batch_size,
    workspace,
)
from linguapath.sinks.tables import checkpoint_rows

END_OF_TEXT_BYTE = 0x0A
PRIOR_COUNT = 0.2
STEPS_PER_LOGIT = 12
CONFIDENCE_LEVELS = 6
NUM_GATES = 2 * CONFIDENCE_LEVELS**2
MAP_BINS = 193
MAP_BINS_PER_LOGIT = 8
MAP_PRIOR = 30
WINDOW_BYTES = 8192
UPDATE_BYTES = 256
TEXT_BYTES_PER_SHARD, MIN_SHARDS = 1 << 23, 8
# Costs are summed as fixed-point integers so that totals do not depend on summation order.
UNITS_PER_BIT = 1 << 20
_WEIGHTS_SHAPE = (NUM_PREDICTORS, NUM_GATES, 4)
_MAP_ROW_OFFSETS = (MAP_BINS * np.arange(8, dtype=np.int16)).reshape(2, 1, 4)


class PredictorStats(NamedTuple):
    """Four packed log-odds per cell, and a count-based confidence level per context and nibble."""

    log_odds: np.ndarray
    confidence: np.ndarray


class CountTable:
    """Lookup table of byte predictions built from sorted counts. Unseen contexts give zero log-odds."""

    def __init__(self, *sorted_counts: KeyCounts):
        keys, counts = map(np.concatenate, zip(*sorted_counts))
        (contexts, context_sizes), (prefixes, prefix_sizes) = run_length_encode(
            keys >> 8
        ), run_length_encode(keys >> 4)
        # Slot 0 is reserved for unseen contexts. High-nibble slots follow, then low-nibble slots.
        first_cell = 16 * (1 + buffers.segment_ids(context_sizes)) + (keys >> 4 & 15)
        second_slot = 1 + len(contexts) + buffers.segment_ids(prefix_sizes)
        cells = np.zeros(16 * (1 + len(contexts) + len(prefixes)), np.float32)
        np.add.at(cells, first_cell, counts.astype(np.float32))
        cells[16 * second_slot + (keys & 15)] = counts
        self.contexts = pd.Index(contexts)
        self.predictors = _compute_predictor_stats(cells)
        self.second_slot = np.zeros(16 * (1 + len(contexts)), np.int32)
        self.second_slot[first_cell] = second_slot

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed log-odds and confidence for each predictor, nibble and byte."""
        slot = 1 + self.contexts.get_indexer((keys >> 8).ravel()).reshape(keys.shape)
        first_cell = 16 * slot + (keys >> 4 & 15)
        cells = np.stack(
            [
                first_cell,
                np.int64(16) * self.second_slot.take(first_cell) + (keys & 15),
            ],
            axis=1,
        )
        return self.predictors.log_odds.take(cells), self.predictors.confidence.take(
            cells >> 4
        )


@dataclass(frozen=True)
class MixingModel:
    """A trained model: materialized ``counts``, gated mixer ``weights`` and APM ``costs`` in bits.

    ``short`` and ``common`` are size-bounded extracts of ``counts`` that are broadcast.
    """

    counts: DataFrame
    n_shards: int
    short: KeyCounts
    common: np.ndarray
    weights: np.ndarray
    costs: np.ndarray


def train_context_mixer(
    training_df: DataFrame, table_bits: int = 22, tuning_one_in: int = 24
) -> MixingModel:
    """Train a model on the ``text`` column, treating nulls as empty strings.

    An empty input yields a model that costs eight bits for any byte. The most frequent predictions
    are cached in ``2 ** table_bits`` entries of 16 bytes, which reduces shuffling without affecting
    scores. One text in ``tuning_one_in`` is held out, along with its duplicates, to fit the mixer
    and APM before it is counted, so that both are calibrated on unseen text. The model depends only
    on the texts, not on row order, file layout or cluster configuration.
    """
    spark = training_df.sparkSession
    configure_arrow_batch_size(spark)
    texts = training_df.select("text")
    is_tuning = pmod(xxhash64("text"), lit(tuning_one_in)) == 0
    n_shards = _choose_num_shards(texts)

    def iter_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
        for chunk in buffers.iter_chunks(batches):
            yield from count_contexts(
                _iter_windows(*_to_byte_stream(chunk["text"])[1:])
            )

    def to_count_messages(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            lambda batches: build_count_messages(
                iter_partial_counts(batches), n_shards
            ),
            MESSAGE_SCHEMA,
        )

    with workspace(spark) as stage:
        base_counts = stage(
            aggregate_counts(to_count_messages(texts.where(~is_tuning)))
        )
        weights, costs = _fit_mixer(texts.where(is_tuning), base_counts, n_shards)
        counts = checkpoint_rows(
            stage(
                aggregate_counts(
                    base_counts.union(to_count_messages(texts.where(is_tuning)))
                )
            )
        )
    common_table = _build_common_table(counts, n_shards, table_bits)
    return MixingModel(
        counts,
        n_shards,
        _collect_short_context_counts(counts),
        common_table,
        weights,
        costs,
    )


def score_texts(documents: DataFrame, model: MixingModel) -> DataFrame:
    """Add ``n_bytes``, ``bits_per_byte`` and the log10 probability ``score`` for each text.

    Texts are split on ASCII whitespace and A-Z is lowercased. Each word is followed by a space, and
    each text by an end-of-text byte. Nulls are treated as empty, and texts are never truncated.
    Each input row is returned once; existing columns with the three output names are replaced. The
    join key is a 64-bit hash of the text and, if present, ``doc_id``, so that duplicate texts do
    not share a key.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    common_bc, short_bc = map(
        spark.sparkContext.broadcast, (model.common, tuple(model.short))
    )
    n_shards = model.n_shards
    weights = model.weights
    costs = model.costs
    n_owner_shards = _choose_num_shards(documents)

    def compute_cost_units(log_odds: np.ndarray, confidence: np.ndarray) -> np.ndarray:
        bits = compute_byte_costs(weights, costs, log_odds, confidence)
        return np.rint(bits * UNITS_PER_BIT).astype(np.int64)

    def score_common_bytes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = []

        def iter_rare_bytes() -> Iterator[list[np.ndarray]]:
            for chunk in buffers.iter_chunks(batches):
                sizes, *columns = _to_byte_stream(chunk["text"])
                units = np.empty(sizes.sum(), np.int64)
                found = np.empty(sizes.sum(), bool)
                for window_units, window_found, *window in _iter_windows(
                    units, found, *columns
                ):
                    window_found[:], *predictions = _look_up_common(
                        common_bc.value, compute_context_keys(*window)
                    )
                    window_units[:] = compute_cost_units(*predictions) * window_found
                owners, rare_indices = chunk["owner"].to_numpy().copy(), np.flatnonzero(
                    ~found
                )
                totals.append(
                    (
                        owners,
                        buffers.segment_sums(units, sizes),
                        sizes,
                        np.ones_like(sizes),
                    )
                )
                yield [
                    column[rare_indices] for column in (owners.repeat(sizes), *columns)
                ]

        yield from build_byte_messages(iter_rare_bytes(), n_shards)
        yield from build_total_messages(totals, n_shards)

    def score_rare_bytes(messages: Iterator[dict]) -> Iterator[list[np.ndarray]]:
        for table, (owners, *columns) in _attach_count_table(
            messages, KeyCounts(*short_bc.value)
        ):
            if table is not None:
                units = [
                    compute_cost_units(*table.look_up(compute_context_keys(*window)))
                    for window in _iter_windows(*columns)
                ]
                owners, sizes = run_length_encode(owners)
                zeros = np.zeros_like(sizes)
                columns = [
                    buffers.segment_sums(np.concatenate(units), sizes),
                    zeros,
                    zeros,
                ]
            yield [owners, *columns]

    owner_key = xxhash64("text", *{"doc_id"}.intersection(documents.columns)).alias(
        "owner"
    )
    messages_df = documents.select(owner_key, "text").mapInArrow(
        score_common_bytes, MESSAGE_SCHEMA
    )
    messages_df = messages_df.union(model.counts.where(col("shard") >= 0))
    partial_totals = apply_per_shard(
        messages_df,
        lambda _, messages: build_total_messages(
            score_rare_bytes(messages), n_owner_shards
        ),
        MESSAGE_SCHEMA,
    )
    # Duplicate rows share a key and each contributes in full, so divide by the number of repeats.
    text_costs = aggregate_totals(partial_totals).select(
        "owner",
        (expr("units div repeats") / UNITS_PER_BIT).alias("bits"),
        expr("n_bytes div repeats").alias("n_bytes"),
    )
    with workspace(spark) as stage:
        text_costs = checkpoint_rows(stage(text_costs))
    common_bc.destroy()
    short_bc.destroy()

    bits, n_bytes = col("bits"), col("n_bytes")
    return unpack_columns(
        pack_columns(documents, owner_key).join(text_costs, "owner", "left"),
        n_bytes=n_bytes,
        bits_per_byte=bits / n_bytes,
        score=-bits * math.log10(2),
    )


def compute_byte_costs(
    weights: np.ndarray, costs: np.ndarray, log_odds: np.ndarray, confidence: np.ndarray
) -> np.ndarray:
    """Apply the mixer and APM to ``CountTable.look_up`` output; return each byte's cost in bits."""
    inputs, gate = _build_mixer_inputs(log_odds, confidence)
    mixed = np.zeros(inputs.shape[1:], np.float32)
    for predictor_weights, predictor_inputs in zip(weights / STEPS_PER_LOGIT, inputs):
        terms = predictor_inputs.astype(np.float32)
        terms *= predictor_weights.take(gate, axis=0, mode="clip")
        mixed += terms
    bits = np.add(*costs.take(_get_map_indices(mixed), mode="clip"))
    return bits[:, 0] + bits[:, 1] + bits[:, 2] + bits[:, 3]


class _OnlineMixer:
    """Gated mixer weights and APM counts, trained online in mini-batches."""

    SIZE = math.prod(_WEIGHTS_SHAPE) + NUM_GATES + 8 * MAP_BINS

    def __init__(self):
        self.weights = np.full(_WEIGHTS_SHAPE, 1 / NUM_PREDICTORS, np.float32)
        self.squared_gradients = np.ones(_WEIGHTS_SHAPE, np.float32)
        self.uses = np.zeros(NUM_GATES)
        self.outcomes = np.zeros(8 * MAP_BINS)

    def update(self, inputs: np.ndarray, gate: np.ndarray) -> None:
        """Predict a mini-batch of bytes, then take one AdaGrad step to reduce their code length."""
        inputs = inputs / np.float32(STEPS_PER_LOGIT)
        mixed = (self.weights.take(gate, axis=1) * inputs).sum(axis=0)
        bit_gradients = inputs * (0.5 - 0.5 * np.tanh(mixed / 2))
        gate_one_hot = (gate.ravel() == np.arange(NUM_GATES)[:, None]).astype(
            np.float32
        )
        gradient = gate_one_hot @ bit_gradients.reshape(NUM_PREDICTORS, -1, 4)
        self.squared_gradients += gradient**2
        self.weights += 0.08 * gradient / np.sqrt(self.squared_gradients)
        self.uses += np.bincount(gate.ravel(), minlength=NUM_GATES)
        np.add.at(self.outcomes, _get_map_indices(mixed).ravel(), 1.0)

    def sums(self) -> np.ndarray:
        """Return the learned state as a flat vector that can be summed across tasks."""
        weighted = self.weights * self.uses[:, None]
        return np.concatenate([weighted.ravel(), self.uses, self.outcomes])

    @staticmethod
    def pool(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the usage-weighted average of the tasks' weights and the APM costs in bits."""
        split_points = np.cumsum([math.prod(_WEIGHTS_SHAPE), NUM_GATES])
        weighted, uses, outcomes = np.split(sums.astype(float), split_points)
        weights = (weighted.reshape(_WEIGHTS_SHAPE) + 1 / NUM_PREDICTORS) / (
            uses[:, None] + 1
        )
        # By symmetry, a positive outcome at log-odds x is a negative outcome at log-odds -x.
        positives = outcomes.reshape(8, MAP_BINS)
        prior_probs = 1 / (
            1 + np.exp((MAP_BINS // 2 - np.arange(MAP_BINS)) / MAP_BINS_PER_LOGIT)
        )
        calibrated_probs = (positives + MAP_PRIOR * prior_probs) / (
            positives + positives[:, ::-1] + MAP_PRIOR
        )
        return weights.astype(np.float32), -np.log2(calibrated_probs).ravel().astype(
            np.float32
        )


def _to_byte_stream(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return normalized text sizes, then each byte's value, history and position in its word."""
    words = buffers.split_words(texts)
    is_word_byte = words.data != buffers.SPACE_BYTE
    text_ends = words.first_byte[1:] - 1
    keep_mask = is_word_byte | np.append(False, is_word_byte[:-1])
    keep_mask[text_ends] = True
    data = words.data[keep_mask]
    sizes = buffers.segment_sums(words.lengths + 1, words.counts()) + 1
    offsets = buffers.sizes_to_offsets(sizes)
    data[offsets[1:] - 1] = END_OF_TEXT_BYTE

    history = buffers.sliding_uint64_view(
        np.concatenate([np.zeros(8, np.uint8), data[:-1]])
    ).copy()
    for position in range(8):
        history[offsets[:-1][sizes > position] + position] &= ~buffers.LOW_BYTE_MASKS[
            8 - position
        ]
    position_in_word = buffers.segment_positions(
        np.insert(words.lengths + 1, words.first_word[1:], 1)
    )
    return sizes, data, history, position_in_word


def _iter_windows(*columns: np.ndarray) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(columns[0]), WINDOW_BYTES):
        yield [column[start : start + WINDOW_BYTES] for column in columns]


def _choose_num_shards(texts: DataFrame) -> int:
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(MIN_SHARDS, math.ceil(n_bytes / TEXT_BYTES_PER_SHARD))


def _collect_short_context_counts(counts: DataFrame) -> KeyCounts:
    messages = counts.where(col("shard") < 0).toArrow().sort_by("shard").to_pylist()
    return KeyCounts(*map(np.concatenate, zip(EMPTY_COUNTS, *map(opened, messages))))


def _attach_count_table(
    messages: Iterator[dict], short_counts: KeyCounts
) -> Iterator[tuple[CountTable | None, list[np.ndarray]]]:
    """Decode a shard's messages, pairing byte messages with its count table and totals with None."""
    shard_counts, table = EMPTY_COUNTS, None
    for message in messages:
        if message["kind"] == COUNTS:
            shard_counts = KeyCounts(*opened(message))
        elif message["kind"] == BYTES:
            table = table or CountTable(short_counts, shard_counts)
            yield table, opened(message)
        else:
            yield None, opened(message)


def _fit_mixer(
    texts: DataFrame, counts: DataFrame, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the mixer weights and APM costs on the deduplicated ``texts``."""
    short_bc = texts.sparkSession.sparkContext.broadcast(
        tuple(_collect_short_context_counts(counts))
    )

    def iter_byte_streams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for chunk in buffers.iter_chunks(batches):
            sizes, *columns = _to_byte_stream(chunk["text"])
            yield [chunk["owner"].to_numpy().repeat(sizes), *columns]

    def to_byte_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return build_byte_messages(iter_byte_streams(batches), n_shards)

    def fit_shard(shard: int, messages: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        mixer = _OnlineMixer()
        if decoded := list(_attach_count_table(messages, KeyCounts(*short_bc.value))):
            (table, *_), payloads = zip(*decoded)
            owners, *columns = map(np.concatenate, zip(*payloads))
            # Online updates are order-dependent, so sort by text hash to keep them deterministic.
            order = np.argsort(owners, kind="stable")
            for window in _iter_windows(*(column[order] for column in columns)):
                inputs, gate = _build_mixer_inputs(
                    *table.look_up(compute_context_keys(*window))
                )
                for start in range(0, gate.shape[1], UPDATE_BYTES):
                    mini_batch = slice(start, start + UPDATE_BYTES)
                    mixer.update(inputs[:, :, mini_batch], gate[:, mini_batch])
        yield pa.record_batch([np.arange(mixer.SIZE), mixer.sums()], ["place", "value"])

    texts = texts.distinct().withColumn("owner", xxhash64("text"))
    messages_df = texts.mapInArrow(to_byte_messages, MESSAGE_SCHEMA).union(
        counts.where(col("shard") >= 0)
    )
    sums_df = (
        apply_per_shard(messages_df, fit_shard, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    sums = np.zeros(_OnlineMixer.SIZE, np.float32)
    for index, value in sums_df.collect():
        sums[index] = value
    short_bc.destroy()
    return _OnlineMixer.pool(sums)


def _build_common_table(
    counts: DataFrame, n_shards: int, table_bits: int
) -> np.ndarray:
    """Build a hash table of each shard's most frequent keys, dropping the rarer key on collision.

    Each entry is 16 bytes: two confidence levels packed in one byte, a check tag and eight log-odds.
    """
    max_keys_per_shard = 2**table_bits // (
        2 * (n_shards + num_short_context_shards(n_shards))
    )

    def build_top_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for message in (message for batch in batches for message in batch.to_pylist()):
            keys, frequencies = opened(message)
            top_indices = np.argsort(-frequencies, kind="stable")[:max_keys_per_shard]
            context_ids = buffers.segment_ids(run_length_encode(keys >> 8)[1])
            in_top_context = np.isin(context_ids, context_ids[top_indices])
            table = CountTable(
                KeyCounts(keys[in_top_context], frequencies[in_top_context])
            )
            (log_odds,), (confidence,) = table.look_up(keys[None, top_indices])
            slots, tags = _get_slot_and_tag(keys[top_indices], table_bits)
            tags = (tags | confidence[0] | confidence[1] << 4).view(np.int64)
            columns = [
                slots,
                frequencies[top_indices],
                tags,
                log_odds.T.ravel().view(np.int64),
            ]
            yield pa.record_batch(columns, ["place", "seen", "tag", "odds"])

    candidates = counts.mapInArrow(
        build_top_entries, "place long, seen long, tag long, odds long"
    ).toArrow()
    slots, frequencies, tags, packed_log_odds = map(np.asarray, candidates.columns)
    order = np.argsort(-frequencies)
    selected = order[np.unique(slots[order], return_index=True)[1]]
    entries = np.zeros((2**table_bits, 2), np.int64)
    entries[slots[selected]] = np.stack(
        [tags[selected], packed_log_odds[selected]], axis=1
    )
    return entries.view(np.uint64)


def _get_slot_and_tag(
    keys: np.ndarray, table_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's slot in the common-key hash table and the tag that verifies a match."""
    hashed = keys.view(np.uint64) * buffers.GOLDEN_RATIO_64
    slots = hashed >> (64 - table_bits)
    hashed <<= 8
    return slots.view(np.int64), hashed


def _look_up_common(
    common_table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of bytes whose keys all hit, and ``CountTable.look_up`` output valid for those."""
    slots, tags = _get_slot_and_tag(keys, len(common_table).bit_length() - 1)
    entries = common_table.take(slots, axis=0, mode="clip")
    tag_diff = np.bitwise_xor(entries[..., 0], tags, out=tags)
    packed_confidence = tag_diff.astype(np.uint8)
    entries_u32 = entries.view(np.uint32)
    return (
        (tag_diff < 256).all(axis=0),
        np.stack([entries_u32[..., 2], entries_u32[..., 3]], axis=1),
        np.stack([packed_confidence & 15, packed_confidence >> 4], axis=1),
    )


def _build_mixer_inputs(
    log_odds: np.ndarray, confidence: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each predictor's log-odds for the observed bits and the gate index of each nibble.

    The gate combines the nibble position with the confidence levels of the two longest contexts.
    """
    inputs = log_odds.view(np.int8).reshape(*log_odds.shape, 4)
    longest_confidence, word_confidence = confidence[-2:]
    return (
        inputs,
        (longest_confidence * CONFIDENCE_LEVELS + word_confidence) * 2
        + np.arange(2)[:, None],
    )


def _get_map_indices(mixed: np.ndarray) -> np.ndarray:
    position = mixed * MAP_BINS_PER_LOGIT
    position += MAP_BINS / 2
    indices = position.clip(0, MAP_BINS - 1, out=position).astype(np.int16)
    # Repeat the offsets explicitly: NumPy broadcasting is slow over such a short last axis.
    indices += _MAP_ROW_OFFSETS.repeat(mixed.shape[1], axis=1)
    return indices


def _compute_predictor_stats(counts: np.ndarray) -> PredictorStats:
    """Convert each slot's 16 counts to log-odds along its four-level binary decision tree."""
    log_odds = np.empty((len(counts) // 16, 16, 4), np.int8)
    confidence = np.empty(len(log_odds), np.uint8)
    for level_counts, window_log_odds, window_confidence in _iter_windows(
        counts.reshape(-1, 16), log_odds, confidence
    ):
        for bit in reversed(range(4)):
            pairs = level_counts.reshape(len(level_counts), -1, 2)
            log_counts = np.log(pairs + np.float32(PRIOR_COUNT))
            quantized = np.rint(
                (log_counts - log_counts[..., ::-1]) * STEPS_PER_LOGIT
            ).clip(-127, 127)
            window_log_odds[..., bit] = quantized.reshape(level_counts.shape).repeat(
                8 >> bit, axis=1
            )
            level_counts = pairs[..., 0] + pairs[..., 1]
        window_confidence[:] = np.minimum(
            np.ceil(np.log1p(level_counts[:, 0]) / 2), CONFIDENCE_LEVELS - 1
        )
    return PredictorStats(log_odds.view(np.uint32).ravel(), confidence)
