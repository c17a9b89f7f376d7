"""Sharded counts of each byte in each context, with a shard count that scales with the text size.

A key packs a routing hash, a 36-bit hash of the context, and the next byte. Contexts of three or
more bytes are routed by their last three, so all those that predict a given byte are co-located in
one shard. The number of shorter contexts is bounded by the alphabet size, so they are aggregated in
shards with negative IDs and then broadcast.

Each row is a message holding compressed columns of many keys or bytes, because one row per key or
byte would make the shuffle too expensive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from linguapath.llm import buffers

CONTEXT_ORDERS = (1, 2, 3, 5)
NUM_PREDICTORS = len(CONTEXT_ORDERS) + 1
ROUTE_BYTES, ROUTE_BITS, ROUTE_SHIFT = 3, 19, 44
BUFFERED_KEYS = 1 << 19
MESSAGE_SCHEMA = "shard long, kind long, size long, data binary"
# Message kinds, in the order a shard processes them, and the dtypes of their columns.
COUNTS, BYTES, TOTALS = range(3)
_COLUMN_DTYPES = {
    COUNTS: ("i8",) * 2,
    BYTES: ("i8", "u1", "u8", "u1"),
    TOTALS: ("i8",) * 4,
}
_SALTS = buffers.mix64(np.arange(1, NUM_PREDICTORS + 1, dtype=np.uint64))
_WORD_SHIFTS = np.arange(56, -1, -8).astype(np.uint64)


class KeyCounts(NamedTuple):
    """Distinct ``keys`` in ascending order, with their occurrence counts."""

    keys: np.ndarray
    counts: np.ndarray


EMPTY_COUNTS = KeyCounts(np.zeros(0, np.int64), np.zeros(0, np.int64))


def compute_context_keys(
    data: np.ndarray, history: np.ndarray, word_pos: np.ndarray
) -> np.ndarray:
    """Compute the key for each predictor and byte, given the eight bytes preceding each byte.

    The last predictor's context is the prefix of the current word, including its leading space.
    """
    return _hash_contexts(range(NUM_PREDICTORS), data, history, word_pos)


def count_contexts(windows: Iterable[list[np.ndarray]]) -> Iterator[KeyCounts]:
    """Count the context keys (see ``compute_context_keys``) in the given byte windows.

    Orders up to three are derived from counts of 4-grams, which repeat often and sort quickly.
    """
    low_order = range(ROUTE_BYTES)
    high_order = range(ROUTE_BYTES, NUM_PREDICTORS)
    window_keys = [
        (
            (history >> 40).astype(np.uint32) << 8 | data,
            *_hash_contexts(high_order, data, history, word_pos),
        )
        for data, history, word_pos in windows
    ]
    key_counts = (
        KeyCounts(*np.unique(np.concatenate(chunks), return_counts=True))
        for chunks in zip(*window_keys)
    )
    ngrams, counts = next(key_counts)
    keys = _hash_contexts(
        low_order,
        ngrams & 255,
        (ngrams >> 8).astype(np.uint64) << 40,
        np.zeros_like(ngrams),
    )
    yield _merge_counts([KeyCounts(predictor_keys, counts) for predictor_keys in keys])
    yield from key_counts


def build_count_messages(
    partial_counts: Iterable[KeyCounts], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate ``partial_counts`` in bounded memory and pack the sums into per-shard messages."""
    for merged in _aggregate_with_flush(partial_counts, 2 * BUFFERED_KEYS):
        shards = _routes_to_shards(merged.keys >> ROUTE_SHIFT, n_shards)
        n_short = num_short_context_shards(n_shards)
        short_slice = slice(merged.keys.searchsorted(1 << ROUTE_SHIFT))
        shards[short_slice] = (
            merged.keys[short_slice] * n_short >> ROUTE_SHIFT
        ) - n_short
        yield pack_messages(COUNTS, shards, *merged)


def num_short_context_shards(n_shards: int) -> int:
    """Return the number of shards for short contexts, which every counting task emits."""
    return math.isqrt(n_shards)


def build_byte_messages(
    chunks: Iterable[list[np.ndarray]], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack chunks of (owner, byte, history, position in word) columns into per-shard messages."""
    for group in _buffer_parts(chunks):
        owner, data, history, word_pos = map(np.concatenate, zip(*group))
        word_pos = np.minimum(word_pos, 7)
        # Zero the history bytes that no predictor reads to improve compression.
        history &= ~buffers.LOW_BYTE_MASKS[
            8 - np.maximum(word_pos + 1, max(CONTEXT_ORDERS))
        ]
        yield pack_messages(
            BYTES,
            _routes_to_shards(_hash_routes(history), n_shards),
            owner,
            data,
            history,
            word_pos,
        )


def build_total_messages(
    partial_scores: Iterable[list[np.ndarray]], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate partial scores (owner, cost, size, repeats) into messages sharded by owner."""
    for group in _buffer_parts(partial_scores):
        owners, *sums = sum_by_key(group)
        yield pack_messages(TOTALS, owners % n_shards, owners, *sums)


def pack_messages(
    kind: int, shards: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Partition ``columns`` by shard and compress each partition into one ``MESSAGE_SCHEMA`` row."""
    order = np.argsort(shards, kind="stable")
    shard_ids, sizes = np.unique(shards, return_counts=True)
    typed_columns = [
        column.astype(dtype, copy=False)
        for column, dtype in zip(columns, _COLUMN_DTYPES[kind])
    ]
    data = [
        pa.compress(
            b"".join(column[indices].tobytes() for column in typed_columns),
            "zstd",
            True,
        )
        for indices in np.split(order, np.cumsum(sizes)[:-1])
    ]
    kinds = np.full(len(shard_ids), kind)
    return pa.record_batch(
        [shard_ids, kinds, sizes, data], ["shard", "kind", "size", "data"]
    )


def opened(parcel: dict) -> list[np.ndarray]:
    """Decompress one ``MESSAGE_SCHEMA`` row and return its columns."""
    dtypes = _COLUMN_DTYPES[parcel["kind"]]
    size = parcel["size"]
    offsets = buffers.sizes_to_offsets(
        [size * np.dtype(dtype).itemsize for dtype in dtypes]
    )
    data = pa.decompress(parcel["data"], offsets[-1], "zstd")
    return [
        np.frombuffer(data, dtype, size, offset).copy()
        for dtype, offset in zip(dtypes, offsets)
    ]


def apply_per_shard(
    rows: DataFrame,
    func: Callable[[int, Iterator[dict]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each shard's messages through ``func``, sorted by kind and in a deterministic order."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        messages = (message for batch in batches for message in batch.to_pylist())
        for shard, shard_messages in groupby(messages, itemgetter("shard")):
            yield from func(shard, shard_messages)

    partitioned = rows.repartition("shard").sortWithinPartitions(
        "shard", "kind", xxhash64("data")
    )
    return partitioned.mapInArrow(process_partition, schema)


def aggregate_counts(rows: DataFrame) -> DataFrame:
    """Merge count messages into a single message per shard."""

    def merge_shard(shard: int, messages: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        for merged in _aggregate_with_flush(
            (KeyCounts(*opened(message)) for message in messages), np.inf
        ):
            yield pack_messages(COUNTS, np.full(len(merged.keys), shard), *merged)

    return apply_per_shard(rows, merge_shard, MESSAGE_SCHEMA)


def aggregate_totals(rows: DataFrame) -> DataFrame:
    """Sum the output of ``build_total_messages`` into one ``(owner, units, n_bytes, repeats)`` row per owner."""

    def merge_shard(shard: int, messages: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        totals = []
        for group in _buffer_parts(map(opened, messages)):
            totals = [sum_by_key(totals + group)]
        yield pa.record_batch(totals[0], ["owner", "units", "n_bytes", "repeats"])

    return apply_per_shard(
        rows, merge_shard, "owner long, units long, n_bytes long, repeats long"
    )


def sum_by_key(chunks: list) -> list[np.ndarray]:
    """Group ``chunks`` by their first column and return the sorted keys and the other columns' sums."""
    keys, *columns = map(np.concatenate, zip(*chunks))
    order = np.argsort(keys, kind="stable")
    keys, sizes = run_length_encode(keys[order])
    starts = np.cumsum(sizes) - sizes
    return [keys, *(np.add.reduceat(column[order], starts) for column in columns)]


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of equal ``values``."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return values[starts], np.diff(starts, append=len(values))


def _hash_routes(history: np.ndarray) -> np.ndarray:
    # Force the hash to be odd, since route 0 is reserved for short contexts.
    hashed = (history >> (64 - 8 * ROUTE_BYTES)) * buffers.GOLDEN_RATIO_64
    return (hashed >> (64 - ROUTE_BITS)).view(np.int64) | 1


def _routes_to_shards(routes: np.ndarray, n_shards: int) -> np.ndarray:
    return routes * n_shards >> ROUTE_BITS


def _buffer_parts(chunks: Iterable) -> Iterator[list]:
    """Buffer consecutive column chunks into non-empty groups of about ``BUFFERED_KEYS`` rows."""
    group, n_rows = [], 0
    for chunk in chunks:
        group.append(chunk)
        n_rows += len(chunk[0])
        if n_rows >= BUFFERED_KEYS:
            yield group
            group, n_rows = [], 0
    if n_rows:
        yield group


def _aggregate_with_flush(
    partial_counts: Iterable[KeyCounts], flush_threshold: float
) -> Iterator[KeyCounts]:
    """Merge consecutive ``partial_counts``, flushing whenever the result reaches ``flush_threshold`` keys."""
    merged = EMPTY_COUNTS
    for group in _buffer_parts(partial_counts):
        merged = _merge_counts([merged, *group])
        if len(merged.keys) >= flush_threshold:
            yield merged
            merged = EMPTY_COUNTS
    if len(merged.keys):
        yield merged


def _merge_counts(partial_counts: list[KeyCounts]) -> KeyCounts:
    return KeyCounts(*sum_by_key(partial_counts))


def _hash_contexts(
    predictors: range, data: np.ndarray, history: np.ndarray, word_pos: np.ndarray
) -> np.ndarray:
    unrouted = data.astype(np.uint64)
    routed = _hash_routes(history).view(np.uint64) << ROUTE_SHIFT | unrouted
    keys = np.empty((len(predictors), len(data)), np.uint64)
    for predictor_keys, predictor in zip(keys, predictors):
        if predictor < len(CONTEXT_ORDERS):
            np.right_shift(
                history, 64 - 8 * CONTEXT_ORDERS[predictor], out=predictor_keys
            )
            route_and_byte = (
                routed if CONTEXT_ORDERS[predictor] >= ROUTE_BYTES else unrouted
            )
        else:
            np.right_shift(
                history, _WORD_SHIFTS.take(word_pos, mode="clip"), out=predictor_keys
            )
            route_and_byte = np.where(word_pos >= ROUTE_BYTES - 1, routed, unrouted)
        predictor_keys ^= _SALTS[predictor]
        predictor_keys *= buffers.GOLDEN_RATIO_64
        predictor_keys >>= 72 - ROUTE_SHIFT
        predictor_keys <<= 8
        predictor_keys |= route_and_byte
    return keys.view(np.int64)
