"""Vectorised operations on the byte buffers of Arrow string columns, for use on executors."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SPACE_BYTE = 0x20
WHITESPACE = b" \t\n\x0b\x0c\r"
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Tokenised texts: word spans into ``data``, plus the word and byte offsets of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first_word: np.ndarray
    first_byte: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first_word)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of the batches with about ``chunk_bytes`` of ``text`` each. Rows are never split."""
    for batch in batches:
        yield from slices(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), chunk_bytes
        )


def slices(
    batch: pa.RecordBatch, row_bytes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at least one row whose ``row_bytes`` sum to about ``chunk_bytes``."""
    offsets = sizes_to_offsets(row_bytes + 1)
    start = 0
    while start < batch.num_rows:
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + chunk_bytes, "right") - 1,
        )
        yield batch.slice(start, stop - start)
        start = stop


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Any, Iterator]]:
    """Group sorted (key, value) batches by key, yielding each key with an iterator over its values."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for key, group in groupby(rows, itemgetter(0)):
        yield key, map(itemgetter(1), group)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def deflate(texts: pa.Array) -> pa.Array:
    """Compress each text with Zstandard into a struct of uncompressed ``size`` and ``data`` (null if null)."""
    codec = pa.Codec("zstd")
    sizes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
    data = [
        codec.compress(text.as_buffer(), True) if text.is_valid else None
        for text in texts
    ]
    return pa.StructArray.from_arrays(
        [sizes, pa.array(data, pa.binary())], ["size", "data"]
    )


def decompress_texts(compressed: pa.StructArray) -> pa.StringArray:
    """Decompress the output of ``deflate`` back into strings."""
    codec = pa.Codec("zstd")
    pairs = zip(
        compressed.field("data").to_pylist(), compressed.field("size").to_pylist()
    )
    texts = [
        data and codec.decompress(data, size, asbytes=True) for data, size in pairs
    ]
    return pa.array(texts, pa.binary()).view(pa.string())


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> WordSpans:
    """Lowercase A-Z, replace ``separators`` with spaces and split. Each text gets two trailing spaces."""
    translation_table = bytes.maketrans(
        string.ascii_uppercase.encode() + separators,
        string.ascii_lowercase.encode() + b" " * len(separators),
    )
    padded = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "  ", ""
    )
    raw, byte_offsets = get_bytes_and_offsets(padded)
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != SPACE_BYTE, prepend=False))
    starts = boundaries[::2].copy()
    return WordSpans(
        data,
        starts,
        boundaries[1::2] - starts,
        starts.searchsorted(byte_offsets),
        byte_offsets,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``, covering all of its bytes in 8-byte blocks."""
    blocks = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * (segment_positions(n_tail_blocks) + 1)
    tail_blocks = (
        blocks[starts[span_ids] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(tail_blocks) + offsets.astype(np.uint64)), n_tail_blocks
    )
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the 8-byte window at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment, given the sizes of consecutive segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(sizes), values.dtype)
    non_empty = sizes > 0
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, sizes_to_offsets(sizes)[:-1][non_empty]
        )
    return sums


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per consecutive segment of ``values``."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array and the size of each list."""
    sizes = np.asarray(pc.list_value_length(lists).fill_null(0)).astype(np.int64)
    return np.asarray(pc.list_flatten(lists)), sizes
