"""A count-min sketch for identifying singleton keys, which occur exactly once.

Each key increments one cell in each row of the sketch, and its estimated count is the minimum of
those cells. The sketch never underestimates, so an estimate of one guarantees a singleton. Higher
counts need not be distinguished, so counters saturate at two and the final sketch stores one bit
per counter.

Keys are counted in stripes whose number scales with the input and which are sparse enough to make
hash collisions rare. Each stripe is then folded to its share of a size-bounded broadcast by taking
the maximum of the merged cells rather than their sum (Yang et al., "Elastic sketch", 2018). The
folded sketch still never underestimates, and singletons use almost no space, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from linguapath.llm.buffers import GOLDEN_RATIO_64, group_sorted_batches, mix64

SKETCH_DEPTH = 3
FOLDED_BYTES_PER_KEY = 3
MAX_SKETCH_BYTES = 96 << 20
KEYS_PER_STRIPE = 1 << 19
# Within a stripe, a counter packs into 32 bits: the cell index, then a "two or more" flag bit.
CELL_BITS = 31


class _SketchLayout(NamedTuple):
    """The number of stripes per sketch row and the size in bytes of each folded stripe."""

    n_stripes: int
    stripe_bytes: int

    def cells(self, keys: pa.Array) -> np.ndarray:
        """Return each key's cell in each sketch row, as a flat index over all rows and stripes."""
        rows = np.arange(SKETCH_DEPTH, dtype=np.uint64)[:, None]
        width = np.uint64(self.n_stripes << CELL_BITS)
        hashed = mix64(keys.to_numpy().view(np.uint64) + rows * GOLDEN_RATIO_64)
        return (rows * width + hashed % width).astype(np.int64)

    def folded(self, cells: np.ndarray) -> np.ndarray:
        """Map cell indices to bit positions in the folded sketch."""
        stripes, offsets = np.divmod(cells, 1 << CELL_BITS)
        return stripes * 8 * self.stripe_bytes + offsets % (8 * self.stripe_bytes)


def build_singleton_predicate(
    df: DataFrame,
    key: Column,
    max_bytes: int = MAX_SKETCH_BYTES,
    keys_per_stripe: int = KEYS_PER_STRIPE,
) -> Callable[[Column], Column]:
    """Sketch the keys of a materialized ``df`` and return a predicate for keys that occur once.

    The predicate is never true for a duplicate key. Its false negative rate is at most 1 in 600
    while ``max_bytes`` allows 3 bytes per distinct duplicate key, and rises beyond that. The
    broadcast exceeds ``max_bytes`` only if the limit leaves less than one byte per stripe.
    """
    n_keys = max(df.count(), 1)
    n_stripes = math.ceil(n_keys / keys_per_stripe)
    n_bytes = min(n_keys * FOLDED_BYTES_PER_KEY, max_bytes)
    layout = _SketchLayout(n_stripes, max(n_bytes // (SKETCH_DEPTH * n_stripes), 1))
    duplicate_bitmap = _build_duplicate_bitmap(
        df.select(xxhash64(key).alias("key")), layout, keys_per_stripe
    )
    sketch_bc = df.sparkSession.sparkContext.broadcast(duplicate_bitmap)

    @arrow_udf("boolean")
    def is_singleton(keys: pa.Array) -> pa.Array:
        bit_indices = layout.folded(layout.cells(keys))
        return pa.array(
            ~(sketch_bc.value[bit_indices >> 3] >> (bit_indices & 7) & 1).all(axis=0)
        )

    return lambda lookup_key: is_singleton(xxhash64(lookup_key))


def _build_duplicate_bitmap(
    keys_df: DataFrame, layout: _SketchLayout, buffer_size: int
) -> np.ndarray:
    """Build the folded sketch, in which a bit is set if any of its cells counts two or more.

    Tasks shuffle only non-empty cells, and each stripe is aggregated and folded independently.
    """

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        increments = (
            layout.cells(batch["key"]).ravel() << 1 for batch in filter(len, batches)
        )
        for chunk in _buffer_arrays(increments, buffer_size):
            stripes, counters = np.divmod(_merge_counters(chunk), 2 << CELL_BITS)
            stripes, starts = np.unique(stripes, return_index=True)
            payloads = [
                part.tobytes()
                for part in np.split(counters.astype(np.uint32), starts[1:])
            ]
            yield pa.record_batch({"stripe": stripes, "data": payloads})

    def fold_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripe, payloads in group_sorted_batches(batches):
            counters = np.zeros(0, np.int64)
            for chunk in _buffer_arrays(
                (np.frombuffer(payload, np.uint32) for payload in payloads), buffer_size
            ):
                counters = _merge_counters(np.concatenate([counters, chunk]))
            is_duplicate = np.zeros(8 * layout.stripe_bytes, bool)
            is_duplicate[layout.folded(counters[counters & 1 == 1] >> 1)] = True
            bitmap = np.packbits(is_duplicate, bitorder="little")
            yield pa.record_batch({"stripe": [stripe], "data": [bitmap.tobytes()]})

    schema = "stripe long, data binary"
    partial_counts = (
        keys_df.mapInArrow(count_cells, schema)
        .repartition("stripe")
        .sortWithinPartitions("stripe")
    )
    sketch = np.zeros((SKETCH_DEPTH * layout.n_stripes, layout.stripe_bytes), np.uint8)
    for stripe, data in partial_counts.mapInArrow(fold_stripes, schema).collect():
        sketch[stripe] = np.frombuffer(data, np.uint8)
    return sketch.ravel()


def _merge_counters(counters: np.ndarray) -> np.ndarray:
    """Merge counters into one saturating counter per non-empty cell, in ascending order."""
    _, first_indices, counts = np.unique(
        counters >> 1, return_index=True, return_counts=True
    )
    return counters[first_indices] | (counts > 1)


def _buffer_arrays(
    arrays: Iterable[np.ndarray], target_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive ``arrays`` into chunks of about ``target_size`` elements."""
    pending, pending_size = [], 0
    for array in arrays:
        pending.append(array)
        pending_size += len(array)
        if pending_size >= target_size:
            yield np.concatenate(pending)
            pending, pending_size = [], 0
    if pending:
        yield np.concatenate(pending)
