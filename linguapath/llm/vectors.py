"""Embedding utilities shared by search and near-duplicate detection."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from linguapath.llm import buffers
from linguapath.llm.frames import salted_join
from linguapath.sinks.tables import Stage

MATRIX_ROWS = 512
MAX_SAMPLE_COMPONENTS = 1 << 23


class VectorSample(NamedTuple):
    """A random sample of a table's vectors, L2-normalized, and the table's total row count."""

    ids: np.ndarray
    units: np.ndarray
    n_rows: int


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return (is_finite & exists(vector_col, lambda value: value != 0)).eqNullSafe(True)


def sample_vectors(
    rows: DataFrame, key: str, max_rows: int, max_components: int, seed: int
) -> VectorSample:
    """Sample up to ``max_rows`` ``embedding`` vectors, zero-padded to the table's largest dimension.

    The sample size is reduced for high-dimensional vectors to fit ``max_components`` in total.
    """
    n_rows, width = rows.agg(count("*"), F.max(size("embedding"))).first()
    max_rows = min(max_rows, max(1, max_components // (width or 1)))
    sample_hash = shiftrightunsigned(xxhash64(lit(seed), key), 1)
    sample = (
        rows.filter(sample_hash < 1.1 * max_rows / max(n_rows, 1) * 2.0**63)
        .orderBy(sample_hash, "embedding")
        .limit(max_rows)
        .select(key, "embedding")
        .toArrow()
    )
    return VectorSample(
        np.asarray(sample[key]),
        units(to_matrix(sample["embedding"], width or 1)),
        n_rows,
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix with at least ``width`` columns.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    and underflow when squaring.
    """
    values, sizes = buffers.flatten_list_array(vectors)
    width = sizes.max(initial=width)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def units(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=-1, keepdims=True), 1e-30)


def compute_paired_cosines(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each pair ``left[rows[i]]``, ``right[columns[i]]``.

    Unlike a matrix product, this gives bit-identical results for equal vectors at any position.
    """
    cosines = np.empty(len(rows))
    for start in range(0, len(rows), 8 * MATRIX_ROWS):
        chunk = slice(start, start + 8 * MATRIX_ROWS)
        left_chunk = left[rows[chunk]]
        right_chunk = right[columns[chunk]]
        squared_norm_products = (left_chunk * left_chunk).sum(axis=1) * (
            right_chunk * right_chunk
        ).sum(axis=1)
        cosines[chunk] = (left_chunk * right_chunk).sum(axis=1) / np.sqrt(
            squared_norm_products
        )
    return cosines


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``MATRIX_ROWS`` rows to bound the size of downstream matrices."""
    for batch in batches:
        yield from (
            batch.slice(start, MATRIX_ROWS)
            for start in range(0, batch.num_rows, MATRIX_ROWS)
        )


def compare_in_tiles(
    rows: DataFrame,
    on: Sequence[str],
    spread: str,
    block_rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    stage: Stage,
) -> DataFrame:
    """Compare each probe row with each build row that has the same join key, exactly once.

    Probe rows have ``visitor`` set to true; build rows have it set to false. Both sides are
    hash-partitioned on ``spread`` into blocks of about ``block_rows``, and ``compare`` is called
    for every (probe block, build block) pair. Regardless of key skew, a task holds at most two
    blocks at a time. ``rows`` is evaluated twice.
    """
    is_probe = col("visitor")
    block_counts = stage(
        rows.groupBy(*on)
        .agg(
            count("*").alias("n_facts"),
            ceil(count_if(is_probe) / block_rows).alias("visitor_blocks"),
            ceil(count_if(~is_probe) / block_rows).alias("resident_blocks"),
        )
        .filter(least("visitor_blocks", "resident_blocks") > 0)
    )

    def explode_block_ids(is_same_side: Column, count_col: str) -> Column:
        hashed_block = array(pmod(xxhash64(spread, lit(count_col)), count_col))
        return explode(
            when(is_same_side, hashed_block).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        probe_mask = np.asarray(tile["visitor"])
        return compare(tile.filter(probe_mask), tile.filter(~probe_mask))

    return (
        salted_join(rows, block_counts, on, spread)
        .withColumn("visitor_block", explode_block_ids(is_probe, "visitor_blocks"))
        .withColumn("resident_block", explode_block_ids(~is_probe, "resident_blocks"))
        .groupBy(*on, "visitor_block", "resident_block")
        .applyInArrow(compare_tile, schema)
    )
