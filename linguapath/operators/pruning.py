"""Prune rows that cannot match a join from a large table, before they are read or shuffled.

IDs increase with each load, so a few range predicates let a scan skip the files of all other loads.
A Bloom filter then drops most of the remaining non-matching rows. Neither produces false negatives,
and both are bounded in size: more keys only make them less selective.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from linguapath.operators.rows import is_in_values, drop_null_rows
from linguapath.operators.skew import is_small

MAX_LISTED_KEYS = 20_000
MAX_RANGES = 32
MAX_BLOCKS = 4096
MIN_BLOCK_BITS = 6

FILTER_WORD_BITS = 20
KEYS_PER_WORD = 8
BITS_PER_KEY = 4


class KeyRanges(NamedTuple):
    """Inclusive ranges that cover every key in a set of rows, along with the row count."""

    spans: list[tuple[int, int]]
    rows: int

    @classmethod
    def around(cls, spans: Iterable[tuple[int, int]], rows: int) -> KeyRanges:
        """Merge disjoint ``spans`` into at most ``MAX_RANGES``, preserving the widest gaps."""
        spans = sorted(spans)
        gaps = sorted(zip(spans, spans[1:]), key=lambda pair: pair[0][1] - pair[1][0])
        gap_bounds = sorted(
            bound
            for left, right in gaps[: MAX_RANGES - 1]
            for bound in (left[1], right[0])
        )
        bounds = [spans[0][0], *gap_bounds, spans[-1][1]] if spans else []
        return cls(list(zip(bounds[::2], bounds[1::2])), rows)

    def hold(self, key: str) -> Column:
        """Return a predicate for ``key`` being in any of the ranges. Supports pushdown."""
        predicates = (
            f"(`{key}` >= {low}L AND `{key}` <= {high}L)" for low, high in self.spans
        )
        return expr(" OR ".join(predicates) or "false")


def key_in_ids(key: str, ids: Collection[int]) -> Column:
    """Test whether ``key`` is in ``ids``. The IN list prunes partitions; ranges skip row groups."""
    return is_in_values(key, ids) & KeyRanges.around(zip(ids, ids), len(ids)).hold(key)


def key_in_table(keys_df: DataFrame, key: str) -> Column:
    """Apply ``key_in_ids`` to a control table's keys, or use their ranges if there are too many."""
    ids = drop_null_rows(keys_df, key).select(key).take(MAX_LISTED_KEYS + 1)
    if len(ids) > MAX_LISTED_KEYS:
        return compute_key_ranges(keys_df, key).hold(key)
    return key_in_ids(key, {row[0] for row in ids})


def compute_key_ranges(keys_df: DataFrame, key: str) -> KeyRanges:
    """Compute the ranges of an integer key in a single job. An outlier gets its own range.

    Keys are grouped into blocks at every width in one pass. The finest width whose blocks all fit
    within ``MAX_BLOCKS`` is used, so the ranges are tight regardless of the key distribution.
    """

    def merge_blocks(blocks: DataFrame, *group_cols: Column | str) -> DataFrame:
        bounds = (F.min("low").alias("low"), F.max("high").alias("high"))
        return blocks.groupBy(*group_cols).agg(*bounds, F.sum("rows").alias("rows"))

    keys = drop_null_rows(keys_df, key).selectExpr(
        f"`{key}` low", f"`{key}` high", "1 rows"
    )
    finest_blocks = merge_blocks(keys, shiftright("low", MIN_BLOCK_BITS).alias("block"))
    exploded = finest_blocks.withColumn(
        "width", explode(sequence(lit(0), lit(56), lit(4)))
    )
    blocks = merge_blocks(exploded, "width", expr("shiftright(block, width)"))
    collected = blocks.orderBy(desc("width")).take(MAX_BLOCKS)
    if len(collected) == MAX_BLOCKS:
        collected = [block for block in collected if block.width > collected[-1].width]
    collected = [block for block in collected if block.width == collected[-1].width]
    return KeyRanges.around(
        ((b.low, b.high) for b in collected), sum(b.rows for b in collected)
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` may be in ``keys_df``, without shuffling ``df``.

    Each key sets a few bits in one 64-bit word. Only non-zero words are stored, so the filter's
    size scales with the key count and at most ``2 ** FILTER_WORD_BITS`` rows are broadcast. At
    ``KEYS_PER_WORD`` the false positive rate is 1 in 30. Small tables are not worth filtering and
    are returned unchanged.
    """
    if is_small(df):
        return df
    # A semi join would be pushed below the hash projection and recompute the hash for each bit.
    hashed = df.withColumn("_key_hash", xxhash64(key))
    words, might_contain = _build_bloom_filter(keys_df, key, col("_key_hash"))
    return hashed.join(words, might_contain).drop("_key_hash", *words.columns)


def split_by_bloom_filter(
    df: DataFrame, *key_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches, without shuffling it.

    Each of ``key_dfs`` holds key columns named as in ``df``. Key comparison is null-safe.
    A small table is returned in full as the first DataFrame.
    """
    if is_small(df):
        return df, df.limit(0)
    flagged = df.withColumn("_likely", lit(False))
    is_candidate = col("_likely")
    for keys_df in key_dfs:
        key = struct(*keys_df.columns)
        joined = flagged.join(*_build_bloom_filter(keys_df, key, xxhash64(key)), "left")
        flagged = joined.select(
            *df.columns, (is_candidate | isnotnull("_word")).alias("_likely")
        )
    return flagged.filter(is_candidate).drop("_likely"), flagged.filter(
        ~is_candidate
    ).drop("_likely")


def _build_bloom_filter(
    keys_df: DataFrame, key: Column, key_hash: Column
) -> tuple[DataFrame, Column]:
    """Return the filter's words and the join condition that tests ``key_hash`` for membership."""
    word, mask = _word_and_mask(xxhash64(key))
    words = keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    word, mask = _word_and_mask(key_hash)
    might_contain = (word == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return broadcast(words), might_contain


def _word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    word = shiftrightunsigned(key_hash, 64 - FILTER_WORD_BITS)
    offsets = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets
    )
    return word, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune ``df`` using the ranges and a Bloom filter of the integer ``key`` in ``keys_df``.

    If the keys would saturate the filter, it stores blocks of adjacent keys instead.
    """
    if is_small(df):
        return df
    ranges = compute_key_ranges(keys_df, key)
    block_bits = (ranges.rows // (KEYS_PER_WORD << FILTER_WORD_BITS)).bit_length()
    return apply_bloom_filter(
        df.filter(ranges.hold(key)), keys_df, shiftright(key, block_bits)
    )
