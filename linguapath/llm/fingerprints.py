"""Fingerprint texts by their closed syncmers, and match the fingerprints by position.

A k-mer is a sequence of ``k`` UTF-8 bytes. It is a closed syncmer, or anchor, if its smallest s-mer
(substring of ``s`` bytes) by CRC-32 is its first or its last. This depends only on the k-mer itself,
so a passage has the same anchors in every text that contains it, and they are never more than
``k - s`` bytes apart (Edgar, "Syncmers are more sensitive than minimizers", 2021).

Only DataFrame functions are used. Texts are never truncated, and a null text is treated as empty.
Ties between s-mers favour the first or last one. Rows are deduplicated on their keys and text, with
nulls comparing equal. Other columns are ignored regardless of name, and empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

# Number of positions whose s-mers are hashed together. Higher-order functions are interpreted,
# whereas the rows of an exploded block stay in whole-stage codegen.
BLOCK_SIZE = 32
GAP_DIGITS, HASH_DIGITS = 2, 6


@dataclass(frozen=True)
class SyncmerParams:
    """The k-mer and s-mer lengths. About 2 in ``k - s + 1`` k-mers are anchors."""

    k: int = 32
    s: int = 5

    def __post_init__(self) -> None:
        if self.s < 1 or not 0 < self.max_gap < 16**GAP_DIGITS:
            raise ValueError(f"s must be positive and 1 to 255 less than k, got {self}")

    @property
    def max_gap(self) -> int:
        """The maximum distance between consecutive anchors."""
        return self.k - self.s


def anchors(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    shape: SyncmerParams = SyncmerParams(),
) -> DataFrame:
    """Return the ``keys``, byte ``position`` and ``hash`` of each anchor in each ``text``."""
    texts = documents.select(struct(*keys).alias("key"), _to_binary("text"))
    anchor_kmers = _extract_kmers(texts, shape).filter("is_anchor")
    return anchor_kmers.select("key.*", "position", "hash").distinct()


def fingerprints(
    documents: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    shape: SyncmerParams = SyncmerParams(),
) -> DataFrame:
    """Return the ``keys``, ``n_chars``, ``sha256`` and ``fingerprint`` of each ``text``.

    A fingerprint lists the anchors in order, each hex-encoded as its distance from the previous one
    and 24 bits of its hash. A text too short to have an anchor falls back to a SHA-256 prefix. Only
    anchors are shuffled, and there is no shuffle if ``documents`` is partitioned by a subset of ``keys``.
    """
    key_aliases = {f"key_{i}": name for i, name in enumerate(keys)}
    texts = documents.select(
        *(col(name).alias(alias) for alias, name in key_aliases.items()),
        _to_binary("text"),
        coalesce(length("text"), lit(0)).cast("long").alias("n_chars"),
    ).withColumns({"sha256": sha2("data", 256), "text_hash": xxhash64("data")})

    hash_bits = 4 * HASH_DIGITS
    is_first_position = col("position") == 0
    packed_anchor = shiftleft(col("position").cast("long"), hash_bits) + pmod(
        "hash", 2**hash_bits
    )
    anchor_lists = (
        _extract_kmers(texts, shape)
        .filter(col("is_anchor") | is_first_position)
        .select(
            *key_aliases,
            "text_hash",
            when(col("is_anchor"), packed_anchor).alias("anchor"),
            when(is_first_position, struct("n_chars", "sha256")).alias("whole"),
        )
        .groupBy(*key_aliases, "text_hash")
        .agg(
            sort_array(collect_set("anchor")).alias("anchors"),
            F.max("whole").alias("whole"),
        )
    )

    def encode_anchor(anchor: Column, index: Column) -> Column:
        previous = coalesce(get("anchors", index - 1), lit(0)).bitwiseAND(
            -(2**hash_bits)
        )
        return lpad(F.hex(anchor - previous), GAP_DIGITS + HASH_DIGITS, "0")

    fingerprint = when(
        size("anchors") == 0, substring("whole.sha256", 1, 32)
    ).otherwise(lower(concat_ws("", transform("anchors", encode_anchor))))
    key_columns = (col(alias).alias(name) for alias, name in key_aliases.items())
    return anchor_lists.select(
        *key_columns, "whole.*", fingerprint.alias("fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two fingerprints' anchors: 1 for equal texts, null for null.

    Anchors match by position as well as by hash: both must be the same distance after an equal
    anchor, or after the start of their text. A moved passage thus matches, but a coincidental k-mer
    does not.
    """

    def dice_coefficient(pair: Column) -> Column:
        n_shared = array_size(array_intersect(pair.one, pair.other))
        return try_divide(2 * n_shared, array_size(pair.one) + array_size(pair.other))

    # Pass the arrays through a higher-order function so that each is evaluated only once.
    anchor_sets = struct(
        _anchors_with_predecessor(left).alias("one"),
        _anchors_with_predecessor(right).alias("other"),
    )
    return transform(array(anchor_sets), dice_coefficient)[0]


def find_shared_passages(
    pairs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    shape: SyncmerParams = SyncmerParams(),
) -> DataFrame:
    """Find the passages shared by ``text`` and ``other_text``; ``keys`` must be unique per pair.

    Returns the ``keys`` and each passage's ``start``, ``other_start`` and ``length`` in bytes. A
    passage is a contiguous run of anchors that all have the same offset from their first occurrence
    in the other text. Any shared run of ``2 * k - s`` bytes contains an anchor.
    """

    def extract_anchors(text_column: str) -> DataFrame:
        texts = pairs.select(
            struct(*keys).alias("pair"), col(text_column).alias("text")
        )
        return anchors(texts, ["pair"], shape)

    first_occurrences = (
        extract_anchors("other_text")
        .groupBy("pair", "hash")
        .agg(F.min("position").alias("other"))
    )
    position = col("position")
    offset_window = Window.partitionBy("pair", "offset").orderBy("position")
    starts_new_run = position - lag(position).over(offset_window) > shape.max_gap
    return (
        extract_anchors("text")
        .join(first_occurrences, ["pair", "hash"])
        .withColumn("offset", col("other") - position)
        .withColumn("breaks", starts_new_run)
        .withColumn("run", count_if("breaks").over(offset_window))
        .groupBy("pair", "offset", "run")
        .agg(
            F.min(position).alias("start"),
            F.min("other").alias("other_start"),
            (F.max(position) - F.min(position) + shape.k).alias("length"),
        )
        .select("pair.*", "start", "other_start", "length")
    )


def _to_binary(text_column: str) -> Column:
    return coalesce(text_column, lit("")).cast("binary").alias("data")


def _extract_kmers(texts: DataFrame, shape: SyncmerParams) -> DataFrame:
    """Return ``hash`` and ``is_anchor`` for each ``position`` in ``data``, always including 0."""
    last_position = length("data") - shape.k
    smer_hash_exprs = (
        f"crc32(substring(piece, {n + 1}, {shape.s}))"
        for n in range(BLOCK_SIZE + shape.max_gap)
    )
    smer_hashes = col("ranks")
    block_offset = col("place")
    position = col("block") + block_offset
    min_boundary_hash = least(
        smer_hashes[block_offset], smer_hashes[block_offset + shape.max_gap]
    )
    min_hash = array_min(F.slice(smer_hashes, block_offset + 1, shape.max_gap + 1))
    return (
        texts.withColumn(
            "block",
            explode(sequence(lit(0), greatest(last_position, lit(0)), lit(BLOCK_SIZE))),
        )
        .withColumn(
            "piece", substring("data", col("block") + 1, BLOCK_SIZE + shape.k - 1)
        )
        .withColumn("ranks", expr(f"array({', '.join(smer_hash_exprs)})"))
        .withColumn("place", explode(sequence(lit(0), lit(BLOCK_SIZE - 1))))
        .withColumns(
            {
                "position": position,
                "hash": xxhash64(substring("piece", block_offset + 1, shape.k)),
                "is_anchor": (position <= last_position)
                & (min_boundary_hash == min_hash),
            }
        )
    )


def _anchors_with_predecessor(fingerprint: Column) -> Column:
    """Return the distinct anchors, each prefixed with the hash of the previous anchor."""
    anchor_width = GAP_DIGITS + HASH_DIGITS
    overlap_pattern = lit(f"(?=(.{{{HASH_DIGITS + anchor_width}}})).{{{anchor_width}}}")
    padded = concat(lit("-" * HASH_DIGITS), fingerprint)
    return array_distinct(regexp_extract_all(padded, overlap_pattern))
