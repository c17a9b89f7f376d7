"""Remove boilerplate: lines that appear on many distinct sites.

A line repeated across the pages of a single site is site-specific content, whereas a line found on
many sites is a menu, a licence or a cookie notice. Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_max,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from linguapath.llm.frames import (
    salted_join,
    pack_columns,
    row_key,
    unpack_columns,
    workspace,
)
from linguapath.operators.rows import union_all
from linguapath.sinks.tables import Stage, checkpoint_rows

LINE_WHITESPACE = " \t\x0b\x0c\r"
MARGIN_STANDARD_ERRORS = 6
# Minimum number and fraction of characters a text must lose to be treated as a near duplicate.
COPIED_CHARACTERS, COPIED_SHARE = 300, 0.8


def remove_boilerplate(
    documents: DataFrame,
    site_col: str = "source",
    min_sites: int = 5,
    sketch_bits: int = 12,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove from every ``text`` the lines that occur on at least ``min_sites`` distinct sites.

    Lines are split on U+000A and compared after trimming ASCII whitespace. Blank lines are always
    kept, and the remaining lines keep their original order and content.

    Returns one row per input row, including duplicates, with the cleaned ``text``, its original
    ``n_lines`` and ``n_removed``; input columns with those names are overwritten. A null text stays
    null and, like an empty one, has no lines. A text containing only boilerplate becomes empty. A
    null site does not count towards a line's distinct sites, but its documents are still cleaned.
    ``doc_id`` may be null or duplicated. Texts are never truncated, and empty input returns no rows.

    Every line of a widely duplicated text looks like boilerplate. With ``spare_copies``, a text
    that would lose every line is left unchanged if it has an exact duplicate on another site. Among
    near duplicates on several sites, which would lose most of their text and the same longest line,
    the one with the smallest ``doc_id`` is left unchanged.
    """
    with workspace(documents.sparkSession) as stage:
        lines = stage(hash_lines(documents, site_col))
        boilerplate = stage(
            find_boilerplate_lines(lines, min_sites, sketch_bits, stage)
        )
        removals = (
            salted_join(
                lines.drop("site"), boilerplate, ["line_hash"], spread="row_key"
            )
            .groupBy("row_key")
            .agg(collect_set("position").alias("removed"))
        )
        if spare_copies:
            removals = stage(removals)
            exempt_keys = _copies(documents, site_col, removals, stage)
            removals = removals.join(exempt_keys, "row_key", "left_anti")
        removals = checkpoint_rows(stage(removals))

    text = col("row.text")
    joined = pack_columns(documents, row_key()).join(removals, "row_key", "left")
    n_lines = when(text != "", F.size(split(text, "\n"))).otherwise(0)
    return unpack_columns(
        joined,
        text=when(col("removed").isNull(), text).otherwise(
            _remove_lines(text, col("removed"))
        ),
        n_lines=n_lines.cast("long"),
        n_removed=coalesce(array_size("removed"), lit(0)).cast("long"),
    )


def hash_lines(documents: DataFrame, site_col: str) -> DataFrame:
    """Return one narrow ``(row_key, site, position, line_hash)`` row per non-blank line."""
    lines = documents.select(
        row_key(), col(site_col).cast("string").alias("site"), "text"
    ).select(
        "row_key",
        when(col("site").isNotNull(), xxhash64("site")).alias("site"),
        posexplode(split("text", "\n")).alias("position", "line"),
    )
    trimmed = btrim("line", lit(LINE_WHITESPACE))
    return lines.filter(col("line").rlike(f"[^{LINE_WHITESPACE}]")).select(
        "row_key", "site", "position", unhex(md5(trimmed)).alias("line_hash")
    )


def build_site_sketches(lines: DataFrame, sketch_bits: int) -> DataFrame:
    """Build a HyperLogLog sketch of each line's sites, with its occurrence count ``n_facts``."""
    return lines.groupBy("line_hash").agg(
        hll_sketch_agg("site", sketch_bits).alias("sketch"), count("*").alias("n_facts")
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge site sketches from any number of crawls into each line's approximate ``spread``.

    ``sketches`` comes from ``build_site_sketches``, and ``spread`` is the distinct site count.
    """
    return sketches.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("spread"),
        F.sum("n_facts").alias("n_facts"),
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, stage: Stage
) -> DataFrame:
    """Return ``(line_hash, n_facts)`` for lines that occur on at least ``min_sites`` sites.

    The sketch estimate is used when it is more than six standard errors from the threshold.
    Borderline lines get an exact distinct count.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    margin = 1 + math.ceil(
        min_sites * MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    site_count = col("spread")
    candidates = stage(
        merge_sketches(build_site_sketches(lines, sketch_bits)).filter(
            (site_count >= min_sites - margin) & (col("n_facts") >= min_sites)
        )
    )
    borderline = candidates.filter(site_count < min_sites + margin)
    confirmed = (
        salted_join(lines, borderline.drop("spread"), ["line_hash"], spread="row_key")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("spread"), count("*").alias("n_facts"))
        .filter(site_count >= min_sites)
    )
    return (
        candidates.filter(site_count >= min_sites + margin)
        .unionByName(confirmed)
        .drop("spread")
    )


def _copies(
    documents: DataFrame, site_col: str, removals: DataFrame, stage: Stage
) -> DataFrame:
    """Return each ``row_key`` to exempt from ``removals`` so a duplicated text is not lost."""

    def summarize_line(line: Column) -> Column:
        trimmed = btrim(line, lit(LINE_WHITESPACE))
        return struct(length(trimmed).alias("size"), xxhash64(trimmed).alias("hash"))

    def sum_sizes(lines_col: str) -> Column:
        return aggregate(f"{lines_col}.size", lit(0), lambda total, size: total + size)

    texts = documents.select(
        row_key(),
        "doc_id",
        col(site_col).cast("string").alias("site"),
        unhex(md5("text")).alias("text_hash"),
        transform(split("text", "\n"), summarize_line).alias("lines"),
    )
    removed_chars = col("lost")
    total_chars = col("whole")
    mostly_removed = stage(
        texts.join(removals, "row_key")
        .withColumn(
            "removed", transform("removed", lambda position: col("lines")[position])
        )
        .withColumns({"lost": sum_sizes("removed"), "whole": sum_sizes("lines")})
        .filter(removed_chars >= COPIED_SHARE * total_chars)
        .withColumn("longest_line", array_max("removed")["hash"])
        .drop("lines", "removed")
    )
    on_multiple_sites = (F.min("site") != F.max("site")).alias("copied")
    fully_removed = mostly_removed.filter(removed_chars == total_chars)
    exact_duplicates = stage(
        fully_removed.groupBy("text_hash")
        .agg(on_multiple_sites, count("*").alias("n_facts"))
        .filter("copied")
    )
    first_row_key = F.min(struct(isnull("doc_id"), "doc_id", "row_key"))["row_key"]
    near_duplicates = (
        mostly_removed.filter(removed_chars >= COPIED_CHARACTERS)
        .groupBy("longest_line")
        .agg(on_multiple_sites, first_row_key.alias("row_key"))
        .filter("copied")
    )
    exempt_dfs = (
        salted_join(fully_removed, exact_duplicates, ["text_hash"], spread="row_key"),
        near_duplicates,
    )
    return union_all(df.select("row_key") for df in exempt_dfs)


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), F.size(lines) - 1), positions)
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    # Bind the lines to a lambda variable so the text is split once, not once per kept line.
    return transform(array(split(text, "\n")), join_remaining)[0]
