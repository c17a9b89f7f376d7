"""Detect which versions and patient records changed between two snapshots of the source files.

Each file is read once, when it first appears, to compute a checksum of its rows for each key.
Checksums are additive, so rows that only move between or within files do not count as changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from linguapath.operators.rows import union_all
from linguapath.sources.reader import FILE_ID, Sources
from linguapath.sources.schemas import FACT_SOURCES, OPTIONAL_COLUMNS


def version_checksums(src: Sources, in_files: Column) -> DataFrame:
    """Return ``(file, audit_id, checksum)`` for each version in each selected fact file."""
    row_checksums = union_all(
        _compute_row_checksums(src, name, "audit_id", in_files) for name in FACT_SOURCES
    )
    # Sum the 32-bit halves as integers, which is several times faster than summing decimals.
    halves = (shiftright("checksum", 32), col("checksum").bitwiseAND(2**32 - 1))
    high_sum, low_sum = (F.sum(half).cast("decimal(20, 0)") for half in halves)
    total = (high_sum * 2**32 + low_sum).cast("decimal(38, 0)")
    return row_checksums.groupBy("file", "audit_id").agg(total.alias("checksum"))


def record_checksums(src: Sources, in_files: Column) -> DataFrame:
    """Return ``(file, record_number, checksum)`` for each record in the selected patient files."""
    return _compute_row_checksums(src, "patients", "record_number", in_files)


def find_changed_keys(
    before_df: DataFrame, after_df: DataFrame, key_col: str
) -> DataFrame:
    """Return the keys whose checksum totals differ between the two snapshots."""
    signed_df = union_all(
        [before_df.withColumn("sign", lit(-1)), after_df.withColumn("sign", lit(1))]
    )
    checksum_delta = F.sum(col("checksum").cast("decimal(34, 0)") * col("sign")).alias(
        "change"
    )
    return (
        signed_df.groupBy(key_col)
        .agg(checksum_delta)
        .filter(col("change") != 0)
        .select(key_col)
    )


def _compute_row_checksums(
    src: Sources, table: str, key_col: str, in_files: Column
) -> DataFrame:
    raw_df = src.as_sent(table).filter(in_files)
    hash_cols = [
        column for column in raw_df.columns if column not in OPTIONAL_COLUMNS[table]
    ]
    # xxhash64 skips nulls, so also hash null flags to detect a value moving to an adjacent column.
    checksum_expr = (
        f"xxhash64({', '.join(f'{column}, isnull({column})' for column in hash_cols)})"
    )
    return raw_df.selectExpr(
        f"{FILE_ID} AS file", key_col, f"{checksum_expr} AS checksum"
    )
