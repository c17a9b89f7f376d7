"""Write cleaned copies of the five source tables used by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    least,
    lit,
    struct,
)

from linguapath.folders import resolve_output_folder, is_same_location
from linguapath.operators.rows import union_all
from linguapath.session import run_concurrently
from linguapath.sinks.tables import BucketSpec, cluster_for_write, materialize_table
from linguapath.sources.cleaning import CLEANED_COLUMNS, FLAG_COLUMNS, normalize_codes
from linguapath.sources.reader import (
    CATALOG_PREFIX,
    is_catalog_location,
    scan_source,
    get_source_path,
)
from linguapath.sources.schemas import FACT_SOURCES, REPORT_SOURCES


def load_source_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    buckets: int | None = None,
    by_version: bool = False,
) -> DataFrame:
    """Clean and write the five report sources, then profile each cleaned column in the output.

    See ``store_sources`` for the bucketing and partitioning options.
    """
    stored_tables = store_sources(
        spark, source, resolve_output_folder(spark, target), buckets, by_version
    )
    return union_all(
        profile_cleaned_columns(name, df) for name, df in stored_tables.items()
    )


def store_sources(
    spark: SparkSession,
    source: str,
    target: str,
    buckets: int | None = None,
    by_version: bool = False,
) -> dict[str, DataFrame]:
    """Write the cleaned sources to a folder or ``catalog:DATABASE`` and return them keyed by name.

    No rows are dropped, added or merged, so ``target`` can serve as the source for any report. All
    five schemas are validated before the first write, so a validation failure overwrites nothing.

    ``buckets`` requires a catalog target and sets the number of ``record_number`` buckets for
    patients, referrals and contacts, so they can be joined without a shuffle. ``by_version``
    partitions referrals and contacts by ``audit_id``, so a run can prune the versions it does not
    need.
    """
    if _is_same_source_and_target(spark, source, target):
        raise ValueError(
            "the cleaned tables would replace their own sources; use another target"
        )
    if buckets and not is_catalog_location(target):
        raise ValueError("buckets need a target of the form catalog:DATABASE")
    raw_tables = {
        name: scan_source(spark, source, name, strict=True) for name in REPORT_SOURCES
    }
    if is_catalog_location(target):
        database = target.removeprefix(CATALOG_PREFIX)
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])

    def write_table(name: str) -> DataFrame:
        df = normalize_codes(raw_tables[name])
        path = (
            f"{target}.{name}"
            if is_catalog_location(target)
            else get_source_path(target, name)
        )
        partition_by = ["audit_id"] if by_version and name in FACT_SOURCES else []
        if buckets and "record_number" in df.columns:
            return materialize_table(
                df, path, partition_by, BucketSpec("record_number", buckets)
            )
        df = cluster_for_write(df, *partition_by) if partition_by else df
        return materialize_table(df, path, partition_by)

    return dict(
        zip(REPORT_SOURCES, run_concurrently(spark, write_table, REPORT_SOURCES))
    )


def _is_same_source_and_target(spark: SparkSession, source: str, target: str) -> bool:
    if is_catalog_location(source) or is_catalog_location(target):
        return str(source).lower() == str(target).lower()
    return is_same_location(spark, source, target)


def profile_cleaned_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute row, null, distinct and true counts for each cleaned column in a single scan."""
    profiles = []
    for name in (name for name in df.columns if name in CLEANED_COLUMNS):
        column = col(name)
        if name in FLAG_COLUMNS:
            true_count = count_if(column)
            distinct_count = least(true_count, lit(1)) + least(
                count_if(~column), lit(1)
            )
        else:
            true_count = lit(None).cast("bigint")
            distinct_count = count_distinct(column)
        profiles.append(
            struct(
                lit(table_name).alias("table_name"),
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(column.isNull()).alias("null_count"),
                distinct_count.alias("distinct_count"),
                true_count.alias("true_count"),
            )
        )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
