"""Create, append to and overwrite Parquet tables.

All writes go through Spark's writer, which commits a task's files only after the task succeeds,
so an executor failure cannot drop or duplicate rows.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id
from pyspark.sql.types import StructType

from linguapath.folders import entries, exists, scratch_folder, shared_folder
from linguapath.operators.skew import input_bytes, is_small
from linguapath.session import session_settings
from linguapath.sources.reader import CATALOG_PREFIX, is_catalog_location

Stage = Callable[[DataFrame], DataFrame]

MAX_OPEN_FILES = 32
# By default, Spark spreads a scan across all cores once each input split reaches this size.
MIN_SPLIT_BYTES = 4 * 1024**2


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


class BucketSpec(NamedTuple):
    """A layout that hash-distributes rows by ``column`` into ``count`` sorted buckets."""

    column: str
    count: int


def materialize_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Create or replace a table and return a DataFrame that reads from it.

    ``path`` is a folder or ``catalog:DATABASE.TABLE``. ``buckets`` requires a catalog table.
    """
    if is_catalog_location(path):
        return _materialize_catalog_table(
            df, path.removeprefix(CATALOG_PREFIX), partition_by, buckets
        )
    if buckets:
        raise ValueError(f"buckets need a table of the catalog, but {path} is a folder")
    get_overwrite_writer(df, path).partitionBy(*partition_by).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def _materialize_catalog_table(
    df: DataFrame,
    table_name: str,
    partition_by: Sequence[str],
    buckets: BucketSpec | None,
) -> DataFrame:
    writer = df.write
    if buckets:
        # Shuffle by bucket to limit the number of files. Unlike repartitioning, rebalancing splits
        # buckets that are skewed by a hot key.
        bucket_id = pmod(F.hash(buckets.column), lit(buckets.count))
        rebalanced_df = df.withColumn("_bucket", bucket_id).hint(
            "rebalance", *partition_by, "_bucket"
        )
        writer = rebalanced_df.drop("_bucket").write.bucketBy(
            buckets.count, buckets.column
        )
        writer = writer.sortBy(buckets.column)
    writer.saveAsTable(table_name, "parquet", "overwrite", list(partition_by) or None)
    return df.sparkSession.table(table_name).select(*df.columns)


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database under the shared folder, yield its name and drop it on exit."""
    database = f"linguapath_{uuid.uuid4().hex}"
    with scratch_folder(spark) as folder:
        spark.sql(
            "CREATE DATABASE IDENTIFIER(:name) LOCATION {at}",
            {"name": database},
            at=folder,
        )
        try:
            yield database
        finally:
            spark.sql("DROP DATABASE IDENTIFIER(?) CASCADE", [database])


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path``. Raise if it holds non-Spark files."""
    for name in entries(df.sparkSession, path):
        if not (name.startswith("part-") or "=" in name):
            raise FileExistsError(
                f"{path} is not a table that Spark wrote: it holds {name!r}"
            )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers in a ``with`` block to avoid sorting rows by partition.

    A task falls back to sorting its remaining rows once it has ``MAX_OPEN_FILES`` files open.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    return session_settings(spark, settings)


def compressed_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Compress Parquet with Zstandard in a ``with`` block, unless the session sets a codec.

    The source data is significantly smaller with Zstandard than with Spark's default codec.
    """
    key = "spark.sql.parquet.compression.codec"
    return session_settings(spark, {key: spark.conf.get(key, None) or "zstd"})


def cluster_for_write(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition ``df`` as needed for a write partitioned by ``columns``.

    Large inputs are written without a shuffle. Medium inputs have too few tasks for that and are
    spread across all cores. Only small inputs are shuffled into one file per partition, so a skewed
    partition never overloads a single task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if is_small(df):
        return df.repartition(parallelism, *columns)
    if input_bytes(df) > parallelism * MIN_SPLIT_BYTES:
        return df
    return df.repartition(parallelism, *columns, spark_partition_id())


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes an intermediate result until the ``with`` block exits.

    A staged result is computed once, has no lineage, and survives executor loss.
    """
    stage_ids = itertools.count()
    with scratch_folder(spark) as folder:
        yield lambda df: materialize_table(df, f"{folder}/stage_{next(stage_ids)}")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so it stays readable after the job returns."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = shared_folder(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def append_report(df: DataFrame, path: str) -> None:
    """Append to a monthly table without checking for duplicates."""
    df.write.mode("append").partitionBy("month").parquet(path)


def delete_latest_month(
    spark: SparkSession, path: str, schema: StructType
) -> date | None:
    """Clear the latest non-empty month and return it, or return None if the table is empty."""
    latest_month = read_table(spark, path, schema).agg(F.max("month")).first()[0]
    if latest_month is not None:
        _clear_partition(spark, path, schema, "month", latest_month)
    return latest_month


def refresh_months(df: DataFrame, path: str, months: Sequence[date]) -> None:
    """Overwrite ``months`` with the matching rows of ``df``, leaving other months unchanged."""
    replace_partitions(df.filter(col("month").isin(*months)), path, "month", months)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_column: str,
    partition_values: Iterable[date | int | str],
) -> None:
    """Replace the given partitions with ``df``, whose rows must all belong to those partitions.

    Spark's dynamic partition overwrite skips partitions that have no new rows. These are detected
    by checking whether one of their old files still exists, and are then cleared explicitly.
    """
    spark = df.sparkSession
    old_files = {}
    for value in partition_values:
        partition_dir = f"{path}/{partition_column}={value}"
        if file_name := next(entries(spark, partition_dir), None):
            old_files[value] = f"{partition_dir}/{file_name}"
    overwrite_partitions(df, path, partition_column)
    for value, old_file in old_files.items():
        if exists(spark, old_file):
            _clear_partition(spark, path, df.schema, partition_column, value)


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Overwrite the partitions present in ``df``, leaving the others unchanged."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)


def _clear_partition(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_column: str,
    value: date | int | str,
) -> None:
    partition_dir = f"{path}/{partition_column}={value}"
    get_overwrite_writer(
        create_empty_df(spark, schema).drop(partition_column), partition_dir
    ).parquet(partition_dir)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
