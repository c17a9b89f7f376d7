"""Tables that micro-batches write incrementally, without rewriting earlier batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, rank, xxhash64
from pyspark.sql.types import StructField, StructType

from linguapath.folders import entries, exists
from linguapath.operators.pruning import split_by_bloom_filter
from linguapath.sinks.tables import (
    Stage,
    cluster_for_write,
    overwrite_partitions,
    read_table,
    staging,
)
from linguapath.sources.schemas import BIGINT

BATCH_ID = "batch_id"
BATCHES_PER_SNAPSHOT = 20


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by batch ID, so that a retried batch overwrites its own partitions."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Return all stored rows, including the ``batch_id`` column."""
        schema = StructType([*self.schema, StructField(BATCH_ID, BIGINT)])
        return read_table(self.spark, self.path, schema)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of one batch to its partitions."""
        output_df = df.select(*self.schema.names, lit(batch_id).alias(BATCH_ID))
        if self.partition_by:
            output_df = cluster_for_write(output_df, *self.partition_by)
        overwrite_partitions(output_df, self.path, *self.partition_by, BATCH_ID)

    def has_partition(self, batch_id: int, *values: object) -> bool:
        """Check whether a batch wrote rows for these ``partition_by`` values, without a scan."""
        path_segments = map(
            "{}={}".format, (*self.partition_by, BATCH_ID), (*values, batch_id)
        )
        return exists(self.spark, "/".join([self.path, *path_segments]))

    def append_unseen(
        self, df: DataFrame, batch_id: int, scope: Sequence[str]
    ) -> DataFrame:
        """Append and return the distinct rows of ``df`` that no earlier batch stored.

        Rows are deduplicated against the table itself, so no separate state store is needed.
        ``scope`` names non-null, low-cardinality columns, such as the month. Only stored rows that
        match the batch's values in those columns are read for the comparison.
        """
        incoming_df = df.select(*self.schema.names).persist()
        try:
            scope_values = incoming_df.agg(*map(collect_set, scope)).first()
            existing_df = self.read().filter(col(BATCH_ID) < batch_id)
            for column, values in zip(scope, scope_values):
                existing_df = existing_df.filter(col(column).isin(values))
            with staging(self.spark) as stage:
                self.write(
                    _deduplicate_new_rows(
                        incoming_df, existing_df.drop(BATCH_ID), stage
                    ),
                    batch_id,
                )
        finally:
            incoming_df.unpersist()
        return self.read().filter(col(BATCH_ID) == batch_id).drop(BATCH_ID)


def _deduplicate_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, stage: Stage
) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` that are not in ``existing_df``.

    A row whose hash occurs only once is new. Only the others are shuffled and compared in full.
    """
    row_hash = xxhash64(*incoming_df.columns)
    incoming_df, existing_df = (
        df.withColumn("_hash", row_hash) for df in (incoming_df, existing_df)
    )
    hash_counts = incoming_df.union(existing_df).groupBy("_hash").count()
    # Materialize the hashes: three branches filter by them and would each recompute the counts.
    duplicate_hashes = stage(hash_counts.filter(col("count") > 1).select("_hash"))
    (candidates_df, unique_df), (existing_matches_df, _) = (
        split_by_bloom_filter(df, duplicate_hashes) for df in (incoming_df, existing_df)
    )
    return (
        candidates_df.distinct()
        .subtract(existing_matches_df)
        .union(unique_df)
        .drop("_hash")
    )


class MergeOnReadTable:
    """A table that stores each batch's changes as a delta and merges them on read.

    ``merge`` resolves stored rows, each with its ``batch_id``, into the current rows. A batch
    periodically writes a full snapshot, so reads only scan the latest snapshot and later deltas.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._batches = BatchPartitionedTable(spark, path, schema)
        self._merge = merge

    def update(self, changes: DataFrame, batch_id: int) -> None:
        """Write the changes of one batch. Must be called for every batch, even an empty one."""
        if batch_id > 0 and batch_id % BATCHES_PER_SNAPSHOT == 0:
            delta_df = changes.withColumn(BATCH_ID, lit(batch_id))
            changes = self._merge(
                self._since_snapshot(batch_id - 1).unionByName(delta_df)
            )
        self._batches.write(changes, batch_id)

    def read(self) -> DataFrame:
        """Return the current rows by merging the latest snapshot with later deltas."""
        partitions = entries(self._batches.spark, self._batches.path)
        latest_batch_id = max(
            (int(name.partition("=")[2]) for name in partitions), default=0
        )
        return self._merge(self._since_snapshot(latest_batch_id)).select(
            *self._batches.schema.names
        )

    def _since_snapshot(self, end_batch_id: int) -> DataFrame:
        snapshot_batch_id = end_batch_id - end_batch_id % BATCHES_PER_SNAPSHOT
        return self._batches.read().filter(
            col(BATCH_ID).between(snapshot_batch_id, end_batch_id)
        )


def newest_per_pathway(stored: DataFrame) -> DataFrame:
    """Return each pathway's rows from its latest batch. Used as a ``merge`` function."""
    latest_batch_window = Window.partitionBy("pathway_id").orderBy(desc(BATCH_ID))
    return stored.withColumn("age", rank().over(latest_batch_window)).filter(
        col("age") == 1
    )


class IncrementalDistinctCounter:
    """Maintains running counts of distinct rows by ``group_cols``. Rows must have a ``month``.

    Each batch stores the rows that are new and their counts, so totals never rescan the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        group_cols: Sequence[str],
    ):
        counts_schema = StructType(
            [*(schema[name] for name in group_cols), StructField("count", BIGINT)]
        )
        self._group = group_cols
        self._seen = BatchPartitionedTable(spark, f"{folder}/seen", schema, ("month",))
        self._increments = BatchPartitionedTable(
            spark, f"{folder}/increments", counts_schema
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Count the distinct rows of ``df`` that have not been counted before."""
        new_df = self._seen.append_unseen(df, batch_id, ["month"])
        self._increments.write(new_df.groupBy(*self._group).count(), batch_id)

    def totals(self) -> DataFrame:
        """Return each group's ``count`` summed over all batches."""
        return (
            self._increments.read()
            .groupBy(*self._group)
            .agg(F.sum("count").alias("count"))
        )
