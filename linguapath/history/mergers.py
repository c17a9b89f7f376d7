"""Restate historical activity under current providers after mergers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count_distinct, expr

from linguapath.columns import RECEIVED_ON
from linguapath.folders import table_path
from linguapath.functions.dates import in_period
from linguapath.operators.graphs import resolve_chain_roots
from linguapath.operators.populations import get_pathway_rows, with_cohort
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.skew import join_dimension
from linguapath.sinks.tables import materialize_table, staging
from linguapath.sources.reader import Sources


def write_successors(providers: DataFrame, path: str) -> DataFrame:
    """Write the final ``successor_id`` of each merged provider whose merger chain has no cycle."""
    mergers = drop_null_rows(providers, "merged_into").select(
        "provider_id", "merged_into"
    )
    with staging(providers.sparkSession) as stage:
        successors = resolve_chain_roots(mergers.toDF("node", "target"), stage)
        return materialize_table(successors.toDF("provider_id", "successor_id"), path)


def successor_provider_activity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Restate all activity under successor providers, so that time series stay comparable.

    A provider that never merged, or whose merger chain has a cycle, keeps its own activity. The
    applied mapping is written to the ``provider_successors`` table.
    """
    src = Sources(spark, source)
    successors = write_successors(
        src.providers, table_path(spark, target, "provider_successors")
    )
    pathways = with_cohort(get_pathway_rows(src), src).withColumn(
        "is_new", in_period(RECEIVED_ON)
    )
    return (
        join_dimension(pathways, successors, ["provider_id"], "left")
        .groupBy(
            coalesce("successor_id", "provider_id").alias("successor_id"),
            "month",
            "cohort",
        )
        .agg(
            count_distinct("provider_id").alias("senders"),
            count_distinct("pathway_id").alias("active"),
            expr("count(DISTINCT pathway_id) FILTER (WHERE is_new)").alias("referred"),
        )
    )
