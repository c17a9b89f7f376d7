"""Maintenance of the summaries that a target persists between monthly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit, zeroifnull

from linguapath.columns import PERIOD_START
from linguapath.folders import resolve_output_folder
from linguapath.functions.dates import month_start
from linguapath.operators.filters import filter_latest_submissions
from linguapath.operators.skew import join_dimension
from linguapath.sources.reader import Sources
from linguapath.summaries.inputs import SummaryInputs
from linguapath.summaries.store import (
    SUMMARISED_SOURCES,
    SummaryStore,
    get_summaries_folder,
)


def compact_summaries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update a target's summaries, compact them by month and return monthly counts.

    Run this after a backfill and periodically thereafter. For each month it counts the current
    ``versions``, their usable ``referral_rows``, those rows still ``without_patient``, and the
    attended ``treatment_rows`` of their pathways.
    """
    src = Sources(spark, source)
    if views := [name for name in SUMMARISED_SOURCES if not src.shows_files(name)]:
        raise ValueError(f"no summaries are kept of a view, such as {', '.join(views)}")
    current_df = filter_latest_submissions(src.submissions)
    store = SummaryStore(
        spark, get_summaries_folder(spark, resolve_output_folder(spark, target))
    )
    store.update(src, current_df)
    store.compact(current_df)

    inputs = SummaryInputs(src, None, store)
    referral_counts = inputs.usable.groupBy("audit_id").agg(
        count("*").alias("referral_rows"),
        count_if(isnull("has_patient")).alias("without_patient"),
    )
    treatment_counts = inputs.contact_context().groupBy("audit_id").count()
    counts_df = (
        current_df.select("audit_id", lit(1).alias("versions"))
        .unionByName(referral_counts, allowMissingColumns=True)
        .unionByName(
            treatment_counts.toDF("audit_id", "treatment_rows"),
            allowMissingColumns=True,
        )
    )
    months_df = current_df.select("audit_id", month_start(PERIOD_START).alias("month"))
    totals = (zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns[1:])
    return (
        join_dimension(counts_df, months_df, ["audit_id"]).groupBy("month").agg(*totals)
    )
