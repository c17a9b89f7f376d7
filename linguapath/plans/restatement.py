"""Two incremental refresh strategies for monthly tables, applied to referrals by language."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from linguapath.columns import PERIOD_START, RECEIVED_ON
from linguapath.folders import create_marker, exists, table_path
from linguapath.functions.dates import in_period, month_start
from linguapath.operators.filters import (
    filter_latest_submissions,
    filter_usable_pathways,
)
from linguapath.operators.joins import join_submission
from linguapath.operators.periods import get_reporting_window
from linguapath.operators.populations import restrict_sources_to_versions, with_language
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.versions import get_first_versions
from linguapath.sinks.tables import (
    append_report,
    delete_latest_month,
    materialize_table,
    read_table,
    refresh_months,
)
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DATE, STRING, schema_of

REFERRAL_COUNTS_SCHEMA = schema_of(month=DATE, language_code=STRING, referred=BIGINT)


def get_referrals_in_versions(src: Sources, submissions: DataFrame) -> DataFrame:
    """Return usable referrals received in these versions' periods, with ``language_code``."""
    src = restrict_sources_to_versions(src, submissions)
    usable_df = filter_usable_pathways(join_submission(src.referrals, submissions))
    return with_language(
        drop_null_rows(usable_df, "pathway_id").filter(in_period(RECEIVED_ON)), src
    )


def count_referrals(src: Sources, submissions: DataFrame) -> DataFrame:
    """Count ``referred`` pathways by month and preferred language in the given versions."""
    by_language = get_referrals_in_versions(src, submissions).groupBy(
        "month", "language_code"
    )
    return by_language.agg(count_distinct("pathway_id").alias("referred"))


def _count_current_referrals(src: Sources, months: Sequence[date]) -> DataFrame:
    current_df = filter_latest_submissions(src.submissions)
    return count_referrals(
        src, current_df.filter(month_start(PERIOD_START).isin(*months))
    )


def restate_past_window(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    offset: int = -3,
    lookback: int | None = 2,
) -> DataFrame:
    """Restate earlier months after resubmissions, leaving all other months unchanged.

    A new table is initialised with every month as first submitted (edition ``first``). The months
    in the window are then overwritten with the current figures (edition ``restated``).
    """
    src = Sources(spark, source)
    path = table_path(spark, target, "referral_editions")
    marker_path = f"{path}/_first_edition_stored"
    if not exists(spark, marker_path):
        initial_df = count_referrals(src, get_first_versions(src.submissions))
        materialize_table(
            initial_df.withColumn("edition", lit("first")), path, ["month"]
        )
        create_marker(spark, marker_path)
    months = get_reporting_window(src.submissions, offset, lookback).months
    restated_df = _count_current_referrals(src, months).withColumn(
        "edition", lit("restated")
    )
    refresh_months(restated_df, path, months)
    return read_table(spark, path, restated_df.schema)


def delete_latest_month_and_append(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    offsets: Sequence[int] = (-3, -2, -2, 0),
) -> DataFrame:
    """For each offset, delete the latest month and append two months. Return each row's copy count.

    This is correct only if exactly one month has arrived since the previous run. The default
    offsets include a rerun, which duplicates a month, and a skipped run, which loses one. The
    published reports use ``refresh_months``, which has neither problem.
    """
    src = Sources(spark, source)
    path = table_path(spark, target, "referrals_by_language")
    for offset in offsets:
        months = get_reporting_window(src.submissions, offset).months
        delete_latest_month(spark, path, REFERRAL_COUNTS_SCHEMA)
        append_report(_count_current_referrals(src, months), path)
    stored_df = read_table(spark, path, REFERRAL_COUNTS_SCHEMA)
    return stored_df.groupBy(*stored_df.columns).agg(count("*").alias("copies"))
