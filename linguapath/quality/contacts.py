"""Checks for duplicate contacts, late-arriving contacts and skewed contact keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from linguapath.columns import CONTACT_DATE, CONTACT_ID, PERIOD_START
from linguapath.functions.dates import month_number
from linguapath.operators.filters import filter_latest_submissions
from linguapath.operators.joins import join_submission
from linguapath.operators.populations import get_current_contacts
from linguapath.operators.ranking import group_total, running_total, share_of_group
from linguapath.operators.rows import drop_null_rows, union_all
from linguapath.sources.reader import Sources


def repeated_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Find and classify duplicate contact IDs in the current data.

    The reports handle duplicates differently: some deduplicate them and one counts every copy.
    ``variants`` compares the raw rows, before cleaning.
    """
    src = Sources(spark, source)
    raw_df = drop_null_rows(src.as_sent("care_contacts"), CONTACT_ID)

    def has_multiple_values(col_name: str) -> Column:
        return F.min(col_name) != F.max(col_name)

    duplicate_kind = (
        when(has_multiple_values("pathway_id"), "several_pathways")
        .when(has_multiple_values(PERIOD_START), "several_periods")
        .when(has_multiple_values("audit_id"), "several_submissions")
        .when(count("*") > 1, "conflicting")
        .otherwise("exact")
    )
    return (
        join_submission(raw_df, filter_latest_submissions(src.submissions))
        .groupBy(*raw_df.columns, PERIOD_START)
        .count()
        .groupBy(CONTACT_ID)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
            duplicate_kind.alias("kind"),
        )
        .filter(col("copies") > 1)
    )


def late_contact_lag(spark: SparkSession, source: str) -> DataFrame:
    """Return each provider's distribution of calendar months from contact to first submission.

    Late-arriving contacts fail the reports' filter that a contact is dated within its period.
    """
    contacts = drop_null_rows(
        get_current_contacts(Sources(spark, source)), CONTACT_ID, CONTACT_DATE
    )
    cumulative_contacts = running_total("contacts", ["provider_id"], ["lag_months"])
    return (
        contacts.groupBy("provider_id", CONTACT_ID, CONTACT_DATE)
        .agg(
            (month_number(F.min(PERIOD_START)) - month_number(CONTACT_DATE)).alias(
                "lag_months"
            )
        )
        .groupBy("provider_id", "lag_months")
        .agg(count("*").alias("contacts"))
        .withColumns(
            {
                "share": share_of_group("contacts", "provider_id"),
                "cumulative_share": cumulative_contacts
                / group_total("contacts", "provider_id"),
            }
        )
    )


def heavy_contact_keys(
    spark: SparkSession, source: str, one_in: int = 500
) -> DataFrame:
    """Find pathways and patient records that account for at least ``1 / one_in`` of contact rows.

    Such catch-all keys distort contact-weighted figures. Every key is counted, so
    ``estimated_rows`` is exact. Map-side partial aggregation keeps hot keys from causing skew.
    """
    contacts = Sources(spark, source).contacts
    total_rows = contacts.count()

    def find_hot_keys(key_col: str) -> DataFrame:
        counts_df = drop_null_rows(contacts, key_col).groupBy(key_col).count()
        return counts_df.filter(col("count") * one_in >= total_rows).select(
            lit(key_col).alias("key_column"),
            col(key_col).cast("string").alias("key_value"),
            col("count").alias("estimated_rows"),
        )

    return union_all(map(find_hot_keys, ("pathway_id", "record_number")))
