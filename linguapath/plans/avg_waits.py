"""Mean waits to first and second treatment, and the underlying pathway-level rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dense_rank, rank, row_number, when

from linguapath import codes
from linguapath.columns import (
    CONTACT_DATE,
    CONTACT_ID,
    PERIOD_END,
    PERIOD_START,
    PREFERRED_CODE,
    RECEIVED_ON,
)
from linguapath.functions.classifiers import language_cohort
from linguapath.functions.dates import in_period, month_start, wait_days
from linguapath.functions.rates import round_days, wait_gap
from linguapath.operators.joins import lookup_language
from linguapath.plans.inputs import ReportInputs
from linguapath.plans.report import Report
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import DATE, DOUBLE, STRING, schema_of

# Deduplication key and sort order for ranking a pathway's contacts. Nulls sort first.
CONTACT_ORDER = (
    CONTACT_DATE,
    PERIOD_START,
    CONTACT_ID,
    RECEIVED_ON,
    PERIOD_END,
    "preferred_lang",
)


def get_opening_contacts(inputs: ReportInputs) -> DataFrame:
    """Return each pathway's first two treatment contacts, with ``contact_number`` and ``wait``.

    Contacts are ranked over the full history within each cohort, so a pathway that changes cohort
    has a first contact in both. A contact that was submitted in two periods, or whose referral
    rows conflict, produces multiple rows and can rank both first and second.
    """
    return inputs.openings(
        lambda df: _get_first_two_contacts(df, inputs.src.languages, *inputs.by)
    )


def _get_first_two_contacts(
    candidates: DataFrame, languages: DataFrame, *by: str
) -> DataFrame:
    partition_cols = (*by, "pathway_id", "cohort")
    window_spec = Window.partitionBy(*partition_cols).orderBy(*CONTACT_ORDER)
    contact_number = dense_rank().over(window_spec).alias("contact_number")
    # Two current versions of a period produce duplicate rows with the same rank; keep the first.
    is_duplicate = (row_number().over(window_spec) > rank().over(window_spec)).alias(
        "is_repeat"
    )
    opening_contacts = (
        lookup_language(candidates, languages, PREFERRED_CODE, "preferred_lang")
        .withColumn("cohort", language_cohort(PREFERRED_CODE))
        .select(*partition_cols, contact_number, *CONTACT_ORDER, is_duplicate)
        .filter((col("contact_number") <= 2) & ~col("is_repeat"))
        .drop("is_repeat")
    )
    return opening_contacts.withColumn("wait", wait_days(RECEIVED_ON, CONTACT_DATE))


def first_contact_value(column: str) -> Column:
    """Return ``column`` for a pathway's first contact, and null for its other rows."""
    return when(col("contact_number") == 1, col(column))


def second_contact_value(column: str) -> Column:
    """Return ``column`` for a pathway's second contact, which may share the first one's date."""
    return when(col("contact_number") == 2, col(column))


def compute_mean_waits(opening_contacts: DataFrame, *by: str) -> DataFrame:
    """Compute the mean first and second wait in whole days, by month and cohort.

    A contact counts only in the period in which it took place. Null waits are ignored and negative
    waits are included in the mean.
    """
    return (
        opening_contacts.filter(in_period(CONTACT_DATE))
        .groupBy(*by, month_start(PERIOD_START).alias("month"), "cohort")
        .agg(
            count(first_contact_value("pathway_id")).alias("first_contacts"),
            round_days(avg(first_contact_value("wait"))).alias("first_wait"),
            round_days(avg(second_contact_value("wait"))).alias("second_wait"),
        )
    )


def align_wait_series(mean_waits: DataFrame, *by: str) -> DataFrame:
    """Pivot the cohort means to one row per month, keeping months with an English first contact."""

    def cohort_value(cohort: str, value: Column) -> Column:
        return F.max(when(col("cohort") == cohort, value))

    first_wait = col("first_wait")
    gap_to_second = wait_gap("second_wait", "first_wait")
    pivoted = mean_waits.groupBy(*by, "month").agg(
        cohort_value(codes.NOT_ENG, first_wait).alias("avg_wait_to_first_not_eng"),
        cohort_value(codes.NOT_ENG, gap_to_second).alias("avg_wait_to_second_not_eng"),
        cohort_value(codes.ENG, first_wait).alias("avg_wait_to_first_eng"),
        cohort_value(codes.ENG, gap_to_second).alias("avg_wait_to_second_eng"),
        cohort_value(codes.ENG, col("first_contacts")).alias("english_first_contacts"),
    )
    return pivoted.filter(col("english_first_contacts") > 0).drop(
        "english_first_contacts"
    )


def avg_waits(inputs: ReportInputs) -> DataFrame:
    """Compute the mean waits for contacts that took place in the reporting window.

    Ranking needs the full history, so for a short window only the pathways submitted in that
    window are ranked.
    """
    opening_contacts = inputs.within_window(get_opening_contacts(inputs))
    return align_wait_series(
        compute_mean_waits(opening_contacts, *inputs.by), *inputs.by
    )


AVG_WAITS = Report(
    name="avg_waits",
    schema=schema_of(
        month=DATE,
        level=STRING,
        avg_wait_to_first_not_eng=DOUBLE,
        avg_wait_to_second_not_eng=DOUBLE,
        avg_wait_to_first_eng=DOUBLE,
        avg_wait_to_second_eng=DOUBLE,
    ),
    labels=(),
    plan=avg_waits,
)


def report_avg_waits(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    offset: int = 0,
    lookback: int | None = 1,
) -> DataFrame:
    """Publish each cohort's mean days to first treatment, and the additional wait to the second.

    ``avg_wait_to_second_*`` is the rounded mean second wait minus the rounded mean first wait.
    See ``session_gaps`` for the actual time between sessions.
    """
    return AVG_WAITS.publish(spark, source, target, offset, lookback)


def first_and_second_waits(spark: SparkSession, source: str) -> DataFrame:
    """List each pathway's first two treatment contacts, which underlie the published means."""
    return get_pathway_waits(ReportInputs(Sources(spark, source)))


def get_pathway_waits(inputs: ReportInputs) -> DataFrame:
    """Pivot the output of ``get_opening_contacts`` to one row per pathway and cohort."""
    return (
        get_opening_contacts(inputs)
        .groupBy(*inputs.by, "pathway_id", "cohort")
        .agg(
            F.max(first_contact_value(CONTACT_ID)).alias("first_contact_id"),
            F.max(first_contact_value(CONTACT_DATE)).alias("first_date"),
            F.max(first_contact_value("wait")).alias("first_wait_days"),
            F.max(second_contact_value(CONTACT_ID)).alias("second_contact_id"),
            F.max(second_contact_value(CONTACT_DATE)).alias("second_date"),
            F.max(second_contact_value("wait")).alias("second_wait_days"),
        )
    )
