"""Drill-down queries for tracing published figures to their underlying aggregates and rows."""

from pyspark.sql import DataFrame, SparkSession

from linguapath.functions.classifiers import decode_end_code
from linguapath.operators.filters import filter_known_languages
from linguapath.operators.flags import OUTCOME_FLAGS
from linguapath.operators.rows import drop_null_rows
from linguapath.plans.avg_waits import compute_mean_waits, get_opening_contacts
from linguapath.plans.discharge_codes import join_majority, get_reported_discharges
from linguapath.plans.inputs import ReportInputs
from linguapath.plans.outcomes import weight_courses_by_contacts, compute_weighted_sums
from linguapath.plans.top_languages import (
    aggregate_activity_by_language,
    get_flagged_referrals,
    rank_languages,
)
from linguapath.sources.reader import Sources


def language_activity(spark: SparkSession, source: str) -> DataFrame:
    """Return the language report's counts and rank for every language, without the top-N cutoff."""
    flagged_referrals = get_flagged_referrals(ReportInputs(Sources(spark, source)))
    return rank_languages(
        aggregate_activity_by_language(
            filter_known_languages(flagged_referrals, "preferred_lang")
        )
    )


def mean_waits_by_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Return each cohort's mean days from referral to first and second treatment, by month.

    These are the means before the waits report subtracts one from the other. They include the
    months that the report drops for having no English first contact.
    """
    return compute_mean_waits(
        get_opening_contacts(ReportInputs(Sources(spark, source)))
    )


def reported_discharge_list(spark: SparkSession, source: str) -> DataFrame:
    """List the completed pathways that the discharge report counts, with reason and majority."""
    inputs = ReportInputs(Sources(spark, source))
    discharges = join_majority(get_reported_discharges(inputs), inputs)
    definition = decode_end_code("end_code").alias("definition")
    return discharges.select("month", "pathway_id", "majority", "end_code", definition)


def outcome_contributions(spark: SparkSession, source: str) -> DataFrame:
    """Return each pathway's contribution to the counts in the contact-weighted outcomes report.

    A large ``finished`` value indicates a single pathway that skews its category's published rates.
    """
    courses = weight_courses_by_contacts(ReportInputs(Sources(spark, source)))
    flag_columns = {flag: flag for flag in OUTCOME_FLAGS}
    return compute_weighted_sums(
        drop_null_rows(courses, "pathway_id"), "pathway_id", **flag_columns
    )
