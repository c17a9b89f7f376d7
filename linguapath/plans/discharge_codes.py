"""Discharge reasons for courses, by whether most treatment was in the preferred language."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    lit,
    when,
)

from linguapath import codes
from linguapath.columns import CONTACT_DATE, CONTACT_ID, DISCHARGED_ON
from linguapath.functions.classifiers import (
    decode_end_code,
    end_code_group,
    language_match_label,
)
from linguapath.functions.dates import in_period
from linguapath.operators.filters import (
    filter_completed_in_period,
    filter_latest_submissions,
    filter_reportable_codes,
    filter_usable_pathways,
)
from linguapath.operators.joins import join_submission, lookup_language_pair
from linguapath.operators.populations import with_cohort
from linguapath.operators.ranking import share_of_group
from linguapath.operators.rows import distinct_rows, drop_null_rows
from linguapath.plans.inputs import ReportInputs
from linguapath.plans.report import Report
from linguapath.sources.cleaning import normalize_codes
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DATE, STRING, schema_of

# Maps each language match label to its contact count column. Ties go to the earlier label.
VOTE_COLUMNS = {
    None: "unnamed_contacts",
    codes.NOT_IN_PREFERRED_LANGUAGE: "other_contacts",
    codes.IN_PREFERRED_LANGUAGE: "preferred_contacts",
}


def count_contacts_by_language_match(
    contacts: DataFrame, languages: DataFrame, *by: str
) -> DataFrame:
    """Count each pathway's contacts in the preferred language, another one, and an unnamed one.

    A contact is included if both its codes are in the language lookup, once per pair of names.
    Contacts with a null ID have zero weight, so a label's count is 0 if it has only such contacts
    and null if it has no contacts at all.
    """
    with_languages = lookup_language_pair(contacts, languages, "inner")
    distinct_contacts = distinct_rows(
        with_languages,
        *by,
        "pathway_id",
        CONTACT_ID,
        CONTACT_DATE,
        "preferred_lang",
        "treatment_lang",
    )
    match_label = language_match_label("preferred_lang", "treatment_lang")
    weight = isnotnull(CONTACT_ID).cast("int")
    return distinct_contacts.groupBy(*by, "pathway_id").agg(
        *(
            F.sum(when(match_label.eqNullSafe(label), weight)).alias(column)
            for label, column in VOTE_COLUMNS.items()
        )
    )


def add_majority_language(contact_counts: DataFrame) -> DataFrame:
    """Add ``majority``, the label with the highest non-null contact count for the pathway."""
    max_count = greatest(*VOTE_COLUMNS.values())
    majority: Column = lit(None)
    for label, column in reversed(VOTE_COLUMNS.items()):
        majority = when(col(column) == max_count, lit(label)).otherwise(majority)
    return contact_counts.withColumn("majority", majority)


def compute_pathway_majorities(
    inputs: ReportInputs, pathways: DataFrame | None = None
) -> DataFrame:
    """Compute contact counts and ``majority`` for at least ``pathways``, or for all by default."""

    def count_contacts(contacts: DataFrame) -> DataFrame:
        return count_contacts_by_language_match(
            contacts, inputs.src.languages, *inputs.by
        )

    return add_majority_language(inputs.contact_context(pathways, count_contacts))


def get_reported_discharges(inputs: ReportInputs) -> DataFrame:
    """Return the window's completed courses, one row per month, pathway and reportable end code."""
    completed = filter_completed_in_period(inputs.usable)
    reportable = filter_reportable_codes(
        completed, "end_code", codes.REPORTED_END_CODES
    )
    with_pathway_id = drop_null_rows(reportable, "pathway_id")
    return distinct_rows(with_pathway_id, *inputs.by, "month", "pathway_id", "end_code")


def join_majority(discharges: DataFrame, inputs: ReportInputs) -> DataFrame:
    """Join each pathway's ``majority``, dropping pathways with no eligible contacts.

    The counts need the full history, so they are computed only for the pathways in ``discharges``.
    """
    join_keys = [*inputs.by, "pathway_id"]
    return discharges.join(
        compute_pathway_majorities(inputs, discharges).select(*join_keys, "majority"),
        join_keys,
    )


def count_pathways_by_end_code(discharges: DataFrame, *by: str) -> DataFrame:
    """Count pathways by month, majority and end code. Codes that share a label are not merged."""
    return (
        discharges.groupBy(*by, "month", col("majority").alias("variable"), "end_code")
        .agg(count("*").alias("number_finishing_a_course_of_treatment"))
        .withColumn("definition", decode_end_code("end_code"))
    )


def discharge_codes(inputs: ReportInputs) -> DataFrame:
    """Count the window's completed courses by discharge reason and majority language."""
    return count_pathways_by_end_code(
        join_majority(get_reported_discharges(inputs), inputs), *inputs.by
    )


DISCHARGE_CODES = Report(
    name="discharge_codes",
    schema=schema_of(
        month=DATE,
        level=STRING,
        variable=STRING,
        end_code=STRING,
        definition=STRING,
        number_finishing_a_course_of_treatment=BIGINT,
    ),
    labels=("variable", "end_code"),
    plan=discharge_codes,
)


def report_discharge_codes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    offset: int = 0,
    lookback: int | None = 1,
) -> DataFrame:
    """Publish completed course counts by discharge reason and majority language.

    Languages are compared by name, so two codes with the same name count as one language.
    """
    return DISCHARGE_CODES.publish(spark, source, target, offset, lookback)


def pathway_majority_language(spark: SparkSession, source: str) -> DataFrame:
    """Classify every pathway by whether most of its treatment was in the preferred language."""
    majorities = compute_pathway_majorities(ReportInputs(Sources(spark, source)))
    return majorities.fillna(0).select(
        "pathway_id",
        "preferred_contacts",
        "other_contacts",
        "unnamed_contacts",
        "majority",
    )


def discharge_reason_mix(spark: SparkSession, source: str) -> DataFrame:
    """Compute the distribution of discharge reasons by month and language cohort.

    Unlike the published report, this includes people who never completed treatment and every
    submitted end code. A null code is replaced with an empty string.
    """
    src = Sources(spark, source)
    referrals = filter_usable_pathways(
        normalize_codes(src.as_sent("referrals"), all_lower=True)
    )
    current_referrals = join_submission(
        referrals, filter_latest_submissions(src.submissions)
    )
    discharged = drop_null_rows(current_referrals, "pathway_id").filter(
        in_period(DISCHARGED_ON)
    )
    end_code = coalesce("end_code", lit("")).alias("end_code")
    return (
        with_cohort(discharged, src)
        .groupBy("month", "cohort", end_code)
        .agg(count_distinct("pathway_id").alias("pathways"))
        .select(
            "month",
            "cohort",
            "end_code",
            end_code_group("end_code").alias("reason_group"),
            decode_end_code("end_code").alias("definition"),
            "pathways",
            share_of_group("pathways", "month", "cohort").alias("share"),
        )
    )
