"""Base populations that most jobs use as input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, max_by, when

from linguapath import codes
from linguapath.columns import (
    CONTACT_ID,
    DISCHARGED_ON,
    FIRST_THERAPY_ON,
    PERIOD_END,
    PERIOD_START,
    PREFERRED_CODE,
    RECEIVED_ON,
    SUBMISSION_KEY,
)
from linguapath.functions.classifiers import cohort_name, language_cohort
from linguapath.functions.conditions import attended, needed_interpreter
from linguapath.functions.dates import in_period, wait_days
from linguapath.operators.filters import (
    filter_attended_treatments,
    filter_completed_in_period,
    filter_latest_submissions,
    filter_usable_pathways,
)
from linguapath.operators.joins import (
    join_patient,
    join_submission,
    filter_listed_languages,
)
from linguapath.operators.pruning import apply_bloom_filter, key_in_table, prune_by_keys
from linguapath.operators.rows import distinct_rows, drop_null_rows
from linguapath.operators.skew import join_dimension, join_salted
from linguapath.sources.reader import Sources


def restrict_sources_to_versions(src: Sources, submissions: DataFrame) -> Sources:
    """Restrict the sources to a few submissions, their referrals and those referrals' patients.

    On large tables this lets the scans skip the files of all other loads.
    """
    referrals = src.as_sent("referrals").filter(key_in_table(submissions, "audit_id"))
    matched_referrals = join_dimension(
        referrals, submissions, SUBMISSION_KEY, "left_semi"
    )
    patients = prune_by_keys(
        src.as_sent("patients"), matched_referrals, "record_number"
    )
    return src.replace(submissions=submissions, referrals=referrals, patients=patients)


def join_selected_versions(facts: DataFrame, submissions: DataFrame) -> DataFrame:
    """Apply ``join_submission`` for a few versions, skipping the files of other loads."""
    return join_submission(
        facts.filter(key_in_table(submissions, "audit_id")), submissions
    )


def get_current_referrals(src: Sources) -> DataFrame:
    """Return referral rows from current submissions, with their period, month and provider."""
    return join_submission(src.referrals, filter_latest_submissions(src.submissions))


def get_usable_referrals(src: Sources) -> DataFrame:
    """Return current referral rows that are valid for reporting."""
    return filter_usable_pathways(get_current_referrals(src))


def get_pathway_rows(src: Sources) -> DataFrame:
    """Return usable current referral rows with a non-null ``pathway_id``."""
    return drop_null_rows(get_usable_referrals(src), "pathway_id")


def get_new_referrals(src: Sources) -> DataFrame:
    """Return pathway rows for the period in which the referral was received."""
    return get_pathway_rows(src).filter(in_period(RECEIVED_ON))


def get_completed_courses(src: Sources) -> DataFrame:
    """Return pathway rows for the period in which a completed course was discharged."""
    return filter_completed_in_period(get_pathway_rows(src))


def get_first_treatments(src: Sources) -> DataFrame:
    """Return pathway rows for the period treatment began, with a non-negative ``wait`` in days."""
    started = get_pathway_rows(src).filter(in_period(FIRST_THERAPY_ON))
    waits = started.withColumn("wait", wait_days(RECEIVED_ON, FIRST_THERAPY_ON))
    return waits.filter(col("wait") >= 0)


def get_current_contacts(src: Sources) -> DataFrame:
    """Return contact rows from current submissions, with their period, month and provider."""
    return join_submission(src.contacts, filter_latest_submissions(src.submissions))


def get_treatment_contacts(src: Sources) -> DataFrame:
    """Return current contacts that were attended and included treatment."""
    return filter_attended_treatments(get_current_contacts(src))


def get_interpreter_contacts(src: Sources) -> DataFrame:
    """Return current contacts that were attended and needed an interpreter."""
    return get_current_contacts(src).filter(attended() & needed_interpreter())


def get_referral_contacts(src: Sources) -> DataFrame:
    """Return contacts that can match a current referral row, with that row's period.

    The join key is ``audit_id`` alone, so the contact's ``unique_submission_id`` is not checked.
    """
    periods = filter_latest_submissions(src.submissions).select(
        "audit_id", PERIOD_START, PERIOD_END
    )
    return join_dimension(
        drop_null_rows(src.contacts, "pathway_id"), periods, ["audit_id"]
    )


def filter_by_pathways(
    rows: DataFrame, src: Sources, pathways: DataFrame | None
) -> DataFrame:
    """Keep referral or contact ``rows`` whose pathway is in ``pathways``, or all for ``None``."""
    if pathways is None:
        return rows
    pathway_ids = distinct_rows(pathways, "pathway_id")
    probe = _get_source_table(rows, src)
    candidates = apply_bloom_filter(rows, pathways, col("pathway_id"))
    return join_salted(candidates, pathway_ids, ["pathway_id"], "left_semi", probe)


def with_patient(
    rows: DataFrame, src: Sources, how: str = "inner", few: bool = False
) -> DataFrame:
    """Add the patient's preferred language code and ``person_id`` to referral or contact rows.

    Set ``few`` when the rows reference few patients, to prune the rest before the shuffle.
    """
    patients = (
        prune_by_keys(src.patients, rows, "record_number") if few else src.patients
    )
    return join_patient(rows, patients, how, _get_source_table(rows, src))


def with_language(rows: DataFrame, src: Sources) -> DataFrame:
    """Add the patient's preferred ``language_code``, listed or not; drop rows without one."""
    rows_with_code = drop_null_rows(with_patient(rows, src), PREFERRED_CODE)
    return rows_with_code.withColumnRenamed(PREFERRED_CODE, "language_code")


def with_listed_language(rows: DataFrame, src: Sources) -> DataFrame:
    """Add the patient's preferred ``language_code``; drop rows where it is null or unlisted."""
    return filter_listed_languages(with_language(rows, src), src.languages)


def with_cohort(rows: DataFrame, src: Sources) -> DataFrame:
    """Add the patient's language ``cohort``; drop rows without one."""
    return with_language(rows, src).withColumn(
        "cohort", language_cohort("language_code")
    )


def _get_source_table(rows: DataFrame, src: Sources) -> DataFrame:
    """Return the source table of ``rows``, where finding hot keys only needs a one-column scan."""
    return src.as_sent("care_contacts" if CONTACT_ID in rows.columns else "referrals")


def summarize_pathways(src: Sources, *extra_aggs: Column) -> DataFrame:
    """Aggregate the full history to one row per pathway, including any ``extra_aggs``.

    ``cohort`` comes from the latest patient record with a preferred language code, and pathways
    without one are dropped. ``last_day`` is the discharge date, falling back to the end of the
    last period in which the pathway was submitted.
    """
    rows = with_patient(get_pathway_rows(src), src, "left")
    record_with_code = when(isnotnull(PREFERRED_CODE), col("record_number"))
    prefers_english = max_by(col(PREFERRED_CODE) == codes.ENGLISH, record_with_code)
    summaries = rows.groupBy("pathway_id").agg(
        cohort_name(prefers_english).alias("cohort"),
        F.min(RECEIVED_ON).alias("received_on"),
        F.min(FIRST_THERAPY_ON).alias("first_treated_on"),
        F.max(DISCHARGED_ON).alias("discharged_on"),
        coalesce(F.max(DISCHARGED_ON), F.max(PERIOD_END)).alias("last_day"),
        *extra_aggs,
    )
    return drop_null_rows(summaries, "cohort")
