"""Build the per-version summary tables for all five reports, with patient data joined in.

- ``referrals``: usable referral rows, each with the preferred language code and ``has_patient``.
- ``contacts``: contacts eligible for the interpreter report or the outcomes report.
- ``openings``: each pathway's candidates for its first and second treatment.
- ``ballots``: attended treatments. ``votes`` flags those that match both IDs of the version and
  therefore count towards their pathway's majority language.

Languages are stored as codes, so changing the language lookup invalidates nothing. Rows without a
matching patient are kept with their record number, so a late-arriving patient record is detected.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from linguapath import columns
from linguapath.functions.conditions import holds
from linguapath.operators.filters import (
    filter_attended_treatments,
    filter_latest_submissions,
    filter_usable_pathways,
)
from linguapath.operators.joins import join_submission
from linguapath.operators.populations import get_referral_contacts, with_patient
from linguapath.operators.reductions import (
    OPENING_REFERRAL_COLUMNS,
    VOTING_CONTACT_COLUMNS,
    prefilter_report_contacts,
    flag_treatment_contacts,
    opening_candidates,
)
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.skew import join_dimension, apply_copartitioned
from linguapath.session import run_concurrently
from linguapath.sources.reader import Sources

# Writes a DataFrame under the given table name and returns it as read back from storage.
MaterializeFn = Callable[[str, DataFrame], DataFrame]

SUMMARY_TABLES = ("referrals", "contacts", "openings", "ballots")
REFERRAL_COLUMNS = (
    *OPENING_REFERRAL_COLUMNS,
    "month",
    columns.FIRST_THERAPY_ON,
    columns.DISCHARGED_ON,
    "end_code",
    columns.STATED_SESSIONS,
    *columns.REFERRAL_FLAGS,
)


def summarise(src: Sources, materialize: MaterializeFn, few: bool) -> None:
    """Build each summary table for the current versions of ``src`` and write it with ``materialize``.

    Set ``few`` when these versions reference only a small fraction of the patients.
    """
    src = src.replace(
        patients=src.as_sent("patients").withColumn("has_patient", lit(True))
    )
    current_df = filter_latest_submissions(src.submissions)
    patient_columns = ("record_number", columns.PREFERRED_CODE)

    def write_referrals() -> DataFrame:
        usable_df = filter_usable_pathways(
            join_submission(src.referrals, current_df, "left_semi")
        )
        # Join the periods after the patients, so the period columns are not shuffled with every row.
        enriched_df = join_submission(
            with_patient(usable_df, src, "left", few), current_df
        )
        return materialize(
            "referrals",
            enriched_df.select(*REFERRAL_COLUMNS, "has_patient", *patient_columns),
        )

    def write_ballots() -> DataFrame:
        ids_df = current_df.select(
            "audit_id", col("unique_submission_id").alias("own_id")
        )
        contacts_df = join_dimension(
            drop_null_rows(src.contacts, "pathway_id"), ids_df, ["audit_id"]
        )
        matches_submission = holds(col("unique_submission_id") == col("own_id"))
        attended_df = filter_attended_treatments(contacts_df).withColumn(
            "votes", matches_submission
        )
        enriched_df = with_patient(attended_df, src, "left", few)
        return materialize(
            "ballots",
            enriched_df.select(*VOTING_CONTACT_COLUMNS, "votes", *patient_columns),
        )

    def write_openings() -> None:
        input_dfs = [drop_null_rows(referrals_df, "pathway_id"), ballots_df]
        probe_dfs = [referrals_df, src.contacts]
        materialize(
            "openings",
            apply_copartitioned(
                opening_candidates, columns.REFERRAL_KEY, input_dfs, probe_dfs
            ),
        )

    def write_contacts() -> None:
        flagged_df = flag_treatment_contacts(get_referral_contacts(src))
        materialize(
            "contacts",
            prefilter_report_contacts(
                flagged_df, referrals_df, ballots_df, src.contacts
            ),
        )

    referrals_df, ballots_df = run_concurrently(
        src.spark, call, [write_referrals, write_ballots]
    )
    run_concurrently(src.spark, call, [write_openings, write_contacts])
