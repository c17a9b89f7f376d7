"""Reductions that compute each submission version's contribution to its pathways' histories.

Each transformation works within one version, keeps codes rather than names, and does not depend on
which other versions are current. Its output can therefore be stored once and reused by later runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from linguapath import codes
from linguapath.columns import (
    CONTACT_DATE,
    CONTACT_ID,
    INTERPRETER_CODE,
    PERIOD_END,
    PERIOD_START,
    PREFERRED_CODE,
    RECEIVED_ON,
    REFERRAL_KEY,
    TREATMENT_CODE,
)
from linguapath.functions.conditions import (
    attended,
    completed_course,
    holds,
    includes_treatment,
)
from linguapath.operators.joins import join_contacts
from linguapath.operators.pruning import apply_bloom_filter
from linguapath.operators.ranking import top_n_per_group
from linguapath.operators.rows import distinct_rows, drop_null_rows, union_all
from linguapath.operators.skew import join_salted

OPENING_REFERRAL_COLUMNS = (*REFERRAL_KEY, RECEIVED_ON, PERIOD_START, PERIOD_END)
VOTING_CONTACT_COLUMNS = (*REFERRAL_KEY, CONTACT_ID, CONTACT_DATE, TREATMENT_CODE)


def flag_treatment_contacts(contacts: DataFrame) -> DataFrame:
    """Select the contact columns the reports need; flag attended treatments as ``is_treatment``."""
    is_treatment = (attended() & includes_treatment()).alias("is_treatment")
    period_cols = (PERIOD_START, PERIOD_END)
    return contacts.select(
        *VOTING_CONTACT_COLUMNS, *period_cols, INTERPRETER_CODE, is_treatment
    )


def prefilter_report_contacts(
    flagged_contacts: DataFrame,
    referrals: DataFrame,
    treatments: DataFrame,
    probe: DataFrame,
) -> DataFrame:
    """Keep the small subset of contacts that the interpreter or outcomes report can count.

    These are treatments whose language differs from at least one of the pathway's preferred codes,
    and all contacts of a course completed by a patient with a non-English preferred language.

    A Bloom filter drops most other rows before the shuffle: all rows of a pathway that has no
    language other than English in that version, and the non-treatment rows of a pathway with no
    such course. ``treatments`` holds the treatment rows of ``flagged_contacts``, read from
    whichever source is cheapest.
    """
    preferred_code = col(PREFERRED_CODE)
    treatment_code = col(TREATMENT_CODE)
    has_outcome = completed_course() & (preferred_code != codes.ENGLISH)

    def select_keys(df: DataFrame, is_treatment: bool) -> DataFrame:
        return df.select(*REFERRAL_KEY, lit(is_treatment).alias("is_treatment"))

    candidate_keys = union_all(
        [
            select_keys(referrals.filter(preferred_code != codes.ENGLISH), True),
            select_keys(treatments.filter(treatment_code != codes.ENGLISH), True),
            select_keys(referrals.filter(has_outcome), False),
        ]
    )
    key = struct(*REFERRAL_KEY, holds("is_treatment"))
    flagged_contacts = apply_bloom_filter(flagged_contacts, candidate_keys, key)
    referrals = apply_bloom_filter(
        referrals.withColumn("is_treatment", lit(True)), candidate_keys, key
    )
    pathways = referrals.groupBy(*REFERRAL_KEY).agg(
        F.min(preferred_code).alias("least"),
        F.max(preferred_code).alias("greatest"),
        bool_or(has_outcome).alias("has_outcome"),
    )
    is_mismatch = (treatment_code != col("least")) | (treatment_code != col("greatest"))
    return (
        join_salted(flagged_contacts, pathways, REFERRAL_KEY, probe=probe)
        .filter(col("has_outcome") | (col("is_treatment") & is_mismatch))
        .select(*flagged_contacts.columns)
    )


def opening_candidates(referrals: DataFrame, treatments: DataFrame) -> DataFrame:
    """Join a pathway's two earliest treatments per version to its referrals with a preferred code.

    No other treatment can be among the pathway's first two overall. Each referral row therefore
    matches at most two treatments, regardless of pathway size.
    """
    referrals_with_code = drop_null_rows(referrals, PREFERRED_CODE)
    contacts = distinct_rows(treatments, *REFERRAL_KEY, CONTACT_DATE, CONTACT_ID)
    earliest_contacts = top_n_per_group(
        contacts, REFERRAL_KEY, [CONTACT_DATE, CONTACT_ID], 2, "place"
    )
    distinct_referrals = distinct_rows(
        referrals_with_code, *OPENING_REFERRAL_COLUMNS, PREFERRED_CODE
    )
    return join_contacts(distinct_referrals, earliest_contacts.drop("place"), "inner")
