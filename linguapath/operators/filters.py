"""Inclusion filters shared by the reports. All expect cleaned input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linguapath.columns import PREFERRED_CODE, TREATMENT_CODE, USABLE
from linguapath.functions.conditions import (
    attended,
    completed_course,
    includes_treatment,
)
from linguapath.operators.rows import drop_null_rows


def filter_latest_submissions(submissions: DataFrame) -> DataFrame:
    """Keep submissions flagged as latest. The flag is set upstream and is not validated here."""
    return submissions.filter(col("is_latest"))


def filter_usable_pathways(referrals: DataFrame) -> DataFrame:
    """Keep referral rows flagged as usable for reporting."""
    return referrals.filter(col(USABLE))


def filter_completed_in_period(referrals: DataFrame) -> DataFrame:
    """Keep completed courses that were discharged within the row's reporting period."""
    return referrals.filter(completed_course())


def filter_attended_treatments(contacts: DataFrame) -> DataFrame:
    """Keep attended appointments that included treatment."""
    return contacts.filter(attended() & includes_treatment())


def filter_language_mismatches(contacts: DataFrame) -> DataFrame:
    """Keep contacts whose treatment and preferred language codes are both non-null and differ."""
    return contacts.filter(col(PREFERRED_CODE) != col(TREATMENT_CODE))


def filter_known_languages(df: DataFrame, *lookup_cols: str) -> DataFrame:
    """Keep rows where all of the given language lookup columns are non-null."""
    return drop_null_rows(df, *lookup_cols)


def filter_reportable_codes(
    df: DataFrame, column: str, allowed_codes: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``column`` is one of the codes allowed for publication."""
    return df.filter(col(column).isin(*allowed_codes))
