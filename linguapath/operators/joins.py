"""Joins between the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from linguapath import codes
from linguapath.columns import (
    PERIOD_START,
    PREFERRED_CODE,
    REFERRAL_KEY,
    SUBMISSION_KEY,
    TREATMENT_CODE,
)
from linguapath.functions.dates import month_start
from linguapath.operators.rows import distinct_rows
from linguapath.operators.skew import join_dimension, join_unique_lookup


def join_submission(
    rows: DataFrame, submissions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to its submission and add the reporting ``month`` of the period start."""
    submissions_with_month = submissions.withColumn("month", month_start(PERIOD_START))
    return join_dimension(rows, submissions_with_month, SUBMISSION_KEY, how)


def join_patient(
    rows: DataFrame,
    patients: DataFrame,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its patient record, handling skew on ``record_number``."""
    return join_unique_lookup(rows, patients, "record_number", how, probe)


def join_contacts(
    referrals: DataFrame, contacts: DataFrame, how: str = "left", *extra_keys: str
) -> DataFrame:
    """Join referral rows to the contacts of the same pathway and submission version.

    The join is many-to-many, so raw inputs would cause a row explosion for a catch-all pathway.
    Reduce each side first to a bounded number of rows per join key, including ``extra_keys``.
    """
    return referrals.join(contacts, [*REFERRAL_KEY, *extra_keys], how)


def lookup_language(
    rows: DataFrame,
    languages: DataFrame,
    code_col: str,
    name_col: str,
    how: str = "left",
) -> DataFrame:
    """Add ``name_col``, with one row per name listed for ``code_col``, or null if there is none.

    With ``how="inner"`` unlisted codes are dropped, but a code listed without a name is kept.
    """
    names = languages.select(
        col("language_code").alias(code_col), col("language_name").alias(name_col)
    )
    return join_dimension(rows, names, [code_col], how)


def lookup_language_pair(
    contacts: DataFrame, languages: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``preferred_lang`` and ``treatment_lang``, with one row per pair of listed names."""
    with_preferred = lookup_language(
        contacts, languages, PREFERRED_CODE, "preferred_lang", how
    )
    return lookup_language(
        with_preferred, languages, TREATMENT_CODE, "treatment_lang", how
    )


def filter_listed_languages(rows: DataFrame, languages: DataFrame) -> DataFrame:
    """Keep rows whose ``language_code`` is in the language lookup, without duplicating any."""
    return join_dimension(rows, languages, ["language_code"], "left_semi")


def flag_listed_languages(
    rows: DataFrame, languages: DataFrame, code_col: str
) -> DataFrame:
    """Add ``is_listed``, true if ``code_col`` is in the language lookup. Preserves row count."""
    listed_codes = distinct_rows(languages, col("language_code").alias(code_col))
    flagged = join_dimension(
        rows, listed_codes.withColumn("is_listed", lit(True)), [code_col], "left"
    )
    return flagged.fillna(False, "is_listed")


def replace_unlisted_codes(
    rows: DataFrame,
    languages: DataFrame,
    code_col: str,
    by: str | None = codes.UNKNOWN_LANGUAGE,
) -> DataFrame:
    """Replace null or unlisted values in ``code_col`` with ``by``."""
    cleaned_code = when(col("is_listed"), col(code_col)).otherwise(by)
    return (
        flag_listed_languages(rows, languages, code_col)
        .withColumn(code_col, cleaned_code)
        .drop("is_listed")
    )


def join_region(rows: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the provider's ``region_name``, or ``Unknown`` if the provider or region is missing."""
    regions = providers.select("provider_id", "region_name")
    joined = join_dimension(rows, regions, ["provider_id"], "left")
    return joined.fillna(codes.UNKNOWN_REGION, "region_name")
