"""Normalize code and flag columns for comparison.

Case and trailing spaces are not significant in codes or flags. Leading spaces, leading zeros and
other whitespace are significant, so they are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, rtrim

from linguapath.columns import (
    ATTENDANCE_CODE,
    INTERPRETER_CODE,
    PREFERRED_CODE,
    REFERRAL_FLAGS,
    TREATMENT_CODE,
)

LANGUAGE_COLUMNS = ("language_code", PREFERRED_CODE, TREATMENT_CODE)
CODE_COLUMNS = ("end_code", ATTENDANCE_CODE, "app_type", INTERPRETER_CODE)
FLAG_COLUMNS = (*REFERRAL_FLAGS, "is_latest")
CLEANED_COLUMNS = LANGUAGE_COLUMNS + CODE_COLUMNS + FLAG_COLUMNS


def clean_column(name: str) -> Column:
    """Return the normalized form of the source column ``name``, preserving nulls."""
    return expr(_build_cleaning_expr(name))


def normalize_flag_text(name: str) -> Column:
    """Return a referral flag's raw text, lowercased and with trailing spaces trimmed."""
    return lower(rtrim(col(name).cast("string")))


def normalize_codes(df: DataFrame, all_lower: bool = False) -> DataFrame:
    """Normalize every code and flag column in ``df``. This operation is idempotent.

    Language codes are lowercased; other codes are uppercased unless ``all_lower`` is set. This
    matters for jobs that distinguish unrecognized codes, because uppercasing maps both the German
    sharp s (U+00DF) and "ss" to "SS".
    """
    exprs = (
        f"{_build_cleaning_expr(name, all_lower)} AS `{name}`" for name in df.columns
    )
    return df.selectExpr(*exprs)


def _build_cleaning_expr(name: str, all_lower: bool = False) -> str:
    if name in LANGUAGE_COLUMNS or (all_lower and name in CODE_COLUMNS):
        return f"lower(rtrim({name}))"
    if name in CODE_COLUMNS:
        return f"upper(rtrim({name}))"
    if name in REFERRAL_FLAGS:
        return f"lower(rtrim(CAST({name} AS STRING))) = 'true'"
    if name == "is_latest":
        return "CAST(is_latest AS INT) = 1"
    return f"`{name}`"
