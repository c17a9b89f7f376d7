"""Map cleaned codes to cohorts, categories and published labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at, when

from linguapath import codes
from linguapath.functions import ColumnOrName, as_column


def decode(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Look up the label for a code, returning null for unmapped codes."""
    lookup = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return try_element_at(lookup, as_column(code))


def decode_interpreter(code: ColumnOrName) -> Column:
    """Return the published label for an interpreter code."""
    return decode(code, codes.INTERPRETER_LABELS)


def decode_end_code(code: ColumnOrName) -> Column:
    """Return the published label for a discharge reason code."""
    return decode(code, codes.END_CODE_LABELS)


def end_code_group(code: ColumnOrName) -> Column:
    """Map a discharge reason code to the pathway stage reached."""
    groups = codes.END_CODE_GROUPS.items()
    return decode(
        code, {end_code: group for group, end_codes in groups for end_code in end_codes}
    )


def language_cohort(code: ColumnOrName) -> Column:
    """Map English to ``Eng`` and any other code, listed or not, to ``NotEng``. Null stays null."""
    return cohort_name(as_column(code) == codes.ENGLISH)


def cohort_name(prefers_english: Column) -> Column:
    """Map an English-preference flag to its cohort name. Null stays null."""
    return when(prefers_english, codes.ENG).when(~prefers_english, codes.NOT_ENG)


def language_match_label(
    preferred_name: ColumnOrName, treatment_name: ColumnOrName
) -> Column:
    """Label whether the preferred and treatment language names match. Null if either is null."""
    is_match = as_column(preferred_name) == as_column(treatment_name)
    return when(is_match, codes.IN_PREFERRED_LANGUAGE).when(
        ~is_match, codes.NOT_IN_PREFERRED_LANGUAGE
    )


def language_treated(
    preferred: ColumnOrName, treatment: ColumnOrName, interpreter: ColumnOrName
) -> Column:
    """Classify a contact's language provision from its language and interpreter codes. Never null.

    The interpreter code is used only when the two language codes match.
    """
    is_match = as_column(preferred) == as_column(treatment)
    interpreter_label = decode(interpreter, codes.TREATED_IN_PREFERRED_LANGUAGE)
    category = when(is_match, interpreter_label).when(
        ~is_match, codes.TREATED_IN_OTHER_LANGUAGE
    )
    return coalesce(category, lit(codes.TREATED_OTHERWISE))


def valid_age(age: ColumnOrName) -> Column:
    """Return the age in years, or null if it is missing or out of range."""
    min_age = codes.AGE_BANDS[0][0]
    max_age = codes.AGE_BANDS[-1][1]
    return when(as_column(age).between(min_age, max_age), as_column(age))


def age_band(age: ColumnOrName) -> Column:
    """Return the age band, such as ``26-44``, or null if the age is missing or out of range."""
    age = as_column(age)
    bands = (
        when(age.between(low, high), f"{low}-{high}") for low, high in codes.AGE_BANDS
    )
    return coalesce(*bands)
