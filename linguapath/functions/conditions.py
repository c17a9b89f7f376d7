"""Predicates on cleaned referral and contact rows."""

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, coalesce, col, least, lit

from linguapath import codes
from linguapath.columns import (
    ATTENDANCE_CODE,
    COMPLETED,
    DISCHARGED_ON,
    FIRST_THERAPY_ON,
    INTERPRETER_CODE,
    NOT_CASENESS,
    PERIOD_END,
    RECEIVED_ON,
    STATED_SESSIONS,
)
from linguapath.functions import ColumnOrName
from linguapath.functions.dates import in_period


def holds(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def indicator(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return holds(condition).cast("int")


def any_row(condition: ColumnOrName) -> Column:
    """Aggregate to true if the condition is true for any row in the group."""
    return bool_or(holds(condition))


def completed_course() -> Column:
    """True if treatment was completed and the discharge date is in the row's reporting period."""
    return col(COMPLETED) & in_period(DISCHARGED_ON)


def finished_course() -> Column:
    """True for a completed course with more than two treatment contacts, as activity counts require."""
    return completed_course() & (col(STATED_SESSIONS) > 2)


def at_caseness() -> Column:
    """True unless the patient started below the clinical threshold, which rules out recovery."""
    return ~holds(NOT_CASENESS)


def waiting_at_period_end() -> Column:
    """True if the patient was referred but neither treated nor discharged by the period end."""
    period_end = col(PERIOD_END)
    return (col(RECEIVED_ON) <= period_end) & ~holds(
        least(FIRST_THERAPY_ON, DISCHARGED_ON) <= period_end
    )


def attended() -> Column:
    """True if the patient attended the appointment."""
    return col(ATTENDANCE_CODE).isin(*codes.ATTENDED)


def missed() -> Column:
    """True if the patient missed the appointment without cancelling."""
    return col(ATTENDANCE_CODE).isin(*codes.MISSED)


def includes_treatment() -> Column:
    """True if the appointment type includes treatment."""
    return col("app_type").isin(*codes.TREATMENT_APPOINTMENTS)


def needed_interpreter() -> Column:
    """True if an interpreter was required, whether or not one attended."""
    return col(INTERPRETER_CODE).isin(*codes.INTERPRETER_NEEDED)
