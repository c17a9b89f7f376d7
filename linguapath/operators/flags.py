"""Indicator (0/1) columns that are summed to produce activity and outcome counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from linguapath.columns import (
    FIRST_THERAPY_ON,
    IMPROVED,
    NOT_CASENESS,
    RECEIVED_ON,
    RECOVERED,
)
from linguapath.functions.conditions import completed_course, finished_course, indicator
from linguapath.functions.dates import in_period

ACTIVITY_FLAGS = ("referred", "accessed", "finished", "recovered", "not_caseness")
OUTCOME_FLAGS = (
    "finished",
    "recovered",
    "improved",
    "reliably_recovered",
    "not_caseness",
)


def add_activity_flags(referrals: DataFrame) -> DataFrame:
    """Add flags for each pathway's activity within the row's reporting period."""
    is_finished = finished_course()
    return referrals.withColumns(
        {
            "referred": indicator(in_period(RECEIVED_ON)),
            "accessed": indicator(in_period(FIRST_THERAPY_ON)),
            "finished": indicator(is_finished),
            "recovered": indicator(is_finished & col(RECOVERED)),
            "not_caseness": indicator(is_finished & col(NOT_CASENESS)),
        }
    )


def add_outcome_flags(referrals: DataFrame) -> DataFrame:
    """Add flags for each course's outcome.

    Unlike in ``add_activity_flags``, a completed course of any length counts as finished, but its
    ``pathway_id`` must be non-null.
    """
    is_finished = completed_course() & isnotnull("pathway_id")
    return referrals.withColumns(
        {
            "finished": indicator(is_finished),
            "recovered": indicator(is_finished & col(RECOVERED)),
            "improved": indicator(is_finished & col(IMPROVED)),
            "reliably_recovered": indicator(
                is_finished & col(RECOVERED) & col(IMPROVED)
            ),
            "not_caseness": indicator(is_finished & col(NOT_CASENESS)),
        }
    )
