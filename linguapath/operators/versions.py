"""Submission versions for each provider and month, in arrival order regardless of ``is_latest``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    isnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.window import WindowSpec

from linguapath.columns import SUBMISSION_KEY
from linguapath.functions.dates import quarter_start, utc_date
from linguapath.operators.skew import join_dimension
from linguapath.sources.reader import Sources


def arrival_order_window() -> WindowSpec:
    """Return a window over each provider-month, oldest version first. ``audit_id`` breaks ties."""
    return Window.partitionBy("unique_submission_id").orderBy(
        "submitted_at", "audit_id"
    )


def with_adjacent_versions(submissions: DataFrame) -> DataFrame:
    """Add the audit IDs of the previous and next versions in arrival order."""
    return submissions.withColumns(
        {
            "previous_audit_id": lag("audit_id").over(arrival_order_window()),
            "next_audit_id": lead("audit_id").over(arrival_order_window()),
        }
    )


def get_first_versions(submissions: DataFrame) -> DataFrame:
    """Return the first submitted version for each provider and month."""
    first_versions = with_adjacent_versions(submissions).filter(
        isnull("previous_audit_id")
    )
    return first_versions.select(*submissions.columns)


def get_latest_versions(submissions: DataFrame) -> DataFrame:
    """Return the most recently submitted version for each provider and month."""
    latest_versions = with_adjacent_versions(submissions).filter(
        isnull("next_audit_id")
    )
    return latest_versions.select(*submissions.columns)


def last_flag_changes(changes: DataFrame, *by: str) -> DataFrame:
    """Return each version's most recent ``is_latest`` change. ``change_id`` breaks ties."""
    latest_change = F.max(struct("changed_at", "change_id", "is_latest"))
    group_cols = (*by, "audit_id")
    return (
        changes.groupBy(*group_cols)
        .agg(latest_change.alias("last"))
        .select(*group_cols, "last.*")
    )


def split_by_arrival_quarter(submissions: DataFrame) -> list[DataFrame]:
    """Split submissions by the calendar quarter (UTC) in which they arrived, oldest first."""
    quarter = quarter_start(utc_date("submitted_at"))
    quarters = submissions.agg(sort_array(collect_set(quarter))).first()[0]
    return [submissions.filter(quarter == lit(start)) for start in quarters]


def with_row_counts(submissions: DataFrame, src: Sources) -> DataFrame:
    """Add each version's ``referral_rows`` and ``contact_rows`` counts, including duplicates."""
    version_keys = submissions.select(*SUBMISSION_KEY)
    for count_col, facts in (
        ("referral_rows", src.referrals),
        ("contact_rows", src.contacts),
    ):
        counts = (
            join_dimension(facts, version_keys, SUBMISSION_KEY, "left_semi")
            .groupBy(*SUBMISSION_KEY)
            .agg(count("*").alias(count_col))
        )
        submissions = submissions.join(counts, list(SUBMISSION_KEY), "left").fillna(
            0, count_col
        )
    return submissions
