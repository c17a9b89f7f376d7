"""Measure how resubmissions changed the monthly figures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from linguapath.columns import (
    DISCHARGED_ON,
    FIRST_THERAPY_ON,
    PERIOD_START,
    RECEIVED_ON,
)
from linguapath.folders import resolve_output_folder
from linguapath.functions.conditions import any_row
from linguapath.functions.dates import in_period, month_start, utc_date
from linguapath.operators.filters import (
    filter_latest_submissions,
    filter_usable_pathways,
)
from linguapath.operators.joins import join_submission
from linguapath.operators.rows import drop_null_rows, union_all
from linguapath.operators.versions import (
    arrival_order_window,
    get_first_versions,
    with_adjacent_versions,
)
from linguapath.plans.avg_waits import get_pathway_waits
from linguapath.plans.discharge_codes import compute_pathway_majorities
from linguapath.plans.refresh import REPORTS
from linguapath.plans.report import Report
from linguapath.plans.restatement import get_referrals_in_versions
from linguapath.session import run_concurrently
from linguapath.sinks.tables import checkpoint_rows, materialize_table
from linguapath.sources.reader import Sources
from linguapath.summaries.inputs import edition_inputs
from linguapath.summaries.store import get_summaries_folder


def referral_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Compare each month's referrals by language between the first and current submissions.

    ``added`` and ``removed`` count the pathways present in only one of the two, so revisions that
    cancel out in the totals remain visible.
    """
    src = Sources(spark, source)
    versions = with_adjacent_versions(src.submissions)
    versions = versions.withColumn("is_first", isnull("previous_audit_id"))
    is_first = col("is_first")
    is_latest = col("is_latest")
    return (
        get_referrals_in_versions(src, versions.filter(is_first | is_latest))
        .groupBy("month", "language_code", "pathway_id")
        .agg(any_row(is_first).alias("is_first"), any_row(is_latest).alias("is_latest"))
        .groupBy("month", "language_code")
        .agg(
            count_if(is_first).alias("first_count"),
            count_if(is_latest).alias("current_count"),
            count_if(is_latest & ~is_first).alias("added"),
            count_if(is_first & ~is_latest).alias("removed"),
        )
    )


def report_revisions(spark: SparkSession, source: str) -> DataFrame:
    """List every published figure changed by resubmissions, for use in a revisions note.

    All five reports are computed for all months, once from each provider's first submission for the
    month and once from the current versions. A value is null if it is missing from that edition.
    """
    src = Sources(spark, source)
    editions = ("first_value", "current_value")

    def compute_measures(report: Report) -> DataFrame:
        return report.as_measures(checkpoint_rows(report.compute(inputs)), "edition")

    with edition_inputs(
        src, _get_first_and_current_versions(src, *editions), "edition"
    ) as inputs:
        measures = union_all(run_concurrently(spark, compute_measures, REPORTS))
    first_value, current_value = map(col, editions)
    return (
        measures.groupBy("report", "month", "label", "measure")
        .pivot("edition", list(editions))
        .max("value")
        .filter(~first_value.eqNullSafe(current_value))
        .withColumn("revision", current_value - first_value)
    )


def pathway_revisions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the pathways whose waits or majority language were changed by resubmissions.

    These are the detail rows behind revisions to the waits and discharge reports. ``figure`` is
    either ``first_wait_days`` or ``second_wait_days`` for a ``cohort``, or ``majority``, which has a
    null cohort and the value ``Unnamed`` if the majority languages have no name. Values are strings,
    and null if missing from that edition. Both editions are read from the target's version summaries.
    """
    src = Sources(spark, source)
    target = resolve_output_folder(spark, target)
    editions = ("first_value", "current_value")
    key_cols = ["pathway_id", "cohort"]
    versions = _get_first_and_current_versions(src, *editions)
    first_value, current_value = map(col, editions)

    def diff_editions(df: DataFrame, *figures: str) -> DataFrame:
        # Keep both editions of all figures in one row per key, and explode only after the shuffle.
        def pivot_figure(figure: str) -> Column:
            values = (
                F.max(when(col("edition") == edition, col(figure)))
                for edition in editions
            )
            fields = (
                value.cast("string").alias(edition)
                for edition, value in zip(editions, values)
            )
            return struct(lit(figure).alias("figure"), *fields)

        pivoted = df.groupBy(*key_cols).agg(
            array(*map(pivot_figure, figures)).alias("figures")
        )
        return pivoted.select(*key_cols, inline("figures")).filter(
            ~first_value.eqNullSafe(current_value)
        )

    with edition_inputs(
        src, versions, "edition", get_summaries_folder(spark, target)
    ) as inputs:
        wait_diffs = diff_editions(
            get_pathway_waits(inputs), "first_wait_days", "second_wait_days"
        )
        majorities = compute_pathway_majorities(inputs).fillna("Unnamed", "majority")
        majority_diffs = diff_editions(
            majorities.withColumn("cohort", lit(None).cast("string")), "majority"
        )
        return materialize_table(
            wait_diffs.unionByName(majority_diffs), f"{target}/pathway_revisions"
        )


def _get_first_and_current_versions(src: Sources, *edition_names: str) -> DataFrame:
    """Return the first and current submission versions for all months, labelled by edition."""
    editions = zip(
        edition_names,
        (
            get_first_versions(src.submissions),
            filter_latest_submissions(src.submissions),
        ),
    )
    return union_all(
        versions.withColumns({"edition": lit(name), "in_window": lit(True)})
        for name, versions in editions
    )


def activity_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct monthly national activity as of the end of each month that received submissions.

    The effective version at a point in time is the latest one received by then, regardless of the
    current ``is_latest`` flag. Referrals are aggregated once per version, and only the counts are
    replicated across the months in which that version was effective.
    """
    src = Sources(spark, source)
    event_dates = {
        "referred": RECEIVED_ON,
        "accessed": FIRST_THERAPY_ON,
        "discharged": DISCHARGED_ON,
    }
    referrals = drop_null_rows(filter_usable_pathways(src.referrals), "pathway_id")
    counts = (
        join_submission(referrals, src.submissions)
        .filter(greatest(*map(in_period, event_dates.values())))
        .groupBy("audit_id", "pathway_id")
        .agg(
            *(
                any_row(in_period(date_col)).alias(event)
                for event, date_col in event_dates.items()
            )
        )
        .groupBy("audit_id")
        .agg(*(count_if(event).alias(event) for event in event_dates))
    )
    return (
        _expand_as_of_months(src.submissions)
        .join(counts, "audit_id", "left")
        .groupBy("as_of_month", month_start(PERIOD_START).alias("month"))
        .agg(
            count("*").alias("versions"),
            *(F.sum(event).alias(event) for event in event_dates),
        )
        .fillna(0)
    )


def _expand_as_of_months(submissions: DataFrame) -> DataFrame:
    """Explode each version into one row per ``as_of_month``, from its arrival until it is superseded."""
    valid_from = month_start(utc_date("submitted_at"))
    arrival_months = submissions.agg(collect_set(valid_from)).first()[0]
    as_of = col("as_of_month")
    valid_to = col("replaced_in")
    return (
        submissions.withColumn(
            "replaced_in", lead(valid_from).over(arrival_order_window())
        )
        .withColumn("as_of_month", explode(lit(arrival_months).cast("array<date>")))
        .filter((valid_from <= as_of) & (valid_to.isNull() | (as_of < valid_to)))
    )
