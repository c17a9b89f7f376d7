"""Data quality checks on providers' monthly submissions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    percentile,
    struct,
    when,
)

from linguapath.columns import DISCHARGED_ON, FIRST_THERAPY_ON, PERIOD_START
from linguapath.functions.dates import (
    month_number,
    month_start,
    months_from_to,
    shift_months,
)
from linguapath.operators.filters import filter_latest_submissions
from linguapath.operators.periods import get_history_span
from linguapath.operators.populations import get_current_referrals
from linguapath.operators.rows import distinct_rows, drop_null_rows
from linguapath.operators.skew import join_dimension
from linguapath.operators.versions import with_adjacent_versions, with_row_counts
from linguapath.sources.reader import Sources

BASELINE_MONTHS = 6
ALERT_FACTOR = 2


def submission_flag_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find provider months whose ``is_latest`` flags would cause missing, duplicate or stale data.

    The reports rely on this flag. Row counts for the flagged and the newest version show how much
    data is affected.
    """
    src = Sources(spark, source)
    is_current = col("is_latest")
    is_newest = isnull("next_audit_id")

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    status = (
        when(count_if(is_current) == 0, "none_current")
        .when(count_if(is_current) > 1, "several_current")
        .when(count_if(is_current & is_newest) == 0, "older_current")
        .otherwise("ok")
    )
    return (
        with_row_counts(with_adjacent_versions(src.submissions), src)
        .groupBy("unique_submission_id")
        .agg(
            count("*").alias("versions"),
            count_if(is_current).alias("current_versions"),
            F.max(when(is_newest, col("audit_id"))).alias("newest_audit_id"),
            status.alias("status"),
            sum_if(is_current, "referral_rows").alias("current_referral_rows"),
            sum_if(is_current, "contact_rows").alias("current_contact_rows"),
            sum_if(is_newest, "referral_rows").alias("newest_referral_rows"),
            sum_if(is_newest, "contact_rows").alias("newest_contact_rows"),
        )
    )


def submission_volume_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Flag provider months that are missing, or below half or above twice their baseline volume.

    ``baseline`` is the rolling median of the provider's previous six months. Submissions are
    expected from a provider's first month onwards, or up to its last if it has merged into another.
    """
    src = Sources(spark, source)
    key_cols = ["provider_id", "month"]
    submitted_df = _get_submitted_months(src).withColumn("sent", lit(True))
    volumes_df = (
        get_current_referrals(src)
        .groupBy(*key_cols)
        .agg(count_distinct("pathway_id").alias("pathways"))
    )
    baseline_window = (
        Window.partitionBy("provider_id")
        .orderBy("month")
        .rowsBetween(-BASELINE_MONTHS, -1)
    )
    pathways = col("pathways")
    baseline = col("baseline")
    status = (
        when(isnull("sent"), "missing")
        .when(pathways < baseline / ALERT_FACTOR, "low")
        .when(pathways > baseline * ALERT_FACTOR, "high")
        .otherwise("ok")
    )
    return (
        join_dimension(_get_expected_months(src), submitted_df, key_cols, "left")
        .join(volumes_df, key_cols, "left")
        .fillna(0, "pathways")
        .withColumn("baseline", percentile("pathways", 0.5).over(baseline_window))
        .select(*key_cols, "pathways", "baseline", status.alias("status"))
    )


def stale_report_months(
    spark: SparkSession, source: str, lookback: int = 1
) -> DataFrame:
    """Find months whose current data arrived after they had left the monthly run's window.

    A month leaves the window when the first submission arrives for a period more than ``lookback``
    months later. Rerunning with the month's ``lookback_needed`` brings its figures up to date.
    """
    src = Sources(spark, source)
    span = get_history_span(src.submissions)
    expired_months = months_from_to(
        span.first_start, shift_months(PERIOD_START, -lookback - 1)
    )
    cutoffs_df = (
        src.submissions.withColumn("month", explode(expired_months))
        .groupBy("month")
        .agg(F.min("submitted_at").alias("left_window_at"))
    )
    current_df = filter_latest_submissions(src.submissions).withColumn(
        "month", month_start(PERIOD_START)
    )
    versions_df = join_dimension(current_df, cutoffs_df, ["month"])
    months_back = month_number(span.last_start) - month_number("month")
    return (
        with_row_counts(
            versions_df.filter(col("submitted_at") >= col("left_window_at")), src
        )
        .groupBy("month", months_back.alias("lookback_needed"))
        .agg(
            count("*").alias("late_versions"),
            F.sum("referral_rows").alias("referral_rows"),
            F.sum("contact_rows").alias("contact_rows"),
        )
    )


def vanished_pathways(spark: SparkSession, source: str) -> DataFrame:
    """Find open pathways that are missing from their provider's later submissions."""
    src = Sources(spark, source)

    def is_populated_in_last_month(date_col: str) -> Column:
        return F.max(when(isnotnull(date_col), col("month"))).eqNullSafe(F.max("month"))

    latest_provider = F.min(
        struct((-month_number("month")).alias("age"), "provider_id")
    )
    last_seen_df = (
        drop_null_rows(get_current_referrals(src), "pathway_id")
        .groupBy("pathway_id")
        .agg(
            latest_provider["provider_id"].alias("provider_id"),
            F.max("month").alias("last_month"),
            is_populated_in_last_month(DISCHARGED_ON).alias("discharged"),
            is_populated_in_last_month(FIRST_THERAPY_ON).alias("treated"),
        )
    )
    provider_window = Window.partitionBy("provider_id").orderBy(desc("month"))
    later_month_counts = _get_submitted_months(src).select(
        "provider_id",
        col("month").alias("last_month"),
        (count("*").over(provider_window) - 1).alias("months_missed"),
    )
    return (
        join_dimension(last_seen_df, later_month_counts, ["provider_id", "last_month"])
        .filter(~col("discharged") & (col("months_missed") > 0))
        .select("pathway_id", "provider_id", "last_month", "months_missed", "treated")
    )


def _get_submitted_months(src: Sources) -> DataFrame:
    month = month_start(PERIOD_START).alias("month")
    return distinct_rows(
        filter_latest_submissions(src.submissions), "provider_id", month
    )


def _get_expected_months(src: Sources) -> DataFrame:
    provider_spans = src.submissions.groupBy("provider_id").agg(
        F.min(PERIOD_START).alias("first_start"),
        F.max(PERIOD_START).alias("last_start"),
    )
    latest_start = get_history_span(src.submissions).last_start
    end_month = when(isnull("merged_into"), latest_start).otherwise(col("last_start"))
    return join_dimension(
        provider_spans, src.providers, ["provider_id"], "left"
    ).select(
        "provider_id", explode(months_from_to("first_start", end_month)).alias("month")
    )
