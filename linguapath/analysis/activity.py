"""Referral activity by area and language."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    posexplode,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)

from linguapath import codes
from linguapath.columns import COMPLETED, DISCHARGED_ON, PREFERRED_CODE, RECOVERED
from linguapath.folders import table_path
from linguapath.functions.classifiers import language_cohort
from linguapath.functions.conditions import any_row
from linguapath.functions.dates import month_number, month_start
from linguapath.operators.flags import add_activity_flags
from linguapath.operators.joins import join_region
from linguapath.operators.periods import get_history_span
from linguapath.operators.populations import (
    get_new_referrals,
    get_pathway_rows,
    summarize_pathways,
    get_usable_referrals,
    with_language,
    with_listed_language,
    with_patient,
)
from linguapath.operators.ranking import (
    top_n_per_group,
    group_total,
    running_total,
    share_of_group,
)
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.sequences import fill_missing_months
from linguapath.operators.skew import bounded_task_size, task_count
from linguapath.sinks.tables import checkpoint_rows, materialize_table
from linguapath.sources.reader import Sources

# A Theta sketch retains at most 2 ** 14 hashes (128 KiB). It is exact up to that cardinality and
# has a relative standard error of 0.8% above it.
SKETCH_LOG_SIZE = 14


def activity_by_level(spark: SparkSession, source: str) -> DataFrame:
    """Count monthly activity at national, regional and provider level, by cohort and overall.

    Each total counts distinct pathways, so a total can be less than the sum of its subtotals.
    """
    sources = Sources(spark, source)
    with bounded_task_size(sources.referrals, sources.patients):
        return checkpoint_rows(_aggregate_activity(sources))


def _aggregate_activity(sources: Sources) -> DataFrame:
    flags = ("referred", "accessed", "finished", "recovered")
    flag_aggs = [F.max(flag).alias(flag) for flag in flags]
    cohort = coalesce(language_cohort(PREFERRED_CODE), lit("Unknown"))
    # Rows with no flag set only ensure their group appears in the output, so need no pathway id.
    flagged_pathway_id = when(greatest(*flags) == 1, col("pathway_id"))
    flagged_df = add_activity_flags(get_pathway_rows(sources)).select(
        "month",
        flagged_pathway_id.alias("pathway_id"),
        "provider_id",
        "record_number",
        *flags,
    )
    pathway_activity_df = (
        with_patient(flagged_df, sources, "left")
        .groupBy("month", "pathway_id", "provider_id", cohort.alias("cohort"))
        .agg(*flag_aggs)
    )
    area_by_level = create_map(
        *(lit(codes.NATIONAL), lit("All")),
        *(lit("Region"), col("region_name")),
        *(lit("Provider"), col("provider_id")),
    )
    group_cols = ("month", "level", "area", "cohort")
    # Repartition by month and pathway first, so the six exploded copies of each row can be
    # aggregated per pathway without another shuffle.
    return (
        join_region(pathway_activity_df, sources.providers)
        .repartition(task_count(sources.referrals, copies=6), "month", "pathway_id")
        .select("*", explode(area_by_level).alias("level", "area"))
        .withColumn("cohort", explode(array("cohort", lit("All"))))
        .groupBy(*group_cols, "pathway_id")
        .agg(*flag_aggs)
        .groupBy(*group_cols)
        .agg(*(F.sum(flag).alias(flag) for flag in flags))
    )


def top_languages_by_provider(
    spark: SparkSession, source: str, k: int = 5
) -> DataFrame:
    """Return each provider's top ``k`` non-English languages by referral count.

    ``concentration`` is the language's share at the provider divided by its national share.
    """
    sources = Sources(spark, source)
    counts_df = checkpoint_rows(
        with_listed_language(get_new_referrals(sources), sources)
        .filter(col("language_code") != codes.ENGLISH)
        .groupBy("provider_id", "language_code")
        .agg(count_distinct("pathway_id").alias("referred"))
    )
    grand_total = counts_df.agg(F.sum("referred")).scalar()
    shares_df = counts_df.withColumns(
        {
            "national": group_total("referred", "language_code"),
            "share": share_of_group("referred", "provider_id"),
        }
    )
    order_by = [desc("referred"), "language_code"]
    return top_n_per_group(
        shares_df, ["provider_id"], order_by, k, "language_rank"
    ).select(
        "provider_id",
        "language_rank",
        "language_code",
        "referred",
        "share",
        (col("share") / (col("national") / grand_total)).alias("concentration"),
    )


def language_trends(spark: SparkSession, source: str) -> DataFrame:
    """Count monthly referrals by language, with a 3-month rolling mean and year-over-year change."""
    sources = Sources(spark, source)
    span = get_history_span(sources.submissions)
    counts_df = (
        with_listed_language(get_new_referrals(sources), sources)
        .groupBy("language_code", "month")
        .agg(count_distinct("pathway_id").alias("referred"))
    )
    language_window = Window.partitionBy("language_code").orderBy("month")
    referred = col("referred")
    lag_1, lag_2, lag_12 = (
        lag(referred, months).over(language_window) for months in (1, 2, 12)
    )
    monthly_df = fill_missing_months(
        counts_df, "language_code", "referred", span.first_start, span.last_start
    )
    return monthly_df.withColumns(
        {
            "mean_3_months": (referred + lag_1 + lag_2) / 3,
            "year_before": lag_12,
            "yearly_change": try_divide(referred - lag_12, lag_12),
        }
    )


def approx_people_by_language(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the distinct people served in each language, monthly and over a rolling year.

    One Theta sketch per language and month is written to ``people_sketches``. Sketches merge
    without double counting, so any range of months can be estimated without rescanning referrals.
    """
    sources = Sources(spark, source)
    sketches_df = (
        drop_null_rows(
            with_language(get_usable_referrals(sources), sources), "person_id"
        )
        .groupBy("language_code", "month")
        .agg(theta_sketch_agg("person_id", SKETCH_LOG_SIZE).alias("sketch"))
    )
    path = table_path(spark, target, "people_sketches")
    return estimate_people(materialize_table(sketches_df, path))


def estimate_people(sketches_df: DataFrame) -> DataFrame:
    """Estimate monthly and rolling 12-month distinct counts using only the stored sketches."""
    year_window = (
        Window.partitionBy("language_code")
        .orderBy(month_number("month"))
        .rangeBetween(-11, 0)
    )
    rolling_sketch = theta_union_agg("sketch", SKETCH_LOG_SIZE).over(year_window)
    return sketches_df.select(
        "language_code",
        "month",
        theta_sketch_estimate("sketch").alias("people"),
        theta_sketch_estimate(rolling_sketch).alias("people_12_months"),
    )


def daily_open_caseload(spark: SparkSession, source: str) -> DataFrame:
    """Count open, started and ended pathways by day and cohort.

    A pathway with no discharge ends with the last period in which it was submitted. The caseload
    is a running sum of start and end events, so the cost is independent of pathway duration.
    """
    sources = Sources(spark, source)
    span = get_history_span(sources.submissions)
    start_date = span.first_start
    end_date = span.last_end
    pathways_df = summarize_pathways(sources).filter(
        (col("received_on") <= col("last_day")) & (col("last_day") >= start_date)
    )
    is_start = col("event") == 0
    is_end = col("event") == 1
    event_dates = array(greatest("received_on", start_date), "last_day")
    daily_changes_df = (
        pathways_df.select(
            "cohort", "received_on", posexplode(event_dates).alias("event", "day")
        )
        .groupBy("day", "cohort")
        .agg(
            count_if(is_start).alias("opened"),
            count_if(is_start & (col("received_on") >= start_date)).alias("started"),
            count_if(is_end).alias("ended"),
        )
    )
    calendar_df = spark.tvf.explode(
        when(start_date <= end_date, sequence(start_date, end_date))
    ).select(
        col("col").alias("day"),
        explode(lit([codes.ENG, codes.NOT_ENG])).alias("cohort"),
    )
    open_at_day_end = running_total(col("opened") - col("ended"), ["cohort"], ["day"])
    return (
        calendar_df.join(daily_changes_df, ["day", "cohort"], "left")
        .fillna(0)
        .withColumn("open_pathways", open_at_day_end + col("ended"))
        .select("day", "cohort", "open_pathways", "started", "ended")
    )


def referral_cohort_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count referrals reaching treatment, completion and recovery, by referral month and cohort."""
    sources = Sources(spark, source)
    is_completed = isnotnull(DISCHARGED_ON) & col(COMPLETED)
    pathways_df = summarize_pathways(
        sources,
        any_row(is_completed).alias("has_completed"),
        any_row(is_completed & col(RECOVERED)).alias("has_recovered"),
    )
    is_treated = isnotnull("first_treated_on")
    return (
        pathways_df.filter(
            col("received_on") >= get_history_span(sources.submissions).first_start
        )
        .groupBy(month_start("received_on").alias("referral_month"), "cohort")
        .agg(
            count("*").alias("referred"),
            count_if(is_treated).alias("treated"),
            count_if(is_treated & col("has_completed")).alias("completed"),
            count_if(is_treated & col("has_recovered")).alias("recovered"),
            count_if(~is_treated & isnotnull("discharged_on")).alias("left_untreated"),
        )
    )
