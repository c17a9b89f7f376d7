"""Monthly report of the top preferred languages by referral count, and its supporting tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lag, row_number, when

from linguapath.columns import PREFERRED_CODE
from linguapath.folders import table_path
from linguapath.functions.dates import shift_months
from linguapath.operators.filters import filter_known_languages
from linguapath.operators.flags import ACTIVITY_FLAGS, add_activity_flags
from linguapath.operators.joins import lookup_language
from linguapath.operators.populations import get_new_referrals, with_patient
from linguapath.operators.ranking import group_total, running_total, share_of_group
from linguapath.operators.rows import distinct_rows
from linguapath.plans.inputs import ReportInputs
from linguapath.plans.report import Report
from linguapath.sinks.tables import materialize_table
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DATE, STRING, schema_of

NUM_PUBLISHED_LANGUAGES = 20


def get_flagged_referrals(inputs: ReportInputs) -> DataFrame:
    """Return each referral row's activity flags, once per lookup name of its preferred code."""
    languages = inputs.src.languages
    named_df = lookup_language(
        inputs.referrals(), languages, PREFERRED_CODE, "preferred_lang"
    )
    output_cols = (*inputs.by, "month", "pathway_id", "preferred_lang", *ACTIVITY_FLAGS)
    return add_activity_flags(named_df).select(*output_cols)


def aggregate_activity_by_language(
    flagged_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Deduplicate the rows, then sum the activity flags by month and language."""
    # Most rows have no flag set and only show that the language occurs. Nulling their pathway ID
    # lets them be deduplicated before the shuffle.
    flagged_pathway_id = when(greatest(*ACTIVITY_FLAGS) == 1, col("pathway_id"))
    return (
        distinct_rows(
            flagged_df,
            *group_cols,
            "month",
            "preferred_lang",
            flagged_pathway_id,
            *ACTIVITY_FLAGS,
        )
        .groupBy(*group_cols, "month", "preferred_lang")
        .agg(
            F.sum("referred").alias("count_referrals"),
            F.sum("accessed").alias("count_accessed"),
            F.sum("finished").alias("count_finished"),
            F.sum("recovered").alias("count_recovery"),
            F.sum("not_caseness").alias("count_not_caseness"),
        )
    )


def rank_languages(activity_df: DataFrame, *group_cols: str) -> DataFrame:
    """Rank each month's languages by descending referral count, breaking ties by name."""
    rank_window = Window.partitionBy(*group_cols, "month").orderBy(
        desc("count_referrals"), "preferred_lang"
    )
    return activity_df.withColumn("language_rank", row_number().over(rank_window))


def top_k_per_month(
    ranked_df: DataFrame, k: int = NUM_PUBLISHED_LANGUAGES
) -> DataFrame:
    """Keep at most ``k`` languages per month, even if there is a tie at the cutoff."""
    return ranked_df.filter(col("language_rank") <= k)


def top_languages(inputs: ReportInputs, k: int = NUM_PUBLISHED_LANGUAGES) -> DataFrame:
    """Return activity counts for each month's top ``k`` languages by referral count."""
    flagged_df = filter_known_languages(get_flagged_referrals(inputs), "preferred_lang")
    return top_k_per_month(
        rank_languages(
            aggregate_activity_by_language(flagged_df, *inputs.by), *inputs.by
        ),
        k,
    )


TOP_LANGUAGES = Report(
    name="top_languages",
    schema=schema_of(
        month=DATE,
        preferred_lang=STRING,
        count_referrals=BIGINT,
        count_accessed=BIGINT,
        count_finished=BIGINT,
        count_recovery=BIGINT,
        count_not_caseness=BIGINT,
    ),
    labels=("preferred_lang",),
    plan=top_languages,
)


def report_top_languages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    offset: int = 0,
    lookback: int | None = 1,
    k: int = NUM_PUBLISHED_LANGUAGES,
) -> DataFrame:
    """Publish referrals, access, finished treatment and recovery for each month's top languages.

    English is included, as are languages with no referrals if they rank in the top ``k``. Languages
    are grouped by name: codes that share a name are merged and codes without a name are excluded.
    """
    report = replace(TOP_LANGUAGES, plan=partial(top_languages, k=k))
    return report.publish(spark, source, target, offset, lookback)


def stage_pathway_activity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Materialize the language report's monthly pathway flags for reuse and drill-down.

    Unnamed languages and null pathway IDs are retained. A pathway with conflicting rows appears
    more than once in a month, as it does in the report's counts.
    """
    activity_df = get_flagged_referrals(ReportInputs(Sources(spark, source))).distinct()
    return materialize_table(activity_df, table_path(spark, target, "pathway_activity"))


def get_referred_pathways_by_language(
    referrals: DataFrame, languages: DataFrame
) -> DataFrame:
    """Return the distinct pathways in ``referrals`` per month and preferred language name."""
    named_df = lookup_language(referrals, languages, PREFERRED_CODE, "preferred_lang")
    known_df = filter_known_languages(named_df, "preferred_lang")
    return distinct_rows(known_df, "month", "preferred_lang", "pathway_id")


def language_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank every language by monthly referrals, with its share and previous month's rank."""
    src = Sources(spark, source)
    counts_df = (
        get_referred_pathways_by_language(
            with_patient(get_new_referrals(src), src), src.languages
        )
        .groupBy("month", "preferred_lang")
        .agg(count("*").alias("count_referrals"))
    )
    cumulative_referrals = running_total(
        "count_referrals", ["month"], ["language_rank"]
    )
    language_window = Window.partitionBy("preferred_lang").orderBy("month")
    has_previous_month = lag("month").over(language_window) == shift_months("month", -1)
    return rank_languages(counts_df).withColumns(
        {
            "share": share_of_group("count_referrals", "month"),
            "cumulative_share": cumulative_referrals
            / group_total("count_referrals", "month"),
            "previous_rank": when(
                has_previous_month, lag("language_rank").over(language_window)
            ),
        }
    )
