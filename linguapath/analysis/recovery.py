"""Recovery rates by language and provider, with each pathway counted once."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from linguapath import codes
from linguapath.columns import (
    AGE,
    COMPLETED,
    CONTACT_ID,
    IMPROVED,
    NOT_CASENESS,
    PREFERRED_CODE,
    RECOVERED,
    TREATMENT_CODE,
)
from linguapath.functions.classifiers import age_band
from linguapath.functions.conditions import any_row, at_caseness, holds, indicator
from linguapath.functions.dates import wait_days
from linguapath.functions.rates import wilson_limits
from linguapath.operators.periods import get_history_span
from linguapath.operators.populations import (
    get_completed_courses,
    summarize_pathways,
    get_treatment_contacts,
    with_cohort,
    with_language,
    with_patient,
)
from linguapath.operators.ranking import group_total
from linguapath.operators.rows import drop_null_rows
from linguapath.sources.reader import Sources

# Session counts are capped at this value, so longer courses share one bucket.
MAX_COURSE_SESSIONS = 12


def outcomes_by_language(spark: SparkSession, source: str) -> DataFrame:
    """Compute recovery and improvement rates by preferred language.

    The recovery rate includes a 95% Wilson confidence interval. Its denominator is ``cases``:
    people who started at or above the clinical threshold.
    """
    sources = Sources(spark, source)
    is_case = ~col(NOT_CASENESS)
    ci_lower, ci_upper = wilson_limits("recovered", "cases")
    return (
        with_language(get_completed_courses(sources), sources)
        .groupBy("language_code", "pathway_id")
        .agg(
            *(any_row(flag).alias(flag) for flag in (NOT_CASENESS, RECOVERED, IMPROVED))
        )
        .groupBy("language_code")
        .agg(
            count("*").alias("finished"),
            count_if(is_case).alias("cases"),
            count_if(is_case & col(RECOVERED)).alias("recovered"),
            avg(indicator(IMPROVED)).alias("improvement_rate"),
        )
        .withColumns(
            {
                "recovery_rate": try_divide("recovered", "cases"),
                "recovery_low": ci_lower,
                "recovery_high": ci_upper,
            }
        )
    )


def age_standardised_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Compare each language's observed recoveries with those expected from national age-band rates."""
    sources = Sources(spark, source)
    courses_df = get_completed_courses(sources).filter(
        at_caseness() & age_band(AGE).isNotNull()
    )
    national_rate = group_total("recovered", "age_band") / group_total(
        "cases", "age_band"
    )
    return (
        with_language(courses_df, sources)
        .groupBy("language_code", "pathway_id")
        .agg(
            age_band(F.max(AGE)).alias("age_band"), any_row(RECOVERED).alias(RECOVERED)
        )
        .groupBy("language_code", "age_band")
        .agg(count("*").alias("cases"), count_if(RECOVERED).alias("recovered"))
        .withColumn("expected", col("cases") * national_rate)
        .groupBy("language_code")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("cases", "recovered", "expected")
            )
        )
        .withColumn("standardised_ratio", try_divide("recovered", "expected"))
    )


def provider_recovery_gap(spark: SparkSession, source: str) -> DataFrame:
    """Test whether recovery rates differ significantly between cohorts at each provider.

    ``z_score`` is the pooled two-proportion z statistic; absolute values above about 2 warrant
    investigation.
    """
    sources = Sources(spark, source)
    is_english = col("cohort") == codes.ENG
    recovered_flag = indicator(RECOVERED)
    pooled_rate = col("pooled")
    inverse_size_sum = try_divide(lit(1), "cases_eng") + try_divide(
        lit(1), "cases_not_eng"
    )
    return (
        with_cohort(get_completed_courses(sources).filter(at_caseness()), sources)
        .groupBy("provider_id", "cohort", "pathway_id")
        .agg(any_row(RECOVERED).alias(RECOVERED))
        .groupBy("provider_id")
        .agg(
            count_if(is_english).alias("cases_eng"),
            count_if(~is_english).alias("cases_not_eng"),
            avg(when(is_english, recovered_flag)).alias("rate_eng"),
            avg(when(~is_english, recovered_flag)).alias("rate_not_eng"),
            avg(recovered_flag).alias("pooled"),
        )
        .withColumn("gap", col("rate_not_eng") - col("rate_eng"))
        .withColumn(
            "z_score",
            try_divide("gap", sqrt(pooled_rate * (1 - pooled_rate) * inverse_size_sum)),
        )
        .drop("pooled")
    )


def recovery_by_language_match(spark: SparkSession, source: str) -> DataFrame:
    """Compute recovery rates by session count and language match.

    ``language_match`` indicates whether all, some or none of the sessions were in the preferred
    language. Only includes sessions of people whose preferred language is not English.
    """
    sources = Sources(spark, source)
    cases_df = (
        get_completed_courses(sources)
        .filter(at_caseness())
        .groupBy("pathway_id")
        .agg(any_row(RECOVERED).alias(RECOVERED))
    )
    contacts_df = drop_null_rows(
        get_treatment_contacts(sources), "pathway_id", CONTACT_ID, TREATMENT_CODE
    )
    language_match = when(bool_and("matched"), "all").when(bool_or("matched"), "some")
    courses_df = (
        with_patient(contacts_df, sources)
        .filter(col(PREFERRED_CODE) != codes.ENGLISH)
        .groupBy("pathway_id", CONTACT_ID)
        .agg(bool_or(col(PREFERRED_CODE) == col(TREATMENT_CODE)).alias("matched"))
        .groupBy("pathway_id")
        .agg(
            least(count("*"), lit(MAX_COURSE_SESSIONS)).cast("int").alias("sessions"),
            language_match.otherwise("none").alias("language_match"),
        )
    )
    return (
        courses_df.join(cases_df, "pathway_id")
        .groupBy("sessions", "language_match")
        .agg(count("*").alias("cases"), count_if(RECOVERED).alias("recovered"))
        .withColumn("recovery_rate", col("recovered") / col("cases"))
    )


def re_referral_rates(
    spark: SparkSession, source: str, within_days: int = 180
) -> DataFrame:
    """Compute the rate of re-referral to any provider after discharge, by cohort and outcome.

    Only discharges with a full ``within_days`` follow-up period are included. Start and discharge
    events are counted per person and day and evaluated with a single range window, which avoids a
    self-join on pathways.
    """
    sources = Sources(spark, source)
    record_with_language = when(isnotnull(PREFERRED_CODE), col("record_number"))
    pathways_df = summarize_pathways(
        sources.replace(patients=drop_null_rows(sources.patients, "person_id")),
        max_by("person_id", record_with_language).alias("person_id"),
        _pathway_outcome().alias("outcome"),
    )
    has_full_follow_up = (
        wait_days("discharged_on", get_history_span(sources.submissions).last_end)
        >= within_days
    )
    # If a pathway's dates are out of order, its own start can fall within its follow-up period.
    own_starts = indicator(
        wait_days("discharged_on", "received_on").between(1, within_days)
    )
    event_dates = array("received_on", when(has_full_follow_up, col("discharged_on")))
    is_start = col("event") == 0
    events_df = pathways_df.select(
        "person_id",
        "cohort",
        "outcome",
        own_starts.alias("own_starts"),
        posexplode(event_dates).alias("event", "day"),
    )
    person_window = Window.partitionBy("person_id").orderBy(unix_date("day"))
    follow_up_window = person_window.rangeBetween(1, within_days)
    is_re_referred = holds(col("later_starts") > col("own_starts"))
    return (
        drop_null_rows(events_df, "day")
        .groupBy(*events_df.columns)
        .count()
        .withColumn(
            "later_starts", F.sum(when(is_start, col("count"))).over(follow_up_window)
        )
        .filter(~is_start)
        .groupBy("cohort", "outcome")
        .agg(
            F.sum("count").alias("discharged"),
            F.sum(col("count") * indicator(is_re_referred)).alias("returned"),
        )
        .withColumn("return_rate", col("returned") / col("discharged"))
    )


def _pathway_outcome() -> Column:
    return (
        when(any_row(col(COMPLETED) & col(RECOVERED)), "recovered")
        .when(any_row(COMPLETED), "not_recovered")
        .otherwise("not_completed")
    )
