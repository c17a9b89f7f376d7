"""Interpreter demand and coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lead,
    when,
)

from linguapath import codes
from linguapath.columns import (
    CONTACT_DATE,
    CONTACT_ID,
    INTERPRETER_CODE,
    PREFERRED_CODE,
    TREATMENT_CODE,
)
from linguapath.functions.classifiers import decode_interpreter
from linguapath.functions.conditions import (
    attended,
    indicator,
    missed,
    needed_interpreter,
)
from linguapath.functions.dates import month_start, wait_days
from linguapath.operators.joins import join_region, replace_unlisted_codes
from linguapath.operators.periods import get_history_span
from linguapath.operators.populations import (
    get_current_contacts,
    get_interpreter_contacts,
    get_treatment_contacts,
    with_language,
    with_patient,
)
from linguapath.operators.ranking import share_of_group
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.sequences import number_runs
from linguapath.sources.reader import Sources

# Durations outside this range, in minutes, are placeholders for "unknown".
VALID_DURATION_RANGE = (1, 480)


def interpreter_demand(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate professional, informal and unmet interpreter demand by month, region and language."""
    sources = Sources(spark, source)
    contacts_df = drop_null_rows(
        get_interpreter_contacts(sources), CONTACT_ID, CONTACT_DATE
    )
    duration = col("duration_minutes")
    interpreter_code = col(INTERPRETER_CODE)
    valid_minutes = when(duration.between(*VALID_DURATION_RANGE), duration).otherwise(0)
    is_professional = interpreter_code == codes.PROFESSIONAL_INTERPRETER
    return (
        join_region(with_language(contacts_df, sources), sources.providers)
        .groupBy(
            CONTACT_ID, CONTACT_DATE, "region_name", "language_code", INTERPRETER_CODE
        )
        .agg(F.max(valid_minutes).alias("minutes"))
        .groupBy(
            month_start(CONTACT_DATE).alias("month"), "region_name", "language_code"
        )
        .agg(
            count_if(is_professional).alias("professional"),
            count_if(interpreter_code.isin(*codes.INFORMAL_INTERPRETERS)).alias(
                "informal"
            ),
            count_if(interpreter_code == codes.INTERPRETER_ABSENT).alias("unmet"),
            F.sum(indicator(is_professional) * col("minutes")).alias(
                "professional_minutes"
            ),
        )
    )


def unmet_interpreter_streaks(
    spark: SparkSession, source: str, min_dates: int = 2
) -> DataFrame:
    """Find pathways where a required interpreter was absent on consecutive appointment dates.

    A date is unmet if none of its appointments had an interpreter. A streak is ``resolved`` if an
    interpreter was present on a later date.
    """
    contacts_df = drop_null_rows(
        get_interpreter_contacts(Sources(spark, source)), "pathway_id", CONTACT_DATE
    )
    is_absent = col(INTERPRETER_CODE) == codes.INTERPRETER_ABSENT
    daily_df = contacts_df.groupBy("pathway_id", CONTACT_DATE).agg(
        bool_and(is_absent).alias("unmet")
    )
    return (
        number_runs(daily_df, "pathway_id", CONTACT_DATE, "unmet")
        .filter("unmet")
        .groupBy("pathway_id", "run")
        .agg(
            F.min(CONTACT_DATE).alias("first_date"),
            F.max(CONTACT_DATE).alias("last_date"),
            count("*").alias("unmet_dates"),
            bool_and(isnotnull("next_time")).alias("resolved"),
        )
        .filter(col("unmet_dates") >= min_dates)
        .drop("run")
    )


def attendance_after_interpreting(
    spark: SparkSession, source: str, within_days: int = 90
) -> DataFrame:
    """Summarize attendance at the next appointment, by interpreter type at the previous visit.

    A visit is a date on which a pathway had an attended appointment that required an interpreter,
    classified by the best interpreter type (lowest code) that day. The next appointment is the
    first later date within ``within_days`` that was not cancelled. Visits too recent to have a
    full follow-up period are excluded.
    """
    sources = Sources(spark, source)
    booked_df = drop_null_rows(
        get_current_contacts(sources), "pathway_id", CONTACT_DATE
    )
    interpreter_code = when(attended() & needed_interpreter(), col(INTERPRETER_CODE))
    pathway_window = Window.partitionBy("pathway_id").orderBy(CONTACT_DATE)
    is_next_in_range = (
        wait_days(CONTACT_DATE, lead(CONTACT_DATE).over(pathway_window)) <= within_days
    )
    has_full_follow_up = (
        wait_days(CONTACT_DATE, get_history_span(sources.submissions).last_end)
        >= within_days
    )
    attended_next = col("came_next")
    return (
        booked_df.filter(attended() | missed())
        .groupBy("pathway_id", CONTACT_DATE)
        .agg(
            bool_or(attended()).alias("came"),
            F.min(interpreter_code).alias("best_cover"),
        )
        .withColumn(
            "came_next", when(is_next_in_range, lead("came").over(pathway_window))
        )
        .filter(isnotnull("best_cover") & has_full_follow_up)
        .groupBy(decode_interpreter("best_cover").alias("interpreter"))
        .agg(
            count("*").alias("visits"),
            count_if(attended_next).alias("attended_next"),
            count_if(~attended_next).alias("missed_next"),
            count_if(attended_next.isNull()).alias("not_seen_again"),
            avg((~attended_next).cast("int")).alias("missed_rate"),
        )
    )


def language_pair_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate preferred language against the language used in treatment."""
    sources = Sources(spark, source)
    valid_contacts_df = drop_null_rows(
        get_treatment_contacts(sources), CONTACT_ID, "pathway_id"
    )
    contacts_df = with_patient(valid_contacts_df, sources, "left")
    for code_col in (PREFERRED_CODE, TREATMENT_CODE):
        contacts_df = replace_unlisted_codes(contacts_df, sources.languages, code_col)
    return (
        contacts_df.withColumn(
            "assisted", col(INTERPRETER_CODE).isin(*codes.INTERPRETER_PRESENT)
        )
        .withColumnsRenamed(
            {PREFERRED_CODE: "preferred_code", TREATMENT_CODE: "treatment_code"}
        )
        .groupBy("preferred_code", "treatment_code")
        .agg(
            count_distinct(CONTACT_ID).alias("contacts"),
            count_distinct("pathway_id").alias("pathways"),
            expr(f"count(DISTINCT {CONTACT_ID}) FILTER (WHERE assisted)").alias(
                "interpreted"
            ),
        )
        .withColumn("share", share_of_group("contacts", "preferred_code"))
    )
