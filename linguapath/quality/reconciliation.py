"""Count the rows that the reports exclude, and reconcile the submitted figures they rely on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from linguapath import codes
from linguapath.columns import (
    CONTACT_DATE,
    CONTACT_ID,
    DISCHARGED_ON,
    FIRST_THERAPY_ON,
    INTERPRETER_CODE,
    PERIOD_END,
    PERIOD_START,
    PREFERRED_CODE,
    RECEIVED_ON,
    REFERRAL_KEY,
    STATED_SESSIONS,
    TREATMENT_CODE,
    USABLE,
)
from linguapath.functions.conditions import attended, holds, includes_treatment
from linguapath.functions.dates import in_period
from linguapath.operators.filters import filter_known_languages
from linguapath.operators.joins import (
    join_patient,
    join_submission,
    flag_listed_languages,
)
from linguapath.operators.periods import get_history_span, get_reporting_window
from linguapath.operators.populations import (
    get_pathway_rows,
    get_treatment_contacts,
    with_patient,
)
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.skew import join_salted
from linguapath.sources.reader import Sources


def exclusion_funnel(
    spark: SparkSession, source: str, offset: int = 0, lookback: int | None = 1
) -> DataFrame:
    """Count the referral rows and pathways left after each filter of the language report."""
    src = Sources(spark, source)
    known_languages = filter_known_languages(src.languages, "language_name")
    patients = flag_listed_languages(
        src.patients, known_languages, PREFERRED_CODE
    ).select("record_number", isnotnull(PREFERRED_CODE).alias("has_code"), "is_listed")
    joined_df = join_submission(
        join_patient(src.referrals, patients, "left"), src.submissions, "left"
    )
    filters = {
        "all": lit(True),
        "has_submission": isnotnull(PERIOD_START),
        "current": col("is_latest"),
        "usable": col(USABLE),
        "has_patient": isnotnull("has_code"),
        "has_code": col("has_code"),
        "has_name": col("is_listed"),
        "in_window": get_reporting_window(src.submissions, offset, lookback).covers(
            PERIOD_START
        ),
    }
    return count_funnel(joined_df, filters)


def contact_exclusion_funnel(
    spark: SparkSession, source: str, offset: int = 0, lookback: int | None = 1
) -> DataFrame:
    """Count the contact rows and pathways left after each filter of the interpreter report."""
    src = Sources(spark, source)
    referrals = (
        with_patient(get_pathway_rows(src), src, "left")
        .groupBy(*REFERRAL_KEY, PERIOD_START, PERIOD_END)
        .agg(
            F.min(PREFERRED_CODE).alias("least"),
            F.max(PREFERRED_CODE).alias("greatest"),
        )
    )
    treatment_code = col(TREATMENT_CODE)
    filters = {
        "all": lit(True),
        "has_usable_referral": isnotnull(PERIOD_START),
        "attended": attended(),
        "treatment": includes_treatment(),
        "in_period": in_period(CONTACT_DATE),
        "has_codes": treatment_code.isNotNull() & isnotnull("least"),
        "other_language": (treatment_code != col("least"))
        | (treatment_code != col("greatest")),
        "known_interpreter": col(INTERPRETER_CODE).isin(
            *codes.REPORTED_INTERPRETER_CODES
        ),
        "in_window": get_reporting_window(src.submissions, offset, lookback).covers(
            PERIOD_START
        ),
    }
    return count_funnel(
        join_salted(src.contacts, referrals, REFERRAL_KEY, "left"), filters
    )


def count_funnel(df: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Return one row per filter, counting the rows and pathways that pass it and all earlier ones.

    Each row is tagged with the number of steps it passes, so a single scan yields all counts.
    """
    failures = [
        when(~holds(condition), index)
        for index, condition in enumerate(filters.values())
    ]
    steps = range(1, len(filters) + 1)
    pathway_counts = (
        df.select("pathway_id", coalesce(*failures, lit(len(filters))).alias("passed"))
        .groupBy("pathway_id")
        .agg(*(count_if(col("passed") >= step).alias(f"kept_{step}") for step in steps))
    )
    step_structs = [
        struct(
            lit(step).alias("step"),
            lit(name).alias("step_name"),
            F.sum(f"kept_{step}").alias("rows_kept"),
            (F.sum(f"kept_{max(step - 1, 1)}") - F.sum(f"kept_{step}")).alias(
                "rows_lost"
            ),
            count_if(isnotnull("pathway_id") & (col(f"kept_{step}") > 0)).alias(
                "pathways"
            ),
        )
        for step, name in zip(steps, filters)
    ]
    return (
        pathway_counts.agg(array(*step_structs).alias("funnel"))
        .select(inline("funnel"))
        .fillna(0)
    )


def treatment_count_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """List discharged pathways whose stated session count or first date differs from contact data.

    Pathways referred before the earliest period are skipped, as their first contacts are missing.
    """
    src = Sources(spark, source)
    has_full_history = col(RECEIVED_ON) >= get_history_span(src.submissions).first_start
    stated_df = (
        get_pathway_rows(src)
        .filter(in_period(DISCHARGED_ON) & has_full_history)
        .groupBy("pathway_id")
        .agg(
            F.max(DISCHARGED_ON).alias("discharged_on"),
            F.max(STATED_SESSIONS).alias("stated_count"),
            F.min(FIRST_THERAPY_ON).alias("stated_first"),
        )
    )
    sessions_df = drop_null_rows(get_treatment_contacts(src), CONTACT_ID, CONTACT_DATE)
    counted_df = (
        join_salted(sessions_df, stated_df, ["pathway_id"], probe=src.contacts)
        .filter(col(CONTACT_DATE) <= col("discharged_on"))
        .groupBy("pathway_id")
        .agg(
            count_distinct(CONTACT_ID).alias("counted"),
            F.min(CONTACT_DATE).alias("counted_first"),
        )
    )
    count_matches = col("stated_count").eqNullSafe(col("counted"))
    first_date_matches = col("stated_first").eqNullSafe(col("counted_first"))
    return (
        stated_df.join(counted_df, "pathway_id", "left")
        .fillna(0, "counted")
        .filter(~(count_matches & first_date_matches))
        .select(
            "pathway_id",
            "discharged_on",
            "stated_count",
            "counted",
            "stated_first",
            "counted_first",
        )
    )
