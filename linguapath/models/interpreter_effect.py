"""How much a professional interpreter changes recovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from linguapath import codes
from linguapath.columns import (
    AGE,
    CONTACT_DATE,
    CONTACT_ID,
    DISCHARGED_ON,
    FIRST_THERAPY_ON,
    INTERPRETER_CODE,
    RECEIVED_ON,
    RECOVERED,
)
from linguapath.folders import table_path
from linguapath.functions.classifiers import age_band
from linguapath.functions.conditions import at_caseness, holds, needed_interpreter
from linguapath.functions.dates import wait_days
from linguapath.functions.rates import Z_95
from linguapath.models.training import fit_logistic_regression, predicted_probability
from linguapath.operators.populations import (
    get_completed_courses,
    get_treatment_contacts,
    with_language,
)
from linguapath.operators.ranking import group_total
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.skew import join_salted
from linguapath.sinks.tables import materialize_table, staging
from linguapath.sources.reader import Sources

COVARIATES = ("language_code", "age_band", "provider_id", "wait_band")
REVIEW_COVARIATES = ("symptom_band", "english_level")
MAX_INTAKE_SCORE = 27
SCORES_PER_BAND = 2


def interpreter_effect_estimate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate the change in the recovery rate that comes with a professional interpreter.

    Among completed courses that needed an interpreter, those with a professional at half or more
    of such sessions are compared with the rest, who had a relative, another person or nobody.
    There is one row per ``method``:

    - ``propensity_weighted``, the main estimate, balances language, age, provider and wait with
      overlap weights (Li, Morgan and Zaslavsky, 2018) and uses every course.
    - ``exact_match`` compares only courses that agree in all four, and so needs no model.
    - ``unadjusted`` shows how much the other two correct.

    The data are observational, so a difference in anything else can still bias the estimate.
    """
    with staging(spark) as stage:
        courses = stage(get_courses_needing_interpreter(Sources(spark, source)))
        path = table_path(spark, target, "interpreter_effect")
        return materialize_table(estimate_treatment_effect(courses), path)


def interpreter_effect_at_follow_up(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate how a professional interpreter changes the recovery found at the later review.

    Professionals are booked for people with worse symptoms and less English, which only the review
    records. Courses and methods are those of ``interpreter_effect_estimate``, balanced on these
    two. A pathway's last entered review counts, if it has a finding.
    """
    src = Sources(spark, source)
    score = col("intake_score")
    symptom_band = when(
        score.between(0, MAX_INTAKE_SCORE), floor(score / SCORES_PER_BAND)
    )
    review = struct(
        "follow_up_id", "recovered", symptom_band.alias("band"), "english_level"
    )
    latest_reviews = (
        drop_null_rows(src.table("follow_ups"), "pathway_id")
        .groupBy("pathway_id")
        .agg(F.max(review).alias("last"))
        .select("pathway_id", "last.*")
        .withColumnRenamed("band", "symptom_band")
        .fillna(-1, list(REVIEW_COVARIATES))
    )
    arms = get_courses_needing_interpreter(src).select("pathway_id", "professional")
    with staging(spark) as stage:
        courses = stage(
            arms.join(drop_null_rows(latest_reviews, "recovered"), "pathway_id")
        )
        path = table_path(spark, target, "interpreter_effect_at_follow_up")
        return materialize_table(
            estimate_treatment_effect(courses, REVIEW_COVARIATES), path
        )


def get_courses_needing_interpreter(src: Sources) -> DataFrame:
    """Return ``COVARIATES``, ``professional`` and ``recovered`` of courses needing an interpreter.

    Uses each pathway's latest completed course and only sessions on or before its discharge date.
    """
    wait = wait_days(RECEIVED_ON, FIRST_THERAPY_ON)
    wait_band = (
        when(wait > codes.EIGHTEEN_WEEKS, "over 18 weeks")
        .when(wait > codes.SIX_WEEKS, "over 6 weeks")
        .when(wait > codes.SIX_WEEKS / 2, "over 3 weeks")
        .when(wait >= 0, "up to 3 weeks")
    )
    completion = struct(
        DISCHARGED_ON,
        "record_number",
        holds(RECOVERED).alias("recovered"),
        "language_code",
        "provider_id",
        coalesce(age_band(AGE), lit("unknown")).alias("age_band"),
        coalesce(wait_band, lit("unknown")).alias("wait_band"),
    )
    courses = (
        with_language(get_completed_courses(src).filter(at_caseness()), src)
        .filter(col("language_code") != codes.ENGLISH)
        .groupBy("pathway_id")
        .agg(F.max(completion).alias("last"))
        .select("pathway_id", "last.*")
    )
    sessions = drop_null_rows(get_treatment_contacts(src), CONTACT_ID).filter(
        needed_interpreter()
    )
    is_professional = col(INTERPRETER_CODE) == codes.PROFESSIONAL_INTERPRETER
    discharges = courses.select("pathway_id", DISCHARGED_ON)
    arms = (
        join_salted(sessions, discharges, ["pathway_id"], probe=src.contacts)
        .filter(col(CONTACT_DATE) <= col(DISCHARGED_ON))
        .groupBy("pathway_id", CONTACT_ID)
        .agg(bool_or(is_professional).alias("professional"))
        .groupBy("pathway_id")
        .agg((2 * count_if("professional") >= count("*")).alias("professional"))
    )
    joined = courses.join(arms, "pathway_id")
    return joined.select("pathway_id", *COVARIATES, "professional", "recovered")


def estimate_treatment_effect(
    courses: DataFrame, covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """Estimate the recovery rate difference between the treated and control arms, per method."""
    is_treated = col("professional")
    size = col("size")
    cells = courses.groupBy(*covariates, "professional").agg(
        count("*").alias("size"), count_if("recovered").alias("recovered")
    )
    other_arm_size = group_total("size", *covariates) - size
    propensity = predicted_probability()
    weights = {
        "propensity_weighted": when(is_treated, 1 - propensity).otherwise(propensity),
        "exact_match": when(is_treated, signum(other_arm_size)).otherwise(
            other_arm_size / size
        ),
        "unadjusted": lit(1.0),
    }
    weighted = (
        fit_logistic_regression(courses, covariates, is_treated)
        .transform(cells)
        .withColumns(weights)
        .unpivot(
            ["professional", "size", "recovered"], list(weights), "method", "weight"
        )
    )
    treated_count, treated_rate, treated_variance = _arm_aggregates(is_treated)
    control_count, control_rate, control_variance = _arm_aggregates(~is_treated)
    effect = treated_rate - control_rate
    std_error = sqrt(treated_variance + control_variance)
    return weighted.groupBy("method").agg(
        treated_count.alias("courses_with"),
        control_count.alias("courses_without"),
        treated_rate.alias("recovery_with"),
        control_rate.alias("recovery_without"),
        effect.alias("effect"),
        std_error.alias("std_error"),
        (effect - Z_95 * std_error).alias("effect_low"),
        (effect + Z_95 * std_error).alias("effect_high"),
    )


def _arm_aggregates(in_arm: Column) -> tuple[Column, Column, Column]:
    """Return aggregates for one arm: courses used, weighted recovery rate and its variance."""
    weight = when(in_arm, col("weight")).otherwise(0)
    size = col("size")
    rate = try_divide(F.sum(weight * col("recovered")), F.sum(weight * size))
    effective_size = try_divide(F.sum(weight * size) ** 2, F.sum(weight**2 * size))
    # Agresti-Caffo adjustment: add one success and one failure so that the variance of a small
    # arm is not understated.
    adjusted_rate = (rate * effective_size + 1) / (effective_size + 2)
    variance = adjusted_rate * (1 - adjusted_rate) / (effective_size + 2)
    return F.sum(when(weight > 0, size).otherwise(0)), rate, variance
