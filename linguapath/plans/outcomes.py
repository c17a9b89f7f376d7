"""Outcomes for people whose preferred language is not English, by how that need was met."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from linguapath import codes
from linguapath.columns import (
    CONTACT_ID,
    INTERPRETER_CODE,
    PREFERRED_CODE,
    REFERRAL_KEY,
    TREATMENT_CODE,
)
from linguapath.functions.classifiers import language_cohort, language_treated
from linguapath.functions.rates import (
    improvement_rate,
    recovery_rate,
    reliable_recovery_rate,
)
from linguapath.operators.filters import filter_completed_in_period
from linguapath.operators.flags import OUTCOME_FLAGS, add_outcome_flags
from linguapath.operators.joins import join_contacts
from linguapath.operators.populations import get_referral_contacts
from linguapath.operators.pruning import apply_bloom_filter
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.skew import join_salted
from linguapath.plans.inputs import ReportInputs
from linguapath.plans.report import Report
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DATE, DOUBLE, STRING, schema_of


def get_non_english_courses(inputs: ReportInputs) -> DataFrame:
    """Return completed ``NotEng`` courses, with each outcome flag summed over duplicate rows."""
    return (
        _get_non_english_rows(inputs)
        .groupBy("month", *REFERRAL_KEY, PREFERRED_CODE)
        .agg(*(F.sum(flag).alias(flag) for flag in OUTCOME_FLAGS))
    )


def weight_courses_by_contacts(inputs: ReportInputs) -> DataFrame:
    """Return each course with its ``language_treated`` categories and their ``weight``.

    Every contact in a course's discharge submission, attended or not, adds a weight of 1. A course
    without contacts has a weight of 1 under ``Other``. Weights are only meaningful when summed:
    every contact with a language is first counted as not in the preferred language, then offset
    and reassigned to its actual category where the codes match. This avoids a cross join of
    preferred and treatment codes, however many a catch-all pathway has.
    """
    wildcard = array().cast("array<string>")
    other_language = lit(codes.TREATED_IN_OTHER_LANGUAGE)
    treatment_code = col(TREATMENT_CODE)

    def build_term(match_key: Column, label: Column, weight: int) -> Column:
        fields = {"match": match_key, "language_treated": label, "weight": lit(weight)}
        return struct(*(value.alias(name) for name, value in fields.items()))

    default_term = build_term(
        wildcard, when(treatment_code.isNotNull(), other_language), 1
    )
    matched_term = build_term(
        array(treatment_code),
        language_treated(treatment_code, treatment_code, INTERPRETER_CODE),
        1,
    )
    adjusted_terms = array(
        default_term,
        build_term(array(treatment_code), other_language, -1),
        matched_term,
    )
    terms = when(treatment_code != codes.ENGLISH, adjusted_terms).otherwise(
        array(default_term)
    )
    key_cols = (*inputs.by, *REFERRAL_KEY)
    contact_weights = (
        apply_bloom_filter(
            inputs.contacts(),
            filter_completed_in_period(inputs.usable),
            col("pathway_id"),
        )
        .select(*key_cols, inline(terms))
        .groupBy(*key_cols, "match", "language_treated")
        .agg(F.sum("weight").alias("weight"))
    )
    courses = (
        _get_non_english_rows(inputs)
        .withColumn("match", explode(array(wildcard, array(PREFERRED_CODE))))
        .groupBy("month", *key_cols, "match")
        .agg(
            count("*").alias("courses"),
            *(F.sum(flag).alias(flag) for flag in OUTCOME_FLAGS),
        )
    )
    return (
        join_contacts(courses, contact_weights, "left", *inputs.by, "match")
        .filter(isnotnull("weight") | (col("match") == wildcard))
        .fillna({"weight": 1, "language_treated": codes.TREATED_OTHERWISE})
    )


def compute_weighted_sums(
    weighted_courses: DataFrame, *group_cols: str, **marks: str
) -> DataFrame:
    """Compute weighted sums of flag columns by month, category and ``group_cols``.

    ``marks`` maps each output column name to a flag column from ``weight_courses_by_contacts``.
    """
    sum_columns = {**marks, "courses": "courses"}
    return (
        weighted_courses.groupBy("month", "language_treated", *group_cols)
        .agg(
            *(
                F.sum(col(column) * col("weight")).alias(name)
                for name, column in sum_columns.items()
            )
        )
        .filter(col("courses") > 0)
        .drop("courses")
    )


def count_outcomes(weighted_courses: DataFrame, *by: str) -> DataFrame:
    """Compute weighted sums of the outcome flags by month and category."""
    count_columns = {
        "count_finished": "finished",
        "count_recovery": "recovered",
        "count_improvement": "improved",
        "count_reliable_recovery": "reliably_recovered",
        "count_not_caseness": "not_caseness",
    }
    return compute_weighted_sums(weighted_courses, *by, **count_columns)


def outcomes(inputs: ReportInputs) -> DataFrame:
    """Compute the window's contact-weighted outcome counts and rates."""
    return count_outcomes(weight_courses_by_contacts(inputs), *inputs.by).withColumns(
        {
            "percentage_recovery": recovery_rate(),
            "percentage_improvement": improvement_rate(),
            "percentage_reliable_recovery": reliable_recovery_rate(),
        }
    )


OUTCOMES = Report(
    name="outcomes",
    schema=schema_of(
        month=DATE,
        level=STRING,
        language_treated=STRING,
        count_recovery=BIGINT,
        count_improvement=BIGINT,
        count_reliable_recovery=BIGINT,
        percentage_recovery=DOUBLE,
        percentage_improvement=DOUBLE,
        percentage_reliable_recovery=DOUBLE,
    ),
    labels=("language_treated",),
    plan=outcomes,
)


def report_outcomes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    offset: int = 0,
    lookback: int | None = 1,
) -> DataFrame:
    """Publish recovery and improvement of the ``NotEng`` cohort, by how language needs were met.

    The figures are weighted by contacts, not by people: a pathway counts once per contact and can
    fall into several categories. ``outcomes_per_pathway`` counts each pathway once. The percentages
    are unrounded fractions, and are null where nobody recovered or improved.
    """
    return OUTCOMES.publish(spark, source, target, offset, lookback)


def outcomes_per_pathway(spark: SparkSession, source: str) -> DataFrame:
    """Count outcomes once per pathway and month, under its most frequent contact category.

    Ties go to the category whose name sorts first, and a pathway without contacts is ``Other``.
    """
    src = Sources(spark, source)
    courses = drop_null_rows(get_non_english_courses(ReportInputs(src)), "pathway_id")
    top_categories = (
        _classify_contacts(courses, src)
        .groupBy("month", "pathway_id", "language_treated")
        .agg((-count_distinct(CONTACT_ID)).alias("rarity"))
        .groupBy("month", "pathway_id")
        .agg(F.min(struct("rarity", "language_treated")).alias("commonest"))
    )
    flags = ("recovered", "improved", "not_caseness")
    category = coalesce("commonest.language_treated", lit(codes.TREATED_OTHERWISE))
    return (
        courses.groupBy("month", "pathway_id")
        .agg(*((F.max(flag) > 0).alias(flag) for flag in flags))
        .join(top_categories, ["month", "pathway_id"], "left")
        .groupBy("month", category.alias("language_treated"))
        .agg(
            count("*").alias("finished"),
            *(count_if(flag).alias(flag) for flag in flags),
        )
    )


def _get_non_english_rows(inputs: ReportInputs) -> DataFrame:
    completed = add_outcome_flags(filter_completed_in_period(inputs.referrals()))
    return completed.filter(language_cohort(PREFERRED_CODE) == codes.NOT_ENG)


def _classify_contacts(courses: DataFrame, src: Sources) -> DataFrame:
    """Assign each contact every category that results from its course's preferred codes.

    A course's rows can have conflicting preferred codes. Three codes are always enough to determine
    a contact's categories: the minimum, the maximum, and the one equal to the treatment code.
    """
    min_max_codes = courses.groupBy("month", *REFERRAL_KEY).agg(
        F.min(PREFERRED_CODE).alias("least_code"),
        F.max(PREFERRED_CODE).alias("greatest_code"),
    )
    code = col(PREFERRED_CODE)
    matching_codes = courses.select(
        *REFERRAL_KEY, code.alias(TREATMENT_CODE), code.alias("equal_code")
    )
    contacts = drop_null_rows(get_referral_contacts(src), CONTACT_ID)
    joined = join_salted(contacts, min_max_codes, REFERRAL_KEY, probe=src.contacts)
    joined = join_salted(
        joined,
        matching_codes,
        [*REFERRAL_KEY, TREATMENT_CODE],
        "left",
        probe=src.contacts,
    )
    candidate_codes = array(
        "least_code", "greatest_code", coalesce("equal_code", "least_code")
    )
    return joined.withColumn(
        PREFERRED_CODE, explode(array_distinct(candidate_codes))
    ).withColumn(
        "language_treated",
        language_treated(PREFERRED_CODE, TREATMENT_CODE, INTERPRETER_CODE),
    )
