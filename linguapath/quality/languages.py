"""Checks on language completeness and the lookup table, with suggestions for unknown values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from linguapath.columns import PREFERRED_CODE, TREATMENT_CODE
from linguapath.operators.filters import filter_known_languages
from linguapath.operators.joins import flag_listed_languages
from linguapath.operators.populations import get_current_contacts, get_current_referrals
from linguapath.operators.ranking import group_total
from linguapath.operators.rows import distinct_rows
from linguapath.operators.skew import join_dimension
from linguapath.sources.reader import Sources


def language_recording_completeness(spark: SparkSession, source: str) -> DataFrame:
    """Measure the completeness of preferred and treatment language by provider and month.

    Preferred language is measured on distinct patient records, treatment language on contact rows.
    """
    src = Sources(spark, source)
    record_keys = distinct_rows(
        get_current_referrals(src), "provider_id", "month", "record_number"
    )
    patients = record_keys.join(src.patients, "record_number")
    entries_df = _union_language_entries(
        patients, get_current_contacts(src), "provider_id", "month"
    )
    is_populated = coalesce("entry", lit("")) != ""
    is_listed = is_populated & col("is_listed")
    return (
        flag_listed_languages(entries_df, src.languages, "entry")
        .groupBy("provider_id", "month", "field")
        .agg(
            count_if(~is_populated).alias("missing"),
            count_if(is_listed).alias("listed"),
            count_if(is_populated & ~is_listed).alias("unlisted"),
            (count_if(is_listed) / count("*")).alias("listed_share"),
        )
    )


def language_lookup_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find lookup codes whose names distort the reports, and count the rows that use them.

    The reports count a code with ``several_names`` once per name, exclude one with ``no_name`` from
    the language report, and merge codes with a ``shared_name``. Only the first matching problem is
    returned for each code.
    """
    src = Sources(spark, source)
    name_count = count("language_name")
    problem = (
        when(count("*") > 1, "several_names")
        .when(name_count == 0, "no_name")
        .when(F.max("codes_of_name") > 1, "shared_name")
    )
    problem_codes = (
        src.languages.distinct()
        .withColumn("codes_of_name", group_total(lit(1), "language_name"))
        .groupBy(col("language_code").alias("entry"))
        .agg(problem.alias("problem"))
        .filter(isnotnull("problem"))
    )
    entries_df = _union_language_entries(src.patients, src.contacts)
    row_counts = _count_rows_per_entry(
        join_dimension(entries_df, problem_codes, ["entry"], "left_semi")
    )
    return (
        problem_codes.join(row_counts, "entry", "left")
        .fillna(0)
        .withColumnRenamed("entry", "language_code")
    )


def unknown_language_suggestions(
    spark: SparkSession, source: str, max_distance: int = 2
) -> DataFrame:
    """List language entries missing from the lookup, with a code suggested by fuzzy matching.

    Such entries are often a language name, possibly misspelt. The suggestion is the code of the
    closest name by Levenshtein distance, if one is within ``max_distance``.
    """
    src = Sources(spark, source)
    entries_df = _union_language_entries(src.patients, src.contacts).filter(
        col("entry") != ""
    )
    listed_codes = src.languages.select(col("language_code").alias("entry"))
    unknown_df = _count_rows_per_entry(
        join_dimension(entries_df, listed_codes, ["entry"], "left_anti")
    )
    # Edit distance is at least the length difference, so joining on length misses no match.
    lower_name = lower("language_name")
    candidate_lengths = sequence(
        length(lower_name) - max_distance, length(lower_name) + max_distance
    )
    names_df = filter_known_languages(src.languages, "language_name").select(
        col("language_code").alias("suggested_code"),
        lower_name.alias("name"),
        explode(candidate_lengths).alias("length"),
    )
    candidate = when(
        col("distance") <= max_distance, struct("distance", "suggested_code")
    )
    return (
        join_dimension(
            unknown_df.withColumn("length", length("entry")),
            names_df,
            ["length"],
            "left",
        )
        .withColumn("distance", levenshtein("entry", "name"))
        .groupBy(*unknown_df.columns)
        .agg(F.min(candidate).alias("nearest"))
        .select(*unknown_df.columns, "nearest.suggested_code", "nearest.distance")
    )


def _count_rows_per_entry(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy("entry").agg(
        count_if(col("field") == "preferred").alias("patient_rows"),
        count_if(col("field") == "treatment").alias("contact_rows"),
    )


def _union_language_entries(
    patients: DataFrame, contacts: DataFrame, *id_cols: str
) -> DataFrame:
    """Union both language columns into ``entry``, with ``field`` identifying the source column."""
    preferred_df, treatment_df = (
        df.select(*id_cols, lit(field).alias("field"), col(code_col).alias("entry"))
        for df, field, code_col in (
            (patients, "preferred", PREFERRED_CODE),
            (contacts, "treatment", TREATMENT_CODE),
        )
    )
    return preferred_df.unionByName(treatment_df)
