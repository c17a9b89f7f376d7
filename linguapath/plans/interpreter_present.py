"""Treatment contacts not delivered in the preferred language, by interpreter type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    sort_array,
    struct,
    when,
)

from linguapath import codes
from linguapath.columns import (
    CONTACT_DATE,
    CONTACT_ID,
    INTERPRETER_CODE,
    PERIOD_START,
    PREFERRED_CODE,
    REFERRAL_KEY,
    TREATMENT_CODE,
)
from linguapath.folders import table_path
from linguapath.functions.classifiers import decode_interpreter
from linguapath.functions.dates import in_period, month_start
from linguapath.operators.filters import (
    filter_language_mismatches,
    filter_reportable_codes,
)
from linguapath.operators.joins import lookup_language
from linguapath.operators.pruning import apply_bloom_filter
from linguapath.operators.rows import distinct_rows, drop_null_rows
from linguapath.operators.skew import join_salted
from linguapath.plans.inputs import ReportInputs
from linguapath.plans.report import Report
from linguapath.sinks.tables import materialize_table
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DATE, STRING, schema_of


def get_treatments_in_period(inputs: ReportInputs) -> DataFrame:
    """Return attended treatments dated within their period, one row per treatment language name."""
    attended = inputs.contacts().filter("is_treatment")
    treatments = drop_null_rows(attended, TREATMENT_CODE).filter(
        in_period(CONTACT_DATE)
    )
    with_language = lookup_language(
        treatments, inputs.src.languages, TREATMENT_CODE, "treatment_lang"
    )
    return with_language.withColumn("month", month_start(PERIOD_START))


def get_preferred_languages(
    inputs: ReportInputs, pathways: DataFrame | None = None
) -> DataFrame:
    """Return the preferred languages per pathway and version, with at most two codes per name.

    A treatment code differs from at least one of a name's codes if and only if it differs from the
    minimum or the maximum. Keeping only those two bounds a pathway's row count by the size of the
    language lookup. If ``pathways`` is given (with their versions), a Bloom filter drops most
    other pathways before the shuffle.
    """
    referrals = drop_null_rows(inputs.referrals(), "pathway_id", PREFERRED_CODE)
    if pathways is not None:
        referrals = apply_bloom_filter(referrals, pathways, struct(*REFERRAL_KEY))
    min_max_codes = array_distinct(array(F.min(PREFERRED_CODE), F.max(PREFERRED_CODE)))
    return (
        lookup_language(
            referrals, inputs.src.languages, PREFERRED_CODE, "preferred_lang"
        )
        .groupBy(*REFERRAL_KEY, "preferred_lang")
        .agg(min_max_codes.alias(PREFERRED_CODE))
        .withColumn(PREFERRED_CODE, explode(PREFERRED_CODE))
    )


def count_contacts_by_interpreter(
    treatments: DataFrame, inputs: ReportInputs
) -> DataFrame:
    """Count language-mismatched contacts with a non-null ID, by month and interpreter type.

    A contact counts once per preferred language name that it mismatches, and a catch-all pathway
    can have every name. Contacts submitted in the same versions with the same codes mismatch the
    same names, so they are pre-aggregated and only their counts are joined to the names.
    """
    version_codes = sort_array(collect_set(struct("audit_id", TREATMENT_CODE)))
    group_cols = (*inputs.by, "month", "pathway_id", INTERPRETER_CODE)
    # Rows with a null ID are not counted, so they need not be collected into a single group.
    null_id_split_key = when(isnull(CONTACT_ID), col(TREATMENT_CODE))
    contact_counts = (
        treatments.groupBy(
            *group_cols, CONTACT_ID, CONTACT_DATE, "treatment_lang", null_id_split_key
        )
        .agg(version_codes.alias("sent_as"))
        .groupBy(*group_cols, "sent_as")
        .agg(count(CONTACT_ID).alias("contacts"))
    )
    exploded = contact_counts.select("*", inline("sent_as"))
    preferred_languages = get_preferred_languages(inputs, treatments)
    joined = join_salted(
        exploded, preferred_languages, REFERRAL_KEY, probe=inputs.stored_contacts
    )
    return (
        distinct_rows(
            filter_language_mismatches(joined),
            *contact_counts.columns,
            "preferred_lang",
        )
        .groupBy(
            *inputs.by, "month", decode_interpreter(INTERPRETER_CODE).alias("variable")
        )
        .agg(F.sum("contacts").alias("count"))
    )


def interpreter_present(inputs: ReportInputs) -> DataFrame:
    """Count the window's language-mismatched contacts by reportable interpreter code."""
    reportable = filter_reportable_codes(
        get_treatments_in_period(inputs),
        INTERPRETER_CODE,
        codes.REPORTED_INTERPRETER_CODES,
    )
    return count_contacts_by_interpreter(reportable, inputs)


INTERPRETER_PRESENT = Report(
    name="interpreter_present",
    schema=schema_of(month=DATE, level=STRING, variable=STRING, count=BIGINT),
    labels=("variable",),
    plan=interpreter_present,
)


def report_interpreter_present(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    offset: int = 0,
    lookback: int | None = 1,
) -> DataFrame:
    """Publish monthly counts of treatments not in the preferred language, by interpreter type.

    Languages are compared by code, so a code missing from the lookup can still be a mismatch.
    """
    return INTERPRETER_PRESENT.publish(spark, source, target, offset, lookback)


def language_mismatch_contacts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Materialize every treatment contact not delivered in the preferred language, for all months.

    Each contact has one row per pair of language names, with a null name for a code missing from
    the lookup. Unlike the published report, this includes contacts with an unknown interpreter.
    """
    inputs = ReportInputs(Sources(spark, source))
    treatments = get_treatments_in_period(inputs)
    preferred_languages = get_preferred_languages(inputs)
    joined = join_salted(
        treatments, preferred_languages, REFERRAL_KEY, probe=inputs.stored_contacts
    )
    contacts = distinct_rows(
        filter_language_mismatches(joined),
        "month",
        "pathway_id",
        CONTACT_ID,
        CONTACT_DATE,
        "preferred_lang",
        "treatment_lang",
        decode_interpreter(INTERPRETER_CODE).alias("interpreter"),
    )
    return materialize_table(
        contacts, table_path(spark, target, "language_mismatch_contacts")
    )
