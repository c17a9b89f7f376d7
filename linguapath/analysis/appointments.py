"""Appointment sequences, gaps between sessions and attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    least,
    lit,
    right,
    row_number,
    try_divide,
)

from linguapath import codes
from linguapath.columns import ATTENDANCE_CODE, CONTACT_DATE, CONTACT_ID
from linguapath.folders import table_path
from linguapath.functions.dates import quarter_start, wait_days
from linguapath.operators.populations import (
    get_current_contacts,
    get_treatment_contacts,
    with_cohort,
    with_language,
)
from linguapath.operators.rows import distinct_rows, drop_null_rows
from linguapath.operators.sequences import number_events
from linguapath.sinks.tables import materialize_table, staging
from linguapath.sources.reader import Sources

# Session numbers are capped at this value, so gaps before later sessions share one bucket.
MAX_SESSION_NUMBER = 10


def treatment_contact_sequence(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each pathway's attended treatment contacts in sequence, with the days between them.

    Contacts are deduplicated first. Every pathway is numbered in full, including catch-all ids.
    """
    contact_cols = ("pathway_id", CONTACT_ID, CONTACT_DATE)
    contacts_df = drop_null_rows(
        get_treatment_contacts(Sources(spark, source)), *contact_cols
    )
    with staging(spark) as materialize:
        numbered_df = number_events(
            distinct_rows(contacts_df, *contact_cols),
            "pathway_id",
            CONTACT_DATE,
            CONTACT_ID,
            materialize,
        )
        sequence_df = numbered_df.select(
            "pathway_id",
            col("position").alias("session_number"),
            CONTACT_ID,
            CONTACT_DATE,
            wait_days("previous_day", CONTACT_DATE).alias("days_since_previous"),
            wait_days("first_day", CONTACT_DATE).alias("days_since_first"),
        )
        return materialize_table(
            sequence_df, table_path(spark, target, "treatment_contact_sequence")
        )


def session_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the days between consecutive treatment sessions, by cohort and session number.

    Same-day contacts count as one session, which limits each window partition to one row per date.
    """
    sources = Sources(spark, source)
    contacts_df = drop_null_rows(
        get_treatment_contacts(sources), "pathway_id", CONTACT_DATE
    )
    sessions_df = distinct_rows(
        with_cohort(contacts_df, sources), "pathway_id", "cohort", CONTACT_DATE
    )
    pathway_window = Window.partitionBy("pathway_id", "cohort").orderBy(CONTACT_DATE)
    session_number = least(row_number().over(pathway_window), lit(MAX_SESSION_NUMBER))
    gaps_df = sessions_df.select(
        "cohort",
        session_number.alias("session_number"),
        wait_days(lag(CONTACT_DATE).over(pathway_window), CONTACT_DATE).alias("gap"),
    )
    return (
        drop_null_rows(gaps_df, "gap")
        .groupBy("cohort", "session_number")
        .agg(
            count("*").alias("gaps"),
            avg("gap").alias("mean_days"),
            count_if(col("gap") > 28).alias("over_28_days"),
            count_if(col("gap") > 90).alias("over_90_days"),
            F.max("gap").alias("longest_days"),
        )
    )


def attendance_by_language(spark: SparkSession, source: str) -> DataFrame:
    """Count attended, missed and cancelled appointments by preferred language and quarter.

    ``missed_rate`` excludes cancellations.
    """
    sources = Sources(spark, source)
    attendance_code = col(ATTENDANCE_CODE)
    booked_df = drop_null_rows(
        get_current_contacts(sources), CONTACT_ID, CONTACT_DATE
    ).filter(attendance_code.isin(*codes.ATTENDANCE_CODES))
    normalized_code = right(attendance_code, lit(1)).alias(ATTENDANCE_CODE)
    codes_by_status = {
        "attended": codes.ATTENDED,
        "missed": codes.MISSED,
        "patient_cancelled": codes.PATIENT_CANCELLED,
        "provider_cancelled": codes.PROVIDER_CANCELLED,
    }
    with_language_df = with_language(booked_df, sources)
    return (
        distinct_rows(
            with_language_df, CONTACT_ID, CONTACT_DATE, "language_code", normalized_code
        )
        .groupBy("language_code", quarter_start(CONTACT_DATE).alias("quarter"))
        .agg(
            count("*").alias("booked"),
            *(
                count_if(attendance_code.isin(*values)).alias(status)
                for status, values in codes_by_status.items()
            ),
        )
        .withColumn(
            "missed_rate", try_divide("missed", col("attended") + col("missed"))
        )
    )
