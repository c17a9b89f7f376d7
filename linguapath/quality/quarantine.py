"""Validate every submitted row and quarantine those that would be dropped or miscounted.

Rows are stored with their raw values. A single write produces the ``status=valid`` and
``status=quarantined`` partitions, each readable as a table, so every row is in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnull,
    lit,
    when,
)

from linguapath import codes
from linguapath.columns import (
    ATTENDANCE_CODE,
    COMPLETED,
    CONTACT_DATE,
    CONTACT_ID,
    DISCHARGED_ON,
    FIRST_THERAPY_ON,
    INTERPRETER_CODE,
    NOT_CASENESS,
    PERIOD_END,
    RECEIVED_ON,
    RECOVERED,
    REFERRAL_FLAGS,
    REFERRAL_KEY,
    SUBMISSION_KEY,
)
from linguapath.folders import table_path
from linguapath.operators.joins import join_patient, join_submission
from linguapath.operators.pruning import split_by_bloom_filter
from linguapath.operators.rows import distinct_rows, drop_null_rows
from linguapath.operators.skew import bounded_task_size, join_salted
from linguapath.sinks.tables import materialize_table, unsorted_writes
from linguapath.sources.cleaning import clean_column, normalize_flag_text
from linguapath.sources.reader import Sources

VALID = "valid"
QUARANTINED = "quarantined"


def referral_error_conditions() -> dict[str, Column]:
    """Return the error conditions for a joined referral row, in reporting order."""
    received_on = col(RECEIVED_ON)
    invalid_flags = [
        ~normalize_flag_text(flag).isin("true", "false") for flag in REFERRAL_FLAGS
    ]
    return {
        "no_pathway": isnull("pathway_id"),
        "no_submission": isnull(PERIOD_END),
        "no_patient": isnull("has_patient"),
        "no_received_date": received_on.isNull(),
        "treated_early": col(FIRST_THERAPY_ON) < received_on,
        "discharged_early": col(DISCHARGED_ON) < received_on,
        "bad_flag": greatest(*invalid_flags),
        "bad_end_code": ~clean_column("end_code").isin(*codes.END_CODE_LABELS),
        "completed_open": clean_column(COMPLETED) & isnull(DISCHARGED_ON),
        "recovered_not_case": clean_column(RECOVERED) & clean_column(NOT_CASENESS),
    }


def contact_error_conditions() -> dict[str, Column]:
    """Return the error conditions for a joined contact row. The first match sets ``verdict``."""
    attendance = clean_column(ATTENDANCE_CODE)
    return {
        "no_submission": isnull(PERIOD_END),
        "no_id": isnull(CONTACT_ID),
        "no_referral": isnull("has_referral"),
        "no_patient": isnull("has_patient"),
        "no_date": isnull(CONTACT_DATE),
        "after_period": col(CONTACT_DATE) > col(PERIOD_END),
        "bad_attendance": attendance.isNull()
        | ~attendance.isin(*codes.ATTENDANCE_CODES),
        "bad_interpreter": ~clean_column(INTERPRETER_CODE).isin(
            *codes.INTERPRETER_LABELS
        ),
    }


def quarantine_referrals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate all referral rows and return the quarantined ones with all of their errors."""
    src = Sources(spark, source)
    raw_df = src.as_sent("referrals")
    reasons = concat_ws(",", *_error_labels(referral_error_conditions()))
    path = table_path(spark, target, "checked_referrals")
    with bounded_task_size(raw_df, src.patients):
        checked_df = _join_references(raw_df, src).select(
            *raw_df.columns, reasons.alias("reasons")
        )
        stored_df = _store(checked_df, col("reasons") == "", path)
    return stored_df.filter(col("status") == QUARANTINED).select(
        "pathway_id", "record_number", *SUBMISSION_KEY, "reasons"
    )


def quarantine_contacts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate all contact rows and count the stored rows by provider and ``verdict``.

    Rows with no matching submission are counted under an empty ``provider_id``.
    """
    src = Sources(spark, source)
    raw_df = src.as_sent("care_contacts")
    referral_keys = distinct_rows(
        drop_null_rows(src.referrals, *REFERRAL_KEY), *REFERRAL_KEY
    )
    path = table_path(spark, target, "checked_contacts")
    with bounded_task_size(raw_df, src.referrals, src.patients):
        checked_df = _join_references(raw_df, src, referral_keys).select(
            *raw_df.columns,
            coalesce("provider_id", lit("")).alias("provider_id"),
            coalesce(*_error_labels(contact_error_conditions()), lit(VALID)).alias(
                "verdict"
            ),
        )
        stored_df = _store(checked_df, col("verdict") == VALID, path)
    return stored_df.groupBy("provider_id", "verdict").agg(
        count("*").alias("contact_rows")
    )


def _join_references(
    raw_df: DataFrame, src: Sources, referral_keys: DataFrame | None = None
) -> DataFrame:
    """Add submission columns, ``has_patient`` and, given ``referral_keys``, ``has_referral``.

    Each is null where its foreign key has no match. References are first checked on distinct keys
    only, so full rows are shuffled only if they may contain an orphan key.
    """

    def find_orphan_keys(parent_keys: DataFrame) -> DataFrame:
        return distinct_rows(raw_df, *parent_keys.columns).join(
            parent_keys, parent_keys.columns, "left_anti"
        )

    patient_keys = src.patients.select("record_number")
    match_flag = lit(True)
    references = {"has_patient": patient_keys} | (
        {} if referral_keys is None else {"has_referral": referral_keys}
    )
    suspect_df, matched_df = split_by_bloom_filter(
        raw_df, *map(find_orphan_keys, references.values())
    )
    if referral_keys is not None:
        referrals = referral_keys.withColumn("has_referral", match_flag)
        suspect_df = join_salted(suspect_df, referrals, REFERRAL_KEY, "left", raw_df)
    suspect_df = join_patient(
        suspect_df, patient_keys.withColumn("has_patient", match_flag), "left", raw_df
    )
    combined_df = suspect_df.unionByName(
        matched_df.withColumns(dict.fromkeys(references, match_flag))
    )
    return join_submission(combined_df, src.submissions, "left")


def _error_labels(error_conditions: dict[str, Column]) -> list[Column]:
    return [when(condition, name) for name, condition in error_conditions.items()]


def _store(checked_df: DataFrame, is_valid: Column, path: str) -> DataFrame:
    status = when(is_valid, VALID).otherwise(QUARANTINED)
    with unsorted_writes(checked_df.sparkSession):
        return materialize_table(
            checked_df.withColumn("status", status), path, ["status"]
        )
