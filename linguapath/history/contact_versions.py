"""Load the latest contacts for each provider month and detect changes between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    when,
)

from linguapath.columns import (
    ATTENDANCE_CODE,
    CONTACT_DATE,
    CONTACT_ID,
    INTERPRETER_CODE,
    SUBMISSION_KEY,
    TREATMENT_CODE,
)
from linguapath.folders import resolve_output_folder
from linguapath.operators.populations import join_selected_versions
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.skew import join_dimension
from linguapath.operators.versions import (
    split_by_arrival_quarter,
    get_latest_versions,
    with_adjacent_versions,
)
from linguapath.sinks.tables import cluster_for_write, read_table, replace_partitions
from linguapath.sources.cleaning import normalize_codes
from linguapath.sources.reader import Sources, scan_source
from linguapath.sources.schemas import BIGINT, SOURCE_SCHEMAS, TIMESTAMP, schema_of

LOADED_VERSIONS_SCHEMA = schema_of(
    unique_submission_id=BIGINT, audit_id=BIGINT, submitted_at=TIMESTAMP
)

# A contact has changed if any of these columns differs between two versions.
CONTACT_CONTENT_COLUMNS = (
    "pathway_id",
    CONTACT_DATE,
    ATTENDANCE_CODE,
    "app_type",
    TREATMENT_CODE,
    INTERPRETER_CODE,
    "duration_minutes",
)


def load_contact_versions(
    contacts: DataFrame, submissions: DataFrame, target: str
) -> None:
    """Overwrite each submission's provider-month partition, unless a newer version is loaded.

    ``target/care_contacts`` has one partition per provider month, so no other rows are rewritten.
    ``target/loaded_versions`` logs loaded versions, including those without contacts. It is written
    last, so an interrupted load is retried on the next run.
    """
    load_log_path = f"{target}/loaded_versions"
    loaded = read_table(contacts.sparkSession, load_log_path, LOADED_VERSIONS_SCHEMA)
    latest_versions = get_latest_versions(
        submissions.select(*loaded.columns).unionByName(loaded)
    )
    new_versions = latest_versions.join(loaded, "audit_id", "left_anti")
    submission_ids, audit_ids = new_versions.agg(
        *map(collect_set, SUBMISSION_KEY)
    ).first()
    if not submission_ids:
        return
    submissions_to_load = submissions.filter(col("audit_id").isin(audit_ids))
    new_contacts = join_selected_versions(contacts, submissions_to_load).select(
        *contacts.columns
    )
    clustered = cluster_for_write(new_contacts, "unique_submission_id")
    replace_partitions(
        clustered, f"{target}/care_contacts", "unique_submission_id", submission_ids
    )
    submissions_to_load.select(*loaded.columns).write.mode("append").parquet(
        load_log_path
    )


def replace_resubmitted_contacts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load contacts in arrival order, with each resubmission overwriting its provider month.

    Submissions are batched by arrival quarter and ``is_latest`` is ignored. Returns a summary of
    each version that has rows in the final table.
    """
    target = resolve_output_folder(spark, target)
    contacts = scan_source(spark, source, "care_contacts")
    for submissions in split_by_arrival_quarter(
        scan_source(spark, source, "submissions")
    ):
        load_contact_versions(contacts, submissions, target)
    stored = read_table(
        spark, f"{target}/care_contacts", SOURCE_SCHEMAS["care_contacts"]
    )
    return stored.groupBy(*SUBMISSION_KEY).agg(
        count("*").alias("stored_rows"),
        count_distinct(CONTACT_ID).alias("contact_ids"),
        F.min(CONTACT_DATE).alias("first_date"),
        F.max(CONTACT_DATE).alias("last_date"),
    )


def resubmission_changes(spark: SparkSession, source: str) -> DataFrame:
    """List the contacts that each resubmission added, removed or changed.

    Versions of a contact are compared as sets of distinct cleaned rows, so exact duplicates do not
    count as changes. Each row is tagged as the old or new side of a comparison and then aggregated,
    which needs only one scan and avoids a self-join on contacts.
    """
    src = Sources(spark, source)
    resubmissions = drop_null_rows(
        with_adjacent_versions(src.submissions), "previous_audit_id"
    )
    comparison_versions = resubmissions.select(
        "unique_submission_id",
        "previous_audit_id",
        col("audit_id").alias("new_audit_id"),
        explode(array("previous_audit_id", "audit_id")).alias("audit_id"),
    )
    contacts = normalize_codes(src.as_sent("care_contacts"), all_lower=True)
    tagged = join_dimension(
        drop_null_rows(contacts, CONTACT_ID), comparison_versions, SUBMISSION_KEY
    )
    comparison_key = ("new_audit_id", CONTACT_ID, "previous_audit_id")
    is_new = col("audit_id") == col("new_audit_id")
    change_type = when(~col("in_old"), "added").when(~col("in_new"), "removed")
    return (
        tagged.groupBy(*comparison_key, *CONTACT_CONTENT_COLUMNS)
        .agg(bool_or(~is_new).alias("old"), bool_or(is_new).alias("new"))
        .groupBy(*comparison_key)
        .agg(
            bool_or("old").alias("in_old"),
            bool_or("new").alias("in_new"),
            bool_or(col("old") != col("new")).alias("differs"),
        )
        .filter("differs")
        .select(*comparison_key, change_type.otherwise("changed").alias("change"))
        .withColumnRenamed("new_audit_id", "audit_id")
    )
