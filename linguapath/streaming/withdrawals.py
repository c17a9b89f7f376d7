"""Streaming job that consumes the ``is_latest`` change log rather than assuming a static flag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, struct, when
from pyspark.sql.types import StructType

from linguapath.columns import PERIOD_START, REFERRAL_KEY
from linguapath.folders import scratch_folder
from linguapath.functions.dates import month_start
from linguapath.operators.filters import (
    filter_latest_submissions,
    filter_usable_pathways,
)
from linguapath.operators.joins import join_submission
from linguapath.operators.rows import distinct_rows, drop_null_rows
from linguapath.operators.skew import join_dimension
from linguapath.operators.versions import last_flag_changes
from linguapath.session import run_concurrently
from linguapath.sinks.tables import (
    cluster_for_write,
    materialize_table,
    read_table,
    replace_partitions,
    staging,
)
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    SOURCE_SCHEMAS,
    STRING,
    TIMESTAMP,
    schema_of,
)
from linguapath.streaming.batch_tables import (
    BATCH_ID,
    BatchPartitionedTable,
    MergeOnReadTable,
    newest_per_pathway,
)
from linguapath.streaming.job import StreamJob
from linguapath.streaming.referrals import (
    ALERTS_SCHEMA,
    build_alerts,
    merge_wait_marks,
    wait_marks,
)

CONTACTS_SCHEMA = StructType([*SOURCE_SCHEMAS["care_contacts"], *schema_of(month=DATE)])
FLAG_CHANGES_SCHEMA = schema_of(
    change_id=BIGINT, audit_id=BIGINT, changed_at=TIMESTAMP, is_latest=BOOLEAN
)
WAIT_MARKS_SCHEMA = schema_of(
    pathway_id=STRING,
    audit_id=BIGINT,
    first_breach=DATE,
    longest_wait_days=INT,
    treated=BOOLEAN,
    discharged=BOOLEAN,
)


class WithdrawnSubmissions(StreamJob):
    """Keeps the ``care_contacts`` and long-wait ``alerts`` tables in sync with current versions.

    Every version's distinct contacts and per-pathway wait indicators are retained regardless of its
    flag. From those, a batch recomputes only the months and pathways affected by a new row or a
    flag change, so withdrawals, reinstatements and late rows are all handled the same way.
    """

    name = "withdrawn_submissions"
    streamed_tables = ("submission_flag_changes", "care_contacts", "referrals")

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        super().__init__(spark, source, target)
        self.alerts = MergeOnReadTable(
            spark, f"{self.folder}/alerts", ALERTS_SCHEMA, _get_active_alerts
        )
        self._flags = MergeOnReadTable(
            spark, f"{self.folder}/flags", FLAG_CHANGES_SCHEMA, last_flag_changes
        )
        self._held = BatchPartitionedTable(
            spark, f"{self.folder}/held_contacts", CONTACTS_SCHEMA, ("month",)
        )
        self._marks = BatchPartitionedTable(
            spark, f"{self.folder}/wait_marks", WAIT_MARKS_SCHEMA
        )

    def ready_versions(self) -> DataFrame:
        return self.src.submissions

    def landed(self) -> DataFrame:
        """Return the deduplicated raw contacts of the current versions."""
        return read_table(self.spark, f"{self.folder}/care_contacts", CONTACTS_SCHEMA)

    def transform(self, sources: Sources) -> DataFrame:
        versions = sources.submissions
        referrals = drop_null_rows(
            filter_usable_pathways(sources.referrals), "pathway_id"
        )
        contacts = join_submission(sources.as_sent("care_contacts"), versions)
        streams_by_kind = {
            "change": sources.flag_changes,
            "contact": contacts.select(*CONTACTS_SCHEMA.names),
            "marks": wait_marks(join_submission(referrals, versions)),
        }
        changes, contacts, indicators = (
            df.select(lit(kind).alias("kind"), struct("*").alias(kind))
            for kind, df in streams_by_kind.items()
        )
        return changes.unionByName(contacts, True).unionByName(indicators, True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark) as temp_dir, staging(self.spark) as stage:
            batch_df = materialize_table(batch_df, f"{temp_dir}/arrived", ["kind"])
            changes, contacts, indicators = (
                batch_df.filter(col("kind") == kind).select(f"{kind}.*")
                for kind in ("change", "contact", "marks")
            )
            write_tasks = (
                lambda: self._flags.update(last_flag_changes(changes), batch_id),
                lambda: self._held.append_unseen(
                    contacts, batch_id, ["month", "audit_id"]
                ),
                lambda: self._marks.write(
                    merge_wait_marks(indicators, *REFERRAL_KEY), batch_id
                ),
            )
            run_concurrently(self.spark, lambda task: task(), write_tasks)

            changed_versions = distinct_rows(changes, "audit_id").withColumn(
                "changed", lit(True)
            )
            flags = stage(self._flags.read().join(changed_versions, "audit_id", "left"))
            self._restate_contacts(flags, batch_id)
            self._restate_alerts(flags, batch_id)

    def result(self) -> DataFrame:
        # Aggregate before joining: aggregating the alerts' string column together with the contacts
        # would force Spark to sort every contact.
        return (
            self.landed()
            .groupBy("pathway_id")
            .agg(
                count("audit_id").alias("stored_rows"),
                F.max("audit_id").alias("last_audit_id"),
            )
            .join(self.alerts.read(), "pathway_id", "full")
            .fillna(0, "stored_rows")
        )

    def _restate_contacts(self, flags: DataFrame, batch_id: int) -> None:
        periods = self.src.submissions.select(
            "audit_id", month_start(PERIOD_START).alias("month")
        )
        all_months, changed_months = (
            join_dimension(periods, flags, ["audit_id"], "left")
            .agg(collect_set("month"), collect_set(when(col("changed"), col("month"))))
            .first()
        )
        affected_months = [
            m
            for m in all_months
            if m in changed_months or self._held.has_partition(batch_id, m)
        ]
        current_versions = filter_latest_submissions(flags)
        contacts = self._held.read().filter(col("month").isin(affected_months))
        output_df = cluster_for_write(
            _filter_by_versions(contacts, current_versions).select(
                *CONTACTS_SCHEMA.names
            ),
            "month",
        )
        replace_partitions(
            output_df, f"{self.folder}/care_contacts", "month", affected_months
        )

    def _restate_alerts(self, flags: DataFrame, batch_id: int) -> None:
        indicators = join_dimension(self._marks.read(), flags, ["audit_id"], "left")
        is_current = col("is_latest")
        is_affected = col("changed") | (col(BATCH_ID) == batch_id)
        # A non-current version flags its pathways for recomputation but contributes only nulls.
        indicator_cols = (
            name for name in WAIT_MARKS_SCHEMA.names if name not in REFERRAL_KEY
        )
        masked_df = indicators.filter(is_current | col("changed")).select(
            "pathway_id",
            is_affected.alias("touched"),
            *(when(is_current, col(name)).alias(name) for name in indicator_cols),
        )
        merged_df = merge_wait_marks(masked_df, "pathway_id", flags=["touched"])
        self.alerts.update(build_alerts(merged_df.filter("touched")), batch_id)


def _filter_by_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    return join_dimension(df, versions.select("audit_id"), ["audit_id"], "left_semi")


def _get_active_alerts(stored: DataFrame) -> DataFrame:
    """Return each pathway's latest alert, treating a null ``first_breach`` as a tombstone."""
    return drop_null_rows(newest_per_pathway(stored), "first_breach")


def stream_withdrawn_submission(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stream contacts and long-wait alerts, retracting them when their version is withdrawn.

    Returns each pathway's number of stored contacts, their latest version, and its alert if any.
    """
    return WithdrawnSubmissions(spark, source, target).replay()
