"""Streaming job for submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, rank

from linguapath.columns import DISCHARGED_ON, RECEIVED_ON
from linguapath.functions.conditions import any_row
from linguapath.functions.dates import in_period
from linguapath.operators.filters import filter_usable_pathways
from linguapath.operators.joins import join_submission
from linguapath.operators.populations import restrict_sources_to_versions, with_cohort
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.versions import get_latest_versions
from linguapath.sinks.tables import materialize_table, read_table
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DATE, STRING, TIMESTAMP, schema_of
from linguapath.streaming.batch_tables import BATCH_ID, BatchPartitionedTable
from linguapath.streaming.job import StreamJob

COUNT_COLUMN_TYPES = {"active": BIGINT, "referred": BIGINT, "discharged": BIGINT}


class MonthlyActivityRefresh(StreamJob):
    """Refreshes the ``monthly_activity`` table whenever a submission arrives.

    Each version's referrals are counted once, when it arrives. The monthly figures are the sum
    over the latest version for each provider and month, so superseded versions are excluded.
    """

    name = "refresh_on_arrival"
    streamed_tables = ("submissions",)

    @property
    def version_counts(self) -> BatchPartitionedTable:
        """Each version's counts by cohort. A version without rows is stored with a null cohort."""
        schema = schema_of(
            unique_submission_id=BIGINT,
            audit_id=BIGINT,
            submitted_at=TIMESTAMP,
            month=DATE,
            cohort=STRING,
            **COUNT_COLUMN_TYPES,
        )
        return BatchPartitionedTable(
            self.spark, f"{self.folder}/version_counts", schema
        )

    def transform(self, sources: Sources) -> DataFrame:
        return sources.submissions

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        versions = get_latest_versions(batch_df)
        counts = versions.join(self._count_referrals(versions), "audit_id", "left")
        self.version_counts.write(counts, batch_id)
        materialize_table(self._monthly_activity(), f"{self.folder}/monthly_activity")

    def result(self) -> DataFrame:
        schema = schema_of(month=DATE, cohort=STRING, **COUNT_COLUMN_TYPES)
        return read_table(self.spark, f"{self.folder}/monthly_activity", schema)

    def _count_referrals(self, versions: DataFrame) -> DataFrame:
        src = restrict_sources_to_versions(self.src, versions)
        valid_referrals = filter_usable_pathways(
            join_submission(src.referrals, versions)
        )
        return (
            with_cohort(drop_null_rows(valid_referrals, "pathway_id"), src)
            .groupBy("audit_id", "month", "cohort", "pathway_id")
            .agg(
                any_row(in_period(RECEIVED_ON)).alias("referred"),
                any_row(in_period(DISCHARGED_ON)).alias("discharged"),
            )
            .groupBy("audit_id", "month", "cohort")
            .agg(
                count("*").alias("active"),
                count_if("referred").alias("referred"),
                count_if("discharged").alias("discharged"),
            )
        )

    def _monthly_activity(self) -> DataFrame:
        latest_version_window = Window.partitionBy("unique_submission_id").orderBy(
            desc("submitted_at"), desc("audit_id"), desc(BATCH_ID)
        )
        ranked_df = self.version_counts.read().withColumn(
            "age", rank().over(latest_version_window)
        )
        return (
            drop_null_rows(ranked_df.filter(col("age") == 1), "cohort")
            .groupBy("month", "cohort")
            .agg(*(F.sum(column).alias(column) for column in COUNT_COLUMN_TYPES))
        )


def stream_refresh_on_arrival(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh monthly activity over a stream of submissions, excluding superseded versions."""
    return MonthlyActivityRefresh(spark, source, target).replay()
