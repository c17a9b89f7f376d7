"""Streaming jobs for care contacts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from linguapath import codes
from linguapath.columns import CONTACT_DATE, CONTACT_ID, INTERPRETER_CODE, PERIOD_START
from linguapath.functions.dates import month_start, wait_days, week_start
from linguapath.operators.filters import filter_latest_submissions
from linguapath.operators.joins import join_submission
from linguapath.operators.populations import (
    get_interpreter_contacts,
    get_treatment_contacts,
)
from linguapath.operators.rows import drop_null_rows
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DATE, SOURCE_SCHEMAS, STRING, schema_of
from linguapath.streaming.batch_tables import (
    BatchPartitionedTable,
    IncrementalDistinctCounter,
    MergeOnReadTable,
    newest_per_pathway,
)
from linguapath.streaming.job import StreamJob

# A gap of more than this many days between two treatment dates ends a spell.
MAX_SPELL_GAP_DAYS = 28


class ContactLanding(StreamJob):
    """Ingests the deduplicated raw contacts of current submissions, partitioned by month."""

    name = "contact_landing"
    streamed_tables = ("care_contacts",)

    @property
    def landed(self) -> BatchPartitionedTable:
        """The landing table of contacts, enriched with provider and period start."""
        submission_fields = schema_of(
            provider_id=STRING, reporting_period_start_date=DATE, month=DATE
        )
        schema = StructType([*SOURCE_SCHEMAS["care_contacts"], *submission_fields])
        return BatchPartitionedTable(
            self.spark, f"{self.folder}/care_contacts", schema, ("month",)
        )

    def transform(self, sources: Sources) -> DataFrame:
        raw_contacts = sources.as_sent("care_contacts")
        return join_submission(
            raw_contacts, filter_latest_submissions(sources.submissions)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.landed.append_unseen(batch_df, batch_id, scope=["month", "audit_id"])

    def result(self) -> DataFrame:
        return (
            self.landed.read()
            .groupBy("month", "provider_id")
            .agg(
                count("*").alias("stored_rows"),
                count_if(col(CONTACT_DATE) < col(PERIOD_START)).alias("late_rows"),
                count_if(isnull(CONTACT_DATE)).alias("undated_rows"),
            )
        )


class WeeklyInterpreterUse(StreamJob):
    """Counts each provider's attended appointments that needed an interpreter, by week."""

    name = "weekly_interpreter_use"
    streamed_tables = ("care_contacts",)

    @property
    def tally(self) -> IncrementalDistinctCounter:
        """The running count of distinct appointments by provider, day and interpreter code."""
        appointment_schema = schema_of(
            month=DATE,
            provider_id=STRING,
            unique_care_contact_id=STRING,
            care_cont_date=DATE,
            interpreter_present_ind=STRING,
        )
        group_cols = ("provider_id", CONTACT_DATE, INTERPRETER_CODE)
        return IncrementalDistinctCounter(
            self.spark, self.folder, appointment_schema, group_cols
        )

    def transform(self, sources: Sources) -> DataFrame:
        contacts = drop_null_rows(
            get_interpreter_contacts(sources), CONTACT_ID, CONTACT_DATE
        )
        month = month_start(CONTACT_DATE).alias("month")
        return contacts.select(
            month, "provider_id", CONTACT_ID, CONTACT_DATE, INTERPRETER_CODE
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tally.add(batch_df, batch_id)

    def result(self) -> DataFrame:
        def count_for_code(code: str) -> Column:
            return F.sum(when(col(INTERPRETER_CODE) == code, col("count")).otherwise(0))

        return (
            self.tally.totals()
            .groupBy("provider_id", week_start(CONTACT_DATE).alias("week_start"))
            .agg(
                F.sum("count").alias("needed"),
                count_for_code(codes.PROFESSIONAL_INTERPRETER).alias("professional"),
                count_for_code(codes.INTERPRETER_ABSENT).alias("absent"),
            )
            .withColumn("absent_share", col("absent") / col("needed"))
        )


class TreatmentSpells(StreamJob):
    """Sessionizes each pathway's treatment days into spells; late data can merge two spells.

    A pathway's state is its set of distinct dates, so it is bounded by the date range rather than
    the number of contacts. Each batch writes spells only for the pathways that it updated.
    """

    name = "treatment_spells"
    streamed_tables = ("care_contacts",)
    output_mode = "update"

    @property
    def spells(self) -> MergeOnReadTable:
        """The table of treatment spells for all pathways."""
        schema = schema_of(
            pathway_id=STRING, first_date=DATE, last_date=DATE, treatment_days=BIGINT
        )
        return MergeOnReadTable(
            self.spark, f"{self.folder}/spells", schema, newest_per_pathway
        )

    def transform(self, sources: Sources) -> DataFrame:
        contacts = drop_null_rows(
            get_treatment_contacts(sources), "pathway_id", CONTACT_DATE
        )
        days = sort_array(collect_set(CONTACT_DATE))
        return contacts.groupBy("pathway_id").agg(days.alias("days"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.spells.update(split_into_spells(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.spells.read()


def split_into_spells(pathways: DataFrame) -> DataFrame:
    """Split each pathway's sorted, distinct ``days`` at gaps over ``MAX_SPELL_GAP_DAYS``."""
    days = col("days")
    start_indexes = col("starts")

    def is_spell_start(index: Column) -> Column:
        return (index == 0) | (
            wait_days(get(days, index - 1), days[index]) > MAX_SPELL_GAP_DAYS
        )

    def build_spell(start: Column, spell_index: Column) -> Column:
        end = coalesce(get(start_indexes, spell_index + 1), size(days))
        return struct(
            days[start].alias("first_date"),
            days[end - 1].alias("last_date"),
            (end - start).cast("bigint").alias("treatment_days"),
        )

    indexes = sequence(lit(0), size(days) - 1)
    with_starts_df = pathways.withColumn("starts", F.filter(indexes, is_spell_start))
    return with_starts_df.select(
        "pathway_id", inline(F.transform(start_indexes, build_spell))
    )


def stream_contact_landing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest and deduplicate a stream of contacts, and count them by month and provider."""
    return ContactLanding(spark, source, target).replay()


def stream_weekly_interpreter_use(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Monitor each provider's weekly interpreter use and absences over a stream of contacts."""
    return WeeklyInterpreterUse(spark, source, target).replay()


def stream_treatment_spells(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Group a stream of contacts into spells of care, split at gaps of over four weeks."""
    return TreatmentSpells(spark, source, target).replay()
