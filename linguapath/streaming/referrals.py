"""Streaming jobs for referrals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from linguapath import codes
from linguapath.columns import (
    CONTACT_DATE,
    DISCHARGED_ON,
    FIRST_THERAPY_ON,
    PERIOD_END,
    RECEIVED_ON,
    REFERRAL_KEY,
)
from linguapath.functions.conditions import waiting_at_period_end
from linguapath.functions.dates import wait_days
from linguapath.operators.filters import filter_attended_treatments
from linguapath.operators.joins import join_patient
from linguapath.operators.populations import (
    get_new_referrals,
    get_pathway_rows,
    get_referral_contacts,
)
from linguapath.operators.pruning import prune_by_keys
from linguapath.operators.rows import drop_null_rows
from linguapath.plans.top_languages import (
    rank_languages,
    get_referred_pathways_by_language,
    top_k_per_month,
)
from linguapath.sinks.tables import materialize_table, read_table
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DATE, INT, STRING, schema_of
from linguapath.streaming.batch_tables import (
    IncrementalDistinctCounter,
    MergeOnReadTable,
    newest_per_pathway,
)
from linguapath.streaming.job import StreamJob

ALERTS_SCHEMA = schema_of(
    pathway_id=STRING, first_breach=DATE, longest_wait_days=INT, status=STRING
)


class TopLanguages(StreamJob):
    """Maintains the ``ranking`` table of each month's top languages by referral count."""

    name = "top_languages_stream"
    streamed_tables = ("referrals",)
    ranking_schema = schema_of(
        month=DATE, language_rank=INT, preferred_lang=STRING, count_referrals=BIGINT
    )

    @property
    def tally(self) -> IncrementalDistinctCounter:
        """The running count of distinct referred pathways by month and language."""
        schema = schema_of(month=DATE, preferred_lang=STRING, pathway_id=STRING)
        return IncrementalDistinctCounter(
            self.spark, self.folder, schema, ("month", "preferred_lang")
        )

    def transform(self, sources: Sources) -> DataFrame:
        return get_new_referrals(sources).select("month", "pathway_id", "record_number")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Joining patients here, not in the streaming plan, lets the join be pruned and salted.
        patients = prune_by_keys(self.src.patients, batch_df, "record_number")
        referred_pathways = get_referred_pathways_by_language(
            join_patient(batch_df, patients), self.src.languages
        )
        self.tally.add(referred_pathways, batch_id)
        counts = self.tally.totals().withColumnRenamed("count", "count_referrals")
        ranking = top_k_per_month(rank_languages(counts)).select(
            *self.ranking_schema.names
        )
        materialize_table(ranking, f"{self.folder}/ranking")

    def result(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/ranking", self.ranking_schema)


class LongWaitAlerts(StreamJob):
    """Raises an alert for each pathway seen waiting over 18 weeks, and tracks its status.

    A few bytes of state are kept for every pathway, because rows can arrive out of order: a
    treatment may arrive before the breach.
    """

    name = "long_wait_alerts"
    streamed_tables = ("referrals",)
    output_mode = "update"

    @property
    def alerts(self) -> MergeOnReadTable:
        """The table of open and closed alerts."""
        return MergeOnReadTable(
            self.spark, f"{self.folder}/alerts", ALERTS_SCHEMA, newest_per_pathway
        )

    def transform(self, sources: Sources) -> DataFrame:
        return build_alerts(wait_marks(get_pathway_rows(sources)))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.update(drop_null_rows(batch_df, "first_breach"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def wait_marks(referrals: DataFrame) -> DataFrame:
    """Derive each referral row's wait indicators: 18-week breach, treatment and discharge."""
    days_waited = wait_days(RECEIVED_ON, PERIOD_END)
    is_breach = waiting_at_period_end() & (days_waited > codes.EIGHTEEN_WEEKS)
    return referrals.select(
        *REFERRAL_KEY,
        when(is_breach, col(PERIOD_END)).alias("first_breach"),
        when(is_breach, days_waited).alias("longest_wait_days"),
        isnotnull(FIRST_THERAPY_ON).alias("treated"),
        isnotnull(DISCHARGED_ON).alias("discharged"),
    )


def merge_wait_marks(
    indicators: DataFrame, *group_cols: str, flags: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``wait_marks`` output to one row per group. The result can be re-aggregated.

    ``flags`` names extra boolean columns, each true for a group if it is true for any of its rows.
    """
    max_cols = ("longest_wait_days", "treated", "discharged", *flags)
    return indicators.groupBy(*group_cols).agg(
        F.min("first_breach").alias("first_breach"),
        *(F.max(column).alias(column) for column in max_cols),
    )


def build_alerts(indicators: DataFrame) -> DataFrame:
    """Build one ``ALERTS_SCHEMA`` row per pathway, with a null ``first_breach`` if no breach."""
    closed_status = when(col("treated"), "treated").when(
        col("discharged"), "discharged"
    )
    merged_df = merge_wait_marks(indicators, "pathway_id")
    return merged_df.withColumn("status", closed_status.otherwise("waiting")).select(
        *ALERTS_SCHEMA.names
    )


class FirstTreatment(StreamJob):
    """Maintains each pathway's wait to first treatment from the referral and contact streams.

    A stream-stream join would keep every row in state indefinitely. Aggregating the union instead
    keeps only two dates per pathway and version, and never produces joined row pairs.
    """

    name = "first_treatment"
    streamed_tables = ("referrals", "care_contacts")
    output_mode = "update"

    @property
    def pairs(self) -> MergeOnReadTable:
        """The table of each pathway's earliest treatment date and matching referral date."""
        schema = schema_of(pathway_id=STRING, received_on=DATE, first_treated_on=DATE)
        return MergeOnReadTable(
            self.spark, f"{self.folder}/pairs", schema, _get_earliest_treatment_pairs
        )

    def transform(self, sources: Sources) -> DataFrame:
        referrals = get_pathway_rows(sources).select(*REFERRAL_KEY, RECEIVED_ON)
        contacts = filter_attended_treatments(get_referral_contacts(sources))
        events = referrals.unionByName(
            contacts.select(*REFERRAL_KEY, CONTACT_DATE), allowMissingColumns=True
        )
        return events.groupBy(*REFERRAL_KEY).agg(
            F.min(RECEIVED_ON).alias("received_on"),
            F.min(CONTACT_DATE).alias("first_treated_on"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        complete_pairs = drop_null_rows(batch_df, "received_on", "first_treated_on")
        self.pairs.update(_get_earliest_treatment_pairs(complete_pairs), batch_id)

    def result(self) -> DataFrame:
        earliest_pairs = self.pairs.read()
        return earliest_pairs.withColumn(
            "wait_days", wait_days("received_on", "first_treated_on")
        )


def _get_earliest_treatment_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.groupBy("pathway_id")
        .agg(F.min(struct("first_treated_on", "received_on")).alias("pair"))
        .select("pathway_id", "pair.received_on", "pair.first_treated_on")
    )


def stream_top_languages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain each month's top 20 languages by referral count over a stream of referrals."""
    return TopLanguages(spark, source, target).replay()


def stream_long_wait_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the pathways seen waiting over 18 weeks in a stream of referrals, with their status."""
    return LongWaitAlerts(spark, source, target).replay()


def stream_first_treatment(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute each pathway's wait to first treatment from streams of referrals and contacts."""
    return FirstTreatment(spark, source, target).replay()
