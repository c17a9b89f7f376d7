"""Maintain a table of each pathway's latest state by upserting submissions as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from linguapath.columns import (
    DISCHARGED_ON,
    FIRST_THERAPY_ON,
    PERIOD_START,
    RECEIVED_ON,
    STATED_SESSIONS,
)
from linguapath.folders import table_path
from linguapath.functions.dates import month_start
from linguapath.operators.filters import (
    filter_latest_submissions,
    filter_usable_pathways,
)
from linguapath.operators.populations import join_selected_versions
from linguapath.operators.rows import drop_null_rows
from linguapath.operators.versions import split_by_arrival_quarter
from linguapath.sinks.journal import JournaledTable
from linguapath.sinks.tables import read_table, staging
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import BIGINT, DATE, INT, STRING, schema_of

# Deduplication keeps each pathway's highest row, ordered by these columns. Nulls sort lowest.
PRECEDENCE_COLUMNS = (
    PERIOD_START,
    "audit_id",
    DISCHARGED_ON,
    FIRST_THERAPY_ON,
    RECEIVED_ON,
    STATED_SESSIONS,
)

PATHWAY_STATE_SCHEMA = schema_of(
    pathway_id=STRING,
    first_month=DATE,
    last_month=DATE,
    reporting_period_start_date=DATE,
    audit_id=BIGINT,
    referral_request_received_date=DATE,
    therapy_session_first_date=DATE,
    serv_disch_date=DATE,
    treatment_care_contact_count=INT,
)


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per pathway, regardless of input batching, order or duplicates."""
    return (
        states.groupBy("pathway_id")
        .agg(
            F.min("first_month").alias("first_month"),
            F.max(struct(*PRECEDENCE_COLUMNS)).alias("last"),
        )
        .select("pathway_id", "first_month", "last.*")
        .withColumn("last_month", month_start(PERIOD_START))
        .select(*PATHWAY_STATE_SCHEMA.names)
    )


def merge_submissions(src: Sources, submissions: DataFrame, path: str) -> None:
    """Upsert the pathways from ``submissions`` into the table at ``path``.

    The table is partitioned by ``last_month``. Only partitions that contain or receive one of the
    batch's pathways are rewritten, so long-closed pathways are left untouched. A merge interrupted
    during the partition swap is completed by the next merge.
    """
    referrals = filter_usable_pathways(
        join_selected_versions(src.referrals, filter_latest_submissions(submissions))
    )
    batch_states = (
        drop_null_rows(referrals, "pathway_id")
        .withColumns({"first_month": col("month"), "last_month": col("month")})
        .select(*PATHWAY_STATE_SCHEMA.names)
    )
    table = JournaledTable(src.spark, path, PATHWAY_STATE_SCHEMA, "last_month")
    existing = table.read()
    with staging(src.spark) as stage:
        updates = stage(get_latest_states(batch_states))
        matched = existing.join(updates, "pathway_id", "left_semi")
        affected_months = (
            matched.unionByName(updates).agg(collect_set("last_month")).first()[0]
        )
        if affected_months:
            affected_rows = existing.filter(col("last_month").isin(affected_months))
            table.rewrite(
                get_latest_states(affected_rows.unionByName(updates)), affected_months
            )


def merge_pathway_state(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the pathway state table incrementally, batching submissions by arrival quarter.

    The last batch is replayed, as it would be after a restart; the merge is idempotent. A
    late-arriving row for an older period never overwrites a newer one.
    """
    src = Sources(spark, source)
    path = table_path(spark, target, "pathway_state")
    batches = split_by_arrival_quarter(filter_latest_submissions(src.submissions))
    for submissions in batches + batches[-1:]:
        merge_submissions(src, submissions, path)
    return read_table(spark, path, PATHWAY_STATE_SCHEMA).drop(PERIOD_START)
