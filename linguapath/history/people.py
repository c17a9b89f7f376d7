"""Preferred language history and person id linkage across submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, max_by

from linguapath.folders import table_path
from linguapath.operators.graphs import connected_components
from linguapath.operators.populations import (
    get_current_referrals,
    get_usable_referrals,
    with_language,
    with_patient,
)
from linguapath.operators.rows import distinct_rows, drop_null_rows
from linguapath.operators.sequences import number_runs
from linguapath.operators.skew import join_salted
from linguapath.sinks.tables import materialize_table, staging
from linguapath.sources.reader import Sources


def preferred_language_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each person's preferred language as non-overlapping validity intervals (SCD Type 2).

    Each month takes its language code from its latest record. An interval lasts until the next one
    begins, spanning months with no records for the person, and the last interval is open-ended.
    """
    src = Sources(spark, source)
    monthly_languages = (
        drop_null_rows(with_language(get_usable_referrals(src), src), "person_id")
        .groupBy("person_id", "month")
        .agg(max_by("language_code", "record_number").alias("language_code"))
    )
    history = (
        number_runs(monthly_languages, "person_id", "month", "language_code")
        .groupBy("person_id", "run", "language_code")
        .agg(
            F.min("month").alias("valid_from"),
            max_by("next_time", "month").alias("valid_to"),
            count("*").alias("months_seen"),
        )
        .select("person_id", "valid_from", "valid_to", "language_code", "months_seen")
    )
    return materialize_table(
        history, table_path(spark, target, "preferred_language_history")
    )


def linked_person_groups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Group person ids linked directly or transitively by shared pathways, and write the groups.

    A group with multiple ids indicates either a duplicated person or wrongly linked people.
    """
    src = Sources(spark, source)
    referrals = drop_null_rows(
        with_patient(get_current_referrals(src), src), "person_id"
    )
    with staging(spark) as stage:
        person_pathways = stage(distinct_rows(referrals, "person_id", "pathway_id"))
        labels = connected_components(_build_person_edges(person_pathways), stage).toDF(
            "person_id", "label"
        )
        labelled = join_salted(person_pathways, labels, ["person_id"], "left")
        members = stage(labelled.withColumn("label", coalesce("label", "person_id")))
        groups = members.groupBy("label").agg(
            F.min("person_id").alias("group_id"),
            count_distinct("person_id").alias("group_size"),
            count_distinct("pathway_id").alias("group_pathways"),
        )
        person_labels = distinct_rows(members, "person_id", "label")
        person_groups = join_salted(
            person_labels, groups, ["label"], probe=members
        ).drop("label")
        return materialize_table(
            person_groups, table_path(spark, target, "person_groups")
        )


def _build_person_edges(person_pathways: DataFrame) -> DataFrame:
    """Connect everyone on a shared pathway with an edge to that pathway's minimum person id."""
    shared_pathways = (
        drop_null_rows(person_pathways, "pathway_id")
        .groupBy("pathway_id")
        .agg(F.min("person_id").alias("one"), count("*").alias("people"))
        .filter(col("people") > 1)
    )
    return join_salted(person_pathways, shared_pathways, ["pathway_id"]).select(
        "one", col("person_id").alias("other")
    )
