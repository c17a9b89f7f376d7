"""Scalability tests for large, skewed tables: partition balance, pruning and broadcast limits."""

import contextlib
import io
from collections import Counter
from datetime import date, timedelta
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from linguapath import folders
from linguapath.operators import populations, skew
from linguapath.operators.periods import get_reporting_window
from linguapath.operators.populations import get_current_contacts, with_language
from linguapath.operators.sequences import number_events
from linguapath.plans.avg_waits import AVG_WAITS
from linguapath.plans.inputs import ReportInputs
from linguapath.plans.interpreter_present import report_interpreter_present
from linguapath.plans.outcomes import weight_courses_by_contacts, report_outcomes
from linguapath.plans.refresh import REPORTS, backfill_all_reports
from linguapath.plans.top_languages import TOP_LANGUAGES, language_ranking
from linguapath.session import session_settings
from linguapath.sinks.tables import staging
from linguapath.sources.reader import Sources, scan_source
from tests.support import (
    MAR,
    FakeService,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    rows_of,
)


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_report_plan(spark, report, source):
    src = Sources(spark, source)
    return get_query_plan(
        report.compute(ReportInputs(src, get_reporting_window(src.submissions)))
    )


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share a hot key and a third have null keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 3 == 1, row_id)
    return spark.range(0, 6000, 1, 32).select(key.alias("key"), "id")


@pytest.fixture
def lookup(spark):
    rows = [(key, "first") for key in range(0, 6000, 7)] + [
        (7, "second"),
        (None, "keyless"),
    ]
    return create_df(spark, rows, "key long, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, facts, lookup, how):
    salted_df = skew.join_salted(facts, lookup, ["key"], how)
    assert_rows_equal(salted_df, rows_of(facts.join(lookup, "key", how)))


def test_salting_spreads_hot_and_null_keys_across_partitions(
    spark, as_if_large, facts, lookup
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew.join_salted(facts, lookup, ["key"], "left")
        key_partitions = joined_df.select("key", spark_partition_id()).collect()
    for hot_key in (7, None):
        partition_sizes = Counter(
            partition_id for key, partition_id in key_partitions if key == hot_key
        )
        assert max(partition_sizes.values()) < partition_sizes.total() / 3


def test_salted_join_rejects_full_outer_join(facts, lookup):
    with pytest.raises(ValueError, match="full join"):
        skew.join_salted(facts, lookup, ["key"], "full")


def test_dimension_is_broadcast_only_below_size_threshold(
    as_if_large, facts, lookup, monkeypatch
):
    assert "SortMergeJoin" not in get_query_plan(
        skew.join_dimension(facts, lookup, ["key"])
    )
    monkeypatch.setattr(skew, "MAX_DIMENSION_BYTES", 100)
    assert "SortMergeJoin" in get_query_plan(
        skew.join_dimension(facts, lookup, ["key"])
    )


def test_events_with_same_key_and_day_are_numbered_across_partitions(spark):
    start = date(2023, 1, 1)
    events = [
        ("hot", start + timedelta(max(0, n - 900) // 7), f"{n:04}") for n in range(1000)
    ]
    events += [(f"key {n // 3}", start - timedelta(n), "x") for n in range(200)]
    expected, days_by_key = [], {}
    for key, day, name in sorted(events):
        days = days_by_key.setdefault(key, [])
        previous = days[-1] if days else None
        days.append(day)
        expected.append((key, day, name, len(days), previous, days[0]))

    # AQE would otherwise coalesce this small dataset into a single partition.
    no_coalescing = session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    with no_coalescing, staging(spark) as stage:
        staged_dfs = []

        def stage_spy(df):
            staged_dfs.append(stage(df))
            return staged_dfs[-1]

        events_df = create_df(spark, events, "key string, day date, name string")
        assert_rows_equal(
            number_events(events_df, "key", "day", "name", stage_spy), expected
        )
        partition_sizes = Counter(row.slice for row in staged_dfs[0].collect())
    assert max(partition_sizes.values()) < len(events) / 4


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_reports_avoid_python_udfs_and_cross_joins(
    spark, as_if_large, small_tables, report
):
    plan = get_report_plan(spark, report, small_tables)
    for forbidden in (
        "EvalPython",
        "InPandas",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden not in plan
    assert "age_at_referral" not in plan and "duration_minutes" not in plan


def test_monthly_run_pushes_down_id_range_predicates(spark, as_if_large, small_tables):
    plan = get_report_plan(spark, TOP_LANGUAGES, small_tables)
    assert "GreaterThanOrEqual(audit_id," in plan
    assert "GreaterThanOrEqual(record_number," in plan


def test_backfill_joins_referrals_to_patients_once_and_probes_each_join_key_once(
    spark, as_if_large, small_tables
):
    hot_keys_patch = patch.object(skew, "hot_keys", wraps=skew.hot_keys)
    join_patch = patch.object(
        populations, "join_patient", wraps=populations.join_patient
    )
    with hot_keys_patch as hot_keys_spy, join_patch as join_spy:
        result_df = backfill_all_reports(spark, small_tables)
    assert_matches_sql(result_df, "backfill_all_reports", small_tables)
    assert (
        sum(
            "serv_disch_date" in call.args[0].columns
            for call in join_spy.call_args_list
        )
        == 1
    )
    probes = [
        (*call.args[0].inputFiles(), *call.args[1])
        for call in hot_keys_spy.call_args_list
    ]
    assert probes and len(probes) == len(set(probes))


def test_free_text_codes_on_hot_pathway_do_not_cause_join_explosion(
    spark, as_if_large, tmp_path
):
    service = FakeService()
    march = service.submission(MAR)
    for n in range(200):
        flags = ["completed", "recovered"]
        link = service.referral(march, "all", f"note {n}", discharged=MAR, flags=flags)
        service.contact(link, str(n) if n % 2 else None, MAR, f"note {n + 100}", "1")
    source = service.write(tmp_path)
    assert (
        weight_courses_by_contacts(ReportInputs(Sources(spark, source))).count() < 400
    )
    assert_rows_equal(
        report_outcomes(spark, source).select("language_treated", "count_recovery"),
        [
            ("Interpreter - Professional Interpreter", 100),
            ("Non-Preferred Language", 39_900),
        ],
    )
    assert_rows_equal(
        report_interpreter_present(spark, source).select("count"), [(100,)]
    )


def test_patient_filter_is_pushed_down_through_salted_join(
    spark, as_if_large, medium_tables
):
    src = Sources(spark, medium_tables)
    plan = get_query_plan(
        with_language(get_current_contacts(src), src).where("person_id = 5")
    )
    assert "SPARK_PARTITION_ID" in plan and "EqualTo(person_id,5)" in plan


def test_bucketed_catalog_tables_are_joined_without_a_shuffle(
    spark, as_if_large, small_tables
):
    spark.sql("CREATE DATABASE bucketed")
    for name in ("submissions", "language_codes", "referrals", "patients"):
        df = scan_source(spark, small_tables, name)
        writer = df.write
        if "record_number" in df.columns:
            writer = writer.bucketBy(4, "record_number")
        writer.saveAsTable(f"bucketed.{name}")
    plan = get_query_plan(ReportInputs(Sources(spark, "catalog:bucketed")).referrals())
    assert "SortMergeJoin" in plan and "hashpartitioning" not in plan
    ranking_df = language_ranking(spark, "catalog:bucketed")
    assert_matches_sql(ranking_df, "language_ranking", small_tables)


def test_contacts_are_limited_to_first_two_before_each_shuffle(
    spark, as_if_large, small_tables
):
    assert get_report_plan(spark, AVG_WAITS, small_tables).count(", 2, Partial") == 2


def test_staging_uses_shared_folder_and_cleans_up_only_its_own_files(spark):
    with staging(spark) as other_job_stage:
        retained_files = other_job_stage(spark.range(3)).inputFiles()
        with pytest.raises(ZeroDivisionError), staging(spark) as stage:
            removed_files = stage(spark.range(3)).inputFiles()
            raise ZeroDivisionError
        shared_path = urlparse(folders.shared_folder(spark)).path
        assert all(
            urlparse(path).path.startswith(f"{shared_path}/")
            for path in retained_files + removed_files
        )
        assert all(folders.exists(spark, path) for path in retained_files)
        assert removed_files and not any(
            folders.exists(spark, path) for path in removed_files
        )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
