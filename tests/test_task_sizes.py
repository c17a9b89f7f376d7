"""Tests that partition counts scale with input size, so that tasks do not spill to disk."""

import re
from pathlib import Path

import pytest

from linguapath.analysis.activity import activity_by_level
from linguapath.history.revisions import pathway_revisions, report_revisions
from linguapath.operators import skew
from linguapath.quality.quarantine import quarantine_contacts, quarantine_referrals
from linguapath.session import session_settings
from linguapath.sources.reader import Sources, get_source_path
from linguapath.streaming.withdrawals import stream_withdrawn_submission
from linguapath.summaries.inputs import edition_inputs
from tests.support import assert_matches_sql, list_data_files, create_df
from tests.watching import executed_steps

ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def outgrown(spark, tangled_tables, monkeypatch):
    """Yield synthetic tables whose referrals alone need more than the session's two shuffle partitions."""
    referrals_bytes = Path(get_source_path(tangled_tables, "referrals")).stat().st_size
    monkeypatch.setattr(skew, "STORED_BYTES_PER_TASK", referrals_bytes // 3)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "2",
    }
    with session_settings(spark, settings):
        yield tangled_tables


def get_partition_counts(steps):
    matches = (
        re.search(r"^Exchange .*, (\d+)\), ", step.description) for step in steps
    )
    return {int(match[1]) for match in matches if match}


def test_bounded_task_size_scales_partitions_and_restores_session_config(
    spark, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(skew, "STORED_BYTES_PER_TASK", 8000)
    with session_settings(spark, {ADVISORY_SIZE_SETTING: "1k"}):
        for tasks_per_core in (10, 100):
            with skew.bounded_task_size(spark.range(1000 * cores * tasks_per_core)):
                assert spark.conf.get(INITIAL_PARTITIONS_SETTING) == str(
                    cores * tasks_per_core
                )
                assert (
                    spark.conf.get(MAX_PARTITION_BYTES_SETTING),
                    spark.conf.get(ADVISORY_SIZE_SETTING),
                ) == ("8000", "1024")
        assert [
            spark.conf.get(key, None)
            for key in (INITIAL_PARTITIONS_SETTING, MAX_PARTITION_BYTES_SETTING)
        ] == [None, None]
        assert spark.conf.get(ADVISORY_SIZE_SETTING) == "1k"


def test_history_partitions_scale_with_edition_count(spark, outgrown):
    sources = Sources(spark, outgrown)
    runs_df = create_df(spark, zip(range(12)), "run int")
    versions_df = sources.submissions.selectExpr("*", "true AS in_window").crossJoin(
        runs_df
    )
    with edition_inputs(sources, versions_df, "run") as inputs:
        openings_df = inputs.openings()
        openings_files = [
            path for path in openings_df.inputFiles() if "/openings/" in path
        ]
        baseline_task_count = skew.task_count(spark.read.parquet(*openings_files))
        with executed_steps(spark, "REPARTITION_BY_NUM") as steps:
            openings_df.write.format("noop").mode("overwrite").save()
    assert min(get_partition_counts(steps)) > baseline_task_count


@pytest.mark.parametrize("job", [quarantine_contacts, quarantine_referrals])
def test_quarantine_join_partitions_scale_with_input_size(spark, outgrown, job):
    with executed_steps(spark, "hashpartitioning(record_number") as steps:
        assert_matches_sql(job(spark, outgrown), job.__name__, outgrown)
    assert min(get_partition_counts(steps)) > 2


def test_stream_scales_hash_comparison_partitions_and_writes_zstd(
    spark, outgrown, tmp_path
):
    with executed_steps(spark, "hashpartitioning(_hash") as steps:
        result_df = stream_withdrawn_submission(spark, outgrown, str(tmp_path))
    assert min(get_partition_counts(steps)) > 2
    assert {path.name.split(".")[-2] for path in list_data_files(tmp_path)} == {"zstd"}
    with executed_steps(spark, "SortAggregate") as sort_aggregate_steps:
        assert_matches_sql(result_df, "stream_withdrawn_submission", outgrown)
    assert not sort_aggregate_steps


def test_activity_patient_join_partitions_scale_with_input_size(spark, outgrown):
    with executed_steps(spark, "hashpartitioning(record_number") as steps:
        assert_matches_sql(
            activity_by_level(spark, outgrown), "activity_by_level", outgrown
        )
    assert min(get_partition_counts(steps)) > 2


def test_report_revisions_partitions_scale_with_input_size(spark, outgrown):
    with executed_steps(spark, "hashpartitioning(record_number") as steps:
        revisions_df = report_revisions(spark, outgrown)
    assert_matches_sql(revisions_df, "report_revisions", outgrown)
    assert min(get_partition_counts(steps)) > 2


def test_pathway_revisions_does_not_shuffle_one_row_per_metric(spark, outgrown):
    with executed_steps(spark, "hashpartitioning(pathway_id") as steps:
        revisions_df = pathway_revisions(spark, outgrown)
    assert_matches_sql(revisions_df, "pathway_revisions", outgrown)
    assert min(get_partition_counts(steps)) > 2
    assert not any("figure#" in step.description for step in steps)
