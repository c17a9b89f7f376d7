"""Tests that runs on large tables avoid redundant scans, hashing, shuffles and writes."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from linguapath.history.revisions import report_revisions
from linguapath.operators import skew
from linguapath.operators.pruning import apply_bloom_filter
from linguapath.plans.refresh import (
    backfill_all_reports,
    refresh_reports,
    read_stored_measures,
)
from linguapath.session import session_settings
from linguapath.sources.reader import Sources
from linguapath.streaming.withdrawals import stream_withdrawn_submission
from tests.support import JAN, FakeService, assert_matches_sql, day
from tests.watching import executed_steps, get_scan_metrics


@pytest.fixture
def year(spark, tmp_path):
    """Yield a source with twelve months of synthetic data, with auto-broadcast disabled."""
    service = FakeService()
    for month in (date(2023, number, 1) for number in range(1, 13)):
        submission = service.submission(month)
        flags = ["completed", "recovered"]
        for pathway, code in (("P", "pl"), (f"new in {month}", "en")):
            link = service.referral(
                submission, pathway, code, JAN, discharged=month, flags=flags
            )
            service.contact(link, f"{pathway} {month}", day(month, 9), "ur", "1")
            service.contact(link, f"missed {month}", day(month, 5), attendance="3")
            service.contact(
                (*link[:2], 999, link[3]), f"misfiled {month}", day(month, 2), code
            )
    service.tables["submission_flag_changes"] = [
        (audit_id, audit_id, datetime(2023, 1, 1, tzinfo=UTC), 1)
        for audit_id in range(1, 13)
    ]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield service.write(tmp_path / "in")


def test_monthly_run_scans_window_once_and_sizes_later_tasks_from_staged_data(
    spark, year, tmp_path, monkeypatch
):
    target = str(tmp_path / "out")
    refresh_reports(spark, year, target, lookback=None)
    calls, task_count = [], skew.task_count
    monkeypatch.setattr(
        skew,
        "task_count",
        lambda *args, **kwargs: calls.append(args) or task_count(*args, **kwargs),
    )
    with executed_steps(spark, "_summaries") as steps:
        refresh_reports(spark, year, target)
    assert [
        len(get_scan_metrics(steps, table)) for table in ("/referrals]", "/contacts]")
    ] == [1, 1]
    fact_files = set(Sources(spark, year).contacts.inputFiles())
    sized_by_facts = [
        any(fact_files & set(df.inputFiles()) for df in dfs) for dfs in calls
    ]
    assert sized_by_facts[0] and len(calls) > 3 and not any(sized_by_facts[1:])
    assert_matches_sql(
        read_stored_measures(spark, target), "backfill_all_reports", year
    )


def test_bloom_filter_hashes_each_row_once(spark, as_if_large):
    with executed_steps(spark, "BroadcastHashJoin") as steps:
        filtered_rows = apply_bloom_filter(
            spark.range(1000), spark.range(3), col("id")
        ).collect()
    assert sorted(filtered_rows) == [(0,), (1,), (2,)]
    assert steps and not any("xxhash64" in step.description for step in steps)


def test_report_revisions_does_not_write_incremental_state(spark, year):
    with executed_steps(spark, "InsertIntoHadoopFsRelationCommand") as writes:
        revisions_df = report_revisions(spark, year)
    assert any("/ballots" in step.description for step in writes)
    for unused_column in ("checksum", "record_number"):
        assert not any(unused_column in step.description for step in writes)
    assert_matches_sql(revisions_df, "report_revisions", year)


def test_backfill_scans_treatments_once_and_excludes_misfiled_contacts_from_vote(
    spark, year
):
    with executed_steps(spark, "care_contacts.parquet") as steps:
        result_df = backfill_all_reports(spark, year)
    # Expected scans: checksums, two hot-key probes, treatments and countable contacts.
    assert len(get_scan_metrics(steps, "care_contacts.parquet")) == 5
    assert_matches_sql(result_df, "backfill_all_reports", year)


def test_micro_batch_counts_duplicates_once_and_scans_wait_marks_once(spark, year):
    with executed_steps(spark, "/held_contacts", "/wait_marks") as steps:
        result_df = stream_withdrawn_submission(spark, year)
    # All three batches ingest the contacts; the last two also hash them and find possible duplicates.
    assert len(get_scan_metrics(steps, "/held_contacts")) <= 3 + 2 * 2
    assert len(get_scan_metrics(steps, "/wait_marks")) == 3
    assert_matches_sql(result_df, "stream_withdrawn_submission", year)
