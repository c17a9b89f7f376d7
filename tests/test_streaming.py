"""Tests for streaming jobs on handcrafted input: late rows, duplicates, restarts and batch replays."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linguapath.sources.reader import get_source_path
from linguapath.sources.schemas import INT, STRING, schema_of
from linguapath.streaming.batch_tables import MergeOnReadTable, newest_per_pathway
from linguapath.streaming.contacts import (
    ContactLanding,
    TreatmentSpells,
    WeeklyInterpreterUse,
)
from linguapath.streaming.referrals import FirstTreatment, LongWaitAlerts, TopLanguages
from linguapath.streaming.submissions import MonthlyActivityRefresh
from linguapath.streaming.withdrawals import WithdrawnSubmissions
from tests.support import (
    FEB,
    JAN,
    MAR,
    FakeService,
    assert_rows_equal,
    list_data_files,
    day,
    create_df,
)


class StreamJobHarness:
    """Feeds selected rows of a fake service to a streaming job, restarting the job for each delivery."""

    def __init__(self, spark, job_class, service, folder):
        self.source = service.write(folder / "source")
        self.inbox = folder / "inbox"
        self.new_job = lambda: job_class(spark, self.source, folder / "target")
        for table in job_class.streamed_tables:
            (self.inbox / table).mkdir(parents=True)

    def deliver(self, crash=False, **row_indices):
        for table, indices in row_indices.items():
            rows = pq.read_table(get_source_path(self.source, table)).take(indices)
            folder = self.inbox / table
            pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")
        if crash:
            self._fail_after_storing()
        job = self.new_job()
        job.catch_up(str(self.inbox))
        return job.result()

    def _fail_after_storing(self):
        """Write a micro-batch but fail before it is committed, so that the restart replays it."""
        job = self.new_job()
        original_store = job.store

        def store_and_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("lost before the commit")

        job.store = store_and_fail
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            job.catch_up(str(self.inbox))


def test_contact_landing_deduplicates_and_preserves_raw_values(spark, tmp_path):
    service = FakeService()
    referral_key = service.referral(service.submission(MAR), "P")
    service.contact(referral_key, None, None)
    service.contact(referral_key, "a", FEB, "en")
    service.contact(referral_key, "a", FEB, "EN ")
    service.contact(
        service.referral(service.submission(MAR, latest=0), "P"), "superseded", MAR
    )
    harness = StreamJobHarness(spark, ContactLanding, service, tmp_path)
    assert_rows_equal(harness.deliver(care_contacts=[0, 0, 1]), [(MAR, "A", 2, 1, 1)])
    assert_rows_equal(
        harness.deliver(care_contacts=[0, 1, 2, 3], crash=True), [(MAR, "A", 3, 2, 1)]
    )
    landing_table = harness.new_job().landed
    assert_rows_equal(
        landing_table.read().select(landing_table.schema.names[:11]),
        service.tables["care_contacts"][:3],
    )
    assert Path(landing_table.path, f"month={MAR}").is_dir()


def test_early_contact_is_ingested_once_after_its_submission_arrives(spark, tmp_path):
    service = FakeService()
    service.contact(service.referral(service.submission(MAR), "P"), "early", MAR)
    submission = service.tables["submissions"].pop()
    harness = StreamJobHarness(spark, ContactLanding, service, tmp_path)
    assert_rows_equal(harness.deliver(care_contacts=[0]), [])
    service.tables["submissions"].append(submission)
    service.write(harness.source)
    for _ in range(2):
        assert_rows_equal(harness.deliver(), [(MAR, "A", 1, 0, 0)])


def test_withdrawing_and_reinstating_a_version_updates_results(spark, tmp_path):
    service = FakeService()
    waiting_key = service.referral(
        service.submission(FEB), "P", received=MAR - timedelta(128)
    )
    treated_key = service.referral(service.submission(MAR), "P", treated=MAR)
    service.contact(treated_key, "a", MAR)
    service.contact((None, *waiting_key[1:]), None, None)
    flag_changes = [(1, 1, 1), (2, 1, 1), (2, 1, 0), (2, 3, 1), (2, 2, 0), (1, 4, None)]
    service.tables["submission_flag_changes"] = [
        (change_id, audit_id, datetime(2023, 5, day_of_month, tzinfo=UTC), flag)
        for change_id, (audit_id, day_of_month, flag) in enumerate(flag_changes)
    ]
    harness = StreamJobHarness(spark, WithdrawnSubmissions, service, tmp_path)
    breach = (day(FEB, 28), 127)
    null_pathway_row = (None, 1, 1, None, None, None)

    assert_rows_equal(harness.deliver(care_contacts=[0, 0, 1], referrals=[0, 1]), [])
    expected_both_active = [("P", 1, 2, *breach, "treated"), null_pathway_row]
    assert_rows_equal(
        harness.deliver(submission_flag_changes=[0, 1]), expected_both_active
    )
    expected_reopened = [("P", 0, None, *breach, "waiting"), null_pathway_row]
    assert_rows_equal(
        harness.deliver(submission_flag_changes=[2], care_contacts=[0], crash=True),
        expected_reopened,
    )
    assert_rows_equal(
        harness.deliver(submission_flag_changes=[3, 4, 5]),
        [("P", 1, 2, None, None, None)],
    )


def test_month_partition_is_rewritten_only_for_new_rows_or_flag_changes(
    spark, tmp_path
):
    service = FakeService()
    february = service.submission(FEB)
    march = service.submission(MAR)
    waiting_key = service.referral(february, "P", received=MAR - timedelta(128))
    treated_key = service.referral(march, "P", treated=MAR)
    service.referral(february, None, received=MAR - timedelta(128))
    service.contact((None, *waiting_key[1:]), None, None)
    service.contact(treated_key, "a", MAR)
    service.contact((*treated_key[:3], None), "of no version", MAR)
    service.tables["submission_flag_changes"] = [
        (audit_id, audit_id, datetime(2023, 5, 1, tzinfo=UTC), 1)
        for audit_id in (1, 2, 99)
    ]
    harness = StreamJobHarness(spark, WithdrawnSubmissions, service, tmp_path)
    breach = (day(FEB, 28), 127)
    null_pathway_row = (None, 1, 1, None, None, None)

    first_df = harness.deliver(
        submission_flag_changes=[0, 1, 2], care_contacts=[0], referrals=[0]
    )
    assert_rows_equal(first_df, [("P", 0, None, *breach, "waiting"), null_pathway_row])
    partition_dir = Path(harness.new_job().folder, "care_contacts", f"month={FEB}")
    files_before = list_data_files(partition_dir)
    second_df = harness.deliver(care_contacts=[0, 1, 1, 2], referrals=[0, 1, 2])
    assert_rows_equal(second_df, [("P", 1, 2, *breach, "treated"), null_pathway_row])
    assert files_before and list_data_files(partition_dir) == files_before


def test_appointments_are_deduplicated_across_batches_and_periods(spark, tmp_path):
    service = FakeService()
    sunday = date(2023, 1, 1)
    week_start = date(2022, 12, 26)
    for month, interpreter in ((JAN, "5"), (FEB, "5 "), (FEB, "1")):
        referral_key = service.referral(service.submission(month), "P")
        service.contact(referral_key, "a", sunday, interpreter=interpreter)
    harness = StreamJobHarness(spark, WeeklyInterpreterUse, service, tmp_path)
    assert_rows_equal(
        harness.deliver(care_contacts=[0]), [("A", week_start, 1, 0, 1, 1.0)]
    )
    expected = [("A", week_start, 2, 1, 1, 0.5)]
    assert_rows_equal(harness.deliver(care_contacts=[1, 2], crash=True), expected)


def test_late_arriving_contact_merges_two_spells(spark, tmp_path):
    service = FakeService()
    referral_key = service.referral(service.submission(MAR), "P")
    dates = [JAN + timedelta(offset) for offset in (0, 28, 57, 29)]
    for contact_date in dates:
        service.contact(referral_key, "a", contact_date)
    harness = StreamJobHarness(spark, TreatmentSpells, service, tmp_path)
    separate_spells = [("P", dates[0], dates[1], 2), ("P", dates[2], dates[2], 1)]
    assert_rows_equal(harness.deliver(care_contacts=[0, 1, 2]), separate_spells)
    assert_rows_equal(
        harness.deliver(care_contacts=[3, 0], crash=True),
        [("P", dates[0], dates[2], 4)],
    )


def test_ranking_updates_incrementally_without_double_counting_pathways(
    spark, tmp_path
):
    service = FakeService()
    march = service.submission(MAR)
    for pathway_id, language_code in (("A", "pl"), ("B", "ur"), ("C", "ur")):
        service.referral(march, pathway_id, language_code, MAR)
    harness = StreamJobHarness(spark, TopLanguages, service, tmp_path)
    assert_rows_equal(
        harness.deliver(referrals=[0, 1]), [(MAR, 1, "Polish", 1), (MAR, 2, "Urdu", 1)]
    )
    updated_ranking = [(MAR, 1, "Urdu", 2), (MAR, 2, "Polish", 1)]
    assert_rows_equal(harness.deliver(referrals=[0, 2], crash=True), updated_ranking)


def test_alert_closes_regardless_of_breach_and_treatment_arrival_order(spark, tmp_path):
    service = FakeService()
    march = service.submission(MAR)
    period_end = day(MAR, 31)
    service.referral(march, "A", received=period_end - timedelta(127))
    service.referral(march, "B", treated=MAR)
    service.referral(march, "exactly 18 weeks", received=period_end - timedelta(126))
    service.referral(march, "A", discharged=MAR)
    service.referral(march, "B", received=period_end - timedelta(200))
    harness = StreamJobHarness(spark, LongWaitAlerts, service, tmp_path)
    assert_rows_equal(
        harness.deliver(referrals=[0, 1, 2]), [("A", period_end, 127, "waiting")]
    )
    closed_alerts = [
        ("A", period_end, 127, "discharged"),
        ("B", period_end, 200, "treated"),
    ]
    assert_rows_equal(harness.deliver(referrals=[3, 4], crash=True), closed_alerts)


def test_contact_is_buffered_until_referral_of_same_version_arrives(spark, tmp_path):
    service = FakeService()
    for month, received_date in ((FEB, day(JAN, 20)), (MAR, JAN)):
        referral_key = service.referral(
            service.submission(month), "P", "en", received_date
        )
        service.contact(referral_key, "a", month)
    harness = StreamJobHarness(spark, FirstTreatment, service, tmp_path)
    assert_rows_equal(
        harness.deliver(care_contacts=[0, 1], referrals=[1]), [("P", JAN, MAR, 59)]
    )
    assert_rows_equal(
        harness.deliver(referrals=[0], crash=True), [("P", day(JAN, 20), FEB, 12)]
    )


def test_superseded_version_is_dropped_regardless_of_arrival_order(spark, tmp_path):
    service = FakeService()
    first_version = service.submission(MAR)
    second_version = service.submission(MAR, replaces=first_version, latest=0)
    service.submission(MAR, replaces=first_version)
    service.referral(first_version, "A", "en", MAR)
    service.referral(second_version, "A", "pl", FEB, discharged=MAR)
    harness = StreamJobHarness(spark, MonthlyActivityRefresh, service, tmp_path)
    assert_rows_equal(harness.deliver(submissions=[1]), [(MAR, "NotEng", 1, 0, 1)])
    assert_rows_equal(
        harness.deliver(submissions=[0, 1], crash=True), [(MAR, "NotEng", 1, 0, 1)]
    )
    assert_rows_equal(harness.deliver(submissions=[2]), [])


def test_merge_on_read_table_skips_batches_before_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("linguapath.streaming.batch_tables.BATCHES_PER_SNAPSHOT", 2)
    schema = schema_of(pathway_id=STRING, version=INT)
    table = MergeOnReadTable(spark, str(tmp_path), schema, newest_per_pathway)
    expected = {}
    batches = [(0, "ab"), (1, "bc"), (2, "c"), (2, "c"), (3, "d"), (4, ""), (5, "b")]
    for batch_id, changed_ids in batches:
        table.update(
            create_df(
                spark, [(pathway_id, batch_id) for pathway_id in changed_ids], schema
            ),
            batch_id,
        )
        expected |= dict.fromkeys(changed_ids, batch_id)
        assert_rows_equal(table.read(), expected.items())
    # Deliberately corrupt a batch older than the snapshot to verify that it is no longer read.
    for path in list_data_files(tmp_path / "batch_id=3"):
        path.write_bytes(b"not parquet")
    assert_rows_equal(table.read(), expected.items())
