"""Tests for the summary store: runs scan only new versions' facts and match a full recompute."""

import random
import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from linguapath.cli import main
from linguapath.history.editions import replay_monthly_runs
from linguapath.operators import populations
from linguapath.operators.filters import filter_latest_submissions
from linguapath.plans.avg_waits import get_pathway_waits, report_avg_waits
from linguapath.plans.discharge_codes import compute_pathway_majorities
from linguapath.plans.refresh import refresh_reports, read_stored_measures
from linguapath.plans.upkeep import compact_summaries
from linguapath.sinks.commits import CommitConflict, CommitLog
from linguapath.sources.reader import Sources, get_source_path
from linguapath.sources.schemas import FACT_SOURCES, REPORT_SOURCES
from linguapath.sql_definitions import get_sql_definition
from linguapath.summaries.inputs import SummaryInputs
from linguapath.summaries.store import SummaryStore, get_summaries_folder, updated_store
from linguapath.summaries.tables import SUMMARY_TABLES
from tests.rough_tables import write_low_cardinality_tables
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    MAY,
    IncrementalSource,
    FakeService,
    build_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    connect,
    day,
    rows_of,
)
from tests.watching import FILES, executed_steps, get_scan_metrics

FACT_FILES = [f"{name}.parquet" for name in (*FACT_SOURCES, "patients")]


def submit_month(service, month, preferred_language="pl", **submission_kwargs):
    """Add a monthly submission with two pathways referred in January, each treated once in Polish."""
    submission = service.submission(month, **submission_kwargs)
    flags = ["completed", "recovered"]
    for pathway_id, language_code in (
        ("P", preferred_language),
        (f"new in {month}", "en"),
    ):
        referral_key = service.referral(
            submission, pathway_id, language_code, JAN, discharged=month, flags=flags
        )
        service.contact(referral_key, f"{pathway_id} {month}", day(month, 9), "pl", "1")
    return submission


class SummaryStoreHarness:
    """Updates a summary store from a fake service's incremental deliveries."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder / "store")
        self.service = FakeService()
        self.deliveries = IncrementalSource(self.service, folder / "sent in")

    def update(self):
        self.src = Sources(self.spark, self.deliveries.deliver())
        self.store = SummaryStore(self.spark, self.folder)
        return self.store.update(
            self.src, filter_latest_submissions(self.src.submissions)
        )

    def compact(self):
        return self.store.compact(filter_latest_submissions(self.src.submissions))

    def flag(self, audit_id, is_latest):
        row = self.service.tables["submissions"][audit_id - 1]
        self.service.tables["submissions"][audit_id - 1] = (
            *row[:4],
            is_latest,
            *row[5:],
        )

    def history_of_p(self):
        inputs = SummaryInputs(self.src, None, self.store)
        waits_df = get_pathway_waits(inputs).join(
            compute_pathway_majorities(inputs).fillna(0), "pathway_id"
        )
        columns = (
            "first_wait_days",
            "second_wait_days",
            "preferred_contacts",
            "other_contacts",
        )
        return tuple(waits_df.filter("pathway_id = 'P'").select(*columns).first())


@pytest.fixture
def kept(spark, tmp_path):
    harness = SummaryStoreHarness(spark, tmp_path)
    for month in (JAN, FEB, MAR):
        submit_month(harness.service, month)
        harness.deliveries.deliver()
    return harness


def test_monthly_run_scans_only_facts_of_new_versions(
    spark, as_if_large, kept, tmp_path
):
    source = kept.deliveries.deliver()
    target = str(tmp_path / "out")
    refresh_reports(spark, source, target, lookback=None)
    submit_month(kept.service, APR)
    kept.deliveries.deliver()

    with executed_steps(spark, *FACT_FILES) as steps:
        refresh_reports(spark, source, target)
    assert [max(get_scan_metrics(steps, table)) for table in FACT_FILES] == [2, 2, 2]
    assert [max(get_scan_metrics(steps, table, FILES)) for table in FACT_FILES[:2]] == [
        1,
        1,
    ]
    with executed_steps(spark, *FACT_FILES) as steps:
        refresh_reports(spark, source, target)
        report_avg_waits(spark, source, target)
    assert not [step for step in steps if "FileScan parquet" in step.description]
    assert_matches_sql(
        read_stored_measures(spark, target), "backfill_all_reports", source
    )


def test_withdrawal_reinstatement_and_language_rename_do_not_invalidate_summaries(kept):
    assert kept.update() == {1, 2, 3}
    assert kept.history_of_p() == (8, 39, 3, 0)
    submissions = kept.service.tables["submissions"]
    january = submissions[0]
    submissions[0] = (*january[:4], 0, *january[5:])
    assert kept.update() == set()
    assert kept.history_of_p() == (39, 67, 2, 0)

    submit_month(kept.service, JAN, "ur", replaces=(january[1], january[0]))
    assert kept.update() == {4}
    assert kept.history_of_p() == (8, 39, 2, 1)

    submissions[0] = january
    kept.service.tables["language_codes"] = [
        ("pl", "One language"),
        ("ur", "One language"),
    ]
    assert kept.update() == set()
    assert kept.history_of_p() == (8, 39, 3, 0)


def test_late_data_and_corrections_invalidate_only_affected_versions(kept):
    kept.update()
    kept.service.contact(("P", 99, 102, 2), "late", day(JAN, 2), "pl")
    assert kept.update() == {2}
    assert kept.history_of_p() == (1, 8, 3, 0)

    kept.service.tables["patients"].append((99, "ur", None))
    assert kept.update() == {2}
    assert kept.history_of_p() == (1, 8, 3, 1)

    pq.write_table(
        build_arrow_table("patients", [(5, "ur", None)]),
        kept.deliveries.file("patients", 2),
    )
    kept.deliveries.file("care_contacts", 0).unlink()
    assert kept.update() == {1, 3}
    assert kept.history_of_p() == (1, 39, 1, 2)

    submissions = kept.service.tables["submissions"]
    submissions[2] = (*submissions[2][:3], day(MAR, 5), *submissions[2][4:])
    assert kept.update() == {3}


def test_full_extract_invalidates_only_changed_versions(
    spark, as_if_large, kept, tmp_path
):
    def update_from_full_extract():
        sources = Sources(spark, kept.service.write(tmp_path / "extract"))
        return SummaryStore(spark, kept.folder).update(sources, sources.submissions)

    kept.update()
    tables = kept.service.tables
    submit_month(kept.service, APR)
    tables["care_contacts"].reverse()
    tables["patients"][0] = (1, "pl", 77)
    assert update_from_full_extract() == {4}

    submit_month(kept.service, MAY)
    tables["care_contacts"].append(tables["care_contacts"][0])
    tables["patients"][0] = (1, None, 77)
    del tables["patients"][2]
    row = tables["referrals"][4]
    tables["referrals"][4] = (*row[:5], row[6], row[5], *row[7:])
    assert update_from_full_extract() == {1, 2, 3, 4, 5}


def test_incremental_runs_match_sql_after_random_source_edits(spark, tmp_path):
    rng = random.Random(4)
    target = str(tmp_path / "out")
    source = write_low_cardinality_tables(tmp_path / "in", seed=3)
    refresh_reports(spark, source, target, stop_after=0)
    for _ in range(2):
        for name in REPORT_SOURCES:
            rows = pq.read_table(get_source_path(source, name)).to_pylist()
            for row in rng.sample(rows, 1 if name == "patients" else 4):
                column = rng.choice(list(row)[1:])
                row[column] = rng.choice(rows)[column]
            pq.write_table(
                build_arrow_table(name, map(dict.values, rows)),
                get_source_path(source, name),
            )
        refresh_reports(spark, source, target, lookback=None)
        assert_matches_sql(
            read_stored_measures(spark, target), "backfill_all_reports", source
        )
    stored_versions = CommitLog(spark, get_summaries_folder(spark, target)).entry(3)[
        "versions"
    ]
    assert {batch for batch, _ in stored_versions.values()} == {1, 2, 3}


def test_crash_leaves_store_unchanged_and_format_change_triggers_rebuild(kept):
    kept.update()
    paths_before = set(Path(kept.folder).rglob("*"))
    submit_month(kept.service, APR)
    injected_failure = patch(
        "linguapath.summaries.tables.opening_candidates", side_effect=InterruptedError
    )
    with injected_failure, pytest.raises(InterruptedError):
        kept.update()
    assert set(Path(kept.folder).rglob("*")) == paths_before
    assert kept.update() == {4}
    with patch("linguapath.summaries.ledger.FORMAT", 0):
        assert kept.update() == {1, 2, 3, 4}
    assert kept.history_of_p() == (8, 39, 4, 0)


def test_compaction_preserves_rows_and_rewrites_only_out_of_order_months(spark, kept):
    def read_all_summaries():
        store = SummaryStore(spark, kept.folder)
        return [rows_of(store.read(table, range(1, 6))) for table in SUMMARY_TABLES]

    def get_scanned_versions(*audit_ids):
        files = map(unquote, kept.store.read("ballots", audit_ids).inputFiles())
        return {row.audit_id for row in spark.read.parquet(*files).collect()}

    kept.update()
    kept.flag(1, 0)
    submit_month(kept.service, JAN, "ur", replaces=(101, 1))
    kept.service.submission(APR)
    assert kept.update() == {4, 5}
    rows_before = read_all_summaries()
    assert get_scanned_versions(3) == {1, 2, 3}
    assert kept.compact() == {1, 2, 3, 4, 5}
    assert read_all_summaries() == rows_before
    assert get_scanned_versions(3) == {3} and get_scanned_versions(2, 3, 4, 5) == {
        2,
        3,
        4,
    }
    assert kept.compact() == set()

    retired_folders = kept.store.retired_folders()
    assert sorted(Path(folder).name for folder in retired_folders) == sorted(
        2 * SUMMARY_TABLES
    )
    for folder in retired_folders:
        shutil.rmtree(folder)
    kept.flag(1, 1)
    kept.service.contact(("P", 3, 102, 2), "late", day(JAN, 2), "pl")
    assert kept.update() == {2}
    assert kept.compact() == {1, 4}
    assert kept.history_of_p() == (1, 8, 4, 1)


def test_compaction_commit_conflict_leaves_no_orphan_files(kept):
    kept.update()
    stale_store = kept.store
    submit_month(kept.service, APR)
    kept.update()
    paths_before = set(Path(kept.folder).rglob("*"))
    with pytest.raises(CommitConflict):
        stale_store.compact(kept.src.submissions)
    assert set(Path(kept.folder).rglob("*")) == paths_before


def test_run_after_compaction_scans_only_required_months(
    spark, tangled_tables, tmp_path, capsys
):
    target = str(tmp_path)
    assert (
        compact_summaries(spark, tangled_tables, target)
        .filter("referral_rows > 0")
        .count()
        > 2
    )
    main(["retired", "--target", target])
    assert {Path(line).name for line in capsys.readouterr().out.splitlines()} == {
        *SUMMARY_TABLES
    }
    with executed_steps(spark, "/referrals/part=") as steps:
        refresh_reports(spark, tangled_tables, target)
    assert set(get_scan_metrics(steps, "/referrals/part=", FILES)) == {2}
    assert_matches_sql(
        read_stored_measures(spark, target), "report_measures", tangled_tables
    )


def test_summaries_of_views_are_not_persisted(spark, kept):
    source = kept.deliveries.deliver()
    spark.sql("CREATE DATABASE viewed")
    for name in REPORT_SOURCES:
        spark.sql(
            f"CREATE VIEW viewed.{name} AS FROM parquet.`{get_source_path(source, name)}`"
        )
    kept.src = Sources(spark, "catalog:viewed")
    with updated_store(kept.src, kept.src.submissions, kept.folder) as kept.store:
        assert kept.history_of_p() == (8, 39, 3, 0)
    assert not Path(kept.folder).exists()


def add_flag_changes(source):
    """Write a synthetic change log of version acceptances, withdrawals and reinstatements."""
    rng, changes = random.Random(3), []
    for version in pq.read_table(get_source_path(source, "submissions")).to_pylist():
        for offset_days, flag in (
            (0, 1),
            (rng.choice([0, 40]), rng.choice([0, 1, None])),
            (75, 1),
        ):
            changed_at = version["submitted_at"] + timedelta(offset_days)
            changes.append((len(changes), version["audit_id"], changed_at, flag))
    table_name = "submission_flag_changes"
    pq.write_table(
        build_arrow_table(table_name, changes), get_source_path(source, table_name)
    )
    return source


def compute_edition_with_sql(source, run_date):
    """Run the reports' SQL definition against the submissions as of `run_date`."""
    connection = connect(source)
    cutoff = datetime(*run_date.timetuple()[:3], tzinfo=UTC)
    connection.execute(f"""
        CREATE OR REPLACE VIEW submissions AS
        SELECT * REPLACE ((
            SELECT first(c.is_latest ORDER BY changed_at DESC, change_id DESC)
            FROM submission_flag_changes c
            WHERE c.audit_id = s.audit_id AND changed_at < '{cutoff}'
        ) AS is_latest)
        FROM '{get_source_path(source, "submissions")}' s WHERE submitted_at < '{cutoff}'
    """)
    measures = connection.sql(get_sql_definition("report_measures")).fetchall()
    return [(run_date, *row) for row in measures]


def test_multi_run_replay_joins_patients_twice_and_matches_sql(
    spark, as_if_large, tmp_path
):
    source = add_flag_changes(write_low_cardinality_tables(tmp_path, seed=2))
    run_dates = [date(2023 + n // 12, n % 12 + 1, 1) for n in range(16)]
    with patch.object(
        populations, "join_patient", wraps=populations.join_patient
    ) as join_spy:
        archive_df = replay_monthly_runs(spark, source, run_dates=run_dates)
    assert join_spy.call_count == 2
    expected = [
        row
        for run_date in run_dates
        for row in compute_edition_with_sql(source, run_date)
    ]
    assert len({row[:2] for row in expected}) > 50
    assert_rows_equal(archive_df, expected)


def test_incremental_replay_scans_only_new_versions(spark, kept, tmp_path):
    changes = [
        (row[0], row[0], row[-1], 1) for row in kept.service.tables["submissions"]
    ]
    kept.service.tables["submission_flag_changes"] = changes
    source = kept.deliveries.deliver()
    target = str(tmp_path / "out")
    replay_monthly_runs(spark, source, target, [MAR, APR])
    with executed_steps(spark, *FACT_FILES) as steps:
        archive_df = replay_monthly_runs(spark, source, target, [MAY])
    assert [max(get_scan_metrics(steps, table)) for table in FACT_FILES[:2]] == [2, 2]
    assert_rows_equal(
        archive_df,
        [
            row
            for run in (MAR, APR, MAY)
            for row in compute_edition_with_sql(source, run)
        ],
    )
