"""Tests for incremental loads and submission version ordering."""

from datetime import UTC, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from linguapath.history.contact_versions import (
    load_contact_versions,
    resubmission_changes,
)
from linguapath.history.editions import replay_monthly_runs
from linguapath.history.pathway_state import PATHWAY_STATE_SCHEMA, merge_submissions
from linguapath.history.people import preferred_language_history
from linguapath.history.revisions import activity_as_of
from linguapath.sinks.tables import read_table
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import SOURCE_SCHEMAS
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    MAY,
    FakeService,
    assert_rows_equal,
    list_data_files,
    day,
)


def filter_submissions_to_version(src, version):
    return src.submissions.filter(col("audit_id") == version[1])


def test_merge_keeps_latest_period_and_preserves_other_partitions(spark, tmp_path):
    service = FakeService()
    january, march, february = (service.submission(month) for month in (JAN, MAR, FEB))
    april = service.submission(APR)
    service.referral(january, "ended", discharged=JAN, sessions=1)
    service.referral(march, "open", sessions=2)
    service.referral(february, "open", sessions=1)
    service.referral(april, "open", sessions=None)
    service.referral(april, "open", sessions=3)
    src = Sources(spark, service.write(tmp_path / "in"))
    path = str(tmp_path / "state")

    def merge_and_read_state(version):
        merge_submissions(src, filter_submissions_to_version(src, version), path)
        columns = (
            "pathway_id",
            "first_month",
            "last_month",
            "treatment_care_contact_count",
        )
        return read_table(spark, path, PATHWAY_STATE_SCHEMA).select(*columns)

    ended_row = ("ended", JAN, JAN, 1)
    assert_rows_equal(merge_and_read_state(january), [ended_row])
    january_files = list_data_files(f"{path}/last_month={JAN}")
    assert_rows_equal(merge_and_read_state(march), [ended_row, ("open", MAR, MAR, 2)])
    assert_rows_equal(
        merge_and_read_state(february), [ended_row, ("open", FEB, MAR, 2)]
    )
    assert_rows_equal(merge_and_read_state(april), [ended_row, ("open", FEB, APR, 3)])
    assert_rows_equal(merge_and_read_state(march), [ended_row, ("open", FEB, APR, 3)])
    assert january_files and january_files < list_data_files(path)


def test_load_overwrites_month_even_when_empty_and_ignores_stale_versions(
    spark, tmp_path
):
    service = FakeService()
    other_provider = service.submission(JAN, provider="B")
    first = service.submission(JAN)
    second = service.submission(JAN, replaces=first, latest=0)
    empty = service.submission(JAN, replaces=first)
    for version in (other_provider, first, second, second):
        service.contact(("P", 1, *version), "a", JAN, "EN ")
    other_provider_row, _, *resubmitted_rows = service.tables["care_contacts"]
    src = Sources(spark, service.write(tmp_path / "in"))
    target = str(tmp_path / "out")

    def load_and_read(*versions):
        for version in versions:
            load_contact_versions(
                src.as_sent("care_contacts"),
                filter_submissions_to_version(src, version),
                target,
            )
        return read_table(
            spark, f"{target}/care_contacts", SOURCE_SCHEMAS["care_contacts"]
        )

    assert_rows_equal(load_and_read(other_provider), [other_provider_row])
    other_provider_files = list_data_files(f"{target}/care_contacts")
    assert_rows_equal(
        load_and_read(first, second, second), [other_provider_row, *resubmitted_rows]
    )
    assert_rows_equal(load_and_read(empty, first), [other_provider_row])
    assert other_provider_files < list_data_files(f"{target}/care_contacts")


def interrupt_and_retry(load):
    """Interrupt a load between writing new rows and clearing stale partitions, then retry it."""
    failure_patch = patch(
        "linguapath.sinks.tables._clear_partition", side_effect=InterruptedError
    )
    with failure_patch, pytest.raises(InterruptedError):
        load()
    load()


def test_interrupted_merge_recovers_on_retry(spark, tmp_path):
    service = FakeService()
    january = service.submission(JAN)
    february = service.submission(FEB)
    for version in (january, february):
        service.referral(version, "P")
    src = Sources(spark, service.write(tmp_path / "in"))
    path = str(tmp_path / "state")
    merge_submissions(src, filter_submissions_to_version(src, january), path)
    interrupt_and_retry(
        lambda: merge_submissions(
            src, filter_submissions_to_version(src, february), path
        )
    )
    state_df = read_table(spark, path, PATHWAY_STATE_SCHEMA)
    assert_rows_equal(
        state_df.select("pathway_id", "first_month", "last_month"), [("P", JAN, FEB)]
    )


def test_next_merge_completes_interrupted_partition_overwrite(spark, tmp_path):
    service = FakeService()
    versions = [
        service.submission(JAN),
        service.submission(JAN, "B"),
        service.submission(FEB),
    ]
    for version, pathway in zip(versions, "PQR"):
        service.referral(version, pathway)
    src = Sources(spark, service.write(tmp_path / "in"))
    path = str(tmp_path / "state")
    merge_submissions(src, filter_submissions_to_version(src, versions[0]), path)

    def delete_files_then_fail(*_):
        for file in list_data_files(f"{path}/last_month={JAN}"):
            file.unlink()
        raise InterruptedError

    failure_patch = patch(
        "linguapath.sinks.tables.overwrite_partitions", delete_files_then_fail
    )
    with failure_patch, pytest.raises(InterruptedError):
        merge_submissions(src, filter_submissions_to_version(src, versions[1]), path)
    merge_submissions(src, filter_submissions_to_version(src, versions[2]), path)
    assert_rows_equal(
        read_table(spark, path, PATHWAY_STATE_SCHEMA).select("pathway_id"), zip("PQR")
    )


def test_replay_uses_only_data_strictly_before_run_date(spark, tmp_path):
    cutoff = datetime(2023, 3, 1, tzinfo=UTC)
    service = FakeService()
    before_cutoff = cutoff - timedelta(microseconds=1)
    first = service.submission(JAN, latest=0)
    second = service.submission(JAN, replaces=first, arrived=before_cutoff)
    late_arrival = service.submission(FEB, arrived=cutoff)
    never_accepted = service.submission(JAN, "B")
    for version, code in zip(
        (first, second, late_arrival, never_accepted), ("pl", "ur", "en", "en")
    ):
        service.referral(version, "P", code)
    changes = [(1, before_cutoff, 0), (1, before_cutoff, 1), (3, before_cutoff, 1)]
    changes += [(1, cutoff, None), (2, cutoff, 1)]
    service.tables["submission_flag_changes"] = [
        (n, *row) for n, row in enumerate(changes)
    ]
    source = service.write(tmp_path / "in")
    target = tmp_path / "out"

    for run_dates in (None, ["2023-03-01"]):
        archive_df = replay_monthly_runs(spark, source, target, run_dates)
        actual_df = archive_df.filter("measure = 'count_referrals'").select(
            "run_date", "month", "label"
        )
        assert_rows_equal(
            actual_df, [(MAR, JAN, "Polish"), (APR, JAN, "Urdu"), (APR, FEB, "English")]
        )


def test_interrupted_version_replacement_recovers_on_retry(spark, tmp_path):
    service = FakeService()
    first = service.submission(JAN)
    service.submission(JAN, replaces=first)
    for version in (first, service.submission(FEB)):
        service.contact(("P", 1, *version), "a", JAN)
    src = Sources(spark, service.write(tmp_path / "in"))
    target = str(tmp_path / "out")
    contacts_df = src.as_sent("care_contacts")
    load_contact_versions(
        contacts_df, filter_submissions_to_version(src, first), target
    )
    interrupt_and_retry(
        lambda: load_contact_versions(contacts_df, src.submissions, target)
    )
    stored_df = read_table(
        spark, f"{target}/care_contacts", SOURCE_SCHEMAS["care_contacts"]
    )
    assert_rows_equal(stored_df, service.tables["care_contacts"][1:])


def test_resubmission_diff_detects_added_changed_and_removed_contacts(spark, tmp_path):
    service = FakeService()
    first = service.submission(JAN)
    second = service.submission(JAN, replaces=first)
    codes_by_contact = {
        "respelt": (["5"], ["5 "]),
        "repeated": (["5"], ["5", "5"]),
        "null both times": ([None], [None]),
        "zero added": (["5"], ["05"]),
        "variant dropped": (["5", "3"], ["5"]),
        "equal only in upper case": (["ß"], ["ss"]),
        "new": ([], ["5"]),
        "gone": (["5"], []),
        None: (["5"], []),
    }
    for contact_id, codes_by_version in codes_by_contact.items():
        for version, codes in zip((first, second), codes_by_version):
            for code in codes:
                service.contact(
                    ("P", version[1], *version), contact_id, JAN, attendance=code
                )
    assert_rows_equal(
        resubmission_changes(spark, service.write(tmp_path)),
        [
            (2, "zero added", 1, "changed"),
            (2, "variant dropped", 1, "changed"),
            (2, "equal only in upper case", 1, "changed"),
            (2, "new", 1, "added"),
            (2, "gone", 1, "removed"),
        ],
    )


def test_version_is_effective_from_utc_arrival_month(spark, tmp_path):
    service = FakeService()
    first = service.submission(JAN, arrived=datetime(2023, 2, 28, 23, 59, tzinfo=UTC))
    service.referral(first, "P", received=JAN)
    service.submission(FEB, arrived=datetime(2023, 3, 1, tzinfo=UTC))
    service.submission(
        JAN, replaces=first, latest=0, arrived=datetime(2023, 5, 9, tzinfo=UTC)
    )
    assert_rows_equal(
        activity_as_of(spark, service.write(tmp_path)).select(
            "as_of_month", "month", "referred"
        ),
        [(FEB, JAN, 1), (MAR, JAN, 1), (MAR, FEB, 0), (MAY, JAN, 0), (MAY, FEB, 0)],
    )


def test_language_intervals_span_gaps_and_use_latest_record(spark, tmp_path):
    service = FakeService()
    codes_by_period = {
        JAN: ["ur", "pl"],
        FEB: [None],
        MAR: ["PL "],
        APR: ["en"],
        day(MAY, 5): ["pl"],
    }
    for period_start, codes in codes_by_period.items():
        version = service.submission(period_start)
        for code in codes:
            service.referral(version, "P", code, person=1)
    assert_rows_equal(
        preferred_language_history(spark, service.write(tmp_path)),
        [(1, JAN, APR, "pl", 2), (1, APR, MAY, "en", 1), (1, MAY, None, "pl", 1)],
    )
