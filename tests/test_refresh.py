"""Keeping monthly tables up to date: reruns, gaps, emptied months and interrupted runs."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from linguapath.operators.periods import ReportingWindow
from linguapath.plans.refresh import REPORTS, refresh_reports
from linguapath.plans.report import Report
from linguapath.plans.restatement import restate_past_window
from linguapath.session import session_settings
from linguapath.sinks.monthly import MonthlyTable
from linguapath.sinks.tables import (
    append_report,
    delete_latest_month,
    materialize_table,
    read_table,
    refresh_months,
)
from linguapath.sources.reader import get_source_path
from linguapath.sources.schemas import BIGINT, DATE, STRING, schema_of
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
    create_df,
)

EDITIONS_SCHEMA = schema_of(month=DATE, edition=STRING)


def old(*months):
    return [(month, "old") for month in months]


def new(*months):
    return [(month, "new") for month in months]


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    append_report(create_df(spark, old(JAN, FEB, MAR), EDITIONS_SCHEMA), path)
    return path


@pytest.mark.parametrize(
    ("window", "computed", "expected"),
    [
        ([MAR, APR], new(MAR, APR), old(JAN, FEB) + new(MAR, APR)),
        ([FEB, MAR], new(FEB, MAR), old(JAN) + new(FEB, MAR)),
        ([APR, MAY], new(APR, MAY), old(JAN, FEB, MAR) + new(APR, MAY)),
        ([MAR, APR], new(APR), old(JAN, FEB) + new(APR)),
        ([FEB, MAR], [], old(JAN)),
        ([MAR], new(JAN, MAR), old(JAN, FEB) + new(MAR)),
    ],
    ids=[
        "next month",
        "rerun",
        "skipped month",
        "emptied month",
        "no rows",
        "rows outside",
    ],
)
def test_refresh_overwrites_only_partitions_in_window(
    spark, table, window, computed, expected
):
    refresh_months(create_df(spark, computed, EDITIONS_SCHEMA), table, window)
    assert_rows_equal(spark.read.parquet(table).select("month", "edition"), expected)


@pytest.mark.parametrize(
    ("computed", "expected"),
    [
        (new(MAR, APR), old(JAN, FEB) + new(MAR, APR)),
        (new(FEB, MAR), old(JAN, FEB) + new(FEB, MAR)),
        (new(APR, MAY), old(JAN, FEB) + new(APR, MAY)),
    ],
    ids=["next month", "rerun doubles a month", "gap loses a month"],
)
def test_delete_latest_month_then_append(spark, table, computed, expected):
    assert delete_latest_month(spark, table, EDITIONS_SCHEMA) == MAR
    append_report(create_df(spark, computed, EDITIONS_SCHEMA), table)
    assert_rows_equal(read_table(spark, table, EDITIONS_SCHEMA), expected)


def test_delete_latest_month_removes_one_month_per_call_until_empty(spark, table):
    assert [delete_latest_month(spark, table, EDITIONS_SCHEMA) for _ in range(4)] == [
        MAR,
        FEB,
        JAN,
        None,
    ]


def test_materialize_overwrites_table_but_not_unrelated_files(spark, table, tmp_path):
    assert_rows_equal(
        materialize_table(
            create_df(spark, new(MAY), EDITIONS_SCHEMA), table, ["month"]
        ),
        new(MAY),
    )
    with pytest.raises(FileExistsError, match="holds 'table'"):
        materialize_table(spark.range(1), str(tmp_path))
    assert_rows_equal(read_table(spark, table, EDITIONS_SCHEMA), new(MAY))


def test_restatement_clears_withdrawn_months_and_preserves_other_partitions(
    spark, tmp_path
):
    service = FakeService()
    for month in (JAN, FEB, MAR):
        original = service.submission(month, latest=0)
        service.referral(original, "P", "pl", month)
        resubmission = service.submission(month, replaces=original)
        if month != JAN:
            service.referral(resubmission, "P", "ur", month)
    source = service.write(tmp_path / "in")
    target = tmp_path / "out"
    expected = [(FEB, "ur", 1, "restated"), (MAR, "pl", 1, "first")]

    assert_rows_equal(
        restate_past_window(spark, source, target, offset=-1, lookback=1), expected
    )
    march_files = list_data_files(target / "referral_editions" / f"month={MAR}")
    assert_rows_equal(
        restate_past_window(spark, source, target, offset=-1, lookback=1), expected
    )
    assert march_files and march_files == list_data_files(
        target / "referral_editions" / f"month={MAR}"
    )


def test_restatement_does_not_depend_on_success_files(spark, tmp_path):
    source = build_service_for_months(JAN, FEB, MAR).write(tmp_path / "in")
    target = tmp_path / "out"
    with session_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        restate_past_window(spark, source, target, offset=-2, lookback=0)
        result_df = restate_past_window(spark, source, target, offset=0, lookback=0)
    assert not list(target.rglob("_SUCCESS"))
    expected = [(JAN, "restated"), (FEB, "first"), (MAR, "restated")]
    assert_rows_equal(result_df.select("month", "edition"), expected)


def rows_per_month(inputs):
    return inputs.referrals().groupBy("month").count()


ROW_COUNT_REPORTS = [
    Report(name, schema_of(month=DATE, count=BIGINT), (), rows_per_month)
    for name in "abc"
]


def build_service_for_months(*months):
    service = FakeService()
    for month in months:
        link = service.referral(
            service.submission(month), str(month), "pl", month, month
        )
        service.contact(link, "a", month, "en", "1")
    return service


def test_interrupted_run_resumes_and_completed_run_reruns_in_full(spark, tmp_path):
    source = build_service_for_months(FEB, MAR).write(tmp_path / "in")
    target = str(tmp_path / "out")
    assert refresh_reports(
        spark, source, target, reports=ROW_COUNT_REPORTS, stop_after=2
    ) == ["a", "b"]
    assert ROW_COUNT_REPORTS[2].read(spark, target).collect() == []
    files_before_resume = list_data_files(target)

    assert refresh_reports(spark, source, target, reports=ROW_COUNT_REPORTS) == ["c"]
    assert files_before_resume < list_data_files(target)
    assert refresh_reports(spark, source, target, reports=ROW_COUNT_REPORTS[::-1]) == [
        "c",
        "b",
        "a",
    ]
    for report in ROW_COUNT_REPORTS:
        assert_rows_equal(report.read(spark, target), [(FEB, 1), (MAR, 1)])


def test_interrupted_run_restarts_when_submissions_change(spark, tmp_path):
    target = str(tmp_path / "out")
    old_source = build_service_for_months(FEB, MAR).write(tmp_path / "before")
    new_source = build_service_for_months(FEB, MAR, MAR).write(tmp_path / "after")
    refresh_reports(spark, old_source, target, reports=ROW_COUNT_REPORTS, stop_after=1)
    assert refresh_reports(spark, new_source, target, reports=ROW_COUNT_REPORTS) == [
        "a",
        "b",
        "c",
    ]
    assert_rows_equal(ROW_COUNT_REPORTS[0].read(spark, target), [(FEB, 1), (MAR, 2)])


def test_interrupted_run_restarts_when_fact_table_changes(spark, tmp_path):
    service = build_service_for_months(FEB, MAR)
    target = str(tmp_path / "out")
    source = service.write(tmp_path / "in")
    refresh_reports(spark, source, target, reports=ROW_COUNT_REPORTS, stop_after=1)
    patients_path = get_source_path(source, "patients")
    pq.write_table(pq.read_table(patients_path).slice(1), patients_path)
    assert refresh_reports(spark, source, target, reports=ROW_COUNT_REPORTS) == [
        "a",
        "b",
        "c",
    ]
    assert_rows_equal(ROW_COUNT_REPORTS[0].read(spark, target), [(MAR, 1)])


def test_failed_report_leaves_its_table_and_later_tables_unchanged(spark, tmp_path):
    source = build_service_for_months(FEB, MAR).write(tmp_path / "in")
    target = tmp_path / "out"

    def failing_plan(inputs):
        return rows_per_month(inputs).withColumn("count", raise_error(lit("task lost")))

    refresh_reports(spark, source, target, reports=ROW_COUNT_REPORTS)
    files_before = {name: list_data_files(target / name) for name in "abc"}
    with pytest.raises(Exception, match="task lost"):
        reports = [
            ROW_COUNT_REPORTS[0],
            replace(ROW_COUNT_REPORTS[1], plan=failing_plan),
            ROW_COUNT_REPORTS[2],
        ]
        refresh_reports(spark, source, target, reports=reports)
    assert [
        name for name in "abc" if list_data_files(target / name) == files_before[name]
    ] == ["b", "c"]
    assert refresh_reports(spark, source, target, reports=ROW_COUNT_REPORTS) == [
        "b",
        "c",
    ]


def test_partial_month_never_overwrites_complete_month(spark, tmp_path):
    source = build_service_for_months(JAN, FEB, day(FEB, 20), MAR, day(MAR, 5)).write(
        tmp_path / "in"
    )
    for offset, lookback in ((0, None), (0, 1), (-1, 1), (-1, 0)):
        result_df = ROW_COUNT_REPORTS[0].publish(
            spark, source, tmp_path / "out", offset, lookback
        )
        assert_rows_equal(result_df, [(JAN, 1), (FEB, 2), (MAR, 2)])


def test_incremental_mid_month_runs_match_single_run_and_are_idempotent(
    spark, tmp_path
):
    period_starts = (JAN, day(JAN, 5), FEB, day(FEB, 20), MAR, day(MAR, 5))
    source = build_service_for_months(*period_starts).write(tmp_path / "in")
    target = str(tmp_path / "out")
    refresh_reports(spark, source, target, offset=-1, reports=ROW_COUNT_REPORTS[:1])
    for _ in range(2):
        refresh_reports(spark, source, target, reports=ROW_COUNT_REPORTS[:2])
        assert_rows_equal(
            ROW_COUNT_REPORTS[0].read(spark, target), [(JAN, 1), (FEB, 2), (MAR, 2)]
        )
        assert_rows_equal(
            ROW_COUNT_REPORTS[1].read(spark, target), [(FEB, 1), (MAR, 2)]
        )


def test_externally_written_month_is_treated_as_complete(spark, table):
    window = MonthlyTable(spark, table, EDITIONS_SCHEMA).widen(
        ReportingWindow(day(MAR, 5), day(APR, 5))
    )
    assert window == ReportingWindow(MAR, day(APR, 5))


def test_catalog_table_keeps_older_months_and_clears_empty_month(spark, tmp_path):
    target = "catalog:published"
    report = ROW_COUNT_REPORTS[0]
    before = build_service_for_months(JAN, FEB, MAR)
    after = build_service_for_months(JAN, JAN, FEB, FEB)
    after.submission(day(MAR, 5), latest=0)
    refresh_reports(spark, before.write(tmp_path / "before"), target, 0, None, [report])
    refresh_reports(spark, after.write(tmp_path / "after"), target, reports=[report])
    spark.catalog.recoverPartitions("published.a")
    assert_rows_equal(
        spark.sql("SELECT month, count FROM published.a"), [(JAN, 1), (FEB, 2)]
    )


def test_backfill_cleans_up_staging_data(spark, as_if_large, tmp_path, monkeypatch):
    months = [JAN.replace(month=number) for number in range(1, 10)]
    source = build_service_for_months(*months).write(tmp_path / "in")
    target = tmp_path / "out"
    monkeypatch.setattr(
        "linguapath.folders.shared_folder", lambda _: tmp_path / "shared"
    )
    refresh_reports(spark, source, target, lookback=None)
    assert list(tmp_path.glob("shared/*")) == []
    expected_dirs = {"_runs", "_summaries", *(report.name for report in REPORTS)}
    assert {path.name for path in target.iterdir()} == expected_dirs
    assert not [path for path in Path(target).rglob(".*") if path.is_dir()]
    assert_rows_equal(
        REPORTS[0].read(spark, target).select("month"), [(month,) for month in months]
    )
