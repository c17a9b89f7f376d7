"""Tests for snapshot isolation, atomic commits and releases that pin all tables to one run."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from linguapath.cli import main
from linguapath.operators.periods import ReportingWindow
from linguapath.plans.refresh import refresh_reports
from linguapath.plans.releases import ReleaseLog
from linguapath.sinks import commits
from linguapath.sinks.commits import CommitConflict, CommitLog
from linguapath.sinks.monthly import CatalogMonthlyTable
from linguapath.sinks.served import ServingTable
from linguapath.sinks.snapshots import SnapshotTable
from linguapath.sinks.tables import append_report, materialize_table, scratch_database
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    MAY,
    assert_rows_equal,
    list_data_files,
    create_df,
)
from tests.test_refresh import (
    ROW_COUNT_REPORTS,
    EDITIONS_SCHEMA,
    new,
    old,
    build_service_for_months,
)
from tests.watching import executed_steps

BEFORE = old(JAN, FEB, MAR)
AFTER = old(JAN) + new(MAR, APR)
WINDOW = [FEB, MAR, APR]


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that opens a new handle to the same table, as another application would."""

    def open_table():
        return SnapshotTable(spark, str(tmp_path), EDITIONS_SCHEMA, "month")

    open_table().replace(create_df(spark, BEFORE, EDITIONS_SCHEMA), [JAN, FEB, MAR])
    return open_table


@pytest.fixture
def restated(spark):
    return create_df(spark, new(MAR, APR, MAY), EDITIONS_SCHEMA)


def test_reads_started_before_commit_keep_old_snapshot(opened, restated):
    table = opened()
    pre_write_df = opened().read()
    pre_commit_dfs = []
    create_text = commits.create_text

    def read_before_commit(*args):
        pre_commit_dfs.append(opened().read())
        return create_text(*args)

    with patch.object(commits, "create_text", read_before_commit):
        assert table.replace(restated, WINDOW) == 2
    for df in (pre_write_df, *pre_commit_dfs, opened().read(1)):
        assert_rows_equal(df, BEFORE)
    assert pre_commit_dfs
    assert_rows_equal(opened().read(), AFTER)


@pytest.mark.parametrize("took_effect", [False, True])
def test_commit_is_atomic_on_crash(opened, restated, took_effect):
    create_text = commits.create_text

    def crash_during_commit(*args):
        if took_effect:
            create_text(*args)
        raise InterruptedError

    with patch.object(commits, "create_text", crash_during_commit), pytest.raises(
        InterruptedError
    ):
        opened().replace(restated, WINDOW)
    assert_rows_equal(opened().read(), AFTER if took_effect else BEFORE)
    opened().replace(restated, WINDOW)
    assert_rows_equal(opened().read(), AFTER)


def test_failed_write_leaves_no_orphan_files(opened, restated, tmp_path):
    paths_before = set(tmp_path.rglob("*"))
    failing_col = when(col("month") == APR, raise_error(lit("task lost"))).otherwise(
        "new"
    )
    with pytest.raises(Exception, match="task lost"):
        opened().replace(
            restated.coalesce(1).withColumn("edition", failing_col), WINDOW
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_concurrent_writers_do_not_lose_updates(spark, opened, restated):
    create_text = commits.create_text

    def inject_concurrent_commit(*args):
        with patch.object(commits, "create_text", create_text):
            if opened().log.latest() == 1:
                opened().replace(create_df(spark, new(JAN), EDITIONS_SCHEMA), [JAN])
        return create_text(*args)

    with patch.object(commits, "create_text", inject_concurrent_commit):
        assert opened().replace(restated, WINDOW) == 3
    assert_rows_equal(opened().read(), new(JAN, MAR, APR))


def test_commit_log_entries_are_immutable(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.commit(0, {"by": "é"}) == log.latest() == 1
    with pytest.raises(CommitConflict), log.draft() as draft:
        log.commit(0, {"by": "another"}, draft)
    assert log.entry(1) == {"by": "é"} and not (tmp_path / draft).exists()


def test_unversioned_partitions_are_imported_and_can_be_restored(
    spark, restated, tmp_path
):
    append_report(create_df(spark, BEFORE, EDITIONS_SCHEMA), str(tmp_path))
    table = SnapshotTable(spark, str(tmp_path), EDITIONS_SCHEMA, "month")
    table.replace(restated, WINDOW)
    assert_rows_equal(table.read(), AFTER)
    files = list_data_files(tmp_path)
    assert table.restore(0) == 2
    assert_rows_equal(table.read(), BEFORE)
    assert list_data_files(tmp_path) == files


@pytest.fixture
def database(spark):
    with scratch_database(spark) as name:
        yield name


def counts(dfs):
    return [df.first()["count"] for df in dfs]


@pytest.mark.parametrize("named", [False, True])
def test_release_never_mixes_runs_and_can_be_rolled_back(
    spark, database, named, tmp_path
):
    target = f"catalog:{database}" if named else str(tmp_path / "out")
    releases = ReleaseLog(spark, target, ROW_COUNT_REPORTS)
    assert releases.measures().collect() == []
    refresh_reports(
        spark,
        build_service_for_months(MAR).write(tmp_path / "first"),
        target,
        reports=ROW_COUNT_REPORTS,
    )
    source = build_service_for_months(MAR, MAR).write(tmp_path / "second")
    refresh_reports(spark, source, target, reports=ROW_COUNT_REPORTS, stop_after=2)
    assert counts(report.read(spark, target) for report in ROW_COUNT_REPORTS) == [
        2,
        2,
        1,
    ]
    assert counts(releases.read().values()) == [1, 1, 1]
    refresh_reports(spark, source, target, reports=ROW_COUNT_REPORTS)
    assert counts(releases.read().values()) == [2, 2, 2]

    with patch("linguapath.cli.REPORTS", ROW_COUNT_REPORTS):
        main(["rollback", "1", "--target", target])
        with pytest.raises(SystemExit, match="no release 4"):
            main(["rollback", "4", "--target", target])
    assert counts(report.read(spark, target) for report in ROW_COUNT_REPORTS) == [
        1,
        1,
        1,
    ]
    assert counts(releases.read(2).values()) == [2, 2, 2]


def test_catalog_table_can_be_restored_after_external_writes(spark, database):
    table = CatalogMonthlyTable(spark, database, "editions", EDITIONS_SCHEMA)
    empty_version = table.freeze()
    column_order = spark.table(table.name).columns
    create_df(spark, BEFORE, EDITIONS_SCHEMA).select(*column_order).write.insertInto(
        table.name
    )
    populated_version = table.freeze()
    create_df(spark, AFTER, EDITIONS_SCHEMA).select(*column_order).write.insertInto(
        table.name, overwrite=True
    )
    for version, expected in ((populated_version, BEFORE), (empty_version, [])):
        table.restore(version)
        assert_rows_equal(table.read(), expected)


def test_each_serving_table_switches_atomically_after_all_writes_succeed(
    spark, database, tmp_path
):
    def read_serving_tables():
        return [
            spark.table(f"{database}.{report.name}") for report in ROW_COUNT_REPORTS
        ]

    def fail_on_last_table(df, path):
        if path.endswith("/c"):
            raise InterruptedError
        return materialize_table(df, path)

    target = str(tmp_path / "team's reports")
    releases = ReleaseLog(spark, target, ROW_COUNT_REPORTS)
    with pytest.raises(ValueError, match="no run has finished"):
        releases.serve(database)
    refresh_reports(
        spark,
        build_service_for_months(MAR).write(tmp_path / "first"),
        target,
        reports=ROW_COUNT_REPORTS,
    )
    assert releases.serve(database) == 1
    first_release_dfs = read_serving_tables()

    refresh_reports(
        spark,
        build_service_for_months(MAR, MAR).write(tmp_path / "next"),
        target,
        reports=ROW_COUNT_REPORTS,
    )
    with patch("linguapath.plans.releases.materialize_table", fail_on_last_table):
        with pytest.raises(InterruptedError):
            releases.serve(database)
    assert counts(read_serving_tables()) == [1, 1, 1]
    with patch("linguapath.cli.REPORTS", ROW_COUNT_REPORTS):
        main(["serve", database, "--target", target])
    assert (
        counts(read_serving_tables())
        == [df.first().release for df in read_serving_tables()]
        == [2, 2, 2]
    )
    assert counts(first_release_dfs) == [1, 1, 1]


def test_serving_table_rejects_existing_non_serving_table(spark, database):
    CatalogMonthlyTable(spark, database, "editions", EDITIONS_SCHEMA)
    with pytest.raises(FileExistsError, match="not a served table"):
        ServingTable(spark, database, "editions")


def test_interrupted_run_restarts_after_rollback(spark, tmp_path):
    target = str(tmp_path / "out")
    refresh_reports(
        spark,
        build_service_for_months(MAR).write(tmp_path / "first"),
        target,
        reports=ROW_COUNT_REPORTS,
    )
    source = build_service_for_months(MAR, MAR).write(tmp_path / "second")
    refresh_reports(spark, source, target, reports=ROW_COUNT_REPORTS, stop_after=2)
    ReleaseLog(spark, target, ROW_COUNT_REPORTS).roll_back(1)
    assert refresh_reports(spark, source, target, reports=ROW_COUNT_REPORTS) == [
        "a",
        "b",
        "c",
    ]


def test_catalog_table_refresh_uses_one_write_plus_one_per_cleared_partition(spark):
    window = ReportingWindow(JAN, JAN.replace(year=2025))
    months = window.months
    with scratch_database(spark) as database:
        table = CatalogMonthlyTable(spark, database, "editions", EDITIONS_SCHEMA)
        for rows, expected_writes in ((old(*months[:20]), 1), (new(*months[2:22]), 3)):
            with executed_steps(spark, "Execute InsertInto") as steps:
                with table.replacing(window) as prepare:
                    prepare(create_df(spark, rows, EDITIONS_SCHEMA))()
            assert (
                sum("/editions" in step.description for step in steps)
                == expected_writes
            )
            spark.catalog.recoverPartitions(table.name)
            assert_rows_equal(table.read(), rows)
