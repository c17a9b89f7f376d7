"""Test the command-line interface and the job catalog."""

from pathlib import Path

import pytest

from linguapath.catalog import discover_jobs
from linguapath.cli import main
from linguapath.plans.top_languages import TOP_LANGUAGES
from linguapath.sources.reader import scan_source
from linguapath.streaming.referrals import LongWaitAlerts
from tests.support import (
    FEB,
    JAN,
    MAR,
    FakeService,
    assert_matches_sql,
    assert_rows_equal,
)


def test_every_job_is_listed_and_documented(capsys):
    main(["list"])
    listed_jobs = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed_jobs == list(discover_jobs())
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in listed_jobs if f"`{name}`" not in readme] == []


def test_refresh_accepts_offset_and_lookback(spark, tmp_path):
    service = FakeService()
    for month in (JAN, FEB, MAR):
        service.referral(service.submission(month), "P", "en", month)
    source = service.write(tmp_path / "in")
    target = str(tmp_path / "out")
    main(
        [
            "refresh",
            "--source",
            source,
            "--target",
            target,
            "--offset",
            "-1",
            "--lookback",
            "all",
        ]
    )
    assert_rows_equal(
        TOP_LANGUAGES.read(spark, target).select("month"), [(JAN,), (FEB,)]
    )


def test_run_passes_parameters_and_writes_result(spark, small_tables, tmp_path):
    output = str(tmp_path / "result")
    run_args = ["run", "top_languages_by_provider", "--source", small_tables]
    main([*run_args, "--set", "k=1", "--output", output])
    assert_rows_equal(
        spark.read.parquet(output).select("language_rank").distinct(), [(1,)]
    )
    with pytest.raises(SystemExit, match="does not take depth"):
        main([*run_args, "--set", "depth=1"])


def test_missing_source_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="'care_contacts' is missing"):
        main(["run", "session_gaps", "--source", str(tmp_path)])


def test_stream_processes_available_inbox_files(spark, small_tables, tmp_path):
    inbox = str(tmp_path / "inbox")
    target = str(tmp_path / "target")
    scan_source(spark, small_tables, "referrals").write.parquet(f"{inbox}/referrals")
    path_args = ["--source", small_tables, "--inbox", inbox, "--target", target]
    main(["stream", "long_wait_alerts", *path_args])
    alerts = LongWaitAlerts(spark, small_tables, target).result()
    assert assert_matches_sql(alerts, "stream_long_wait_alerts", small_tables)
