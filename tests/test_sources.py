"""Tests for reading, validating and cleaning the source tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linguapath.plans.outcomes import report_outcomes
from linguapath.plans.refresh import backfill_all_reports
from linguapath.sources.cleaning import normalize_codes
from linguapath.sources.loading import load_source_tables
from linguapath.sources.reader import SourceError, Sources, scan_source, get_source_path
from linguapath.sources.schemas import OPTIONAL_COLUMNS, REPORT_SOURCES, SOURCE_SCHEMAS
from linguapath.streaming.referrals import stream_long_wait_alerts
from linguapath.streaming.submissions import stream_refresh_on_arrival
from tests.support import (
    FakeService,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    rows_of,
)


def test_normalize_codes_changes_only_case_and_trailing_spaces(spark):
    schema = "language_code string, end_code string, pathway_id string"
    raw_rows = [
        ("ÉN  ", "x ", "p "),
        (" en", "05", " P"),
        ("en\t", "é\xa0", ""),
        ("  ", None, None),
    ]
    assert_rows_equal(
        normalize_codes(create_df(spark, raw_rows, schema)),
        [
            ("én", "X", "p "),
            (" en", "05", " P"),
            ("en\t", "É\xa0", ""),
            ("", None, None),
        ],
    )


def test_flag_normalization_is_strict_and_idempotent(spark):
    raw_rows = [("TRUE ", 1), (" True", 2), ("Y", 0), ("1", -1), ("", None), (None, 1)]
    normalized_df = normalize_codes(
        create_df(spark, raw_rows, "recovery_flag string, is_latest int")
    )
    expected = [(True, True), *[(False, False)] * 3, (False, None), (None, True)]
    assert_rows_equal(normalized_df, expected)
    assert_rows_equal(normalize_codes(normalized_df), expected)


@pytest.mark.parametrize("name", SOURCE_SCHEMAS)
def test_tables_are_read_with_their_declared_schema(spark, small_tables, name):
    assert scan_source(spark, small_tables, name).schema == SOURCE_SCHEMAS[name]


def test_scan_source_reads_partitioned_directory(spark, small_tables, tmp_path):
    single_file_df = scan_source(spark, small_tables, "submissions")
    single_file_df.write.partitionBy("is_latest").parquet(
        get_source_path(tmp_path, "submissions")
    )
    assert_rows_equal(
        scan_source(spark, tmp_path, "submissions"), rows_of(single_file_df)
    )


def test_missing_or_unknown_table_raises_error_with_table_name(spark, tmp_path):
    for location in (tmp_path, "catalog:default"):
        with pytest.raises(SourceError, match="'patients' is missing"):
            scan_source(spark, location, "patients")
    with pytest.raises(SourceError, match="unknown source table 'people'"):
        scan_source(spark, tmp_path, "people")


@pytest.mark.parametrize("column", ["app_type", "duration_minutes"])
def test_missing_column_fails_load_before_any_write(spark, tmp_path, column):
    source = FakeService().write(tmp_path / "in")
    contacts_path = get_source_path(source, "care_contacts")
    pq.write_table(pq.read_table(contacts_path).drop_columns(column), contacts_path)
    with pytest.raises(SourceError, match=f"'care_contacts' .* lacks {column}"):
        load_source_tables(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_load_rejects_overwriting_its_source(spark, tmp_path):
    source = FakeService().write(tmp_path)
    with pytest.raises(ValueError, match="own sources"):
        load_source_tables(spark, source, f"file://{source}/")
    assert Path(get_source_path(source, "referrals")).is_file()


def test_cleaned_tables_preserve_all_rows_and_are_valid_sources(
    spark, small_tables, tmp_path
):
    load_source_tables(spark, small_tables, tmp_path)
    original = Sources(spark, small_tables)
    cleaned = Sources(spark, tmp_path)
    for name in REPORT_SOURCES:
        assert_rows_equal(cleaned.as_sent(name), rows_of(original.table(name)))
    for job in (report_outcomes, stream_long_wait_alerts, stream_refresh_on_arrival):
        assert_matches_sql(job(spark, tmp_path), job.__name__, small_tables)


def test_reports_do_not_require_optional_columns(spark, small_tables, tmp_path):
    source_dir = tmp_path / "sent in"
    source_dir.mkdir()
    for name in REPORT_SOURCES:
        table = pq.read_table(get_source_path(small_tables, name))
        required_only = table.drop_columns(OPTIONAL_COLUMNS.get(name, []))
        pq.write_table(required_only, get_source_path(source_dir, name))
    assert_matches_sql(
        backfill_all_reports(spark, source_dir), "backfill_all_reports", small_tables
    )
