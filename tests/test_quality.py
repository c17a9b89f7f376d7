"""Tests for row quarantine, language code suggestions and heavy-hitter key detection."""

from collections import Counter

import pytest

from linguapath.quality.contacts import heavy_contact_keys
from linguapath.quality.languages import unknown_language_suggestions
from linguapath.quality.quarantine import quarantine_contacts, quarantine_referrals
from linguapath.sources.reader import scan_source
from tests.support import (
    FEB,
    JAN,
    MAR,
    FakeService,
    assert_rows_equal,
    query,
    rows_of,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "table", "stored"),
    [
        (quarantine_referrals, "referrals", "checked_referrals"),
        (quarantine_contacts, "care_contacts", "checked_contacts"),
    ],
)
def test_quarantine_writes_each_row_once_and_unchanged(
    spark, small_tables, tmp_path, job, table, stored
):
    job(spark, small_tables, tmp_path)
    source_df = scan_source(spark, small_tables, table)
    valid_rows, quarantined_rows = (
        rows_of(
            spark.read.parquet(f"{tmp_path}/{stored}/status={status}").select(
                *source_df.columns
            )
        )
        for status in ("valid", "quarantined")
    )
    assert (
        valid_rows and quarantined_rows and not set(valid_rows) & set(quarantined_rows)
    )
    assert_rows_equal(source_df, valid_rows + quarantined_rows)


def test_quarantined_referral_lists_all_failure_reasons_in_order(spark, tmp_path):
    null_row = (None,) * 15
    invalid_row = (
        "P",
        1,
        1,
        1,
        MAR,
        FEB,
        JAN,
        " 46",
        0,
        "Y",
        None,
        "true",
        None,
        "TRUE ",
        30,
    )
    source = write_tables(
        tmp_path, referrals=[null_row, invalid_row], patients=[(1, "en", None)]
    )
    assert sorted(
        row.reasons for row in quarantine_referrals(spark, source).collect()
    ) == [
        "no_pathway,no_submission,no_patient,no_received_date",
        "no_submission,treated_early,discharged_early,bad_flag,bad_end_code,recovered_not_case",
    ]


def test_heavy_key_threshold_is_one_in_500_rows_inclusive(spark, tmp_path):
    repeated_keys = (
        [("on the limit", 1)] * 20 + [("light", 2)] * 9 + [(None, None)] * 971
    )
    service = FakeService()
    for key in repeated_keys + [(f"P{n}", 3 + n) for n in range(9000)]:
        service.contact((*key, 1, 1), "a", JAN)
    heavy_keys_df = heavy_contact_keys(spark, service.write(tmp_path))
    assert_rows_equal(
        heavy_keys_df, [("pathway_id", "on the limit", 20), ("record_number", "1", 20)]
    )


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def suggestions_by_brute_force(source):
    languages = query(source, "FROM language")
    patient_counts = Counter(
        entry for (entry,) in query(source, "SELECT preferred FROM patient")
    )
    treatment_counts = Counter(
        entry for (entry,) in query(source, "SELECT treatment FROM contact")
    )
    for entry in {*patient_counts, *treatment_counts} - {
        None,
        "",
        *(code for code, _ in languages),
    }:
        candidates = (
            (edit_distance(entry, name.lower()), code)
            for code, name in languages
            if name
        )
        distance, code = min(candidates)
        best_match = (code, distance) if distance <= 2 else (None, None)
        yield entry, patient_counts[entry], treatment_counts[entry], *best_match


def test_suggestions_match_brute_force_on_sample_tables(spark, small_tables):
    expected = list(suggestions_by_brute_force(small_tables))
    assert expected
    assert_rows_equal(unknown_language_suggestions(spark, small_tables), expected)


def test_suggestion_distance_counts_code_points_without_truncation(spark, tmp_path):
    # The language names and their misspellings are synthetic.
    long_name = "Highland " * 30 + "speech"
    service = FakeService(
        [("B ", "Éloré"), ("a", "Élori"), ("c", long_name), ("d", None), ("e", "漢語")]
    )
    march = service.submission(MAR)
    entries = [
        "ÉLORÉ ",
        "elore",
        "élor",
        "lre",
        "漢𠀋",
        long_name[:-2],
        long_name + "xyz",
        "",
        "D",
    ]
    for entry in entries:
        service.contact(service.referral(march, "P", entry), "a", MAR, entry[::-1])
    source = service.write(tmp_path)
    expected = list(suggestions_by_brute_force(source))
    assert ("élor", 1, 0, "a", 1) in expected
    assert_rows_equal(unknown_language_suggestions(spark, source), expected)
