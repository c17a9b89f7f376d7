"""Tests that compare job output on two small synthetic services with hand-calculated rows.

Each service includes boundary values for periods, waits and ages, as well as nulls and duplicate
rows, so every expected table below also documents how its job handles those edge cases.
"""

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pytest

from linguapath.catalog import discover_jobs
from tests.support import FEB, JAN, LANGUAGES, MAR, FakeService, assert_rows_equal, day

DEC, JUN = date(2022, 12, 1), date(2023, 6, 1)
JAN_END, MAR_END = day(JAN, 31), day(MAR, 31)
PROFESSIONAL = "Yes - Professional interpreter"
INTERPRETER_ABSENT = "No - Interpreter was required but did not attend"
AGREED_COMPLETION = "Mutually agreed completion of treatment"
TAKEN_ON = "Seen and taken on for a course of treatment"


def build_referrals_service():
    """Build referral data: provider A submits January twice and March; unlisted B submits only March."""
    service = FakeService(
        [*LANGUAGES, ("xx", None), ("yy", "Urdu"), ("zz", "One"), ("ZZ ", "Two")]
    )
    service.tables["providers"].append(("A", "A", "North", None))
    superseded = service.submission(JAN, latest=0)
    january = service.submission(
        JAN, replaces=superseded, arrived=datetime(2023, 5, 1, tzinfo=UTC)
    )
    march = service.submission(MAR)
    march_b = service.submission(MAR, "B")
    add_referral = service.referral
    add_referral(superseded, "dropped", "pl", JAN)
    add_referral(superseded, "p1", "pl", JAN)

    add_referral(january, "p1", "pl", JAN, JAN_END)
    add_referral(january, "p2", "PL ", JAN_END)
    add_referral(january, "e1", "en", day(JAN, 18))
    add_referral(january, "gone", "en", day(DEC, 31))
    add_referral(january, None, "ur", JAN)
    add_referral(january, "uncoded", None, JAN, discharged=JAN)
    add_referral(january, "unusable", "en", JAN, discharged=JAN, usable=" true")

    recovered_flags = ("completed", "recovered", "improved")
    p1_key = add_referral(
        march, "p1", "pl", JAN, JAN_END, MAR_END, "46", 3, recovered_flags, age=25
    )
    service.tables["referrals"].append(service.tables["referrals"][-1])
    add_referral(
        march,
        "p2",
        "pl",
        JAN_END,
        day(MAR, 15),
        day(MAR, 20),
        "ß",
        2,
        ["completed"],
        age=26,
    )
    e1_key = add_referral(
        march, "e1", "en", day(JAN, 18), MAR, MAR, None, 1, ["completed"], age=16
    )
    add_referral(march_b, "u1", "ur", MAR, None, MAR, "SS", 0)
    add_referral(march_b, "w126", "ur", MAR_END - timedelta(126))
    add_referral(
        march_b, "w127", "xx", MAR_END - timedelta(127), MAR_END + timedelta(1)
    )
    add_referral((999, 999), "lost", "en", MAR)

    for contact_id, treatment_language in (
        ("a", "pl"),
        ("a", "pl"),
        ("b", "en"),
        (None, None),
    ):
        service.contact(p1_key, contact_id, MAR_END, treatment_language, "1")
    service.contact(e1_key, "c", MAR)
    return service


def build_contacts_service():
    """Build contact data: one Polish speaker with gaps of 28, 29 and 91 days, plus edge cases."""
    service = FakeService()
    january_key = service.referral(service.submission(JAN), "P", "pl", day(DEC, 31))
    june_version = service.submission(JUN)
    june_key = service.referral(june_version, "P", "pl", day(DEC, 31))
    null_language_key = service.referral(june_version, "Q", None)
    add_contact = service.contact
    add_contact(january_key, "a", JAN, "en", "5")
    add_contact(january_key, "a", JAN, "en", "5")
    add_contact(january_key, "b", day(JAN, 29), "en", "5")
    add_contact(june_key, "b", day(JAN, 29), "en", "5")
    add_contact(june_key, "c", day(FEB, 27), "pl", "1")
    add_contact(june_key, "c", day(FEB, 27), "PL", "1")
    add_contact(june_key, "d", date(2023, 5, 29), "made up", "2")
    add_contact(june_key, "e", day(JUN, 30), "en", None, attendance="03")
    add_contact(june_key, None, None)
    add_contact(null_language_key, "f", JUN, None, attendance="6")
    return service


def compute_expected_caseload():
    intervals_by_cohort = {
        "Eng": [(day(JAN, 18), MAR), (day(DEC, 31), JAN_END)],
        "NotEng": [
            (JAN, MAR_END),
            (JAN_END, day(MAR, 20)),
            (MAR, MAR),
            *[(DEC, MAR_END)] * 2,
        ],
    }
    return [
        (
            as_of,
            cohort,
            *map(
                sum,
                zip(
                    *(
                        (start <= as_of <= end, start == as_of, end == as_of)
                        for start, end in intervals
                    )
                ),
            ),
        )
        for as_of in (JAN + timedelta(n) for n in range(90))
        for cohort, intervals in intervals_by_cohort.items()
    ]


def compute_expected_windows():
    month_starts = [date(2022 + n // 12, n % 12 + 1, 1) for n in range(1, 16)]
    counts = [(0, 0, 0)] * 10 + [(1, 7, 0), (1, 7, 0), (2, 7, 5)]
    return [
        (
            n - 12,
            month_starts[n],
            month_starts[n + 1],
            month_starts[n + 2] - timedelta(1),
            *counts[n],
        )
        for n in range(13)
    ]


AUDIT_SAMPLE_ORDER = sorted(
    ("p1", "p2"),
    key=lambda pathway_id: hashlib.sha256(f"audit:{pathway_id}".encode()).digest(),
)
# Wilson score interval with z = 1.96: the upper bound for 0 of 1, and the half-width for 1 of 2.
NONE_OF_ONE = 3.8416 / 4.8416
ONE_OF_TWO = 0.98 / math.sqrt(5.8416)

EXPECTED_FROM_REFERRALS = {
    "stage_pathway_activity": [
        (JAN, "p1", "Polish", 1, 1, 0, 0, 0),
        (JAN, "p2", "Polish", 1, 0, 0, 0, 0),
        (JAN, "e1", "English", 1, 0, 0, 0, 0),
        (JAN, "gone", "English", 0, 0, 0, 0, 0),
        (JAN, None, "Urdu", 1, 0, 0, 0, 0),
        (JAN, "uncoded", None, 1, 0, 0, 0, 0),
        (MAR, "p1", "Polish", 0, 0, 1, 1, 0),
        (MAR, "p2", "Polish", 0, 1, 0, 0, 0),
        (MAR, "e1", "English", 0, 1, 0, 0, 0),
        (MAR, "u1", "Urdu", 1, 0, 0, 0, 0),
        (MAR, "w126", "Urdu", 0, 0, 0, 0, 0),
        (MAR, "w127", None, 0, 0, 0, 0, 0),
    ],
    "language_activity": [
        (JAN, "Polish", 2, 1, 0, 0, 0, 1),
        (JAN, "English", 1, 0, 0, 0, 0, 2),
        (JAN, "Urdu", 1, 0, 0, 0, 0, 3),
        (MAR, "Urdu", 1, 0, 0, 0, 0, 1),
        (MAR, "English", 0, 1, 0, 0, 0, 2),
        (MAR, "Polish", 0, 1, 1, 1, 0, 3),
    ],
    "language_ranking": [
        (JAN, "Polish", 2, 1, 2 / 3, 2 / 3, None),
        (JAN, "English", 1, 2, 1 / 3, 1.0, None),
        (MAR, "Urdu", 1, 1, 1.0, 1.0, None),
    ],
    "discharge_reason_mix": [
        (MAR, "Eng", "", None, None, 1, 1.0),
        (MAR, "NotEng", "46", TAKEN_ON, AGREED_COMPLETION, 1, 1 / 3),
        (MAR, "NotEng", "ß", None, None, 1, 1 / 3),
        (MAR, "NotEng", "ss", None, None, 1, 1 / 3),
    ],
    "reporting_windows": compute_expected_windows(),
    "reported_discharge_list": [
        (MAR, "p1", "Not Preferred Language", "46", AGREED_COMPLETION)
    ],
    "outcome_contributions": [
        (MAR, "Interpreter - Professional Interpreter", "p1", 4, 4, 4, 4, 0),
        (MAR, "Non-Preferred Language", "p1", 2, 2, 2, 2, 0),
        (MAR, "Other", "p1", 2, 2, 2, 2, 0),
        (MAR, "Other", "p2", 1, 0, 0, 0, 0),
    ],
    "referral_revisions": [
        (JAN, "pl", 2, 2, 1, 1),
        (JAN, "en", 0, 1, 1, 0),
        (MAR, "ur", 1, 1, 0, 0),
    ],
    "report_revisions": [
        ("top_languages", JAN, "Polish", "count_accessed", 0.0, 1.0, 1.0),
        *(
            (
                "top_languages",
                JAN,
                language,
                f"count_{metric}",
                None,
                float(metric == "referrals"),
                None,
            )
            for language in ("English", "Urdu")
            for metric in (
                "referrals",
                "accessed",
                "finished",
                "recovery",
                "not_caseness",
            )
        ),
    ],
    "stratified_audit_sample": [
        ("en", "e1", 1, 1, 1.0),
        ("pl", AUDIT_SAMPLE_ORDER[0], 1, 2, 1.0),
        ("pl", AUDIT_SAMPLE_ORDER[1], 2, 2, 1.0),
    ],
    "language_recording_completeness": [
        ("A", JAN, "preferred", 1, 6, 0, 6 / 7),
        ("A", MAR, "preferred", 0, 3, 0, 1.0),
        ("B", MAR, "preferred", 0, 3, 0, 1.0),
        ("A", MAR, "treatment", 1, 4, 0, 0.8),
    ],
    "language_lookup_audit": [
        ("ur", "shared_name", 3, 0),
        ("yy", "shared_name", 0, 0),
        ("xx", "no_name", 1, 0),
        ("zz", "several_names", 0, 0),
    ],
    "exclusion_funnel": [
        (1, "all", 17, 0, 11),
        (2, "has_submission", 16, 1, 10),
        (3, "current", 14, 2, 9),
        (4, "usable", 13, 1, 8),
        (5, "has_patient", 13, 0, 8),
        (6, "has_code", 12, 1, 7),
        (7, "has_name", 11, 1, 6),
        (8, "in_window", 6, 5, 5),
    ],
    "treatment_count_reconciliation": [
        ("p1", MAR_END, 3, 2, JAN_END, MAR_END),
        ("p2", day(MAR, 20), 2, 0, day(MAR, 15), None),
        ("uncoded", JAN, 3, 0, None, None),
    ],
    "submission_flag_audit": [
        (101, 2, 1, 2, "ok", 7, 0, 7, 0),
        (103, 1, 1, 3, "ok", 4, 5, 4, 5),
        (104, 1, 1, 4, "ok", 3, 0, 3, 0),
    ],
    "submission_volume_alerts": [
        ("A", JAN, 6, None, "ok"),
        ("A", FEB, 0, 6.0, "missing"),
        ("A", MAR, 3, 3.0, "ok"),
        ("B", MAR, 3, None, "ok"),
    ],
    "stale_report_months": [(JAN, 2, 1, 7, 0)],
    "vanished_pathways": [("gone", "A", JAN, 1, False)],
    "activity_by_level": [
        *(
            (JAN, *area, cohort, referred, accessed, 0, 0)
            for area in (("National", "All"), ("Region", "North"), ("Provider", "A"))
            for cohort, referred, accessed in zip(
                ("Eng", "NotEng", "Unknown", "All"), (1, 2, 1, 4), (0, 1, 0, 1)
            )
        ),
        *(
            (MAR, *area, *counts)
            for area in (("Region", "North"), ("Provider", "A"))
            for counts in (
                ("Eng", 0, 1, 0, 0),
                ("NotEng", 0, 1, 1, 1),
                ("All", 0, 2, 1, 1),
            )
        ),
        *(
            (MAR, *area, cohort, 1, 0, 0, 0)
            for area in (("Region", "Unknown"), ("Provider", "B"))
            for cohort in ("NotEng", "All")
        ),
        (MAR, "National", "All", "Eng", 0, 1, 0, 0),
        (MAR, "National", "All", "NotEng", 1, 1, 1, 1),
        (MAR, "National", "All", "All", 1, 2, 1, 1),
    ],
    "top_languages_by_provider": [
        ("A", 1, "pl", 2, 1.0, 1.5),
        ("B", 1, "ur", 1, 1.0, 3.0),
    ],
    "language_trends": [
        (code, month, count, sum(counts) / 3 if month == MAR else None, None, None)
        for code, counts in {"pl": (2, 0, 0), "en": (1, 0, 0), "ur": (0, 0, 1)}.items()
        for month, count in zip((JAN, FEB, MAR), counts)
    ],
    "daily_open_caseload": compute_expected_caseload(),
    "referral_cohort_funnel": [
        (JAN, "NotEng", 2, 2, 2, 1, 0),
        (JAN, "Eng", 1, 1, 1, 0, 0),
        (MAR, "NotEng", 1, 0, 0, 0, 1),
    ],
    "outcomes_by_language": [
        ("en", 1, 1, 0, 0.0, 0.0, 0.0, NONE_OF_ONE),
        ("pl", 2, 2, 1, 0.5, 0.5, 0.5 - ONE_OF_TWO, 0.5 + ONE_OF_TWO),
    ],
    "age_standardised_recovery": [("en", 1, 0, 0.5, 0.0), ("pl", 2, 1, 0.5, 2.0)],
    "provider_recovery_gap": [("A", 1, 2, 0.0, 0.5, 0.5, math.sqrt(3) / 2)],
    "recovery_by_language_match": [(2, "some", 1, 1, 1.0)],
    "wait_distribution_by_language": [
        ("en", 1, 42.0, 42, 42, 1.0, 1.0),
        ("pl", 2, 36.5, 30, 43, 0.5, 1.0),
    ],
    "month_end_waiting_list": [
        (JAN, "A", "Eng", 2, 0, 0, 31),
        (JAN, "A", "NotEng", 1, 0, 0, 0),
        (MAR, "B", "NotEng", 2, 2, 1, 127),
    ],
    "time_to_treatment_curve": [
        ("Eng", 42, 1, 1, 0.0),
        ("NotEng", 30, 2, 1, 0.5),
        ("NotEng", 43, 1, 1, 0.0),
    ],
}

EXPECTED_FROM_CONTACTS = {
    "language_mismatch_contacts": [
        (JAN, "P", "a", JAN, "Polish", "English", INTERPRETER_ABSENT),
        (JAN, "P", "b", day(JAN, 29), "Polish", "English", INTERPRETER_ABSENT),
    ],
    "mean_waits_by_cohort": [(JAN, "NotEng", 0, None, 1.0)],
    "repeated_contacts": [
        ("a", 2, 1, "exact"),
        ("b", 2, 2, "several_periods"),
        ("c", 2, 2, "conflicting"),
    ],
    "late_contact_lag": [
        ("A", 0, 4, 4 / 6, 4 / 6),
        ("A", 1, 1, 1 / 6, 5 / 6),
        ("A", 4, 1, 1 / 6, 1.0),
    ],
    "contact_exclusion_funnel": [
        (1, "all", 10, 0, 2),
        (2, "has_usable_referral", 10, 0, 2),
        (3, "attended", 9, 1, 2),
        (4, "treatment", 9, 0, 2),
        (5, "in_period", 4, 5, 2),
        (6, "has_codes", 3, 1, 1),
        (7, "other_language", 3, 0, 1),
        (8, "known_interpreter", 3, 0, 1),
        (9, "in_window", 0, 3, 0),
    ],
    "session_gaps": [
        ("NotEng", 2, 1, 28.0, 0, 0, 28),
        ("NotEng", 3, 1, 29.0, 1, 0, 29),
        ("NotEng", 4, 1, 91.0, 1, 1, 91),
    ],
    "attendance_by_language": [
        ("pl", JAN, 3, 3, 0, 0, 0, 0.0),
        ("pl", date(2023, 4, 1), 2, 1, 1, 0, 0, 0.5),
    ],
    "interpreter_demand": [
        (JAN, "Unknown", "pl", 0, 0, 2, 0),
        (FEB, "Unknown", "pl", 1, 0, 0, 60),
        (date(2023, 5, 1), "Unknown", "pl", 0, 1, 0, 0),
    ],
    "unmet_interpreter_streaks": [("P", JAN, day(JAN, 29), 2, True)],
    "attendance_after_interpreting": [
        (INTERPRETER_ABSENT, 2, 2, 0, 0, 0.0),
        (PROFESSIONAL, 1, 0, 0, 1, None),
    ],
    "language_pair_matrix": [
        ("pl", "en", 2, 1, 0, 0.5),
        ("pl", "pl", 1, 1, 1, 0.25),
        ("pl", "unknown", 1, 1, 1, 0.25),
        ("unknown", "unknown", 1, 1, 0, 1.0),
    ],
}
EXPECTED = EXPECTED_FROM_REFERRALS | EXPECTED_FROM_CONTACTS


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    """Yield a future per selected job, run concurrently as one small job leaves most cores idle."""
    referrals_source = build_referrals_service().write(
        tmp_path_factory.mktemp("referred")
    )
    contacts_source = build_contacts_service().write(tmp_path_factory.mktemp("visited"))
    jobs = discover_jobs()

    def check_job(name):
        source = (
            referrals_source if name in EXPECTED_FROM_REFERRALS else contacts_source
        )
        assert_rows_equal(jobs[name](spark, source), EXPECTED[name])

    test_items = (
        item for item in request.session.items if "checks" in item.fixturenames
    )
    job_names = [item.callspec.params["name"] for item in test_items]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_calculated_rows(checks, name):
    checks[name].result()
