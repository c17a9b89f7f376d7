"""Tests for the five reports on small datasets with hand-calculated expected results."""

from datetime import date

import pytest

from linguapath.operators.periods import get_reporting_window
from linguapath.plans.avg_waits import AVG_WAITS, first_and_second_waits
from linguapath.plans.discharge_codes import DISCHARGE_CODES, pathway_majority_language
from linguapath.plans.inputs import ReportInputs
from linguapath.plans.interpreter_present import INTERPRETER_PRESENT
from linguapath.plans.outcomes import OUTCOMES, outcomes_per_pathway
from linguapath.plans.refresh import REPORTS
from linguapath.plans.top_languages import TOP_LANGUAGES, report_top_languages
from linguapath.sources.reader import Sources
from tests.support import (
    FEB,
    JAN,
    LANGUAGES,
    MAR,
    FakeService,
    assert_rows_equal,
    day,
    rows_of,
)

PROFESSIONAL = "Yes - Professional interpreter"
RECOVERED = ("completed", "recovered", "improved")


def compute(spark, report, source):
    src = Sources(spark, source)
    return report.compute(ReportInputs(src, get_reporting_window(src.submissions)))


@pytest.fixture(scope="module")
def nine_pathways(tmp_path_factory):
    service = FakeService()
    referral = service.referral
    contact = service.contact
    jan = service.submission(JAN)
    superseded = service.submission(FEB, latest=0)
    feb = service.submission(FEB, replaces=superseded)
    mar = service.submission(MAR)

    referral(jan, "A", "en", day(JAN, 20))
    contact(
        referral(superseded, "A", "en", day(JAN, 20), day(FEB, 2)), "a0", day(FEB, 2)
    )
    a = referral(feb, "A", "en", day(JAN, 20), FEB)
    contact(a, "a1", FEB)
    contact(a, "a2", day(FEB, 15), attendance="05", kind=" 2")
    a = referral(mar, "A", "en", day(JAN, 20), FEB, day(MAR, 10), "46", 3, RECOVERED)
    contact(a, "a3", MAR, attendance="6", kind="03")

    b = referral(feb, "B", "en", day(FEB, 10), day(FEB, 11))
    contact(b, "b1", day(FEB, 11), attendance="06", kind="2 ")

    contact(
        referral(jan, "C", "pl", day(JAN, 5), day(JAN, 10)), "c1", day(JAN, 10), "pl"
    )
    improved = ("completed", "improved")
    c = referral(
        feb, "C", "pl", day(JAN, 5), day(JAN, 10), day(FEB, 20), "47", 2, improved
    )
    contact(c, "c2", day(FEB, 4), "en", "1")

    contact(referral(feb, "D", "ur", FEB, day(FEB, 21)), "d1", day(FEB, 21), "en", "X")
    d = referral(mar, "D", "ur", FEB, day(FEB, 21), day(MAR, 31), "95", 3, RECOVERED)
    contact(d, "d2", day(MAR, 3), "ur", "1")
    contact(d, "d3", day(MAR, 10), "ur", "1", kind="05")
    contact(d, "d4", day(MAR, 17), "ur", "1", attendance="3")

    referral(
        mar, "E", "zz", MAR, None, day(MAR, 20), "46", 3, ("completed", "not_case")
    )
    contact(
        referral(mar, "F", None, day(MAR, 2), day(MAR, 5)), "f1", day(MAR, 5), "en", "1"
    )

    contact(
        referral(mar, "G", "pl", day(MAR, 4), usable="False"),
        "g1",
        day(MAR, 6),
        "en",
        "2",
    )
    contact(
        referral(mar, "H", "pl", day(MAR, 5), day(MAR, 9)), "h1", day(MAR, 9), "en", "2"
    )

    not_case = ("completed", "improved", "not_case")
    i = referral(mar, "I", "ur", MAR, day(MAR, 8), day(MAR, 25), "42", 3, not_case)
    contact(i, "i1", day(MAR, 8), "ur", "1")
    return service.write(tmp_path_factory.mktemp("nine_pathways"))


def test_top_languages(spark, nine_pathways):
    assert_rows_equal(
        compute(spark, TOP_LANGUAGES, nine_pathways),
        [
            (FEB, "English", 1, 2, 0, 0, 0),
            (FEB, "Urdu", 1, 1, 0, 0, 0),
            (FEB, "Polish", 0, 0, 0, 0, 0),
            (MAR, "Polish", 1, 1, 0, 0, 0),
            (MAR, "Urdu", 1, 1, 2, 1, 1),
            (MAR, "English", 0, 0, 1, 1, 0),
        ],
    )


def test_avg_waits(spark, nine_pathways):
    expected = [(FEB, "National", 20.0, 10.0, 7.0, 19.0)]
    assert_rows_equal(compute(spark, AVG_WAITS, nine_pathways), expected)


def test_interpreter_present(spark, nine_pathways):
    assert_rows_equal(
        compute(spark, INTERPRETER_PRESENT, nine_pathways),
        [
            (FEB, "National", PROFESSIONAL, 1),
            (MAR, "National", "Yes - Family member or friend", 1),
        ],
    )


def test_discharge_codes(spark, nine_pathways):
    early = "Termination of treatment earlier than Care Professional planned"
    agreed = "Mutually agreed completion of treatment"
    assert_rows_equal(
        compute(spark, DISCHARGE_CODES, nine_pathways),
        [
            (FEB, "National", "Not Preferred Language", "47", early, 1),
            (MAR, "National", "Preferred Language", "46", agreed, 1),
            (MAR, "National", "Preferred Language", "42", "Other", 1),
        ],
    )


def test_outcomes(spark, nine_pathways):
    assert_rows_equal(
        compute(spark, OUTCOMES, nine_pathways),
        [
            (FEB, "National", "Non-Preferred Language", 0, 1, 0, None, 1.0, None),
            (
                MAR,
                "National",
                "Interpreter - Professional Interpreter",
                3,
                4,
                3,
                1.0,
                1.0,
                0.75,
            ),
            (MAR, "National", "Other", 0, 0, 0, None, None, None),
        ],
    )


def test_top_languages_respects_offset_lookback_and_k(spark, nine_pathways, tmp_path):
    result_df = report_top_languages(
        spark, nine_pathways, tmp_path, offset=-2, lookback=0, k=1
    )
    assert_rows_equal(result_df, [(JAN, "English", 1, 0, 0, 0, 0)])


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_empty_sources_produce_empty_report(spark, tmp_path, report):
    result_df = report.publish(
        spark, FakeService().write(tmp_path / "in"), tmp_path / "out", 0, 1
    )
    assert result_df.collect() == []
    assert result_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in report.schema
    ]


def test_top_languages_breaks_ties_by_name_in_code_point_order(spark, tmp_path):
    names = [
        "Écossais",
        "abkhaz",
        *(f"Language {letter}" for letter in "ABCDEFGHIJKLMNOPQRST"),
    ]
    service = FakeService([(f"l{i}", name) for i, name in enumerate(names)])
    march = service.submission(MAR)
    for i in range(len(names)):
        service.referral(march, f"P{i}", f"l{i}", MAR)
    result_df = compute(spark, TOP_LANGUAGES, service.write(tmp_path))
    assert [row[1] for row in rows_of(result_df)] == names[2:]


def test_superseded_period_still_determines_reporting_window(spark, tmp_path):
    service = FakeService()
    for month, latest in ((JAN, 1), (FEB, 1), (MAR, 0)):
        service.referral(service.submission(month, latest=latest), "P", "en", month)
    result_df = compute(spark, TOP_LANGUAGES, service.write(tmp_path))
    assert_rows_equal(result_df.select("month"), [(FEB,)])


def test_means_are_rounded_away_from_zero_before_subtraction(spark, tmp_path):
    service = FakeService()
    february = service.submission(FEB)
    march = service.submission(MAR)
    for pathway, code, contact_day in (
        ("A", "en", 20),
        ("B", "en", 21),
        ("C", "pl", 8),
        ("D", "pl", 7),
    ):
        service.contact(
            service.referral(march, pathway, code, day(MAR, 10)),
            "1",
            day(MAR, contact_day),
        )
    service.contact(service.referral(february, "E", "en", None), "1", day(FEB, 27))
    service.contact(service.referral(march, "E", "en", day(FEB, 26)), "2", day(MAR, 2))
    assert_rows_equal(
        compute(spark, AVG_WAITS, service.write(tmp_path)),
        [
            (FEB, "National", None, None, None, None),
            (MAR, "National", -3.0, None, 11.0, -7.0),
        ],
    )


def test_contact_numbering_edge_cases(spark, tmp_path):
    service = FakeService([*LANGUAGES, ("two", "One name"), ("two", "Another name")])
    referral = service.referral
    contact = service.contact
    february = service.submission(FEB)
    march = service.submission(MAR)
    also_current = service.submission(MAR, replaces=march)
    march_3 = day(MAR, 3)

    contact(referral(february, "changes cohort", "pl", FEB), "a", day(FEB, 3))
    contact(referral(march, "changes cohort", "en", FEB), "b", march_3)
    contact(referral(february, "sent twice", "en", FEB), "a", day(FEB, 3))
    contact(referral(march, "sent twice", "en", FEB), "a", day(FEB, 3))
    for version in (march, march, also_current):
        contact(referral(version, "repeated", "en", MAR), "a", march_3)
    undated = referral(march, "undated", "en", MAR)
    contact(undated, "a", march_3)
    contact(undated, "b", None)
    contact(referral(march, "two names", "two", MAR), "a", march_3)

    assert_rows_equal(
        first_and_second_waits(spark, service.write(tmp_path)),
        [
            ("changes cohort", "NotEng", "a", day(FEB, 3), 2, None, None, None),
            ("changes cohort", "Eng", "b", march_3, 30, None, None, None),
            ("sent twice", "Eng", "a", day(FEB, 3), 2, "a", day(FEB, 3), 2),
            ("repeated", "Eng", "a", march_3, 2, None, None, None),
            ("undated", "Eng", "b", None, None, "a", march_3, 2),
            ("two names", "NotEng", "a", march_3, 2, "a", march_3, 2),
        ],
    )


def test_code_matching_ignores_only_trailing_spaces_and_case(spark, tmp_path):
    service = FakeService()
    pathway = service.referral(service.submission(MAR), "P", "PL ")
    included = [
        ("5 ", "2", "en"),
        ("5", " 5", "en"),
        ("5", "2", " pl"),
        ("5", "2", "pl\t"),
    ]
    excluded = [
        (" 5", "2", "en"),
        ("5", "002", "en"),
        ("5.0", "2", "en"),
        ("5", "2", "Pl  "),
    ]
    for i, (attendance, kind, treatment_language) in enumerate(included + excluded):
        service.contact(
            pathway, str(i), MAR, treatment_language, "1 ", attendance, kind
        )
    result_df = compute(spark, INTERPRETER_PRESENT, service.write(tmp_path))
    assert_rows_equal(result_df, [(MAR, "National", PROFESSIONAL, len(included))])


def test_mismatch_is_counted_once_per_language_name_across_current_versions(
    spark, tmp_path
):
    service = FakeService()
    first = service.submission(MAR)
    second = service.submission(MAR, replaces=first)
    for version, codes in (
        (first, ["pl", "en", "x1", "x2", "x3"]),
        (second, ["pl", "ur"]),
    ):
        links = [service.referral(version, "P", code) for code in codes]
        service.contact(links[0], "both", MAR, "en", "1")
    service.contact(links[0], None, MAR, "en", "2")
    polish_urdu_and_null_count = 3
    assert_rows_equal(
        compute(spark, INTERPRETER_PRESENT, service.write(tmp_path)).select(
            "variable", "count"
        ),
        [
            (PROFESSIONAL, polish_urdu_and_null_count),
            ("Yes - Family member or friend", 0),
        ],
    )


def test_codes_sharing_a_name_count_as_mismatch_but_as_preferred_in_majority_vote(
    spark, tmp_path
):
    service = FakeService([("nb", "Norwegian"), ("nn", "Norwegian")])
    march = service.submission(MAR)
    pathway = service.referral(march, "P", "nb", discharged=MAR, flags=["completed"])
    service.contact(pathway, "a", MAR, "nn", "1")
    source = service.write(tmp_path)
    assert_rows_equal(
        compute(spark, INTERPRETER_PRESENT, source).select("count"), [(1,)]
    )
    majority_df = compute(spark, DISCHARGE_CODES, source).select("variable")
    assert_rows_equal(majority_df, [("Preferred Language",)])


def test_majority_language_handles_ties_and_null_contact_ids(spark, tmp_path):
    service = FakeService([*LANGUAGES, ("xx", None)])
    march = service.submission(MAR)
    contacts_by_pathway = {
        "clear": [
            ("a", "pl"),
            ("b", "pl"),
            ("c", "en"),
            ("c", "en"),
            ("d", "unlisted"),
        ],
        "tied": [("a", "pl"), ("b", "en")],
        "tied with unnamed": [("a", "xx"), ("b", "en")],
        "weightless": [(None, "pl")],
        "no vote": [("a", "unlisted")],
    }
    for pathway, contacts in contacts_by_pathway.items():
        link = service.referral(march, pathway, "pl", discharged=MAR, usable="False")
        for contact_id, treatment_language in contacts:
            service.contact(link, contact_id, date(2030, 1, 1), treatment_language)
    assert_rows_equal(
        pathway_majority_language(spark, service.write(tmp_path)),
        [
            ("clear", 2, 1, 0, "Preferred Language"),
            ("tied", 1, 1, 0, "Not Preferred Language"),
            ("tied with unnamed", 0, 1, 1, None),
            ("weightless", 0, 0, 0, "Preferred Language"),
        ],
    )


def test_outcomes_count_duplicates_but_not_null_pathway_ids(spark, tmp_path):
    service = FakeService()
    march = service.submission(MAR)
    for pathway, flags in (
        ("A", RECOVERED),
        ("B", (*RECOVERED, "not_case")),
        (None, RECOVERED),
    ):
        for _ in range(2):
            link = service.referral(march, pathway, "pl", discharged=MAR, flags=flags)
            service.contact(link, "same", MAR, "pl")
    source = service.write(tmp_path)
    assert_rows_equal(
        compute(spark, OUTCOMES, source),
        [
            (MAR, "National", "Interpreter not required", 8, 8, 8, 2.0, 1.0, 1.0),
            (MAR, "National", "Other", 0, 0, 0, None, None, None),
        ],
    )
    expected_deduplicated = [(MAR, "Interpreter not required", 2, 2, 2, 1)]
    assert_rows_equal(outcomes_per_pathway(spark, source), expected_deduplicated)
