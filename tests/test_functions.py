"""Test edge cases of the column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import array, timestamp_seconds

from linguapath.functions import classifiers, conditions, dates, rates
from tests.support import create_df


@pytest.fixture
def evaluate(spark):
    def apply(function, types, *inputs):
        names = [f"argument_{i}" for i in range(len(types))]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in zip(names, types)
        )
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return [
            row[0]
            for row in create_df(spark, rows, schema).select(function(*names)).collect()
        ]

    return apply


def test_calendar_period_boundaries(evaluate):
    leap_thursday = date(2024, 2, 29)
    assert evaluate(dates.month_start, ["date"], leap_thursday, None) == [
        date(2024, 2, 1),
        None,
    ]
    assert evaluate(dates.month_end, ["date"], date(2024, 2, 1)) == [leap_thursday]
    assert evaluate(dates.quarter_start, ["date"], leap_thursday) == [date(2024, 1, 1)]
    assert evaluate(dates.week_start, ["date"], date(2024, 3, 3)) == [date(2024, 2, 26)]


def test_shift_months_preserves_day_or_clamps_to_month_end(evaluate):
    cases = [(date(2023, 2, 28), 1), (date(2023, 3, 31), -1)]
    shifted = evaluate(dates.shift_months, ["date", "int"], *cases)
    assert shifted == [date(2023, 3, 28), date(2023, 2, 28)]


def test_month_sequence_between_two_dates(evaluate):
    date_ranges = [
        (date(2023, 12, 31), date(2024, 1, 1)),
        (date(2024, 2, 1), date(2024, 1, 1)),
    ]
    months = evaluate(dates.months_from_to, ["date", "date"], *date_ranges)
    assert months == [[date(2023, 12, 1), date(2024, 1, 1)], None]


def test_timestamp_is_converted_to_utc_date(evaluate):
    days = evaluate(
        lambda s: dates.utc_date(timestamp_seconds(s)), ["long"], -1, 0, 86_399
    )
    assert days == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_wait_days_is_signed(evaluate):
    early, late = date(2023, 1, 30), date(2023, 2, 2)
    pairs = [(early, late), (late, early), (None, late)]
    assert evaluate(dates.wait_days, ["date", "date"], *pairs) == [3, -3, None]


def test_period_bounds_are_inclusive(spark):
    start, end = date(2023, 4, 10), date(2023, 4, 20)
    days = [date(2023, 4, 9), start, end, date(2023, 4, 21), None]
    schema = (
        "day date, reporting_period_start_date date, reporting_period_end_date date"
    )
    df = create_df(spark, [(day, start, end) for day in days], schema)
    indicators = df.select(conditions.indicator(dates.in_period("day"))).collect()
    assert [row[0] for row in indicators] == [0, 1, 1, 0, 0]


def test_round_days_rounds_half_away_from_zero(evaluate):
    assert evaluate(rates.round_days, ["double"], 6.5, -2.5, 4.4, None) == [
        7.0,
        -3.0,
        4.0,
        None,
    ]


def test_wait_gap_requires_both_means(evaluate):
    assert evaluate(rates.wait_gap, ["double", "double"], (4.0, 11.0), (None, 1.0)) == [
        -7.0,
        None,
    ]


def test_guarded_ratio_is_null_if_either_operand_is_zero(evaluate):
    ratios = evaluate(
        rates.guarded_ratio, ["long", "long"], (3, 4), (0, 4), (3, 0), (0, 0), (2, 1)
    )
    assert ratios == [0.75, None, None, None, 2.0]


def test_wilson_limits_match_published_values(evaluate):
    def limits(successes, trials):
        return array(*rates.wilson_limits(successes, trials))

    cases = [(81, 263), (0, 20), (29, 29), (0, 0)]
    typical, no_successes, all_successes, no_trials = evaluate(
        limits, ["long", "long"], *cases
    )
    assert typical == pytest.approx([0.2553, 0.3662], abs=5e-5)
    assert no_successes == [0.0, pytest.approx(0.1611, abs=5e-5)]
    assert all_successes == [pytest.approx(0.8830, abs=5e-5), 1.0]
    assert no_trials == [None, None]


def test_codes_other_than_en_map_to_non_english_cohort(evaluate):
    cohorts = evaluate(
        classifiers.language_cohort, ["string"], "en", "pl", "", " en", None
    )
    assert cohorts == ["Eng", "NotEng", "NotEng", "NotEng", None]


def test_unknown_codes_decode_to_null(evaluate):
    interpreters = evaluate(classifiers.decode_interpreter, ["string"], "X", "01", None)
    assert interpreters == ["Not Known (Not Recorded)", None, None]
    reasons = evaluate(classifiers.decode_end_code, ["string"], "50", "43", " 46")
    assert reasons == ["Not assessed", "Other", None]


def test_language_match_requires_non_null_names(evaluate):
    pairs = [("Urdu", "Urdu"), ("Urdu", "urdu"), (None, None)]
    labels = evaluate(classifiers.language_match_label, ["string", "string"], *pairs)
    assert labels == ["Preferred Language", "Not Preferred Language", None]


def test_interpreter_code_applies_only_to_preferred_language(evaluate):
    cases = {
        ("pl", "en", "1"): "Non-Preferred Language",
        ("pl", "pl", "1"): "Interpreter - Professional Interpreter",
        ("pl", "pl", "2"): "Interpreter - Family member or friend",
        ("pl", "pl", "3"): "Interpreter - Another Person",
        ("pl", "pl", "4"): "Interpreter not required",
        ("pl", "pl", "5"): "Other",
        ("pl", "pl", None): "Other",
        ("pl", None, "1"): "Other",
    }
    assert evaluate(classifiers.language_treated, ["string"] * 3, *cases) == [
        *cases.values()
    ]


def test_age_band_bounds_are_inclusive(evaluate):
    bands = evaluate(classifiers.age_band, ["int"], -1, 15, 16, 25, 26, 120, 999)
    assert bands == [None, None, "16-25", "16-25", "26-44", "65-120", None]
