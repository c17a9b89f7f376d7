"""Test the accuracy of approximate analyses and the edge cases of exact ones."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    length,
    lit,
    theta_sketch_agg,
)

from linguapath.analysis.activity import (
    SKETCH_LOG_SIZE,
    approx_people_by_language,
    estimate_people,
)
from linguapath.analysis.recovery import re_referral_rates
from linguapath.analysis.waits import approx_wait_quantiles, bootstrap_median_wait_gap
from tests.support import APR, JAN, FakeService, assert_rows_equal, query

WAITS_SQL = """
    SELECT DISTINCT {}, cohort, pathway_id, first_therapy_on - received_on AS wait
    FROM pathway_row WHERE treated_now AND cohort IS NOT NULL AND wait >= 0
"""


def get_sorted_waits(source, group_expr):
    waits = defaultdict(list)
    for key, cohort, _, wait in query(source, WAITS_SQL.format(group_expr)):
        waits[key, cohort].append(wait)
    return {key: sorted(values) for key, values in waits.items()}


def test_people_estimates_are_within_five_percent(spark, any_tables):
    people = defaultdict(set)
    people_sql = "SELECT preferred, month, person_id FROM usable_referral"
    for code, month, person_id in query(any_tables, people_sql):
        if code is not None and person_id is not None:
            people[code, month.year * 12 + month.month].add(person_id)
    estimates = approx_people_by_language(spark, any_tables).collect()
    assert len(estimates) == len(people)
    for code, month, monthly, yearly in estimates:
        month_index = month.year * 12 + month.month
        trailing_year_people = set().union(
            *(people.get((code, month_index - lag), ()) for lag in range(12))
        )
        assert monthly == pytest.approx(len(people[code, month_index]), rel=0.05)
        assert yearly == pytest.approx(len(trailing_year_people), rel=0.05)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    month = add_months(lit(JAN), col("step"))
    person_id = col("id") + col("step") * 10_000
    sketches = (
        spark.range(200_000)
        .withColumn("step", explode(lit([0, 11, 12])))
        .groupBy(lit("en").alias("language_code"), month.alias("month"))
        .agg(theta_sketch_agg(person_id, SKETCH_LOG_SIZE).alias("sketch"))
    )
    assert sketches.agg(F.max(length("sketch"))).first()[0] < 132_000
    _, _, monthly, yearly = zip(*sorted(estimate_people(sketches).collect()))
    assert monthly == pytest.approx([200_000] * 3, rel=0.05)
    assert yearly == pytest.approx([200_000, 310_000, 210_000], rel=0.05)


def test_approx_quantile_rank_error_is_within_one_percent(spark, any_tables):
    waits = get_sorted_waits(any_tables, "provider_id")
    estimates = approx_wait_quantiles(spark, any_tables).collect()
    assert len(estimates) == len(waits)
    for provider, cohort, count, *quantiles in estimates:
        sorted_waits = waits[provider, cohort]
        assert count == len(sorted_waits) and quantiles == sorted(quantiles)
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.01) * count)
            max_rank = math.ceil((q + 0.01) * count)
            assert estimate in sorted_waits[max(min_rank, 1) - 1 : max_rank]


def test_bootstrap_interval_matches_row_level_resampling(spark, any_tables):
    waits = get_sorted_waits(any_tables, "CAST(date_trunc('quarter', month) AS DATE)")
    rng = np.random.default_rng(1)

    def median(values):
        return np.sort(values)[..., (np.shape(values)[-1] - 1) // 2]

    def bootstrap_medians(values):
        return median(rng.choice(values, (5_000, len(values))))

    intervals = bootstrap_median_wait_gap(spark, any_tables).collect()
    expected_quarters = {
        start
        for start, cohort in waits
        if cohort == "Eng" and (start, "NotEng") in waits
    }
    assert expected_quarters and {row.quarter for row in intervals} == expected_quarters
    for quarter, gap, low, high in intervals:
        english = waits[quarter, "Eng"]
        non_english = waits[quarter, "NotEng"]
        bounds = np.quantile(
            bootstrap_medians(non_english) - bootstrap_medians(english),
            [0.005, 0.06, 0.94, 0.995],
        )
        assert gap == median(non_english) - median(english)
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
    assert_rows_equal(bootstrap_median_wait_gap(spark, any_tables), intervals)


def test_gap_requires_both_cohorts_and_single_waits_give_zero_width_interval(
    spark, tmp_path
):
    service = FakeService()
    january = service.submission(JAN)
    april = service.submission(APR)
    service.referral(january, "A", "en", JAN, JAN + timedelta(9))
    service.referral(january, "B", "pl", JAN, JAN + timedelta(4))
    service.referral(january, "treated before referral", "pl", JAN + timedelta(4), JAN)
    service.referral(april, "C", "en", APR, APR)
    assert_rows_equal(
        bootstrap_median_wait_gap(spark, service.write(tmp_path)), [(JAN, -5, -5, -5)]
    )


def test_re_referral_requires_another_pathway_within_180_days(spark, tmp_path):
    service = FakeService()
    version = service.submission(date(2023, 12, 1))
    for person_id, gap_days in enumerate((0, 1, 180, 181)):
        service.referral(
            version, f"first {person_id}", discharged=APR, person=person_id
        )
        service.referral(
            version,
            f"next {person_id}",
            "en",
            APR + timedelta(gap_days),
            person=person_id,
        )
    service.referral(
        version, "out of order", "pl", APR + timedelta(5), discharged=APR, person=9
    )
    service.referral(
        version, "too recent", "pl", discharged=date(2023, 7, 5), person=10
    )
    assert_rows_equal(
        re_referral_rates(spark, service.write(tmp_path)),
        [("Eng", "not_completed", 4, 2, 0.5), ("NotEng", "not_completed", 1, 0, 0.0)],
    )
