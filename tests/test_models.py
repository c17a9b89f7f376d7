"""Model tests: brute-force reference comparisons, holdout evaluation and target leakage checks."""

import hashlib
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from linguapath.models.attendance import (
    FEATURES,
    add_appointment_features,
    get_uncancelled_appointments,
    missed_appointment_risk,
)
from linguapath.models.caseload import caseload_outcome_projection
from linguapath.models.demand_forecast import interpreter_demand_forecast
from linguapath.models.engagement import engagement_clusters
from linguapath.models.interpreter_effect import (
    interpreter_effect_at_follow_up,
    interpreter_effect_estimate,
)
from linguapath.models.language_imputation import impute_preferred_language
from linguapath.models.raking import raked_cohort_weights
from linguapath.models.recovery_odds import recovery_odds_model
from linguapath.models.waiting_time import wait_prediction
from linguapath.sources.reader import Sources
from tests.support import JAN, MAR, FakeService, assert_rows_equal, day, query, rows_of

CUTOFF_SQL = "(SELECT last_start - INTERVAL 1 MONTH FROM span)"


def get_validated_risk_scores(spark, source, target):
    """Return risk scores after asserting they cover exactly the holdout-period appointments."""
    scored_df = missed_appointment_risk(spark, source, target)
    holdout_sql = f"""
        SELECT pathway_id, contact_id, contact_date, NOT bool_and(is_attended) FROM current_contact
        WHERE regexp_full_match(attendance, '0?[3567]') AND contact_date >= {CUTOFF_SQL}
            AND pathway_id IS NOT NULL AND contact_id IS NOT NULL
        GROUP BY ALL
    """
    assert_rows_equal(
        scored_df.where("risk BETWEEN 0 AND 1").drop("risk"), query(source, holdout_sql)
    )
    return scored_df.toPandas()


def test_risk_model_scores_all_edge_case_appointments(spark, tangled_tables, tmp_path):
    assert len(get_validated_risk_scores(spark, tangled_tables, tmp_path))


def test_risk_model_ranks_missed_appointments_better_than_chance(
    spark, medium_tables, tmp_path
):
    scores_pdf = get_validated_risk_scores(spark, medium_tables, tmp_path)
    missed_count = scores_pdf.missed.sum()
    attended_count = (~scores_pdf.missed).sum()
    auc = (
        scores_pdf.risk.rank()[scores_pdf.missed].mean() - (missed_count + 1) / 2
    ) / attended_count
    assert auc >= 0.6
    assert scores_pdf.risk.mean() == pytest.approx(scores_pdf.missed.mean(), abs=0.03)
    assert (tmp_path / "missed_appointment_model" / "1").is_dir()


def test_appointment_features_do_not_leak_same_day_or_future_outcomes(spark, tmp_path):
    service = FakeService()
    march = service.submission(MAR)
    for pathway, later_attendance in (("keeps coming", "5"), ("stops coming", "3")):
        referral_key = service.referral(march, pathway)
        service.contact(referral_key, "earlier", MAR, attendance="07")
        for contact_id, day_number in (("scored", 2), ("same day", 2), ("later", 3)):
            service.contact(
                referral_key,
                contact_id,
                day(MAR, day_number),
                attendance=later_attendance,
            )
    src = Sources(spark, service.write(tmp_path))
    features_df = add_appointment_features(get_uncancelled_appointments(src), src)
    first, second = (
        features_df.where("unique_care_contact_id = 'scored'")
        .select(*FEATURES)
        .collect()
    )
    assert first == second and first.missed_last_time


def test_wait_prediction_beats_median_baseline(spark, medium_tables):
    waits = query(
        medium_tables,
        f"""SELECT pathway_id, min(first_therapy_on) - min(received_on) AS wait,
            min(first_therapy_on) < {CUTOFF_SQL} FROM pathway_row GROUP BY pathway_id HAVING wait >= 0""",
    )
    predictions_df = wait_prediction(spark, medium_tables)
    assert_rows_equal(
        predictions_df.drop("predicted_days"), [row[:2] for row in waits if not row[2]]
    )
    pdf = predictions_df.toPandas()
    median = np.median([wait for _, wait, is_train in waits if is_train])
    mae = (pdf.predicted_days - pdf.wait_days).abs().mean()
    assert mae <= 0.95 * (median - pdf.wait_days).abs().mean()


def test_wait_prediction_handles_unseen_and_missing_values_without_leakage(
    spark, tmp_path
):
    service = FakeService()
    january = service.submission(JAN)
    march = service.submission(MAR, provider="new")
    for i in range(5):
        service.referral(january, f"old {i}", "en", JAN, day(JAN, 9 + i))
    service.referral(march, "short", None, MAR, MAR, age=None)
    service.referral(march, "long", None, JAN, MAR, age=999)
    source = service.write(tmp_path / "in")
    for _ in range(2):
        long_wait_row, short_wait_row = rows_of(
            wait_prediction(spark, source, tmp_path)
        )
    assert long_wait_row[2] == short_wait_row[2] == pytest.approx(10, abs=1)
    assert {path.name for path in (tmp_path / "wait_model").iterdir()} == {"1", "2"}


def is_held_out(pathway):
    return hashlib.sha256(pathway.encode()).hexdigest()[0] in "01"


def test_language_imputation_beats_majority_class_baseline(spark, medium_tables):
    recorded = query(
        medium_tables,
        """SELECT pathway_id, arg_max(code, record_number) FILTER (WHERE code IS NOT NULL)
        FROM pathway_row LEFT JOIN language ON code = preferred GROUP BY pathway_id""",
    )
    imputed_df = impute_preferred_language(spark, medium_tables)
    to_impute = [
        (pathway, code)
        for pathway, code in recorded
        if code is None or is_held_out(pathway)
    ]
    assert_rows_equal(imputed_df.select("pathway_id", "recorded_code"), to_impute)

    pdf = imputed_df.toPandas()
    assert set(pdf.predicted_code) <= {
        code for code, _ in query(medium_tables, "FROM language")
    }
    assert pdf.confidence.between(0, 1).all()
    [(majority_code, _)] = Counter(
        code for _, code in set(recorded) - set(to_impute)
    ).most_common(1)
    holdout_pdf = pdf.dropna()
    accuracy = (holdout_pdf.predicted_code == holdout_pdf.recorded_code).mean()
    assert accuracy >= (holdout_pdf.recorded_code == majority_code).mean() + 0.05
    assert holdout_pdf.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_language_imputation_does_not_leak_holdout_labels(spark, tmp_path):
    service = FakeService()
    march = service.submission(MAR)
    for pathway in map(str, range(60)):
        service.referral(march, pathway, "ur" if is_held_out(pathway) else "pl")
    imputed_df = impute_preferred_language(spark, service.write(tmp_path))
    assert_rows_equal(
        imputed_df.select("recorded_code", "predicted_code").distinct(), [("ur", "pl")]
    )


def test_forecast_error_is_comparable_to_naive_baseline(spark, medium_tables):
    demand_sql = """
        SELECT preferred, date_diff('month', (SELECT last_month FROM span), month),
            count(DISTINCT contact_id) AS demand
        FROM current_contact
        WHERE needs_interpreter AND contact_date BETWEEN period_start AND period_end
            AND preferred IN (SELECT code FROM language)
        GROUP BY ALL HAVING demand > 0
    """
    demand = Counter(
        {(code, offset): n for code, offset, n in query(medium_tables, demand_sql)}
    )
    training_codes = sorted({code for code, offset in demand if offset <= -3})
    forecast_keys = [
        (code, offset) for code in training_codes for offset in range(-2, 4)
    ]
    rows = rows_of(interpreter_demand_forecast(spark, medium_tables))
    actuals = [
        (code, demand[code, offset] if offset <= 0 else None)
        for code, offset in forecast_keys
    ]
    assert [(code, actual) for code, _, actual, _ in rows] == actuals
    assert all(0 <= forecast < np.inf for *_, forecast in rows)
    holdout_rows = [
        (code, actual, forecast)
        for code, _, actual, forecast in rows
        if actual is not None
    ]
    error = sum(abs(actual - forecast) for _, actual, forecast in holdout_rows)
    assert error <= 1.5 * sum(
        abs(actual - demand[code, -3]) for code, actual, _ in holdout_rows
    )


def test_forecast_does_not_train_on_holdout_months(spark, tmp_path):
    service = FakeService()
    for month, demand in enumerate((4, 4, 4, 40, 0, 40), 1):
        period_start = date(2023, month, 1)
        referral_key = service.referral(service.submission(period_start), "P", "pl")
        for i in range(demand):
            service.contact(referral_key, str(i), period_start, interpreter="1")
    forecast = rows_of(interpreter_demand_forecast(spark, service.write(tmp_path)))
    assert [row[2:] for row in forecast] == [
        (40, 4.0),
        (0, 4.0),
        (40, 4.0),
        *[(None, 4.0)] * 3,
    ]


def test_clusters_explain_most_of_the_variance(spark, any_tables):
    clustered_df = engagement_clusters(spark, any_tables)
    profiles_sql = """
        SELECT pathway_id, count(DISTINCT contact_id) AS booked,
            count(DISTINCT contact_id) FILTER (WHERE attendance IN ('3', '03', '7', '07')) / booked,
            count(DISTINCT contact_id) FILTER (WHERE needs_interpreter) / booked
        FROM current_contact WHERE pathway_id IS NOT NULL AND contact_id IS NOT NULL GROUP BY 1
    """
    assert_rows_equal(clustered_df.drop("cluster"), query(any_tables, profiles_sql))
    pdf = clustered_df.toPandas()
    features = pd.concat(
        [np.log(pdf.booked), pdf.missed_share, pdf.interpreter_share], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(pdf.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.4 * (features**2).to_numpy().sum()
    assert set(pdf.cluster) == set(range(5))
    assert pdf.groupby(list(features.columns)).cluster.nunique().max() == 1


def test_identical_pathways_form_one_cluster(spark, tmp_path):
    service = FakeService()
    march = service.submission(MAR)
    for pathway in "ABC":
        service.contact(service.referral(march, pathway), "a", None, attendance=None)
    clustered_df = engagement_clusters(spark, service.write(tmp_path))
    assert_rows_equal(clustered_df, [(pathway, 1, 0.0, 0.0, 0) for pathway in "ABC"])


@pytest.fixture
def odd_courses(tmp_path):
    """Write completed courses with duplicates, negative waits and nulls in every predictor."""
    service = FakeService()
    choice = random.Random(4).choice
    march = service.submission(MAR)
    candidate_dates = [None, *(day(JAN, i) for i in range(1, 30, 3))]
    for i in range(300):
        pathway = choice([None, "shared", str(i), str(i)])
        code = choice(["en", "EN ", "", "pl", None])
        dates = (choice(candidate_dates), choice(candidate_dates), MAR)
        flags = choice(
            [["completed"], ["completed", "recovered"], ["completed", "not_case"]]
        )
        details = (
            "46",
            choice([None, 0, 2, 5, 9]),
            flags,
            choice([None, -1, 16, 40, 55, 120, 999]),
        )
        for _ in range(choice([1, 2])):
            service.referral(march, pathway, code, *dates, *details)
    return service.write(tmp_path)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_courses"])
def test_odds_ratios_match_row_level_newton_raphson_fit(spark, request, tables):
    source = request.getfixturevalue(tables)
    cases = query(
        source,
        """FROM (
            SELECT DISTINCT pathway_id, 1, preferred <> 'en', age / 10, stated_sessions,
                (first_therapy_on - received_on) / 7, is_recovered
            FROM completed_course WHERE NOT is_not_case AND age BETWEEN 16 AND 120
        ) WHERE COLUMNS(*) IS NOT NULL""",
    )
    values = np.array([case[1:] for case in cases], dtype=float)
    features = values[:, :-1]
    recovered = values[:, -1]
    coefficients = np.zeros(5)
    for _ in range(20):
        probability = 1 / (1 + np.exp(-features @ coefficients))
        covariance = np.linalg.inv(
            features.T * probability * (1 - probability) @ features
        )
        coefficients += covariance @ features.T @ (recovered - probability)

    estimates_by_term = {
        row.term: row[1:] for row in recovery_odds_model(spark, source).collect()
    }
    terms = ("intercept", "not_english", "age_decades", "sessions", "wait_weeks")
    for term, coefficient, variance in zip(terms, coefficients, np.diag(covariance)):
        expected = (len(cases), np.exp(coefficient), np.sqrt(variance))
        assert estimates_by_term[term] == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("flaw", ["one language", "sessions decide", "nobody recovers"])
def test_odds_are_null_without_a_unique_finite_fit(spark, tmp_path, flaw):
    service, rng = FakeService(), random.Random(3)
    march = service.submission(MAR)
    for i in range(40):
        code = "en" if flaw == "one language" else rng.choice(["en", "pl"])
        sessions = rng.randint(1, 9)
        treatment_date = day(JAN, rng.randint(1, 30))
        is_recovered = {"one language": i % 2, "sessions decide": sessions > 5}.get(
            flaw
        )
        flags = ["completed", "recovered"] if is_recovered else ["completed"]
        age = rng.randint(20, 70)
        service.referral(
            march, str(i), code, JAN, treatment_date, MAR, "46", sessions, flags, age
        )
    estimates_df = recovery_odds_model(spark, service.write(tmp_path))
    assert_rows_equal(estimates_df.drop("term"), [(40, None, None)] * 5)


def test_caseload_projection_matches_transition_matrix_power(spark, any_tables):
    states = query(
        any_tables,
        """SELECT cohort, pathway_id, year(month) * 12 + month(month),
            CASE WHEN bool_or(discharged_on IS NOT NULL AND is_recovered) THEN 9
                WHEN count(discharged_on) > 0 THEN 10
                ELSE least(8, greatest(0, coalesce(max(stated_sessions), 0))) END
        FROM pathway_row WHERE cohort IS NOT NULL GROUP BY ALL""",
    )
    state_by_key = {row[:3]: row[3] for row in states}
    transition_counts = defaultdict(lambda: np.zeros((11, 11)))
    for (cohort, pathway, month), from_state in state_by_key.items():
        if from_state <= 8 and (cohort, pathway, month + 1) in state_by_key:
            transition_counts[cohort][
                from_state, state_by_key[cohort, pathway, month + 1]
            ] += 1
    expected = []
    for cohort, counts in transition_counts.items():
        totals = counts.sum(axis=1)
        transition_matrix = (counts + np.diag(totals == 0)) / np.maximum(totals, 1)[
            :, None
        ]
        projection = np.linalg.matrix_power(transition_matrix, 24)
        expected += [
            (cohort, s, int(totals[s]), *projection[s, 9:])
            for s in range(9)
            if totals[s]
        ]
    assert_rows_equal(caseload_outcome_projection(spark, any_tables), expected)


def test_raking_matches_row_level_reference(spark, any_tables):
    cases = query(
        any_tables,
        """SELECT DISTINCT provider_id,
            CASE WHEN age < 26 THEN '16-25' WHEN age < 45 THEN '26-44'
                WHEN age < 65 THEN '45-64' ELSE '65-120' END,
            cohort, pathway_id
        FROM completed_course WHERE cohort IS NOT NULL AND age BETWEEN 16 AND 120""",
    )
    weights = {case: 1.0 for case in cases if case[2] == "NotEng"}
    for margin in [0, 1] * 20:
        target_totals = Counter(case[margin] for case in cases)
        weighted_totals = Counter()
        for case, weight in weights.items():
            weighted_totals[case[margin]] += weight
        for case in weights:
            weights[case] *= target_totals[case[margin]] / weighted_totals[case[margin]]
    cell_counts = Counter((*case[:2], weight) for case, weight in weights.items())
    expected = [
        (provider, band, n, weight)
        for (provider, band, weight), n in cell_counts.items()
    ]
    assert_rows_equal(raked_cohort_weights(spark, any_tables), expected)


def test_estimates_known_interpreter_effect_despite_provider_confounding(
    spark, tmp_path
):
    # A professional interpreter adds 0.2 to the recovery rate at both providers, but the provider
    # with worse outcomes books most of them.
    arms = [
        ("A", "1", 400, 0.3),
        ("A", "2", 100, 0.1),
        ("B", "1", 100, 0.8),
        ("B", "5", 400, 0.6),
    ]
    service = FakeService()
    for provider, interpreter, size, recovery_rate in arms:
        version = service.submission(MAR, provider)
        for i in range(size):
            flags = (
                ["completed", "recovered"]
                if i < recovery_rate * size
                else ["completed"]
            )
            pathway = f"{provider} {interpreter} {i}"
            referral_key = service.referral(
                version, pathway, "pl", JAN, JAN, MAR, flags=flags
            )
            service.contact(referral_key, "during", MAR, interpreter=interpreter)
            service.contact(
                referral_key, "after discharge", MAR + timedelta(1), interpreter="1"
            )
    estimates = interpreter_effect_estimate(spark, service.write(tmp_path)).collect()
    by_method = {row.method: row for row in estimates}
    assert by_method["unadjusted"].effect == pytest.approx(-0.1)
    assert by_method["exact_match"].effect == pytest.approx(0.2)
    assert by_method["propensity_weighted"].effect == pytest.approx(0.2, abs=0.03)
    for row in estimates:
        assert (row.courses_with, row.courses_without) == (500, 500)
        assert (
            0.02 < row.std_error < 0.06
            and row.effect_low < row.effect < row.effect_high
        )


def test_estimates_known_follow_up_effect_despite_severity_confounding(spark, tmp_path):
    # A professional interpreter adds 0.2 to the recovery rate at either symptom score, but is
    # mostly booked for patients with the worse score.
    arms = [
        (27, "1", 400, 0.3),
        (27, "2", 100, 0.1),
        (99, "1", 100, 0.8),
        (None, "5", 400, 0.6),
    ]
    service = FakeService()
    march, follow_ups = service.submission(MAR), []
    for score, interpreter, size, recovery_rate in [*arms, (5, "1", 10, None)]:
        for i in range(size):
            pathway = f"{score} {interpreter} {i}"
            referral_key = service.referral(
                march, pathway, "pl", JAN, JAN, MAR, flags=["completed"]
            )
            service.contact(referral_key, "a", MAR, interpreter=interpreter)
            corrected_row = (
                pathway,
                MAR,
                score,
                2,
                recovery_rate and i < recovery_rate * size,
            )
            follow_ups += [(pathway, MAR, 0, 0, True), corrected_row]
    service.tables["follow_ups"] = [
        (i, *follow_up) for i, follow_up in enumerate(follow_ups)
    ]
    estimates = interpreter_effect_at_follow_up(
        spark, service.write(tmp_path)
    ).collect()
    expected = {"unadjusted": -0.1, "exact_match": 0.2, "propensity_weighted": 0.2}
    assert {row.method: row.effect for row in estimates} == pytest.approx(
        expected, abs=0.03
    )
    assert all(
        (row.courses_with, row.courses_without) == (500, 500) for row in estimates
    )
