"""Test that published tables do not disclose small counts."""

import csv
from collections import Counter, defaultdict

import numpy as np

from linguapath.disclosure.releases import (
    secondary_suppression,
    suppressed_activity_release,
)
from tests.support import JAN, FakeService, assert_rows_equal, list_data_files, query

TRUE_COUNTS_SQL = """
    SELECT quarter, coalesce(region_name, 'Unknown'), provider_id, language_code, referred
    FROM ($quarterly_activity) LEFT JOIN providers USING (provider_id) WHERE referred > 0
"""


def build_service_with_counts(counts):
    service = FakeService()
    for provider, by_language in counts.items():
        service.tables["providers"].append((provider, provider, "North", None))
        version = service.submission(JAN, provider)
        for code, count in by_language.items():
            for i in range(count):
                service.referral(version, f"{provider} {code} {i}", code, JAN)
    return service


def compute_true_tables(source):
    """Return each cell's true count and the provider-level cells it aggregates, by quarter."""
    counts = defaultdict(Counter)
    leaf_cells = defaultdict(lambda: defaultdict(list))
    for quarter, region, provider, code, referred in query(source, TRUE_COUNTS_SQL):
        for area in (("National", "All"), ("Region", region), ("Provider", provider)):
            for language in (code, "All"):
                counts[quarter][*area, language] += referred
                leaf_cells[quarter][*area, language].append((provider, code))
    return {quarter: (counts[quarter], leaf_cells[quarter]) for quarter in counts}


def find_derivable_cells(leaf_cells, published):
    """Return the cells that are linear combinations of the published cells."""
    unknowns = sorted({leaf for members in leaf_cells.values() for leaf in members})
    coefficients = {
        cell: [leaf in members for leaf in unknowns]
        for cell, members in leaf_cells.items()
    }
    known = np.array(
        [coefficients[cell] for cell in published] + [[0] * len(unknowns)], dtype=float
    )
    targets = np.array(list(coefficients.values()), dtype=float)
    residuals = targets - targets @ np.linalg.pinv(known, rcond=1e-10) @ known
    return {
        cell
        for cell, residual in zip(coefficients, residuals)
        if np.abs(residual).max() < 1e-8
    }


def find_cells_disclosed_by_bounds(counts, leaf_cells, published):
    """Return the cells that bound propagation reveals exactly, given the rounded release too."""
    bounds = {}
    for cell, count in counts.items():
        rounded = (count + 2) // 5 * 5
        bounds[cell] = [count, count] if cell in published else [1, 10**9]
        if cell not in published and cell[0] == "Provider" and cell[2] != "All":
            bounds[cell] = [1, 4] if count < 5 else [max(5, rounded - 2), rounded + 2]

    constraints = []
    for total, members in leaf_cells.items():
        subcells = defaultdict(list)
        for cell in leaf_cells:
            if cell != total and set(leaf_cells[cell]).issubset(members):
                subcells[cell[0], cell[2] == "All"].append(cell)
        breakdowns = (
            cells
            for cells in subcells.values()
            if sum(map(counts.get, cells)) == counts[total]
        )
        constraints += [
            (bounds[total], [bounds[cell] for cell in cells]) for cells in breakdowns
        ]

    previous_bounds = None
    while previous_bounds != (previous_bounds := repr(bounds)):
        for total, terms in constraints:
            low, high = map(sum, zip(*terms))
            total[:] = max(total[0], low), min(total[1], high)
            for term in terms:
                term_low, term_high = term
                term[:] = max(term_low, total[0] - high + term_high), min(
                    term_high, total[1] - low + term_low
                )
    return {cell for cell, (low, high) in bounds.items() if low == high}


def assert_protected(spark, source):
    """Validate a release against the true counts and return its suppressed cells with their counts."""
    release = secondary_suppression(spark, source).collect()
    suppressed = []
    assert all(row.suppressed == (row.referred is None) for row in release)
    for quarter, (counts, leaf_cells) in compute_true_tables(source).items():
        rows = [row for row in release if row.quarter == quarter]
        released_counts = {
            (row.level, row.area, row.language_code): row.referred for row in rows
        }
        assert len(rows) == len(counts) and released_counts.keys() == counts.keys()
        published = {
            cell for cell, count in released_counts.items() if count is not None
        }
        assert all(released_counts[cell] == counts[cell] for cell in published)
        assert all(
            counts[cell] >= 5 for cell in find_derivable_cells(leaf_cells, published)
        )
        assert all(
            counts[cell] >= 5
            for cell in find_cells_disclosed_by_bounds(counts, leaf_cells, published)
        )
        suppressed += [
            (cell, counts[cell]) for cell in released_counts.keys() - published
        ]
    return suppressed


def test_small_counts_are_protected_with_limited_secondary_suppression(
    spark, medium_tables
):
    suppressed = assert_protected(spark, medium_tables)
    tables = compute_true_tables(medium_tables).values()
    num_large_cells = sum(
        count >= 5 for counts, _ in tables for count in counts.values()
    )
    assert 0 < sum(count >= 5 for _, count in suppressed) < num_large_cells / 3


def test_dirty_rows_and_unlisted_providers_are_protected(spark, tangled_tables):
    assert assert_protected(spark, tangled_tables)


def test_two_suppressed_cells_per_row_and_column_are_not_sufficient(spark, tmp_path):
    # Two blocks of small counts are connected only by provider C's "pl" cell. Every row and
    # column has at least two small counts, yet that cell can be derived from a block's totals.
    service = build_service_with_counts(
        {
            "A": {"en": 2, "pl": 3, "ur": 20, "zz": 30},
            "B": {"en": 3, "pl": 2, "ur": 21, "zz": 31},
            "C": {"en": 40, "pl": 2, "ur": 3, "zz": 2},
            "D": {"en": 41, "pl": 9, "ur": 2, "zz": 3},
        }
    )
    suppressed = assert_protected(spark, service.write(tmp_path))
    assert [cell for cell, count in suppressed if count >= 5] == [
        ("Provider", "D", "pl")
    ]


def test_counts_of_one_do_not_protect_each_other(spark, tmp_path):
    # Two suppressed cells known to sum to 2 must both be 1. Every row and column containing a 1
    # therefore needs a larger count suppressed too, and the English column needs all three.
    counts = {"A": {"en": 10, "pl": 1, "ur": 1}, "B": {"en": 11, "pl": 1, "ur": 1}}
    counts["C"] = {"en": 50, "pl": 50, "ur": 50}
    suppressed = assert_protected(
        spark, build_service_with_counts(counts).write(tmp_path)
    )
    assert sorted(count for _, count in suppressed) == [1, 1, 1, 1, 10, 11, 50, 50, 50]


def test_table_with_single_small_count_is_fully_suppressed(spark, tmp_path):
    assert (
        len(
            assert_protected(
                spark, build_service_with_counts({"A": {"pl": 1}}).write(tmp_path)
            )
        )
        == 6
    )


def test_release_omits_raw_counts_and_preserves_special_characters_in_ids(
    spark, tmp_path
):
    special_char_id = ' "A",\nB '
    service = build_service_with_counts(
        {special_char_id: {"en": 7, "pl": 8, "ur": 4, "free text": 5}}
    )
    release_df = suppressed_activity_release(
        spark, service.write(tmp_path / "in"), tmp_path / "out"
    )
    expected = {"en": 5, "pl": 10, "ur": None, "unknown": 5}
    assert_rows_equal(
        release_df,
        [(JAN, special_char_id, code, count, None) for code, count in expected.items()],
    )
    csv_rows = []
    for path in list_data_files(tmp_path / "out"):
        assert path.parent.name == f"quarter={JAN}"
        with path.open(newline="") as file:
            csv_rows += csv.DictReader(file)
    assert sorted(row["referred"] for row in csv_rows) == ["", "10", "5", "5"]
    assert {row["accessed"] for row in csv_rows} == {""}
