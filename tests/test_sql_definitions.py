"""Tests that every job with a SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linguapath.catalog import discover_jobs
from linguapath.session import session_settings
from linguapath.sql_definitions import has_sql_definition
from tests.rough_tables import write_dirty_skewed_tables
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql

JOBS = {name: job for name, job in discover_jobs().items() if has_sql_definition(name)}

# These jobs use optimizations whose correctness depends on how ties and conflicting rows resolve.
TIE_DEPENDENT = (
    "backfill_all_reports",
    "report_avg_waits",
    "first_and_second_waits",
    "language_mismatch_contacts",
    "outcomes_per_pathway",
    "re_referral_rates",
    "successor_provider_activity",
    "vanished_pathways",
)

# The "rough" (dirty, skewed) dataset exercises the large-data code path, with shuffle and salted
# joins. The "tangled" dataset, like those of most other tests, exercises the broadcast join path.
CASES = [
    *((name, "rough") for name in JOBS),
    *((name, "tangled") for name in TIE_DEPENDENT),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_tables, tangled_tables, tmp_path_factory):
    """Yield a future per selected case, run concurrently as one small job leaves most cores idle."""
    dirty_tables = write_dirty_skewed_tables(
        medium_tables, tmp_path_factory.mktemp("rough")
    )

    def compare_with_sql(name, dataset):
        session = spark.newSession()
        source = tangled_tables if dataset == "tangled" else dirty_tables
        with session_settings(
            session, LARGE_DATA_SETTINGS if dataset == "rough" else {}
        ):
            return assert_matches_sql(JOBS[name](session, source), name, source)

    test_items = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in test_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_sql_definition(comparisons, name, tables):
    assert comparisons[name, tables].result(), "agreeing on no rows would prove nothing"
