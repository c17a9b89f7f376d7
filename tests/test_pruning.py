"""Tests for scan and shuffle reduction: key ranges, version lists, Bloom filters and bucketing."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, expr, when

from linguapath.operators import pruning
from linguapath.operators.periods import get_reporting_window
from linguapath.operators.populations import get_current_contacts, with_patient
from linguapath.plans.inputs import ReportInputs
from linguapath.session import session_settings
from linguapath.sinks.tables import (
    BucketSpec,
    materialize_table,
    scratch_database,
    staging,
)
from linguapath.sources.loading import store_sources
from linguapath.sources.reader import Sources
from linguapath.sources.schemas import FACT_SOURCES
from tests.support import (
    JAN,
    IncrementalSource,
    FakeService,
    assert_rows_equal,
    create_df,
    rows_of,
)
from tests.watching import FILES, ROWS, SHUFFLED, executed_steps, get_scan_metrics

MONTHS = [JAN.replace(month=number) for number in range(1, 13)]
NO_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


def build_monthly_inputs(spark, source, stage=None):
    src = Sources(spark, source)
    return ReportInputs(src, get_reporting_window(src.submissions), stage)


@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=200))
def test_merged_ranges_cover_all_keys_with_tight_bounds(keys):
    spans = pruning.KeyRanges.around(zip(keys, keys), len(keys)).spans
    assert len(spans) == min(len(keys), pruning.MAX_RANGES)
    assert all(sum(low <= key <= high for low, high in spans) == 1 for key in keys)
    assert {bound for span in spans for bound in span} <= keys


def test_outlier_keys_do_not_widen_other_ranges(spark):
    start, outliers = 10**15, [-(2**63), 7, 2**63 - 1]
    inliers_df = spark.range(start, start + 10**8, 997)
    keys_df = inliers_df.union(create_df(spark, zip([*outliers, None]), "id long"))
    key_ranges = pruning.compute_key_ranges(keys_df, "id")
    assert [
        span
        for span in key_ranges.spans
        if not start <= span[0] <= span[1] < start + 10**8
    ] == [(outlier, outlier) for outlier in outliers]
    assert (
        key_ranges.rows
        == keys_df.filter(key_ranges.hold("id")).count()
        == keys_df.count() - 1
    )


def test_key_list_falls_back_to_ranges_above_limit(spark, monkeypatch):
    df = spark.range(10_000)
    keys_df = spark.range(5000, 5200, 2)
    assert df.filter(pruning.key_in_table(keys_df, "id")).count() == 100
    assert df.filter(pruning.key_in_table(keys_df.limit(0), "id")).count() == 0
    monkeypatch.setattr(pruning, "MAX_LISTED_KEYS", 99)
    pruned_df = df.filter(pruning.key_in_table(keys_df, "id"))
    assert keys_df.subtract(pruned_df).isEmpty() and pruned_df.count() < 200


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(pruning, "FILTER_WORD_BITS", 9)
    keys = set(random.Random(1).sample(range(200_000), pruning.KEYS_PER_WORD << 9))
    df = spark.range(200_000)
    keys_df = create_df(spark, zip(keys), "id long")
    retained_keys = {
        row.id for row in pruning.apply_bloom_filter(df, keys_df, col("id")).collect()
    }
    assert keys <= retained_keys and len(retained_keys - keys) < 200_000 / 25


def test_keys_exceeding_bloom_filter_capacity_are_grouped_into_runs(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(pruning, "FILTER_WORD_BITS", 8)
    df = spark.range(1_000_000)
    is_match = col("id") % 5000 < 500
    pruned_df = pruning.prune_by_keys(df, df.filter(is_match), "id")
    true_positives, false_positives = pruned_df.agg(
        count_if(is_match), count_if(~is_match)
    ).first()
    assert true_positives == 100_000 and false_positives < 60_000


@pytest.mark.parametrize("rows", ["referrals", "openings", "contact_context"])
def test_patients_are_pruned_before_shuffle(spark, as_if_large, medium_tables, rows):
    with session_settings(spark, NO_AQE_SETTINGS), staging(spark) as stage:
        inputs = build_monthly_inputs(spark, medium_tables, stage)
        args = [inputs.usable] if rows == "contact_context" else []
        joined_df = getattr(inputs, rows)(*args)
        with executed_steps(spark, "hashpartitioning(record_number") as exchanges:
            joined_df.write.format("noop").mode("overwrite").save()
    shuffled_facts, shuffled_patients = (
        exchange.counts[SHUFFLED] for exchange in exchanges
    )
    assert (
        0 < shuffled_patients < 1.2 * shuffled_facts
        and shuffled_patients < inputs.src.patients.count() / 3
    )


@pytest.mark.parametrize("by_version", [False, True])
def test_outlier_id_does_not_change_scan_size(spark, as_if_large, tmp_path, by_version):
    def measure_two_month_scan(base_dir, with_outliers):
        service = FakeService()
        incremental_source = IncrementalSource(service, base_dir / "sent")
        for month in MONTHS:
            version = service.submission(month)
            service.contact(service.referral(version, "P", "pl"), "a", month)
            record_number = -5 if with_outliers else None
            service.tables["referrals"].append(
                ("Q", record_number, *service.tables["referrals"][-1][2:])
            )
            incremental_source.deliver()
        if with_outliers:
            service.tables["submissions"].append(
                (-1, 0, *service.tables["submissions"][-1][2:])
            )
        source = incremental_source.deliver()
        if by_version:
            store_sources(
                spark, source, source := str(base_dir / "loaded"), by_version=True
            )
        inputs = build_monthly_inputs(spark, source)
        with executed_steps(spark, "s.parquet") as steps:
            assert inputs.referrals().count() == inputs.contacts().count() == 2
        if by_version:
            return [
                max(get_scan_metrics(steps, f"/{table}.", FILES))
                for table in FACT_SOURCES
            ]
        return [
            max(get_scan_metrics(steps, f"/{table}.", ROWS))
            for table in (*FACT_SOURCES, "patients")
        ]

    expected = [2, 2] if by_version else [4, 2, 2]
    assert measure_two_month_scan(tmp_path / "plain", with_outliers=False) == expected
    assert measure_two_month_scan(tmp_path / "stray", with_outliers=True) == expected


def test_bucketed_tables_join_patients_without_shuffle(spark, as_if_large, tmp_path):
    service = FakeService()
    for month in MONTHS[:3]:
        version = service.submission(month)
        referral_keys = [service.referral(version, f"P{n}", "pl") for n in range(30)]
        for n, referral_key in enumerate(
            referral_keys + [referral_keys[0], ("P0", None, *version)] * 40
        ):
            service.contact(referral_key, str(n), month)
    source = service.write(tmp_path)

    with scratch_database(spark) as database:
        store_sources(spark, source, f"catalog:{database}", buckets=4)
        unbucketed, bucketed = (
            build_monthly_inputs(spark, location)
            for location in (source, f"catalog:{database}")
        )
        for build_df in (
            ReportInputs.referrals,
            ReportInputs.contact_context,
            lambda inputs: with_patient(
                get_current_contacts(inputs.src), inputs.src, "left"
            ),
        ):
            expected, joined_df = rows_of(build_df(unbucketed)), build_df(bucketed)
            with executed_steps(
                spark, "SortMergeJoin", "hashpartitioning(record_number"
            ) as steps:
                assert_rows_equal(joined_df, expected)
            assert [step.description.split()[0] for step in steps] == ["SortMergeJoin"]
    assert not spark.catalog.databaseExists(database)


def test_skewed_bucket_is_written_by_multiple_tasks(spark):
    skewed_key = when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    df = spark.range(0, 90_000, 1, 16).select(
        skewed_key, expr("sha2(string(id), 256) AS filler")
    )
    small_partition_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k"
    }
    with session_settings(spark, small_partition_settings), scratch_database(
        spark
    ) as database:
        stored_df = materialize_table(
            df, f"catalog:{database}.t", buckets=BucketSpec("key", 16)
        )
        rows_per_file = [
            row[1] for row in stored_df.groupBy("_metadata.file_path").count().collect()
        ]
    assert sum(rows_per_file) == 90_000 and max(rows_per_file) < 15_000


def test_bucketing_requires_catalog_target(spark, small_tables, tmp_path):
    with pytest.raises(ValueError, match="catalog"):
        store_sources(spark, small_tables, str(tmp_path), buckets=4)
    with pytest.raises(ValueError, match="catalog"):
        materialize_table(spark.range(1), str(tmp_path), buckets=BucketSpec("id", 4))
    assert not list(tmp_path.iterdir())
