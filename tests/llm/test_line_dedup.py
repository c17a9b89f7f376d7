"""Tests that a line is removed if and only if it appears on enough distinct sites."""

from pyspark.sql.functions import lit

from linguapath.llm.line_dedup import (
    hash_lines,
    merge_sketches,
    remove_boilerplate,
    build_site_sketches,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, sort_rows, uses_python_workers
from tests.support import create_df


def test_min_sites_threshold_with_edge_case_rows(spark, as_if_large):
    long_text = "\n".join(map(str, range(60_000)))
    cases = [
        ((1, "menu\nown\n\n two sites\nmenu", "a"), ("own\n\n two sites", 5, 2)),
        ((2, " menu\r\n\ntwo sites", "b"), ("\ntwo sites", 3, 1)),
        ((2, "same id\nMenu\n \nmenu", "c"), ("same id\nMenu\n ", 4, 1)),
        *[((3, "own\nmenu", "a"), ("own", 2, 1))] * 3,
        ((None, "two sites\nmenu", None), ("two sites", 2, 1)),
        ((4, "menu", "a"), ("", 1, 1)),
        ((5, "", "a"), ("", 0, 0)),
        ((6, None, "a"), (None, 0, 0)),
        ((7, f"{long_text}\nmenu", "a"), (long_text, 60_001, 1)),
    ]
    documents_df = create_df(
        spark, [row for row, _ in cases], DOCUMENTS_SCHEMA
    ).withColumns(dict.fromkeys(("removed", "n_lines"), lit("mine")))
    cleaned_df = remove_boilerplate(documents_df, min_sites=3)
    assert not uses_python_workers(cleaned_df)
    assert cleaned_df.columns == [*documents_df.columns, "n_removed"]
    expected = [
        (row[0], text, row[2], "mine", *counts) for row, (text, *counts) in cases
    ]
    assert sort_rows(cleaned_df.collect()) == sort_rows(expected)


def test_min_sites_defaults_to_five(spark):
    rows = [
        (n, "on five\n" + ("on four" if n else "own"), f"site {n}") for n in range(5)
    ]
    cleaned_df = remove_boilerplate(create_df(spark, rows, DOCUMENTS_SCHEMA))
    assert sorted(row.text for row in cleaned_df.collect()) == [*["on four"] * 4, "own"]


def test_exact_count_corrects_low_precision_sketch_estimates(spark):
    site_counts = [*range(90, 111), 10, 400]
    rows = [
        (n, "\n".join(str(count) for count in site_counts if n < count), f"site {n}")
        for n in range(400)
    ]
    documents_df = create_df(spark, rows, DOCUMENTS_SCHEMA)

    crawl_dfs = [
        documents_df.filter(f"doc_id % 3 <> {excluded}") for excluded in (0, 1)
    ]
    first_df, second_df = (
        build_site_sketches(hash_lines(crawl_df, "source"), 7) for crawl_df in crawl_dfs
    )
    estimates = sorted(
        row.spread for row in merge_sketches(first_df.union(second_df)).collect()
    )
    assert estimates != sorted(site_counts)
    assert all(
        abs(estimate - exact) <= 0.2 * exact
        for estimate, exact in zip(estimates, sorted(site_counts))
    )

    cleaned_df = remove_boilerplate(documents_df, min_sites=100, sketch_bits=7)
    assert cleaned_df.filter("doc_id = 0").first().text.split() == [
        str(count) for count in site_counts if count < 100
    ]


def test_empty_input(spark):
    assert remove_boilerplate(create_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []
