"""Tests for Merkle manifests against a level-by-level reference tree. All documents are synthetic."""

import pytest
from pyspark.sql.functions import col, when

from linguapath.llm.manifest import (
    butterfly_all_reduce,
    build_merkle_manifest,
    proof_digest,
    verify_documents,
    verify_proofs,
)
from linguapath.session import session_settings
from linguapath.sinks.tables import staging
from tests.llm import plain
from tests.llm.corpus import (
    NO_COALESCE_SETTINGS,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def documents(**source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (n * 7919 % 10007 - 50, source, "en", n, f"Text {n}")
        for n, source in enumerate(sources)
    ]


def listed(manifest_df):
    return sort_rows(
        (*row[:4], list(map(tuple, row.proof))) for row in manifest_df.collect()
    )


@pytest.mark.parametrize("fanout, local_levels", [(16, 2), (16, 1), (3, 2), (4, 0)])
def test_proofs_match_reference_tree(spark, fanout, local_levels):
    source_sizes = {f"s{size}": size for size in (*range(1, 19), 27, 28, 256, 257, 730)}
    edge_case_rows = [
        (None, None, None, None, None),
        (1, None, "en", 0, ""),
        (2, "", "-", -1, "é🙂"),
        (2, "", "-", -1, "é🙂"),
        (2, "", "fr", 3, "tie"),
        (3, "～", "en", 1, generate_text(1, 50_000)),
        (4, "🙂", "en", 1, "sorts last by bytes"),
    ]
    rows = documents(**source_sizes) + edge_case_rows
    input_df = add_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "x",
        "leaf",
        "tree",
        "position",
        "root",
    )
    with session_settings(spark, NO_COALESCE_SETTINGS):
        manifest_df = build_merkle_manifest(
            input_df, fanout=fanout, local_levels=local_levels
        )
    assert listed(manifest_df) == sort_rows(plain.build_manifest(rows, fanout))
    assert verify_proofs(manifest_df, "leaf").filter(~col("verified")).isEmpty()


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    (row,) = rows = documents(only=1)
    manifest_df = build_merkle_manifest(
        create_df(spark, rows, DOCUMENTS_SCHEMA), carried=["lang"]
    )
    digest = plain.leaf(*row)
    assert sort_rows(
        manifest_df.select("lang", "subroot", "root", proof_digest()).collect()
    ) == [("en", digest, digest, plain.sha256())]
    assert build_merkle_manifest(create_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []


def test_all_reduce_runs_one_round_per_level_and_at_most_doubles_row_count(spark):
    nodes = [plain.sha256(str(n)) for n in range(65)]
    rows = [("t", lane, len(nodes), node) for lane, node in enumerate(nodes)]
    lanes_df = create_df(
        spark, rows, "tree string, lane long, n_lanes long, node string"
    )
    row_counts = []
    with staging(spark) as stage:

        def stage_spy(state_df):
            staged_df = stage(state_df)
            row_counts.append(staged_df.count())
            return staged_df

        result = butterfly_all_reduce(lanes_df, 4, stage_spy).orderBy("lane").collect()
    root, proofs = plain.build_merkle_tree(nodes, 4)
    assert [(row.node, list(map(tuple, row.path))) for row in result] == [
        (root, proof) for proof in proofs
    ]
    assert row_counts == [65, 68, 80, 128, 65]


def test_verifies_documents_against_trusted_root(spark):
    rows = [(n, "web", "en", 4, f"Doc{n}") for n in range(5)]
    manifest_df = build_merkle_manifest(create_df(spark, rows, DOCUMENTS_SCHEMA))
    # Deliberately corrupt both the replica and the manifest entry for document 3.
    forged_row = (3, "web", "en", 4, "Fake")
    replica_rows = [
        rows[0],
        rows[0],
        (1, "web", "en", 4, "doc1"),
        forged_row,
        rows[4],
        (9, None, None, 0, ""),
    ]
    tampered_leaf = when(col("doc_id") == 3, plain.leaf(*forged_row)).otherwise(
        col("leaf")
    )
    root = plain.build_manifest(rows)[0][3]
    result_df = verify_documents(
        create_df(spark, replica_rows, DOCUMENTS_SCHEMA),
        manifest_df.withColumn("leaf", tampered_leaf),
        root,
    )
    expected = {
        0: "intact",
        1: "altered",
        2: "missing",
        3: "unlisted",
        4: "intact",
        9: "unlisted",
    }
    assert dict(result_df.collect()) == expected
