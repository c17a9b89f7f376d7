"""Tests for closed syncmer extraction, fingerprinting and matching. All texts are synthetic."""

import pytest
from pyspark.sql.functions import isnotnull, isnull

from linguapath.llm.fingerprints import (
    SyncmerParams,
    anchors,
    fingerprints,
    fingerprint_similarity,
    find_shared_passages,
)
from tests.llm import plain
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    uses_python_workers,
    add_conflicting_columns,
)
from tests.support import create_df

TEXTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    "-" * 300,
    "ab" * 90,
    "日本語の文章には空白がない。" * 9 + "🙂",
    generate_text(1, 40_000),
]


@pytest.mark.parametrize("k, s", [(32, 5), (9, 8), (70, 3)])
def test_fingerprints_match_reference_implementation(spark, k, s):
    texts = EDGE_CASE_TEXTS + [
        generate_text(2, 30)[:length] for length in range(k - 2, k + 70)
    ]
    texts_df = add_conflicting_columns(
        create_df(spark, enumerate(texts), TEXTS_SCHEMA), "x", "data", "block", "key_0"
    )
    result_df = fingerprints(texts_df, shape=SyncmerParams(k, s))
    assert not uses_python_workers(result_df)
    assert sort_rows(result_df.collect()) == sort_rows(
        (
            doc_id,
            len(text or ""),
            plain.sha256(text or ""),
            plain.fingerprint(text, k, s),
        )
        for doc_id, text in enumerate(texts)
    )


def test_fingerprints_deduplicate_by_id_and_text(spark):
    text_a = generate_text(3, 50)
    text_b = generate_text(4, 50)
    rows = [(1, text_a), (1, text_a), (1, text_b), (None, text_a), (None, text_b)]
    result_df = fingerprints(create_df(spark, rows, TEXTS_SCHEMA)).select(
        "doc_id", "fingerprint"
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        {(doc_id, plain.fingerprint(text)) for doc_id, text in rows}
    )
    assert fingerprints(create_df(spark, [], TEXTS_SCHEMA)).collect() == []


def test_anchors_are_context_independent_and_within_max_gap(spark):
    passage = generate_text(5, 300)
    prefix = generate_text(6, 17)
    params = SyncmerParams()
    rows = [(0, passage), (len(prefix), prefix + passage + generate_text(7, 30))]
    anchor_rows = anchors(create_df(spark, rows, TEXTS_SCHEMA)).collect()
    standalone, embedded = (
        sorted(
            (pos - n, h)
            for n, pos, h in anchor_rows
            if n == start <= pos <= n + len(passage) - params.k
        )
        for start, _ in rows
    )
    assert standalone == embedded
    assert [pos for pos, _ in standalone] == [
        pos for pos, _ in plain.find_closed_syncmers(passage)
    ]
    assert (
        max(b[0] - a[0] for a, b in zip(standalone, standalone[1:])) <= params.max_gap
    )


def test_similarity_measures_overlap_regardless_of_position(spark):
    a, b, c, d = (generate_text(seed, 400) for seed in range(4))
    pairs = [
        (a, a),
        (a + b + c, a + b + d),
        (a + b, c + a),
        (a, b),
        ("", None),
        ("a", "b"),
    ]
    fingerprint_pairs = [tuple(map(plain.fingerprint, pair)) for pair in pairs]
    df = create_df(
        spark, [*fingerprint_pairs, (None, "00")], "one string, other string"
    )
    *scores, null_score = (
        row[0] for row in df.select(fingerprint_similarity(df.one, df.other)).collect()
    )
    assert (
        scores
        == pytest.approx([plain.dice_similarity(*pair) for pair in fingerprint_pairs])
        and null_score is None
    )
    assert scores == pytest.approx([1, 2 / 3, 1 / 2, 0, 1, 0], abs=0.05)


def test_shared_passages_are_located_in_both_texts(spark):
    a, b, c, d = (generate_text(seed, 100) for seed in range(4))
    rows = [
        (1, a + b + c, c + d + a),
        (2, a, b),
        (3, None, a),
        (None, "-" * 5000, "-" * 5000),
    ]
    pairs_df = create_df(spark, rows, "doc_id long, text string, other_text string")
    passages_df = find_shared_passages(pairs_df)
    assert passages_df.filter(isnull("doc_id")).count() < 5000
    spans = sorted(passages_df.filter(isnotnull("doc_id")).collect())
    assert [span.doc_id for span in spans] == [1, 1]
    for (_, start, other_start, length), passage in zip(spans, (a, c)):
        assert rows[0][1][start:][:length] == rows[0][2][other_start:][:length]
        assert length >= len(passage) - 2 * SyncmerParams().max_gap


def test_rejects_syncmer_params_with_unencodable_gaps():
    for k, s in ((5, 5), (300, 4), (8, 0)):
        with pytest.raises(ValueError, match="less than k"):
            SyncmerParams(k, s)
