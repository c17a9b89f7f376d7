"""Tests that the Jaccard join finds the same connected components as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from linguapath.llm import jaccard_join, shingles
from linguapath.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    add_jaccard_components,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    find_connected_components,
    generate_text,
    tokenize_words,
)


def shingle_set(text, width):
    words = tokenize_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(rows, similarity):
    sets = [shingle_set(text, similarity.width) for _, text, _ in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if (overlap := len(sets[i] & sets[j]))
        and overlap >= similarity.ratio * len(sets[i] | sets[j])
    ]
    components = find_connected_components(range(len(rows)), edges)
    component_ids = [
        min({rows[j][0] for j in components[i]} - {None}, default=None)
        for i in components
    ]
    return [
        (row[0], len(sets[i]), component_ids[i], len(components[i]))
        for i, row in enumerate(rows)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng.random(), rng.randint(0, 1)
        ).split()
    return " ".join(words)


def build_edge_case_corpus():
    """Build a corpus of edge cases for near-duplicate clustering.

    Covers clusters near the similarity threshold, a long transitive chain, a shared passage,
    tiny shingle sets, and null, empty or duplicate rows.
    """
    rng = random.Random(7)
    texts = [generate_text(seed, 80) for seed in range(30)]
    for seed, length in enumerate([12, 30, 60, 95, 140, 200, 310]):
        original = generate_text(f"family{seed}", length)
        texts += [
            apply_random_edits(original, rng.randint(0, 1 + length // 25), rng)
            for _ in range(30)
        ]
    chain = generate_text("chain", 260).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 160, 4)]
    texts += [
        f"{generate_text('passage', 70)} {generate_text(seed, seed % 14)}"
        for seed in range(100, 160)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)]
    texts += [
        generate_text("long", 40_000),
        apply_random_edits(generate_text("long", 40_000), 300, rng),
    ]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "One",
        "oNE\n",
        "É",
        "é",
        "one two",
        "x" * 300_000,
    ]
    rng.shuffle(texts)
    rows = [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    return [
        *rows,
        rows[0],
        (1, generate_text("same id", 20), None),
        (None, generate_text(0, 80), None),
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.9), SimilarityConfig(5, 0.8, cell_shingles=600)],
    ids=str,
)
def test_components_match_brute_force(spark, similarity):
    rows = build_edge_case_corpus()
    result = add_jaccard_components(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), similarity
    )
    result = result.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    ).collect()
    assert sort_rows(result) == sort_rows(cluster_by_brute_force(rows, similarity))


def generate_templated_documents(count, get_suffix_length):
    template = generate_text("template", 100)
    return [
        (n, f"{template} {generate_text(n, get_suffix_length(n))}", "s")
        for n in range(count)
    ]


def test_templated_documents_are_each_verified_about_once(spark):
    original_verify = jaccard_join._verify
    row_counts = []

    def verify_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    documents_df = spark.createDataFrame(
        generate_templated_documents(3000, lambda _: 7), DOCUMENTS_SCHEMA
    )
    with patch.object(jaccard_join, "_verify", verify_spy):
        result_df = add_jaccard_components(
            documents_df, SimilarityConfig(3, 0.9, cell_shingles=10_000)
        )
    assert result_df.filter("component_size = 1").count() == 3000
    assert 1000 < sum(row_counts) < 3100


def test_templated_document_components_match_brute_force(spark):
    rng = random.Random(5)
    similarity = SimilarityConfig(3, 0.9, cell_shingles=800)
    rows = generate_templated_documents(260, lambda n: 5 + n % 5)
    rows += [
        (300 + n, apply_random_edits(text, 1, rng), "s") for n, text, _ in rows[::9]
    ]
    rows += [(600 + n, f"{text} more", "s") for n, text, _ in rows[3::40]]
    result = add_jaccard_components(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), similarity
    )
    result = result.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    ).collect()
    assert sort_rows(result) == sort_rows(cluster_by_brute_force(rows, similarity))


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(
    spark, as_if_large
):
    nine_words, ten_words, twelve_words = (
        " ".join(map(str, range(count))) for count in (9, 10, 12)
    )
    rows = [
        (3, nine_words, "a"),
        (2, ten_words, "b"),
        (2, ten_words, "b"),
        (1, twelve_words, "c"),
        (None, ten_words, "d"),
    ]
    rows += [(8, None, "e"), (9, "", "f"), (None, "alone", "g")]
    documents_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(("row_key", "kept", "row"), col("source"))
    )
    deduplicated_df = drop_near_duplicates(documents_df, SimilarityConfig(1, 0.9))
    assert deduplicated_df.columns == documents_df.columns
    assert (
        sorted(row.row_key + row.kept for row in deduplicated_df.collect())
        == "bb cc ee ff gg".split()
    )


def test_empty_input(spark):
    assert (
        add_jaccard_components(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )


@settings(deadline=None)
@given(st.integers(1, 400), st.integers(0, 40), st.integers(0, 40), st.integers(5, 20))
def test_similar_sets_share_band_with_budget_covering_symmetric_difference(
    n_shared, n_left, n_right, numerator
):
    threshold = Fraction(numerator, 20)
    tokens = list(map(str, range(n_left + n_shared + n_right)))
    texts = pa.array([" ".join(tokens[: n_left + n_shared]), " ".join(tokens[n_left:])])
    sets = shingles.build_shingle_sets(texts, 1)
    is_similar = n_shared >= threshold * len(tokens)
    assert shingles.meets_jaccard_threshold(sets, sets, threshold)[0, 1] == is_similar

    assignments = shingles.assign_bands(sets.sizes, threshold)
    assert (assignments.n_segments > assignments.budget).all()
    if is_similar:
        in_shared_band = assignments.band == shingles.BAND_UPPER_BOUNDS.searchsorted(
            sets.sizes.max()
        )
        assert np.array_equal(assignments.set[in_shared_band], [0, 1])
        assert (assignments.budget[in_shared_band] >= n_left + n_right).all()
