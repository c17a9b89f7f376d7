"""Test nearest neighbour search and embedding near-deduplication against brute force."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit

from linguapath.llm import embedding_dedup, vectors
from linguapath.llm.centroid_graph import build_centroid_graph
from linguapath.llm.embedding_dedup import MultiIndex, link_near_duplicates
from linguapath.llm.neighbours import fit_index, find_nearest_neighbours
from linguapath.llm.queries import near_duplicate_embeddings
from linguapath.llm.vectors import units
from linguapath.sources.reader import get_source_path
from tests.llm.corpus import EMBEDDINGS_SCHEMA, sort_rows, find_connected_components

NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [INFINITY, 1.0]]


def table(spark, matrix, labels=None):
    labels = np.zeros(len(matrix), int) if labels is None else labels
    rows = zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    return spark.createDataFrame(list(rows), EMBEDDINGS_SCHEMA)


def generate_clustered_vectors(num_rows, num_clusters, noise, width=24):
    rng = np.random.default_rng(3)
    centres = units(rng.normal(size=(num_clusters, width)))[
        rng.integers(num_clusters, size=num_rows)
    ]
    scales = rng.uniform(0.5, 5, (num_rows, 1))
    return (
        (centres + rng.normal(0, noise / width**0.5, centres.shape)) * scales
    ).astype("f")


def compute_cosine_similarities(matrix):
    similarities = units(matrix.astype(float)) @ units(matrix.astype(float)).T
    np.fill_diagonal(similarities, -2)
    return similarities


@pytest.mark.parametrize("centres, noise, most_lists", [(30, 0.6, 0.3), (1, 100, 0.9)])
def test_search_meets_target_recall_without_probing_all_lists(
    spark, centres, noise, most_lists
):
    matrix = generate_clustered_vectors(4000, centres, noise)
    embeddings = table(spark, matrix)
    index = fit_index(embeddings, list_rows=50, max_sample=2000)
    queries = embeddings.where(col("vec_id") % 20 == 0)
    result = find_nearest_neighbours(
        embeddings, queries, index, block_rows=40
    ).collect()

    similarities = compute_cosine_similarities(matrix)
    expected = {
        (query, hit)
        for query in range(0, 4000, 20)
        for hit in np.argsort(-similarities[query])[:5]
    }
    assert len(result) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in result}) >= 0.95 * len(
        expected
    )
    assert index.recall >= 0.95
    assert all(
        abs(row.score - similarities[row.query_id, row.vec_id]) < 1e-12
        for row in result
    )
    probe_counts = [
        len(index.graph.select(query, index.ratio, 5)) for query in units(matrix[::20])
    ]
    assert np.mean(probe_counts) < most_lists * len(index.graph.centroids)


def test_recall_is_unaffected_by_heavily_duplicated_vector(spark):
    matrix = generate_clustered_vectors(20_000, 1, 100)
    matrix[2000:] = matrix[2000]
    embeddings = table(spark, matrix)
    queries = embeddings.where("vec_id % 10 = 0")
    result = find_nearest_neighbours(
        embeddings, queries, fit_index(embeddings, list_rows=25)
    ).collect()

    similarities = compute_cosine_similarities(matrix[:2006])
    pairs = {(row.query_id, row.vec_id) for row in result}
    expected = {
        (n, hit)
        for n in range(0, 2000, 10)
        for hit in np.argsort(-similarities[n], stable=True)[:5]
    }
    assert len(expected & pairs) >= 0.95 * len(expected)
    assert {hit for query, hit in pairs if query > 2000} == set(range(2000, 2005))
    assert {hit for query, hit in pairs if query == 2000} == set(range(2001, 2006))


def test_list_sizes_are_bounded_when_table_is_much_larger_than_sample(spark):
    matrix = generate_clustered_vectors(5000, 60, 0.6)
    original_compare = vectors.compare_in_tiles
    sizes = []
    embeddings = table(spark, matrix)
    index = fit_index(embeddings, list_rows=25, max_components=24 * 32)

    def compare_spy(df, keys, *args):
        count_exprs = (
            count_if(col("visitor") == is_query) for is_query in (False, True)
        )
        sizes.extend(row[1:] for row in df.groupBy(*keys).agg(*count_exprs).collect())
        return original_compare(df, keys, *args)

    with patch.object(vectors, "compare_in_tiles", compare_spy):
        result = find_nearest_neighbours(
            embeddings, embeddings.where("vec_id % 25 = 0"), index
        )
    list_sizes, query_counts = np.transpose(sizes)
    assert (
        len(index.graph.centroids) == 4
        and len(list_sizes) >= 200
        and list_sizes.max() < 150
    )
    assert list_sizes @ query_counts < 0.25 * 200 * 5000
    similarities = compute_cosine_similarities(matrix)
    expected = {
        (query, hit)
        for query in range(0, 5000, 25)
        for hit in np.argsort(-similarities[query])[:5]
    }
    recall = len(
        expected & {(row.query_id, row.vec_id) for row in result.collect()}
    ) / len(expected)
    assert recall >= 0.93 and recall >= index.recall - 0.03


def test_lists_are_balanced_and_boundary_vectors_are_replicated():
    points = units(generate_clustered_vectors(6000, 5, 1.5))
    row_ids, list_ids = build_centroid_graph(points, 60, seed=0).assign(points)
    assert set(row_ids) == set(range(6000))
    assert 1.1 < len(row_ids) / 6000 < 6
    assert np.bincount(list_ids).max() < 2 * np.bincount(list_ids).mean()


def test_search_handles_ties_and_malformed_rows(spark):
    rows = [(vec_id, [2.0, 0.0], 0) for vec_id in (9, 7, 0, 8)]
    rows += [
        (4, [1.0, 1.0], 0),
        (4, [0.0, 1.0], 0),
        (5, [-3.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    rows += [(20 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS)]
    embeddings = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumns(
        dict.fromkeys(("score", "list", "rank"), lit("clash"))
    )
    queries = embeddings.where("vec_id = 0 or vec_id >= 20")
    result = find_nearest_neighbours(
        embeddings, queries, fit_index(embeddings), k=6, block_rows=2
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 7, 1.0),
        (0, 2, 8, 1.0),
        (0, 3, 9, 1.0),
        (0, 4, 4, pytest.approx(0.5**0.5)),
        (0, 5, 5, -1.0),
    ]


def test_multi_index_traverses_cells_in_distance_order():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(5, 3)), rng.normal(size=(5, 2)))
    points = rng.normal(size=(40, 5))
    grid = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    expected = np.linalg.norm(points[:, None] - grid, axis=2).argsort(axis=1)
    assert np.array_equal(np.column_stack(list(index.traverse(points))), expected)


def test_links_have_high_recall_and_no_false_positives_or_duplicates(spark):
    matrix = np.concatenate(
        [
            generate_clustered_vectors(2400, 300, 0.28),
            generate_clustered_vectors(600, 1, 0.1),
        ]
    )
    matrix[2700:] = matrix[2700]
    labels = np.arange(3000) % 2
    result = link_near_duplicates(
        table(spark, matrix, labels), within="label", cell_rows=20, block_rows=100
    )
    result = result.orderBy("vec_id").toPandas()

    adjacency = (compute_cosine_similarities(matrix) >= 0.93) & (
        labels[:, None] == labels
    )
    assert (result.n_links <= adjacency.sum(axis=1)).all()
    assert result.n_links[:2400].sum() >= 0.99 * adjacency[:2400].sum()
    assert (result.n_links[2400:] >= 299).all()
    components = find_connected_components(range(3000), np.argwhere(adjacency).tolist())
    assert all(
        root in components[node] for node, root in enumerate(result.component_id)
    )
    assert (
        result.component_id == [min(components[node]) for node in range(3000)]
    ).mean() > 0.99
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_small_table_is_linked_without_probing_all_cells(spark, tmp_path):
    matrix = generate_clustered_vectors(500, 40, 0.27, width=64)
    labels = np.arange(500) % 8
    table(spark, matrix, labels).write.parquet(get_source_path(tmp_path, "embeddings"))
    with patch.object(
        embedding_dedup, "_verified", wraps=embedding_dedup._verified
    ) as verify_spy:
        result = near_duplicate_embeddings(spark, tmp_path).orderBy("vec_id").toPandas()
    _, index, num_probes, *_ = verify_spy.call_args.args
    assert num_probes < len(index.first) * len(index.second) == 16
    link_counts = (
        (compute_cosine_similarities(matrix) >= 0.93) & (labels[:, None] == labels)
    ).sum(axis=1)
    assert (
        result.n_links <= link_counts
    ).all() and result.n_links.sum() >= 0.98 * link_counts.sum() > 200


def test_dense_cluster_link_counts_are_exact_without_all_pairs_comparison(spark):
    matrix = np.concatenate(
        [
            generate_clustered_vectors(3000, 1, 0.08),
            generate_clustered_vectors(60, 1, 0.33),
        ]
    )
    original_compare = vectors.compare_in_tiles
    pair_counts = []

    def compare_spy(df, keys, *args):
        pair_counts_df = df.groupBy(*keys).agg(
            count_if("visitor") * count_if(~col("visitor"))
        )
        pair_counts.extend(row[-1] for row in pair_counts_df.collect())
        return original_compare(df, keys, *args)

    with patch.object(vectors, "compare_in_tiles", compare_spy):
        # An unreachable target recall forces every cell to be probed, so no link can be missed.
        result = link_near_duplicates(table(spark, matrix), target_recall=2)
    result = result.orderBy("vec_id").toPandas()
    adjacency = compute_cosine_similarities(matrix) >= 0.93
    assert list(result.n_links) == list(adjacency.sum(axis=1)) and sum(
        pair_counts
    ) < 130 * len(matrix)
    assert list(result.component_id == 0) == list(adjacency.any(axis=1))


def test_linking_handles_malformed_rows(spark, as_if_large):
    rows = [(1, [3.0, 4.0], 0), (1, [3.0, 4.0], 0), (2, [1.0], 0), (3, [0.0, -1.0], 0)]
    rows += [
        (4, [3.0, 4.0], 1),
        (None, [6.0, 8.0], 1),
        (5, [1.0], None),
        (6, [1.0], None),
    ]
    rows += [(20 + n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2)]
    embeddings = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).withColumns(
        dict.fromkeys(("key", "kept"), lit("clash"))
    )
    result = link_near_duplicates(embeddings, threshold=0.6, within="label").where(
        "key = 'clash'"
    )
    expected = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    expected += [(4, 1, 4, True), (None, 1, 4, False)]
    expected += [
        (singleton_id, 0, singleton_id, True)
        for singleton_id in (3, 5, 6, *range(20, 32))
    ]
    assert sort_rows(
        result.select("vec_id", "n_links", "component_id", "kept").collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert (
        find_nearest_neighbours(empty_df, empty_df, fit_index(empty_df)).collect() == []
    )
    assert link_near_duplicates(empty_df).collect() == []
