"""Approximate nearest neighbour search by cosine similarity, using balanced posting lists.

The index follows Chen et al., "SPANN: highly-efficient billion-scale approximate nearest
neighbor search" (2021). Only the centroids and their graph are held in memory. The posting lists
are Spark partitions, and each query is routed to the lists it probes. If the table is too large to
cluster from a single sample, lists are split further, level by level (see ``list_splits``).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from linguapath.llm import buffers, vectors
from linguapath.llm.centroid_graph import CentroidGraph, build_centroid_graph
from linguapath.llm.frames import workspace
from linguapath.llm.list_splits import (
    MAX_PARTS,
    ListSplit,
    fit_split_graphs,
    assign_to_parts,
    compute_required_ratios,
)
from linguapath.operators.ranking import top_n_per_group
from linguapath.sinks.tables import checkpoint_rows

MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A centroid ``graph`` with its pruning ``ratio``, list ``splits`` and measured ``recall``."""

    graph: CentroidGraph
    ratio: float
    recall: float
    splits: tuple[ListSplit, ...] = ()


def fit_index(
    embeddings: DataFrame,
    k: int = 5,
    target_recall: float = 0.98,
    list_rows: int = 256,
    max_sample: int = 131_072,
    max_components: int = vectors.MAX_SAMPLE_COMPONENTS,
    n_trial_queries: int = 256,
    seed: int = 0,
) -> VectorIndex:
    """Fit centroids for lists of about ``list_rows`` rows, using at most ``max_sample`` vectors.

    The sample is limited to ``max_components`` components in total and yields at most one list per
    eight vectors. If more lists are needed, each is split using its own sample. The exact ``k``
    nearest neighbours of ``n_trial_queries`` sampled rows are found by brute force over the whole
    table, and each level uses the smallest ratio that achieves ``target_recall`` on them.
    """
    deduplicated = checkpoint_rows(_limit_duplicate_vectors(embeddings, k))
    sample = vectors.sample_vectors(
        deduplicated, "vec_id", max_sample, max_components, seed
    )
    if not len(sample.ids):
        return VectorIndex(
            build_centroid_graph(np.ones((1, sample.units.shape[1])), 1, seed), 1, 1
        )
    target_lists = math.ceil(sample.n_rows / list_rows)
    n_lists = min(target_lists, math.ceil(len(sample.ids) / 8))
    graph = build_centroid_graph(sample.units, n_lists, seed)

    query_ids, first_idx = np.unique(sample.ids[:n_trial_queries], return_index=True)
    queries = sample.units[first_idx]
    ground_truth = _brute_force_knn(deduplicated, query_ids, queries, k).toArrow()
    if not ground_truth.num_rows:
        return VectorIndex(graph, 1, 1)
    query_idx = query_ids.searchsorted(ground_truth["query_id"])
    true_neighbours = vectors.to_matrix(ground_truth["embedding"], queries.shape[1])
    row_idx, list_ids = graph.assign(vectors.units(true_neighbours))
    distances = graph.distances(queries)
    required_ratios = np.full(ground_truth.num_rows, np.inf)
    np.minimum.at(
        required_ratios,
        row_idx,
        distances[query_idx[row_idx], list_ids]
        / distances.min(axis=1)[query_idx[row_idx]],
    )
    ratio = _min_ratio_for_recall(required_ratios, target_recall)

    probed = np.zeros(distances.shape, bool)
    for probe_mask, query in zip(probed, queries):
        probe_mask[graph.select(query, ratio, k)] = True
    is_hit = probed[query_idx[row_idx], list_ids]
    index = VectorIndex(
        graph, ratio, len(np.unique(row_idx[is_hit])) / ground_truth.num_rows
    )
    if n_lists == target_lists:
        return index
    pairs = {
        "vec_id": row_idx[is_hit],
        "list": list_ids[is_hit],
        "query": list(queries[query_idx[row_idx[is_hit]]]),
        "embedding": list(true_neighbours[row_idx[is_hit]]),
    }
    levels = math.ceil(math.log(target_lists / n_lists, MAX_PARTS))
    with workspace(deduplicated.sparkSession) as stage:
        members = _route_to_lists(deduplicated, index, False, k)
        pairs = deduplicated.sparkSession.createDataFrame(pa.table(pairs))
        for _ in range(levels):
            members = stage(members)
            graphs = fit_split_graphs(members, list_rows, queries.shape[1], seed, stage)
            pairs = stage(compute_required_ratios(pairs, graphs))
            required_ratios = np.asarray(
                pairs.groupBy("vec_id").min("ratio").toArrow()[1]
            )
            split = ListSplit(
                graphs, _min_ratio_for_recall(required_ratios, target_recall)
            )
            recall = float(
                (required_ratios <= split.ratio).sum() / ground_truth.num_rows
            )
            index = replace(index, recall=recall, splits=(*index.splits, split))
            pairs = pairs.filter(col("ratio") <= split.ratio).drop("ratio")
            members = assign_to_parts(members, split, False, k)
    return index


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    index: VectorIndex,
    k: int = 5,
    block_rows: int = 2048,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest rows as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every row is indexed,
    and a query never matches its own id. ``score`` is the cosine similarity in double precision,
    with ties broken by the smaller id. Rows with a null id or a null, zero or non-finite vector are
    skipped. Shorter vectors are zero-padded. Rows that share an id are deduplicated, keeping the
    best score. If either input is empty, no rows are returned.
    """
    dim = index.graph.centroids.shape[1]

    def assign_lists(df: DataFrame, is_query: bool) -> DataFrame:
        df = stage(_route_to_lists(df, index, is_query, k))
        for split in index.splits:
            df = stage(assign_to_parts(df, split, is_query, k))
        return df.withColumn("visitor", lit(is_query))

    def search_tile(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
        query_matrix = vectors.to_matrix(query_block["embedding"], dim)
        return _top_k_matches(
            np.asarray(query_block["vec_id"]), query_matrix, candidates, k
        ).drop("embedding")

    with workspace(embeddings.sparkSession) as stage:
        members = assign_lists(_limit_duplicate_vectors(embeddings, k), False)
        combined = members.unionByName(assign_lists(_filter_searchable(queries), True))
        matches = vectors.compare_in_tiles(
            combined, ["list"], "vec_id", block_rows, search_tile, MATCH_SCHEMA, stage
        )
        deduplicated = matches.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        ranked = top_n_per_group(
            deduplicated, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return checkpoint_rows(ranked.select("query_id", "rank", "vec_id", "score"))


def _route_to_lists(
    df: DataFrame, index: VectorIndex, is_query: bool, k: int
) -> DataFrame:
    """Emit each row once per top-level ``list`` that it is assigned to or, as a query, probes."""
    broadcast_graph = df.sparkSession.sparkContext.broadcast(tuple(index.graph))
    ratio = index.ratio if is_query else None

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = CentroidGraph(*broadcast_graph.value)
        for batch in vectors.slice_batches(batches):
            row_idx, list_ids = graph.route(batch["embedding"], ratio, k)
            yield batch.append_column(
                "lists", buffers.to_list_array(list_ids, np.bincount(row_idx))
            )

    schema = f"vec_id long, embedding {dict(df.dtypes)['embedding']}, lists array<long>"
    routed = df.mapInArrow(route_batches, schema)
    return routed.select("vec_id", "embedding", explode("lists").alias("list"))


def _min_ratio_for_recall(required_ratios: np.ndarray, recall: float) -> float:
    return float(np.quantile(required_ratios, recall, method="higher")) * (1 + 1e-6)


def _filter_searchable(df: DataFrame) -> DataFrame:
    projected = df.select(col("vec_id").cast("long").alias("vec_id"), "embedding")
    return projected.filter(
        col("vec_id").isNotNull() & vectors.is_valid_vector("embedding")
    )


def _limit_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, as only those can rank in a top ``k``.

    Additional duplicates would lose every tie-break and would dominate the sample.
    """
    distinct_rows = _filter_searchable(df).distinct()
    return top_n_per_group(
        distinct_rows, ["embedding"], ["vec_id"], k + 1, "copy"
    ).drop("copy")


def _brute_force_knn(
    df: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of a small set of queries, with their vectors."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_matches(
                query_ids, queries, pa.table(batch), k
            ).to_batches()

    matches = df.mapInArrow(
        search_batches, f"{MATCH_SCHEMA}, embedding {dict(df.dtypes)['embedding']}"
    )
    return top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _top_k_matches(
    query_ids: np.ndarray, queries: np.ndarray, candidates: pa.Table, k: int
) -> pa.Table:
    """Return each query's top ``k`` ids in ``candidates``, with each id's best-scoring vector."""
    candidates = candidates.sort_by("vec_id")
    candidate_ids = np.asarray(candidates["vec_id"])
    matrix = vectors.to_matrix(candidates["embedding"], queries.shape[1])
    queries = np.pad(queries, [(0, 0), (0, matrix.shape[1] - queries.shape[1])])
    approx_scores = vectors.units(queries) @ vectors.units(matrix).T
    approx_scores[query_ids[:, None] == candidate_ids] = -np.inf
    threshold = np.full((len(query_ids), 1), -2.0)
    if len(id_starts := np.unique(candidate_ids, return_index=True)[1]) > k:
        max_by_id = (
            approx_scores
            if len(id_starts) == len(candidate_ids)
            else np.maximum.reduceat(approx_scores, id_starts, 1)
        )
        threshold = np.partition(max_by_id, -k, axis=1)[:, -k, None] - 1e-12

    row_idx, col_idx = np.nonzero(approx_scores >= threshold)
    scores = vectors.compute_paired_cosines(queries, matrix, row_idx, col_idx)
    order = np.lexsort((col_idx, -scores, row_idx))
    pair_keys = row_idx[order] * len(candidate_ids) + id_starts.searchsorted(
        col_idx[order], "right"
    )
    order = order[np.sort(np.unique(pair_keys, return_index=True)[1])]
    order = order[
        buffers.segment_positions(np.bincount(row_idx[order], minlength=len(query_ids)))
        < k
    ]
    top_k = candidates.select(["vec_id", "embedding"]).take(col_idx[order])
    return top_k.add_column(0, "query_id", [query_ids[row_idx[order]]]).add_column(
        2, "score", [scores[order]]
    )
