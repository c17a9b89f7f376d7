"""Link near-duplicate embeddings using an inverted multi-index.

The index follows Babenko and Lempitsky, "The inverted multi-index" (2012). Each half of a vector
has its own codebook, and the two codes identify a cell in their product grid. A vector is indexed
in its nearest (home) cell and, as a query, probes as many of the nearest cells as the target recall
requires. Queries are verified against indexed vectors in tiles, which return link counts and
spanning edges rather than the matching pairs.

All vectors within half the threshold angle of a common centre link to each other. Large clusters of
near duplicates are detected as such balls, and their internal links are counted without pairwise
comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from linguapath.llm import buffers, vectors
from linguapath.llm.frames import salted_join, pack_columns, unpack_columns, workspace
from linguapath.llm.linking import propagate_component_min, find_local_roots
from linguapath.sinks.tables import Stage, checkpoint_rows

KMEANS_ITERATIONS = 12
MIN_CODES = 4
CALIBRATION_PAIRS = 4096
BALL_SAMPLE, MIN_BALL_ROWS = 2048, 8
NO_BALL = -1


class MultiIndex(NamedTuple):
    """Codebooks for the first and second halves of unit vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        """The dimension of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells in order of increasing distance (multi-sequence algorithm).

        For each first code, only the nearest unused second code can come next, so each step checks
        one candidate per first code instead of scanning the whole grid.
        """
        halves = np.split(unit_vectors, [self.first.shape[1]], axis=1)
        first_dists, second_dists = (
            _shifted_squared_distances(half, codebook)
            for half, codebook in zip(halves, self)
        )
        second_order = second_dists.argsort(axis=1, kind="stable")
        second_dists = np.column_stack(
            [np.sort(second_dists, axis=1), np.full(len(unit_vectors), np.inf)]
        )
        rows = np.arange(len(unit_vectors))
        cursors = np.zeros(first_dists.shape, np.int64)
        frontier = first_dists + second_dists[:, :1]
        for _ in range(len(self.first) * len(self.second)):
            code = frontier.argmin(axis=1)
            yield code * len(self.second) + second_order[rows, cursors[rows, code]]
            cursors[rows, code] += 1
            frontier[rows, code] = (
                first_dists[rows, code] + second_dists[rows, cursors[rows, code]]
            )


def link_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    target_recall: float = 0.995,
    cell_rows: int = 128,
    max_sample: int = 65_536,
    max_components: int = vectors.MAX_SAMPLE_COMPONENTS,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``vec_id`` and ``embedding``.

    Two rows link if their double-precision cosine similarity is at least ``threshold`` and, when
    ``within`` is given, they have the same non-null value in that column. There are no false
    positives. Recall is about ``target_recall`` for pairs exactly at the threshold and higher for
    closer pairs. The codebooks are fitted on at most ``max_sample`` vectors and ``max_components``
    total elements, targeting about ``cell_rows`` rows per cell in the largest group. Each sampled
    vector can supply one code, so the grid is bounded by the square of the sample size.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Null, zero and non-finite vectors have no links, and shorter vectors
    are zero-padded. Duplicate rows link to each other. A row with a null id links normally but is
    never kept. Each input row is returned once, and an empty input gives an empty result. Existing
    columns with the three output names are replaced.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    group = col(within).cast("string") if within else lit("")
    is_eligible = vectors.is_valid_vector("embedding") & group.isNotNull()
    # Identical vectors in a group share a key and are compared once. Ineligible rows are keyed by id.
    dedup_key = when(is_eligible, struct(group, "embedding"))
    fallback_key = when(~is_eligible, col("vec_id"))
    key = array(
        *(xxhash64(lit(salt), dedup_key, fallback_key) for salt in (0, 1))
    ).alias("key")

    with workspace(embeddings.sparkSession) as stage:
        distinct_vectors = stage(
            embeddings.filter(is_eligible)
            .groupBy(key, group.alias("group"), "embedding")
            .agg(F.min("vec_id").alias("first"), count("*").alias("n_facts"))
            .withColumn("node", monotonically_increasing_id())
        )
        max_group_size = (
            distinct_vectors.groupBy("group").count().agg(F.max("count")).first()[0]
            or 0
        )
        sample = vectors.sample_vectors(
            distinct_vectors, "key", max_sample, max_components, seed
        ).units
        sample = sample if len(sample) else np.eye(2)
        rng = np.random.default_rng(seed)
        index = fit_multi_index(
            sample, max(MIN_CODES, math.isqrt(max_group_size // cell_rows)), rng
        )
        n_cells = estimate_probe_count(index, sample, threshold, target_recall, rng)

        routed = stage(
            _assign_cells(
                distinct_vectors,
                index,
                n_cells,
                find_dense_ball_centres(sample, threshold),
                threshold,
            )
        )
        verified_edges = _verified(routed, index, n_cells, threshold, block_rows, stage)
        edges = stage(verified_edges.unionByName(_link_within_balls(routed, stage)))
        components = propagate_component_min(
            distinct_vectors.drop("group", "embedding"), edges, stage
        )
        link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        n_links = (zeroifnull("n_links") + col("n_facts") - 1).alias("n_links")
        results_by_key = components.join(link_counts, "node", "left").select(
            "key", "n_facts", "first", n_links
        )
        results_by_key = checkpoint_rows(stage(results_by_key))

    packed_rows = pack_columns(embeddings, key, col("vec_id"))
    joined = salted_join(
        packed_rows, results_by_key, ["key"], spread="vec_id", how="left"
    )
    component_id = coalesce("first", "vec_id")
    return unpack_columns(
        joined,
        n_links=zeroifnull("n_links"),
        component_id=component_id,
        kept=(component_id == col("vec_id")).eqNullSafe(True),
    )


def fit_multi_index(
    sample: np.ndarray, n_codes: int, rng: np.random.Generator
) -> MultiIndex:
    """Fit a k-means codebook of up to ``n_codes`` centroids to each half of the sampled vectors."""
    halves = np.array_split(sample, 2, axis=1)
    return MultiIndex(
        *(_fit_kmeans(half, min(n_codes, len(sample)), rng) for half in halves)
    )


def estimate_probe_count(
    index: MultiIndex,
    sample: np.ndarray,
    threshold: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate how many cells each vector must probe to reach ``recall`` on pairs at the threshold.

    Calibration pairs are built by rotating sampled vectors in a random direction until the cosine
    similarity equals the threshold. A pair is found when either vector probes the other's home cell.
    """
    anchors, directions = sample[rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))]
    # Rotate towards other sampled vectors, since directions in the data cross the most cell boundaries.
    directions += rng.normal(0, 1e-6, anchors.shape)
    directions = vectors.units(
        directions - (directions * anchors).sum(axis=1, keepdims=True) * anchors
    )
    rotated = threshold * anchors + math.sqrt(1 - threshold**2) * directions
    home_cells = next(index.traverse(anchors)), next(index.traverse(rotated))
    found = np.zeros(CALIBRATION_PAIRS, bool)
    for n_probes, cells in enumerate(
        zip(index.traverse(anchors), index.traverse(rotated)), 1
    ):
        found |= (cells[0] == home_cells[1]) | (cells[1] == home_cells[0])
        if found.mean() >= recall:
            break
    return n_probes


def find_dense_ball_centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return centres of balls with at least ``MIN_BALL_ROWS`` of the first ``BALL_SAMPLE`` vectors."""
    points, centres = sample[:BALL_SAMPLE], []
    adjacency = points @ points.T >= threshold
    unassigned = np.ones(len(points), bool)
    for candidate in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        if (
            unassigned[candidate]
            and (neighbours := adjacency[candidate] & unassigned).sum() >= MIN_BALL_ROWS
        ):
            centre = vectors.units(points[neighbours].mean(axis=0))
            members = unassigned & (
                points @ centre >= _ball_cosine_threshold(threshold)
            )
            if members.sum() >= MIN_BALL_ROWS:
                centres.append(centre)
                unassigned &= ~members
    return np.reshape(centres, (-1, points.shape[1]))


def _ball_cosine_threshold(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _assign_cells(
    distinct_vectors: DataFrame,
    index: MultiIndex,
    n_cells: int,
    centres: np.ndarray,
    threshold: float,
) -> DataFrame:
    """Assign each node the ``cells`` it probes, its ``home`` cell and the first ``ball`` it is in."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in vectors.slice_batches(batches):
            unit_vectors = vectors.units(
                vectors.to_matrix(batch["embedding"], index.width)
            )
            cells = np.column_stack(
                list(islice(index.traverse(unit_vectors), n_cells))
            ).astype(np.int32)
            probe_lists = buffers.to_list_array(
                cells.ravel(), np.full(len(cells), n_cells)
            )
            in_ball = np.pad(
                unit_vectors @ centres.T >= _ball_cosine_threshold(threshold),
                [(0, 0), (1, 0)],
            )
            ball_ids = pa.array(NO_BALL + in_ball.argmax(axis=1))
            yield batch.append_column("cells", probe_lists).append_column(
                "ball", ball_ids
            )

    nodes = distinct_vectors.select(
        "node", "group", "embedding", col("n_facts").alias("copies")
    )
    schema = StructType(
        [*nodes.schema, *StructType.fromDDL("cells array<int>, ball long")]
    )
    return nodes.mapInArrow(assign_partition, schema).withColumn(
        "home", col("cells")[0]
    )


def _link_within_balls(routed: DataFrame, stage: Stage) -> DataFrame:
    """Return ``(node, root, n_links)`` for each node that shares a ball with others in its group."""
    members = routed.filter(col("ball") != NO_BALL)
    join_keys = ["group", "ball"]
    ball_stats = members.groupBy(*join_keys).agg(
        F.min("node").alias("root"),
        F.sum("copies").alias("rows"),
        count("*").alias("n_facts"),
    )
    joined = salted_join(
        members, stage(ball_stats.filter(col("n_facts") > 1)), join_keys, spread="node"
    )
    return joined.select("node", "root", (col("rows") - col("copies")).alias("n_links"))


def _verified(
    routed: DataFrame,
    index: MultiIndex,
    n_cells: int,
    threshold: float,
    block_rows: int,
    stage: Stage,
) -> DataFrame:
    """Return ``(node, root, n_links)`` for each tile in which a node has links outside its ball."""

    def compare_tile(queries: pa.Table, indexed: pa.Table) -> pa.Table:
        sides = (queries, indexed)
        left, right = (
            vectors.to_matrix(side["embedding"], index.width) for side in sides
        )
        cosines = vectors.units(left) @ vectors.units(right).T
        near_threshold = np.nonzero(np.abs(cosines - threshold) < 1e-12)
        cosines[near_threshold] = vectors.compute_paired_cosines(
            left, right, *near_threshold
        )

        # If two nodes probe each other's home cell, count the pair only with the smaller id as query.
        nodes = [np.asarray(side["node"]) for side in sides]
        home_cells, home_idx = np.unique(
            np.asarray(queries["home"]), return_inverse=True
        )
        probed_cells = buffers.flatten_list_array(indexed["cells"])[0].reshape(
            -1, n_cells
        )
        row_idx, probe_idx = np.nonzero(np.isin(probed_cells, home_cells))
        is_reciprocal = np.zeros((len(home_cells), len(probed_cells)), bool)
        is_reciprocal[
            home_cells.searchsorted(probed_cells[row_idx, probe_idx]), row_idx
        ] = True
        adjacency = (cosines >= threshold) & (
            ~is_reciprocal[home_idx] | (nodes[0][:, None] < nodes[1])
        )

        copies = [np.asarray(side["copies"]) for side in sides]
        n_links = np.concatenate([adjacency @ copies[1], copies[0] @ adjacency])
        roots = np.concatenate(find_local_roots(adjacency, *nodes))
        edges = pa.table(
            {"node": np.concatenate(nodes), "root": roots, "n_links": n_links}
        )
        return edges.filter(n_links > 0)

    cell_entries = routed.select(
        "*", posexplode(array_prepend("cells", col("home"))).alias("stop", "cell")
    )
    is_query = col("stop") > 0
    cell_entries = cell_entries.withColumns(
        {"visitor": is_query, "cells": when(~is_query, col("cells"))}
    )
    join_keys, ball = ["group", "cell"], col("ball")
    # Split each cell's indexed vectors by ball, and compare a ball only with queries from outside it.
    indexed_balls = collect_set(when(~is_query & (ball != NO_BALL), ball)).alias(
        "balls"
    )
    cell_stats = cell_entries.groupBy(*join_keys).agg(
        indexed_balls, count("*").alias("n_facts")
    )
    target_balls = array_append(array_remove(coalesce("balls", array()), ball), NO_BALL)
    candidates = (
        salted_join(
            cell_entries,
            stage(cell_stats.filter(size("balls") > 0)),
            join_keys,
            "node",
            "left",
        )
        .withColumn("met", explode(when(is_query, target_balls).otherwise(array(ball))))
        .drop("balls", "ball")
    )
    join_keys = [*join_keys, "met"]
    schema = "node long, root long, n_links long"
    return vectors.compare_in_tiles(
        candidates, join_keys, "node", block_rows, compare_tile, schema, stage
    )


def _shifted_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's own squared norm."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(
    points: np.ndarray, n_codes: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_codes, replace=False)]
    blocks = np.split(
        points, range(vectors.MATRIX_ROWS, len(points), vectors.MATRIX_ROWS)
    )
    for _ in range(KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _shifted_squared_distances(block, centroids).argmin(axis=1)
                for block in blocks
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_codes)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
