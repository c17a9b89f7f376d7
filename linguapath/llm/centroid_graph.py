"""The in-memory part of a vector index: balanced centroids and their nearest-neighbour graph.

All vectors are unit length. Distances are cosine distances (one minus the cosine similarity), which
equal half the squared Euclidean distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linguapath.llm.buffers import segment_ids
from linguapath.llm.vectors import MATRIX_ROWS, to_matrix, units

GRAPH_DEGREE = 24
BEAM_WIDTH = 16
NUM_ENTRY_POINTS = 16
MIN_LISTS = 4
MAX_REPLICAS = 6
CLOSURE_RATIO = 1.15
SPLIT_ITERATIONS = 8
# Added to distances so that their ratios stay meaningful when a vector coincides with a centroid.
DISTANCE_FLOOR = 0.05


class CentroidGraph(NamedTuple):
    """The centroid, graph neighbours and minimum size of each posting list."""

    centroids: np.ndarray
    neighbours: np.ndarray
    sizes: np.ndarray

    def distances(
        self, vectors: np.ndarray, list_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the distances from one or more vectors to the centroids of ``list_ids``."""
        return (
            1 + DISTANCE_FLOOR - vectors.astype(np.float32) @ self.centroids[list_ids].T
        )

    def route(
        self,
        embeddings: pa.Array | pa.ChunkedArray,
        ratio: float | None = None,
        k: int = 0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, posting list) pairs: index assignments, or the lists to probe if ``ratio`` is set."""
        dim = self.centroids.shape[1]
        vectors = units(to_matrix(embeddings, dim))[:, :dim]
        if ratio is None:
            return self.assign(vectors)
        selected = [self.select(query, ratio, k) for query in vectors]
        return segment_ids(list(map(len, selected))), np.concatenate(selected)

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to posting lists and return (row, posting list) pairs ordered by row.

        Each vector is assigned to its nearest list, and boundary vectors are replicated to lists that
        are almost as close. A list is pruned if its centroid is closer to an already assigned centroid
        than to the vector, since a search that probes one of the two is likely to probe both.
        """
        distances = self.distances(vectors)
        nearest_ids = _smallest_k_indices(distances, MAX_REPLICAS)
        nearest_dists = np.take_along_axis(distances, nearest_ids, axis=1)
        candidates = self.centroids[nearest_ids]
        pairwise_dists = 1 + DISTANCE_FLOOR - candidates @ candidates.transpose(0, 2, 1)
        assigned = nearest_dists <= CLOSURE_RATIO * nearest_dists[:, :1]
        for i in range(1, nearest_ids.shape[1]):
            assigned[:, i] &= ~(
                assigned[:, :i] & (pairwise_dists[:, i, :i] < nearest_dists[:, i, None])
            ).any(axis=1)
        return np.nonzero(assigned)[0], nearest_ids[assigned]

    def select(self, query: np.ndarray, ratio: float, k: int) -> np.ndarray:
        """Return the posting lists to probe: those within ``ratio`` times the distance of the nearest.

        At least ``MIN_LISTS`` lists are selected, and enough to hold more than ``k`` rows. The beam search
        expands each centroid that is currently selected or among the ``BEAM_WIDTH`` nearest, until none remain.
        """
        visited = np.arange(
            0, len(self.centroids), max(1, len(self.centroids) // NUM_ENTRY_POINTS)
        )
        dists = self.distances(query, visited)
        expanded = np.zeros(len(visited), bool)
        while True:
            order = dists.argsort()
            min_probes = max(
                MIN_LISTS, 1 + self.sizes[visited[order]].cumsum().searchsorted(k + 1)
            )
            radius = max(
                ratio * dists.min(), np.append(dists[order], np.inf)[:min_probes][-1]
            )
            frontier = ~expanded & (dists <= max(radius, dists[order[:BEAM_WIDTH][-1]]))
            if not frontier.any():
                return visited[dists <= radius]
            unvisited = np.setdiff1d(self.neighbours[visited[frontier]], visited)
            visited = np.append(visited, unvisited)
            dists = np.append(dists, self.distances(query, unvisited))
            expanded = np.append(expanded | frontier, np.zeros(len(unvisited), bool))


def build_centroid_graph(sample: np.ndarray, n_lists: int, seed: int) -> CentroidGraph:
    """Split the sample's distinct vectors into balanced clusters and link the nearest centroids.

    Each centroid also links to the next one, forming a ring so that every list is reachable.
    """
    points = np.unique(sample.astype(np.float32), axis=0)
    clusters = _balanced_bisecting_kmeans(
        points, min(n_lists, len(points)), np.random.default_rng(seed)
    )
    centroids = units(np.array([cluster.mean(axis=0) for cluster in clusters]))

    def find_nearest(vectors: np.ndarray, k: int) -> np.ndarray:
        blocks = np.split(vectors, range(MATRIX_ROWS, len(vectors), MATRIX_ROWS))
        return np.concatenate(
            [_smallest_k_indices(-block @ centroids.T, k) for block in blocks]
        )

    ring = np.roll(np.arange(len(centroids)), -1)
    sizes = np.bincount(find_nearest(points, 1).ravel(), minlength=len(centroids))
    return CentroidGraph(
        centroids,
        np.column_stack([find_nearest(centroids, GRAPH_DEGREE + 1), ring]),
        sizes,
    )


def _balanced_bisecting_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Recursively bisect the points with 2-means, sizing each half in proportion to its cluster count."""
    if n_clusters <= 1:
        return [points]
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    halves = ((left, n_clusters // 2), (right, n_clusters - n_clusters // 2))
    return [
        cluster
        for half, k in halves
        for cluster in _balanced_bisecting_kmeans(half, k, rng)
    ]


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of the ``k`` smallest values in each row, smallest value first."""
    k = min(k, values.shape[1])
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    order = np.take_along_axis(values, indices, axis=1).argsort(axis=1, kind="stable")
    return np.take_along_axis(indices, order, axis=1)
