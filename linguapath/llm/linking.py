"""Build connected components from verified links without enumerating all pairs in a group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from linguapath.llm.frames import salted_join
from linguapath.operators.graphs import connected_components
from linguapath.sinks.tables import Stage


def find_local_roots(
    adjacency: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest reachable node for each row and column node of an adjacency matrix.

    One edge from each node to that root gives the same connectivity as the full set of links.
    """
    sentinel = np.iinfo(np.int64).max
    while True:
        col_labels = np.minimum(
            col_labels,
            np.where(adjacency, row_labels[:, None], sentinel).min(0, initial=sentinel),
        )
        updated = np.minimum(
            row_labels,
            np.where(adjacency, col_labels, sentinel).min(1, initial=sentinel),
        )
        if np.array_equal(updated, row_labels):
            return row_labels, col_labels
        row_labels = updated


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, stage: Stage
) -> DataFrame:
    """Replace each ``node``'s ``first`` with the minimum over its connected component.

    ``edges`` has columns ``(node, root)``. Each node represents ``n_facts`` rows, and
    ``component_size`` is the sum of ``n_facts`` over its component.
    """
    labels = connected_components(
        edges.select("node", "root").toDF("one", "other"), stage
    )
    labelled = stage(
        nodes.join(labels, "node", "left").withColumn(
            "label", coalesce("label", "node")
        )
    )
    component_stats = stage(
        labelled.groupBy("label").agg(
            F.min("first").alias("first"),
            F.sum("n_facts").alias("component_size"),
            count("*").alias("n_facts"),
        )
    )
    return salted_join(
        labelled.drop("first"), component_stats, ["label"], spread="node"
    ).drop("label")
