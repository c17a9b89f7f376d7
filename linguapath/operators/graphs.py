"""Graph algorithms that traverse paths of any length in a logarithmic number of passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from linguapath.operators.skew import join_salted
from linguapath.sinks.tables import Stage

# Reuse each hash ordering for several passes: under a fixed ordering, a star graph contracts in
# two passes regardless of its number of leaves.
PASSES_PER_ORDER = 3


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Label each node of the undirected edges ``(one, other)`` with its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). In each pass every node takes the label of its minimum-hash neighbour, itself
    included, and edges whose endpoints share a label are dropped. The graph shrinks by a constant
    factor per pass for both chains and stars, and adjacency lists are never collected.

    Returns ``(node, label)``. Nodes whose only edge is a self-loop are omitted.
    """
    edges = stage(_normalize_edges(edges))
    labels_by_pass = []
    while not edges.isEmpty():
        labels = stage(
            _label_by_min_neighbour(edges, seed=len(labels_by_pass) // PASSES_PER_ORDER)
        )
        labels_by_pass.append(labels)
        contracted = edges
        for endpoint in ("one", "other"):
            labelled = join_salted(
                contracted, labels.toDF(endpoint, "label"), [endpoint], probe=edges
            )
            contracted = labelled.withColumn(endpoint, col("label")).drop("label")
        edges = stage(_normalize_edges(contracted))
    if not labels_by_pass:
        return edges.toDF("node", "label")

    labels = labels_by_pass.pop()
    for previous_labels in reversed(labels_by_pass):
        joined = join_salted(
            previous_labels, labels.toDF("label", "final"), ["label"], "left"
        )
        # A label with no match in later passes had no remaining edges, so it is already final.
        labels = stage(joined.select("node", coalesce("final", "label").alias("label")))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("one", "other").alias("one"), greatest("one", "other").alias("other")
    )
    return ordered.filter(col("one") != col("other")).distinct()


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("label")
        )
        for endpoint in ("one", "other")
    ]
    node = explode(array("one", "other")).alias("node")
    return (
        edges.select(node, least(*ranked_endpoints).alias("best"))
        .groupBy("node")
        .agg(F.min("best")["label"].alias("label"))
    )


def resolve_chain_roots(edges: DataFrame, stage: Stage) -> DataFrame:
    """Resolve each node to its root by following the edges ``(node, target)``, one per node.

    A root is a target with no outgoing edge. Uses pointer jumping, so each pass doubles the
    distance covered. Nodes whose chain leads into a cycle are omitted.
    """
    pointers = edges
    for _ in range(max(edges.count() - 1, 0).bit_length()):
        joined = join_salted(
            pointers, pointers.toDF("target", "onward"), ["target"], "left"
        )
        pointers = stage(
            joined.select("node", coalesce("onward", "target").alias("target"))
        )
    non_roots = edges.select(col("node").alias("target"))
    return join_salted(pointers, non_roots, ["target"], "left_anti").select(
        "node", "target"
    )
