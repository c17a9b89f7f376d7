"""Split posting lists that are oversized because the index was fitted on a bounded sample.

Each oversized list gets its own balanced centroids and graph, fitted in a task on a sample of its
members. The graphs are stored in a DataFrame and cogrouped with blocks of members and queries, so
an index can have any number of lists without broadcasting data that grows with the list count.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from linguapath.llm import vectors
from linguapath.llm.centroid_graph import CentroidGraph, build_centroid_graph
from linguapath.llm.frames import salted_join
from linguapath.sinks.tables import Stage, checkpoint_rows

MAX_PARTS = 512
SAMPLES_PER_PART = 8
BLOCK_ROWS = 8192

# Maps a graph and a block of its list's rows to parallel arrays: row indices, parts and ratios.
PartAssigner = Callable[
    [CentroidGraph, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]
]


class ListSplit(NamedTuple):
    """One ``(list, n_facts, graph)`` row per split list, and their shared pruning ``ratio``."""

    graphs: DataFrame
    ratio: float


def fit_split_graphs(
    members: DataFrame, list_rows: int, dim: int, seed: int, stage: Stage
) -> DataFrame:
    """Fit a graph for each list in materialized ``members`` with over ``2 * list_rows`` rows."""
    sizes = members.groupBy("list").agg(count("*").alias("n_facts"))
    oversized = stage(
        sizes.filter(col("n_facts") > 2 * list_rows).withColumn("size", col("n_facts"))
    )
    sample_rate = SAMPLES_PER_PART * MAX_PARTS / col("size")
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "list", "vec_id", "embedding"), 1
    )

    def fit_graph(sample: pa.Table) -> pa.Table:
        size = sample["size"][0].as_py()
        unit_vectors = vectors.units(vectors.to_matrix(sample["embedding"], dim))
        graph = build_centroid_graph(
            unit_vectors, min(math.ceil(size / list_rows), MAX_PARTS), seed
        )
        serialized = pickle.dumps(tuple(graph))
        return pa.table(
            {"list": sample["list"][:1], "n_facts": [size], "graph": [serialized]}
        )

    sampled = salted_join(members, oversized, ["list"], "vec_id").filter(
        sample_hash < sample_rate * 2.0**63
    )
    schema = "list long, n_facts long, graph binary"
    return checkpoint_rows(sampled.groupBy("list").applyInArrow(fit_graph, schema))


def assign_to_parts(
    df: DataFrame, split: ListSplit, is_query: bool, k: int
) -> DataFrame:
    """Reassign members, or queries if ``is_query``, from each split ``list`` to its parts."""
    ratio = split.ratio if is_query else None

    def assign(
        graph: CentroidGraph, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_idx, part_ids = graph.route(block["embedding"], ratio, k)
        return row_idx, part_ids, np.zeros(len(row_idx))

    unsplit = salted_join(
        df, split.graphs.drop("graph"), ["list"], "vec_id", "left_anti"
    )
    return unsplit.unionByName(_apply_assigner(df, split.graphs, assign).drop("ratio"))


def compute_required_ratios(trials: DataFrame, graphs: DataFrame) -> DataFrame:
    """Assign each true neighbour to parts, with the ``ratio`` its ``query`` needs to probe each."""

    def assign(
        graph: CentroidGraph, block: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_idx, part_ids = graph.route(block["embedding"])
        distances = graph.distances(vectors.units(vectors.to_matrix(block["query"], 1)))
        return (
            row_idx,
            part_ids,
            (distances[row_idx, part_ids] / distances.min(axis=1)[row_idx]).astype(
                float
            ),
        )

    unsplit = trials.join(graphs, "list", "left_anti").withColumn("ratio", lit(1.0))
    return unsplit.unionByName(_apply_assigner(trials, graphs, assign))


def _apply_assigner(
    df: DataFrame, graphs: DataFrame, assigner: PartAssigner
) -> DataFrame:
    columns = df.columns

    def assign_block(block: pa.Table, graph_table: pa.Table) -> pa.Table:
        row_idx = np.zeros(0, int)
        part_ids = np.zeros(0, int)
        ratios = np.zeros(0)
        if block.num_rows:
            row_idx, part_ids, ratios = assigner(
                CentroidGraph(*pickle.loads(graph_table["graph"][0].as_py())), block
            )
        assigned = block.select(columns).take(row_idx)
        return assigned.append_column("part", [part_ids]).append_column(
            "ratio", [ratios]
        )

    graphs = graphs.withColumn("blocks", ceil(col("n_facts") / BLOCK_ROWS))
    blocks = salted_join(df, graphs.drop("graph"), ["list"], "vec_id").withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    replicated_graphs = graphs.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    schema = StructType([*df.schema, *StructType.fromDDL("part long, ratio double")])
    return (
        blocks.groupBy("list", "block")
        .cogroup(replicated_graphs.groupBy("list", "block"))
        .applyInArrow(assign_block, schema)
        .withColumn("list", xxhash64("list", "part"))
        .drop("part")
    )
