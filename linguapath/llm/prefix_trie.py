"""Build a trie of shared conversation prefixes and compute the savings from prefix caching.

Every prefix of every conversation is hashed to a 128-bit digest and screened with a count-min
sketch. An estimated count of one guarantees that the prefix, and therefore the rest of its
conversation, is unique, so these tails become nodes without a shuffle. Only candidate prefixes,
those that may be shared, go through an exact aggregation.

Each node is owned by its member with the smallest ``conv_id``, and a conversation owns all of its
nodes from some depth onwards, its branch point. Every subtree total is a sum, over the members, of
values before or after their branch points, so the number of steps is independent of trie depth.
No step collects a whole conversation, or all members of a node, into a single row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    every,
    greatest,
    isnotnull,
    isnull,
    lit,
    lpad,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from linguapath.llm.buffers import group_sorted_batches
from linguapath.llm.count_min import MAX_SKETCH_BYTES, build_singleton_predicate
from linguapath.llm.frames import salted_join, workspace
from linguapath.llm.ordering import SUM, XOR, add_prefix_aggregates, add_row_numbers
from linguapath.operators.rows import drop_null_rows, union_all
from linguapath.sinks.tables import Stage, checkpoint_rows

EMPTY_DIGEST = hashlib.sha256().hexdigest()
ID_RUN_BITS = 12


class PrefixTrie(NamedTuple):
    """Trie ``nodes``, and ``paths`` mapping each ``conv_id`` and ``depth`` to a ``node_id``."""

    nodes: DataFrame
    paths: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    max_sketch_bytes: int = MAX_SKETCH_BYTES,
) -> PrefixTrie:
    """Build a trie from ``turns`` (conv_id, turn, role, text), with an empty root at depth 0.

    ``conversations`` may supply additional ``conv_id`` values, which are counted even if they have
    no turns. Each node has:

    - ``node_id``, ``parent_id`` and ``depth``;
    - ``conv_id`` and ``parent_conv_id``, the smallest member id of the node and of its parent;
    - ``n_convs``, ``n_children`` and ``n_leaves``, the number of leaves in its subtree;
    - ``saved_tokens``, the UTF-8 bytes saved by storing each turn in its subtree only once;
    - ``ends_sha256``, the digest of the sorted, comma-separated ids of the members that end there.

    Sketch size affects only shuffle volume. A null role or text is treated as an empty string, and
    texts are hashed in full regardless of length. A null ``turn`` sorts first, ties are broken by
    role and then by text hash, and duplicate rows count as separate turns. Rows with a null
    ``conv_id`` and any extra columns are ignored. With no conversations, the trie has no root.
    """
    with workspace(turns.sparkSession) as stage:
        prefixes = stage(compute_prefix_digests(turns, conversations, stage))
        prefixes = checkpoint_rows(flag_unique_prefixes(prefixes, max_sketch_bytes))
        in_tail = col("in_tail")
        is_unique = col("alone")
        tail_roots = prefixes.filter(is_unique & ~in_tail)
        candidates = prefixes.filter(~is_unique)
        grouped_nodes = stage(
            candidates.groupBy("node_id", "parent_id", "depth", "bytes_before").agg(
                F.min("conv_id").alias("conv_id"),
                count("*").alias("n_convs"),
                every("is_last").alias("is_leaf"),
            )
        )
        subtree_totals = _aggregate_subtrees(
            candidates,
            stage(_find_branch_points(candidates, grouped_nodes, tail_roots)),
        )
        end_digests = _compute_end_digests(candidates.filter("is_last"))
        candidate_nodes = stage(
            grouped_nodes.drop("bytes_before", "is_leaf")
            .join(subtree_totals, "node_id")
            .join(end_digests, "node_id", "left")
            .fillna({"ends_sha256": EMPTY_DIGEST})
        )
        parents = candidate_nodes.selectExpr(
            "node_id AS parent_id", "conv_id AS parent_conv_id", "n_children AS n_facts"
        )
        children = candidate_nodes.unionByName(_build_singleton_nodes(tail_roots))
        linked_nodes = checkpoint_rows(
            salted_join(children, parents, ["parent_id"], "node_id", "left")
        )

    # A parent that skipped the aggregation has a single member, so it has its child's conv_id.
    parent_conv_id = when(col("depth") > 0, coalesce("parent_conv_id", "conv_id"))
    nodes = linked_nodes.unionByName(
        _build_singleton_nodes(prefixes.filter(in_tail)), allowMissingColumns=True
    )
    return PrefixTrie(
        nodes.withColumn("parent_conv_id", parent_conv_id),
        prefixes.select("conv_id", "depth", "node_id"),
    )


def compute_prefix_digests(
    turns: DataFrame, conversations: DataFrame | None, stage: Stage
) -> DataFrame:
    """Return one row per conversation prefix, including the empty one, without shuffling text.

    A prefix's digest is the XOR of the hashes of its turns, each hashed with its depth. Unlike a
    hash chain, this can be computed in parallel across slices of a very long conversation.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    hashed_turns = turns.select(
        "conv_id",
        lit(True).alias("is_turn"),
        "turn",
        role.alias("role"),
        unhex(sha2(text, 256)).alias("text_hash"),
        octet_length(text).cast("long").alias("bytes"),
    )
    hashed_turns = stage(hashed_turns)
    conv_id_sources = (
        [hashed_turns] if conversations is None else [hashed_turns, conversations]
    )
    roots = union_all(df.select("conv_id") for df in conv_id_sources).distinct()
    prefixes = drop_null_rows(
        hashed_turns.unionByName(roots, allowMissingColumns=True), "conv_id"
    )
    prefixes = add_row_numbers(
        prefixes, "conv_id", ["is_turn", "turn", "role", "text_hash"], stage
    )

    turn_hashes = {
        half: xxhash64(lit(half), "position", "role", "text_hash") for half in "ab"
    }
    prefixes = add_prefix_aggregates(
        prefixes.withColumns(turn_hashes), "conv_id", a=XOR, b=XOR, bytes=SUM
    )
    parent_halves = [col(f"{half}_before") for half in turn_hashes]
    node_halves = [
        parent_half.bitwiseXOR(col(half))
        for parent_half, half in zip(parent_halves, turn_hashes)
    ]
    return prefixes.select(
        "conv_id",
        col("position").alias("depth"),
        _to_hex(node_halves).alias("node_id"),
        when(col("is_turn"), _to_hex(parent_halves)).alias("parent_id"),
        (col("position") == col("group_size") - 1).alias("is_last"),
        "bytes_before",
        zeroifnull("bytes").alias("bytes"),
    )


def flag_unique_prefixes(
    prefixes: DataFrame, max_sketch_bytes: int = MAX_SKETCH_BYTES
) -> DataFrame:
    """Flag whether the sketch proves each prefix (``alone``) and its parent (``in_tail``) unique."""
    is_singleton = build_singleton_predicate(prefixes, col("node_id"), max_sketch_bytes)
    in_tail = isnotnull("parent_id") & is_singleton(col("parent_id"))
    is_unique = in_tail | is_singleton(col("node_id"))
    return prefixes.withColumns({"in_tail": in_tail, "alone": is_unique})


def _to_hex(halves: list[Column]) -> Column:
    return concat(*(lpad(F.hex(half), 16, "0") for half in halves))


def _build_singleton_nodes(unique_prefixes: DataFrame) -> DataFrame:
    is_last = col("is_last")
    one = lit(1).cast("long")
    conv_id_digest = sha2(col("conv_id").cast("string"), 256)
    return unique_prefixes.select(
        "node_id",
        "parent_id",
        "depth",
        "conv_id",
        one.alias("n_convs"),
        (~is_last).cast("long").alias("n_children"),
        one.alias("n_leaves"),
        lit(0).cast("long").alias("saved_tokens"),
        when(is_last, conv_id_digest).otherwise(EMPTY_DIGEST).alias("ends_sha256"),
    )


def _find_branch_points(
    candidates: DataFrame, grouped_nodes: DataFrame, tail_roots: DataFrame
) -> DataFrame:
    """Return each conversation's first owned depth, the bytes before it, and whether it owns a leaf.

    A conversation that owns no node branches one position past its last turn.
    """
    ownership_columns = ("conv_id", "depth", "bytes_before")
    default_branch_points = candidates.select(
        "conv_id",
        when(col("is_last"), col("depth") + 1).alias("depth"),
        when(col("is_last"), col("bytes_before") + col("bytes")).alias("bytes_before"),
        lit(None).cast("boolean").alias("is_leaf"),
    )
    owned_nodes = [
        grouped_nodes.select(*ownership_columns, "is_leaf"),
        tail_roots.select(*ownership_columns, lit(True).alias("is_leaf")),
    ]
    return (
        union_all([*owned_nodes, default_branch_points])
        .groupBy("conv_id")
        .agg(
            F.min("depth").alias("fork_depth"),
            F.min("bytes_before").alias("fork_bytes"),
            (count_if("is_leaf") > 0).alias("owns_leaf"),
            count_if(isnull("is_leaf")).alias("n_facts"),
        )
    )


def _aggregate_subtrees(candidates: DataFrame, branch_points: DataFrame) -> DataFrame:
    owns_child = ~col("is_last") & (col("fork_depth") <= col("depth") + 1)
    saved_bytes = greatest(col("fork_bytes") - col("bytes_before"), lit(0))
    return (
        salted_join(candidates, branch_points, ["conv_id"], "depth")
        .groupBy("node_id")
        .agg(
            count_if(owns_child).alias("n_children"),
            count_if("owns_leaf").alias("n_leaves"),
            F.sum(saved_bytes).alias("saved_tokens"),
        )
    )


def _compute_end_digests(terminal_prefixes: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for each node at which a conversation ends.

    Ids are sorted and serialized in bounded runs across the cluster. SHA-256 itself cannot be
    parallelised, so each node's runs are then streamed through a single hash in constant memory.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
        for node_id, runs in group_sorted_batches(batches):
            digest = hashlib.sha256(next(runs))
            for run in runs:
                digest.update(b"," + run)
            yield node_id, digest.hexdigest()

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_digests(batches)
        while chunk := list(islice(rows, 10_000)):
            yield pa.record_batch(
                list(map(pa.array, zip(*chunk))), ["node_id", "ends_sha256"]
            )

    serialized_ids = concat_ws(
        ",", sort_array(collect_list("conv_id")).cast("array<string>")
    )
    return (
        terminal_prefixes.groupBy(
            "node_id", shiftright("conv_id", ID_RUN_BITS).alias("run")
        )
        .agg(serialized_ids.cast("binary").alias("ids"))
        .repartition("node_id")
        .sortWithinPartitions("node_id", "run")
        .select("node_id", "ids")
        .mapInArrow(hash_runs, "node_id string, ends_sha256 string")
    )
