"""Build a Merkle manifest of a dataset: one root hash and an inclusion proof per document.

Each source has a tree over its documents ordered by ``doc_id``, and a top-level tree combines their
roots ordered by source. While a level has more than one node, each run of ``fanout`` siblings (the
last may be shorter) is replaced by the SHA-256 of their concatenated hexadecimal digests.

Leaves are assigned to aligned, fixed-size partitions, each of which builds its own subtree. The
upper levels use a butterfly all-reduce: in each round, groups of ``fanout`` partitions exchange
their current roots, and each group computes the parent hash independently. Every partition thus
accumulates its full proof, and no task processes more than one partition or group at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    every,
    expr,
    get,
    inline,
    isnotnull,
    left,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from linguapath.functions import ColumnOrName, as_column
from linguapath.llm.frames import salted_join, workspace
from linguapath.llm.ordering import add_row_numbers
from linguapath.operators.rows import union_all
from linguapath.sinks.tables import Stage, checkpoint_rows

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_SCHEMA = "array<struct<before: string, after: string>>"
DIGEST_HEX_LENGTH = 64


def leaf_digest(fields: Sequence[ColumnOrName] = LEAF_FIELDS) -> Column:
    """Hash the fields, encoding each as ``<byte length>:<text>``, or as ``-`` if it is null."""
    values = (as_column(field).cast("string") for field in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return _sha256_concat(*(coalesce(field, lit("-")) for field in length_prefixed))


def build_merkle_manifest(
    documents: DataFrame,
    fields: Sequence[ColumnOrName] = LEAF_FIELDS,
    carried: Sequence[ColumnOrName] = (),
    fanout: int = 16,
    local_levels: int = 2,
) -> DataFrame:
    """Return each document's ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Columns in ``carried`` are passed through. A proof has one step per level, holding the
    concatenated sibling digests ``before`` and ``after`` the node on the path to the root. Each
    partition holds ``fanout ** local_levels`` leaves; the partition size does not affect results.

    Null sources and ids sort first, and sources sort by their UTF-8 bytes. Rows with the same id
    are ordered by leaf digest, and each duplicate row gets its own leaf. Texts are hashed in full,
    and null hashes differently from an empty string. A single leaf is its own root, empty input
    returns no rows, and other columns are ignored regardless of their names.
    """
    if fanout < 2 or local_levels < 0:
        raise ValueError(
            "fanout must be at least 2, and local_levels cannot be negative"
        )
    leaves = documents.select(
        coalesce(concat(lit("+"), col("source")), lit("")).alias("tree"),
        "doc_id",
        leaf_digest(fields).alias("leaf"),
        struct("doc_id", *carried).alias("row"),
    )
    with workspace(documents.sparkSession) as stage:
        numbered_leaves = checkpoint_rows(
            add_row_numbers(leaves, "tree", ["doc_id", "leaf"], stage)
        )
        partitions = _build_local_subtrees(numbered_leaves, fanout, local_levels)
        source_paths = butterfly_all_reduce(partitions, fanout, stage)

        source_roots = source_paths.filter(col("lane") == 0).select(
            lit("").alias("tree"), col("tree").alias("source"), "node", "n_lanes"
        )
        source_roots = stage(
            add_row_numbers(
                source_roots.withColumnRenamed("n_lanes", "n_facts"),
                "tree",
                ["source"],
                stage,
            )
        ).withColumnsRenamed({"position": "lane", "group_size": "n_lanes"})
        top_paths = stage(
            butterfly_all_reduce(source_roots, fanout, stage)
            .join(source_roots.select("lane", "source", "n_facts"), "lane")
            .selectExpr("source AS tree", "n_facts", "node AS root", "path AS top_path")
        )
        paths = checkpoint_rows(salted_join(source_paths, top_paths, ["tree"], "lane"))

    leaves = inline(_add_local_proof_steps(fanout, local_levels))
    upper_steps = concat("path", "top_path").alias("upper")
    # Force a sort-merge join: Spark underestimates rows with arrays and would broadcast too much.
    joined = partitions.drop("node").join(paths.hint("merge"), ["tree", "lane"])
    return joined.select(leaves, "node", "root", upper_steps).select(
        "row.*",
        "leaf",
        col("node").alias("subroot"),
        "root",
        concat("lower", "upper").alias("proof"),
    )


def butterfly_all_reduce(lanes: DataFrame, fanout: int, stage: Stage) -> DataFrame:
    """Set ``node`` to the root for each ``lane`` of each ``tree``, and add the ``path`` to it.

    A tree's ``n_lanes`` lanes are numbered from 0 and each starts with one ``node``. Round ``r``
    groups the lanes whose numbers differ only in digit ``r`` in base ``fanout``. If a tree's last
    subtree is incomplete, padding lanes propagate its root so that every later group has a member
    holding it. Padding at most doubles the number of lanes.
    """
    lane, n_lanes = col("lane"), col("n_lanes")
    empty_path = array().cast(PROOF_SCHEMA).alias("path")
    state = stage(lanes.select("tree", "n_lanes", "node", "lane", empty_path))
    max_lanes = state.agg(F.max(n_lanes)).first()[0] or 0
    stride = 1
    finished = []
    while stride < max_lanes:
        finished.append(state.filter(n_lanes <= stride))
        exchanged = _exchange_roots(state.filter(n_lanes > stride), stride, fanout)
        stride *= fanout
        state = stage(exchanged.filter((lane < n_lanes) | (n_lanes > stride)))
    return union_all([*finished, state])


def proof_digest(proof: ColumnOrName = "proof") -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return _sha256_concat(
        transform(proof, lambda step: concat(step.before, step.after))
    )


def verify_proofs(manifest: DataFrame, leaf: ColumnOrName) -> DataFrame:
    """Add ``folded_root``, computed from ``leaf`` and its proof, and a ``verified`` flag."""
    computed_root = aggregate(
        "proof", leaf, lambda node, step: _sha256_concat(step.before, node, step.after)
    )
    is_verified = col("folded_root").eqNullSafe(col("root")) & isnotnull("root")
    return manifest.withColumn("folded_root", computed_root).withColumn(
        "verified", is_verified
    )


def verify_documents(
    documents: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[ColumnOrName] = LEAF_FIELDS,
) -> DataFrame:
    """Verify a copy of a dataset against its manifest and a trusted ``root``.

    Returns every ``doc_id`` in either input with a ``status``: ``intact``, ``altered``, ``missing``
    from the copy, or ``unlisted``, which includes entries whose proof does not match the root. Row
    order and duplicate rows are ignored, and null ids are treated as a single id.
    """
    entries = verify_proofs(manifest.withColumn("root", lit(root)), "leaf")
    expected = entries.select("doc_id", "leaf", col("verified").alias("listed"))
    actual = documents.select(
        "doc_id", leaf_digest(fields).alias("leaf"), lit(True).alias("held")
    )
    is_listed = count_if("listed") > 0
    is_present = count_if("held") > 0
    status = (
        when(~is_listed, "unlisted")
        .when(~is_present, "missing")
        .when(every(col("listed") == col("held")), "intact")
        .otherwise("altered")
    )
    return (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy("doc_id", "leaf")
        .agg(is_listed.alias("listed"), is_present.alias("held"))
        .groupBy("doc_id")
        .agg(status.alias("status"))
    )


def _build_local_subtrees(
    numbered_leaves: DataFrame, fanout: int, levels: int
) -> DataFrame:
    """Build one lane per partition, with its ``members``, per-level runs and root ``node``."""
    partition_size = fanout**levels
    nodes = col("nodes")
    partitions = (
        numbered_leaves.groupBy(
            "tree", expr(f"position DIV {partition_size}").alias("lane")
        )
        .agg(
            F.max("group_size").alias("n_leaves"),
            sort_array(collect_list(struct("position", "leaf", "row"))).alias(
                "members"
            ),
        )
        .withColumn("nodes", col("members.leaf"))
    )
    starts = sequence(lit(1), size(nodes), lit(fanout))
    runs = transform(starts, lambda start: concat_ws("", F.slice(nodes, start, fanout)))
    for level in range(levels):
        # A small single-partition tree reaches its root early, so its higher levels have no runs.
        runs_col = f"runs_{level}"
        has_parent = col("n_leaves") > fanout**level
        partitions = partitions.withColumn(runs_col, when(has_parent, runs)).withColumn(
            "nodes",
            coalesce(transform(runs_col, lambda run: _sha256_concat(run)), nodes),
        )
    n_lanes = expr(f"(n_leaves - 1) DIV {partition_size} + 1")
    return partitions.withColumns({"n_lanes": n_lanes, "node": nodes[0]})


def _add_local_proof_steps(fanout: int, levels: int) -> Column:
    """Add to each of a partition's ``members`` the ``lower`` proof steps up to its subtree root."""

    def add_steps(member: Column, index: Column) -> Column:
        ancestors = [(index / fanout**level).cast("int") for level in range(levels + 1)]
        runs = (col(f"runs_{level}")[ancestors[level + 1]] for level in range(levels))
        steps = (
            when(run.isNotNull(), _step(run, n % fanout))
            for run, n in zip(runs, ancestors)
        )
        return member.withField(
            "lower", array_compact(array(*steps).cast(PROOF_SCHEMA))
        )

    return transform("members", add_steps)


def _exchange_roots(state: DataFrame, stride: int, fanout: int) -> DataFrame:
    first_lane = col("lane") - expr(f"lane DIV {stride}") % fanout * stride
    groups = (
        state.groupBy("tree", "n_lanes", first_lane.alias("first_lane"))
        .agg(sort_array(collect_list(struct("lane", "node", "path"))).alias("members"))
        .withColumn("run", concat_ws("", "members.node"))
    )

    def build_lane(digit: Column) -> Column:
        lane = col("first_lane") + digit.cast("long") * stride
        path = array_append(get("members", digit).path, _step(col("run"), digit))
        return struct(lane.alias("lane"), path.alias("path"))

    lanes = transform(sequence(lit(0), lit(fanout - 1)), build_lane)
    return groups.select(
        "tree", "n_lanes", _sha256_concat(col("run")).alias("node"), inline(lanes)
    )


def _step(run: Column, index: Column) -> Column:
    """Build a proof step from the digests in ``run`` before and after the zero-based ``index``."""
    return struct(
        left(run, index * DIGEST_HEX_LENGTH).alias("before"),
        substr(run, (index + 1) * DIGEST_HEX_LENGTH + 1).alias("after"),
    )


def _sha256_concat(*parts: Column) -> Column:
    return sha2(concat_ws("", *parts), 256)
