"""Group documents that are linked by the Jaccard similarity of their word shingles, exactly.

Candidates come from the pigeonhole principle, as in Deng, Li, Wen and Feng, "An efficient partition
based method for exact set similarity joins" (2015). Within a band of set sizes, shingles are hashed
into the same segments. A set whose partners differ from it by at most H shingles spreads H + 1
units over its segments: one unit looks up the sets with the same subset there, a second also those
with one shingle more or less. Any partner must turn up, so the set takes its cheapest units.

Four things keep the work near linear. Equal sets are merged first. Sets with more than H segments
that nobody shares have no partner and stay out of the large one-deletion index. Since only
components are wanted, sets that are verified to link with the same pivot are not compared with each
other. Nor are pages of one template that have too many shingles of their own to link. All other
candidates are verified, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from linguapath.llm import buffers, shingles
from linguapath.llm.frames import (
    join_counted,
    packed,
    row_key,
    unpacked,
    use_small_batches,
    workspace,
)
from linguapath.llm.linking import least_in_component, local_roots
from linguapath.operators.skew import join_dimension, join_salted
from linguapath.sinks.tables import Stage, checkpointed

SET_KEY = ["set_high", "set_low"]
CELL_SETS = 512
# Unrelated sets share the empty subset, so its lists cannot be resolved through a pivot.
EMPTY_SUBSET_COST = 1000
# Stand-ins for a star: that of no pivot, and that of sets which cannot link with each other.
NO_STAR, DISTINCTIVE = -1, -2


@dataclass(frozen=True)
class Similarity:
    """Two texts link if their sets of ``width``-word shingles reach the Jaccard ``threshold``.

    ``cell_shingles`` is about how many shingles each side of a tile of comparisons holds.
    """

    width: int = 5
    threshold: float = 0.8
    cell_shingles: int = 1 << 18

    def __post_init__(self):
        if self.width < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError("width must be positive and threshold between 0.1 and 1")

    @property
    def ratio(self) -> Fraction:
        """The threshold as it was written, so that a similarity right on it links."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def jaccard_components(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``component_size`` to each document.

    Words lie between ASCII white space, with A-Z lower-cased, and shingles are told apart by
    64-bit hashes. A text of too few words has them all as its one shingle. A text that is null or
    has no word links with nothing. ``component_id`` is the smallest ``doc_id`` that links reach,
    and is null only if all of those are. Each input row is returned once and counts towards the
    size, whether or not its id repeats; input columns of the three names are replaced. Texts of any
    length are read whole, and no rows give none.
    """
    joined = packed(documents, row_key()).join(
        _memberships(documents, similarity), "row_key"
    )
    names = ("n_shingles", "component_id", "component_size")
    return unpacked(joined, **{name: col(name) for name in names})


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """One row of each of the ``jaccard_components``: one with its smallest ``doc_id``."""
    keepers = _memberships(documents, similarity).filter("kept")
    once = packed(documents, row_key()).dropDuplicates(["row_key"])
    return unpacked(once.join(keepers, "row_key", "left_semi"))


def _memberships(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """One stored row for each ``row_key``, with its component and whether it is the one kept."""
    use_small_batches(documents.sparkSession)
    texts = documents.select(row_key(), "doc_id", "text")
    with workspace(documents.sparkSession) as stage:
        members = stage(_describe(texts, similarity))
        first = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
        classes = stage(
            members.groupBy(*SET_KEY, "placements")
            .agg(F.min(first).alias("first"), count("*").alias("n_facts"))
            .withColumn("node", monotonically_increasing_id())
        )
        suspects = stage(_suspects(texts, classes, similarity))
        sets = stage(_sets(texts, suspects, similarity))
        postings = stage(_shared_postings(sets, similarity, stage))
        probes = stage(_allocate(postings))
        edges = _links(postings, probes, sets, similarity, stage)

        components = stage(least_in_component(classes.drop("placements"), edges, stage))
        rows = members.drop("doc_id", "placements").distinct()
        memberships = join_counted(rows, components, SET_KEY, spread="row_key").select(
            "row_key",
            "n_shingles",
            col("first.doc_id").alias("component_id"),
            "component_size",
            (col("first.row_key") == col("row_key")).alias("kept"),
        )
        return checkpointed(memberships)


def _placed(
    texts: pa.Array, similarity: Similarity
) -> tuple[shingles.Sets, shingles.Placements, np.ndarray]:
    """The sets of ``texts``, their placements, and for each of those a hash of set and band."""
    sets = shingles.shingle_sets(texts, similarity.width)
    placed = shingles.place_in_bands(sets.sizes, similarity.ratio)
    return sets, placed, sets.fingerprints()[1][placed.set] ^ placed.band


def _describe(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Each row's set as its size, its fingerprint and its placements."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.chunks(batches):
            sets, placed, owners = _placed(chunk["text"], similarity)
            placements = buffers.as_lists(
                pa.StructArray.from_arrays(
                    [owners, placed.budget], ["owner", "budget"]
                ),
                np.bincount(placed.set, minlength=chunk.num_rows),
            )
            yield pa.record_batch(
                [
                    chunk["row_key"],
                    chunk["doc_id"],
                    sets.sizes,
                    *sets.fingerprints(),
                    placements,
                ],
                ["row_key", "doc_id", "n_shingles", *SET_KEY, "placements"],
            )

    schema = (
        f"row_key string, doc_id {dict(texts.dtypes)['doc_id']}, n_shingles long, set_high long, "
        "set_low long, placements array<struct<owner long, budget long>>"
    )
    # Empty sets are equal but do not link, so each gets a fingerprint of its own.
    empty = col("n_shingles") == 0
    alone = {
        half: when(empty, xxhash64(lit(half), "row_key")).otherwise(col(half))
        for half in SET_KEY
    }
    return texts.mapInArrow(describe, schema).withColumns(alone)


def _suspects(
    texts: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """The ``(node, row_key)`` of sets with too few unshared segments to rule out every partner."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.chunks(batches):
            sets, placed, owners = _placed(chunk["text"], similarity)
            signed = shingles.segment_signatures(sets, placed)
            owner = owners[signed.placement]
            yield pa.record_batch({"signature": signed.signature, "owner": owner})

    unshared = (
        texts.select("text")
        .mapInArrow(sign, "signature long, owner long")
        .groupBy("signature")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .count()
    )
    return (
        classes.select("node", "first.row_key", inline("placements"))
        .join(unshared, "owner", "left")
        .filter(zeroifnull("count") <= col("budget"))
        .select("node", "row_key")
        .distinct()
    )


def _sets(texts: DataFrame, suspects: DataFrame, similarity: Similarity) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.chunks(batches):
            sets = shingles.shingle_sets(chunk["text"], similarity.width)
            tokens = buffers.as_lists(sets.tokens.view(np.int64), sets.sizes)
            yield pa.record_batch(
                {"node": chunk["node"], "size": sets.sizes, "tokens": tokens}
            )

    chosen = (
        join_dimension(texts, suspects, ["row_key"]).select("node", "text").distinct()
    )
    return chosen.mapInArrow(build, "node long, size long, tokens array<long>")


def _stored_sets(tokens: pa.Array | pa.ChunkedArray) -> shingles.Sets:
    values, sizes = buffers.from_lists(tokens)
    return shingles.Sets(values.view(np.uint64), sizes)


def _shared_postings(
    sets: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """The index of segment subsets and their one-deletion neighbours, where any two can meet.

    Each entry has the lengths of its signature's two lists: ``n_whole`` and ``n_deleted``.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in buffers.slices(batch, 8 * batch["size"].to_numpy()):
                held = _stored_sets(chunk["tokens"])
                placed = shingles.place_in_bands(held.sizes, similarity.ratio)
                for deleted in (False, True):
                    signed = shingles.segment_signatures(held, placed, deleted)
                    yield pa.record_batch(
                        {
                            "signature": signed.signature,
                            "deleted": np.full(len(signed.size), deleted),
                            "empty": signed.size == 0,
                            "node": chunk["node"].to_numpy()[placed.set][
                                signed.placement
                            ],
                            "n_segments": placed.n_segments[signed.placement].astype(
                                np.int32
                            ),
                            "band": placed.band[signed.placement].astype(np.int32),
                            "budget": placed.budget[signed.placement].astype(np.int32),
                            "segment": signed.segment.astype(np.int32),
                        }
                    )

    entries = sets.mapInArrow(
        index,
        "signature long, deleted boolean, empty boolean, node long, "
        "n_segments int, band int, budget int, segment int",
    )
    lists = stage(
        entries.groupBy("signature")
        .agg(count("*").alias("n_facts"), count_if("deleted").alias("n_deleted"))
        .withColumn("n_whole", col("n_facts") - col("n_deleted"))
        .filter((col("n_whole") > 0) & (col("n_facts") > 1))
    )
    return join_counted(entries, lists, ["signature"], spread="node")


def _allocate(postings: DataFrame) -> DataFrame:
    """The lists ``(signature, deleted)`` that each ``node`` has to read, at the least cost.

    A segment without shared postings gives two units for nothing. ``centrality`` says with how
    many sets the node shares an average segment.
    """
    deleted = col("deleted")
    others = col("n_whole") - 1
    factor = when(col("empty"), EMPTY_SUBSET_COST).otherwise(1)
    segments = (
        postings.repartition("node")
        .groupBy("node", "band", "budget", "n_segments", "segment")
        .agg(
            F.sum(factor * when(deleted, 0).otherwise(others)).alias("equal"),
            F.sum(factor * when(deleted, others + 1).otherwise(col("n_deleted"))).alias(
                "near"
            ),
            F.sum(when(deleted | col("empty"), 0).otherwise(others)).alias("company"),
            collect_list(struct("signature", "deleted", "n_deleted")).alias("entries"),
        )
    )
    # A second unit can be had only after the first, so a cheap second one lowers both prices.
    mean_price = (col("equal") + col("near")) / 2
    prices = array(least("equal", mean_price), greatest("near", mean_price))
    placement = Window.partitionBy("node", "band")
    cheapest_first = placement.orderBy("price", "segment", "unit")
    free_units = 2 * col("n_segments") - count("*").over(placement)
    chosen = (
        segments.select("*", posexplode(prices).alias("unit", "price"))
        .withColumns(
            {
                "units_so_far": free_units + row_number().over(cheapest_first),
                "centrality": F.sum("company").over(placement)
                / (2 * col("n_segments")),
            }
        )
        .filter(col("units_so_far") <= col("budget") + 1)
        .select(
            "node", "centrality", (col("unit") == 1).alias("second"), inline("entries")
        )
    )
    second = col("second")
    return chosen.filter(
        when(second, deleted | (col("n_deleted") > 0)).otherwise(~deleted)
    ).select("node", "centrality", "signature", (second & ~deleted).alias("deleted"))


def _links(
    postings: DataFrame,
    probes: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    stage: Stage,
) -> DataFrame:
    """Verified edges ``(node, root)`` that connect all that the links among the candidates do."""
    bucket = ["signature", "deleted"]
    # Both ends of a link find each other, so a node that needs no probe is nobody's partner.
    probing = probes.groupBy("node").agg(F.max("centrality").alias("centrality"))
    listed = stage(postings.select(*bucket, "node").join(probing, "node"))
    probes = probes.drop("centrality")

    most_central = listed.groupBy(*bucket).agg(
        F.max(struct("centrality", "node")).alias("best")
    )
    pivots = stage(
        join_salted(probes, most_central, bucket)
        .groupBy("node")
        .agg(F.max("best")["node"].alias("pivot"))
        .join(sets.select("node", "size"), "node")
    )
    dealt = stage(_deal(pivots, "pivot", similarity))
    both_ends = posexplode(array("node", "pivot")).alias("side", "node")
    spokes = stage(
        _verify(dealt.select("tile", both_ends).distinct(), sets, similarity)
    )

    cells = stage(_cells(dealt, spokes, sets, similarity))
    # A large cell is sent once to meet many small ones, not once to each of them.
    pairs = _open_cell_pairs(probes.join(cells, "node"), listed.join(cells, "node"))
    guests = stage(pairs.join(cells, "cell").select("host", "node", "size"))
    visits = _deal(guests, "host", similarity)
    hosts = (
        visits.select("tile", col("host").alias("cell")).distinct().join(cells, "cell")
    )
    left, right = (
        nodes.select("tile", lit(side).alias("side"), "node")
        for side, nodes in enumerate((visits, hosts))
    )
    return spokes.unionByName(_verify(left.union(right), sets, similarity))


def _cells(
    dealt: DataFrame, spokes: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Part each tile's nodes into those linked with its pivot, distinctive ones, and the rest.

    Among the nodes of crowded pivots, ``own`` counts the shingles that no other one has. Those add
    to every union and to no intersection, so a node tolerates only ``slack`` of them in a partner.
    A node is distinctive if it would not tolerate its own, and no two such nodes link.
    """
    crowd = dealt.filter(col("tiles") > 1).select("node")
    own = (
        sets.join(crowd, "node")
        .select("node", explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    ratio = similarity.ratio
    widest_union = expr(f"(size - own) * {ratio.denominator} DIV {ratio.numerator}")
    slack = greatest(widest_union - col("size"), lit(0))
    star = when(col("linked"), col("pivot")).when(col("own") > slack, DISTINCTIVE)
    kind = coalesce(star, lit(NO_STAR))
    linked = spokes.select("tile", "node", lit(True).alias("linked")).distinct()
    return (
        dealt.join(linked, ["tile", "node"], "left")
        .join(own, "node", "left")
        .select(
            "node",
            "size",
            struct("peers", kind.alias("kind"), "tile").alias("cell"),
            star.alias("star"),
            zeroifnull("own").alias("own"),
            when(isnull("own"), 2**62).otherwise(slack).alias("slack"),
        )
    )


def _deal(nodes: DataFrame, group: str, similarity: Similarity) -> DataFrame:
    """Deal each ``group``'s stored nodes, which number ``peers``, into bounded ``tile``s."""
    load = greatest(F.sum("size") / similarity.cell_shingles, count("*") / CELL_SETS)
    groups = nodes.groupBy(group).agg(
        count("*").alias("n_facts"),
        count("*").alias("peers"),
        ceil(load).alias("tiles"),
    )
    tile = xxhash64(group, pmod(xxhash64("node"), "tiles"))
    return join_counted(nodes, groups, [group], spread="node").withColumn("tile", tile)


def _open_cell_pairs(probes: DataFrame, listed: DataFrame) -> DataFrame:
    """Each ``cell`` and greater ``host`` that find each other and are not known to be connected.

    Cells of one ``star`` are connected through its pivot. A probing cell meets the stars on a list
    before it meets their cells, so the cells of a huge star are never paired with each other.
    """
    bucket = ["signature", "deleted"]
    one = col("cell")
    other = col("other_cell")
    own = F.min("own").alias("own")
    other_star = coalesce("star", lit(NO_STAR)).alias("other_star")
    found = listed.groupBy(*bucket, other_star, one.alias("other_cell")).agg(own)
    tolerated = col("own") <= col("slack")
    return (
        probes.groupBy(*bucket, "star", "cell")
        .agg(F.max("slack").alias("slack"))
        .join(found.groupBy(*bucket, "other_star").agg(own), bucket)
        .filter(~col("star").eqNullSafe(col("other_star")) & tolerated)
        .drop("own")
        .join(found, [*bucket, "other_star"])
        .filter(tolerated)
        .groupBy(least(one, other).alias("guest"), greatest(one, other).alias("host"))
        .agg((bool_or(one <= other) & bool_or(one >= other)).alias("mutual"))
        .filter("mutual")
        .select(col("guest").alias("cell"), "host")
    )


def _verify(tiles: DataFrame, sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare the nodes on side 0 of each tile with those on side 1; give linked nodes a root."""

    def compare(tile: pa.Table) -> pa.Table:
        sides = [tile.filter(np.asarray(tile["side"]) == side) for side in (0, 1)]
        left, right = (_stored_sets(side["tokens"]) for side in sides)
        linked = shingles.similar(left, right, similarity.ratio)
        nodes = [np.asarray(side["node"]) for side in sides]
        roots = np.concatenate(local_roots(linked, *nodes))
        edges = pa.table(
            {"tile": tile["tile"], "node": np.concatenate(nodes), "root": roots}
        )
        return edges.filter(np.concatenate([linked.any(axis=1), linked.any(axis=0)]))

    loaded = tiles.join(sets.drop("size"), "node")
    return loaded.groupBy("tile").applyInArrow(
        compare, "tile long, node long, root long"
    )
