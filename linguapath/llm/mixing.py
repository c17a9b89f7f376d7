"""Mix sources to target weights, with a cap on the number of epochs per source.

Sizes are word counts. Only DataFrame functions are used, and texts are never grouped or sorted:
the plan reduces to a number of full epochs and a sampling cutoff for each source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from linguapath.llm.frames import (
    WORD_PATTERN,
    salted_join,
    pack_columns,
    unpack_columns,
    workspace,
)
from linguapath.operators.ranking import running_total
from linguapath.operators.rows import union_all
from linguapath.sinks.tables import Stage, checkpoint_rows

DRAW_BITS = 63
BITS_PER_STEP = 7


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mixture, emitting each document as many times as ``plan_mixture`` specifies."""
    planned = _build_plan(documents, weights, share, max_epochs, seed)
    return unpack_columns(
        planned.select("row", explode(array_repeat(lit(0), "copies")))
    )


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document, given ``(source, weight)`` rows.

    A budget of ``share`` times the total word count is split among the sources by weight. Each
    ``target`` is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    until no source exceeds its cap. Every document is included once per full epoch of its source.
    The fractional epoch samples documents in a seeded order until the total is closest to the
    target, so the error is at most half a document.

    Returns one row per input row with ``size``, ``source_size``, ``target`` and ``copies``; input
    columns with those names are overwritten. Null is treated as a regular source. A source with no
    words or no positive weight gets no copies, and duplicate weights for a source are summed. A
    null text has size 0. Rows with the same ``doc_id`` and text are sampled together as one
    document. Texts are never truncated, and empty input returns no rows.
    """
    planned = _build_plan(documents, weights, share, max_epochs, seed)
    return unpack_columns(
        planned,
        **{name: col(name) for name in ("size", "source_size", "target", "copies")},
    )


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign ``pattern`` weights round-robin to the sources, sorted by code point, nulls last."""
    with workspace(documents.sparkSession) as stage:
        sources = stage(
            documents.select("source", _source_key())
            .distinct()
            .repartitionByRange("source_key")
            .withColumn("slice", spark_partition_id())
        )
        # One row per partition, so this window and the broadcast are bounded by the partition count.
        offset = running_total("count", [], ["slice"]) - col("count")
        offsets = (
            sources.groupBy("slice").count().select("slice", offset.alias("earlier"))
        )
        local_index = (
            row_number().over(Window.partitionBy("slice").orderBy("source_key")) - 1
        )
        pattern_index = ((col("earlier") + local_index) % len(pattern)).cast("int")
        weights = sources.join(broadcast(offsets), "slice").select(
            "source",
            lit([float(weight) for weight in pattern])[pattern_index].alias("weight"),
        )
        return checkpoint_rows(stage(weights))


def allocate_capped_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` to each materialized ``(source_size, weight)`` row by capped water-filling.

    The level is the number of words per unit of weight. Each iteration caps the sources that reach
    their limit at that level and raises it for the rest, until no more sources are capped.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (share * total_words - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _build_plan(
    documents: DataFrame, weights: DataFrame, share: float, max_epochs: float, seed: int
) -> DataFrame:
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative and max_epochs must be positive")
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - DRAW_BITS
    )
    packed = pack_columns(
        documents, _source_key(), word_count.alias("size"), sample_hash.alias("draw")
    )
    weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )

    with workspace(documents.sparkSession) as stage:
        draws = stage(packed.drop("row"))
        sources = (
            draws.groupBy("source_key")
            .agg(F.sum("size").alias("source_size"), count("*").alias("n_facts"))
            .join(weights, "source_key", "left")
            .withColumn("weight", greatest("weight", lit(0.0)))
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = allocate_capped_targets(stage(sources), share, max_epochs).withColumn(
            "epochs", epochs
        )
        remaining_words = col("target") - col("epochs") * col("source_size")
        cutoffs = _find_cutoffs(
            draws, targets.select("source_key", remaining_words.alias("missing")), stage
        )
        plan = checkpoint_rows(stage(targets.join(cutoffs, "source_key", "left")))

    extra_copy = when(col("draw") <= col("cutoff"), 1).otherwise(0)
    planned = salted_join(packed, plan, ["source_key"], spread="draw")
    return planned.withColumn("copies", (col("epochs") + extra_copy).cast("int"))


def _find_cutoffs(draws: DataFrame, pending: DataFrame, stage: Stage) -> DataFrame:
    """Find the ``draw`` cutoff at which each source's sampled word count is closest to ``missing``.

    Uses radix selection. Each step sums a source's words into 128 buckets by the next bits of the
    draw, then descends into the bucket where the running total crosses the target, until that
    bucket holds a single draw. A source's rows are never sorted or collected.
    """
    preceding_words = running_total("words", ["source_key"], ["cell"]) - col("words")
    has_single_draw = col("least") == col("greatest")
    resolved = []
    for remaining_bits in reversed(range(0, DRAW_BITS, BITS_PER_STEP)):
        bucketed = draws.withColumn("cell", shiftright("draw", remaining_bits))
        boundary_buckets = stage(
            bucketed.groupBy("source_key", "cell")
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("least"),
                F.max("draw").alias("greatest"),
                count("*").alias("n_facts"),
            )
            .join(pending.select("source_key", "missing"), "source_key")
            .withColumn("missing", col("missing") - preceding_words)
            .filter((col("missing") > 0) & (col("missing") <= col("words")))
        )
        resolved.append(boundary_buckets.filter(has_single_draw))
        pending = boundary_buckets.filter(~has_single_draw)
        if pending.isEmpty():
            break
        pending_buckets = pending.select("source_key", "cell", "n_facts")
        draws = stage(
            salted_join(
                bucketed, pending_buckets, ["source_key", "cell"], spread="draw"
            )
        )
    overshoots = (2 * col("missing") < col("words")).cast("int")
    return union_all(resolved).select(
        "source_key", (col("least") - overshoots).alias("cutoff")
    )


def _source_key() -> Column:
    """Build a non-null join key that preserves the sort order of ``source``, with nulls last."""
    prefixed = concat(lit("0"), col("source").cast("string"))
    return coalesce(prefixed, lit("1")).alias("source_key")
