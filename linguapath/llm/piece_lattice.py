"""Segment words into SentencePiece pieces using a lattice stored as DataFrame rows.

Substrings are exploded and joined to the piece table, the matching edges are grouped by word, and
the Viterbi algorithm runs over them in the higher-order ``aggregate`` function.

For a unigram model, the cost of a path is the sum of its pieces' negated scores. BPE scores only
encode merge order, so summing them would not reproduce BPE's segmentation. Instead, the cost of a
BPE path is the sorted list of all merges within its pieces, compared lexicographically. The
lowest-cost path applies the first merge wherever possible, then the second, and so on, which is
exactly what BPE does.

Long words use the same lattice and recurrence, processed in blocks. Only the costs of the last few
characters carry over between blocks, so runtime is linear and no row grows with the edge count.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_intersect,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from linguapath.llm.piece_model import BPE, BYTE, PieceModel
from linguapath.operators.rows import union_all
from linguapath.operators.skew import join_salted
from linguapath.sinks.tables import Stage

BLOCK_CHARACTERS = 32
BLOCKS_PER_PASS = 1024
MAX_PIECES = 1_000_000
UNKNOWN_PENALTY = 10.0
# Each merge is packed into one integer as (rank, end offset, width), matching BPE's tie-breaking.
_RANK, _STOP = 1 << 40, 1 << 8
_NO_FURTHER_MERGE = (1 << 63) - 1


def build_piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Build a ``(piece, id, cost)`` table of the reachable pieces, small enough to broadcast."""
    piece_ids = model.ordinary()
    if len(piece_ids) > MAX_PIECES:
        raise ValueError(f"a model may have {MAX_PIECES} pieces, not {len(piece_ids)}")
    if model.algorithm == BPE:
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(model.scores), reverse=True))
        }
        ranks = {
            piece: rank_by_score[model.scores[piece_id]]
            for piece, piece_id in piece_ids.items()
        }
        costs = pa.array(
            [_get_bpe_merges(piece, ranks) for piece in piece_ids], pa.list_(pa.int64())
        )
    else:
        costs = pa.array(
            [-model.scores[piece_id] for piece_id in piece_ids.values()], pa.float32()
        )
    table = pa.table(
        {
            "piece": list(piece_ids),
            "id": pa.array(piece_ids.values(), pa.int32()),
            "cost": costs,
        }
    )
    return spark.createDataFrame(table.drop_null())


def segment_words(
    words: DataFrame, pieces: DataFrame, model: PieceModel, stage: Stage
) -> DataFrame:
    """Return the piece ``ids`` for each distinct, non-empty ``word``.

    If ``words`` is partitioned by word, the edges of single-block words are not shuffled.
    """
    viterbi = _Viterbi(model)
    is_long = length("word") > viterbi.block
    short_lattices = _build_lattices(
        words.filter(~is_long).withColumn("lead", lit(0)), pieces, viterbi.longest
    )
    best_path = viterbi.over(sort_array("edges"), viterbi.origin, _backtrack)
    segmented = short_lattices.select(
        "word", _apply_byte_fallback(best_path, model).alias("ids")
    )
    if (
        max_length := words.agg(F.max(length("word"))).first()[0] or 0
    ) <= viterbi.block:
        return segmented
    num_passes = math.ceil(max_length / (viterbi.block * BLOCKS_PER_PASS))
    return segmented.unionByName(
        _segment_in_blocks(words.filter(is_long), num_passes, pieces, viterbi, stage)
    )


def _build_lattices(
    words: DataFrame, pieces: DataFrame, max_piece_length: int
) -> DataFrame:
    """Collect the lattice ``edges`` of each ``word`` that end after its first ``lead`` characters."""
    stop, width = col("stop"), col("width")
    # Generate edges widest first, the order Viterbi needs, so sorting a lattice takes a single pass.
    widths = sequence(least(stop, lit(max_piece_length)), lit(1), lit(-1))
    matches = (
        words.withColumn("stop", explode(sequence(col("lead") + 1, length("word"))))
        .withColumn("width", explode(widths))
        .withColumn("piece", substring("word", stop - width + 1, width))
        .join(broadcast(pieces), "piece", "left")
        .filter(col("id").isNotNull() | (width == 1))
    )
    # Out-of-vocabulary characters keep the lattice connected, with their negated position as the id.
    edge = _named_struct(
        stop=stop, start=stop - width, id=coalesce("id", -stop), cost=col("cost")
    )
    # explode emits each edge in binary form; the aggregate would otherwise build it from objects.
    edges = matches.select("word", "lead", explode(array(edge)).alias("edge"))
    return edges.groupBy("word", "lead").agg(collect_list("edge").alias("edges"))


class _Viterbi:
    """Viterbi recurrence for a model. Each step holds the last piece of the best path to a character."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.longest = max(map(len, model.ordinary()))
        self.block = max(BLOCK_CHARACTERS, self.longest)
        self._by_merges = model.algorithm == BPE
        self._unknown = UNKNOWN_PENALTY - min(
            model.scores[i] for i in model.ordinary().values()
        )
        initial_cost = (
            array(lit(_NO_FURTHER_MERGE)) if self._by_merges else lit(0).cast("float")
        )
        self.origin = array(_named_struct(cost=initial_cost, start=lit(0), id=lit(0)))

    def over(
        self, edges: Column, steps: Column, finish: Callable[[Column], Column]
    ) -> Column:
        """Extend ``steps`` along ``edges``, sorted by end offset, then apply ``finish``.

        The state holds the steps so far and the best candidate for the next character. That
        character's own single-character edge comes last and finalises the step. Spark evaluates
        this aggregate in interpreted mode, where ``transform`` deep-copies its results, so the
        state is never passed through ``transform``.
        """

        def relax(state: Column, edge: Column) -> Column:
            cost = self._plus(state.steps[edge.start].cost, edge)
            best = least(
                _named_struct(cost=cost, start=edge.start, id=edge.id), state.best
            )
            pending = _named_struct(steps=state.steps, best=best)
            finalised = _named_struct(
                steps=_concat_arrays(state.steps, array(best)), best=null_step
            )
            return when(edge.stop - edge.start > 1, pending).otherwise(finalised)

        null_step = when(lit(False), self.origin[0])
        initial_state = _named_struct(steps=steps, best=null_step)
        return aggregate(edges, initial_state, relax, lambda state: finish(state.steps))

    def handed_on(self, steps: Column) -> Column:
        """Return the trailing steps where a new piece can start, with offsets rebased to the first.

        Merges common to all these steps can no longer affect the result and are dropped. Offsets
        may become negative; the gap between consecutive ranks leaves room for this.
        """
        num_skipped = greatest(size(steps) - self.longest, lit(0))
        trailing_steps = F.slice(steps, num_skipped + 1, self.longest)
        if not self._by_merges:
            return trailing_steps

        def drop_common_merges(common_merges: Column) -> Column:
            def rebase_step(step: Column) -> Column:
                merges = array_except(step.cost, common_merges)
                shifted_merges = transform(
                    merges, lambda merge: merge - num_skipped * _STOP
                )
                return step.withField(
                    "cost", array_append(shifted_merges, _NO_FURTHER_MERGE)
                )

            return transform(trailing_steps, rebase_step)

        return aggregate(
            trailing_steps.cost,
            trailing_steps[0].cost,
            lambda a, b: array_intersect(a, b),
            drop_common_merges,
        )

    def _plus(self, cost: Column, edge: Column) -> Column:
        if not self._by_merges:
            return cost + coalesce(edge.cost, lit(self._unknown).cast("float"))
        shifted_merges = transform(edge.cost, lambda merge: merge + edge.start * _STOP)
        return when(
            size(edge.cost) > 0, sort_array(_concat_arrays(cost, shifted_merges))
        ).otherwise(cost)


def _segment_in_blocks(
    words: DataFrame,
    num_passes: int,
    pieces: DataFrame,
    viterbi: _Viterbi,
    stage: Stage,
) -> DataFrame:
    """Segment long words, processing a bounded number of blocks per word in each pass."""
    keyed_words = words.withColumn("key", unhex(md5("word")))
    block_texts = regexp_extract_all("word", lit(f"(?s).{{1,{viterbi.block}}}"), 0)
    previous_block = lag("own", default="").over(
        Window.partitionBy("key").orderBy("number")
    )
    blocks = stage(
        keyed_words.select("key", posexplode(block_texts).alias("number", "own"))
        .withColumn("context", right(previous_block, lit(viterbi.longest - 1)))
        .selectExpr(
            "key", "number", "concat(context, own) AS word", "length(context) AS lead"
        )
    )

    def process_block(state: Column, block: Column) -> Column:
        def finish(steps: Column) -> Column:
            block_piece_ids = F.slice(steps.id, block.lead + 2, viterbi.block)
            return _named_struct(
                steps=viterbi.handed_on(steps),
                last=_concat_arrays(state.last, array(block_piece_ids)),
            )

        return viterbi.over(block.edges, state.steps, finish)

    pass_results: list[DataFrame] = []
    for pass_index in range(num_passes):
        pass_blocks = blocks.filter(expr(f"number DIV {BLOCKS_PER_PASS}") == pass_index)
        lattices = _build_lattices(
            pass_blocks.select("word", "lead").distinct(), pieces, viterbi.longest
        )
        block = struct("number", "lead", sort_array("edges").alias("edges"))
        blocks_by_word = (
            join_salted(pass_blocks, stage(lattices), ["word", "lead"], probe=blocks)
            .groupBy("key")
            .agg(sort_array(collect_list(block)).alias("blocks"))
        )
        if pass_results:
            blocks_by_word = blocks_by_word.join(
                pass_results[-1].select("key", "steps"), "key"
            )
        steps = col("steps") if pass_results else viterbi.origin
        initial_state = _named_struct(
            steps=steps, last=array().cast("array<array<int>>")
        )
        state = inline(array(aggregate("blocks", initial_state, process_block)))
        pass_results.append(
            stage(blocks_by_word.select("key", lit(pass_index).alias("number"), state))
        )

    sorted_passes = sort_array(
        collect_list(struct("number", flatten("last").alias("last")))
    )
    last_pieces = (
        union_all(pass_results)
        .groupBy("key")
        .agg(flatten(sorted_passes["last"]).alias("last"))
    )
    ids = _make_linear_backtracker(viterbi.model)("word", "last").alias("ids")
    return keyed_words.join(last_pieces, "key").select("word", ids)


def _make_linear_backtracker(model: PieceModel) -> Callable[[str, str], Column]:
    """Build a linear-time backtracking UDF with byte fallback; ``_backtrack`` copies its path each step."""
    piece_lengths = list(map(len, model.texts))
    first_byte_id = model.kinds.index(BYTE)

    def backtrack_word(word: str, last_piece_ids: list[int]) -> list[int]:
        ids, stop = [], len(word)
        while stop:
            piece_id = last_piece_ids[stop - 1]
            byte_ids = (first_byte_id + byte for byte in word[stop - 1].encode()[::-1])
            ids += [piece_id] if piece_id >= 0 else byte_ids
            stop -= piece_lengths[piece_id] if piece_id >= 0 else 1
        return ids[::-1]

    @arrow_udf("array<int>")
    def backtrack_udf(words: pa.Array, last_piece_ids: pa.Array) -> pa.Array:
        paths = [
            backtrack_word(word.as_py(), ids.as_py())
            for word, ids in zip(words, last_piece_ids)
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    return backtrack_udf


def _backtrack(steps: Column) -> Column:
    """Follow backpointers from the last of the ``steps`` and return the piece ids in text order."""

    def follow_backpointer(path: Column, _: Column) -> Column:
        step = steps[path.start]
        extended_path = _named_struct(
            start=step.start, ids=_concat_arrays(array(step.id), path.ids)
        )
        return when(path.start > 0, extended_path).otherwise(path)

    initial_path = _named_struct(start=size(steps) - 1, ids=array().cast("array<int>"))
    return aggregate(steps, initial_path, follow_backpointer, lambda path: path.ids)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays without ``concat``, which is several times slower in interpreted mode."""
    return flatten(array(*arrays))


def _apply_byte_fallback(ids: Column, model: PieceModel) -> Column:
    first_byte_id = model.kinds.index(BYTE)

    def expand_piece(piece_id: Column) -> Column:
        char_hex = F.hex(substring("word", -piece_id, lit(1)))
        hex_bytes = regexp_extract_all(char_hex, lit(".."), 0)
        byte_ids = transform(
            hex_bytes,
            lambda hex_byte: conv(hex_byte, 16, 10).cast("int") + first_byte_id,
        )
        return when(piece_id >= 0, array(piece_id)).otherwise(byte_ids)

    return flatten(transform(ids, expand_piece))


def _get_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build ``piece`` from its characters, or None if it is unreachable."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while len(boundaries) > 2:
        candidates = [
            (ranks[piece[start:stop]] * _RANK + stop * _STOP + stop - start, boundary)
            for start, boundary, stop in zip(boundaries, boundaries[1:], boundaries[2:])
            if piece[start:stop] in ranks
        ]
        if not candidates:
            return None
        merge, boundary = min(candidates)
        merges.append(merge)
        boundaries.remove(boundary)
    return merges
