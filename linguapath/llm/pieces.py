"""Encode text to SentencePiece ids and decode ids back to text.

Text is pre-tokenized at byte boundaries that no piece in the model can span, so the resulting
segments ("words") can be encoded independently. Each distinct word is segmented once. The most
frequent words are then broadcast, and only occurrences of rare words are joined to their ids.
Frequent words therefore never become join keys, and no text is shuffled word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from linguapath.functions import ColumnOrName
from linguapath.llm import buffers
from linguapath.llm.frames import (
    get_most_frequent_keys,
    pack_columns,
    row_key,
    unpack_columns,
    configure_arrow_batch_size,
    workspace,
)
from linguapath.llm.piece_lattice import build_piece_table, segment_words
from linguapath.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE_SYMBOL,
    UNKNOWN,
    PieceModel,
)
from linguapath.session import session_settings
from linguapath.sinks.tables import checkpoint_rows

WORDS_PER_TASK = 16_000
DECODE_BATCH_ROWS = 256
# Aggregate lattices in memory; by default Spark falls back to sort-based aggregation after 128 keys.
_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2 * WORDS_PER_TASK)
}
_ID_LIST_TYPE = pa.list_(pa.int32())


def encode_pieces(
    documents: DataFrame, model: PieceModel, max_broadcast_words: int = 1 << 20
) -> DataFrame:
    """Add the token ``ids`` for each ``text``, matching the SentencePiece library's output.

    ``round_trip`` indicates whether the ids decode back to the text. It is true unless the text
    contains U+2581, which SentencePiece treats as a space. Null text yields null ids and empty text
    yields an empty array. Texts and words may be of any length. Each input row is returned exactly
    once, even if ``doc_id`` is null or duplicated, and empty input yields empty output. Existing
    ``ids`` and ``round_trip`` columns are overwritten.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    splitter = WordSplitter(model)
    texts = documents.select(row_key(), "text")
    with workspace(spark) as stage, session_settings(spark, _AGGREGATION_CONF):
        pieces = stage(build_piece_table(spark, model))
        word_counts = stage(_count_words(texts, splitter))
        words = word_counts.select("word").repartition(
            1 + word_counts.count() // WORDS_PER_TASK, "word"
        )
        vocabulary = stage(segment_words(words, pieces, model, stage))

        frequent_words = get_most_frequent_keys(word_counts, max_broadcast_words)
        frequent_vocab = stage(
            vocabulary.join(frequent_words, "word", "left_semi")
        ).toArrow()
        vocab_arrays = {
            name: frequent_vocab[name].combine_chunks() for name in ("word", "ids")
        }
        broadcast_vocab = spark.sparkContext.broadcast(vocab_arrays)
        rare_ids = (
            _extract_rare_words(texts, splitter, broadcast_vocab)
            .select("row_key", posexplode("words").alias("place", "word"))
            .distinct()
            .join(vocabulary, "word")
            .groupBy("row_key")
            .agg(sort_array(collect_list(struct("place", "ids")))["ids"].alias("rare"))
        )
        rare_ids = checkpoint_rows(stage(rare_ids))

    decoder = PieceDecoder(model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_index = WordIndex(broadcast_vocab)
        for batch in batches:
            for chunk in buffers.slices(
                batch, batch["deflated"].field("size").to_numpy()
            ):
                text = buffers.decompress_texts(chunk["deflated"])
                ids = _assemble_piece_ids(text, chunk["rare"], splitter, word_index)
                round_trip = pc.equal(decoder.decode(ids), text).fill_null(True)
                yield pa.record_batch(
                    [chunk["row"], text, ids, round_trip], schema.names
                )

    # Compressing text first makes the shuffle a third smaller than with Spark's codec alone.
    compressed_text = arrow_udf(buffers.deflate, "size long, data binary")(
        "text"
    ).alias("deflated")
    joined = (
        pack_columns(documents, row_key(), compressed_text).withColumn(
            "row", col("row").withField("text", lit(""))
        )
        # A broadcast join would run both Python steps in one task, doubling the workers per executor.
        .join(rare_ids.hint("merge"), "row_key", "left")
    )
    added_fields = StructType.fromDDL("text string, ids array<int>, round_trip boolean")
    schema = StructType([joined.schema["row"], *added_fields])
    encoded = joined.select("row", "deflated", "rare").mapInArrow(
        encode_batches, schema
    )
    return unpack_columns(encoded, **{name: col(name) for name in added_fields.names})


def decode_pieces(ids: ColumnOrName, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. A null array yields null.

    Control pieces are dropped. Null or out-of-range ids decode as the unknown piece, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = PieceDecoder(model)

    @arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        byte_sizes = 4 * pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = buffers.slices(pa.record_batch({"ids": id_lists}), byte_sizes)
        return pa.concat_arrays([decoder.decode(chunk["ids"]) for chunk in chunks])

    return decoded(ids)


class PieceDecoder:
    """Concatenates piece bytes and strips the dummy prefix space added during encoding."""

    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces(), pa.large_binary())
        self.unknown = model.kinds.index(UNKNOWN)
        kinds = np.array(model.kinds)
        has_leading_space = np.char.startswith(model.texts, " ")
        self.visible = kinds != CONTROL
        self.prefixed = has_leading_space & (kinds == NORMAL) & model.dummy_prefix

    def decode(self, id_lists: pa.Array) -> pa.StringArray:
        """Decode each list of ids to a string."""
        ids = pc.list_flatten(id_lists).fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown)
        is_visible = self.visible.take(ids)
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        bounds = buffers.sizes_to_offsets(is_visible)[buffers.sizes_to_offsets(sizes)]
        ids = ids[is_visible]
        data, offsets = buffers.get_bytes_and_offsets(self.surfaces.take(ids))
        starts = (
            offsets[bounds[:-1]]
            + self.prefixed[np.append(ids, self.unknown)[bounds[:-1]]]
        )
        texts = [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(starts, offsets[bounds[1:]])
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))


class WordSplitter:
    """Splits text between any two bytes that are never adjacent in one of the model's pieces."""

    def __init__(self, model: PieceModel):
        self.prefix = " " if model.dummy_prefix else ""
        # 0xFF never occurs in valid UTF-8, so it is a safe delimiter between pieces.
        data = np.frombuffer(b"\xff".join(map(str.encode, model.ordinary())), np.uint8)
        self.splits = np.ones((256, 256), bool)
        self.splits[data[:-1], data[1:]] = False
        self.splits[:, 0x80:0xC0] = False

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words of all ``texts`` in order, and the word count of each text."""
        prefixed = pc.binary_join_element_wise(self.prefix, texts.cast(pa.string()), "")
        normalised = pc.replace_substring(prefixed, SPACE_SYMBOL, " ")
        data, offsets = buffers.get_bytes_and_offsets(
            pc.if_else(pc.equal(texts, ""), "", normalised)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.splits.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, data))
        )
        return words.dictionary_encode(), np.diff(word_offsets.searchsorted(offsets))


class WordIndex:
    """Looks up words in a broadcast vocabulary by hash, comparing strings to rule out collisions.

    Only plain arrays are broadcast, because this package may not be installed on the workers. The
    hash table is cached in the broadcast value, so each worker builds it only once.
    """

    def __init__(self, broadcast_vocab: Broadcast):
        vocab = broadcast_vocab.value
        self.words = vocab["word"]
        self.ids = vocab["ids"].cast(_ID_LIST_TYPE)
        if "table" not in vocab:
            hashes = self._hashes(self.words)
            is_first = ~hashes.duplicated()
            vocab["table"] = hashes[is_first], np.append(np.flatnonzero(is_first), -1)
        self._table = vocab["table"]

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's position in the vocabulary, or -1 if it is not found."""
        hashes, positions = self._table
        candidates = positions[hashes.get_indexer(self._hashes(words))]
        is_match = pc.equal(
            self.words.take(pa.array(candidates, mask=candidates < 0)), words
        ).fill_null(False)
        return np.where(is_match, candidates, -1)

    @staticmethod
    def _hashes(words: pa.Array) -> pd.Index:
        data, offsets = buffers.get_bytes_and_offsets(words)
        return pd.Index(buffers.hash_spans(data, offsets[:-1], np.diff(offsets)))


def _count_words(texts: DataFrame, splitter: WordSplitter) -> DataFrame:
    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches, 4 * buffers.CHUNK_BYTES):
            words, _ = splitter.split(chunk["text"])
            counts = {
                "word": words.dictionary,
                "n_facts": np.bincount(words.indices.to_numpy()),
            }
            yield pa.record_batch(counts)

    partial_counts = texts.select("text").mapInArrow(
        count_per_chunk, "word string, n_facts long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n_facts").alias("n_facts"))


def _extract_rare_words(
    texts: DataFrame, splitter: WordSplitter, broadcast_vocab: Broadcast
) -> DataFrame:
    """Return each text's ``words`` that are not in ``broadcast_vocab``, preserving their order."""

    def filter_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_index = WordIndex(broadcast_vocab)
        for chunk in buffers.iter_chunks(batches):
            words, words_per_text = splitter.split(chunk["text"])
            is_rare = (word_index.find(words.dictionary) < 0)[words.indices.to_numpy()]
            rare_words = buffers.to_list_array(
                words.filter(is_rare).dictionary_decode(),
                buffers.segment_sums(is_rare.astype(np.int64), words_per_text),
            )
            yield chunk.select(["row_key"]).append_column("words", rare_words)

    return texts.mapInArrow(filter_rare_words, "row_key string, words array<string>")


def _assemble_piece_ids(
    texts: pa.Array, rare_ids: pa.Array, splitter: WordSplitter, word_index: WordIndex
) -> pa.ListArray:
    """Concatenate the piece ids of each text's frequent and rare words, in word order."""
    words, words_per_text = splitter.split(texts)
    vocab_positions = word_index.find(words.dictionary)
    is_frequent = vocab_positions >= 0
    id_arrays = [
        word_index.ids.take(vocab_positions[is_frequent]),
        pc.list_flatten(rare_ids).cast(_ID_LIST_TYPE),
    ]

    take_indices = np.full(len(vocab_positions), -1)
    take_indices[is_frequent] = np.arange(len(id_arrays[0]))
    take_indices = take_indices[words.indices.to_numpy()]
    take_indices[take_indices < 0] = len(id_arrays[0]) + np.arange(len(id_arrays[1]))

    ids = pa.concat_arrays(id_arrays).take(take_indices)
    text_offsets = ids.offsets.take(buffers.sizes_to_offsets(words_per_text))
    return pa.ListArray.from_arrays(text_offsets, ids.values, mask=texts.is_null())
