"""From raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. All
stages except the last preserve their input columns, regardless of column names.

Null or empty text is treated as non-toxic, has no lines, matches no other document, has a word
count of zero and encodes to null or an empty id array. A null source does not count towards a
line's distinct sources and is mixed as a separate source. A null ``doc_id`` sorts last, and
duplicate rows are reduced to one. Text is never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, when

from linguapath.folders import table_path
from linguapath.llm.frames import (
    WORD_PATTERN,
    pack_columns,
    read_corpus_table,
    unpack_columns,
    workspace,
)
from linguapath.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from linguapath.llm.line_dedup import remove_boilerplate
from linguapath.llm.mixing import assign_cyclic_weights, mix_sources
from linguapath.llm.pieces import encode_pieces
from linguapath.llm.queries import SOURCE_WEIGHTS, piece_model
from linguapath.llm.toxicity import drop_toxic, train_toxicity_model
from linguapath.session import build_session
from linguapath.sinks.tables import materialize_table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the labelled documents in ``sf_dir`` and drop those it flags."""
    model = train_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return drop_toxic(docs, model)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources, and drop documents left with no words.

    A document duplicated in full across several sources is left unchanged for the next stage to
    deduplicate. Among near-duplicates that would lose most of their text, the first is kept intact.
    ``n_chars`` is recomputed when the text changes.
    """
    packed_df = pack_columns(docs, *map(col, ("doc_id", "text", "source")))
    cleaned_df = remove_boilerplate(packed_df, spare_copies=True)
    is_unchanged = col("n_removed") == 0
    text = col("text")
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length(text))
    return unpack_columns(
        cleaned_df.filter(is_unchanged | text.rlike(WORD_PATTERN)),
        text=text,
        n_chars=n_chars,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to match cyclic weights of 5, 2, 1, capped at 3 epochs."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ``ids`` and flag whether they decode to the original."""
    encoded_df = encode_pieces(
        docs.select("doc_id", "lang", "source", "text"), piece_model()
    )
    n_pieces = array_size("ids").cast("long").alias("n_pieces")
    return encoded_df.select("doc_id", "lang", "source", "ids", n_pieces, "round_trip")


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir`` and write the ``encoded`` table to ``target``.

    Each stage's output is materialized as Parquet in shared storage, so losing an executor
    recomputes at most part of one stage. The intermediate tables are deleted at the end. The run
    fails fast if the SentencePiece model is missing.
    """
    piece_model()
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, encode) = STAGES
    with workspace(spark) as materialize:
        for _, transform in preprocessing_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return materialize_table(
            encode(spark, docs, sf_dir), table_path(spark, target, "encoded")
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="folder in which to store the table 'encoded'")
    options = parser.parse_args()
    run(build_session(), options.source, options.target)
