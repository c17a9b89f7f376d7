"""Queries that run each corpus operator with production settings on a full table in a source folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32

from linguapath.folders import scratch_folder
from linguapath.llm.context_mixing import score_texts, train_context_mixer
from linguapath.llm.embedding_dedup import link_near_duplicates
from linguapath.llm.frames import read_corpus_table, row_key
from linguapath.llm.jaccard_join import SimilarityConfig, add_jaccard_components
from linguapath.llm.language_id import identify_languages, train_language_model
from linguapath.llm.line_dedup import remove_boilerplate
from linguapath.llm.mixing import assign_cyclic_weights, plan_mixture
from linguapath.llm.neighbours import fit_index, find_nearest_neighbours
from linguapath.llm.piece_model import PieceModel, load_piece_model
from linguapath.llm.pieces import encode_pieces
from linguapath.llm.toxicity import score_toxicity, train_toxicity_model
from linguapath.llm.unigram import SCORE_COLUMNS, score_unigrams
from linguapath.llm.warc import read_archives, resolve_revisits, write_archives
from linguapath.sinks.tables import checkpoint_rows

SOURCE_WEIGHTS = (5, 2, 1)
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def boilerplate_free_documents(spark: SparkSession, source: str) -> DataFrame:
    """Remove boilerplate lines, those found in five or more sources, from every document."""
    cleaned = remove_boilerplate(read_corpus_table(spark, source, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled per document with cyclic source weights 5, 2, 1 and up to 3 epochs."""
    documents = read_corpus_table(spark, source, "documents")
    mixture = plan_mixture(documents, assign_cyclic_weights(documents, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixture.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the documents."""
    documents = read_corpus_table(spark, source, "documents").select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "text", "lang"
    )
    model = train_language_model(documents.filter(~col("held_out")))
    predictions = identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to WARC archives in a scratch folder, then read the records back."""
    with scratch_folder(spark) as folder:
        write_archives(read_corpus_table(spark, source, "pages"), folder)
        records = read_archives(spark, folder, payloads=False)
        records = checkpoint_rows(records.drop("archive", "url", "captured_at"))
    return resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score every document's toxicity with a model trained on the ``toxic`` column of ``labels``."""
    documents = read_corpus_table(spark, source, "documents")
    model = train_toxicity_model(documents, read_corpus_table(spark, source, "labels"))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", "severity", "grade", col("rejected").alias("toxic"))


def document_pieces(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document to SentencePiece ids and flag whether they round-trip to its text."""
    model = piece_model(model_path)
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    n_pieces = array_size("ids").cast("long").alias("n_pieces")
    return encode_pieces(documents, model).select(
        "doc_id", "ids", n_pieces, "round_trip"
    )


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with context-mixing and unigram models trained on 80% of the documents."""
    documents = read_corpus_table(spark, source, "documents").select(
        "doc_id", _in_fold(1, of=5).alias("held_out"), "text", row_key()
    )
    training = documents.filter(~col("held_out"))
    baseline = score_unigrams(documents, training)
    scored = score_texts(documents, train_context_mixer(training)).join(
        baseline, "row_key"
    )
    return scored.select(
        "doc_id", "held_out", *SCORE_COLUMNS, "score", "n_bytes", "bits_per_byte"
    )


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents by Jaccard similarity of their 3-word shingles, with a threshold of 0.9."""
    documents = read_corpus_table(spark, source, "documents")
    clustered = add_jaccard_components(
        documents, SimilarityConfig(width=3, threshold=0.9)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "component_size")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    queries = embeddings.filter(col("vec_id") % 50 == 0)
    return find_nearest_neighbours(embeddings, queries, fit_index(embeddings, k=5), k=5)


def near_duplicate_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.93 and keep the first per component."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    linked = link_near_duplicates(embeddings, threshold=0.93, within="label")
    return linked.select("vec_id", "n_links", "component_id", "kept")


def piece_model(path: str | None = None) -> PieceModel:
    """Load the model at ``path``, defaulting to ``SENTENCEPIECE_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    if not (path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"name a model, or set TOKENIZER_DIR to the folder of {SENTENCEPIECE_MODEL_FILE}"
        )
    return load_piece_model(
        path or Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)
    )


def _in_fold(fold_index: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, is ``fold_index``; false if null."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold_index)
