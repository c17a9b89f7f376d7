"""Tests for the corpus queries on the sample tables."""

import zlib

import duckdb
import pandas as pd
import pytest

from linguapath.llm import definitions, queries
from linguapath.sources.reader import get_source_path
from tests.support import assert_rows_equal


def read(source_dir, table_name):
    return pd.read_parquet(get_source_path(source_dir, table_name))


@pytest.mark.parametrize(
    "query, sql",
    [
        (
            queries.boilerplate_free_documents,
            definitions.BOILERPLATE_FREE_DOCUMENTS_SQL,
        ),
        (queries.archived_pages, definitions.ARCHIVED_PAGES_SQL),
        (queries.similar_documents, definitions.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["lines", "archives", "similarity"],
)
def test_query_matches_reference_sql(spark, medium_tables, query, sql):
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.register(table_name, read(medium_tables, table_name))
    result_df = query(spark, medium_tables)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def test_unigram_columns_match_reference_sql(spark, small_tables):
    documents = read(small_tables, "documents")
    connection = duckdb.connect()
    documents["held_out"] = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in documents.doc_id
    ]
    connection.register("folded_documents", documents)
    expected = connection.sql(definitions.UNIGRAM_SCORES_SQL)
    scored_df = queries.document_likelihoods(spark, small_tables).where("score < 0")
    assert_rows_equal(scored_df.select(*expected.columns), expected.fetchall())


def test_language_identification_accuracy_on_held_out_documents(spark, small_tables):
    predictions = (
        queries.document_languages(spark, small_tables).where("held_out").toPandas()
    )
    predictions = predictions.merge(read(small_tables, "documents"))
    assert (
        len(predictions) > 30
        and (predictions.lang == predictions.lang_pred).mean() > 0.95
    )
