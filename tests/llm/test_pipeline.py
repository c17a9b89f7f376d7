"""Tests for each stage of the corpus pipeline, including edge-case rows and empty input."""

from collections import Counter

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from linguapath.llm.frames import read_corpus_table
from linguapath.llm.queries import piece_model
from linguapath.sources.reader import get_source_path
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import create_df

LONG_TEXT = generate_text("long", 20_000, "abc")
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (-1, "", None, "src0", 0),
    *[(-2, "sent twice", "en", "src0", 10)] * 2,
    (None, "SENT twice", "en", "src0", 10),
    (-3, LONG_TEXT, "en", None, len(LONG_TEXT)),
]


@pytest.fixture(scope="module")
def tables(spark, small_tables, tmp_path_factory):
    """Run the pipeline on sample and edge-case documents; return each stage's input, then the final output."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    stage_inputs = []
    documents_df = read_corpus_table(spark, small_tables, "documents")
    documents_df = documents_df.union(
        create_df(spark, EDGE_CASE_ROWS, documents_df.schema)
    )
    input_df = add_conflicting_columns(
        documents_df, "mine", "row", "row_key", "rejected", "n_removed", "copies"
    )
    input_df.write.parquet(get_source_path(corpus_dir, "documents"))
    read_corpus_table(spark, small_tables, "labels").write.parquet(
        get_source_path(corpus_dir, "labels")
    )

    def capture_input(stage):
        def run_stage(session, documents_df, sf_dir):
            stage_inputs.append(documents_df.toArrow())
            return stage(session, documents_df, sf_dir)

        return run_stage

    with pytest.MonkeyPatch.context() as patch:
        stages = [
            (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        encoded = corpus_pipeline.run(spark, corpus_dir).toArrow()
    return [*stage_inputs, encoded]


def test_every_stage_receives_input_schema(tables):
    for table in tables[:-1]:
        assert table.schema.types == tables[0].schema.types
        assert table.column_names == tables[0].column_names
        assert {
            value for column in table.columns[5:] for value in column.to_pylist()
        } == {"mine"}


def test_filters_out_only_toxic_documents(tables, small_tables):
    labels = pd.read_parquet(get_source_path(small_tables, "labels"))
    filtered = tables[1].to_pandas()
    assert (labels.doc_id.isin(filtered.doc_id) == (labels.toxic == 0)).all()
    assert (~(filtered.doc_id >= 0)).sum() == len(EDGE_CASE_ROWS)


def test_removes_shared_lines_and_updates_n_chars(tables):
    before, after = (table.to_pandas().dropna(subset="text") for table in tables[1:3])
    lines = before.assign(line=before.text.str.split("\n")).explode("line")
    expected_lines = {
        line
        for line, group in lines.groupby("line")
        if not line or group.source.nunique() < 5
    }
    assert set("\n".join(after.text).split("\n")) == expected_lines < set(lines.line)
    assert (after.n_chars == after.text.str.len()).all()


def test_keeps_one_intact_copy_of_text_duplicated_across_sources(spark):
    story = "\n\n".join(generate_text(f"story {n}", 40) for n in range(3))
    rows = [(n, story, f"src{n}") for n in range(12)]
    rows += [(100 + n, f"menu\n{generate_text(n, 30)}", f"src{n}") for n in range(12)]
    rows += [(200, "menu", "src0"), (201, "menu", "src0"), (202, "menu", None)]
    schema = "doc_id long, text string, source string, n_chars long"
    documents_df = create_df(spark, [(*row, len(row[1])) for row in rows], schema)
    cleaned_df = corpus_pipeline.remove_shared_lines(spark, documents_df, "")
    result = corpus_pipeline.remove_near_duplicates(spark, cleaned_df, "").collect()
    expected = [(0, story), *((100 + n, generate_text(n, 30)) for n in range(12))]
    assert sorted((row.doc_id, row.text) for row in result) == expected
    assert all(row.n_chars == len(row.text) for row in result)


def test_keeps_one_intact_copy_of_story_with_per_source_bylines(spark):
    story = "\n".join(generate_text(f"story {n}", 80) for n in range(10))
    rows = [(n, f"By writer {n}\n{story}", f"src{n}") for n in range(8)]
    rows += [
        (100 + n, f"{generate_text(n, 90)}\n{generate_text('licence', 80)}", f"src{n}")
        for n in range(8)
    ]
    schema = "doc_id long, text string, source string, n_chars long"
    documents_df = create_df(spark, [(*row, len(row[1])) for row in rows], schema)
    result = (
        corpus_pipeline.remove_shared_lines(spark, documents_df, "")
        .select("doc_id", "text")
        .collect()
    )
    expected = {n: f"By writer {n}" for n in range(8)} | {
        100 + n: generate_text(n, 90) for n in range(8)
    }
    assert dict(result) == expected | {0: rows[0][1]}


def test_missing_tokenizer_model_fails_before_first_stage(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, tmp_path)


def test_keeps_one_document_per_near_duplicate_group(tables):
    before, after = (table.to_pandas() for table in tables[2:4])
    assert (
        after.text.is_unique and 0.8 * len(before) < len(after) < before.text.nunique()
    )
    edge_cases = after[~(after.doc_id >= 0)]
    assert Counter(edge_cases.text) == Counter([None, "", "sent twice", LONG_TEXT])


def test_mixing_upsamples_and_downsamples_documents(tables):
    before, after = (Counter(table["doc_id"].to_pylist()) for table in tables[3:5])
    assert set(after) < set(before) and 1 < max(after.values()) <= 3


def test_encodes_every_sampled_row(tables):
    processor = SentencePieceProcessor(model_proto=piece_model().serialized)
    mixed, encoded = (table.to_pylist() for table in tables[4:])
    expected = Counter(
        (row["doc_id"], *processor.encode(row["text"] or "")) for row in mixed
    )
    assert Counter((row["doc_id"], *(row["ids"] or ())) for row in encoded) == expected
    assert all(row["round_trip"] for row in encoded)


def test_empty_input(spark, small_tables, tmp_path):
    for table_name in ("documents", "labels"):
        empty_df = read_corpus_table(spark, small_tables, table_name).limit(0)
        empty_df.write.parquet(get_source_path(tmp_path, table_name))
    assert corpus_pipeline.run(spark, tmp_path).collect() == []
