"""Tests that the lattice tokenizer matches SentencePiece and its token IDs decode to the input text."""

import os
import random
import struct
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import linguapath
from linguapath.llm.piece_model import load_piece_model
from linguapath.llm.pieces import decode_pieces, encode_pieces
from linguapath.llm.queries import piece_model
from tests.llm.corpus import DOCUMENTS_SCHEMA, sort_rows, generate_text
from tests.support import create_df


def build_edge_case_texts():
    rng = random.Random(1)
    fragments = [
        "th",
        "e",
        "a",
        " ",
        "  ",
        "\n",
        "\r",
        "-",
        "=",
        ".",
        "é",
        "ß",
        "日本",
        "🧐",
        "7",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(60)]
    texts += [f"{' ' * n}x{'a' * n}{'-' * n}{'th' * n}" for n in range(1, 70, 3)]
    texts += [None, "", " ", "<s> <0x41> </s>", "internationalisation", "ab" * 100_000]
    long_word_alphabets = ("ACGT", "the", "-=", "aé🧐日", "  \n")
    texts += [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in long_word_alphabets
        for n in (65, 96, 700)
    ]
    texts += ["-" * 1001, " " * 203]
    return [*texts, generate_text(0, 3000)]


def assert_matches_library(spark, model, texts, **encode_options):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    rows = [(n % 50 or None, text, "s") for n, text in enumerate(texts)]
    rows += rows[:3]
    documents_df = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(("ids", "rare"), lit(1))
    )
    encoded_df = encode_pieces(documents_df, model, **encode_options).filter(
        "round_trip"
    )
    result = encoded_df.select(
        "doc_id", decode_pieces("ids", model), "ids", "rare"
    ).collect()
    expected = [
        (doc_id, text, text if text is None else processor.encode(text), 1)
        for doc_id, text, _ in rows
    ]
    assert sort_rows(result) == sort_rows(expected)


def test_bpe_ids_match_sentencepiece_for_common_rare_and_long_words(spark, as_if_large):
    assert_matches_library(
        spark, piece_model(), build_edge_case_texts(), max_broadcast_words=40
    )


def build_unigram_model(removes_spaces=False):
    """Serialize a unigram model with synthetic pieces and scores, encoding each protobuf field by hand."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(2)
    vocabulary = {
        prefix + word
        for word in generate_text(2, 150, "athe").split()
        for prefix in ("", "▁")
    }
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        encode_piece(text, -rng.uniform(2, 12), 1)
        for text in [*"▁athé", *sorted(vocabulary)]
    ]
    byte_fallback = encode_field(2, b"\x98\x02\x01")
    return b"".join(
        [*pieces, byte_fallback, encode_field(3, bytes([0x20, removes_spaces]))]
    )


def test_unigram_ids_match_sentencepiece(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("linguapath.llm.piece_lattice.BLOCKS_PER_PASS", 4)
    (tmp_path / "model").write_bytes(build_unigram_model())
    texts = [generate_text(seed, 40, "aathheéx") for seed in range(30)]
    texts += [generate_text(seed, 50, "athe").replace(" ", "") for seed in range(10)]
    assert_matches_library(spark, load_piece_model(tmp_path / "model"), texts)


def test_rejects_model_with_lossy_normalization(tmp_path):
    (tmp_path / "model").write_bytes(build_unigram_model(removes_spaces=True))
    with pytest.raises(ValueError, match="removes extra spaces"):
        load_piece_model(tmp_path / "model")


def test_decodes_arbitrary_and_invalid_ids(spark):
    model, rng = piece_model(), random.Random(3)
    processor = SentencePieceProcessor(model_proto=model.serialized)
    id_lists = [
        [1, *rng.choices(range(259, 32_000), k=9), 0, 258, 2] for _ in range(300)
    ] + [[], [1]]
    ids_df = create_df(
        spark,
        [(ids,) for ids in [*id_lists, [None, -1, 10**6], None]],
        "ids array<int>",
    )
    decoded = [text for (text,) in ids_df.select(decode_pieces("ids", model)).collect()]
    assert decoded == [
        *map(processor.decode, id_lists),
        processor.decode([0, 0, 0]),
        None,
    ]


def test_space_marker_encodes_as_space_and_does_not_round_trip(spark):
    documents_df = create_df(
        spark, [(1, "a▁b", "s"), (2, "a b", "s")], DOCUMENTS_SCHEMA
    )
    marker_row, space_row = sorted(encode_pieces(documents_df, piece_model()).collect())
    assert marker_row.ids == space_row.ids and (
        marker_row.round_trip,
        space_row.round_trip,
    ) == (False, True)


def test_encoding_does_not_require_package_on_workers(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(linguapath.__file__).parents[1])!r})
from linguapath.llm.pieces import encode_pieces
from linguapath.llm.queries import piece_model
from linguapath.session import build_session
documents = build_session("local[1]").sql("SELECT 1 doc_id, 'a b ' || repeat('-', 80) text")
assert encode_pieces(documents, piece_model(), max_broadcast_words=1).first().round_trip
"""
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=clean_env, check=True
    )


def test_empty_input(spark):
    assert (
        encode_pieces(create_df(spark, [], DOCUMENTS_SCHEMA), piece_model()).collect()
        == []
    )
