"""Tests that unigram scores are exact and context mixing is normalized and favors in-distribution text."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from linguapath.llm import context_counts
from linguapath.llm.context_counts import (
    CONTEXT_ORDERS,
    KeyCounts,
    compute_context_keys,
    count_contexts,
    build_count_messages,
    opened,
)
from linguapath.llm.context_mixing import (
    CountTable,
    compute_byte_costs,
    score_texts,
    train_context_mixer,
)
from linguapath.llm.frames import row_key
from linguapath.llm.unigram import score_unigrams
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    add_conflicting_columns,
    tokenize_words,
)
from tests.support import create_df

PHRASES = [generate_text(seed, 4) for seed in range(60)]


def phrases(seed, count=20):
    return " ".join(random.Random(seed).choices(PHRASES, k=count))


def create_documents_df(spark, texts):
    return create_df(
        spark,
        [(doc_id, text, "s") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


@pytest.fixture(scope="module")
def mixer(spark):
    texts = [*map(phrases, range(1200)), None, ""]
    return train_context_mixer(
        create_documents_df(spark, texts), table_bits=14, tuning_one_in=4
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_context_mixer(create_documents_df(spark, []), table_bits=14)


@pytest.mark.parametrize("training_rows", [0, 30])
def test_unigram_scores_when_vocabulary_exceeds_broadcast_limit(
    spark, as_if_large, training_rows
):
    rows = [(1, "A a\tÉ é", "s")] * 2 + [
        (None, None, None),
        (1, "", "s"),
        (2, "x" * 99_999, "s"),
    ]
    rows += [(n, generate_text(n, 300, "abC"), "s") for n in range(3, 40)]
    documents_df, training_df = (
        create_df(spark, subset, DOCUMENTS_SCHEMA)
        for subset in (rows, rows[:training_rows])
    )
    scores_df = score_unigrams(documents_df, training_df, max_broadcast_words=20)
    result = documents_df.select("text", row_key()).join(scores_df, "row_key").collect()

    word_counts = Counter(
        word
        for _, text, _ in rows[:training_rows]
        for word in [*tokenize_words(text), " "]
    )
    denominator = word_counts.total() + 0.5 * (len(word_counts) + 1)
    assert len(result) == len(rows)
    for _, text, *metrics in result:
        counts = [word_counts[word] for word in [*tokenize_words(text), " "]]
        score = sum(math.log10((count + 0.5) / denominator) for count in counts)
        assert metrics == [
            len(counts),
            sum(map(bool, counts)),
            word_counts.total(),
            pytest.approx(score),
        ]


def collect_tallies(model):
    return [
        KeyCounts(*opened(row))
        for row in model.counts.orderBy("shard").toArrow().to_pylist()
    ]


def test_unrelated_training_text_does_not_affect_scores(spark, untrained):
    known_texts = [generate_text(seed, 50, "abcdefgh") for seed in range(20)]
    unrelated_texts = [generate_text(seed, 2000, "qrstuvwxyz") for seed in range(40)]
    bits_per_byte = []
    for texts in (known_texts, known_texts + unrelated_texts):
        model = train_context_mixer(create_documents_df(spark, texts), table_bits=14)
        model = replace(model, weights=untrained.weights, costs=untrained.costs)
        # Score a single long word, because a space is the only context the two text sets share.
        probe_df = create_documents_df(spark, ["".join(known_texts).replace(" ", "")])
        bits_per_byte.append(score_texts(probe_df, model).first().bits_per_byte)
    assert bits_per_byte[1] == pytest.approx(bits_per_byte[0], abs=0.005)


def test_scores_are_independent_of_broadcast_size_and_partitioning(spark):
    training_df = create_documents_df(
        spark, [generate_text(seed, 100) for seed in range(60)]
    )
    documents_df = create_documents_df(
        spark, [generate_text(seed, 100) for seed in range(50, 70)]
    )
    with_duplicates_df = documents_df.union(documents_df.filter("doc_id < 3"))
    small_model = train_context_mixer(training_df.repartition(7), 8, tuning_one_in=4)
    large_model = train_context_mixer(training_df.coalesce(1), 20, tuning_one_in=4)
    expected = {
        row.doc_id: row.score
        for row in score_texts(documents_df, large_model).collect()
    }
    result = score_texts(with_duplicates_df, small_model).collect()
    assert len(result) == 23 and all(
        row.score == expected[row.doc_id] for row in result
    )


def test_training_and_scoring_use_same_context_keys():
    rng, totals = np.random.default_rng(0), Counter()
    data, history = (rng.choice(np.uint8([0, 97, 255]), size) for size in (900, 7200))
    window = [data, history.view(np.uint64), rng.integers(0, 12, 900)]
    for key_counts in count_contexts([window]):
        totals.update(dict(zip(*key_counts)))
    assert totals == Counter(compute_context_keys(*window).ravel())


def test_counts_are_preserved_across_buffer_flushes(monkeypatch):
    monkeypatch.setattr(context_counts, "BUFFERED_KEYS", 100)
    keys = np.random.default_rng(0).integers(0, 500, (40, 70)) << 50
    totals = Counter()
    batches = list(
        build_count_messages(
            (KeyCounts(*np.unique(chunk, return_counts=True)) for chunk in keys), 50
        )
    )
    for message in (message for batch in batches for message in batch.to_pylist()):
        totals.update(dict(zip(*opened(message))))
    assert len(batches) > 1 and totals == Counter(keys.ravel())


def test_next_byte_probabilities_sum_to_one(mixer):
    table = CountTable(*collect_tallies(mixer))
    for context in (phrases(-1)[:8], phrases(-2)[3:11], "unheard!"):
        history = np.full(256, int.from_bytes(context.encode(), "little"), np.uint64)
        word_offsets = np.full(256, len(context.rpartition(" ")[2]))
        keys = compute_context_keys(
            np.arange(256, dtype=np.uint8), history, word_offsets
        )
        costs = compute_byte_costs(mixer.weights, mixer.costs, *table.look_up(keys))
        assert (0.5**costs).sum() == pytest.approx(1, abs=1e-4)


def get_bit_contexts(text):
    """Yield each bit's index in its byte, the byte's bits up to and including it, and each predictor's context."""
    data = (
        bytes(8) + "".join(f"{word} " for word in tokenize_words(text)).encode() + b"\n"
    )
    for pos in range(8, len(data)):
        word_start = max(data.rfind(b" ", 0, pos), 7, pos - 8)
        contexts = [data[pos - order : pos] for order in CONTEXT_ORDERS] + [
            data[word_start:pos]
        ]
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield bit_index, bits[: bit_index + 1], list(enumerate(contexts))


def test_score_matches_bit_by_bit_reference(spark, mixer):
    counts = Counter()
    for text in [*map(phrases, range(1200)), None, ""]:
        counts.update(
            (ctx, bits)
            for _, bits, contexts in get_bit_contexts(text)
            for ctx in contexts
        )

    text, cost = f"{phrases(-3, 4)} Unheard-of é", 0.0
    for bit_index, bits, contexts in get_bit_contexts(text):
        flipped_bits, nibble = bits[:-1] + "10"[int(bits[-1])], bit_index // 4
        odds = [
            (counts[ctx, bits] + 0.2) / (counts[ctx, flipped_bits] + 0.2)
            for ctx in contexts
        ]
        inputs = np.rint(12 * np.log(odds)).clip(-127, 127) / 12
        context_totals = [
            sum(counts[ctx, bits[: 4 * nibble] + bit] for bit in "01")
            for ctx in contexts[-2:]
        ]
        longest_bucket, word_bucket = (
            min(math.ceil(math.log1p(total) / 2), 5) for total in context_totals
        )
        logit = (
            mixer.weights[
                :, (longest_bucket * 6 + word_bucket) * 2 + nibble, bit_index % 4
            ]
            @ inputs
        )
        cost += mixer.costs.reshape(8, -1)[
            bit_index, int(np.clip(8 * logit + 96.5, 0, 192))
        ]
    score = score_texts(create_documents_df(spark, [text]), mixer).first().score
    assert score == pytest.approx(-cost * math.log10(2), rel=1e-3)


def test_held_out_text_is_more_likely_than_shuffled_or_random_text(
    spark, mixer, untrained
):
    held_out = phrases(-1, 200)
    shuffled = " ".join(random.Random(0).sample(held_out.split(), 800))
    documents_df = create_documents_df(
        spark, [held_out, shuffled, generate_text(-1, 800)]
    )
    bits_per_byte = [
        row.bits_per_byte for row in score_texts(documents_df, mixer).collect()
    ]
    assert (
        bits_per_byte[0] < 0.5
        and 2 * bits_per_byte[0] < bits_per_byte[1] < bits_per_byte[2] / 2
    )

    uniform_mixer = replace(mixer, weights=untrained.weights, costs=untrained.costs)
    assert (
        bits_per_byte[0]
        < 0.8 * score_texts(documents_df, uniform_mixer).first().bits_per_byte
    )


def test_score_depends_only_on_normalized_document_text(spark, mixer):
    texts = [None, "", " \n", "Ab  c", "x" * 2_000_000, "ab\tC\n", "Ab  c"]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, texts), "x", "score", "coded"
    )
    result = score_texts(documents_df.coalesce(1), mixer).collect()
    assert [row.n_bytes for row in result] == [1, 1, 1, 6, 2_000_002, 6, 6]
    assert len({row.score for row in result}) == 3
    assert all(-math.inf < row.score < 0 and row.coded == "x" for row in result)


def test_untrained_model_scores_eight_bits_per_byte(spark, untrained):
    assert (
        score_texts(create_documents_df(spark, ["any text"]), untrained)
        .first()
        .bits_per_byte
        == 8
    )
    assert score_texts(create_documents_df(spark, []), untrained).collect() == []
