"""Tests for language identification and toxicity grading on held-out data."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from linguapath.llm.language_id import identify_languages, train_language_model
from linguapath.llm.toxicity import (
    SparseMatrix,
    ToxicityModel,
    drop_toxic,
    fit_cumulative_logit,
    score_toxicity,
    extract_text_features,
    train_toxicity_model,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df

LABELLED_TEXT_SCHEMA = "text string, lang string"
TOXICITY_LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic languages; the first two differ only in letter frequency.
ALPHABETS = {"aa": "aaabbcdef", "bb": "abcddeeff", "cc": "αβγδε"}
# Synthetic word stems that represent insults of increasing severity.
TOXIC_WORDS = {1: "zquib", 2: "xyvort", 3: "wröszt"}


def generate_labelled_texts(seeds, num_words):
    return [
        (generate_text(f"{lang}{seed}", num_words, alphabet), lang)
        for seed in seeds
        for lang, alphabet in ALPHABETS.items()
    ]


@pytest.fixture(scope="module")
def language_model(spark):
    edge_cases = [(None, "aa"), ("123", "digits"), ("abc", None), *[("abc", "aa")] * 50]
    return train_language_model(
        create_df(
            spark,
            generate_labelled_texts(range(900), 60) + edge_cases,
            LABELLED_TEXT_SCHEMA,
        ),
        2100,
    )


def test_scores_are_calibrated_and_rejection_removes_errors(spark, language_model):
    assert language_model.languages == ("aa", "bb", "cc")
    held_out = generate_labelled_texts(range(-100, 0), 60) + generate_labelled_texts(
        range(-700, -100), 1
    )
    result = identify_languages(
        create_df(spark, held_out, LABELLED_TEXT_SCHEMA), language_model
    ).toPandas()
    is_correct = result.lang == result.lang_pred
    assert is_correct[:300].all() and not result.rejected[:300].any()
    assert 0.8 < is_correct[300:].mean() < 0.97
    assert result.score[300:].mean() == pytest.approx(is_correct[300:].mean(), abs=0.04)
    assert (
        is_correct[~result.rejected].mean() > 0.96 > is_correct[result.rejected].mean()
    )


def test_language_id_handles_edge_case_texts(spark, language_model):
    mixed_language_text = (
        generate_text(1, 2000, ALPHABETS["aa"])
        + " "
        + generate_text(1, 40_000, ALPHABETS["cc"])
    )
    rows = [(text, "und") for text in (None, "", " 12 -\n", "́")]
    rows += [("ΑΒΓ ΔΕ", "cc"), ("ΑΒΓ ΔΕ", "cc"), (mixed_language_text, "cc")]
    documents_df = add_conflicting_columns(
        create_df(spark, rows, LABELLED_TEXT_SCHEMA), 7, "score", "answer"
    )
    result = identify_languages(documents_df, language_model).collect()
    assert [(row.lang_pred, row.answer) for row in result] == [
        (lang, 7) for _, lang in rows
    ]
    assert all(row.score == 0 and row.rejected for row in result[:4])


def test_training_covers_all_languages_with_many_classes_and_duplicates(spark):
    alphabets = {
        f"l{n:03}": [chr(0x4E00 + 6 * n + m) for m in range(6)] for n in range(300)
    }
    rows = [
        (generate_text(seed, 8, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for seed in range(4)
    ]
    duplicates_df = spark.range(100_000).select(*map(lit, rows[0]))
    train_df = create_df(spark, rows, LABELLED_TEXT_SCHEMA).union(duplicates_df)
    model = train_language_model(train_df, max_examples=900)
    assert model.languages == tuple(alphabets)
    test_df = create_df(
        spark,
        [(generate_text(9, 8, alphabet), lang) for lang, alphabet in alphabets.items()],
        LABELLED_TEXT_SCHEMA,
    )
    assert identify_languages(test_df, model).where("lang != lang_pred").isEmpty()
    with pytest.raises(ValueError, match="300 languages"):
        train_language_model(train_df, max_examples=299)


def get_feature_buckets(text):
    buckets, padded = [], f" {text} "
    for start in range(len(padded)):
        ngram_hash = 1
        for character in padded[start : start + 4]:
            ngram_hash = (ngram_hash ^ ord(character)) * 0x9E3779B1 % 2**32
            buckets.append(ngram_hash >> 14)
    return buckets


def test_training_uses_every_ngram_of_long_examples(spark):
    rows = [
        (generate_text(1, 20_000), "aa"),
        (generate_text(2, 20_000, "αβγδεζηθικλμ"), "bb"),
    ]
    model = train_language_model(create_df(spark, rows, LABELLED_TEXT_SCHEMA))
    assert all(
        model.embeddings[get_feature_buckets(text)].any(axis=1).all()
        for text, _ in rows
    )


def test_scores_match_reference_and_ties_resolve_to_first_language(
    spark, language_model
):
    model = language_model
    texts = [generate_text(0, num_words, "abcdef") for num_words in (1, 4, 3000)]
    result = identify_languages(
        create_df(spark, zip(texts), "text string"), model
    ).collect()
    for text, language, score, _ in result:
        buckets = get_feature_buckets(text)
        logits = model.embeddings[buckets].astype(float).sum(axis=0) @ model.output
        exp_logits = np.exp(
            logits * model.sharpness / (len(buckets) + model.half_length)
        )
        assert language == model.languages[exp_logits.argmax()]
        assert score == pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4)
    uniform_model = replace(model, output=np.zeros_like(model.output))
    tied_row = identify_languages(
        create_df(spark, [("abc",)], "text string"), uniform_model
    ).first()
    assert tied_row[1:] == ("aa", pytest.approx(1 / 3), True)


@pytest.mark.parametrize("examples, answer", [([], "und"), ([("one", "aa")], "aa")])
def test_language_id_handles_empty_or_single_example_training_set(
    spark, examples, answer
):
    model = train_language_model(create_df(spark, examples, LABELLED_TEXT_SCHEMA))
    assert (
        identify_languages(
            create_df(spark, [("x", None)], LABELLED_TEXT_SCHEMA), model
        ).first()[2]
        == answer
    )
    assert (
        identify_languages(create_df(spark, [], LABELLED_TEXT_SCHEMA), model).collect()
        == []
    )


def graded_text(doc_id):
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 20 + doc_id % 200).split()
    for _ in range(2 if doc_id % 4 else 0):
        insult = rng.choice([str.upper, str.lower])(
            TOXIC_WORDS[doc_id % 4] + generate_text(rng.random(), 1)
        )
        words.insert(rng.randrange(len(words)), f"“{insult}”,")
    return " ".join(words)


def test_classifies_four_toxicity_grades_on_unseen_inflections(spark):
    documents_df = create_df(
        spark, [(n, graded_text(n), "s") for n in range(900)], DOCUMENTS_SCHEMA
    )
    labels = [(n, n % 4) for n in range(600)] + [(3, 0), (4, None), (None, 3), (-1, 3)]
    model = train_toxicity_model(
        documents_df, create_df(spark, labels, TOXICITY_LABELS_SCHEMA), max_examples=500
    )
    assert list(model.grades) == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    result = score_toxicity(documents_df.where("doc_id >= 600"), model).toPandas()
    assert (result.grade == result.doc_id % 4).mean() > 0.98
    assert (result.severity - result.doc_id % 4).abs().mean() < 0.15

    clean_rows = [
        (1, None, None),
        (None, "", "s"),
        (2, generate_text(2, 200_000), "s"),
        *[(3, "a", "s")] * 2,
    ]
    toxic_suffix_row = (4, generate_text(4, 5000) + f" {TOXIC_WORDS[3]}" * 60, "s")
    edge_cases_df = create_df(
        spark, [*clean_rows, toxic_suffix_row], DOCUMENTS_SCHEMA
    ).withColumn("rejected", lit("mine"))
    assert sort_rows(drop_toxic(edge_cases_df, model).collect()) == sort_rows(
        (*row, "mine") for row in clean_rows
    )


def test_detects_toxic_passage_at_any_position_in_long_text(spark):
    texts = [
        *map(graded_text, range(400)),
        *(generate_text(n, 2000) for n in range(400, 440)),
    ]
    documents_df = create_df(
        spark, [(n, text, "s") for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    labels = [(n, int(n < 400 and n % 4 > 0)) for n in range(440)]
    model = train_toxicity_model(
        documents_df, create_df(spark, labels, TOXICITY_LABELS_SCHEMA)
    )
    words = generate_text("clean", 20_000).split()
    offsets = (0, 295, 10_007, 20_000)
    rows = [
        (offset, " ".join([*words[:offset], graded_text(603), *words[offset:]]), "s")
        for offset in offsets
    ]
    long_texts_df = create_df(
        spark, [*rows, (-1, " ".join(words), "s")], DOCUMENTS_SCHEMA
    ).coalesce(1)
    assert [row.doc_id for row in drop_toxic(long_texts_df, model).collect()] == [-1]


def test_severity_matches_brute_force_sliding_window_and_ties_are_rejected(spark):
    rng = random.Random(0)
    weights = {"ab": 0.7, "cd": 1.3, "ef": 0.2}
    hashes = extract_text_features(pa.array(list(weights))).feature
    order = hashes.argsort()
    sorted_weights = np.array(list(weights.values()))[order]
    model = ToxicityModel(
        hashes[order], sorted_weights, np.arange(2), np.zeros(1), passage_margin=0.1
    )

    def compute_logit(words):
        num_passages = max(len(words) / 300, 1)
        return sum(
            w * np.log1p(words.count(word) / num_passages)
            for word, w in weights.items()
        )

    texts = [
        rng.choices([*weights, "x"], [1, 1, 1, 90], k=n)
        for n in (0, 9, 300, 301, 700, 2500)
    ]
    expected_logits = [
        max(
            [
                compute_logit(words),
                *(
                    compute_logit(words[n : n + 300]) - 0.1
                    for n in range(len(words) - 299)
                ),
            ]
        )
        for words in texts
    ]
    documents_df = create_df(
        spark, [(" ".join(words),) for words in texts], "text string"
    ).coalesce(1)
    result = score_toxicity(documents_df, model).collect()
    assert [row.severity for row in result] == pytest.approx(
        1 / (1 + np.exp(-np.array(expected_logits)))
    )
    assert result[0][1:] == (0.5, 1, True)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 3)) < 0.3
    ranks = np.searchsorted(
        [0.5, 1.5, 4], features @ [0, 1, 3] + rng.logistic(size=20_000)
    )
    feature_matrix = SparseMatrix(*np.nonzero(features), np.ones(features.sum()))
    weights, thresholds = fit_cumulative_logit(feature_matrix, ranks, 3, penalty=0.1)
    assert [*weights, *thresholds] == pytest.approx([0, 1, 3, 0.5, 1.5, 4], abs=0.1)


@pytest.mark.parametrize("labels, severity", [([], 0), ([(1, 2)], 2)])
def test_toxicity_model_handles_fewer_than_two_grades(spark, labels, severity):
    documents_df = create_df(spark, [(1, "words", "s")], DOCUMENTS_SCHEMA)
    model = train_toxicity_model(
        documents_df, create_df(spark, labels, TOXICITY_LABELS_SCHEMA)
    )
    assert score_toxicity(documents_df, model).first().severity == severity
    assert score_toxicity(documents_df.limit(0), model).collect() == []
