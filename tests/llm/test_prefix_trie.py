"""Tests for the prefix trie against a recursive reference implementation. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linguapath.llm.count_min import (
    KEYS_PER_STRIPE,
    MAX_SKETCH_BYTES,
    build_singleton_predicate,
)
from linguapath.llm.ordering import SUM, add_prefix_aggregates, add_row_numbers
from linguapath.llm.prefix_trie import (
    compute_prefix_digests,
    build_prefix_trie,
    flag_unique_prefixes,
)
from linguapath.session import session_settings
from linguapath.sinks.tables import staging
from tests.llm import plain
from tests.llm.corpus import (
    NO_COALESCE_SETTINGS,
    sort_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def build_turn_rows(conversations):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def collect_trie_nodes(trie):
    return sort_rows(trie.nodes.select(*plain.TRIE_COLUMNS).collect())


@pytest.mark.parametrize("sketch_bytes", [MAX_SKETCH_BYTES, 300, 1])
def test_nodes_match_reference_trie_for_any_sketch_size(spark, sketch_bytes):
    rng = random.Random(1)
    messages = [
        (role, text) for role in ("user", "bot") for text in ("", "hi", "héllo")
    ]
    chats = {
        n * 997 - 9000: rng.choices(messages, k=rng.randrange(9)) for n in range(150)
    }
    chats |= {n * 1013 + 10**6: messages[:3] for n in range(75)}
    long_chat = rng.choices(messages, k=400)
    chats |= {1: long_chat, 2: long_chat[:300], 3: long_chat[:350] + [("user", "bye")]}
    turns_df = create_df(spark, build_turn_rows(chats), TURNS_SCHEMA)
    conv_ids_df = create_df(spark, [(conv_id,) for conv_id in chats], "conv_id long")
    with session_settings(spark, NO_COALESCE_SETTINGS):
        trie = build_prefix_trie(turns_df, conv_ids_df, sketch_bytes)
    assert collect_trie_nodes(trie) == sort_rows(plain.build_trie(chats))
    path_counts_df = trie.paths.groupBy("node_id").count()
    assert sort_rows(path_counts_df.collect()) == sort_rows(
        trie.nodes.select("node_id", "n_convs").collect()
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, 5, "bot", long_text),
        (1, None, None, None),
        (2, -3, "", ""),
        (2, 0, "bot", long_text),
        (2, 0, "bot", long_text),
        (3, 1, "user", "a"),
        (3, 1, "bot", "b"),
        (4, 0, "bo", "tb"),
        (None, 0, "user", "nobody's"),
    ]
    chats = {
        1: [("", ""), ("bot", long_text)],
        2: [("", ""), ("bot", long_text), ("bot", long_text)],
        3: [("bot", "b"), ("user", "a")],
        4: [("bo", "tb")],
    }
    turns_df = add_conflicting_columns(
        create_df(spark, rows, TURNS_SCHEMA), "x", "depth", "node_id", "bytes", "slice"
    )
    assert collect_trie_nodes(build_prefix_trie(turns_df)) == sort_rows(
        plain.build_trie(chats)
    )


@pytest.mark.parametrize("chats", [{}, {7: [("user", "hi"), ("bot", "hello")]}])
def test_empty_input_and_single_conversation(spark, chats):
    nodes = collect_trie_nodes(
        build_prefix_trie(create_df(spark, build_turn_rows(chats), TURNS_SCHEMA))
    )
    assert nodes == (sort_rows(plain.build_trie(chats)) if chats else [])


def test_prunes_nearly_all_unique_prefixes_before_grouping(spark):
    system_prompt = ("system", "Be brief.")
    chats = {
        conv_id: [system_prompt, *(("user", f"{conv_id} {n}") for n in range(9))]
        for conv_id in range(300)
    }
    with staging(spark) as stage:
        prefixes_df = stage(
            compute_prefix_digests(
                create_df(spark, build_turn_rows(chats), TURNS_SCHEMA), None, stage
            )
        )
        candidates = (
            flag_unique_prefixes(prefixes_df)
            .where(~col("alone"))
            .select("depth")
            .collect()
        )
    assert sum(depth < 2 for (depth,) in candidates) == 600 and len(candidates) < 610


@pytest.mark.parametrize("keys_per_stripe", [KEYS_PER_STRIPE, 4000])
def test_striped_sketch_never_flags_duplicate_key_as_singleton(spark, keys_per_stripe):
    keys_df = spark.range(0, 150_000, 1, 5).select((col("id") % 100_000).alias("key"))
    is_singleton = build_singleton_predicate(
        keys_df, col("key"), keys_per_stripe=keys_per_stripe
    )
    min_key, count = (
        keys_df.where(is_singleton(col("key"))).agg(F.min("key"), F.count("*")).first()
    )
    assert min_key >= 50_000 and count > 49_900


def test_singleton_keys_do_not_saturate_small_sketch(spark):
    row_id = col("id")
    key = (
        when(row_id < 300_000, 0).when(row_id < 301_000, row_id % 500).otherwise(row_id)
    )
    keys_df = spark.range(0, 901_000, 1, 5).select(key.alias("key"))
    is_singleton = build_singleton_predicate(
        keys_df, col("key"), max_bytes=3000, keys_per_stripe=50_000
    )
    min_key, count = (
        keys_df.where(is_singleton(col("key"))).agg(F.min("key"), F.count("*")).first()
    )
    assert min_key >= 301_000 and count > 599_000


def test_skewed_group_of_identical_rows_is_numbered_across_partitions(spark):
    group_key = when(col("id") % 3 > 0, 0).otherwise(col("id") % 50).alias("group")
    skewed_df = spark.range(0, 3000, 1, 16).select(group_key, lit(2).alias("value"))
    with session_settings(spark, NO_COALESCE_SETTINGS), staging(spark) as stage:
        result = add_prefix_aggregates(
            add_row_numbers(skewed_df, "group", ["value"], stage), "group", value=SUM
        )
        result = result.toPandas()
    assert result.slice.value_counts().max() < 750
    assert (result.value_before == 2 * result.position).all()
    for _, group_rows in result.groupby("group"):
        assert sorted(group_rows.position) == list(range(len(group_rows)))
        assert set(group_rows.group_size) == {len(group_rows)}
