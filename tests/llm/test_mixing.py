"""Tests that source targets are proportional to weights up to the cap and that sampling approximates them."""

from collections import Counter

import numpy as np
import pytest

from linguapath.llm.mixing import (
    assign_cyclic_weights,
    allocate_capped_targets,
    mix_sources,
    plan_mixture,
)
from linguapath.session import session_settings
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_text,
    uses_python_workers,
    add_conflicting_columns,
    tokenize_words,
)
from tests.support import create_df

WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.parametrize(
    "share, targets",
    [(0.01, [5, 4, 1, 0, 0]), (1, [30, 450, 520, 0, 0]), (9, [30, 450, 2400, 0, 0])],
    ids=["no cap", "one excess overflows the next source", "all capped"],
)
def test_excess_is_redistributed_until_no_source_exceeds_cap(spark, share, targets):
    rows = [(10, 5.0), (150, 4.0), (800, 1.0), (0, 2.0), (40, 0.0)]
    allocated_df = allocate_capped_targets(
        create_df(spark, rows, "source_size long, weight double"), share, 3
    )
    assert [row.target for row in allocated_df.collect()] == pytest.approx(targets)


def test_targets_match_iterative_water_filling(spark):
    rng = np.random.default_rng(0)
    sizes = (rng.pareto(0.8, 40) * 100).astype(int)
    weights = rng.choice([0.5, 1, 2, 5], 40)
    allocated = np.zeros(40)
    step = sizes.sum() / 20_000
    while allocated.sum() < sizes.sum():
        active_weights = weights * (allocated < 3 * sizes)
        allocated = np.minimum(
            allocated + step * active_weights / active_weights.sum(), 3 * sizes
        )
    sources_df = create_df(
        spark, zip(sizes, weights), "source_size long, weight double"
    )
    targets = [
        row.target for row in allocate_capped_targets(sources_df, 1, 3).collect()
    ]
    assert (
        targets == pytest.approx(allocated, abs=step)
        and 5 < (allocated == 3 * sizes).sum() < 40
    )


def test_weights_are_assigned_round_robin_in_code_point_order_across_partitions(spark):
    sources = [
        "",
        "B",
        "a",
        *(f"s{n:02}" for n in range(30)),
        "é",
        "￮",
        "\U0001f600",
        None,
    ]
    documents_df = create_df(
        spark, [(1, None, source) for source in sources[::-1] * 2], DOCUMENTS_SCHEMA
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = dict(assign_cyclic_weights(documents_df, (5, 2, 1)).collect())
    assert weights == {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}


def test_mixture_approximates_targets_and_is_independent_of_partitioning(
    spark, as_if_large
):
    sources = ["hot"] * 6 + ["mid"] * 2 + [None, "unlisted"]
    rows = [(n, generate_text(n, 1 + n % 23), sources[n % 10]) for n in range(3000)]
    rows += [(-1, "a\tb\x0b c d", "tiny")] * 2 + [(None, "x " * 900, "tiny")]
    rows += [(-2, None, "silent"), (-3, "", "silent")]
    documents_df = add_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "x", "size", "draw"
    )
    weights = [("hot", 1.0), ("mid", 2.0), (None, 1.0), ("tiny", 9.0), ("silent", 1.0)]
    weights = create_df(spark, weights, WEIGHTS_SCHEMA)

    plan = plan_mixture(documents_df, weights).collect()
    assert len(plan) == len(rows)
    assert all(
        row.size == len(tokenize_words(row.text)) and row.draw == "x" for row in plan
    )
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan))
    assert (targets["tiny"], targets["silent"], targets["unlisted"]) == (3 * 906, 0, 0)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= 23 / 2
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )

    mixed_df = mix_sources(documents_df.repartition(5), weights)
    assert mixed_df.columns == documents_df.columns and not uses_python_workers(
        mixed_df
    )
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_empty_input(spark):
    empty_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    assert mix_sources(empty_df, assign_cyclic_weights(empty_df, [1])).collect() == []
