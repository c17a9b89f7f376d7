"""Test the graph operators against pure Python reference implementations."""

import random

from linguapath.operators.graphs import resolve_chain_roots, connected_components
from linguapath.sinks.tables import staging
from tests.support import assert_rows_equal, create_df


def generate_random_graphs(num_graphs):
    """Yield the edges of small disjoint graphs, including self-loops and duplicate edges."""
    rng = random.Random(5)
    for graph_id in range(1, num_graphs + 1):
        nodes = range(1000 * graph_id, 1000 * graph_id + 25)
        for _ in range(rng.randrange(30)):
            yield rng.choice(nodes), rng.choice(nodes)


def find_components_by_merging(edges):
    components = []
    for endpoints in ({src, dst} for src, dst in edges if src != dst):
        overlapping = [component for component in components if component & endpoints]
        components = [
            component for component in components if not component & endpoints
        ] + [endpoints.union(*overlapping)]
    return sorted(map(sorted, components))


def find_components_with_spark(spark, edges):
    components = {}
    with staging(spark) as stage:
        labels_df = connected_components(
            create_df(spark, edges, "one long, other long"), stage
        )
        for node, label in labels_df.collect():
            components.setdefault(label, []).append(node)
    return sorted(map(sorted, components.values()))


def test_connected_components_on_long_chain_and_random_graphs(spark):
    edges = [*((node, node + 1) for node in range(300)), *generate_random_graphs(50)]
    assert find_components_with_spark(spark, edges) == find_components_by_merging(edges)


def test_connected_components_with_hub_too_large_to_broadcast(spark, as_if_large):
    edges = [(0, node) for node in range(200)] + [(199, 500), (500, 501), (700, 701)]
    assert find_components_with_spark(spark, edges) == find_components_by_merging(edges)


def test_resolve_chain_roots_finds_terminal_nodes_and_excludes_cycles(spark):
    cycles = {100: 100, 101: 102, 102: 101, 103: 101}
    for parents in (
        {node: node + 1 for node in range(17)},
        {**cycles, **dict(generate_random_graphs(20))},
    ):
        expected = []
        for node in parents:
            root = node
            for _ in parents:
                root = parents.get(root, root)
            if root not in parents:
                expected.append((node, root))
        with staging(spark) as stage:
            edges_df = create_df(spark, list(parents.items()), "node long, target long")
            assert_rows_equal(resolve_chain_roots(edges_df, stage), expected)
