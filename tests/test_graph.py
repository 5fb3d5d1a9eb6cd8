import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from tableferry.functions import graph
from tableferry.runtime import create_local_dataframe
from tests.support import to_multiset


def generate_cyclic_graph(seed: int) -> dict[int, list[int]]:
    """Generate a random DAG, then add a few edges that can introduce cycles."""
    rng = random.Random(seed)
    adjacency = {
        node: set(rng.sample(range(node), min(node, rng.randrange(4))))
        for node in range(80)
    }
    for _ in range(3):
        adjacency[rng.randrange(40, 80)].add(rng.randrange(60, 80))
    return {node: sorted(neighbors) for node, neighbors in adjacency.items()}


GRAPHS = {
    "empty": {},
    "chain": {
        (index * 37) % 100: [(index - 1) * 37 % 100][:index] for index in range(100)
    },
    "ladder": {node: list(range(max(node - 2, 0), node)) for node in range(90)},
    "loops": {
        0: [0],
        1: [2],
        2: [3],
        3: [1],
        4: [3, 5],
        5: [],
        6: [7, 8],
        7: [6, 8],
        8: [6, 7],
    },
    "hub": {0: [1, 2], 1: [], 2: [1], **{node: [0] for node in range(3, 200)}},
    "wide": {node: list(range(node // 20 * 20))[-20:] for node in range(80)},
    "tangle": generate_cyclic_graph(3),
}


def make_edges_df(spark, adjacency: dict[int, list[int]]):
    edges = (
        {"a": node, "b": neighbor} for node in adjacency for neighbor in adjacency[node]
    )
    return create_local_dataframe(spark, edges, "a int, b int")


def find_reachable_nodes(adjacency: dict[int, list[int]], start: int) -> set[int]:
    visited, stack = set(), list(adjacency[start])
    while stack:
        if (node := stack.pop()) not in visited:
            visited.add(node)
            stack += adjacency[node]
    return visited


@pytest.mark.parametrize("shape", GRAPHS)
def test_topological_levels_match_recursive_traversal(spark, shape):
    adjacency = GRAPHS[shape]
    cycle_nodes = {
        node for node in adjacency if node in find_reachable_nodes(adjacency, node)
    }

    @cache
    def compute_level(node):
        return max(
            [node % 3, *(compute_level(neighbor) + 1 for neighbor in adjacency[node])]
        )

    nodes_df = create_local_dataframe(
        spark,
        (
            {"node": node, "level": node % 3, "inputs": neighbors}
            for node, neighbors in adjacency.items()
        ),
        "node int, level int, inputs array<int>",
    )
    expected = [
        (
            n,
            (
                None
                if find_reachable_nodes(adjacency, n) & cycle_nodes
                else compute_level(n)
            ),
        )
        for n in adjacency
    ]
    assert to_multiset(graph.compute_topological_levels(nodes_df)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("shape", GRAPHS)
def test_reachable_leaves_match_depth_first_search(spark, shape):
    adjacency = GRAPHS[shape]

    def get_leaves(node):
        return [1000 + node // 4] if node % 2 else []

    leaf_edges_df = make_edges_df(spark, {node: get_leaves(node) for node in adjacency})
    reachable_df = graph.find_reachable_leaves(
        make_edges_df(spark, adjacency), leaf_edges_df
    )
    expected = {
        (n, leaf)
        for n in adjacency
        for m in {n} | find_reachable_nodes(adjacency, n)
        for leaf in get_leaves(m)
    }
    assert to_multiset(reachable_df) == to_multiset(expected)


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_depth_first_search(spark, shape):
    adjacency = GRAPHS[shape]
    undirected = {
        n: adjacency[n] + [m for m in adjacency if n in adjacency[m]] for n in adjacency
    }
    component_ids = {
        node: min({node} | find_reachable_nodes(undirected, node)) for node in adjacency
    }
    expected = [
        (node, component)
        for node, component in component_ids.items()
        if node != component
    ]
    assert to_multiset(
        graph.connected_components(make_edges_df(spark, adjacency))
    ) == to_multiset(expected)


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    store_calls = []
    original_store = graph.store
    monkeypatch.setattr(
        graph,
        "store",
        lambda *args, **kwargs: store_calls.append(1)
        or original_store(*args, **kwargs),
    )
    chain_df = spark.range(2000).selectExpr(
        "id AS node", "1 AS level", "if(id = 0, array(), array(id - 1)) AS inputs"
    )

    assert (
        graph.compute_topological_levels(chain_df).filter("level = node + 1").count()
        == 2000
    )
    assert len(store_calls) <= 13


def test_leaf_aggregates_match_depth_first_search(spark):
    adjacency = {
        1000 * index + node: [1000 * index + neighbor for neighbor in neighbors]
        for index, subgraph in enumerate(GRAPHS.values())
        for node, neighbors in subgraph.items()
    }
    adjacency |= {-1: [-2], -2: [-3], -3: [-1]}
    leaves = {node: [node // 4] if node % 2 else [] for node in adjacency}
    leaf_edges_df = make_edges_df(spark, leaves)
    values_df = leaf_edges_df.selectExpr(
        "b AS leaf", "b AS total", "b AS least"
    ).distinct()
    totals_df = graph.aggregate_reachable_leaves(
        make_edges_df(spark, adjacency),
        leaf_edges_df,
        values_df,
        {"total": F.sum, "least": F.min},
    )

    reachable = {
        n: {
            leaf for m in {n} | find_reachable_nodes(adjacency, n) for leaf in leaves[m]
        }
        for n in adjacency
    }
    expected = [
        (node, sum(leaf_ids), min(leaf_ids))
        for node, leaf_ids in reachable.items()
        if leaf_ids
    ]
    assert to_multiset(totals_df.dropna()) == to_multiset(expected)


def test_leaf_aggregation_on_a_chain_does_not_materialize_the_transitive_closure(
    spark, monkeypatch
):
    row_counts, original_store = [], graph.store

    def store_and_count(df, **metrics):
        stored = original_store(df, **metrics)
        row_counts.append(stored.rows.count())
        return stored

    monkeypatch.setattr(graph, "store", store_and_count)
    monkeypatch.setattr(graph, "_BLOCK_NODES", 64)
    nodes_df = spark.range(1000)
    totals_df = graph.aggregate_reachable_leaves(
        nodes_df.filter("id > 0").selectExpr("id", "id - 1"),
        nodes_df.selectExpr("id", "-id"),
        nodes_df.selectExpr("-id AS leaf", "1 AS tables"),
        {"tables": F.sum},
    )

    assert totals_df.filter("tables = node + 1").count() == 1000
    assert max(row_counts) == 1000
