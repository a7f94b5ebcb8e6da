"""Test chain roots, cycle detection and connected components against naive graph traversal."""

import random

import pytest

from quotawatch.operators import graph, skew
from tests.support import make_df, reference_connected_components, sorted_rows


def walk_to_root(parents, node):
    path = [node]
    while path[-1] in parents:
        if (parent := parents[path[-1]]) in path:
            return node, min(path[path.index(parent) :]), None, True
        path.append(parent)
    return node, path[-1], len(path) - 1, False


def assert_roots_match_reference(spark, parents):
    roots_df = graph.find_chain_roots(
        make_df(spark, parents.items(), "node BIGINT, parent BIGINT")
    )
    assert sorted_rows(roots_df) == [
        walk_to_root(parents, node) for node in sorted(parents)
    ]


def test_detects_cycles_of_varying_length_with_tails(spark):
    ids = iter(random.Random(1).sample(range(10_000), 10_000))
    parents = {}
    for length in (2, 3, 4, 5, 7, 8, 9, 16, 33):
        cycle = [next(ids) for _ in range(length)]
        tail = [-next(ids) - 1 for _ in range(40 - length)]
        parents |= dict(zip(tail + cycle, tail[1:] + cycle + cycle[:1]))
    assert_roots_match_reference(spark, parents)


def test_long_chain_converges_in_logarithmic_iterations(spark, monkeypatch):
    calls = []
    original_materialize = graph.materialize_counting
    monkeypatch.setattr(
        graph,
        "materialize_counting",
        lambda *args: calls.append(1) or original_materialize(*args),
    )
    assert_roots_match_reference(spark, {node: node + 1 for node in range(500)})
    assert len(calls) == 10


def test_chain_roots_with_skewed_parent_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    rng = random.Random(2)
    parents = {
        node: rng.choice([3, rng.randrange(900), rng.randrange(900)])
        for node in range(600)
    }
    parents |= {3: 2, 2: 1, 1: 0, 0: 700}
    assert_roots_match_reference(
        spark, {node: parent for node, parent in parents.items() if node != parent}
    )


@pytest.mark.parametrize("shape", ["random", "shuffled path"])
def test_connected_components_match_reference(spark, shape):
    rng = random.Random(3)
    nodes = rng.sample(range(200), 200)
    dst_nodes = nodes[1:] if shape == "shuffled path" else rng.choices(nodes, k=120)
    edges = list(zip(nodes, dst_nodes))
    components_df = graph.connected_components(
        make_df(spark, edges, "one BIGINT, other BIGINT")
    )
    expected = reference_connected_components(nodes, edges)
    assert sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
