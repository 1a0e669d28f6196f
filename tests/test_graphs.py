"""Tests for connected components and shortest paths, checked against breadth-first search."""

from collections import defaultdict
from random import Random

import pytest

from repolink.operators.closure import shortest_paths
from repolink.operators.components import find_connected_groups
from repolink.scaling import TASK_ROWS
from tests.support import assert_rows, create_df


def compute_shortest_distances(neighbours, start):
    distances, frontier, hops = {}, neighbours[start], 1
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - set(distances)
        hops += 1
    return distances


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 100])
def test_connected_components_handle_long_chains_and_hot_keys(spark, task_rows):
    rng = Random(4)
    chain_edges = [(n, f"chain{n + step}") for n in range(1500) for step in (0, 1)]
    star_edges = [(-n, "hot") for n in range(1, 800)] * 2
    random_edges = [
        (rng.randrange(2000, 2400), f"k{rng.randrange(400)}") for _ in range(450)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        (2**63 - 1, "hot"),
        (-(2**63), "alone"),
    ]

    neighbours = defaultdict(set)
    for node, key in edges:
        neighbours[node].add(key)
        neighbours[key].add(node)
    group_ids = {}
    for node in sorted({node for node, _ in edges}):
        if node not in group_ids:
            group_ids |= dict.fromkeys(
                compute_shortest_distances(neighbours, node), node
            )

    groups = find_connected_groups(
        create_df(spark, edges, "node bigint, key string"), task_rows
    )
    connected_nodes = {node for node, key in edges if len(neighbours[key]) > 1}
    assert_rows(
        groups.nodes,
        [(node, group_ids[node]) for node in connected_nodes],
        "node",
        "group_id",
    )
    assert_rows(groups.keys, {(key, group_ids[key]) for _, key in edges})


@pytest.mark.parametrize("shape", ["chain", "dense", "empty"])
def test_shortest_paths(spark, shape):
    rng = Random(5)
    edges = {
        "chain": [(n, n + 1) for n in range(150)]
        + [(150, 100), (7, 7), (3, 20), (3, 20)],
        "dense": [(rng.randrange(60), rng.randrange(60)) for _ in range(240)],
        "empty": [],
    }[shape]
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
    expected = [
        (source, target, hops)
        for source in list(neighbours)
        for target, hops in compute_shortest_distances(neighbours, source).items()
    ]
    assert_rows(
        shortest_paths(create_df(spark, edges, "source int, target int")), expected
    )
