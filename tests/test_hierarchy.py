"""Test the pointer-doubling hierarchy operators against a naive ancestor traversal."""

import random

import pytest

from tallyhouse.operators.hierarchy import find_roots, sum_descendants
from tests.support import assert_rows


def make_random_network(seed: int, size: int) -> dict[int, int | None]:
    rng = random.Random(seed)
    return {node: (node + rng.randrange(1, size)) % size for node in range(size)} | {
        0: None
    }


def make_cycle_with_branches(seed: int, length: int) -> dict[int, int | None]:
    rng = random.Random(seed)
    cycle = rng.sample(range(length), length)
    parents = dict(zip(cycle, cycle[1:] + cycle[:1]))
    return parents | {node: rng.randrange(node) for node in range(length, 4 * length)}


def disjoint_union(*networks: dict[int, int | None]) -> dict[int, int | None]:
    """Merge networks, offsetting their node IDs to avoid collisions."""
    return {
        1000 * index + node: None if parent is None else 1000 * index + parent
        for index, network in enumerate(networks)
        for node, parent in network.items()
    }


NETWORKS = {
    "lone roots": {1: None, 2: None},
    "bare loop": {1: 2, 2: 3, 3: 1},
    "long chain": {0: None} | {node: node - 1 for node in range(1, 33)},
    "mixed": disjoint_union(
        {0: None} | dict.fromkeys(range(1, 50), 0),
        *(make_random_network(seed, 60) for seed in range(8)),
        *(make_cycle_with_branches(length, length) for length in (2, 3, 4, 8, 21)),
    ),
}


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    """Return a node and its ancestors, stopping at a root or when a cycle is detected."""
    path = [node]
    while parents[path[-1]] is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def links(spark, parents: dict):
    rows = [(node, parent, node % 7) for node, parent in parents.items()]
    return spark.createDataFrame(rows, "node bigint, parent bigint, weight bigint")


@pytest.mark.parametrize("name", NETWORKS)
def test_find_roots_matches_naive_traversal(spark, name):
    parents, expected = NETWORKS[name], []
    for node, parent in parents.items():
        path = get_ancestor_path(parents, node)
        if parents[path[-1]] is None:
            expected.append((node, parent, path[-1], len(path) - 1, "rooted"))
        else:
            status = "in_loop" if parents[path[-1]] == node else "below_loop"
            expected.append((node, parent, None, None, status))
    assert_rows(find_roots(links(spark, parents)), expected)


@pytest.mark.parametrize("name", NETWORKS)
def test_sum_descendants_matches_naive_traversal(spark, name):
    parents, depths_by_ancestor = NETWORKS[name], {}
    for node in parents:
        for depth, ancestor in enumerate(get_ancestor_path(parents, node)[1:], start=1):
            depths_by_ancestor.setdefault(ancestor, {})[node] = depth
    expected = [
        (
            node,
            list(descendant_depths.values()).count(1),
            len(descendant_depths),
            sum(descendant % 7 for descendant in descendant_depths),
            max(descendant_depths.values()),
        )
        for node, descendant_depths in depths_by_ancestor.items()
    ]
    assert_rows(sum_descendants(links(spark, parents), loop_stretch=3), expected)
