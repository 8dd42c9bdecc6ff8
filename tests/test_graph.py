"""Connected components against a plain union of sets."""

import random

import pytest

from seqfunnel.operators.graph import connected_components


def smallest_ids(edges):
    parent = {n: n for e in edges for n in e}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in parent}


def awkward_chain():
    ids = [0, *range(999, 0, -1)]
    return list(zip(ids, ids[1:], strict=False))


def random_graph():
    rng = random.Random(6)
    return [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]


@pytest.mark.parametrize("edges", [awkward_chain(), random_graph()])
def test_components_equal_union_find(spark, edges):
    found = connected_components(spark, spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.component for r in found.collect()} == smallest_ids(edges)
