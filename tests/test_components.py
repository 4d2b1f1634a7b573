"""Connected components against a plain union-find, on chains, stars and random graphs."""

import random

import pytest

from corpuskit.operators.components import connected_components


def by_union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def chain(n):
    order = list(range(n))
    random.Random(1).shuffle(order)
    return list(zip(order, order[1:]))


@pytest.mark.parametrize("n, edges", [
    (140, chain(140)),
    (140, [(i, i + 1) for i in range(139)]),
    (300, [(299, i) for i in range(299)]),
    (200, [(random.Random(i).randrange(200), random.Random(-i).randrange(200)) for i in range(1, 120)]),
    (3, []),
])
def test_components_match_union_find(spark, n, edges):
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    got = connected_components(nodes, spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.label for r in got.collect()} == by_union_find(range(n), edges)
