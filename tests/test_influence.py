"""Influence shares equal those of a walk computed with matrices."""

from __future__ import annotations

import numpy as np
import pytest

from corpuskit.operators.influence import influence


def walk(links, follow=0.85):
    names = sorted({n for a, b, _ in links for n in (a, b)})
    at = {n: i for i, n in enumerate(names)}
    step = np.zeros((len(names), len(names)))
    for a, b, w in links:
        step[at[b], at[a]] += w
    out = step.sum(axis=0)
    step = np.where(out > 0, step / np.where(out > 0, out, 1), 1 / len(names))
    visits = np.full(len(names), 1 / len(names))
    for _ in range(500):
        visits = follow * step @ visits + (1 - follow) / len(names)
    return dict(zip(names, visits))


@pytest.mark.parametrize("links", [
    [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("d", "a", 2), ("c", "e", 5)],
    [("a", "b", 1), ("b", "a", 1)],
    [(f"n{i}", "hub", 1) for i in range(50)] + [("hub", "n0", 2), ("n0", "n1", 1)],
])
def test_equals_walk(spark, links):
    got = {r["node"]: r["influence"] for r in influence(spark.createDataFrame(links, "src string, dst string, weight long")).collect()}
    want = walk(links)
    assert got.keys() == want.keys()
    assert sum(got.values()) == pytest.approx(1)
    for node, share in want.items():
        assert got[node] == pytest.approx(share, rel=1e-4)


def test_no_links(spark):
    assert influence(spark.createDataFrame([], "src string, dst string, weight long")).count() == 0
