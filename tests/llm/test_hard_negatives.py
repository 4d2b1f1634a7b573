"""Hard negatives against a comparison of all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuskit.llm import hard_negatives


def by_all_pairs(rows, step):
    """The definition, row by row: ``rows`` maps an id to its label and vector."""
    whole = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, (label, v) in rows.items()}
    out = set()
    for a, (own, left) in whole.items():
        if a % step:
            continue
        scores = [(-sum(x * y for x, y in zip(left, right)), i, label) for i, (label, right) in whole.items() if i != a]
        near = sorted((s, i) for s, i, label in scores if label == own)[:5]
        far = sorted((s, i) for s, i, label in scores if label != own)
        for p, positive in near:
            fits = [(s, i) for s, i in far if 50 * -p <= 100 * -s <= 95 * -p][:3]
            out |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(fits)}
    return out


@pytest.mark.parametrize("part, block", [(32_768, 8192), (40, 7)])
def test_negatives_equal_a_comparison_of_all_pairs(spark, part, block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 10))
    rows = {}
    for i in range(600):
        vector = centres[i % 12] * rng.choice([0.2, 1, 3]) + 0.4 * rng.normal(size=10)
        rows[i] = (int(rng.choice([1, 1, 1, 2, 3, i % 12])), vector.astype(np.float32).tolist())
    for i in range(100, 160):
        rows[i] = (i % 3, rows[100][1])
    rows |= {1000: (1, [0.0] * 10), 1001: (2, [-0.001] * 10), 1005: (1, rows[3][1][:4]), 1010: (77, rows[5][1])}
    odd = [(None, 1, [1.0] * 10), (2000, None, [1.0] * 10), (2005, 1, None), (2010, 1, [1.0, None]), (2015, 2, [float("nan")] * 10), (2020, 2, [float("inf")])]
    table = spark.createDataFrame([*((i, *r, 7) for i, r in rows.items()), *((i, *rows[i], 7) for i in range(0, 600, 9)), *((*r, 7) for r in odd)],
                                  "vec_id long, label int, embedding array<float>, rank int").repartition(5)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, part=part, block=block).collect()
    got = [tuple(r) for r in found]
    assert len(got) == len(set(got)) and set(got) == by_all_pairs(rows, 5)


def test_negatives_of_large_numbers_and_of_small_tables(spark):
    rows = {i: (i % 2, [float(2**22 + i), float(i * 2**19)]) for i in range(12)}
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()], "vec_id long, label int, embedding array<double>")
    got = {tuple(r) for r in hard_negatives.hard_negatives(table, F.lit(True)).collect()}
    assert got == by_all_pairs(rows, 1)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(1), F.lit(True)).count() == 0


def test_far_apart_rows_are_passed_over():
    """Rows in clear groups: an anchor's window holds little more than its own group."""
    angles = np.sort(np.concatenate([np.full(100, 0.1), np.full(900, 1.4)]))
    start, stop = hard_negatives._window(angles, np.full(1000, 10.0), np.array([0.1]), np.array([10.0]), np.array([90]), np.array([100]))
    assert (start[0], stop[0]) == (0, 100)
