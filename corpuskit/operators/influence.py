"""Influence of the nodes of a weighted graph: the share of visits by an endless random walk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.session import stored

# Steps of the walk between two tables written.
STEPS = 5


def influence(links: DataFrame, follow: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``(node, influence)`` for every node of ``links`` (``src``, ``dst``, ``weight``); the values sum to 1.

    The walk follows a link with probability ``follow``, in proportion to weight.  Otherwise, and
    always from a node without links, it jumps to any node.  Every jump reaches all nodes alike, so
    visits are in proportion to the solution of ``visits = 1 + follow * (visits passed on by links)``.
    It is found step by step until no node's visits grow by more than ``tolerance`` of themselves.
    """
    totals = links.groupBy("src").agg(F.sum("weight").alias("total"))
    shares = stored(links.join(totals, "src").select("src", "dst", (follow * F.col("weight") / F.col("total")).alias("share")), "shares")
    nodes = stored(shares.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("visits", F.lit(1.0)), "nodes")
    before = nodes
    while True:
        after = before
        for _ in range(STEPS):
            passed = shares.join(after, F.col("src") == F.col("node")).select(
                F.col("dst").alias("node"), (F.col("share") * F.col("visits")).alias("visits"))
            after = nodes.unionByName(passed).groupBy("node").agg(F.sum("visits").alias("visits"))
        after = stored(after, "visits")
        growth = after.join(before.withColumnRenamed("visits", "earlier"), "node").agg(F.max(1 - F.col("earlier") / F.col("visits"))).first()[0]
        if growth is None or growth <= tolerance:
            break
        before = after
    total = after.agg(F.sum("visits")).first()[0]
    return after.select("node", (F.col("visits") / F.lit(total)).alias("influence"))
