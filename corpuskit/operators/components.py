"""Connected components of a graph of any size, by alternating star contractions.

The edge list is a distributed union-find forest.  Each round first points every larger
neighbour of a node at the smallest node seen from there (large star), then every node at
the smallest of its smaller neighbours (small star).  A chain of n nodes shrinks to a star
in about log n rounds, and the number of edges never grows (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014).

Minima are combined map-side before they are shuffled, and go back to the edges by a join,
whose hot keys adaptive execution splits.  So a node that touches a third of all edges is
not one task's work.  Rounds run until only stars are left; there is no round limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from a larger node ``a`` to a smaller node ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def component_stars(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every linked node but the smallest of each component.

    ``edges`` has ``src`` and ``dst`` of one ordered type, in either direction; loops and
    edges with a null end are ignored.  ``label`` is the component's smallest node.
    """
    stars = materialize(edges.where("src != dst").select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    while not _all_stars(stars):
        stars = materialize(_small_star(_large_star(stars)))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("label"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``a`` has one ``b``, which is no ``a`` itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    roles = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return roles.where("below + above > 1 AND below > 0").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node id of each node's component.

    ``nodes`` has a ``node`` column, ``edges`` ``src`` and ``dst`` (either direction).
    """
    stars = component_stars(edges).withColumnRenamed("label", "_root")
    return nodes.select("node").join(stars, "node", "left").select(
        "node", F.coalesce("_root", "node").alias("label"))
