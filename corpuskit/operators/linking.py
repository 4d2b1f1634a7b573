"""Find enough similar pairs within groups of candidates to join every component.

Comparing all members of a group with each other takes a square of its size.  Here each
member is first compared with the group's centre alone.  Most large groups are variants of
one text, and fall into one component by that.  Only members that are then still in
different components are compared with each other, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.operators.components import component_stars
from corpuskit.session import stored


def links_within(members: DataFrame, compare: Callable[[DataFrame], DataFrame], possible: str = "true") -> DataFrame:
    """``(src, dst)`` for similar members of a group.

    ``members`` has ``group``, ``id`` and ``weight``; the largest weight makes the centre.
    ``compare`` gets distinct pairs ``(a, b)`` and returns the similar ones as ``(src, dst)``.
    ``possible`` is a condition on any columns of members ``x`` and ``y`` that similar pairs meet.
    """
    centre = members.groupBy("group").agg(F.max_by(F.struct(*members.columns[1:]), F.struct("weight", "id")).alias("y"))
    stars = members.alias("x").join(centre, "group").where("x.id != y.id").where(possible)
    found = stored(compare(stars.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()), "links")
    members = members.join(component_stars(found), F.col("id") == F.col("node"), "left").drop("node").withColumn(
        "label", F.coalesce("label", "id"))
    open_groups = members.groupBy("group").agg(F.min("label").alias("_a"), F.max("label").alias("_b")).where("_a < _b").select("group")
    rest = stored(members.join(open_groups, "group"), "unlinked")
    pairs = rest.alias("x").join(rest.alias("y"), "group").where("x.label < y.label").where(possible)
    return found.unionByName(compare(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()))


def compare_sets(sets: DataFrame, percent: int) -> Callable[[DataFrame], DataFrame]:
    """Compare by exact Jaccard similarity; ``sets`` has ``id``, ``grams`` and the full set's size ``n``."""
    def compare(pairs: DataFrame) -> DataFrame:
        left, right = (sets.select(F.col("id").alias(x), F.col("n").alias(f"n{x}"), F.col("grams").alias(f"s{x}")) for x in "ab")
        both = F.size(F.array_intersect("sa", "sb"))
        alike = 100 * both >= percent * (F.col("na") + F.col("nb") - both)
        return pairs.join(left, "a").join(right, "b").where(alike).select(F.col("a").alias("src"), F.col("b").alias("dst"))

    return compare
