"""Approximate aggregates with bounded memory: distinct counts, quantiles, heavy hitters.

All three are Spark's mergeable sketch aggregates, so partial sketches are built per
task and merged after the shuffle; no group is ever held whole.

* Distinct counts: DataSketches HLL with 2^14 buckets (about 0.8% relative standard
  error; small sets are kept as exact coupon lists).
* Quantiles: ``percentile_approx`` (Greenwald-Khanna) with rank error 1/accuracy; the
  answer is always a value of the data.
* Heavy hitters: ``approx_top_k`` (a frequent-items sketch).  With ``max_tracked``
  counters the count error is at most about 3.5 / max_tracked of the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, lg_k: int = 14) -> Column:
    """Estimated number of distinct values (an aggregate expression)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_quantiles(df: DataFrame, col: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """``(q, value_at_q)``: approximate quantiles with rank error at most 1/accuracy."""
    agg = df.agg(F.percentile_approx(col, qs, accuracy).alias("_v"))
    return agg.select(F.posexplode("_v").alias("_i", "value_at_q")).select(
        F.get(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i")).alias("q"), "value_at_q")


def heavy_hitters(words: DataFrame, col: str = "word", support: float = 0.005,
                  max_tracked: int = 65_536) -> DataFrame:
    """``(item, approx_n)`` for items whose share of all rows may reach ``support``.

    Items are reported when their estimate reaches three quarters of ``support`` x W,
    which, with the sketch error far below a quarter of the support, keeps every item
    at or above the support and none below half of it.
    """
    k = int(2 / support) + 1
    agg = words.agg(F.expr(f"approx_top_k({col}, {k}, {max_tracked})").alias("_top"),
                    F.count(F.lit(1)).alias("_w"))
    rows = agg.select("_w", F.explode("_top").alias("_e"))
    return rows.select(F.col("_e.item").alias("item"), F.col("_e.count").cast("long").alias("approx_n"),
                       "_w").where(F.col("approx_n") >= 0.75 * support * F.col("_w")).drop("_w")
