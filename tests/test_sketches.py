"""Approximate aggregates against exact answers on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpuskit.functions.time import utc_date
from corpuskit.plans import sketch_jobs
from corpuskit.plans.corpus import current_tweets
from corpuskit.plans.text_jobs import filtered_words
from corpuskit.sources import tables


def test_distinct_users_within_bounds(spark, sf_mid):
    got = {r["day"]: r["approx_users"] for r in sketch_jobs.approx_distinct_users_by_day(spark, sf_mid).collect()}
    exact = tables.read_tweets(spark, sf_mid).groupBy(utc_date("created_at").alias("day")).agg(
        F.countDistinct("user_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    for r in exact:
        est = got[r["day"]]
        assert est <= r["rows"]
        if r["n"] < 100:
            assert est == r["n"]
        else:
            assert abs(est - r["n"]) <= 0.05 * r["n"]


def test_length_quantiles_rank_error(spark, sf_mid):
    got = {r["q"]: r["length_at_q"] for r in sketch_jobs.approx_text_length_quantiles(spark, sf_mid).collect()}
    lengths = sorted(r[0] for r in current_tweets(spark, sf_mid).where(F.col("tweet").isNotNull())
                     .select(F.length("tweet")).collect())
    n = len(lengths)
    for q, v in got.items():
        assert v in lengths
        lo = sum(1 for x in lengths if x < v)
        hi = sum(1 for x in lengths if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, sf_mid):
    got = {r["word"]: r["approx_n"] for r in sketch_jobs.approx_top_words(spark, sf_mid).collect()}
    words = current_tweets(spark, sf_mid).select(F.explode(filtered_words("tweet")).alias("w"))
    exact = {r["w"]: r["n"] for r in words.groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    for w, n in exact.items():
        if n >= 0.005 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0025 * total
        assert abs(est - exact[w]) <= 0.001 * total
