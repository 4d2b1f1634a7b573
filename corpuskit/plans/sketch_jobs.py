"""Approximate counting jobs over the post tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.time import utc_date
from corpuskit.operators import sketches
from corpuskit.plans.corpus import current_tweets
from corpuskit.plans.text_jobs import filtered_words
from corpuskit.sources import tables


def approx_distinct_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors per UTC day of writing (never above the day's rows)."""
    rows = tables.read_tweets(spark, data_dir)
    per_day = rows.groupBy(utc_date("created_at").alias("day")).agg(
        sketches.approx_distinct("user_id").alias("_est"), F.count(F.lit(1)).alias("_n"))
    return per_day.select("day", F.least(F.round("_est"), F.col("_n")).cast("long").alias("approx_users"))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of post length in code points."""
    cur = current_tweets(spark, data_dir).where(F.col("tweet").isNotNull())
    lengths = cur.select(F.length("tweet").alias("n"))
    q = sketches.approx_quantiles(lengths, "n", [0.5, 0.9, 0.99])
    return q.select("q", F.col("value_at_q").cast("int").alias("length_at_q"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter words of current posts with approximate counts, in one sketch pass."""
    cur = current_tweets(spark, data_dir)
    words = cur.select(F.explode(filtered_words("tweet")).alias("word"))
    return sketches.heavy_hitters(words, "word", support=0.005).withColumnRenamed("item", "word")


JOBS = ["approx_distinct_users_by_day", "approx_text_length_quantiles", "approx_top_words"]
