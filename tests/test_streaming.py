"""Streams stopped part-way and restarted give the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from corpuskit.operators import snapshots
from corpuskit.sources import tables
from corpuskit.streaming import jobs


def test_snapshot_stream_restart_equals_batch(spark, sf_small):
    tweets = tables.read_tweets(spark, sf_small)
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    src = os.path.join(base, "src")
    parts = tweets.withColumn("_p", F.pmod(F.col("tweet_id"), F.lit(4)))
    for p in range(2):
        parts.where(F.col("_p") == p).drop("_p").write.parquet(f"{src}/part{p}")
    first = jobs.snapshot_stream(spark, f"{src}/*", f"{base}/state", f"{base}/ck", max_files=1)
    assert first.count() > 0
    for p in range(2, 4):
        parts.where(F.col("_p") == p).drop("_p").write.parquet(f"{src}/part{p}")
    final = jobs.snapshot_stream(spark, f"{src}/*", f"{base}/state", f"{base}/ck", max_files=1)
    want = snapshots.latest_snapshots(tweets)
    assert final.count() == want.count()
    diff = final.select("tweet_id", "collected_at").exceptAll(want.select("tweet_id", "collected_at"))
    assert diff.count() == 0
    again = jobs.snapshot_stream(spark, f"{src}/*", f"{base}/state", f"{base}/ck", max_files=1)
    assert again.count() == want.count()


def test_language_counts_stream(spark, sf_small):
    from corpuskit.operators import language
    from corpuskit.functions.time import utc_date

    base = tempfile.mkdtemp(prefix="stream-lang-", dir="/tmp")
    fw = tables.read_function_words(spark, sf_small)
    got = jobs.snapshot_stream(spark, tables.table_path(sf_small, "tweets"), f"{base}/state", f"{base}/ck",
                               jobs.language_enricher(fw), f"{base}/counts", jobs.language_summary)
    cur = snapshots.latest_snapshots(tables.read_tweets(spark, sf_small))
    want = (language.detect_language(cur, fw).groupBy(utc_date("created_at").alias("day"), "lang")
            .agg(F.count(F.lit(1)).alias("n_tweets")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_post_that_loses_its_hashtag_leaves_no_count(spark, sf_small):
    base = tempfile.mkdtemp(prefix="stream-tags-", dir="/tmp")
    post = tables.read_tweets(spark, sf_small).where("tweet IS NOT NULL").orderBy("tweet_id").limit(1)
    for part, text in enumerate(["#made_up tag", "no tag"]):
        later = F.col("collected_at") + F.expr(f"INTERVAL {part} HOUR")
        post.withColumn("tweet", F.lit(text)).withColumn("collected_at", later).write.parquet(f"{base}/src/part{part}")
        got = jobs.snapshot_stream(spark, f"{base}/src/*", f"{base}/state", f"{base}/ck", jobs.hashtag_enricher,
                                   f"{base}/counts", jobs.hashtag_summary)
        assert got.count() == 1 - part
