"""Day-bucketed per-author windows against plain single-window versions."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from corpuskit.operators import timelines


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 10, 1)
    out = []
    for i in range(n):
        user = rnd.choice([1, 1, 1, 2, 3])
        ts = base + dt.timedelta(hours=rnd.randrange(0, 24 * 6))
        likes = rnd.choice([None, float("nan"), 0.0, 1.0, 5.0, float(rnd.randrange(100))])
        name = rnd.choice(["a", "a", "b", "c"])
        out.append((i, user, ts, ts + dt.timedelta(minutes=rnd.randrange(0, 3000)), likes, name))
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_running_max_equals_plain_window(spark):
    df = spark.createDataFrame(_rows(), "tweet_id long, user_id long, created_at timestamp, "
                                        "collected_at timestamp, likes double, name string").repartition(5)
    got = {r["tweet_id"]: r["rm"] for r in timelines.running_max(df, "likes", "created_at", "user_id", "rm").collect()}
    w = Window.partitionBy("user_id").orderBy("created_at").rangeBetween(Window.unboundedPreceding, 0)
    want = {r["tweet_id"]: r["rm"] for r in df.select("tweet_id", F.max("likes").over(w).alias("rm")).collect()}
    assert got.keys() == want.keys()
    assert all(_same(got[k], want[k]) for k in got)


def test_keep_running_max(spark):
    df = spark.createDataFrame(_rows(), "tweet_id long, user_id long, created_at timestamp, "
                                        "collected_at timestamp, likes double, name string")
    kept = timelines.keep_running_max(df, "likes", "created_at", "user_id", "rm").collect()
    assert all(r["likes"] is not None and _same(r["likes"], r["rm"]) for r in kept)


def test_value_periods_equal_brute_force(spark):
    rows = _rows(300, seed=11)
    df = spark.createDataFrame(rows, "tweet_id long, user_id long, created_at timestamp, "
                                     "collected_at timestamp, likes double, name string").repartition(4)
    got = sorted(tuple(r) for r in timelines.value_periods(df, "user_id", "name", "collected_at", "tweet_id")
                 .select("user_id", "period_no", "name", "valid_from", "valid_to").collect())
    want = []
    for user in sorted({r[1] for r in rows}):
        seq = sorted((r[3], r[0], r[5]) for r in rows if r[1] == user)
        periods = []
        for t, _, name in seq:
            if not periods or periods[-1][1] != name:
                periods.append([t, name])
        for i, (t, name) in enumerate(periods):
            nxt = periods[i + 1][0] if i + 1 < len(periods) else None
            want.append((user, i + 1, name, t, nxt))
    assert got == sorted(want)


def test_incremental_history_equals_full(spark):
    import tempfile

    from corpuskit.plans import activity

    rows = _rows(300, seed=21)
    df = spark.createDataFrame(rows, "tweet_id long, user_id long, created_at timestamp, "
                                     "collected_at timestamp, likes double, name string")
    df = df.withColumnRenamed("name", "user_screen_name")
    cut = sorted(r[3] for r in rows)[200]
    base = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    activity.update_name_history(f"{base}/h", df.where(F.col("collected_at") < F.lit(cut)))
    inc = activity.update_name_history(f"{base}/h", df.where(F.col("collected_at") >= F.lit(cut)))
    full = timelines.value_periods(df, "user_id", "user_screen_name", "collected_at", "tweet_id")
    cols = ["user_id", "period_no", "user_screen_name", "valid_from", "valid_to"]
    assert sorted(tuple(r) for r in inc.select(*cols).collect()) == sorted(tuple(r) for r in full.collect())


def test_profile_upsert_keeps_newest(spark):
    import tempfile

    from corpuskit.plans import activity

    rows = _rows(200, seed=5)
    df = spark.createDataFrame(rows, "tweet_id long, user_id long, created_at timestamp, "
                                     "collected_at timestamp, likes double, name string")
    df = (df.withColumnRenamed("name", "user_screen_name").withColumn("user_description", F.lit("d"))
          .withColumn("user_join_date", F.current_date()).withColumn("user_followers_count", F.lit(1).cast("long"))
          .withColumn("user_location", F.lit(None).cast("string")).withColumn("country", F.lit("x")))
    base = tempfile.mkdtemp(prefix="profiles-", dir="/tmp")
    newer = df.where(F.col("tweet_id") % 2 == 0)
    activity.upsert_profiles(f"{base}/p", newer)
    activity.upsert_profiles(f"{base}/p", df.where(F.col("tweet_id") % 2 == 1))
    got = activity.upsert_profiles(f"{base}/p", newer).drop("_tweet_id")
    want = activity.latest_profiles(df)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.select(*got.columns).collect())
