"""Hashtag, mention and exact-duplicate statistics.

Counting distinct posts and authors per tag is done in two explicit aggregation levels
((tag, author) then tag), each combining map-side, so a tag used by a third of all
posts still reaches its final task as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.session import stored


def _per_post_counts(df: DataFrame, items: Column, id_col: str, user_col: str | None) -> DataFrame:
    """One row per (post, distinct item) with ``uses``: occurrences in that post."""
    cols = [id_col] + ([user_col] if user_col else [])
    arr = df.select(*cols, items.alias("_items"))
    pairs = F.transform(
        F.array_distinct("_items"),
        lambda t: F.struct(t.alias("item"), F.size(F.filter("_items", lambda x: x == t)).alias("uses")),
    )
    return arr.select(*cols, F.explode(pairs).alias("p")).select(*cols, "p.item", "p.uses")


def item_reach(df: DataFrame, items: Column, id_col: str = "tweet_id",
               user_col: str | None = "user_id") -> DataFrame:
    """``(item, n_uses, n_tweets[, n_users])`` over posts unique by ``id_col``."""
    rows = _per_post_counts(df, items, id_col, user_col)
    if user_col is None:
        return rows.groupBy("item").agg(F.sum("uses").alias("n_uses"), F.count(F.lit(1)).alias("n_tweets"))
    per_user = rows.groupBy("item", user_col).agg(F.sum("uses").alias("u"), F.count(F.lit(1)).alias("t"))
    return per_user.groupBy("item").agg(
        F.sum("u").alias("n_uses"), F.sum("t").alias("n_tweets"), F.count(F.lit(1)).alias("n_users"))


def top_ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (a complete tie-break), numbered from 1."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def rank_within(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of each group from 1 by ``order`` (a complete tie-break).

    Rows are dealt out in sorted ranges, so a large group is ranked by many tasks: a row's number is
    its place in its range plus the group's rows in earlier ranges.
    """
    dealt = stored(df.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = dealt.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col(group).alias("_group"), F.col("_range").alias("_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    ranked = dealt.withColumn("_place", place).join(sizes, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
    return ranked.select(*df.columns, (F.col("_place") + F.col("_before")).cast("int").alias(name))


def duplicate_groups(df: DataFrame, key: Column, id_col: str = "tweet_id",
                     user_col: str = "user_id") -> DataFrame:
    """``(text_key, n_tweets, n_users, first_tweet_id)`` for keys shared by two or more posts."""
    rows = df.select(key.alias("text_key"), id_col, user_col).where(
        F.col("text_key").isNotNull() & (F.col("text_key") != ""))
    per_user = rows.groupBy("text_key", user_col).agg(
        F.count(F.lit(1)).alias("t"), F.min(id_col).alias("m"))
    groups = per_user.groupBy("text_key").agg(
        F.sum("t").alias("n_tweets"), F.count(F.lit(1)).alias("n_users"), F.min("m").alias("first_tweet_id"))
    return groups.where(F.col("n_tweets") >= 2)
