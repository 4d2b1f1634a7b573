"""Snapshot handling and data profiling.

The collector re-reads posts, so the raw table holds several snapshots per post.
``latest_snapshots`` keeps the newest one per key; the profiling operators count
missing values and data-quality issues in single aggregation passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuskit.functions.text import is_blank


def latest_snapshots(df: DataFrame, key: str = "tweet_id",
                     order_col: str = "collected_at") -> DataFrame:
    """One row per ``key``: the row with the latest ``order_col``.

    Rows equal in key and order column are identical copies, so which one survives does
    not matter.  ``row_number() = 1`` is planned with a partial group limit ahead of the
    shuffle, so repeated snapshots of a hot key are thinned map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_complete(df: DataFrame, subset: list[str] | None = None) -> Column:
    """True when no column of ``subset`` (default all) is null, or NaN for float/double."""
    cols = subset or df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~_missing(df, c)
    return cond


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column, or NaN in a float or double column.

    Empty strings are values, not gaps.  Repeated rows stay repeated.
    """
    return df.na.drop(how="any", subset=subset)


def missing_counts(df: DataFrame) -> DataFrame:
    """``(column_name, n_missing, n_rows)`` for every column, in one pass.

    NaN is tested only on float and double columns, where it can occur.
    """
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(_missing(df, c)).alias(c) for c in cols],
    )
    return agg.unpivot("n_rows", cols, "column_name", "n_missing").select(
        "column_name", "n_missing", "n_rows"
    )


def missing_percent(df: DataFrame) -> DataFrame:
    """``(column_name, pct_missing)``: 100 * missing / rows, null for an empty table."""
    counts = missing_counts(df)
    return counts.select(
        "column_name",
        (F.try_divide(F.col("n_missing") * F.lit(100.0), F.col("n_rows"))).alias("pct_missing"),
    )


QUALITY_CHECKS = [
    "rows", "repeated_rows", "recollected_tweets", "null_text", "blank_text",
    "nan_likes", "late_snapshots", "collected_before_created",
]


def snapshot_quality(df: DataFrame, key: str = "tweet_id", text_col: str = "tweet",
                     late_after_hours: int = 24) -> DataFrame:
    """Count data-quality issues of raw snapshots: one ``(check_name, n)`` row per check.

    Per-row checks are summed while the rows are grouped by ``(key, collected_at)``
    (which also counts repeats), then by ``key`` (which counts re-read posts).  Both
    groupings aggregate map-side before their shuffle, so a hot key is combined early.
    """
    created = F.unix_micros(F.col("created_at"))
    collected = F.unix_micros(F.col("collected_at"))
    flags = df.select(
        key, "collected_at",
        F.col(text_col).isNull().cast("long").alias("null_text"),
        F.coalesce(is_blank(text_col), F.lit(False)).cast("long").alias("blank_text"),
        F.coalesce(F.isnan("likes"), F.lit(False)).cast("long").alias("nan_likes"),
        F.coalesce(collected - created > F.lit(late_after_hours * 3_600_000_000),
                   F.lit(False)).cast("long").alias("late_snapshots"),
        F.coalesce(collected < created, F.lit(False)).cast("long").alias("collected_before_created"),
    )
    per_cols = ["null_text", "blank_text", "nan_likes", "late_snapshots", "collected_before_created"]
    per_snapshot = flags.groupBy(key, "collected_at").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in per_cols]
    )
    per_key = per_snapshot.groupBy(key).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - 1).alias("repeated_rows"),
        (F.count(F.lit(1)) >= 2).cast("long").alias("recollected_tweets"),
        *[F.sum(c).alias(c) for c in per_cols],
    )
    total = per_key.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in QUALITY_CHECKS])
    return total.unpivot([], QUALITY_CHECKS, "check_name", "n")


def with_run_time(df: DataFrame) -> DataFrame:
    """Stamp a report with the time of the run (one value for every row)."""
    return df.withColumn("run_at", F.current_timestamp())


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
