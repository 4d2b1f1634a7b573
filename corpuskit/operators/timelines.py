"""Per-author ordered work that stays spread out when one author writes a large share.

A window partitioned by author alone would send all rows of a very active account to
one task.  Running maxima are taken over sorted ranges (``running``).  Histories split each
author's timeline into UTC-day buckets, run the window inside each (author, day), and stitch
the days together through a much smaller per-(author, day) summary table.  The results equal
the plain per-author window.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.functions.time import utc_day_number
from corpuskit.operators.running import running_values


def running_max(df: DataFrame, value: str, order_by: str, partition_by: str | None = None,
                out: str = "running_max") -> DataFrame:
    """Maximum of ``value`` from the start of the ordering through the current row and
    its peers (rows with an equal ``order_by``), per key or over the whole table.

    Nulls are skipped; NaN is larger than every number, as in Spark's ordering.
    """
    within = [partition_by] if partition_by else []
    keys = [*within, order_by]
    peers = df.groupBy(*keys).agg(F.max(value).alias("_top"))
    reached = running_values(peers, [F.col(order_by)], {out: ("max", "_top")}, within)
    same = reduce(and_, [F.col(f"r.{c}").eqNullSafe(F.col(f"m.{c}")) for c in keys])
    return df.alias("r").join(reached.alias("m"), same, "left").select("r.*", f"m.{out}")


def keep_running_max(df: DataFrame, value: str, order_by: str, partition_by: str | None = None,
                     out: str = "running_max") -> DataFrame:
    """Rows whose ``value`` equals its running maximum (NaN matches NaN); nulls dropped."""
    rm = running_max(df, value, order_by, partition_by, out)
    return rm.where(F.col(value).isNotNull() & (F.col(value) == F.col(out)))


def value_periods(df: DataFrame, partition_by: str, value: str, time_col: str,
                  tie_col: str, keep_tie: bool = False) -> DataFrame:
    """Validity periods of ``value`` per ``partition_by`` (a type-2 history).

    Rows are ordered by ``(time_col, tie_col)``; each maximal run of equal ``value`` is a
    period ``(period_no, value, valid_from, valid_to)``.  A value that returns later
    starts a new period.  Change points are found inside each (key, UTC day) and at the
    day boundaries through a per-day summary of first and last values, so no key's
    whole timeline is sorted in one task; only change points (renames) are numbered
    per key.
    """
    rows = df.select(partition_by, value, time_col, tie_col).withColumn("_day", utc_day_number(time_col))
    w = Window.partitionBy(partition_by, "_day").orderBy(time_col, tie_col)
    rows = rows.withColumn("_prev", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    inner = rows.where(~F.col("_first") & ~F.col("_prev").eqNullSafe(F.col(value)))
    order = F.struct(time_col, tie_col)
    days = rows.groupBy(partition_by, "_day").agg(
        F.min_by(F.col(value), order).alias("_day_first"),
        F.max_by(F.col(value), order).alias("_day_last"),
        F.min(order).alias("_start"),
    )
    dw = Window.partitionBy(partition_by).orderBy("_day")
    days = days.withColumn("_prev_last", F.lag("_day_last").over(dw)).withColumn(
        "_is_first_day", F.row_number().over(dw) == 1)
    starts = days.where(F.col("_is_first_day") | ~F.col("_prev_last").eqNullSafe(F.col("_day_first"))).select(
        partition_by, F.col("_day_first").alias(value), F.col("_start")[time_col].alias(time_col),
        F.col("_start")[tie_col].alias(tie_col))
    changes = inner.select(partition_by, value, time_col, tie_col).unionByName(starts)
    pw = Window.partitionBy(partition_by).orderBy(time_col, tie_col)
    extra = [F.col(tie_col).alias("from_tie")] if keep_tie else []
    return changes.select(
        partition_by,
        F.row_number().over(pw).cast("int").alias("period_no"),
        value,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(pw).alias("valid_to"),
        *extra,
    )


def extend_periods(history: DataFrame, new_rows: DataFrame, partition_by: str, value: str,
                   time_col: str, tie_col: str) -> DataFrame:
    """Add newer rows to a period history, rewriting only each touched key's last period.

    ``history`` is a ``value_periods(..., keep_tie=True)`` table.  Rows in ``new_rows``
    must not precede the start of their key's last period.  Closed periods are kept as
    they are; the open period is re-derived from its start and the new rows.
    """
    touched = new_rows.select(partition_by).distinct()
    open_ = history.where(F.col("valid_to").isNull())
    seeds = open_.join(touched, partition_by).select(
        partition_by, value, F.col("valid_from").alias(time_col), F.col("from_tie").alias(tie_col),
        F.col("period_no").alias("_base"))
    rows = new_rows.select(partition_by, value, time_col, tie_col).unionByName(seeds.drop("_base"))
    fresh = value_periods(rows, partition_by, value, time_col, tie_col, keep_tie=True)
    offset = seeds.select(partition_by, (F.col("_base") - 1).alias("_off"))
    fresh = (fresh.join(offset, partition_by, "left")
             .withColumn("period_no", (F.col("period_no") + F.coalesce(F.col("_off"), F.lit(0))).cast("int"))
             .drop("_off"))
    is_open_touched = F.col("valid_to").isNull() & F.col("_t").isNotNull()
    kept = (history.join(touched.withColumn("_t", F.lit(True)), partition_by, "left")
            .where(~F.coalesce(is_open_touched, F.lit(False))).drop("_t"))
    # A touched key's old closing period ends where its first fresh period starts.
    return kept.unionByName(fresh.select(*history.columns))
