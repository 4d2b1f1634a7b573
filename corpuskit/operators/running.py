"""Running totals and row numbers over a whole table, without one task that sees all rows.

A window without a partition key puts every row into one task, and one with a key puts
all rows of a frequent key there.  Here rows are cut into ranges of the wanted order, each
range is summed on its own, and what stands before a range is carried over to it:

1. Spark deals the rows into sorted ranges and the rows are stored with their range's number.
2. A window runs inside each range.
3. A key that covers several ranges has one total per range.  The running sums of these
   totals, two rows per range at most, are broadcast and added to the rows.

The result equals that of the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.session import stored


def _add(carried: Column, own: Column) -> Column:
    return F.coalesce(carried + own, carried, own)


# How a running value is made of rows, and of what was carried over and what a range holds.
KINDS = {"sum": (F.sum, _add), "max": (F.max, lambda carried, own: F.greatest(carried, own))}


def running_values(df: DataFrame, order: Sequence[Column], values: dict[str, tuple[str, str]], within: Sequence[str] = (),
                   ranges: int | None = None) -> DataFrame:
    """Add each running value of ``values``, from the first row through the current one.

    ``values`` maps a new column to its kind (``sum`` or ``max``) and the column it runs over.
    Nulls are passed over, and a value is null until the first that isn't.  ``order`` must tell the
    rows of a key apart: aggregate rows that tie first, then join the result.  Rows are kept apart
    by the columns ``within``; null is a key like any other.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = {f"_key{i}": F.col(c) for i, c in enumerate(within)}
    cut = stored(df.repartitionByRange(ranges, *within, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    cut = cut.withColumns(keys)
    totals = cut.groupBy("_range", *keys).agg(*[KINDS[kind][0](c).alias(f"_{out}") for out, (kind, c) in values.items()])
    by_range = Window.partitionBy(*keys or [F.lit(0)]).orderBy("_range")
    before = by_range.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_range", *keys, F.row_number().over(by_range).alias("_no"), *[
        KINDS[kind][0](f"_{out}").over(before).alias(f"_{out}") for out, (kind, _) in values.items()]).where("_no > 1").drop("_no")
    inside = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = cut.withColumns({out: KINDS[kind][0](c).over(inside) for out, (kind, c) in values.items()})
    match = F.col("r._range") == F.col("c._range")
    for key in keys:
        match &= F.col(f"r.{key}").eqNullSafe(F.col(f"c.{key}"))
    # A key goes on from one range to the next at most once per range, so few rows are carried.
    joined = rows.alias("r").join(F.broadcast(carried).alias("c"), match, "left")
    return joined.select(*[F.col(f"r.{c}") for c in df.columns], *[
        KINDS[kind][1](F.col(f"c._{out}"), F.col(f"r.{out}")).alias(out) for out, (kind, _) in values.items()])


def numbered(df: DataFrame, order: Sequence[Column], out: str = "row_no", within: Sequence[str] = (), ranges: int | None = None) -> DataFrame:
    """Number the rows from 1 in the given order, for each key of ``within`` on its own."""
    one = df.withColumn("_one", F.lit(1).cast("long"))
    return running_values(one, order, {out: ("sum", "_one")}, within, ranges).drop("_one")
