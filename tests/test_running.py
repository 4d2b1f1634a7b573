"""Running values and row numbers against the plain window, on made-up rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from corpuskit.operators.running import numbered, running_values


def rows(spark, n=3000):
    rng = random.Random(4)
    keys = ["hot"] * 6 + ["a", "b", None]
    return spark.createDataFrame(
        [(i, rng.choice(keys), rng.choice([None, float(rng.randrange(50)), -1.0]), rng.randrange(9)) for i in range(n)],
        "id long, name string, x double, _range int").repartition(7)


def same(got, want):
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))


def test_running_values_equal_a_window_without_key(spark):
    df = rows(spark).drop("_range")
    order = [F.desc("x"), F.col("id")]
    got = running_values(df, order, {"total": ("sum", "x"), "top": ("max", "id")}, ranges=13)
    through = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same(got, df.withColumn("total", F.sum("x").over(through)).withColumn("top", F.max("id").over(through)))


def test_running_values_of_one_frequent_key_equal_its_window(spark):
    df = rows(spark).drop("_range")
    got = running_values(df, [F.col("id")], {"top": ("max", "x")}, within=["name"], ranges=13)
    same(got, df.withColumn("top", F.max("x").over(Window.partitionBy("name").orderBy("id"))))


def test_numbers_have_no_gaps(spark):
    df = rows(spark).drop("_range")
    got = numbered(df, [F.col("id").desc()], ranges=13).orderBy("row_no").collect()
    assert [(r.row_no, r.id) for r in got] == [(i + 1, 2999 - i) for i in range(3000)]
    assert numbered(df.limit(0), [F.col("id")]).count() == 0
    assert numbered(df, [F.col("id")], within=["name"], ranges=5).groupBy("name").agg(
        F.max("row_no").alias("m"), F.count("*").alias("n")).where("m <> n").count() == 0
