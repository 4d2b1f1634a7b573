"""Topic moods, classifier reports and tuning by ROC area keep their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpuskit.operators import entities
from corpuskit.plans import insights


def test_ranks_of_large_groups(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.col("id") % 7).alias("n"), "id")
    got = entities.rank_within(rows.repartition(7), "g", [F.col("n").desc(), F.col("id")]).collect()
    for g in range(3):
        ranked = sorted((r for r in got if r["g"] == g), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert [r["id"] for r in ranked] == [r["id"] for r in sorted(ranked, key=lambda r: (-r["n"], r["id"]))]


def test_topic_weights_add_up(spark, sf_small):
    days = insights.topic_sentiment_by_day(spark, sf_small).groupBy("day").agg(
        F.count(F.lit(1)).alias("topics"), F.max("n_tweets").alias("n"), F.max("n_positive").alias("p"),
        F.sum("topic_weight").alias("w"), F.sum("positive_weight").alias("pw")).collect()
    assert days
    for d in days:
        assert d["topics"] == 10
        assert d["w"] == pytest.approx(d["n"], rel=1e-6)
        assert d["pw"] == pytest.approx(d["p"], rel=1e-6)


def test_tuning_saves_the_winner(spark, sf_small, tmp_path):
    folder = str(tmp_path / "tuned")
    rows = insights.tune_by_roc_area(spark, sf_small, folder).collect()
    grid = spark.read.parquet(f"{folder}/grid").collect()
    assert len(grid) == 8
    best = min(grid, key=lambda r: (-r["mean_area"], r["grid_index"]))
    assert {(r["reg_param"], r["elastic_net_param"], r["max_iter"]) for r in rows} == {
        (best["reg_param"], best["elastic_net_param"], best["max_iter"])}
    pos, neg = ([r["probability"] for r in rows if r["label"] == x] for x in (1.0, 0.0))
    area = sum((p > n) + (p == n) / 2 for p in pos for n in neg) / (len(pos) * len(neg))
    assert spark.read.parquet(f"{folder}/test").first()[0] == pytest.approx(area)
