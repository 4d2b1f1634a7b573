"""Jobs with classifiers that learn every step, from word weights to topics, on training posts alone."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.operators.redraws import compare_on_redraws
from corpuskit.operators.sentiment import binarize_label
from corpuskit.operators.text_classifier import fit_text_classifier, score_texts
from corpuskit.plans.corpus import current_tweets, label_corpus, load, with_split
from corpuskit.session import scratch_path, stored


def _labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = with_split(label_corpus(load(spark, data_dir), persist=False))
    return stored(corpus.select("tweet_id", F.col("tweet").alias("text"), binarize_label("sentiment").alias("label"), "is_train"), "labelled-texts")


def save_text_classifier(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit one model from raw text to sentiment, save it, and score every current post with the reloaded model.

    ``folder`` receives the ``model`` and a ``report`` of its accuracy on training and test posts; by
    default it is a new one in the checkpoint folder.
    """
    folder = folder or scratch_path(spark, "text-classifier")
    texts = _labelled_texts(spark, data_dir)
    fit_text_classifier(texts.where("is_train")).save(f"{folder}/model")
    model = PipelineModel.load(f"{folder}/model")
    sides = score_texts(model, texts).groupBy(F.when(F.col("is_train"), "train").otherwise("test").alias("side"))
    sides.agg(F.count(F.lit(1)).alias("n_tweets"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")).write.parquet(f"{folder}/report")
    tweets = current_tweets(spark, data_dir).where(F.col("tweet").isNotNull()).select("tweet_id", F.col("tweet").alias("text"))
    return score_texts(model, tweets).drop("text")


def topic_feature_gain(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """What a topic mix adds to the sentiment classifier on test posts, with the gain's 95 % interval.

    ``folder`` receives the test predictions of both models, ``base`` and ``topic``; by default it is a
    new one in the checkpoint folder.
    """
    folder = folder or scratch_path(spark, "topic-gain")
    texts = _labelled_texts(spark, data_dir)
    train, test, scored = texts.where("is_train"), texts.where("NOT is_train").drop("is_train"), {}
    for name, topics in (("base", 0), ("topic", 10)):
        score_texts(fit_text_classifier(train, topics), test).drop("text").write.parquet(f"{folder}/{name}")
        scored[name] = spark.read.parquet(f"{folder}/{name}")
    rows = [(metric, scored["base"].count(), *values) for metric, *values in compare_on_redraws(scored["base"], scored["topic"])]
    return spark.createDataFrame(rows, "metric string, n_test long, base_value double, topic_value double, gain double, gain_low double, gain_high double")


JOBS = ["save_text_classifier", "topic_feature_gain"]
