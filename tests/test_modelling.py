"""The featurized corpus: long-form TF-IDF agrees with MLlib's fitted vectors."""

from __future__ import annotations

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from corpuskit.operators import features
from corpuskit.plans import modelling


def test_long_form_matches_mllib_vectors(spark, sf_small):
    fz = modelling.featurize(spark, sf_small)
    idf = {r["bucket"]: (r["df"], r["idf"]) for r in fz.idf_table().collect()}
    model_idf = fz.idf_model.idf.toArray()
    model_df = fz.idf_model.docFreq
    for b, (d, v) in idf.items():
        assert d == model_df[b]
        assert v == pytest.approx(model_idf[b], abs=1e-12)
    weights = {(r["tweet_id"], r["bucket"]): r["weight"] for r in fz.long_form().collect()}
    vec = features.vector_to_long(fz.vectors, "features", "tweet_id", "bucket", "w").collect()
    for r in vec:
        assert weights[(r["tweet_id"], r["bucket"])] == pytest.approx(r["w"], abs=1e-12)
    tf_sums = {r["tweet_id"]: r["s"] for r in fz.tf_long().groupBy("tweet_id").sum("tf")
               .withColumnRenamed("sum(tf)", "s").collect()}
    words = {r["tweet_id"]: len(r["words"]) for r in fz.vectors.select("tweet_id", "words").collect()}
    assert all(tf_sums.get(k, 0) == n for k, n in words.items())


@pytest.fixture
def rows(spark):
    """Made-up posts, in a session that has observed a table."""
    found = [(i, float(i % 2), i % 3 > 0, Vectors.dense([i % 2, i % 5])) for i in range(90)]
    df = spark.createDataFrame(found, ["tweet_id", "label", "is_train", "features"])
    seen = Observation("rows")
    assert df.observe(seen, F.count(F.lit(1)).alias("n")).count() == seen.get["n"]
    return df


def test_a_tuned_classifier_after_an_observation(spark, rows):
    tuned = modelling._train_and_score(spark, "tuned", rows, "features", tune=True)
    assert tuned.cv.count() == 8 and tuned.predictions.where("prediction = label").count() == 30


def test_a_report_after_an_observation(spark, rows):
    sides = {r.side: r for r in modelling._train_and_score(spark, "base", rows, "features", tune=False).report().collect()}
    assert {side: (r.n_label_0, r.n_label_1, r.accuracy) for side, r in sides.items()} == {"train": (30, 30, 1.0), "test": (15, 15, 1.0)}
