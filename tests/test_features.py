"""Hashed features, IDF and vocabularies."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import HashingTF

from corpuskit.operators import features


def test_buckets_match_hashing_tf(spark):
    words = spark.createDataFrame([("a",), ("abcd",), ("river",), ("",), ("café",)], "word string")
    got = {r["word"]: r["bucket"] for r in features.term_buckets(words).collect()}
    assert (got["a"], got["abcd"], got["river"], got[""]) == (26467, 17100, 26715, 33372)
    htf = HashingTF(numFeatures=40000)
    assert got["café"] == htf.indexOf("café")


def test_hashed_counts_and_idf(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["a", "c"]), (3, ["a"]), (4, [])],
                               "tweet_id long, words array<string>")
    long = features.hashed_counts(df, "words")
    sums = {r["tweet_id"]: r["s"] for r in long.groupBy("tweet_id").sum("tf").withColumnRenamed(
        "sum(tf)", "s").collect()}
    assert sums == {1: 3.0, 2: 2.0, 3: 1.0}
    idf = {r["bucket"]: r["idf"] for r in features.document_frequencies(long, 3).collect()}
    htf = HashingTF(numFeatures=40000)
    assert idf[htf.indexOf("a")] == pytest.approx(0.0)
    assert idf[htf.indexOf("b")] == pytest.approx(math.log(4 / 2))
    raw = features.hashing_tf(df.where("tweet_id < 4"), "words")
    model = features.fit_idf(raw)
    assert model.idf[htf.indexOf("b")] == pytest.approx(0.693147, abs=1e-6)


def test_vocabulary_order_and_counts(spark):
    df = spark.createDataFrame([(1, ["bb", "aa", "bb"]), (2, ["aa", "cc"]), (3, ["dd"])],
                               "tweet_id long, tokens array<string>")
    vocab = features.ranked_vocabulary(df, "tokens").orderBy("term_index").collect()
    assert [(r["term"], r["term_index"], r["tf"], r["df"]) for r in vocab] == [
        ("aa", 0, 2, 2), ("bb", 1, 2, 1), ("cc", 2, 1, 1), ("dd", 3, 1, 1)]
    small = features.ranked_vocabulary(df, "tokens", vocab_size=2)
    arrays = {r["tweet_id"]: (r["indices"], r["counts"])
              for r in features.count_arrays(df, "tokens", small).collect()}
    assert arrays == {1: ([0, 1], [1.0, 2.0]), 2: ([0], [1.0]), 3: ([], [])}
    cv = features.count_vectorizer(small, "tokens", "v")
    v = {r["tweet_id"]: r["v"] for r in cv.transform(df).collect()}
    assert list(v[1].indices) == [0, 1] and list(v[1].values) == [1.0, 2.0]


def test_vector_to_long_and_element(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(1, Vectors.sparse(5, [1, 3], [2.0, 4.0])), (2, Vectors.dense([0.5, 1.5]))],
                               ["tweet_id", "v"])
    rows = sorted((r["tweet_id"], r["bucket"], r["value"])
                  for r in features.vector_to_long(df.where("tweet_id = 1"), "v", "tweet_id").collect())
    assert rows == [(1, 1, 2.0), (1, 3, 4.0)]
    assert df.where("tweet_id = 2").select(features.vector_element("v", 1)).first()[0] == 1.5
