"""Classifier fitting, grid search and topic recovery on made-up separable data."""

from __future__ import annotations

import random

import pytest
from corpuskit.operators import features, topics


def _separable(spark, n=200, seed=1):
    rnd = random.Random(seed)
    noise = [f"n{i}" for i in range(30)]
    rows = []
    for i in range(n):
        label = float(i % 2)
        words = [rnd.choice(noise) for _ in range(6)] + ["alpha" if label else "beta"]
        rows.append((i, words, label))
    df = spark.createDataFrame(rows, "tweet_id long, words array<string>, label double")
    return features.hashing_tf(df, "words", "features", 1000)


def test_planted_topics_are_recovered(spark):
    rnd = random.Random(2)
    vocab = {t: [f"k{t}x{i}" for i in range(20)] for t in range(3)}
    rows = [(t * 100 + i, [rnd.choice(vocab[t]) for _ in range(15)], t) for t in range(3) for i in range(100)]
    rows.append((999, [], -1))
    df = spark.createDataFrame(rows, "tweet_id long, tokens array<string>, truth int")
    voc = features.ranked_vocabulary(df, "tokens")
    docs = features.count_vectorizer(voc, "tokens", "features").transform(df)
    model = topics.fit_topics(docs, k=3, max_iter=30, seed=42, subsampling_rate=1.0)
    mix = topics.dominant_topic(topics.infer_topics(docs, model), "topicDistribution")
    by_truth = mix.where("truth >= 0").groupBy("truth", "topic").count().collect()
    best = {}
    for r in by_truth:
        best[r["truth"]] = max(best.get(r["truth"], 0), r["count"])
    assert all(v >= 90 for v in best.values())
    empty = mix.where("truth = -1").first()
    assert empty["topic"] is None or empty["probability"] is not None
