"""A fitted topic model explored on made-up posts with two clear themes, by what must hold for any model."""

import math

import pytest
from pyspark.sql import functions as F

from corpuskit.operators import features
from corpuskit.plans import modelling

THEMES = [["tax", "budget", "spend", "money"], ["goal", "match", "team", "player"]]


@pytest.fixture(scope="module")
def sweep(spark):
    rows = [(i, [THEMES[i % 2][(i // 2 + j * (1 + i % 3)) % 4] for j in range(6)] + ["day"] * (i % 2)) for i in range(80)] + [(80, [])]
    docs = spark.createDataFrame(rows, "tweet_id long, tokens array<string>")
    vocabulary = features.ranked_vocabulary(docs, "tokens").persist()
    ct = modelling.CountTopics(features.count_vectorizer(vocabulary, "tokens").transform(docs), vocabulary)
    return ct, modelling.sweep_topic_counts(ct, ks=[2, 3], top_terms=4)


def test_the_best_topic_count_has_the_highest_coherence(sweep):
    scores = {r.k: r.coherence for r in sweep[1].scores.collect()}
    assert set(scores) == {2, 3}
    assert sweep[1].best().first()["best_k"] == min(scores, key=lambda k: (-scores[k], k))


def test_the_explorer_describes_the_fitted_model(spark, sweep):
    ct, model = sweep[0], sweep[1].models[3]
    found = modelling.explore_topics(ct, model, n_terms=5)
    phi = {(r.topic, r.term): r.phi for r in spark.read.parquet(f"{found.folder}/term-shares").collect()}
    terms = {r.term: (r.term_index, r.tf) for r in ct.vocabulary.collect()}
    weights = model.topicsMatrix().toArray()
    assert phi == {(k, t): pytest.approx(weights[i, k] / weights[:, k].sum()) for k in range(3) for t, (i, _) in terms.items()}
    panels = {}
    for r in found.panels.collect():
        panels.setdefault(r.topic, []).append(r)
    assert sum(rows[0].topic_share for rows in panels.values()) == pytest.approx(1)
    tokens = sum(tf for _, tf in terms.values())

    def divergence(a, b):
        half = lambda x, y: sum(phi[x, t] * math.log(2 * phi[x, t] / (phi[x, t] + phi[y, t])) for t in terms) / 2
        return half(a, b) + half(b, a)

    for k, rows in panels.items():
        relevance = {t: 0.6 * math.log(phi[k, t]) + 0.4 * math.log(phi[k, t] * tokens / tf) for t, (_, tf) in terms.items()}
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        assert [r.relevance for r in rows] == pytest.approx(sorted(relevance.values(), reverse=True)[:5])
        near = min((divergence(k, other), other) for other in range(3) if other != k)
        assert (rows[0].nearest_js, rows[0].nearest_topic) == (pytest.approx(near[0]), near[1])


def test_the_nearest_topic_of_a_tie_is_the_lower(spark):
    from corpuskit.operators.topics import nearest_topics

    distances = spark.createDataFrame([(0, 1, 0.5), (0, 2, 0.5), (1, 2, 0.1)], "topic_a int, topic_b int, js double")
    assert {tuple(r) for r in nearest_topics(distances).collect()} == {(0, 1, 0.5), (1, 2, 0.1), (2, 1, 0.1)}
    assert nearest_topics(distances.where(F.lit(False))).count() == 0
