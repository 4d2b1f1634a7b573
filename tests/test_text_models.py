"""Saved text classifiers, and intervals of differences, on made-up texts and scores."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from corpuskit.operators import redraws
from corpuskit.operators.text_classifier import fit_text_classifier, score_texts
from corpuskit.plans.text_jobs import filtered_words


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(3)
    rows = [(i, f"{rng.choice(['Great', 'lovely']) if i % 2 else rng.choice(['Awful', 'bad'])} day, no. {rng.choice('abcdefgh')}{i % 9}", float(i % 2)) for i in range(120)]
    return spark.createDataFrame(rows, "tweet_id long, text string, label double").persist()


def test_the_reloaded_model_scores_raw_text_alike(spark, texts, tmp_path):
    model = fit_text_classifier(texts, topics=3, num_features=500)
    model.save(f"{tmp_path}/model")
    odd = spark.createDataFrame([(0, "GREAT  day"), (1, "great day"), (2, ""), (3, " \n12"), (4, None), (5, " Lovely\tday ")], "tweet_id long, text string")
    before, after = ({r.tweet_id: (r.probability, r.prediction) for r in score_texts(m, odd).collect()} for m in (
        model, PipelineModel.load(f"{tmp_path}/model")))
    assert before == after and len(before) == 6
    assert before[0] == before[1] and before[2] == before[3] == before[4]
    right = score_texts(model, texts).where("prediction = label").count()
    assert right > 110
    words = model.transform(odd).select("_kept", filtered_words("text").alias("w")).where("text IS NOT NULL").collect()
    assert all(r["_kept"] == r["w"] for r in words)


def scores(spark, n, better, seed=1):
    """Made-up scores of two models; the second is right more often by ``better``."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = float(rng.random() < 0.4)
        a, b = (round(float(np.clip(0.5 + (label - 0.5) * x + rng.normal() / 4, 0, 1)), 2) for x in (0.3, 0.3 + better))
        rows.append((i, label, a, float(a > 0.5), b, float(b > 0.5)))
    df = spark.createDataFrame(rows, "tweet_id long, label double, a double, pa double, b double, pb double")
    return [df.select("tweet_id", "label", F.col(x).alias("probability"), F.col(f"p{x}").alias("prediction")) for x in "ab"]


def test_intervals_hold_the_gain_and_narrow_to_nothing_for_equal_models(spark):
    a, b = scores(spark, 1500, 0.3)
    for _, _, _, gain, low, high in redraws.compare_on_redraws(a, b, redraws=300):
        assert 0 < low < gain < high
    assert all(row[3:] == (0, 0, 0) for row in redraws.compare_on_redraws(a, a, redraws=50))
    one_label = a.where("label = 1")
    assert redraws.compare_on_redraws(one_label, one_label, redraws=20)[2] == ("auc", None, None, None, None, None)
    assert redraws.compare_on_redraws(a.limit(0), a.limit(0), redraws=20)[0] == ("accuracy", None, None, None, None, None)


def test_intervals_cover_a_known_gain_in_most_repeated_draws():
    """For the gain of one right answer in ten, on 400 made-up rows each time, without Spark."""
    rng, covered = np.random.default_rng(8), 0
    for trial in range(200):
        gain = rng.choice([0, 1], 400, p=[0.9, 0.1])
        taken = redraws.draws(np.arange(trial * 400, trial * 400 + 400), 400)[:, 1:]
        low, high = np.percentile(gain @ taken / taken.sum(axis=0), [2.5, 97.5])
        covered += low <= 0.1 <= high
    assert covered >= 180
