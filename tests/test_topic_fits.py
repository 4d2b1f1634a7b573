"""Topic models that are fitted together equal those that MLlib fits one by one, on made-up word counts."""

import random

import numpy as np
from pyspark.ml.linalg import Vectors

from corpuskit.operators.topic_fits import fit_topic_models
from corpuskit.operators.topics import fit_topics


def test_models_fitted_together_equal_single_ones(spark):
    draw = random.Random(5)
    texts = [{draw.randrange(15) + 15 * (i % 2): draw.randint(1, 4) for _ in range(draw.choice([0, 1, 4, 9]))} for i in range(120)]
    docs = spark.createDataFrame([(Vectors.sparse(30, text),) for text in texts], ["features"]).repartition(3).localCheckpoint()
    together = fit_topic_models(docs, [2, 5], max_iter=4, seed=7)
    for k, model in together.items():
        alone = fit_topics(docs, k=k, max_iter=4, seed=7, subsampling_rate=1.0)
        np.testing.assert_allclose(model.topicsMatrix().toArray(), alone.topicsMatrix().toArray(), rtol=1e-6)
        np.testing.assert_allclose(model.estimatedDocConcentration(), alone.estimatedDocConcentration(), rtol=1e-6)
        mixes = [[r[0].toArray() for r in m.transform(docs).select("topicDistribution").collect()] for m in (model, alone)]
        np.testing.assert_allclose(*mixes, atol=1e-6)
