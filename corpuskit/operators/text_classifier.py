"""A sentiment classifier from raw text to prediction as one saved model.

Every step is a stage of an MLlib pipeline model: cleaning, words without stop words, hashed
counts, document frequencies, topic mix and logistic regression.  Whoever loads the model needs
PySpark alone, and can't score text that was prepared in another way.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer, StopWordsRemover, Tokenizer, VectorAssembler
from pyspark.sql import DataFrame

from corpuskit.functions.stopwords import ENGLISH_STOP_WORDS
from corpuskit.functions.text import ASCII_SPACE
from corpuskit.operators.classify import check_two_classes, fit_classifier
from corpuskit.operators.features import NUM_FEATURES, fit_idf, vector_element
from corpuskit.operators.topics import fit_topics
from corpuskit.session import materialize


def _preparation(num_features: int) -> list[Transformer]:
    """From ``text`` to hashed word counts, as the cleaning and word functions of this library make them."""
    clean = rf"lower(regexp_replace(regexp_replace(coalesce(text, ''), r'[^a-zA-Z \t\n\x0B\f\r]', ''), r'{ASCII_SPACE}+', ' '))"
    return [
        SQLTransformer(statement=f"SELECT *, {clean} AS _clean FROM __THIS__"),
        Tokenizer(inputCol="_clean", outputCol="_words"),
        # A leading space makes an empty word.
        StopWordsRemover(inputCol="_words", outputCol="_kept", stopWords=[*ENGLISH_STOP_WORDS, ""]),
        HashingTF(inputCol="_kept", outputCol="_counts", numFeatures=num_features),
    ]


def fit_text_classifier(train: DataFrame, topics: int = 10, num_features: int = NUM_FEATURES, seed: int = 42) -> PipelineModel:
    """Fit all stages on ``train`` (``text``, ``label``) and nothing else.

    With ``topics=0`` the regression sees the word weights only.
    """
    check_two_classes(train)
    stages = _preparation(num_features)
    counts = materialize(PipelineModel(stages).transform(train.select("text", "label")).select("_counts", "label"))
    stages.append(fit_idf(counts, "_counts", "_weights"))
    rows = stages[-1].transform(counts)
    features = "_weights"
    if topics:
        stages.append(fit_topics(rows, "_weights", k=topics, seed=seed))
        stages.append(VectorAssembler(inputCols=["_weights", "topicDistribution"], outputCol="_features"))
        features = "_features"
        rows = materialize(PipelineModel(stages[-2:]).transform(rows).select(features, "label"))
    stages.append(fit_classifier(rows, features, check=False))
    return PipelineModel(stages)


def score_texts(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` (with a ``text`` column) and the model's ``probability`` of label 1 and ``prediction``."""
    return model.transform(rows).select(*rows.columns, vector_element("probability", 1).alias("probability"), "prediction")
