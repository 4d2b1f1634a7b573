"""What positive posts are about, and a classifier tuned by the area under its ROC curve."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.keys import fold_of
from corpuskit.functions.time import utc_date
from corpuskit.operators import classify, features, sentiment, topics
from corpuskit.plans.corpus import label_corpus, load
from corpuskit.plans.modelling import featurize, fit_tfidf_topic_model
from corpuskit.plans.sql_fragments import ENGLISH_CORPUS
from corpuskit.plans.text_jobs import FILTERED_SQL, filtered_words
from corpuskit.session import materialize, scratch_path


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much likelier each word is in positive posts than in others, and whether the lexicon has it.

    Half a post is added to every count, so no odds are zero or endless.
    """
    inputs = load(spark, data_dir)
    corpus = label_corpus(inputs)
    positive = F.col("sentiment") == sentiment.POSITIVE
    n_positive, n_other = corpus.agg(F.count_if(positive), F.count_if(~positive)).first()
    words = corpus.select("sentiment", F.explode(F.array_distinct(filtered_words("tweet"))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if(positive).alias("n_positive"), F.count_if(~positive).alias("n_other"))
    a, c = F.col("n_positive") + 0.5, F.col("n_other") + 0.5
    b, d = F.lit(n_positive + 1) - a, F.lit(n_other + 1) - c
    terms = inputs.lexicon.select(F.col("term").alias("word")).distinct().withColumn("found", F.lit(True))
    return counts.join(terms, "word", "left").select(
        "word", "n_positive", "n_other", (a * d / (b * c)).alias("odds_ratio"),
        F.sqrt(1 / a + 1 / b + 1 / c + 1 / d).alias("log_error"), F.coalesce("found", F.lit(False)).alias("in_lexicon"))


def topic_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each topic per day, and the share of it that positive posts hold."""
    fz = featurize(spark, data_dir)
    mix = topics.long_mix(fit_tfidf_topic_model(spark, data_dir, fz=fz).mix)
    weighted = F.exists(features.sparse_parts("features")["values"], lambda weight: weight > 0)
    posts = fz.vectors.where(weighted).select("tweet_id", utc_date("created_at").alias("day"), (F.col("sentiment") == sentiment.POSITIVE).alias("positive"))
    days = posts.join(mix, "tweet_id").groupBy("day", "topic").agg(
        F.count(F.lit(1)).alias("n_tweets"), F.count_if("positive").alias("n_positive"), F.sum("probability").alias("topic_weight"),
        F.sum(F.when(F.col("positive"), F.col("probability")).otherwise(0.0)).alias("positive_weight"))
    return days.withColumn("positive_share", F.try_divide("positive_weight", "topic_weight"))


def _area(scored: DataFrame) -> float:
    """Exact area under the ROC curve; tied probabilities are one point."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label", numBins=0).evaluate(scored)


def _fit(train: DataFrame, point: dict) -> tuple[IDFModel, LogisticRegressionModel]:
    idf = features.fit_idf(train)
    return idf, classify.fit_classifier(idf.transform(train), max_iter=point["maxIter"], reg_param=point["regParam"],
                                        elastic_net_param=point["elasticNetParam"], check=False)


def cross_validated_areas(train: DataFrame, parallelism: int = 4) -> DataFrame:
    """Mean area under the ROC curve of every grid point over the folds of ``train``.

    Document frequencies are counted on the fitted folds only.  A fold is skipped when it, or all others
    together, hold a single label.
    """
    counts = {r["fold"]: (r["n0"], r["n1"]) for r in train.groupBy("fold").agg(
        F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")).collect()}
    both = [sum(c[label] for c in counts.values()) for label in (0, 1)]
    folds = sorted(f for f, c in counts.items() if all(0 < c[label] < both[label] for label in (0, 1)))
    if not folds:
        raise classify.SingleClassError("no fold and its remainder hold both labels")
    points = classify.grid_points()

    def area(task: tuple[dict, int]) -> float:
        idf, model = _fit(train.where(F.col("fold") != task[1]), task[0])
        return _area(model.transform(idf.transform(train.where(F.col("fold") == task[1]))))

    with ThreadPoolExecutor(parallelism) as pool:
        areas = list(pool.map(area, [(p, f) for p in points for f in folds]))
    rows = [(i, p["regParam"], p["elasticNetParam"], p["maxIter"], sum(areas[i * len(folds): (i + 1) * len(folds)]) / len(folds))
            for i, p in enumerate(points)]
    return train.sparkSession.createDataFrame(
        rows, "grid_index int, reg_param double, elastic_net_param double, max_iter int, mean_area double")


def tune_by_roc_area(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Test-side predictions of the classifier whose settings have the best cross-validated ROC area.

    ``folder`` receives the model, its document frequencies, the grid's areas and the test side's;
    by default it is a new one in the checkpoint folder.
    """
    folder = folder or scratch_path(spark, "classifier-by-area")
    rows = featurize(spark, data_dir).vectors.select("tweet_id", "label", "is_train", "rawfeatures")
    train = materialize(rows.where("is_train").withColumn("fold", fold_of("tweet_id", 10)))
    grid = cross_validated_areas(train)
    grid.write.parquet(f"{folder}/grid")
    best = grid.orderBy(F.col("mean_area").desc(), "grid_index").first()
    idf, model = _fit(train, {"regParam": best["reg_param"], "elasticNetParam": best["elastic_net_param"], "maxIter": best["max_iter"]})
    idf.save(f"{folder}/idf")
    model.save(f"{folder}/model")
    test = idf.transform(rows.where("NOT is_train"))
    spark.createDataFrame([(_area(model.transform(test)),)], "test_area double").write.parquet(f"{folder}/test")
    return classify.predict(test, model).select(
        "tweet_id", "label", "probability", "prediction", F.lit(best["reg_param"]).alias("reg_param"),
        F.lit(best["elastic_net_param"]).alias("elastic_net_param"), F.lit(best["max_iter"]).cast("int").alias("max_iter"))


DISTINCTIVE_WORDS_SQL = ENGLISH_CORPUS + f""",
w AS (SELECT sentiment_folded AS s, unnest(list_distinct({FILTERED_SQL.format(col="tweet")})) AS word FROM corpus),
n AS (SELECT count(*) FILTER (WHERE sentiment_folded = 1) AS p, count(*) FILTER (WHERE sentiment_folded = 2) AS r FROM corpus),
g AS (SELECT word, count(*) FILTER (WHERE s = 1) AS n_positive, count(*) FILTER (WHERE s = 2) AS n_other FROM w GROUP BY word),
o AS (SELECT *, n_positive + 0.5::DOUBLE AS a, p - n_positive + 0.5::DOUBLE AS b, n_other + 0.5::DOUBLE AS c, r - n_other + 0.5::DOUBLE AS d FROM g, n)
SELECT word, n_positive, n_other, a * d / (b * c) AS odds_ratio, sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS log_error,
  word IN (SELECT term FROM lexicon_terms) AS in_lexicon FROM o"""

REFERENCE_SQL = {"distinctive_words": DISTINCTIVE_WORDS_SQL}

JOBS = ["topic_sentiment_by_day", "tune_by_roc_area"]
