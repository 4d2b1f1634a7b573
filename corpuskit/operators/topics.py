"""Topic models and the tables a topic explorer shows.

Fitting uses MLlib's LDA.  The explorer tables are long-form joins and aggregations:

* ``dominant_topic`` / ``top_documents_per_topic``: each document's likeliest topic,
  and each topic's most devoted documents (ranked per topic, so work spreads by topic
  and the per-topic ranking keeps only ``n`` rows per task before its shuffle).
* ``topic_prevalence``: each topic's share of all tokens, ``sum(len * theta) / sum(len)``.
* ``topic_term_relevance``: relevance ``lam ln(phi) + (1 - lam) ln(phi / p)`` and term
  saliency ``p * sum_t p(t|w) ln(p(t|w) / p(t))``.
* ``topic_distances``: Jensen-Shannon divergence between topics' term distributions.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_array(df: DataFrame, col: str) -> Column:
    if isinstance(df.schema[col].dataType, T.ArrayType):
        return F.col(col)
    return vector_to_array(F.col(col))


def dominant_topic(df: DataFrame, mix_col: str = "topicDistribution") -> DataFrame:
    """Add ``topic`` (ties to the lowest) and ``probability``; null for an all-zero mix."""
    arr = _as_array(df, mix_col)
    best = F.array_max(arr)
    topic = F.when(best > 0, F.array_position(arr, best) - 1).cast("int")
    return df.withColumn("probability", F.when(best > 0, best)).withColumn("topic", topic)


def long_mix(df: DataFrame, mix_col: str = "topicDistribution", id_col: str = "tweet_id") -> DataFrame:
    """``(id, topic, probability)``: one row per document and topic."""
    arr = _as_array(df, mix_col)
    return df.select(id_col, F.posexplode(arr).alias("topic", "probability")).withColumn(
        "topic", F.col("topic").cast("int"))


def top_documents_per_topic(df: DataFrame, mix_col: str = "topicDistribution", n: int = 5,
                            id_col: str = "tweet_id") -> DataFrame:
    """``(topic, rank, id, probability)``: the ``n`` documents with the highest share of
    each topic, ties to the lower id."""
    rows = long_mix(df, mix_col, id_col)
    w = Window.partitionBy("topic").orderBy(F.col("probability").desc(), F.col(id_col))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("topic", F.col("rank").cast("int"), id_col, "probability")


def topic_prevalence(df: DataFrame, mix_col: str, length_col: str,
                     id_col: str = "tweet_id") -> DataFrame:
    """``(topic, prevalence)``: token-weighted share of each topic; null if no tokens."""
    rows = df.select(F.col(length_col).alias("_len"), F.posexplode(_as_array(df, mix_col)).alias("topic", "p"))
    agg = rows.groupBy("topic").agg(F.sum(F.col("_len") * F.col("p")).alias("_w"), F.sum("_len").alias("_l"))
    return agg.select(F.col("topic").cast("int"), F.try_divide(F.col("_w"), F.col("_l")).alias("prevalence"))


def topic_term_relevance(phi: DataFrame, topic_share: DataFrame, term_share: DataFrame,
                         lam: float = 0.6, r: int = 10) -> DataFrame:
    """``(topic, rank, term, relevance, saliency)`` for the top ``r`` terms per topic.

    ``phi`` is ``(topic, term, phi)``, ``topic_share`` ``(topic, p_topic)`` and
    ``term_share`` ``(term, p_term)``.
    """
    j = phi.join(F.broadcast(topic_share), "topic").join(term_share, "term")
    joint = F.col("phi") * F.col("p_topic")
    j = j.withColumn("_joint", joint)
    per_term = Window.partitionBy("term")
    j = j.withColumn("_p_t_w", F.col("_joint") / F.sum("_joint").over(per_term))
    sal = j.groupBy("term").agg(
        (F.first("p_term") * F.sum(F.col("_p_t_w") * F.log(F.col("_p_t_w") / F.col("p_topic")))).alias("saliency"))
    rel = j.select("topic", "term", (lam * F.log("phi") + (1 - lam) * F.log(F.col("phi") / F.col("p_term")))
                   .alias("relevance"))
    w = Window.partitionBy("topic").orderBy(F.col("relevance").desc(), F.col("term"))
    ranked = rel.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= r)
    return ranked.join(sal, "term").select("topic", F.col("rank").cast("int"), "term", "relevance", "saliency")


def topic_distances(phi: DataFrame) -> DataFrame:
    """``(topic_a, topic_b, js)`` for each topic pair a < b: Jensen-Shannon divergence
    of their term distributions, natural logs.  Pairs of topics are a fixed number
    (k choose 2); the self-join is on term."""
    a = phi.select(F.col("topic").alias("topic_a"), "term", F.col("phi").alias("pa"))
    b = phi.select(F.col("topic").alias("topic_b"), "term", F.col("phi").alias("pb"))
    j = a.join(b, "term").where(F.col("topic_a") < F.col("topic_b"))
    m = (F.col("pa") + F.col("pb")) / 2
    kl = (F.when(F.col("pa") > 0, F.col("pa") * F.log(F.col("pa") / m)).otherwise(0.0)
          + F.when(F.col("pb") > 0, F.col("pb") * F.log(F.col("pb") / m)).otherwise(0.0))
    return j.groupBy("topic_a", "topic_b").agg((0.5 * F.sum(kl)).alias("js"))


# ---------------------------------------------------------------------------
# Fitting


def fit_topics(df: DataFrame, features_col: str = "features", k: int = 10, max_iter: int = 10,
               seed: int = 42, optimizer: str = "online", subsampling_rate: float = 0.05) -> LDAModel:
    """Fit LDA with MLlib (online variational Bayes on 5% of rows per iteration by default)."""
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer=optimizer, featuresCol=features_col)
    if optimizer == "online":
        lda = lda.setSubsamplingRate(subsampling_rate)
    return lda.fit(df)


def describe_topics(model: LDAModel, n: int = 10) -> DataFrame:
    """``(topic, rank, term_index, term_weight)``: the heaviest terms per topic."""
    desc = model.describeTopics(maxTermsPerTopic=n)
    z = desc.select("topic", F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "z"))
    return z.select(F.col("topic").cast("int"), (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("z.termIndices").cast("int").alias("term_index"),
                    F.col("z.termWeights").alias("term_weight"))


def term_shares(spark: SparkSession, path: str, vocabulary: DataFrame) -> DataFrame:
    """``(topic, term, phi)``: each topic's probability of every term, from the model saved at ``path``.

    ``vocabulary`` is the ``(term, term_index)`` table that the model was fitted on.  The weights are
    read from the saved model by Spark and don't pass through the caller's process.
    """
    # A column-major matrix: all terms of the first topic, then those of the second, and so on.
    matrix = spark.read.parquet(f"{path}/data").select(F.unwrap_udt("topicsMatrix").alias("_m"))
    weights = matrix.select("_m.numRows", F.posexplode("_m.values").alias("_i", "weight")).select(
        F.floor(F.col("_i") / F.col("numRows")).cast("int").alias("topic"), (F.col("_i") % F.col("numRows")).alias("term_index"), "weight")
    total = weights.groupBy("topic").agg(F.sum("weight").alias("_total"))
    shares = weights.join(total, "topic").join(vocabulary.select("term", "term_index"), "term_index")
    return shares.select("topic", "term", (F.col("weight") / F.col("_total")).alias("phi"))


def nearest_topics(distances: DataFrame) -> DataFrame:
    """``(topic, nearest_topic, js)`` from a table of ``topic_distances``, ties to the lower topic."""
    ways = distances.select(F.col("topic_a").alias("topic"), F.col("topic_b").alias("other"), "js").unionByName(
        distances.select(F.col("topic_b").alias("topic"), F.col("topic_a").alias("other"), "js"))
    nearest = ways.groupBy("topic").agg(F.min(F.struct("js", "other")).alias("_near"))
    return nearest.select("topic", F.col("_near.other").alias("nearest_topic"), F.col("_near.js").alias("js"))


def infer_topics(df: DataFrame, model: LDAModel) -> DataFrame:
    """Add the model's ``topicDistribution`` (all zeros for a document without terms)."""
    return model.transform(df)
