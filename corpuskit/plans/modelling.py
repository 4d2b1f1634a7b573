"""Feature, topic-model and classifier jobs over the labelled English corpus.

The corpus is labelled once, featurized with hashed TF-IDF (IDF fitted on the whole
corpus) and checkpointed; topic models and classifiers fit on
the checkpointed vectors.  All four classifiers share one id-hash split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import LDAModel
from pyspark.ml.feature import IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.keys import fold_of
from corpuskit.functions.text import clean_text as clean, simple_tokens as simple
from corpuskit.operators import classify, coherence, features, metrics, sentiment, snapshots, topic_fits, topics
from corpuskit.plans.corpus import current_tweets, label_corpus, load, with_split
from corpuskit.plans.sql_fragments import ENGLISH_CORPUS, split_bucket_sql
from corpuskit.plans.text_jobs import FILTERED_SQL, SIMPLE_SQL, filtered_words
from corpuskit.session import broadcast_if_small, materialize, scratch_path

NUM_FEATURES = features.NUM_FEATURES


@dataclass
class Featurized:
    """Labelled corpus as vectors: ``tweet_id, created_at, tweet, sentiment, label,
    is_train, words, rawfeatures, features`` (checkpointed), with the fitted IDF model."""

    vectors: DataFrame
    idf_model: IDFModel
    n_docs: int

    def tf_long(self) -> DataFrame:
        return features.vector_to_long(self.vectors, "rawfeatures", "tweet_id", "bucket", "tf")

    def idf_table(self) -> DataFrame:
        """``(bucket, df, idf)`` for buckets found in at least one document.

        Counted from the long-form term counts in Spark, with the same formula as the
        fitted MLlib model: ``ln((N + 1) / (df + 1))``.
        """
        return features.document_frequencies(self.tf_long(), self.n_docs).select(
            F.col("bucket").cast("int"), F.col("df").cast("long"), "idf")

    def long_form(self) -> DataFrame:
        """``(tweet_id, bucket, tf, idf, weight)`` for each positive count."""
        # At most num_features rows: broadcast.
        idf = F.broadcast(self.idf_table().select("bucket", "idf"))
        return self.tf_long().join(idf, "bucket").select("tweet_id", "bucket", "tf", "idf",
                                                         (F.col("tf") * F.col("idf")).alias("weight"))


def featurize(spark: SparkSession, data_dir: str, num_features: int = NUM_FEATURES) -> Featurized:
    corpus = label_corpus(load(spark, data_dir))
    docs = with_split(corpus).select(
        "tweet_id", "created_at", "tweet", "sentiment", sentiment.binarize_label("sentiment").alias("label"), "is_train",
        filtered_words("tweet").alias("words"))
    raw = features.hashing_tf(docs, "words", "rawfeatures", num_features)
    idf_model = features.fit_idf(raw)
    vectors = materialize(idf_model.transform(raw))
    return Featurized(vectors, idf_model, vectors.count())


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed word counts of every current post, one row per post and bucket."""
    cur = current_tweets(spark, data_dir).select("tweet_id", filtered_words("tweet").alias("words"))
    return features.hashed_counts(cur, "words")


def fit_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and IDF of every hashed bucket of the corpus."""
    fz = featurize(spark, data_dir)
    fz.idf_model.write().overwrite().save(scratch_path(spark, "idf-model"))
    return fz.idf_table()


def featurize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights per corpus post and hashed bucket."""
    fz = featurize(spark, data_dir)
    fz.idf_model.write().overwrite().save(scratch_path(spark, "idf-model"))
    return fz.long_form()


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF per corpus post and readable word."""
    corpus = label_corpus(load(spark, data_dir))
    n_docs = corpus.count()
    occ = corpus.select("tweet_id", F.explode(filtered_words("tweet")).alias("word"))
    tf = occ.groupBy("tweet_id", "word").agg(F.count(F.lit(1)).alias("tf"))
    dfs = features.document_frequencies(tf, n_docs, index="word")
    return tf.join(broadcast_if_small(dfs.select("word", "idf")), "word").select(
        "tweet_id", "word", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def _corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = label_corpus(load(spark, data_dir))
    return corpus.select("tweet_id", simple(clean("tweet")).alias("tokens"))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable term index of the corpus, by falling frequency then term."""
    return features.ranked_vocabulary(_corpus_tokens(spark, data_dir), "tokens")


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse vocabulary counts per corpus post, as index and count arrays."""
    toks = _corpus_tokens(spark, data_dir)
    vocab = features.ranked_vocabulary(toks, "tokens")
    return features.count_arrays(toks, "tokens", vocab)


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary counts per corpus post in long form."""
    toks = _corpus_tokens(spark, data_dir)
    vocab = features.ranked_vocabulary(toks, "tokens")
    return features.bag_of_words(toks, "tokens", vocab).select("tweet_id", "term_index", "n")


# ---------------------------------------------------------------------------
# Topic models


@dataclass
class TopicFit:
    model: LDAModel
    mix: DataFrame  # tweet_id, topicDistribution (checkpointed)
    fz: Featurized


def fit_tfidf_topic_model(spark: SparkSession, data_dir: str, k: int = 10, max_iter: int = 10,
                          seed: int = 42, fz: Featurized | None = None) -> TopicFit:
    fz = fz or featurize(spark, data_dir)
    model = topics.fit_topics(fz.vectors, "features", k=k, max_iter=max_iter, seed=seed)
    model.write().overwrite().save(scratch_path(spark, "tfidf-lda"))
    mix = materialize(topics.infer_topics(fz.vectors.select("tweet_id", "features"), model)
                      .select("tweet_id", "topicDistribution"))
    return TopicFit(model, mix, fz)


def fit_tfidf_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten topics over TF-IDF vectors: each topic's ten heaviest buckets."""
    tf = fit_tfidf_topic_model(spark, data_dir)
    d = topics.describe_topics(tf.model, 10)
    return d.select("topic", "rank", F.col("term_index").alias("bucket"), "term_weight")


def infer_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corpus post's mix over the ten TF-IDF topics, in long form."""
    tf = fit_tfidf_topic_model(spark, data_dir)
    return topics.long_mix(tf.mix, "topicDistribution")


def tfidf_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus words behind each top bucket of the TF-IDF topics."""
    tf = fit_tfidf_topic_model(spark, data_dir)
    top = topics.describe_topics(tf.model, 10).select("topic", "rank", F.col("term_index").alias("bucket"))
    words = (tf.fz.vectors.select(F.explode("words").alias("word")).groupBy("word")
             .agg(F.count(F.lit(1)).alias("n")))
    words = features.term_buckets(words, "word")
    # 100 (topic, rank) rows: broadcast.
    return words.join(F.broadcast(top), "bucket").select("topic", "rank", "bucket", "word", "n")


@dataclass
class CountTopics:
    docs: DataFrame  # tweet_id, tokens, features (checkpointed)
    vocabulary: DataFrame


def count_topic_input(spark: SparkSession, data_dir: str) -> CountTopics:
    toks = _corpus_tokens(spark, data_dir)
    vocab = materialize(features.ranked_vocabulary(toks, "tokens"))
    cv = features.count_vectorizer(vocab, "tokens", "features")
    docs = materialize(cv.transform(toks))
    return CountTopics(docs, vocab)


def _topic_words(model: LDAModel, vocab: DataFrame, n: int) -> DataFrame:
    d = topics.describe_topics(model, n)
    # Only the n heaviest terms per topic are looked up in the vocabulary.
    return d.join(vocab.select("term", "term_index"), "term_index").select(
        "topic", "rank", "term", "term_weight")


def fit_count_topics(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five topics over raw word counts, with readable terms."""
    ct = count_topic_input(spark, data_dir)
    model = topic_fits.fit_topic_models(ct.docs, [k], seed=seed)[k]
    model.write().overwrite().save(scratch_path(spark, "count-lda"))
    return _topic_words(model, ct.vocabulary, 10)


@dataclass
class TopicSweep:
    """Count-based topic models of several sizes with their coherence, ``(k, coherence)``."""

    scores: DataFrame
    models: dict[int, LDAModel]

    def best(self) -> DataFrame:
        """``(best_k, coherence)`` of the most coherent model, ties to the fewest topics."""
        return self.scores.orderBy(F.col("coherence").desc_nulls_last(), "k").limit(1).select(F.col("k").alias("best_k"), "coherence")


def sweep_topic_counts(ct: CountTopics, ks=range(2, 11), seed: int = 42, top_terms: int = 20, window: int = 110) -> TopicSweep:
    """Fit a model for each topic count and score it by mean C_v coherence.

    The models are fitted together in shared passes over the input, and all their topics are scored in
    one pass over the corpus (topics keyed by (k, topic)), then averaged per k.
    """
    spark = ct.docs.sparkSession
    models = topic_fits.fit_topic_models(ct.docs, ks, seed=seed)
    terms = snapshots.union_all([_topic_words(model, ct.vocabulary, top_terms).select(
        (F.lit(k * 1000) + F.col("topic")).cast("long").alias("topic"), "term") for k, model in models.items()])
    found = coherence.topic_coherence(ct.docs, "tokens", materialize(terms), window=window)
    per_k = found.groupBy(F.floor(F.col("topic") / 1000).cast("int").alias("k")).agg(F.avg("coherence").alias("coherence"))
    grid = spark.createDataFrame([(k,) for k in models], "k int")
    return TopicSweep(materialize(grid.join(per_k, "k", "left").select("k", "coherence")), models)


def coherence_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean C_v coherence of count-based topic models with 2 to 10 topics."""
    return sweep_topic_counts(count_topic_input(spark, data_dir)).scores


def best_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic count with the highest coherence, ties to the smallest."""
    return sweep_topic_counts(count_topic_input(spark, data_dir)).best()


@dataclass
class TopicExplorer:
    """What a topic explorer shows of a model, stored in ``folder`` beside the model itself.

    ``model``, ``term-shares`` (topic, term, phi), ``topic-mixes`` (tweet_id, topic, probability),
    ``topic-distances`` (topic_a, topic_b, js) and ``panels``.
    """

    folder: str
    panels: DataFrame


def explore_topics(ct: CountTopics, model: LDAModel, relevance: float = 0.6, n_terms: int = 10) -> TopicExplorer:
    """Each topic's most relevant terms, its share of all tokens, and its nearest topic.

    A topic's probabilities over all terms, each post's mix and all distances are kept as tables.
    """
    spark = ct.docs.sparkSession
    folder = scratch_path(spark, "topic-explorer")
    model.save(f"{folder}/model")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    phi = kept(topics.term_shares(spark, f"{folder}/model", ct.vocabulary), "term-shares")
    inferred = topics.infer_topics(ct.docs.select("tweet_id", "tokens", "features"), model)
    mixes = kept(inferred.select("tweet_id", F.size("tokens").alias("n_tokens"), F.posexplode(vector_to_array("topicDistribution")).alias(
        "topic", "probability")), "topic-mixes")
    distances = kept(topics.topic_distances(phi), "topic-distances")
    sizes = mixes.groupBy("topic").agg(F.try_divide(F.sum(F.col("n_tokens") * F.col("probability")), F.sum("n_tokens")).alias("topic_share"))
    total = ct.vocabulary.agg(F.sum("tf")).scalar()
    term_share = ct.vocabulary.select("term", (F.col("tf") / total).alias("corpus_share"))
    top = topics.topic_term_relevance(phi, sizes.select("topic", F.col("topic_share").alias("p_topic")),
                                      term_share.withColumnRenamed("corpus_share", "p_term"), relevance, n_terms)
    panels = top.join(phi, ["topic", "term"]).join(term_share, "term").join(sizes, "topic").join(topics.nearest_topics(distances), "topic", "left")
    return TopicExplorer(folder, kept(panels.select(
        "topic", "rank", "term", F.col("phi").alias("term_share"), "corpus_share", "relevance", "topic_share", "nearest_topic",
        F.col("js").alias("nearest_js")), "panels"))


def explore_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explorer's panels for the word-count topic model with the most coherent number of topics."""
    ct = count_topic_input(spark, data_dir)
    sweep = sweep_topic_counts(ct)
    return explore_topics(ct, sweep.models[sweep.best().first()["best_k"]]).panels


# ---------------------------------------------------------------------------
# Classifiers


def _train_rows(fz: Featurized) -> DataFrame:
    return fz.vectors.where(F.col("is_train"))


def fit_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-regression coefficients fitted on the training side."""
    fz = featurize(spark, data_dir)
    model = classify.fit_classifier(_train_rows(fz))
    model.write().overwrite().save(scratch_path(spark, "lr-base"))
    return classify.coefficients(spark, model)


def predict_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, class-1 probability and prediction for every corpus post."""
    fz = featurize(spark, data_dir)
    model = classify.fit_classifier(_train_rows(fz))
    return classify.predict(fz.vectors, model).select("tweet_id", "is_train", "margin", "probability",
                                                      "prediction")


def _with_folds(train: DataFrame, folds: int = 10) -> DataFrame:
    return train.withColumn("fold", fold_of("tweet_id", folds))


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold of every training post, from the id hash."""
    corpus = label_corpus(load(spark, data_dir), persist=False)
    train = with_split(corpus).where(F.col("is_train"))
    return _with_folds(train).select("tweet_id", "fold")


def cross_validate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 10-fold accuracy of each point of the logistic-regression grid."""
    fz = featurize(spark, data_dir)
    train = materialize(_with_folds(_train_rows(fz)).select("tweet_id", "features", "label", "fold"))
    return classify.cross_validate(train)


def best_grid_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning grid point."""
    return classify.best_params(cross_validate_grid(spark, data_dir))


@dataclass
class TrainedModel:
    """A fitted classifier, saved as ``model`` in ``folder`` beside its report and fold scores."""

    name: str
    folder: str
    predictions: DataFrame  # tweet_id, label, probability, prediction (+ params)
    train_predictions: DataFrame
    cv: DataFrame | None = None

    def report(self) -> DataFrame:
        """Label counts and metrics of the training and the test side, one row each."""
        spark = self.predictions.sparkSession
        sides = {"train": self.train_predictions, "test": self.predictions}
        scored = snapshots.union_all([df.select("label", "prediction", F.lit(side).alias("side")) for side, df in sides.items()])
        hit, called = F.col("prediction") == F.col("label"), F.col("prediction") == 1
        counts = scored.groupBy("side").agg(
            F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"),
            F.count_if(hit).alias("hits"), F.count_if(called).alias("called"), F.count_if(hit & called).alias("found"))
        rows = spark.createDataFrame([(side,) for side in sides], "side string").join(counts, "side", "left").na.fill(0)
        share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
        return rows.select(
            F.lit(self.name).alias("model"), "side", F.col("n0").alias("n_label_0"), F.col("n1").alias("n_label_1"),
            F.try_divide("hits", F.col("n0") + F.col("n1")).alias("accuracy"), share(F.col("found"), F.col("called")).alias("precision"),
            share(F.col("found"), F.col("n1")).alias("recall"), share(2 * F.col("found"), F.col("called") + F.col("n1")).alias("f1"),
            F.lit(f"{self.folder}/model").alias("model_path"))

    def save_reports(self) -> None:
        self.report().write.parquet(f"{self.folder}/report")
        if self.cv is not None:
            self.cv.write.parquet(f"{self.folder}/fold-scores")


def _topic_vectors(fz: Featurized, mix: DataFrame) -> DataFrame:
    joined = fz.vectors.join(mix, "tweet_id")
    return features.assemble(joined, ["features", "topicDistribution"], "enhancedFeatures")


def _train_and_score(spark, name: str, rows: DataFrame, features_col: str, tune: bool,
                     parallelism: int = 4) -> TrainedModel:
    train = rows.where(F.col("is_train"))
    test = rows.where(~F.col("is_train"))
    cv = None
    params = {"max_iter": 100, "reg_param": 0.0, "elastic_net_param": 0.0}
    if tune:
        folds = materialize(_with_folds(train).select("tweet_id", features_col, "label", "fold"))
        cv = classify.cross_validate(folds, features_col, "label", "fold", parallelism=parallelism)
        best = classify.best_params(cv).first()
        params = {"max_iter": int(best["max_iter"]), "reg_param": float(best["reg_param"]),
                  "elastic_net_param": float(best["elastic_net_param"])}
    model = classify.fit_classifier(train, features_col, "label", **params)
    folder = scratch_path(spark, f"classifier-{name}")
    model.save(f"{folder}/model")
    scored = classify.predict(test, model).select("tweet_id", "label", "probability", "prediction")
    train_scored = classify.predict(train, model).select("tweet_id", "label", "probability", "prediction")
    if tune:
        scored = scored.withColumn("reg_param", F.lit(params["reg_param"])).withColumn(
            "elastic_net_param", F.lit(params["elastic_net_param"])).withColumn(
            "max_iter", F.lit(params["max_iter"]).cast("int"))
    trained = TrainedModel(name, folder, scored, train_scored, cv)
    trained.save_reports()
    return trained


def train_model(spark: SparkSession, data_dir: str, use_topics: bool, tune: bool,
                fz: Featurized | None = None, topic_fit: TopicFit | None = None) -> TrainedModel:
    fz = fz or featurize(spark, data_dir)
    name = ("topic_" if use_topics else "") + ("tuned" if tune else "base")
    if use_topics:
        topic_fit = topic_fit or fit_tfidf_topic_model(spark, data_dir, fz=fz)
        rows = materialize(_topic_vectors(fz, topic_fit.mix).select(
            "tweet_id", "label", "is_train", "enhancedFeatures"))
        return _train_and_score(spark, name, rows, "enhancedFeatures", tune)
    return _train_and_score(spark, name, fz.vectors.select("tweet_id", "label", "is_train", "features"),
                            "features", tune)


def train_base_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on TF-IDF: test-side predictions."""
    return train_model(spark, data_dir, use_topics=False, tune=False).predictions


def train_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on TF-IDF plus the ten-topic mix: test-side predictions."""
    return train_model(spark, data_dir, use_topics=True, tune=False).predictions


def tune_base_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-searched logistic regression on TF-IDF: test-side predictions and winner."""
    return train_model(spark, data_dir, use_topics=False, tune=True).predictions


def tune_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-searched logistic regression on TF-IDF plus topics: test-side predictions."""
    return train_model(spark, data_dir, use_topics=True, tune=True).predictions


def train_all(spark: SparkSession, data_dir: str) -> dict[str, TrainedModel]:
    """All four classifiers on the same vectors, topics and split."""
    fz = featurize(spark, data_dir)
    topic_fit = fit_tfidf_topic_model(spark, data_dir, fz=fz)
    runs = [train_model(spark, data_dir, use_topics, tune, fz, topic_fit) for tune in (False, True) for use_topics in (False, True)]
    return {run.name: run for run in runs}


def train_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts and metrics of all four classifiers on both sides of the split, and where each is saved."""
    return spark.read.parquet(*[f"{run.folder}/report" for run in train_all(spark, data_dir).values()])


def compare_topic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four models on one split, with what topic features add."""
    runs = train_all(spark, data_dir)
    preds = None
    for name, run in runs.items():
        p = run.predictions.select("tweet_id", "label", "probability", "prediction").withColumn("model", F.lit(name))
        preds = p if preds is None else preds.unionByName(p)
    comp = metrics.model_comparison(preds, "model", "label", "probability", "prediction")
    comp = materialize(comp.withColumnRenamed("n_rows", "n_test"))
    rows = {r["model"]: r for r in comp.collect()}

    def gain(a, b, col):
        if a in rows and b in rows and rows[a][col] is not None and rows[b][col] is not None:
            return rows[a][col] - rows[b][col]
        return None

    extra = [
        ("base", None, None),
        ("topic", None if gain("topic", "base", "accuracy") is None else 100 * gain("topic", "base", "accuracy"),
         gain("topic", "base", "f1")),
        ("tuned", None, None),
        ("topic_tuned", None if gain("topic_tuned", "tuned", "accuracy") is None
         else 100 * gain("topic_tuned", "tuned", "accuracy"), gain("topic_tuned", "tuned", "weighted_f1")),
    ]
    gains = spark.createDataFrame(extra, "model string, accuracy_gain_pp double, f1_gain double")
    return comp.join(gains, "model", "left").select(
        "model", "n_test", "accuracy", "precision", "recall", "f1", "weighted_f1", "auc",
        "accuracy_gain_pp", "f1_gain")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_TOKS = ENGLISH_CORPUS + f""",
toks AS (SELECT tweet_id, {SIMPLE_SQL.format(col="tweet")} AS tokens FROM corpus),
occ AS (SELECT tweet_id, unnest(tokens) AS term FROM toks),
voc AS (SELECT term, count(*) AS tf, count(DISTINCT tweet_id) AS df FROM occ GROUP BY term),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_index, tf, df
          FROM voc QUALIFY term_index < 262144),
bow AS (SELECT o.tweet_id, v.term_index, count(*) AS n FROM occ o JOIN vocab v USING (term) GROUP BY ALL)
"""

BUILD_VOCABULARY_SQL = _TOKS + "SELECT term, term_index, tf, df FROM vocab"

BAG_OF_WORDS_SQL = _TOKS + "SELECT tweet_id, term_index, n FROM bow"

COUNT_VECTORS_SQL = _TOKS + """SELECT t.tweet_id,
  coalesce(list(b.term_index ORDER BY b.term_index) FILTER (WHERE b.term_index IS NOT NULL), []) AS indices,
  coalesce(list(CAST(b.n AS DOUBLE) ORDER BY b.term_index) FILTER (WHERE b.term_index IS NOT NULL), []) AS counts
FROM toks t LEFT JOIN bow b USING (tweet_id) GROUP BY t.tweet_id"""

TFIDF_WEIGHTS_SQL = ENGLISH_CORPUS + f""",
occ AS (SELECT tweet_id, unnest({FILTERED_SQL.format(col="tweet")}) AS word FROM corpus),
tf AS (SELECT tweet_id, word, count(*) AS tf FROM occ GROUP BY ALL),
dfs AS (SELECT word, count(*) AS df FROM tf GROUP BY word)
SELECT tweet_id, word, tf, ln(((SELECT count(*) FROM corpus) + 1) / (df + 1)) AS idf,
  tf * ln(((SELECT count(*) FROM corpus) + 1) / (df + 1)) AS weight
FROM tf JOIN dfs USING (word)"""

ASSIGN_CV_FOLDS_SQL = ENGLISH_CORPUS + f"""SELECT tweet_id, {split_bucket_sql(salt='42:fold:', modulus=10)} AS fold
FROM corpus WHERE {split_bucket_sql()} < 7000"""

REFERENCE_SQL = {
    "build_vocabulary": BUILD_VOCABULARY_SQL,
    "bag_of_words": BAG_OF_WORDS_SQL,
    "count_vectors": COUNT_VECTORS_SQL,
    "tfidf_weights": TFIDF_WEIGHTS_SQL,
    "assign_cv_folds": ASSIGN_CV_FOLDS_SQL,
}

JOBS = [
    "hashed_term_counts", "fit_idf", "featurize_corpus", "fit_tfidf_topics", "infer_topic_mix",
    "tfidf_topic_words", "fit_count_topics", "coherence_sweep", "best_topic_count", "explore_topic_model",
    "fit_sentiment_classifier", "predict_sentiment", "cross_validate_grid", "best_grid_params",
    "train_base_classifier", "train_topic_classifier", "tune_base_classifier", "tune_topic_classifier",
    "compare_topic_features", "train_test_report",
]
