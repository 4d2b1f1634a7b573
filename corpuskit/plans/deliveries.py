"""Jobs for newly delivered exports: keep stored sentiment labels current, and score posts with a saved classifier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import IDFModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuskit.operators import classify, features, language, sentiment
from corpuskit.plans import modelling
from corpuskit.plans.corpus import Inputs, load
from corpuskit.plans.ingest import (
    ingest_tweet_exports, load_exports, newest_per_post, snapshot_candidates_from_exports, snapshot_candidates_from_table,
)
from corpuskit.plans.text_jobs import filtered_words
from corpuskit.session import scratch_path
from corpuskit.sources import exports, tables, versioned

LABEL_SCHEMA = ("tweet_id long, polarity double, sentiment int, english boolean, collected_at timestamp, origin string, "
                "_file_id long, _record_no int")


def _newness(side: str) -> Column:
    """Snapshots in the order in which a later one replaces an earlier one."""
    return F.struct(F.col(f"{side}.collected_at"), (F.col(f"{side}.origin") == "export").alias("export"),
                    F.col(f"{side}._file_id"), F.col(f"{side}._record_no"))


def refresh_labels(path: str, candidates: DataFrame, inputs: Inputs, buckets: int = 64) -> DataFrame:
    """Take snapshots into the label table at ``path`` and return its English posts.

    Only posts that are new, or newer than the stored ones, are labelled.  Posts in other languages or
    without text stay in the table as rows without a label, so an older snapshot that comes later
    can't bring back what a newer one removed.
    """
    spark = candidates.sparkSession
    rows = newest_per_post(candidates).withColumn("_bucket", F.pmod(F.xxhash64("tweet_id"), F.lit(buckets)).cast("int"))
    stored = versioned.read_buckets(spark, path, spark.createDataFrame([], LABEL_SCHEMA).schema)
    fresh = rows.alias("new").join(stored.alias("old"), F.col("new.tweet_id") == F.col("old.tweet_id"), "left").where(
        F.col("old.tweet_id").isNull() | (_newness("new") > _newness("old"))).select("new.*")
    known = language.detect_language(fresh, inputs.function_words).withColumn("english", F.col("lang") == "en")
    labelled = sentiment.label_sentiment(known, inputs.lexicon, inputs.modifiers).select(
        "tweet_id", *[F.when(F.col("english"), F.col(c)).alias(c) for c in ("polarity", "sentiment")],
        "english", "collected_at", "origin", "_file_id", "_record_no", "_bucket")
    changes = scratch_path(spark, "label-changes")
    labelled.write.parquet(changes)
    changes = spark.read.schema(labelled.schema).parquet(changes)
    touched = changes.select("_bucket").distinct()
    kept = stored.join(touched, "_bucket", "left_semi").join(changes, "tweet_id", "left_anti")
    versioned.write_buckets(kept.select(*changes.columns).unionByName(changes), path)
    return versioned.read_buckets(spark, path, stored.drop("_bucket").schema).where("english").select(
        "tweet_id", "polarity", "sentiment", "collected_at", "origin")


def refresh_tweet_labels(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Sentiment of every English post, kept in the table at ``target`` while exports arrive.

    The table starts from the collected snapshots and then takes in the exports' valid records.
    Without a target it is a new one in the checkpoint folder.
    """
    target = target or scratch_path(spark, "labels")
    inputs = load(spark, data_dir)
    refresh_labels(target, snapshot_candidates_from_table(inputs.tweets), inputs)
    return refresh_labels(target, snapshot_candidates_from_exports(ingest_tweet_exports(spark, data_dir)), inputs)


def save_sentiment_classifier(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Fit the sentiment classifier on the corpus; save it and the document frequencies in ``folder``."""
    fz = modelling.featurize(spark, data_dir)
    classify.fit_classifier(fz.vectors.where("is_train")).save(f"{folder}/model")
    fz.idf_model.save(f"{folder}/idf")
    return folder


def score_new_exports(spark: SparkSession, data_dir: str, classifier: str | None = None, target: str | None = None) -> DataFrame:
    """Score the English posts that only the exports hold, beside the lexicon's own label.

    ``classifier`` is a folder that ``save_sentiment_classifier`` wrote; without one a classifier is fitted
    and saved first.  Scores are written to ``target``, by default in the checkpoint folder.
    """
    classifier = classifier or save_sentiment_classifier(spark, data_dir, scratch_path(spark, "sentiment-classifier"))
    inputs = load(spark, data_dir)
    records = ingest_tweet_exports(spark, data_dir).join(inputs.tweets.select("tweet_id"), "tweet_id", "left_anti")
    posts = newest_per_post(snapshot_candidates_from_exports(records))
    english = language.detect_language(posts, inputs.function_words).where("lang = 'en'")
    labelled = sentiment.label_sentiment(english, inputs.lexicon, inputs.modifiers)
    docs = labelled.select("tweet_id", sentiment.binarize_label(sentiment.fold_neutral("sentiment")).alias("label"), filtered_words("tweet").alias("words"))
    vectors = IDFModel.load(f"{classifier}/idf").transform(features.hashing_tf(docs, "words"))
    scored = classify.predict(vectors, LogisticRegressionModel.load(f"{classifier}/model"))
    target = target or scratch_path(spark, "export-scores")
    scored.select("tweet_id", "label", "probability", "prediction").write.parquet(target)
    return spark.read.parquet(target)


def delivery_report(files: DataFrame, valid: DataFrame, broken: DataFrame, tweets: DataFrame) -> DataFrame:
    """What each file of ``files`` brought: broken and repeated records, and posts by what was known before it.

    Known are the posts in ``tweets`` and in files exported earlier.  A post is newer if the file's latest snapshot
    of it is later than all known ones.  ``valid`` and ``broken`` are the files' records.
    """
    distinct = valid.groupBy("file_id", *exports.EXPORT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    posts = distinct.groupBy("file_id", "tweet_id").agg(
        F.max("collected_at").alias("latest"), F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("n_repeated"))
    stored = tweets.groupBy("tweet_id").agg(F.max("collected_at").alias("_stored"), F.lit(True).alias("_is_stored"))
    # A post has at most one row per file here.
    earlier = Window.partitionBy("tweet_id").orderBy("exported_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = posts.join(F.broadcast(files.select("file_id", "exported_at")), "file_id").select(
        "*", F.max("latest").over(earlier).alias("_before")).join(stored, "tweet_id", "left")
    known = F.col("_is_stored").isNotNull() | F.col("_before").isNotNull()
    newer = known & (F.col("latest") > F.greatest("_before", "_stored"))
    counts = seen.groupBy("file_id").agg(
        F.sum("n").alias("n_valid"), F.sum("n_repeated").alias("n_repeated"), F.count(F.lit(1)).alias("n_tweets"),
        F.count_if(~known).alias("n_new"), F.count_if(newer).alias("n_newer"))
    n_broken = broken.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_broken"))
    found = files.select("file_id", "file_name").join(counts, "file_id", "left").join(n_broken, "file_id", "left").na.fill(0)
    return found.select("file_id", "file_name", (F.col("n_valid") + F.col("n_broken")).alias("n_records"), "n_broken", "n_repeated",
                        "n_tweets", "n_new", "n_newer", (F.col("n_tweets") - F.col("n_new") - F.col("n_newer")).alias("n_known"))


def export_delivery_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load new export files into ``target`` and report what every file brought.

    ``target`` gets ``records``, which holds broken ones with their text and reason, and ``report``, one row per file.
    Without a target both are new tables in the checkpoint folder.
    """
    target = target or scratch_path(spark, "deliveries")
    files = tables.read_table(spark, data_dir, "export_files")
    valid, broken = load_exports(files, f"{target}/records")
    versioned.write_version(delivery_report(files, valid, broken, tables.read_tweets(spark, data_dir)), f"{target}/report")
    return versioned.read_latest(spark, f"{target}/report")


JOBS = ["refresh_tweet_labels", "score_new_exports", "export_delivery_report"]
