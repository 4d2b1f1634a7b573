"""Shared inputs of the jobs: current posts and the labelled English corpus.

*Current* posts are the newest snapshot of each ``tweet_id``.  The labelled corpus is
the labelling flow: current posts, complete rows only, detected English, lexicon class
with neutral folded into negative.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions.keys import split_bucket
from corpuskit.operators import language, sentiment, snapshots
from corpuskit.session import stored
from corpuskit.sources import tables

# Candidate languages: every language of the function-word table.
ALL_LANGUAGES = None


@dataclass
class Inputs:
    tweets: DataFrame
    lexicon: DataFrame
    modifiers: DataFrame
    function_words: DataFrame


def load(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        tweets=tables.read_tweets(spark, data_dir),
        lexicon=tables.read_lexicon(spark, data_dir),
        modifiers=tables.read_modifiers(spark, data_dir),
        function_words=tables.read_function_words(spark, data_dir),
    )


def current_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest snapshot per ``tweet_id``, all 17 columns."""
    return snapshots.latest_snapshots(tables.read_tweets(spark, data_dir))


def with_split(df: DataFrame, seed: int = 42, train_share: float = 0.7) -> DataFrame:
    """Add ``bucket`` and ``is_train`` from the id hash."""
    b = split_bucket("tweet_id", seed)
    return df.withColumn("bucket", b).withColumn("is_train", b < int(round(train_share * 10_000)))


def current_texts(tweets: DataFrame) -> DataFrame:
    """Current posts with their text, times and whether all of their columns are filled.

    Completeness is told before the newest snapshots are sought, so only these five columns are shuffled.
    """
    rows = tweets.select("tweet_id", "created_at", "collected_at", "tweet", snapshots.is_complete(tweets).alias("complete"))
    return snapshots.latest_snapshots(rows)


def _labelled(current: DataFrame, inputs: Inputs, lang: str) -> DataFrame:
    """Complete rows in ``lang`` with lexicon class and folded class; only these are scored."""
    detected = language.detect_language(current.where("complete"), inputs.function_words, ALL_LANGUAGES)
    labelled = sentiment.label_sentiment(detected.where(F.col("lang") == lang), inputs.lexicon, inputs.modifiers)
    return labelled.select("tweet_id", "created_at", "tweet", "n_hits", "value_sum", "polarity", F.col("sentiment").alias("sentiment_raw"),
                           sentiment.fold_neutral("sentiment").alias("sentiment"))


def label_corpus(inputs: Inputs, lang: str = "en", persist: bool = True) -> DataFrame:
    """Current posts -> complete rows -> detected ``lang`` -> lexicon class -> folded.

    With ``persist`` the corpus is stored once for the steps that read it again.
    """
    corpus = _labelled(current_texts(inputs.tweets), inputs, lang)
    return stored(corpus, "corpus") if persist else corpus


def save_corpus(inputs: Inputs, folder: str, lang: str = "en") -> DataFrame:
    """Write the labelled corpus to ``folder`` and count its stages while it is written.

    ``corpus`` holds the posts, ``row-counts`` (stage, n_rows) what each step left, and ``class-counts``
    (stage, sentiment, n_rows) the classes before and after folding.  No further pass is made.
    """
    spark = inputs.tweets.sparkSession
    seen = {name: Observation(name) for name in ("loaded", "current", "labelled")}
    count, of_class = F.count(F.lit(1)), lambda c: F.count_if(F.col("sentiment_raw") == c)
    current = current_texts(inputs.tweets.observe(seen["loaded"], count.alias("n")))
    current = current.observe(seen["current"], count.alias("n"), F.count_if("complete").alias("complete"))
    corpus = _labelled(current, inputs, lang).observe(
        seen["labelled"], count.alias("n"), *[of_class(c).alias(f"class{c}") for c in (0, 1, 2)])
    corpus.write.parquet(f"{folder}/corpus")
    loaded, kept, labelled = (seen[name].get for name in seen)
    rows = [("loaded", loaded["n"]), ("current", kept["n"]), ("complete", kept["complete"]), (lang, labelled["n"])]
    spark.createDataFrame(rows, "stage string, n_rows long").write.parquet(f"{folder}/row-counts")
    classes = [("before", c, labelled[f"class{c}"]) for c in (0, 1, 2)]
    classes += [("after", 1, labelled["class1"]), ("after", 2, labelled["class0"] + labelled["class2"])]
    spark.createDataFrame(classes, "stage string, sentiment int, n_rows long").write.parquet(f"{folder}/class-counts")
    return spark.read.parquet(f"{folder}/corpus")


def labelled_tweets(inputs: Inputs) -> DataFrame:
    """Current posts with ``n_hits``, ``value_sum``, ``polarity`` and ``sentiment``."""
    current = snapshots.latest_snapshots(inputs.tweets)
    return sentiment.label_sentiment(current, inputs.lexicon, inputs.modifiers)


def detected_tweets(inputs: Inputs) -> DataFrame:
    """Current posts with ``lang`` and ``n_matched``."""
    current = snapshots.latest_snapshots(inputs.tweets)
    return language.detect_language(current, inputs.function_words, ALL_LANGUAGES)
