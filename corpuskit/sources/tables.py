"""Table readers.

All readers take the folder that holds the tables as an argument; the library names
no data folder of its own.  Parquet is read with its own schema, so projections and
filters written later reach the scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 17 columns of a post snapshot, in table order.
TWEET_COLUMNS = [
    "tweet_id", "created_at", "tweet", "likes", "retweet_count", "source", "user_id",
    "user_screen_name", "user_description", "user_join_date", "user_followers_count",
    "user_location", "lat", "lon", "country", "lang_hint", "collected_at",
]

TWEET_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("likes", T.DoubleType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_screen_name", T.StringType()),
    T.StructField("user_description", T.StringType()),
    T.StructField("user_join_date", T.DateType()),
    T.StructField("user_followers_count", T.LongType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("country", T.StringType()),
    T.StructField("lang_hint", T.StringType()),
    T.StructField("collected_at", T.TimestampType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment lexicon ``(term, polarity_milli, subjectivity_milli)``."""
    return read_table(spark, data_dir, "lexicon_terms")


def read_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negators and intensifiers ``(word, kind, factor)``."""
    return read_table(spark, data_dir, "lexicon_modifiers")


def read_function_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Function words per language ``(lang, word)``."""
    return read_table(spark, data_dir, "function_words")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read a headed CSV file.

    With ``schema`` the types are declared and no inference pass runs.  Multi-line mode
    (the default) keeps quoted line breaks inside one record and reads doubled quotes
    as one quote; ``multiline=False`` gives Spark's plain line-per-record reading.
    """
    reader = spark.read.option("header", True)
    if multiline:
        reader = reader.option("multiLine", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
