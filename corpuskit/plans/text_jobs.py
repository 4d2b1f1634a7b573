"""Text preparation jobs: cleaning, tokenizing, stop words and word frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuskit.functions import text
from corpuskit.functions.stopwords import ENGLISH_STOP_WORDS
from corpuskit.plans.corpus import current_tweets, label_corpus, load
from corpuskit.plans.sql_fragments import CURRENT, ENGLISH_CORPUS


def filtered_words(col="tweet"):
    """Cleaned words of raw text without English stop words."""
    return text.remove_stop_words(text.tokenize(text.clean_text(col)), ENGLISH_STOP_WORDS)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """ASCII-letter, single-spaced, lower-case text of every current post."""
    return current_tweets(spark, data_dir).select("tweet_id", text.clean_text("tweet").alias("cleaned"))


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the cleaned text, empty pieces dropped."""
    cur = current_tweets(spark, data_dir)
    return cur.select("tweet_id", text.tokenize(text.clean_text("tweet")).alias("words"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words without Spark's English stop words, order and repeats kept."""
    cur = current_tweets(spark, data_dir)
    return cur.select("tweet_id", filtered_words("tweet").alias("filtered"))


def simple_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetic words of 2 to 15 letters of the cleaned text, stop words kept."""
    cur = current_tweets(spark, data_dir)
    return cur.select("tweet_id", text.simple_tokens(text.clean_text("tweet")).alias("tokens"))


def word_frequency_table(words: DataFrame, max_words: int = 500) -> DataFrame:
    """``(rank, word, n, weight)`` for the ``max_words`` most frequent words.

    ``words`` has one row per occurrence in a column ``word``.  Counting aggregates
    map-side; the top-k is a bounded take-ordered, and ranks are numbered on those
    ``max_words`` rows only.
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("word")).limit(max_words)
    w = Window.orderBy(F.col("n").desc(), F.col("word"))
    ranked = top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "n")
    return ranked.withColumn("weight", F.col("n") / F.max("n").over(Window.partitionBy()))


def word_frequencies(spark: SparkSession, data_dir: str, max_words: int = 500) -> DataFrame:
    """The most frequent words of the labelled English corpus, for a word cloud."""
    corpus = label_corpus(load(spark, data_dir), persist=False)
    words = corpus.select(F.explode(filtered_words("tweet")).alias("word"))
    return word_frequency_table(words, max_words)


def trends(posts: DataFrame, days: int = 7) -> DataFrame:
    """How much more each word is used on a day than on the ``days`` before, from ``posts`` ``(day, words)``.

    Every use counts once per post.  ``rise`` compares the two shares of posts, and ``strength`` is the
    logarithm of it in units of its standard error, so a rare word needs a larger rise.  Both are null
    where no post precedes.  Posts without a day are left out.
    """
    at = F.datediff("day", F.lit("1970-01-01"))
    posts = posts.where("day IS NOT NULL")

    def before(count: str, *key: str):
        """Sum of ``count`` over the days before."""
        earlier = Window.partitionBy(*key).orderBy(at).rangeBetween(-days, -1)
        return F.coalesce(F.sum(count).over(earlier), F.lit(0))

    # One row per calendar day, so one task can hold all of them, and every task a copy.
    totals = posts.groupBy("day").agg(F.count(F.lit(1)).alias("_all")).withColumn("_all_before", before("_all"))
    uses = posts.select("day", F.explode(F.array_distinct("words")).alias("word")).groupBy("day", "word").agg(
        F.count(F.lit(1)).alias("n_tweets")).withColumn("n_before", before("n_tweets", "word"))
    now, then = F.col("n_tweets") + 0.5, F.col("n_before") + 0.5
    rise = F.when(F.col("_all_before") > 0, now / (F.col("_all") + 1) / (then / (F.col("_all_before") + 1)))
    scored = uses.join(F.broadcast(totals), "day").withColumn("rise", rise).withColumn(
        "strength", F.log("rise") / F.sqrt(1 / now + 1 / then))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("strength"), "word")).cast("long")
    return scored.select("day", "word", "n_tweets", "n_before", "rise", "strength",
                         F.when(F.col("rise").isNotNull(), rank).alias("day_rank"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words used on a day far more than in the week before, strongest first."""
    return trends(current_tweets(spark, data_dir).select(F.to_date("created_at").alias("day"), filtered_words("tweet").alias("words")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_STOP_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
CLEAN_SQL = ("lower(regexp_replace(regexp_replace({col}, '[^a-zA-Z \\t\\n\\x0B\\f\\r]', '', 'g'),"
             " '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))")
WORDS_SQL = "list_filter(string_split(" + CLEAN_SQL + ", ' '), lambda x: x <> '')"
FILTERED_SQL = "list_filter(" + WORDS_SQL + ", lambda x: NOT list_contains(" + _STOP_SQL + ", lower(x)))"
SIMPLE_SQL = ("list_filter(regexp_extract_all(" + CLEAN_SQL + ", '[a-z]+'),"
              " lambda x: length(x) BETWEEN 2 AND 15)")

CLEAN_TEXT_SQL = "WITH " + CURRENT + "\nSELECT tweet_id, " + CLEAN_SQL.format(col="tweet") + " AS cleaned FROM cur"
TOKENIZE_TEXT_SQL = "WITH " + CURRENT + "\nSELECT tweet_id, " + WORDS_SQL.format(col="tweet") + " AS words FROM cur"
REMOVE_STOP_WORDS_SQL = ("WITH " + CURRENT + "\nSELECT tweet_id, " + FILTERED_SQL.format(col="tweet")
                         + " AS filtered FROM cur")
SIMPLE_TOKENS_SQL = "WITH " + CURRENT + "\nSELECT tweet_id, " + SIMPLE_SQL.format(col="tweet") + " AS tokens FROM cur"

WORD_FREQUENCIES_SQL = ENGLISH_CORPUS + f""",
w AS (SELECT unnest({FILTERED_SQL.format(col="tweet")}) AS word FROM corpus),
c AS (SELECT word, count(*) AS n FROM w GROUP BY word),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c)
SELECT rank, word, n, n * 1.0 / (SELECT max(n) FROM c) AS weight FROM r WHERE rank <= 500"""

TRENDING_WORDS_SQL = f"""WITH {CURRENT},
p AS (SELECT tweet_id, CAST(created_at AS DATE) AS day, {FILTERED_SQL.format(col="tweet")} AS words FROM cur),
d AS (SELECT day, count(*) AS n FROM p GROUP BY day),
dd AS (SELECT a.day, any_value(a.n) AS d, coalesce(sum(b.n), 0) AS b
       FROM d a LEFT JOIN d b ON b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY a.day),
u AS (SELECT day, word, count(*) AS n FROM (SELECT DISTINCT tweet_id, day, unnest(words) AS word FROM p) GROUP BY ALL),
uu AS (SELECT a.day, a.word, any_value(a.n) AS n, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS m
       FROM u a LEFT JOIN u b ON a.word = b.word AND b.day BETWEEN a.day - 7 AND a.day - 1 GROUP BY ALL),
r AS (SELECT *, CASE WHEN b > 0 THEN ((n + 0.5) / (d + 1)) / ((m + 0.5) / (b + 1)) END AS rise FROM uu JOIN dd USING (day)),
s AS (SELECT *, ln(rise) / sqrt(1 / (n + 0.5) + 1 / (m + 0.5)) AS strength FROM r)
SELECT day, word, n AS n_tweets, m AS n_before, rise, strength,
       CASE WHEN b > 0 THEN row_number() OVER (PARTITION BY day ORDER BY strength DESC, word) END AS day_rank FROM s"""

REFERENCE_SQL = {
    "trending_words": TRENDING_WORDS_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "tokenize_text": TOKENIZE_TEXT_SQL,
    "remove_stop_words": REMOVE_STOP_WORDS_SQL,
    "simple_tokens": SIMPLE_TOKENS_SQL,
    "word_frequencies": WORD_FREQUENCIES_SQL,
}
