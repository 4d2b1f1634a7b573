"""Collection analytics: time lines, clients, places, accounts, tags and duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions import text
from corpuskit.functions.time import utc_date
from corpuskit.operators import entities, influence, language, sentiment, snapshots, timelines
from corpuskit.operators.running import running_values
from corpuskit.plans.corpus import current_tweets, labelled_tweets, load
from corpuskit.plans.sql_fragments import CURRENT, language_ctes, polarity_ctes
from corpuskit.session import scratch_path, stored
from corpuskit.sources import tables, versioned


def _english_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = load(spark, data_dir)
    cur = snapshots.latest_snapshots(inputs.tweets)
    det = language.detect_language(cur, inputs.function_words)
    eng = det.where(F.col("lang") == "en")
    return sentiment.label_sentiment(eng, inputs.lexicon, inputs.modifiers)


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posts and mean polarity per sentiment class of English current posts."""
    lab = _english_labelled(spark, data_dir)
    return (lab.groupBy(utc_date("created_at").alias("day"), "sentiment")
            .agg(F.count(F.lit(1)).alias("n_tweets"), F.avg("polarity").alias("mean_polarity")))


def engagement_weighted_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily English polarity weighted by likes + 1."""
    lab = _english_labelled(spark, data_dir).where(F.col("likes").isNotNull() & ~F.isnan("likes"))
    w = F.col("likes") + 1
    return (lab.groupBy(utc_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_tweets"),
                 (F.sum(F.col("polarity") * w) / F.sum(w)).alias("weighted_polarity")))


def sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean likes per client app and sentiment class."""
    lab = labelled_tweets(load(spark, data_dir)).where(F.col("tweet").isNotNull())
    likes = F.when(~F.isnan("likes"), F.col("likes"))
    return (lab.groupBy("source", "sentiment")
            .agg(F.count(F.lit(1)).alias("n_tweets"), F.avg(likes).alias("mean_likes")))


def sentiment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per stored country value and sentiment class, with the share in the country."""
    from pyspark.sql import Window

    lab = labelled_tweets(load(spark, data_dir)).where(F.col("tweet").isNotNull())
    counts = lab.groupBy("country", "sentiment").agg(F.count(F.lit(1)).alias("n_tweets"))
    # At most three rows per country reach this window.
    share = F.col("n_tweets") / F.sum("n_tweets").over(Window.partitionBy("country"))
    return counts.withColumn("share", share)


def retweet_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posts, reposts ('RT @' prefix) and their share."""
    cur = current_tweets(spark, data_dir)
    return (cur.groupBy(utc_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_tweets"), F.count_if(text.is_repost("tweet")).alias("n_reposts"))
            .withColumn("share", F.col("n_reposts") / F.col("n_tweets")))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, share of all current posts, active period and clients used."""
    cur = current_tweets(spark, data_dir)
    total = cur.agg(F.count(F.lit(1))).scalar()
    per_src = cur.groupBy("user_id", "source").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("a"), F.max("created_at").alias("b"))
    per_user = per_src.groupBy("user_id").agg(
        F.sum("n").alias("n_tweets"), F.min("a").alias("first_created_at"),
        F.max("b").alias("last_created_at"), F.count("source").alias("n_sources"))
    return per_user.select("user_id", "n_tweets", (F.col("n_tweets") / total).alias("share"),
                           "first_created_at", "last_created_at", "n_sources")


def top_hashtags(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The most used hashtags with their post and author reach."""
    cur = current_tweets(spark, data_dir)
    reach = entities.item_reach(cur, text.hashtags("tweet")).withColumnRenamed("item", "hashtag")
    return entities.top_ranked(reach.select("hashtag", "n_uses", "n_tweets", "n_users"),
                               [F.col("n_uses").desc(), F.col("hashtag")], n)


def top_mentioned_accounts(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """The most mentioned or reposted handles."""
    cur = current_tweets(spark, data_dir)
    reach = entities.item_reach(cur, text.mentions("tweet"), user_col=None)
    reach = reach.select(F.col("item").alias("handle"), F.col("n_uses").alias("n_mentions"), "n_tweets")
    return entities.top_ranked(reach, [F.col("n_mentions").desc(), F.col("handle")], n)


def sentiment_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per day, hashtag and sentiment class, with each hashtag's rank among those of its day."""
    labelled = labelled_tweets(load(spark, data_dir))
    uses = labelled.select(utc_date("created_at").alias("day"), "sentiment", F.explode(F.array_distinct(text.hashtags("tweet"))).alias("hashtag"))
    counts = uses.groupBy("day", "hashtag").agg(
        F.count(F.lit(1)).alias("n_tweets"),
        *[F.count_if(F.col("sentiment") == code).alias(name) for name, code in (
            ("n_positive", sentiment.POSITIVE), ("n_neutral", sentiment.NEUTRAL), ("n_negative", sentiment.NEGATIVE))])
    ranked = entities.rank_within(counts, "day", [F.col("n_tweets").desc(), F.col("hashtag")], "day_rank")
    return ranked.select("day", "hashtag", "day_rank", "n_tweets", "n_positive", "n_neutral", "n_negative")


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every handle that mentions or is mentioned, by who mentions it.

    An author links to the other handles that its current posts mention, weighted by the number
    of these posts.
    """
    links = current_tweets(spark, data_dir).select(
        F.lower("user_screen_name").alias("src"), F.explode(F.array_distinct(text.mentions("tweet"))).alias("dst"))
    links = stored(links.where("src != dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight")), "mentions")
    mentioned = links.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("n_mentioners"))
    return influence.influence(links).join(mentioned, "node", "left").select(
        F.col("node").alias("handle"), F.coalesce("n_mentioners", F.lit(0)).alias("n_mentioners"), "influence")


def duplicate_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts posted by two or more current posts, ignoring case and spacing."""
    cur = current_tweets(spark, data_dir)
    key = F.lower(text.normalize_whitespace("tweet"))
    return entities.duplicate_groups(cur, key)


PROFILE_COLUMNS = ["user_screen_name", "user_description", "user_join_date", "user_followers_count",
                   "user_location", "country"]


def latest_profiles(rows: DataFrame) -> DataFrame:
    """One profile per author from the newest snapshot (ties to the larger post id).

    An aggregate rather than a window: each map task keeps only its newest row per
    author before the shuffle, so a very active author costs one row per task.
    """
    order = F.struct("collected_at", "tweet_id")
    payload = F.struct(F.col("collected_at").alias("as_of"), *PROFILE_COLUMNS)
    return rows.groupBy("user_id").agg(F.max_by(payload, order).alias("p")).select("user_id", "p.*")


def upsert_profiles(target_path: str, rows: DataFrame) -> DataFrame:
    """Merge snapshots into the accounts table at ``target_path`` (one row per author).

    The newest snapshot wins (ties to the larger post id), so an older snapshot never
    replaces a newer one and applying the same rows again changes nothing.
    """
    spark = rows.sparkSession
    order = F.struct("collected_at", "tweet_id")
    payload = F.struct(F.col("collected_at").alias("as_of"), F.col("tweet_id").alias("_tweet_id"), *PROFILE_COLUMNS)
    fresh = rows.groupBy("user_id").agg(F.max_by(payload, order).alias("p")).select("user_id", "p.*")
    current = versioned.read_latest(spark, target_path)
    if current is not None:
        both = current.unionByName(fresh)
        fresh = both.groupBy("user_id").agg(
            F.max_by(F.struct(*[c for c in both.columns if c != "user_id"]), F.struct("as_of", "_tweet_id"))
            .alias("p")).select("user_id", "p.*")
    versioned.write_version(fresh, target_path)
    return versioned.read_latest(spark, target_path)


def latest_account_profiles(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Current profile of every author, kept in the accounts table at ``target``.

    By default a new table in the checkpoint folder is filled.
    """
    return upsert_profiles(target or scratch_path(spark, "accounts"), tables.read_tweets(spark, data_dir)).drop("_tweet_id")


def update_name_history(history_path: str, rows: DataFrame) -> DataFrame:
    """Apply newer snapshots to the handle-history table at ``history_path``."""
    spark = rows.sparkSession
    current = versioned.read_latest(spark, history_path)
    if current is None:
        out = timelines.value_periods(rows, "user_id", "user_screen_name", "collected_at", "tweet_id",
                                      keep_tie=True)
    else:
        out = timelines.extend_periods(current, rows, "user_id", "user_screen_name", "collected_at", "tweet_id")
    versioned.write_version(out, history_path)
    return versioned.read_latest(spark, history_path)


def account_name_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Handle history of every author as validity periods, kept in the table at ``target``.

    Snapshots that the table has seen change nothing, so new ones can come with old ones.  By default
    a new table in the checkpoint folder is filled.
    """
    target, rows = target or scratch_path(spark, "handles"), tables.read_tweets(spark, data_dir)
    known = versioned.read_latest(spark, target)
    if known is not None:
        since = known.where("valid_to IS NULL").select("user_id", F.struct("valid_from", "from_tie").alias("_since"))
        rows = rows.join(since, "user_id", "left").where(F.col("_since").isNull() | (F.struct("collected_at", "tweet_id") > F.col("_since"))).drop("_since")
    return update_name_history(target, rows).drop("from_tie")


def running_max_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with its author's running maximum of likes by writing time."""
    rows = tables.read_tweets(spark, data_dir).select(
        "tweet_id", "user_id", "created_at", "collected_at", "likes")
    return timelines.running_max(rows, "likes", "created_at", "user_id", "running_max_likes")


def keep_running_max_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots that set or match their author's running record of likes."""
    rows = tables.read_tweets(spark, data_dir).select(
        "tweet_id", "user_id", "created_at", "collected_at", "likes")
    return timelines.keep_running_max(rows, "likes", "created_at", "user_id", "running_max_likes")


def attention_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every author's rank by likes, and the share of all likes that it and those above it hold.

    Likes of current posts that are null or not finite count as 0.
    """
    current = snapshots.latest_snapshots(tables.read_tweets(spark, data_dir).select("tweet_id", "collected_at", "user_id", "likes"))
    likes = F.when(F.abs("likes") < float("inf"), F.col("likes")).otherwise(0.0)
    authors = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_tweets"), F.sum(likes).alias("total_likes"), F.lit(1).alias("_one"))
    ranked = running_values(authors, [F.desc("total_likes"), F.col("user_id")], {
        "author_rank": ("sum", "_one"), "cumulative_likes": ("sum", "total_likes")})
    last = ranked.agg(F.max(F.struct("author_rank", "cumulative_likes")).alias("last"))
    n, total = (last.select(f"last.{c}").scalar() for c in ("author_rank", "cumulative_likes"))
    return ranked.select("author_rank", "user_id", "n_tweets", "total_likes", "cumulative_likes",
                         F.try_divide("cumulative_likes", total).alias("likes_share"), (F.col("author_rank") / n).alias("authors_share"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_ENG = ("WITH " + CURRENT + ",\n" + language_ctes("cur", "det") + ",\n"
        + "eng AS (SELECT * FROM det WHERE lang = 'en'),\n" + polarity_ctes("eng", "lab") + "\n")
_LAB = "WITH " + CURRENT + ",\n" + polarity_ctes("cur", "lab") + "\n"
_DAY = "CAST(created_at AS DATE)"

SENTIMENT_BY_DAY_SQL = _ENG + f"""SELECT {_DAY} AS day, sentiment, count(*) AS n_tweets,
  avg(polarity) AS mean_polarity FROM lab GROUP BY ALL"""

ENGAGEMENT_WEIGHTED_POLARITY_SQL = _ENG + f"""SELECT {_DAY} AS day, count(*) AS n_tweets,
  sum(polarity * (likes + 1)) / sum(likes + 1) AS weighted_polarity
FROM lab WHERE likes IS NOT NULL AND NOT isnan(likes) GROUP BY ALL"""

SENTIMENT_BY_SOURCE_SQL = _LAB + """SELECT source, sentiment, count(*) AS n_tweets,
  avg(CASE WHEN NOT isnan(likes) THEN likes END) AS mean_likes
FROM lab WHERE tweet IS NOT NULL GROUP BY ALL"""

SENTIMENT_BY_COUNTRY_SQL = _LAB + """, c AS (SELECT country, sentiment, count(*) AS n_tweets
  FROM lab WHERE tweet IS NOT NULL GROUP BY ALL)
SELECT country, sentiment, n_tweets, n_tweets / sum(n_tweets) OVER (PARTITION BY country) AS share FROM c"""

RETWEET_SHARE_BY_DAY_SQL = "WITH " + CURRENT + f"""
SELECT {_DAY} AS day, count(*) AS n_tweets,
  count(*) FILTER (WHERE starts_with(tweet, 'RT @')) AS n_reposts,
  count(*) FILTER (WHERE starts_with(tweet, 'RT @')) / count(*) AS share
FROM cur GROUP BY ALL"""

ACCOUNT_ACTIVITY_SQL = "WITH " + CURRENT + """
SELECT user_id, count(*) AS n_tweets, count(*) / (SELECT count(*) FROM cur) AS share,
  min(created_at) AS first_created_at, max(created_at) AS last_created_at,
  count(DISTINCT source) AS n_sources
FROM cur GROUP BY user_id"""

TAGS_SQL = ("list_transform(list_filter(regexp_extract_all(tweet, '(?:^|[^\\p{L}\\p{Nd}_])#([\\p{L}\\p{Nd}_]+)', 1),"
         " lambda h: regexp_matches(h, '\\p{L}')), lambda h: lower(h))")

TOP_HASHTAGS_SQL = "WITH " + CURRENT + f""",
t AS (SELECT tweet_id, user_id, unnest({TAGS_SQL}) AS hashtag FROM cur),
g AS (SELECT hashtag, count(*) AS n_uses, count(DISTINCT tweet_id) AS n_tweets,
        count(DISTINCT user_id) AS n_users FROM t GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY n_uses DESC, hashtag) AS INTEGER) AS rank, hashtag, n_uses,
  n_tweets, n_users FROM g ORDER BY n_uses DESC, hashtag LIMIT 50"""

SENTIMENT_BY_HASHTAG_SQL = _LAB + f""",
t AS (SELECT {_DAY} AS day, sentiment, unnest(list_distinct({TAGS_SQL})) AS hashtag FROM lab),
g AS (SELECT day, hashtag, count(*) AS n_tweets, count(*) FILTER (WHERE sentiment = 1) AS n_positive,
        count(*) FILTER (WHERE sentiment = 0) AS n_neutral, count(*) FILTER (WHERE sentiment = 2) AS n_negative
      FROM t GROUP BY ALL)
SELECT day, hashtag, CAST(row_number() OVER (PARTITION BY day ORDER BY n_tweets DESC, hashtag) AS INTEGER) AS day_rank,
  n_tweets, n_positive, n_neutral, n_negative FROM g"""

_MENTIONS = ("list_transform(regexp_extract_all(tweet,"
             " '(?:^|[^\\p{L}\\p{Nd}_])@([A-Za-z0-9_]{1,15})(?:[^A-Za-z0-9_]|$)', 1), lambda h: lower(h))")

TOP_MENTIONED_ACCOUNTS_SQL = "WITH " + CURRENT + f""",
t AS (SELECT tweet_id, unnest({_MENTIONS}) AS handle FROM cur),
g AS (SELECT handle, count(*) AS n_mentions, count(DISTINCT tweet_id) AS n_tweets FROM t GROUP BY handle)
SELECT CAST(row_number() OVER (ORDER BY n_mentions DESC, handle) AS INTEGER) AS rank, handle, n_mentions,
  n_tweets FROM g ORDER BY n_mentions DESC, handle LIMIT 50"""

_NORM = ("lower(regexp_replace(regexp_replace(tweet, '[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}"
         "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+', ' ', 'g'), '^ | $', '', 'g'))")

DUPLICATE_TEXT_GROUPS_SQL = "WITH " + CURRENT + f""",
k AS (SELECT {_NORM} AS text_key, tweet_id, user_id FROM cur)
SELECT text_key, count(*) AS n_tweets, count(DISTINCT user_id) AS n_users, min(tweet_id) AS first_tweet_id
FROM k WHERE text_key IS NOT NULL AND text_key <> '' GROUP BY text_key HAVING count(*) >= 2"""

LATEST_ACCOUNT_PROFILES_SQL = """SELECT user_id, collected_at AS as_of, user_screen_name, user_description,
  user_join_date, user_followers_count, user_location, country FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY collected_at DESC, tweet_id DESC) AS rn
  FROM tweets) WHERE rn = 1"""

ACCOUNT_NAME_HISTORY_SQL = """WITH o AS (
  SELECT user_id, user_screen_name, collected_at, tweet_id,
    lag(user_screen_name) OVER (PARTITION BY user_id ORDER BY collected_at, tweet_id) AS prev,
    row_number() OVER (PARTITION BY user_id ORDER BY collected_at, tweet_id) AS rn
  FROM tweets),
ch AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM user_screen_name)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY collected_at, tweet_id) AS INTEGER)
  AS period_no, user_screen_name, collected_at AS valid_from,
  lead(collected_at) OVER (PARTITION BY user_id ORDER BY collected_at, tweet_id) AS valid_to
FROM ch"""

_RUNMAX = """SELECT tweet_id, user_id, created_at, collected_at, likes,
  max(CASE WHEN isnan(likes) THEN 'Infinity'::DOUBLE ELSE likes END) OVER (PARTITION BY user_id ORDER BY created_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m,
  count(*) FILTER (WHERE isnan(likes)) OVER (PARTITION BY user_id ORDER BY created_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nans
FROM tweets"""

RUNNING_MAX_LIKES_SQL = f"""SELECT tweet_id, user_id, created_at, collected_at, likes,
  CASE WHEN nans > 0 THEN 'NaN'::DOUBLE ELSE m END AS running_max_likes FROM ({_RUNMAX})"""

KEEP_RUNNING_MAX_LIKES_SQL = f"""SELECT * FROM ({RUNNING_MAX_LIKES_SQL})
WHERE likes IS NOT NULL AND (likes = running_max_likes OR (isnan(likes) AND isnan(running_max_likes)))"""

ATTENTION_CONCENTRATION_SQL = "WITH " + CURRENT + """,
a AS (SELECT user_id, count(*) AS n_tweets, sum(CASE WHEN isfinite(likes) THEN likes ELSE 0 END) AS total_likes FROM cur GROUP BY user_id),
r AS (SELECT row_number() OVER w AS author_rank, *, sum(total_likes) OVER w AS cumulative_likes FROM a
      WINDOW w AS (ORDER BY total_likes DESC, user_id ROWS UNBOUNDED PRECEDING))
SELECT author_rank, user_id, n_tweets, total_likes, cumulative_likes,
  cumulative_likes / nullif((SELECT sum(total_likes) FROM a), 0) AS likes_share, author_rank / (SELECT count(*) FROM a) AS authors_share FROM r"""

REFERENCE_SQL = {
    "attention_concentration": ATTENTION_CONCENTRATION_SQL,
    "sentiment_by_day": SENTIMENT_BY_DAY_SQL,
    "engagement_weighted_polarity": ENGAGEMENT_WEIGHTED_POLARITY_SQL,
    "sentiment_by_source": SENTIMENT_BY_SOURCE_SQL,
    "sentiment_by_country": SENTIMENT_BY_COUNTRY_SQL,
    "retweet_share_by_day": RETWEET_SHARE_BY_DAY_SQL,
    "account_activity": ACCOUNT_ACTIVITY_SQL,
    "top_hashtags": TOP_HASHTAGS_SQL,
    "sentiment_by_hashtag": SENTIMENT_BY_HASHTAG_SQL,
    "top_mentioned_accounts": TOP_MENTIONED_ACCOUNTS_SQL,
    "duplicate_text_groups": DUPLICATE_TEXT_GROUPS_SQL,
    "latest_account_profiles": LATEST_ACCOUNT_PROFILES_SQL,
    "account_name_history": ACCOUNT_NAME_HISTORY_SQL,
    "running_max_likes": RUNNING_MAX_LIKES_SQL,
    "keep_running_max_likes": KEEP_RUNNING_MAX_LIKES_SQL,
}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of current posts that are near copies by word-set similarity."""
    from corpuskit.operators import dedup

    cur = current_tweets(spark, data_dir)
    words = cur.select("tweet_id", text.tokenize(text.clean_text("tweet")).alias("words"))
    return dedup.near_duplicate_groups(words, "tweet_id", "words")


JOBS = ["near_duplicate_groups", "account_influence"]
