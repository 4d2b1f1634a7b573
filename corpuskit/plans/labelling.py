"""Labelling jobs: sentiment, language, cleaning steps and their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions import text
from corpuskit.operators import language, sentiment, snapshots
from corpuskit.plans.corpus import (
    current_texts, current_tweets, detected_tweets, label_corpus, labelled_tweets, load, save_corpus, with_split,
)
from corpuskit.plans.sql_fragments import (
    COMPLETE_PREDICATE, CURRENT, ENGLISH_CORPUS, TWEET_COLUMNS_SQL, language_ctes,
    polarity_ctes, split_bucket_sql,
)
from corpuskit.session import materialize, scratch_path
from corpuskit.sources import tables


def english_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete English current posts per sentiment class, before neutral is folded."""
    corpus = label_corpus(load(spark, data_dir), persist=False)
    return (corpus.groupBy(F.col("sentiment_raw").alias("sentiment"))
            .agg(F.count(F.lit(1)).alias("n_tweets")))


def label_english_corpus(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The labelled English corpus: one row per kept post with polarity and folded class.

    ``folder`` receives the corpus and the row and class counts of its stages; by default it is a new
    one in the checkpoint folder.
    """
    return save_corpus(load(spark, data_dir), folder or scratch_path(spark, "english-corpus")).select("tweet_id", "tweet", "polarity", "sentiment")


def score_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity of every current post, with negators and intensifiers."""
    return labelled_tweets(load(spark, data_dir)).select("tweet_id", "n_hits", "value_sum", "polarity")


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way sentiment code of every current post."""
    return labelled_tweets(load(spark, data_dir)).select("tweet_id", "polarity", "sentiment")


def fold_neutral_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way code and its two-way fold (neutral into negative)."""
    lab = labelled_tweets(load(spark, data_dir))
    return lab.select("tweet_id", "sentiment", sentiment.fold_neutral("sentiment").alias("sentiment_folded"))


def binarize_sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0/1 training label: 1.0 for neutral or negative, 0.0 for positive."""
    lab = labelled_tweets(load(spark, data_dir))
    folded = sentiment.fold_neutral("sentiment")
    return lab.select("tweet_id", folded.alias("sentiment_folded"),
                      sentiment.binarize_label(folded).alias("label"))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Function-word language of every current post, 'und' without evidence."""
    return detected_tweets(load(spark, data_dir)).select("tweet_id", "lang", "n_matched")


def filter_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts detected as English, all 17 columns."""
    det = detected_tweets(load(spark, data_dir))
    return det.where(F.col("lang") == "en").select(*tables.TWEET_COLUMNS)


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, single-spaced text of every current post."""
    cur = current_tweets(spark, data_dir)
    return cur.select("tweet_id", text.normalize_whitespace("tweet").alias("text_norm"))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw snapshot rows without any null, or NaN in a double column."""
    return snapshots.drop_missing(tables.read_tweets(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test side of every distinct post id, from the id hash alone."""
    ids = tables.read_tweets(spark, data_dir).select("tweet_id").distinct()
    return with_split(ids).select("tweet_id", "bucket", "is_train")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each stage of the labelling flow.

    One pass over the current posts: completeness, language and split side become
    flags and every stage is a conditional count of one aggregate.
    """
    inputs = load(spark, data_dir)
    loaded = inputs.tweets.select("tweet_id").agg(F.count(F.lit(1)).alias("loaded"))
    det = with_split(language.detect_language(current_texts(inputs.tweets), inputs.function_words))
    eng = F.col("complete") & (F.col("lang") == "en")
    counts = det.agg(
        F.count(F.lit(1)).alias("current"), F.count_if("complete").alias("complete"),
        F.count_if(eng).alias("english"), F.count_if(eng & F.col("is_train")).alias("train"),
        F.count_if(eng & ~F.col("is_train")).alias("test"))
    stages = ["loaded", "current", "complete", "english", "train", "test"]
    return (loaded.unionByName(counts, allowMissingColumns=True)
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in stages])
            .unpivot([], stages, "stage", "n_rows"))


def sentiment_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class at the raw, English, folded and training-label stages."""
    inputs = load(spark, data_dir)
    detected = language.detect_language(current_texts(inputs.tweets).where("complete"), inputs.function_words)
    labelled = sentiment.label_sentiment(detected, inputs.lexicon, inputs.modifiers)
    labelled = with_split(labelled)
    english = F.col("lang") == "en"
    folded = sentiment.fold_neutral("sentiment")
    rows = labelled.select(
        F.col("sentiment").alias("raw"),
        F.when(english, F.col("sentiment")).alias("english"),
        F.when(english, folded).alias("folded"),
        F.when(english & F.col("is_train"), sentiment.binarize_label(folded).cast("int")).alias("train_label"),
        english.alias("_en"), (english & F.col("is_train")).alias("_tr"),
    )
    stacked = rows.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("sentiment_class"), F.lit(True).alias("keep")),
        F.struct(F.lit("english").alias("stage"), F.col("english").alias("sentiment_class"),
                 F.col("_en").alias("keep")),
        F.struct(F.lit("folded").alias("stage"), F.col("folded").alias("sentiment_class"),
                 F.col("_en").alias("keep")),
        F.struct(F.lit("train_label").alias("stage"), F.col("train_label").alias("sentiment_class"),
                 F.col("_tr").alias("keep")),
    )).alias("s")).select("s.*").where("keep")
    return stacked.groupBy("stage", "sentiment_class").agg(F.count(F.lit(1)).alias("n_rows"))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw snapshots, in one pass."""
    return snapshots.missing_counts(tables.read_tweets(spark, data_dir))


def missing_value_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per column of the raw snapshots, in percent."""
    return snapshots.missing_percent(tables.read_tweets(spark, data_dir))


def preview_latest_tweets(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most recently written current posts, ties to the larger id."""
    from pyspark.sql import Window

    cur = current_tweets(spark, data_dir)
    top = cur.orderBy(F.col("created_at").desc(), F.col("tweet_id").desc()).limit(n)
    w = Window.orderBy(F.col("created_at").desc(), F.col("tweet_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "tweet_id", "created_at", "tweet", "user_screen_name")


def snapshot_quality_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Data-quality checks of the raw snapshots: one row per check.

    The report is also appended, stamped with the run time, to the table at
    ``report_path`` (by default a fresh folder under the checkpoint folder).
    """
    report = materialize(snapshots.snapshot_quality(tables.read_tweets(spark, data_dir)))
    write_quality_report(report, report_path or scratch_path(spark, "quality-report"))
    return report


def write_quality_report(report: DataFrame, path: str) -> DataFrame:
    """Append a quality report, stamped with the run time, to the table at ``path``."""
    spark = report.sparkSession
    snapshots.with_run_time(report).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def language_hint_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform language hint against the function-word detector."""
    det = detected_tweets(load(spark, data_dir))
    return (det.groupBy(F.coalesce(F.col("lang_hint"), F.lit("none")).alias("lang_hint"), "lang")
            .agg(F.count(F.lit(1)).alias("n_tweets")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.


ENGLISH_SENTIMENT_COUNTS_SQL = ENGLISH_CORPUS + """
SELECT sentiment_raw AS sentiment, count(*) AS n_tweets FROM corpus GROUP BY sentiment_raw"""

LABEL_ENGLISH_CORPUS_SQL = ENGLISH_CORPUS + """
SELECT tweet_id, tweet, polarity, sentiment_folded AS sentiment FROM corpus"""

_LABELLED = "WITH " + CURRENT + ",\n" + polarity_ctes("cur", "lab") + "\n"

SCORE_POLARITY_SQL = _LABELLED + "SELECT tweet_id, n_hits, value_sum, polarity FROM lab"

LABEL_SENTIMENT_SQL = _LABELLED + "SELECT tweet_id, polarity, sentiment FROM lab"

FOLD_NEUTRAL_SENTIMENT_SQL = _LABELLED + """SELECT tweet_id, sentiment,
  CASE WHEN sentiment = 0 THEN 2 ELSE sentiment END AS sentiment_folded FROM lab"""

BINARIZE_SENTIMENT_LABEL_SQL = _LABELLED + """SELECT tweet_id,
  CASE WHEN sentiment = 0 THEN 2 ELSE sentiment END AS sentiment_folded,
  CASE WHEN sentiment IN (0, 2) THEN 1.0 ELSE 0.0 END AS label FROM lab"""

_DETECTED = "WITH " + CURRENT + ",\n" + language_ctes("cur", "det") + "\n"

DETECT_LANGUAGE_SQL = _DETECTED + "SELECT tweet_id, lang, n_matched FROM det"

FILTER_ENGLISH_SQL = _DETECTED + f"SELECT {TWEET_COLUMNS_SQL} FROM det WHERE lang = 'en'"

LANGUAGE_HINT_AGREEMENT_SQL = _DETECTED + """SELECT coalesce(lang_hint, 'none') AS lang_hint, lang,
  count(*) AS n_tweets FROM det GROUP BY ALL"""

NORMALIZE_WHITESPACE_SQL = "WITH " + CURRENT + """
SELECT tweet_id, regexp_replace(regexp_replace(tweet,
  '[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+', ' ', 'g'),
  '^ | $', '', 'g') AS text_norm FROM cur"""

DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM tweets WHERE {COMPLETE_PREDICATE}"

SPLIT_TRAIN_TEST_SQL = f"""SELECT tweet_id, {split_bucket_sql()} AS bucket,
  {split_bucket_sql()} < 7000 AS is_train FROM (SELECT DISTINCT tweet_id FROM tweets)"""

STAGE_ROW_COUNTS_SQL = "WITH " + CURRENT + ",\n" + f"""complete AS (SELECT * FROM cur WHERE {COMPLETE_PREDICATE}),
""" + language_ctes("complete", "det") + f""",
eng AS (SELECT tweet_id, {split_bucket_sql()} < 7000 AS is_train FROM det WHERE lang = 'en')
SELECT 'loaded' AS stage, (SELECT count(*) FROM tweets) AS n_rows
UNION ALL SELECT 'current', (SELECT count(*) FROM cur)
UNION ALL SELECT 'complete', (SELECT count(*) FROM complete)
UNION ALL SELECT 'english', (SELECT count(*) FROM eng)
UNION ALL SELECT 'train', (SELECT count(*) FROM eng WHERE is_train)
UNION ALL SELECT 'test', (SELECT count(*) FROM eng WHERE NOT is_train)"""

SENTIMENT_CLASS_COUNTS_SQL = "WITH " + CURRENT + ",\n" + f"""complete AS (SELECT * FROM cur WHERE {COMPLETE_PREDICATE}),
""" + language_ctes("complete", "det") + ",\n" + polarity_ctes("det", "lab") + f""",
staged AS (
  SELECT 'raw' AS stage, sentiment AS c FROM lab
  UNION ALL SELECT 'english', sentiment FROM lab WHERE lang = 'en'
  UNION ALL SELECT 'folded', CASE WHEN sentiment = 0 THEN 2 ELSE sentiment END FROM lab WHERE lang = 'en'
  UNION ALL SELECT 'train_label', CASE WHEN sentiment IN (0, 2) THEN 1 ELSE 0 END FROM lab
    WHERE lang = 'en' AND {split_bucket_sql()} < 7000
)
SELECT stage, CAST(c AS INTEGER) AS sentiment_class, count(*) AS n_rows FROM staged GROUP BY ALL"""

_MISSING_UNION = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in ("likes", "lat", "lon") else "")
    + ") AS n_missing, count(*) AS n_rows FROM tweets"
    for c in TWEET_COLUMNS_SQL.split(", ")
)

MISSING_VALUE_COUNTS_SQL = _MISSING_UNION

MISSING_VALUE_PERCENT_SQL = f"""SELECT column_name,
  CASE WHEN n_rows = 0 THEN NULL ELSE n_missing * 100.0 / n_rows END AS pct_missing
FROM ({_MISSING_UNION})"""

PREVIEW_LATEST_TWEETS_SQL = "WITH " + CURRENT + """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, tweet_id DESC) AS INTEGER) AS rank,
  tweet_id, created_at, tweet, user_screen_name
FROM cur ORDER BY created_at DESC, tweet_id DESC LIMIT 5"""

_WS = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

SNAPSHOT_QUALITY_REPORT_SQL = f"""WITH t AS (SELECT * FROM tweets),
c AS (SELECT
  count(*) AS rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT tweet_id, collected_at FROM tweets)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT tweet_id FROM tweets GROUP BY tweet_id
     HAVING count(DISTINCT collected_at) >= 2)) AS recollected_tweets,
  count(*) FILTER (WHERE tweet IS NULL) AS null_text,
  count(*) FILTER (WHERE regexp_full_match(tweet, '{_WS}*')) AS blank_text,
  count(*) FILTER (WHERE isnan(likes)) AS nan_likes,
  count(*) FILTER (WHERE epoch_us(collected_at) - epoch_us(created_at) > 86400000000) AS late_snapshots,
  count(*) FILTER (WHERE collected_at < created_at) AS collected_before_created
FROM t)
UNPIVOT c ON rows, repeated_rows, recollected_tweets, null_text, blank_text, nan_likes,
  late_snapshots, collected_before_created INTO NAME check_name VALUE n"""

REFERENCE_SQL = {
    "english_sentiment_counts": ENGLISH_SENTIMENT_COUNTS_SQL,
    "label_english_corpus": LABEL_ENGLISH_CORPUS_SQL,
    "score_polarity": SCORE_POLARITY_SQL,
    "label_sentiment": LABEL_SENTIMENT_SQL,
    "fold_neutral_sentiment": FOLD_NEUTRAL_SENTIMENT_SQL,
    "binarize_sentiment_label": BINARIZE_SENTIMENT_LABEL_SQL,
    "detect_language": DETECT_LANGUAGE_SQL,
    "filter_english": FILTER_ENGLISH_SQL,
    "language_hint_agreement": LANGUAGE_HINT_AGREEMENT_SQL,
    "normalize_whitespace": NORMALIZE_WHITESPACE_SQL,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS_SQL,
    "split_train_test": SPLIT_TRAIN_TEST_SQL,
    "stage_row_counts": STAGE_ROW_COUNTS_SQL,
    "sentiment_class_counts": SENTIMENT_CLASS_COUNTS_SQL,
    "missing_value_counts": MISSING_VALUE_COUNTS_SQL,
    "missing_value_percent": MISSING_VALUE_PERCENT_SQL,
    "preview_latest_tweets": PREVIEW_LATEST_TWEETS_SQL,
    "snapshot_quality_report": SNAPSHOT_QUALITY_REPORT_SQL,
}


# Trigram profiles and scores read this much of a post.
POST_CHARS = 280


def _hinted(spark: SparkSession, data_dir: str):
    inputs = load(spark, data_dir)
    cur = snapshots.latest_snapshots(inputs.tweets)
    langs = sorted(r[0] for r in inputs.function_words.select("lang").distinct().collect())
    return cur, langs


def fit_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character-trigram profiles from current posts whose hint names a known language."""
    cur, langs = _hinted(spark, data_dir)
    prof = language.fit_language_profiles(cur, "lang_hint", "tweet", langs, POST_CHARS)
    return prof.select("lang", "gram", "n", "log_prob")


def ngram_detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigram detection of odd-id posts with profiles learned on even-id posts."""
    cur, langs = _hinted(spark, data_dir)
    train = cur.where(F.pmod(F.col("tweet_id"), F.lit(2)) == 0)
    scored = cur.where(F.pmod(F.col("tweet_id"), F.lit(2)) == 1)
    prof = language.fit_language_profiles(train, "lang_hint", "tweet", langs, POST_CHARS)
    out = language.detect_language_ngrams(scored, prof, max_chars=POST_CHARS)
    return out.select("tweet_id", "lang", "lang_hint")


def original_library_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and its probability of every current post, by ready-made gram frequencies."""
    posts = snapshots.latest_snapshots(tables.read_tweets(spark, data_dir).select("tweet_id", "tweet", "collected_at"))
    found = language.detect_language_by_frequency(posts, tables.read_table(spark, data_dir, "language_grams"))
    return found.select("tweet_id", "lang", "probability")


_GRAMS_CTE = """prep AS (
  SELECT tweet_id, lang_hint, ' ' || regexp_replace(lower(substr(tweet, 1, 280)), '[^\\p{{L}}]+', ' ', 'g') || ' ' AS t
  FROM {src} WHERE tweet IS NOT NULL),
grams AS (SELECT tweet_id, lang_hint, substr(t, i, 3) AS gram FROM prep, range(1, length(t) - 1) r(i))"""

FIT_LANGUAGE_PROFILES_SQL = "WITH " + CURRENT + ",\n" + _GRAMS_CTE.format(src="cur") + """,
cnt AS (SELECT lang_hint AS lang, gram, count(*) AS n FROM grams
        WHERE lang_hint IN (SELECT DISTINCT lang FROM function_words) GROUP BY ALL),
tot AS (SELECT lang, sum(n) AS total FROM cnt GROUP BY lang),
voc AS (SELECT count(DISTINCT gram) AS vocab FROM cnt)
SELECT c.lang, c.gram, c.n, ln((c.n + 1) / (t.total + v.vocab)) AS log_prob
FROM cnt c JOIN tot t USING (lang), voc v"""

# Scores are rounded, so that sums in another order tie alike.
NGRAM_DETECT_LANGUAGE_SQL = "WITH " + CURRENT + ",\n" + _GRAMS_CTE.format(src="cur") + """,
cnt AS (SELECT lang_hint AS lang, gram, count(*) AS n FROM grams
        WHERE tweet_id % 2 = 0 AND lang_hint IN (SELECT lang FROM function_words) GROUP BY ALL),
tot AS (SELECT lang, sum(n) AS total, (SELECT count(DISTINCT gram) FROM cnt) AS vocab FROM cnt GROUP BY lang),
known AS (SELECT tweet_id, gram FROM grams WHERE tweet_id % 2 = 1 AND gram IN (SELECT gram FROM cnt)),
scored AS (SELECT k.tweet_id, t.lang, round(sum(ln((coalesce(c.n, 0) + 1) / (t.total + t.vocab))), 6) AS score
           FROM known k, tot t LEFT JOIN cnt c ON c.lang = t.lang AND c.gram = k.gram GROUP BY ALL),
best AS (SELECT tweet_id, lang FROM scored
         QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY score DESC, lang) = 1)
SELECT cur.tweet_id, coalesce(best.lang, 'und') AS lang, lang_hint
FROM cur LEFT JOIN best USING (tweet_id) WHERE tweet_id % 2 = 1"""

REFERENCE_SQL["fit_language_profiles"] = FIT_LANGUAGE_PROFILES_SQL
REFERENCE_SQL["ngram_detect_language"] = NGRAM_DETECT_LANGUAGE_SQL
JOBS = ["original_library_language"]
