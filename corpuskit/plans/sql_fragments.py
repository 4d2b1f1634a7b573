"""DuckDB SQL building blocks for the reference queries that state each job's result.

The reference queries are plain SQL over views named like the tables (``tweets``,
``lexicon_terms``, ``lexicon_modifiers``, ``function_words``).  They restate the
definitions independently of the Spark plans, and the test suite compares the two.
White space is spelled out because DuckDB's ``\\s`` lacks the vertical tab.
"""

from __future__ import annotations

TWEET_COLUMNS_SQL = (
    "tweet_id, created_at, tweet, likes, retweet_count, source, user_id, user_screen_name, "
    "user_description, user_join_date, user_followers_count, user_location, lat, lon, "
    "country, lang_hint, collected_at"
)

CURRENT = """cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY collected_at DESC) AS _rn
    FROM tweets) WHERE _rn = 1
)"""

COMPLETE_PREDICATE = " AND ".join(
    [f"{c} IS NOT NULL" for c in TWEET_COLUMNS_SQL.split(", ")]
    + ["NOT isnan(likes)", "NOT isnan(lat)", "NOT isnan(lon)"]
)

WORD_TOKENS = "regexp_extract_all(lower({col}), '[\\p{{L}}'']+')"


def language_ctes(src: str, out: str) -> str:
    """CTEs giving ``out`` = ``src`` plus ``lang`` and ``n_matched``."""
    toks = WORD_TOKENS.format(col="tweet")
    return f"""{out}_tok AS (
  SELECT tweet_id, unnest({toks}) AS tok FROM {src}
),
{out}_cnt AS (
  SELECT t.tweet_id, f.lang, count(*) AS n
  FROM {out}_tok t JOIN (SELECT DISTINCT lang, word FROM function_words) f ON t.tok = f.word
  GROUP BY t.tweet_id, f.lang
),
{out}_best AS (
  SELECT tweet_id, lang, n FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY n DESC, lang) AS rn
    FROM {out}_cnt) WHERE rn = 1
),
{out} AS (
  SELECT s.*, coalesce(b.lang, 'und') AS lang, CAST(coalesce(b.n, 0) AS INTEGER) AS n_matched
  FROM {src} s LEFT JOIN {out}_best b ON s.tweet_id = b.tweet_id
)"""


def polarity_ctes(src: str, out: str) -> str:
    """CTEs giving ``out`` = ``src`` plus ``n_hits``, ``value_sum``, ``polarity``, ``sentiment``."""
    toks = WORD_TOKENS.format(col="tweet")
    return f"""{out}_arr AS (
  SELECT tweet_id, {toks} AS t FROM {src}
),
{out}_pos AS (
  SELECT tweet_id, t, unnest(generate_series(1, len(t))) AS i FROM {out}_arr
),
{out}_tok AS (
  SELECT tweet_id, t[i] AS tok,
         CASE WHEN i > 1 THEN t[i - 1] END AS p1,
         CASE WHEN i > 2 THEN t[i - 2] END AS p2
  FROM {out}_pos
),
{out}_hit AS (
  SELECT p.tweet_id, CAST(l.polarity_milli AS DECIMAL(24,6)) AS base,
         m1.kind AS k1, CAST(m1.factor AS DECIMAL(10,4)) AS f1,
         m2.kind AS k2, CAST(m2.factor AS DECIMAL(10,4)) AS f2
  FROM {out}_tok p
  JOIN lexicon_terms l ON p.tok = l.term
  LEFT JOIN lexicon_modifiers m1 ON p.p1 = m1.word
  LEFT JOIN lexicon_modifiers m2 ON p.p2 = m2.word
),
{out}_val AS (
  SELECT tweet_id, k1, f1, k2, f2,
         CASE WHEN k1 = 'intensifier'
              THEN CAST(least(greatest(base * f1, -1000), 1000) AS DECIMAL(24,6))
              ELSE base END AS b2
  FROM {out}_hit
),
{out}_agg AS (
  SELECT tweet_id, count(*) AS n_hits,
         sum(CAST(CASE WHEN k1 = 'negator' THEN b2 * f1
                       WHEN k1 = 'intensifier' AND k2 = 'negator' THEN b2 * f2
                       ELSE b2 END AS DECIMAL(24,6))) AS s
  FROM {out}_val GROUP BY tweet_id
),
{out}_sum AS (
  SELECT x.*,
         CASE WHEN x.tweet IS NULL THEN NULL ELSE CAST(coalesce(a.n_hits, 0) AS INTEGER) END AS n_hits,
         CASE WHEN x.tweet IS NULL THEN NULL ELSE CAST(coalesce(a.s, 0) AS DECIMAL(18,3)) END AS value_sum
  FROM {src} x LEFT JOIN {out}_agg a ON x.tweet_id = a.tweet_id
),
{out} AS (
  SELECT *,
         CASE WHEN tweet IS NULL THEN NULL WHEN n_hits = 0 THEN 0.0
              ELSE CAST(value_sum AS DOUBLE) / n_hits / 1000.0 END AS polarity,
         CASE WHEN value_sum > 0 THEN 1 WHEN value_sum = 0 THEN 0 WHEN value_sum < 0 THEN 2 END AS sentiment
  FROM {out}_sum
)"""


def split_bucket_sql(col: str = "tweet_id", salt: str = "42:", modulus: int = 10000) -> str:
    return (f"CAST(CAST('0x' || substr(md5('{salt}' || CAST({col} AS VARCHAR)), 1, 8) AS UBIGINT)"
            f" % {modulus} AS INTEGER)")


ENGLISH_CORPUS = (
    "WITH " + CURRENT + ",\n"
    + f"complete AS (SELECT * FROM cur WHERE {COMPLETE_PREDICATE}),\n"
    + language_ctes("complete", "det") + ",\n"
    + "eng AS (SELECT * EXCLUDE (lang, n_matched) FROM det WHERE lang = 'en'),\n"
    + polarity_ctes("eng", "lab") + ",\n"
    + "corpus AS (SELECT *, sentiment AS sentiment_raw, "
      "CASE WHEN sentiment = 0 THEN 2 ELSE sentiment END AS sentiment_folded FROM lab)\n"
)
