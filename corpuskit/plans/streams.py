"""Streaming jobs run until caught up over the table folders, for one-shot use.

Each job streams one table's Parquet files, keeps its tables and progress under a
fresh folder of the session's checkpoint folder, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpuskit.plans.activity import TAGS_SQL
from corpuskit.plans.corpus import load
from corpuskit.plans.sql_fragments import CURRENT, TWEET_COLUMNS_SQL, language_ctes, polarity_ctes
from corpuskit.session import scratch_path
from corpuskit.sources.tables import table_path
from corpuskit.streaming import jobs


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files ingested as a stream: the valid records once all have arrived."""
    base = scratch_path(spark, "stream-exports")
    return jobs.ingest_exports_stream(spark, table_path(data_dir, "export_files"), f"{base}/records",
                                      f"{base}/_progress")


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest snapshot per post, kept up to date from a snapshot stream."""
    base = scratch_path(spark, "stream-snapshots")
    return jobs.snapshot_stream(spark, table_path(data_dir, "tweets"), f"{base}/latest", f"{base}/_progress")


def stream_sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts per hour of writing and sentiment class, from a snapshot stream."""
    inputs = load(spark, data_dir)
    base = scratch_path(spark, "stream-sentiment")
    return jobs.snapshot_stream(spark, table_path(data_dir, "tweets"), f"{base}/state", f"{base}/_progress",
                                jobs.sentiment_enricher(inputs.lexicon, inputs.modifiers),
                                f"{base}/counts", jobs.sentiment_summary)


def stream_hashtag_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag uses and posts per hour of writing, from a snapshot stream."""
    base = scratch_path(spark, "stream-hashtags")
    return jobs.snapshot_stream(spark, table_path(data_dir, "tweets"), f"{base}/state", f"{base}/_progress",
                                jobs.hashtag_enricher, f"{base}/counts", jobs.hashtag_summary)


def stream_language_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts per day of writing and detected language, from a snapshot stream."""
    inputs = load(spark, data_dir)
    base = scratch_path(spark, "stream-languages")
    return jobs.snapshot_stream(spark, table_path(data_dir, "tweets"), f"{base}/state", f"{base}/_progress",
                                jobs.language_enricher(inputs.function_words), f"{base}/counts",
                                jobs.language_summary)


JOBS = ["stream_ingest_exports"]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): once caught up, each stream equals the batch count.

_LAB = "WITH " + CURRENT + ",\n" + polarity_ctes("cur", "lab") + "\n"
_DET = "WITH " + CURRENT + ",\n" + language_ctes("cur", "det") + "\n"

STREAM_SNAPSHOT_UPSERT_SQL = "WITH " + CURRENT + f"\nSELECT {TWEET_COLUMNS_SQL} FROM cur"

STREAM_SENTIMENT_BY_HOUR_SQL = _LAB + """SELECT date_trunc('hour', created_at) AS hour_start, sentiment,
  count(*) AS n_tweets FROM lab GROUP BY ALL"""

STREAM_LANGUAGE_COUNTS_BY_DAY_SQL = _DET + """SELECT CAST(created_at AS DATE) AS day, lang,
  count(*) AS n_tweets FROM det GROUP BY ALL"""

STREAM_HASHTAG_COUNTS_BY_HOUR_SQL = "WITH " + CURRENT + f""",
t AS (SELECT tweet_id, date_trunc('hour', created_at) AS hour_start, unnest({TAGS_SQL}) AS hashtag FROM cur)
SELECT hour_start, hashtag, count(*) AS n_uses, count(DISTINCT tweet_id) AS n_tweets FROM t GROUP BY ALL"""

REFERENCE_SQL = {
    "stream_snapshot_upsert": STREAM_SNAPSHOT_UPSERT_SQL,
    "stream_sentiment_by_hour": STREAM_SENTIMENT_BY_HOUR_SQL,
    "stream_language_counts_by_day": STREAM_LANGUAGE_COUNTS_BY_DAY_SQL,
    "stream_hashtag_counts_by_hour": STREAM_HASHTAG_COUNTS_BY_HOUR_SQL,
}
