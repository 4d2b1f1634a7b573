"""Continuous ingest and counting with Structured Streaming.

Sources are read with ``readStream`` (each Parquet file arriving in the folder is new
input; ``maxFilesPerTrigger`` bounds a micro-batch).  Each micro-batch goes through
``foreachBatch``:

* the export ingest appends the batch's valid records and quarantines broken ones,
  skipping files already loaded;
* the snapshot jobs upsert the batch into a newest-snapshot state table keyed by
  ``tweet_id`` (an older snapshot never replaces a newer one) and recount from that
  state, grouped by the posts' own writing time, so late snapshots land in their own
  hour or day and a newer snapshot moves its post.

State and counts are split into hash buckets of ``tweet_id``.  A micro-batch rewrites
only the buckets its posts fall in (state and per-bucket partial counts); the final
counts sum the partials of all buckets, which are as small as the counts themselves.

Progress is kept in the query's checkpoint folder.  Every table write is a complete
new version and every step is idempotent, so a batch replayed after a stop gives the
same tables: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.functions import text
from corpuskit.functions.time import utc_date, utc_hour_start
from corpuskit.operators import language, sentiment, snapshots
from corpuskit.plans import ingest
from corpuskit.sources import exports, tables, versioned


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or one file) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        # A single-file table: a one-character glob that matches exactly that file
        # keeps the stream source from treating the file itself as the base folder.
        path = path.rstrip("/")
        reader = reader.option("basePath", path.rsplit("/", 1)[0])
        path = path[:-1] + "[" + path[-1] + "]"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, one micro-batch at a time, then stop."""
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------------------
# Export ingest


FILE_SCHEMA = "file_id long, file_name string, exported_at timestamp, body string"


def ingest_exports_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Ingest export files as they arrive; returns all valid records when caught up."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.load_exports(batch, target)

    run_until_caught_up(read_stream(spark, source, FILE_SCHEMA, max_files), handle, checkpoint)
    return exports.by_validity(versioned.read_all(spark, target))[0]


# ---------------------------------------------------------------------------
# Newest-snapshot state


def _newest(rows: DataFrame, key: str = "tweet_id", order_col: str = "collected_at") -> DataFrame:
    payload = F.struct(*[c for c in rows.columns if c != key])
    return rows.groupBy(key).agg(F.max_by(payload, F.col(order_col)).alias("_p")).select(key, "_p.*")


def snapshot_stream(spark: SparkSession, source: str, state_path: str, checkpoint: str,
                    enrich: Callable[[DataFrame], DataFrame] | None = None,
                    summary_path: str | None = None,
                    summarize: Callable[[DataFrame], DataFrame] | None = None,
                    max_files: int | None = None, buckets: int = 64) -> DataFrame:
    """Stream snapshots into a newest-per-post state, optionally keeping counts.

    ``summarize`` maps state rows to counts grouped by its keys plus ``_bucket``; its
    numeric columns must add up across buckets.
    """
    holder: dict = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = snapshots.latest_snapshots(batch)
        rows = enrich(newest) if enrich else newest
        rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("tweet_id"), F.lit(buckets)).cast("int"))
        touched = [r[0] for r in rows.select("_bucket").distinct().collect()]
        schema = rows.drop("_bucket").schema
        holder["schema"] = schema
        current = versioned.read_buckets(spark, state_path, schema, only=touched)
        merged = _newest(current.unionByName(rows).select(*rows.columns))
        versioned.write_buckets(merged, state_path)
        if summarize is not None and summary_path is not None:
            fresh = versioned.read_buckets(spark, state_path, schema, only=touched)
            counts = summarize(fresh)
            # A row without counts keeps a bucket's place when nothing is left to count in it.
            marks = rows.select("_bucket").distinct().select(
                *[F.lit(0 if c in SUMMED else None).cast(counts.schema[c].dataType).alias(c) if c != "_bucket" else F.col(c)
                  for c in counts.columns])
            versioned.write_buckets(counts.unionByName(marks), summary_path)

    run_until_caught_up(read_stream(spark, source, tables.TWEET_SCHEMA, max_files), handle, checkpoint)
    if summarize is None or summary_path is None:
        state = versioned.read_buckets(spark, state_path, holder.get("schema"))
        return state.drop("_bucket") if state is not None else None
    partials = versioned.read_buckets(spark, summary_path, None)
    keys = [c for c in partials.columns if c != "_bucket" and c not in SUMMED]
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in partials.columns if c in SUMMED]).where(
        F.col("n_tweets") > 0)


def sentiment_enricher(lexicon: DataFrame, modifiers: DataFrame):
    def enrich(rows: DataFrame) -> DataFrame:
        lab = sentiment.label_sentiment(rows, lexicon, modifiers)
        return lab.select("tweet_id", "collected_at", utc_hour_start("created_at").alias("hour_start"),
                          "sentiment")
    return enrich


# Count columns of the summaries: they add up across buckets.
SUMMED = ("n_tweets", "n_uses")


def sentiment_summary(state: DataFrame) -> DataFrame:
    return state.groupBy("_bucket", "hour_start", "sentiment").agg(F.count(F.lit(1)).alias("n_tweets"))


def hashtag_enricher(rows: DataFrame) -> DataFrame:
    return rows.select("tweet_id", "collected_at", utc_hour_start("created_at").alias("hour_start"),
                       text.hashtags("tweet").alias("tags"))


def hashtag_summary(state: DataFrame) -> DataFrame:
    per_hour = state.select("_bucket", "tweet_id", "hour_start", "tags")
    uses = per_hour.select("_bucket", "tweet_id", "hour_start", F.explode("tags").alias("hashtag"))
    per_tweet = uses.groupBy("_bucket", "hour_start", "hashtag", "tweet_id").agg(F.count(F.lit(1)).alias("u"))
    return per_tweet.groupBy("_bucket", "hour_start", "hashtag").agg(
        F.sum("u").cast("long").alias("n_uses"), F.count(F.lit(1)).alias("n_tweets"))


def language_enricher(function_words: DataFrame):
    def enrich(rows: DataFrame) -> DataFrame:
        det = language.detect_language(rows, function_words)
        return det.select("tweet_id", "collected_at", utc_date("created_at").alias("day"), "lang")
    return enrich


def language_summary(state: DataFrame) -> DataFrame:
    return state.groupBy("_bucket", "day", "lang").agg(F.count(F.lit(1)).alias("n_tweets"))

