"""Batch ingest of exported CSV files and the newest-snapshot upsert.

``load_exports`` adds the records of files not loaded before to a table, in one write that
holds valid and broken ones, so a load that stops leaves nothing behind and a rerun on the
same files adds nothing.  ``upsert_snapshots`` merges snapshots into a table keyed by
``tweet_id`` that keeps the newest snapshot per post; the merge is deterministic and
idempotent, and each run writes a complete new version, so a stopped run is simply
repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.sources import exports, tables, versioned
from corpuskit.session import scratch_path

UPSERT_COLUMNS = exports.EXPORT_COLUMNS


def load_exports(files: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Add the records of files not yet loaded; returns ``(valid, quarantine)`` of the whole table."""
    spark = files.sparkSession
    loaded = versioned.read_all(spark, path)
    if loaded is not None:
        files = files.join(loaded.select("file_id").distinct(), "file_id", "left_anti")
    versioned.write_version(exports.validate_records(exports.tokenize_exports(files)), path)
    return exports.by_validity(versioned.read_all(spark, path))


def ingest_tweet_exports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Valid typed records of every export file, loaded into the table at ``target``.

    Without a target the table is a new one in the checkpoint folder.
    """
    return load_exports(tables.read_table(spark, data_dir, "export_files"), target or scratch_path(spark, "exports"))[0]


def snapshot_candidates_from_table(tweets: DataFrame) -> DataFrame:
    return tweets.select(*UPSERT_COLUMNS, F.lit("table").alias("origin"),
                         F.lit(-1).cast("long").alias("_file_id"), F.lit(-1).alias("_record_no"))


def snapshot_candidates_from_exports(records: DataFrame) -> DataFrame:
    return records.select(*UPSERT_COLUMNS, F.lit("export").alias("origin"),
                          F.col("file_id").alias("_file_id"), F.col("record_no").alias("_record_no"))


def newest_per_post(candidates: DataFrame) -> DataFrame:
    """One row per ``tweet_id``: latest collected_at; on a tie an export record beats a
    table row, then the higher file, then the higher record.

    An aggregate, not a window: each task keeps its newest candidate per post before
    the shuffle.
    """
    order = F.struct("collected_at", (F.col("origin") == "export").alias("_exp"), "_file_id", "_record_no")
    payload = F.struct(*[c for c in candidates.columns if c != "tweet_id"])
    best = candidates.groupBy("tweet_id").agg(F.max_by(payload, order).alias("_p"))
    return best.select("tweet_id", "_p.*").select(*candidates.columns)


def upsert_snapshots(target_path: str, candidates: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge candidates into the newest-snapshot table at ``target_path``.

    The table is split into hash buckets of ``tweet_id``; a run rewrites only the
    buckets its candidates fall in, as a new version of those buckets.
    """
    spark = candidates.sparkSession
    rows = candidates.withColumn("_bucket", F.pmod(F.xxhash64("tweet_id"), F.lit(buckets)).cast("int"))
    # At most ``buckets`` small integers.
    touched = [r[0] for r in rows.select("_bucket").distinct().collect()]
    current = versioned.read_buckets(spark, target_path, candidates.schema, only=touched)
    merged = current.unionByName(rows).select(*rows.columns)
    versioned.write_buckets(newest_per_post(merged), target_path)
    return versioned.read_buckets(spark, target_path, candidates.schema).drop("_bucket")


def upsert_tweet_snapshots(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Newest snapshot per post over the snapshot table and the valid export records.

    They are merged into the table at ``target``, or into a new one in the checkpoint folder.
    """
    records = ingest_tweet_exports(spark, data_dir)
    candidates = snapshot_candidates_from_table(tables.read_tweets(spark, data_dir)).unionByName(
        snapshot_candidates_from_exports(records))
    table = upsert_snapshots(target or scratch_path(spark, "snapshots"), candidates)
    return table.select(*UPSERT_COLUMNS, "origin")


JOBS = ["ingest_tweet_exports", "upsert_tweet_snapshots"]
