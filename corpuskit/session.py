"""Session-level helpers: size-checked broadcasts and lineage cuts.

Operators never create a session.  These helpers read settings from the session they
are given and only touch the small, bounded side tables (lexicons, word lists,
profiles) or write to the checkpoint folder the cluster names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row limit under which a side table is shipped to every task instead of shuffled.
# The side tables in this library are word lists and lexicons of a few hundred rows;
# a caller who passes a much larger table gets a shuffle join instead.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The row count is checked with a bounded ``limit`` so the check itself never scans
    more than ``max_rows + 1`` rows.  Larger tables are returned unchanged and the join
    falls back to a shuffle (with AQE skew handling).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the directory already set on the context, else ``spark.checkpoint.dir``.
    Raises when neither is set: a machine-local temporary folder would not survive
    the loss of an executor on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def _shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a job's shuffle files as soon as its result is written.

    Otherwise they stay until the driver next collects garbage, which on a large heap can be hours.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint and return the stored copy.

    Used before iterative fitting and before a result is read by several later steps,
    so that a lost executor recomputes from the checkpoint rather than from raw input.
    """
    checkpoint_dir(df.sparkSession)
    with _shuffles_released(df.sparkSession):
        return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder for a job's own tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Like ``materialize`` this cuts the lineage, but later steps can read single columns.
    """
    return _written(df, scratch_path(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    with _shuffles_released(df.sparkSession):
        # Packed numbers take about a sixth less room than with the default.
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that is only read inside the ``with`` block and deleted after it."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
