"""A minimal versioned Parquet table: each write is a new complete version folder.

Readers take the newest version that finished (has Spark's ``_SUCCESS`` marker), so a
write that stopped half-way is never seen and the next run simply writes again.  This
gives atomic replace and resumable upserts on plain Parquet; a table format with MERGE
support would replace it on a cluster that has one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def versions(spark: SparkSession, path: str) -> list[int]:
    """Finished version numbers under ``path``, ascending."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def _all_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(int(st.getPath().getName()[len(_PREFIX):]) for st in fs.listStatus(p)
                  if st.getPath().getName().startswith(_PREFIX))


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version, or None for a table never written."""
    vs = versions(spark, path)
    if not vs:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/{_PREFIX}{vs[-1]:08d}")


def read_all(spark: SparkSession, path: str) -> DataFrame | None:
    """All finished versions together, for a table whose versions hold new rows only."""
    found = [f"{path.rstrip('/')}/{_PREFIX}{v:08d}" for v in versions(spark, path)]
    return spark.read.parquet(*found) if found else None


def write_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version; returns its number."""
    spark = df.sparkSession
    existing = _all_versions(spark, path)
    n = (existing[-1] + 1) if existing else 1
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/{_PREFIX}{n:08d}")
    return n


# ---------------------------------------------------------------------------
# Bucketed tables: each version holds only the buckets it rewrote.


def write_buckets(df: DataFrame, path: str, bucket_col: str = "_bucket") -> int:
    """Write the buckets present in ``df`` as the next version; returns its number."""
    spark = df.sparkSession
    existing = _all_versions(spark, path)
    n = (existing[-1] + 1) if existing else 1
    # One task per bucket writes it, so each bucket is one file rather than one per task.
    (df.repartition(bucket_col).write.mode("errorifexists").partitionBy(bucket_col)
     .parquet(f"{path.rstrip('/')}/{_PREFIX}{n:08d}"))
    return n


def _bucket_sources(spark: SparkSession, path: str, bucket_col: str) -> dict[int, int]:
    """Newest finished version holding each bucket."""
    fs, p, jvm = _fs(spark, path)
    newest: dict[int, int] = {}
    for v in versions(spark, path):
        vp = jvm.org.apache.hadoop.fs.Path(p, f"{_PREFIX}{v:08d}")
        for st in fs.listStatus(vp):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(bucket_col + "="):
                newest[int(name.split("=", 1)[1])] = v
    return newest


def read_buckets(spark: SparkSession, path: str, schema, bucket_col: str = "_bucket",
                 only: list[int] | None = None) -> DataFrame:
    """The newest copy of every bucket (or of the buckets in ``only``), with ``bucket_col``."""
    from pyspark.sql import functions as F

    sources = _bucket_sources(spark, path, bucket_col)
    if only is not None:
        sources = {b: v for b, v in sources.items() if b in set(only)}
    by_version: dict[int, list[int]] = {}
    for b, v in sources.items():
        by_version.setdefault(v, []).append(b)
    if schema is None:
        if not sources:
            return None
        b, v = next(iter(sources.items()))
        schema = spark.read.parquet(f"{path.rstrip('/')}/{_PREFIX}{v:08d}/{bucket_col}={b}").schema
    out = None
    for v, buckets in sorted(by_version.items()):
        base = f"{path.rstrip('/')}/{_PREFIX}{v:08d}"
        part = (spark.read.schema(schema).option("basePath", base)
                .parquet(*[f"{base}/{bucket_col}={b}" for b in sorted(buckets)]))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], schema).withColumn(bucket_col, F.lit(None).cast("int"))
    return out.withColumn(bucket_col, F.col(bucket_col).cast("int"))
