"""A Merkle manifest of a dataset: one digest for all rows, and proofs for each row.

Each row is a leaf.  In every group (a source, say) leaves stand in the order of their ids;
runs of ``FAN`` nodes are hashed together, level by level, until one is left.  The groups'
last nodes, in the order of the groups, are hashed together likewise and give the root.

Leaves aren't sorted.  The ids of a group are a compressed bitmap: one 64-bit word for every
64 neighbouring ids of which one occurs.  Tasks combine their words before they are merged.
A directory of bit counts tells how many ids of the group stand before a word; it has levels
of ``2**STEP`` entries, so no group's words meet in one task.  The rank of an id in the bitmap
is the place of its leaf.  Runs are then arrays with a slot for each place, keyed by group and
number, and one shuffle makes the next level of a sixteenth of the size.

``verify`` looks up given rows by the same ranks and folds each with the digests beside it.

Tables that grow with the rows are joined by sorting both sides.  Proofs repeat the digests of upper
levels, so a table of a few compressed megabytes can be a hundred times that in memory, and Spark,
which judges by the stored size, would gather it in the driver to broadcast it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.operators.running import numbered
from corpuskit.operators.snapshots import union_all
from corpuskit.session import stored

FAN = 16
STEP = 12
STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the texts of all parts, one after the other, in hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def leaf(columns: Sequence[str]) -> Column:
    """The digest of a row: ``-`` for a null, else the value's length in bytes, a colon and the value."""
    texts = [F.col(c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _group(column: str) -> Column:
    """A key that is never null and sorts null first, then by bytes."""
    return F.coalesce(F.concat(F.lit("1"), F.col(column).cast("string")), F.lit("0"))


def _counts_before(counts: DataFrame, span: int) -> DataFrame:
    """Add ``before``, the sum of ``n`` over the smaller keys (from 0 to ``span``) of the same group."""
    near = Window.partitionBy("group", "_up").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_up", F.shiftright("key", STEP))
    inside = counts.withColumn("before", F.coalesce(F.sum("n").over(near), F.lit(0)))
    if span < 1 << STEP:
        return inside.drop("_up")
    above = _counts_before(counts.groupBy("group", F.col("_up").alias("key")).agg(F.sum("n").alias("n")), span >> STEP)
    above = above.select("group", F.col("key").alias("_up"), F.col("before").alias("_above"))
    return inside.join(above.hint("merge"), ["group", "_up"]).withColumn("before", F.col("before") + F.col("_above")).drop("_up", "_above")


@dataclass
class Manifest:
    """``words``: the bitmaps with their counts.  ``runs``: the leaves of each run, and the way up from there.

    ``root`` is null for a table without rows.
    """

    columns: Sequence[str]
    key: str
    group: str
    words: DataFrame
    runs: DataFrame
    root: str | None


def _bit() -> Column:
    return F.expr("shiftleft(1L, cast(id & 63 AS int))")


def _placed(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``at``, the rank of ``id`` in its group's bitmap; null where the bitmap lacks it."""
    smaller = F.expr("~shiftleft(-1L, cast(id & 63 AS int))")
    found = rows.withColumn("word", F.shiftright("id", 6)).join(words.hint("merge"), ["group", "word"], "left")
    rank = F.col("before") + F.bit_count(F.col("bits").bitwiseAND(smaller))
    return found.withColumn("at", F.when(F.col("bits").bitwiseAND(_bit()) != 0, rank)).drop("word", "bits", "before")


def _reduced(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level, leaves first, and each group's last node as ``(group, top)``.

    ``nodes`` are ``(group, at, digest, n)`` with the number of nodes in the group.
    """
    levels, tops = [], []
    most = nodes.agg(F.max("n")).first()[0]
    while not levels or most > 1:
        slots = F.array_sort(F.collect_list(F.struct(F.pmod("at", F.lit(FAN)).alias("slot"), "digest")))
        levels.append(stored(nodes.groupBy("group", F.floor(F.col("at") / FAN).alias("run")).agg(
            slots["digest"].alias("slots"), F.first("n").alias("n")), "runs"))
        joined = F.when(F.col("n") > 1, digest(F.array_join("slots", ""))).otherwise(F.col("slots")[0])
        above = levels[-1].select("group", F.col("run").alias("at"), joined.alias("digest"), F.ceil(F.col("n") / FAN).alias("n"))
        tops.append(above.where("n = 1").select("group", F.col("digest").alias("top")))
        nodes, most = above.where("n > 1"), -(-most // FAN)
    return levels, union_all(tops)


def _steps(slot: Column) -> Column:
    """The digests before and after a slot of a run, then those of the way up; a lone leaf has none beside it."""
    part = lambda start, n: F.array_join(F.slice("slots", start, n), "")
    own = F.struct(part(F.lit(1), slot).alias("before"), part(slot + 2, F.lit(FAN)).alias("after"))
    return F.when(F.col("n") > 1, F.concat(F.array(own), "steps")).otherwise(F.col("steps"))


def _nodes_below(ways: DataFrame) -> DataFrame:
    """``(group, at, steps)`` for every node of the given runs."""
    nodes = ways.select("*", F.posexplode("slots").alias("slot", "digest"))
    return nodes.select("group", (F.col("run") * FAN + F.col("slot")).alias("at"), _steps(F.col("slot")).alias("steps"))


def _ways_up(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The runs of leaves with the steps from there to the root; ``tops`` are ``(group, top, steps)``."""
    ways = None
    for runs in reversed(levels):
        below = runs.where(F.col("n") <= FAN).join(tops, "group")
        if ways is not None:
            above = _nodes_below(ways).withColumnRenamed("at", "run")
            below = below.unionByName(runs.where(F.col("n") > FAN).join(above.hint("merge"), ["group", "run"]).join(tops.select("group", "top"), "group"))
        ways = stored(below, "ways")
    return ways


def build_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                   key: str = "doc_id", group: str = "source") -> Manifest:
    """Hash all rows of ``docs`` into a manifest.

    ``key`` is a whole number.  Rows without one have no place in the manifest.  Of rows that share
    group and key, that with the smallest digest has the place; a copy that differs doesn't verify.
    """
    rows = docs.where(F.col(key).isNotNull()).select(_group(group).alias("group"), F.col(key).cast("long").alias("id"), leaf(columns).alias("digest"))
    leaves = stored(rows.groupBy("group", "id").agg(F.min("digest").alias("digest")), "leaves")
    words = stored(leaves.groupBy("group", F.shiftright("id", 6).alias("word")).agg(F.bit_or(_bit()).alias("bits")), "bitmaps")
    least, most = words.agg(F.min("word"), F.max("word")).first()
    if least is None:
        runs = docs.sparkSession.createDataFrame([], f"group string, run long, slots array<string>, n long, top string, steps {STEPS}")
        return Manifest(columns, key, group, words.withColumn("before", F.lit(0).cast("long")), runs, None)
    counts = words.withColumns({"key": F.col("word") - least, "n": F.bit_count("bits").cast("long")})
    words = stored(_counts_before(counts, most - least).select("group", "word", "bits", "before"), "ranks")
    sizes = words.groupBy("group").agg(F.max(F.col("before") + F.bit_count("bits")).alias("n"))
    levels, tops = _reduced(_placed(leaves, words).join(sizes, "group"))
    # The groups' last nodes are the leaves of one more tree.
    tops = numbered(tops, [F.col("group")], "at").select(F.lit("").alias("group"), F.col("at") - 1, "top", F.col("group"))
    tops = stored(tops.toDF("group", "at", "digest", "name"), "subroots")
    upper, root = _reduced(tops.select("group", "at", "digest", F.lit(tops.count()).alias("n")))
    ways = _nodes_below(_ways_up(upper, root.withColumn("steps", F.array().cast(STEPS))))
    tops = tops.join(ways, ["group", "at"]).select(F.col("name").alias("group"), F.col("digest").alias("top"), "steps")
    return Manifest(columns, key, group, words, _ways_up(levels, stored(tops, "group-ways")), root.first()["top"])


def verify(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Look up every row of ``docs`` and fold it with its proof.

    Returns the key, the ``leaf`` that the manifest has in the row's place, the ``subroot`` of its
    group, the ``root``, ``proof_sha256`` (the digest of all digests beside the way up),
    ``folded_root`` (what the row as given leads to) and ``verified``.  A row without a place in the
    manifest is not verified; its other values but the root are null.
    """
    rows = docs.select(F.col(manifest.key).alias("_key"), _group(manifest.group).alias("group"),
                       F.col(manifest.key).cast("long").alias("id"), leaf(manifest.columns).alias("given"))
    placed = _placed(rows, manifest.words).withColumns({"run": F.floor(F.col("at") / FAN), "slot": F.pmod("at", F.lit(FAN)).cast("int")})
    found = placed.join(manifest.runs.hint("merge"), ["group", "run"], "left").withColumn("_way", _steps(F.col("slot")))
    beside = F.array_join(F.transform("_way", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.aggregate("_way", F.col("given"), lambda node, s: digest(s["before"], node, s["after"]))
    found = found.select(F.col("_key").alias(manifest.key), F.get("slots", F.col("slot")).alias("leaf"), F.col("top").alias("subroot"),
                         F.lit(manifest.root).cast("string").alias("root"), F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
