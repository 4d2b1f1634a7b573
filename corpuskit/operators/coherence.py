"""C_v topic coherence over sliding windows (Röder, Both and Hinneburg, 2015).

1. Slide a window of ``window`` tokens over each document, one token at a time; a
   shorter non-empty document is one window.
2. ``P(a)``, ``P(a, b)``: shares of windows holding term a, or both a and b.
3. ``NPMI(a, b) = ln((P(a, b) + e) / (P(a) P(b))) / -ln(P(a, b) + e)``, 1 when
   ``P(a, b) = 1``; unseen terms are dropped.
4. Each kept term's vector holds its NPMI with every kept term of the topic; the
   topic's coherence is the mean cosine of each vector with their sum.

No window is ever built.  The windows that hold a token begin in an interval of places, so
a term is in as many windows as the union of its intervals has places.  Two terms share the
places that both unions have: the sizes of both, less that of all their intervals together.
The counts grow with the topic terms in the corpus and aren't bounded by a number of terms.
A document within one window needs no places: its distinct topic terms share that window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.session import broadcast_if_small

# Up to so many distinct topic terms are sought in short documents without a join.
INLINE_MAX_TERMS = 20_000


def windows_covered(positions: Column, n_tokens: Column, window: int) -> Column:
    """How many windows over ``n_tokens`` tokens hold at least one of the ascending ``positions``, of which there is one."""
    last = F.greatest(n_tokens - window, F.lit(0))
    add = lambda seen, at: F.struct(
        F.least(at, last).alias("to"), (seen["n"] + F.least(at, last) - F.greatest(at - window + 1, seen["to"] + 1) + 1).alias("n"))
    several = F.aggregate(positions, F.struct(F.lit(-1).alias("to"), F.lit(0).alias("n")), add, lambda seen: seen["n"])
    return F.when(n_tokens <= window, F.lit(1)).otherwise(several)


def window_counts(docs: DataFrame, tokens_col: str, topic_terms: DataFrame, window: int = 110,
                  id_col: str = "tweet_id") -> DataFrame:
    """``(a, b, n)``: the windows that hold both of two terms ``a <= b`` of one topic.

    ``a = b`` gives a term's own windows; pairs without a window have no row.
    """
    terms = topic_terms.select("topic", "term").distinct()
    wanted = terms.select("topic", F.col("term").alias("a")).join(terms.select("topic", F.col("term").alias("b")), "topic")
    wanted = broadcast_if_small(wanted.where("a <= b").select("a", "b").distinct())
    names = [r["term"] for r in terms.select("term").distinct().limit(INLINE_MAX_TERMS + 1).collect()]
    inline = 0 < len(names) <= INLINE_MAX_TERMS
    longer = docs.where(F.size(tokens_col) > window) if inline else docs
    counts = _counts_by_place(longer, tokens_col, terms, wanted, window, id_col)
    if inline:
        counts = counts.unionByName(_counts_in_one_window(docs.where(F.size(tokens_col) <= window), tokens_col, names, wanted))
    return counts.groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 0")


def _counts_in_one_window(docs: DataFrame, tokens_col: str, names: list[str], wanted: DataFrame) -> DataFrame:
    """``(a, b, n)`` of documents that are one window each, counted where they lie."""
    found = docs.select(F.array_sort(F.array_distinct(F.filter(tokens_col, lambda t: t.isin(names)))).alias("_terms"))
    pairs = found.select("_terms", F.posexplode("_terms").alias("_i", "a")).select(
        "a", F.explode(F.slice("_terms", F.col("_i") + 1, F.size("_terms"))).alias("b"))
    return pairs.join(wanted, ["a", "b"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def _counts_by_place(docs: DataFrame, tokens_col: str, terms: DataFrame, wanted: DataFrame, window: int, id_col: str) -> DataFrame:
    """``(a, b, n)`` of documents of any length, from the places of their terms."""
    hits = docs.select(F.col(id_col).alias("_id"), F.size(tokens_col).alias("_n"), F.posexplode(tokens_col).alias("_at", "term"))
    hits = hits.join(broadcast_if_small(terms.select("term").distinct()), "term").repartition("_id")
    found = hits.groupBy("_id", "_n", "term").agg(F.array_sort(F.collect_list("_at")).alias("at"))
    found = found.withColumn("n", windows_covered(F.col("at"), F.col("_n"), window))
    found = found.groupBy("_id", "_n").agg(F.sort_array(F.collect_list(F.struct("term", "at", "n"))).alias("_terms"))
    pairs = found.select("_n", "_terms", F.posexplode("_terms").alias("_i", "x")).select(
        "_n", "x", F.explode(F.slice("_terms", F.col("_i") + 1, F.size("_terms"))).alias("y"))
    either = windows_covered(F.array_sort(F.concat("x.at", "y.at")), F.col("_n"), window)
    both = F.when(F.col("a") == F.col("b"), F.col("x.n")).otherwise(F.col("x.n") + F.col("y.n") - either)
    counts = pairs.join(wanted, (F.col("x.term") == F.col("a")) & (F.col("y.term") == F.col("b")))
    return counts.groupBy("a", "b").agg(F.sum(both).alias("n"))


def topic_coherence(docs: DataFrame, tokens_col: str, topic_terms: DataFrame,
                    window: int = 110, epsilon: float = 1e-12, id_col: str = "tweet_id") -> DataFrame:
    """``(topic, n_terms, coherence)`` per topic of ``topic_terms`` ``(topic, term)``.

    ``id_col`` tells the documents apart.  A topic none of whose terms occurs has no row.
    """
    places = F.when(F.size(tokens_col) > 0, F.greatest(F.size(tokens_col) - window + 1, F.lit(1)))
    total = docs.agg(F.sum(places).alias("n")).scalar()
    shares = window_counts(docs, tokens_col, topic_terms, window, id_col).select("a", "b", (F.col("n") / total).alias("p"))
    single = shares.where("a = b")
    kept = topic_terms.select("topic", "term").distinct().join(single.select(F.col("a").alias("term"), "p"), "term")
    grid = kept.toDF("x", "topic", "px").join(kept.toDF("y", "topic", "py"), "topic")
    both = shares.select(F.col("a").alias("_a"), F.col("b").alias("_b"), "p")
    grid = grid.join(both, (F.least("x", "y") == F.col("_a")) & (F.greatest("x", "y") == F.col("_b")), "left")
    p = F.coalesce("p", F.lit(0.0))
    npmi = F.when(p >= 1.0, F.lit(1.0)).otherwise(F.log((p + epsilon) / (F.col("px") * F.col("py"))) / -F.log(p + epsilon))
    grid = grid.select("topic", "x", "y", npmi.alias("npmi"))
    sums = grid.groupBy("topic", "y").agg(F.sum("npmi").alias("s"))
    length = sums.groupBy("topic").agg(F.sqrt(F.sum(F.col("s") * F.col("s"))).alias("_length"))
    cosines = grid.join(sums, ["topic", "y"]).groupBy("topic", "x").agg(
        F.sum(F.col("npmi") * F.col("s")).alias("_dot"), F.sqrt(F.sum(F.col("npmi") * F.col("npmi"))).alias("_own"))
    cosines = cosines.join(length, "topic").select("topic", F.try_divide("_dot", F.col("_own") * F.col("_length")).alias("cosine"))
    return cosines.groupBy("topic").agg(F.count(F.lit(1)).cast("int").alias("n_terms"), F.avg("cosine").alias("coherence"))
