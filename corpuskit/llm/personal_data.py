"""Find personal data in texts: four plain kinds, and identifiers that stand where these stand.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  They seed a
bootstrap over the whole corpus, in the manner of Brin's DIPRE and Agichtein's Snowball:

1. Every seed, and every other token with at least ``MIN_DIGITS`` digits, is an instance; the word
   before it, with the marks between, is its pattern ("account no. ", "token=").
2. A pattern's confidence is the mean belief in its distinct instances: 1 for a seed, and for
   others that of the best trusted pattern they occur with.  Patterns are trusted from
   ``SUPPORT`` believed instances and a confidence of ``CONFIDENCE`` on.
3. Trusted patterns raise the belief in their unseen instances, and these in turn other
   patterns, until nothing changes.  Tokens behind a trusted pattern are reported as ``id``.

A trusted pattern also raises its own instances and so its own confidence, round after round
towards 1.  It is therefore given 1 at once: the same patterns are trusted in the end, and
nothing changes any more as soon as a round adds none.

All of it is Spark SQL.  Text is read once and never shuffled: what is counted are the
instances, and a frequent pattern is summed up before it meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.session import materialize, stored

MIN_DIGITS = 5
SUPPORT = 5
CONFIDENCE = 0.6

# A match can only start where a run of its first characters does, or right after the last match (\G).
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
TOKEN = r"(?<![A-Za-z0-9._@-])(?=[A-Za-z._@-]*+[0-9])[A-Za-z0-9](?:[._@-]?[A-Za-z0-9])++"
BEFORE = r"(\p{L}+[^\p{L}\p{N}\n]{1,4})$"
KINDS = ["email", "ip", "card", "phone", "id"]

SPAN = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits, every second from the right doubled, add up to a multiple of ten."""
    def value(digit: Column, i: Column) -> Column:
        n = digit.try_cast("int") * (1 + i % 2)
        return n - F.when(n > 9, 9).otherwise(0)

    digits = F.transform(F.split(F.reverse(_digits(match)), ""), value)
    return F.aggregate(digits, F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0))) % 10 == 0


VALID = [
    lambda m: F.lit(True),
    lambda m: F.forall(F.split(m, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike(
        "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    lambda m: F.length(_digits(m)).between(14, 19) & _luhn(m),
    lambda m: F.length(_digits(m)).between(10, 15),
    lambda m: F.length(_digits(m)) >= MIN_DIGITS,
]


def _spans(text: Column, kind: int, pattern: str) -> Column:
    """Valid matches of a pattern with their places in code points, and the words before them."""
    none = F.expr(f"CAST(array() AS {SPAN})")
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["match"].alias("value"),
                        F.lower(F.regexp_extract(F.right(part["gap"], F.lit(60)), BEFORE, 1)).alias("before"))
        good = part["match"].isNotNull() & VALID[kind](part["match"])
        return F.struct(end.alias("at"), F.when(good, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def _plain_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(id, base, tokens)``: spans of the plain kinds in order, and of tokens with digits apart from them."""
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    patterns = [EMAIL, IP, CARD, PHONE, TOKEN]
    found = rows.select("id", *[_spans(F.col("_text"), k, p).alias(f"k{k}") for k, p in enumerate(patterns)])
    found = found.select("id", F.array_sort(F.concat("k0", "k1", "k2", "k3")).alias("base"), F.col("k4").alias("tokens"))
    apart = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    return found.select("id", "base", apart.alias("tokens"))


def trusted_patterns(instances: DataFrame) -> DataFrame:
    """``(before)``: patterns to trust, from ``instances`` ``(before, value, seed)``."""
    graph = materialize(instances.where("before != ''").groupBy("before", "value").agg(F.max("seed").cast("double").alias("seed")))
    trusted, count = None, 0
    while True:
        belief = graph.withColumn("belief", F.col("seed"))
        if trusted is not None:
            lifted = graph.join(trusted, "before").select("value", F.lit(1.0).alias("lift")).distinct()
            belief = graph.join(lifted, "value", "left").withColumn("belief", F.coalesce("lift", "seed"))
        scores = belief.groupBy("before").agg(F.avg("belief").alias("confidence"), F.sum((F.col("belief") > 0).cast("int")).alias("n"))
        trusted = materialize(scores.where((F.col("n") >= SUPPORT) & (F.col("confidence") >= CONFIDENCE)).select("before"))
        before, count = count, trusted.count()
        if count <= before:
            return trusted


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, base, added)`` per row of ``docs``; each span has start, kind (of ``KINDS``), end, value and before.

    ``base`` has the four plain kinds, ordered by start and kind; ``added`` the identifiers that
    only their surroundings give away.  Null texts are empty.  Rows with one key share what is
    added to any of them; a row with a null key gets nothing added.
    """
    plain = stored(_plain_spans(docs, key, text), "personal-data")
    span = F.explode(F.concat("base", "tokens")).alias("s")
    trusted = trusted_patterns(plain.select(span).select("s.before", "s.value", (F.col("s.kind") < 4).cast("int").alias("seed")))
    added = plain.select("id", F.explode("tokens").alias("s")).join(trusted, F.col("s.before") == F.col("before")).groupBy(
        F.col("id").alias("_id")).agg(F.array_sort(F.collect_set("s")).alias("added"))
    return plain.join(added, F.col("id") == F.col("_id"), "left").select(
        "id", "base", F.coalesce("added", F.expr(f"CAST(array() AS {SPAN})")).alias("added"))


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, by start and kind, with commas between."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(name, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
