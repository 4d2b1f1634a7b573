"""Lexicon sentiment: polarity, three-way class, folding and the training label.

Polarity is a lexicon average.  Word tokens of the lower-cased text that appear in the
lexicon are hits worth their ``polarity_milli``.  An intensifier just before a hit
multiplies it by its factor (clamped to [-1000, 1000]); a negator just before the hit,
or just before that intensifier, multiplies it by its factor (-0.5).  Polarity is the
mean hit value / 1000, 0.0 without hits and null for null text.

The class comes from the sign of the exact decimal sum of hit values, never from a
floating-point mean, so row order cannot turn a zero into a tiny non-zero.

Execution.  When the lexicon and modifier lists are small (checked against
``INLINE_MAX_ENTRIES``) they travel with the plan: each document's hits are found with a
hash-set membership test over its token array and valued in place by array functions,
so scoring is a single projection — no explode, no shuffle, no join back.  Larger
lexicons take the join path: tokens with their two predecessors are exploded, joined to
the (size-checked, broadcast) lexicon so only hits survive, summed per document and
joined back by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.functions.text import word_tokens
from corpuskit.session import broadcast_if_small

POSITIVE, NEUTRAL, NEGATIVE = 1, 0, 2
_VALUE = "decimal(24,6)"
_FACTOR = "decimal(10,4)"

# Side tables up to this many entries are shipped inside the plan as literals.
INLINE_MAX_ENTRIES = 20_000


def collect_bounded(df: DataFrame, max_rows: int) -> list | None:
    """All rows of a small side table, or None when it has more than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else rows


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in(expr: str, words: list[str]) -> str:
    """``expr IN (...)`` over literal words (false for an empty list); planned as a hash set."""
    if not words:
        return "false"
    return f"{expr} IN ({', '.join(sql_string(w) for w in words)})"


def sql_map(pairs, value_type: str) -> str:
    if not pairs:
        return f"CAST(map() AS map<string,{value_type}>)"
    body = ", ".join(f"{sql_string(k)}, CAST({v!r} AS {value_type})" for k, v in pairs)
    return f"map({body})"


def inline_polarity(tokens: str, lexicon_rows, modifier_rows):
    """``struct(n_hits, _sum)`` of the token array column ``tokens``, computed in place.

    Written as one SQL expression (one parse) over the array: hits are the tokens in
    the lexicon set, each valued from its two predecessors, then counted and summed.
    """
    terms = sorted({r["term"] for r in lexicon_rows})
    values = sql_map(sorted({(r["term"], int(r["polarity_milli"])) for r in lexicon_rows}), _VALUE)
    negs = sorted({r["word"] for r in modifier_rows if r["kind"] == "negator"})
    ints = sorted({r["word"] for r in modifier_rows if r["kind"] == "intensifier"})
    factors = sql_map(sorted({(r["word"], round(float(r["factor"]), 4)) for r in modifier_rows}), _FACTOR)
    p1 = f"get({tokens}, h.i - 1)"
    p2 = f"get({tokens}, h.i - 2)"
    base = f"{values}[h.x]"
    intens = f"coalesce({sql_in(p1, ints)}, false)"
    boosted = (f"CASE WHEN {intens} THEN CAST(least(greatest({base} * {factors}[{p1}], -1000), 1000) "
               f"AS {_VALUE}) ELSE {base} END")
    value = (f"CAST(CASE WHEN coalesce({sql_in(p1, negs)}, false) THEN ({boosted}) * {factors}[{p1}] "
             f"WHEN {intens} AND coalesce({sql_in(p2, negs)}, false) THEN ({boosted}) * {factors}[{p2}] "
             f"ELSE {boosted} END AS {_VALUE})")
    hits = f"filter(transform({tokens}, (x, i) -> named_struct('x', x, 'i', i)), h -> {sql_in('h.x', terms)})"
    vals = f"transform({hits}, h -> {value})"
    expr = (f"aggregate({vals}, named_struct('n_hits', 0, '_sum', CAST(0 AS {_VALUE})), "
            f"(acc, v) -> named_struct('n_hits', acc.n_hits + 1, '_sum', CAST(acc._sum + v AS {_VALUE})))")
    return F.expr(expr)


def token_context(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(_id, tok, prev1, prev2)``: each word token with the two tokens before it."""
    toks = df.select(F.col(id_col).alias("_id"), word_tokens(text_col).alias("_t"))
    ctx = F.transform(
        "_t",
        lambda x, i: F.struct(
            x.alias("tok"),
            F.get(F.col("_t"), i - 1).alias("prev1"),
            F.get(F.col("_t"), i - 2).alias("prev2"),
        ),
    )
    return toks.select("_id", F.explode(ctx).alias("e")).select("_id", "e.*")


def _clamp(v: Column, lo: int = -1000, hi: int = 1000) -> Column:
    return F.least(F.greatest(v, F.lit(lo).cast(_VALUE)), F.lit(hi).cast(_VALUE)).cast(_VALUE)


def polarity_hits(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                  id_col: str = "tweet_id", text_col: str = "tweet") -> DataFrame:
    """Per document with at least one hit: ``(_id, n_hits, value_sum)``."""
    lex = broadcast_if_small(
        lexicon.select(F.col("term").alias("tok"), F.col("polarity_milli").cast(_VALUE).alias("_base"))
    )
    mods = modifiers.select("word", "kind", F.col("factor").cast("decimal(10,4)").alias("factor"))
    m1 = broadcast_if_small(mods.select(F.col("word").alias("prev1"), F.col("kind").alias("k1"),
                                        F.col("factor").alias("f1")))
    m2 = broadcast_if_small(mods.select(F.col("word").alias("prev2"), F.col("kind").alias("k2"),
                                        F.col("factor").alias("f2")))
    hits = (token_context(df, id_col, text_col)
            .join(lex, "tok")
            .join(m1, "prev1", "left")
            .join(m2, "prev2", "left"))
    intens = F.coalesce(F.col("k1") == "intensifier", F.lit(False))
    boosted = F.when(intens, _clamp(F.col("_base") * F.col("f1"))).otherwise(F.col("_base"))
    neg1 = F.coalesce(F.col("k1") == "negator", F.lit(False))
    neg2 = intens & F.coalesce(F.col("k2") == "negator", F.lit(False))
    value = (F.when(neg1, boosted * F.col("f1"))
             .when(neg2, boosted * F.col("f2"))
             .otherwise(boosted)).cast(_VALUE)
    return hits.groupBy("_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_hits"),
        F.sum(value).alias("_sum"),
    )


def score_polarity(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                   id_col: str = "tweet_id", text_col: str = "tweet") -> DataFrame:
    """Add ``n_hits``, ``value_sum`` (decimal(18,3)) and ``polarity`` (double in [-1, 1]).

    ``df`` must hold one row per ``id_col``.  Null text gives nulls in all three.
    """
    lex_rows = collect_bounded(lexicon.select("term", "polarity_milli"), INLINE_MAX_ENTRIES)
    mod_rows = collect_bounded(modifiers.select("word", "kind", "factor"), INLINE_MAX_ENTRIES)
    cols = [c for c in df.columns if c not in ("n_hits", "value_sum", "polarity")]
    if lex_rows is not None and mod_rows is not None:
        # Tokens become a column first so the array functions read them, not re-extract them.
        with_tokens = df.select(*cols, word_tokens(text_col).alias("_tok"))
        scored = inline_polarity("_tok", lex_rows, mod_rows)
        joined = with_tokens.select(*cols, scored.alias("_s")).select(
            *cols, F.col("_s.n_hits").alias("n_hits"), F.col("_s._sum").alias("_sum"))
    else:
        hits = polarity_hits(df, lexicon, modifiers, id_col, text_col)
        joined = df.select(*cols).join(hits, df[id_col] == hits["_id"], "left").drop("_id")
    is_null = F.col(text_col).isNull()
    n = F.coalesce(F.col("n_hits"), F.lit(0))
    s = F.coalesce(F.col("_sum").cast("decimal(18,3)"), F.lit(0).cast("decimal(18,3)"))
    polarity = F.when(n == 0, F.lit(0.0)).otherwise(s.cast("double") / n / F.lit(1000.0))
    return joined.select(
        *cols,
        F.when(is_null, None).otherwise(n).cast("int").alias("n_hits"),
        F.when(is_null, None).otherwise(s).cast("decimal(18,3)").alias("value_sum"),
        F.when(is_null, None).otherwise(polarity).cast("double").alias("polarity"))


def sentiment_class(value_sum: Column | str) -> Column:
    """1 for a positive sum, 0 for exactly zero, 2 for a negative sum; null stays null."""
    v = F.col(value_sum) if isinstance(value_sum, str) else value_sum
    return (F.when(v > 0, F.lit(POSITIVE)).when(v == 0, F.lit(NEUTRAL))
            .when(v < 0, F.lit(NEGATIVE)).cast("int"))


def label_sentiment(df: DataFrame, lexicon: DataFrame, modifiers: DataFrame,
                    id_col: str = "tweet_id", text_col: str = "tweet") -> DataFrame:
    """Score polarity and add the three-way ``sentiment`` code."""
    scored = score_polarity(df, lexicon, modifiers, id_col, text_col)
    return scored.select(*[c for c in scored.columns if c != "sentiment"],
                         sentiment_class("value_sum").alias("sentiment"))


def fold_neutral(col: Column | str, into: int = NEGATIVE) -> Column:
    """Recode neutral (0) into ``into``; other values and null stay as they are."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == NEUTRAL, F.lit(into)).otherwise(c).cast("int")


def binarize_label(col: Column | str, target: int = NEGATIVE) -> Column:
    """1.0 for the ``target`` class, 0.0 for anything else, null included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == target, F.lit(1.0)).otherwise(F.lit(0.0)).cast("double")
