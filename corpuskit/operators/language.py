"""Language detection without a shipped model.

Two scorers:

* ``detect_language`` counts a document's word tokens that appear on each language's
  function-word list (a word on several lists counts for each).  The language with the
  highest count wins, ties to the alphabetically first code; no match gives ``und``.
* ``fit_language_profiles`` / ``detect_language_ngrams`` learn character-trigram
  log-probabilities from hinted text and score text by summing them, which suits short
  posts with few function words.
* ``detect_language_by_frequency`` reads ready-made profiles of how frequent runs of one
  to three characters are in each language, and gives the winner's probability too.

Function-word counting is a single projection when the word lists are small (checked
against ``INLINE_MAX_ENTRIES``): each language's count is the size of a hash-set filter
over the token array, so no shuffle or join back is needed.  Larger lists explode tokens,
join them to the (size-checked, broadcast) word list and count per document.

Both gram scorers are multinomial naive Bayes models with one training row per language.  They
count many texts' grams at once and multiply the counts by the model's weights where the texts lie, so
texts are never shuffled.  A model holds one number per gram and language.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.functions.text import word_tokens
from corpuskit.operators.sentiment import sql_in
from corpuskit.session import broadcast_if_small, materialize

UNDETERMINED = "und"


def _languages(function_words: DataFrame, languages: list[str] | None) -> list[str]:
    if languages is not None:
        return sorted(set(languages))
    # The distinct language codes of a word-list table: a handful of short strings.
    return sorted(r[0] for r in function_words.select("lang").distinct().collect())


INLINE_MAX_ENTRIES = 20_000


def detect_language(df: DataFrame, function_words: DataFrame,
                    languages: list[str] | None = None, id_col: str = "tweet_id",
                    text_col: str = "tweet") -> DataFrame:
    """Add ``lang`` and ``n_matched`` (the winning count, 0 for ``und``).

    ``df`` must hold one row per ``id_col`` (only the join path relies on it).  The
    arg-max packs count * L + (L - 1 - ordinal) into one integer per language, so the
    largest value has the highest count and, among equal counts, the first code.
    """
    rows = function_words.select("lang", "word").limit(INLINE_MAX_ENTRIES + 1).collect()
    if len(rows) <= INLINE_MAX_ENTRIES:
        langs = sorted(set(languages) if languages is not None else {r["lang"] for r in rows})
        return _detect_inline(df, rows, langs, text_col)
    langs = _languages(function_words, languages)
    n_langs = len(langs)
    ordinal = F.array_position(F.array(*[F.lit(x) for x in langs]), F.col("lang")) - 1
    # A word list is a set: repeated rows must not count a token twice.
    words = broadcast_if_small(
        function_words.where(F.col("lang").isin(langs)).select("lang", "word").distinct()
        .select(F.col("word").alias("tok"), ordinal.cast("long").alias("_ord"))
    )
    toks = df.select(F.col(id_col).alias("_id"), F.explode(word_tokens(text_col)).alias("tok"))
    per_lang = toks.join(words, "tok").groupBy("_id", "_ord").agg(F.count(F.lit(1)).alias("_n"))
    best = per_lang.groupBy("_id").agg(
        F.max(F.col("_n") * n_langs + (n_langs - 1 - F.col("_ord"))).alias("_key")
    )
    joined = df.join(best, df[id_col] == best["_id"], "left").drop("_id")
    lang_arr = F.array(*[F.lit(x) for x in langs])
    win_ord = (n_langs - 1 - F.pmod(F.col("_key"), F.lit(n_langs))).cast("int")
    return (joined
            .withColumn("lang", F.when(F.col("_key").isNull(), F.lit(UNDETERMINED))
                        .otherwise(F.get(lang_arr, win_ord)))
            .withColumn("n_matched", F.coalesce(F.floor(F.col("_key") / n_langs), F.lit(0)).cast("int"))
            .drop("_key"))


def _detect_inline(df: DataFrame, rows, langs: list[str], text_col: str) -> DataFrame:
    n_langs = len(langs)
    cols = [c for c in df.columns if c not in ("lang", "n_matched")]
    if not langs:
        return df.select(*cols, F.lit(UNDETERMINED).alias("lang"), F.lit(0).alias("n_matched"))
    # Tokens and key are handed on in arrays of one, so that each is worked out once: Spark copies plain columns into a
    # caller's filter on the language wherever they are used, and would extract the tokens again for every language.
    with_tokens = df.select(*cols, F.array(word_tokens(text_col)).alias("_tok"))
    # One SQL expression (one parse): per language, the size of a hash-set filter.
    packed = []
    for o, lang in enumerate(langs):
        words = sorted({r["word"] for r in rows if r["lang"] == lang})
        count = f"size(filter(words, t -> {sql_in('t', words)}))" if words else "0"
        packed.append(f"CAST(coalesce({count}, 0) AS BIGINT) * {n_langs} + {n_langs - 1 - o}")
    key = F.expr(f"transform(_tok, words -> {f'greatest({", ".join(packed)})' if len(packed) > 1 else packed[0]})")
    keyed = with_tokens.select(*cols, key.alias("_key"))
    lang_arr = F.array(*[F.lit(x) for x in langs])

    def winner(k: Column) -> Column:
        n = F.floor(k / n_langs)
        win = (n_langs - 1 - F.pmod(k, F.lit(n_langs))).cast("int")
        return F.struct(F.when(n > 0, F.get(lang_arr, win)).otherwise(F.lit(UNDETERMINED)).alias("lang"),
                        F.when(n > 0, n).otherwise(F.lit(0)).cast("int").alias("n_matched"))

    found = keyed.select(*cols, F.transform("_key", winner).alias("_found"))
    return found.select(*cols, F.get("_found", F.lit(0))["lang"].alias("lang"), F.get("_found", F.lit(0))["n_matched"].alias("n_matched"))


def filter_language(df: DataFrame, function_words: DataFrame, lang: str = "en",
                    languages: list[str] | None = None, id_col: str = "tweet_id",
                    text_col: str = "tweet") -> DataFrame:
    """Keep the rows detected as ``lang``; other languages and ``und`` are dropped."""
    detected = detect_language(df, function_words, languages, id_col, text_col)
    return detected.where(F.col("lang") == lang).drop("lang", "n_matched")


# ---------------------------------------------------------------------------
# Character grams


def prepare_for_grams(col, max_chars: int | None = None):
    """Lower-case the text (or its first ``max_chars`` code points), turn non-letter runs into
    one space and pad with one space at each end."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.lower(c if max_chars is None else F.substring(c, 1, max_chars))
    return F.concat(F.lit(" "), F.regexp_replace(head, "[^\\p{L}]+", " "), F.lit(" "))


def grams(prepared: str, size: int = 3):
    """Every overlapping substring of ``size`` code points of an already prepared text column."""
    # Each match looks ahead for the gram and moves on by one character, so long texts take linear time.
    return F.regexp_extract_all(F.col(prepared), F.lit(f"(?=(.{{{size}}}))."), F.lit(1))


def _gram_rows(df: DataFrame, text_col: str, max_chars: int | None, *keep: str) -> DataFrame:
    prepared = df.select(*keep, prepare_for_grams(text_col, max_chars).alias("_prep"))
    return prepared.select(*keep, F.explode(grams("_prep")).alias("gram"))


def fit_language_profiles(df: DataFrame, lang_col: str = "lang_hint", text_col: str = "tweet",
                          languages: list[str] | None = None,
                          max_chars: int | None = None) -> DataFrame:
    """``(lang, gram, n, total, vocab, log_prob)`` from labelled text.

    ``log_prob = ln((n + 1) / (total + vocab))`` with ``total`` the language's gram
    count and ``vocab`` the distinct grams over all languages.
    """
    rows = df.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    if languages is not None:
        rows = rows.where(F.col(lang_col).isin(list(languages)))
    found = _gram_rows(rows.withColumnRenamed(lang_col, "lang"), text_col, max_chars, "lang")
    counts = materialize(found.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n")))
    # One row per language: bounded by the number of languages, so broadcast.
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    vocab = counts.select("gram").distinct().count()
    return (counts.join(F.broadcast(totals), "lang")
            .withColumn("vocab", F.lit(vocab).cast("long"))
            .withColumn("log_prob", F.log((F.col("n") + 1) / (F.col("total") + F.col("vocab")))))


# Characters whose grams are weighed at once.
CHARACTERS = 1 << 16


@dataclass
class GramModel:
    """What each gram of up to three characters counts for each of ``languages``.

    ``codes`` holds the grams as ascending numbers and then one that no gram has, ``places`` their rows in ``weights``
    (grams x languages), and ``start`` what every text counts for each language.
    """

    languages: list[str]
    codes: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    start: np.ndarray

    def _known_grams(self, texts: list[str], sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, place and number of the distinct known grams, by text and place."""
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        found = []
        for size in sizes:
            ends = text[size - 1:]
            code = _gram_codes(points, size)
            at = np.searchsorted(self.codes, code)
            known = np.flatnonzero((self.codes[at] == code) & (text[:len(ends)] == ends))
            found.append(ends[known] * len(self.weights) + self.places[at[known]])
        each, times = np.unique(np.concatenate(found), return_counts=True)
        return *np.divmod(each, len(self.weights)), times

    def best(self, texts: list[str], sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, as its place in ``languages``, and its probability; -1 and 0 without known grams."""
        best, probability = np.full(len(texts), -1), np.zeros(len(texts))
        text, place, times = self._known_grams(texts, sizes)
        if len(text):
            some, first = np.unique(text, return_index=True)
            scores = np.add.reduceat(self.weights[place] * times[:, None], first, axis=0) + self.start
            best[some] = scores.argmax(1)
            probability[some] = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
        return best, probability


def _gram_codes(points: np.ndarray, size: int) -> np.ndarray:
    """A number for each run of ``size`` code points, which have 21 bits each."""
    runs = max(0, len(points) - size + 1)
    code = np.zeros(runs, np.int64)
    for k in range(size):
        code = code << 21 | points[k: k + runs]
    return code


# Longer than any gram, so no text has it.
_FILLER = " " * 8


def _gram_model(weights: DataFrame, smoothing: float, level: bool = False) -> GramModel | None:
    """A model from ``weights`` ``(lang, gram, weight)``, or none when these are empty.

    A gram counts ln((weight + smoothing) / (sum + smoothing * grams)) for a language, ``sum`` being over the
    language's weights.  With ``level`` all languages get the same sum, so only the gram's own weight matters.
    """
    per_language: dict[str, dict[str, float]] = defaultdict(dict)
    for lang, gram, weight in weights.collect():
        per_language[lang][gram] = float(weight)
    if not per_language:
        return None
    if level:
        sums = {lang: sum(found.values()) for lang, found in per_language.items()}
        for lang, found in per_language.items():
            found[_FILLER] = max(sums.values()) - sums[lang]
    languages = sorted(per_language)
    vocabulary = sorted(set().union(*per_language.values()))
    place = {gram: i for i, gram in enumerate(vocabulary)}
    rows = [(float(i), Vectors.sparse(len(vocabulary), {place[g]: w for g, w in per_language[lang].items()}))
            for i, lang in enumerate(languages)]
    bayes = NaiveBayes(labelCol="language", featuresCol="_counts", predictionCol="_best", probabilityCol="_chances",
                       rawPredictionCol="_raw", smoothing=smoothing)
    fitted = bayes.fit(weights.sparkSession.createDataFrame(rows, ["language", "_counts"]))
    codes = {int(_gram_codes(np.array([ord(c) for c in gram]), len(gram))[0]): i for gram, i in place.items() if 0 < len(gram) <= 3}
    ordered = sorted(codes)
    return GramModel(languages, np.array([*ordered, np.iinfo(np.int64).max]), np.array([codes[c] for c in ordered], np.int64),
                     np.ascontiguousarray(fitted.theta.toArray().T), fitted.pi.toArray())


def _with_language(df: DataFrame, prepared: Column, sizes: tuple[int, ...], model: GramModel | None) -> DataFrame:
    """Add ``lang`` and its ``probability`` by the grams of ``sizes`` characters in the ``prepared`` text."""
    kept = [c for c in df.columns if c not in ("lang", "probability")]
    if model is None:
        return df.select(*kept, F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("probability"))

    @F.pandas_udf("best int, probability double")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        # Parts end after about as many characters, so only a long text makes a long part.
        part = texts.str.len().cumsum() // CHARACTERS
        found = [model.best(some.tolist(), sizes) for _, some in texts.groupby(part)]
        best, probability = (np.concatenate(column) for column in zip(*found)) if found else ([], [])
        return pd.DataFrame({"best": best, "probability": probability})

    lang = F.get(F.array(*map(F.lit, model.languages)), F.col("_found.best"))
    found = df.select(*kept, weighed(F.coalesce(prepared, F.lit(""))).alias("_found"))
    return found.select(*kept, F.coalesce(lang, F.lit(UNDETERMINED)).alias("lang"), F.col("_found.probability").alias("probability"))


def detect_language_ngrams(df: DataFrame, profiles: DataFrame, text_col: str = "tweet",
                           max_chars: int | None = None) -> DataFrame:
    """Add ``lang`` from trigram profiles.

    score(lang) sums, over the document's known trigrams (repeats counted), the
    language's log-probability of the gram, or ``ln(1 / (total + vocab))`` where the
    language lacks it.  The highest score wins, ties to the first code; ``und`` without
    known trigrams or for null text.
    """
    model = _gram_model(profiles.select("lang", "gram", "n"), smoothing=1.0)
    return _with_language(df, prepare_for_grams(text_col, max_chars), (3,), model).drop("probability")


# What a gram that a language lacks counts, as a share of all grams of its length.
UNSEEN_SHARE = 0.5 / 10_000
# Web and e-mail addresses, and words in capitals, tell little about the language.
_NO_LANGUAGE = r"https?://\S++|(?<![^\s@])[^\s@]++@\S++|(?<!\p{L})\p{Lu}{2,}+(?!\p{L})"


def detect_language_by_frequency(df: DataFrame, frequencies: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Add ``lang`` and ``probability`` by the frequencies of runs of one to three characters.

    ``frequencies`` has ``(lang, gram, n, n_total)``: how often a gram was seen in a language, of all grams of
    its length.  Grams are taken from each word with one space at each end, case kept.  All of a text's known
    grams count, each with the share n / n_total plus ``UNSEEN_SHARE``; detectors that draw a random
    sample of them vary around this answer.  Without known grams ``lang`` is ``und``, with probability 0.
    """
    words = F.regexp_replace(F.regexp_replace(text_col, _NO_LANGUAGE, " "), r"\P{L}+", " ")
    shares = frequencies.select("lang", "gram", F.col("n") / F.col("n_total"))
    model = _gram_model(shares, UNSEEN_SHARE, level=True)
    return _with_language(df, F.concat(F.lit(" "), F.trim(words), F.lit(" ")), (1, 2, 3), model)
