"""Text cleaning, tokenizing and entity extraction on hand-made rows."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer

from corpuskit.functions import text
from corpuskit.functions.stopwords import ENGLISH_STOP_WORDS


def _one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


CASES = [
    ("Great day!!! #Vote2020", "great day vote", ["great", "day", "vote"], ["great", "day", "vote"]),
    ("123 Don't go", " dont go", ["", "dont", "go"], ["dont", "go"]),
    ("@sam see https://ex.co/A1", "sam see httpsexcoa", ["sam", "see", "httpsexcoa"], ["sam", "see", "httpsexcoa"]),
    ("Café is NOT bad", "caf is not bad", ["caf", "is", "not", "bad"], ["caf", "bad"]),
    ("2020!", "", [""], []),
]


def test_clean_tokenize_stop_words(spark):
    for raw, cleaned, with_empty, filtered in CASES:
        assert _one(spark, text.clean_text("t"), raw) == cleaned
        assert _one(spark, text.tokenize(text.clean_text("t"), keep_empty=True), raw) == with_empty
        words = text.remove_stop_words(text.tokenize(text.clean_text("t")), ENGLISH_STOP_WORDS)
        assert _one(spark, words, raw) == filtered


def test_tokenize_matches_mllib_on_inner_text(spark):
    rows = [(i, c[1]) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, "id int, t string")
    ml = Tokenizer(inputCol="t", outputCol="w").transform(df)
    ours = df.select("id", text.tokenize("t").alias("o"))
    for a, b in zip(ml.orderBy("id").collect(), ours.orderBy("id").collect()):
        assert [w for w in a["w"] if w] == b["o"]


def test_stop_list_is_spark_default(spark):
    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_null_stays_null(spark):
    assert _one(spark, text.clean_text("t"), None) is None
    assert _one(spark, text.tokenize(text.clean_text("t")), None) is None
    assert _one(spark, text.normalize_whitespace("t"), None) is None


def test_normalize_whitespace_unicode(spark):
    raw = "　 a  b\t\nc​ d  "
    out = _one(spark, text.normalize_whitespace("t"), raw)
    assert out == "a b c​ d"
    assert _one(spark, text.normalize_whitespace("t"), out) == out
    assert _one(spark, text.normalize_whitespace("t"), " \t  ") == ""


def test_blank(spark):
    assert _one(spark, text.is_blank("t"), "") is True
    assert _one(spark, text.is_blank("t"), "  \t") is True
    assert _one(spark, text.is_blank("t"), "​") is False


def test_word_tokens_keep_accents_and_apostrophes(spark):
    assert _one(spark, text.word_tokens("t"), "Don't STOP, café-au-lait 42x") == ["don't", "stop", "café", "au",
                                                                               "lait", "x"]


def test_simple_tokens_length_range(spark):
    cleaned = "a ab abcdefghijklmno abcdefghijklmnop zz"
    assert _one(spark, text.simple_tokens("t"), cleaned) == ["ab", "abcdefghijklmno", "zz"]


def test_hashtags(spark):
    raw = "#Vote2026 a#no #2026 #Élection_2 #DEBATE #debate x #_a"
    assert _one(spark, text.hashtags("t"), raw) == ["vote2026", "élection_2", "debate", "debate", "_a"]


def test_mentions(spark):
    raw = "RT @Sam_1: hi @a @bb, mail a@b.c @abcdefghijklmnop @x1"
    assert _one(spark, text.mentions("t"), raw) == ["sam_1", "a", "bb", "x1"]


def test_repost(spark):
    assert _one(spark, text.is_repost("t"), "RT @x: hi") is True
    assert _one(spark, text.is_repost("t"), " RT @x: hi") is False
    assert _one(spark, text.is_repost("t"), None) is False


def test_code_points(spark):
    assert _one(spark, text.code_points("t"), "a😀é") == 3
    assert _one(spark, text.code_points("t"), None) == 0


def test_empty_text_tokens(spark):
    df = spark.createDataFrame([("",), ("   ",)], "t string")
    rows = df.select(text.tokenize(text.clean_text("t")).alias("w")).collect()
    assert [r["w"] for r in rows] == [[], []]
