"""Lexicon polarity and sentiment classes, worked by hand."""

from __future__ import annotations

import pytest

from corpuskit.operators import sentiment


@pytest.fixture(scope="module")
def lex(spark):
    lexicon = spark.createDataFrame([("good", 700), ("bad", -700), ("great", 900)],
                                    "term string, polarity_milli int")
    mods = spark.createDataFrame([("not", "negator", -0.5), ("very", "intensifier", 1.3),
                                  ("super", "intensifier", 1.5), ("don't", "negator", -0.5)],
                                 "word string, kind string, factor double")
    return lexicon, mods


def _score(spark, lex, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "tweet_id long, tweet string")
    out = sentiment.label_sentiment(df, *lex).orderBy("tweet_id").collect()
    return [(r["n_hits"], None if r["value_sum"] is None else float(r["value_sum"]), r["polarity"],
             r["sentiment"]) for r in out]


def test_hand_worked(spark, lex):
    got = _score(spark, lex, ["good", "very good", "not good", "good bad", "table"])
    assert got == [(1, 700.0, 0.7, 1), (1, 910.0, 0.91, 1), (1, -350.0, -0.35, 2), (2, 0.0, 0.0, 0),
                   (0, 0.0, 0.0, 0)]


def test_negator_before_intensifier_and_clamp(spark, lex):
    got = _score(spark, lex, ["not very good", "super great", "not super great", "very not good"])
    assert got[0] == (1, -455.0, -0.455, 2)
    assert got[1] == (1, 1000.0, 1.0, 1)
    assert got[2] == (1, -500.0, -0.5, 2)
    # "not" two tokens before the hit only counts when the token between is an intensifier
    assert got[3] == (1, -350.0, -0.35, 2)


def test_case_and_apostrophes(spark, lex):
    got = _score(spark, lex, ["GOOD", "Don't GOOD", "don't good"])
    assert got[0] == (1, 700.0, 0.7, 1)
    assert got[1] == got[2] == (1, -350.0, -0.35, 2)


def test_null_text(spark, lex):
    assert _score(spark, lex, [None]) == [(None, None, None, None)]


def test_fold_and_binarize(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "s int")
    rows = df.select(sentiment.fold_neutral("s").alias("f"),
                     sentiment.binarize_label(sentiment.fold_neutral("s")).alias("b")).collect()
    assert [(r["f"], r["b"]) for r in rows] == [(1, 0.0), (2, 1.0), (2, 1.0), (None, 0.0)]


def test_sum_is_exact(spark, lex):
    # 700 - 700 + 700 - 700 stays exactly neutral whatever the order
    got = _score(spark, lex, ["good bad good bad", "bad good bad good"])
    assert got[0][3] == got[1][3] == 0


def test_join_path_equals_inline_path(spark, sf_small, monkeypatch):
    from corpuskit.operators import language
    from corpuskit.plans.corpus import load
    from corpuskit.operators.snapshots import latest_snapshots

    inputs = load(spark, sf_small)
    cur = latest_snapshots(inputs.tweets)
    cols = ["tweet_id", "n_hits", "value_sum", "polarity", "sentiment", "lang", "n_matched"]

    def run():
        det = language.detect_language(cur, inputs.function_words)
        return sentiment.label_sentiment(det, inputs.lexicon, inputs.modifiers).select(*cols)

    inline = run()
    inline_rows = sorted(tuple(r) for r in inline.collect())
    monkeypatch.setattr(sentiment, "INLINE_MAX_ENTRIES", 0)
    monkeypatch.setattr(language, "INLINE_MAX_ENTRIES", 0)
    joined_rows = sorted(tuple(r) for r in run().collect())
    assert inline_rows == joined_rows
