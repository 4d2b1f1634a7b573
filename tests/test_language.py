"""Function-word and trigram language detection on hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from corpuskit.operators import language


def _fw(spark):
    return spark.createDataFrame([("en", "the"), ("en", "and"), ("de", "und"), ("de", "die"),
                                  ("fr", "et"), ("fr", "le"), ("es", "el"), ("fr", "die")],
                                 "lang string, word string")


def test_function_words(spark):
    df = spark.createDataFrame([(1, "The cat and the dog"), (2, "Die Katze und"), (3, "xyz qqq"),
                                (4, None), (5, "die"), (6, "El le")], "tweet_id long, tweet string")
    out = {r["tweet_id"]: (r["lang"], r["n_matched"])
           for r in language.detect_language(df, _fw(spark)).collect()}
    assert out[1] == ("en", 3)
    assert out[2] == ("de", 2)
    assert out[3] == ("und", 0)
    assert out[4] == ("und", 0)
    # 'die' is on the German and French lists: a tie goes to the first code
    assert out[5] == ("de", 1)
    assert out[6] == ("es", 1)


def test_a_filter_on_the_language_extracts_tokens_once(spark):
    df = spark.range(3).selectExpr("id AS tweet_id", "concat('the cat ', id) AS tweet")
    found = language.detect_language(df, _fw(spark)).where("lang <> 'und'")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and all(line.count("regexp_extract_all") <= 1 for line in filters)
    assert found.count() == 3


def test_candidate_languages(spark):
    df = spark.createDataFrame([(1, "die und")], "tweet_id long, tweet string")
    out = language.detect_language(df, _fw(spark), languages=["en", "fr"]).first()
    assert (out["lang"], out["n_matched"]) == ("fr", 1)


def test_filter_language(spark):
    df = spark.createDataFrame([(1, "the and"), (2, "und die")], "tweet_id long, tweet string")
    kept = language.filter_language(df, _fw(spark), "en").collect()
    assert [r["tweet_id"] for r in kept] == [1]
    assert set(kept[0].asDict()) == {"tweet_id", "tweet"}


def test_trigram_profiles_and_detection(spark):
    train = spark.createDataFrame(
        [(i, "the weather is nice and the sun shines", "en") for i in range(5)]
        + [(10 + i, "das wetter ist schön und die sonne scheint", "de") for i in range(5)],
        "tweet_id long, tweet string, lang_hint string")
    prof = language.fit_language_profiles(train)
    assert prof.where("n < 1").count() == 0
    vocab = prof.select("vocab").distinct().collect()
    assert len(vocab) == 1
    test = spark.createDataFrame([(100, "the sun"), (101, "die sonne"), (102, "日本"), (103, None)],
                                 "tweet_id long, tweet string")
    out = {r["tweet_id"]: r["lang"] for r in language.detect_language_ngrams(test, prof).collect()}
    assert out == {100: "en", 101: "de", 102: "und", 103: "und"}


def test_gram_frequencies_equal_a_plain_product(spark):
    shares = {"aa": {"a": (5, 10), "b": (5, 10), " a": (3, 7), "ab": (4, 7), "xyz": (1, 3)},
              "bb": {"a": (2, 10), "B": (8, 10), "b ": (6, 6), "ab ": (2, 9)}, "cc": {"a": (2, 10), "B": (8, 10), "b ": (6, 6), "ab ": (2, 9)}}
    table = spark.createDataFrame([(lang, g, *n) for lang, found in shares.items() for g, n in found.items()],
                                  "lang string, gram string, n long, n_total long")
    texts = ["a", "ab ab", "b", "Bab", "ABBA", "see https://ab.ab/ab", "me@ab.ab", "12 ab!b", "", None, "日本", "ab " * 3000, "ab" * 100_000]
    words = {"see https://ab.ab/ab": ["see"], "me@ab.ab": [], "ABBA": [], "12 ab!b": ["ab", "b"]}

    def want(text):
        found = [w for word in words.get(text, (text or "").split()) for p in [f" {word} "]
                 for size in (1, 2, 3) for w in (p[i:i + size] for i in range(len(p) - size + 1))]
        found = [g for g in found if any(g in x for x in shares.values())]
        if not found:
            return "und", 0.0
        score = {lang: sum(math.log(n / of + language.UNSEEN_SHARE) for n, of in (x.get(g, (0, 1)) for g in found))
                 for lang, x in shares.items()}
        best = max(score.values())
        lang = min(k for k, v in score.items() if math.isclose(v, best))
        return lang, 1 / sum(math.exp(v - best) for v in score.values())

    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "id int, tweet string, lang string")
    for r in language.detect_language_by_frequency(df, table).collect():
        lang, probability = want(r.tweet)
        assert (r.lang, r.probability) == (lang, pytest.approx(probability, rel=1e-6)), r.tweet
    assert {r.lang for r in language.detect_language_by_frequency(df, table.limit(0)).collect()} == {"und"}
    assert language.detect_language_by_frequency(df.limit(0), table).count() == 0


def test_each_text_is_weighed_once(spark):
    table = spark.createDataFrame([("aa", "a", 5, 10), ("bb", "b", 5, 10)], "lang string, gram string, n long, n_total long")
    df = spark.range(3).select("id", F.lit("a ab").alias("tweet"))
    found = language.detect_language_by_frequency(df, table)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan
    assert {r.lang for r in found.collect()} == {"aa"}


def test_gram_frequencies_agree_with_hints(spark, sf_small):
    from corpuskit.plans import labelling

    posts = labelling.current_tweets(spark, sf_small).select("tweet_id", "lang_hint")
    found = labelling.original_library_language(spark, sf_small).join(posts, "tweet_id")
    hinted = found.where("lang_hint IN ('de', 'en', 'es', 'fr', 'it', 'pt')")
    assert found.count() == posts.count()
    assert hinted.where("lang = lang_hint").count() > 0.8 * hinted.count()


def test_trigram_detection_reads_each_post_once(spark, sf_small):
    from corpuskit.plans import labelling

    plan = labelling.ngram_detect_language(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_trigram_detection_on_held_out_posts(spark, sf_mid):
    from pyspark.sql import functions as F

    from corpuskit.plans import labelling

    out = labelling.ngram_detect_language(spark, sf_mid)
    assert out.where(F.pmod("tweet_id", F.lit(2)) == 0).count() == 0
    hinted = out.where(F.col("lang_hint").isin("de", "en", "es", "fr", "it", "pt"))
    agree = hinted.where(F.col("lang") == F.col("lang_hint")).count() / hinted.count()
    # the hint is itself sometimes wrong, so agreement is high but not complete
    assert agree > 0.8
