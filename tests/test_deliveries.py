"""Stored labels follow new exports; scores come from the saved classifier."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpuskit.operators import language, sentiment
from corpuskit.plans import deliveries, ingest
from corpuskit.plans.corpus import load
from corpuskit.sources import exports, tables
from tests.sqlcheck import rows_of_spark


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_labels_equal_labelling_afresh_in_any_order(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    inputs = load(spark, data_dir)
    merged = ingest.upsert_tweet_snapshots(spark, data_dir)
    english = language.detect_language(merged, inputs.function_words).where("lang = 'en'")
    want = rows_of_spark(sentiment.label_sentiment(english, inputs.lexicon, inputs.modifiers).select(
        "tweet_id", "polarity", "sentiment", "collected_at", "origin"))
    assert rows_of_spark(deliveries.refresh_tweet_labels(spark, data_dir, str(tmp_path / "at-once"))) == want

    path = str(tmp_path / "in-parts")
    records = ingest.snapshot_candidates_from_exports(ingest.ingest_tweet_exports(spark, data_dir))
    deliveries.refresh_labels(path, ingest.snapshot_candidates_from_table(inputs.tweets), inputs)
    for part in (1, 0, 1):
        table = deliveries.refresh_labels(path, records.where(F.col("_file_id") % 2 == part), inputs)
    assert rows_of_spark(table) == want


def _reported(files, records, stored):
    """The report by plain loops, from ``records`` ``(file_id, valid fields or None)``."""
    known, rows = {}, set()
    for tweet_id, at in stored:
        known[tweet_id] = max(at, known.get(tweet_id, at))
    for file in sorted(files, key=lambda f: (f.exported_at, f.file_id)):
        own = [r for i, r in records if i == file.file_id]
        valid = [tuple("NaN" if x != x else x for x in r) for r in own if r]
        latest = {}
        for r in valid:
            latest[r[0]] = max(r[-1], latest.get(r[0], r[-1]))
        new = sum(t not in known for t in latest)
        newer = sum(t in known and at > known[t] for t, at in latest.items())
        rows.add((file.file_id, file.file_name, len(own), own.count(None), len(valid) - len(set(valid)), len(latest), new, newer,
                  len(latest) - new - newer))
        for t, at in latest.items():
            known[t] = max(at, known.get(t, at))
    return rows


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_delivery_report_equals_plain_loops_and_a_rerun_adds_nothing(spark, folder, request, tmp_path):
    data_dir = request.getfixturevalue(folder)
    files = tables.read_table(spark, data_dir, "export_files")
    checked = exports.validate_records(exports.tokenize_exports(files))
    records = [(r.file_id, None if r.reason else tuple(r[c] for c in exports.EXPORT_COLUMNS)) for r in checked.collect()]
    stored = tables.read_tweets(spark, data_dir).select("tweet_id", "collected_at").collect()
    want = _reported(files.select("file_id", "file_name", "exported_at").collect(), records, stored)
    for _ in range(2):
        report = deliveries.export_delivery_report(spark, data_dir, str(tmp_path / "target"))
        assert sorted(map(tuple, report.collect())) == sorted(want)


def test_scores_use_the_saved_classifier(spark, sf_small, tmp_path):
    saved = deliveries.save_sentiment_classifier(spark, sf_small, str(tmp_path / "classifier"))
    scores = deliveries.score_new_exports(spark, sf_small, saved, str(tmp_path / "scores"))
    assert rows_of_spark(scores) == rows_of_spark(deliveries.score_new_exports(spark, sf_small, saved))
    assert scores.count() == scores.select("tweet_id").distinct().count() > 0
    assert scores.join(load(spark, sf_small).tweets, "tweet_id").count() == 0
    assert scores.where("prediction != IF(probability > 0.5, 1.0, 0.0)").count() == 0
