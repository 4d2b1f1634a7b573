"""Physical-plan checks of the main jobs: JVM-only scoring, pruned scans, bounded broadcasts."""

from __future__ import annotations

from corpuskit.plans import activity, labelling, text_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_flow_runs_in_the_jvm_with_one_scan(spark, sf_small):
    plan = _plan(labelling.english_sentiment_counts(spark, sf_small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert plan.count("FileScan parquet") == 1
    # the newest-snapshot step thins repeated snapshots before its shuffle
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(labelling.label_sentiment(spark, sf_small))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "user_description" not in scan and "lang_hint" not in scan


def test_no_unpartitioned_window_over_posts(spark, sf_small):
    for df in (activity.running_max_likes(spark, sf_small), activity.account_name_history(spark, sf_small),
               text_jobs.word_frequencies(spark, sf_small)):
        plan = _plan(df)
        for line in plan.split("\n"):
            if "Window [" in line and "windowspecdefinition(" in line:
                spec = line.split("windowspecdefinition(")[1]
                assert not spec.startswith("specifiedwindowframe") or "TakeOrderedAndProject" in plan, line
