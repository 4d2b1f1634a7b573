"""Tables that jobs keep in a folder: counts made while writing, and reruns that change nothing."""

from pyspark.sql import functions as F

from corpuskit.plans import activity, labelling


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_counts_stored_with_the_corpus_equal_separate_counts(spark, sf_small, odd_dir, tmp_path):
    for name, tables in (("small", sf_small), ("odd", odd_dir)):
        folder = f"{tmp_path}/{name}"
        corpus = labelling.label_english_corpus(spark, tables, folder)
        stages = {r.stage: r.n_rows for r in labelling.stage_row_counts(spark, tables).collect()}
        stored = {r.stage: r.n_rows for r in spark.read.parquet(f"{folder}/row-counts").collect()}
        assert stored == {"loaded": stages["loaded"], "current": stages["current"], "complete": stages["complete"], "en": stages["english"]}
        assert corpus.count() == stored["en"] > 0
        classes = spark.read.parquet(f"{folder}/class-counts").where("n_rows > 0").withColumn("stage", F.when(F.col("stage") == "before", "english").otherwise("folded"))
        assert rows(classes) == rows(labelling.sentiment_class_counts(spark, tables).where("stage IN ('english', 'folded')"))


def test_profiles_and_handle_histories_of_a_second_run_are_the_same(spark, odd_dir, tmp_path):
    for job in (activity.latest_account_profiles, activity.account_name_history):
        first = rows(job(spark, odd_dir, f"{tmp_path}/{job.__name__}"))
        assert first and rows(job(spark, odd_dir, f"{tmp_path}/{job.__name__}")) == first
