"""Clean a corpus for language-model training, a stage at a time.

Each stage takes the session, the documents that its predecessor kept and the folder of the
tables, and returns documents again; the last one returns their piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.llm import decontamination, line_dedup, pieces, shingle_join, toxicity
from corpuskit.llm.jobs import contaminated
from corpuskit.session import stored
from corpuskit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half."""
    machine = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    keep = {c: F.col(c) for c in docs.columns}
    return toxicity.score_toxicity(docs, machine, keep=keep, score="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that stand in an earlier document, exactly or nearly; ``n_chars`` follows the text."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_similar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows without id stay."""
    gone = shingle_join.similar_groups(docs).where("component < id").select("id").distinct()
    return docs.join(gone, docs["doc_id"] == gone["id"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents of which less than a twentieth lies in benchmark passages."""
    keep = {c: F.col(c) for c in docs.columns}
    found = decontamination.find_benchmark_passages(
        docs, read_table(spark, data_dir, "benchmark"), keep={"_doc": F.struct(*keep.values())})
    return found.where(~contaminated()).select("_doc.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text, in the vocabulary that TOKENIZER_DIR holds."""
    vocabulary = pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs, vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", drop_similar_documents),
    ("benchmark passages", drop_contaminated),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written as Parquet and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
