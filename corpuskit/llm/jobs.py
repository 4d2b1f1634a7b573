"""Whole-table jobs: each applies one operator of this package to the tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuskit.llm import (
    backoff_model, decontamination, language_network, line_dedup, neighbours, personal_data, pieces, shingle_join,
    token_counts, toxicity,
)
from corpuskit.sources.tables import read_table


def remainder(key: str, divisor: int) -> Column:
    """A repeatable draw from an id: the CRC-32 of its text, modulo ``divisor``."""
    return F.crc32(F.col(key).cast("string")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of all documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    network = language_network.fit_language_network(docs.where(~held_out))
    found = language_network.label_languages(docs, network, keep={"doc_id": F.col("doc_id"), "held_out": held_out})
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity; a fifth of the labelled documents is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 5) == 0
    machine = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    found = toxicity.score_toxicity(docs, machine, keep={"doc_id": F.col("doc_id"), "held_out": held_out})
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def contaminated() -> Column:
    """At least a twentieth of a text's words, and one at least, lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's words that lie in benchmark passages, and judge whether it is contaminated."""
    found = decontamination.find_benchmark_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep={"doc_id": F.col("doc_id")})
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding among all others."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, without the lines that stand in another place first, exactly or nearly."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more."""
    return shingle_join.similar_groups(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def _spans_of(kind: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [_spans_of(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS[:4])]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256"),
                        personal_data.written(F.concat("base", "added")).alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text.

    ``tokenizer`` is the path of a SentencePiece model; by default ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names.
    """
    vocabulary = pieces.read_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.col("text").alias("_before"))
    encoded = pieces.encode(docs, vocabulary, keep=["doc_id", "_before"]).withColumn("_ids", F.col("piece_ids"))
    decoded = pieces.decode(encoded, vocabulary, ids="_ids")
    same = F.col("text") == F.coalesce("_before", F.lit(""))
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", same.alias("round_trip"))


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a word-pair model; a tenth of all documents is held out from its counts."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder("doc_id", 10) == 0
    model = backoff_model.fit_backoff(docs.where(~held_out))
    found = backoff_model.score_texts(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})
    return found.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.frequencies.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Count every document's tokens, and tell which documents have more than ``limit``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, data_dir, "documents")
    counter = token_counts.fit_counter(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    found = token_counts.count_tokens(docs, counter, {"doc_id": F.col("doc_id"), "n_bytes": size})
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
