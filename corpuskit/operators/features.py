"""Feature extraction: hashed term counts, IDF, vocabularies and vector assembly.

Hashed features use MLlib's ``HashingTF`` (MurmurHash3 x86 32-bit, seed 42, of the
UTF-8 bytes, non-negative remainder by the width), so buckets match MLlib models.
Long-form tables ``(id, bucket, tf)`` are read from the sparse vectors JVM-side: a
vector's JSON form carries its ``indices`` and ``values``, so no dense array and no
Python is involved.  Document frequencies are counted from the long form with
map-side combining; the IDF table has at most ``num_features`` rows and is broadcast.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, HashingTF, IDF, IDFModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.session import broadcast_if_small

NUM_FEATURES = 40_000


def vector_element(col: Column | str, i: int) -> Column:
    """Component ``i`` (0-based) of an MLlib vector column, e.g. the class-1 score."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(vector_to_array(c), i)


def sparse_parts(vec: Column | str) -> Column:
    """The stored fields of an MLlib vector, ``indices`` and ``values`` among them."""
    return F.unwrap_udt(F.col(vec) if isinstance(vec, str) else vec)


def vector_to_long(df: DataFrame, vec: str, id_col: str, index_name: str = "bucket",
                   value_name: str = "value") -> DataFrame:
    """``(id, index, value)`` for the stored entries of a sparse vector column."""
    parts = df.select(id_col, sparse_parts(vec).alias("_p"))
    z = parts.select(id_col, F.explode(F.arrays_zip(F.col("_p.indices").alias("i"),
                                                    F.col("_p.values").alias("x"))).alias("_z"))
    return z.select(id_col, F.col("_z.i").cast("int").alias(index_name), F.col("_z.x").alias(value_name))


def hashing_tf(df: DataFrame, words_col: str, out: str = "rawfeatures",
               num_features: int = NUM_FEATURES) -> DataFrame:
    """Add hashed term counts of ``words_col`` as a sparse vector."""
    return HashingTF(inputCol=words_col, outputCol=out, numFeatures=num_features).transform(df)


def hashed_counts(df: DataFrame, words_col: str, id_col: str = "tweet_id",
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """``(id, bucket, tf)`` for each document and bucket with a positive count."""
    tf = hashing_tf(df.select(id_col, F.coalesce(F.col(words_col), F.array().cast("array<string>")).alias("_w")),
                    "_w", "_raw", num_features)
    return vector_to_long(tf, "_raw", id_col, "bucket", "tf")


def term_buckets(words: DataFrame, word_col: str = "word", num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``bucket``: the hashed bucket of each word (one word per row)."""
    tf = hashing_tf(words.withColumn("_arr", F.array(F.col(word_col))), "_arr", "_raw", num_features)
    return tf.withColumn("bucket", F.get(sparse_parts("_raw")["indices"], 0).cast("int")).drop("_arr", "_raw")


def document_frequencies(long_counts: DataFrame, n_docs: Column | int, index: str = "bucket",
                         id_col: str = "tweet_id") -> DataFrame:
    """``(index, df, idf)`` with ``idf = ln((N + 1) / (df + 1))``, for indexes that occur."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    dfs = long_counts.groupBy(index).agg(F.count(F.lit(1)).alias("df"))
    return dfs.withColumn("idf", F.log((n + 1) / (F.col("df") + 1)))


def fit_idf(df: DataFrame, raw_col: str = "rawfeatures", out: str = "features",
            min_doc_freq: int = 0) -> IDFModel:
    """MLlib IDF: ``ln((N + 1) / (df + 1))`` per feature, no normalisation."""
    return IDF(inputCol=raw_col, outputCol=out, minDocFreq=min_doc_freq).fit(df)


def ranked_vocabulary(tokens: DataFrame, tokens_col: str, id_col: str = "tweet_id",
                      vocab_size: int = 2 ** 18, min_df: int = 1) -> DataFrame:
    """``(term, term_index, tf, df)`` indexed by falling corpus frequency, then term.

    Counting is two map-side-combined aggregations; only the ``vocab_size`` most
    frequent terms are numbered, so the numbering step holds a bounded number of rows.
    """
    occ = tokens.select(id_col, F.explode(tokens_col).alias("term"))
    per_doc = occ.groupBy("term", id_col).agg(F.count(F.lit(1)).alias("n"))
    counts = per_doc.groupBy("term").agg(F.sum("n").alias("tf"), F.count(F.lit(1)).alias("df"))
    counts = counts.where(F.col("df") >= min_df)
    order = [F.col("tf").desc(), F.col("term")]
    top = counts.orderBy(*order).limit(vocab_size)
    w = Window.orderBy(*order)
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"), "tf", "df")


def bag_of_words(tokens: DataFrame, tokens_col: str, vocabulary: DataFrame,
                 id_col: str = "tweet_id") -> DataFrame:
    """``(id, term_index, n)``: per-document counts of vocabulary terms."""
    vocab = broadcast_if_small(vocabulary.select("term", "term_index"))
    occ = tokens.select(id_col, F.explode(tokens_col).alias("term")).join(vocab, "term")
    return occ.groupBy(id_col, "term_index").agg(F.count(F.lit(1)).alias("n"))


def count_arrays(tokens: DataFrame, tokens_col: str, vocabulary: DataFrame,
                 id_col: str = "tweet_id") -> DataFrame:
    """``(id, indices, counts)``: sparse counts per document, indices ascending."""
    bow = bag_of_words(tokens, tokens_col, vocabulary, id_col)
    per_doc = bow.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("term_index", "n"))).alias("_e"))
    joined = tokens.select(id_col).join(per_doc, id_col, "left")
    e = F.coalesce(F.col("_e"), F.array().cast("array<struct<term_index:int,n:bigint>>"))
    return joined.select(id_col, F.transform(e, lambda x: x["term_index"]).alias("indices"),
                         F.transform(e, lambda x: x["n"].cast("double")).alias("counts"))


def count_vectorizer(vocabulary: DataFrame, tokens_col: str, out: str = "features") -> CountVectorizerModel:
    """An MLlib count vectorizer over the ranked vocabulary (index order preserved).

    The vocabulary is model-sized (capped by its ``vocab_size``) and is held by the
    model on the driver, as MLlib's own vectorizer does.
    """
    terms = [r["term"] for r in vocabulary.orderBy("term_index").select("term").collect()]
    return CountVectorizerModel.from_vocabulary(terms, inputCol=tokens_col, outputCol=out)


def assemble(df: DataFrame, cols: list[str], out: str = "enhancedFeatures") -> DataFrame:
    """Concatenate vector or numeric columns (fails on null or NaN scalars)."""
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


def assemble_long(parts: list[tuple[DataFrame, int]], id_col: str = "tweet_id") -> DataFrame:
    """Long-form concatenation: each ``(id, position, value)`` table shifted by its offset;
    zero values are dropped."""
    out = None
    for df, offset in parts:
        shifted = df.select(id_col, (F.col("position") + offset).cast("int").alias("position"), "value")
        out = shifted if out is None else out.unionByName(shifted)
    return out.where(F.col("value") != 0)
