"""Token counts against the tokenizer itself, on made-up texts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from corpuskit.llm import token_counts

ODD = ["", " ", "  ", "\n\n a", "a  b   c \n", "'s 't're've'm'll'd 'store don't 'S ''s x''s 'l 'r", " 's  's\t's 'll'", "a'", "'", "'re",
       "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endof", "text|> 's<|endoftext|>'s", "é ü x　　y", "日本語 123４５ ²½ x²",
       "\U0001f600\U0001f600 \U0001f600!", "áé ͸ new \U000105c0", "\r\n\r\n\tcode(1);  // x", "\x00\x1c\x1d x", "x" * 70_000, "ab " * 20_000, "a_b __ -- 1a2b"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizers(spark, path):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(" \n'strevmld1.é²\t　A") for _ in range(rng.randrange(60))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate([*texts, None])], "doc_id long, text string, n_tokens int").repartition(3)
    counter = token_counts.fit_counter(docs, path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, counter, {"doc_id": F.col("doc_id")}).collect()}
    plain = Tokenizer.from_file(path)
    want = [len(plain.encode(t, add_special_tokens=False).ids) for t in [*texts, ""]]
    assert [(texts[i], n) for i, n in enumerate(want[:-1]) if got[i] != n] == [] and got[len(texts)] == 0
    empty = token_counts.fit_counter(docs.limit(0), path)
    assert token_counts.count_tokens(docs.limit(0), empty, {"doc_id": F.col("doc_id")}).count() == 0


def test_very_long_texts_are_cut_between_words(path, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 64)
    text = "it's  a test\n of 'll words " * 30 + "y" * 100 + " end  "
    cut = list(token_counts.portions(text, 20))
    assert "".join(cut) == text and len(cut) > 20
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    got = counter.counts([text, "a b"])
    assert got.tolist() == [len(counter.tokenizer.encode(t).ids) for t in (text, "a b")]


def test_tables_keep_hash_and_length_together():
    import numpy as np

    table = token_counts.LengthTable(1)
    table.put(np.array([5, 7, 9], np.uint64), np.array([1, 2, 3], np.int32))
    assert table.get(np.array([5, 7, 9], np.uint64)).tolist() == [0, 0, 3]
