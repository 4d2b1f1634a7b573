"""Toxicity scores from a factorization machine over hashed terms.

A text's features are the hash buckets of the words it holds.  The score of a text is
sigmoid(b + sum of w_i + sum over pairs of v_i . v_j): the factors v learn that two terms
together, such as an insult and the mention of a group, mean more than each does alone,
which a linear model can't say (Rendle, "Factorization Machines", 2010).

The machine is fitted on a bounded sample of labelled texts (``texts``), over the ``terms``
buckets that tell the classes apart best by a chi-square test.  Scoring is one pass over
whole texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.text_blocks import NOT_ALPHANUMERIC, blocks, word_hashes


@dataclass
class FactorizationMachine:
    """``terms`` holds sorted bucket numbers; ``linear`` and ``factors`` a row for each of them."""

    bits: int
    terms: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, present: np.ndarray) -> np.ndarray:
        """Scores of rows of a 0/1 matrix, a column per term."""
        met = present @ self.factors
        pairs = 0.5 * ((met * met).sum(axis=1) - present @ (self.factors ** 2).sum(axis=1))
        return 1 / (1 + np.exp(-np.clip(self.bias + present @ self.linear + pairs, -30, 30)))


def _buckets(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs, by text."""
    words, first = word_hashes(data, offsets, NOT_ALPHANUMERIC)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    pairs = np.unique((row.astype(np.uint64) << np.uint64(bits)) | (words >> np.uint64(64 - bits)))
    return (pairs >> np.uint64(bits)).astype(np.int64), (pairs & np.uint64((1 << bits) - 1)).astype(np.int32)


def _term_lists(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = []
        for _, _, data, offsets in blocks(batch.column("_text")):
            row, bucket = _buckets(data, offsets, bits)
            lists += [x.tobytes() for x in np.split(bucket, np.searchsorted(row, np.arange(1, len(offsets) - 1)))]
        yield pa.RecordBatch.from_arrays([batch.column("_label"), pa.array(lists, pa.binary())], names=["label", "terms"])


def fit_machine(lists: list[np.ndarray], labels: np.ndarray, bits: int, terms: int = 512, factors: int = 8,
                steps: int = 200, rate: float = 0.05, decay: float = 1e-4, seed: int = 1) -> FactorizationMachine:
    """Fit by Adam on the log loss of all given texts; ``decay`` pulls weights and factors to 0."""
    labels = np.asarray(labels, np.float32)
    n, positive = len(labels), float(labels.sum())
    seen, bad = np.zeros(1 << bits), np.zeros(1 << bits)
    for own, label in zip(lists, labels):
        seen[own] += 1
        bad[own] += label
    share = positive / max(1, n)
    spread = seen * share * (1 - share) * (1 - seen / max(1, n))
    chi = np.where((seen >= 5) & (spread > 0), (bad - seen * share) ** 2 / np.maximum(spread, 1e-9), 0)
    chosen = np.sort(np.argsort(-chi, kind="stable")[:terms])
    chosen = chosen[chi[chosen] > 0]
    rng = np.random.default_rng(seed)
    x = np.zeros((n, len(chosen)), np.float32)
    for present, own in zip(x, lists):
        present[np.isin(chosen, own)] = 1
    prior = np.log((positive + 0.5) / (n - positive + 0.5))
    params = [np.array([prior], np.float32), np.zeros(len(chosen), np.float32),
              rng.normal(0, 0.01, (len(chosen), factors)).astype(np.float32)]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1 if len(chosen) else 1):
        machine = FactorizationMachine(bits, chosen, float(params[0][0]), params[1], params[2])
        g = (machine.score(x) - labels).astype(np.float32) / n
        back, met = x.T @ g, x @ params[2]
        gradients = [g.sum(keepdims=True), back + decay * params[1],
                     x.T @ (g[:, None] * met) - back[:, None] * params[2] + decay * params[2]]
        for p, d, m, s in zip(params, gradients, mean, square):
            m += 0.1 * (d - m)
            s += 0.01 * (d * d - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine(bits, chosen, float(params[0][0]), params[1], params[2])


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
                 texts: int = 12_000, bits: int = 20, **options) -> FactorizationMachine:
    """Learn from the texts of at most ``texts`` rows of ``labels``, drawn by the hash of ``key``.

    Rows without key or label are left out, as are null texts.  The drawn rows are few enough to
    be sent to every task, so no text is shuffled.
    """
    drawn = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("_label")).orderBy(F.xxhash64("_key"), "_label").limit(texts)
    rows = docs.where(F.col(text).isNotNull()).join(F.broadcast(drawn), F.col(key) == F.col("_key"))
    found = rows.select("_label", F.col(text).alias("_text")).mapInArrow(
        lambda batches: _term_lists(batches, bits), "label int, terms binary").collect()
    found.sort()
    return fit_machine([np.frombuffer(r.terms, np.int32) for r in found], np.array([r.label for r in found]), bits, **options)


def _score(batches: Iterator[pa.RecordBatch], machine: FactorizationMachine, name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = np.zeros(batch.num_rows)
        for start, end, data, offsets in blocks(batch.column("_text")):
            row, bucket = _buckets(data, offsets, machine.bits)
            if len(machine.terms):
                column = np.minimum(np.searchsorted(machine.terms, bucket), len(machine.terms) - 1)
                hit = machine.terms[column] == bucket
                row, column = row[hit], column[hit]
            else:
                row = column = np.zeros(0, np.int64)
            for at in range(start, end, 4096):
                some = (row >= at - start) & (row < at - start + 4096)
                present = np.zeros((min(4096, end - at), len(machine.terms)), np.float32)
                present[row[some] - (at - start), column[some]] = 1
                scores[at: at + len(present)] = machine.score(present)
        kept = [n for n in batch.schema.names if n != "_text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(scores)], names=[*kept, name])


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, text: Column | str = "text",
                   keep: dict[str, Column] | None = None, score: str = "score") -> DataFrame:
    """The columns in ``keep``, then the score from 0 to 1, for every row of ``docs``.

    An empty or null text gets the score of a text without known terms.
    """
    text = F.col(text) if isinstance(text, str) else text
    rows = docs.select(*[c.alias(n) for n, c in (keep or {}).items()], text.alias("_text"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), f"`{score}` double"])
    return rows.mapInArrow(lambda batches: _score(batches, machine, score), schema)
