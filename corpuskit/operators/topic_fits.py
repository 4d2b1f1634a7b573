"""Topic models of several sizes, fitted together in shared passes over the documents.

The method is that of MLlib's LDA with its online optimizer on the whole corpus (Hoffman, Blei and Bach, 2010), with
the same random draws, so a model equals the one that MLlib fits alone, up to rounding.  Each pass is one job for
all models:

1. The documents of the pass are drawn with replacement.  One that is drawn several times is inferred once and counts
   as often.
2. Each task infers the topics of its documents, many at a time, and sums what they say about each term.
3. Spark adds up these sums per term, and the models take a step towards them.

A model has one number per topic and term.  As in MLlib, the caller's process holds the models and sends them to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LDAModel, LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Shape of the gamma distribution of all starting values.
GAMMA_SHAPE = 100.0
# A document's topics rest when its weights change less than this on average.
TOLERANCE = 1e-3
# Terms times documents that are inferred at once, so that they stay in the processor's cache.
CELLS = 32_768
# Documents whose slowest ones are inferred together.
TOGETHER = 65_536
# How far a pass moves the models: (OFFSET + pass) ** -DECAY.
OFFSET, DECAY = 1024.0, 0.51
# Rows beside those of the terms: mean logarithms of the topics' shares, and the number of documents.
SHARES, DOCUMENTS = -1, -2


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """The exponential of the digamma function, from its series at ``x + 6``."""
    z = x * (x + 5)
    below = (2 * x + 5) * ((3 * z + 20) * z + 24) / (z * ((z + 10) * z + 24))
    u = x + 5.5
    s = 1 / (u * u)
    return u * (1 + s * (1 / 24 - s * (37 / 5760 - s * (10313 / 2903040 - s * (5509121 / 1393459200))))) * np.exp(-below)


def _digamma(x: np.ndarray) -> np.ndarray:
    y = x + 10
    s = 1 / (y * y)
    tail = np.log(y) - 1 / (2 * y) - s * (1 / 12 - s * (1 / 120 - s * (1 / 252 - s / 240)))
    return tail - sum(1 / (x + i) for i in range(10))


def _trigamma(x: np.ndarray) -> np.ndarray:
    s = 1 / (x + 10) ** 2
    tail = 1 / (x + 10) + s / 2 + s / (x + 10) * (1 / 6 - s * (1 / 30 - s * (1 / 42 - s / 30)))
    return tail + sum(1 / (x + i) ** 2 for i in range(10))


def _log_shares(weights: np.ndarray, axis: int = 0) -> np.ndarray:
    """Expected logarithms of shares that have a Dirichlet distribution with ``weights`` along ``axis``."""
    return _digamma(weights) - _digamma(weights.sum(axis, keepdims=True))


@dataclass
class _Documents:
    """Distinct documents as runs of ``indices`` and ``values``, and how often each was drawn."""

    indices: np.ndarray
    values: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    drawn: np.ndarray

    @staticmethod
    def of(batch: pa.RecordBatch) -> _Documents:
        _, row, drawn = np.unique(batch.column("row").to_numpy(), return_index=True, return_counts=True)
        offsets = batch.column("indices").offsets.to_numpy()
        first, sizes = offsets[row], offsets[row + 1] - offsets[row]
        order = np.argsort(-sizes, kind="stable")
        order = order[sizes[order] > 0]
        return _Documents(batch.column("indices").values.to_numpy(), batch.column("values").values.to_numpy(), first[order], sizes[order], drawn[order])

    def blocks(self, some: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """``some`` documents, the longest first, in blocks of like length with their terms and counts (places x documents)."""
        while len(some):
            most = self.sizes[some[0]]
            now, some = np.split(some, [max(1, CELLS // most)])
            place = np.arange(most)[:, None]
            within = place < self.sizes[now]
            at = np.where(within, self.first[now] + place, self.first[now])
            yield now, self.indices[at], np.where(within, self.values[at], 0.0)


def _infer(docs: _Documents, table: np.ndarray, prior: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Each document's topic weights (topics x documents).

    A block is left when a third of its documents still move.  Those of all blocks then go on together.
    """
    found = np.repeat(start[:, None], len(docs.sizes), axis=1)
    moving = np.arange(len(docs.sizes))
    while len(moving):
        left = []
        for at, ids, counts in docs.blocks(moving):
            few = 0 if len(at) == len(moving) else len(at) // 3
            terms, weights = table.take(ids, 1), found.take(at, 1)
            resting = np.zeros(len(at), bool)
            while len(at) - np.count_nonzero(resting) > few:
                # The shares need no common scale: it cancels out.
                shares = _exp_digamma(weights)
                ratio = counts / (np.einsum("kpd,kd->pd", terms, shares) + 1e-100)
                before, weights = weights, shares * np.einsum("kpd,pd->kd", terms, ratio) + prior[:, None]
                now = np.abs(weights - before).sum(0) <= TOLERANCE * len(prior)
                now &= ~resting
                if now.any():
                    found[:, at[now]] = weights[:, now]
                    resting |= now
                    if 4 * np.count_nonzero(resting) > len(at):
                        go = ~resting
                        terms, counts, weights, at, resting = terms.compress(go, 2), counts.compress(go, 1), weights.compress(go, 1), at[go], resting[go]
            found[:, at[~resting]] = weights[:, ~resting]
            left.append(at[~resting])
        moving = np.concatenate(left)
    return found


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``TOGETHER``."""
    some: list[pa.RecordBatch] = []
    for batch in batches:
        some.append(batch)
        if sum(b.num_rows for b in some) >= TOGETHER:
            yield pa.concat_batches(some)
            some = []
    if some:
        yield pa.concat_batches(some)


def _term_sums(batches: Iterable[pa.RecordBatch], models: list[tuple[np.ndarray, np.ndarray]],
               start: np.ndarray) -> Iterator[pa.RecordBatch]:
    """What the documents say about each term they hold: a number for each topic of each model."""
    ends = np.cumsum([0] + [len(prior) for _, prior in models])
    sums = np.zeros((ends[-1], models[0][0].shape[1]))
    shares, documents = np.zeros(ends[-1]), 0
    for batch in _joined(batches):
        docs = _Documents.of(batch)
        documents += docs.drawn.sum()
        logs = [_log_shares(_infer(docs, table, prior, start[:len(prior)])) for table, prior in models]
        shares += np.concatenate(logs) @ docs.drawn
        for at, ids, counts in docs.blocks(np.arange(len(docs.sizes))):
            terms, place = np.unique(ids, return_inverse=True)
            for (table, _), log, first in zip(models, logs, ends):
                theta = np.exp(log.take(at, 1))
                ratio = counts / (np.einsum("kpd,kd->pd", table.take(ids, 1), theta) + 1e-100) * docs.drawn[at]
                for k in range(len(theta)):
                    sums[first + k, terms] += np.bincount(place.ravel(), (ratio * theta[k]).ravel(), len(terms))
    seen = np.flatnonzero(sums.any(0))
    rows = np.concatenate([[SHARES, DOCUMENTS], seen]).astype(np.int32)
    columns = [pa.array(np.concatenate([[shares[k], documents], sums[k, seen]])) for k in range(ends[-1])]
    yield pa.RecordBatch.from_arrays([pa.array(rows), *columns], names=["term", *[f"t{k}" for k in range(ends[-1])]])


def _next_prior(prior: np.ndarray, shares: np.ndarray, step: float) -> np.ndarray:
    """The topics' weights in all documents after a Newton step towards the mean logarithms of their ``shares``."""
    slope, curve = shares - _log_shares(prior), -_trigamma(prior)
    level = (slope / curve).sum() / (1 / _trigamma(prior.sum()) + (1 / curve).sum())
    moved = prior - step * (slope - level) / curve
    return moved if (moved > 0).all() else prior


def _starting_weights(spark: SparkSession, seed: int, partitions: int, topics: int) -> np.ndarray:
    """The weights from which MLlib infers the documents of each partition (partitions x topics) in a pass with this seed."""
    distributions, random = spark._jvm.breeze.stats.distributions, spark._jvm.org.apache.commons.math3.random

    def drawn(partition: int) -> list[float]:
        basis = distributions.RandBasis(random.MersenneTwister(seed + partition))
        return [float(x) for x in distributions.Gamma(GAMMA_SHAPE, 1 / GAMMA_SHAPE, basis).sample(topics).mkString(" ").split()]

    return np.array([drawn(i) for i in range(partitions)])


def _model(spark: SparkSession, lda: LDA, weights: np.ndarray, prior: np.ndarray) -> LDAModel:
    """An MLlib model with these topics."""
    jvm, sc = spark._jvm, spark.sparkContext
    topics, terms = weights.shape
    plain = jvm.org.apache.spark.mllib.clustering.LocalLDAModel(
        _py2java(sc, DenseMatrix(terms, topics, weights.ravel())), _py2java(sc, DenseVector(prior)), 1 / topics, GAMMA_SHAPE)
    return lda._copyValues(LocalLDAModel(jvm.org.apache.spark.ml.clustering.LocalLDAModel(lda.uid, terms, plain, spark._jsparkSession)))


def fit_topic_models(docs: DataFrame, ks: Iterable[int], features_col: str = "features", max_iter: int = 10, seed: int = 42) -> dict[int, LDAModel]:
    """A topic model for each number of topics in ``ks``, from sparse term counts such as a count vectorizer gives.

    ``docs`` is read once per pass, so it should be stored.
    """
    spark = docs.sparkSession
    ldas = {k: LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", subsamplingRate=1.0, featuresCol=features_col) for k in ks}
    one = spark.createDataFrame(docs.select(features_col).limit(1).collect(), docs.select(features_col).schema)
    # Without any pass a model holds its random start.
    weights = {k: lda.copy({lda.maxIter: 0}).fit(one).topicsMatrix().toArray().T for k, lda in ldas.items()}
    priors = {k: np.full(k, 1 / k) for k in ldas}
    parts = F.unwrap_udt(features_col)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), parts["indices"].alias("indices"), parts["values"].alias("values"))
    schema = "term int, " + ", ".join(f"t{i} double" for i in range(sum(ldas)))
    partitions = rows.rdd.getNumPartitions()
    random = spark._jvm.java.util.Random(seed)
    random.nextLong()  # This one gave the random start.
    for done in range(1, max_iter + 1):
        drawn = rows.sample(True, 1.0, random.nextLong())
        starts = _starting_weights(spark, random.nextLong(), partitions, max(ldas))
        models = spark.sparkContext.broadcast([(np.exp(_log_shares(weights[k], 1)), priors[k]) for k in ldas])

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _term_sums(batches, models.value, starts[TaskContext.get().partitionId()])

        sums = drawn.mapInArrow(summed, schema).groupBy("term").agg(
            *[F.sum(f"t{i}").alias(f"t{i}") for i in range(sum(ldas))]).toArrow()
        term = sums.column("term").to_numpy()
        known, step, first = term >= 0, (OFFSET + done) ** -DECAY, 0
        for k, (table, _) in zip(ldas, models.value):
            found = np.stack([sums.column(f"t{i}").to_numpy() for i in range(first, first + k)])
            first += k
            documents = found[0, term == DOCUMENTS].sum()
            if documents:
                said = np.zeros_like(table)
                said[:, term[known]] = found[:, known]
                weights[k] = (1 - step) * weights[k] + step * (said * table + 1 / k)
                priors[k] = _next_prior(priors[k], found[:, term == SHARES].sum(1) / documents, step)
        models.destroy()
    return {k: _model(spark, lda, weights[k], priors[k]) for k, lda in ldas.items()}
