"""Approximate nearest neighbours by an inverted multi-index (Babenko and Lempitsky, 2012).

Unit vectors are cut into halves, and each half is assigned to one of ``centroids`` points,
learned by k-means from at most ``sample`` vectors.  A pair of points names a cell of the
index.  A query visits cells by growing sum of the distances of its halves to the two points,
taken from a heap, until they hold the given ``share`` of all distinct vectors, and enough to fill
the result; these are ranked by exact cosine in double precision.  Vectors without structure need a large share: nothing but
their cosine tells which are near.  Well clustered ones do with a few hundredths.

Equal vectors are one entry of the index that keeps their smallest ids, as many as a result
can show.  So a vector that fills a third of the table costs no more than any other, and ties
still go to the smaller ids.  Cells that share their left point are searched together, in parts of
about ``part`` entries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.session import stored


@dataclass
class MultiIndex:
    """Points for both halves of a unit vector, and the number of entries in each cell."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray | None = None

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances to the points, less a part that is equal for all points."""
        half = self.left.shape[1]
        return [(c * c).sum(axis=1) - 2 * v @ c.T for c, v in ((self.left, vectors[:, :half]), (self.right, vectors[:, half:]))]

    def visit(self, left: np.ndarray, right: np.ndarray, wanted: float) -> dict[int, list[int]]:
        """Right points of filled cells by left point, nearest cells first until they hold enough entries."""
        a, b = left.argsort(kind="stable").tolist(), right.argsort(kind="stable").tolist()
        heap, out, held = [(left[a[0]] + right[b[0]], 0, 0)], {}, 0
        while heap and held < wanted:
            _, i, j = heapq.heappop(heap)
            size = self.sizes[a[i], b[j]]
            if size:
                out.setdefault(a[i], []).append(b[j])
                held += size
            if j + 1 < len(b):
                heapq.heappush(heap, (left[a[i]] + right[b[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (left[a[i + 1]] + right[b[0]], i + 1, 0))
        return out


def _unit(column) -> np.ndarray:
    vectors = np.stack([np.asarray(v, np.float64) for v in column]) if len(column) else np.zeros((0, 2))
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _k_means(points: np.ndarray, k: int, rounds: int, seed: int) -> np.ndarray:
    centres = points[np.random.default_rng(seed).permutation(len(points))[:k]].copy()
    for _ in range(rounds):
        near = ((centres * centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        for j in np.unique(near):
            centres[j] = points[near == j].mean(axis=0)
    return centres


def fit_multi_index(vectors: np.ndarray, centroids: int = 64, rounds: int = 12, seed: int = 1) -> MultiIndex:
    half = vectors.shape[1] // 2
    return MultiIndex(_k_means(vectors[:, :half], centroids, rounds, seed), _k_means(vectors[:, half:], centroids, rounds, seed + 1))


def _assign(batches: Iterator[pd.DataFrame], index: MultiIndex) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            left, right = index.distances(_unit(batch["vector"]))
            yield batch.assign(left=left.argmin(axis=1), right=right.argmin(axis=1))


def _plan(batches: Iterator[pd.DataFrame], index: MultiIndex, share: float, k: int) -> Iterator[pd.DataFrame]:
    # One entry may be the query's own.
    wanted = max(share * index.sizes.sum(), k + 1)
    for batch in batches:
        if len(batch):
            visits = [index.visit(a, b, wanted) for a, b in zip(*index.distances(_unit(batch["vector"])))]
            yield batch.assign(left=[list(v) for v in visits], right=[list(v.values()) for v in visits])


def _rank(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """The best ``k`` ids that each query finds in the cells it visits here."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and entries.num_rows:
        entries = entries.sort_by("right")
        vectors, ids, right = _unit(entries["vector"].to_pylist()), entries["ids"].to_pylist(), entries["right"].to_numpy()
        for batch in queries.to_batches(max_chunksize=512):
            asked = _unit(batch["vector"].to_pylist())
            for query, vector, visited in zip(batch["query_id"].to_pylist(), asked, batch["right"].to_pylist()):
                inside = np.flatnonzero(np.isin(right, visited))
                cosine = vectors[inside] @ vector
                # One entry may be the query's own; entries that tie with the last place stay.
                last = np.partition(cosine, -min(k + 1, len(cosine)))[-min(k + 1, len(cosine))] if len(cosine) else 0
                best = sorted((-cosine[i], v) for i in np.flatnonzero(cosine >= last - 1e-12) for v in ids[inside[i]] if v != query)[:k]
                found["query_id"] += [query] * len(best)
                found["vec_id"] += [v for _, v in best]
                found["score"] += [-s for s, _ in best]
    return pa.table(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding",
                       centroids: int = 64, sample: int = 20_000, share: float = 0.45, part: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found for rows where ``is_query`` holds.

    Every other row is a candidate.  Vectors that are null, all zero, of another length than most,
    or hold a null or non-finite component take no part, nor do rows without id.  Rows with equal
    id and vector count once; a query never finds its own id.
    """
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(
        finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None or common["n"] < 2:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == common["n"])
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = rows.select("id", "vector").distinct().withColumn("_n", first).where(F.col("_n") <= k + 1).groupBy(
        "vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    drawn = _unit([r[0] for r in entries.orderBy(F.xxhash64("vector")).limit(sample).select("vector").collect()])
    index = fit_multi_index(drawn, centroids)
    entries = stored(entries.mapInPandas(
        lambda b: _assign(b, index), "vector array<double>, ids array<long>, left long, right long"), "index")
    index.sizes = np.zeros((len(index.left), len(index.right)), np.int64)
    for cell in entries.groupBy("left", "right").count().collect():
        index.sizes[cell["left"], cell["right"]] = cell["count"]
    parts = F.lit(np.maximum(1, -(-index.sizes.sum(axis=1) // part)).tolist())
    deal = F.element_at(parts, (F.col("left") + 1).cast("int")).cast("long")
    entries = entries.withColumn("part", F.pmod(F.xxhash64("vector"), deal))
    queries = rows.where("asks").select(F.col("id").alias("query_id"), "vector").distinct().mapInPandas(
        lambda b: _plan(b, index, share, k), "query_id long, vector array<double>, left array<long>, right array<array<long>>")
    queries = queries.select("query_id", "vector", F.explode(F.arrays_zip("left", "right")).alias("visit")).select(
        "query_id", "vector", "visit.*").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), deal - 1)))
    found = queries.groupBy("left", "part").cogroup(entries.groupBy("left", "part")).applyInArrow(
        lambda q, e: _rank(q, e, k), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
