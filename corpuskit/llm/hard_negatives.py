"""Mine hard negatives for training embeddings, by angular triangle filtering.

A hard negative of an anchor and a positive (a near row of the anchor's label) has another
label and scores almost as high as the positive: between ``low`` and ``high`` percent of its
score.  Scores are inner products of whole numbers, so equal scores are equal on any machine.

1. Components are multiplied by ``scale`` and rounded down.  Each row keeps its norm, the
   nearest of ``directions`` reference directions and its angle to it.  The directions are
   learned from at most ``sample`` rows; they change how much is passed over, never the result.
2. By the triangle inequality, the angle between an anchor and a row lies between the
   difference and the sum of their angles to one direction.  Its cosine times both norms
   bounds the score.  Rows are sorted by angle, so the rows whose bounds overlap the wanted
   scores stand together; only these are scored.  Angles get a margin for rounding.
3. The wanted scores narrow as better rows turn up, beginning with the anchor's own direction.

Anchors and rows meet in tiles of ``block`` anchors and ``part`` rows at most, on average.  A label
or direction that holds a third of all rows is spread over more tiles.  Rows without structure have
nearly equal angles to all directions; then all rows are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.session import stored

#: Below any score, and safe to negate.
NONE = -(2**63 - 1)
MARGIN = 1e-6
#: Scores that are held at once.
TILE = 1 << 20


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones end in zeros."""
    vectors = column.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def _angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angles to all directions; a zero vector gets right angles."""
    cosine = vectors.astype(np.float64) @ directions.T / np.maximum(_norms(vectors), 1)[:, None]
    return np.arccos(np.clip(cosine, -1, 1))


def learn_directions(vectors: np.ndarray, n: int, rounds: int = 8, seed: int = 1) -> np.ndarray:
    """Unit vectors in the middle of groups of like-directed vectors (spherical k-means)."""
    unit = vectors / np.maximum(_norms(vectors), 1)[:, None]
    out = unit[np.random.default_rng(seed).permutation(len(unit))[:n]]
    for _ in range(rounds):
        near = (unit @ out.T).argmax(axis=1)
        sums = np.stack([unit[near == j].sum(axis=0) for j in range(len(out))])
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        out = np.where(size > 0, sums / np.maximum(size, 1e-12), out)
    return out


@dataclass
class Best:
    """The ``k`` highest scores found for each request, ties to the smaller id."""

    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, requests: int, k: int) -> Best:
        return cls(np.full((requests, k), NONE), np.full((requests, k), 2**63 - 1))

    def add(self, requests: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each request and a column for each id; ``NONE`` is no score."""
        k = self.scores.shape[1]
        if scores.shape[1] > k:
            least = np.partition(scores, -k, axis=1)[:, -k]
        else:
            least = np.full(len(scores), NONE)
        row, column = np.nonzero(scores >= np.maximum(least, NONE + 1)[:, None])
        owner = np.concatenate([np.repeat(np.arange(len(requests)), k), row])
        score = np.concatenate([self.scores[requests].ravel(), scores[row, column]])
        name = np.concatenate([self.ids[requests].ravel(), ids[column]])
        order = np.lexsort((name, -score, owner))
        first = np.searchsorted(owner[order], np.arange(len(requests)))
        keep = order[first[:, None] + np.arange(k)]
        self.scores[requests], self.ids[requests] = score[keep], name[keep]


@dataclass
class Rows:
    """Rows of one tile in the order of their nearest direction and their angle to it."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    near: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Rows:
        table = table.sort_by([("near", "ascending"), ("angle", "ascending")])
        ids, labels, near, angles = (table[c].to_numpy() for c in ("id", "label", "near", "angle"))
        vectors = _matrix(table["vector"], width)
        if len(np.unique(ids)) < len(ids):
            _, once = np.unique(np.column_stack([ids, labels, vectors]), axis=0, return_index=True)
            once.sort()
            ids, labels, vectors, near, angles = (x[once] for x in (ids, labels, vectors, near, angles))
        return cls(ids, labels, vectors, near, angles)


def search(anchors: Rows, rows: Rows, directions: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool) -> Best:
    """For each anchor and each of its ranges of scores, the ``k`` best rows of its own or another label.

    ``low`` and ``high`` have a row for each anchor and a column for each range.  Requests are
    numbered anchor by anchor.
    """
    ranges = low.shape[1]
    best, least = Best.of(low.size, k), low.copy()
    size, angles = _norms(anchors.vectors), _angles(anchors.vectors, directions)
    norms = _norms(rows.vectors)
    # Doubles are exact, and fast to multiply, while no sum can reach 2**53.
    exact = np.float64 if size.max(initial=0) * norms.max(initial=0) < 2**53 else np.int64
    left, right = anchors.vectors.astype(exact), rows.vectors.astype(exact)
    cells = [(int(c), *np.searchsorted(rows.near, [c, c + 1])) for c in np.unique(rows.near)]
    for own in (True, False):
        for cell, begin, end in cells:
            asked = np.flatnonzero((anchors.near == cell) == own)
            asked = asked[angles[asked, cell].argsort(kind="stable")]
            step = max(1, TILE // (end - begin))
            for some in (asked[i: i + step] for i in range(0, len(asked), step)):
                start, stop = _window(rows.angles[begin:end], norms[begin:end], angles[some, cell], size[some],
                                      least[some].min(axis=1), high[some].max(axis=1))
                some = some[start < stop]
                if not len(some):
                    continue
                at = slice(begin + start[start < stop].min(), begin + stop[start < stop].max())
                scores = (left[some] @ right[at].T).astype(np.int64)
                fits = ((anchors.labels[some, None] == rows.labels[at]) == same) & (anchors.ids[some, None] != rows.ids[at])
                for j in range(ranges):
                    inside = fits & (scores >= least[some, j, None]) & (scores <= high[some, j, None])
                    best.add(some * ranges + j, np.where(inside, scores, NONE), rows.ids[at])
                    least[some, j] = np.maximum(least[some, j], best.scores[some * ranges + j, -1])
    return best


def _window(angles: np.ndarray, norms: np.ndarray, own: np.ndarray, size: np.ndarray, low: np.ndarray,
            high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows begin and end whose bounds overlap the scores from ``low`` to ``high``.

    ``angles`` are sorted; ``own`` and ``size`` are the anchors' angles and norms.
    """
    with np.errstate(divide="ignore", invalid="ignore"):
        widest = np.where(low > 0, np.arccos(np.minimum(low / (size * norms.max()), 1)), np.pi) + MARGIN
        tightest = np.where(high >= 0, np.arccos(np.minimum(np.nan_to_num(high / (size * norms.min()), nan=1.0), 1)), 0) - MARGIN
    start = np.searchsorted(angles, np.maximum(own - widest, tightest - own))
    return start, np.where(low <= high, np.searchsorted(angles, own + widest, "right"), 0)


def _found(best: Best, anchors: np.ndarray, ranges: int) -> dict[str, np.ndarray]:
    request, place = np.nonzero(best.scores > NONE)
    return {"anchor_id": anchors[request // ranges], "range": (request % ranges).astype(np.int32),
            "id": best.ids[request, place], "score": best.scores[request, place]}


def _describe(batches, directions: np.ndarray):
    for batch in batches:
        table = pa.Table.from_batches([batch])
        angles = _angles(_matrix(table["vector"], directions.shape[1]), directions)
        near = angles.argmin(axis=1)
        for name, values in (("near", near.astype(np.int32)), ("angle", angles[np.arange(len(near)), near])):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches()


def _tiles(anchors: DataFrame, rows: DataFrame, keys: list[str], part: int, block: int, task, schema: str) -> DataFrame:
    """Apply ``task`` to each pair of a block of anchors and a part of the rows that share ``keys``."""
    def counts(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / size).alias(name))

    grid = counts(rows, part, "_parts").join(counts(anchors, block, "_blocks"), keys)
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = anchors.join(grid, keys).withColumn("_block", deal("_blocks")).withColumn("_part", every("_parts"))
    right = rows.join(grid, keys).withColumn("_part", deal("_parts")).withColumn("_block", every("_blocks"))
    tile = [*keys, "_part", "_block"]
    return left.drop("_parts", "_blocks").groupBy(*tile).cogroup(right.drop("_parts", "_blocks").groupBy(*tile)).applyInArrow(task, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
                   directions: int = 16, sample: int = 20_000, part: int = 32_768, block: int = 8192) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Each row where ``is_anchor`` holds is compared with all others.  Its positives are the
    ``positives`` best other rows of its label; each has up to ``negatives`` negatives, the best rows
    of other labels between ``low`` and ``high`` percent of the positive's score.  Higher scores come
    first, ties go to the smaller id.  An anchor without positives, and a positive without such
    rows, has no line; so does a positive whose score is below 0.

    Rows without id, label or vector, and those with a null or non-finite component, take no part,
    nor do vectors so long that a score fits no 64-bit integer.  A shorter vector is compared as if it
    ended in zeros.  Repeated rows count once; rows that share nothing but their id share their lines.
    """
    spark = vectors.sparkSession
    schema = "anchor_id long, range int, id long, score long"
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")) < 2.0**62
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(finite).select(
        F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label"), whole.alias("vector"), is_anchor.alias("asks")).where(fits)
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not n:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(n)) < sample).limit(sample).select("vector").toArrow()
    reference = learn_directions(_matrix(drawn["vector"], width), directions)
    rows = stored(rows.mapInArrow(lambda b: _describe(b, reference), "id long, label long, vector array<long>, asks boolean, near int, angle double"), "angles")
    anchors = rows.where("asks").toDF(*rows.columns)

    def near_rows(left: pa.Table, right: pa.Table) -> pa.Table:
        asked = Rows.of(left, width)
        every = np.full((len(asked.ids), 1), NONE + 1)
        return pa.table(_found(search(asked, Rows.of(right, width), reference, every, -every, positives, same=True), asked.ids, 1))

    by_score = [F.desc("score"), F.col("id")]
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score))
    near = _tiles(anchors, rows, ["label"], part, block, near_rows, schema).distinct().withColumn("place", place)
    near = stored(near.where(F.col("place") <= positives).select("anchor_id", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def far_rows(left: pa.Table, right: pa.Table) -> pa.Table:
        asked = Rows.of(left, width)
        wanted = dict(zip(left["id"].to_pylist(), left["scores"].to_pylist()))
        lows, highs = np.full((len(asked.ids), positives), -NONE), np.full((len(asked.ids), positives), NONE)
        for i, name in enumerate(asked.ids.tolist()):
            for j, score in enumerate(wanted[name]):
                if low * score <= high * score:
                    lows[i, j], highs[i, j] = -(-low * score // 100), high * score // 100
        return pa.table(_found(search(asked, Rows.of(right, width), reference, lows, highs, negatives, same=False), asked.ids, positives))

    wanted = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("_near"))
    asked = anchors.join(wanted, F.col("id") == F.col("anchor_id")).select(*anchors.columns, F.col("_near.positive_score").alias("scores"))
    one = F.lit(0).alias("all")
    found = _tiles(asked.select("*", one), rows.select("*", one), ["all"], part, block, far_rows, schema).distinct()
    order = Window.partitionBy("anchor_id", "range").orderBy(*by_score)
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).withColumn("place", F.col("range") + 1)
    return found.join(near, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
