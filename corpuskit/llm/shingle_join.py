"""Group documents whose sets of word n-grams have a Jaccard similarity of at least ``PERCENT``.

Rows are joined on the n-grams they share, cut down by bounds that never lose a pair.  With similarity s, two sets of a and b n-grams
share at least s * max(a, b) of them, so:

1. Equal sets are one row.  Rows travel in blocks to the n-gram columns, which are dealt out by
   hash, and learn in how many different sets each of their n-grams occurs.  A row that shares
   fewer than s of its n-grams with any other row has no partner and leaves.
2. The rest is ordered by frequency, rarest first.  Partners must meet in the first
   a - ceil(s * a) + 1 columns of both rows, so only these are joined.
3. In each column all rows are first paired with the one row that is most like the others.
   Links found so already join most rows, such as thousands of variants of one text.  After
   that only rows in different components are paired, and pairs dropped whose sizes, or what
   follows the shared column, leave too little room.
4. What remains is compared in full, and links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.text_blocks import blocks, mix, packed, shingle_hashes, unpacked, word_hashes
from corpuskit.operators.components import component_stars
from corpuskit.operators.linking import compare_sets, links_within
from corpuskit.session import stored

PERCENT = 80
# N-grams that one task receives at once, on average.
PART = 2_000_000


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple]:
    """By block: first and end row, distinct n-gram hashes of each text, their bounds, two fingerprints per text."""
    for start, end, data, offsets in blocks(batch.column("_text")):
        hashes, bounds = shingle_hashes(*word_hashes(data, offsets), size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[a:b].sort()
        new = np.ones(len(hashes), bool)
        new[1:] = hashes[1:] != hashes[:-1]
        new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
        bounds = np.concatenate([[0], np.cumsum(new)])[bounds]
        hashes = hashes[new]
        prints = []
        for x in (hashes, mix(hashes + np.uint64(7))):
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])
            prints.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
        yield start, end, hashes, bounds, *prints


def _profile(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.zeros(batch.num_rows, np.int64) for _ in range(3)]
        for start, end, _, bounds, one, two in _sets(batch, size):
            for column, values in zip(found, (np.diff(bounds), one, two)):
                column[start:end] = values
        yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found)], names=["id", "n", "print", "print2"])


def _deal(batches: Iterator[pa.RecordBatch], size: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Each block's n-grams, by part: sorted hashes, and for each the number of its set in the block."""
    for batch in batches:
        for _, _, hashes, bounds, one, two in _sets(batch, size):
            # Equal sets of a block travel once.
            _, kept = np.unique(np.stack([one, two]), axis=1, return_index=True)
            kept = kept[np.diff(bounds)[kept] > 0]
            if not len(kept):
                continue
            sizes = np.diff(bounds)[kept]
            begin = np.concatenate([[0], np.cumsum(sizes)])
            flat = hashes[np.arange(begin[-1]) + np.repeat(bounds[kept] - begin[:-1], sizes)]
            order = np.argsort(flat, kind="stable")
            flat, row = flat[order], np.repeat(np.arange(len(kept), dtype=np.uint32), sizes)[order]
            edges = np.searchsorted(flat, np.array([(k << 64) // parts for k in range(parts)], np.uint64))
            edges = np.append(edges, len(flat))
            # Made from every set, so that only blocks of the same sets share a number.
            block = mix(one[kept].view(np.uint64) ^ mix(two[kept].view(np.uint64))).sum().view(np.int64)
            head = np.stack([one[kept], two[kept], sizes]).tobytes()
            filled = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [pa.array(filled), pa.array(np.full(len(filled), block)), pa.array([head if k == filled[0] else b"" for k in filled]),
                 pa.array([one[kept].tobytes()] * len(filled)),
                 pa.array([packed(flat[edges[k]: edges[k + 1]]) for k in filled]),
                 pa.array([packed(row[edges[k]: edges[k + 1]]) for k in filled])],
                names=["part", "block", "head", "prints", "hashes", "rows"])


def _shared(part: pa.Table) -> pa.Table:
    """The n-grams of a part that occur in several different sets, with the number of these sets; equal blocks are one."""
    part = part.take(np.unique(part["block"].to_numpy(), return_index=True)[1])
    hashes = [unpacked(x, np.uint64) for x in part["hashes"].to_pylist()]
    rows = [unpacked(x, np.uint32) for x in part["rows"].to_pylist()]
    prints = np.concatenate([np.frombuffer(p, np.int64)[r] for p, r in zip(part["prints"].to_pylist(), rows)])
    flat = np.concatenate(hashes)
    order = np.lexsort((prints, flat))
    key = np.concatenate([[True], flat[order][1:] != flat[order][:-1]])
    new = key | np.concatenate([[True], prints[order][1:] != prints[order][:-1]])
    group = np.cumsum(key) - 1
    sets = np.empty(len(flat), np.uint32)
    sets[order] = np.bincount(group, new)[group]
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    keep = [s > 1 for s in np.split(sets, cuts)]
    out = [[packed(x[k]) for x, k in zip(column, keep)] for column in (hashes, rows, np.split(sets, cuts))]
    return pa.table([part["block"], part["head"], *(pa.array(c, pa.binary()) for c in out)], names=["block", "head", "hashes", "rows", "sets"])


def _partnered(block: pa.Table) -> pa.Table:
    """Sets of a block that share enough n-grams with others: these n-grams, rarest first."""
    one, two, sizes = np.frombuffer(b"".join(block["head"].to_pylist()), np.int64).reshape(3, -1)
    hashes, rows, sets = (np.concatenate([unpacked(x, kind) for x in block[c].to_pylist()])
                          for c, kind in (("hashes", np.int64), ("rows", np.uint32), ("sets", np.uint32)))
    order = np.lexsort((hashes, sets, rows))
    counts = np.bincount(rows, minlength=len(sizes))
    ends = np.cumsum(counts)
    kept = np.flatnonzero(100 * counts >= PERCENT * sizes)
    common = np.bincount(rows, np.log(np.maximum(sets, 1)), minlength=len(sizes)) / sizes
    return pa.table([pa.array(one[kept]), pa.array(two[kept]), pa.array(sizes[kept]), pa.array(common[kept]),
                     pa.array([hashes[order[ends[i] - counts[i]: ends[i]]] for i in kept], pa.list_(pa.int64()))],
                    names=["print", "print2", "n", "common", "shared"])


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5) -> DataFrame:
    """``(id, n, component)`` per row of ``docs``: number of distinct word n-grams, and smallest linked id.

    Words are runs of other than white space, with A-Z read as a-z.  A text of fewer than
    ``size`` words is one n-gram; a text without words has none, links with nothing and is its
    own component, as is a row with a null key.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("_text"))
    profiles = stored(rows.mapInArrow(lambda b: _profile(b, size), "id long, n long, print long, print2 long"), "profiles")
    total = profiles.agg(F.sum("n")).first()[0] or 0
    parts = -(-total // PART) or 1
    prints = ["print", "print2", "n"]
    firsts = profiles.where("n > 0").groupBy(*prints).agg(F.min("id").alias("first"))
    dealt = rows.select("_text").mapInArrow(
        lambda b: _deal(b, size, parts), "part long, block long, head binary, prints binary, hashes binary, rows binary")
    shared = dealt.groupBy("part").applyInArrow(_shared, "block long, head binary, hashes binary, rows binary, sets binary")
    kept = shared.groupBy("block").applyInArrow(_partnered, "print long, print2 long, n long, common double, shared array<long>")
    kept = kept.groupBy(*prints).agg(F.first("common").alias("common"), F.first("shared").alias("grams"))
    sets = stored(kept.join(firsts, prints).where("first IS NOT NULL").select(F.col("first").alias("id"), "n", "common", "grams"), "sets")
    stars = component_stars(_links(sets))
    found = profiles.join(firsts, prints, "left").join(stars, F.col("first") == F.col("node"), "left")
    return found.select("id", "n", F.when(F.col("id").isNotNull(), F.coalesce("label", "first", "id")).alias("component"))


def _links(sets: DataFrame) -> DataFrame:
    """Enough links to join every component."""
    # Of the first n - ceil(s n) + 1 columns, those that no other set has are not stored.
    first = F.expr(f"cast(n - ceil({PERCENT} * n / 100) + 1 - (n - size(grams)) as int)")
    columns = sets.select("id", "n", F.col("common").alias("weight"), F.size("grams").alias("known"),
                          F.posexplode(F.slice("grams", 1, F.greatest(first, F.lit(0)))).alias("at", "group"))
    # What a row has left from a column on bounds the overlap of pairs that first meet there.
    columns = stored(columns.select("group", "id", "weight", "n", (F.col("known") - F.col("at")).alias("left")), "columns")
    possible = f"""100 * least(x.n, y.n) >= {PERCENT} * greatest(x.n, y.n)
        AND {100 + PERCENT} * least(x.left, y.left) >= {PERCENT} * (x.n + y.n)"""
    return links_within(columns, compare_sets(sets, PERCENT), possible)
