"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

1. Equal lines are one node, with the first place where the line stands.
2. A line's set is its character shingles (runs of ``SHINGLE`` bytes, A-Z read as a-z).  One hash per shingle
   fills ``BANDS * ROWS`` bins with their minima; empty bins borrow from the next filled one.
   Lines that agree on all rows of a band are candidates: at a similarity of 0.8 that happens
   with a chance of 0.997, at 0.9 of 0.99998.
3. In every band bucket each line is compared with the bucket's most frequent line, then the
   lines that are still in different components with each other (``linking``).  A line's sketch
   holds the parities of ``SKETCH`` counts of its shingles.  Each shingle that only one of two lines
   has changes one bit at most, so pairs whose sketches differ in too many bits are passed over
   without losing a link.  A link needs an exact Jaccard similarity of ``PERCENT``.
4. Links are joined by distributed union-find.  The first line of a component stays; all
   others are removed from their texts.  Lines of white space alone always stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuskit.llm.text_blocks import WHITE_SPACE, blocks, mix
from corpuskit.operators.components import component_stars
from corpuskit.operators.linking import compare_sets, links_within
from corpuskit.session import stored

SHINGLE = 12
BANDS, ROWS = 8, 3
PERCENT = 80
SKETCH = 1024
LINE_FEED = 10
# Size of the filter that picks the lines whose shingles are compared.
FILTER_BITS = 26

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[0x41:0x5B] += np.uint64(32)
_STEP = np.uint64(0x100000001B3)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every line, and the first line of each text; an empty text has one line."""
    feeds = np.flatnonzero(data == LINE_FEED)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], feeds]), kind="stable")
    return starts, ends, np.concatenate([[0], np.cumsum(np.diff(np.searchsorted(feeds, offsets)) + 1)])


def _shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's shingles and where each line's begin; a shorter line is one shingle."""
    sizes = ends - starts
    counts = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
    begin = np.concatenate([[0], np.cumsum(counts)])
    codes = np.concatenate([_LOWER[data] + np.uint64(1), np.zeros(SHINGLE, np.uint64)])
    # Hashes of 2, 4 and 8 bytes are joined from two of half the size, and those of 12 from 8 and 4.
    joined = lambda left, right, size: left[:len(right)] * np.uint64(pow(int(_STEP), size, 1 << 64)) + right
    pairs = joined(codes, codes[1:], 1)
    fours = joined(pairs, pairs[2:], 2)
    rolled = joined(joined(fours, fours[4:], 4), fours[8:], 4)
    at = np.arange(begin[-1]) + np.repeat(starts - begin[:-1], counts)
    out = rolled[at]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE))
    value = sizes[short].astype(np.uint64)
    for k in range(SHINGLE - 1):
        value = np.where(k < sizes[short], value * _STEP + codes[starts[short] + k], value)
    out[begin[short]] = value
    return mix(out), begin


def _signatures(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Band hashes of each line."""
    bins, lines = BANDS * ROWS, len(begin) - 1
    slot = np.repeat(np.arange(lines) * bins, np.diff(begin)) + (hashes >> np.uint64(32)).astype(np.int64) % bins
    empty = np.uint64(1 << 32)
    least = np.full(lines * bins, empty)
    np.minimum.at(least, slot, hashes & np.uint64(0xFFFFFFFF))
    least = least.reshape(lines, bins)
    while (gap := least == empty).any():
        least = np.where(gap, np.roll(least, -1, axis=1), least)
    out = np.zeros((lines, BANDS), np.uint64)
    for row in range(ROWS):
        out = mix(out + least[:, row::ROWS] + np.uint64(row))
    return mix(out + np.arange(BANDS, dtype=np.uint64))


def _distinct(hashes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 32-bit hashes of each line, and where each line's begin."""
    line = np.repeat(np.arange(len(begin) - 1, dtype=np.uint64), np.diff(begin)) << np.uint64(32)
    # On millions of numbers sorting is many times faster than np.unique, which hashes them first.
    found = np.sort(line | (hashes & np.uint64(0xFFFFFFFF)))
    first = np.ones(len(found), bool)
    first[1:] = found[1:] != found[:-1]
    found = found[first]
    return found.astype(np.uint32).view(np.int32), np.searchsorted(found, np.arange(len(begin), dtype=np.uint64) << np.uint64(32))


def _sketches(grams: np.ndarray, begin: np.ndarray, step: int = 256) -> np.ndarray:
    """For the set of each line, whether each of ``SKETCH`` classes of shingles holds an odd number, as 64-bit numbers."""
    out = [np.zeros((0, SKETCH // 64), np.int64)]
    for first in range(0, len(begin) - 1, step):
        some = begin[first: first + step + 1]
        line = np.repeat(np.arange(len(some) - 1), np.diff(some))
        odd = np.bincount(line * SKETCH + (grams[some[0]: some[-1]] & (SKETCH - 1)), minlength=(len(some) - 1) * SKETCH) & 1
        out.append(np.packbits(odd.astype(np.uint8).reshape(-1, SKETCH), axis=1).view(np.int64))
    return np.concatenate(out)


def _digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each line as it stands."""
    from xxhash import xxh3_64_intdigest

    whole = data.tobytes()
    return np.array([xxh3_64_intdigest(whole[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64).view(np.int64)


def _filled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether a line holds more than white space."""
    ink = np.concatenate([[0], np.cumsum(~WHITE_SPACE[data])])
    return ink[ends] > ink[starts]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id")
        for start, end, data, offsets in blocks(batch.column("_text")):
            starts, ends, first = _lines(data, offsets)
            keep = np.flatnonzero(_filled(data, starts, ends))
            row = np.searchsorted(first, keep, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(_digests(data, starts[keep], ends[keep])), ids.take(pa.array(row + start)), pa.array((keep - first[row]).astype(np.int32))],
                names=["line", "id", "number"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Band hashes of each distinct line of a block."""
    for batch in batches:
        for _, _, data, offsets in blocks(batch.column("_text")):
            starts, ends, _ = _lines(data, offsets)
            keep = np.flatnonzero(_filled(data, starts, ends))
            line, once = np.unique(_digests(data, starts[keep], ends[keep]), return_index=True)
            keep = keep[once]
            keys = _signatures(*_shingles(data, starts[keep], ends[keep])).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(line, BANDS)), pa.array(keys.ravel())], names=["line", "bucket"])


def _sets(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the lines whose bit is set in ``wanted``."""
    for batch in batches:
        for _, _, data, offsets in blocks(batch.column("_text")):
            starts, ends, _ = _lines(data, offsets)
            line, once = np.unique(_digests(data, starts, ends), return_index=True)
            bit = line & ((1 << FILTER_BITS) - 1)
            keep = np.flatnonzero((wanted[bit >> 3] >> (bit & 7)) & 1 & _filled(data, starts[once], ends[once]))
            grams, begin = _distinct(*_shingles(data, starts[once[keep]], ends[once[keep]]))
            sketches = _sketches(grams, begin)
            each = np.arange(len(sketches) + 1, dtype=np.int32) * (SKETCH // 64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(line[keep]), pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(grams)),
                 pa.ListArray.from_arrays(pa.array(each), pa.array(sketches.ravel()))], names=["line", "grams", "sketch"])


def _filter_of(lines: DataFrame) -> np.ndarray:
    """A bit array of fixed size in which the low bits of every line's hash are set."""
    bit = F.col("line").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    out = np.zeros((1 << FILTER_BITS) >> 15, "V4096")
    for r in lines.groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect():
        out[r["at"] - 1] = bytes(r["bits"])
    return out.view(np.uint8)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, number)`` of every line to remove: all but the first of each group of like lines.

    Lines are numbered from 0 in each text; the first line is that of the smallest id, then
    number.  Rows with a null key are left alone.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("_text"))
    places = stored(rows.mapInArrow(_places, f"line long, id {kind}, number int"), "places")
    firsts = places.groupBy("line").agg(F.min(F.struct("id", "number")).alias("first"), F.count(F.lit(1)).alias("weight"))
    bucket = Window.partitionBy("bucket")
    members = rows.select("_text").mapInArrow(_bands, "line long, bucket long").select(
        "line", "bucket", F.min("line").over(bucket).alias("_a"), F.max("line").over(bucket).alias("_b"))
    members = stored(members.where("_a < _b").select("line", "bucket").distinct(), "members")
    wanted = _filter_of(members)
    sets = rows.select("_text").mapInArrow(lambda b: _sets(b, wanted), "line long, grams array<int>, sketch array<long>")
    sets = stored(sets.groupBy("line").agg(F.first("grams").alias("grams"), F.first("sketch").alias("sketch")).select(
        F.col("line").alias("id"), F.size("grams").cast("long").alias("n"), "grams", "sketch"), "line-sets")
    members = stored(members.join(firsts, "line").select(F.col("bucket").alias("group"), F.col("line").alias("id"), "weight").join(
        sets.select("id", "n", *[F.get("sketch", F.lit(i)).alias(f"b{i}") for i in range(SKETCH // 64)]), "id").select(
        "group", "id", "weight", "n", *[f"b{i}" for i in range(SKETCH // 64)]), "candidates")
    changed = " + ".join(f"bit_count(x.b{i} ^ y.b{i})" for i in range(SKETCH // 64))
    possible = f"""100 * least(x.n, y.n) >= {PERCENT} * greatest(x.n, y.n)
        AND {100 + PERCENT} * ({changed}) <= {100 - PERCENT} * (x.n + y.n)"""
    stars = component_stars(links_within(members, compare_sets(sets, PERCENT), possible))
    groups = firsts.join(stars, F.col("line") == F.col("node"), "left").select("line", F.coalesce("label", "line").alias("label"), "first", "weight")
    kept = groups.groupBy("label").agg(F.min("first").alias("kept"), F.sum("weight").alias("_n")).where("_n > 1")
    doomed = groups.join(kept, "label").select("line", "kept")
    return places.join(doomed, "line").where(F.struct("id", "number") != F.col("kept")).select("id", "number").distinct()


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without repeated lines.  A text that had other lines only keeps none and is empty; nulls stay null."""
    gone = repeated_lines(docs, key, text).groupBy("id").agg(F.collect_list("number").alias("_gone")).select(
        F.col("id").alias("_id"), "_gone")
    lines = F.filter(F.split(F.col(text), "\n", -1), lambda line, i: ~F.array_contains("_gone", i))
    left = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(lines, "\n"))
    return docs.join(gone, F.col(key) == F.col("_id"), "left").withColumn(text, left).select(*docs.columns)
