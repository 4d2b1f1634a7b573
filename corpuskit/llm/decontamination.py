"""Find benchmark texts inside training texts.

Every ``window`` consecutive words of a benchmark item are a test phrase; an item with fewer
words, but not none, is one phrase.  Each block of training texts gets an FM-index
(``passage_index``), in which all phrases are searched at once.  Before that, a block is
reduced to its runs of benchmark words that are long enough to hold the shortest phrase: no
other place can match.

Phrases travel to every task, at most ``item_bytes`` of item text at a time.  A larger
benchmark is searched in as many passes as it needs, one after the other in the same tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.passage_index import PassageIndex
from corpuskit.llm.text_blocks import NOT_ALPHANUMERIC, blocks, word_hashes

HITS = "n_words long, spans array<struct<first:long,end:long>>, items array<string>"


@dataclass
class Phrases:
    """Sorted hashes of all words, the items' texts as word numbers, and each phrase's place in these, length and items."""

    window: int
    words: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @cached_property
    def rows(self) -> np.ndarray:
        """Phrases as word numbers, 0 on the left.  Built in the tasks, as it takes many times the text's size."""
        out = np.zeros((len(self.starts), self.window), np.int64)
        for column in range(self.window):
            at = column - self.window + self.lengths
            own = at >= 0
            out[own, column] = self.text[self.starts[own] + at[own]]
        return out


def make_phrases(items: list[tuple[str, str]], window: int) -> Phrases:
    found: dict[tuple, set[str]] = {}
    starts, texts, end = [], [np.zeros(0, np.uint64)], 0
    for item, text in items:
        data = np.frombuffer(text.encode(), np.uint8)
        texts.append(word_hashes(data, np.array([0, len(data)]), NOT_ALPHANUMERIC)[0])
        words = texts[-1].tolist()
        for at in range(max(min(1, len(words)), len(words) - window + 1)):
            phrase = tuple(words[at: at + window])
            if phrase not in found:
                found[phrase] = set()
                starts.append(end + at)
            found[phrase].add(item)
        end += len(words)
    words, text = np.unique(np.concatenate(texts), return_inverse=True)
    return Phrases(window, words, (text + 1).astype(np.int32), np.array(starts, np.int32), np.array([len(p) for p in found], np.int32),
                   [sorted(x) for x in found.values()])


def _occurrences(words: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """``(phrase number, word number in the block)`` of every occurrence."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(words) or not len(phrases.words):
        return none
    number = np.minimum(np.searchsorted(phrases.words, words), len(phrases.words) - 1)
    number = np.where(phrases.words[number] == words, number + 1, 0)
    # Runs of known words inside one text.
    breaks = np.zeros(len(words) + 1, bool)
    breaks[first] = breaks[0] = breaks[-1] = True
    known = number > 0
    begins = np.flatnonzero(known & (breaks[:-1] | ~np.concatenate([[False], known[:-1]])))
    ends = np.flatnonzero(known & (breaks[1:] | ~np.concatenate([known[1:], [False]]))) + 1
    long = ends - begins >= phrases.lengths.min()
    begins, sizes = begins[long], (ends - begins)[long]
    if not len(begins):
        return none
    places = np.concatenate([[0], np.cumsum(sizes + 1)])
    source = np.repeat(begins - places[:-1], sizes + 1) + np.arange(places[-1])
    text = np.append(number, 0)[source]
    text[places[1:] - 1] = 0
    which, at = PassageIndex(text).find(phrases.rows)
    return which, source[at]


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, spans, items = [], [], []
        for _, _, data, offsets in blocks(batch.column("_text")):
            words, first = word_hashes(data, offsets, NOT_ALPHANUMERIC)
            which, at = _occurrences(words, first, phrases)
            # Overlapping occurrences make one span; a span never leaves its text.
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + phrases.lengths[which], -1)
            inside = np.concatenate([[False], np.cumsum(cover)[:-1] > 0, [False]])
            cut = np.zeros(len(words) + 1, bool)
            cut[first] = True
            begins = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
            ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
            own, own_spans = [set() for _ in offsets[1:]], [[] for _ in offsets[1:]]
            row = np.searchsorted(first, begins, "right") - 1
            for r, b, e in zip(row.tolist(), (begins - first[row]).tolist(), (ends - first[row]).tolist()):
                own_spans[r].append({"first": b, "end": e})
            row = np.searchsorted(first, at, "right") - 1
            for pair in np.unique(row * len(phrases.items) + which).tolist() if len(which) else ():
                own[pair // len(phrases.items)].update(phrases.items[pair % len(phrases.items)])
            counts += np.diff(first).tolist()
            spans += own_spans
            items += [sorted(x) for x in own]
        kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(counts, pa.int64()), pa.array(spans, kind), pa.array(items, pa.list_(pa.string()))],
            names=[*batch.schema.names, "n_words", "spans", "items"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: Column | str = "text",
                            keep: dict[str, Column] | None = None, item: str = "item_id", item_text: str = "text",
                            window: int = 13, item_bytes: int = 32 << 20) -> DataFrame:
    """Per row of ``docs``: the columns in ``keep``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    ``spans`` are the merged runs of word numbers (end exclusive) that lie inside an occurrence
    of a phrase, ``n_hit`` counts their words and ``items`` names the benchmark items that
    occur.  A null text has no words.  Items without id or words are ignored.
    """
    text = F.col(text) if isinstance(text, str) else text
    rows = docs.select(*[c.alias(n) for n, c in (keep or {}).items()], text.alias("_text"))
    names = rows.columns[:-1]
    given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    items = benchmark.where(F.col(item).isNotNull() & F.col(item_text).isNotNull()).select(
        F.col(item).cast("string").alias("i"), F.col(item_text).alias("t"))
    total = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    passes = -(-total // item_bytes) or 1
    found = None
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("i", "t"), F.lit(passes)) == k).collect()
        phrases = make_phrases(sorted((r.i, r.t) for r in part), window)
        rows = rows.mapInArrow(lambda batches, phrases=phrases: _search(batches, phrases), f"{given}, {HITS}")
        if found is not None:
            rows = rows.withColumns({"spans": F.concat("_spans", "spans"), "items": F.array_union("_items", "items")})
        found = passes > 1
        if k < passes - 1:
            rows = rows.select(*names, "_text", F.col("spans").alias("_spans"), F.col("items").alias("_items"))
            given = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    if passes > 1:
        rows = rows.withColumn("spans", _merged("spans"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["first"])
    return rows.select(*names, "n_words", hit.alias("n_hit"), "spans", F.array_sort("items").alias("items"))


def _merged(spans: str) -> Column:
    """Sorted spans without overlaps."""
    def add(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(s["first"] <= last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(s)))
    return F.aggregate(F.array_sort(spans), F.expr("cast(array() as array<struct<first:bigint,end:bigint>>)"), add)
