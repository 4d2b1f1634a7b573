"""SentencePiece encoding and decoding with a byte-pair vocabulary, by suffix-array matching.

A block's distinct words are joined to one text.  Its suffix array, sorted by as many characters
as the longest piece has, gives the occurrences of every piece as one range, found by binary
search.  These are the edges (place, length, piece).  Put in order of place, they are
relaxed: in every word the best-scored edge that joins two neighbouring pieces, the leftmost of equals,
replaces them, until no edge does.  That is the tokenizer's own rule, so the ids are its ids.

Characters without a piece become the pieces of their UTF-8 bytes.  The sign U+2581, by which
vocabularies write a space, is spelled in bytes as well, so decoding gives back every text.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# No piece holds a line feed, or a space after another character.
WORD = re.compile(r" *[^ \n]+| +|\n")
# Longer words, such as text without spaces, are relaxed on their own with a heap.
LONG = 64
BLOCK_CHARS = 1 << 20
# Characters of distinct words that are matched at once; each takes some 200 bytes of memory meanwhile.
PART_CHARS = 1 << 18
# Words whose ids a task keeps from block to block.
KEPT_WORDS = 500_000


@dataclass
class Vocabulary:
    """``spelling`` has the bytes of every id; ``pieces`` those ids that can match text, by string."""

    spelling: list[bytes]
    scores: np.ndarray
    pieces: dict[str, int]
    bytes: list[int]

    def __post_init__(self):
        self.codes = np.array(sorted({ord(c) for p in self.pieces for c in p}))
        self.width = max(map(len, self.pieces))
        self.lengths = np.array([len(p) for p in self.pieces])
        self.ids = np.array(list(self.pieces.values()))
        self.rows = np.zeros((len(self.ids), self.width), np.int64)
        for row, piece in zip(self.rows, self.pieces):
            row[:len(piece)] = self.numbers(piece)

    def numbers(self, text: str) -> np.ndarray:
        """Characters as numbers from 1 in code order; those in no piece are 0."""
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        at = np.minimum(np.searchsorted(self.codes, points), len(self.codes) - 1)
        return np.where(self.codes[at] == points, at + 1, 0)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece byte-pair model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(size)]
    spelling = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
    plain = {n.replace(SPACE, " "): i for i, n in enumerate(names)
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
    return Vocabulary(spelling, np.array([model.get_score(i) for i in range(size)]), plain,
                      [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def _edges(text: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Piece ids by place and length less 1, or -1."""
    n, width = len(text), vocabulary.width
    rank, order, step = text, np.argsort(text, kind="stable"), 1
    while step < width:
        key = rank * (int(rank.max()) + 2)
        key[:max(0, n - step)] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) > 0]))
        step *= 2
    padded = np.concatenate([text, np.zeros(width, text.dtype)])
    low, high = np.zeros(len(vocabulary.ids), np.int64), np.full(len(vocabulary.ids), n)
    for k in range(width):
        going = np.flatnonzero((vocabulary.lengths > k) & (low < high))
        column, wanted = padded[order + k], vocabulary.rows[going, k]
        for more in (0, 1):
            a, b = low[going], high[going]
            while (a < b).any():
                middle = (a + b) // 2
                less = (a < b) & (column[np.minimum(middle, n - 1)] < wanted + more)
                a, b = np.where(less, middle + 1, a), np.where(less | (a >= b), b, middle)
            if more:
                high[going] = a
            else:
                start = a
        low[going] = start
    counts = np.maximum(high - low, 0)
    places = order[np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
    table = np.full((n + 1, width), -1, np.int32)
    table[places, np.repeat(vocabulary.lengths - 1, counts)] = np.repeat(vocabulary.ids, counts)
    return table


def _relax(table: np.ndarray, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Places where pieces start, after all words (from ``starts`` to ``ends``) are relaxed."""
    first = np.zeros(len(table), bool)
    sizes = ends - starts
    place = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    first[place] = True
    word = np.repeat(np.arange(len(starts)), sizes)
    while len(place):
        # A pair runs from one piece's start to the end of the next piece of the word.
        after = np.append(place[1:], 0)
        paired = np.append(word[1:] == word[:-1], False)
        over = np.append(after[1:], 0)
        over = np.where(np.append(paired[1:], False), over, ends[word])
        length = over - place
        fits = paired & (length <= table.shape[1])
        piece = np.where(fits, table[place, np.where(fits, length - 1, 0)], -1)
        score = np.where(piece >= 0, scores[piece], -np.inf)
        begin = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.repeat(np.maximum.reduceat(score, begin), np.diff(np.append(begin, len(word))))
        chosen = np.flatnonzero((score == best) & (best > -np.inf))
        chosen = chosen[np.append(True, word[chosen][1:] != word[chosen][:-1])] if len(chosen) else chosen
        first[place[chosen + 1]] = False
        keep = best > -np.inf
        keep[chosen + 1] = False
        place, word = place[keep], word[keep]
    return np.flatnonzero(first)


def _relax_long(table: np.ndarray, start: int, end: int, scores: np.ndarray) -> np.ndarray:
    """The same for one long word."""
    after, before = list(range(1, end - start + 1)), list(range(-1, end - start - 1))
    heap: list[tuple[float, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < end - start:
            over = after[after[i]]
            if over - i <= table.shape[1] and (piece := table[start + i, over - i - 1]) >= 0:
                heapq.heappush(heap, (-scores[piece], i, over))

    for i in range(end - start):
        offer(i)
    gone = set()
    while heap:
        _, i, over = heapq.heappop(heap)
        if i in gone or after[i] >= end - start or after[after[i]] != over:
            continue
        gone.add(after[i])
        after[i] = over
        if over < end - start:
            before[over] = i
        offer(i)
        offer(before[i])
    return np.array([start + i for i in range(end - start) if i not in gone])


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[bytes]:
    """Piece ids of each word, as 32-bit numbers in a row; spaces are written as such."""
    joined = "\n".join(words) + "\n"
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes + 1) - sizes - 1
    table = _edges(vocabulary.numbers(joined), vocabulary)
    short = sizes <= LONG
    places = [_relax(table, starts[short], (starts + sizes)[short], vocabulary.scores),
              *(_relax_long(table, a, a + n, vocabulary.scores) for a, n in zip(starts[~short].tolist(), sizes[~short].tolist()))]
    places = np.sort(np.concatenate(places))
    word = np.searchsorted(starts, places, "right") - 1
    same = np.append(word[1:] == word[:-1], False)
    lengths = np.where(same, np.append(places[1:], 0), (starts + sizes)[word]) - places
    found = table[places, lengths - 1]
    # A character that is no piece becomes one id per byte.
    spelled = {k: [vocabulary.bytes[b] for b in joined[places[k]].encode()] for k in np.flatnonzero(found < 0).tolist()}
    counts = np.ones(len(found), np.int64)
    counts[list(spelled)] = [len(ids) for ids in spelled.values()]
    ids = np.repeat(found, counts)
    if spelled:
        ids[ids < 0] = [i for own in spelled.values() for i in own]
    ends = np.concatenate([[0], np.cumsum(np.bincount(word, counts, len(words)))]).astype(np.int64) * 4
    data = ids.tobytes()
    return [data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _parts(words: list[str]) -> Iterator[list[str]]:
    """``words`` in runs of about ``PART_CHARS`` characters, each of one word at least."""
    part = np.cumsum([len(w) + 1 for w in words]) // PART_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(words)]
    return (words[a:b] for a, b in zip(cuts[:-1], cuts[1:]))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary, known: dict[str, bytes] | None = None) -> pa.Array:
    """Ids of each text, as the tokenizer gives them: a space is put before a text; no text has no ids.

    ``known`` keeps the ids of words for later calls.
    """
    known = {} if known is None else known
    split = [WORD.findall(" " + t) if t else [] for t in texts.to_pylist()]
    new = list(set().union(*split) - known.keys())
    if len(known) + len(new) > KEPT_WORDS:
        known.clear()
        new = list(set().union(*split))
    for part in _parts(new) if new else ():
        known.update(zip(part, encode_words(part, vocabulary)))
    ids = [b"".join(map(known.__getitem__, words)) for words in split]
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """The texts that lists of ids spell; null and empty lists spell the empty text."""
    flat = list(map(vocabulary.spelling.__getitem__, ids.flatten().to_numpy(zero_copy_only=False).tolist()))
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).tolist()
    return pa.array([b"".join(flat[a:b]).decode()[1:] for a, b in zip(ends[:-1], ends[1:])], pa.string())


def _apply(batches: Iterator[pa.RecordBatch], work, size, name: str) -> Iterator[pa.RecordBatch]:
    """Put what ``work`` makes of the last column in its place, in blocks of bounded size."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(size(batch.columns[-1]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_CHARS, "right")))
            *kept, values = batch.slice(at, end - at).columns
            yield pa.RecordBatch.from_arrays([*kept, work(values)], names=[*batch.schema.names[:-1], name])
            at = end


def _mapped(rows: DataFrame, work, size, name: str, kind: str) -> DataFrame:
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), f"`{name}` {kind}"])
    return rows.mapInArrow(lambda batches: _apply(batches, work, size, name), schema)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "piece_ids",
           keep: list[str] | None = None) -> DataFrame:
    """The columns in ``keep`` (all by default) and the piece ids of ``text``; null and empty texts have none."""
    kept = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep) if c != ids]
    known: dict[str, bytes] = {}
    return _mapped(docs.select(*kept, F.col(text).alias("_text")), lambda texts: encode_texts(texts, vocabulary, known),
                   pc.utf8_length, ids, "array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """All other columns and the text that ``ids`` spell; null and empty lists spell the empty text."""
    kept = [F.col(f"`{c}`") for c in encoded.columns if c not in (ids, text)]
    return _mapped(encoded.select(*kept, F.col(ids).alias("_ids")), lambda rows: decode_ids(rows, vocabulary),
                   pc.list_value_length, text, "string")
