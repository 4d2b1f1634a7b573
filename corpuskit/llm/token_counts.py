"""Count the tokens of texts as a byte-level BPE tokenizer gives them, without building the tokens.

Such a tokenizer cuts a text into pre-tokens (a word with the space before it, say) and encodes
each on its own, so a text has as many tokens as its pre-tokens together.  Few different ones
make up most texts:

1. Pre-tokens are cut and hashed for a whole block of texts at once.
2. A compact hash table of the most frequent ones and their token counts goes to all tasks.  It is
   made from at most ``sample`` texts and changes the speed only, never a count.
3. What it lacks is looked up in a table that each worker keeps between blocks and tasks, and is
   encoded by the tokenizer itself if that lacks it too.

No pre-token is ever shuffled.  Pre-tokens are told apart by 64-bit hashes; two different ones
among a billion share one with a chance of about 3 in 100.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuskit.llm.text_blocks import mix

OTHER, LETTER, NUMBER, SPACE, UNKNOWN = range(5)
#: The characters with Unicode's White_Space property: ranges, ends included.
SPACES = [(0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029),
          (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]
#: Endings that are pre-tokens of their own after an apostrophe.
ENDINGS = ["s", "t", "re", "ve", "m", "ll", "d"]
BLOCK_CHARS = 1 << 20
CACHE_BITS = 20

_STEP = 0x9E3779B97F4A7C15


class LengthTable:
    """Token counts by hash.  Each hash has one slot, and the last one put there stays."""

    def __init__(self, bits: int) -> None:
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros(1 << bits, np.uint64)
        self.lengths = np.zeros(1 << bits, np.int32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Token counts; 0 for a hash that isn't held."""
        slots = hashes >> self.shift
        return np.where(self.keys[slots] == hashes, self.lengths[slots], 0)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        slots = hashes >> self.shift
        # Hash and length must come from one entry, also where several share a slot.
        slots, last = np.unique(slots[::-1], return_index=True)
        self.keys[slots], self.lengths[slots] = hashes[::-1][last], lengths[::-1][last]


def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([UNKNOWN if (c := unicodedata.category(chr(i))) == "Cn" else kinds.get(c[0], OTHER) for i in range(0x110000)], np.uint8)
    for first, last in SPACES:
        out[first: last + 1] = SPACE
    return out


@dataclass
class TokenCounter:
    """Counts tokens as the tokenizer in ``definition`` (the text of its JSON file) does."""

    definition: str
    frequent: LengthTable = field(default_factory=lambda: LengthTable(17))

    def __post_init__(self) -> None:
        parts = json.loads(self.definition)
        splitter = parts["pre_tokenizer"] or {}
        if parts["model"]["type"] != "BPE" or parts["normalizer"] or splitter.get("type") != "ByteLevel" \
                or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError("only byte-level BPE tokenizers without normalizer and prefix space are supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "frequent": self.frequent, "special": self.special}

    def special_strings(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def _start(self) -> None:
        """What each worker builds once."""
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.definition)
        self.classes = _character_classes()
        self.values = mix(np.arange(1, 0x110001, dtype=np.uint64))
        self.powers, self.inverses = (np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(BLOCK_CHARS, x, np.uint64)])) for x in (
            _STEP, pow(_STEP, -1, 1 << 64)))
        self.cache = LengthTable(CACHE_BITS)
        # The tokenizer's model sees each byte as a character: printable ones of Latin-1 as they are, others from 256 on.
        plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        self.as_characters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}

    def _encoded_length(self, pre_token: str) -> int:
        return len(self.tokenizer.model.tokenize(pre_token.encode().decode("latin-1").translate(self.as_characters)))

    def _starts(self, codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where pre-tokens begin; none reaches over one of the ``edges``, which include both ends."""
        kinds = self.classes[codes]
        starts = np.ones(len(codes) + 1, bool)
        starts[1:-1] = kinds[1:] != kinds[:-1]
        starts[edges] = True
        # The last space before other characters goes with them if it is a plain one, else it stands alone.
        inner = starts.copy()
        inner[edges] = False
        after = np.flatnonzero(inner[1:-1] & (kinds[:-1] == SPACE)) + 1
        starts[after - 1] = True
        starts[after[codes[after - 1] == 0x20]] = False
        quotes = np.flatnonzero(starts[:-1] & (codes == 0x27))
        last = edges[np.searchsorted(edges, quotes, "right")]
        padded = np.concatenate([codes, np.zeros(2, codes.dtype)])
        for ending in ENDINGS:
            end = quotes + 1 + len(ending)
            found = end <= last
            for i, c in enumerate(ending):
                found &= padded[np.minimum(quotes + 1 + i, len(codes))] == ord(c)
            starts[quotes[found] + 1] = False
            starts[end[found]] = True
        return np.flatnonzero(starts)

    def pre_tokens(self, text: str, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pre-token begins, with the end of the last, and the hash of each."""
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        bounds = self._starts(codes, edges)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.values[codes] * self.powers[:len(codes)], out=sums[1:])
        return bounds, mix((sums[bounds[1:]] - sums[bounds[:-1]]) * self.inverses[bounds[:-1]])

    def _block_counts(self, texts: list[str]) -> np.ndarray:
        """Token counts of texts without special strings, of ``BLOCK_CHARS`` characters together."""
        text = "".join(texts)
        edges = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        if not text:
            return np.zeros(len(texts), np.int64)
        bounds, hashes = self.pre_tokens(text, np.unique(edges))
        lengths = self.frequent.get(hashes)
        missing = np.flatnonzero(lengths == 0)
        lengths[missing] = self.cache.get(hashes[missing])
        missing = missing[lengths[missing] == 0]
        new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
        spans = zip(bounds[missing[first]].tolist(), bounds[missing[first] + 1].tolist())
        found = np.array([self._encoded_length(text[a:b]) for a, b in spans], np.int32)
        lengths[missing] = found[which]
        self.cache.put(new, found)
        total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return np.diff(total[np.searchsorted(bounds, edges)])

    def counts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if not hasattr(self, "tokenizer"):
            self._start()
        out = np.zeros(len(texts), np.int64)
        pieces, owners, size = [], [], 0

        def count() -> None:
            np.add.at(out, owners, self._block_counts(pieces))

        special = self.special_strings()
        for i, text in enumerate(texts):
            if not text.isascii() and (self.classes[np.frombuffer(text.encode("utf-32-le"), np.uint32)] == UNKNOWN).any():
                # Characters that are newer than Python's tables.
                out[i] = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
                continue
            parts = special.split(text)
            out[i] += len(parts) - 1
            for piece in (p for part in parts for p in portions(part)):
                if size + len(piece) > BLOCK_CHARS:
                    count()
                    pieces, owners, size = [], [], 0
                if len(piece) > BLOCK_CHARS:
                    out[i] += len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
                    continue
                pieces.append(piece)
                owners.append(i)
                size += len(piece)
        count()
        return out


def portions(text: str, size: int = BLOCK_CHARS // 2) -> Iterator[str]:
    """Cut a long text before single spaces between words, where no pre-token reaches over."""
    at, gap = 0, re.compile(r"(?<=\S) (?=\S)")
    while len(text) - at > size and (cut := gap.search(text, at + size)):
        yield text[at: cut.start()]
        at = cut.start()
    yield text[at:]


def fit_counter(docs: DataFrame, path: str, text: str = "text", sample: int = 2000, sample_bytes: int = 16_384) -> TokenCounter:
    """A counter for the tokenizer file at ``path``, with the frequent pre-tokens of some texts.

    The driver reads at most ``sample`` texts of up to ``sample_bytes`` each.
    """
    with open(path, encoding="utf-8") as file:
        counter = TokenCounter(file.read())
    short = [r[0] for r in docs.where(F.octet_length(text) <= sample_bytes).select(text).limit(sample).collect()]
    seen, counts = {}, {}
    # Another one, as what a worker builds would travel with the first.
    whole = TokenCounter(counter.definition)
    whole._start()
    for part in (p for t in short for p in whole.special_strings().split(t) if p):
        bounds, hashes = whole.pre_tokens(part, np.array([0, len(part)]))
        for h, a, b in zip(hashes.tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
            counts[h] = counts.get(h, 0) + 1
            seen.setdefault(h, part[a:b])
    # The most frequent ones come last, so that they keep their slots.
    order = sorted(counts, key=lambda h: (counts[h], h))[-(len(counter.frequent.keys) // 2):]
    if order:
        counter.frequent.put(np.array(order, np.uint64), np.array([whole._encoded_length(seen[h]) for h in order], np.int32))
    return counter


def _counted(batches: Iterator[pa.RecordBatch], counter: TokenCounter) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
            texts = rows.column("_text").cast(pa.large_string()).fill_null("").to_pylist()
            at = rows.schema.names.index("_text")
            yield rows.set_column(at, "n_tokens", pa.array(counter.counts(texts)))


def count_tokens(docs: DataFrame, counter: TokenCounter, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, with ``n_tokens``; a null text is empty.

    Strings of special tokens inside a text count as the tokenizer reads them: one token each.
    """
    rows = docs.select(*[c.alias(name) for name, c in keep.items()], F.col(text).alias("_text"))
    schema = rows.drop("_text").withColumn("n_tokens", F.lit(0).cast("long")).schema
    return rows.mapInArrow(lambda batches: _counted(batches, counter), schema)
