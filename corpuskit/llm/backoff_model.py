"""Score texts by a Katz backoff model of word pairs (Katz, 1987).

The model is two tables, written by Spark in parts: ``words`` with a number for every word and the
weight by which it passes on to single words what its own pairs leave, and ``pairs`` with the
count of every pair that occurs.  A token's probability is its pair's if that occurs, else its
history's weight times the word's, and the word's alone after a history that never occurs.

Words are numbered by falling frequency, so a word's count follows from its number and a table
of at most sqrt(2 N) steps for N tokens.  Texts travel in blocks: a block looks up its distinct words, sends its
distinct pairs to the parts of ``pairs`` and gets their counts back in the order sent.  The pairs of a
frequent history are shared out over several parts.

Counts up to ``DISCOUNTED`` are discounted by Good and Turing's rule.  One occurrence more than
counted is set aside for every history, and for the words as a whole, so something is always
left for the unseen.  All words that never occur are one unknown word.  Weights come from the complement, so the
probabilities after every history add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from corpuskit.llm.text_blocks import blocks, mix, packed, unpacked, word_hashes
from corpuskit.session import stored, stored_meanwhile

DISCOUNTED = 5
# Tokens that one part of the pair table counts, on average, and that one share of a history holds at most.
PART = 1_000_000
SHARE = PART // 8
# Texts are counted and scored in this many turns, so that only a share of them is being shuffled at any time.
TURNS = 3
# The end of a text is its last token, and stands before its first.
END = np.uint64(0)
_HALF = np.uint64(32)


@dataclass
class Frequencies:
    """Word ``starts[i]`` and those up to the next start occur ``counts[i]`` times; the last step is the unknown word."""

    starts: np.ndarray
    counts: np.ndarray
    discounts: np.ndarray

    @property
    def types(self) -> int:
        return int(self.starts[-1])

    @property
    def tokens(self) -> int:
        return int((np.diff(self.starts) * self.counts[:-1]).sum())

    @property
    def parts(self) -> int:
        return -(-self.tokens // PART) or 1

    def count(self, words: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.starts, words, "right") - 1]

    def chance(self, words: np.ndarray) -> np.ndarray:
        """Probabilities of single words; the unknown word has what the others leave."""
        each = _discounted(self.counts, self.discounts) / (self.tokens + 1)
        each[-1] = 1 - (np.diff(self.starts) * each[:-1]).sum()
        return each[np.searchsorted(self.starts, words, "right") - 1]

    def part(self, pairs: np.ndarray) -> np.ndarray:
        history = pairs >> _HALF
        shares = (1 + self.count(history.astype(np.int64)) // SHARE).astype(np.uint64)
        return ((mix(history) + mix(pairs) % shares) % np.uint64(self.parts)).astype(np.int64)


@dataclass
class BackoffModel:
    """``words`` has word (a hash), id and weight; ``pairs`` has part, pairs and counts; ``discounts`` is for pairs."""

    words: DataFrame
    pairs: DataFrame
    frequencies: Frequencies
    discounts: np.ndarray


def _discounts(found: dict[int, int]) -> np.ndarray:
    """What counts from 0 to ``DISCOUNTED`` are worth, from how many entries have each small count.

    Where these are too few or uneven for Good and Turing's rule, half an occurrence is taken off.
    """
    most = (DISCOUNTED + 1) * found.get(DISCOUNTED + 1, 0) / max(1, found.get(1, 0))
    out = np.zeros(DISCOUNTED + 1)
    for r in range(1, DISCOUNTED + 1):
        share = ((r + 1) * found.get(r + 1, 0) / (r * max(1, found.get(r, 0))) - most) / (1 - most) if most < 1 else 0
        out[r] = r * share if 0 < share < 1 else r - 0.5
    return out


def _discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return np.where(counts <= DISCOUNTED, discounts[np.minimum(counts, DISCOUNTED)], counts)


@contextmanager
def _few_texts_at_once(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send texts to Python in batches of about a block, not of 10,000 rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in blocks(batch.column("_text")):
            words, n = np.unique(word_hashes(data, offsets)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(words, END).view(np.int64)), pa.array(np.append(n, end - start))], names=["word", "n"])


def _ranked(docs: DataFrame) -> DataFrame:
    """``(word, c, row)``: how often each word occurs, by falling frequency."""
    counts = docs.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("c"))
    return counts.orderBy(F.desc("c"), "word").withColumn("row", F.monotonically_increasing_id())


def _numbered(words: DataFrame) -> tuple[DataFrame, Frequencies]:
    """``(word, id)`` by falling frequency, and the frequencies, from the stored ranking."""
    # The row number holds the partition above bit 33 and the place in it below.
    part = F.shiftright("row", 33)
    sizes = {r["part"]: r["count"] for r in words.groupBy(part.alias("part")).count().collect()}
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]).tolist()
    steps = sorted(((r["c"], r["count"]) for r in words.groupBy("c").count().collect()), reverse=True)
    frequencies = Frequencies(np.cumsum([0] + [n for _, n in steps]), np.array([c for c, _ in steps] + [0]), _discounts(dict(steps)))
    if frequencies.types >= 1 << 32:
        raise ValueError("more than 2^32 different words")
    place = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    return words.select("word", (F.get(F.lit(before), part.cast("int")) + place).alias("id")), frequencies


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per block: what is kept of its texts, their numbers of tokens, its distinct words, and its tokens as places among these."""
    for batch in batches:
        for start, end, data, offsets in blocks(batch.column("_text")):
            words, first = word_hashes(data, offsets)
            words, tokens, n = np.unique(np.insert(words, first[1:], END), return_inverse=True, return_counts=True)
            # Frequent words first: most places are small numbers then, which take less room.
            order = np.argsort(-n, kind="stable")
            words, tokens = words[order], np.argsort(order)[tokens]
            kept = batch.column("_keep").slice(start, end - start)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept),
                 *(pa.array([packed(x)], pa.binary()) for x in (np.diff(first) + 1, words, tokens.astype(np.uint32)))],
                names=["keep", "sizes", "words", "tokens"])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, data in zip(batch.column("block").to_pylist(), batch.column("words")):
            words = unpacked(data.as_py(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(words), block)), pa.array(np.arange(len(words), dtype=np.int32)), pa.array(words)],
                names=["block", "at", "word"])


def _cut(docs: DataFrame) -> DataFrame:
    """The blocks of ``docs`` (``_keep``, ``_text``).  Their numbers hold once they are stored."""
    kept = StructField("keep", ArrayType(docs.schema["_keep"].dataType))
    binary = [StructField(n, BinaryType()) for n in ("sizes", "words", "tokens")]
    return docs.mapInArrow(_blocks, StructType([kept, *binary])).withColumn("block", F.monotonically_increasing_id())


def _coded(rows: DataFrame, words: DataFrame, types: int) -> DataFrame:
    """Stored blocks, with the number and the weight of each of their distinct words."""
    found = rows.select("block", "words").mapInArrow(_entries, "block long, at int, word long").join(words, "word").drop("word")

    def code(block: pa.Table, entries: pa.Table) -> pa.Table:
        n = block["n_words"][0].as_py()
        ids, weights = np.full(n, types, np.uint32), np.ones(n)
        if len(entries):
            at = entries["at"].to_numpy()
            ids[at], weights[at] = entries["id"].to_numpy(), entries["weight"].to_numpy()
        return block.drop_columns("n_words").append_column("ids", pa.array([packed(ids)], pa.binary())).append_column(
            "weights", pa.array([packed(weights)], pa.binary())).select(["block", "keep", "sizes", "tokens", "ids", "weights"])

    binary = [StructField(n, BinaryType()) for n in ("sizes", "tokens", "ids", "weights")]
    # The words themselves have done their work, so only their number travels.
    rows = rows.withColumn("n_words", (F.octet_length("words") / 8).cast("long")).drop("words")
    return rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        code, StructType([StructField("block", LongType()), rows.schema["keep"], *binary]))


def _histories(tokens: np.ndarray) -> np.ndarray:
    """The token before each; every text ends with the end, and so does a block."""
    return np.concatenate([tokens[-1:], tokens[:-1]])


def _pairs(tokens: np.ndarray, ids: np.ndarray, types: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's pair as one number, and whether both of its words are known."""
    words = ids[tokens].astype(np.uint64)
    before = _histories(words)
    return (before << _HALF) | words, (before < types) & (words < types)


def _dealt(pairs: np.ndarray, frequencies: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of ``pairs`` by part, the parts that occur and where each begins, with the end."""
    part = frequencies.part(pairs)
    order = np.argsort(part, kind="stable")
    parts, begin = np.unique(part[order], return_index=True)
    return order, parts, np.append(begin, len(pairs))


def _send(batches: Iterator[pa.RecordBatch], frequencies: Frequencies) -> Iterator[pa.RecordBatch]:
    """Each block's distinct pairs and their counts, by part."""
    for batch in batches:
        # One block at a time: a copy of all of them would take as much memory again.
        for block, tokens, ids in (tuple(x.as_py() for x in row) for row in zip(*(batch.column(c) for c in ("block", "tokens", "ids")))):
            pairs, known = _pairs(unpacked(tokens, np.uint32), unpacked(ids, np.uint32), frequencies.types)
            pairs, n = np.unique(pairs[known], return_counts=True)
            order, parts, begin = _dealt(pairs, frequencies)
            pairs, n = pairs[order], n[order].astype(np.uint32)
            cuts = list(zip(begin[:-1].tolist(), begin[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts), pa.array(np.full(len(parts), block)), pa.array([packed(pairs[a:b]) for a, b in cuts], pa.binary()),
                 pa.array([packed(n[a:b]) for a, b in cuts], pa.binary())], names=["part", "block", "pairs", "counts"])


def _count(part: pa.Table) -> pa.Table:
    """Sum the counts of a part's pairs; ``small`` is how many pairs have each small count."""
    pairs = np.concatenate([unpacked(x, np.uint64) for x in part["pairs"].to_pylist()])
    counts = np.concatenate([unpacked(x, np.uint32) for x in part["counts"].to_pylist()])
    order = np.argsort(pairs, kind="stable")
    new = np.flatnonzero(np.concatenate([[True], np.diff(pairs[order]) != 0]))
    counts = np.add.reduceat(counts[order].astype(np.int64), new)
    small = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
    return pa.table([part["part"][:1], pa.array([packed(pairs[order][new])], pa.binary()), pa.array([packed(counts)], pa.binary()),
                     pa.array([small], pa.list_(pa.int64()))], names=["part", "pairs", "counts", "small"])


def _spent(batches: Iterator[pa.RecordBatch], frequencies: Frequencies, discounts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per history: the discounted counts of its pairs, and the single probabilities of their words."""
    for batch in batches:
        for pairs, counts in ((x.as_py(), y.as_py()) for x, y in zip(batch.column("pairs"), batch.column("counts"))):
            pairs = unpacked(pairs, np.uint64)
            history = (pairs >> _HALF).astype(np.int64)
            new = np.flatnonzero(np.concatenate([[True], np.diff(history) != 0]))
            single = frequencies.chance((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64))
            sums = [np.add.reduceat(x, new) for x in (_discounted(unpacked(counts, np.int64), discounts), single)]
            yield pa.RecordBatch.from_arrays([pa.array(history[new]), *map(pa.array, sums)], names=["id", "kept", "p"])


def fit_backoff(docs: DataFrame, text: str = "text") -> BackoffModel:
    """Count all texts; a null text is empty."""
    docs = docs.select(F.lit(True).alias("_keep"), F.col(text).alias("_text"))
    with _few_texts_at_once(docs.sparkSession), stored_meanwhile(_ranked(docs.select("_text")), "word-counts") as ranked:
        words, frequencies = _numbered(ranked)
        with ExitStack() as held:
            with stored_meanwhile(_cut(docs), "blocks") as rows:
                sent = [held.enter_context(stored_meanwhile(_coded(
                    rows.where(F.col("block") % TURNS == turn), words.withColumn("weight", F.lit(1.0)), frequencies.types,
                ).select("block", "tokens", "ids").mapInArrow(
                    lambda b: _send(b, frequencies), "part long, block long, pairs binary, counts binary").drop("block"), "sent"))
                    for turn in range(TURNS)]
            pairs = stored(reduce(DataFrame.unionAll, sent).groupBy("part").applyInArrow(
                _count, "part long, pairs binary, counts binary, small array<long>"), "pairs")
        small = pairs.select(F.posexplode("small").alias("r", "n")).groupBy("r").agg(F.sum("n")).collect()
        discounts = _discounts(dict(map(tuple, small)))
        spent = pairs.select("pairs", "counts").mapInArrow(lambda b: _spent(b, frequencies, discounts), "id long, kept double, p double")
        spent = spent.groupBy("id").agg(F.sum("kept").alias("kept"), F.sum("p").alias("p"))
        unknown = float(frequencies.chance(np.array([frequencies.types]))[0])

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, kept, p = (batch.column(c).to_numpy() for c in ("id", "kept", "p"))
                weight = (1 - kept / (frequencies.count(ids) + 1)) / np.maximum(1 - p, unknown)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(weight)], names=["id", "weight"])

        words = stored(words.join(spent.mapInArrow(weigh, "id long, weight double"), "id"), "words")
    return BackoffModel(words, pairs.select("part", "pairs", "counts"), frequencies, discounts)


def _answer(sent: pa.Table, model: pa.Table) -> pa.Table:
    """The model's counts of the pairs that each block sent to a part, in their order."""
    pairs, counts = np.zeros(1, np.uint64), np.zeros(1, np.int64)
    if len(model):
        pairs, counts = unpacked(model["pairs"][0].as_py(), np.uint64), unpacked(model["counts"][0].as_py(), np.int64)
    found = []
    for asked in sent["pairs"].to_pylist():
        asked = unpacked(asked, np.uint64)
        at = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
        found.append(packed(np.where(pairs[at] == asked, counts[at], 0)))
    return pa.table([sent["block"], sent["part"], pa.array(found, pa.binary())], names=["block", "part", "counts"])


def score_texts(docs: DataFrame, model: BackoffModel, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """The columns in ``keep``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per row of ``docs``.

    ``score`` is the model's log10 probability of the text, and ``base_score`` that of single
    words whose counts are raised by a tenth.  The end counts as a token, so no text is without.
    """
    frequencies, discounts, names = model.frequencies, model.discounts, [*keep, "n_tokens", "n_known", "base_score", "score"]
    docs = docs.select(F.struct(*[c.alias(n) for n, c in keep.items()]).alias("_keep"), F.col(text).alias("_text"))

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        sizes, tokens, ids, weights = (unpacked(block[c][0].as_py(), kind) for c, kind in (
            ("sizes", np.int64), ("tokens", np.uint32), ("ids", np.uint32), ("weights", np.float64)))
        pairs, known = _pairs(tokens, ids, frequencies.types)
        distinct, at = np.unique(pairs[known], return_inverse=True)
        counts = np.zeros(len(tokens), np.int64)
        if len(distinct):
            own = np.zeros(len(distinct), np.int64)
            own[_dealt(distinct, frequencies)[0]] = np.concatenate(
                [unpacked(x, np.int64) for x in answers.sort_by("part")["counts"].to_pylist()])
            counts[known] = own[at]
        single = frequencies.count(ids.astype(np.int64))
        history = _histories(tokens)
        paired = _discounted(counts, discounts) / (single[history] + 1)
        chance = np.where(counts > 0, paired, weights[history] * frequencies.chance(ids.astype(np.int64))[tokens])
        base = np.log10((single + 0.1) / (frequencies.tokens + 0.1 * (frequencies.types + 1)))
        begin = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, begin) for x in ((single > 0)[tokens].astype(np.int64), base[tokens], np.log10(chance))]
        kept = block["keep"].combine_chunks().flatten()
        return pa.table([*kept.flatten(), pa.array(sizes), *map(pa.array, sums)], names=names)

    numbers = [StructField(n, t()) for n, t in (("n_tokens", LongType), ("n_known", LongType), ("base_score", DoubleType), ("score", DoubleType))]
    schema, scores = StructType([*docs.schema["_keep"].dataType.fields, *numbers]), []
    with _few_texts_at_once(docs.sparkSession), stored_meanwhile(_cut(docs), "blocks") as rows:
        for turn in range(TURNS):
            share = rows.where(F.col("block") % TURNS == turn)
            with stored_meanwhile(_coded(share, model.words, frequencies.types), "coded") as coded:
                sent = coded.select("block", "tokens", "ids").mapInArrow(
                    lambda b: _send(b, frequencies), "part long, block long, pairs binary, counts binary").drop("counts")
                answers = sent.groupBy("part").cogroup(model.pairs.groupBy("part")).applyInArrow(
                    _answer, "block long, part long, counts binary")
                scores.append(stored(coded.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema), "scores"))
    return reduce(DataFrame.unionAll, scores)
