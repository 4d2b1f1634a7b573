"""Cut conversations into training windows of a token budget.

Prefix sums of turn tokens place every turn: a window takes the turns that start in one
stretch of ``stride`` tokens, so windows are found for all turns at once, without walking a
conversation.  Cuts fall between turns.  A window repeats the conversation's leading system
turn and the turns that start within ``history`` tokens before it.  Only its own assistant turns are
under the loss mask, so each is learned exactly once.

A window's text marks turns as ``<|role|>``, line feed, text, ``<|end|>``, line feed.  Control
strings inside a text are broken up by a backslash, which ``unescape`` takes out again.

The stride is half of what system turn and history leave of the budget.  A turn that would
reach past the budget gets a window of its own; only a single turn that is longer than the
budget makes a longer window, as turns are never cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Strings that chat formats use as marks; "<|" starts every mark of this one.
CONTROL = r"([<\[](?=\||/?s>|/?INST\]|</?SYS>>)|\|(?=>))"
END = "<|end|>\n"
# Tokens counted for the marks of a turn.
MARK_TOKENS = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def count_tokens(text: Column) -> Column:
    """Words and punctuation marks: a stand-in where no tokenizer's own count is given."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def _with_starts(turns: DataFrame, block: int = 4096) -> DataFrame:
    """``start``: tokens of the conversation before each turn, summed in blocks of turns first."""
    turns = turns.withColumn("_block", F.floor(F.coalesce("turn", F.lit(0)) / block))
    order = [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]
    totals = turns.groupBy("conv_id", "_block").agg(F.sum("tokens").alias("_sum"))
    before = Window.partitionBy("conv_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("conv_id").alias("_conv"), F.col("_block").alias("_b"),
                           F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return turns.withColumn("_within", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(
        totals, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_block") == F.col("_b"))).withColumn(
        "start", F.col("_before") + F.col("_within")).drop("_within", "_before", "_block", "_b", "_conv")


def chat_windows(conversations: DataFrame, budget: int = 2048, history: int = 256, system: int = 256,
                 tokens=count_tokens) -> DataFrame:
    """``(conv_id, window, text, loss, n_repeated, n_tokens)``: a row per training window.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``loss`` lists the spans of ``text`` (code points, end exclusive) to learn from, still escaped.
    The first ``n_repeated`` turns of a window were new in an earlier one.  Null roles and texts
    are empty, null ids make one conversation, and rows with one turn number are ordered by role
    and text.  A system turn longer than ``system`` tokens is only in its own window.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    turns = _with_starts(turns.withColumn("tokens", tokens(F.col("text")).cast("long") + MARK_TOKENS))
    room = budget - history - system
    stride = room // 2
    slot = F.floor(F.col("start") / stride)
    alone = F.col("start") + F.col("tokens") > slot * stride + room
    turns = turns.withColumn("window", 2 * slot + alone.cast("int"))
    leads = (F.col("start") == 0) & (F.col("role") == "system") & (F.col("tokens") <= system)
    columns = ["start", "turn", "role", "text", "tokens"]
    own = turns.select("conv_id", "window", F.lit(2).alias("kind"), *columns)
    begins = turns.groupBy("conv_id", "window").agg(F.min("start").alias("begin")).alias("w")
    # History: the turns that start within ``history`` tokens before a window begins.
    later = F.sequence(F.col("window") + 1, F.col("window") + 2 * (history // stride + 1) + 1)
    past = turns.where(~leads & (F.col("tokens") <= history)).select("conv_id", F.explode(later).alias("later"), *columns)
    past = past.alias("t").join(begins, F.expr(
        "t.conv_id <=> w.conv_id AND later = window")).where(F.col("begin") - F.col("start") <= history)
    first = turns.where(leads).alias("t").join(begins, F.expr("t.conv_id <=> w.conv_id AND begin > 0"))
    repeated = [rows.select("t.conv_id", "w.window", F.lit(kind).alias("kind"), *(f"t.{c}" for c in columns))
                for kind, rows in ((0, first), (1, past))]
    return _formatted(own.unionByName(repeated[0]).unionByName(repeated[1]))


def _formatted(turns: DataFrame) -> DataFrame:
    turn = F.struct("kind", "start", "turn", "role", "text")
    windows = turns.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"), F.sum("tokens").alias("n_tokens"),
        F.sum((F.col("kind") < 2).cast("long")).alias("n_repeated"))
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>\n")).alias("mark"), escape(t["text"]).alias("text"),
        ((t["kind"] == 2) & (t["role"] == "assistant")).alias("learn")))
    windows = windows.withColumn("pieces", pieces)

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["mark"])
        end = start + F.length(piece["text"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + len(END)).alias("at"), F.when(
            piece["learn"], F.concat(done["loss"], F.array(span))).otherwise(done["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,end:int>>)").alias("loss"))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"], F.lit(END))), "")
    return windows.select("conv_id", "window", text.alias("text"), F.aggregate("pieces", nothing, add)["loss"].alias("loss"),
                          "n_repeated", "n_tokens")


def read_back(windows: DataFrame) -> DataFrame:
    """``(conv_id, window, turns, learned, n_chars)``: what a window adds to those before it.

    ``turns`` has role and text of each new turn, ``learned`` the texts under the loss mask.
    """
    parts = F.split("text", r"<\|end\|>\n", -1)
    new = F.slice(parts, F.col("n_repeated").cast("int") + 1, F.size(parts) - 1 - F.col("n_repeated").cast("int"))

    def turn(part: Column) -> Column:
        mark = F.locate("|>\n", part, 3)
        return F.struct(unescape(F.substring(part, F.lit(3), mark - 3)).alias("role"),
                        unescape(F.substring(part, mark + 3, F.length(part))).alias("text"))

    learned = F.transform("loss", lambda s: unescape(F.substring("text", s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "window", F.transform(new, turn).alias("turns"), learned.alias("learned"),
                          F.length("text").alias("n_chars"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of equal ids; texts are hashed as they come and never joined."""
    def row():
        return [key, n_turns, turns.hexdigest(), n_loss, loss.hexdigest(), n_chars]

    started = False
    for batch in batches:
        done = []
        for conv, new, learned, chars in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if not started or conv != key:
                if started:
                    done.append(row())
                started, key = True, conv
                turns, loss, n_turns, n_loss, n_chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for t in new:
                turns.update(f"{t['role']}\n{t['text']}\n".encode())
            for text in learned:
                loss.update(text.encode())
                n_loss += len(text)
            n_turns += len(new)
            n_chars += chars
        yield _rows(done, batch.schema.field(0).type)
    if started:
        yield _rows([row()], batch.schema.field(0).type)


def _rows(rows: list[list], key: pa.DataType) -> pa.RecordBatch:
    kinds = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names=names)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: turns and learned text as counts and SHA-256 digests.

    Windows are hashed in order as a sorted partition streams by, so a conversation of any
    length takes constant memory.
    """
    kind = windows.schema["conv_id"].dataType.simpleString()
    rows = read_back(windows).repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return rows.select("conv_id", "turns", "learned", "n_chars").mapInArrow(
        _digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
