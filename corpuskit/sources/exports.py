"""Exported CSV files: tokenizing, validation, typing and quarantine.

Each ``export_files`` row carries one whole CSV file.  Tokenizing a file into records
and fields is done per file inside a task (Python's ``csv`` reader, which keeps quoted
commas and line breaks, reads a doubled quote as one quote, and with ``QUOTE_NOTNULL``
tells an unquoted empty field (missing) from a quoted one (empty text)).  Everything
after that — validation, typing, routing broken records to the quarantine — is Spark
SQL over the declared schema; nothing is inferred.
"""

from __future__ import annotations

import csv
import io
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_COLUMNS = [
    "tweet_id", "created_at", "tweet", "likes", "retweet_count", "source", "user_id",
    "user_screen_name", "user_location", "lat", "lon", "collected_at",
]
ID_COLUMNS = ["tweet_id", "retweet_count", "user_id"]
DOUBLE_COLUMNS = ["likes", "lat", "lon"]
TIME_COLUMNS = ["created_at", "collected_at"]
REQUIRED = ["tweet_id", "user_id", "created_at", "collected_at"]

# Tasks run this module's functions in Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXPORT_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("likes", T.DoubleType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_screen_name", T.StringType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("collected_at", T.TimestampType()),
])

RECORD_SCHEMA = "file_id long, record_no int, raw string, fields array<string>"

_INT = "^[-+]?[0-9]+$"
_DOUBLE = "^([-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?|NaN)$"
_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def split_records(body: str) -> list[tuple[str, list[str | None]]]:
    """``(raw text, fields)`` of each non-blank record after the header of one file."""
    if body.startswith("\ufeff"):
        body = body[1:]
    # Records end at LF or CRLF.  The reader would also end them at a lone CR, so one that
    # the file doesn't hold stands for it meanwhile.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in body)
    body = re.sub("\r(?!\n)", stand_in, body)
    lines = io.StringIO(body, newline="\n").readlines()
    csv.field_size_limit(max(len(body), csv.field_size_limit()))
    reader = csv.reader(io.StringIO(body, newline="\n"), quoting=csv.QUOTE_NOTNULL, strict=False)
    out = []
    start = 0
    for fields in reader:
        end = reader.line_num
        raw = "".join(lines[start:end]).rstrip("\r\n")
        start = end
        if not fields or (len(fields) == 1 and fields[0] is None):
            continue
        out.append((raw.replace(stand_in, "\r"), [f and f.replace(stand_in, "\r") for f in fields]))
    return out[1:]


def _tokenize_batches(batches):
    for pdf in batches:
        fid, rno, raws, fields = [], [], [], []
        for file_id, body in zip(pdf["file_id"], pdf["body"]):
            for i, (raw, f) in enumerate(split_records(body or ""), start=1):
                fid.append(int(file_id))
                rno.append(i)
                raws.append(raw)
                fields.append(f)
        yield pd.DataFrame({"file_id": pd.Series(fid, dtype="int64"), "record_no": pd.Series(rno, dtype="int32"),
                            "raw": raws, "fields": fields})


def tokenize_exports(files: DataFrame) -> DataFrame:
    """``(file_id, record_no, raw, fields)``: one row per data record, broken ones included."""
    return files.select("file_id", "body").mapInPandas(_tokenize_batches, RECORD_SCHEMA)


def _utc_time(s: Column) -> Column:
    return F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a valid record) and the typed export columns."""
    f = {name: _field(i) for i, name in enumerate(EXPORT_COLUMNS)}

    def blank(c: Column) -> Column:
        return c.isNull() | (c == "")

    checks = [(F.size("fields") != 12, "field_count")]
    checks += [(blank(f[c]), f"missing_{c}") for c in REQUIRED]
    checks += [(~blank(f[c]) & (~f[c].rlike(_INT) | f[c].try_cast("bigint").isNull()), f"bad_{c}")
               for c in ID_COLUMNS]
    checks += [(~blank(f[c]) & ~f[c].rlike(_DOUBLE), f"bad_{c}") for c in DOUBLE_COLUMNS]
    checks += [(~blank(f[c]) & (~f[c].rlike(_TIME) | _utc_time(f[c]).isNull()), f"bad_{c}")
               for c in TIME_COLUMNS]
    reason = F.lit(None).cast("string")
    for cond, name in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)

    def typed(name: str) -> Column:
        c = f[name]
        if name in ID_COLUMNS:
            return F.when(~blank(c), c.try_cast("bigint"))
        if name in DOUBLE_COLUMNS:
            return F.when(~blank(c), c.try_cast("double"))
        if name in TIME_COLUMNS:
            return F.when(~blank(c), _utc_time(c))
        return c

    return records.select("file_id", "record_no", "raw", "fields", reason.alias("reason"),
                          *[typed(c).alias(c) for c in EXPORT_COLUMNS])


def parse_exports(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` records of export files."""
    return by_validity(validate_records(tokenize_exports(files)))


def by_validity(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated records as ``(valid, quarantine)``."""
    valid = checked.where(F.col("reason").isNull()).select(*EXPORT_SCHEMA.fieldNames())
    quarantine = checked.where(F.col("reason").isNotNull()).select("file_id", "record_no", "raw", "reason")
    return valid, quarantine
