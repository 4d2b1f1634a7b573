"""Reading headed CSV files: multi-line records and doubled quotes."""

from __future__ import annotations

import os
import tempfile

from corpuskit.sources import tables

CSV = 'id,body,n\n1,"one\ntwo",5\n2,"say ""hi"", ok",6\n3,plain,7\n'


def _file():
    d = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    path = os.path.join(d, "t.csv")
    with open(path, "w") as f:
        f.write(CSV)
    return path


def test_multiline_csv(spark):
    df = tables.read_csv(spark, _file())
    rows = sorted(df.collect(), key=lambda r: r["id"])
    assert [r["body"] for r in rows] == ["one\ntwo", 'say "hi", ok', "plain"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string", "int"]


def test_line_per_record_csv(spark):
    df = tables.read_csv(spark, _file(), multiline=False)
    assert df.count() == 4
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    assert df.where("n IS NULL").count() == 2
