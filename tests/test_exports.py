"""Export CSV parsing, validation, quarantine, reruns and the newest-snapshot upsert.

All CSV bodies here are made up for the test, including the deliberately broken records.
"""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from corpuskit.plans import ingest
from corpuskit.sources import exports, versioned

HEADER = ("tweet_id,created_at,tweet,likes,retweet_count,source,user_id,user_screen_name,"
          "user_location,lat,lon,collected_at")

BODY_1 = ("\ufeff" + HEADER + "\r\n"
          '1,2026-10-01 10:00:00,"Hello, ""world""\nsecond line",5,0,"App",10,"ann",,1.5,-2.25,2026-10-02 00:00:00\r\n'
          "\r\n"
          '2,2026-10-01 11:00:00,"",NaN,,,11,"bob","","",,2026-10-02 00:00:00\r\n'
          '3,2026-10-01 11:00:00,"short row"\r\n'
          '4,2026-10-01 12:00:00,"x",1.2K,0,"App",12,"cy",,,,2026-10-02 00:00:00\r\n'
          '5,2026-13-41 25:61:00,"x",1,0,"App",12,"cy",,,,2026-10-02 00:00:00\r\n'
          'abc,2026-10-01 12:00:00,"x",1,0,"App",12,"cy",,,,2026-10-02 00:00:00\r\n'
          '6,2026-10-01 12:00:00,"x",N/A,--,"App",12,"cy",,,,2026-10-02 00:00:00')
BODY_2 = (HEADER + "\n"
          '1,2026-10-01 10:00:00,"newer",9,1,"App",10,"ann",,,,2026-10-03 00:00:00\n'
          '7,2026-10-01 10:00:00,"only here",0,0,"Web",13,"dee",,,,2026-10-03 00:00:00\n')


def _files(spark, bodies):
    rows = [(100 + i, f"f{i}.csv", dt.datetime(2026, 10, 5), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id long, file_name string, exported_at timestamp, body string")


def test_split_records():
    recs = exports.split_records(BODY_1)
    assert len(recs) == 7
    raw, fields = recs[0]
    assert fields[2] == 'Hello, "world"\nsecond line'
    assert fields[8] is None and raw.startswith("1,2026")
    assert recs[1][1][2] == "" and recs[1][1][4] is None and recs[1][1][8] == ""


def test_validation_and_quarantine(spark):
    valid, quarantine = exports.parse_exports(_files(spark, [BODY_1]))
    v = {r["record_no"]: r for r in valid.collect()}
    assert sorted(v) == [1, 2]
    assert v[1]["tweet"] == 'Hello, "world"\nsecond line'
    assert v[1]["user_location"] is None and v[1]["lat"] == 1.5 and v[1]["lon"] == -2.25
    assert v[1]["created_at"] == dt.datetime(2026, 10, 1, 10, 0)
    assert v[2]["tweet"] == "" and v[2]["retweet_count"] is None and v[2]["source"] is None
    assert v[2]["likes"] != v[2]["likes"]  # NaN
    q = {r["record_no"]: r["reason"] for r in quarantine.collect()}
    assert q == {3: "field_count", 4: "bad_likes", 5: "bad_created_at", 6: "bad_tweet_id", 7: "bad_retweet_count"}


def test_rerun_adds_nothing(spark):
    base = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    files = _files(spark, [BODY_1, BODY_2])
    t1, q1 = ingest.load_exports(files, f"{base}/t")
    n1 = (t1.count(), q1.count())
    t2, q2 = ingest.load_exports(files, f"{base}/t")
    assert (t2.count(), q2.count()) == n1 == (4, 5)
    assert len(versioned.versions(spark, f"{base}/t")) == 2


def test_long_fields_and_lone_carriage_returns():
    # Made-up records: a field beyond the reader's usual limit, and CR inside fields.
    body = 'a,b\r\n1,"' + "x" * 140_000 + '"\r\n2,p\rq\n'
    assert [f for _, f in exports.split_records(body)] == [["1", "x" * 140_000], ["2", "p\rq"]]


def test_a_stopped_load_is_loaded_again(spark):
    path = tempfile.mkdtemp(prefix="ingest-", dir="/tmp") + "/t"
    files = _files(spark, [BODY_1, BODY_2])
    # A version without Spark's success marker is what a stopped write leaves.
    files.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v=00000001")
    valid, quarantine = ingest.load_exports(files, path)
    assert (valid.count(), quarantine.count()) == (4, 5)


def test_upsert_newest_wins_and_is_idempotent(spark):
    base = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    valid, _ = exports.parse_exports(_files(spark, [BODY_1, BODY_2]))
    table_rows = spark.createDataFrame(
        [(1, dt.datetime(2026, 10, 1, 10), "from table", 1.0, 0, "App", 10, "ann", None, None, None,
          dt.datetime(2026, 10, 3, 0, 0)),
         (2, dt.datetime(2026, 10, 1, 11), "table newer", 1.0, 0, "App", 11, "bob", None, None, None,
          dt.datetime(2026, 10, 9))],
        "tweet_id long, created_at timestamp, tweet string, likes double, retweet_count long, source string, "
        "user_id long, user_screen_name string, user_location string, lat double, lon double, collected_at timestamp")
    cands = ingest.snapshot_candidates_from_table(table_rows).unionByName(
        ingest.snapshot_candidates_from_exports(valid))
    out1 = {r["tweet_id"]: (r["tweet"], r["origin"]) for r in ingest.upsert_snapshots(f"{base}/s", cands).collect()}
    # tweet 1: table and export tie on collected_at, the export wins
    assert out1[1] == ("newer", "export")
    assert out1[2] == ("table newer", "table")
    assert out1[7] == ("only here", "export")
    out2 = {r["tweet_id"]: (r["tweet"], r["origin"]) for r in ingest.upsert_snapshots(f"{base}/s", cands).collect()}
    assert out1 == out2
    older = cands.where(F.col("tweet_id") == 2).withColumn("collected_at", F.lit(dt.datetime(2026, 10, 4))).withColumn(
        "tweet", F.lit("older"))
    out3 = {r["tweet_id"]: r["tweet"] for r in ingest.upsert_snapshots(f"{base}/s", older).collect()}
    assert out3[2] == "table newer"
