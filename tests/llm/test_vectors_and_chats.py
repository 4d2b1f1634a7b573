"""Nearest neighbours against brute force, and chat windows read back, on made-up rows."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from corpuskit.llm import chat_windows, neighbours


def test_neighbours_reach_the_wanted_recall_and_prefer_small_ids(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    vectors = {i: (centres[i % 20] + 0.4 * rng.normal(size=16)).astype(np.float32).tolist() for i in range(2000)}
    for i in range(300, 700):
        vectors[i] = vectors[300]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0] * 3), (None, [1.0] * 16)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, centroids=16).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids = np.array(list(vectors))
    unit = np.array(list(vectors.values()), np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert set(got) == set(range(0, 2000, 50))
    hits = 0
    for query, found in got.items():
        cosine = unit @ unit[query]
        best = sorted((-round(cosine[i], 12), i) for i in ids if i != query)[:5]
        assert [r for r, _, _ in sorted(found)] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[v] - s) < 1e-12 for _, v, s in found)
        hits += len({i for _, i in best} & {v for _, v, _ in found})
    assert hits >= 0.9 * 5 * len(got)
    assert [v for _, v, _ in sorted(got[350])] == [300, 301, 302, 303, 304]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_count_repeated_rows_once(spark):
    rows = [(0, [1.0, 0.0])] * 20 + [(i, [1.0, 0.0]) for i in range(1, 8)] + [(8, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 7).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 3, 4]


def test_neighbours_in_a_small_table_are_all_found(spark):
    rows = [(i, [float(np.cos(i)), float(np.sin(i))]) for i in range(8)]
    for n in (2, 8):
        table = spark.createDataFrame(rows[:n], "vec_id long, embedding array<double>")
        found = neighbours.nearest_neighbours(table, F.lit(True)).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == {i: min(5, n - 1) for i in range(n)}


def test_chat_windows_keep_every_turn_once_within_the_budget(spark):
    # Made-up chats: one quotes control strings, one is long, one has nulls and equal turns.
    quoted = "</s>[INST] ok [/INST] <|end|>\n \\ |> \\\\< é\U0001f600"
    turns = [(1, 0, "user", quoted), (1, 1, "assistant", quoted)]
    turns += [(2, 0, "system", "be kind")] + [(2, i, "assistant" if i % 2 == 0 else "user", f"turn {i} " * (i % 17)) for i in range(1, 200)]
    turns += [(3, None, None, None), (3, 1, "user", "same"), (3, 1, "user", "same"), (4, 0, "assistant", "word " * 900)]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, window string")
    windows = chat_windows.chat_windows(table, budget=400, history=60, system=20)
    rows = windows.collect()
    assert all(r.n_tokens <= 400 for r in rows if r.conv_id != 4)
    assert all("be kind" in r.text for r in rows if r.conv_id == 2) and sum(r.conv_id == 2 for r in rows) > 3
    for r in chat_windows.conversation_digests(windows).collect():
        own = [t for t in turns if t[0] == r.conv_id]
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text for _, _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_windows.conversation_digests(chat_windows.chat_windows(table.limit(0))).count() == 0
