"""Near-duplicate groups and C_v coherence against brute force on made-up words."""

from __future__ import annotations

import math
import random

import pytest

from corpuskit.operators import coherence


def _brute_cv(docs, topic_terms, window=110, eps=1e-12):
    wins = []
    for toks in docs:
        if not toks:
            continue
        n = max(1, len(toks) - window + 1)
        wins.extend(set(toks[i:i + window]) for i in range(n))
    W = len(wins)
    out = {}
    for topic, terms in topic_terms.items():
        p = {t: sum(t in w for w in wins) / W for t in terms}
        kept = [t for t in terms if p[t] > 0]
        def npmi(a, b):
            pab = sum((a in w) and (b in w) for w in wins) / W
            if pab >= 1.0:
                return 1.0
            return math.log((pab + eps) / (p[a] * p[b])) / -math.log(pab + eps)
        vec = {a: [npmi(a, b) for b in kept] for a in kept}
        s = [sum(vec[a][j] for a in kept) for j in range(len(kept))]
        sn = math.sqrt(sum(x * x for x in s))
        cos = [sum(x * y for x, y in zip(vec[a], s)) / (math.sqrt(sum(x * x for x in vec[a])) * sn) for a in kept]
        out[topic] = (len(kept), sum(cos) / len(cos))
    return out


def test_coherence_matches_brute_force(spark):
    rnd = random.Random(5)
    vocab = [f"t{i}" for i in range(30)]
    docs = [[rnd.choice(vocab) for _ in range(rnd.randrange(0, 40))] for _ in range(60)]
    docs.append([rnd.choice(vocab) for _ in range(300)])   # longer than one window
    topic_terms = {0: vocab[:6], 1: vocab[5:12] + ["never_seen"]}
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id long, tokens array<string>")
    tt = spark.createDataFrame([(k, t) for k, ts in topic_terms.items() for t in ts], "topic int, term string")
    got = {r["topic"]: (r["n_terms"], r["coherence"]) for r in
           coherence.topic_coherence(df, "tokens", tt, window=25, id_col="id").collect()}
    want = _brute_cv(docs, topic_terms, window=25)
    for k in topic_terms:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1], rel=1e-9, abs=1e-12)


def test_short_documents_are_counted_without_shuffling_them(spark, capsys):
    docs = spark.createDataFrame([(["a", "b", "a"],), (["b", "c"],), ([],), (None,)], "tokens array<string>")
    wanted = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b")], "a string, b string").hint("broadcast")
    counts = coherence._counts_in_one_window(docs, "tokens", ["a", "b"], wanted)
    counts.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert {(r.a, r.b): r.n for r in counts.collect()} == {("a", "a"): 1, ("a", "b"): 1, ("b", "b"): 2}
