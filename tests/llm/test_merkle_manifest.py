"""The manifest against the definition in plain Python, on made-up rows."""

import hashlib

from pyspark.sql import functions as F

from corpuskit.llm import merkle_manifest

COLUMNS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def fold(nodes):
    """All proofs and the last node of one group: ``nodes`` in order."""
    proofs, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            run = nodes[at // 16 * 16: at // 16 * 16 + 16]
            proofs[i] += "".join(run[: at % 16] + run[at % 16 + 1:])
        nodes = [sha("".join(nodes[i: i + 16])) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return proofs, nodes[0]


def by_definition(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), r[0])):
        groups.setdefault(row[1], []).append(row)
    own = {g: fold([leaf(r) for r in members]) for g, members in groups.items()}
    above, root = fold([top for _, top in own.values()])
    return {row[0]: (leaf(row), own[g][1], root, sha(own[g][0][i] + above[k]))
            for k, (g, members) in enumerate(groups.items()) for i, row in enumerate(members)}


def test_manifest_follows_the_definition_and_finds_changed_rows(spark):
    rows = [(3 * i, "hot", f"text {i}") for i in range(5000)] + [(-2**62 + i, "far", "é" * i) for i in range(17)]
    rows += [(2**62, "far", ""), (1, None, None), (2, "one", "A"), (4, "", "x" * 70_000), (5, "é", "B"), (7, "z", "b")]
    rows += [(10**6 + i, f"s{i}", "same") for i in range(30)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, text string, group string, n int").repartition(6)
    want = by_definition(rows)
    changed = docs.withColumn("text", F.lower("text"))
    found = merkle_manifest.verify(merkle_manifest.build_manifest(docs, COLUMNS), changed).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in found} == want and len(found) == len(rows)
    assert {r.doc_id for r in found if not r.verified} == {2, 5}
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_rows_without_a_place_are_not_verified(spark):
    schema = "doc_id long, source string, text string"
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "y"), (2, "a", "p"), (2, "a", "q")], schema)
    manifest = merkle_manifest.build_manifest(docs, COLUMNS)
    found = merkle_manifest.verify(manifest, docs.union(spark.createDataFrame([(9, "b", "new")], schema))).collect()
    assert sorted((r.doc_id or 0, r.verified) for r in found) == [(0, False), (1, True), (1, True), (2, False), (2, True), (9, False)]
    empty = merkle_manifest.build_manifest(docs.limit(0), COLUMNS)
    assert empty.root is None and merkle_manifest.verify(empty, docs.limit(0)).count() == 0
    assert not any(r.verified for r in merkle_manifest.verify(empty, docs).collect())


def test_proofs_are_not_broadcast(spark, capsys):
    docs = spark.createDataFrame([(i, f"s{i % 2}", f"text {i}") for i in range(40)], "doc_id long, source string, text string")
    merkle_manifest.verify(merkle_manifest.build_manifest(docs, ["doc_id", "source", "text"]), docs).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
