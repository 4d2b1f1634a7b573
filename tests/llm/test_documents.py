"""Operators on texts against brute force, exact round trips and held-out accuracy, on made-up rows."""

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpuskit.llm import (
    backoff_model, decontamination, jobs, language_network, line_dedup, personal_data, pieces, shingle_join, toxicity,
)
from corpuskit.llm.text_blocks import unpacked

SCHEMA = "doc_id long, text string, id int, word string, n int"
ODD = [None, "", " \n\t ", "a", "A b c", "\U0001f600 é", "x" * 70_000, "one two three\n" * 3]


def table(spark, texts, first=0):
    """Texts with ids, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + i, t, 1, "w", 2) for i, t in enumerate(texts)], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def variants(seed, n, size=60, changes=3):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [rng.choice(vocabulary) for _ in range(size)]
    for _ in range(n):
        text = list(base)
        for _ in range(rng.randrange(changes)):
            text[rng.randrange(size)] = rng.choice(vocabulary)
        yield " ".join(text)


def groups_by_brute_force(rows, size=5):
    sets = {}
    for i, text in rows:
        w = words(text)
        sets[i] = {tuple(w[j: j + size]) for j in range(max(min(1, len(w)), len(w) - size + 1))}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_similar_groups_match_brute_force(spark):
    texts = [*ODD, *variants(1, 60), *variants(2, 20, changes=12), "a b", "A  b", "a b c"]
    docs = table(spark, texts)
    got = {r.id: (r.n, r.component) for r in shingle_join.similar_groups(docs).collect()}
    assert got == groups_by_brute_force(list(enumerate(texts)))
    assert shingle_join.similar_groups(docs.limit(0)).count() == 0


def test_similar_groups_of_a_table_with_equal_partitions(spark):
    texts = list(variants(5, 24))
    docs = table(spark, texts).union(table(spark, texts, first=len(texts)))
    got = {r.id: (r.n, r.component) for r in shingle_join.similar_groups(docs).collect()}
    assert got == groups_by_brute_force(list(enumerate(texts + texts)))


def test_line_dedup_keeps_the_first_of_like_lines(spark):
    line = "The quick brown fox jumps over the lazy dog near the old river bank, then sleeps all day."
    texts = [*ODD, f"{line}\n\nown line", f"before\n{line[:-1]}!\nafter", f"{line}\n", "own line"]
    got = [r.text for r in line_dedup.drop_repeated_lines(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [*ODD[:7], "one two three\n", f"{line}\n\nown line", "before\nafter", "", ""]
    assert line_dedup.drop_repeated_lines(table(spark, texts).limit(0)).count() == 0


def passages_by_brute_force(text, items, window=13):
    split = re.compile(rb"[0-9a-z\x80-\xff]+")
    w, hit, found = split.findall((text or "").encode().lower()), set(), set()
    for item, content in items:
        p = split.findall(content.encode().lower())
        for k in range(max(min(1, len(p)), len(p) - window + 1)):
            phrase = p[k: k + window]
            for at in range(len(w) - len(phrase) + 1):
                if w[at: at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("item_bytes", [1 << 20, 200])
def test_benchmark_passages_match_brute_force(spark, item_bytes):
    passage = list(variants(3, 1, size=30))[0]
    items = [(1, passage), (2, "Ab, cd"), (3, passage[20:]), (4, "..."), (10, "zz")]
    texts = [*ODD, passage.upper(), f"start {passage[5:90]} ab-CD zz", " ".join([passage] * 3), "ab x cd"]
    found = decontamination.find_benchmark_passages(
        table(spark, texts), spark.createDataFrame([*items, (5, None)], "item_id long, text string"),
        keep={"doc_id": F.col("doc_id")}, item_bytes=item_bytes)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {i: passages_by_brute_force(t, items) for i, t in enumerate(texts)}


def test_piece_ids_are_the_tokenizers_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, model = pieces.read_vocabulary(path), SentencePieceProcessor(model_file=path)
    texts = [*ODD, "  two  spaces\r\n\tcode(1) ", "日本語の文章と漢字" * 20, "<s> </s> <0x0A>", "a" * 300, "▁ sign"]
    encoded = pieces.encode(table(spark, texts), vocabulary)
    for r in pieces.decode(encoded.withColumn("ids", F.col("piece_ids")), vocabulary, ids="ids").collect():
        text = texts[r.doc_id] or ""
        assert r.text == text
        if "▁" not in text:
            assert r.piece_ids == model.encode(text)


def test_words_are_matched_in_parts_of_bounded_size(monkeypatch):
    sizes = []
    monkeypatch.setattr(pieces, "PART_CHARS", 100)
    monkeypatch.setattr(pieces, "encode_words", lambda words, _: sizes.append(sum(map(len, words))) or [w.encode("utf-32-le") for w in words])
    texts = [" ".join(f"word{i}" for i in range(300)), "x" * 500, None, ""]
    ids = pieces.encode_texts(pa.array(texts), None).to_pylist()
    assert ["".join(map(chr, found)) for found in ids] == [f" {t}" if t else "" for t in texts]
    assert len(sizes) > 15 and sorted(sizes)[-2] <= 110


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Addresses and numbers are made up for the test.
    texts = ["a@b.example", "10.0.0.1 10.0.0.2 a@b.example c@d.example e@f.example", "4111 1111 1111 1111, +1 (555) 010-0000", None]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.document_personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(1, 0, 0, 0), (3, 2, 0, 0), (0, 0, 1, 1), (0, 0, 0, 0)]


def test_plain_personal_data_and_identifiers_in_their_place(spark):
    # All of it is made up for the test.
    texts = [None, "", "mail a.b@c.org, then 10.0.0.255 and 10.0.0.256", "+1 (743) 555-3824 or 4111 1111 1111 1111.", "a@b.com_c@d.org",
             *(f"reach me under phone: +1 555 01{i:02d} 4{i:02d}" for i in range(8)), "phone: KX-104-77"]
    found = personal_data.find_personal_data(table(spark, texts))
    got = {r.id: (r.b, r.a) for r in found.select("id", personal_data.written("base").alias("b"), personal_data.written("added").alias("a")).collect()}
    assert got[0] == got[1] == ("", "")
    assert got[2] == ("email:5:14,ip:21:31", "")
    assert got[3][0] == "phone:0:17,card:21:40"
    assert got[4][0] == "email:0:7,email:7:15"
    assert got[len(texts) - 1] == ("", "id:7:16")


def test_patterns_are_trusted_until_nothing_changes(spark):
    # Made-up instances: 7 of 10 behind "a " are seeds, 8 of 10 behind "b " stand behind "a " too, and all but one behind "c "
    # behind "b ", but only 2 of 6 behind "d " behind any of these.
    rows = [("a ", f"s{i}", 1) for i in range(28)] + [("a ", f"t{i}", 0) for i in range(12)]
    rows += [("b ", f"t{i}", 0) for i in range(8)] + [("b ", f"u{i}", 0) for i in range(2)]
    rows += [("c ", v, 0) for v in ("u0", "u1", "t0", "t3", "t4", "v0")] + [("d ", v, 0) for v in ("t1", "t2", "v1", "v2", "v3", "v4")]
    found = personal_data.trusted_patterns(spark.createDataFrame(rows, "before string, value string, seed int"))
    assert {r.before for r in found.collect()} == {"a ", "b ", "c "}


def test_backoff_probabilities_add_up_and_scores_are_exact(spark):
    texts = [*ODD, *variants(4, 12, size=20, changes=8)]
    docs = table(spark, texts)
    model = backoff_model.fit_backoff(docs.where("doc_id % 2 = 0"))
    trained = [[b"\n", *words(t), b"\n"] for i, t in enumerate(texts) if i % 2 == 0]
    counts = Counter(w for t in trained for w in t[1:])
    tokens, types = sum(counts.values()), len(counts)
    assert (model.frequencies.tokens, model.frequencies.types) == (tokens, types)

    ids = np.arange(types + 1)
    single = model.frequencies.chance(ids)
    assert sorted(model.frequencies.count(ids[:-1])) == sorted(counts.values())
    own = {}
    for r in model.pairs.collect():
        for pair, n in zip(unpacked(r.pairs, np.uint64).tolist(), unpacked(r.counts, np.int64).tolist()):
            own.setdefault(pair >> 32, {})[pair & 0xFFFFFFFF] = n if n > 5 else model.discounts[n]
    weights = {r.id: r.weight for r in model.words.collect()}
    assert set(weights) == set(own) == set(range(types)) and single.sum() == pytest.approx(1)
    for history, kept in own.items():
        rest = sum(p for w, p in enumerate(single) if w not in kept)
        assert sum(kept.values()) / (model.frequencies.count(history) + 1) + weights[history] * rest == pytest.approx(1)

    pairs = Counter(p for t in trained for p in zip(t, t[1:]))

    def worth(n, of):
        found = Counter(of.values())
        most = 6 * found[6] / max(1, found[1])
        share = ((n + 1) * found[n + 1] / (n * found[n]) - most) / (1 - most) if n <= 5 and most < 1 else 0
        return n if n > 5 else n * share if 0 < share < 1 else n - 0.5

    alone = {w: worth(n, counts) / (tokens + 1) for w, n in counts.items()}
    unknown = 1 - sum(alone.values())

    def chance(history, word):
        if (history, word) in pairs:
            return worth(pairs[history, word], pairs) / (counts[history] + 1)
        if history not in counts:
            return alone.get(word, unknown)
        after = [(w, n) for (h, w), n in pairs.items() if h == history]
        left = 1 - sum(worth(n, pairs) for _, n in after) / (counts[history] + 1)
        return left / (1 - sum(alone[w] for w, _ in after)) * alone.get(word, unknown)

    got = {r.doc_id: r for r in backoff_model.score_texts(docs, model, {"doc_id": F.col("doc_id")}).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own_tokens = [b"\n", *words(text), b"\n"]
        base = sum(math.log10((counts[w] + 0.1) / (tokens + 0.1 * (types + 1))) for w in own_tokens[1:])
        assert (got[i].n_tokens, got[i].n_known) == (len(own_tokens) - 1, sum(w in counts for w in own_tokens[1:]))
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip(own_tokens, own_tokens[1:])))


def test_backoff_model_of_no_texts_scores_all_words_as_unknown(spark):
    docs = table(spark, ODD)
    model = backoff_model.fit_backoff(docs.limit(0))
    assert [r.score for r in backoff_model.score_texts(docs, model, {"id": F.col("id")}).collect()] == [0.0] * len(ODD)
    assert backoff_model.score_texts(docs.limit(0), backoff_model.fit_backoff(docs), {"id": F.col("id")}).count() == 0


def test_network_learns_languages_and_handles_texts_without_letters(spark):
    rng = random.Random(6)
    parts = {"x": ["thi", "and", "ing", "wor"], "y": ["que", "ion", "ñor", "ado"]}
    texts = [("".join(rng.choice(parts[k]) + rng.choice(["", " "]) for _ in range(40)), k) for k in "xy" for _ in range(60)]
    docs = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(texts)], "doc_id long, text string, lang string")
    network = language_network.fit_language_network(docs.where("doc_id % 3 > 0"), epochs=12)
    got = {r.doc_id: r for r in language_network.label_languages(docs.where("doc_id % 3 = 0"), network, keep={"doc_id": F.col("doc_id")}).collect()}
    assert np.mean([texts[i][1] == r.lang_pred for i, r in got.items()]) > 0.95
    odd = language_network.label_languages(table(spark, [None, "", "12 - 3", *ODD[3:]]), network).collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd)
    nothing = language_network.fit_language_network(docs.limit(0))
    assert {r.lang_pred for r in language_network.label_languages(docs, nothing).collect()} == {"und"}


def test_machine_learns_what_only_two_terms_together_mean():
    rng = np.random.default_rng(2)
    x = rng.random((3000, 8)) < 0.4
    labels = (x[:, 0] & x[:, 1]).astype(int)
    machine = toxicity.fit_machine([np.flatnonzero(r).astype(np.int32) for r in x], labels, 4, steps=400)
    present = x[:, machine.terms].astype(np.float32)
    assert ((machine.score(present) >= 0.5) == labels).mean() > 0.98
    plain = toxicity.fit_machine([np.flatnonzero(r).astype(np.int32) for r in x], labels, 4, steps=400, factors=0)
    assert machine.score(present)[labels == 1].mean() > plain.score(present)[labels == 1].mean()


def test_toxicity_scores_every_row(spark):
    texts = [*ODD, *(f"{'you idiot' if i % 4 == 0 else 'good day'} number {i}" for i in range(80))]
    labels = spark.createDataFrame([(i, int("idiot" in (t or ""))) for i, t in enumerate(texts)], "doc_id long, toxic int")
    machine = toxicity.fit_toxicity(table(spark, texts), labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, texts), machine, keep={"doc_id": F.col("doc_id")}).collect()}
    assert all((got[i] >= 0.5) == ("idiot" in (t or "")) for i, t in enumerate(texts))


def test_line_sketches_lose_no_link():
    """Lines of a similarity of 0.8 or more never differ in more sketch bits than the join allows."""
    rng = np.random.default_rng(5)
    for size in (1, 5, 60, 900, 5000):
        whole = np.unique(rng.integers(-2**31, 2**31, size, dtype=np.int32))
        for share in (0.8, 0.85, 0.95, 1.0):
            part = np.sort(rng.choice(whole, int(np.ceil(share * len(whole))), replace=False))
            a, b = line_dedup._sketches(np.concatenate([whole, part]), np.array([0, len(whole), len(whole) + len(part)])).view(np.uint8)
            assert 180 * int(np.unpackbits(a ^ b).sum()) <= 20 * (len(whole) + len(part))


def test_shingle_sets_of_lines_equal_plain_ones():
    lines = [b"", b"short", b"the same twelve bytes, the same twelve bytes", b"ABCDEFGHIJKLM", b"abcdefghijklm"]
    data = np.frombuffer(b"".join(lines), np.uint8)
    ends = np.cumsum([len(x) for x in lines])
    grams, begin = line_dedup._distinct(*line_dedup._shingles(data, ends - [len(x) for x in lines], ends))
    sets = [set(grams[a:b].tolist()) for a, b in zip(begin, begin[1:])]
    assert [len(s) for s in sets] == [len({x.lower()[i: i + 12] for i in range(max(min(1, len(x)), len(x) - 11))}) for x in lines]
    assert sets[3] == sets[4] and not sets[1] & sets[2]


def test_distinct_shingles_take_about_as_long_as_sorting():
    hashes, begin = np.random.default_rng(1).integers(0, 1 << 63, 1_000_000).astype(np.uint64), np.arange(0, 1_000_001, 100)

    def seconds(work):
        started = time.process_time()
        work()
        return time.process_time() - started

    sorting = min(seconds(lambda: np.sort(hashes)) for _ in range(3))
    assert min(seconds(lambda: line_dedup._distinct(hashes, begin)) for _ in range(3)) < 10 * sorting
    found, ends = line_dedup._distinct(np.array([7, 5, 7, 5, 5], np.uint64), np.array([0, 3, 3, 5]))
    assert found.tolist() == [5, 7, 5] and ends.tolist() == [0, 2, 2, 3]
