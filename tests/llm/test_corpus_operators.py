"""Operators over whole tables against brute force, on small rows made for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tractml.llm import chat, toxicity
from tractml.llm.decontaminate import contamination
from tractml.llm.fingerprints import distance, fingerprints, within_radius
from tractml.llm.jaccard import similar_documents
from tractml.llm.pii import without_personal_data
from tractml.llm.substring_dedup import described, without_repeats
from tractml.llm.toxicity import scored, trained

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages and odd rows."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [None, "", " \n", "one", "One", "a b c d", "a b c d e", "a b c d e"]
    passage = pick.choices(words, k=20)
    for _ in range(30):
        base = pick.choices(words, k=pick.randrange(10, 120))
        rows.append(" ".join(base))
        for edits in (0, 1, 2, 6):
            new = list(base)
            for _ in range(edits):
                new[pick.randrange(len(new))] = pick.choice(words)
            rows.append(" ".join(new + (passage if edits == 6 else [])))
    rows.append("again and " * 3000)
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", 1.0) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, name string, score double").repartition(3)


def test_similar_documents(docs, texts):
    sets = {}
    for i, t in texts:
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {tuple(r) for r in similar_documents(docs).collect()} == {(i, len(sets[i]), group[i]) for i in sets}
    assert similar_documents(docs.limit(0)).count() == 0


def test_without_repeats(docs, texts):
    first, want = {}, set()
    for i, t in texts:
        w = WORD.findall(t or "")
        gone = set()
        for k in range(len(w) - 12):
            if first.setdefault(tuple(w[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        if gone:
            want.add((i, len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = without_repeats(docs, described(docs)).select("doc_id", "n_removed", "kept").collect()
    assert {tuple(r) for r in found} == want


def test_contamination(spark, docs, texts):
    items = [(1, texts[20][1][:80]), (2, "W7"), (3, None), (4, "a b c"), (5, texts[30][1]), (5, texts[30][1])]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {}
    for item, t in items:
        w = split((t or "").lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(item))
    want = set()
    for i, t in texts:
        w, hit, ids = split((t or "").lower()), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    ids |= found
        want.add((i, len(w), len(hit), tuple(sorted(ids))))
    got = contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got} == want


def test_fingerprints_and_search(docs, texts):
    found = fingerprints(docs, ["doc_id"]).cache()
    by_id = {r.doc_id: r.fingerprint for r in found.collect()}
    assert len(by_id) == len(texts) and by_id[0] == by_id[1] == 0
    assert by_id[8] == by_id[9]  # equal texts
    pairs = {(r["query"], r.fingerprint) for r in within_radius(found, found, 6, 1).collect()}
    values = set(by_id.values())
    assert pairs == {(a, b) for a in values for b in values if 0 < ((a ^ b) & (2**64 - 1)).bit_count() <= 6}
    assert found.select(distance("fingerprint", "fingerprint").alias("d")).agg(F.max("d")).first()[0] == 0


def test_chat_layouts_and_escapes(spark):
    # Chat turns made up for this test; some hold the template's own control strings.
    tricky = ["<|end|>", "<\\|turn|> x <|", "", "a\\", "| b"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)] + [(2, 0, None, None)]
    out = chat.formatted(chat.turns_of(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    got = {r.conv_id: r for r in out.select("conv_id", chat.read_back().alias("t"), chat.under_loss().alias("l")).collect()}
    assert [t.text for t in got[1].t] == tricky and got[1].l == tricky[1] + tricky[3]
    assert [tuple(t) for t in got[2].t] == [("", "")]
    messages = spark.createDataFrame(
        [(1, [("human", "q"), ("gpt", "r")], "z")], "conv_id int, conversations array<struct<from string, value string>>, extra string")
    prompts = spark.createDataFrame([(1, "q", "r")], "conv_id int, instruction string, output string")
    for table in (messages, prompts):
        assert [tuple(r) for r in chat.turns_of(table).orderBy("place").collect()] == [
            (1, 0, "user", "q"), (1, 1, "assistant", "r")]
    with pytest.raises(ValueError):
        chat.turns_of(spark.range(1))


def test_toxicity_on_held_out_texts(spark):
    # Labelled texts made up for this test: insults are forms of a few stems.
    pick = random.Random(2)
    words = [f"{a}{b}" for a in ("ban", "cor", "del", "fir", "gam", "hol") for b in ("a", "ing", "ed", "er", "os", "um")]
    rows = []
    for i in range(600):
        text = pick.choices(words, k=60)
        if i % 5 == 0:
            text[pick.randrange(60)] = pick.choice(("blarg", "snorf")) + pick.choice(("a", "en", "ist", "os"))
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    rows = spark.createDataFrame([*rows, (600, None, None)], "doc_id int, text string, toxic int")
    model = trained(rows.drop("toxic"), rows, F.col("doc_id") % 3 > 0)
    got = scored(rows, model).where("doc_id % 3 = 0").collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in got) >= 0.97 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_toxicity_follows_all_labels(spark):
    # Labelled texts made up for this test: all toxic ones have a word that is as frequent in
    # clean texts, of which there are four times as many. So the word alone makes none toxic.
    pick = random.Random(3)
    rows = [(i, " ".join([*pick.choices("abcdefgh", k=5), "blarg" if i % 50 == 0 or i % 10 == 1 else "i"]), int(i % 50 == 0))
            for i in range(25_000)]
    rows = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    got = scored(rows, trained(rows.drop("toxic"), rows)).where("text like '%blarg'")
    assert got.where("score >= 0.5").count() < 0.1 * got.count()


def test_other_columns_stay(docs):
    out = without_personal_data(docs, b"key made up for this test", "score")
    assert out.columns == ["doc_id", "text", "name", "score"] and out.count() == docs.count()


def test_small_training_sets_are_not_cut_into_many_shares(spark):
    rows = spark.createDataFrame([(i, f"text {i}", i % 2) for i in range(40)], "doc_id long, text string, toxic int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for labels too many to broadcast
    try:
        found = toxicity._examples(rows, rows.select("doc_id", "toxic"), 40, 2)
        assert found.rdd.getNumPartitions() == 2 and found.count() == 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
