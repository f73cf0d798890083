"""The conversation trie and the repair of turns against plain statements of their rules."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tractml.llm import prefix_trie as trie
from tractml.llm import turn_repair

WORD = re.compile("[^\x20\x09-\x0D]+")


def nodes_of(conversations):
    """Every node of the trie of {conv_id: [(role, text), ...]}, by comparing beginnings."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(path))))
        rows.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                     sum(len(p) == len(path) + 1 for p in below), len(leaves),
                     sum((len(members[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [7, 20_000])
def test_trie_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(shard_turns)
    # Made up for the test: few different turns, so that beginnings are shared.
    said = [("user", "one"), ("user", "two words"), ("assistant", ""), ("", "three small words"), ("use", "rone")]
    given = {c: [rng.choice(said) for _ in range(rng.choice((0, 1, 2, 3, 5)))] for c in range(-5, 60)}
    given |= {c: given[0] + given[1] for c in range(100, 140)}  # many copies, over several shards
    rows = [(c, t, *turn) for c, turns in given.items() for t, turn in enumerate(turns)]
    rows = [(c, None if t == 0 else t, r or None, x or None) for c, t, r, x in rows]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in given], "conv_id long")
    found = ids.join(trie.paths(turns), "conv_id", "left").select(
        "conv_id", F.expr("coalesce(path, array())").alias("path"), F.expr("coalesce(words, array())").alias("words"))
    assert sorted(map(tuple, trie.prefix_trie(found).collect()), key=str) == nodes_of(given)


def test_trie_without_conversations(spark):
    none = spark.createDataFrame([(None, 1, "user", "belongs to no conversation")],
                                 "conv_id long, turn int, role string, text string")
    assert trie.prefix_trie(trie.paths(none)).count() == 0


def repaired_by_search(rows):
    """Cost, edits and turns of the cheapest repair, by trying all edits."""
    best = None
    options = []
    for role, text, fault in rows:
        late = 3 * (fault == "truncated")
        keep = [] if fault in ("blank", "duplicate") else [
            (late, "K", (role, text)), (3 + late, "R", ("user", text)), (3 + late, "R", ("assistant", text))]
        options.append([(4, "D", None), *keep])
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    for chosen in product(*options):
        for before in product(inserts, repeat=len(rows) + 1):
            cost = sum(c for c, *_ in chosen) + 3 * sum(map(len, before))
            if best and cost > best[0]:
                continue
            audit, out = "", []
            for extra, edit in zip(before, (*chosen, None)):
                audit += "I" * len(extra)
                out += [(r, "") for r in extra]
                if edit:
                    audit += edit[1]
                    out += [edit[2]] if edit[2] else []
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = min(best or (cost, audit, out), (cost, audit, out))
    return best


def test_repairs_equal_all_edits_tried(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "HELD", 200)  # so that choices go to the file, too
    rng = random.Random(3)
    texts = ["Fine.", "Is it?", "cut off", "", " \n", "Other.  ", None]  # made up for the test
    given, rows = {}, []
    for c in range(120):
        turns = sorted(rng.choices(range(8), k=rng.choice((1, 2, 3, 4))))
        given[c] = sorted((t, rng.choice(["system", "user", "assistant", "tool", ""]), rng.choice(texts) or "") for t in turns)
        rows += [(c, t or None, r or None, x or None) for t, r, x in given[c]]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("fault", F.lit(1))
    found = {r.conv_id: r for r in turn_repair.reports(df.repartition(3)).collect()}
    written = {}
    for r in turn_repair.repaired_turns(df).orderBy("conv_id", "turn").collect():
        written.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found.keys() == given.keys()
    for c, turns in given.items():
        seen, marked = set(), []
        for _, role, text in turns:
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else "truncated" if text.strip()[-1] not in ".!?" else "")
            seen.add((role, text))
            marked.append((role, text, fault))
        cost, audit, out = repaired_by_search(marked)
        numbers = {t for t, *_ in turns if t}
        initials = [r[:1] for _, r, _ in turns]
        assert tuple(found[c])[1:] == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(f == name for *_, f in marked) for name in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()), turns
        assert written.get(c, []) == out


def test_repair_of_a_giant_conversation_and_none(spark):
    rows = spark.range(120_000).selectExpr(
        "7 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    (found,) = turn_repair.reports(rows).collect()
    assert (found.cost, found.gaps, found.audit) == (0, 0, "K" * 120_000)
    assert turn_repair.reports(rows.limit(0)).count() == 0
