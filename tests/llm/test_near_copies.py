"""Groups of near copies against brute force: hashes by Spark's own function, all pairs compared."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractml.llm.gray_index import linked_rows, near_copies, near_prints, simhash
from tractml.llm.staging import components


def grouped(prints, radius):
    """The first row that each row is linked with, by comparing all pairs."""
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= radius) for p in prints]
    label, before = np.arange(len(prints)), None
    while before is None or (label != before).any():
        before, label = label, np.array([label[x].min() for x in near])
    return label


def clusters(seed, centers=12, members=80):
    """Made-up fingerprints around some centres, up to nine bits away."""
    rng = np.random.default_rng(seed)
    middle = rng.integers(0, 2**63, centers, dtype=np.uint64) * np.uint64(2)
    around = [np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (k, members), dtype=np.uint64), 0)
              ^ rng.choice(middle, members) for k in (1, 2, 3, 5, 9)]
    return np.unique(np.concatenate([middle, *around]))


def gray_sorted(prints):
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return prints[np.argsort(rank)]


@pytest.mark.parametrize("seed", range(8))
def test_index_equals_all_pairs(seed):
    prints = gray_sorted(clusters(seed))
    assert (linked_rows(np.zeros(len(prints), np.int64), prints, 4) == grouped(prints, 4)).all()


@pytest.mark.parametrize("largest", [40, 1 << 16])
def test_divided_groups_lose_no_link(spark, largest):
    prints = clusters(99).view(np.int64)
    rows = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long").repartition(5)
    found = dict(components(near_prints(rows, 4, largest)).toPandas().itertuples(index=False))
    label = grouped(prints.view(np.uint64), 4)
    for i, p in enumerate(prints):
        assert found.get(p, p) == min(prints[label == label[i]])


def test_fingerprints_equal_those_of_the_builtin_hash(spark):
    rng = random.Random(5)
    words = ["Ab", "cD", "é", "\U0001F600", "x" * 50, "don't", "İI"]
    texts = ["".join(rng.choice(words) + rng.choice(" \t\n\x0b\f\r  ") for _ in range(n)) for n in (0, 1, 3, 4, 5, 40, 900)]
    texts += ["   ", "a a a a a a a", "very long " * 150_000]
    for text in texts:
        parts = text.encode().lower().split()
        runs = [b" ".join(parts[i:i + 4]).decode() for i in range(max(1, len(parts) - 3))] if parts else []
        counted = {}
        for run in runs:
            counted[run] = counted.get(run, 0) + 1
        hashes = [r.h for r in spark.createDataFrame(list(counted.items()) or [("", 0)], "s string, n int")
                  .select(F.xxhash64("s").alias("h")).collect()]
        bits = sum(1 << b for b in range(64) if 2 * sum(
            n for h, n in zip(hashes, counted.values()) if h >> b & 1) > len(runs))
        assert simhash(text.encode()) % 2**64 == bits, text[:40]


def test_documents_with_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base), (3, base + " more"), (3, base), (9, base.upper()), (None, base), (7, None), (8, ""), (6, " \n"),
            (1, "something else entirely, of seven words"), (2, "x" * 3_000_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as fingerprint", "2 as n", "3 as component", "4 as mask", "5 as a")
    found = near_copies(docs.repartition(3))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    groups = sorted((r.doc_id or 0, r.component_id) for r in found.collect())
    assert groups == [(0, 3), (1, 1), (2, 2), (3, 3), (3, 3), (5, 3), (6, 6), (7, 6), (8, 6), (9, 3)]
    assert near_copies(docs.limit(0)).count() == 0
