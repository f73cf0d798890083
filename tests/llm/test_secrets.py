"""Secrets in texts against each rule applied by itself. All credentials here are made up."""

from __future__ import annotations

import random
from math import log2

import pytest

from tractml.llm.secret_scan import ACCESS, ASSIGN, HEX, LEAST_ENTROPY, ORDERED, WINDOW, random_looking, secrets_in

KEY = "wJalrXUtnFEMI7K8MDENGbPxRfiCYzQ3vT5sLp1H"  # made up
LONG_KEY = "q7Zk2" * 3 + KEY


def covered(text, least):
    """Characters in windows that look random, each window counted anew."""
    found = set()
    for i in range(len(text) - WINDOW + 1):
        part = text[i:i + WINDOW]
        entropy = -sum(part.count(c) / WINDOW * log2(part.count(c) / WINDOW) for c in set(part))
        if entropy >= least - 1e-9 and not ORDERED.search(part):
            found |= set(range(i, i + WINDOW))
    return found


@pytest.mark.parametrize("seed", range(40))
def test_windows_equal_counting_anew(seed):
    rng = random.Random(seed)
    parts = [rng.choice("aA0-/") * rng.randint(1, 50) if rng.random() < 0.4 else rng.choice(["abcdefgh", "01234567", KEY])
             if rng.random() < 0.4 else "".join(rng.choices("abcXYZ0123456789+/", k=rng.randint(1, 40))) for _ in range(6)]
    text = "".join(parts)
    for least in LEAST_ENTROPY.values():
        spans = list(random_looking(text, least))
        assert {i for a, b in spans for i in range(a, b)} == covered(text, least)
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


@pytest.mark.parametrize("length", range(1, 51))
def test_runs_of_one_character(length):
    assert secrets_in("v2" + "-" * length) == []
    assert secrets_in("A" * length + "1b") == []


def test_secrets_that_touch_known_or_harmless_ones():
    access = "AKIA" + "ABCDEFGHJK234567"
    assert secrets_in(f"{access}/{KEY}") == [(0, 20, "access"), (20, 61, "entropy")]
    assert [x[2] for x in secrets_in("0123456789abcdef" * 2 + "_" + KEY)] == ["hex", "entropy"]
    assert secrets_in("123e4567-e89b-12d3-a456-426614174000") == []
    assert [x[2] for x in secrets_in("abcdefgh" + LONG_KEY)] == ["entropy"]


def test_known_formats_equal_their_patterns_alone():
    rng = random.Random(11)
    pieces = ["password = ", "Token:'", "api_key=", "hunter2", KEY, "AKIA" + "Z" * 16, "f" * 23, "0a" * 12, "é", " ", "\n", '"', "."]
    for _ in range(500):
        text = "".join(rng.choices(pieces, k=8))
        expected = {(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6}
        expected |= {(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20}
        expected |= {(m.start(), m.end(), "hex") for m in HEX.finditer(text) if len(m[0]) >= 24}
        assert {x for x in secrets_in(text) if x[2] != "entropy"} == expected
