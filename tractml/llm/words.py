"""Vectorised words and word n-grams of Arrow text columns.

Text is hashed straight from the Arrow buffer: one pass of array operations over about a
megabyte of bytes at a time, so memory stays bounded however long a text or a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: Everything but the space and the control characters tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Digits, letters and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of consecutive rows: row ``first + i`` has words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte positions counted from the start of row ``first``.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


_powers = np.ones((2, 1), dtype=np.uint64)


def powers_to(n: int) -> np.ndarray:
    """Powers 0 to n or more of the hash base, and those of its inverse."""
    global _powers
    if _powers.shape[1] <= n:
        steps = np.full((2, max(n, SLICE_BYTES) + 1), 1, dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = np.uint64(_BASE), np.uint64(_BASE_INVERSE)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def _hash_slice(data: np.ndarray, rows: np.ndarray, word: np.ndarray, codes: np.ndarray):
    """Start, end and hash of each word; ``rows`` are positions where a new text begins."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begin, end = rows[rows < n], rows[rows > 0] - 1
    first[begin], last[end] = inside[begin], inside[end]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = powers_to(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers[0, :n], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers[1, starts]
    return starts, ends, mix(hashes + (ends - starts).astype(np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), at


def words_of(texts: pa.Array, word: np.ndarray = NOT_SPACE, lower: bool = False) -> Iterator[Words]:
    """Words of all rows, some rows at a time.

    ``word`` tells which bytes belong to words. With ``lower``, A-Z count as a-z.
    """
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    data, at = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + SLICE_BYTES, side="right")) - 1)
        lo, hi = int(at[i]), int(at[j])
        parts = []
        while True:
            cut = hi
            if hi - lo > 2 * SLICE_BYTES:  # one long text: cut it between words
                gap = ~word[data[lo + SLICE_BYTES:hi]]
                cut = lo + SLICE_BYTES + int(gap.argmax()) if gap.any() else hi
            rows = at[i:j + 1] - lo
            s, e, h = _hash_slice(data[lo:cut], rows[(rows >= 0) & (rows <= cut - lo)], word, codes)
            parts.append((s + (lo - at[i]), e + (lo - at[i]), h))
            lo = cut
            if lo >= hi:
                break
        starts, ends, hashes = (np.concatenate(x) for x in zip(*parts))
        yield Words(i, np.searchsorted(starts, at[i:j + 1] - at[i]), hashes, starts, ends)
        i = j


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words; the run that starts at word i is at index i."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(len(hashes) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        total += hashes[k:len(hashes) - n + 1 + k] * _PLACE[k]
    return mix(total)
