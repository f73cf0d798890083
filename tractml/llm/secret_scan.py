"""Secrets in texts: known formats, and strings whose characters look random."""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractml.llm.words import SLICE_BYTES, text_bytes

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")

#: Candidates for the entropy test: runs of these characters, at least WINDOW long.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]+")
_IN_CANDIDATE = np.array([bool(re.match(r"[A-Za-z0-9+/_=-]", chr(b))) if b < 128 else False for b in range(256)])
WINDOW = 20
#: Least entropy of a window in bits per character, by the characters a candidate is made of.
LEAST_ENTROPY = {"digits and a-f": 3.0, "letters and digits": 3.7, "base64": 3.9}
#: Harmless strings that look random: UUIDs, and runs in the order of the alphabet or keyboard.
UUID = re.compile(r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])")
ORDERED = re.compile(r"(?i)abcdefgh|01234567|qwertyui")


def character_class(text: str) -> str | None:
    """The class whose threshold holds for a candidate; None if it has no digit or no letter."""
    if text.isdigit() or not any(c.isdigit() for c in text) or not any(c.isalpha() for c in text):
        return None
    if re.fullmatch("[0-9a-fA-F]+", text):
        return "digits and a-f"
    return "letters and digits" if text.isalnum() else "base64"


def random_looking(text: str, least: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Spans whose windows of ``window`` characters have at least ``least`` bits of entropy.

    The window moves by one character; only the counts of the characters that leave and
    enter it change. Windows that hold a whole harmless run don't count. Those that overlap
    or touch make one span.
    """
    term = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    harmless = [m.span() for m in ORDERED.finditer(text)][::-1]
    counts: dict[str, int] = {}
    total, begin, end = 0.0, -1, -1
    for i, c in enumerate(text):
        first = i - window + 1
        if first > 0:
            n = counts[text[first - 1]] = counts[text[first - 1]] - 1
            total += term[n] - term[n + 1]
        n = counts[c] = counts.get(c, 0) + 1
        total += term[n] - term[n - 1]
        while harmless and harmless[-1][0] < first:
            harmless.pop()
        if first >= 0 and log2(window) - total / window >= least - 1e-9 and not (harmless and harmless[-1][1] <= i + 1):
            if first > end:
                if end >= 0:
                    yield begin, end
                begin = first
            end = i + 1
    if end >= 0:
        yield begin, end


def _unknown(known: bytearray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The parts of a span without known characters that are long enough for a window."""
    while start < end:
        stop = known.find(1, start, end)
        stop = end if stop < 0 else stop
        if stop - start >= WINDOW:
            yield start, stop
        start = known.find(0, stop, end) if stop < end else end
        if start < 0:
            return


def secrets_in(text: str, long_runs: bool = True) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret in a text, by start and then kind.

    Without ``long_runs`` only assignments are looked for: every other kind needs a run of
    WINDOW or more candidate characters.
    """
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if long_runs:
        known = bytearray(len(text))  # 1 for each character of a known format or a UUID

        def mark(start: int, end: int) -> None:
            known[start:end] = b"\1" * (end - start)

        for start, end, _ in found:
            mark(start, end)
        for run in CANDIDATE.finditer(text):
            if len(run[0]) < WINDOW:
                continue
            at = run.start()
            for kind, pattern, least in (("access", ACCESS, 20), ("hex", HEX, 24)):
                for m in pattern.finditer(run[0]):
                    if len(m[0]) >= least:
                        found.append((at + m.start(), at + m.end(), kind))
                        mark(*found[-1][:2])
            for m in UUID.finditer(run[0]):
                mark(at + m.start(), at + m.end())
            for start, end in _unknown(known, *run.span()):
                part = text[start:end]
                if kind := character_class(part):
                    found += [(start + a, start + b, "entropy") for a, b in random_looking(part, LEAST_ENTROPY[kind])]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def _rows_with_long_runs(texts: pa.Array) -> np.ndarray:
    """Whether each text has a run of WINDOW or more candidate characters."""
    data, at = text_bytes(texts)
    found = np.zeros(len(texts), dtype=bool)
    step = SLICE_BYTES
    for lo in range(int(at[0]), int(at[-1]), step):
        part = _IN_CANDIDATE[data[lo:lo + step + WINDOW]]  # overlapping, for runs across a cut
        edges = np.flatnonzero(np.diff(part, prepend=False, append=False))
        starts = edges[::2][edges[1::2] - edges[::2] >= WINDOW] + lo
        found[np.searchsorted(at, starts, side="right") - 1] = True
        # A run may begin in one text and go on in the next one.
        ends = edges[1::2][edges[1::2] - edges[::2] >= WINDOW] + lo - 1
        for a, b in zip(starts, ends):
            i, j = np.searchsorted(at, (a, b), side="right") - 1
            found[i:j + 1] = True
    return found


def secret_spans(docs: DataFrame) -> DataFrame:
    """All secrets of each document: (doc_id, spans of kind, start, end).

    ``docs`` has doc_id and text; other columns are ignored. Positions count code points,
    ends are exclusive. Kinds: ``assign`` (a named value such as ``token = ...``),
    ``access`` (access key ids), ``hex`` (long hexadecimal strings) and ``entropy`` (other
    random-looking strings; what touches a known secret is looked at by itself). Null and
    empty texts have an empty list.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in batches:
            texts = batch.column(1)
            rows = [[{"kind": k, "start": a, "end": b} for a, b, k in secrets_in(t.as_py() or "", bool(long))]
                    for t, long in zip(texts, _rows_with_long_runs(texts))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, spans)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<kind string, start long, end long>>")
