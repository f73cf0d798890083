"""Plain-Python statement of the survey CSV rules, used to check the Spark parser.

It walks each file line by line with a character-level CSV reader, so it shares no code
or regular expressions with the library.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

FEATURES = ["CRIM", "ZN", "INDUS", "CHAS", "NOX", "RM", "AGE", "DIS", "RAD", "TAX",
            "PTRATIO", "B", "LSTAT"]
COLUMNS = ["tract_id", *FEATURES, "PRICE"]
INTEGER = {"tract_id", "CHAS", "RAD", "TAX"}
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def clean(line: str) -> str:
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def split_csv(line: str) -> list[str] | None:
    """Fields with quotes removed; None when a quote is left open."""
    if line.count('"') % 2:
        return None
    fields, cur, i, n = [], [], 0, len(line)
    while True:
        # Skip spaces before a quoted field.
        j = i
        while j < n and line[j] == " ":
            j += 1
        if j < n and line[j] == '"':
            k = j + 1
            buf = []
            while k < n:
                if line[k] == '"':
                    if k + 1 < n and line[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    break
                buf.append(line[k])
                k += 1
            k += 1
            m = k
            while m < n and line[m] == " ":
                m += 1
            if m == n or line[m] == ",":
                fields.append("".join(buf).strip())
                if m == n:
                    return fields
                i = m + 1
                continue
        # Unquoted field (or a quote not closing at a field end): up to the next comma.
        k = line.find(",", i)
        raw = line[i:] if k < 0 else line[i:k]
        fields.append(raw.strip())
        if k < 0:
            return fields
        i = k + 1


def parse_value(cell: str | None, col: str):
    """(value, ok)."""
    if cell is None:
        return None, True
    low = cell.lower()
    if low in ("", "na", "null"):
        return None, True
    if low == "nan":
        return (None if col in INTEGER else float("nan")), True
    if not NUMBER.fullmatch(cell):
        return None, False
    if col in INTEGER:
        from decimal import Decimal

        d = Decimal(cell)
        if d != d.to_integral_value():
            return None, False
        v = int(d)
        limit = 2**63 if col == "tract_id" else 2**31
        if not -limit <= v < limit:
            return None, False
        return v, True
    return float(cell), True


def parse_lines(rows):
    """rows: iterable of (file_name, line_no, line). Returns (ingested, quarantined)
    as dicts keyed by (file_name, line_no)."""
    by_file = defaultdict(list)
    for f, n, line in rows:
        by_file[f].append((n, line))
    ingested, quarantined = {}, {}
    for f, lines in by_file.items():
        lines.sort()
        header = None
        for n, line in lines:
            if n == 1:
                header = [h.strip() for h in clean(line).split(",")]
        if header is None:
            continue
        lower = [h.lower() for h in header]
        pos = {c: (lower.index(c.lower()) if c.lower() in lower else None) for c in COLUMNS}
        for n, line in lines:
            if n == 1:
                continue
            text = clean(line)
            if text == "":
                continue
            fields = split_csv(text)
            if fields is None or len(fields) != len(header):
                quarantined[(f, n)] = ("field_count", line)
                continue
            out, ok = {}, True
            for c in COLUMNS:
                cell = fields[pos[c]] if pos[c] is not None else None
                v, good = parse_value(cell, c)
                ok = ok and good
                out[c] = v
            if ok:
                ingested[(f, n)] = out
            else:
                quarantined[(f, n)] = ("bad_value", line)
    return ingested, quarantined


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


WHOLE = re.compile(r"[+-]?\d+")


def infer_types(rows):
    """{(file_name, position): (column_name, type)} by the inference rules."""
    by_file = defaultdict(list)
    for f, n, line in rows:
        by_file[f].append((n, line))
    out = {}
    for f, lines in by_file.items():
        header = None
        for n, line in lines:
            if n == 1:
                header = [h.strip() for h in clean(line).split(",")]
        if header is None:
            continue
        cells = [[] for _ in header]
        for n, line in lines:
            if n == 1:
                continue
            text = clean(line)
            if text == "":
                continue
            fields = split_csv(text)
            if fields is None or len(fields) != len(header):
                continue
            for i, cell in enumerate(fields):
                if cell != "":
                    cells[i].append(cell)
        for i, name in enumerate(header):
            vals = cells[i]
            if not vals:
                kind = "string"
            elif all(WHOLE.fullmatch(v) and -2**31 <= int(v) < 2**31 for v in vals):
                kind = "int"
            elif all(WHOLE.fullmatch(v) and -2**63 <= int(v) < 2**63 for v in vals):
                kind = "bigint"
            elif all(NUMBER.fullmatch(v) or v == "NaN" for v in vals):
                kind = "double"
            else:
                kind = "string"
            out[(f, i)] = (name, kind)
    return out
