"""Pseudonyms for personal data that keep its format.

Card, account, social security and phone numbers, dates, network and mail addresses are
found by format and check digits. Each is numbered within all values of its format, and a
keyed Feistel permutation of these numbers gives its pseudonym. Equal values therefore
get equal pseudonyms in every document, different ones stay different, and only the key
leads back.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from datetime import date, timedelta
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

ROUNDS = 8


class Permutation:
    """Keyed permutation of 0 .. size - 1 for any size and purpose."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()

    def _round(self, purpose: str, i: int, value: int, modulus: int) -> int:
        data = f"{purpose}:{i}:{value}".encode()
        wide = (modulus.bit_length() + 7) // 8 + 8  # so many bytes that the remainder is even
        stream = b"".join(hashlib.blake2b(data + bytes([n]), key=self.key).digest() for n in range(wide // 64 + 1))
        return int.from_bytes(stream[:wide], "big") % modulus

    def __call__(self, value: int, size: int, purpose: str, back: bool = False) -> int:
        """The place of ``value``; with ``back``, the value that has this place.

        The Feistel network permutes a square of numbers just larger than ``size``.
        Values that land outside go through it again until one is inside.
        """
        side = isqrt(size - 1) + 1 if size > 1 else 1
        purpose = f"{purpose}:{size}"
        while True:
            left, right = divmod(value, side)
            for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    left, right = (right - self._round(purpose, i, left, side)) % side, left
                else:
                    left, right = right, (left + self._round(purpose, i, right, side)) % side
            value = left * side + right
            if value < size:
                return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an international account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def _refill(shape: str, characters: str) -> str:
    """``shape`` with its letters and digits replaced by ``characters`` in order."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _permuted(permute: Permutation, text: str, purpose: str, back: bool) -> str:
    """ASCII digits, capitals and small letters permuted among texts of the same pattern."""
    first = ["0" if c in "0123456789" else "A" if "A" <= c <= "Z" else "a" if "a" <= c <= "z" else "" for c in text]
    value, size = 0, 1
    for c, f in zip(text, first):
        if f:
            base = 10 if f == "0" else 26
            value, size = value * base + ord(c) - ord(f), size * base
    value = permute(value, size, purpose + ":" + "".join(f or c for c, f in zip(text, first)), back)
    out = []
    for c, f in zip(reversed(text), reversed(first)):
        if f:
            value, digit = divmod(value, 10 if f == "0" else 26)
            c = chr(ord(f) + digit)
        out.append(c)
    return "".join(reversed(out))


def _card(m, permute, back):
    digits = re.sub("[ -]", "", m[0])
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = _permuted(permute, digits[:-1], "card", back)
    return _refill(m[0], body + luhn_digit(body))


def _iban(m, permute, back):
    plain = m[0].replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if iban_check(country, account) != check:
        return None
    account = _permuted(permute, account, "iban" + country, back)
    return _refill(m[0], country + iban_check(country, account) + account)


def _social(m, permute, back):
    area, group, serial = map(int, m[0].split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    n = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    n, serial = divmod(permute(n, 898 * 99 * 9999, "social", back), 9999)
    area, group = divmod(n, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _address(m, permute, back):
    parts = [int(x) for x in m[0].split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(parts, "big"), 2**32, "address", back).to_bytes(4, "big")))


def _phone(m, permute, back):
    """All digits but the first, however they are grouped; without a country code, that of
    the numbering plan with ten digits, 1, is meant."""
    digits = re.sub("[^0-9]", "", m[0])
    if short := not m[0].startswith("+"):
        digits = "1" + digits
    return _refill(m[0], (digits[0] + _permuted(permute, digits[1:], "phone", back))[short:])


def _mail(m, permute, back):
    return _permuted(permute, m[1], "mail" + m[2].lower(), back) + m[2]


#: Days that dates are permuted among.
FIRST_DAY, DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days


def _date(m, permute, back, late: bool = False):
    """A date of the same format: parts of one digit stay so, and with ``late``, for dates
    that only a day beyond 12 tells from others, the day is beyond 12 again."""

    def fits(day: date) -> bool:
        return (day.day > 12 or not late) and (day.day < 10 or len(m["d"]) > 1) and (day.month < 10 or len(m["m"]) > 1)

    try:
        day = date(int(m["y"]), int(m["m"]), int(m["d"]))
    except ValueError:
        return None
    if not 0 <= (day - FIRST_DAY).days < DAYS or not fits(day):
        return None
    while True:  # dates of another format are passed over
        day = FIRST_DAY + timedelta(permute((day - FIRST_DAY).days, DAYS, "date", back))
        if fits(day):
            break
    part = {"y": f"{day.year:04d}", "m": str(day.month).zfill(len(m["m"])), "d": str(day.day).zfill(len(m["d"]))}
    return m["gap"].join(part[x] for x in sorted(part, key=m.start))


def _late_date(m, permute, back):
    return _date(m, permute, back, late=True)


#: Kinds of personal data in the order in which they are looked for: format and pseudonym.
#: A value that fails its check stays as it is and may still be of a later kind.
KINDS = {
    "mail": (r"([A-Za-z0-9][A-Za-z0-9._%+-]{0,63})(@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63})", _mail),
    "iban": (r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
             _iban),
    "card": (r"(?<![A-Za-z0-9])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
             r"|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![A-Za-z0-9])", _card),
    "phone": (r"(?<![A-Za-z0-9])(\+[0-9]{1,3}[ .-]?)((?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4})(?![A-Za-z0-9])",
              _phone),
    "national phone": (r"(?<![A-Za-z0-9+])()(\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\3[0-9]{4})(?![A-Za-z0-9])",
                       _phone),
    "social": (r"(?<![A-Za-z0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])", _social),
    "address": (r"(?<![A-Za-z0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![A-Za-z0-9]|\.[0-9])", _address),
    "date": (r"(?<![A-Za-z0-9/.-])(?P<y>[0-9]{4})(?P<gap>[/.-])(?P<m>[0-9]{1,2})(?P=gap)(?P<d>[0-9]{1,2})(?![0-9/-])", _date),
    "day first": (r"(?<![A-Za-z0-9/.-])(?P<d>[0-9]{1,2})(?P<gap>[.-])(?P<m>[0-9]{1,2})(?P=gap)(?P<y>[0-9]{4})(?![0-9/-])",
                  _date),
    "month first": (r"(?<![A-Za-z0-9/.-])(?P<m>[0-9]{1,2})(?P<gap>/)(?P<d>[0-9]{1,2})/(?P<y>[0-9]{4})(?![0-9/-])", _date),
    "day first with slashes": (
        r"(?<![A-Za-z0-9/.-])(?P<d>[0-9]{2})(?P<gap>/)(?P<m>[0-9]{1,2})/(?P<y>[0-9]{4})(?![0-9/-])", _late_date),
}
KINDS = {kind: (re.compile(pattern), pseudonym) for kind, (pattern, pseudonym) in KINDS.items()}
ANY = re.compile("[0-9@]")


def pseudonymized(text: str, permute: Permutation, back: bool = False) -> tuple[str, list[tuple[int, int, str]]]:
    """A text with pseudonyms, and (start, end, kind) of what they replace in the given one.

    With ``back``, pseudonyms are turned into the original values again.
    """
    if not ANY.search(text):
        return text, []
    found: list[tuple[int, int, str, str]] = []
    taken = bytearray(len(text))  # 1 for each character that is replaced
    for kind, (pattern, pseudonym) in KINDS.items():
        if kind == "mail" and "@" not in text:
            continue
        for m in pattern.finditer(text):
            if taken.find(1, m.start(), m.end()) < 0:
                if (new := pseudonym(m, permute, back)) is not None:
                    found.append((m.start(), m.end(), kind, new))
                    taken[m.start():m.end()] = b"\1" * (m.end() - m.start())
    found.sort()
    parts, at = [], 0
    for start, end, _, new in found:
        parts += [text[at:start], new]
        at = end
    return "".join([*parts, text[at:]]), [x[:3] for x in found]


def key_of(spark: SparkSession) -> bytes:
    """The key in the setting ``spark.tractml.pseudonymKey``, or a new random one.

    Set it to keep pseudonyms equal from run to run; a random key is never stored.
    """
    given = spark.conf.get("spark.tractml.pseudonymKey", None)
    return given.encode() if given else secrets.token_bytes(32)


def without_personal_data(docs: DataFrame, key: bytes, report: str = "replaced") -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and a column ``report`` that lists them.

    ``report`` has kind, start and end (exclusive, in code points of the given text) of
    each value. Every other column stays as it is; one named ``report`` is overwritten.
    Null texts stay null. The same ``key`` gives the same pseudonyms in every run.
    """
    columns = [c for c in docs.columns if c != report]
    at = columns.index("text")
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    permute = Permutation(key)

    def replace(batches):
        for batch in batches:
            texts, replaced = [], []
            for text in batch.column(at):
                new, found = pseudonymized(text.as_py() or "", permute)
                texts.append(new if text.is_valid else None)
                replaced.append([{"kind": k, "start": a, "end": b} for a, b, k in found])
            out = list(batch.columns)
            out[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*out, pa.array(replaced, spans)], [*columns, report])

    schema = docs.select(*columns).schema.add(
        report, DataType.fromDDL("array<struct<kind string, start long, end long>>"))
    return docs.select(*columns).mapInArrow(replace, schema)
