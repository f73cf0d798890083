"""SimHash fingerprints of documents and a search for all within a Hamming radius."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
#: What stands between words: ASCII other than digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def fingerprints(texts: DataFrame, keys: list[str], words: int = 3) -> DataFrame:
    """One 64-bit SimHash for each row of ``texts`` (``keys`` and ``text``).

    Terms are runs of ``words`` words, lower-cased. Each occurrence of a term votes on
    every bit by its hash, so a term weighs as often as it occurs. A bit is set if most
    votes are for it. Returns ``keys`` and ``fingerprint``; equal texts have equal ones,
    and a text without words, or null, has 0. Rows that repeat a key vote together.
    """
    split = F.filter(F.split(F.lower("text"), NOT_WORD), lambda w: w != "")
    terms = F.transform("words", lambda w, i: F.xxhash64(
        w, *(F.get("words", i + k) for k in range(1, words))))
    votes = texts.select(*keys, split.alias("words")).select(*keys, F.explode_outer(terms).alias("h"))
    # Two 32-bit counters share each sum: bits k and k + 32 of the hashes.
    pair = F.lit(1 << 32 | 1)
    sums = votes.groupBy(*keys).agg(F.count("h").alias("n"), *(
        F.sum(F.shiftrightunsigned("h", k).bitwiseAND(pair)).alias(f"s{k}") for k in range(BITS // 2)))

    def bit(k: int) -> Column:
        s = F.col(f"s{k % 32}")
        votes_for = F.shiftrightunsigned(s, 32) if k >= 32 else s.bitwiseAND(F.lit((1 << 32) - 1))
        value = 1 << k if k < 63 else -(1 << 63)
        return F.when(2 * votes_for > F.col("n"), F.lit(value)).otherwise(F.lit(0).cast("long"))

    return sums.select(*keys, reduce(Column.bitwiseOR, map(bit, range(BITS))).alias("fingerprint"))


def distance(a: str, b: str) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits, 0 to 1; unrelated texts are near one half."""
    return 1 - distance(a, b) / BITS


def as_text(fingerprint: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``radius`` bits.

    ``queries`` and ``index`` have a column ``fingerprint``; repeated ones count once.
    The bits are cut into ``radius + spare`` blocks. Two fingerprints in the radius agree
    in at least ``spare`` whole blocks, so one table for every choice of ``spare`` blocks,
    keyed by their bits, holds each such pair in one bucket. More spare blocks make more
    tables with smaller buckets. Returns (query, fingerprint, distance).
    """
    blocks = radius + spare
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << hi) - (1 << lo) for lo, hi in chosen)
             for chosen in combinations(list(zip(edges, edges[1:])), spare)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))
        return (df.select("fingerprint").where("fingerprint is not null").distinct()
                .select(F.col("fingerprint").alias(name), F.posexplode(keys).alias("table", "bucket")))

    return (tables(queries, "query").join(tables(index, "fingerprint"), ["table", "bucket"])
            .withColumn("distance", distance("query", "fingerprint"))
            .where(F.col("distance").between(1, radius))
            .select("query", "fingerprint", "distance").distinct())
