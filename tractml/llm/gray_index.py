"""Groups of near copies by SimHash, found with a hierarchical index in Gray order.

In Gray order neighbours differ in few bits, so a run of sorted fingerprints shares most of
them. The index keeps those shared bits once for each run, and for each run of runs above
it. Two runs are compared by their shared bits alone: if these already differ in too many
places, no member of one is near any of the other, and the whole pair is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tractml.llm.staging import components, staged
from tractml.llm.words import SLICE_BYTES

BITS = 64
SEED = 42
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Fingerprints that one task compares at a time; larger groups are divided further.
LARGEST_GROUP = 1 << 16
#: Runs of the index below one node.
FAN = 8
#: Pairs of nodes that are looked at in one step.
STEP = 1 << 12
#: Fingerprints held by more than one in this many documents are looked up without a shuffle.
HOT_SHARE = 1000


def _blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lower case, about a megabyte at a time."""
    at = 0
    while at < len(text):
        gap = SPACE.search(text, at + SLICE_BYTES)  # no word is cut
        end = gap.start() if gap else len(text)
        yield text[at:end].lower().split()
        at = end


def simhash(text: bytes, words: int = 4) -> int:
    """The SimHash of a UTF-8 text over its runs of ``words`` words, as a signed number.

    A bit is set if over half of the runs' hashes have it. Repeated runs vote each time; a
    text of fewer words has its whole sequence as one run, and one without words has 0.
    """
    votes, n, tail = np.zeros(BITS, dtype=np.int64), 0, []

    def vote(parts: list[bytes], length: int) -> None:
        nonlocal votes, n
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        ends = np.cumsum(sizes + 1) - 1
        starts = (ends - sizes)[:len(parts) - length + 1].tolist()
        runs = map(b" ".join(parts).__getitem__, map(slice, starts, ends[length - 1:].tolist()))
        hashes = np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64, len(starts))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        n += len(starts)

    for block in _blocks(text):
        parts = tail + block
        if len(parts) >= words:
            vote(parts, words)
        tail = parts[-(words - 1):] if words > 1 else []
    if not n and tail:
        vote(tail, len(tail))
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def simhashes(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of each row of ``docs`` (doc_id, text); null counts as empty."""

    def hashed(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = [simhash(t.as_py() or b"", words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(hashed, f"doc_id {id_type}, fingerprint long")


def gray_rank(bits: Column) -> Column:
    """The place of a bit pattern in Gray order: each bit is the parity of those from it up."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits.bitwiseXOR(F.shiftrightunsigned(bits, shift))
    return bits


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _divided(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` blocks of its open bits added."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    edges = [len(free) * i // parts for i in range(parts + 1)]
    return [mask | sum(1 << b for b in free[lo:hi]) for lo, hi in zip(edges, edges[1:])]


def _groups(prints: DataFrame, radius: int, largest: int) -> DataFrame:
    """``prints`` dealt into groups (mask, key) that agree on the bits of a mask.

    Fingerprints that differ in up to ``radius`` bits agree on at least one of
    ``radius + 1`` blocks of bits, so each such pair meets in a group. A group of more than
    ``largest`` is divided in the same way by the bits still open. That ends: all members
    of a group are different, and each time fewer bits are left in which they can differ.
    """
    spark = prints.sparkSession
    key = F.col("fingerprint").bitwiseAND(F.col("mask"))
    level, masks, done = prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), [0], None
    while True:
        finer = [(_signed(m), _signed(f)) for m in masks for f in _divided(m, radius + 1)]
        masks = sorted({f % (1 << BITS) for _, f in finer})
        level = (level.join(F.broadcast(spark.createDataFrame(finer, "mask long, finer long")), "mask")
                 .select("fingerprint", F.col("finer").alias("mask")).withColumn("key", key))
        large = staged(level.groupBy("mask", "key").count().where(F.col("count") > largest)
                       .select("mask", "key"), "large-groups")
        if large.isEmpty() or min(BITS - m.bit_count() for m in masks) <= radius:
            return level if done is None else done.union(level)
        small = level.join(large, ["mask", "key"], "left_anti").select("fingerprint", "mask", "key")
        done = small if done is None else done.union(small)
        level = staged(level.join(large, ["mask", "key"], "left_semi").select("fingerprint", "mask"), "divided")


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> bool:
    """Give rows ``a`` and ``b``, and all rows that share their labels, the smaller label.

    Tells whether any label has changed.
    """
    changed = False
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return changed
        changed = True
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _padded(values: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``size`` values; the last value is repeated to fill up."""
    return np.pad(values, (0, -len(values) % size), mode="edge").reshape(-1, size)


def linked_rows(group: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row that it is linked with, directly or through others.

    ``prints`` are sorted by ascending ``group`` and then in Gray order. All links within a
    group count. Each level of the index holds, for every run of rows, the first and last
    group and the bits that all and that some of them have. A pair of runs is opened only if
    its shared bits differ in at most ``radius`` places and it can still link anything new.
    """
    rows = _padded(prints, FAN)
    levels = [(_padded(group, FAN)[:, 0], _padded(group, FAN)[:, -1],
               np.bitwise_and.reduce(rows, 1), np.bitwise_or.reduce(rows, 1))]
    while len(levels[-1][0]) > 1:
        first, last, every, some = (_padded(x, FAN) for x in levels[-1])
        levels.append((first[:, 0], last[:, -1], np.bitwise_and.reduce(every, 1), np.bitwise_or.reduce(some, 1)))
    label, spans = np.arange(len(prints)), {}  # spans: least and greatest label of each run, by level
    below = np.arange(FAN)
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        first, last, every, some = levels[level]
        if level not in spans:
            names = _padded(label, FAN ** (level + 1))
            spans[level] = names.min(1), names.max(1)
        low, high = spans[level]
        new = (low[a] != high[b]) | (low[b] != high[a])
        least = np.bitwise_count((every[a] & ~some[b]) | (every[b] & ~some[a]))
        kept = new & (last[a] >= first[b]) & (least <= radius)
        a, b = a[kept], b[kept]
        if not level:
            near = np.bitwise_count(rows[a][:, :, None] ^ rows[b][:, None, :]) <= radius
            pair, i, j = np.unravel_index(np.flatnonzero(near), near.shape)
            if _merge(label, *(np.minimum(x * FAN + k, len(label) - 1) for x, k in ((a[pair], i), (b[pair], j)))):
                spans.clear()
            continue
        order = np.argsort(a - b, kind="stable")  # the nearest pairs last: they are taken first
        x = (a[order, None, None] * FAN + below[:, None] + 0 * below).ravel()
        y = (b[order, None, None] * FAN + below + 0 * below[:, None]).ravel()
        inside = (x <= y) & (y < len(levels[level - 1][0]))
        x, y = x[inside], y[inside]
        todo += [(level - 1, x[at:at + STEP], y[at:at + STEP]) for at in range(0, len(x), STEP)]
    return label


def near_prints(prints: DataFrame, radius: int = 4, largest: int = LARGEST_GROUP) -> DataFrame:
    """Links (a, b) that join all fingerprints connected by up to ``radius`` bits.

    ``prints`` has different values of ``fingerprint``. Not every near pair is returned: in
    each group, every member but the first has one link to the first of those it is
    connected with.
    """

    def found(batches):
        held = [np.zeros((3, 0), np.int64)]

        def linked(rows: np.ndarray) -> pa.RecordBatch:
            change = np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)
            group = np.concatenate([[0], np.cumsum(change)])
            first = linked_rows(group, rows[2].view(np.uint64), radius)
            other = np.flatnonzero(rows[2] != rows[2][first])
            return pa.RecordBatch.from_arrays([pa.array(rows[2][other]), pa.array(rows[2][first[other]])], ["a", "b"])

        for batch in batches:
            held.append(np.stack([batch.column(i).to_numpy() for i in range(3)]))
            if sum(x.shape[1] for x in held) >= 1 << 16:
                rows = np.ascontiguousarray(np.concatenate(held, 1))
                # The last group may go on in the next batch.
                cut = int(np.argmax(np.all(rows[:2] == rows[:2, -1:], axis=0)))
                if cut:
                    yield linked(np.ascontiguousarray(rows[:, :cut]))
                held = [rows[:, cut:]]
        rows = np.ascontiguousarray(np.concatenate(held, 1))
        if rows.shape[1]:
            yield linked(rows)

    return (_groups(prints, radius, largest).repartition("mask", "key")
            .sortWithinPartitions("mask", "key", gray_rank(F.col("fingerprint")))
            .select("mask", "key", "fingerprint").mapInArrow(found, "a long, b long"))


def near_copies(docs: DataFrame, radius: int = 4, words: int = 4) -> DataFrame:
    """Fingerprint of each document and the group of near copies that it belongs to.

    ``docs`` has ``doc_id`` (sortable) and ``text``; other columns are ignored. Two
    documents link when their fingerprints differ in at most ``radius`` bits. Returns a row
    (doc_id, fingerprint, component_id) for each row of ``docs``; the group is named by the
    smallest doc_id in it. Null, empty and wordless texts have fingerprint 0 and link like
    any other. A group in which no row has a doc_id has no name. No rows give no rows.
    """
    found = staged(simhashes(docs, words), "simhashes")
    prints = staged(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "prints")
    links = components(near_prints(prints, radius)).select(F.col("node").alias("fingerprint"), "component")
    grouped = staged(prints.join(links, "fingerprint", "left")
                     .withColumn("component", F.coalesce("component", "fingerprint")), "grouped")
    named = grouped.join(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    named = staged(named.select("fingerprint", "n", "component_id"), "named")
    # Fingerprints with very many documents are few: they need no shuffle of those documents.
    total = named.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(named.where(F.col("n") * HOT_SHARE > total).select("fingerprint", "component_id"))
    rest = named.where(F.col("n") * HOT_SHARE <= total).select("fingerprint", "component_id")
    columns = ["doc_id", "fingerprint", "component_id"]
    return found.join(hot, "fingerprint").select(columns).union(
        found.join(hot, "fingerprint", "left_anti").join(rest, "fingerprint").select(columns))
