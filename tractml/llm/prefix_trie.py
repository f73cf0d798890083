"""Trie of conversations by their turns: what each shared beginning saves.

Conversations are sorted by their turns and cut into shards. A node of the trie whose
conversations all lie in one shard is finished there. The other nodes lie on the paths at
which the shards were cut: this skeleton is small, every task knows it, and its nodes are
put together from the parts that the shards report.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractml.llm.staging import staged

#: Turns for each shard, and the most shards; beyond that, shards grow and are streamed.
SHARD_TURNS = 20_000
MOST_SHARDS = 2_000
#: Ids and rows that a task holds before it passes them on.
CHUNK = 50_000
ROOT = b""
EMPTY = hashlib.sha256().hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: What shards report: finished nodes, parts of skeleton nodes, and ids that end at those.
#: ``node`` names a skeleton node, ``parent`` the skeleton node above.
REPORT = f"{NODE}, words long, node binary, parent binary, shard long, part long, ids string"


def paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, words): a digest of each turn in order, and its number of words.

    ``turns`` has conv_id, turn, role and text. Null turns come first, null roles and texts
    count as empty, and rows of one turn are ordered by their digests. Rows without a conv_id
    belong to no conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    rows = F.array_sort(F.collect_list(F.struct("turn", digest.alias("digest"), words.alias("words"))))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(rows.alias("rows"))
            .select("conv_id", F.col("rows.digest").alias("path"), F.col("rows.words").alias("words")))


def _below(node: bytes, digest: bytes) -> bytes:
    """The name of the node one turn below ``node``."""
    return hashlib.md5(node + digest).digest()


def _skeleton(shards: DataFrame) -> frozenset[bytes]:
    """Names of the nodes with conversations in several shards, and of the root.

    These are the turns that the last conversation of a shard has in common with the first
    of the next. Two paths are held at a time, one pair for each of at most MOST_SHARDS cuts.
    """
    found, before = {ROOT}, []
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    for row in ends.orderBy("shard").toLocalIterator():
        node = ROOT
        for x, y in zip(before, row["first"]):
            if x != y:
                break
            node = _below(node, bytes(x))
            found.add(node)
        before = row["last"]
    return frozenset(found)


class _Open:
    """A node whose conversations are still being read."""

    __slots__ = ("name", "words", "conv_id", "n", "children", "leaves", "saved", "ends", "ids", "parts", "waiting")

    def __init__(self, name: bytes | None, words: int):
        self.name, self.words = name, words  # only skeleton nodes have a name
        self.conv_id, self.ends = None, None
        self.n = self.children = self.leaves = self.saved = self.parts = 0
        self.ids, self.waiting = [], []


def _scan(batches: Iterator[pa.RecordBatch], skeleton: frozenset[bytes]) -> Iterator[tuple]:
    """Rows of REPORT for sorted conversations (shard, conv_id, path, words)."""
    path, open_, shard = [], [], None

    def ids_of(node: _Open) -> tuple:
        row = (*[None] * 9, node.name, None, shard, node.parts, ",".join(map(str, node.ids)))
        node.ids, node.parts = [], node.parts + 1
        return row

    def close() -> Iterator[tuple]:
        depth, node = len(open_) - 1, open_.pop()
        above = open_[-1] if open_ else None
        if above and (above.conv_id is None or node.conv_id < above.conv_id):
            above.conv_id = node.conv_id
        if above:
            above.n += node.n
        if node.name is not None:
            if node.ids:
                yield ids_of(node)
            yield (node.conv_id, depth, None, node.n, node.children, node.leaves, node.saved, None, node.words,
                   node.name, above.name if above else None, shard, None, None)
            return
        for row in node.waiting:  # nodes below, which lack only the id of this one
            yield (*row[:2], node.conv_id, *row[3:])
        leaves = node.leaves or 1
        saved = node.saved + (node.n - 1) * node.words
        done = (node.conv_id, depth, None, node.n, node.children, leaves, saved,
                node.ends.hexdigest() if node.ends else EMPTY, None, None, above.name, None, None, None)
        above.children += 1
        above.leaves += leaves
        above.saved += saved
        if above.name is None:
            above.waiting.append(done)
        else:
            yield done

    for batch in batches:
        for row_shard, conv_id, turns, words in zip(*(c.to_pylist() for c in batch.columns)):
            same = 0
            if row_shard == shard:
                while same < len(path) and same < len(turns) and path[same] == turns[same]:
                    same += 1
            else:
                while open_:
                    yield from close()
                shard, open_ = row_shard, [_Open(ROOT, 0)]
            while len(open_) > same + 1:
                yield from close()
            for digest, n in zip(turns[same:], words[same:]):
                name = None if open_[-1].name is None else _below(open_[-1].name, digest)
                open_.append(_Open(name if name in skeleton else None, n))
            path, node = turns, open_[-1]
            node.n += 1
            if node.conv_id is None or conv_id < node.conv_id:
                node.conv_id = conv_id
            if node.name is not None:
                node.ids.append(conv_id)
                if len(node.ids) >= CHUNK:
                    yield ids_of(node)
            elif node.ends is None:
                node.ends = hashlib.sha256(str(conv_id).encode())
            else:
                node.ends.update(b",%d" % conv_id)
    while open_:
        yield from close()


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 1 + len(row[-1] or "") // 8
        if size >= CHUNK:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _digests(ids: DataFrame) -> DataFrame:
    """(node, ends_sha256) of the listed ids of each node, read in order and never held whole."""

    def digests(batches):
        node, state = None, None
        for batch in batches:
            for name, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    state.update(b"," + part.encode())
                    continue
                if state:
                    yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])
                node, state = name, hashlib.sha256(part.encode())
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return (ids.repartition("node").sortWithinPartitions("node", "shard", "part").select("node", "ids")
            .mapInArrow(digests, "node binary, ends_sha256 string"))


def _joined(spark: SparkSession, report: DataFrame) -> DataFrame:
    """Skeleton nodes (``node`` and the columns of NODE) from the parts of all shards.

    Sums are made by Spark; what is left is one row for each skeleton node, and those are
    added up from the deepest to the root.
    """
    parts = report.where("node is not null and ids is null").groupBy("node", "parent", "depth", "words").agg(
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    ends = _digests(report.where("ids is not null"))
    nodes = {bytes(r["node"]): r.asDict() for r in parts.join(ends, "node", "left").toLocalIterator()}
    for node in sorted(nodes.values(), key=lambda r: -r["depth"]):
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        above = nodes.get(bytes(node["parent"])) if node["parent"] is not None else None
        node["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    names = [c.split()[0] for c in NODE.split(", ")]
    rows = [(key, *(r[c] if c != "ends_sha256" else r[c] or EMPTY for c in names)) for key, r in nodes.items()]
    return spark.createDataFrame(rows, f"node binary, {NODE}")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each different beginning that conversations have, the empty one included.

    ``conversations`` has conv_id (whole numbers, one row each) and the columns of
    :func:`paths`; an empty path is a conversation without turns. A node's members are the
    conversations that begin with its turns. Returns, per node: conv_id (its smallest
    member), depth, parent_conv_id (null for the root), n_convs (members), n_children,
    n_leaves (nodes without children from here down), saved_tokens (words that need not be
    read again from here down: each node's words once for every member but one) and
    ends_sha256 (digest of the ids, ascending and joined by commas, of the members that end
    here). No conversations give no rows. The digests of one conversation must fit in a row.
    """
    spark = conversations.sparkSession
    found = staged(conversations.select("conv_id", "path", "words"), "paths")
    turns = found.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    n = min(MOST_SHARDS, turns // SHARD_TURNS + 1)
    shards = staged(found.repartitionByRange(n, "path", "conv_id")
                    .withColumn("shard", F.spark_partition_id().cast("long")), "shards")
    known = spark.sparkContext.broadcast(_skeleton(shards))
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in REPORT.split(", ")])
    report = staged(
        shards.repartition(n, "shard").sortWithinPartitions("shard", "path", "conv_id")
        .select("shard", "conv_id", "path", "words")
        .mapInArrow(lambda batches: _batched(_scan(batches, known.value), schema), REPORT), "trie")
    skeleton = staged(_joined(spark, report), "skeleton")
    columns = [c.split()[0] for c in NODE.split(", ")]
    above = F.broadcast(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    finished = (report.where("node is null").join(above, "parent", "left")
                .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return finished.select(columns).union(skeleton.select(columns))
