"""Exact n-gram Jaccard join by a token-group matrix.

Two texts link when the sets of their word n-grams reach the wanted Jaccard similarity.
Texts that share a rare n-gram are first put into groups around a common leader, and the
matrix keeps each group's n-grams once. A text outside a group can only link into it if
the matrix leaves room for enough overlap; only such groups are opened and compared
member by member. No link is lost, and a group of copies costs rows in proportion to its
size, not to its square.

Why rare n-grams suffice: a link needs at least the fraction ``similarity`` of either set
in common. In any fixed order of all n-grams, two linked sets therefore share one among
the first ``n - ceil(similarity * n) + 1`` of each. Ordering frequent n-grams last keeps
license lines and common passages out of that prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractml.llm.staging import components, small_or_shuffled, staged
from tractml.llm.words import mix, ngrams, words_of

#: At most this many frequent n-grams are put last. The order decides how much work is
#: done, never what is found, so the bound costs no link.
FREQUENT_NGRAMS = 200_000
#: Tables up to this many rows of two numbers are sent to every executor.
BROADCAST_ROWS = 200_000


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed lower-case word n-grams of each text.

    A text of fewer than ``n`` words has its whole sequence as one n-gram; a text without
    words, and null, has an empty set.
    """
    for words in words_of(texts, lower=True):
        grams = ngrams(words.hashes, n)
        for lo, hi in zip(words.bounds[:-1], words.bounds[1:]):
            yield np.unique(grams[lo:hi - n + 1] if hi - lo >= n else
                            ngrams(words.hashes[lo:hi], hi - lo) if hi > lo else grams[:0])


def set_name(tokens: np.ndarray) -> int:
    """One number for a set: equal sets have equal names."""
    return int((mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))).view(np.int64))


def _frequent(docs: DataFrame, n: int) -> np.ndarray:
    """N-grams that recur in different sets, the most frequent last."""

    def counted(batches):
        for batch in batches:
            names, sets = set(), []
            for tokens in ngram_sets(batch.column(0), n):
                if (name := set_name(tokens)) not in names:
                    names.add(name)
                    sets.append(tokens)
            if sets:
                tokens, counts = np.unique(np.concatenate(sets), return_counts=True)
                again = counts > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens[again].view(np.int64)), pa.array(counts[again])], ["token", "n"])

    rows = (docs.select("text").mapInArrow(counted, "token long, n long")
            .groupBy("token").agg(F.sum("n").alias("n")).where("n > 3")
            .orderBy(F.desc("n"), "token").limit(FREQUENT_NGRAMS).toPandas())
    return rows["token"].to_numpy(dtype=np.int64)[::-1].copy().view(np.uint64)


def _described(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: size and name of its set, and the prefix of its rarest n-grams.

    ``common`` is the share of frequent n-grams in the prefix, 0 to 1: texts that others
    were copied from have a high one. Of equal sets in a partition, one has the prefix.
    """
    frequent = _frequent(docs, n)
    rank_of = np.argsort(frequent)  # by value, for look-up; the rank is the place in frequent
    shared = docs.sparkSession.sparkContext.broadcast((frequent[rank_of], rank_of))

    def described(batches):
        known, rank = shared.value
        names = set()  # of this partition: further copies of a set have no prefix
        for batch in batches:
            out = ([], [], [], [])
            for tokens in ngram_sets(batch.column(1), n):
                size = len(tokens)
                prefix, common = tokens, 0.0
                if size:
                    length = size - -(-percent * size // 100) + 1
                    if len(known):
                        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                        often = known[at] == tokens
                        last = tokens[often][np.argsort(rank[at[often]], kind="stable")]
                        common = 1 - min(length, size - len(last)) / length
                        prefix = np.concatenate([tokens[~often], last])
                    prefix = prefix[:length]
                name = set_name(tokens)
                if name in names:
                    prefix = prefix[:0]
                names.add(name)
                for column, value in zip(out, (size, name, common, prefix.view(np.int64))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, t) for x, t in zip(out, (
                    pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()))))],
                ["doc_id", "n_shingles", "name", "common", "prefix"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        described, f"doc_id {id_type}, n_shingles long, name long, common double, prefix array<long>")


def _linked(pairs: DataFrame, docs: DataFrame, described: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b: names of sets) whose sets are similar enough, written.

    Further columns of ``pairs`` are kept. Whole sets are only made for texts that are in a pair, one for each different set.
    """
    pairs = staged(pairs, "pairs")
    names = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    chosen = staged(described.select("name", "doc_id").join(names, "name").groupBy("name").agg(
        F.min("doc_id").alias("doc_id")), "chosen")

    def full(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.view(np.int64) for x in ngram_sets(batch.column(1), n)],
                                           pa.list_(pa.int64()))], ["name", "tokens"])

    sets = staged(docs.select("doc_id", "text").join(small_or_shuffled(chosen, BROADCAST_ROWS), "doc_id")
                  .select("name", "text").mapInArrow(full, "name long, tokens array<long>"), "sets")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size("tokens_a") + F.size("tokens_b") - common
    side = {x: sets.select(F.col("name").alias(x), F.col("tokens").alias(f"tokens_{x}")) for x in "ab"}
    return staged(pairs.join(side["a"], "a").join(side["b"], "b")
                  .where(100 * common >= percent * union).select(*pairs.columns), "links")


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Size of each document's n-gram set and its component of linked documents.

    ``docs`` has ``doc_id`` (unique, sortable) and ``text``; other columns are ignored.
    Two documents link when their n-gram sets have a Jaccard similarity of at least
    ``percent`` hundredths. Returns (doc_id, n_shingles, component_id): the component is
    named by its smallest doc_id. Equal texts are linked. Null and wordless texts have an
    empty set and are linked with nothing. An empty table gives an empty result.
    """
    described = staged(_described(docs, n, percent), "described")
    postings = described.select("name", F.col("n_shingles").cast("int").alias("n"), "common",
                                F.posexplode("prefix").alias("pos", "token"))
    several = (postings.groupBy("token").agg(F.min("name").alias("x"), F.max("name").alias("y"))
               .where("x <> y").select("token"))
    shared = staged(postings.join(several, "token").distinct(), "shared")
    # The leader of an n-gram is the set with the fewest rare n-grams that has it.
    leaders = shared.groupBy("token").agg(
        F.min(F.struct((-F.col("common")).alias("rare"), "name", "n")).alias("leader")).select(
        "token", F.col("leader.name").alias("leader"), F.col("leader.n").alias("leader_n"))

    # The least overlap of a link between sets of x and y n-grams.
    def needed(x: str, y: str) -> str:
        return f"ceil({percent} * ({x} + {y}) / {100 + percent})"

    led = (shared.join(leaders, "token").where(f"name <> leader and n - pos >= {needed('n', 'leader_n')} "
                        f"and leader_n >= {needed('n', 'leader_n')}")
           .select(F.col("name").alias("a"), F.col("leader").alias("b")).distinct())
    links = _linked(led, docs, described, n, percent)
    groups = components(links).select(F.col("node").alias("name"), F.col("component").alias("grp"))

    # The matrix: n-grams of each group, with the smallest set and the earliest position.
    members = staged(shared.select("token", "name", "n", "pos").join(groups, "name", "left")
                     .withColumn("grp", F.coalesce("grp", "name")), "members")
    matrix = members.groupBy("token", "grp").agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max(F.expr("n - pos")).alias("room"))
    mixed = matrix.groupBy("token").agg(F.min("grp").alias("x"), F.max("grp").alias("y")).where("x <> y")
    queries = members.join(mixed.select("token"), "token", "left_semi")
    smallest = f"greatest(q.least_n, ceil({percent} * m.n / 100))"
    opened = (queries.alias("m").join(matrix.alias("q"), "token")
              .where(f"m.grp > q.grp and q.most_n * 100 >= {percent} * m.n and q.least_n * {percent} <= 100 * m.n "
                     f"and m.n - m.pos >= {needed('m.n', smallest)} and q.room >= {needed('m.n', smallest)}")
              .select("token", F.col("m.name").alias("a"), F.col("m.n").alias("a_n"),
                      F.col("m.pos").alias("a_pos"), F.col("m.grp").alias("a_grp"), F.col("q.grp").alias("grp")))
    found = (opened.join(members, ["token", "grp"])
             .where(f"a_n - a_pos >= {needed('a_n', 'n')} and n - pos >= {needed('a_n', 'n')}")
             .select("a", F.col("name").alias("b"), "a_grp", F.col("grp").alias("b_grp")).distinct())
    between = _linked(found, docs, described, n, percent).select(F.col("a_grp").alias("a"), F.col("b_grp").alias("b"))
    merged = components(between).select(F.col("node").alias("grp"), F.col("component").alias("whole"))

    # Every set belongs to a group, at least its own; the smallest document names it.
    # Each aggregation joins back on few rows: one for each set and one for each group.
    by_set = (described.where("n_shingles > 0").groupBy("name").agg(F.min("doc_id").alias("first"))
              .join(groups, "name", "left").withColumn("grp", F.coalesce("grp", "name"))
              .join(merged, "grp", "left").withColumn("grp", F.coalesce("whole", "grp")))
    by_group = by_set.groupBy("grp").agg(F.min("first").alias("component_id"))
    component = by_set.join(by_group, "grp").select("name", "component_id", F.lit(True).alias("any"))
    return (described.withColumn("any", F.col("n_shingles") > 0).join(component, ["name", "any"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def first_of_each_component(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that link, directly or through others, to a smaller doc_id.

    Of rows that repeat both doc_id and text, one stays. Rows without a doc_id all stay.
    """
    later = similar_documents(docs, n, percent).where("doc_id > component_id").select("doc_id")
    first = docs.join(later, "doc_id", "left_anti")
    again = staged(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"),
                   "repeated-ids")
    if again.isEmpty():
        return first
    return first.join(again, "doc_id", "left_anti").union(
        first.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
