"""Removal of long passages that repeat across documents, by relative Lempel-Ziv parsing.

Earlier documents are the reference. Each document is cut greedily into factors: the
longest runs of words that continue in one reference block. Factors of ``window`` words or
more are duplicates. The reference is an index from every window of words to where it
occurs first, so the parse also sees windows that begin inside one factor and end in the
next.

Only windows around shared anchors are indexed. The anchor of a window is its run of three
words with the least hash; equal windows have equal anchors, so a window whose anchor
occurs in one text only cannot repeat elsewhere.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractml.llm.staging import staged
from tractml.llm.words import ngrams, text_bytes, words_of

ANCHOR_WORDS = 3


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """Hash of the anchor of each window of a text."""
    grams = ngrams(words, ANCHOR_WORDS)
    span = window - ANCHOR_WORDS + 1
    if len(grams) < span:
        return grams[:0]
    return np.lib.stride_tricks.sliding_window_view(grams, span).min(axis=1)


def factors(starts: np.ndarray, docs: np.ndarray, places: np.ndarray, window: int) -> list[tuple[int, int, int, int]]:
    """Greedy parse of one document: (start, words, reference document, reference start).

    Given are the starts of its windows that occur in the reference, in order, and where.
    A factor goes on while the next window continues in the same block. Text between
    factors is new. Repeated starts count once.
    """
    if not len(starts):
        return []
    once = np.append(True, starts[1:] != starts[:-1])
    starts, docs, places = starts[once], docs[once], places[once]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(places) != 1) | (docs[1:] != docs[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return [(int(starts[a]), int(starts[b] - starts[a]) + window, docs[a].item(), int(places[a]))
            for a, b in zip(first, last)]


def described(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, digest, anchors) of each text, as a written table.

    ``digest`` is the SHA-256 of the words joined by single spaces; equal digests mean
    equal words. ``anchors`` are those of all windows, each once.
    """

    def describe(batches):
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            digests = [hashlib.sha256(b" ".join(data[a:b].tobytes().split())).hexdigest() for a, b in zip(at, at[1:])]
            sizes, anchors = [], []
            for words in words_of(batch.column(1)):
                for lo, hi in zip(words.bounds, words.bounds[1:]):
                    sizes.append(hi - lo)
                    anchors.append(np.unique(_anchors(words.hashes[lo:hi], window)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(anchors, pa.list_(pa.int64()))], ["doc_id", "n_words", "digest", "anchors"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return staged(docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {id_type}, n_words long, digest string, anchors array<long>"), "described")


def without_repeats(docs: DataFrame, described: DataFrame, window: int = 13) -> DataFrame:
    """What is left of the documents that repeat a passage of an earlier one.

    Earlier means a smaller doc_id (unique, sortable). Every word inside ``window``
    consecutive words that also occur, in this order, in an earlier document is removed.
    All is judged on the given texts, not on what is left of them. Returns (doc_id,
    n_removed, kept, factors) for documents that lose at least one word: ``kept`` has the
    other words, joined by one space; ``factors`` lists the repeated passages (start,
    words, source, source_start), counted in words. It is null for a document that has the
    same words as an earlier one. Null, empty and shorter texts lose nothing. Rows that are
    repeated whole give repeated results; they do not count as earlier than each other.
    ``described`` is the result of :func:`described` for the same documents and window.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    long = described.where(f"n_words >= {window}").select("doc_id", "n_words", "digest")
    copies = staged(long.join(long.groupBy("digest").agg(F.min("doc_id").alias("first")), "digest")
                    .where("doc_id > first").select("doc_id", "n_words"), "copies")

    # Anchors that occur in different texts, and the first document of each such text.
    anchors = described.select("doc_id", F.xxhash64("digest").alias("name"), F.explode("anchors").alias("anchor"))
    several = (anchors.groupBy("anchor").agg(F.min("name").alias("x"), F.max("name").alias("y"))
               .where("x <> y").select("anchor"))
    shared = staged(anchors.select("doc_id", "anchor").join(several, "anchor").join(copies, "doc_id", "left_anti")
                    .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")), "shared")
    texts = staged(docs.select("doc_id", "text").join(shared, "doc_id"), "texts")

    def windows(batches):
        for batch in batches:
            shared_anchors = batch.column(2)
            for words in words_of(batch.column(1)):
                runs = ngrams(words.hashes, window)
                hashes, rows, places = [], [], []
                for i, (lo, hi) in enumerate(zip(words.bounds, words.bounds[1:]), words.first):
                    known = shared_anchors[i].values.to_numpy().view(np.uint64)
                    at = np.flatnonzero(np.isin(_anchors(words.hashes[lo:hi], window), known))
                    hashes.append(runs[lo + at])
                    places.append(at)
                    rows.append(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(hashes).view(np.int64)), batch.column(0).take(pa.array(np.concatenate(rows))),
                    pa.array(np.concatenate(places).astype(np.int32))], ["run", "doc_id", "place"])

    occurring = texts.mapInArrow(windows, f"run long, doc_id {id_type}, place int")
    index = staged(occurring.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("source"), F.max("doc_id").alias("last"))
             .where("source.doc_id < last").select("run", "source"), "index")
    repeated = staged(occurring.join(index, "run").where("doc_id > source.doc_id").groupBy("doc_id")
                .agg(F.sort_array(F.collect_list(F.struct(
                    "place", F.col("source.doc_id").alias("source"), F.col("source.place").alias("source_start"))))
                    .alias("found")), "repeated")
    factor = pa.struct([("start", pa.int64()), ("words", pa.int64()),
                        ("source", texts.limit(0).select("doc_id").toArrow().schema.field(0).type),
                        ("source_start", pa.int64())])

    def parse(batches):
        for batch in batches:
            removed, kept, parsed = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                place, source, start = (found.values.field(k).to_numpy(zero_copy_only=False) for k in range(3))
                parts = factors(place, source, start, window)
                words = np.array(text.as_py().encode().split() + [None], dtype=object)[:-1]
                gone = np.zeros(len(words), dtype=bool)
                for at, size, _, _ in parts:
                    gone[at:at + size] = True
                removed.append(int(gone.sum()))
                kept.append(b" ".join(words[~gone]).decode())
                parsed.append([dict(zip(("start", "words", "source", "source_start"), p)) for p in parts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                 pa.array(parsed, pa.list_(factor))], ["doc_id", "n_removed", "kept", "factors"])

    schema = (f"doc_id {id_type}, n_removed long, kept string, "
              f"factors array<struct<start long, words long, source {id_type}, source_start long>>")
    partly = texts.select("doc_id", "text").join(repeated, "doc_id").mapInArrow(parse, schema)
    return partly.unionByName(copies.select("doc_id", F.col("n_words").alias("n_removed"), F.lit("").alias("kept")),
                              allowMissingColumns=True)
