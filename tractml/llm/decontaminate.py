"""Benchmark decontamination with a distributed positional inverted index.

Every window of consecutive benchmark words is looked up by its rarest words. The index
holds the positions of just those words in the training texts. Subtracting a word's place
in the benchmark item from its position in a document gives the shift at which the item
would lie there; documents where both of a window's rarest words agree on the shift are
then compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractml.llm.staging import small_or_shuffled, staged

#: What stands between words: ASCII other than digits and letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Tables up to this many rows are sent to every executor; where rows hold all words of an
#: item, only so many that they have no more than BROADCAST_WORDS words.
BROADCAST_ROWS = 100_000
BROADCAST_WORDS = 2_000_000


def words_of(text: str = "text") -> Column:
    """Words of a text: runs of digits, letters and characters beyond ASCII; A-Z as a-z.

    Null and wordless texts have an empty list.
    """
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, NOT_WORD), lambda w: w != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, also if used in a loop."""
    return F.transform(F.array(value), use)[0]


def _lookups(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """(item_id, place, term): the two rarest words of each window of each item."""
    terms = items.select("item_id", F.size("words").alias("size"), F.posexplode("words").alias("place", "term"))
    ranked = (terms.join(counts, "term", "left").fillna(0, ["n"])
              .withColumn("start", F.explode(F.expr(
                  f"sequence(greatest(0, place - {window - 1}), least(place, greatest(0, size - {window})))")))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("item_id", "start").orderBy("n", "term", "place"))))
    return ranked.where("rank <= 2 and n > 0").select("item_id", "place", "term").distinct()


def occurrences(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Benchmark words found in documents: (doc_id, item_id, position).

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored,
    rows with the same item_id and text count once. A document word is returned, with
    its position from 0, if it lies in an occurrence of ``window`` consecutive words of an item. An
    item of fewer words is one window. With ``slack`` above 0, proximity matches count
    too: up to that many of a window's words may differ, other than its two rarest.
    """
    items = staged(items.select("item_id", words_of().alias("words")).distinct().where("size(words) > 0")
                   .withColumn("item", F.xxhash64("item_id", "words")), "items")
    items_by_hash = items.select(F.col("item").alias("item_id"), "words")
    vocabulary = staged(items.select(F.explode("words").alias("term")).distinct(), "vocabulary")
    tokens = docs.select("doc_id", F.posexplode(words_of()).alias("position", "term"))
    counts = staged(tokens.select("term").join(small_or_shuffled(vocabulary, BROADCAST_ROWS), "term")
                    .groupBy("term").agg(F.count("*").alias("n")), "counts")
    lookups = staged(_lookups(items_by_hash, counts, window), "lookups")

    # An alignment needs both rare words of some window, or the only word of an item.
    postings = tokens.join(small_or_shuffled(lookups, BROADCAST_ROWS), "term")
    aligned = (postings.groupBy("doc_id", "item_id", (F.col("position") - F.col("place")).alias("shift"))
               .agg(F.count("*").alias("agree"))
               .join(items_by_hash, "item_id")
               .where("agree >= least(2, size(words))"))
    candidates = staged(aligned.select("doc_id", "shift", "item_id", "words"), "candidates")

    longest = items.agg(F.max(F.size("words"))).first()[0] or 1
    candidates = small_or_shuffled(candidates, min(BROADCAST_ROWS, BROADCAST_WORDS // longest))
    size = F.least(F.lit(window), F.size("words"))

    def matches(doc: Column) -> Column:
        """For each word of the item, 1 if the document has it at the same place."""
        return F.transform("words", lambda w, i: (
            (i + F.col("shift") >= 0) & w.eqNullSafe(F.get(doc, i + F.col("shift")))).cast("int"))

    def starts(same: Column) -> Column:
        """Where windows of the item begin that match."""
        return F.filter(F.sequence(F.lit(0), F.size("words") - size), lambda s: F.aggregate(
            F.slice(same, s + 1, size), F.lit(0), lambda n, x: n + x) >= size - slack)

    places = F.array_distinct(F.flatten(F.transform(
        _once(_once(words_of(), matches), starts), lambda s: F.sequence(s, s + size - 1))))
    return (docs.select("doc_id", "text").join(candidates, "doc_id")
            .select("doc_id", F.col("item_id").alias("item"), "shift", F.explode(places).alias("place"))
            .join(small_or_shuffled(items.select("item", "item_id"), BROADCAST_ROWS), "item")
            .select("doc_id", "item_id", (F.col("shift") + F.col("place")).alias("position")))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """Per document: its words, those that benchmark items cover, and these items.

    Returns (doc_id, n_words, n_hit, items); ``items`` is the sorted list of item ids as
    strings. Documents without matches, null texts included, have 0 and an empty list.
    """
    found = staged(occurrences(docs, items, window, slack), "occurrences")
    by_doc = (found.groupBy("doc_id", "position").agg(F.lit(1).alias("one")).groupBy("doc_id")
              .agg(F.count("*").alias("n_hit")))
    ids = (found.select("doc_id", F.col("item_id").cast("string").alias("item_id")).distinct()
           .groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("items")))
    hits = staged(by_doc.join(ids, "doc_id"), "hits")
    return (docs.select("doc_id", F.size(words_of()).cast("long").alias("n_words"))
            .join(small_or_shuffled(hits, BROADCAST_ROWS), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def uncontaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold ``window`` consecutive words of a benchmark item."""
    hits = staged(occurrences(docs, items, window).select("doc_id").distinct(), "contaminated")
    return docs.join(small_or_shuffled(hits, BROADCAST_ROWS), "doc_id", "left_anti")
