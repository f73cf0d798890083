"""Reports of the corpus operators over whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractml.llm.decontaminate import contamination
from tractml.llm.gray_index import near_copies
from tractml.llm.html_text import extracted
from tractml.llm.jaccard import similar_documents
from tractml.llm.pieces import encoded
from tractml.llm.pii import key_of, without_personal_data
from tractml.llm.secret_scan import secret_spans
from tractml.llm.staging import table
from tractml.llm.substring_dedup import described, without_repeats
from tractml.llm.toxicity import scored, trained


def piece_model() -> str:
    """The vocabulary used by default: a file of the folder in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_documents(table(spark, tables_dir, "documents"))


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of secrets of each known format in each document, and where all secrets are."""

    def listed(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return secret_spans(table(spark, tables_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed("spans").alias("spans"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return encoded(table(spark, tables_dir, "documents"), piece_model())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extracted(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when passages of earlier documents are removed."""
    docs = table(spark, tables_dir, "documents")
    words = described(docs)
    changed = without_repeats(docs, words).select(
        "doc_id", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.size("factors").alias("n_factors")).dropDuplicates(["doc_id"])
    return words.select("doc_id", "n_words", "digest").join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("kept_sha256", "digest").alias("kept_sha256"), "n_factors")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark items, and which items these are."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def held_out() -> Column:
    """A fifth of all documents by a hash of their id, never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has seen no label of the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = trained(docs, table(spark, tables_dir, "labels"), ~held_out())
    return scored(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_with_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_personal_data(docs, key_of(spark)).withColumn("n_replaced", F.size("replaced").cast("long"))


def groups_of_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its near copies."""
    found = near_copies(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
