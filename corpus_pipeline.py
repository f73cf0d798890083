"""Cleaning of a text corpus for training, from raw documents to piece ids.

``run(spark, tables_dir)`` applies STAGES in order to the table ``documents``. Each stage
is written before the next one reads it, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractml.llm.decontaminate import uncontaminated
from tractml.llm.jaccard import first_of_each_component
from tractml.llm.pieces import encoded
from tractml.llm.pii import key_of, without_personal_data
from tractml.llm.queries import piece_model
from tractml.llm.staging import staged, table
from tractml.llm.toxicity import scored, trained


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the table ``labels`` doesn't call toxic."""
    model = trained(docs, table(spark, tables_dir, "labels"))
    return scored(docs, model, "toxicity").where("toxicity < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group that shares four fifths of its five-word shingles."""
    return first_of_each_component(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without ten words in a row of an item of the table ``benchmark``."""
    return uncontaminated(docs, table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal data; ``n_chars`` follows the new text."""
    out = without_personal_data(docs, key_of(spark), "replaced_values").select(*docs.columns)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encoded(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("piece ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that pass all stages, as piece ids."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
