"""Odd rows through every corpus operator: nulls, empty and very long texts, repeated rows,
no rows at all, and extra columns with names that the operators use themselves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tractml.llm.decontaminate import contamination
from tractml.llm.fingerprints import fingerprints
from tractml.llm.html_text import extracted
from tractml.llm.jaccard import first_of_each_component, similar_documents
from tractml.llm.pieces import encoded
from tractml.llm.pii import without_personal_data
from tractml.llm.queries import documents_without_repeats, piece_model
from tractml.llm.secret_scan import secret_spans
from tractml.llm.substring_dedup import described, without_repeats
from tractml.llm.toxicity import scored, trained

CLASHING = ["name", "token", "words", "term", "n", "a", "b", "grp", "item_id", "position", "h", "anchor", "digest",
            "spans", "ids", "html", "toxic", "replaced"]
PASSAGE = " ".join(f"passage{i}" for i in range(30))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (2, PASSAGE), (3, None), (4, ""), (5, " \t\n"), (6, "word"),
            (7, "x" * 300_000), (8, "very long " * 60_000), (9, f"before {PASSAGE} after {' '.join(map(str, range(40)))}"),
            (None, "no id at all, but seven words"), (10, "\U0001F600 ä́ �")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.select("*", *(F.lit(None).cast("string").alias(c) for c in CLASHING)).repartition(3)


@pytest.fixture(scope="module")
def items(spark):
    # Made up for the test: one item comes twice, one has no text.
    return spark.createDataFrame([("i1", PASSAGE, 1), ("i1", PASSAGE, 1), ("i2", None, 2), ("i3", "", 3)],
                                 "item_id string, text string, doc_id long")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (2, 0)], "doc_id long, toxic int")


def _by_row(docs, items, labels):
    """Operators with one result for each row."""
    model = trained(docs, labels)
    return {
        "similar": similar_documents(docs), "secrets": secret_spans(docs), "pieces": encoded(docs, piece_model()),
        "pseudonyms": without_personal_data(docs, b"key made up for this test"), "toxicity": scored(docs, model),
        "contamination": contamination(docs, items), "words": described(docs),
        "pages": extracted(docs.select("doc_id", F.col("text").alias("html"), "name")),
    }


def test_one_result_for_each_row(docs, items, labels):
    ids = sorted(docs.select("doc_id").toPandas()["doc_id"].fillna(-1))
    for name, df in _by_row(docs, items, labels).items():
        assert sorted(df.select("doc_id").toPandas()["doc_id"].fillna(-1)) == ids, name


def test_no_rows(docs, items, labels):
    none = docs.limit(0)
    for name, df in _by_row(none, items.limit(0), labels.limit(0)).items():
        assert df.count() == 0, name
    assert fingerprints(none, ["doc_id"]).count() == 0
    assert without_repeats(none, described(none)).count() == 0


def test_repeated_rows_lose_the_same_words(spark, docs, tmp_path):
    docs.union(docs.where("doc_id = 9")).write.parquet(str(tmp_path / "documents.parquet"))
    rows = documents_without_repeats(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count() + 1
    assert sorted((r.doc_id, r.n_removed, r.n_factors) for r in rows if r.n_removed) == [
        (2, 30, None), (9, 30, 1), (9, 30, 1)]


def test_one_of_repeated_rows_stays(docs):
    left = first_of_each_component(docs)
    assert left.columns == docs.columns
    assert sorted(left.select("doc_id").toPandas()["doc_id"].fillna(-1)) == [-1, 1, 3, 4, 5, 6, 7, 8, 9, 10]


def test_stages_take_odd_rows_and_none(spark, docs, items, labels, tmp_path):
    folder = str(tmp_path)
    items.write.parquet(os.path.join(folder, "benchmark.parquet"))
    labels.where("toxic is null").write.parquet(os.path.join(folder, "labels.parquet"))
    for given in (docs, docs.limit(0)):
        left = given
        for name, stage in corpus_pipeline.STAGES:
            left = stage(spark, left, folder)
            assert name == corpus_pipeline.STAGES[-1][0] or left.columns == given.columns
        assert sorted(left.select("doc_id").toPandas()["doc_id"].fillna(-1)) == (
            [-1, 3, 4, 5, 6, 7, 8, 10] if given is docs else [])
