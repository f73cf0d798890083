"""Curation of readings, hash and random splits."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tractml.operators.curate import curate_readings, merge_readings
from tractml.operators.split import fold_column, keyed_split, random_split, split_counts
from tractml.schemas import TRACT_READINGS
from tractml.sources.tables import read_table


def _reading(reading_id, tract, year, revision, loaded_day, price):
    base = dict.fromkeys(TRACT_READINGS.fieldNames())
    base.update(reading_id=reading_id, tract_id=tract, survey_year=year, revision=revision,
                recorded_at=dt.datetime(year, 1, 1), loaded_at=dt.datetime(year, 1, loaded_day),
                source="registry", PRICE=price)
    return tuple(base[c] for c in TRACT_READINGS.fieldNames())


def test_curation_rules(spark):
    rows = [
        _reading(1, 10, 2020, 1, 2, 1.0),
        _reading(1, 10, 2020, 1, 2, 1.0),      # exact re-delivery
        _reading(2, 10, 2020, 2, 3, 2.0),      # correction wins
        _reading(3, 10, 2020, 2, 3, 3.0),      # same revision and load: larger id wins
        _reading(4, 10, 2021, 1, 5, 4.0),
        _reading(5, 10, 2021, 1, 9, 5.0),      # later load wins
        _reading(6, 11, 2021, 3, 1, None),     # unlabelled rows are kept
    ]
    df = spark.createDataFrame(rows, TRACT_READINGS)
    got = {(r.tract_id, r.survey_year): r.reading_id for r in curate_readings(df).collect()}
    assert got == {(10, 2020): 3, (10, 2021): 5, (11, 2021): 6}


def _rows(df):
    """Rows as sortable tuples, NaN made comparable."""
    def fix(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(map(fix, r)) for r in df.collect()), key=repr)


def test_curation_laws(spark, sf001):
    raw = read_table(spark, sf001, "tract_readings")
    cur = curate_readings(raw)
    rows = _rows(cur)
    assert cur.select("tract_id", "survey_year").distinct().count() == len(rows)
    # Idempotent, and independent of order and of re-delivered copies.
    assert _rows(curate_readings(cur)) == rows
    shuffled = raw.unionByName(raw.sample(0.3, seed=1)).repartition(5, "reading_id")
    assert _rows(curate_readings(shuffled)) == rows
    # Merging loads in two halves equals curating at once.
    first = raw.filter(F.col("loaded_at") < F.lit("2019-01-01").cast("timestamp"))
    second = raw.filter(F.col("loaded_at") >= F.lit("2019-01-01").cast("timestamp"))
    assert _rows(merge_readings(curate_readings(first), second)) == rows


def _bucket(key, salt="42:", mod=10000):
    return int(hashlib.md5(f"{salt}{key}".encode()).hexdigest()[:8], 16) % mod


def test_keyed_split_rule(spark):
    ids = [0, 1, 7, 4100000000000450, 2**40 + 3, 999999937]
    df = spark.createDataFrame([(i,) for i in ids], "reading_id bigint")
    got = {r.reading_id: (r.bucket, r.split) for r in keyed_split(df, "reading_id").collect()}
    for i in ids:
        b = _bucket(i)
        want = "train" if b < 7000 else "val" if b < 8500 else "test"
        assert got[i] == (b, want)
    folds = {r.reading_id: r.fold for r in
             df.select("reading_id", fold_column("reading_id", 3).alias("fold")).collect()}
    assert all(folds[i] == _bucket(i, "fold:", 3) for i in ids)


def test_keyed_split_ignores_layout(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "reading_id")
    a = sorted(keyed_split(df, "reading_id").collect())
    b = sorted(keyed_split(df.repartition(7).orderBy(F.rand(3)), "reading_id").collect())
    assert a == b


def test_random_split_matches_random_split(spark):
    df = spark.range(0, 20000, numPartitions=4).withColumnRenamed("id", "reading_id")
    got = random_split(df, "reading_id", seed=42)
    parts = df.randomSplit([0.7, 0.15, 0.15], seed=42)
    for name, part in zip(["train", "val", "test"], parts):
        want = {r.reading_id for r in part.collect()}
        have = {r.reading_id for r in got.filter(F.col("split") == name).collect()}
        assert have == want
    counts = {r.split: r.n for r in split_counts(got).collect()}
    assert sum(counts.values()) == 20000
    for name, w in [("train", 0.7), ("val", 0.15), ("test", 0.15)]:
        assert abs(counts[name] / 20000 - w) <= 4 * (w * (1 - w) / 20000) ** 0.5


def test_split_counts_keeps_empty_splits(spark):
    df = spark.createDataFrame([("train",), ("train",)], "split string")
    assert [(r.split, r.n) for r in split_counts(df).collect()] == [
        ("train", 2), ("val", 0), ("test", 0)]
