"""Missing-value profiles and histograms."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from tractml.operators.profile import histograms, missing_counts


def test_missing_counts_types(spark):
    rows = [
        (1, float("nan"), None, True, dt.date(2020, 1, 1), ""),
        (None, 1.5, "x", None, None, "a"),
        (3, None, "", False, dt.date(2020, 1, 2), None),
    ]
    df = spark.createDataFrame(
        rows, "i int, d double, s string, b boolean, day date, t string")
    got = [(r.column_name, r.n_rows, r.n_missing) for r in missing_counts(df).collect()]
    # In table order; NaN counts only in the double column; empty strings are present.
    assert got == [("i", 3, 1), ("d", 3, 2), ("s", 3, 1), ("b", 3, 1), ("day", 3, 1), ("t", 3, 1)]


def _hist(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    return sorted((r.bin, r.lo, r.hi, r.n) for r in histograms(df, {"x": bins}).collect())


def test_histogram_edges_and_counts(spark):
    got = _hist(spark, [float(v) for v in range(11)], 5)
    assert [g[1] for g in got] == [0, 2, 4, 6, 8] and got[-1][2] == 10
    assert [g[3] for g in got] == [2, 2, 2, 2, 3]


def test_histogram_constant_and_missing(spark):
    got = _hist(spark, [3.0, 3.0, 3.0, None, float("nan")], 2)
    assert got == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 3)]
    assert _hist(spark, [None, float("nan")], 4) == []


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.lognormal(1, 2, 3000), [0.1, 0.1, 1e4]])
    got = _hist(spark, values.tolist(), 30)
    counts, edges = np.histogram(values, bins=30)
    assert [g[3] for g in got] == counts.tolist()
    for (b, lo, hi, _), e0, e1 in zip(got, edges[:-1], edges[1:]):
        assert lo == e0 and hi == e1
    assert sum(g[3] for g in got) == len(values)


def test_histogram_infinite_values_left_out(spark):
    got = _hist(spark, [1.0, 2.0, math.inf, -math.inf], 1)
    assert got == [(0, 1.0, 2.0, 2)]


def test_preview_is_ordered(spark):
    from tractml.operators.profile import preview

    df = spark.range(0, 100, numPartitions=4).withColumnRenamed("id", "k")
    assert [r.k for r in preview(df.orderBy(F.rand(1)), "k", 5).collect()] == [0, 1, 2, 3, 4]


def test_read_csv_typed_and_inferred(spark, tmp_path):
    from tractml.sources.tables import read_csv

    # A made-up CSV for the test.
    path = tmp_path / "survey.csv"
    path.write_text("i,d,na,e,n\n1,1.5,NA,,NaN\n2,2,3,4,1.0\n")
    inferred = read_csv(spark, str(path))
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == [
        "int", "double", "int", "int", "double"]
    rows = inferred.collect()
    assert rows[0].na is None and rows[0].e is None and math.isnan(rows[0].n)
    typed = read_csv(spark, str(path), "i long, d double, na double, e double, n double")
    assert typed.schema.simpleString() == "struct<i:bigint,d:double,na:double,e:double,n:double>"
    assert typed.count() == 2
