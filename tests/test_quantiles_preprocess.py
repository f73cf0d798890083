"""Quartiles, fences, capping and standardization, and the no-leakage law."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tractml.operators.outliers import IQRFences, capping_counts
from tractml.operators.quantiles import _ceil_rank, exact_quantiles, quantile_brackets, quartile_table
from tractml.operators.scaling import ZScoreScaler
from tractml.plans.housing import HousingJob
from tractml.schemas import ENGINEERED_FEATURES


def _x(spark, values):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], "x double")


def test_exact_quartiles_are_data_values(spark):
    df = _x(spark, [1, 2, 3, 4, 5, 6, 7, 100, None, float("nan")])
    row = quartile_table(df, ["x"], 0.0).collect()[0]
    assert (row.q1, row.q3) == (2.0, 6.0)


@pytest.mark.parametrize("block_rows", [2_000_000, 37])
@pytest.mark.parametrize("band_error", [0.001, 0.02, 0.3])
def test_exact_quantiles_match_sorting(spark, block_rows, band_error):
    rng = np.random.default_rng(3)
    cols = {"a": np.round(rng.normal(0, 5, 1500), 1),              # many repeated values
            "b": rng.exponential(2, 1500),
            "c": np.where(rng.random(1500) < 0.7, 0.0, rng.normal(size=1500)),  # one value most often
            "d": np.full(1500, 4.0)}
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*cols.values())],
                               ", ".join(f"{c} double" for c in cols))
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    rows = exact_quantiles(df, list(cols), probs, block_rows=block_rows, band_error=band_error).collect()
    got = {(r.feature, r.p): r.value for r in rows}
    assert len(rows) == len(cols) * len(probs) and {r.n for r in rows} == {1500}
    for name, col in cols.items():
        s = np.sort(col)
        for p in probs:
            assert got[(name, p)] == s[_ceil_rank(p, len(s)) - 1]


def test_few_values_are_ranked_for_exact_quartiles(spark, sf001):
    job = HousingJob(spark, sf001)
    train = job.engineered().filter(F.col("split") == "train").cache()
    brackets = quantile_brackets(train, ENGINEERED_FEATURES, [0.25, 0.75])
    assert len(brackets) == 2 * len(ENGINEERED_FEATURES)
    assert any(b.lo == b.hi for b in brackets)  # tied: nothing to rank
    for b in brackets:
        ranked = 0 if b.lo == b.hi else train.where(F.col(b.feature).between(b.lo, b.hi)).select(b.feature).distinct().count()
        assert ranked <= 0.01 * b.n


def test_approx_quartiles_within_rank_error(spark):
    rng = np.random.default_rng(5)
    v = rng.lognormal(0, 1, 5000)
    row = quartile_table(_x(spark, v.tolist()), ["x"], 0.01).collect()[0]
    s = np.sort(v)
    for p, q in [(0.25, row.q1), (0.75, row.q3)]:
        rank = int(np.searchsorted(s, q)) + 1
        assert abs(rank - math.ceil(p * len(s))) <= 0.01 * len(s)


def test_fences_and_capping(spark):
    df = _x(spark, [1, 2, 3, 4, 5, 6, 7, 100, None, float("nan")])
    model = IQRFences(inputCols=["x"], relativeError=0.0).fit(df)
    ((_, q1, q3, lo, up),) = model.fences()
    assert (q1, q3, lo, up) == (2.0, 6.0, -4.0, 12.0)
    out = [r.x for r in model.transform(df).collect()]
    assert out[:7] == [1, 2, 3, 4, 5, 6, 7] and out[7] == 12.0
    assert out[8] is None and out[9] == 12.0
    # Capping twice equals capping once.
    assert [r.x for r in model.transform(model.transform(df)).collect()] == out


def test_zero_iqr_collapses_column(spark):
    df = spark.createDataFrame([(0,)] * 9 + [(1,)], "x int")
    model = IQRFences(inputCols=["x"], relativeError=0.0).fit(df)
    assert {r.x for r in model.transform(df).collect()} == {0.0}
    kept = IQRFences(inputCols=["x"], relativeError=0.0, skipZeroIqr=True).fit(df)
    assert {r.x for r in kept.transform(df).collect()} == {0.0, 1.0}


def test_feature_without_values_is_left_uncapped(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    model = IQRFences(inputCols=["x", "y"], relativeError=0.0).fit(df)
    assert model.fences()[0][1:] == (None, None, None, None)
    assert [r.x for r in model.transform(df).collect()] == [None, None]


def test_capping_counts(spark):
    df = spark.createDataFrame(
        [("train", 1.0), ("train", 100.0), ("train", float("nan")), ("val", None),
         ("val", -50.0)] + [("train", float(v)) for v in range(2, 8)], "split string, x double")
    model = IQRFences(inputCols=["x"], relativeError=0.0).fit(df.filter("split = 'train'"))
    got = {r.split: r for r in capping_counts(df, model, "split", ["train", "val", "test"]).collect()}
    assert (got["train"].n_values, got["train"].n_below, got["train"].n_above) == (9, 0, 2)
    assert (got["val"].n_values, got["val"].n_below, got["val"].n_null) == (1, 1, 1)
    assert got["test"].n_values == 0


def test_standardize_rules(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    model = ZScoreScaler(inputCols=["a", "b"]).fit(train)
    assert model.moments() == [("a", 3, 2.0, 1.0), ("b", 3, 5.0, 0.0)]
    new = spark.createDataFrame([(5.0, 7.0), (None, None)], "a double, b double")
    rows = model.transform(new).collect()
    assert (rows[0].a, rows[0].b) == (3.0, 2.0)       # constant train column: centred only
    assert (rows[1].a, rows[1].b) == (None, None)
    single = ZScoreScaler(inputCols=["a"]).fit(spark.createDataFrame([(5.0,)], "a double"))
    assert single.moments() == [("a", 1, 5.0, None)]


def test_no_leakage_and_reload(spark, tmp_path):
    rng = np.random.default_rng(11)
    rows = [(i, "train" if i % 10 < 7 else "val", float(rng.normal()), float(rng.exponential()))
            for i in range(400)]
    df = spark.createDataFrame(rows, "id long, split string, a double, b double")
    pipe = Pipeline(stages=[IQRFences(inputCols=["a", "b"]), ZScoreScaler(inputCols=["a", "b"])])
    fitted = pipe.fit(df.filter("split = 'train'"))
    changed = df.withColumn("a", F.when(F.col("split") == "val", F.col("a") * 1000)
                            .otherwise(F.col("a")))
    refit = pipe.fit(changed.filter("split = 'train'"))
    assert fitted.stages[0].fences() == refit.stages[0].fences()
    assert fitted.stages[1].moments() == refit.stages[1].moments()
    path = str(tmp_path / "prep")
    fitted.write().save(path)
    again = PipelineModel.load(path)
    assert sorted(again.transform(df).collect()) == sorted(fitted.transform(df).collect())
    # Non-constant train features standardize to mean 0 and sample std 1.
    stats = fitted.transform(df.filter("split = 'train'")).agg(
        F.avg("b").alias("m"), F.stddev_samp("b").alias("s")).collect()[0]
    assert abs(stats.m) < 1e-9 and abs(stats.s - 1) < 1e-9
