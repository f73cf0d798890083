"""Regressors, stumps, metrics and importances."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from tractml.operators.evaluation import metrics_by_group, metrics_by_split
from tractml.operators.models import (
    assembler,
    coefficient_table,
    decision_tree,
    linear_regression,
    top_k,
)
from tractml.operators.stump import best_stumps


def _grid(spark, label_fn):
    rows = [(float(a), float(b), 0.0, float(label_fn(a, b))) for a in range(10) for b in range(20)]
    return spark.createDataFrame(rows, "a double, b double, z double, y double")


def test_linear_regression_recovers_plane(spark):
    df = _grid(spark, lambda a, b: 3 + 2 * a - 0.5 * b)
    model = linear_regression("y").fit(assembler(["a", "b", "z"]).transform(df))
    coef = {r.term: r.coefficient for r in coefficient_table(spark, model, ["a", "b", "z"]).collect()}
    assert coef["intercept"] == pytest.approx(3, abs=1e-9)
    assert coef["a"] == pytest.approx(2, abs=1e-9)
    assert coef["b"] == pytest.approx(-0.5, abs=1e-9)
    assert coef["z"] == 0.0


def test_linear_regression_matches_lstsq(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 4))
    y = 1.5 + x @ np.array([0.3, -2.0, 0.0, 4.0]) + rng.normal(0, 0.5, 500)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)],
                               "x0 double, x1 double, x2 double, x3 double, y double")
    cols = ["x0", "x1", "x2", "x3"]
    model = linear_regression("y").fit(assembler(cols).transform(df))
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(500), x]), y, rcond=None)
    got = [model.intercept, *model.coefficients.toArray()]
    assert np.allclose(got, want, rtol=1e-6, atol=1e-9)


def test_tree_one_split(spark):
    df = _grid(spark, lambda a, b: 10 if a <= 4 else 20)
    tree = decision_tree("y", max_depth=1, min_instances=2).fit(assembler(["a", "b", "z"]).transform(df))
    assert list(tree.featureImportances.toArray()) == [1.0, 0.0, 0.0]
    assert "feature 0 <= 4.5" in tree.toDebugString


def _brute_stump(xs, ys):
    order = sorted(set(xs))
    if len(order) < 2:
        return None
    best = None
    for lo, hi in zip(order[:-1], order[1:]):
        t = (lo + hi) / 2
        left = [y for x, y in zip(xs, ys) if x <= t]
        right = [y for x, y in zip(xs, ys) if x > t]
        sse = sum((y - np.mean(left)) ** 2 for y in left) + sum((y - np.mean(right)) ** 2 for y in right)
        if best is None or sse < best[0] - 1e-9:
            best = (sse, t, len(left), len(right), np.mean(left), np.mean(right))
    return best


@pytest.mark.parametrize("block_rows", [2_000_000, 5])
def test_stump_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(9)
    a = rng.integers(0, 12, 120).astype(float)
    b = np.round(rng.normal(size=120), 2)
    y = np.where(a > 6, 5.0, 1.0) + rng.normal(0, 0.3, 120)
    df = spark.createDataFrame([(float(p), float(q), 7.0, float(t)) for p, q, t in zip(a, b, y)],
                               "a double, b double, c double, y double")
    got = {r.feature: r for r in best_stumps(df, ["a", "b", "c"], "y", block_rows=block_rows).collect()}
    sst = float(np.sum((y - y.mean()) ** 2))
    for name, col in [("a", a), ("b", b)]:
        sse, t, nl, nr, ml, mr = _brute_stump(col.tolist(), y.tolist())
        r = got[name]
        assert r.threshold == pytest.approx(t)
        assert (r.n_left, r.n_right) == (nl, nr)
        assert r.left_mean == pytest.approx(ml) and r.right_mean == pytest.approx(mr)
        assert r.gain == pytest.approx((sst - sse) / len(y))
    assert got["c"].threshold is None and got["c"].gain == 0.0


def test_metrics_golden_and_evaluator(spark):
    df = spark.createDataFrame([(1.0, 2.0, "val"), (2.0, 2.0, "val"), (3.0, 2.0, "val"),
                                (6.0, 4.0, "val"), (None, 1.0, "val"), (5.0, float("nan"), "val")],
                               "y double, p double, split string")
    rows = {r.split: r for r in metrics_by_split(df, "y", "p", "split", ["train", "val"]).collect()}
    v = rows["val"]
    assert v.n == 4
    assert v.rmse == pytest.approx(math.sqrt(1.5)) and v.mae == pytest.approx(1.0)
    assert v.r2 == pytest.approx(4 / 7)
    assert rows["train"].n == 0 and rows["train"].rmse is None and rows["train"].r2 is None
    complete = df.dropna().filter(~F.isnan("p"))
    for metric, value in [("rmse", v.rmse), ("mae", v.mae), ("r2", v.r2)]:
        ev = RegressionEvaluator(labelCol="y", predictionCol="p", metricName=metric)
        assert ev.evaluate(complete) == pytest.approx(value)


def test_group_metrics_need_two_rows_for_r2(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 3.0, 3.0), (2, 5.0, 4.0), (3, 2.0, 2.0),
                                (3, 2.0, 2.5)], "g int, y double, p double")
    got = {r.g: r for r in metrics_by_group(df, ["g"], "y", "p").collect()}
    assert got[1].r2 is None and got[1].n == 1
    assert got[2].r2 == pytest.approx(1 - 1 / 2)
    assert got[3].r2 is None                       # constant label: SST = 0


def test_top_k_orders_with_ties(spark):
    rows = [(0, "a", 0.1), (1, "b", 0.4), (2, "c", 0.1), (3, "d", 0.4)]
    imp = spark.createDataFrame(rows, "position int, feature string, importance double")
    got = [(r.rank, r.feature) for r in top_k(imp, 3).collect()]
    assert got == [(1, "b"), (2, "d"), (3, "a")]


def test_grid_search_equals_cross_validator(spark):
    from pyspark.ml.regression import RandomForestRegressor
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    from tractml.operators.tuning import grid_search_cv

    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 3))
    y = x[:, 0] * 2 + np.sin(x[:, 1]) + rng.normal(0, 0.1, 300)
    df = spark.createDataFrame(
        [(i % 3, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))],
        "fold int, a double, b double, c double, y double").repartition(2, "fold")
    vec = assembler(["a", "b", "c"]).transform(df).cache()
    rf = RandomForestRegressor(labelCol="y", seed=42)
    grid = (ParamGridBuilder().addGrid(rf.numTrees, [3, 6]).addGrid(rf.maxDepth, [2, 4])
            .build())
    ev = RegressionEvaluator(labelCol="y", metricName="rmse")
    cv = CrossValidator(estimator=rf, estimatorParamMaps=grid, evaluator=ev, numFolds=3,
                        foldCol="fold").fit(vec)
    means, best, model = grid_search_cv(rf, grid, vec, "fold", 3, ev, parallelism=4)
    assert means == pytest.approx(cv.avgMetrics, rel=1e-12)
    assert best == int(np.argmin(cv.avgMetrics))
    assert model.getNumTrees == cv.bestModel.getNumTrees
    assert model.featureImportances == cv.bestModel.featureImportances


def test_forest_search_equals_a_fit_of_every_setting(spark, tmp_path):
    from tractml.operators.models import random_forest
    from tractml.operators.tuning import forest_search_cv

    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 3))
    y = x[:, 0] * 2 + np.sin(3 * x[:, 1]) + rng.normal(0, 0.1, 400)
    df = spark.createDataFrame([(i % 2, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                               "fold int, a double, b double, c double, y double").coalesce(1)
    vec = assembler(["a", "b", "c"]).transform(df).cache()
    grid = [{"numTrees": n, "maxDepth": d, "maxBins": b} for n in (1, 2) for d in (2, 5) for b in (8,)]
    found = forest_search_cv(grid, vec, "y", "fold", 2, 3, 42, str(tmp_path))
    for g, rmse in zip(grid, found):
        errors = []
        for fold in range(2):  # a forest of one tree draws no features, so that a shallow fit repeats a deep one
            fit_part, held = vec.where(f"fold <> {fold}"), vec.where(f"fold = {fold}")
            trees = [random_forest("y", 1, g["maxDepth"], g["maxBins"], 42 + b).fit(fit_part) for b in range(g["numTrees"])]
            predicted = np.mean([[r.prediction for r in t.transform(held).collect()] for t in trees], axis=0)
            errors.append(np.sqrt(np.mean((predicted - [r.y for r in held.collect()]) ** 2)))
        assert rmse == pytest.approx(np.mean(errors), rel=1e-9)
