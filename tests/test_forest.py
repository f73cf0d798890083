"""Forests grown level by level."""

import numpy as np
import pytest

from tractml.operators.forest import Fit, RandomForestModel, binnable, grow
from tractml.operators.models import assembler, random_forest


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, (300, 3)).astype(float)
    y = np.where(x[:, 1] > 4, 10.0, 2.0) + x[:, 0]
    df = spark.createDataFrame([(i % 3, *map(float, r), float(t)) for i, (r, t) in enumerate(zip(x, y))],
                               "fold int, a double, b double, c double, y double").coalesce(2)
    return assembler(["a", "b", "c"]).transform(df).cache()


def test_forests_grown_together_equal_those_grown_alone(rows):
    found = binnable(rows, "features", "y", rows["fold"])
    fits = [Fit(3, 8, 5, 0), Fit(2, 16, 6, 1), Fit(1, 16, 7)]
    for fit, together in zip(fits, grow(found, fits, 4)):
        alone, = grow(found, [fit], 4)
        for a, b in zip(together, alone):
            np.testing.assert_array_equal(a, b)


def test_a_deep_tree_knows_every_drawn_row(rows):
    model = random_forest("y", 1, 8, 32, 1).fit(rows)
    scored = model.transform(rows).toPandas()
    # The label follows from a and b alone, and every pair of them is likely to be drawn.
    assert np.mean(np.abs(scored["prediction"] - scored["y"]) < 1e-9) > 0.9
    assert model.trees.feature[0, 0] == 1 and model.trees.threshold[0, 0] == 4.0
    assert model.featureImportances[2] < 0.05 and sum(model.featureImportances) == pytest.approx(1)


def test_saved_forest_predicts_the_same(rows, tmp_path):
    model = random_forest("y", 4, 3, 32, 1).fit(rows)
    model.write().save(f"{tmp_path}/forest")
    again = RandomForestModel.load(f"{tmp_path}/forest")
    assert again.getNumTrees == 4 and again.featureImportances == model.featureImportances
    assert [r.prediction for r in again.transform(rows).collect()] == [r.prediction for r in model.transform(rows).collect()]


def test_one_label_makes_leaves(spark):
    df = assembler(["a"]).transform(spark.createDataFrame([(float(i), 7.0) for i in range(20)], "a double, y double"))
    model = random_forest("y", 3, 3).fit(df)
    assert {r.prediction for r in model.transform(df).collect()} == {7.0}
    assert not any(model.featureImportances)
