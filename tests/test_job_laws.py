"""Laws that the results of model and scoring jobs keep on any table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tractml.plans import housing
from tractml.plans.housing import HousingJob


@pytest.fixture(scope="module")
def labels(spark, sf0001):
    return HousingJob(spark, sf0001).prepared().select("reading_id", "split", "PRICE").cache()


def test_tree_leaves_predict_their_train_mean(spark, sf0001, labels):
    scored = housing.fit_decision_tree(spark, sf0001).join(labels.drop("split"), "reading_id")
    leaves = scored.where("split = 'train'").groupBy("leaf").agg(
        F.count("*").alias("n"), F.avg("PRICE").alias("mean"), F.min("prediction").alias("low"),
        F.max("prediction").alias("high")).collect()
    assert len(leaves) > 1
    for r in leaves:
        assert r.n >= 2 and r.low == r.high == pytest.approx(r.mean)


def test_forest_predicts_within_the_train_prices(spark, sf0001, labels):
    low, high = labels.where("split = 'train'").agg(F.min("PRICE"), F.max("PRICE")).first()
    scored = housing.fit_random_forest(spark, sf0001)
    assert scored.count() == labels.where("split <> 'test'").count()
    assert scored.where(~F.col("prediction").between(low, high)).count() == 0


def test_folds_hold_each_train_row_out_once(spark, sf0001, labels):
    folds = housing.cv_linear_regression(spark, sf0001).collect()
    n = labels.where("split = 'train'").count()
    assert len(folds) == 3 and sum(r.n_held for r in folds) == n
    assert all(r.n_fit + r.n_held == n and r.rmse > 0 for r in folds)


def test_residual_histogram_counts_every_validation_row(spark, sf0001, labels):
    bins = housing.residual_histogram(spark, sf0001).collect()
    assert len(bins) == 30 and sum(r.n for r in bins) == labels.where("split = 'val'").count()
