"""Histories, fences from summaries, sums for least squares and completed requests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractml.operators.bootstrap import resampled_sums
from tractml.operators.gram import sums_by
from tractml.operators.nearby import pairs_within
from tractml.plans import experiments, loads
from tractml.plans.housing import KEY, HousingJob, price_unit
from tractml.schemas import ENGINEERED_FEATURES, LABEL, RAW_FEATURES


def test_fences_after_each_load_are_near_the_exact_ones(spark, sf001):
    found = loads.fences_after_each_load(spark, sf001).collect()
    job = HousingJob(spark, sf001)
    one_load = loads.load_summaries(job, job.readings().where("year(loaded_at) = 2015"), "only_2015")
    assert one_load.agg(F.min("load_month"), F.max("load_month")).first()[0].year == 2015
    rows = job.readings().dropDuplicates([KEY])
    for c in [*RAW_FEATURES, LABEL]:
        rows = rows.where(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")))
    bucket = F.conv(F.substring(F.md5(F.concat(F.lit("42:"), F.col(KEY).cast("string"))), 1, 8), 16, 10).cast("long") % 10000
    train = job.engineer.transform(rows.where(bucket < 7000)).withColumn("load", F.trunc("loaded_at", "month")).toPandas()
    assert len({(r.load_month, r.feature) for r in found}) == len(found) == 10 * train["load"].nunique()
    for r in found[::7]:
        values = np.sort(train.loc[train["load"] <= r.load_month, r.feature].to_numpy())
        assert r.n == len(values)
        for p, q in ((0.25, r.q1), (0.75, r.q3)):
            first, last = np.searchsorted(values, q, "left") + 1, np.searchsorted(values, q, "right")
            assert first <= last, "a quartile is a value of the column"
            target = math.ceil(p * r.n)
            assert max(first - target, target - last, 0) <= 0.01 * r.n + 1
        assert (r.lower, r.upper) == pytest.approx((r.q1 - 1.5 * (r.q3 - r.q1), r.q3 + 1.5 * (r.q3 - r.q1)))


def least_squares(x, y):
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


def test_folds_from_one_scan(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 3)) * [1, 5, 0.1]
    x[:, 2] = np.where(np.arange(3000) % 3 == 0, x[:, 2], 7.0)  # constant outside fold 0
    y = 20 + x @ [1.5, -2, 3] + rng.normal(size=3000)
    df = spark.createDataFrame([(i % 3, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))],
                               "fold int, a double, b double, c double, y double")
    sums = sums_by(df, "fold", ["a", "b", "c"], "y")
    every = sums[0] + sums[1] + sums[2]
    assert every.weights == pytest.approx(least_squares(x, y), rel=1e-6)
    for fold in range(3):
        rest = np.arange(3000) % 3 != fold
        used = [0, 1] if fold == 0 else [0, 1, 2]
        weights = (every - sums[fold]).weights
        assert weights[[0, *(i + 1 for i in used)]] == pytest.approx(least_squares(x[rest][:, used], y[rest]), rel=1e-6)
        assert fold or weights[3] == 0
        errors = y[~rest] - np.column_stack([np.ones(1000), x[~rest]]) @ weights
        assert sums[fold].squared_error(weights) == pytest.approx(errors @ errors, rel=1e-6)


def test_price_drivers_equal_a_fit_of_each_year(spark, sf001):
    found = experiments.price_drivers_by_month(spark, sf001).toPandas()
    months = sorted(found["month"].unique())
    job = HousingJob(spark, sf001)
    rows = job.model_rows()
    prepare = experiments.Pipeline(stages=experiments.price_unit().getStages()[:3]).fit(rows.where("split = 'train'"))
    rows = prepare.transform(rows).withColumn("month", F.trunc("recorded_at", "month")).toPandas()
    for month in (months[0], months[len(months) // 2], months[-1]):
        first = month.replace(year=month.year - 1)
        used = rows[(rows["month"] <= month) & (rows["month"] > first)]
        fit = found[found["month"] == month].sort_values("position")
        x = used[ENGINEERED_FEATURES].to_numpy()
        varies = x.max(0) > x.min(0)
        expected = np.zeros(11)
        expected[[0, *(np.flatnonzero(varies) + 1)]] = least_squares(x[:, varies], used[LABEL])
        if varies.any() and not varies.all():  # the intercept holds what constant features would add
            expected[0] = used[LABEL].mean() - x.mean(0) @ expected[1:]
        assert (fit["n"] == len(used)).all()
        assert fit["coefficient"].to_numpy() == pytest.approx(expected, rel=1e-6, abs=1e-9)


def test_resamples_spread_like_draws_with_replacement(spark):
    rng = np.random.default_rng(8)
    values = rng.exponential(size=4000)
    df = spark.createDataFrame([(i, 1.0, float(v)) for i, v in enumerate(values)], "id long, n double, v double")
    sums = resampled_sums(df, "id", ["n", "v"])
    assert sums == pytest.approx(resampled_sums(df.repartition(7), "id", ["n", "v"]))
    means = sums[:, 1] / sums[:, 0]
    drawn = [rng.choice(values, len(values)).mean() for _ in range(4000)]
    low, high = np.percentile(drawn, [2.5, 97.5])
    assert np.percentile(means, [2.5, 97.5]) == pytest.approx([low, high], abs=0.1 * (high - low))


def test_error_bars_hold_the_metrics(spark, sf0001):
    rows = {(r.model, r.metric): r for r in experiments.model_error_bars(spark, sf0001).collect()}
    plain = {(r.model, m): r[m] for r in HousingJob(spark, sf0001).baseline_metrics().where("dataset = 'val'").collect()
             for m in ("rmse", "mae", "r2")}
    assert rows.keys() == plain.keys()
    for (model, metric), r in rows.items():
        assert r.value == pytest.approx(plain[model, metric])
        assert r.low <= r.value <= r.high and r.diff_low <= r.diff <= r.diff_high
        assert r.diff == pytest.approx(r.value - plain["LinearRegression", metric])
        if model == "LinearRegression":
            assert (r.diff, r.diff_low, r.diff_high) == (0, 0, 0)


def test_places_across_the_date_line_and_at_the_pole(spark):
    places = [(1, 0.0, 179.99), (2, 0.0, -179.99), (3, 89.99, 0.0), (4, 89.99, 180.0), (5, 0.0, 179.99), (6, 45.0, 0.0)]
    df = spark.createDataFrame(places, "id int, latitude double, longitude double")
    found = {(r.id, r.other) for r in pairs_within(df, "id", 10.0).collect()}
    assert found == {(1, 2), (2, 1), (3, 4), (4, 3), (1, 5), (5, 1), (2, 5), (5, 2)}
