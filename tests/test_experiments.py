"""Correlations, imputation, merged loads and least squares against plain restatements."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import functions as F

from tractml.operators.curate import READING_KEY, curate_readings
from tractml.operators.models import assembler, linear_regression
from tractml.plans import experiments, exploration, housing, loads
from tractml.schemas import ENGINEERED_FEATURES, LABEL, RAW_FEATURES
from tractml.sources import survey


def test_constant_features_leave_least_squares_exact(spark, sf001):
    train = housing.HousingJob(spark, sf001).prepared().where("split = 'train'")
    got = linear_regression(LABEL).fit(assembler(ENGINEERED_FEATURES).transform(train))
    data = train.select(*ENGINEERED_FEATURES, LABEL).toPandas().to_numpy()
    x, y = data[:, :-1], data[:, -1]
    varying = np.ptp(x, axis=0) > 0
    assert not varying.all()
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x[:, varying]]), y, rcond=None)
    assert np.allclose([got.intercept, *got.coefficients.toArray()[varying]], want, rtol=1e-9)
    assert not got.coefficients.toArray()[~varying].any()


def test_correlations_by_value_and_by_rank(spark):
    rng = np.random.default_rng(5)
    a = rng.integers(0, 6, 300).astype(float)  # many ties
    rows = [(i, float(x), float(x * 2 + e), 7.0) for i, (x, e) in enumerate(zip(a, rng.normal(0, 3, 300)))]
    df = spark.createDataFrame(rows, "id long, a double, b double, same double")
    got = {(r.column_a, r.column_b): r for r in exploration.correlations(df, "id", ["a", "b", "same"]).collect()}
    table = df.select("a", "b").toPandas()
    assert got["a", "b"].n == 300
    assert got["a", "b"].pearson == pytest.approx(table.corr().iloc[0, 1], abs=1e-12)
    assert got["a", "b"].spearman == pytest.approx(table.rank().corr().iloc[0, 1], abs=1e-12)
    assert got["a", "same"].pearson is None and got["b", "same"].spearman is None
    none = exploration.correlations(df.where("false"), "id", ["a", "b"]).collect()
    assert [tuple(r) for r in none] == [("a", "b", 0, None, None)]


def test_missing_features_get_the_train_median(spark, odd):
    rows = exploration.impute_missing_features(spark, odd).toPandas().set_index("reading_id")
    raw = housing.HousingJob(spark, odd).curated().toPandas().set_index("reading_id")
    raw = raw[raw[LABEL].notna()]
    assert set(rows.index) == set(raw.index)
    raw = raw.loc[rows.index]
    assert (rows["n_filled"] == raw[RAW_FEATURES].isna().sum(axis=1)).all()
    for c in RAW_FEATURES:
        known = np.sort(raw.loc[rows["split"] == "train", c].dropna().to_numpy(dtype=float))
        want = raw[c].astype(float).fillna(known[math.ceil(len(known) / 2) - 1])
        assert np.array_equal(rows[c].astype(float), want), c


def test_merged_load_equals_one_curation(spark, odd):
    changes = loads.merge_latest_load(spark, odd)
    ws = housing.HousingJob(spark, odd).ws
    before, after = (spark.read.parquet(ws.path("load", x)) for x in ("before", "after"))
    whole = curate_readings(housing.HousingJob(spark, odd).readings())
    assert sorted(r[0] for r in after.select("reading_id").collect()) == sorted(
        r[0] for r in whole.select("reading_id").collect())
    was = {tuple(r)[:2]: r[2] for r in before.select(*READING_KEY, "reading_id").collect()}
    now = {tuple(r)[:2]: r[2] for r in after.select(*READING_KEY, "reading_id").collect()}
    want = {(k, "replaced" if k in was else "inserted", was.get(k), v) for k, v in now.items() if was.get(k) != v}
    got = {((r.tract_id, r.survey_year), r.action, r.old_reading_id, r.new_reading_id) for r in changes.collect()}
    assert got == want and got
    assert loads.changed_rows(after, after).count() == 0


def test_more_features_never_fit_worse(spark, sf0001):
    rows = experiments.compare_feature_sets(spark, sf0001).collect()
    train = {r.feature_set: r.rmse for r in rows if r.dataset == "train"}
    assert len(rows) == 6 and train["all"] <= min(train.values()) * (1 + 1e-9)


def test_one_model_is_in_service(spark, sf0001):
    current, candidate = loads.retrain_and_promote_model(spark, sf0001).orderBy(F.desc("role")).collect()
    assert (current.role, candidate.role) == ("current", "candidate")
    better = candidate.n_val > 0 and candidate.rmse < current.rmse
    assert candidate.in_service == better and current.in_service != better
    assert loads.unit_in_service(spark, sf0001).stages[-1].coefficients.size == len(ENGINEERED_FEATURES)


def test_survey_is_parsed_once_into_typed_rows_and_quarantine(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/survey_lines.parquet")
    for got, want in ((survey.ingest_survey_csv(spark, sf0001), survey.ingest(lines)),
                      (survey.quarantine_survey_lines(spark, sf0001), survey.quarantine(lines))):
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    first = survey.preview_survey_rows(spark, sf0001).collect()
    rows = sorted(survey.ingest(lines).collect(), key=lambda r: (r.file_name, r.line_no))[:5]
    assert list(map(str, first)) == list(map(str, rows))


def test_boosted_trees_keep_the_best_number_of_rounds(spark, sf0001):
    rows = experiments.boosted_trees_by_round(spark, sf0001, rounds=6).orderBy("n_trees").collect()
    assert [r.n_trees for r in rows] == list(range(1, 7))
    assert all(b.train_rmse <= a.train_rmse * (1 + 1e-9) for a, b in zip(rows, rows[1:]))
    best = min(rows, key=lambda r: (r.val_rmse, r.n_trees))
    assert [r.n_trees for r in rows if r.is_best] == [best.n_trees]
    saved = GBTRegressionModel.load(housing.HousingJob(spark, sf0001).ws.path("boosted", "model"))
    assert saved.getNumTrees == best.n_trees
