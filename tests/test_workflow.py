"""The regression workflow end to end on the smallest tables, with a small grid."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tractml.plans import housing
from tractml.plans.housing import HousingJob
from tractml.plans.parcels import select_numeric_features
from tractml.schemas import ENGINEERED_FEATURES
from tractml.session import Workspace

SMALL_GRID = {"numTrees": [5, 10], "maxDepth": [3], "maxBins": [16]}


@pytest.fixture(scope="module")
def job(spark, sf0001, tmp_path_factory):
    ws = Workspace(spark, sf0001, ["tract_readings"], root=str(tmp_path_factory.mktemp("ws")))
    j = HousingJob(spark, sf0001, workspace=ws)
    j.grid = SMALL_GRID
    return j


def test_prepared_rows_laws(job):
    prepared = job.prepared()
    model_rows = job.model_rows()
    assert prepared.count() == model_rows.count()
    assert prepared.select("reading_id").distinct().count() == prepared.count()
    train = prepared.filter(F.col("split") == "train")
    for c, n, mean, std in job.scaler().moments():
        if std:
            s = train.agg(F.avg(c).alias("m"), F.stddev_samp(c).alias("s")).collect()[0]
            assert abs(s.m) < 1e-9 and abs(s.s - 1) < 1e-9
    for c, q1, q3, lo, up in job.fences().fences():
        assert lo <= q1 <= q3 <= up
    assert prepared.filter(F.col("PRICE").isNull()).count() == 0


def test_linear_scores_and_metrics(job):
    scores = job.linear_scores()
    train = scores.filter(F.col("split") == "train")
    agg = train.agg(F.sum(F.col("PRICE") - F.col("prediction")).alias("r"),
                    F.sum(F.abs("PRICE")).alias("a")).collect()[0]
    assert abs(agg.r) <= 1e-6 * agg.a


def test_tuning_picks_lowest_and_saves_unit(job, spark):
    cv = job.cv_results().collect()
    assert len(cv) == 2 and all(r.mean_rmse > 0 for r in cv)
    best = job.best_params().collect()[0]
    assert best.mean_rmse == min(r.mean_rmse for r in cv)
    assert best.n_trees_fitted == best.num_trees
    imp = job.importances().collect()
    assert abs(sum(r.importance for r in imp) - 1) < 1e-9 and all(r.importance >= 0 for r in imp)
    assert [r.feature for r in imp] == ENGINEERED_FEATURES
    unit = job.final_unit()
    again = PipelineModel.load(job.ws.path("housing", "final_unit"))
    raw = job.model_rows().filter(F.col("split") == "test")
    a = sorted((r.reading_id, r.prediction) for r in unit.transform(raw).collect())
    b = sorted((r.reading_id, r.prediction) for r in again.transform(raw).collect())
    assert a == b
    # Scoring through the unit equals the tuned forest on prepared rows.
    prepared = {r.reading_id: r.prediction for r in
                job.tuned_forest().transform(job.vectors(("test",))).collect()}
    assert all(abs(prepared[k] - v) < 1e-9 for k, v in a)


def test_workflow_table(job):
    rows = job.workflow_metrics().collect()
    assert len(rows) == 9
    for r in rows:
        assert r.rmse >= r.mae >= 0 and r.r2 <= 1


def test_select_numeric_features(spark, sf0001):
    got = [(r.position, r.column_name, r.data_type) for r in
           select_numeric_features(spark, sf0001).collect()]
    assert got == [(0, "lot_sqft", "double"), (1, "floor_sqft", "double"),
                   (2, "year_built", "int"), (3, "bedrooms", "int"), (4, "bathrooms", "double"),
                   (5, "garage_spaces", "int"), (6, "condition_score", "int")]


def test_metrics_by_town_covers_held_out_rows(spark, sf0001, job):
    towns = housing.metrics_by_town(spark, sf0001).collect()
    held = job.linear_scores().filter(F.col("split").isin("val", "test")).count()
    assert sum(r.n for r in towns) == held


def test_saved_unit_scores_in_a_new_session(job, spark, tmp_path):
    unit_path = job.ws.path("housing", "final_unit")
    job.final_unit()
    raw = job.model_rows().filter(F.col("split") == "test").drop("split", "bucket")
    raw_path, out_path = str(tmp_path / "raw"), str(tmp_path / "scored")
    raw.write.parquet(raw_path)
    script = textwrap.dedent(f"""
        from pyspark.ml import PipelineModel
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]")
                 .config("spark.ui.enabled", "false").getOrCreate())
        unit = PipelineModel.load({unit_path!r})
        unit.transform(spark.read.parquet({raw_path!r})) \\
            .select("reading_id", "prediction").write.parquet({out_path!r})
        spark.stop()
    """)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    subprocess.run([sys.executable, "-c", script], check=True, env=env, timeout=600,
                   capture_output=True)
    other = {r.reading_id: r.prediction for r in spark.read.parquet(out_path).collect()}
    here = {r.reading_id: r.prediction for r in
            job.final_unit().transform(spark.read.parquet(raw_path)).collect()}
    assert other == here and len(here) > 0


def test_one_unit_fit_equals_prepared_rows_fit(spark, sf0001):
    unit = {r.reading_id: r.prediction for r in
            housing.fit_preprocess_and_model(spark, sf0001).collect()}
    staged = {r.reading_id: r.prediction for r in
              housing.batch_score_linear(spark, sf0001)
              .filter(F.col("split").isin("val", "test")).collect()}
    assert set(unit) == set(staged) and len(unit) > 0
    assert max(abs(unit[k] - staged[k]) for k in unit) < 1e-6
