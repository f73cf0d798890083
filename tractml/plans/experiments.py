"""Experiments with the price model: other features, other periods, boosted trees."""

from __future__ import annotations

from datetime import date
from functools import reduce
from multiprocessing.pool import ThreadPool
from operator import add

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractml.operators.bootstrap import resampled_sums
from tractml.operators.evaluation import metrics_by_split
from tractml.operators.features import InteractionFeatures, complete_rows
from tractml.operators.gram import sums_by
from tractml.operators.models import FEATURES, PREDICTION, assembler, linear_regression
from tractml.operators.outliers import IQRFences
from tractml.operators.scaling import ZScoreScaler
from tractml.plans.housing import HousingJob, price_unit
from tractml.plans.workflow import SEED
from tractml.schemas import ENGINEERED_FEATURES, INTERACTIONS, LABEL, RAW_FEATURES

PRODUCTS = [name for name, _, _ in INTERACTIONS]
FEATURE_SETS = {"raw": RAW_FEATURES, "engineered": ENGINEERED_FEATURES, "all": [*RAW_FEATURES, *PRODUCTS]}
#: Months that a monthly refit looks back on, and the least rows it needs.
WINDOW_MONTHS, LEAST_ROWS = 12, 30
#: Years whose models are fitted at the same time.
CONCURRENT_YEARS = 4


def compare_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation error of the linear model on the raw features, on the
    engineered ones and on both: do the products replace their factors or join them?

    Fences and moments belong to single features, so they are fitted once for all sets.
    """
    every = FEATURE_SETS["all"]
    rows = HousingJob(spark, tables_dir).model_rows().where("split in ('train', 'val')")
    rows = InteractionFeatures(products=[list(t) for t in INTERACTIONS], doubleCols=every).transform(rows).select(
        "split", *every, LABEL)
    prepare = Pipeline(stages=[IQRFences(inputCols=every, relativeError=0.0), ZScoreScaler(inputCols=every)])
    prepared = prepare.fit(rows.where("split = 'train'")).transform(rows).cache()
    try:
        found = []
        for name, features in FEATURE_SETS.items():
            vectors = assembler(features).transform(prepared)
            model = linear_regression(LABEL).fit(vectors.where("split = 'train'"))
            errors = metrics_by_split(model.transform(vectors), LABEL, PREDICTION, "split", ["train", "val"])
            found += [(name, r["split"], len(features), r["rmse"], r["mae"], r["r2"]) for r in errors.collect()]
    finally:
        prepared.unpersist()
    return spark.createDataFrame(
        found, "feature_set string, dataset string, n_features int, rmse double, mae double, r2 double")


def yearly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each survey year, the error of the price model fitted on all earlier years."""
    rows = complete_rows(HousingJob(spark, tables_dir).curated(), [*RAW_FEATURES, LABEL]).select(
        "survey_year", *RAW_FEATURES, LABEL).cache()

    def tested(year: int) -> tuple:
        earlier = rows.where(F.col("survey_year") < year)
        scored = price_unit().fit(earlier).transform(rows.where(F.col("survey_year") == year))
        scored = scored.withColumn("year", F.lit("year"))
        errors = metrics_by_split(scored, LABEL, PREDICTION, "year", ["year"]).first()
        means = scored.agg(F.avg(LABEL), F.avg(PREDICTION)).first()
        return year, earlier.count(), errors["n"], *means, errors["rmse"], errors["mae"], errors["r2"]

    try:
        years = sorted(r[0] for r in rows.select("survey_year").distinct().collect())
        with ThreadPool(CONCURRENT_YEARS) as pool:
            found = pool.map(inheritable_thread_target(spark)(tested), years[1:], chunksize=1)
    finally:
        rows.unpersist()
    return spark.createDataFrame(found, "survey_year int, n_fit bigint, n_test bigint, mean_price double, "
                                        "mean_prediction double, rmse double, mae double, r2 double")


def boosted_trees_by_round(spark: SparkSession, tables_dir: str, rounds: int = 100) -> DataFrame:
    """Error of gradient-boosted trees after each round, and the best number of trees by
    validation error. The model with that many trees is saved in the workspace."""
    job = HousingJob(spark, tables_dir)
    out = ("boosted", "rounds")
    if not job.ws.exists(*out):
        train, val = job.training_frame(("train",)).cache(), job.vectors(("val",)).cache()
        try:
            def fitted(n: int):
                return GBTRegressor(featuresCol=FEATURES, labelCol=LABEL, maxIter=n, maxDepth=5, stepSize=0.1,
                                    lossType="squared", subsamplingRate=1.0, seed=SEED).fit(train)

            model = fitted(rounds)
            errors = [[e**0.5 for e in model.evaluateEachIteration(x, "squared")] for x in (train, val)]
            best = errors[1].index(min(errors[1])) + 1
            # Rounds build on each other, so a shorter fit gives the same first trees.
            kept = model if best == rounds else fitted(best)
            kept.write().overwrite().save(job.ws.path("boosted", "model"))
            job.ws.commit("boosted", "model")
        finally:
            train.unpersist()
            val.unpersist()
        spark.createDataFrame([(n, *e, n == best) for n, e in enumerate(zip(*errors), 1)],
                              "n_trees int, train_rmse double, val_rmse double, is_best boolean").coalesce(
            1).write.mode("overwrite").parquet(job.ws.path(*out))
    return spark.read.parquet(job.ws.path(*out))


def price_drivers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the linear model refitted every month on the last twelve months.

    Fences and moments are those of all train rows, so that months compare. The rows are
    scanned once, for the sums of each month; a fit adds up twelve of them.
    """
    rows = HousingJob(spark, tables_dir).model_rows()
    prepared = price_unit().getStages()[:3]
    rows = Pipeline(stages=prepared).fit(rows.where("split = 'train'")).transform(rows)
    month = F.year("recorded_at") * 12 + F.month("recorded_at") - 1
    sums = sums_by(rows.withColumn("month", month), "month", ENGINEERED_FEATURES, LABEL)
    found = []
    for last in range(min(sums, default=0), max(sums, default=-1) + 1):
        seen = [sums[m] for m in range(last - WINDOW_MONTHS + 1, last + 1) if m in sums]
        if sum(s.n for s in seen) >= LEAST_ROWS:
            total = reduce(add, seen)
            found += [(date(last // 12, last % 12 + 1, 1), i, term, total.n, float(w)) for i, (term, w) in enumerate(
                zip(["intercept", *ENGINEERED_FEATURES], total.weights))]
    return spark.createDataFrame(found, "month date, position int, term string, n bigint, coefficient double")


def model_error_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation metrics of the baseline models with the range that chance leaves open, and
    the same for their difference from the linear model.

    All models are scored side by side and share the resamples, so that a difference isn't
    blurred by the choice of rows. Metrics follow from a few sums of each resample.
    """
    job = HousingJob(spark, tables_dir)
    models = job.baseline_models()
    rows = job.vectors(("val",))
    for i, model in enumerate(models.values()):
        rows = model.transform(rows).withColumnRenamed(PREDICTION, f"p{i}")
    middle = rows.agg(F.avg(LABEL)).first()[0] or 0.0  # keeps squares small
    y = F.col(LABEL) - middle
    errors = {f"e{i}": F.col(LABEL) - F.col(f"p{i}") for i in range(len(models))}
    sums = rows.select(job.key, F.lit(1.0).alias("n"), y.alias("y"), (y * y).alias("yy"), *(
        c.alias(name) for e, error in errors.items() for name, c in ((f"{e}_abs", F.abs(error)), (f"{e}_sq", error * error))))
    cols = sums.columns[1:]
    whole = np.array([sums.agg(*(F.sum(c) for c in cols)).first()], dtype=float)

    def metrics(of: np.ndarray) -> dict[str, np.ndarray]:
        """One column for each model."""
        n, total, squares, absolute, squared = of[:, :1], of[:, 1:2], of[:, 2:3], of[:, 3::2], of[:, 4::2]
        with np.errstate(all="ignore"):
            return {"rmse": np.sqrt(squared / n), "mae": absolute / n, "r2": 1 - squared / (squares - total**2 / n)}

    found, value = [], metrics(whole)
    drawn = metrics(resampled_sums(sums, job.key, cols))
    for name in value:
        gap, gaps = (x[name] - x[name][:, :1] for x in (value, drawn))
        ends = (np.nanpercentile(x, [2.5, 97.5], axis=0) for x in (drawn[name], gaps))
        (low, high), (gap_low, gap_high) = ends
        found += [(model, name, *(float(x[i]) for x in (value[name][0], low, high, gap[0], gap_low, gap_high)))
                  for i, model in enumerate(models)]
    return spark.createDataFrame(found, "model string, metric string, value double, low double, high double, "
                                        "diff double, diff_low double, diff_high double")
