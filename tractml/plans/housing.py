"""Housing regression jobs over one folder of survey tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs share
their expensive, fitted artefacts through a :class:`~tractml.session.Workspace` below the
session's checkpoint folder: the curated readings, the fitted preprocessing (fences and
moments), the prepared rows partitioned by split, and the linear model. The first job
that needs one writes it; later jobs read it, so every report of a run describes the
same fitted unit and lineage stays short.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractml.operators.curate import curate_readings
from tractml.operators.evaluation import metrics_by_group, metrics_by_split
from tractml.operators.features import InteractionFeatures, complete_rows
from tractml.operators.models import (
    FEATURES,
    PREDICTION,
    assembler,
    coefficient_table,
    decision_tree,
    linear_regression,
    random_forest,
    top_k,
)
from tractml.operators.outliers import IQRFences, IQRFencesModel, capping_counts
from tractml.operators.profile import histograms, missing_counts
from tractml.operators.quantiles import quartile_table
from tractml.operators.scaling import ZScoreScaler, ZScoreScalerModel
from tractml.operators.split import fold_column, keyed_split, random_split, split_counts
from tractml.operators.stump import best_stumps
from tractml.plans.workflow import RegressionWorkflow
from tractml.schemas import (
    TRACT_READINGS,
    ENGINEERED_FEATURES,
    INTERACTION_PARENTS,
    INTERACTIONS,
    LABEL,
    RAW_FEATURES,
    SPLITS,
)
from tractml.session import Workspace
from tractml.sources.tables import read_table

KEY = "reading_id"
PREPARED_COLUMNS = [KEY, "split", *ENGINEERED_FEATURES, LABEL]


def interaction_stage() -> InteractionFeatures:
    """Raw survey columns to the ten engineered features (products, drops, doubles)."""
    return InteractionFeatures(
        products=[list(t) for t in INTERACTIONS],
        dropCols=list(INTERACTION_PARENTS),
        doubleCols=list(ENGINEERED_FEATURES),
    )


def price_unit(relative_error: float = 0.0) -> Pipeline:
    """Preprocessing and least squares as one unit, to be fitted on complete raw train
    rows. Rows that lack a feature pass through the fitted unit without a valid prediction."""
    return Pipeline(stages=[
        interaction_stage(),
        IQRFences(inputCols=ENGINEERED_FEATURES, relativeError=relative_error),
        ZScoreScaler(inputCols=ENGINEERED_FEATURES),
        assembler(ENGINEERED_FEATURES, handle_invalid="keep"),
        linear_regression(LABEL),
    ])


class HousingJob(RegressionWorkflow):
    """The housing workflow: curated readings, label PRICE, key reading_id."""

    def __init__(self, spark: SparkSession, tables_dir: str, workspace: Workspace | None = None):
        super().__init__(spark, workspace or Workspace(spark, tables_dir, ["tract_readings"]), "housing",
                         LABEL, KEY, ENGINEERED_FEATURES, engineer=interaction_stage())
        self.tables_dir = tables_dir

    def readings(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "tract_readings")

    def towns(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "towns")

    def curated(self) -> DataFrame:
        """Curated readings, written once to the workspace and read back."""
        if not self.ws.exists("curated"):
            curate_readings(self.readings()).write.mode("overwrite").parquet(
                self.ws.path("curated"))
        return self.spark.read.schema(TRACT_READINGS).parquet(self.ws.path("curated"))

    def model_rows(self) -> DataFrame:
        """Curated rows with the label and all 13 raw features present, with split."""
        rows = complete_rows(self.curated(), [*RAW_FEATURES, LABEL])
        return keyed_split(rows, KEY)


# ---- profiling and curation -----------------------------------------------------------

def curate_tract_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current reading per tract and survey year, written to the workspace."""
    return HousingJob(spark, tables_dir).curated()


def readings_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw readings, as delivered (repeats included)."""
    return missing_counts(read_table(spark, tables_dir, "tract_readings"))


def parcels_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of parcels, safe across strings, booleans and dates."""
    return missing_counts(read_table(spark, tables_dir, "parcels"))


def exploratory_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of PRICE and 20-bin histograms of the raw features, over the
    finite values of the curated readings."""
    bins = {LABEL: 30, **{c: 20 for c in RAW_FEATURES}}
    return histograms(HousingJob(spark, tables_dir).curated(), bins)


def interaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three interaction products of every curated reading, from raw values."""
    cur = HousingJob(spark, tables_dir).curated()
    prods = InteractionFeatures(products=[list(t) for t in INTERACTIONS]).transform(cur)
    return prods.select(KEY, *[name for name, _, _ in INTERACTIONS])


# ---- splits --------------------------------------------------------------------------

def keyed_split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash split of the model rows: ``reading_id, bucket, split``."""
    return HousingJob(spark, tables_dir).model_rows().select(KEY, "bucket", "split")


def random_split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded random 70/15/15 split of the model rows, as ``randomSplit`` draws it."""
    rows = complete_rows(HousingJob(spark, tables_dir).curated(), [*RAW_FEATURES, LABEL])
    return random_split(rows.select(KEY), KEY, seed=42).select(KEY, "split")


def split_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split, always three rows."""
    return split_counts(HousingJob(spark, tables_dir).model_rows())


# ---- fitted statistics ---------------------------------------------------------------

def _train_engineered(job: HousingJob) -> DataFrame:
    return job.engineered().filter(F.col("split") == "train")


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train quartiles of the engineered features within 1% rank error: the ones the
    saved fences were fitted from, so this report and the fences always agree."""
    return HousingJob(spark, tables_dir).fences().fences_frame(spark).select(
        "feature", "q1", "q3")


def exact_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact train quartiles of the engineered features, as data values."""
    job = HousingJob(spark, tables_dir)
    return quartile_table(_train_engineered(job), ENGINEERED_FEATURES, 0.0)


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train fences per engineered feature: ``feature, q1, q3, iqr, lower, upper``."""
    return HousingJob(spark, tables_dir).fences().fences_frame(spark)


def cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engineered features of every split capped at the train fences."""
    return HousingJob(spark, tables_dir).capped().select(*PREPARED_COLUMNS)


def feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample std of each capped train feature: ``feature, n, mean, std``."""
    return HousingJob(spark, tables_dir).scaler().moments_frame(spark)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped features of every split standardized with the capped train moments."""
    job = HousingJob(spark, tables_dir)
    return job.scaler().transform(job.capped()).select(*PREPARED_COLUMNS)


def capping_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values changed by the train fences, per split and feature."""
    job = HousingJob(spark, tables_dir)
    return capping_counts(job.engineered(), job.fences(), "split", SPLITS)


def prepare_training_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared row with its split, written partitioned by split."""
    return HousingJob(spark, tables_dir).prepared()


def assemble_feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows with their features packed, in order, into an array of doubles."""
    from pyspark.ml.functions import vector_to_array

    vec = HousingJob(spark, tables_dir).vectors(SPLITS)
    return vec.select(KEY, "split", vector_to_array(FEATURES).alias("features"), LABEL)


# ---- linear model --------------------------------------------------------------------

def fit_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of least squares on the prepared train rows."""
    job = HousingJob(spark, tables_dir)
    return coefficient_table(spark, job.linear_model(), ENGINEERED_FEATURES)


def batch_score_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear prediction for every prepared row of every split."""
    return HousingJob(spark, tables_dir).linear_scores()


def _linear_split_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = HousingJob(spark, tables_dir).linear_scores()
    return metrics_by_split(scores, LABEL, PREDICTION, "split", SPLITS)


def metric_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of the linear model per split."""
    return _linear_split_metrics(spark, tables_dir).select("split", "n", "rmse")


def metric_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE of the linear model per split."""
    return _linear_split_metrics(spark, tables_dir).select("split", "n", "mae")


def metric_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R-squared of the linear model per split, around each split's own mean."""
    return _linear_split_metrics(spark, tables_dir).select("split", "n", "r2")


def metrics_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear-model error on held-out rows per town, to find places it predicts badly.

    Held-out model rows keep their town, so they are scored through the saved
    preprocessing and linear model directly (the same values as the prepared rows) and
    never joined back to the readings. Metrics are aggregated per town with partial
    aggregation (the town with a tenth of the rows is one partial row per task), then
    the small result is joined to the town dimension.
    """
    job = HousingJob(spark, tables_dir)
    held = job.model_rows().filter(F.col("split").isin("val", "test"))
    prepared = job.preprocessing().transform(held)
    vec = assembler(ENGINEERED_FEATURES).transform(prepared)
    scored = job.linear_model().transform(vec).select("town_id", LABEL, PREDICTION)
    per_town = metrics_by_group(scored, ["town_id"], LABEL, PREDICTION)
    names = job.towns().select("town_id", "town_name")
    return per_town.join(names, "town_id", "left").select(
        "town_id", "town_name", "n", "rmse", "mae", "r2")


def town_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error per town of the linear model and the tuned forest side by side,
    to see where the forest helps: ``town_id, town_name, n, linear_rmse, forest_rmse,
    rmse_change`` (forest minus linear; negative where the forest is better).

    Both models score the same prepared vectors in one pass; per-town sums are
    partial-aggregated before the shuffle.
    """
    job = HousingJob(spark, tables_dir)
    held = job.model_rows().filter(F.col("split").isin("val", "test"))
    vec = assembler(ENGINEERED_FEATURES).transform(job.preprocessing().transform(held))
    linear = job.linear_model().transform(vec).withColumnRenamed(PREDICTION, "linear_prediction")
    both = job.tuned_forest().transform(linear).select(
        "town_id", LABEL, "linear_prediction", F.col(PREDICTION).alias("forest_prediction"))
    lin = metrics_by_group(both, ["town_id"], LABEL, "linear_prediction").select(
        "town_id", "n", F.col("rmse").alias("linear_rmse"))
    forest = metrics_by_group(both, ["town_id"], LABEL, "forest_prediction").select(
        "town_id", F.col("rmse").alias("forest_rmse"))
    names = job.towns().select("town_id", "town_name")
    return (lin.join(forest, lin["town_id"].eqNullSafe(forest["town_id"]))
            .select(lin["town_id"], "n", "linear_rmse", "forest_rmse")
            .join(names, "town_id", "left")
            .select("town_id", "town_name", "n", "linear_rmse", "forest_rmse",
                    (F.col("forest_rmse") - F.col("linear_rmse")).alias("rmse_change")))


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of the linear model's validation residuals."""
    scores = HousingJob(spark, tables_dir).linear_scores().filter(F.col("split") == "val")
    resid = scores.select((F.col(LABEL) - F.col(PREDICTION)).alias("residual"))
    return histograms(resid, {"residual": 30}).select("bin", "lo", "hi", "n")


def fit_preprocess_and_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preprocessing and least squares fitted as one pipeline on raw train rows, then
    scoring raw validation and test rows with it."""
    job = HousingJob(spark, tables_dir)
    rows = job.model_rows()
    unit = price_unit(job.relative_error).fit(rows.filter(F.col("split") == "train"))
    held = rows.filter(F.col("split").isin("val", "test"))
    return unit.transform(held).select(KEY, "split", PREDICTION)


def cv_linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold cross-validation of least squares on train rows with hash folds.

    All three fits read one cached frame; each fit is one aggregation pass.
    """
    job = HousingJob(spark, tables_dir)
    train = job.vectors(("train",)).withColumn("fold", fold_column(KEY, 3)).cache()
    try:
        rows = []
        for f in range(3):
            fit_part = train.filter(F.col("fold") != f)
            held = train.filter(F.col("fold") == f)
            model = linear_regression(LABEL).fit(fit_part)
            m = metrics_by_split(model.transform(held).withColumn("split", F.lit("held")),
                                 LABEL, PREDICTION, "split", ["held"]).collect()[0]
            rows.append((f, fit_part.count(), int(m["n"]), m["rmse"]))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "fold int, n_fit bigint, n_held bigint, rmse double")


# ---- trees and forests ------------------------------------------------------------

def fit_decision_stump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best single variance-reducing threshold of each prepared feature on train rows."""
    train = HousingJob(spark, tables_dir).prepared().filter(F.col("split") == "train")
    return best_stumps(train, ENGINEERED_FEATURES, LABEL)


def fit_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-8 tree with two train rows per leaf; each train and val row's leaf and
    prediction."""
    job = HousingJob(spark, tables_dir)
    tree = decision_tree(LABEL, max_depth=8, min_instances=2, leaf_col="leaf").fit(
        job.training_frame(("train",)))
    return tree.transform(job.vectors(("train", "val"))).select(
        KEY, "split", F.col("leaf").cast("int").alias("leaf"), PREDICTION)


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The baseline forest (100 trees, depth 8, seed 42); train and val predictions."""
    job = HousingJob(spark, tables_dir)
    train = job.training_frame(("train",))
    forest = random_forest(LABEL, 100, 8, 32, 42).fit(train)
    return forest.transform(job.vectors(("train", "val"))).select(KEY, "split", PREDICTION)


def baseline_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation metrics of the three baseline regressors."""
    return HousingJob(spark, tables_dir).baseline_metrics()


# ---- tuning, the saved unit and its reports -------------------------------------------

def cv_grid_search_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 3-fold RMSE of every point of the 18-point forest grid on train rows."""
    return HousingJob(spark, tables_dir).cv_results()


def best_forest_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-RMSE grid point and the tree count of the forest refitted with it."""
    return HousingJob(spark, tables_dir).best_params()


def tune_forest_by_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation metrics of the cross-validated forest."""
    return HousingJob(spark, tables_dir).tuned_metrics(["train", "val"])


def tuned_forest_test_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned forest scored once on the held-out test split."""
    return HousingJob(spark, tables_dir).tuned_metrics(["test"])


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each prepared feature in the tuned forest."""
    return HousingJob(spark, tables_dir).importances()


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most important features of the tuned forest, most important first."""
    return top_k(HousingJob(spark, tables_dir).importances(), 10)


def housing_regression_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole workflow: curated readings to prepared splits, three baselines, a
    cross-validated forest saved with its preprocessing, its importances, and the
    nine-row metrics table, each written to the workspace."""
    job = HousingJob(spark, tables_dir)
    job.prepared()
    metrics = job.workflow_metrics()
    if not job.ws.exists("housing", "importances"):
        job.importances().coalesce(1).write.mode("overwrite").parquet(
            job.ws.path("housing", "importances"))
    return metrics


def save_final_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted unit (preprocessing and tuned forest) and report its fitted
    preprocessing: per feature the quartiles, fences, mean and std.

    An existing unit is never overwritten: it is reloaded and reported instead.
    """
    job = HousingJob(spark, tables_dir)
    unit = job.final_unit()
    fences: IQRFencesModel = unit.stages[1]
    scaler: ZScoreScalerModel = unit.stages[2]
    moments = {c: (m, s) for c, _, m, s in scaler.moments()}
    rows = [(i, c, q1, q3, lo, up, *moments[c])
            for i, (c, q1, q3, lo, up) in enumerate(fences.fences())]
    return spark.createDataFrame(
        rows, "position int, feature string, q1 double, q3 double, lower double, "
              "upper double, mean double, std double")
