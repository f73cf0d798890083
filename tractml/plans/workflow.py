"""A regression workflow over any table: prepare, fit, compare, tune, save.

Given model rows with a ``split`` column, a label, a key and the feature columns, the
workflow fits the preprocessing (optional feature engineering, IQR capping, z-scoring)
on train rows only, writes the prepared rows partitioned by split, fits the baseline
regressors, tunes a forest by cross-validation on hash folds of the train rows, and
saves the whole fitted unit so later jobs score raw rows without refitting.

Fitted artefacts live in a workspace folder and are reused when present, so a run's
reports all describe the same fitted unit, and a rerun after a failure resumes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractml.operators.evaluation import METRIC_SCHEMA, metrics_by_split, model_rows
from tractml.operators.forest import RandomForestModel
from tractml.operators.models import (
    FEATURES,
    PREDICTION,
    LeastSquaresModel,
    assembler,
    decision_tree,
    importance_table,
    linear_regression,
    random_forest,
)
from tractml.operators.outliers import IQRFences, IQRFencesModel
from tractml.operators.scaling import ZScoreScaler, ZScoreScalerModel
from tractml.operators.split import fold_column
from tractml.operators.tuning import forest_search_cv
from tractml.schemas import SPLITS
from tractml.session import Workspace

# The forest grid searched by cross-validation, in tie-break order: a tie on mean RMSE
# goes to the earliest point, ordered by trees, then depth, then bins, ascending.
FOREST_GRID = {
    "numTrees": [100, 200, 300],
    "maxDepth": [5, 8, 10],
    "maxBins": [32, 40],
}
N_FOLDS = 3
SEED = 42
MAX_CONCURRENT_FITS = 8

# Rows per partition of a training frame. Every partition builds its own statistics of all
# open tree nodes, so small ones multiply the work; too few leave cores idle. Small tables
# have up to SMALL_PARTITIONS with few rows each, large ones have more rows in each. The
# number depends on the rows alone: seeded fits are the same on any cluster.
TRAIN_ROWS_PER_PARTITION = 500_000
SMALL_ROWS_PER_PARTITION, SMALL_PARTITIONS = 25_000, 12


def training_partitions(n: int, most_small: int = SMALL_PARTITIONS) -> int:
    """Partitions for ``n`` training rows."""
    small = min(most_small, math.ceil(n / SMALL_ROWS_PER_PARTITION))
    return max(1, small, math.ceil(n / TRAIN_ROWS_PER_PARTITION))


def save_unit(unit: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a fitted unit; an existing one is kept unless ``overwrite`` is asked for
    (Spark's writer raises when the folder exists)."""
    writer = unit.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


class RegressionWorkflow:
    """Shared, fitted state of one regression problem. Subclasses supply model rows."""

    def __init__(self, spark: SparkSession, ws: Workspace, name: str, label: str, key: str,
                 feature_cols: Sequence[str], engineer: Transformer | None = None,
                 relative_error: float = 0.01, cv_parallelism: int | None = None,
                 grid: dict[str, list] | None = None):
        self.spark = spark
        self.ws = ws
        self.name = name
        self.label = label
        self.key = key
        self.feature_cols = list(feature_cols)
        self.engineer = engineer
        self.relative_error = relative_error
        self.grid = dict(grid or FOREST_GRID)
        # Concurrent fits share the executors' memory for node statistics.
        self.cv_parallelism = cv_parallelism or min(
            MAX_CONCURRENT_FITS, max(2, spark.sparkContext.defaultParallelism))

    # ---- inputs ---------------------------------------------------------------------
    def model_rows(self) -> DataFrame:
        """Complete rows with a ``split`` column; raw columns, before engineering."""
        raise NotImplementedError

    def _path(self, *parts: str) -> str:
        return self.ws.path(self.name, *parts)

    def _exists(self, *parts: str) -> bool:
        return self.ws.exists(self.name, *parts)

    @property
    def prepared_columns(self) -> list[str]:
        return [self.key, "split", *self.feature_cols, self.label]

    def engineered(self) -> DataFrame:
        rows = self.model_rows()
        if self.engineer is not None:
            rows = self.engineer.transform(rows)
        return rows.select(*self.prepared_columns)

    # ---- fitted preprocessing --------------------------------------------------------
    def preprocessing_pipeline(self) -> Pipeline:
        stages = [] if self.engineer is None else [self.engineer]
        stages += [
            IQRFences(inputCols=self.feature_cols, relativeError=self.relative_error),
            ZScoreScaler(inputCols=self.feature_cols),
        ]
        return Pipeline(stages=stages)

    def preprocessing(self) -> PipelineModel:
        """Preprocessing fitted on raw train rows only; saved once and reused."""
        if not self._exists("preprocess"):
            train = self.model_rows().filter(F.col("split") == "train")
            self.preprocessing_pipeline().fit(train).write().overwrite().save(
                self._path("preprocess"))
            self.ws.commit(self.name, "preprocess")
        return PipelineModel.load(self._path("preprocess"))

    def fences(self) -> IQRFencesModel:
        return self.preprocessing().stages[-2]

    def scaler(self) -> ZScoreScalerModel:
        return self.preprocessing().stages[-1]

    def capped(self) -> DataFrame:
        return self.fences().transform(self.engineered())

    def prepared(self) -> DataFrame:
        """Prepared rows of every split, written partitioned by split and read back."""
        if not self._exists("prepared"):
            out = self.preprocessing().transform(self.model_rows()).select(*self.prepared_columns)
            out.write.mode("overwrite").partitionBy("split").parquet(self._path("prepared"))
        return self.spark.read.parquet(self._path("prepared")).select(*self.prepared_columns)

    def vectors(self, splits: Sequence[str] = ("train",)) -> DataFrame:
        rows = self.prepared().filter(F.col("split").isin(list(splits)))
        return assembler(self.feature_cols).transform(rows).select(
            self.key, "split", FEATURES, self.label)

    def training_frame(self, splits: Sequence[str] = ("train",), most_small: int = SMALL_PARTITIONS) -> DataFrame:
        """Vectors in a fixed layout for iterative learners: the partition count follows
        the row count, rows are placed by key and sorted, so seeded fits repeat. Small
        tables have up to ``most_small`` partitions."""
        vec = self.vectors(splits)
        return vec.repartition(training_partitions(vec.count(), most_small), self.key).sortWithinPartitions(self.key)

    # ---- linear model --------------------------------------------------------------
    def linear_model(self) -> LeastSquaresModel:
        if not self._exists("linear"):
            model = linear_regression(self.label).fit(self.vectors(("train",)))
            model.write().overwrite().save(self._path("linear"))
            self.ws.commit(self.name, "linear")
        return LeastSquaresModel.load(self._path("linear"))

    def linear_scores(self) -> DataFrame:
        return self.linear_model().transform(self.vectors(SPLITS)).select(
            self.key, "split", self.label, PREDICTION)

    # ---- baseline comparison --------------------------------------------------------
    def baseline_models(self) -> dict[str, Model]:
        """Linear regression, the depth-8 tree and the 100-tree forest by name, fitted on
        train rows and saved once."""
        estimators = {
            "DecisionTreeRegressor": (decision_tree(self.label, 8, 2, seed=SEED), DecisionTreeRegressionModel),
            "RandomForestRegressor_baseline": (random_forest(self.label, 100, 8, 32, SEED), RandomForestModel),
        }
        missing = [name for name in estimators if not self._exists("baseline", name)]
        if missing:
            train = self.training_frame(("train",)).cache()

            def save(name: str) -> None:
                estimators[name][0].fit(train).write().overwrite().save(self._path("baseline", name))
                self.ws.commit(self.name, "baseline", name)

            try:
                # The fits are independent; submitting them together keeps the cluster busy
                # while each tree learner waits on its driver-side steps.
                in_session = inheritable_thread_target(self.spark)
                with ThreadPool(processes=len(missing) + 1) as pool:
                    linear = pool.apply_async(in_session(self.linear_model))
                    pool.map(in_session(save), missing)
                    linear.get()
            finally:
                train.unpersist()
        return {"LinearRegression": self.linear_model(),
                **{name: kind.load(self._path("baseline", name)) for name, (_, kind) in estimators.items()}}

    def baseline_metrics(self) -> DataFrame:
        """Linear, depth-8 tree and 100-tree forest on train and val (six rows), written
        once to the workspace."""
        if not self._exists("baseline_metrics"):
            scored_on = self.vectors(("train", "val"))
            parts = [model_rows(name, metrics_by_split(
                m.transform(scored_on), self.label, PREDICTION, "split", ["train", "val"]))
                for name, m in self.baseline_models().items()]
            reduce(DataFrame.unionByName, parts).coalesce(1).write.mode("overwrite").parquet(
                self._path("baseline_metrics"))
        return self.spark.read.schema(METRIC_SCHEMA).parquet(self._path("baseline_metrics"))

    # ---- tuning ---------------------------------------------------------------------
    def tune(self) -> None:
        """Cross-validate the forest grid on hash folds of train rows, refit the best on
        all train rows, and save the cross-validation table and the fitted unit.

        Settings that differ in the number of trees or their depth share trees in the search;
        the chosen setting is fitted anew as one forest on all train rows. A finished unit
        is never replaced; only what a stopped run left behind is.
        """
        if self._exists("final_unit"):
            return
        # Forests spread over tasks by tree as well, so that few partitions do.
        train = self.training_frame(("train",), 1).withColumn("fold", fold_column(self.key, N_FOLDS)).cache()
        grid = [dict(zip(self.grid, point)) for point in product(*self.grid.values())]
        means = forest_search_cv(grid, train, self.label, "fold", N_FOLDS, self.cv_parallelism,
                                 SEED, self._path("search"))
        chosen = grid[means.index(min(means))]  # the earliest of equals
        best = random_forest(self.label, chosen["numTrees"], chosen["maxDepth"], chosen["maxBins"], SEED).fit(train)
        train.unpersist()
        rows = [(g["numTrees"], g["maxDepth"], g["maxBins"], float(m)) for g, m in zip(grid, means)]
        self.spark.createDataFrame(
            rows, "num_trees int, max_depth int, max_bins int, mean_rmse double"
        ).coalesce(1).write.mode("overwrite").parquet(self._path("cv_results"))
        unit = PipelineModel(stages=[
            *self.preprocessing().stages,
            assembler(self.feature_cols, handle_invalid="keep"),
            best,
        ])
        save_unit(unit, self._path("final_unit"), overwrite=True)
        self.ws.commit(self.name, "final_unit")

    def cv_results(self) -> DataFrame:
        self.tune()
        return self.spark.read.parquet(self._path("cv_results")).select(
            "num_trees", "max_depth", "max_bins", "mean_rmse")

    def final_unit(self) -> PipelineModel:
        """The saved unit: preprocessing, assembler and the tuned forest."""
        self.tune()
        return PipelineModel.load(self._path("final_unit"))

    def tuned_forest(self) -> RandomForestModel:
        return self.final_unit().stages[-1]

    def best_params(self) -> DataFrame:
        """The grid point with the lowest mean RMSE (ties to the earliest), with the
        number of trees in the refitted model."""
        best = (self.cv_results()
                .orderBy("mean_rmse", "num_trees", "max_depth", "max_bins").limit(1))
        n_trees = self.tuned_forest().getNumTrees
        return best.withColumn("n_trees_fitted", F.lit(n_trees).cast("int"))

    def tuned_metrics(self, splits: Sequence[str]) -> DataFrame:
        """Metrics of the tuned forest on prepared rows of the given splits."""
        forest = self.tuned_forest()
        scored = forest.transform(self.vectors(splits))
        return model_rows("RandomForestRegressor_tuned",
                          metrics_by_split(scored, self.label, PREDICTION, "split", list(splits)))

    def importances(self) -> DataFrame:
        return importance_table(self.spark, self.tuned_forest().featureImportances,
                                self.feature_cols)

    def workflow_metrics(self) -> DataFrame:
        """The nine-row comparison table, written once: three baselines on train and val
        and the tuned forest on train, val and test."""
        if not self._exists("metrics"):
            table = self.baseline_metrics().unionByName(self.tuned_metrics(SPLITS))
            table.coalesce(1).write.mode("overwrite").parquet(self._path("metrics"))
        return self.spark.read.schema(METRIC_SCHEMA).parquet(self._path("metrics"))
