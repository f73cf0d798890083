"""MLlib regressors with the library's defaults, and reports of fitted models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasLabelCol
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractml.operators.forest import RandomForest
from tractml.operators.params import list_param

FEATURES = "features"
PREDICTION = "prediction"

# Aggregation memory per tree-growing pass. A larger budget groups more nodes of many
# trees into one pass over the data, so fits need fewer Spark jobs.
TREE_MEMORY_MB = 1024


def assembler(feature_cols: Sequence[str], handle_invalid: str = "error") -> VectorAssembler:
    """Pack feature columns, in order, into ``features``. With ``error`` a null feature
    raises rather than being silently dropped; ``keep`` turns it into NaN."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES,
                           handleInvalid=handle_invalid)


class LeastSquares(Estimator, HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    """Least squares with an intercept and no penalty, solved from the normal equations:
    one distributed pass builds the Gram matrix, the driver solves a small system.

    A feature with one value in all rows makes that system singular, and an iterative
    solver would only come near the minimizer. Such features are left out of the fit
    and have the coefficient 0.
    """

    @keyword_only
    def __init__(self, *, labelCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "LeastSquaresModel":
        seen = dataset.select(Summarizer.metrics("min", "max").summary(F.col(FEATURES)).alias("s")).first()["s"]
        varying = [i for i, (lo, hi) in enumerate(zip(seen["min"], seen["max"])) if lo != hi]
        used = varying or [0]
        rows = VectorSlicer(inputCol=FEATURES, outputCol="_used", indices=used).transform(dataset)
        fitted = LinearRegression(featuresCol="_used", labelCol=self.getLabelCol(), regParam=0.0,
                                  solver="auto").fit(rows)
        weights = [0.0] * len(seen["min"])
        for i, weight in zip(used, fitted.coefficients):
            weights[i] = float(weight)
        return LeastSquaresModel(weights=[float(fitted.intercept), *weights])


class LeastSquaresModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Appends ``prediction``: the intercept plus the weighted features."""

    weights = list_param("weights", "the intercept, then one coefficient for each feature")

    @keyword_only
    def __init__(self, *, weights=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def intercept(self) -> float:
        return self.getOrDefault(self.weights)[0]

    @property
    def coefficients(self) -> DenseVector:
        return DenseVector(self.getOrDefault(self.weights)[1:])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = F.zip_with(vector_to_array(FEATURES), F.array(*map(F.lit, self.coefficients.toArray().tolist())),
                           lambda x, w: x * w)
        return dataset.withColumn(PREDICTION, F.aggregate(terms, F.lit(self.intercept), lambda a, x: a + x))


def linear_regression(label: str) -> LeastSquares:
    """Least squares of ``label`` on the vector column ``features``."""
    return LeastSquares(labelCol=label)


def decision_tree(label: str, max_depth: int = 8, min_instances: int = 2, max_bins: int = 32,
                  seed: int = 42, leaf_col: str = "") -> DecisionTreeRegressor:
    """Variance-reduction regression tree; always seeded so refits repeat."""
    return DecisionTreeRegressor(featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION,
                                 maxDepth=max_depth, minInstancesPerNode=min_instances,
                                 maxBins=max_bins, seed=seed, leafCol=leaf_col,
                                 maxMemoryInMB=TREE_MEMORY_MB)


def random_forest(label: str, num_trees: int = 100, max_depth: int = 8, max_bins: int = 32,
                  seed: int = 42) -> RandomForest:
    """Bootstrap forest; each node chooses among a third of the features."""
    return RandomForest(featuresCol=FEATURES, labelCol=label, predictionCol=PREDICTION,
                        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed)


def coefficient_table(spark: SparkSession, model: LeastSquaresModel,
                      feature_cols: Sequence[str]) -> DataFrame:
    """``position, term, coefficient``: position 0 is the intercept."""
    rows = [(0, "intercept", float(model.intercept))] + [
        (i + 1, c, float(v)) for i, (c, v) in enumerate(zip(feature_cols, model.coefficients))
    ]
    return spark.createDataFrame(rows, "position int, term string, coefficient double")


def importance_table(spark: SparkSession, importances, feature_cols: Sequence[str]) -> DataFrame:
    """``position, feature, importance``, paired with feature names by position."""
    values = importances.toArray() if hasattr(importances, "toArray") else importances
    rows = [(i, c, float(v)) for i, (c, v) in enumerate(zip(feature_cols, values))]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def top_k(importances: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest importances, descending; ties keep feature position order."""
    # The table has one row per feature, so ranking it in one task is bounded.
    w = Window.orderBy(F.desc("importance"), F.asc("position"))
    return (importances.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "feature", "importance"))
