"""Z-score standardization with moments fitted on training rows."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractml.operators.params import as_float_list, list_param


def standardize_column(c: Column, mean: float | None, std: float | None) -> Column:
    """``(x - mean) / std``; only centred when ``std`` is null or 0, so a constant
    training feature keeps the offset of new values instead of being zeroed."""
    if mean is None:
        return c.cast("double")
    centred = c.cast("double") - F.lit(mean)
    if std is None or std == 0:
        return centred
    return centred / F.lit(std)


def moments(df: DataFrame, cols: list[str]) -> list[tuple[str, int, float | None, float | None]]:
    """``(feature, n, mean, sample std)`` per column from one aggregate over non-null
    values; std is null below two values and the mean below one."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_n{i}"), F.avg(c).alias(f"_m{i}"),
                 F.stddev_samp(c).alias(f"_s{i}")]
    row = df.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(cols):
        n = int(row[f"_n{i}"])
        s = row[f"_s{i}"]
        out.append((c, n, row[f"_m{i}"], None if n < 2 or s is None else float(s)))
    return out


class ZScoreScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fit the mean and sample standard deviation of each input column."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ZScoreScalerModel":
        stats = moments(dataset, self.getInputCols())
        return ZScoreScalerModel(
            inputCols=self.getInputCols(),
            counts=[n for _, n, _, _ in stats],
            means=as_float_list(m for _, _, m, _ in stats),
            stds=as_float_list(s for _, _, _, s in stats),
        )


class ZScoreScalerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Standardizes each input column with the fitted moments; nulls stay null."""

    counts = list_param("counts", "non-null values per column at fit time")
    means = list_param("means", "fitted means, aligned with inputCols")
    stds = list_param("stds", "fitted sample standard deviations, aligned with inputCols")

    @keyword_only
    def __init__(self, *, inputCols=None, counts=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def moments(self) -> list[tuple[str, int, float | None, float | None]]:
        return list(zip(self.getInputCols(), self.getOrDefault(self.counts),
                        self.getOrDefault(self.means), self.getOrDefault(self.stds)))

    def moments_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.moments(), "feature string, n bigint, mean double, std double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({
            c: standardize_column(F.col(c), m, s) for c, _, m, s in self.moments()
        })
