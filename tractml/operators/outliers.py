"""Outlier fences fitted on training rows, and capping at those fences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractml.operators.params import as_float_list, bool_param, float_param, list_param
from tractml.operators.quantiles import quartile_table


def cap_column(c: Column, lower: float | None, upper: float | None) -> Column:
    """Values below ``lower`` become ``lower``, above ``upper`` become ``upper``.

    NaN sorts above every number in Spark, so it becomes ``upper``; null stays null.
    (``least(greatest(...))`` would not do: it turns null into a fence.)
    """
    if lower is None or upper is None:
        return c
    return (F.when(c < F.lit(lower), F.lit(lower))
            .when(c > F.lit(upper), F.lit(upper))
            .otherwise(c.cast("double")))


class _FenceParams(HasInputCols):
    relativeError = float_param(
        "relativeError", "rank error of the quartiles; 0 computes them exactly")
    whisker = float_param("whisker", "fence distance in interquartile ranges")
    skipZeroIqr = bool_param(
        "skipZeroIqr", "leave a feature uncapped when its interquartile range is 0")

    def __init__(self):
        super().__init__()
        self._setDefault(relativeError=0.01, whisker=1.5, skipZeroIqr=False)


class IQRFences(Estimator, _FenceParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fit fences ``q1 - w * iqr`` and ``q3 + w * iqr`` per input column.

    Quartiles come from the fitting rows only (one pass for all columns). A zero
    interquartile range gives both fences equal to ``q1`` unless ``skipZeroIqr``; a
    column with no values gets no fences and is left uncapped.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, relativeError=0.01, whisker=1.5, skipZeroIqr=False):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "IQRFencesModel":
        cols = self.getInputCols()
        w = self.getOrDefault(self.whisker)
        rows = quartile_table(dataset, cols, self.getOrDefault(self.relativeError)).collect()
        by_name = {r["feature"]: (r["q1"], r["q3"]) for r in rows}
        q1s, q3s, lows, ups = [], [], [], []
        for c in cols:
            q1, q3 = by_name.get(c, (None, None))
            q1s.append(q1)
            q3s.append(q3)
            if q1 is None or q3 is None:
                lows.append(None)
                ups.append(None)
                continue
            iqr = q3 - q1
            if iqr == 0 and self.getOrDefault(self.skipZeroIqr):
                lows.append(None)
                ups.append(None)
            else:
                lows.append(q1 - w * iqr)
                ups.append(q3 + w * iqr)
        model = IQRFencesModel(inputCols=cols, q1s=as_float_list(q1s), q3s=as_float_list(q3s),
                               lowers=as_float_list(lows), uppers=as_float_list(ups))
        model._set(relativeError=self.getOrDefault(self.relativeError),
                   whisker=w, skipZeroIqr=self.getOrDefault(self.skipZeroIqr))
        return model


class IQRFencesModel(Model, _FenceParams, DefaultParamsReadable, DefaultParamsWritable):
    """Caps each input column at its fitted fences; every row is kept."""

    q1s = list_param("q1s", "fitted first quartiles, aligned with inputCols")
    q3s = list_param("q3s", "fitted third quartiles, aligned with inputCols")
    lowers = list_param("lowers", "lower fences, aligned with inputCols; null: uncapped")
    uppers = list_param("uppers", "upper fences, aligned with inputCols; null: uncapped")

    @keyword_only
    def __init__(self, *, inputCols=None, q1s=None, q3s=None, lowers=None, uppers=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fences(self) -> list[tuple[str, float | None, float | None, float | None, float | None]]:
        """``(feature, q1, q3, lower, upper)`` per input column."""
        return list(zip(self.getInputCols(), self.getOrDefault(self.q1s),
                        self.getOrDefault(self.q3s), self.getOrDefault(self.lowers),
                        self.getOrDefault(self.uppers)))

    def fences_frame(self, spark: SparkSession) -> DataFrame:
        """The fitted fences as a table: ``feature, q1, q3, iqr, lower, upper``."""
        rows = [(c, q1, q3, None if q1 is None or q3 is None else q3 - q1, lo, up)
                for c, q1, q3, lo, up in self.fences()]
        return spark.createDataFrame(
            rows, "feature string, q1 double, q3 double, iqr double, lower double, upper double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({
            c: cap_column(F.col(c), lo, up) for c, _, _, lo, up in self.fences()
        })


def capping_counts(df: DataFrame, model: IQRFencesModel, split_col: str,
                   splits: Sequence[str]) -> DataFrame:
    """How many values the fences change: ``split, feature, n_values, n_below,
    n_above, n_null``.

    ``n_above`` includes NaN, which capping sets to the upper fence. One global
    aggregate of conditional counts covers every (split, feature) pair in one scan and
    reports empty splits with zeros.
    """
    aggs, stack_parts = [], []
    k = 0
    for s in splits:
        in_split = F.col(split_col) == s
        for c, _, _, lo, up in model.fences():
            v = F.col(c)
            has_fence = lo is not None and up is not None
            below = (v < F.lit(lo)) if has_fence else F.lit(False)
            above = (v > F.lit(up)) if has_fence else F.lit(False)
            aggs += [
                F.count_if(in_split & v.isNotNull()).alias(f"_v{k}"),
                F.count_if(in_split & v.isNotNull() & below).alias(f"_b{k}"),
                F.count_if(in_split & v.isNotNull() & above).alias(f"_a{k}"),
                F.count_if(in_split & v.isNull()).alias(f"_z{k}"),
            ]
            stack_parts.append(f"'{s}', '{c}', _v{k}, _b{k}, _a{k}, _z{k}")
            k += 1
    wide = df.agg(*aggs)
    return wide.select(F.expr(
        f"stack({k}, {', '.join(stack_parts)}) as (split, feature, n_values, n_below, n_above, n_null)"
    )).select("split", "feature", *[F.col(c).cast("long") for c in
                                      ("n_values", "n_below", "n_above", "n_null")])
