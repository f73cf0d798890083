"""Regression metrics per split, per group, and model comparison tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractml.functions.metrics import metric_columns, metric_partials

METRIC_SCHEMA = "model string, dataset string, rmse double, mae double, r2 double"


def metrics_by_split(df: DataFrame, label: str, prediction: str, split_col: str,
                     splits: Sequence[str]) -> DataFrame:
    """``split, n, rmse, mae, r2`` for every named split, in one scan.

    Only complete pairs count; a split without pairs reports n = 0 and null metrics.
    """
    aggs = []
    for i, s in enumerate(splits):
        aggs += metric_partials(label, prediction, F.col(split_col) == s, prefix=f"s{i}_")
    cols, parts = [], []
    for i, s in enumerate(splits):
        m = metric_columns(prefix=f"s{i}_")
        cols += [F.col(f"s{i}_n").cast("long").alias(f"n{i}"), m["rmse"].alias(f"rmse{i}"),
                 m["mae"].alias(f"mae{i}"), m["r2"].alias(f"r2{i}")]
        parts.append(f"'{s}', n{i}, rmse{i}, mae{i}, r2{i}")
    wide = df.agg(*aggs).select(*cols)
    return wide.select(F.expr(
        f"stack({len(splits)}, {', '.join(parts)}) as (split, n, rmse, mae, r2)"))


def metrics_by_group(df: DataFrame, keys: Sequence[str], label: str, prediction: str,
                     min_n_r2: int = 2) -> DataFrame:
    """``*keys, n, rmse, mae, r2`` per group. Partial aggregation before the shuffle
    absorbs a hot group. R-squared needs at least ``min_n_r2`` pairs."""
    m = metric_columns(min_n_r2=min_n_r2)
    return df.groupBy(*keys).agg(*metric_partials(label, prediction)).select(
        *keys, F.col("n").cast("long").alias("n"), m["rmse"].alias("rmse"),
        m["mae"].alias("mae"), m["r2"].alias("r2"))


def model_rows(model_name: str, metrics: DataFrame, splits: Sequence[str] | None = None) -> DataFrame:
    """Rows of a comparison table, ``model, dataset, rmse, mae, r2``, from
    :func:`metrics_by_split` output."""
    out = metrics
    if splits is not None:
        out = out.filter(F.col("split").isin(list(splits)))
    return out.select(F.lit(model_name).alias("model"), F.col("split").alias("dataset"),
                      "rmse", "mae", "r2")
