"""Quantiles from stored summaries: each load is summarized once and never read again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch. Ranks are off by about 0.1% of the rows, also after many merges.
SKETCH_SIZE = 4096


def summarized(df: DataFrame, load: str, cols: Sequence[str]) -> DataFrame:
    """One row for each load and column: ``load, feature, n, sketch``.

    ``n`` counts the rows of the load. The sketch takes some ten kilobytes however many
    rows there are. Each task summarizes its rows before anything is shuffled.
    """
    wide = df.groupBy(load).agg(F.count(F.lit(1)).alias("n"), *(
        F.kll_sketch_agg_double(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(SKETCH_SIZE)).alias(c) for c in cols))
    return wide.select(load, "n", F.explode(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("sketch")) for c in cols))).alias("s")).select(
        load, "s.feature", "n", "s.sketch")


def fences_so_far(summaries: DataFrame, load: str, whisker: float = 1.5) -> DataFrame:
    """Quartiles and outlier fences over each load and all earlier ones.

    ``summaries`` are those of :func:`summarized`; only they are read. Returns
    ``load, feature, n, q1, q3, lower, upper``. Quartiles are values of the column.
    """
    so_far = Window.partitionBy("feature").orderBy(load)
    merged = summaries.select(load, "feature", F.sum("n").over(so_far).alias("n"),
                              F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"))
    quartiles = {name: F.kll_sketch_get_quantile_double("sketch", F.lit(p)) for name, p in (("q1", 0.25), ("q3", 0.75))}
    reach = F.lit(whisker) * (F.col("q3") - F.col("q1"))
    return merged.withColumns(quartiles).select(
        load, "feature", "n", "q1", "q3", (F.col("q1") - reach).alias("lower"), (F.col("q3") + reach).alias("upper"))
