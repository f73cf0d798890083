"""Quartiles of many columns: approximate (one pass) or exact (distributed ranks)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractml.operators.prefix import DEFAULT_BLOCK_ROWS, running_totals


def approx_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], relative_error: float
) -> dict[str, list[float] | None]:
    """Quantiles of each column within ``relative_error`` rank error, in one pass.

    Greenwald-Khanna summaries are merged across partitions, so memory depends on the
    error, not on the row count. Null and NaN values are skipped. A column with no
    values maps to None. Results are data values, never interpolations.
    """
    cols = list(cols)
    if not cols:
        return {}
    data = df.select([F.col(c).cast("double").alias(c) for c in cols])
    found = data.approxQuantile(cols, list(probs), relative_error)
    return {c: (list(q) if q else None) for c, q in zip(cols, found)}


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature, value`` rows of the non-null, non-NaN values of each column."""
    return df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                for c in cols
            ])
        ).alias("_kv")
    ).select("_kv.feature", "_kv.value").filter(
        F.col("value").isNotNull() & ~F.isnan("value"))


class Bracket(NamedTuple):
    """Where the quantile ``p`` of a column of ``n`` values lies: between the values ``lo``
    and ``hi``, at 1-based ``rank`` among the values from ``lo`` on."""

    feature: str
    p: float
    n: int
    lo: float
    hi: float
    rank: int


def quantile_brackets(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                      band_error: float = 0.001) -> list[Bracket]:
    """A bracket for each quantile of each column that has values.

    A one-pass sketch (rank error ``band_error``) proposes two values around each target
    rank; one aggregate then counts, exactly, the values below and between them. If a
    target rank should lie outside, its bracket is the whole column.
    """
    edge_of = {(p, side): min(1.0, max(0.0, p + side * 2 * band_error)) for p in probs for side in (-1, 1)}
    edges = sorted(set(edge_of.values()))
    sketch = approx_quantiles(df, cols, edges, band_error)
    found = [(c, p, *(sketch[c][edges.index(edge_of[p, side])] for side in (-1, 1)))
             for c in cols if sketch[c] for p in probs]
    if not found:
        return []
    data = df.select([F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in cols])
    counted = data.agg(*[F.count(c).alias(f"n_{c}") for c in cols], *[
        F.struct(F.count_if(F.col(c) < lo).alias("below"), F.count_if(F.col(c).between(lo, hi)).alias("inside"))
        .alias(f"b_{i}") for i, (c, _, lo, hi) in enumerate(found)]).first()
    brackets = []
    for i, (c, p, lo, hi) in enumerate(found):
        n, (below, inside) = counted[f"n_{c}"], counted[f"b_{i}"]
        rank = _ceil_rank(p, n)
        if not below < rank <= below + inside:
            lo, hi, below = -math.inf, math.inf, 0
        brackets.append(Bracket(c, p, n, lo, hi, rank - below))
    return brackets


def exact_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    block_rows: int = DEFAULT_BLOCK_ROWS,
    band_error: float = 0.001,
) -> DataFrame:
    """Exact quantiles as data values: ``feature, p, n, value``.

    Over the ``n`` non-null, non-NaN values of a column sorted ascending, the quantile
    ``p`` is the value at 1-based rank ``ceil(p * n)`` (rank 1 when ``p`` is 0).

    Each target is first bracketed between two close values (:func:`quantile_brackets`).
    Where both are the same, as in columns with many ties, that value is the answer. Of the
    other brackets the distinct values are counted and ranked with blocked running totals,
    so the data is scanned three times and shuffled hardly at all, and no column is sorted
    in one task.
    """
    spark = df.sparkSession
    cols = list(cols)
    probs = list(dict.fromkeys(float(p) for p in probs))
    brackets = quantile_brackets(df, cols, probs, band_error)
    # One row per (column, probability): bounded by the request, not by the data.
    tied = spark.createDataFrame([(b.feature, b.p, b.lo) for b in brackets if b.lo == b.hi],
                                 "feature string, p double, value double")
    open_ones = [(i, *b) for i, b in enumerate(brackets) if b.lo < b.hi]
    if open_ones:
        table = spark.createDataFrame(
            open_ones, "target int, feature string, p double, n long, lo double, hi double, rank long")
        counts = (_long_values(df, sorted({b[1] for b in open_ones}))
                  .join(F.broadcast(table.select("target", "feature", "lo", "hi")), "feature")
                  .where("value between lo and hi")
                  .groupBy("target", "value").agg(F.count(F.lit(1)).alias("cnt")))
        ranked = running_totals(counts, "target", "value", ["cnt"], block_rows=block_rows)
        tied = tied.union(ranked.join(F.broadcast(table), "target")
                          .where("cum_cnt >= rank and cum_cnt - cnt < rank").select("feature", "p", "value"))
    n_of = {b.feature: b.n for b in brackets}
    targets = spark.createDataFrame([(c, p, n_of.get(c, 0)) for c in cols for p in probs],
                                    "feature string, p double, n long")
    return targets.join(tied, ["feature", "p"], "left").select("feature", "p", "n", "value")


def quartile_table(
    df: DataFrame,
    cols: Sequence[str],
    relative_error: float = 0.01,
) -> DataFrame:
    """``feature, q1, q3`` per column, in the given order.

    ``relative_error > 0`` uses the one-pass approximation; ``0`` computes exact
    quartiles with distributed ranks (no whole-column buffer on one executor).
    """
    spark = df.sparkSession
    order = {c: i for i, c in enumerate(cols)}
    if relative_error > 0:
        found = approx_quantiles(df, cols, [0.25, 0.75], relative_error)
        rows = [(i, c, *(found[c] if found[c] else (None, None))) for i, c in enumerate(cols)]
        return spark.createDataFrame(
            rows, "_pos int, feature string, q1 double, q3 double"
        ).orderBy("_pos").drop("_pos")
    exact = exact_quantiles(df, cols, [0.25, 0.75])
    wide = exact.groupBy("feature").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    pos = spark.createDataFrame(list(order.items()), "feature string, _pos int")
    return pos.join(wide, "feature", "left").orderBy("_pos").select("feature", "q1", "q3")


def _ceil_rank(p: float, n: int) -> int:
    """1-based rank ``ceil(p * n)``, at least 1, robust to rounding in ``p * n``."""
    prod = p * n
    r = round(prod) if abs(prod - round(prod)) < 1e-9 else math.ceil(prod)
    return max(1, int(r))
