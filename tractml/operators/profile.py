"""Table profiles: missing-value counts and equal-width histograms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractml.functions.columns import is_missing


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column, in table order: ``column_name, n_rows, n_missing``.

    A value is missing when null, or NaN in a float or double column; strings, booleans,
    dates, timestamps and integers count nulls only. One global aggregate with partial
    buffers computes every count in a single scan.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(is_missing(f.name, f.dataType)).alias(f"_m{i}")
        for i, f in enumerate(fields)
    ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"{_sql_str(f.name)}, _m{i}" for i, f in enumerate(fields))
    return wide.select(
        F.expr(f"stack({len(fields)}, {pairs}) as (column_name, n_missing)"),
        F.col("_n").alias("n_rows"),
    ).select("column_name", "n_rows", "n_missing")


def preview(df: DataFrame, order_by, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order: a preview that repeats run to run
    (a bare ``limit`` returns whichever rows come first). Planned as a top-k, so each
    task keeps only ``n`` rows."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*cols).limit(n)


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def _edges(start: float, stop: float, n_bins: int) -> list[float]:
    """NumPy-style linspace edges: ``i * step + start``, the last edge exactly ``stop``."""
    step = (stop - start) / n_bins
    return [i * step + start for i in range(n_bins)] + [stop]


def _bin_of():
    """Bin index of ``value`` in the range ``start``, ``stop``, ``step``, ``bins``: from its
    scaled offset, corrected by one bin against the edges (bins closed on the left, the last
    also on the right)."""
    value, start, stop, step, bins = map(F.col, ("value", "start", "stop", "step", "bins"))

    def edge(i):
        # The same arithmetic as _edges, evaluated per row.
        return F.when(i >= bins, stop).otherwise(i.cast("double") * step + start)

    scaled = F.floor((value - start) * F.col("scale")).cast("int")
    b0 = F.least(F.greatest(scaled, F.lit(0)), bins - 1)
    b1 = F.when(value < edge(b0), b0 - 1).otherwise(b0)
    return F.when((value >= edge(b1 + 1)) & (b1 != bins - 1), b1 + 1).otherwise(b1)


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Equal-width histograms of several columns: ``column_name, bin, lo, hi, n``.

    Each column is binned over ``[min, max]`` of its finite values (null, NaN and
    infinities are left out) into its own number of bins. Bins are closed on the left,
    the last also on the right; empty bins are kept; a constant column ``x`` spans
    ``[x - 0.5, x + 0.5]``; a column without finite values yields no rows.

    Edges follow NumPy's ``histogram``. Two scans: one aggregate finds every column's
    range, one turns columns into (column, value) rows, joins the small table of ranges and
    counts values per bin with partial aggregation before the shuffle. The table of empty bins is built from the
    ranges; its size is the total bin count, independent of the data.
    """
    spark = df.sparkSession
    names = list(bins)
    values = {c: F.col(c).cast("double") for c in names}
    finite = {c: F.when(_is_finite(v), v) for c, v in values.items()}
    row = df.agg(*[F.min(finite[c]).alias(f"lo{i}") for i, c in enumerate(names)],
                 *[F.max(finite[c]).alias(f"hi{i}") for i, c in enumerate(names)]).collect()[0]
    ranges = {}
    for i, c in enumerate(names):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None:
            continue
        start, stop = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
        ranges[c] = (start, stop, int(bins[c]), _edges(start, stop, int(bins[c])))

    skeleton = spark.createDataFrame(
        [(c, b, e[b], e[b + 1]) for c, (_, _, n, e) in ranges.items() for b in range(n)],
        "column_name string, bin int, lo double, hi double")
    if not ranges:
        return skeleton.withColumn("n", F.lit(0).cast("long"))
    table = F.broadcast(spark.createDataFrame(  # one row for each column
        [(c, start, stop, (stop - start) / n, n / (stop - start), n) for c, (start, stop, n, _) in ranges.items()],
        "column_name string, start double, stop double, step double, scale double, bins int"))
    long = (df.select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("column_name"), values[c].alias("value")) for c in ranges))).alias("_kv"))
        .select("_kv.*").where(_is_finite(F.col("value"))).join(table, "column_name")
        .select("column_name", _bin_of().alias("bin")))
    counts = long.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    return skeleton.join(counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
