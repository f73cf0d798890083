"""Best single-threshold split of a label per feature (variance reduction)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractml.operators.prefix import DEFAULT_BLOCK_ROWS, running_totals


def best_stumps(df: DataFrame, feature_cols: Sequence[str], label: str,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per feature, the threshold that most reduces the label's summed squared error.

    Candidates are midpoints between consecutive distinct values; rows with
    ``value <= threshold`` go left. Ties go to the smaller threshold. Output:
    ``feature, threshold, n_left, n_right, left_mean, right_mean, gain`` where gain is
    the reduction divided by the row count; a feature with one distinct value has a
    null threshold and gain 0.

    Work is distributed: per (feature, value) count, label sum and sum of squares
    (partial-aggregated, so a value held by a third of the rows is one row), then left-
    side totals by blocked running sums, then the best candidate by an ordered
    ``min_by`` aggregate. Labels are centred on their mean first so sums of squares do
    not cancel.
    """
    base = df.select(*feature_cols, label).filter(F.col(label).isNotNull() & ~F.isnan(label))
    overall = base.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("mu")).collect()[0]
    n_total, mu = int(overall["n"]), overall["mu"]
    if n_total == 0:
        spark = df.sparkSession
        rows = [(c, None, 0, 0, None, None, 0.0) for c in feature_cols]
        return spark.createDataFrame(
            rows, "feature string, threshold double, n_left bigint, n_right bigint, "
                  "left_mean double, right_mean double, gain double")
    y = F.col(label) - F.lit(mu)
    long = base.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
            for c in feature_cols
        ])).alias("_kv"),
        y.alias("y"),
    ).select("_kv.feature", "_kv.value", "y").filter(
        F.col("value").isNotNull() & ~F.isnan("value"))

    per_value = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("y").alias("sy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"))
    totals = per_value.groupBy("feature").agg(
        F.sum("cnt").alias("tot_n"), F.sum("sy").alias("tot_sy"),
        F.sum("syy").alias("tot_syy"))
    cum = running_totals(per_value, "feature", "value", ["cnt", "sy", "syy"],
                         block_rows=block_rows).join(totals, "feature")

    nl, sl, ql = F.col("cum_cnt"), F.col("cum_sy"), F.col("cum_syy")
    nr, sr, qr = F.col("tot_n") - nl, F.col("tot_sy") - sl, F.col("tot_syy") - ql
    sse = (ql - sl * sl / nl) + (qr - sr * sr / nr)
    sse_all = F.col("tot_syy") - F.col("tot_sy") * F.col("tot_sy") / F.col("tot_n")
    cands = cum.filter(F.col("next_value").isNotNull()).select(
        "feature",
        ((F.col("value") + F.col("next_value")) / 2).alias("threshold"),
        nl.alias("n_left"), nr.alias("n_right"),
        (sl / nl + F.lit(mu)).alias("left_mean"), (sr / nr + F.lit(mu)).alias("right_mean"),
        F.greatest(F.lit(0.0), (sse_all - sse) / F.col("tot_n")).alias("gain"),
        sse.alias("sse"),
    )
    best = cands.groupBy("feature").agg(
        F.min_by(
            F.struct("threshold", "n_left", "n_right", "left_mean", "right_mean", "gain"),
            F.struct("sse", "threshold"),
        ).alias("b")
    ).select("feature", "b.*")

    spark = df.sparkSession
    order = spark.createDataFrame(list(enumerate(feature_cols)), "_pos int, feature string")
    return order.join(best, "feature", "left").orderBy("_pos").select(
        "feature", "threshold",
        F.coalesce("n_left", F.lit(0)).cast("long").alias("n_left"),
        F.coalesce("n_right", F.lit(0)).cast("long").alias("n_right"),
        "left_mean", "right_mean",
        F.coalesce("gain", F.lit(0.0)).alias("gain"),
    )
