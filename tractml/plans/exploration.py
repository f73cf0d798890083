"""What drives prices, and which rows and features are fit for training."""

from __future__ import annotations

from itertools import combinations
from math import isnan

from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractml.functions.columns import is_missing
from tractml.operators.features import complete_rows
from tractml.operators.models import FEATURES, assembler
from tractml.operators.nearby import pairs_within
from tractml.operators.prefix import running_totals
from tractml.operators.quantiles import exact_quantiles
from tractml.operators.split import keyed_split
from tractml.plans.housing import KEY, HousingJob
from tractml.schemas import LABEL, RAW_FEATURES

#: Towns up to this far apart are neighbours.
NEIGHBOUR_KM = 10.0


def average_ranks(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``key`` and the rank of each column's value; equal values share their mean rank.

    Ranks come from counts per distinct value, so no column is sorted in one task. A
    value that many rows have is split by Spark's skew join.
    """
    values = df.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])).alias("v")
    ).select(key, "v.*")
    counts = values.groupBy("feature", "value").agg(F.count("*").alias("cnt"))
    ranks = running_totals(counts, "feature", "value", ["cnt"]).select(
        "feature", "value", (F.col("cum_cnt") - (F.col("cnt") - 1) / 2).alias("rank"))
    return values.join(ranks, ["feature", "value"]).groupBy(key).agg(
        *[F.max(F.when(F.col("feature") == c, F.col("rank"))).alias(c) for c in cols])


def correlations(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Pearson and Spearman correlation of each pair of ``cols``, whose values must be
    finite: ``column_a, column_b, n, pearson, spearman``. Both are null for a column with
    one value only, and below two rows."""
    spark = df.sparkSession
    spread = df.agg(F.count("*"), *[F.min(c) < F.max(c) for c in cols]).first()
    varies = dict(zip(cols, spread[1:]))

    def matrix(rows: DataFrame):
        return Correlation.corr(assembler(cols).transform(rows).select(FEATURES), FEATURES).first()[0].toArray()

    both = [matrix(df), matrix(average_ranks(df, key, cols))] if spread[0] > 1 else []

    def at(i: int, j: int) -> list[float | None]:
        found = [float(m[i, j]) for m in both if varies[cols[i]] and varies[cols[j]]] or [None, None]
        return [None if x is None or isnan(x) else x for x in found]

    return spark.createDataFrame(
        [(cols[i], cols[j], spread[0], *at(i, j)) for i, j in combinations(range(len(cols)), 2)],
        "column_a string, column_b string, n bigint, pearson double, spearman double")


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each pair of raw features and the price, by value and by rank, over
    the curated readings in which all of them are finite."""
    cols = [*RAW_FEATURES, LABEL]
    rows = HousingJob(spark, tables_dir).curated().select(KEY, *[F.col(c).cast("double") for c in cols])
    finite = complete_rows(rows, cols).where(" and ".join(f"abs({c}) < double('infinity')" for c in cols))
    return correlations(finite, KEY, cols)


def with_medians(rows: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Missing features (null or NaN) replaced by ``medians``; ``n_filled`` counts them.
    A feature without a median stays as it is."""
    types = {c: rows.schema[c].dataType for c in medians}
    gaps = {c: is_missing(c, types[c]) for c, median in medians.items() if median is not None}
    filled = {c: F.when(gap, F.lit(medians[c]).cast(types[c])).otherwise(F.col(c)) for c, gap in gaps.items()}
    n_filled = sum((gap.cast("int") for gap in gaps.values()), F.lit(0))
    return rows.withColumns({"n_filled": n_filled, **filled})


def impute_missing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled reading, its missing features filled with medians of the train rows.
    The medians are saved in the workspace, and later calls fill in the same ones."""
    job = HousingJob(spark, tables_dir)
    rows = keyed_split(complete_rows(job.curated(), [LABEL]), KEY).select(KEY, "split", *RAW_FEATURES, LABEL)
    if not job.ws.exists("medians"):
        exact_quantiles(rows.where("split = 'train'"), RAW_FEATURES, [0.5]).coalesce(1).write.mode(
            "overwrite").parquet(job.ws.path("medians"))
    saved = {r["feature"]: r["value"] for r in spark.read.parquet(job.ws.path("medians")).collect()}
    return with_medians(rows, {c: saved.get(c) for c in RAW_FEATURES})


def neighbour_town_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each town and survey year, what homes in towns up to 10 km away cost the year
    before, as a feature of the surroundings that leaks no later price."""
    job = HousingJob(spark, tables_dir)
    curated = job.curated()
    towns = job.towns()
    near = pairs_within(towns, "town_id", NEIGHBOUR_KM)
    prices = (curated.where(F.col(LABEL).isNotNull() & ~F.isnan(LABEL)).groupBy(
        F.col("town_id").alias("other"), (F.col("survey_year") + 1).alias("survey_year"))
        .agg(F.count("*").alias("n"), F.sum(LABEL).alias("total")))
    around = near.join(prices, "other").groupBy("town_id", "survey_year").agg(
        F.sum("n").alias("n_prices"), F.sum("total").alias("total"))
    years = [r[0] for r in curated.select("survey_year").distinct().collect()]  # a few
    every = (towns.select("town_id").join(near.groupBy("town_id").agg(F.count("*").alias("n_neighbours")), "town_id", "left")
             .withColumn("survey_year", F.explode(F.lit(years).cast("array<int>"))))
    return every.join(around, ["town_id", "survey_year"], "left").select(
        "town_id", "survey_year", F.coalesce("n_neighbours", F.lit(0)).alias("n_neighbours"),
        F.coalesce("n_prices", F.lit(0)).alias("n_prices"), (F.col("total") / F.col("n_prices")).alias("mean_price"))
