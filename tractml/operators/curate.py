"""Keep the current row of each key: collapse re-deliveries and apply corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Precedence of a tract-year's readings: a higher revision is a later correction; among
# equal revisions the later load wins, then the larger reading id.
READING_PRECEDENCE = ("revision", "loaded_at", "reading_id")
READING_KEY = ("tract_id", "survey_year")


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``newest_first``, all descending.

    Written as ``row_number() == 1`` so Spark plans a partial WindowGroupLimit before
    the shuffle: each map task already keeps one row per key, so re-deliveries and
    superseded revisions never cross the network. Exact copies tie on every column, so
    the choice among them does not matter.
    """
    order = [F.col(c).desc() for c in newest_first]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def curate_readings(readings: DataFrame) -> DataFrame:
    """Curated readings: one current row per (tract_id, survey_year), columns unchanged.

    The rule is associative: curating the union of a curated table and new loads equals
    curating all loads at once, which is what makes batch upserts and the streaming
    merge agree.
    """
    return latest_per_key(readings, READING_KEY, READING_PRECEDENCE)


def merge_readings(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a curated table by the reading precedence rule."""
    return curate_readings(current.unionByName(updates))
