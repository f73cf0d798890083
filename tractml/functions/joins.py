"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def size_checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else as is.

    Counting first proves the size bound; beyond it the join falls back to a shuffle,
    where adaptive execution splits a skewed key's partition of the other side.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` over at least ``min_partitions`` partitions (default: the cluster's cores).

    A large file stored as one row group is read by one task; before heavy row-wise
    work such a scan is spread round-robin. Inputs that already have enough partitions
    are returned as they are, so this never adds a shuffle at scale.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
