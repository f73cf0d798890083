"""Train/validation/test splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractml.functions.columns import hash_bucket, labelled_bucket
from tractml.schemas import SPLITS

BUCKETS = 10000
SPLIT_SALT = "42:"
FOLD_SALT = "fold:"


def _bounds(weights: Sequence[float], total: int) -> list[int]:
    acc, out = 0.0, []
    norm = sum(weights)
    for w in weights[:-1]:
        acc += w / norm
        out.append(int(round(acc * total)))
    return out


def keyed_split(
    df: DataFrame,
    key: str,
    weights: Sequence[float] = (0.7, 0.15, 0.15),
    names: Sequence[str] = tuple(SPLITS),
    salt: str = SPLIT_SALT,
) -> DataFrame:
    """Append ``bucket`` and ``split`` from a hash of the key.

    ``bucket`` is :func:`hash_bucket` modulo 10000; with the default weights a bucket
    below 7000 is ``train``, below 8500 ``val``, else ``test``. A row's split depends on
    its key only, so it survives repartitioning, reruns and other engines, and it costs
    no shuffle.
    """
    bucket = hash_bucket(key, salt, BUCKETS)
    return df.withColumn("bucket", bucket).withColumn(
        "split", labelled_bucket(F.col("bucket"), list(names), _bounds(weights, BUCKETS))
    )


def random_split(
    df: DataFrame,
    key: str,
    weights: Sequence[float] = (0.7, 0.15, 0.15),
    seed: int = 42,
    names: Sequence[str] = tuple(SPLITS),
) -> DataFrame:
    """Append ``split`` drawn at random with the given weights and seed.

    One uniform draw per row against cumulative weights: the same rule as
    ``DataFrame.randomSplit`` (one seeded generator per partition, rows sorted within
    the partition first so their order does not matter) but in one scan instead of one
    per split. The assignment is repeatable for the same input layout and seed.
    """
    norm = sum(weights)
    u = F.rand(seed)
    ordered = df.sortWithinPartitions(key).withColumn("_u", u)
    expr, acc = None, 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        acc += w / norm
        cond = F.col("_u") < acc
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    expr = expr.otherwise(names[-1])
    return ordered.withColumn("split", expr).drop("_u")


def fold_column(key: str, n_folds: int = 3, salt: str = FOLD_SALT) -> F.Column:
    """Cross-validation fold of a key: its hash bucket modulo ``n_folds``."""
    return hash_bucket(key, salt, n_folds)


def split_counts(df: DataFrame, split_col: str = "split",
                 names: Sequence[str] = tuple(SPLITS)) -> DataFrame:
    """One row per split name, always all of them: ``split, n``.

    A single global aggregate of conditional counts, so no key is shuffled and a split
    with no rows still reports 0.
    """
    wide = df.agg(*[
        F.count_if(F.col(split_col) == name).alias(f"_n{i}") for i, name in enumerate(names)
    ])
    pairs = ", ".join(f"'{name}', _n{i}" for i, name in enumerate(names))
    return wide.select(F.expr(f"stack({len(names)}, {pairs}) as (split, n)")).select(
        "split", F.col("n").cast("long"))
