"""Null/NaN tests and reproducible hash buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.FloatType, T.DoubleType)


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True when the value is null, or NaN in a float or double column.

    ``isnan`` is applied only to floating columns: on strings it raises under ANSI mode,
    and on timestamps, dates and booleans it does not resolve at all.
    """
    c = F.col(name)
    if isinstance(dtype, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(name: str, dtype: T.DataType) -> Column:
    """Negation of :func:`is_missing` that is never null."""
    return ~is_missing(name, dtype)


def hash_bucket(key: Column | str, salt: str, modulus: int) -> Column:
    """Bucket of a key that any engine can reproduce.

    The MD5 of ``'<salt><key in decimal>'`` as lower-case hex; its first eight hex digits
    read as an unsigned integer, modulo ``modulus``. It depends on the key alone, not on
    partitioning or order.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt), key_col.cast("string")))
    unsigned = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(unsigned, F.lit(modulus)).cast("int")


def labelled_bucket(
    bucket: Column, names: Sequence[str], upper_bounds: Sequence[int]
) -> Column:
    """Name of the first range ``bucket < upper_bound``; the last name takes the rest."""
    expr = None
    for name, bound in zip(names[:-1], upper_bounds):
        expr = (F.when(bucket < bound, name) if expr is None
                else expr.when(bucket < bound, name))
    return expr.otherwise(names[-1]) if expr is not None else F.lit(names[-1])
