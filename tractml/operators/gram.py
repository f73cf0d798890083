"""Least squares from stored sums: parts are summed once, then added or taken away."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Sums:
    """What least squares needs to know of some rows: a small matrix of sums of products.

    Rows and columns stand for the intercept, the features and the label. Sums of different
    rows can be added; those of some rows can be taken away from those of more rows.
    """

    def __init__(self, products: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.products, self.low, self.high = products, low, high

    def __add__(self, other: Sums) -> Sums:
        return Sums(self.products + other.products, np.fmin(self.low, other.low), np.fmax(self.high, other.high))

    def __sub__(self, other: Sums) -> Sums:
        """The rows without ``other``; the range of a feature stays that of all rows."""
        return Sums(self.products - other.products, self.low, self.high)

    @property
    def n(self) -> int:
        return round(self.products[0, 0])

    @cached_property
    def weights(self) -> np.ndarray:
        """The intercept and one coefficient for each feature, 0 for a constant one."""
        means = self.products[0] / self.products[0, 0]
        spread = self.products - np.outer(means, means) * self.products[0, 0]
        # After a subtraction, a feature may be constant within its range, too.
        varies = np.diag(spread)[1:-1] > 1e-13 * np.diag(self.products)[1:-1]
        used = 1 + np.flatnonzero((self.high > self.low) & varies)
        out = np.zeros(len(means) - 1)
        scale = np.sqrt(np.diag(spread)[used])
        scaled = spread[np.ix_(used, used)] / np.outer(scale, scale)
        out[used] = np.linalg.lstsq(scaled, spread[used, -1] / scale, rcond=1e-12)[0] / scale
        out[0] = means[-1] - means[1:-1] @ out[1:]
        return out

    def squared_error(self, weights: np.ndarray) -> float:
        """Sum of squared errors that ``weights`` make on these rows."""
        w = np.append(weights, -1.0)
        return float(max(0.0, w @ self.products @ w))


def sums_by(df: DataFrame, by: str, features: Sequence[str], label: str) -> dict:
    """:class:`Sums` for each value of ``by`` (a month, a load, a fold), from one scan.

    ``by`` must have few values. Every task adds up its rows before the shuffle. Features
    should be standardized, or at least not far from 0 in their own scale.
    """
    terms = [F.lit(1.0), *(F.col(c).cast("double") for c in (*features, label))]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    rows = df.groupBy(by).agg(
        F.array(*(F.sum(terms[i] * terms[j]) for i, j in pairs)).alias("products"),
        F.array(*(F.min(F.col(c).cast("double")) for c in features)).alias("low"),
        F.array(*(F.max(F.col(c).cast("double")) for c in features)).alias("high")).collect()
    found = {}
    for row in rows:
        products = np.zeros((len(terms), len(terms)))
        for (i, j), value in zip(pairs, row["products"]):
            products[i, j] = products[j, i] = value
        found[row[by]] = Sums(products, np.array(row["low"], float), np.array(row["high"], float))
    return found
