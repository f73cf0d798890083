"""Regression error metrics as one-pass aggregates.

RMSE, MAE and R-squared of a group come from one aggregation with partial (map-side)
buffers: the count of complete pairs, the sum of squared and absolute errors, and the
population variance of the label. Nothing is sorted or collected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _complete(label: str, prediction: str) -> Column:
    y, p = F.col(label), F.col(prediction)
    return y.isNotNull() & p.isNotNull() & ~F.isnan(y) & ~F.isnan(p)


def metric_partials(label: str, prediction: str, cond: Column | None = None,
                    prefix: str = "") -> list[Column]:
    """Aggregate expressions over the complete (label, prediction) pairs.

    ``cond`` restricts the pairs further (for example to one split), so several groups
    can be measured in the same pass. Outputs ``<prefix>n``, ``sse``, ``sae`` and
    ``var`` (the population variance of the label over the same pairs).
    """
    ok = _complete(label, prediction)
    if cond is not None:
        ok = ok & cond
    err = F.col(label) - F.col(prediction)
    return [
        F.count_if(ok).alias(f"{prefix}n"),
        F.sum(F.when(ok, err * err)).alias(f"{prefix}sse"),
        F.sum(F.when(ok, F.abs(err))).alias(f"{prefix}sae"),
        F.var_pop(F.when(ok, F.col(label))).alias(f"{prefix}var"),
    ]


def metric_columns(prefix: str = "", min_n_r2: int = 1) -> dict[str, Column]:
    """rmse, mae and r2 from the partials of :func:`metric_partials`.

    Each metric is null when no pair counts. R-squared is ``1 - SSE/SST`` with SST taken
    around the group's own mean; it is null when SST is zero or fewer than ``min_n_r2``
    pairs count, and may be negative.
    """
    n = F.col(f"{prefix}n")
    sse, sae, var = F.col(f"{prefix}sse"), F.col(f"{prefix}sae"), F.col(f"{prefix}var")
    has = n > 0
    sst = var * n
    r2 = F.when(has & (n >= min_n_r2) & (sst > 0), 1.0 - sse / sst)
    return {
        "rmse": F.when(has, F.sqrt(sse / n)),
        "mae": F.when(has, sae / n),
        "r2": r2,
    }
