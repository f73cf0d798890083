"""Column expressions shared by the operators. All are JVM-side built-ins."""

from tractml.functions.columns import (
    hash_bucket,
    is_missing,
    is_present,
    labelled_bucket,
)
from tractml.functions.metrics import metric_columns, metric_partials

__all__ = [
    "hash_bucket",
    "is_missing",
    "is_present",
    "labelled_bucket",
    "metric_columns",
    "metric_partials",
]
