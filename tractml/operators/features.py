"""Feature engineering and feature selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractml.functions.columns import is_present
from tractml.operators.params import list_param

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)


class InteractionFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Append products of column pairs, drop their parents, cast outputs to double.

    Products use the raw values in double precision: null when either factor is null,
    otherwise NaN when either is NaN. One projection, so the whole step stays in the
    scan's generated code.
    """

    products = list_param("products", "list of [name, left, right]")
    dropCols = list_param("dropCols", "columns removed after the products are formed")
    doubleCols = list_param("doubleCols", "output columns cast to double")

    @keyword_only
    def __init__(self, *, products=None, dropCols=None, doubleCols=None):
        super().__init__()
        self._setDefault(products=[], dropCols=[], doubleCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prods = {
            name: F.col(a).cast("double") * F.col(b).cast("double")
            for name, a, b in self.getOrDefault(self.products)
        }
        out = dataset.withColumns(prods).drop(*self.getOrDefault(self.dropCols))
        casts = {c: F.col(c).cast("double") for c in self.getOrDefault(self.doubleCols)
                 if c in out.columns}
        return out.withColumns(casts) if casts else out


def numeric_feature_columns(schema: T.StructType, label: str,
                            keys: Sequence[str] = ()) -> list[T.StructField]:
    """Feature fields of a table: numeric columns other than the label and keys, in
    table order. Strings, booleans, dates and timestamps are skipped."""
    skip = {label, *keys}
    return [f for f in schema.fields
            if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip]


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose given columns are all present: non-null, and not NaN if floating."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_present(c, types[c])
    return df.filter(cond)
