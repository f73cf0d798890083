"""Readers: Parquet tables with declared schemas, and CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tractml.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema.

    The declared schema lets the scan prune columns and push filters into the Parquet
    reader, and a type change in delivered files raises instead of drifting silently.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             null_value: str = "NA") -> DataFrame:
    """Read CSV files with a header line.

    With ``schema`` the columns are typed as declared and no inference pass runs (the
    choice for recurring jobs); without it, types are inferred from the data, as an
    exploratory read does. ``null_value`` cells and empty cells become null; ``NaN``
    becomes NaN in floating columns.
    """
    reader = (spark.read.option("header", True).option("nullValue", null_value)
              .option("nanValue", "NaN").option("mode", "PERMISSIVE"))
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)
