"""The regression workflow on another table: parcels, labelled by assessed value.

Nothing is specific to housing: the label, key and feature list are arguments, the
features default to the table's numeric columns other than the label and keys, and no
interaction features are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tractml.operators.features import complete_rows, numeric_feature_columns
from tractml.operators.split import keyed_split
from tractml.plans.workflow import RegressionWorkflow
from tractml.session import Workspace
from tractml.sources.tables import read_table

TYPE_NAMES = {"integer": "int", "long": "bigint", "double": "double", "float": "float",
              "short": "smallint", "byte": "tinyint"}


class TableWorkflow(RegressionWorkflow):
    """The workflow over any table given its label, key and feature columns."""

    def __init__(self, spark: SparkSession, table: DataFrame, ws: Workspace, name: str,
                 label: str, key: str, feature_cols: Sequence[str]):
        super().__init__(spark, ws, name, label, key, feature_cols)
        self.table = table

    def model_rows(self) -> DataFrame:
        """Rows with the label and every feature present, split by a hash of the key;
        features cast to double."""
        rows = complete_rows(self.table, [*self.feature_cols, self.label])
        rows = rows.select(self.key, *[rows[c].cast("double").alias(c)
                                      for c in self.feature_cols], self.label)
        return keyed_split(rows, self.key)


def selected_feature_table(spark: SparkSession, table: DataFrame, label: str,
                           keys: Sequence[str]) -> DataFrame:
    """``position, column_name, data_type`` of the feature columns a table offers."""
    fields = numeric_feature_columns(table.schema, label, keys)
    rows = [(i, f.name, TYPE_NAMES.get(f.dataType.typeName(), f.dataType.simpleString()))
            for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


PARCELS_LABEL = "assessed_value"
PARCELS_KEY = "parcel_id"
PARCELS_KEYS = ("parcel_id", "town_id")


def parcels_workflow(spark: SparkSession, tables_dir: str) -> TableWorkflow:
    table = read_table(spark, tables_dir, "parcels")
    features = [f.name for f in numeric_feature_columns(table.schema, PARCELS_LABEL, PARCELS_KEYS)]
    return TableWorkflow(spark, table, Workspace(spark, tables_dir, ["parcels"]), "parcels",
                         PARCELS_LABEL, PARCELS_KEY, features)


def select_numeric_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature columns of parcels: numeric, not the label or a key, in table order.

    The schema is that of the delivered files, so a new numeric column is found.
    """
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/parcels.parquet")
    return selected_feature_table(spark, table, PARCELS_LABEL, PARCELS_KEYS)


def regression_workflow_other_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-row metrics table of the whole workflow on parcels; the fitted unit and
    the table are saved in the workspace."""
    flow = parcels_workflow(spark, tables_dir)
    flow.prepared()
    return flow.workflow_metrics()
