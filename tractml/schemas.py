"""Declared schemas and column roles of the housing survey tables.

Tables are always read with these schemas, never inferred per run, so that a changed
file fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 raw survey features, in survey order, and the label.
RAW_FEATURES = [
    "CRIM", "ZN", "INDUS", "CHAS", "NOX", "RM", "AGE",
    "DIS", "RAD", "TAX", "PTRATIO", "B", "LSTAT",
]
LABEL = "PRICE"

# Survey columns stored as whole numbers; all other features are doubles.
INTEGER_FEATURES = ("CHAS", "RAD", "TAX")

# Interaction products appended to the features: (name, left factor, right factor).
INTERACTIONS = [
    ("RM_LSTAT", "RM", "LSTAT"),
    ("NOX_INDUS", "NOX", "INDUS"),
    ("DIS_RAD", "DIS", "RAD"),
]
# Parent columns removed after the products are formed.
INTERACTION_PARENTS = ["RM", "LSTAT", "NOX", "INDUS", "DIS", "RAD"]

# The ten engineered features, in model order.
ENGINEERED_FEATURES = [
    "CRIM", "ZN", "CHAS", "AGE", "TAX", "PTRATIO", "B",
    "RM_LSTAT", "NOX_INDUS", "DIS_RAD",
]

SPLITS = ["train", "val", "test"]


def _feature_field(name: str) -> T.StructField:
    dtype = T.IntegerType() if name in INTEGER_FEATURES else T.DoubleType()
    return T.StructField(name, dtype, True)


FEATURES_STRUCT = T.StructType([_feature_field(c) for c in RAW_FEATURES])

TRACT_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType(), True),
        T.StructField("tract_id", T.LongType(), True),
        T.StructField("town_id", T.LongType(), True),
        T.StructField("survey_year", T.IntegerType(), True),
        T.StructField("revision", T.IntegerType(), True),
        T.StructField("recorded_at", T.TimestampType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
    ]
    + [_feature_field(c) for c in RAW_FEATURES]
    + [
        T.StructField("PRICE", T.DoubleType(), True),
        T.StructField("notes", T.StringType(), True),
    ]
)

TOWNS = T.StructType(
    [
        T.StructField("town_id", T.LongType(), True),
        T.StructField("town_name", T.StringType(), True),
        T.StructField("county", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

SURVEY_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("tract_id", T.LongType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("client", T.StringType(), True),
        T.StructField("features", FEATURES_STRUCT, True),
    ]
)

PARCELS = T.StructType(
    [
        T.StructField("parcel_id", T.LongType(), True),
        T.StructField("town_id", T.LongType(), True),
        T.StructField("zoning", T.StringType(), True),
        T.StructField("lot_sqft", T.DoubleType(), True),
        T.StructField("floor_sqft", T.DoubleType(), True),
        T.StructField("year_built", T.IntegerType(), True),
        T.StructField("bedrooms", T.IntegerType(), True),
        T.StructField("bathrooms", T.DoubleType(), True),
        T.StructField("garage_spaces", T.IntegerType(), True),
        T.StructField("has_pool", T.BooleanType(), True),
        T.StructField("condition_score", T.IntegerType(), True),
        T.StructField("assessed_on", T.DateType(), True),
        T.StructField("assessed_value", T.DoubleType(), True),
    ]
)

TABLE_SCHEMAS = {
    "tract_readings": TRACT_READINGS,
    "towns": TOWNS,
    "survey_lines": SURVEY_LINES,
    "score_requests": SCORE_REQUESTS,
    "parcels": PARCELS,
}
