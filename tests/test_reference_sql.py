"""Each job with reference SQL returns exactly the rows the SQL computes (DuckDB)."""

from __future__ import annotations

import math

import duckdb
import pytest

from tractml.plans import exploration, housing, loads
from tractml.plans.sql import reference_sql
from tractml.sources import survey

TABLES = ["tract_readings", "towns", "parcels", "score_requests", "survey_lines"]

CASES = [
    ("curated_readings", housing.curate_tract_readings),
    ("readings_missing_counts", housing.readings_missing_counts),
    ("parcels_missing_counts", housing.parcels_missing_counts),
    ("interaction_features", housing.interaction_features),
    ("keyed_split", housing.keyed_split_rows),
    ("split_counts", housing.split_row_counts),
    ("exact_quartiles", housing.exact_quartiles),
    ("exploratory_histograms", housing.exploratory_histograms),
    ("neighbour_town_prices", exploration.neighbour_town_prices),
    ("reading_history", loads.reading_history),
    ("survey_headers", survey.validate_survey_headers),
]


def _norm(v):
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) if v != 0 else 0.0
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_job_equals_reference_sql(spark, request, folder, name, job):
    tables = request.getfixturevalue(folder)
    got = job(spark, tables)
    rel = _duck(tables).sql(reference_sql(name))
    assert got.columns == rel.columns
    want = rel.fetchall()
    have = [tuple(r) for r in got.collect()]
    assert len(have) == len(want)
    assert _rows(have) == _rows(want)
