"""Survey CSV ingest, quarantine, header checks and type inference."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from survey_rules import COLUMNS, infer_types, parse_lines, same
from tractml.sources import survey
from tractml.sources.tables import read_table


def _compare(spark, tables_dir):
    lines = read_table(spark, tables_dir, "survey_lines")
    rows = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    want_in, want_q = parse_lines(rows)
    got_in = {(r.file_name, r.line_no): r for r in survey.ingest(lines).collect()}
    got_q = {(r.file_name, r.line_no): (r.reason, r.line)
             for r in survey.quarantine(lines).collect()}
    assert set(got_in) == set(want_in)
    assert got_q == want_q
    for key, row in got_in.items():
        for c in COLUMNS:
            assert same(row[c], want_in[key][c]), (key, c, row[c], want_in[key][c])
    # Every data line is ingested, quarantined or an empty line, exactly once.
    data_lines = [r for r in rows if r[1] > 1]
    empty = [r for r in data_lines if survey_rules_clean(r[2]) == ""]
    assert len(got_in) + len(got_q) + len(empty) == len(data_lines)


def survey_rules_clean(line):
    from survey_rules import clean

    return clean(line)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_rules(spark, request, folder):
    _compare(spark, request.getfixturevalue(folder))


def test_small_cases(spark):
    # Made-up lines for the test: quoting, padding, tokens, whole numbers, a BOM, CRLF,
    # a shuffled header with an extra comment column, and broken lines.
    head = "\ufeffRAD, crim ,note,CHAS,PRICE\r"
    lines = [
        ("f.csv", 1, head),
        ("f.csv", 2, '24,0.5,"a, b",1.0,21.5\r'),
        ("f.csv", 3, ' 3 , NA ,x, 0 ,NaN\r'),
        ("f.csv", 4, '3,"1,5",x,0,20\r'),
        ("f.csv", 5, "3,0.1,x,0.5,20\r"),
        ("f.csv", 6, "3,0.1,x\r"),
        ("f.csv", 7, '3,"0.1,x,0,20\r'),
        ("f.csv", 8, "\r"),
        ("f.csv", 9, "RAD,CRIM,note,CHAS,PRICE\r"),
        ("f.csv", 10, "NaN,null,,,\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {r.line_no: r for r in survey.ingest(df).collect()}
    assert sorted(got) == [2, 3, 10]
    assert got[2].RAD == 24 and got[2].CRIM == 0.5 and got[2].CHAS == 1 and got[2].PRICE == 21.5
    assert got[3].CRIM is None and got[3].CHAS == 0 and math.isnan(got[3].PRICE)
    assert got[10].RAD is None and got[10].CRIM is None and got[10].PRICE is None
    assert got[2].ZN is None and got[2].tract_id is None
    q = {r.line_no: r.reason for r in survey.quarantine(df).collect()}
    assert q == {4: "bad_value", 5: "bad_value", 6: "field_count", 7: "field_count",
                 9: "bad_value"}


def test_headers_and_types(spark):
    # Made-up header variants for the test.
    lines = [
        ("std.csv", 1, "CRIM,ZN,INDUS,CHAS,NOX,RM,AGE,DIS,RAD,TAX,PTRATIO,B,LSTAT,PRICE"),
        ("std.csv", 2, "1,2,3,0,0.5,6,7,8,9,10,11,12,13,14.5"),
        ("low.csv", 1, "\ufefftract_id,crim,zn,comment\r"),
        ("low.csv", 2, '36000000001,0.5,NA,"x,y"\r'),
        ("low.csv", 3, "36000000002,1.5,3,z\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    rep = {r.file_name: r for r in survey.header_report(df).collect()}
    assert rep["std.csv"].is_standard and rep["std.csv"].missing_columns == []
    assert not rep["std.csv"].has_bom and not rep["std.csv"].crlf
    low = rep["low.csv"]
    assert low.n_columns == 4 and low.has_bom and low.crlf and not low.is_standard
    assert low.extra_columns == ["comment"]
    assert low.missing_columns == ["INDUS", "CHAS", "NOX", "RM", "AGE", "DIS", "RAD", "TAX",
                                   "PTRATIO", "B", "LSTAT", "PRICE"]
    types = {(r.file_name, r.position): r.inferred_type
             for r in survey.inferred_types(df).collect()}
    assert types[("std.csv", 0)] == "int" and types[("std.csv", 4)] == "double"
    assert types[("low.csv", 0)] == "bigint"
    assert types[("low.csv", 1)] == "double"
    assert types[("low.csv", 2)] == "string"   # one NA makes a string
    assert types[("low.csv", 3)] == "string"


def test_profile_counts_missing(spark, sf001):
    lines = read_table(spark, sf001, "survey_lines")
    rows = survey.ingest(lines)
    prof = {r.column_name: r for r in survey.ingest_profile(rows).collect()}
    n = rows.count()
    assert len(prof) == 15
    for c, r in prof.items():
        assert r.n_rows == n and 0 <= r.n_missing <= n
    # A file without tract_id makes the column missing for all its rows.
    assert prof["tract_id"].n_missing > 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inferred_types_match_rules(spark, request, folder):
    lines = read_table(spark, request.getfixturevalue(folder), "survey_lines")
    rows = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    want = infer_types(rows)
    got = {(r.file_name, r.position): (r.column_name, r.inferred_type)
           for r in survey.inferred_types(lines).collect()}
    assert got == want


def test_file_quality_accounts_for_every_line(spark, odd):
    lines = read_table(spark, odd, "survey_lines")
    quality = survey.file_quality(lines).collect()
    ingested = {r.file_name: r.n for r in
                survey.ingest(lines).groupBy("file_name").count().withColumnRenamed(
                    "count", "n").collect()}
    assert len(quality) == lines.select("file_name").distinct().count()
    for r in quality:
        assert r.n_data_lines == r.n_empty + r.n_ingested + r.n_no_header + r.n_field_count + r.n_bad_value
        assert r.n_ingested == ingested.get(r.file_name, 0)


def test_lines_without_a_header_are_quarantined(spark):
    # Made up for the test: one file lacks its first line.
    lines = [("a.csv", 1, "CRIM,PRICE"), ("a.csv", 2, "1,2"), ("b.csv", 2, "3,4"), ("b.csv", 3, "")]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string").withColumn(
        "received_at", F.lit("2024-01-01").cast("timestamp"))
    assert [(r.file_name, r.line_no) for r in survey.ingest(df).collect()] == [("a.csv", 2)]
    assert [tuple(r) for r in survey.quarantine(df).collect()] == [("b.csv", 2, "no_header", "3,4")]
    b = survey.file_quality(df).where("file_name = 'b.csv'").first()
    assert (b.n_data_lines, b.n_empty, b.n_no_header, b.n_ingested) == (2, 1, 1, 0)
