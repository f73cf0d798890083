"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io

from tractml.operators.curate import curate_readings
from tractml.plans import housing, loads
from tractml.sources import survey
from tractml.sources.tables import read_table


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _tree(df) -> str:
    return _plan(df).split("\n\n")[0]


def _shuffles(tree: str) -> int:
    """Shuffle exchanges in a plan tree (broadcasts are not counted)."""
    return sum(1 for line in tree.splitlines()
               if "Exchange" in line and "BroadcastExchange" not in line)


def test_curation_limits_rows_before_the_shuffle(spark, sf001):
    tree = _tree(curate_readings(read_table(spark, sf001, "tract_readings")))
    exchange = tree.index("Exchange")
    # A partial rank limit runs below the exchange (map side) and a final one above it.
    assert "WindowGroupLimit" in tree[exchange:]
    assert "WindowGroupLimit" in tree[:exchange]


def test_model_rows_scan_is_pruned_and_filtered(spark, sf001):
    job = housing.HousingJob(spark, sf001)
    plan = _plan(job.model_rows().filter("split = 'train'").select("reading_id", "CRIM"))
    assert "IsNotNull(PRICE)" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "notes" not in read_schema and "source" not in read_schema


def test_capping_counts_shuffle_once(spark, sf001):
    tree = _tree(housing.capping_impact(spark, sf001))
    assert _shuffles(tree) == 1


def test_town_metrics_aggregate_before_joining_names(spark, sf001):
    tree = _tree(housing.metrics_by_town(spark, sf001))
    assert "SortMergeJoin" not in tree and "BroadcastHashJoin" in tree
    assert _shuffles(tree) == 1


def test_survey_headers_are_broadcast(spark, sf001):
    lines = read_table(spark, sf001, "survey_lines")
    tree = _tree(survey.parsed_lines(lines))
    assert "BroadcastHashJoin" in tree and "SortMergeJoin" not in tree


def test_models_of_each_load_are_fitted_on_written_tables(spark, sf001, monkeypatch):
    plans, unit = [], loads._service_unit
    monkeypatch.setattr(loads, "_service_unit", lambda ws, role, train: plans.append(_tree(train)) or unit(ws, role, train))
    loads.retrain_and_promote_model(spark, sf001)
    assert [_shuffles(p) for p in plans] == [0, 0]
