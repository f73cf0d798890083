"""Streaming upsert and running profile over small landing folders built here."""

from __future__ import annotations

import datetime as dt

import pytest

from tractml.operators.curate import curate_readings
from tractml.operators.profile import missing_counts
from tractml.plans.housing import HousingJob, price_unit
from tractml.schemas import TRACT_READINGS
from tractml.streaming import jobs


def _reading(reading_id, tract, year, revision, loaded, price):
    base = dict.fromkeys(TRACT_READINGS.fieldNames())
    base.update(reading_id=reading_id, tract_id=tract, survey_year=year, revision=revision,
                recorded_at=dt.datetime(year, 1, 1), loaded_at=loaded, source="registry",
                PRICE=price, CRIM=float(reading_id))
    return tuple(base[c] for c in TRACT_READINGS.fieldNames())


def _land(spark, rows, landing):
    spark.createDataFrame(rows, TRACT_READINGS).coalesce(1).write.mode("append").parquet(landing)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("compact_every", [1, 2, 50])
def test_upsert_equals_batch_curation_and_replays_change_nothing(spark, tmp_path, compact_every):
    landing, changes, ck = (str(tmp_path / n) for n in ("landing", "changes", "ck"))
    day = dt.datetime(2020, 3, 1)
    first = [_reading(1, 10, 2020, 1, day, 1.0), _reading(2, 11, 2020, 1, day, 2.0),
             _reading(3, 12, 2021, 1, day, None)]
    second = [_reading(1, 10, 2020, 1, day, 1.0),                           # exact copy
              _reading(4, 10, 2020, 2, day + dt.timedelta(days=1), 4.0),    # correction
              _reading(5, 11, 2020, 1, day + dt.timedelta(days=2), 5.0)]    # later load
    late = [_reading(6, 12, 2021, 3, day + dt.timedelta(days=700), 6.0)]    # years late
    _land(spark, first, landing)
    jobs.run_to_end(jobs.start_readings_upsert, spark, landing, changes, ck, compact_every=compact_every)
    _land(spark, second, landing)
    _land(spark, late, landing)
    jobs.run_to_end(jobs.start_readings_upsert, spark, landing, changes, ck, compact_every=compact_every)
    got = _sorted(jobs.current_readings(spark, changes))
    want = _sorted(curate_readings(spark.createDataFrame(first + second + late, TRACT_READINGS)))
    assert got == want
    assert {r[0] for r in got} == {4, 5, 6}
    # A restart with nothing new, then a re-delivered copy, change nothing.
    jobs.run_to_end(jobs.start_readings_upsert, spark, landing, changes, ck, compact_every=compact_every)
    _land(spark, [_reading(5, 11, 2020, 1, day + dt.timedelta(days=2), 5.0)], landing)
    jobs.run_to_end(jobs.start_readings_upsert, spark, landing, changes, ck, compact_every=compact_every)
    assert _sorted(jobs.current_readings(spark, changes)) == want


def test_running_missing_profile_equals_batch(spark, tmp_path):
    landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
    day = dt.datetime(2021, 5, 1)
    rows = [_reading(i, 20 + i, 2021, 1, day, None if i % 2 else float(i)) for i in range(6)]
    _land(spark, rows[:3], landing)
    jobs.run_to_end(jobs.start_missing_profile, spark, landing, out, ck)
    _land(spark, rows[3:], landing)
    jobs.run_to_end(jobs.start_missing_profile, spark, landing, out, ck)
    got = _sorted(jobs.latest_snapshot(spark, out))
    want = _sorted(missing_counts(spark.createDataFrame(rows, TRACT_READINGS)))
    assert got == want


def test_seen_requests_are_not_broadcast(spark, tmp_path, capsys):
    # Made up for the test: request 1 was written before, request 2 comes twice.
    spark.createDataFrame([(1,)], "request_id long").write.parquet(f"{tmp_path}/epoch=0")
    now = dt.datetime(2024, 1, 1)
    batch = spark.createDataFrame([(1, now), (2, now), (2, now)], "request_id long, received_at timestamp")
    found = jobs._unseen_requests(batch, 1, str(tmp_path))
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r.request_id for r in found.collect()] == [2]
