"""Jobs along a vehicle's history: same rows as DuckDB, and as plain loops with narrow slices."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fleetstream.functions.names import one_spelling
from fleetstream.plans import vehicles
from fleetstream.sources import logs
from tests.conftest import duck_rows, rows_of
from tests.logfiles import write_chunks

JOBS = {
    vehicles.engine_danger_incidents: vehicles.ENGINE_DANGER_INCIDENTS_SQL,
    vehicles.driver_engine_usage: vehicles.DRIVER_ENGINE_USAGE_SQL,
    vehicles.vehicle_coverage: vehicles.VEHICLE_COVERAGE_SQL,
    vehicles.engine_status_map: vehicles.ENGINE_STATUS_MAP_SQL,
    vehicles.engine_heat_trend: vehicles.ENGINE_HEAT_TREND_SQL,
    vehicles.driver_assignments: vehicles.DRIVER_ASSIGNMENTS_SQL,
}


def _rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, folder):
    where = f"{data_root}/{folder}"
    assert rows_of(job(spark, where)) == duck_rows(where, JOBS[job])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trips_match_sql(spark, data_root, folder):
    where = f"{data_root}/{folder}"
    trips = vehicles.vehicle_trips(spark, where)
    assert _rounded(rows_of(trips)) == _rounded(duck_rows(where, vehicles.VEHICLE_TRIPS_SQL))


def _write(spark, folder, readings=(), positions=(), descriptions=()):
    for name, rows in ((logs.SENSOR_LOG, readings), (logs.POSITION_LOG, positions),
                       (logs.DESCRIPTION_LOG, descriptions)):
        spark.createDataFrame(list(rows), logs.LOG_SCHEMAS[name]).coalesce(1).write.parquet(
            logs.log_path(str(folder), name))
    return str(folder)


def _at(second):
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=second)


def test_a_run_over_several_slices_is_one_incident(spark, tmp_path):
    # Made-up readings, one a minute for a day: hot from minute 100 to 1,299 but for minute 700.
    hot = [100 <= m < 1_300 and m != 700 for m in range(1_440)]
    temperatures = [250 + m % 7 if h else 100 for m, h in enumerate(hot)]
    temperatures[500] = None
    where = _write(
        spark, tmp_path / "logs",
        readings=[(7, t, 1_000, _at(60 * m), 0, m) for m, t in enumerate(temperatures)],
        descriptions=[(7, "Ann", "A 1", _at(0), 0, 0), (7, None, "", _at(6_000), 0, 1),
                      (7, "Late", "B 2", _at(6_001), 0, 2)])
    # Slices of about 50 readings: each incident spans ten of them or more.
    got = vehicles.engine_danger_incidents(spark, where, slice_records=50)
    rows = sorted(got.collect(), key=lambda r: r.offset)
    assert [(r.offset, r.readings, r.peak_temperature, r.driver_name, r.license_plate, r.latitude)
            for r in rows] == [(100, 599, 256, None, "", None), (701, 599, 256, "Late", "B 2", None)]
    assert [r.ended_at for r in rows] == [_at(60 * 699), _at(60 * 1_299)]


def test_drivers_get_the_readings_of_their_time(spark, tmp_path):
    # Made-up names. Readings every 10 s, some before any description and some at its very time.
    where = _write(
        spark, tmp_path / "logs",
        readings=[(v, 250, 5_000, _at(10 * k), v, k) for v in (1, 2) for k in range(1_000)],
        descriptions=[(1, " Zoé  B", "p", _at(50), 0, 0), (1, "ZOÉ b ", "p", _at(4_000), 0, 1),
                      (1, "Al", "p", _at(8_000), 0, 3), (1, "Bo", "p", _at(8_000), 0, 2),
                      (None, "Cy", "p", _at(0), 0, 4), (2, "\t", "p", _at(0), 0, 5)])
    rows = vehicles.driver_engine_usage(spark, where, slice_records=20).collect()
    assert sorted((r.driver or "", r.high, r.readings) for r in rows) == [
        ("", 1_005, 1_005), ("al", 200, 200), ("zoé b", 795, 795)]


def test_trips_go_on_over_slice_borders(spark, tmp_path):
    # Made-up drive along the equator, a step every 100 s, with a halt of an hour after step 400.
    def place(k):
        return {"latitude": 0.0, "longitude": 0.001 * (k + 1)}

    times = [100 * k + (3_600 if k > 400 else 0) for k in range(800)]
    where = _write(spark, tmp_path / "logs", positions=[
        *((3, place(k), _at(0), _at(t), 0, k) for k, t in enumerate(times)),
        (3, {"latitude": 0.0, "longitude": 0.0}, _at(0), _at(41_000), 1, 0),
        (3, {"latitude": 91.0, "longitude": 0.0}, _at(0), _at(41_000), 1, 1),
        (3, {"latitude": math.nan, "longitude": 0.0}, _at(0), _at(41_000), 1, 2),
        (4, place(0), _at(0), _at(0), 2, 0), (4, place(0), _at(0), _at(0), 2, 1)])
    step = math.radians(0.001) * 6371
    got = vehicles.vehicle_trips(spark, where, slice_records=30)
    rows = sorted((r.vehicle_id, r.positions, round(r.distance_km, 6)) for r in got.collect())
    assert rows == [(3, 399, round(398 * step, 6)), (3, 401, round(400 * step, 6)), (4, 2, 0.0)]
    longer = vehicles.vehicle_trips(spark, where, gap=dt.timedelta(hours=2), slice_records=30)
    assert longer.count() == 2


def test_later_loads_correct_the_assignments(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001/vehicle_descriptions.parquet"
    target = str(tmp_path / "history")
    for part in (1, 0):  # the later half of the log comes first
        write_chunks(source, str(tmp_path / str(part) / "vehicle_descriptions.parquet"), 2, part, part)
        got = vehicles.driver_assignments(spark, str(tmp_path / str(part)), target, slice_records=5)
    assert rows_of(got) == duck_rows(f"{data_root}/sf0.001", vehicles.DRIVER_ASSIGNMENTS_SQL)


def test_empty_logs_give_no_rows(spark, tmp_path):
    where = _write(spark, tmp_path / "logs")
    for job in (*JOBS, vehicles.vehicle_trips):
        assert job(spark, where).count() == 0


def test_spellings_of_one_name():
    assert one_spelling("   Renée \t B ") == "renée b"
    assert one_spelling("ab 1", upper=True) == "AB 1"
    assert one_spelling(" 　") is None and one_spelling(None) is None
