"""Batch jobs compared with their DuckDB forms, on regular and odd data."""

from __future__ import annotations

import pytest

from fleetstream.plans import descriptions, locations, sensors
from tests.conftest import duck_rows, rows_of

CASES = [
    (sensors.engine_status, sensors.ENGINE_STATUS_SQL),
    (sensors.engine_status_counts_per_window, sensors.ENGINE_STATUS_COUNTS_PER_WINDOW_SQL),
    (sensors.distinct_vehicles_per_window, sensors.DISTINCT_VEHICLES_PER_WINDOW_SQL),
    (sensors.latest_engine_status_per_vehicle, sensors.LATEST_ENGINE_STATUS_PER_VEHICLE_SQL),
    (sensors.sensor_log_retention, sensors.SENSOR_LOG_RETENTION_SQL),
    (descriptions.description_scan_rowtime, descriptions.DESCRIPTION_SCAN_ROWTIME_SQL),
    (descriptions.drivers_named_z, descriptions.DRIVERS_NAMED_Z_SQL),
    (descriptions.description_count_total, descriptions.DESCRIPTION_COUNT_TOTAL_SQL),
    (descriptions.description_count_unique, descriptions.DESCRIPTION_COUNT_UNIQUE_SQL),
    (descriptions.latest_description_per_vehicle, descriptions.LATEST_DESCRIPTION_PER_VEHICLE_SQL),
    (locations.location_detailed_count, locations.LOCATION_DETAILED_COUNT_SQL),
    (locations.row_number_event_time, locations.ROW_NUMBER_EVENT_TIME_SQL),
    (locations.latest_position_per_vehicle, locations.LATEST_POSITION_PER_VEHICLE_SQL),
    (locations.location_detailed, locations.LOCATION_DETAILED_SQL),
    (locations.location_latest, locations.LOCATION_LATEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_mid(spark, sf_mid, job, sql):
    assert rows_of(job(spark, sf_mid)) == duck_rows(sf_mid, sql)


ODD_SAFE = [c for c in CASES if c[0] not in (locations.location_detailed, locations.location_latest)]


@pytest.mark.parametrize("job,sql", ODD_SAFE, ids=[c[0].__name__ for c in ODD_SAFE])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    assert rows_of(job(spark, odd_dir)) == duck_rows(odd_dir, sql)


def test_late_readings_per_window(spark, odd_dir):
    got = rows_of(sensors.late_readings_per_window(spark, odd_dir))
    assert got == duck_rows(odd_dir, sensors.LATE_READINGS_PER_WINDOW_SQL)
    audit = sensors.late_readings_audit(spark, odd_dir).count()
    assert sum(r[3] for r in got) == audit
