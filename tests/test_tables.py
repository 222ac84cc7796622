"""Target tables: buckets, required columns, upserts, replays, retention and start offsets."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.plans import descriptions, locations, sensors, usage
from fleetstream.sinks.retention import RetainedLog
from fleetstream.sinks.tables import AppendTable
from tests.conftest import duck_rows, rows_of
from tests.logfiles import write_chunks


def _dir(label):
    return os.path.join(tempfile.mkdtemp(prefix="fleetstream-test-"), label)


def _bucket_of(path):
    return int(re.search(r"_(\d{5})(?:\.c\d+)?\.", path).group(1))


def test_detailed_rows_share_a_bucket_per_vehicle(spark, sf_small):
    target = _dir("detailed")
    locations.location_detailed(spark, sf_small, target)
    files = (spark.read.parquet(target).select("vehicle_id", F.input_file_name().alias("f"))
             .distinct().collect())
    buckets = {}
    for r in files:
        buckets.setdefault(r.vehicle_id, set()).add(_bucket_of(r.f))
    assert all(len(b) == 1 for b in buckets.values())
    assert {b for bs in buckets.values() for b in bs} <= set(range(5))


def test_latest_table_has_three_buckets(spark, sf_small):
    target = _dir("latest")
    locations.location_latest(spark, sf_small, target)
    files = spark.read.parquet(target).select(F.input_file_name()).distinct().collect()
    assert {_bucket_of(r[0]) for r in files} <= {0, 1, 2}


def test_null_in_a_required_column_fails_the_write(spark):
    table = AppendTable("required_check", _dir("required"), schemas.LOCATION_DETAILED, "vehicle_id", 5)
    ok = spark.createDataFrame([(1, 1.0, 2.0, "", "P1")], schemas.LOCATION_DETAILED)
    # Made-up drivers and plates: the second row has no driver name.
    bad = spark.createDataFrame([(2, 1.0, 2.0, "Ann", "P2"), (3, 1.0, 2.0, None, "P3")],
                                "vehicle_id int, latitude double, longitude double, "
                                "driver_name string, license_plate string")
    table.append(ok, required=list(schemas.LOCATION_DETAILED.fieldNames()))
    with pytest.raises(Exception, match="NOT NULL"):
        table.append(bad, required=list(schemas.LOCATION_DETAILED.fieldNames()))
    assert [tuple(r) for r in table.read(spark).collect()] == [(1, 1.0, 2.0, "", "P1")]


def test_location_jobs_reject_null_pairs(spark, odd_dir):
    for job, label in ((locations.location_detailed, "d"), (locations.location_latest, "l"),
                       (locations.location_detailed_nested, "n")):
        target = _dir(label)
        with pytest.raises(Exception, match="NOT NULL"):
            job(spark, odd_dir, target)
        written = [f for _, _, fs in os.walk(target) for f in fs if f.endswith(".parquet")]
        assert written == []


def test_nested_history_matches_flat(spark, sf_small):
    nested = locations.location_detailed_nested(spark, sf_small, _dir("nested"))
    flat = nested.select("vehicle_id", "location.latitude", "location.longitude",
                         "driver_name", "license_plate")
    assert rows_of(flat) == duck_rows(sf_small, locations.LOCATION_DETAILED_SQL)


def test_upsert_replay_changes_nothing(spark, odd_dir):
    table = descriptions.latest_description_table(spark, _dir("latest_desc"))
    raw = spark.read.parquet(os.path.join(odd_dir, "vehicle_descriptions.parquet"))
    descriptions.upsert_descriptions(table, raw, 0)
    first = rows_of(table.snapshot(spark))
    descriptions.upsert_descriptions(table, raw, 1)
    descriptions.upsert_descriptions(table, raw, 1)
    assert rows_of(table.snapshot(spark)) == first
    assert first == duck_rows(odd_dir, descriptions.LATEST_DESCRIPTION_PER_VEHICLE_SQL)


def test_stale_category_keeps_its_last_window(spark):
    table = usage.statistics_table(spark, _dir("stats"))
    w1, w2 = dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 1, 0, 10)
    rows = spark.createDataFrame(
        [("HIGH", 2, "w1", "w1e", w1), ("LOW", 5, "w1", "w1e", w1), ("LOW", 7, "w2", "w2e", w2)],
        "usage_category string, vehicle_count bigint, window_start string, window_end string, _start timestamp")
    table.upsert(rows, F.struct(F.col("_start").alias("window_start")), 0)
    got = sorted(tuple(r) for r in table.snapshot(spark).collect())
    assert got == [("HIGH", 2, "w1", "w1e"), ("LOW", 7, "w2", "w2e")]


def test_usage_stats_latest_replay(spark, sf_small):
    target = _dir("stats_replay")
    first = rows_of(usage.usage_stats_latest(spark, sf_small, target))
    again = rows_of(usage.usage_stats_latest(spark, sf_small, target))
    assert first == again == duck_rows(sf_small, usage.USAGE_STATS_LATEST_SQL)
    assert len(first) <= 3


def test_retention_removes_the_first_day(spark, sf_small):
    end = dt.datetime(2026, 3, 4, 23, 59, 59)
    kept = sensors.sensor_log_retention(spark, sf_small, as_of=end + dt.timedelta(days=1),
                                        store=_dir("retained"))
    assert kept.agg(F.min("rowtime")).first()[0] >= dt.datetime(2026, 3, 2, 23, 59, 59)
    full = sensors.sensor_log_retention(spark, sf_small, as_of=end, store=_dir("retained_all"))
    raw = spark.read.parquet(os.path.join(sf_small, "sensor_readings.parquet"))
    assert full.count() == raw.dropDuplicates(["partition", "offset"]).count()
    expected = raw.dropDuplicates(["partition", "offset"]).filter(
        F.col("rowtime") >= F.lit(dt.datetime(2026, 3, 2, 23, 59, 59))).count()
    assert kept.count() == expected


def test_a_stored_log_takes_in_new_records_only(spark, sf_small, tmp_path):
    source = os.path.join(sf_small, "sensor_readings.parquet")
    folder, store = tmp_path / "logs" / "sensor_readings.parquet", str(tmp_path / "store")
    write_chunks(source, str(folder), 3, last=1)
    sensors.sensor_log_retention(spark, str(tmp_path / "logs"), store=store)
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "store").rglob("*.parquet")}
    write_chunks(source, str(folder), 3, first=2)
    log = RetainedLog("sensor_log", store, schemas.SENSOR_READINGS)
    raw = spark.read.parquet(str(folder))
    new = log.unstored(raw)
    assert 0 < new.count() < raw.count() / 2
    got = sensors.sensor_log_retention(spark, str(tmp_path / "logs"), store=store)
    assert rows_of(got) == duck_rows(sf_small, sensors.SENSOR_LOG_RETENTION_SQL)
    assert files.items() <= {f: f.stat().st_mtime_ns for f in (tmp_path / "store").rglob("*.parquet")}.items()


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/New_York"])
def test_retention_does_not_depend_on_the_local_time_zone(spark, sf_small, monkeypatch, zone):
    log = spark.read.parquet(os.path.join(sf_small, "sensor_readings.parquet")).dropDuplicates(
        ["partition", "offset"])
    newest = log.agg(F.unix_micros(F.max("rowtime"))).first()[0]
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        for days in (0, 1):
            as_of = None if not days else log.agg(F.max("rowtime")).first()[0] + dt.timedelta(days=days)
            kept = sensors.sensor_log_retention(spark, sf_small, as_of=as_of, store=_dir("zoned"))
            cutoff = newest - (3 - days) * 86_400_000_000
            assert kept.count() == log.filter(F.unix_micros("rowtime") >= cutoff).count()
    finally:
        monkeypatch.undo()
        time.tzset()


def test_usage_stats_table_fills_its_target(spark, sf_small):
    target = _dir("statistics")
    rows = usage.usage_stats_table(spark, sf_small, target)
    latest = usage.statistics_table(spark, target).snapshot(spark)
    assert 0 < latest.count() <= rows.select("usage_category").distinct().count()
    assert latest.join(rows, rows.columns, "left_anti").count() == 0


def test_usage_stats_retention_compares_times(spark, sf_small):
    as_of = dt.datetime(2026, 3, 5, 0, 0)
    rows = usage.usage_stats_retention(spark, sf_small, as_of=as_of).collect()
    all_rows = usage.usage_stats_table(spark, sf_small).collect()
    assert 0 < len(rows) < len(all_rows)


def test_start_offsets_are_kept_across_restarts(spark, sf_small):
    state = _dir("start")
    first = descriptions.description_from_latest(spark, sf_small, state=state)
    assert first.count() == 0
    seeded_state = _dir("seeded")
    seed = {0: 0}
    after = descriptions.description_from_latest(spark, sf_small, start_offsets=seed, state=seeded_state)
    raw = spark.read.parquet(os.path.join(sf_small, "vehicle_descriptions.parquet")).dropDuplicates(
        ["partition", "offset"])
    assert after.count() == raw.count()
    again = descriptions.description_from_latest(spark, sf_small, start_offsets={0: 10**12, 1: 10**12},
                                                 state=seeded_state)
    assert again.count() == raw.count()


def test_compaction_keeps_the_snapshot_and_later_loads_win(spark, odd_dir):
    table = descriptions.latest_description_table(spark, _dir("compact_src"))
    raw = spark.read.parquet(os.path.join(odd_dir, "vehicle_descriptions.parquet"))
    loads = [raw.filter(F.col("partition") == 0), raw.filter(F.col("partition") != 0), raw]
    for load, rows in enumerate(loads):
        descriptions.upsert_descriptions(table, rows, load)
    before = rows_of(table.snapshot(spark))
    compacted = table.compact(spark, _dir("compact_dst"))
    assert rows_of(compacted.snapshot(spark)) == before
    assert len(spark.sql(f"SHOW PARTITIONS {compacted.name}").collect()) == 1
    # A made-up driver and plate for the test.
    late = spark.createDataFrame([(7001, "Zed", "NEW-1", dt.datetime(2030, 1, 1), 9, 1)],
                                 schemas.VEHICLE_DESCRIPTIONS)
    descriptions.upsert_descriptions(compacted, late, compacted.next_load_id(spark))
    assert ("Zed", "NEW-1") in {(r.driver_name, r.license_plate) for r in compacted.snapshot(spark).collect()}
