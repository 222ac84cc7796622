"""Jobs that follow their logs: tables kept current, restarts, late records and growing histories."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from fleetstream.plans import descriptions, live, locations, streams
from fleetstream.sinks.tables import MOST_LOADS, load_ids
from fleetstream.sources import logs
from tests.conftest import duck_rows, rows_of
from tests.logfiles import write_chunks, write_partitions

UTC = dt.timezone.utc

CHANGED_SQL = """
WITH t AS ({latest})
SELECT vehicle_id, driver_name, license_plate FROM t WHERE vehicle_id IN (
  SELECT vehicle_id FROM vehicle_positions WHERE rowtime >= '{start}'
  UNION SELECT vehicle_id FROM vehicle_descriptions WHERE rowtime >= '{start}')
"""


def _changed(data_dir, start):
    return duck_rows(data_dir, CHANGED_SQL.format(latest=locations.LOCATION_LATEST_SQL, start=start))


def _split(data_dir, root, chunks, **some):
    for name in (logs.POSITION_LOG, logs.DESCRIPTION_LOG):
        write_chunks(os.path.join(data_dir, f"{name}.parquet"), str(root / name), chunks, **some)
    return str(root / logs.POSITION_LOG), str(root / logs.DESCRIPTION_LOG)


def _check_places(got):
    places = [(r.partition, r.offset) for r in got]
    assert len(places) == len(set(places)) and {p for p, _ in places} <= {0, 1, 2}


@pytest.mark.parametrize("start", ["2026-03-04", "2026-01-01", "2027-01-01"])
def test_followed_table_shows_what_changed_after_the_start(spark, sf_small, start):
    got = live.location_latest_changes(spark, sf_small, dt.datetime.fromisoformat(f"{start}T00:00+00:00"))
    _check_places(got.collect())
    assert rows_of(got.select("vehicle_id", "driver_name", "license_plate")) == _changed(sf_small, start)


def test_follower_keeps_its_start_over_restarts(spark, sf_small, tmp_path):
    work, start = str(tmp_path / "job"), dt.datetime(2026, 3, 4, tzinfo=UTC)
    source = _split(sf_small, tmp_path, 3, last=1)
    before = {r.vehicle_id: r for r in live.run_latest_changes(spark, *source, work, start, 1).collect()}
    again = {r.vehicle_id: r for r in live.run_latest_changes(spark, *source, work, start, 1).collect()}
    assert before == again
    _split(sf_small, tmp_path, 3, first=2)
    got = live.run_latest_changes(spark, *source, work, start, 1)
    _check_places(got.collect())
    after = {r.vehicle_id: r for r in got.collect()}
    assert before.keys() <= after.keys()
    assert all(after[v].offset >= before[v].offset for v in before)
    expected = {r[0]: r[1:] for r in _changed(sf_small, "2026-03-04")}
    # Late records, older than the start but read after it, change rows as well.
    assert expected.keys() <= after.keys()
    assert all((after[v].driver_name, after[v].license_plate) == expected[v] for v in expected)


def test_followed_table_rejects_null_pairs(spark, odd_dir):
    with pytest.raises(Exception, match="NOT NULL constraint violated"):
        live.location_latest_changes(spark, odd_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_board_shows_the_newest_record_of_each_log(spark, data_root, folder):
    where = f"{data_root}/{folder}"
    assert rows_of(live.fleet_board_live(spark, where)) == duck_rows(where, live.FLEET_BOARD_LIVE_SQL)


def _wait(condition, seconds=120):
    end = time.time() + seconds
    while not condition():
        assert time.time() < end, "the running job did not take in the new files"
        time.sleep(0.5)


def test_history_gains_each_pair_once_while_the_job_runs(spark, sf_small, tmp_path):
    source, work = _split(sf_small, tmp_path, 4, last=1), str(tmp_path / "job")
    query, table = streams.follow_location_detailed(spark, *source, work, every="0 seconds")
    try:
        _wait(lambda: table.read(spark).count() > 0)
        first = table.read(spark).count()
        _split(sf_small, tmp_path, 4, first=2, last=2)
        _wait(lambda: table.read(spark).count() > first)
    finally:
        query.stop()
    _split(sf_small, tmp_path, 4, first=3)
    query, table = streams.follow_location_detailed(spark, *source, work, every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(table.read(spark)) == duck_rows(sf_small, locations.LOCATION_DETAILED_SQL)


def test_redelivered_files_add_no_pairs(spark, sf_small, tmp_path):
    source, work = _split(sf_small, tmp_path, 3), str(tmp_path / "job")
    streams.run_location_detailed(spark, *source, work, max_files=1)
    for name in (logs.POSITION_LOG, logs.DESCRIPTION_LOG):
        again = write_chunks(os.path.join(sf_small, f"{name}.parquet"), str(tmp_path / "again" / name), 2)
        os.rename(again[1], tmp_path / name / "again.parquet")
    got = streams.run_location_detailed(spark, *source, work, max_files=1)
    assert rows_of(got) == duck_rows(sf_small, locations.LOCATION_DETAILED_SQL)


def test_a_log_partition_without_pairs_does_not_hold_numbers_back(spark, tmp_path):
    # Made-up logs: partition 1 holds only a vehicle that nobody described.
    def at(minute):
        return dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minute)

    place = {"latitude": 1.0, "longitude": 2.0}
    positions = [(v, place, at(0), at(m), v - 1, m) for v in (1, 2) for m in range(10)]
    for name, rows in ((logs.POSITION_LOG, positions),
                       (logs.DESCRIPTION_LOG, [(1, "Ann", "A 1", at(0), 0, 0), (3, "Bo", "B", at(9), 0, 1)])):
        spark.createDataFrame(rows, logs.LOG_SCHEMAS[name]).coalesce(1).write.parquet(str(tmp_path / name))
    source = str(tmp_path / logs.POSITION_LOG), str(tmp_path / logs.DESCRIPTION_LOG)
    got = streams.run_row_number_stream(spark, *source, str(tmp_path / "job"), drain=False)
    assert [r.number for r in got.orderBy("number").collect()] == list(range(1, 10))
    waiting = streams.run_row_number_stream(spark, *source, str(tmp_path / "wait"),
                                            delay=dt.timedelta(days=1), drain=False)
    assert waiting.count() == 0


def test_a_snapshot_reads_a_bounded_number_of_loads(spark, odd_dir, tmp_path):
    table = descriptions.latest_description_table(spark, str(tmp_path / "latest"))
    raw = spark.read.schema(logs.LOG_SCHEMAS[logs.DESCRIPTION_LOG]).parquet(
        os.path.join(odd_dir, "vehicle_descriptions.parquet"))
    descriptions.upsert_descriptions(table, raw, 0)
    expected, reader = rows_of(table.snapshot(spark)), table.snapshot(spark)
    one = raw.where("vehicle_id IS NOT NULL").limit(1).persist()
    for load in range(1, 100):
        descriptions.upsert_descriptions(table, one, load)
    assert len(load_ids(spark, table.name)) <= MOST_LOADS + 2
    assert table.next_load_id(spark) == 100
    assert rows_of(table.snapshot(spark)) == expected
    # A reader that planned its files before the loads were folded still finds them.
    assert rows_of(reader) == expected
