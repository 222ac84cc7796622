"""Stream jobs: results equal the batch definition, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from fleetstream.plans import locations, streams, usage
from fleetstream.streaming.watermarks import drop_watermark, set_watermark
from tests.conftest import duck_rows, rows_of
from tests.logfiles import write_chunks, write_partitions


def _scratch():
    return tempfile.mkdtemp(prefix="fleetstream-test-")


def test_readings_per_window_stream_restart(spark, sf_small):
    src = os.path.join(sf_small, "sensor_readings.parquet")
    folder, work = os.path.join(_scratch(), "log"), os.path.join(_scratch(), "job")
    write_chunks(src, folder, 4, last=1)
    streams.run_readings_per_window(spark, folder, work, drain=False, max_files=1)
    write_chunks(src, folder, 4, first=2)
    got = streams.run_readings_per_window(spark, folder, work, drain=True, max_files=1)
    assert rows_of(got) == duck_rows(sf_small, streams.READINGS_PER_WINDOW_STREAM_SQL)


def test_windows_are_emitted_once_when_partitions_arrive_one_by_one(spark, sf_small):
    folder, work = os.path.join(_scratch(), "log"), os.path.join(_scratch(), "job")
    write_partitions(os.path.join(sf_small, "sensor_readings.parquet"), folder)
    got = streams.run_readings_per_window(spark, folder, work, max_files=1)
    assert rows_of(got) == duck_rows(sf_small, streams.READINGS_PER_WINDOW_STREAM_SQL)


def test_table_job_as_a_stream_uses_the_tables_own_delay(spark, sf_small, tmp_path):
    name = streams.sensor_table(spark, sf_small)
    short = streams.usage_stats_table_stream(spark, sf_small, str(tmp_path / "short"))
    set_watermark(spark, name, "12 hours")
    try:
        long = streams.usage_stats_table_stream(spark, sf_small, str(tmp_path / "long"))
    finally:
        drop_watermark(spark, name)
    assert rows_of(long) == rows_of(usage.usage_stats_table(spark, sf_small))
    counted = [df.agg({"vehicle_count": "sum"}).first()[0] for df in (short, long)]
    assert counted[0] < counted[1]
    latest = usage.statistics_table(spark, str(tmp_path / "long" / "table")).snapshot(spark)
    assert rows_of(latest) == rows_of(usage.usage_stats_latest(spark, sf_small))


def test_a_window_job_takes_in_records_that_arrive_later(spark, sf_small, tmp_path):
    source = os.path.join(sf_small, "sensor_readings.parquet")
    folder, work = str(tmp_path / "sensor_readings.parquet"), str(tmp_path / "job")
    write_chunks(source, folder, 2, last=0)
    first = streams.distinct_vehicles_per_window_stream(spark, str(tmp_path), work, drain=False).count()
    write_chunks(source, folder, 2, first=1)
    got = streams.distinct_vehicles_per_window_stream(spark, str(tmp_path), work)
    assert 0 < first < got.count()
    assert rows_of(got) == duck_rows(sf_small, streams.DISTINCT_VEHICLES_PER_WINDOW_STREAM_SQL)


def test_distinct_vehicles_stream_many_batches(spark, odd_dir):
    src = os.path.join(odd_dir, "sensor_readings.parquet")
    folder, work = os.path.join(_scratch(), "log"), os.path.join(_scratch(), "job")
    write_chunks(src, folder, 5)
    got = streams.run_distinct_vehicles_per_window(spark, folder, work, max_files=2)
    assert rows_of(got) == duck_rows(odd_dir, streams.DISTINCT_VEHICLES_PER_WINDOW_STREAM_SQL)


def test_each_window_emitted_once(spark, sf_small):
    src = os.path.join(sf_small, "sensor_readings.parquet")
    folder, work = os.path.join(_scratch(), "log"), os.path.join(_scratch(), "job")
    write_chunks(src, folder, 3)
    out = streams.run_readings_per_window(spark, folder, work, max_files=1)
    starts = [r.window_start for r in out.collect()]
    assert len(starts) == len(set(starts))


def test_description_running_counts_restart(spark, odd_dir):
    src = os.path.join(odd_dir, "vehicle_descriptions.parquet")
    folder, work = os.path.join(_scratch(), "log"), os.path.join(_scratch(), "job")
    write_chunks(src, folder, 3, last=0)
    first = streams.run_description_counts(spark, folder, work, max_files=1).first()
    write_chunks(src, folder, 3, first=1)
    final = streams.run_description_counts(spark, folder, work, max_files=1).first()
    assert first.total <= final.total and first.unique <= final.unique
    assert final.total >= final.unique
    assert [tuple(final)] == duck_rows(odd_dir, streams.DESCRIPTION_RUNNING_COUNTS_SQL)


def test_counts_and_decoded_rows_do_not_depend_on_delivery_order(spark, sf_small):
    root = _scratch()
    names = ("vehicle_descriptions", "raw_records")
    for name in names:
        files = write_chunks(os.path.join(sf_small, f"{name}.parquet"), os.path.join(root, name), 3)
        for k, path in enumerate(reversed(files)):
            os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    counts = streams.run_description_counts(spark, os.path.join(root, names[0]),
                                            os.path.join(root, "counts"), max_files=1)
    assert rows_of(counts) == duck_rows(sf_small, streams.DESCRIPTION_RUNNING_COUNTS_SQL)
    registry = spark.read.parquet(os.path.join(sf_small, "schema_registry.parquet"))
    rows = streams.run_location_select(spark, os.path.join(root, names[1]), registry,
                                       os.path.join(root, "rows"), max_files=1)
    assert rows_of(rows) == rows_of(streams.sample_select_stream(spark, sf_small))


def test_location_streams_restart(spark, sf_small):
    pos = os.path.join(sf_small, "vehicle_positions.parquet")
    desc = os.path.join(sf_small, "vehicle_descriptions.parquet")
    root = _scratch()
    pfolder, dfolder = os.path.join(root, "pos"), os.path.join(root, "desc")
    detailed, latest = os.path.join(root, "detailed"), os.path.join(root, "latest")
    write_chunks(pos, pfolder, 2, last=0)
    write_chunks(desc, dfolder, 2, first=1)
    streams.run_location_detailed(spark, pfolder, dfolder, detailed, max_files=1)
    streams.run_location_latest(spark, pfolder, dfolder, latest, max_files=1)
    write_chunks(pos, pfolder, 2, first=1)
    write_chunks(desc, dfolder, 2, last=0)
    got_detailed = streams.run_location_detailed(spark, pfolder, dfolder, detailed, max_files=1)
    got_latest = streams.run_location_latest(spark, pfolder, dfolder, latest, max_files=1)
    assert rows_of(got_detailed) == duck_rows(sf_small, locations.LOCATION_DETAILED_SQL)
    assert rows_of(got_latest) == duck_rows(sf_small, locations.LOCATION_LATEST_SQL)


def test_a_null_in_a_pair_fails_the_run_and_adds_no_rows(spark, odd_dir, tmp_path):
    positions, descriptions = str(tmp_path / "positions"), str(tmp_path / "descriptions")
    write_chunks(os.path.join(odd_dir, "vehicle_positions.parquet"), positions, 3)
    write_chunks(os.path.join(odd_dir, "vehicle_descriptions.parquet"), descriptions, 3)
    for run in (streams.run_location_detailed, streams.run_location_latest):
        work = tmp_path / run.__name__
        with pytest.raises(Exception, match="NOT NULL constraint violated"):
            run(spark, positions, descriptions, str(work), max_files=1)
        assert not list((work / "table").rglob("*.parquet"))


# --- the framed usage job against a plain Python reading of the same bytes ------------

def _varint(buf, pos):
    shift = acc = 0
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (acc >> 1) ^ -(acc & 1), pos


def _expected_stream_usage(data_dir):
    raw = pq.read_table(os.path.join(data_dir, "raw_records.parquet")).to_pylist()
    reg = {r["schema_id"]: r for r in pq.read_table(os.path.join(data_dir, "schema_registry.parquet")).to_pylist()}
    seen, readings = set(), []
    for r in raw:
        if r["topic"] != "fleet_sensors" or (r["partition"], r["offset"]) in seen:
            continue
        seen.add((r["partition"], r["offset"]))
        v = r["value"]
        if v is None or len(v) < 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big")
        if sid not in reg or reg[sid]["subject"] != "fleet_sensors-value":
            continue
        body, pos, vals = v[5:], 0, []
        try:
            for _ in range(3):
                x, pos = _varint(body, pos)
                vals.append(x)
            if sid == 100397:
                branch, pos = _varint(body, pos)
                if branch == 1:
                    _, pos = _varint(body, pos)
            if pos != len(body):
                continue
        except IndexError:
            continue
        readings.append((r["partition"], r["offset"], r["timestamp"], vals[1], vals[2]))
    counts = {}
    for part in {x[0] for x in readings}:
        high = None
        for _, _, ts, temp, rpm in sorted((x for x in readings if x[0] == part), key=lambda x: x[1]):
            ts = ts.replace(tzinfo=None)
            start = dt.datetime(1970, 1, 1) + dt.timedelta(
                minutes=((ts - dt.datetime(1970, 1, 1)) // dt.timedelta(minutes=10)) * 10)
            end = start + dt.timedelta(minutes=10)
            late = high is not None and end <= high - dt.timedelta(seconds=10)
            high = ts if high is None else max(high, ts)
            if late:
                continue
            if rpm > 4750 and temp > 240:
                cat = "HIGH"
            elif 4000 < rpm <= 4750 or 200 < temp <= 240:
                cat = "NORMAL"
            elif rpm <= 4000 and temp <= 200:
                cat = "LOW"
            else:
                continue
            counts[(cat, start, end)] = counts.get((cat, start, end), 0) + 1
    fmt = "%Y-%m-%d %H:%M:%S"
    return sorted(((c.encode(), c, n, s.strftime(fmt), e.strftime(fmt))
                   for (c, s, e), n in counts.items()), key=repr)


def test_usage_stats_stream_matches_plain_reading(spark, sf_small):
    got = rows_of(streams.usage_stats_stream(spark, sf_small))
    assert got == _expected_stream_usage(sf_small)


def test_usage_stats_stream_restart(spark, odd_dir):
    src = os.path.join(odd_dir, "raw_records.parquet")
    registry = spark.read.parquet(os.path.join(odd_dir, "schema_registry.parquet"))
    folder, work = os.path.join(_scratch(), "log"), os.path.join(_scratch(), "job")
    write_chunks(src, folder, 3, last=0)
    streams.run_usage_stats(spark, folder, registry, work, drain=False, max_files=1)
    write_chunks(src, folder, 3, first=1)
    log = streams.run_usage_stats(spark, folder, registry, work, drain=True, max_files=1)
    got = rows_of(streams.decoded_stats(spark, log, registry).select(
        "key", "usage_category", "vehicle_count", "window_start", "window_end"))
    assert got == _expected_stream_usage(odd_dir)


def test_generic_rows_equal_keyed_rows(spark, sf_small):
    keyed = rows_of(streams.usage_stats_stream(spark, sf_small))
    generic = rows_of(streams.usage_stats_generic(spark, sf_small))
    assert sorted((r[1:] for r in keyed), key=repr) == generic


def test_sample_select_stream_decodes_every_good_location(spark, sf_small):
    rows = streams.sample_select_stream(spark, sf_small).collect()
    raw = pq.read_table(os.path.join(sf_small, "raw_records.parquet")).to_pylist()
    positions = {(r["partition"], r["offset"]) for r in raw if r["topic"] == "fleet_location"}
    keys = [(r.partition, r.offset) for r in rows]
    assert len(keys) == len(set(keys))
    assert set(keys) <= positions
    for r in rows:
        assert r.ts is not None and r.latitude is not None and r.longitude is not None


def test_row_number_stream_over_many_batches(spark, sf_small):
    pos = os.path.join(sf_small, "vehicle_positions.parquet")
    desc = os.path.join(sf_small, "vehicle_descriptions.parquet")
    root = _scratch()
    pfolder, dfolder = os.path.join(root, "pos"), os.path.join(root, "desc")
    write_chunks(pos, pfolder, 3)
    write_chunks(desc, dfolder, 2)
    got = streams.run_row_number_stream(spark, pfolder, dfolder, os.path.join(root, "job"),
                                        max_files=1).collect()
    every_pair = duck_rows(sf_small, locations.ROW_NUMBER_EVENT_TIME_SQL)
    by_number = sorted(got, key=lambda r: r.number)
    assert [r.number for r in by_number] == list(range(1, len(got) + 1))
    times = [r.event_time for r in by_number]
    assert times == sorted(times)
    late = os.path.join(root, "job", "late")
    side = spark.read.parquet(late).count() if os.path.exists(late) else 0
    assert len(got) + side == len(every_pair)
    assert rows_of(streams.row_number_stream(spark, sf_small)) == every_pair


def test_stream_from_latest_sees_only_appended_records(spark, sf_small):
    src = os.path.join(sf_small, "vehicle_descriptions.parquet")
    folder, work = os.path.join(_scratch(), "log"), os.path.join(_scratch(), "job")
    write_chunks(src, folder, 3, last=0)
    first = streams.run_from_latest(spark, folder, work)
    assert first.count() == 0
    write_chunks(src, folder, 3, first=1)
    got = rows_of(streams.run_from_latest(spark, folder, work, max_files=1))
    table = pq.read_table(src).to_pandas()
    rank = table.groupby("partition")["offset"].rank(method="dense")
    top = rank.groupby(table["partition"]).transform("max")
    appended = table[((rank - 1) * 3 // top) >= 1].drop_duplicates(["partition", "offset"])
    expected = [((None if r.vehicle_id != r.vehicle_id else int(r.vehicle_id)), r.driver_name,
                 r.license_plate, r.rowtime.to_pydatetime().replace(tzinfo=None))
                for r in appended.itertuples()]
    assert got == sorted(expected, key=repr)
