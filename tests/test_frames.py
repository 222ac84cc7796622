"""Framed Avro records: exact bytes, damaged frames, round trips, and a plain reading."""

from __future__ import annotations

import datetime as dt
import json
import os
import struct

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.functions import avro
from fleetstream.plans import frames, streams
from fleetstream.sinks.records import registered_id, value_schema_for
from fleetstream.sources.frames import SENSOR_READER_SCHEMA, decode_frames

SENSOR_V1 = {"type": "record", "name": "sensor_reading", "fields": [
    {"name": "vehicle_id", "type": "int"}, {"name": "engine_temperature", "type": "int"},
    {"name": "average_rpm", "type": "int"}]}
SENSOR_V2 = {"type": "record", "name": "sensor_reading", "fields": SENSOR_V1["fields"] + [
    {"name": "fuel_level", "type": ["null", "int"], "default": None}]}
STATS = {"type": "record", "name": "vehicle_stats", "fields": [
    {"name": "usage_category", "type": "string"},
    {"name": "vehicle_count", "type": ["null", "long"], "default": None},
    {"name": "window_start", "type": ["null", "string"], "default": None},
    {"name": "window_end", "type": ["null", "string"], "default": None}]}

REGISTRY = [(1, "fleet_sensors-value", 1, json.dumps(SENSOR_V1)),
            (2, "fleet_sensors-value", 2, json.dumps(SENSOR_V2)),
            (3, "fleet_location-value", 1, "{\"type\": \"record\", \"name\": \"x\", \"fields\": []}"),
            (4, "fleet_vehicle_stats-value", 1, json.dumps(STATS))]
REGISTRY_SCHEMA = "schema_id bigint, subject string, version int, schema_json string"
RAW_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def _hex(spark, df, col):
    return [r[0] for r in df.select(F.hex(col)).collect()]


def test_sensor_record_bytes(spark):
    df = spark.createDataFrame([(1, 300, 4000)], "vehicle_id int, engine_temperature int, average_rpm int")
    assert _hex(spark, df, avro.frame(1, avro.encode_record(SENSOR_V1))) == ["000000000102D804C03E"]


def test_union_bytes(spark):
    df = spark.createDataFrame([("HIGH", 3, None, None)],
                               "usage_category string, vehicle_count bigint, window_start string, window_end string")
    assert _hex(spark, df, avro.encode_record(STATS)) == ["084849474802060000"]


def test_varints_match_python(spark):
    values = [0, 1, -1, 63, -64, 64, 300, -300, 2**31 - 1, -2**31, 2**40, 2**63 - 1, -2**63]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = [bytes.fromhex(h) for h in _hex(spark, df, avro.varint(F.col("n")))]
    assert got == [avro.varint_bytes(v) for v in values]
    for v, raw in zip(values, got):
        assert avro.decode_body(avro.compile_reader("long"), raw) == v


def _frame(schema_id, body):
    return bytes([0]) + schema_id.to_bytes(4, "big") + body


def test_damaged_frames_get_their_first_reason(spark):
    good = bytes.fromhex("02D804C03E")
    # Made-up frames, one per failure and two good ones.
    cases = [
        (None, "null_value"),
        (b"\x00\x00\x01", "too_short"),
        (b"\x01" + _frame(1, good)[1:], "bad_magic"),
        (_frame(99, good), "unknown_schema"),
        (_frame(3, good), "unknown_schema"),
        (_frame(1, good[:-1]), "bad_body"),
        (_frame(1, good + b"\x00"), "bad_body"),
        (_frame(1, good), None),
        (_frame(2, good + b"\x02\x14"), None),
    ]
    raw = spark.createDataFrame(
        [(b"7", v, "fleet_sensors", 0, i, None) for i, (v, _) in enumerate(cases)], RAW_SCHEMA)
    registry = spark.createDataFrame(REGISTRY, REGISTRY_SCHEMA)
    out = {r.offset: r for r in decode_frames(raw, registry, json.dumps(SENSOR_V2)).collect()}
    assert [out[i].reason for i in range(len(cases))] == [c[1] for c in cases]
    assert (out[7].vehicle_id, out[7].engine_temperature, out[7].average_rpm, out[7].fuel_level) == (1, 300, 4000, None)
    assert out[8].fuel_level == 10


def test_round_trip_through_the_expression_encoder(spark):
    rows = [(1, 300, 4000), (1001, -40, 65535), (7, 999, -1), (2**31 - 1, -2**31, 0)]
    df = spark.createDataFrame(rows, "vehicle_id int, engine_temperature int, average_rpm int")
    raw = df.select(F.lit(None).cast("binary").alias("key"),
                    avro.frame(1, avro.encode_record(SENSOR_V1)).alias("value"),
                    F.lit("fleet_sensors").alias("topic"), F.lit(0).alias("partition"),
                    F.monotonically_increasing_id().alias("offset"),
                    F.current_timestamp().alias("timestamp"))
    registry = spark.createDataFrame(REGISTRY, REGISTRY_SCHEMA)
    got = decode_frames(raw, registry, SENSOR_READER_SCHEMA).select(
        "reason", "vehicle_id", "engine_temperature", "average_rpm").collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted(rows)
    assert all(r.reason is None for r in got)


def test_derived_value_schema_is_the_registered_one(spark):
    row_type = T.StructType([T.StructField("usage_category", T.StringType(), False),
                             T.StructField("vehicle_count", T.LongType()),
                             T.StructField("window_start", T.StringType()),
                             T.StructField("window_end", T.StringType())])
    registry = spark.createDataFrame(REGISTRY, REGISTRY_SCHEMA)
    assert registered_id(spark, registry, value_schema_for(row_type, "stats")) == 4


def _plain_varint(body, pos):
    shift = acc = 0
    while True:
        b = body[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (acc >> 1) ^ -(acc & 1), pos


def _plain_sensor_reading(v, registry):
    """Decode one sensor frame by hand; None when it does not decode."""
    if v is None or len(v) < 5 or v[0] != 0:
        return None
    sid = int.from_bytes(v[1:5], "big")
    if registry.get(sid) != "fleet_sensors-value":
        return None
    body, pos, out = v[5:], 0, []
    try:
        for _ in range(3):
            val, pos = _plain_varint(body, pos)
            out.append(val)
        if "fuel_level" in registry[("json", sid)]:
            branch, pos = _plain_varint(body, pos)
            if branch == 1:
                _, pos = _plain_varint(body, pos)
    except IndexError:
        return None
    return tuple(out) if pos == len(body) else None


def test_decode_sensor_frames_matches_plain_reading(spark, sf_small):
    reg_rows = pq.read_table(os.path.join(sf_small, "schema_registry.parquet")).to_pylist()
    registry = {r["schema_id"]: r["subject"] for r in reg_rows}
    registry.update({("json", r["schema_id"]): r["schema_json"] for r in reg_rows})
    raw = pq.read_table(os.path.join(sf_small, "raw_records.parquet")).to_pylist()
    expected = {}
    for r in raw:
        if r["topic"] != "fleet_sensors":
            continue
        got = _plain_sensor_reading(r["value"], registry)
        if got is not None:
            expected[(r["partition"], r["offset"])] = got
    rows = frames.decode_sensor_frames(spark, sf_small).collect()
    assert {(r.partition, r.offset): (r.vehicle_id, r.engine_temperature, r.average_rpm)
            for r in rows} == expected
    assert len(rows) == len(expected)


def test_invalid_frames_cover_the_rest(spark, sf_small):
    bad = frames.invalid_frames(spark, sf_small)
    raw = pq.read_table(os.path.join(sf_small, "raw_records.parquet")).to_pylist()
    positions = {(r["topic"], r["partition"], r["offset"]) for r in raw}
    good_sensors = {("fleet_sensors", r.partition, r.offset)
                    for r in frames.decode_sensor_frames(spark, sf_small).collect()}
    bad_keys = {(r.topic, r.partition, r.offset) for r in bad.collect()}
    assert not (bad_keys & good_sensors)
    sensor_positions = {p for p in positions if p[0] == "fleet_sensors"}
    assert (bad_keys & sensor_positions) | good_sensors == sensor_positions
    assert {r.reason for r in bad.collect()} <= {"null_value", "too_short", "bad_magic",
                                                  "unknown_schema", "bad_body"}


def test_quarantine_rates_add_up(spark, sf_small):
    rates = frames.quarantine_rate_per_topic(spark, sf_small).collect()
    raw = pq.read_table(os.path.join(sf_small, "raw_records.parquet")).to_pylist()
    assert sum(r.records for r in rates) == len({(r["topic"], r["partition"], r["offset"]) for r in raw})
    bad = {}
    for r in frames.invalid_frames(spark, sf_small).collect():
        bad[(r.topic, r.reason)] = bad.get((r.topic, r.reason), 0) + 1
    got = {}
    for r in rates:
        if r.reason is not None:
            got[(r.topic, r.reason)] = got.get((r.topic, r.reason), 0) + r.records
    assert got == bad


def test_location_frames_match_plain_reading(spark, sf_small):
    reg = {r["schema_id"]: r["subject"]
           for r in pq.read_table(os.path.join(sf_small, "schema_registry.parquet")).to_pylist()}
    expected = {}
    for r in pq.read_table(os.path.join(sf_small, "raw_records.parquet")).to_pylist():
        v = r["value"]
        if r["topic"] != "fleet_location" or v is None or len(v) < 5 or v[0] != 0:
            continue
        if reg.get(int.from_bytes(v[1:5], "big")) != "fleet_location-value":
            continue
        body = v[5:]
        try:
            vid, pos = _plain_varint(body, 0)
            lat, lon = struct.unpack("<dd", body[pos:pos + 16])
            ms, pos = _plain_varint(body, pos + 16)
        except (IndexError, struct.error):
            continue
        if pos != len(body):
            continue
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
        expected[(r["partition"], r["offset"])] = (vid, lat, lon, ts)
    rows = streams.sample_select_stream(spark, sf_small).collect()
    got = {(r.partition, r.offset): (r.vehicle_id, r.latitude, r.longitude, r.ts) for r in rows}
    assert got == expected


def test_reader_defaults_fill_missing_writer_fields(spark):
    reader = json.dumps({"type": "record", "name": "r", "fields": SENSOR_V1["fields"] + [
        {"name": "fuel_level", "type": "int", "default": 50}]})
    raw = spark.createDataFrame([(None, _frame(1, bytes.fromhex("02D804C03E")), "fleet_sensors", 0, 0, None)],
                                RAW_SCHEMA)
    registry = spark.createDataFrame(REGISTRY, REGISTRY_SCHEMA)
    row = decode_frames(raw, registry, reader).first()
    assert (row.vehicle_id, row.fuel_level, row.reason) == (1, 50, None)


def test_generic_records_follow_the_rows_columns(spark):
    region = {"name": "region", "type": ["null", "string"], "default": None}
    wider = {**STATS, "fields": STATS["fields"] + [region]}
    registry = spark.createDataFrame(
        REGISTRY + [(5, "fleet_vehicle_stats-value", 2, json.dumps(wider))], REGISTRY_SCHEMA)
    rows = spark.createDataFrame(
        [("HIGH", 3, None, None, "north")],
        "usage_category string, vehicle_count bigint, window_start string, window_end string, region string")
    for df, schema_id in ((rows.drop("region"), 4), (rows, 5)):
        value = bytes(streams.generic_records(df, registry).first().value)
        assert int.from_bytes(value[1:5], "big") == schema_id


def test_decode_generic_frames_adds_the_newer_schemas_field(spark, sf_small):
    typed = {(r.partition, r.offset): r for r in frames.decode_sensor_frames(spark, sf_small).collect()}
    raw = pq.read_table(os.path.join(sf_small, "raw_records.parquet")).to_pylist()
    fuel = {}
    for r in raw:
        key = r["partition"], r["offset"]
        if r["topic"] != "fleet_sensors" or key not in typed:
            continue
        pos = 5
        for _ in range(3):
            _, pos = _plain_varint(r["value"], pos)
        branch, pos = _plain_varint(r["value"], pos) if pos < len(r["value"]) else (0, pos)
        fuel[key] = _plain_varint(r["value"], pos)[0] if branch else None
    rows = frames.decode_generic_frames(spark, sf_small).collect()
    assert len(rows) == len(typed)
    for r in rows:
        same = typed[r.partition, r.offset]
        assert (r.vehicle_id, r.engine_temperature, r.average_rpm, r.rowtime) == (
            same.vehicle_id, same.engine_temperature, same.average_rpm, same.rowtime)
        assert r.fuel_level == fuel[r.partition, r.offset]
    assert any(v is not None for v in fuel.values())
