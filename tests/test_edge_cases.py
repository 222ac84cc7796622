"""Small hand-built inputs for fan-out, lateness and quiet categories."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from fleetstream import schemas
from fleetstream.functions.usage import STREAM_RULES
from fleetstream.operators.joins import description_side, flat, position_pairs, position_side, salted_pairs
from fleetstream.operators.lateness import late_flag, with_watermark
from fleetstream.operators.windows import with_window
from fleetstream.plans.usage import categorized
from fleetstream.plans.streams import run_windowed
from fleetstream.streaming.windowed import WindowedAggregate
from tests.conftest import rows_of

T0 = dt.datetime(2024, 1, 1)


def test_fan_out(spark):
    # Made-up vehicles, drivers and plates for the test.
    positions = spark.createDataFrame(
        [(1, (1.0, 2.0), T0, T0, 0, o) for o in range(3)] + [(2, (3.0, 4.0), T0, T0, 0, 9)],
        schemas.VEHICLE_POSITIONS)
    descs = spark.createDataFrame(
        [(1, "Ann", "P1", T0, 0, 1), (1, "Ann ", "P1", T0, 0, 2), (7, "Bo", "P7", T0, 0, 3)],
        schemas.VEHICLE_DESCRIPTIONS)
    pairs = position_pairs(positions, descs)
    assert pairs.count() == 6
    assert {r.vehicle_id for r in flat(pairs).collect()} == {1}
    assert position_side(positions).join(description_side(descs), "vehicle_id").count() == 6


def test_per_record_lateness(spark):
    arrivals = [T0 + dt.timedelta(minutes=m) for m in (1, 15, 2, 3, 11, 60)]
    df = spark.createDataFrame([(0, i, t) for i, t in enumerate(arrivals)],
                               "partition int, offset bigint, rowtime timestamp")
    marked = with_window(with_watermark(df, dt.timedelta(seconds=10)), "10 minutes")
    late = sorted(r.offset for r in marked.filter(late_flag()).collect())
    assert late == [2, 3]


def _write(rows, folder, k):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"chunk-{k:04d}.parquet")
    table = pa.Table.from_pylist(
        [dict(zip(schemas.SENSOR_READINGS.fieldNames(), r)) for r in rows],
        schema=pa.schema([("vehicle_id", pa.int32()), ("engine_temperature", pa.int32()),
                          ("average_rpm", pa.int32()), ("rowtime", pa.timestamp("us", tz="UTC")),
                          ("partition", pa.int32()), ("offset", pa.int64())]))
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))


def test_quiet_category_window_is_emitted(spark):
    root = tempfile.mkdtemp(prefix="fleetstream-test-")
    folder, work = os.path.join(root, "log"), os.path.join(root, "job")
    utc = dt.timezone.utc
    low = [(1, 150, 3000, (T0 + dt.timedelta(minutes=m)).replace(tzinfo=utc), 0, m) for m in (1, 2, 3)]
    _write(low, folder, 0)
    # Fast and cool: matches no category, yet moves the watermark an hour on.
    _write([(1, 150, 5000, (T0 + dt.timedelta(hours=1)).replace(tzinfo=utc), 0, 10)], folder, 1)
    job = WindowedAggregate(f"{work}/state", "10 minutes", dt.timedelta(seconds=10),
                            groups=["usage_category"], group_types=[T.StringType()],
                            value_name="vehicle_count",
                            prepare=lambda d: categorized(d, STREAM_RULES))
    out = run_windowed(spark, folder, work, job,
                    ["window_start", "window_end", "usage_category", "vehicle_count"],
                    drain=False, max_files=1).collect()
    assert [(r.window_start, r.usage_category, r.vehicle_count) for r in out] == [(T0, "LOW", 3)]


def test_salted_pairs_equal_plain_pairs(spark, sf_small):
    p = spark.read.parquet(os.path.join(sf_small, "vehicle_positions.parquet")).distinct()
    d = spark.read.parquet(os.path.join(sf_small, "vehicle_descriptions.parquet")).distinct()
    cols = ["vehicle_id", "p_partition", "p_offset", "d_partition", "d_offset"]
    assert rows_of(salted_pairs(p, d, 5).select(*cols)) == rows_of(position_pairs(p, d).select(*cols))
