"""Operators against brute-force forms: numbering, watermarks, samples, sketches, labels."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetstream import schemas
from fleetstream.functions.status import engine_status
from fleetstream.operators import joins
from fleetstream.operators.lateness import with_watermark
from fleetstream.operators.numbering import number_rows
from fleetstream.operators.sample import first_records
from fleetstream.plans import descriptions, sensors
from fleetstream.sources import logs
from fleetstream.streaming.pairs import PairJoin


def test_number_rows_is_gap_free_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 20), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, tie int")
    got = number_rows(df, ["k", "tie"], ranges=5).collect()
    expected = {r: n + 1 for n, r in enumerate(sorted(rows))}
    assert sorted(r.number for r in got) == list(range(1, len(rows) + 1))
    assert all(expected[(r.k, r.tie)] == r.number for r in got)


def _plain_watermarks(rows, delay):
    out = {}
    for part in {r["partition"] for r in rows}:
        high = None
        seen = set()
        for r in sorted((r for r in rows if r["partition"] == part), key=lambda r: r["offset"]):
            if r["offset"] in seen:
                continue
            seen.add(r["offset"])
            ts = r["rowtime"].replace(tzinfo=None)
            out[(part, r["offset"])] = None if high is None else high - delay
            high = ts if high is None else max(high, ts)
    return out


def test_sliced_watermark_equals_running_maximum(spark, odd_dir):
    path = os.path.join(odd_dir, "sensor_readings.parquet")
    rows = pq.read_table(path).to_pylist()
    delay = dt.timedelta(seconds=10)
    df = spark.read.parquet(path)
    for slice_size in (1, 7, 1 << 20):
        got = {(r.partition, r.offset): r.watermark
               for r in with_watermark(df, delay, slice_size=slice_size).collect()}
        assert got == _plain_watermarks(rows, delay)


def test_prior_maximum_carries_over(spark):
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(0, 5, t0), (0, 6, t0 + dt.timedelta(minutes=1))],
                               "partition int, offset bigint, rowtime timestamp")
    prior = spark.createDataFrame([(0, t0 + dt.timedelta(hours=1))], "partition int, prior_max timestamp")
    got = {r.offset: r.watermark for r in with_watermark(df, dt.timedelta(0), prior=prior).collect()}
    assert got == {5: t0 + dt.timedelta(hours=1), 6: t0 + dt.timedelta(hours=1)}


def test_first_records_are_distinct_existing_records(spark, odd_dir):
    path = os.path.join(odd_dir, "sensor_readings.parquet")
    raw = spark.read.parquet(path)
    positions = {(r.partition, r.offset) for r in raw.select("partition", "offset").collect()}
    for n in (1, 10, 100):
        got = [(r.partition, r.offset) for r in first_records(raw, n).collect()]
        assert len(got) == n == len(set(got))
        assert set(got) <= positions


def test_samples_of_the_registered_jobs(spark, sf_small):
    z = descriptions.drivers_named_z_sample(spark, sf_small).collect()
    assert 0 < len(z) <= 10 and all(r.driver_name.startswith("Z") for r in z)
    sample = sensors.sample_select_table(spark, sf_small).collect()
    assert len(sample) == 100
    status = sensors.engine_status_sql(spark, sf_small).collect()
    assert len(status) == 20
    for r in status:
        t = r.engine_temperature
        want = None if t is None else "DANGER" if t > 240 else "WARNING" if t > 220 else "OK"
        assert r.engine_status == want


def test_status_labels(spark):
    df = spark.createDataFrame([(220,), (221,), (240,), (241,), (None,), (-40,), (999,)], "t int")
    got = [r[0] for r in df.select(engine_status("t")).collect()]
    assert got == ["OK", "WARNING", "WARNING", "DANGER", None, "OK", "DANGER"]


def test_approximate_distinct_counts_within_bounds(spark, sf_mid):
    exact = {r.window_start: r.num_measures
             for r in sensors.distinct_vehicles_per_window(spark, sf_mid).collect()}
    approx = {r.window_start: r.num_measures
              for r in sensors.approx_distinct_vehicles_per_window(spark, sf_mid).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] and approx[k] >= 1 for k in exact)
    total = sensors.approx_distinct_vehicles_total(spark, sf_mid).first().num_vehicles
    truth = spark.read.parquet(os.path.join(sf_mid, "sensor_readings.parquet")).agg(
        F.count_distinct("vehicle_id")).first()[0]
    assert abs(total - truth) <= 0.02 * truth


def test_first_records_widen_past_copies(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(p, o, t0) for p in range(2) for o in range(30) for _ in range(3)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, rowtime timestamp").coalesce(1)
    got = [(r.partition, r.offset) for r in first_records(df, 25).collect()]
    assert len(got) == 25 == len(set(got))
    small = [(r.partition, r.offset) for r in first_records(df, 500).collect()]
    assert len(small) == 60 == len(set(small))


def test_copies_are_removed_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(logs, "PLACE_ROWS", 100)
    rows = [(k % 3, k // 3, f"v{k}") for k in range(500)] * 2
    dealt = logs.by_place(spark.createDataFrame(rows, "partition int, offset long, value string").coalesce(1))
    tasks = [len(part) for part in dealt.rdd.glom().collect()]
    assert len(tasks) == 10 and sum(tasks) == 1_000 and max(tasks) < 200
    once = logs.distinct_records(dealt)
    assert sorted(map(tuple, once.collect())) == sorted(set(rows))
    assert "ENSURE_REQUIREMENTS" not in once._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("followed", [False, True])
def test_pairs_of_a_busy_vehicle_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch, tmp_path, followed):
    monkeypatch.setattr(joins, "TASK_PAIRS", 400)
    t0 = dt.datetime(2024, 1, 1)
    # Made-up positions, drivers and plates. Vehicle 1 has most of the pairs, and every record has a copy.
    positions = [(1 if k < 900 else k, (1.0, 2.0), t0, t0, 0, k) for k in range(1_000)]
    drivers = [(v, f"Driver {n}", f"P{v}", t0, 0, 3 * v + n) for v in (1, *range(900, 990)) for n in range(3)]
    p = spark.createDataFrame(positions * 2, schemas.VEHICLE_POSITIONS)
    d = spark.createDataFrame(drivers * 2, schemas.VEHICLE_DESCRIPTIONS)
    if followed:
        batch = p.withColumn("log", F.lit(logs.POSITION_LOG)).unionByName(
            d.withColumn("log", F.lit(logs.DESCRIPTION_LOG)), allowMissingColumns=True)
        pairs = PairJoin(str(tmp_path)).pairs(batch, 0)
    else:
        pairs = joins.position_pairs(p, d)
    got = pairs.select("vehicle_id", "p_offset", "d_offset", F.spark_partition_id()).collect()
    assert sorted(r[:3] for r in got) == sorted(
        (p[0], p[5], d[5]) for p in positions for d in drivers if p[0] == d[0])
    tasks = Counter(r[3] for r in got)
    assert len(tasks) > 5 and max(tasks.values()) < 800
