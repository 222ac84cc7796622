"""Usage categories and the table job's statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from fleetstream.functions.usage import STREAM_RULES, TABLE_RULES, usage_category
from fleetstream.plans import usage
from tests.conftest import duck_rows, rows_of

READING = T.StructType([
    T.StructField("vehicle_id", T.IntegerType()),
    T.StructField("engine_temperature", T.IntegerType()),
    T.StructField("average_rpm", T.IntegerType()),
    T.StructField("rowtime", T.TimestampType()),
])

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def test_category_boundaries(spark):
    # (rpm, temperature, table rules, stream rules)
    cases = [
        (4751, 241, "HIGH", "HIGH"), (4750, 240, "HIGH", "NORMAL"),
        (4750, 241, "HIGH", "NORMAL"), (4751, 240, "HIGH", "NORMAL"),
        (4750, 200, None, "NORMAL"), (4000, 240, None, "NORMAL"),
        (4000, 200, "LOW", "LOW"), (4001, 200, "NORMAL", "NORMAL"),
        (4000, 201, "NORMAL", "NORMAL"), (5000, 150, None, None),
        (4000, 300, None, None), (None, 230, "NORMAL", "NORMAL"),
        (None, 300, None, None), (4100, None, "NORMAL", "NORMAL"),
        (None, None, None, None),
    ]
    df = spark.createDataFrame([(1, t, r, T0) for r, t, _, _ in cases], READING)
    got = df.select(usage_category(TABLE_RULES).alias("t"),
                    usage_category(STREAM_RULES).alias("s")).collect()
    assert [(g.t, g.s) for g in got] == [(c[2], c[3]) for c in cases]


def test_usage_counts_one_window(spark):
    rows = [(1, 300, 5000), (2, 150, 3500), (1, 310, 5010), (2, 155, 3505), (2, 320, 5020)]
    df = spark.createDataFrame([(v, t, r, T0) for v, t, r in rows], READING)
    for rules in (TABLE_RULES, STREAM_RULES):
        got = {r.usage_category: r.vehicle_count for r in usage.usage_counts(df, rules).collect()}
        assert got == {"HIGH": 3, "LOW": 2}


def test_window_edge_and_labels(spark):
    edge = [T0 + dt.timedelta(minutes=9, seconds=59, milliseconds=999),
            T0 + dt.timedelta(minutes=10)]
    df = spark.createDataFrame([(1, 100, 3000, t) for t in edge], READING)
    got = usage.usage_counts(df, TABLE_RULES).collect()
    assert sorted(r.window_start for r in got) == [T0, T0 + dt.timedelta(minutes=10)]
    starts = [T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(hours=1, minutes=10),
              T0 + dt.timedelta(hours=13, minutes=10)]
    df = spark.createDataFrame([(1, 100, 3000, t) for t in starts], READING)
    labels = sorted(r.window_start for r in usage.labelled(usage.usage_counts(df, TABLE_RULES)).collect())
    assert labels == ["2024_01_01_01_10_00", "2024_01_01_01_10_00", "2024_01_01_12_10_00"]


def test_usage_stats_table_matches_sql(spark, sf_mid):
    got = rows_of(usage.usage_stats_table(spark, sf_mid))
    assert got == duck_rows(sf_mid, usage.USAGE_STATS_TABLE_SQL)


def test_usage_category_per_reading_matches_sql(spark, sf_small):
    got = rows_of(usage.usage_category_per_reading(spark, sf_small))
    assert got == duck_rows(sf_small, usage.USAGE_CATEGORY_PER_READING_SQL)


def test_readings_per_window_matches_sql(spark, odd_dir):
    got = rows_of(usage.readings_per_window(spark, odd_dir))
    assert got == duck_rows(odd_dir, usage.READINGS_PER_WINDOW_SQL)


def test_distinct_vehicles_per_usage_window_matches_sql(spark, sf_small):
    got = rows_of(usage.distinct_vehicles_per_usage_window(spark, sf_small))
    assert got == duck_rows(sf_small, usage.DISTINCT_VEHICLES_PER_USAGE_WINDOW_SQL)
    for r in usage.distinct_vehicles_per_usage_window(spark, sf_small).collect():
        assert r.num_vehicles <= r.readings
