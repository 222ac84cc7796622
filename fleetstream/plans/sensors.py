"""Sensor-log jobs: engine status, window counts, distinct vehicles, samples, retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream import schemas
from fleetstream.functions.status import engine_status as status_expr
from fleetstream.functions.status import register_engine_status
from fleetstream.operators.lateness import late_flag, with_watermark
from fleetstream.operators.sample import first_records
from fleetstream.operators.windows import (FIVE_MINUTES, TEN_MINUTES, approx_distinct_per_window,
                                           count_per_window, distinct_per_window, with_window)
from fleetstream.session import name_for, new_work_dir, unique_name
from fleetstream.sinks.tables import UpsertTable
from fleetstream.sources import logs
from fleetstream.sinks.retention import RetainedLog


def engine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its engine status label."""
    raw = logs.read_log(spark, data_dir, logs.SENSOR_LOG)
    readings = logs.distinct_records(raw.select("partition", "offset", "vehicle_id", "engine_temperature"))
    return readings.withColumn("engine_status", status_expr())


def engine_status_sql(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Call the registered EngineStatus SQL function from a SQL query over the sensor log."""
    fn = register_engine_status(spark)
    view = unique_name("sensor_readings")
    logs.read_log(spark, data_dir, logs.SENSOR_LOG).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT vehicle_id, engine_temperature, {fn}(engine_temperature) AS engine_status "
        f"FROM {view} LIMIT {int(n)}")


def engine_status_counts_per_window(spark: SparkSession, data_dir: str,
                                    size: str = TEN_MINUTES) -> DataFrame:
    """Readings per window and engine status; null temperatures form their own group."""
    raw = logs.read_log(spark, data_dir, logs.SENSOR_LOG)
    records = logs.distinct_records(
        raw.select("partition", "offset", "rowtime", status_expr().alias("engine_status")))
    return count_per_window(records, size, by=["engine_status"], name="reading_count")


def distinct_vehicles_per_window(spark: SparkSession, data_dir: str,
                                 size: str = FIVE_MINUTES) -> DataFrame:
    """Distinct vehicles reporting per window (``num_measures`` counts vehicles).

    Copies of a record repeat a vehicle already counted, so the raw log is
    read without removing them.
    """
    readings = logs.read_log(spark, data_dir, logs.SENSOR_LOG).select("vehicle_id", "rowtime")
    return distinct_per_window(readings, size, "vehicle_id", name="num_measures")


def approx_distinct_vehicles_per_window(spark: SparkSession, data_dir: str,
                                        size: str = FIVE_MINUTES, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles per window, with a fixed-size sketch per window.

    ``rsd=0.01`` gives 2^14 registers: a relative standard error of 0.86%,
    three standard errors under 5%.
    """
    readings = logs.read_log(spark, data_dir, logs.SENSOR_LOG).select("vehicle_id", "rowtime")
    return approx_distinct_per_window(readings, size, "vehicle_id", rsd=rsd, name="num_measures")


def approx_distinct_vehicles_total(spark: SparkSession, data_dir: str, rsd: float = 0.0075) -> DataFrame:
    """Estimated distinct vehicles over the whole sensor log.

    ``rsd=0.0075`` gives a sketch of 2^15 registers, a relative standard
    error of 1.106 / sqrt(2^15) = 0.61%, so three standard errors stay
    under 2%.
    """
    readings = logs.read_log(spark, data_dir, logs.SENSOR_LOG).select("vehicle_id")
    return readings.agg(F.approx_count_distinct("vehicle_id", rsd).cast("bigint").alias("num_vehicles"))


def latest_engine_status_per_vehicle(spark: SparkSession, data_dir: str,
                                     target: str | None = None, buckets: int = 8) -> DataFrame:
    """Latest reading and status per vehicle, upserted into a table keyed on vehicle_id."""
    readings = logs.read_log(spark, data_dir, logs.SENSOR_LOG)
    schema = T.StructType([
        T.StructField("vehicle_id", T.IntegerType(), False),
        T.StructField("engine_temperature", T.IntegerType()),
        T.StructField("average_rpm", T.IntegerType()),
        T.StructField("engine_status", T.StringType()),
        T.StructField("rowtime", T.TimestampType()),
    ])
    order = T.StructType([T.StructField("rowtime", T.TimestampType()),
                          T.StructField("partition", T.IntegerType()),
                          T.StructField("offset", T.LongType())])
    where = target or new_work_dir(spark, "latest_engine_status")
    table = UpsertTable(name_for("latest_engine_status", where), where,
                        schema, "vehicle_id", order, buckets)
    # The upsert keeps the newest reading per vehicle, reduced in each task
    # before its exchange; copies of a reading are identical, so they need
    # no removal first.
    rows = logs.spread(readings).withColumn("engine_status", status_expr())
    table.upsert(rows, F.struct("rowtime", "partition", "offset"), table.next_load_id(spark))
    return table.snapshot(spark)


def sample_select_table(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first records of the sensor log: payload columns and record time."""
    readings = logs.read_log(spark, data_dir, logs.SENSOR_LOG)
    return first_records(readings, n).select("vehicle_id", "engine_temperature",
                                             "average_rpm", "rowtime")


def log_now(df: DataFrame, ts: str = "rowtime") -> dt.datetime:
    """The log's current time: its latest record time."""
    return df.agg(F.max(ts)).first()[0]


def sensor_log_retention(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime | None = None, store: str | None = None,
                         retention: dt.timedelta = dt.timedelta(days=3)) -> DataFrame:
    """Store the sensor log's new records, expire those older than 3 days, and read the store back.

    ``as_of`` defaults to the log's latest record time. A named ``store`` keeps its records between
    calls, as far as the session's catalog does.
    """
    raw = logs.read_log(spark, data_dir, logs.SENSOR_LOG)
    log = RetainedLog("sensor_log", store or new_work_dir(spark, "sensor_log"), schemas.SENSOR_READINGS)
    log.ingest(raw)
    log.expire(as_of or log_now(raw), retention)
    return log.read(spark)


# --- DuckDB forms -----------------------------------------------------------

ENGINE_STATUS_SQL = """
SELECT DISTINCT "partition", "offset", vehicle_id, engine_temperature,
  CASE WHEN engine_temperature > 240 THEN 'DANGER' WHEN engine_temperature > 220 THEN 'WARNING'
       WHEN engine_temperature IS NOT NULL THEN 'OK' END AS engine_status
FROM sensor_readings
"""

ENGINE_STATUS_COUNTS_PER_WINDOW_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset",
         make_timestamp((epoch_us(rowtime) // 600000000) * 600000000) AS ws,
         CASE WHEN engine_temperature > 240 THEN 'DANGER' WHEN engine_temperature > 220 THEN 'WARNING'
              WHEN engine_temperature IS NOT NULL THEN 'OK' END AS engine_status
  FROM sensor_readings
)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, engine_status, count(*) AS reading_count
FROM r GROUP BY ws, engine_status
"""

DISTINCT_VEHICLES_PER_WINDOW_SQL = """
WITH r AS (
  SELECT vehicle_id, make_timestamp((epoch_us(rowtime) // 300000000) * 300000000) AS ws
  FROM sensor_readings
)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, count(DISTINCT vehicle_id) AS num_measures
FROM r GROUP BY ws
"""

LATEST_ENGINE_STATUS_PER_VEHICLE_SQL = """
SELECT vehicle_id, engine_temperature, average_rpm,
  CASE WHEN engine_temperature > 240 THEN 'DANGER' WHEN engine_temperature > 220 THEN 'WARNING'
       WHEN engine_temperature IS NOT NULL THEN 'OK' END AS engine_status,
  make_timestamp(epoch_us(rowtime)) AS rowtime
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY rowtime DESC, "partition" DESC, "offset" DESC) = 1
"""

SENSOR_LOG_RETENTION_SQL = """
SELECT DISTINCT vehicle_id, engine_temperature, average_rpm, make_timestamp(epoch_us(rowtime)) AS rowtime,
       "partition", "offset"
FROM sensor_readings
WHERE rowtime >= (SELECT max(rowtime) FROM sensor_readings) - INTERVAL 3 DAY
"""


def late_readings_audit(spark: SparkSession, data_dir: str, size: str = TEN_MINUTES,
                        delay: dt.timedelta = dt.timedelta(seconds=10)) -> DataFrame:
    """Readings a tumbling window with a watermark ``delay`` behind would drop as late."""
    readings = logs.read_log(spark, data_dir, logs.SENSOR_LOG).select(
        "partition", "offset", "vehicle_id", "rowtime")
    marked = with_window(with_watermark(readings, delay), size)
    return (marked.filter(late_flag())
                  .select("partition", "offset", "vehicle_id", "rowtime", "window_start", "watermark"))


LATE_READINGS_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", vehicle_id, rowtime FROM sensor_readings),
m AS (
  SELECT *, make_timestamp((epoch_us(rowtime) // 600000000) * 600000000) AS ws,
         make_timestamp(epoch_us(max(rowtime) OVER (PARTITION BY "partition" ORDER BY "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) - INTERVAL 10 SECOND AS wm
  FROM r
)
SELECT "partition", "offset", vehicle_id, make_timestamp(epoch_us(rowtime)) AS rowtime,
       ws AS window_start, wm AS watermark
FROM m WHERE ws + INTERVAL 10 MINUTE <= wm
"""


def late_readings_per_window(spark: SparkSession, data_dir: str, size: str = TEN_MINUTES,
                             delay: dt.timedelta = dt.timedelta(seconds=10)) -> DataFrame:
    """Per window: readings, and how many of them a watermark ``delay`` behind drops as late.

    Shows where producers deliver late and how much a stream with that
    delay would lose; one pass over the log with the per-partition watermark.
    """
    readings = logs.read_log(spark, data_dir, logs.SENSOR_LOG).select("partition", "offset", "rowtime")
    marked = with_window(with_watermark(readings, delay), size)
    return (marked.groupBy("window_start", "window_end")
                  .agg(F.count(F.lit(1)).alias("readings"),
                       F.count_if(late_flag()).alias("late_readings")))


LATE_READINGS_PER_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", rowtime FROM sensor_readings),
m AS (
  SELECT *, make_timestamp((epoch_us(rowtime) // 600000000) * 600000000) AS ws,
         make_timestamp(epoch_us(max(rowtime) OVER (PARTITION BY "partition" ORDER BY "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) - INTERVAL 10 SECOND AS wm
  FROM r
)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS readings,
       count(*) FILTER (WHERE ws + INTERVAL 10 MINUTE <= wm) AS late_readings
FROM m GROUP BY ws
"""
