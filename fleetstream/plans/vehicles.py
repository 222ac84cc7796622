"""Jobs along each vehicle's own history: trips, overheating, who drove, and missing records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.functions.geo import distance_km, usable_fix
from fleetstream.functions.names import same_name
from fleetstream.functions.status import DANGER_ABOVE, engine_status
from fleetstream.functions.usage import HIGH, LOW, NORMAL, TABLE_RULES, usage_category
from fleetstream.operators.slices import (SLICE_RECORDS, slice_width, with_newest, with_previous,
                                          with_running_total)
from fleetstream.session import name_for, new_work_dir
from fleetstream.sinks.tables import LoadPartitionedAppendTable, load_ids
from fleetstream.sources import logs

LOG_ORDER = ["rowtime", "partition", "offset"]


def _fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position records with a usable fix, each once, without the device time."""
    raw = logs.read_log(spark, data_dir, logs.POSITION_LOG)
    return logs.distinct_records(raw.select(
        "vehicle_id", F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"), *LOG_ORDER).where(
        usable_fix("latitude", "longitude")))


def vehicle_trips(spark: SparkSession, data_dir: str, gap: dt.timedelta = dt.timedelta(minutes=30),
                  slice_records: int = SLICE_RECORDS) -> DataFrame:
    """Each vehicle's position history cut into trips, with their start, end and distance driven.

    A trip ends where no position follows within ``gap``. Records without a usable fix are left out.
    """
    fixes = _fixes(spark, data_dir)
    width = slice_width(logs.read_log(spark, data_dir, logs.POSITION_LOG), "vehicle_id",
                        limit=slice_records)
    steps = with_previous(fixes, "vehicle_id", LOG_ORDER, ["rowtime", "latitude", "longitude"],
                          "before", width)
    waited = F.unix_micros("rowtime") - F.unix_micros("before.rowtime")
    starts = F.col("before").isNull() | (waited > gap // dt.timedelta(microseconds=1))
    driven = F.when(starts, 0.0).otherwise(distance_km(
        F.col("before.latitude"), F.col("before.longitude"), F.col("latitude"), F.col("longitude")))
    steps = steps.select("vehicle_id", *LOG_ORDER, starts.alias("starts"), driven.alias("km"))
    trips = with_running_total(steps, "vehicle_id", LOG_ORDER, F.col("starts").cast("int"), "trip",
                               width)
    return trips.groupBy("vehicle_id", "trip").agg(
        F.min("rowtime").alias("started_at"), F.max("rowtime").alias("ended_at"),
        F.count("*").alias("positions"), F.sum("km").alias("distance_km")).drop("trip")


def engine_danger_incidents(spark: SparkSession, data_dir: str,
                            slice_records: int = SLICE_RECORDS) -> DataFrame:
    """Every unbroken run of DANGER readings of a vehicle, with its length and peak temperature.

    Driver, plate and position are those last reported when the run began, exactly as stored.
    Readings without a temperature neither belong to a run nor end one.
    """
    raw = logs.read_log(spark, data_dir, logs.SENSOR_LOG)
    readings = logs.distinct_records(raw.select("vehicle_id", "engine_temperature", *LOG_ORDER).where(
        "engine_temperature IS NOT NULL"))
    width = slice_width(raw, "vehicle_id", limit=slice_records)
    danger = F.col("engine_temperature") > DANGER_ABOVE
    # Readings of one run have the same number of calmer ones before them.
    runs = with_running_total(readings, "vehicle_id", LOG_ORDER, (~danger).cast("int"), "calmer",
                              width)
    incidents = runs.where(danger).groupBy("vehicle_id", "calmer").agg(
        F.min(F.struct(*LOG_ORDER)).alias("first"), F.max("rowtime").alias("ended_at"),
        F.count("*").alias("readings"), F.max("engine_temperature").alias("peak_temperature"))
    incidents = incidents.select(
        "first.partition", "first.offset", "vehicle_id", F.col("first.rowtime").alias("started_at"),
        "ended_at", "readings", "peak_temperature")
    positions = logs.read_log(spark, data_dir, logs.POSITION_LOG).select(
        "vehicle_id", F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"), *LOG_ORDER)
    described = with_newest(incidents, logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG),
                            "vehicle_id", "started_at", ["driver_name", "license_plate"], width)
    return with_newest(described, positions, "vehicle_id", "started_at", ["latitude", "longitude"],
                       slice_width(positions, "vehicle_id", limit=slice_records))


def driver_engine_usage(spark: SparkSession, data_dir: str,
                        slice_records: int = SLICE_RECORDS) -> DataFrame:
    """Readings in each usage category per driver and UTC day, under the table rules.

    A reading counts for whoever its vehicle's newest description named at that time, if anyone.
    Spellings of one name that differ in case, spacing or Unicode form are one driver.
    """
    raw = logs.read_log(spark, data_dir, logs.SENSOR_LOG)
    readings = logs.distinct_records(logs.spread(raw))
    width = slice_width(raw, "vehicle_id", limit=slice_records)
    drivers = logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG).select(
        "vehicle_id", same_name("driver_name").alias("driver"), *LOG_ORDER)
    timed = readings.select("vehicle_id", "rowtime", usage_category(TABLE_RULES).alias("category"))
    driven = with_newest(timed, drivers, "vehicle_id", "rowtime", ["driver"], width)
    return driven.groupBy("driver", F.to_date("rowtime").alias("day")).agg(
        *(F.count_if(F.col("category") == c).alias(c.lower()) for c in (HIGH, NORMAL, LOW)),
        F.count("*").alias("readings"))


def engine_status_map(spark: SparkSession, data_dir: str, cells: int = 10,
                      slice_records: int = SLICE_RECORDS) -> DataFrame:
    """Readings per engine status and map cell, with ``cells`` cells to a degree.

    A reading's place is where its vehicle was last seen, however long ago. Readings of vehicles not
    seen before are in a cell of nulls.
    """
    raw = logs.read_log(spark, data_dir, logs.SENSOR_LOG)
    readings = logs.distinct_records(logs.spread(raw).select("vehicle_id", "engine_temperature", *LOG_ORDER))
    width = min(slice_width(log, "vehicle_id", limit=slice_records)
                for log in (raw, logs.read_log(spark, data_dir, logs.POSITION_LOG)))
    placed = with_newest(readings.select("vehicle_id", "rowtime", "engine_temperature"),
                         _fixes(spark, data_dir), "vehicle_id", "rowtime", ["latitude", "longitude"], width)
    status = engine_status()
    return placed.groupBy(
        F.floor(F.col("latitude") * cells).cast("int").alias("cell_latitude"),
        F.floor(F.col("longitude") * cells).cast("int").alias("cell_longitude")).agg(
        *(F.count_if(status == s).alias(s.lower()) for s in ("OK", "WARNING", "DANGER")),
        F.count("*").alias("readings"), F.count_distinct("vehicle_id").alias("vehicles"))


def engine_heat_trend(spark: SparkSession, data_dir: str, band: int = 250) -> DataFrame:
    """How much hotter each vehicle ran, day by day, than the fleet does at the same engine speed.

    The norm is the fleet's median temperature in a band of ``band`` rpm. A vehicle's excess is the
    median gap of its readings to it. Medians are exact: they count the different temperatures, which
    are few however many readings there are.
    """
    raw = logs.read_log(spark, data_dir, logs.SENSOR_LOG)
    readings = logs.distinct_records(logs.spread(raw).where(
        "engine_temperature IS NOT NULL AND average_rpm IS NOT NULL")).select(
        "vehicle_id", F.to_date("rowtime").alias("day"), "engine_temperature",
        F.floor(F.col("average_rpm") / band).alias("band"))
    norms = readings.groupBy("band").agg(F.median("engine_temperature").alias("norm"))
    return readings.join(norms, "band").groupBy("vehicle_id", "day").agg(
        F.count("*").alias("readings"),
        F.median(F.col("engine_temperature") - F.col("norm")).alias("excess_temperature"))


ASSIGNMENT_RECORDS = T.StructType([
    T.StructField("vehicle_id", T.IntegerType()), T.StructField("rowtime", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("driver", T.StringType()), T.StructField("plate", T.StringType())])


def driver_assignments(spark: SparkSession, data_dir: str, target: str | None = None,
                       slice_records: int = SLICE_RECORDS) -> DataFrame:
    """Who drove which vehicle when: driver and plate of each vehicle with their validity times.

    An assignment lasts until the driver or plate changes; spellings of one name are one driver. The
    table at ``target`` keeps the records of every load, so a later load with late or repeated records
    corrects the history.
    """
    where = target or new_work_dir(spark, "driver_assignments")
    table = LoadPartitionedAppendTable(name_for("driver_assignments", where), where, ASSIGNMENT_RECORDS,
                                       "vehicle_id", 8)
    table.create_if_absent(spark)
    records = logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG).where("vehicle_id IS NOT NULL")
    table.write_load(logs.distinct_records(records).withColumns({
        "driver": same_name("driver_name"), "plate": same_name("license_plate", upper=True)}),
        max([-1, *load_ids(spark, table.name)]) + 1)
    values = F.struct("partition", "offset", "driver", "plate")
    known = table.read(spark).groupBy("vehicle_id", "rowtime").agg(F.max(values).alias("v")).select(
        "vehicle_id", "rowtime", "v.driver", "v.plate")
    width = slice_width(known, "vehicle_id", limit=slice_records)
    changes = with_previous(known, "vehicle_id", ["rowtime"], ["driver", "plate"], "before", width).where(
        F.col("before").isNull() | ~F.col("before.driver").eqNullSafe(F.col("driver"))
        | ~F.col("before.plate").eqNullSafe(F.col("plate"))).drop("before")
    ends = with_previous(changes, "vehicle_id", ["rowtime"], ["rowtime"], "last", width).select(
        "vehicle_id", F.col("last.rowtime").alias("valid_from"), F.col("rowtime").alias("valid_to"))
    return changes.withColumnRenamed("rowtime", "valid_from").join(
        ends, ["vehicle_id", "valid_from"], "left").select(
        "vehicle_id", "driver", "plate", "valid_from", "valid_to")


def vehicle_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every vehicle in each of the three logs, and when it last reported.

    A vehicle without positions or without descriptions is missing from the location tables. The logs
    are reduced to one row per vehicle before they meet.
    """
    def counted(name: str, into: str) -> DataFrame:
        records = logs.read_log(spark, data_dir, name).select("vehicle_id", *LOG_ORDER)
        return logs.distinct_records(records.where("vehicle_id IS NOT NULL")).groupBy(
            "vehicle_id").agg(F.count("*").alias(into), F.max("rowtime").alias("last_reported"))

    described = counted(logs.DESCRIPTION_LOG, "descriptions").drop("last_reported")
    rows = counted(logs.SENSOR_LOG, "readings").unionByName(
        counted(logs.POSITION_LOG, "positions"), allowMissingColumns=True).unionByName(
        described, allowMissingColumns=True)
    return rows.groupBy("vehicle_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("readings", "positions", "descriptions")),
        F.max("last_reported").alias("last_reported"))


# --- DuckDB forms -----------------------------------------------------------

VEHICLE_TRIPS_SQL = """
WITH p AS (
  SELECT DISTINCT vehicle_id, location.latitude AS lat, location.longitude AS lon, rowtime,
         "partition", "offset"
  FROM vehicle_positions
  WHERE location.latitude BETWEEN -90 AND 90 AND location.longitude BETWEEN -180 AND 180
    AND NOT (location.latitude = 0 AND location.longitude = 0)
),
s AS (
  SELECT *, lag(rowtime) OVER w AS t0, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM p WINDOW w AS (PARTITION BY vehicle_id ORDER BY rowtime, "partition", "offset")
),
d AS (
  SELECT *, t0 IS NULL OR rowtime - t0 > INTERVAL 30 MINUTE AS starts,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2)
           + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) AS km
  FROM s
),
t AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY vehicle_id
                                           ORDER BY rowtime, "partition", "offset") AS trip
  FROM d
)
SELECT vehicle_id, make_timestamp(epoch_us(min(rowtime))) AS started_at,
       make_timestamp(epoch_us(max(rowtime))) AS ended_at, count(*) AS positions,
       coalesce(sum(km) FILTER (NOT starts), 0) AS distance_km
FROM t GROUP BY vehicle_id, trip
"""

ENGINE_DANGER_INCIDENTS_SQL = """
WITH r AS (
  SELECT DISTINCT vehicle_id, engine_temperature, rowtime, "partition", "offset"
  FROM sensor_readings WHERE engine_temperature IS NOT NULL
),
n AS (
  SELECT *, count(*) FILTER (engine_temperature <= 240) OVER (
           PARTITION BY vehicle_id ORDER BY rowtime, "partition", "offset") AS calmer
  FROM r
),
i AS (
  SELECT vehicle_id, min({'t': rowtime, 'p': "partition", 'o': "offset"}) AS f,
         max(rowtime) AS ended_at, count(*) AS readings, max(engine_temperature) AS peak
  FROM n WHERE engine_temperature > 240 GROUP BY vehicle_id, calmer
)
SELECT i.f.p AS "partition", i.f.o AS "offset", i.vehicle_id,
       make_timestamp(epoch_us(i.f.t)) AS started_at, make_timestamp(epoch_us(ended_at)) AS ended_at,
       readings, peak AS peak_temperature,
       (SELECT max({'t': d.rowtime, 'p': d."partition", 'o': d."offset", 'v': d.driver_name})
        FROM vehicle_descriptions d WHERE d.vehicle_id = i.vehicle_id AND d.rowtime <= i.f.t).v
         AS driver_name,
       (SELECT max({'t': d.rowtime, 'p': d."partition", 'o': d."offset", 'v': d.license_plate})
        FROM vehicle_descriptions d WHERE d.vehicle_id = i.vehicle_id AND d.rowtime <= i.f.t).v
         AS license_plate,
       (SELECT max({'t': p.rowtime, 'p': p."partition", 'o': p."offset", 'v': p.location})
        FROM vehicle_positions p WHERE p.vehicle_id = i.vehicle_id AND p.rowtime <= i.f.t).v.latitude
         AS latitude,
       (SELECT max({'t': p.rowtime, 'p': p."partition", 'o': p."offset", 'v': p.location})
        FROM vehicle_positions p WHERE p.vehicle_id = i.vehicle_id AND p.rowtime <= i.f.t).v.longitude
         AS longitude
FROM i
"""

DRIVER_ENGINE_USAGE_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM sensor_readings),
d AS (
  SELECT vehicle_id, rowtime, lead(rowtime) OVER (
           PARTITION BY vehicle_id ORDER BY rowtime, "partition", "offset") AS until,
         nullif(nfc_normalize(trim(regexp_replace(lower(driver_name),
           '[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+',
           ' ', 'g'))), '') AS driver
  FROM (SELECT DISTINCT * FROM vehicle_descriptions WHERE vehicle_id IS NOT NULL)
),
c AS (
  SELECT d.driver, CAST(r.rowtime AS DATE) AS day,
         CASE WHEN average_rpm >= 4750 AND engine_temperature >= 240 THEN 'HIGH'
              WHEN (average_rpm > 4000 AND average_rpm < 4750)
                OR (engine_temperature > 200 AND engine_temperature < 240) THEN 'NORMAL'
              WHEN average_rpm <= 4000 AND engine_temperature <= 200 THEN 'LOW' END AS category
  FROM r LEFT JOIN d ON r.vehicle_id = d.vehicle_id AND d.rowtime <= r.rowtime
                    AND (d.until IS NULL OR r.rowtime < d.until)
)
SELECT driver, day, count(*) FILTER (category = 'HIGH') AS high,
       count(*) FILTER (category = 'NORMAL') AS normal, count(*) FILTER (category = 'LOW') AS low,
       count(*) AS readings
FROM c GROUP BY driver, day
"""

VEHICLE_COVERAGE_SQL = """
WITH a AS (
  SELECT DISTINCT 'r' AS log, vehicle_id, "partition", "offset", rowtime FROM sensor_readings
  UNION ALL
  SELECT DISTINCT 'p', vehicle_id, "partition", "offset", rowtime FROM vehicle_positions
  UNION ALL
  SELECT DISTINCT 'd', vehicle_id, "partition", "offset", rowtime FROM vehicle_descriptions
)
SELECT vehicle_id, count(*) FILTER (log = 'r') AS readings, count(*) FILTER (log = 'p') AS positions,
       count(*) FILTER (log = 'd') AS descriptions,
       make_timestamp(epoch_us(max(rowtime) FILTER (log <> 'd'))) AS last_reported
FROM a WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""

ENGINE_STATUS_MAP_SQL = """
WITH r AS (SELECT DISTINCT vehicle_id, engine_temperature, rowtime, "partition", "offset" FROM sensor_readings),
p AS (
  SELECT vehicle_id, rowtime, location.latitude AS lat, location.longitude AS lon, lead(rowtime) OVER (
           PARTITION BY vehicle_id ORDER BY rowtime, "partition", "offset") AS until
  FROM (SELECT DISTINCT vehicle_id, location, rowtime, "partition", "offset" FROM vehicle_positions)
  WHERE location.latitude BETWEEN -90 AND 90 AND location.longitude BETWEEN -180 AND 180
    AND NOT (location.latitude = 0 AND location.longitude = 0)
)
SELECT CAST(floor(lat * 10) AS INT) AS cell_latitude, CAST(floor(lon * 10) AS INT) AS cell_longitude,
       count(*) FILTER (engine_temperature <= 220) AS ok,
       count(*) FILTER (engine_temperature > 220 AND engine_temperature <= 240) AS warning,
       count(*) FILTER (engine_temperature > 240) AS danger, count(*) AS readings,
       count(DISTINCT r.vehicle_id) AS vehicles
FROM r LEFT JOIN p ON r.vehicle_id = p.vehicle_id AND p.rowtime <= r.rowtime
                  AND (p.until IS NULL OR r.rowtime < p.until)
GROUP BY ALL
"""

ENGINE_HEAT_TREND_SQL = """
WITH r AS (
  SELECT vehicle_id, CAST(rowtime AS DATE) AS day, engine_temperature AS t,
         median(engine_temperature) OVER (PARTITION BY floor(average_rpm / 250)) AS norm
  FROM (SELECT DISTINCT * FROM sensor_readings)
  WHERE engine_temperature IS NOT NULL AND average_rpm IS NOT NULL
)
SELECT vehicle_id, day, count(*) AS readings, median(t - norm) AS excess_temperature
FROM r GROUP BY vehicle_id, day
"""

_SPELLED_SQL = r"""nullif(nfc_normalize(trim(regexp_replace({}({}),
  '[\t-\r \x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+',
  ' ', 'g'))), '')"""

DRIVER_ASSIGNMENTS_SQL = f"""
WITH d AS (
  SELECT vehicle_id, rowtime, {_SPELLED_SQL.format("lower", "driver_name")} AS driver,
         {_SPELLED_SQL.format("upper", "license_plate")} AS plate
  FROM vehicle_descriptions WHERE vehicle_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, rowtime ORDER BY "partition" DESC, "offset" DESC) = 1
),
c AS (
  SELECT * FROM d
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY rowtime)
  QUALIFY lag(rowtime) OVER w IS NULL OR lag(driver) OVER w IS DISTINCT FROM driver
       OR lag(plate) OVER w IS DISTINCT FROM plate
)
SELECT vehicle_id, driver, plate, make_timestamp(epoch_us(rowtime)) AS valid_from,
       make_timestamp(epoch_us(lead(rowtime) OVER (PARTITION BY vehicle_id ORDER BY rowtime))) AS valid_to
FROM c
"""
