"""Relief for overheated vehicles: which others are near enough to take over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.functions.geo import usable_fix
from fleetstream.functions.status import DANGER_ABOVE
from fleetstream.operators.latest import latest_per_key
from fleetstream.operators.nearby import CANDIDATES, nearest_places
from fleetstream.sources import logs

LOG_ORDER = ["rowtime", "partition", "offset"]


def relief_vehicles(spark: SparkSession, data_dir: str, k: int = 3,
                    candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` nearest vehicles that could take over from each one whose engine is in DANGER.

    A vehicle's latest reading tells its status, its latest usable position its place. Vehicles
    without either take no part. One vehicle may be named as relief for several.
    """
    status = latest_per_key(logs.read_log(spark, data_dir, logs.SENSOR_LOG), "vehicle_id", LOG_ORDER,
                            ["engine_temperature"]).where("engine_temperature is not null")
    fixes = logs.read_log(spark, data_dir, logs.POSITION_LOG).select(
        "vehicle_id", F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"), *LOG_ORDER).where(
        usable_fix("latitude", "longitude"))
    fleet = latest_per_key(fixes, "vehicle_id", LOG_ORDER, ["latitude", "longitude", "rowtime"]).join(
        status, "vehicle_id")
    danger = F.col("engine_temperature") > DANGER_ABOVE
    near = nearest_places(fleet.where(danger), fleet.where(~danger), k, candidates)
    seen = fleet.select(F.col("vehicle_id").alias("relief_vehicle_id"),
                        F.col("rowtime").alias("relief_seen_at"))
    return near.withColumnRenamed("helper_id", "relief_vehicle_id").join(
        seen, "relief_vehicle_id").select(
        "vehicle_id", "rank", "relief_vehicle_id", "distance_km", "relief_seen_at")


RELIEF_VEHICLES_SQL = """
WITH s AS (
  SELECT vehicle_id, max({'t': rowtime, 'p': "partition", 'o': "offset", 'v': engine_temperature}).v AS heat
  FROM sensor_readings GROUP BY vehicle_id
),
p AS (
  SELECT vehicle_id, max({'t': rowtime, 'p': "partition", 'o': "offset", 'lat': location.latitude,
                          'lon': location.longitude}) AS f
  FROM vehicle_positions
  WHERE location.latitude BETWEEN -90 AND 90 AND location.longitude BETWEEN -180 AND 180
    AND NOT (location.latitude = 0 AND location.longitude = 0)
  GROUP BY vehicle_id
),
v AS (SELECT vehicle_id, heat, f.lat AS lat, f.lon AS lon, f.t AS seen
      FROM s JOIN p USING (vehicle_id) WHERE heat IS NOT NULL),
d AS (
  SELECT a.vehicle_id, b.vehicle_id AS relief_vehicle_id, b.seen,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
  FROM v a JOIN v b ON a.heat > 240 AND b.heat <= 240
),
r AS (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY km, relief_vehicle_id) AS rank FROM d)
SELECT vehicle_id, rank, relief_vehicle_id, km AS distance_km, make_timestamp(epoch_us(seen)) AS relief_seen_at
FROM r WHERE rank <= 3
"""
