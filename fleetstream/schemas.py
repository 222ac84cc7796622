"""Fixed schemas of the fleet logs and the tables the jobs write.

The logs are read with these schemas rather than inferred ones, so a job's
columns never depend on what one file happens to hold.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Log position columns: a record is identified by (partition, offset).
POSITION = ("partition", "offset")

#: Topics of the raw record log; a frame's schema must be registered under
#: the subject ``<topic>-value``.
SENSOR_TOPIC = "fleet_sensors"
LOCATION_TOPIC = "fleet_location"
STATS_TOPIC = "fleet_vehicle_stats"

#: Registry ids: the usage-statistics value schema, and the sensor schema
#: version used as the run-time reader schema of the generic decoder.
STATS_SCHEMA_ID = 100404
GENERIC_READER_SCHEMA_ID = 100397

SENSOR_READINGS = T.StructType([
    T.StructField("vehicle_id", T.IntegerType()),
    T.StructField("engine_temperature", T.IntegerType()),
    T.StructField("average_rpm", T.IntegerType()),
    T.StructField("rowtime", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

LOCATION = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

VEHICLE_POSITIONS = T.StructType([
    T.StructField("vehicle_id", T.IntegerType()),
    T.StructField("location", LOCATION),
    T.StructField("ts", T.TimestampType()),
    T.StructField("rowtime", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

VEHICLE_DESCRIPTIONS = T.StructType([
    T.StructField("vehicle_id", T.IntegerType()),
    T.StructField("driver_name", T.StringType()),
    T.StructField("license_plate", T.StringType()),
    T.StructField("rowtime", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

#: Raw log records as a log consumer receives them, before decoding.
RAW_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

SCHEMA_REGISTRY = T.StructType([
    T.StructField("schema_id", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_json", T.StringType()),
])

#: The enriched position history (flat form) with its required columns.
LOCATION_DETAILED = T.StructType([
    T.StructField("vehicle_id", T.IntegerType(), False),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
    T.StructField("driver_name", T.StringType(), False),
    T.StructField("license_plate", T.StringType(), False),
])

#: Usage statistics rows as both usage jobs emit them.
VEHICLE_STATS = T.StructType([
    T.StructField("usage_category", T.StringType(), False),
    T.StructField("vehicle_count", T.LongType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
])
