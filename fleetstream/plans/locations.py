"""Location jobs: enriched position history, latest position and driver, counts, numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream import schemas
from fleetstream.operators.joins import flat, nested, position_pairs
from fleetstream.operators.latest import latest_per_key
from fleetstream.operators.numbering import number_rows
from fleetstream.session import name_for, new_work_dir
from fleetstream.sinks.tables import AppendTable, UpsertTable
from fleetstream.sources import logs

DETAILED_COLUMNS = ["vehicle_id", "latitude", "longitude", "driver_name", "license_plate"]

NESTED_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.IntegerType(), False),
    T.StructField("location", schemas.LOCATION, False),
    T.StructField("driver_name", T.StringType(), False),
    T.StructField("license_plate", T.StringType(), False),
])

PAIR_ORDER = T.StructType([
    T.StructField("p_rowtime", T.TimestampType()),
    T.StructField("p_partition", T.IntegerType()),
    T.StructField("p_offset", T.LongType()),
    T.StructField("d_rowtime", T.TimestampType()),
    T.StructField("d_partition", T.IntegerType()),
    T.StructField("d_offset", T.LongType()),
])


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The position log, copies included: ``position_pairs`` removes them."""
    return logs.read_log(spark, data_dir, logs.POSITION_LOG)


def _descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The description log, copies included: ``position_pairs`` removes them."""
    return logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG)


def detailed_table(spark: SparkSession, location: str | None = None, buckets: int = 5) -> AppendTable:
    """The enriched history: append-only, five hash buckets on vehicle_id."""
    where = location or new_work_dir(spark, "location_detailed")
    return AppendTable(name_for("location_detailed", where), where,
                       schemas.LOCATION_DETAILED, "vehicle_id", buckets)


def latest_table(spark: SparkSession, location: str | None = None, buckets: int = 3) -> UpsertTable:
    """Latest position and driver per vehicle: keyed on vehicle_id, three buckets."""
    where = location or new_work_dir(spark, "location_latest")
    return UpsertTable(name_for("location_latest", where), where,
                       schemas.LOCATION_DETAILED, "vehicle_id", PAIR_ORDER, buckets)


def location_detailed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Append every (position, description) pair of a vehicle to the bucketed history; read it back."""
    pairs = position_pairs(_positions(spark, data_dir), _descriptions(spark, data_dir))
    table = detailed_table(spark, target)
    table.append(flat(pairs), required=DETAILED_COLUMNS)
    return table.read(spark)


def location_detailed_nested(spark: SparkSession, data_dir: str, target: str | None = None,
                             buckets: int = 5) -> DataFrame:
    """The enriched history with coordinates stored as one nested location column."""
    pairs = position_pairs(_positions(spark, data_dir), _descriptions(spark, data_dir))
    where = target or new_work_dir(spark, "location_detailed_nested")
    table = AppendTable(name_for("location_detailed_nested", where), where,
                        NESTED_SCHEMA, "vehicle_id", buckets)
    table.append(nested(pairs), required=[f.name for f in NESTED_SCHEMA.fields])
    return table.read(spark)


def location_detailed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of enriched rows, without forming the pairs.

    Each side is reduced to a record count per vehicle first; the pair count
    is the sum of products, so a busy vehicle costs one row per side.
    """
    positions = logs.read_log(spark, data_dir, logs.POSITION_LOG)
    descriptions = logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG)
    p = (logs.distinct_records(positions.select("vehicle_id", "partition", "offset"))
             .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("np")))
    d = (logs.distinct_records(descriptions.filter(F.col("vehicle_id").isNotNull())
                                           .select("vehicle_id", "partition", "offset"))
             .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("nd")))
    return (p.join(d, "vehicle_id")
             .agg(F.coalesce(F.sum(F.col("np") * F.col("nd")), F.lit(0)).cast("bigint").alias("number")))


def newest_positions(positions: DataFrame) -> DataFrame:
    """Per vehicle: ``newest``, its last position in log order, and ``nulls``, if any lacks a value."""
    return logs.spread(positions).groupBy("vehicle_id").agg(
        F.max(F.struct("rowtime", "partition", "offset", "location")).alias("newest"),
        F.bool_or(F.col("location").isNull() | F.col("location.latitude").isNull()
                  | F.col("location.longitude").isNull()).alias("nulls"))


def newest_descriptions(descriptions: DataFrame) -> DataFrame:
    """Per vehicle: ``newest``, its last description in log order, and ``nulls``, if any lacks a value."""
    return logs.spread(descriptions.filter(F.col("vehicle_id").isNotNull())).groupBy("vehicle_id").agg(
        F.max(F.struct("rowtime", "partition", "offset", "driver_name", "license_plate")).alias("newest"),
        F.bool_or(F.col("driver_name").isNull() | F.col("license_plate").isNull()).alias("nulls"))


def upsert_latest_pairs(table: UpsertTable, positions: DataFrame, descriptions: DataFrame) -> None:
    """Join the newest position and description of each vehicle into one load of ``table``.

    A vehicle on both sides with a null coordinate, name or plate in any record fails the load,
    which then adds nothing.
    """
    rows = _latest_pairs(positions, descriptions)
    msg = "NOT NULL constraint violated: a joined pair has a null column in location_latest"
    checked = rows.withColumn("vehicle_id", F.when(F.col("nulls"), F.raise_error(F.lit(msg)))
                              .otherwise(F.col("vehicle_id")))
    order = F.struct(*[F.col(f.name) for f in PAIR_ORDER.fields])
    table.upsert(checked, order, table.next_load_id(positions.sparkSession), required=DETAILED_COLUMNS)


def _latest_pairs(positions: DataFrame, descriptions: DataFrame) -> DataFrame:
    """One row for each vehicle on both sides, with the log positions its pair came from."""
    return positions.alias("p").join(descriptions.alias("d"), "vehicle_id").select(
        "vehicle_id", F.col("p.newest.location.latitude").alias("latitude"),
        F.col("p.newest.location.longitude").alias("longitude"),
        "d.newest.driver_name", "d.newest.license_plate",
        *[F.col(f"{side}.newest.{c}").alias(f"{side}_{c}")
          for side in "pd" for c in ("rowtime", "partition", "offset")],
        (F.col("p.nulls") | F.col("d.nulls")).alias("nulls"))


def location_latest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the newest (position, description) pair of each vehicle into the keyed table.

    The newest pair of a vehicle joins its newest position to its newest
    description, so each side is reduced to one row per vehicle before the
    join. The null check still covers every pair: a vehicle on both sides
    with any null coordinate, name or plate fails the load.
    """
    table = latest_table(spark, target)
    upsert_latest_pairs(table, newest_positions(logs.read_log(spark, data_dir, logs.POSITION_LOG)),
                        newest_descriptions(logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG)))
    return table.snapshot(spark)


def row_number_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the enriched rows 1..N by event time, then position and description log order.

    A pair's event time is the later of its two record times.
    """
    pairs = position_pairs(_positions(spark, data_dir), _descriptions(spark, data_dir))
    timed = pairs.withColumn("event_time", F.greatest("p_rowtime", "d_rowtime"))
    order = ["event_time", "p_partition", "p_offset", "d_partition", "d_offset"]
    numbered = number_rows(timed, order)
    return numbered.select("number", "event_time", "vehicle_id",
                           F.col("location.latitude").alias("latitude"),
                           F.col("location.longitude").alias("longitude"),
                           "driver_name", "license_plate")


def latest_position_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current position of each vehicle: the record with the greatest (rowtime, partition, offset)."""
    positions = logs.read_log(spark, data_dir, logs.POSITION_LOG)
    latest = latest_per_key(positions, "vehicle_id", ["rowtime", "partition", "offset"],
                            ["location", "ts", "rowtime"])
    return latest.select("vehicle_id", F.col("location.latitude").alias("latitude"),
                         F.col("location.longitude").alias("longitude"), "ts", "rowtime")


# --- DuckDB forms -----------------------------------------------------------

_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT * FROM vehicle_positions),
     d AS (SELECT DISTINCT * FROM vehicle_descriptions WHERE vehicle_id IS NOT NULL),
pairs AS (
  SELECT p.vehicle_id, p.location.latitude AS latitude, p.location.longitude AS longitude,
         d.driver_name, d.license_plate,
         p.rowtime AS p_rowtime, p."partition" AS p_partition, p."offset" AS p_offset,
         d.rowtime AS d_rowtime, d."partition" AS d_partition, d."offset" AS d_offset
  FROM p JOIN d ON p.vehicle_id = d.vehicle_id
)
"""

LOCATION_DETAILED_SQL = _PAIRS_SQL + """
SELECT vehicle_id, latitude, longitude, driver_name, license_plate FROM pairs
"""

LOCATION_DETAILED_COUNT_SQL = _PAIRS_SQL + """
SELECT count(*) AS number FROM pairs
"""

LOCATION_LATEST_SQL = _PAIRS_SQL + """
SELECT vehicle_id, latitude, longitude, driver_name, license_plate FROM pairs
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY p_rowtime DESC, p_partition DESC,
        p_offset DESC, d_rowtime DESC, d_partition DESC, d_offset DESC) = 1
"""

ROW_NUMBER_EVENT_TIME_SQL = _PAIRS_SQL + """
SELECT row_number() OVER (ORDER BY greatest(p_rowtime, d_rowtime), p_partition, p_offset,
                          d_partition, d_offset) AS number,
       make_timestamp(epoch_us(greatest(p_rowtime, d_rowtime))) AS event_time,
       vehicle_id, latitude, longitude, driver_name, license_plate
FROM pairs
"""

LATEST_POSITION_PER_VEHICLE_SQL = """
SELECT vehicle_id, location.latitude AS latitude, location.longitude AS longitude,
       make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(rowtime)) AS rowtime
FROM vehicle_positions
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY rowtime DESC, "partition" DESC, "offset" DESC) = 1
"""
