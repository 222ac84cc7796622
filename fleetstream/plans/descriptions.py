"""Description-log jobs: scans, name filters, counts, latest driver per vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.operators.sample import first_records
from fleetstream.session import name_for, new_work_dir
from fleetstream.sinks.tables import UpsertTable
from fleetstream.sources import logs
from fleetstream.sources.offsets import StartOffsets


def description_scan_rowtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every description record: payload columns plus the record time as ``ts``."""
    d = logs.vehicle_descriptions(spark, data_dir)
    return d.select("vehicle_id", "driver_name", "license_plate", F.col("rowtime").alias("ts"))


def _named_z(df: DataFrame) -> DataFrame:
    # Case-sensitive prefix on the stored text; Parquet can skip row groups on it.
    return df.filter(F.col("driver_name").startswith("Z"))


def drivers_named_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description records whose driver name starts with a capital Z."""
    d = logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG)
    return logs.distinct_records(_named_z(d)).select("vehicle_id", "driver_name", "license_plate")


def drivers_named_z_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` records of drivers named Z..., the first to arrive."""
    d = logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG)
    return first_records(_named_z(d), n).select("vehicle_id", "driver_name", "rowtime")


def description_count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of description records with a vehicle id, repeats included."""
    raw = logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG)
    records = logs.distinct_records(raw.select("vehicle_id", "partition", "offset"))
    return records.agg(F.count("vehicle_id").alias("total"))


def description_count_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct vehicles in the description log."""
    d = logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG)
    return d.agg(F.count_distinct("vehicle_id").alias("unique"))


def description_from_latest(spark: SparkSession, data_dir: str,
                            start_offsets: dict[int, int] | None = None,
                            state: str | None = None) -> DataFrame:
    """Records appended after the reader started.

    The start offsets (last offset per partition at first start) are saved
    under ``state`` and reused on every later start, so a restart neither
    skips nor repeats records. Explicit ``start_offsets`` seed a new state.
    """
    raw = logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG)
    starts = StartOffsets(state or new_work_dir(spark, "description_start"))
    start = starts.load_or_record(raw, start_offsets)
    after = starts.after_start(raw, start)
    return logs.distinct_records(after).select(
        "vehicle_id", "driver_name", "license_plate", F.col("rowtime").alias("ts"))


DESCRIPTION_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.IntegerType(), False),
    T.StructField("driver_name", T.StringType()),
    T.StructField("license_plate", T.StringType()),
    T.StructField("rowtime", T.TimestampType()),
])

POSITION_ORDER = T.StructType([T.StructField("rowtime", T.TimestampType()),
                               T.StructField("partition", T.IntegerType()),
                               T.StructField("offset", T.LongType())])


def latest_description_table(spark: SparkSession, location: str | None = None,
                             buckets: int = 4) -> UpsertTable:
    """The keyed table of current driver and plate per vehicle."""
    where = location or new_work_dir(spark, "latest_description")
    return UpsertTable(name_for("latest_description", where), where,
                       DESCRIPTION_SCHEMA, "vehicle_id", POSITION_ORDER, buckets)


def upsert_descriptions(table: UpsertTable, descriptions: DataFrame, load_id: int) -> None:
    """Upsert description records: the newest record per vehicle wins, whatever its content."""
    keyed = descriptions.filter(F.col("vehicle_id").isNotNull())
    table.upsert(keyed, F.struct("rowtime", "partition", "offset"), load_id)


def latest_description_per_vehicle(spark: SparkSession, data_dir: str,
                                   target: str | None = None) -> DataFrame:
    """Current driver and plate per vehicle, upserted from the description log."""
    table = latest_description_table(spark, target)
    raw = logs.read_log(spark, data_dir, logs.DESCRIPTION_LOG)
    upsert_descriptions(table, raw, table.next_load_id(spark))
    return table.snapshot(spark)


# --- DuckDB forms -----------------------------------------------------------

DESCRIPTION_SCAN_ROWTIME_SQL = """
SELECT vehicle_id, driver_name, license_plate, make_timestamp(epoch_us(rowtime)) AS ts
FROM (SELECT DISTINCT * FROM vehicle_descriptions)
"""

DRIVERS_NAMED_Z_SQL = """
SELECT vehicle_id, driver_name, license_plate
FROM (SELECT DISTINCT * FROM vehicle_descriptions)
WHERE driver_name LIKE 'Z%'
"""

DESCRIPTION_COUNT_TOTAL_SQL = """
SELECT count(vehicle_id) AS total FROM (SELECT DISTINCT * FROM vehicle_descriptions)
"""

DESCRIPTION_COUNT_UNIQUE_SQL = """
SELECT count(DISTINCT vehicle_id) AS "unique" FROM vehicle_descriptions
"""

LATEST_DESCRIPTION_PER_VEHICLE_SQL = """
SELECT vehicle_id, driver_name, license_plate, make_timestamp(epoch_us(rowtime)) AS rowtime
FROM vehicle_descriptions WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY rowtime DESC, "partition" DESC, "offset" DESC) = 1
"""
