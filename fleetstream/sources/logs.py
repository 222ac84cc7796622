"""Batch readers for the decoded fleet logs and the raw record log.

Every log row carries its place in the log, ``(partition, offset)``. Logs are
exported at least once, so one record can appear as several identical rows;
``distinct_records`` keeps one row per position. A producer retry is a new
record (new offset) and is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream import schemas

SENSOR_LOG = "sensor_readings"
POSITION_LOG = "vehicle_positions"
DESCRIPTION_LOG = "vehicle_descriptions"
RAW_LOG = "raw_records"
REGISTRY = "schema_registry"

LOG_SCHEMAS = {
    SENSOR_LOG: schemas.SENSOR_READINGS,
    POSITION_LOG: schemas.VEHICLE_POSITIONS,
    DESCRIPTION_LOG: schemas.VEHICLE_DESCRIPTIONS,
    RAW_LOG: schemas.RAW_RECORDS,
    REGISTRY: schemas.SCHEMA_REGISTRY,
}


def log_path(data_dir: str, name: str) -> str:
    """Location of a log table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one log table with its fixed schema."""
    return spark.read.schema(LOG_SCHEMAS[name]).parquet(log_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """The same rows, dealt out evenly before any task has to hold them.

    A task that reads a file can get many millions of rows. If it sorted or remembered them all, its
    memory would grow with the files. Behind this shuffle, tasks are as large as adaptive execution
    makes them. Rows are dealt by their turn in the file, so copies of a record don't meet in one task.
    """
    return df.withColumn("_turn", F.monotonically_increasing_id()).repartition("_turn").drop("_turn")


#: Log rows, about, that one task removes copies from.
PLACE_ROWS = 250_000


def by_place(df: DataFrame) -> DataFrame:
    """The same rows, dealt by their place in the log, so that copies of a record meet in one task.

    Removing copies then takes no further shuffle. There are as many tasks as the rows need, so none has
    to remember more of them when files or the log grow.
    """
    return df.repartition(max(1, -(-df.count() // PLACE_ROWS)), "partition", "offset")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record, for any projection of log rows that keeps the position.

    Rows equal in their position are copies of one record and are equal in
    every column, so removing copies is ``distinct`` over the projected
    columns. That is a hash aggregate with grouping keys only (no per-column
    buffers, so strings and binaries stay on the hash path); the position
    in the keys spreads rows evenly whatever the vehicle skew.
    """
    return df.distinct()


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor log, one row per record."""
    return distinct_records(spread(read_log(spark, data_dir, SENSOR_LOG)))


def vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position log, one row per record."""
    return distinct_records(read_log(spark, data_dir, POSITION_LOG))


def vehicle_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description log, one row per record."""
    return distinct_records(read_log(spark, data_dir, DESCRIPTION_LOG))


def raw_records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Raw framed records, one row per (topic, partition, offset)."""
    df = read_log(spark, data_dir, RAW_LOG)
    if topic is not None:
        df = df.filter(df.topic == topic)
    return distinct_records(df)


def schema_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry: schema id, subject, version and Avro schema JSON."""
    return read_log(spark, data_dir, REGISTRY)
