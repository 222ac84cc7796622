"""Jobs over the raw framed log: typed decoding, run-time reader schemas, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.schemas import GENERIC_READER_SCHEMA_ID, SENSOR_TOPIC
from fleetstream.session import new_work_dir
from fleetstream.sources import logs
from fleetstream.sources.frames import SENSOR_READER_SCHEMA, decode_frames


def decode_and_quarantine(raw: DataFrame, registry: DataFrame, reader_json: str | None,
                          work: str) -> tuple[DataFrame, DataFrame]:
    """Decode once into the work folder; return (decoded rows, quarantined rows).

    The decoded batch is written once, so the good rows and the quarantine
    side table come from the same decoding pass. Copies of a record decode to
    equal rows, which are removed after decoding, when rows are narrow.
    """
    spark = raw.sparkSession
    logs.distinct_records(decode_frames(raw, registry, reader_json)).write.parquet(f"{work}/decoded")
    decoded = spark.read.parquet(f"{work}/decoded")
    quarantine_path = f"{work}/quarantine"
    (decoded.filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason")
            .write.parquet(quarantine_path))
    good = decoded.filter(F.col("reason").isNull()).drop("reason")
    return good, spark.read.parquet(quarantine_path)


def decode_sensor_frames(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Typed sensor readings from the framed sensor log; undecodable records are quarantined."""
    raw = logs.read_log(spark, data_dir, logs.RAW_LOG).filter(F.col("topic") == SENSOR_TOPIC)
    good, _ = decode_and_quarantine(raw, logs.schema_registry(spark, data_dir),
                                    SENSOR_READER_SCHEMA, work or new_work_dir(spark, "sensor_frames"))
    return good.select("vehicle_id", "engine_temperature", "average_rpm",
                       F.col("timestamp").alias("rowtime"), "partition", "offset")


def registry_schema(spark: SparkSession, data_dir: str, schema_id: int) -> str:
    """The schema JSON registered under ``schema_id``."""
    row = (logs.schema_registry(spark, data_dir)
               .filter(F.col("schema_id") == schema_id).select("schema_json").first())
    if row is None:
        raise KeyError(f"schema {schema_id} is not registered")
    return row[0]


def decode_generic_frames(spark: SparkSession, data_dir: str, reader_schema: str | None = None,
                          work: str | None = None) -> DataFrame:
    """Sensor frames decoded into a reader schema given at run time (registry 100397 by default).

    Reader fields take the writer field of the same name, or the reader's
    default when the writer lacks it.
    """
    reader_json = reader_schema or registry_schema(spark, data_dir, GENERIC_READER_SCHEMA_ID)
    raw = logs.read_log(spark, data_dir, logs.RAW_LOG).filter(F.col("topic") == SENSOR_TOPIC)
    good, _ = decode_and_quarantine(raw, logs.schema_registry(spark, data_dir), reader_json,
                                    work or new_work_dir(spark, "generic_frames"))
    fields = [c for c in good.columns if c not in ("topic", "partition", "offset", "timestamp")]
    return good.select(*fields, F.col("timestamp").alias("rowtime"), "partition", "offset")


def invalid_frames(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Quarantine report over both topics: each undecodable record with its first failing reason."""
    checked = decode_frames(logs.read_log(spark, data_dir, logs.RAW_LOG),
                            logs.schema_registry(spark, data_dir), None)
    where = f"{work or new_work_dir(spark, 'invalid_frames')}/quarantine"
    logs.distinct_records(checked.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason")).write.parquet(where)
    return spark.read.parquet(where)


def quarantine_rate_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and hour of record time: records that decode, and those set aside per reason.

    ``reason`` is null for records that decode. Tracks producers that write
    damaged frames or frames under unregistered schemas.
    """
    checked = logs.distinct_records(decode_frames(logs.read_log(spark, data_dir, logs.RAW_LOG),
                                                  logs.schema_registry(spark, data_dir), None))
    return (checked.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour_start"), "reason")
                   .agg(F.count(F.lit(1)).alias("records")))
