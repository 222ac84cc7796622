"""The raw topics kept beyond their retention, with a manifest of what each day holds."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream import schemas
from fleetstream.session import new_work_dir
from fleetstream.sources import logs
from fleetstream.streaming.sources import log_glob, stream_log
from fleetstream.streaming.state import read_filed, write_load
from fleetstream.streaming.windowed import run_available

PLACE = ["topic", "partition", "offset"]

#: Offsets that one task puts in order.
SLICE_OFFSETS = 1 << 20


def archived(spark: SparkSession, archive: str) -> DataFrame:
    """Every archived record once, with the ``load`` and ``day`` it's filed under."""
    return read_filed(spark, f"{archive}/records", T.StructType([
        *schemas.RAW_RECORDS.fields, T.StructField("load", T.LongType()), T.StructField("day", T.DateType())]))


def run_archive(spark: SparkSession, source: str, archive: str, max_files: int | None = None) -> DataFrame:
    """Add the records of the raw log that the archive lacks; return the archive's manifest.

    Records are filed by topic and day, unchanged, whether or not they can be decoded. A stopped run
    goes on where it left off, and stretches of the log that are delivered again add nothing.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        # One row per topic and log partition.
        spans = batch.groupBy("topic", "partition").agg(F.min("offset"), F.max("offset")).collect()
        if spans:
            near = reduce(lambda a, b: a | b, (
                (F.col("topic") == topic) & (F.col("partition") == p) & F.col("offset").between(low, high)
                for topic, p, low, high in spans))
            seen = archived(spark, archive).where((F.col("load") < batch_id) & near).select(*PLACE)
            new = logs.distinct_records(batch).join(seen, PLACE, "left_anti").withColumn(
                "day", F.to_date("timestamp"))
            write_load(new.select(*schemas.RAW_RECORDS.fieldNames(), "day").repartitionByRange(
                "topic", "day", "partition", "offset"), f"{archive}/records", batch_id, ["topic", "day"])
        batch.unpersist()

    run_available(stream_log(spark, source, logs.RAW_LOG, max_files), process, f"{archive}/checkpoint")
    return manifest(archived(spark, archive))


def manifest(records: DataFrame) -> DataFrame:
    """Per topic, partition and UTC day: records, bytes, first and last offset, and unused offsets.

    Offsets missing before a record count for that record's day. Offsets are put in order slice by
    slice, so a busy partition is not one task.
    """
    rows = records.select(*PLACE, F.to_date("timestamp").alias("day"),
                          F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes"),
                          F.expr(f"offset div {SLICE_OFFSETS}").alias("slice"))
    slices = rows.groupBy("topic", "partition", "slice").agg(F.max("offset").alias("last")).select(
        "topic", "partition", "slice", F.lag("last").over(
            Window.partitionBy("topic", "partition").orderBy("slice")).alias("carried"))
    before = F.lag("offset").over(Window.partitionBy("topic", "partition", "slice").orderBy("offset"))
    gaps = rows.withColumn("before", before).join(slices, ["topic", "partition", "slice"]).withColumn(
        "missing", F.coalesce(F.col("offset") - F.coalesce("before", "carried") - 1, F.lit(0)))
    return gaps.groupBy("topic", "partition", "day").agg(
        F.count("*").alias("records"), F.sum("bytes").alias("value_bytes"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.sum("missing").alias("missing_offsets"))


def topic_archive(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Archive both raw topics and return what each day of them holds and lacks."""
    return run_archive(spark, log_glob(data_dir, logs.RAW_LOG), archive or new_work_dir(spark, "topic_archive"))


TOPIC_ARCHIVE_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM raw_records),
g AS (
  SELECT *, coalesce("offset" - lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1, 0)
         AS missing
  FROM r
)
SELECT topic, "partition", CAST("timestamp" AS DATE) AS day, count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS value_bytes, min("offset") AS first_offset,
       max("offset") AS last_offset, sum(missing) AS missing_offsets
FROM g GROUP BY ALL
"""
