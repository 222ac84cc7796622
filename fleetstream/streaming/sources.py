"""Streaming readers over log files.

A log is replayed from its earliest record by reading its files as a
stream. The path is given as a glob so that a single file and a folder of
files work alike: Spark's file stream source treats a plain path as the
root of partition folders, which a single file cannot be.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.sources.logs import LOG_SCHEMAS


def log_glob(data_dir: str, name: str) -> str:
    """Glob matching a log stored as one file or as a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def log_partitions(spark: SparkSession, path: str, name: str,
                   topic: str | None = None) -> frozenset[int]:
    """The partitions a log has now, as its files show them (of one topic, if given)."""
    log = spark.read.schema(LOG_SCHEMAS[name]).parquet(path)
    if topic is not None:
        log = log.filter(log.topic == topic)
    return frozenset(r[0] for r in log.select("partition").distinct().collect())


def stream_log(spark: SparkSession, path: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read log files under ``path`` (a folder or a glob) as a stream, oldest files first."""
    reader = spark.readStream.schema(LOG_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_logs(spark: SparkSession, paths: dict[str, str],
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Several logs, given by name and path, as one stream; ``log`` names each record's own.

    A column that a log lacks is null. One micro-batch can hold records of all of them, so they share
    one checkpoint.
    """
    streams = [stream_log(spark, path, name, max_files_per_trigger).withColumn("log", F.lit(name))
               for name, path in paths.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def of_log(batch: DataFrame, name: str) -> DataFrame:
    """The records of one log in a micro-batch of ``stream_logs``, with that log's columns."""
    return batch.where(F.col("log") == name).select(*LOG_SCHEMAS[name].fieldNames())
