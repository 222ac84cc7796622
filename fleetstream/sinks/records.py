"""Writing framed Avro records to a log.

A keyed record's key is the UTF-8 bytes of its key column; its value is the
framed Avro body of the whole row. Records with equal keys go to the same
log partition (a hash of the key). Unkeyed records are spread by a hash of
the value. Encoding is made of Spark expressions, so no row leaves the JVM.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.functions import avro
from fleetstream.streaming.state import read_loads, write_load

LOG_COLUMNS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def keyed_records(rows: DataFrame, key: str, schema_json: str, schema_id: int) -> DataFrame:
    """(key, value): key bytes of ``key``, value framed under ``schema_id``."""
    schema = avro.parse_schema(schema_json)
    return rows.select(F.encode(F.col(key), "UTF-8").alias("key"),
                       avro.frame(schema_id, avro.encode_record(schema)).alias("value"))


def value_schema_for(row_type: T.StructType, name: str, namespace: str | None = None) -> dict:
    """The Avro value schema of a row type, derived at run time."""
    return avro.schema_from_spark(row_type, name, namespace)


def registered_id(spark: SparkSession, registry: DataFrame, schema: dict) -> int:
    """Id of the registry schema structurally equal to ``schema``.

    The registry holds one row per schema version, so it is read whole.
    """
    wanted = avro.parse_schema(json.dumps(schema))
    for row in registry.select("schema_id", "schema_json").collect():
        if avro.same_schema(avro.parse_schema(row.schema_json), wanted):
            return int(row.schema_id)
    raise LookupError("the derived value schema is not registered")


def unkeyed_records(rows: DataFrame, schema: dict, schema_id: int) -> DataFrame:
    """(key, value): null key, value framed under ``schema_id``."""
    return rows.select(F.lit(None).cast("binary").alias("key"),
                       avro.frame(schema_id, avro.encode_record(schema)).alias("value"))


class RecordLog:
    """A log of (key, value) records stored as Parquet, written one load at a time."""

    def __init__(self, path: str, topic: str, partitions: int = 1):
        self.path = path
        self.topic = topic
        self.partitions = partitions

    def append(self, records: DataFrame, load: int) -> None:
        """Write one load of records; writing the same load again replaces it."""
        route = F.when(F.col("key").isNotNull(), F.hash("key")).otherwise(F.hash("value"))
        part = F.pmod(route, F.lit(self.partitions)).cast("int")
        # Records of one load are few (closed windows); offsets continue the
        # load's block: load * 2^32 + position within the partition.
        ordered = records.withColumn("partition", part)
        w = Window.partitionBy("partition").orderBy("key", "value")
        out = ordered.select(
            "key", "value", F.lit(self.topic).alias("topic"), "partition",
            (F.lit(load).cast("bigint") * F.lit(1 << 32) + F.row_number().over(w) - 1).alias("offset"),
            F.current_timestamp().alias("timestamp"))
        write_load(out, self.path, load)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_loads(spark, self.path, LOG_COLUMNS).select(*LOG_COLUMNS.fieldNames())
