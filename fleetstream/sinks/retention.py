"""A stored log with time-based retention.

Records are filed into hourly partitions of their record time. Expiring
records older than ``as_of - retention`` drops every hour that ended before
the cutoff outright (files are deleted, nothing is copied) and rewrites only
the one hour that straddles the cutoff. The table is managed by a database
placed in the log's folder, so dropping a partition deletes its files.

A log that is stored again goes on behind the last offset it has of each
log partition, so a daily run reads and writes the new records only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.session import name_for, unique_name
from fleetstream.sources.logs import distinct_records, spread

HOUR_COLUMN = "_hour"
_MICROS_PER_HOUR = 3_600_000_000


def hour_of(ts: str) -> F.Column:
    """Hours since 1970-01-01 00:00 UTC, the partition of a record."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(_MICROS_PER_HOUR)).cast("bigint")


class RetainedLog:
    """A log table with hourly partitions and in-place expiry."""

    def __init__(self, name: str, location: str, schema: T.StructType, ts: str = "rowtime"):
        self.location = location
        self.schema = schema
        self.ts = ts
        self._name = name
        self._db = name_for("fleet", location)

    @property
    def table(self) -> str:
        return f"{self._db}.{self._name}"

    def _create(self, spark: SparkSession) -> None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._db} LOCATION '{self.location}'")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({cols}, `{HOUR_COLUMN}` bigint) "
                  f"USING parquet PARTITIONED BY (`{HOUR_COLUMN}`)")

    def unstored(self, df: DataFrame) -> DataFrame:
        """Records behind the last stored offset of their partition, a condition that Parquet prunes by."""
        spark = df.sparkSession
        self._create(spark)
        # One row per log partition.
        last = spark.table(self.table).groupBy("partition").agg(F.max("offset")).collect()
        new = ~F.col("partition").isin([p for p, _ in last])
        for partition, offset in last:
            new = new | ((F.col("partition") == partition) & (F.col("offset") > offset))
        return df.where(new)

    def ingest(self, df: DataFrame) -> None:
        """Append the records that aren't stored yet, one row per log position.

        Copies are removed first (collapsed inside evenly filled tasks, so a
        heavily copied record cannot overload one task); the records are
        then range-partitioned on (record time, position), so each write
        task holds a contiguous stretch of time and writes to one or two
        hourly partitions instead of all of them.
        """
        rows = distinct_records(spread(self.unstored(df).select(*[f.name for f in self.schema.fields])))
        ranged = rows.repartitionByRange(self.ts, "partition", "offset")
        ranged.withColumn(HOUR_COLUMN, hour_of(self.ts)).write.insertInto(self.table)

    def expire(self, as_of: dt.datetime, retention: dt.timedelta) -> None:
        """Remove records with record time before ``as_of - retention``."""
        spark = SparkSession.getActiveSession()
        self._create(spark)
        # Spark reads a time without a zone as it returns one, so it must do the conversion.
        as_of_micros = spark.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp"))).first()[0]
        cutoff_micros = as_of_micros - retention // dt.timedelta(microseconds=1)
        cutoff_hour = cutoff_micros // _MICROS_PER_HOUR
        hours = [int(r[0].split("=", 1)[1])
                 for r in spark.sql(f"SHOW PARTITIONS {self.table}").collect()]
        for h in sorted(h for h in hours if h < cutoff_hour):
            spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION (`{HOUR_COLUMN}` = {h})")
        if cutoff_hour in hours and cutoff_micros % _MICROS_PER_HOUR:
            self._rewrite_hour(spark, cutoff_hour, cutoff_micros)

    def _rewrite_hour(self, spark: SparkSession, hour: int, cutoff_micros: int) -> None:
        keep = (spark.table(self.table)
                     .filter(F.col(HOUR_COLUMN) == hour)
                     .filter(F.col(self.ts) >= F.timestamp_micros(F.lit(cutoff_micros))))
        staging = f"{self._db}.{unique_name('staging')}"
        keep.drop(HOUR_COLUMN).write.format("parquet").saveAsTable(staging)
        cols = ", ".join(f"`{f.name}`" for f in self.schema.fields)
        spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (`{HOUR_COLUMN}` = {hour}) "
                  f"SELECT {cols} FROM {staging}")
        remaining = spark.table(staging).limit(1).count()
        if remaining == 0:
            spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION (`{HOUR_COLUMN}` = {hour})")
        spark.sql(f"DROP TABLE {staging}")

    def read(self, spark: SparkSession) -> DataFrame:
        self._create(spark)
        return spark.table(self.table).drop(HOUR_COLUMN)
