"""Watermark delays stored with a log table.

A log table can carry its own watermark delay as a table property, set and
removed with ``ALTER TABLE``, in place of a job's default. Stream readers
look the delay up once and apply it once: a second ``withWatermark`` on the
same stream is rejected by Spark, and a delay applied twice would be
counted twice.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

PROPERTY = "fleetstream.watermark.delay"

#: Delay of a table without its own: no allowed lateness.
DEFAULT_DELAY = "0 seconds"

_UNITS = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600, "day": 86400}


def register_log_table(spark: SparkSession, name: str, location: str) -> None:
    """Expose log files at ``location`` as the catalog table ``name``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}'")


def set_watermark(spark: SparkSession, table: str, delay: str) -> None:
    """Give ``table`` its own delay, e.g. ``'10 seconds'``."""
    to_timedelta(delay)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PROPERTY}' = '{delay}')")


def drop_watermark(spark: SparkSession, table: str) -> None:
    """Remove the table's own delay; readers fall back to their default."""
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{PROPERTY}')")


def watermark_delay(spark: SparkSession, table: str, default: str = DEFAULT_DELAY) -> str:
    """The table's own delay, or ``default``."""
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return props.get(PROPERTY, default)


def to_timedelta(delay: str) -> dt.timedelta:
    """Parse a delay such as ``'10 seconds'`` or ``'2 minutes'``."""
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-z]+?)s?\s*", delay.lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"not a delay: {delay!r}")
    return dt.timedelta(seconds=float(m.group(1)) * _UNITS[m.group(2)])


def stream_table(spark: SparkSession, table: str, ts: str = "rowtime",
                 default: str = DEFAULT_DELAY) -> DataFrame:
    """Read ``table`` as a stream with its watermark applied once."""
    return spark.readStream.table(table).withWatermark(ts, watermark_delay(spark, table, default))
