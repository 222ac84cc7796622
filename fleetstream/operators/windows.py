"""Epoch-aligned tumbling windows.

A window is the half-open interval [start, start + size) with start a
multiple of the size since 1970-01-01 00:00 UTC. Spark's ``window`` gives
exactly that, independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEN_MINUTES = "10 minutes"
FIVE_MINUTES = "5 minutes"


def tumbling(ts: str | Column, size: str) -> Column:
    """The window struct ``<start, end>`` holding ``ts``."""
    return F.window(ts, size)


def with_window(df: DataFrame, size: str, ts: str = "rowtime") -> DataFrame:
    """Add ``window_start`` and ``window_end`` for each row."""
    w = tumbling(ts, size)
    return (df.withColumn("_w", w)
              .withColumn("window_start", F.col("_w.start"))
              .withColumn("window_end", F.col("_w.end"))
              .drop("_w"))


def count_per_window(records: DataFrame, size: str, by: list[str] | None = None,
                     ts: str = "rowtime", name: str = "reading_count") -> DataFrame:
    """Rows per window (and per ``by`` group): one output row per non-empty group.

    Partial counts are formed before the shuffle, so a hot window or vehicle
    never reaches one reducer as raw rows.
    """
    by = by or []
    w = tumbling(ts, size)
    out = records.groupBy(w.alias("w"), *by).agg(F.count(F.lit(1)).alias(name))
    return out.select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), *by, name)


def distinct_per_window(records: DataFrame, size: str, column: str,
                        by: list[str] | None = None, ts: str = "rowtime",
                        name: str = "num_measures", extra: list[Column] | None = None) -> DataFrame:
    """Exact distinct ``column`` values per window (and ``by`` group).

    Spark plans this as an aggregate on (window, value) followed by a count,
    so a busy value is collapsed map-side before any shuffle.
    """
    by = by or []
    w = tumbling(ts, size)
    aggs = [F.count_distinct(column).alias(name)] + (extra or [])
    out = records.groupBy(w.alias("w"), *by).agg(*aggs)
    return out.select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), *by,
                      *[c for c in out.columns if c not in ("w", *by)])


def approx_distinct_per_window(records: DataFrame, size: str, column: str,
                               rsd: float = 0.01, ts: str = "rowtime",
                               name: str = "num_measures") -> DataFrame:
    """HyperLogLog++ estimate of distinct values per window.

    Each task keeps a fixed-size sketch per window, so memory does not grow
    with the number of distinct values.
    """
    w = tumbling(ts, size)
    out = records.groupBy(w.alias("w")).agg(
        F.approx_count_distinct(column, rsd).alias(name))
    return out.select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"),
                      F.greatest(F.col(name), F.lit(1)).cast("bigint").alias(name))
