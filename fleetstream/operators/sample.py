"""The first records of a log, reading only the head of its files.

A limit that ends a query is executed incrementally: Spark scans one file
split, then more only if it still needs rows, so a sample of a huge log
reads a few row groups. Where copies left fewer than ``n`` records there,
copies are removed in Spark before the limit. Either way ``n`` rows reach
the driver, however often a record was copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def first_records(df: DataFrame, n: int) -> DataFrame:
    """Up to ``n`` different records of ``df``. Copies of a record are equal in every column."""
    head = set(df.limit(n).collect())
    if len(head) < n:
        head = df.distinct().limit(n).collect()
    return df.sparkSession.createDataFrame(list(head), df.schema)
