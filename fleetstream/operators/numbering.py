"""Gap-free row numbers over a whole table, in a total order, without one task.

A bare ``row_number()`` over an unpartitioned window sends every row to a
single task. Instead rows are range-partitioned on the order (Spark samples
the keys to pick balanced bounds) and sorted inside each range; each row
takes its index inside its range; the row counts of the ranges, one per
range, give each range its starting number. Only that count table, bounded
by the number of ranges, is broadcast. The indexed rows are checkpointed to
the shared checkpoint folder so both uses see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstream.session import checkpoint_root

_PART, _LOCAL, _BASE = "_range", "_local", "_base"


def number_rows(df: DataFrame, order: list[str | Column], name: str = "number",
                ranges: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order``; the order must be a total order."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id holds the partition index in its upper
    # 31 bits and the row's index within the partition in its lower 33.
    indexed = (ranged.withColumn(_PART, F.spark_partition_id())
                     .withColumn(_LOCAL, F.monotonically_increasing_id()
                                 - F.shiftleft(F.col(_PART).cast("bigint"), 33))
                     .checkpoint(eager=True))
    counts = indexed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_BASE))
    numbered = indexed.join(F.broadcast(bases), _PART)
    return (numbered.withColumn(name, (F.col(_BASE) + F.col(_LOCAL) + 1).cast("bigint"))
                    .drop(_PART, _LOCAL, _BASE))
