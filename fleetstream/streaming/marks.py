"""Read positions of a partitioned log consumed batch by batch.

Like a log consumer's committed offsets: per log partition, the greatest
offset processed and the greatest record time seen. A record at or below
its partition's processed offset was already handled (a re-delivered copy)
and is skipped. This relies on each partition being delivered in offset
order, as a log delivers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKS = T.StructType([
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("max_offset", T.LongType()),
    T.StructField("max_rowtime", T.TimestampType()),
])


def unseen(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Records past their partition's processed offset (one row per log partition is broadcast)."""
    joined = records.join(F.broadcast(marks.select("partition", "max_offset")), "partition", "left")
    keep = F.col("max_offset").isNull() | (F.col("offset") > F.col("max_offset"))
    return joined.filter(keep).drop("max_offset")


def advance(marks: DataFrame, records: DataFrame, ts: str = "rowtime") -> DataFrame:
    """Marks after ``records`` were processed."""
    step = records.groupBy("partition").agg(F.max("offset").alias("max_offset"),
                                            F.max(ts).alias("max_rowtime"))
    return (marks.unionByName(step).groupBy("partition")
                 .agg(F.max("max_offset").alias("max_offset"),
                      F.max("max_rowtime").alias("max_rowtime")))
