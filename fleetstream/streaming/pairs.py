"""A continuous join of positions and descriptions that keeps both sides in tables.

The join has no time bound: a new record on either side meets every earlier one on the other. Each
micro-batch therefore joins its new positions to all descriptions so far, and its new descriptions to
the positions stored before. Both sides are Parquet tables filed by micro-batch and by a hash of the
vehicle, not state in executors' memory, so history costs storage only. A batch with few descriptions
reads few of the positions' folders.

Records may arrive in any order and more than once. A batch looks up its records among the stored
ones of the same offsets, which for a log read in order are none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.operators.joins import position_pairs
from fleetstream.sources.logs import DESCRIPTION_LOG, LOG_SCHEMAS, POSITION_LOG, by_place, distinct_records
from fleetstream.streaming.sources import of_log
from fleetstream.streaming.state import read_filed, write_load

#: Folders that each side's vehicles are dealt into.
FOLDERS = 32


class PairJoin:
    """The stored sides of the join, under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _stored(self, spark: SparkSession, log: str, loads: Column) -> DataFrame:
        """Records of ``log`` from the given micro-batches, with the ``folder`` they are in."""
        schema = T.StructType([*LOG_SCHEMAS[log].fields, T.StructField("load", T.LongType()),
                               T.StructField("folder", T.IntegerType())])
        return read_filed(spark, f"{self.root}/{log}", schema).where(loads).drop("load")

    def _new(self, batch: DataFrame, log: str, batch_id: int) -> DataFrame:
        """Records of ``log`` in a micro-batch that no earlier one held, stored and read back."""
        spark = batch.sparkSession
        records = of_log(batch, log).where(F.col("vehicle_id").isNotNull())
        # One row per log partition.
        spans = records.groupBy("partition").agg(F.min("offset"), F.max("offset")).collect()
        if spans:
            near = reduce(lambda a, b: a | b, (
                (F.col("partition") == p) & F.col("offset").between(low, high)
                for p, low, high in spans))
            seen = self._stored(spark, log, F.col("load") < batch_id).where(near)
            fresh = distinct_records(by_place(records)).join(seen, ["partition", "offset"], "left_anti").select(
                *LOG_SCHEMAS[log].fieldNames(), F.pmod(F.hash("vehicle_id"), F.lit(FOLDERS)).alias("folder"))
            # Several tasks write a folder that is too large for one, such as that of a busy vehicle.
            write_load(fresh.hint("rebalance", "folder"), f"{self.root}/{log}", batch_id, ["folder"])
        return self._stored(spark, log, F.col("load") == batch_id)

    def pairs(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Every pair that the records of a ``stream_logs`` micro-batch complete, each once."""
        spark, earlier = batch.sparkSession, F.col("load") < batch_id
        positions = self._new(batch, POSITION_LOG, batch_id)
        descriptions = self._new(batch, DESCRIPTION_LOG, batch_id)
        touched = [r.folder for r in descriptions.select("folder").distinct().collect()]
        before = self._stored(spark, POSITION_LOG, earlier).where(F.col("folder").isin(touched))
        known = self._stored(spark, DESCRIPTION_LOG, earlier).unionByName(descriptions)
        return position_pairs(positions, known).unionByName(position_pairs(before, descriptions))
