"""Positions joined to driver descriptions.

An inner equi-join on vehicle_id with no time bound: every position record
meets every description record of its vehicle, so repeated description keys
multiply rows. A vehicle with a large share of the pairs is dealt out in parts,
and each part of its positions meets all of that vehicle's descriptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def position_side(positions: DataFrame) -> DataFrame:
    return positions.select(
        "vehicle_id", "location",
        F.col("rowtime").alias("p_rowtime"),
        F.col("partition").alias("p_partition"),
        F.col("offset").alias("p_offset"))


def description_side(descriptions: DataFrame) -> DataFrame:
    return descriptions.filter(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id", "driver_name", "license_plate",
        F.col("rowtime").alias("d_rowtime"),
        F.col("partition").alias("d_partition"),
        F.col("offset").alias("d_offset"))


#: Pairs, about, that one task forms.
TASK_PAIRS = 250_000

#: Parts of this share of a task's pairs are dealt to tasks. Smaller ones even the tasks out.
PARTS_PER_TASK = 8


def _pairs_per_vehicle(positions: DataFrame, descriptions: DataFrame) -> DataFrame:
    """``np`` positions and ``pairs`` of each vehicle; one without a partner counts its records as pairs."""
    p = positions.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("np"))
    d = descriptions.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("nd"))
    return p.join(d, "vehicle_id", "full").select(
        "vehicle_id", "np", (F.coalesce("np", F.lit(1)) * F.coalesce("nd", F.lit(1))).alias("pairs"))


def position_pairs(positions: DataFrame, descriptions: DataFrame) -> DataFrame:
    """One row per (position record, description record) of the same vehicle.

    Copies of a record count once. There are as many tasks as the pairs need, and none gets much more
    than ``TASK_PAIRS``, so a task's memory doesn't grow with the logs or with a vehicle's share of them.
    """
    p, d = position_side(positions), description_side(descriptions)
    sizes = _pairs_per_vehicle(p, d)
    tasks = max(1, -(-(sizes.agg(F.sum("pairs")).first()[0] or 0) // TASK_PAIRS))
    # Few vehicles: each has a part's worth of pairs at least.
    busy = F.broadcast(sizes.select("vehicle_id", F.least(
        "np", F.ceil(F.col("pairs") * PARTS_PER_TASK / TASK_PAIRS)).cast("int").alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    p = p.join(busy, "vehicle_id", "left").withColumn(
        "part", F.pmod(F.xxhash64("p_partition", "p_offset"), parts).cast("int")).drop("parts")
    d = d.join(busy, "vehicle_id", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    # Copies of a record meet in one task, and so do the records that form pairs: one shuffle does for both.
    p, d = (side.repartition(tasks, "vehicle_id", "part").distinct() for side in (p, d))
    return p.join(d, ["vehicle_id", "part"]).drop("part")


def flat(pairs: DataFrame) -> DataFrame:
    """The enriched row with coordinates flattened out of ``location``."""
    return pairs.select("vehicle_id",
                        F.col("location.latitude").alias("latitude"),
                        F.col("location.longitude").alias("longitude"),
                        "driver_name", "license_plate")


def nested(pairs: DataFrame) -> DataFrame:
    """The enriched row with coordinates kept in one ``location`` struct."""
    return pairs.select("vehicle_id", "location", "driver_name", "license_plate")


def salted_pairs(positions: DataFrame, descriptions: DataFrame, salts: int) -> DataFrame:
    """``position_pairs`` with a busy vehicle spread over ``salts`` join keys.

    Each position takes a salt from a hash of its log position (the same on
    every replay); each description is repeated once per salt. Pairs are
    the same, but one vehicle's positions, and the join state kept for them
    on a stream, spread over ``salts`` tasks. Used where adaptive skew
    handling is not available, as in stream-stream joins.
    """
    p = (position_side(positions)
         .withColumn("_salt", F.pmod(F.xxhash64("p_partition", "p_offset"), F.lit(salts)).cast("int")))
    d = (description_side(descriptions)
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    return p.join(d, ["vehicle_id", "_salt"], "inner").drop("_salt")
