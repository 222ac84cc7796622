"""Values carried along each vehicle's time line, however busy the vehicle.

A window over all records of a vehicle would put them in one task. Here each vehicle's time line is
cut into slices, and a task handles one slice. What a slice needs from before its start (the record
before, a running total, the newest entry of another log) comes from a table with one row per vehicle
and slice, which is small enough for an ordinary window over the vehicle.

``slice_width`` measures how narrow slices must be for the busiest vehicle. Records with exactly the
same time stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Records of one vehicle that a slice should hold at most.
SLICE_RECORDS = 1 << 20

_DAY = 86_400_000_000
_SLICE = "_slice"


def slice_width(records: DataFrame, key: str, ts: str = "rowtime",
                limit: int = SLICE_RECORDS) -> int:
    """Microseconds in a slice: a day, or less if a key has more than ``limit`` records in one.

    Only the greatest daily count reaches the driver.
    """
    busiest = (records.groupBy(key, F.expr(f"unix_micros({ts}) div {_DAY}")).count()
               .agg(F.max("count")).first()[0] or 0)
    return max(1_000, _DAY * limit // max(busiest, limit))


def _sliced(records: DataFrame, ts: str, width: int) -> DataFrame:
    return records.withColumn(_SLICE, F.expr(f"unix_micros({ts}) div {width}"))


def _within(key: str, order: list) -> Window:
    return Window.partitionBy(key, _SLICE).orderBy(*order)


def _so_far(key: str, order: list) -> Window:
    return _within(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _earlier(key: str) -> Window:
    """All slices of a key before the current one."""
    return Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)


def with_previous(records: DataFrame, key: str, order: list[str], columns: list[str], into: str,
                  width: int) -> DataFrame:
    """Add ``into``: ``columns`` of the key's record before, as a struct; null for its first one.

    ``order`` must start with the record time and tell all records of a key apart.
    """
    rows = _sliced(records, order[0], width)
    value = F.struct(*columns)
    last = rows.groupBy(key, _SLICE).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carried = last.select(key, _SLICE, F.lag("_last").over(
        Window.partitionBy(key).orderBy(_SLICE)).alias("_carried"))
    return (rows.withColumn(into, F.lag(value).over(_within(key, order)))
            .join(carried, [key, _SLICE])
            .withColumn(into, F.coalesce(into, "_carried")).drop(_SLICE, "_carried"))


def with_running_total(records: DataFrame, key: str, order: list[str], value: Column, into: str,
                       width: int) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the key's records up to and including this one."""
    rows = _sliced(records, order[0], width).withColumn(into, value.cast("long"))
    totals = rows.groupBy(key, _SLICE).agg(F.sum(into).alias("_total"))
    carried = totals.select(key, _SLICE, F.coalesce(F.sum("_total").over(_earlier(key)), F.lit(0))
                            .alias("_carried"))
    return (rows.withColumn(into, F.sum(into).over(_so_far(key, order)))
            .join(carried, [key, _SLICE])
            .withColumn(into, F.col(into) + F.col("_carried")).drop(_SLICE, "_carried"))


def with_newest(events: DataFrame, history: DataFrame, key: str, at: str, columns: list[str],
                width: int, order: tuple[str, ...] = ("rowtime", "partition", "offset")) -> DataFrame:
    """Add ``columns`` of the key's newest ``history`` record at or before each event's time ``at``.

    They are null where there is none. The newest is the greatest in ``order``. Both tables are read
    along one time line, so no event meets more than one history record. Events need a key.
    """
    fields = events.columns
    known = (history.where(F.col(key).isNotNull())
             .select(F.col(key).alias("_key"), F.col(order[0]).alias("_at"),
                     F.struct(*order, *columns).alias("_known")))
    both = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"),
                         F.struct(*fields).alias("_event")).unionByName(
        known, allowMissingColumns=True)
    rows = _sliced(both, "_at", width)
    # History comes before events of the same time.
    so_far = _so_far("_key", ["_at", F.col("_event").isNotNull()])
    carried = rows.groupBy("_key", _SLICE).agg(F.max("_known").alias("_last")).select(
        "_key", _SLICE, F.max("_last").over(_earlier("_key")).alias("_carried"))
    return (rows.withColumn("_known", F.max("_known").over(so_far))
            .where(F.col("_event").isNotNull())
            .join(carried, ["_key", _SLICE])
            .withColumn("_known", F.coalesce("_known", "_carried"))
            .select(*(F.col("_event")[c].alias(c) for c in fields),
                    *(F.col("_known")[c].alias(c) for c in columns)))
