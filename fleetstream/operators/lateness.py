"""Per-record event-time watermarks of a partitioned log, and the late records they reject.

Within a log partition, records are taken in offset order. A record's
watermark is the greatest record time among the records before it in its
partition, minus the allowed delay (none for the first record). A record is
late for a tumbling window when the window's end is at or before its
watermark; a stream with that watermark would have closed the window.

A running maximum over a whole log partition would put the partition in
one task. Offsets are instead cut into slices of ``slice_size`` consecutive
offsets, so a slice holds at most that many records however skewed the
partitions are. The maximum of every slice, and the running maximum over
earlier slices, is a small table (one row per slice); a window inside each
slice finishes the job. Copies of one record (identical rows) are removed
before the slice exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets per slice. A slice is sorted inside one task, so this bounds the
#: work of one task; the per-slice table has (log size / slice_size) rows.
DEFAULT_SLICE_SIZE = 1 << 20


def _delay(delay: dt.timedelta | str) -> F.Column:
    if isinstance(delay, dt.timedelta):
        micros = delay // dt.timedelta(microseconds=1)
        return F.make_dt_interval(secs=F.lit(micros / 1_000_000))
    return F.expr(f"INTERVAL {delay}")


def with_watermark(records: DataFrame, delay: dt.timedelta | str,
                   prior: DataFrame | None = None, slice_size: int = DEFAULT_SLICE_SIZE,
                   ts: str = "rowtime", dedupe: bool = True) -> DataFrame:
    """Add ``watermark``: greatest ``ts`` of earlier offsets in the partition minus ``delay``.

    ``prior`` optionally carries, per partition, ``prior_max`` = the greatest
    record time seen before these records (from earlier micro-batches).
    With ``dedupe``, copies of a record (identical rows) are reduced to one row.
    """
    sliced = records.withColumn("_slice", F.expr(f"`offset` div {int(slice_size)}"))
    # Copies are removed first, by an aggregate that collapses them inside
    # each map task, so even a record copied into a third of the rows
    # reaches the slice exchange as one row per task.
    r = sliced.distinct() if dedupe else sliced
    # Copies share their record time, so the slice maxima need no copy
    # removal and are reduced map-side before their (small) exchange.
    slices = sliced.groupBy("partition", "_slice").agg(F.max(ts).alias("_slice_max"))
    earlier_slices = Window.partitionBy("partition").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    slices = slices.select("partition", "_slice",
                           F.max("_slice_max").over(earlier_slices).alias("_before"))
    if prior is not None:
        # One row per log partition: bounded by the log's partition count.
        slices = (slices.join(F.broadcast(prior.select("partition", "prior_max")), "partition", "left")
                        .select("partition", "_slice",
                                F.greatest("_before", "prior_max").alias("_before")))
    # The slice table is joined without a hint: adaptive execution measures
    # it after the exchange and broadcasts it when under its size threshold.
    within = Window.partitionBy("partition", "_slice").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = F.greatest(F.col("_before"), F.max(ts).over(within))
    return (r.join(slices, ["partition", "_slice"], "left")
             .withColumn("watermark", earlier - _delay(delay))
             .drop("_slice", "_before"))


def late_flag(window_end: str = "window_end") -> F.Column:
    """True when the record's window had closed under its watermark."""
    return F.coalesce(F.col(window_end) <= F.col("watermark"), F.lit(False))
