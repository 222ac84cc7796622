"""Event-time tumbling-window aggregates on a stream, with per-partition watermarks.

Each log partition has its own watermark: the greatest record time seen
before a record in that partition, minus the delay. A record whose window
ends at or before its watermark is late and is not counted. A window is
emitted once, when the watermark of every partition of the log has passed
its end, those not read yet included; no later record can then count for
it, so an emitted window is never revised. Once a log is declared complete,
``drain`` emits the windows still open; records that follow fail the job.

Spark's built-in watermark is one value for the whole query, advanced
between micro-batches, so what it drops depends on batch boundaries. The
job therefore runs in ``foreachBatch``: per batch it skips records already
processed, finds late records with the sliced per-partition running maximum
(``fleetstream.operators.lateness``), merges partial counts (or distinct
values) per window, and writes the closed ones. State is a small table of partition marks in two
alternating slots, and each batch's own counts, filed by batch and day: a batch writes in proportion to
its size, not to all windows open, and reads the days of the windows it closes. A replayed or restarted
batch gives the same output.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstream.operators.lateness import late_flag, with_watermark
from fleetstream.operators.windows import with_window
from fleetstream.streaming import marks as M
from fleetstream.streaming.state import BatchState, read_filed, write_load

Sink = Callable[[DataFrame, int], None]


@dataclass
class WindowedAggregate:
    """Windowed count (``distinct=None``) or distinct count of a column, per group.

    ``prepare`` maps counted records to the rows to aggregate: it may add
    group columns and drop rows (a reading matching no category).
    """

    state_root: str
    size: str
    delay: dt.timedelta
    groups: list[str] = field(default_factory=list)
    group_types: list[T.DataType] = field(default_factory=list)
    distinct: str | None = None
    distinct_type: T.DataType = T.IntegerType()
    value_name: str = "reading_count"
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    ts: str = "rowtime"
    #: All partitions of the log. No window closes before each has been read.
    partitions: frozenset[int] = frozenset()
    #: Cache each micro-batch while it is used by several actions; off when
    #: the caller already caches the batch it passes in.
    cache_input: bool = True

    @property
    def state(self) -> BatchState:
        return BatchState(self.state_root)

    def _counted(self, spark: SparkSession) -> DataFrame:
        """What the batches so far have counted, in parts."""
        keys = [T.StructField(g, t) for g, t in zip(self.groups, self.group_types)]
        value = (T.StructField("_item", self.distinct_type) if self.distinct
                 else T.StructField("_n", T.LongType()))
        return read_filed(spark, f"{self.state_root}/windows", T.StructType([
            T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
            *keys, value, T.StructField("load", T.LongType()), T.StructField("day", T.LongType())]))

    def _keys(self) -> list[str]:
        return ["window_start", "window_end", *self.groups]

    def _partial(self, rows: DataFrame) -> DataFrame:
        """One batch's count, or distinct values, of each window."""
        if self.distinct:
            out = rows.select(*self._keys(), F.col(self.distinct).alias("_item")).distinct()
        else:
            out = rows.groupBy(*self._keys()).agg(F.count(F.lit(1)).alias("_n"))
        return out.withColumn("day", _day(F.col("window_end")))

    def _final(self, parts: DataFrame) -> DataFrame:
        value = F.count_distinct("_item") if self.distinct else F.sum("_n").cast("bigint")
        return parts.groupBy(*self._keys()).agg(value.alias(self.value_name))

    def _closed_until(self, marks: DataFrame) -> dt.datetime | None:
        """The time up to which windows are closed, once every partition has been read."""
        low, read = marks.agg(F.min("max_rowtime"), F.collect_set("partition")).first()
        return None if low is None or self.partitions - set(read) else low - self.delay

    def process(self, batch: DataFrame, batch_id: int, sink: Sink) -> None:
        """Handle one micro-batch of log records; write windows that closed to ``sink``."""
        spark = batch.sparkSession
        state = self.state
        if state.latest_version(spark, "complete") is not None and not batch.isEmpty():
            raise ValueError("records arrived after the log was declared complete")
        if self.cache_input:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            marks = state.read(spark, "marks", M.MARKS, batch_id)
            fresh = M.unseen(batch, marks)
            prior = marks.select("partition", F.col("max_rowtime").alias("prior_max"))
            marked = with_window(with_watermark(fresh, self.delay, prior=prior, ts=self.ts),
                                 self.size, ts=self.ts)
            counted = self.prepare(marked.filter(~late_flag()))
            write_load(self._partial(counted), f"{self.state_root}/windows", batch_id, ["day"])
            new_marks = M.advance(marks, fresh, ts=self.ts).persist(StorageLevel.MEMORY_AND_DISK)
            parts = self._counted(spark).where(F.col("load") <= batch_id)
            until = self._closed_until(new_marks)
            due = F.lit(False) if until is None else _up_to(until) & _after(self._closed_until(marks))
            sink(self._final(parts.where(due)), batch_id)
            state.write(new_marks, "marks", batch_id)
            new_marks.unpersist()
        finally:
            if self.cache_input:
                batch.unpersist()

    def drain(self, spark: SparkSession, sink: Sink, load: int) -> None:
        """End of input: emit every window still open (call once the log is complete)."""
        version = self.state.latest_version(spark, "marks")
        if version is None:
            return
        marks = self.state.read(spark, "marks", M.MARKS, version + 1)
        sink(self._final(self._counted(spark).where(_after(self._closed_until(marks)))), load)
        self.state.write(spark.range(1), "complete", 0)


def _day(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / 86_400_000_000)


def _up_to(time: dt.datetime) -> Column:
    """Windows that end by ``time``. Its day prunes what is read."""
    at = F.lit(time).cast("timestamp")
    return (F.col("day") <= _day(at)) & (F.col("window_end") <= at)


def _after(time: dt.datetime | None) -> Column:
    """Windows that end after ``time``, or all."""
    if time is None:
        return F.lit(True)
    at = F.lit(time).cast("timestamp")
    return (F.col("day") >= _day(at)) & (F.col("window_end") > at)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "append") -> None:
    """Process everything the source holds now, then stop (restartable from ``checkpoint``)."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(process)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()


def run_on(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
           every: str) -> StreamingQuery:
    """Keep processing what the source gains, a micro-batch at most ``every`` interval, until stopped."""
    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
                  .trigger(processingTime=every).start())
