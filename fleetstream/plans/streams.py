"""Streaming jobs: the fleet logs replayed from their earliest offsets.

Each job takes the log location (a folder of files or a glob) and a work
folder holding its stream checkpoint, its state and its outputs. Running a
job again on the same work folder resumes where it stopped: the source
offsets come from Spark's checkpoint and every output is written per
micro-batch id, so a replayed batch replaces its own output. The
``*_stream`` query functions replay a data folder's log to its current end
with ``availableNow`` and return a batch read of the output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstream import schemas
from fleetstream.schemas import LOCATION_TOPIC, SENSOR_TOPIC, STATS_SCHEMA_ID, STATS_TOPIC
from fleetstream.functions.timefmt import stream_label
from fleetstream.functions.usage import STREAM_RULES, TABLE_RULES
from fleetstream.operators.joins import flat
from fleetstream.operators.numbering import number_rows
from fleetstream.operators.windows import FIVE_MINUTES, TEN_MINUTES
from fleetstream.plans.locations import (DETAILED_COLUMNS, latest_table, newest_descriptions,
                                         newest_positions, upsert_latest_pairs)
from fleetstream.plans.usage import categorized, labelled, statistics_table, upsert_statistics
from fleetstream.session import name_for, new_work_dir
from fleetstream.sinks.records import (RecordLog, keyed_records, registered_id, unkeyed_records,
                                       value_schema_for)
from fleetstream.sinks.tables import LoadPartitionedAppendTable
from fleetstream.sources import logs
from fleetstream.sources.frames import LOCATION_READER_SCHEMA, SENSOR_READER_SCHEMA, decode_frames
from fleetstream.sources.offsets import StartOffsets
from fleetstream.streaming.pairs import PairJoin
from fleetstream.streaming.sources import log_glob, log_partitions, stream_log, stream_logs
from fleetstream.streaming.state import BatchState, read_loads, write_load
from fleetstream.streaming.watermarks import to_timedelta, watermark_delay
from fleetstream.streaming.windowed import Sink, WindowedAggregate, run_available, run_on

#: Load id of the windows emitted when a bounded replay reaches its end.
DRAIN_LOAD = 1 << 30
WATERMARK_DELAY = dt.timedelta(seconds=10)


# --- windowed counts over the sensor log ---------------------------------------------

def run_windowed(spark: SparkSession, source: str, work: str, job: WindowedAggregate,
                 columns: list[str], drain: bool, max_files: int | None = None,
                 also: Sink | None = None) -> DataFrame:
    """Run a windowed aggregate over a sensor log stream; return every window written so far.

    ``drain`` declares the log complete. ``also`` gets each batch's closed windows too.
    """
    out = f"{work}/out"

    def sink(df: DataFrame, load: int) -> None:
        write_load(df, out, load)
        if also is not None:
            also(df, load)

    job.partitions = log_partitions(spark, source, logs.SENSOR_LOG)
    stream = stream_log(spark, source, logs.SENSOR_LOG, max_files)
    run_available(stream, lambda b, i: job.process(b, i, sink), f"{work}/checkpoint")
    if drain:
        job.drain(spark, sink, DRAIN_LOAD)
    return read_loads(spark, out).select(*columns)


def run_readings_per_window(spark: SparkSession, source: str, work: str, size: str = TEN_MINUTES,
                            delay: dt.timedelta = WATERMARK_DELAY, drain: bool = True,
                            max_files: int | None = None) -> DataFrame:
    """Readings per window over a sensor log stream; each window written once, late readings dropped."""
    job = WindowedAggregate(f"{work}/state", size, delay, value_name="reading_count")
    return run_windowed(spark, source, work, job, ["window_start", "window_end", "reading_count"],
                     drain, max_files)


def readings_per_window_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                               drain: bool = True) -> DataFrame:
    """Replay the sensor log as a stream: readings per 10-minute window, 10-second watermark.

    Without ``drain``, windows still open wait for more records and a later run on the same ``work``.
    """
    return run_readings_per_window(spark, log_glob(data_dir, logs.SENSOR_LOG),
                                   work or new_work_dir(spark, "readings_per_window_stream"), drain=drain)


def run_distinct_vehicles_per_window(spark: SparkSession, source: str, work: str,
                                     size: str = FIVE_MINUTES, delay: dt.timedelta = WATERMARK_DELAY,
                                     drain: bool = True, max_files: int | None = None) -> DataFrame:
    """Distinct vehicles per window over a sensor log stream, each window written once."""
    job = WindowedAggregate(f"{work}/state", size, delay, distinct="vehicle_id",
                            distinct_type=T.IntegerType(), value_name="num_measures")
    return run_windowed(spark, source, work, job, ["window_start", "window_end", "num_measures"],
                     drain, max_files)


def distinct_vehicles_per_window_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                                        delay: dt.timedelta = WATERMARK_DELAY,
                                        drain: bool = True) -> DataFrame:
    """Replay the sensor log as a stream: distinct vehicles per 5-minute window.

    Without ``drain``, windows still open wait for more records and a later run on the same ``work``.
    """
    return run_distinct_vehicles_per_window(
        spark, log_glob(data_dir, logs.SENSOR_LOG),
        work or new_work_dir(spark, "distinct_vehicles_stream"), delay=delay, drain=drain)


# --- the table job, run continuously ---------------------------------------------------

def sensor_table(spark: SparkSession, data_dir: str) -> str:
    """The catalog table that carries the sensor log's own settings, such as its watermark delay."""
    name = name_for("sensor_log", data_dir)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                        for f in logs.LOG_SCHEMAS[logs.SENSOR_LOG].fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")
    return name


def run_usage_stats_table(spark: SparkSession, source: str, work: str, delay: dt.timedelta,
                          drain: bool = True, max_files: int | None = None) -> DataFrame:
    """Usage counts under the table rules; each closed window is emitted once, and upserted.

    The statistics table at ``<work>/table`` keeps the newest window of each category.
    """
    job = WindowedAggregate(f"{work}/state", TEN_MINUTES, delay, groups=["usage_category"],
                            group_types=[T.StringType()], value_name="vehicle_count",
                            prepare=lambda df: categorized(df, TABLE_RULES))
    table = statistics_table(spark, f"{work}/table")
    rows = run_windowed(spark, source, work, job,
                        ["usage_category", "vehicle_count", "window_start", "window_end"],
                        drain, max_files, also=lambda df, load: upsert_statistics(table, df, load))
    return labelled(rows)


def usage_stats_table_stream(spark: SparkSession, data_dir: str,
                             work: str | None = None) -> DataFrame:
    """The table job over the sensor log as a stream, with the sensor table's own watermark delay."""
    delay = to_timedelta(watermark_delay(spark, sensor_table(spark, data_dir), "10 seconds"))
    return run_usage_stats_table(spark, log_glob(data_dir, logs.SENSOR_LOG),
                                 work or new_work_dir(spark, "usage_stats_table_stream"), delay)


# --- usage statistics from the framed sensor log -----------------------------------

def _usage_job(work: str, delay: dt.timedelta) -> WindowedAggregate:
    return WindowedAggregate(f"{work}/state", TEN_MINUTES, delay,
                             groups=["usage_category"], group_types=[T.StringType()],
                             value_name="vehicle_count",
                             prepare=lambda df: categorized(df, STREAM_RULES),
                             cache_input=False)


def latest_reader_schema(registry: DataFrame, subject: str) -> str:
    """The newest registered schema of ``subject`` (one small registry read)."""
    row = (registry.filter(F.col("subject") == subject)
                   .orderBy(F.col("version").desc()).select("schema_json").first())
    if row is None:
        raise LookupError(f"no schema registered for {subject}")
    return row[0]


def generic_records(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Unkeyed records of statistics rows, under the value schema that the rows' own columns give.

    The category is required; other columns may be null.
    """
    row_type = T.StructType([T.StructField(f.name, f.dataType, f.name != "usage_category")
                             for f in rows.schema.fields])
    schema = value_schema_for(row_type, "vehicle_stats", "fleet.telemetry")
    return unkeyed_records(rows, schema, registered_id(rows.sparkSession, registry, schema))


def run_usage_stats(spark: SparkSession, source: str, registry: DataFrame, work: str,
                    keyed: bool = True, reader_json: str | None = None, zone: str = "UTC",
                    delay: dt.timedelta = WATERMARK_DELAY, drain: bool = True,
                    max_files: int | None = None) -> RecordLog:
    """The usage stream job: framed sensor records in, a statistics record log out.

    Undecodable records go to ``<work>/quarantine`` with their reason. The
    keyed form keys each record by its category under the registered
    statistics schema; the unkeyed form derives the value schema from the
    rows' columns and frames values with the id it is registered under.
    """
    reader = reader_json or SENSOR_READER_SCHEMA
    job = _usage_job(work, delay)
    job.partitions = log_partitions(spark, source, logs.RAW_LOG, SENSOR_TOPIC)
    log = RecordLog(f"{work}/log", STATS_TOPIC)
    if keyed:
        stats_json = registry.filter(F.col("schema_id") == STATS_SCHEMA_ID).select("schema_json").first()[0]

    def sink(closed: DataFrame, load: int) -> None:
        rows = closed.select("usage_category", F.col("vehicle_count").cast("bigint"),
                             stream_label("window_start", zone).alias("window_start"),
                             stream_label("window_end", zone).alias("window_end"))
        if keyed:
            records = keyed_records(rows, "usage_category", stats_json, STATS_SCHEMA_ID)
        else:
            records = generic_records(rows, registry)
        log.append(records, load)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quarantined = (batch.filter(F.col("reason").isNotNull())
                                .select("topic", "partition", "offset", "reason")
                                .dropDuplicates(["topic", "partition", "offset"]))
            write_load(quarantined, f"{work}/quarantine", batch_id)
            good = batch.filter(F.col("reason").isNull()).select(
                "vehicle_id", "engine_temperature", "average_rpm",
                F.col("timestamp").alias("rowtime"), "partition", "offset")
            job.process(good, batch_id, sink)
        finally:
            batch.unpersist()

    raw = stream_log(spark, source, logs.RAW_LOG, max_files).filter(F.col("topic") == SENSOR_TOPIC)
    decoded = decode_frames(raw, registry, reader)
    run_available(decoded, process, f"{work}/checkpoint")
    if drain:
        job.drain(spark, sink, DRAIN_LOAD)
    return log


def quarantined(spark: SparkSession, work: str) -> DataFrame:
    """Records a job set aside, each once however often it was delivered."""
    return read_loads(spark, f"{work}/quarantine").distinct()


def decoded_stats(spark: SparkSession, log: RecordLog, registry: DataFrame) -> DataFrame:
    """The statistics rows read back from the log's values."""
    stats_json = registry.filter(F.col("schema_id") == STATS_SCHEMA_ID).select("schema_json").first()[0]
    records = log.read(spark)
    decoded = decode_frames(records, registry, stats_json)
    keys = records.select("partition", "offset", "key")
    return decoded.join(keys, ["partition", "offset"])


def usage_stats_stream(spark: SparkSession, data_dir: str, work: str | None = None,
                       zone: str = "UTC") -> DataFrame:
    """The stream job: keyed statistics log from the framed sensor log, read back."""
    registry = logs.schema_registry(spark, data_dir)
    log = run_usage_stats(spark, log_glob(data_dir, logs.RAW_LOG), registry,
                          work or new_work_dir(spark, "usage_stats_stream"), keyed=True, zone=zone)
    return decoded_stats(spark, log, registry).select(
        "key", "usage_category", "vehicle_count", "window_start", "window_end")


def usage_stats_generic(spark: SparkSession, data_dir: str, work: str | None = None,
                        zone: str = "UTC") -> DataFrame:
    """The generic stream job: run-time schemas, unkeyed statistics log, read back."""
    registry = logs.schema_registry(spark, data_dir)
    reader = latest_reader_schema(registry, f"{SENSOR_TOPIC}-value")
    log = run_usage_stats(spark, log_glob(data_dir, logs.RAW_LOG), registry,
                          work or new_work_dir(spark, "usage_stats_generic"), keyed=False,
                          reader_json=reader, zone=zone)
    return decoded_stats(spark, log, registry).select(
        "usage_category", "vehicle_count", "window_start", "window_end")


def encode_stats_keyed(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The keyed statistics records (key, value) the stream job writes."""
    registry = logs.schema_registry(spark, data_dir)
    log = run_usage_stats(spark, log_glob(data_dir, logs.RAW_LOG), registry,
                          work or new_work_dir(spark, "encode_stats_keyed"), keyed=True)
    return log.read(spark).select("key", "value")


def encode_stats_unkeyed(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The unkeyed statistics records (null key, value) the generic job writes."""
    registry = logs.schema_registry(spark, data_dir)
    reader = latest_reader_schema(registry, f"{SENSOR_TOPIC}-value")
    log = run_usage_stats(spark, log_glob(data_dir, logs.RAW_LOG), registry,
                          work or new_work_dir(spark, "encode_stats_unkeyed"), keyed=False,
                          reader_json=reader)
    return log.read(spark).select("key", "value")


# --- typed location records ------------------------------------------------------------

def run_location_select(spark: SparkSession, source: str, registry: DataFrame, work: str,
                        max_files: int | None = None) -> DataFrame:
    """Decode the framed location log from its earliest offset into typed rows.

    Files may arrive in any order. Copies of a record are identical, so they are removed when the
    rows are read back.

    Carries a 10-second watermark on the record time for event-time
    consumers; nothing here is stateful, so no record is dropped by it.
    """
    out, quarantine = f"{work}/out", f"{work}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_load(batch.filter(F.col("reason").isNotNull())
                            .select("topic", "partition", "offset", "reason"), quarantine, batch_id)
            write_load(batch.filter(F.col("reason").isNull()).select(
                "vehicle_id", F.col("location.latitude").alias("latitude"),
                F.col("location.longitude").alias("longitude"),
                F.timestamp_millis("ts").alias("ts"), F.col("timestamp").alias("rowtime"),
                "partition", "offset"), out, batch_id)
        finally:
            batch.unpersist()

    raw = (stream_log(spark, source, logs.RAW_LOG, max_files)
           .filter(F.col("topic") == LOCATION_TOPIC)
           .withWatermark("timestamp", "10 seconds"))
    decoded = decode_frames(raw, registry, LOCATION_READER_SCHEMA)
    run_available(decoded, process, f"{work}/checkpoint")
    return read_loads(spark, out).distinct()


def sample_select_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The stream sample job: typed rows of the framed location log."""
    return run_location_select(spark, log_glob(data_dir, logs.RAW_LOG),
                               logs.schema_registry(spark, data_dir),
                               work or new_work_dir(spark, "sample_select_stream"))


# --- running description counts ------------------------------------------------

def run_description_counts(spark: SparkSession, source: str, work: str,
                           max_files: int | None = None) -> DataFrame:
    """Running total and distinct vehicle counts of a description log, in any order of delivery.

    Spark's state store remembers the records counted and each vehicle's count. Every micro-batch
    emits the counts that changed; a vehicle's newest count is its greatest.
    """
    out = f"{work}/out"
    counts = (stream_log(spark, source, logs.DESCRIPTION_LOG, max_files)
              .dropDuplicates(["partition", "offset"])
              .filter(F.col("vehicle_id").isNotNull())
              .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("records")))
    run_available(counts, lambda batch, load: write_load(batch, out, load), f"{work}/checkpoint",
                  output_mode="update")
    changes = read_loads(spark, out, T.StructType([T.StructField("vehicle_id", T.IntegerType()),
                                                   T.StructField("records", T.LongType())]))
    newest = changes.groupBy("vehicle_id").agg(F.max("records").alias("records"))
    return newest.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("total"),
                      F.count(F.lit(1)).cast("bigint").alias("unique"))


def description_running_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Replay the description log as a stream; return the final revision of the running counts."""
    return run_description_counts(spark, log_glob(data_dir, logs.DESCRIPTION_LOG),
                                  work or new_work_dir(spark, "description_running_counts"))


# --- continuous joins ----------------------------------------------------------

def _joined_logs(spark: SparkSession, positions: str, descriptions: str,
                 max_files: int | None = None) -> DataFrame:
    return stream_logs(spark, {logs.POSITION_LOG: positions, logs.DESCRIPTION_LOG: descriptions},
                       max_files)


def _history(where: str) -> LoadPartitionedAppendTable:
    return LoadPartitionedAppendTable(name_for("location_detailed", where), where,
                                      schemas.LOCATION_DETAILED, "vehicle_id", 5)


def _append_pairs(table: LoadPartitionedAppendTable, work: str) -> Callable[[DataFrame, int], None]:
    """A step that joins a micro-batch to all earlier records and appends its pairs to ``table``."""
    join = PairJoin(f"{work}/joined")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table.write_load(flat(join.pairs(batch, batch_id)), batch_id, required=DETAILED_COLUMNS)
        finally:
            batch.unpersist()

    return process


def run_location_detailed(spark: SparkSession, positions: str, descriptions: str, work: str,
                          max_files: int | None = None) -> DataFrame:
    """Append each joined pair once into the five-bucket history; resumable from the checkpoint.

    A run's pairs appear in the table when the whole run has succeeded. A null in a required column
    fails the run, and the table gains no rows.
    """
    table, staged = _history(f"{work}/table"), _history(f"{work}/staged")
    run_available(_joined_logs(spark, positions, descriptions, max_files),
                  _append_pairs(staged, work), f"{work}/checkpoint")
    table.publish(spark, staged)
    return table.read(spark)


def follow_location_detailed(spark: SparkSession, positions: str, descriptions: str, work: str,
                             every: str = "10 seconds", max_files: int | None = None
                             ) -> tuple[StreamingQuery, LoadPartitionedAppendTable]:
    """Keep the history up to date until the returned query is stopped.

    The table gains each micro-batch's pairs at once or, if a required column is null, not at all;
    the query then ends with that error. Started again with the same ``work``, it goes on where it
    stopped.
    """
    table = _history(f"{work}/table")
    table.create_if_absent(spark)
    return run_on(_joined_logs(spark, positions, descriptions, max_files),
                  _append_pairs(table, work), f"{work}/checkpoint", every), table


def location_detailed_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Replay both logs as streams into the enriched history; return the table."""
    return run_location_detailed(spark, log_glob(data_dir, logs.POSITION_LOG),
                                 log_glob(data_dir, logs.DESCRIPTION_LOG),
                                 work or new_work_dir(spark, "location_detailed_stream"))


def run_location_latest(spark: SparkSession, positions: str, descriptions: str, work: str,
                        max_files: int | None = None) -> DataFrame:
    """Keep the latest position and driver of each vehicle in a three-bucket table; resumable.

    A vehicle's newest pair joins its newest position to its newest description. So each log is a
    stream of its own that keeps one row per vehicle and micro-batch, and the pairs are joined once
    both have been read. A null in a required column of any pair fails the run, and the table gains
    no rows.
    """
    newest = []
    for name, source, reduce in ((logs.POSITION_LOG, positions, newest_positions),
                                 (logs.DESCRIPTION_LOG, descriptions, newest_descriptions)):
        stream, out = stream_log(spark, source, name, max_files), f"{work}/{name}"
        run_available(stream, lambda batch, load: write_load(reduce(batch), out, load),
                      f"{work}/checkpoint/{name}")
        schema = reduce(spark.createDataFrame([], logs.LOG_SCHEMAS[name])).schema
        newest.append(read_loads(spark, out, schema).groupBy("vehicle_id").agg(
            F.max("newest").alias("newest"), F.bool_or("nulls").alias("nulls")))
    table = latest_table(spark, f"{work}/table")
    upsert_latest_pairs(table, *newest)
    return table.snapshot(spark)


def location_latest_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Replay both logs as streams into the latest table; return its current rows."""
    return run_location_latest(spark, log_glob(data_dir, logs.POSITION_LOG),
                               log_glob(data_dir, logs.DESCRIPTION_LOG),
                               work or new_work_dir(spark, "location_latest_stream"))


# --- DuckDB forms: the final output of a complete replay ----------------------------

_WATERMARKED_READINGS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", vehicle_id, rowtime FROM sensor_readings),
m AS (
  SELECT *, make_timestamp(epoch_us(max(rowtime) OVER (PARTITION BY "partition" ORDER BY "offset"
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) - INTERVAL 10 SECOND AS wm
  FROM r
)
"""

READINGS_PER_WINDOW_STREAM_SQL = _WATERMARKED_READINGS_SQL + """
, w AS (SELECT *, make_timestamp((epoch_us(rowtime) // 600000000) * 600000000) AS ws FROM m)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS reading_count
FROM w WHERE wm IS NULL OR ws + INTERVAL 10 MINUTE > wm
GROUP BY ws
"""

DISTINCT_VEHICLES_PER_WINDOW_STREAM_SQL = _WATERMARKED_READINGS_SQL + """
, w AS (SELECT *, make_timestamp((epoch_us(rowtime) // 300000000) * 300000000) AS ws FROM m)
SELECT ws AS window_start, ws + INTERVAL 5 MINUTE AS window_end, count(DISTINCT vehicle_id) AS num_measures
FROM w WHERE wm IS NULL OR ws + INTERVAL 5 MINUTE > wm
GROUP BY ws
"""

DESCRIPTION_RUNNING_COUNTS_SQL = """
SELECT count(vehicle_id) AS total, count(DISTINCT vehicle_id) AS "unique"
FROM (SELECT DISTINCT * FROM vehicle_descriptions)
"""


# --- numbering on a stream -------------------------------------------------------

PAIR_ORDER_COLUMNS = ["event_time", "p_partition", "p_offset", "d_partition", "d_offset"]
PENDING = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("vehicle_id", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("driver_name", T.StringType()),
    T.StructField("license_plate", T.StringType()),
    T.StructField("p_partition", T.IntegerType()),
    T.StructField("p_offset", T.LongType()),
    T.StructField("d_partition", T.IntegerType()),
    T.StructField("d_offset", T.LongType()),
])
NUMBERED = T.StructType([T.StructField("number", T.LongType()), *PENDING.fields[:6]])
PROGRESS = T.StructType([
    T.StructField("released", T.LongType()),
    T.StructField("release_point", T.TimestampType()),
])
SIDE_MARKS = T.StructType([
    T.StructField("log", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("newest", T.TimestampType()),
])


def _release(rows: DataFrame, released: int, out: str, load: int) -> int:
    """Number ``rows`` after the ``released`` rows already numbered; write them as one load."""
    numbered = number_rows(rows, PAIR_ORDER_COLUMNS)
    numbered = numbered.withColumn("number", F.col("number") + F.lit(released))
    write_load(numbered.select(*NUMBERED.fieldNames()), out, load)
    return rows.count()


def run_row_number_stream(spark: SparkSession, positions: str, descriptions: str, work: str,
                          delay: dt.timedelta = WATERMARK_DELAY, drain: bool = True,
                          max_files: int | None = None) -> DataFrame:
    """Number joined pairs 1..N in event-time order as they stream in.

    Pairs wait in state until no record in time can form an earlier one: until every partition of
    both logs has been read past them, plus ``delay``. Each released group is numbered after the
    rows released before it. A pair behind the released point, whose record came late, can't be
    placed any more; it goes to ``<work>/late`` without a number. Once the logs are complete, the
    pairs still waiting are released.
    """
    state = BatchState(f"{work}/state")
    out, late = f"{work}/out", f"{work}/late"
    expected = {(log, p) for path, log in ((positions, logs.POSITION_LOG),
                                           (descriptions, logs.DESCRIPTION_LOG))
                for p in log_partitions(spark, path, log)}
    join = PairJoin(f"{work}/joined")

    def progress(before: int) -> tuple[int, object]:
        row = state.read(spark, "progress", PROGRESS, before).first()
        return (0, None) if row is None else (row.released, row.release_point)

    def process(batch: DataFrame, batch_id: int) -> None:
        released, release_point = progress(batch_id)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        rows = join.pairs(batch, batch_id).select(
            F.greatest("p_rowtime", "d_rowtime").alias("event_time"), "vehicle_id",
            F.col("location.latitude").alias("latitude"), F.col("location.longitude").alias("longitude"),
            "driver_name", "license_plate", "p_partition", "p_offset", "d_partition", "d_offset")
        if release_point is not None:
            write_load(rows.filter(F.col("event_time") <= F.lit(release_point)), late, batch_id)
            rows = rows.filter(F.col("event_time") > F.lit(release_point))
        # One row per log partition, whether or not its records found a partner.
        marks = state.read(spark, "sides", SIDE_MARKS, batch_id).unionByName(
            batch.select("log", "partition", F.col("rowtime").alias("newest")))
        newest = {(r.log, r.partition): r.newest for r in
                  marks.groupBy("log", "partition").agg(F.max("newest").alias("newest")).collect()}
        pending = state.read(spark, "pending", PENDING, batch_id).unionByName(rows)
        pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
        left = pending
        if newest and not expected - newest.keys():
            mark = min(newest.values()) - delay
            if release_point is None or mark > release_point:
                due = pending.filter(F.col("event_time") <= F.lit(mark))
                released += _release(due, released, out, batch_id)
                left = pending.filter(F.col("event_time") > F.lit(mark))
                release_point = mark
        state.write(left, "pending", batch_id)
        state.write(spark.createDataFrame([(*k, v) for k, v in newest.items()], SIDE_MARKS),
                    "sides", batch_id)
        state.write(spark.createDataFrame([(released, release_point)], PROGRESS),
                    "progress", batch_id)
        pending.unpersist()
        batch.unpersist()

    run_available(_joined_logs(spark, positions, descriptions, max_files), process,
                  f"{work}/checkpoint")
    if drain:
        last = state.latest_version(spark, "pending")
        if last is not None:
            released = progress(last + 1)[0]
            rest = state.read(spark, "pending", PENDING, last + 1)
            _release(rest, released, out, DRAIN_LOAD)
    return read_loads(spark, out, NUMBERED).select(*NUMBERED.fieldNames())


def row_number_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Replay both logs as streams and number the joined pairs as the watermark passes them."""
    return run_row_number_stream(spark, log_glob(data_dir, logs.POSITION_LOG),
                                 log_glob(data_dir, logs.DESCRIPTION_LOG),
                                 work or new_work_dir(spark, "row_number_stream"))


# --- a stream that starts at the log's end ---------------------------------------------

def run_from_latest(spark: SparkSession, source: str, work: str, name: str = logs.DESCRIPTION_LOG,
                    max_files: int | None = None) -> DataFrame:
    """Stream only records appended after the first start; restarts keep that start.

    At first start the last offset of every partition is saved under the
    work folder; the stream then keeps records past those offsets (and
    every record of partitions that appeared later). Re-delivered records
    are identical and removed when the rows are read back.
    """
    starts = StartOffsets(f"{work}/state")
    start = starts.load_or_record(spark.read.schema(logs.LOG_SCHEMAS[name]).parquet(source))
    out = f"{work}/out"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_load(batch.select("vehicle_id", "driver_name", "license_plate",
                                F.col("rowtime").alias("ts"), "partition", "offset"), out, batch_id)

    stream = starts.after_start(stream_log(spark, source, name, max_files), start)
    run_available(stream, process, f"{work}/checkpoint")
    schema = T.StructType([T.StructField("vehicle_id", T.IntegerType()),
                           T.StructField("driver_name", T.StringType()),
                           T.StructField("license_plate", T.StringType()),
                           T.StructField("ts", T.TimestampType()),
                           T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType())])
    return read_loads(spark, out, schema).distinct().drop("partition", "offset")
