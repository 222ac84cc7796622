"""Tables kept current while the fleet drives, and readers that follow their changes.

Each job reads several logs as one stream. A micro-batch is reduced to one row per vehicle and merged
into a table of the newest record of each log, so arrival order, copies and restarts don't matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetstream import schemas
from fleetstream.functions.status import engine_status
from fleetstream.operators.numbering import number_rows
from fleetstream.plans.locations import DETAILED_COLUMNS, PAIR_ORDER
from fleetstream.session import name_for, new_work_dir
from fleetstream.sinks.tables import LOAD_COLUMN, NewestTable, UpsertTable
from fleetstream.sources import logs
from fleetstream.sources.offsets import StartOffsets
from fleetstream.streaming.sources import log_glob, stream_logs
from fleetstream.streaming.windowed import run_available, run_on

#: What the board keeps of each log's newest record.
BOARD = {
    logs.POSITION_LOG: ["location"],
    logs.SENSOR_LOG: ["engine_temperature", "average_rpm"],
    logs.DESCRIPTION_LOG: ["driver_name", "license_plate"],
}
PLACE = ["rowtime", "partition", "offset"]


def _newest(name: str) -> Column:
    """The newest record of one log in a group of ``stream_logs`` records."""
    return F.max(F.when(F.col("log") == name, F.struct(*PLACE, *BOARD[name]))).alias(name)


def _newest_table(where: str, names: list[str], more: tuple[T.StructField, ...] = ()) -> NewestTable:
    fields = [T.StructField("vehicle_id", T.IntegerType())]
    for name in names:
        log = logs.LOG_SCHEMAS[name]
        fields.append(T.StructField(name, T.StructType([log[c] for c in (*PLACE, *BOARD[name])])))
    return NewestTable(name_for("newest", where), where, T.StructType([*fields, *more]),
                       "vehicle_id", 8)


# --- the dispatcher's board ----------------------------------------------------------

def board_rows(spark: SparkSession, table: NewestTable) -> DataFrame:
    """The board as it stands: one row for each vehicle found in any log."""
    position, reading = F.col(logs.POSITION_LOG), F.col(logs.SENSOR_LOG)
    return table.snapshot(spark).select(
        "vehicle_id", position["location"]["latitude"].alias("latitude"),
        position["location"]["longitude"].alias("longitude"),
        position["rowtime"].alias("position_time"), f"{logs.SENSOR_LOG}.engine_temperature",
        f"{logs.SENSOR_LOG}.average_rpm",
        engine_status(reading["engine_temperature"]).alias("engine_status"),
        reading["rowtime"].alias("reading_time"), f"{logs.DESCRIPTION_LOG}.driver_name",
        f"{logs.DESCRIPTION_LOG}.license_plate")


def _board(spark: SparkSession, data_dir: str, work: str, max_files: int | None):
    table = _newest_table(f"{work}/board", list(BOARD))
    table.create_if_absent(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.add(logs.spread(batch.where("vehicle_id IS NOT NULL")).groupBy("vehicle_id").agg(
            *map(_newest, BOARD)), batch_id)

    paths = {name: log_glob(data_dir, name) for name in BOARD}
    return table, stream_logs(spark, paths, max_files), process


def fleet_board_live(spark: SparkSession, data_dir: str, work: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Latest position, engine status and driver of every vehicle, once all three logs are read.

    Values are those of each log's newest record, nulls included.
    """
    work = work or new_work_dir(spark, "fleet_board")
    table, stream, process = _board(spark, data_dir, work, max_files)
    run_available(stream, process, f"{work}/checkpoint")
    return board_rows(spark, table)


def follow_fleet_board(spark: SparkSession, data_dir: str, work: str, every: str = "10 seconds",
                       max_files: int | None = None) -> tuple[StreamingQuery, NewestTable]:
    """Keep the board current until the returned query is stopped; ``board_rows`` reads the table."""
    table, stream, process = _board(spark, data_dir, work, max_files)
    return run_on(stream, process, f"{work}/checkpoint", every), table


FLEET_BOARD_LIVE_SQL = """
WITH p AS (SELECT vehicle_id, max({'t': rowtime, 'p': "partition", 'o': "offset", 'l': location}) AS v
           FROM vehicle_positions GROUP BY vehicle_id),
s AS (SELECT vehicle_id, max({'t': rowtime, 'p': "partition", 'o': "offset", 'd': engine_temperature,
                              'r': average_rpm}) AS v FROM sensor_readings GROUP BY vehicle_id),
d AS (SELECT vehicle_id, max({'t': rowtime, 'p': "partition", 'o': "offset", 'n': driver_name,
                              'l': license_plate}) AS v
      FROM vehicle_descriptions WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id)
SELECT vehicle_id, p.v.l.latitude, p.v.l.longitude, make_timestamp(epoch_us(p.v.t)), s.v.d, s.v.r,
       CASE WHEN s.v.d > 240 THEN 'DANGER' WHEN s.v.d > 220 THEN 'WARNING'
            WHEN s.v.d IS NOT NULL THEN 'OK' END,
       make_timestamp(epoch_us(s.v.t)), d.v.n, d.v.l
FROM p FULL JOIN s USING (vehicle_id) FULL JOIN d USING (vehicle_id)
"""


# --- following the latest-location table ----------------------------------------------

#: When the follower of ``location_latest_changes`` starts, unless told otherwise.
FOLLOWED_FROM = dt.datetime(2026, 3, 4, tzinfo=dt.timezone.utc)

_SIDES = [logs.POSITION_LOG, logs.DESCRIPTION_LOG]
_NULLS = tuple(T.StructField(f"{name}_null", T.BooleanType()) for name in _SIDES)


class FollowedTable(UpsertTable):
    """The latest-location table, whose rows also carry their place in its own change log.

    ``partition`` is the row's bucket. Offsets rise with every change to the table, so they rise in
    each partition as well. Writers don't set either.
    """

    def __init__(self, where: str):
        offset = T.StructField("offset", T.LongType())
        super().__init__(name_for("location_latest", where), where,
                         T.StructType([*schemas.LOCATION_DETAILED.fields, offset]), "vehicle_id",
                         T.StructType([*PAIR_ORDER.fields, offset]), 3)

    def change(self, rows: DataFrame, load_id: int) -> None:
        """Upsert one row per vehicle, each as a change of its own."""
        spark = rows.sparkSession
        self.create_if_absent(spark)
        last = spark.table(self.name).where(F.col(LOAD_COLUMN) < load_id).agg(F.max("offset")).first()[0]
        numbered = number_rows(rows, ["vehicle_id"], "offset").withColumn(
            "offset", F.col("offset") + (last or 0))
        self.upsert(numbered, F.struct(*self.order.fieldNames()), load_id, required=DETAILED_COLUMNS)

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every change still stored, with its ``partition`` and ``offset``."""
        self.create_if_absent(spark)
        place = F.pmod(F.hash(self.key), F.lit(self.buckets)).cast("int")
        return spark.table(self.name).select(*DETAILED_COLUMNS, place.alias("partition"), "offset")


def _sides(records: DataFrame, start: dt.datetime) -> DataFrame:
    """Per vehicle: the newest record of each log, whether any lacks a value, and if any is new."""
    lacks = {logs.POSITION_LOG: F.col("location.latitude").isNull() | F.col("location.longitude").isNull(),
             logs.DESCRIPTION_LOG: F.col("driver_name").isNull() | F.col("license_plate").isNull()}
    return logs.spread(records.where("vehicle_id IS NOT NULL")).groupBy("vehicle_id").agg(
        *map(_newest, _SIDES),
        *(F.max(F.when(F.col("log") == name, null)).alias(f"{name}_null") for name, null in lacks.items()),
        F.bool_or(F.col("rowtime") >= F.lit(start)).alias("recent"))


def _apply(table: FollowedTable, sides: NewestTable, news: DataFrame, load_id: int) -> None:
    """Merge one load's newest records into ``sides`` and write the rows it changed to ``table``.

    A row changes with every record from the start on, and with a late one if that is its newest.
    """
    spark = news.sparkSession
    known = sides.snapshot(spark, before=load_id)
    kept = [f.name for f in sides.schema.fields if f.name != "vehicle_id"]
    both = news.alias("n").join(known.alias("k"), "vehicle_id", "left")
    newer = F.col("recent")
    for name in _SIDES:
        newer = newer | F.coalesce(F.col(f"n.{name}") > F.col(f"k.{name}"),
                                   F.col(f"n.{name}").isNotNull())
    position, description = (F.col(name) for name in _SIDES)
    merged = both.where(newer).select("vehicle_id", *(
        F.greatest(f"n.{c}", f"k.{c}").alias(c) for c in kept)).where(
        position.isNotNull() & description.isNotNull())
    msg = "NOT NULL constraint violated: a joined pair has a null column in location_latest"
    nulls = F.greatest(*(f.name for f in _NULLS))
    table.change(merged.select(
        F.when(nulls, F.raise_error(F.lit(msg))).otherwise(F.col("vehicle_id")).alias("vehicle_id"),
        position["location"]["latitude"].alias("latitude"),
        position["location"]["longitude"].alias("longitude"),
        f"{logs.DESCRIPTION_LOG}.driver_name", f"{logs.DESCRIPTION_LOG}.license_plate",
        *(side[c].alias(f"{letter}_{c}") for letter, side in (("p", position), ("d", description))
          for c in PLACE)), load_id)
    sides.add(news, load_id)


def run_latest_changes(spark: SparkSession, positions: str, descriptions: str, work: str,
                       start: dt.datetime = FOLLOWED_FROM, max_files: int | None = None) -> DataFrame:
    """Load the latest-location table, then follow it from its latest position.

    Records before ``start`` are loaded first. The table's position then is where the follower
    starts, and stays so when the job is run again on the same ``work`` folder to take in more
    records. Returns each vehicle's last change since, with its ``partition`` and ``offset``.
    """
    table, follower = FollowedTable(f"{work}/table"), StartOffsets(f"{work}/follower")
    sides = _newest_table(f"{work}/sides", _SIDES, _NULLS)
    paths = {logs.POSITION_LOG: positions, logs.DESCRIPTION_LOG: descriptions}
    if not follower.recorded(spark):
        first = None
        for name, path in paths.items():
            log = spark.read.schema(logs.LOG_SCHEMAS[name]).parquet(path).where(
                F.col("rowtime") < F.lit(start)).withColumn("log", F.lit(name))
            first = log if first is None else first.unionByName(log, allowMissingColumns=True)
        _apply(table, sides, _sides(first, start), 0)
    began = follower.load_or_record(table.changes(spark))

    def process(batch: DataFrame, batch_id: int) -> None:
        news = _sides(batch, start).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _apply(table, sides, news, batch_id + 1)
        finally:
            news.unpersist()

    run_available(stream_logs(spark, paths, max_files), process, f"{work}/checkpoint")
    since = follower.after_start(table.changes(spark), began)
    values = ["driver_name", "license_plate", "partition", "offset"]
    return since.groupBy("vehicle_id").agg(F.max_by(F.struct(*values), "offset").alias("last")).select(
        "vehicle_id", "last.driver_name", "last.license_plate",
        F.col("last.partition").cast("long").alias("partition"), "last.offset")


def location_latest_changes(spark: SparkSession, data_dir: str, start: dt.datetime = FOLLOWED_FROM,
                            work: str | None = None) -> DataFrame:
    """Vehicles whose row in the latest-location table is written after ``start``."""
    return run_latest_changes(spark, log_glob(data_dir, logs.POSITION_LOG),
                              log_glob(data_dir, logs.DESCRIPTION_LOG),
                              work or new_work_dir(spark, "location_latest_changes"), start)
