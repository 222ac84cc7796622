"""Engine-usage statistics of the table job, and the reading-level views behind them.

The table job counts sensor readings per 10-minute window and usage
category. It is written as one scan and one aggregate grouped by window and
category, instead of one filtered scan per category followed by a union:
the result is the same (an empty category gives no row either way) and the
log is read once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.functions.timefmt import table_label
from fleetstream.functions.usage import TABLE_RULES, STREAM_RULES, UsageRules, rules_named, usage_category
from fleetstream.operators.windows import TEN_MINUTES, count_per_window, tumbling
from fleetstream.schemas import VEHICLE_STATS
from fleetstream.session import checkpoint_root, name_for, new_work_dir
from fleetstream.sinks.tables import UpsertTable
from fleetstream.sources import logs


def categorized(readings: DataFrame, rules: UsageRules | str) -> DataFrame:
    """Readings with their ``usage_category``; those matching no rule are dropped."""
    return (readings.withColumn("usage_category", usage_category(rules))
                    .filter(F.col("usage_category").isNotNull()))


def categorized_records(raw: DataFrame, rules: UsageRules | str,
                        keep: tuple[str, ...] = ("rowtime",)) -> DataFrame:
    """One row per categorized record of the raw sensor log.

    Copies of a record are identical rows, so the category is computed and
    uncategorized readings are dropped before copies are removed: the
    shuffle that removes them carries only the position, ``keep`` and the
    category of counted readings.
    """
    rows = categorized(raw.select("partition", "offset", *keep, "engine_temperature", "average_rpm"),
                       rules)
    return logs.distinct_records(rows.select("partition", "offset", *keep, "usage_category"))


def usage_counts(readings: DataFrame, rules: UsageRules | str,
                 size: str = TEN_MINUTES) -> DataFrame:
    """Readings per window and category: window_start, window_end, usage_category, vehicle_count.

    ``readings`` holds one row per record. ``vehicle_count`` counts
    readings, not vehicles. Categories with no reading in a window give no row.
    """
    return count_per_window(categorized(readings, rules), size,
                            by=["usage_category"], name="vehicle_count")


def log_usage_counts(raw: DataFrame, rules: UsageRules | str, size: str = TEN_MINUTES) -> DataFrame:
    """``usage_counts`` over a raw sensor log that may hold copies of records."""
    return count_per_window(categorized_records(raw, rules), size,
                            by=["usage_category"], name="vehicle_count")


def labelled(counts: DataFrame, *more: F.Column) -> DataFrame:
    """Statistics rows with 12-hour UTC window labels, formatted last, and ``more`` columns."""
    return counts.select(
        "usage_category",
        F.col("vehicle_count").cast("bigint").alias("vehicle_count"),
        table_label("window_start").alias("window_start"),
        table_label("window_end").alias("window_end"), *more)


WINDOW_ORDER = T.StructType([T.StructField("window_start", T.TimestampType())])


def statistics_table(spark: SparkSession, location: str | None = None) -> UpsertTable:
    """The table job's target: keyed on usage_category, one bucket."""
    where = location or new_work_dir(spark, "vehicle_stats")
    return UpsertTable(name_for("vehicle_stats", where), where, VEHICLE_STATS,
                       "usage_category", WINDOW_ORDER, 1)


def upsert_statistics(table: UpsertTable, counts: DataFrame, load: int) -> None:
    """Write window counts into the statistics table; each category's newest window wins.

    Windows are ordered by their start time, not their label, which repeats every twelve hours.
    """
    rows = labelled(counts, F.col("window_start").alias("_start"))
    table.upsert(rows, F.struct(F.col("_start").alias("window_start")), load)


def usage_stats_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every statistics row the table job emits: table rules, 12-hour labels.

    The rows also go into the statistics table (at ``target``, or in a work folder). The log is
    counted once for both.
    """
    checkpoint_root(spark)
    counts = log_usage_counts(logs.read_log(spark, data_dir, logs.SENSOR_LOG), TABLE_RULES).checkpoint()
    table = statistics_table(spark, target)
    upsert_statistics(table, counts, table.next_load_id(spark))
    return labelled(counts)


def usage_stats_latest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """What the table job's target holds: per category, the newest window with readings.

    Loading the same input again leaves the table unchanged.
    """
    where = target or new_work_dir(spark, "vehicle_stats")
    usage_stats_table(spark, data_dir, where)
    return statistics_table(spark, where).snapshot(spark)


def usage_stats_retention(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                          retention: dt.timedelta = dt.timedelta(days=2)) -> DataFrame:
    """Statistics rows whose window ended within ``retention`` before ``as_of``.

    The window end is compared as a time before labels are formatted.
    ``as_of`` defaults to the sensor log's latest record time.
    """
    raw = logs.read_log(spark, data_dir, logs.SENSOR_LOG)
    if as_of is None:
        as_of = raw.agg(F.max("rowtime")).first()[0]
    counts = log_usage_counts(raw, TABLE_RULES)
    kept = counts.filter(F.col("window_end") >= F.lit(as_of - retention))
    return labelled(kept)


def usage_category_per_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading labelled under both rule sets (null where no rule holds)."""
    readings = logs.sensor_readings(spark, data_dir)
    return readings.select(
        "partition", "offset", "vehicle_id", "rowtime",
        usage_category(TABLE_RULES).alias("table_category"),
        usage_category(STREAM_RULES).alias("stream_category"))


def readings_per_window(spark: SparkSession, data_dir: str, size: str = TEN_MINUTES) -> DataFrame:
    """Readings per unkeyed window, with the window's bounds."""
    raw = logs.read_log(spark, data_dir, logs.SENSOR_LOG)
    records = logs.distinct_records(raw.select("partition", "offset", "rowtime"))
    return count_per_window(records, size, name="reading_count")


def distinct_vehicles_per_usage_window(spark: SparkSession, data_dir: str,
                                       rules: str = "table",
                                       size: str = TEN_MINUTES) -> DataFrame:
    """Distinct vehicles and readings per window and usage category.

    Shows how many vehicles stand behind the reading counts of the usage
    jobs; ``num_vehicles <= readings`` always.
    """
    records = categorized_records(logs.spread(logs.read_log(spark, data_dir, logs.SENSOR_LOG)),
                                  rules_named(rules), keep=("rowtime", "vehicle_id"))
    w = tumbling("rowtime", size)
    out = (records.groupBy(w.alias("w"), "usage_category")
           .agg(F.count_distinct("vehicle_id").alias("num_vehicles"),
                F.count(F.lit(1)).alias("readings")))
    return out.select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"),
                      "usage_category", "num_vehicles", "readings")


#: DuckDB form of the table job's counts, written as one filtered branch per
#: category combined with UNION ALL, so it checks the single grouped aggregate. Gives
#: (usage_category, ws = window start, vehicle_count).
_TABLE_COUNTS_CTE = """
r AS (
  SELECT DISTINCT "partition", "offset", engine_temperature AS t, average_rpm AS rpm,
         make_timestamp((epoch_us(rowtime) // 600000000) * 600000000) AS ws
  FROM sensor_readings
), c AS (
  SELECT 'HIGH' AS usage_category, ws FROM r WHERE rpm >= 4750 AND t >= 240
  UNION ALL
  SELECT 'NORMAL', ws FROM r WHERE (rpm > 4000 AND rpm < 4750) OR (t > 200 AND t < 240)
  UNION ALL
  SELECT 'LOW', ws FROM r WHERE rpm <= 4000 AND t <= 200
), counts AS (
  SELECT usage_category, ws, count(*) AS vehicle_count FROM c GROUP BY usage_category, ws
)
"""

_LABELS = """usage_category, vehicle_count,
       strftime(ws, '%Y_%m_%d_%I_%M_%S') AS window_start,
       strftime(ws + INTERVAL 10 MINUTE, '%Y_%m_%d_%I_%M_%S') AS window_end"""

USAGE_STATS_TABLE_SQL = f"WITH {_TABLE_COUNTS_CTE} SELECT {_LABELS} FROM counts"

USAGE_STATS_LATEST_SQL = f"""WITH {_TABLE_COUNTS_CTE}
SELECT {_LABELS} FROM counts
QUALIFY row_number() OVER (PARTITION BY usage_category ORDER BY ws DESC) = 1
"""

USAGE_STATS_RETENTION_SQL = f"""WITH {_TABLE_COUNTS_CTE}
SELECT {_LABELS} FROM counts
WHERE ws + INTERVAL 10 MINUTE >= (SELECT make_timestamp(epoch_us(max(rowtime))) FROM sensor_readings)
                                 - INTERVAL 2 DAY
"""

USAGE_CATEGORY_PER_READING_SQL = """
SELECT DISTINCT "partition", "offset", vehicle_id, make_timestamp(epoch_us(rowtime)) AS rowtime,
  CASE WHEN average_rpm >= 4750 AND engine_temperature >= 240 THEN 'HIGH'
       WHEN (average_rpm > 4000 AND average_rpm < 4750) OR (engine_temperature > 200 AND engine_temperature < 240) THEN 'NORMAL'
       WHEN average_rpm <= 4000 AND engine_temperature <= 200 THEN 'LOW' END AS table_category,
  CASE WHEN average_rpm > 4750 AND engine_temperature > 240 THEN 'HIGH'
       WHEN (average_rpm > 4000 AND average_rpm <= 4750) OR (engine_temperature > 200 AND engine_temperature <= 240) THEN 'NORMAL'
       WHEN average_rpm <= 4000 AND engine_temperature <= 200 THEN 'LOW' END AS stream_category
FROM sensor_readings
"""

READINGS_PER_WINDOW_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset",
         make_timestamp((epoch_us(rowtime) // 600000000) * 600000000) AS ws
  FROM sensor_readings
)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS reading_count
FROM r GROUP BY ws
"""

DISTINCT_VEHICLES_PER_USAGE_WINDOW_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset", vehicle_id,
         make_timestamp((epoch_us(rowtime) // 600000000) * 600000000) AS ws,
         CASE WHEN average_rpm >= 4750 AND engine_temperature >= 240 THEN 'HIGH'
              WHEN (average_rpm > 4000 AND average_rpm < 4750) OR (engine_temperature > 200 AND engine_temperature < 240) THEN 'NORMAL'
              WHEN average_rpm <= 4000 AND engine_temperature <= 200 THEN 'LOW' END AS usage_category
  FROM sensor_readings
)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, usage_category,
       count(DISTINCT vehicle_id) AS num_vehicles, count(*) AS readings
FROM r WHERE usage_category IS NOT NULL GROUP BY ws, usage_category
"""

