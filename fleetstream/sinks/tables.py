"""Target tables: bucketed append tables and keyed upsert tables.

Both are Parquet catalog tables created on first use (``CREATE TABLE IF NOT
EXISTS``) and hash-bucketed on their key, so equal keys share a bucket file
and later reads grouped or joined on the key skip the shuffle.

An upsert table is stored as a change log: each load writes its rows,
already reduced to one per key, into its own ``_load`` partition, with the
ordering value that decides which row is newest. The current table is the
newest row per key over all loads. Writing a load again overwrites only its
own partition, so a repeated load (a replayed micro-batch) changes nothing.
Because the change log is bucketed on the key, the snapshot is computed
bucket by bucket without a shuffle. Before a load is written, earlier ones
are folded into one if there are many (``fold_loads``), so a snapshot reads
a bounded number of them however long a job has run.

Spark's Parquet tables accept nulls in NOT NULL columns, so required columns
are checked in the write itself: a null raises an error inside the job,
the job fails, and the commit protocol leaves the target without new files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COLUMN = "_load"
ORDER_COLUMN = "_order"


def require_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Fail the job that evaluates ``df`` if a required column holds a null.

    A required struct column requires its fields as well.
    """
    out = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in df.columns:
        c = F.col(name)
        if name in columns:
            missing = c.isNull()
            if isinstance(types[name], T.StructType):
                for field in types[name].fields:
                    missing = missing | c.getField(field.name).isNull()
            msg = f"NOT NULL constraint violated: column {name} of {table} is null"
            c = F.when(missing, F.raise_error(F.lit(msg))).otherwise(c).alias(name)
        out.append(c)
    return df.select(*out)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _recover_loads(spark: SparkSession, name: str) -> None:
    """Register loads already in the table's folder (a restarted job); a new folder has none."""
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    except Exception as exc:
        if "does not exist" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
            raise


def overwrite_load(df: DataFrame, table: str, load_id: int) -> None:
    """Replace one load partition of ``table`` with ``df`` (columns in table order, no load column).

    A static partition in ``INSERT OVERWRITE`` touches only that partition,
    whatever the session's partition overwrite mode.
    """
    spark = df.sparkSession
    view = f"_load_{uuid.uuid4().hex[:12]}"
    df.createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in df.columns)
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{LOAD_COLUMN}` = {int(load_id)}) "
                  f"SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


#: Loads that a keyed table keeps apart before it folds them into one.
MOST_LOADS = 32


def load_ids(spark: SparkSession, table: str) -> list[int]:
    """The loads of ``table`` in ascending order; folded ones have negative ids."""
    return sorted(int(r[0].split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


def fold_loads(spark: SparkSession, table: str, merge: Callable[[DataFrame], DataFrame], before: int,
               most: int = MOST_LOADS) -> None:
    """Replace the loads of ``table`` before load ``before`` by one, if there are over ``most``.

    ``merge`` reduces their rows without changing what the table shows. The folded load is added
    first, then the others leave the catalog, so a reader sees the same rows at any moment. Their
    files stay, for readers that already use them; delete them once no query started before the
    fold is running. The newest load stays as it is, since it carries the numbering on.
    """
    loads = [n for n in load_ids(spark, table) if n < before][:-1]
    if len(loads) < most:
        return
    rows = spark.table(table).where(F.col(LOAD_COLUMN).isin(loads)).drop(LOAD_COLUMN)
    folded = merge(rows).select(*rows.columns, F.lit(min(loads[0], 0) - 1).alias(LOAD_COLUMN))
    folded.write.insertInto(table)
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(
        f"PARTITION (`{LOAD_COLUMN}` = {n})" for n in loads))


@dataclass
class AppendTable:
    """An append-only table hash-bucketed on ``key``."""

    name: str
    location: str
    schema: T.StructType
    key: str
    buckets: int

    def create_if_absent(self, spark: SparkSession) -> None:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(self.schema)}) USING parquet "
            f"CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS "
            f"LOCATION '{_quote(self.location)}'")

    def append(self, df: DataFrame, required: list[str] | None = None) -> None:
        """Insert ``df`` by column position, enforcing the required columns."""
        spark = df.sparkSession
        self.create_if_absent(spark)
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        if required:
            rows = require_not_null(rows, required, self.name)
        rows.write.insertInto(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


@dataclass
class LoadPartitionedAppendTable(AppendTable):
    """A bucketed append table whose rows are filed under the load that wrote them.

    A streaming sink writes each micro-batch as one load; writing the same
    batch again replaces that load's rows, so a replay never doubles rows.
    """

    def create_if_absent(self, spark: SparkSession) -> None:
        if spark.catalog.tableExists(self.name):
            return
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(self.schema)}, `{LOAD_COLUMN}` bigint) "
            f"USING parquet PARTITIONED BY (`{LOAD_COLUMN}`) "
            f"CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS "
            f"LOCATION '{_quote(self.location)}'")
        _recover_loads(spark, self.name)

    def write_load(self, df: DataFrame, load_id: int, required: list[str] | None = None) -> None:
        spark = df.sparkSession
        self.create_if_absent(spark)
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
        if required:
            rows = require_not_null(rows, required, self.name)
        overwrite_load(rows, self.name, load_id)

    def publish(self, spark: SparkSession, staged: "LoadPartitionedAppendTable") -> None:
        """Add every load of ``staged``, a table of the same form, without copying its files."""
        self.create_if_absent(spark)
        staged.create_if_absent(spark)
        loads = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {staged.name}").collect()]
        if loads:
            spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS " + " ".join(
                f"PARTITION (`{LOAD_COLUMN}` = {load}) "
                f"LOCATION '{_quote(staged.location)}/{LOAD_COLUMN}={load}'" for load in loads))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name).drop(LOAD_COLUMN)


@dataclass
class UpsertTable:
    """A table keyed on ``key`` where the row with the greatest order value wins."""

    name: str
    location: str
    schema: T.StructType
    key: str
    order: T.StructType
    buckets: int

    def create_if_absent(self, spark: SparkSession) -> None:
        if spark.catalog.tableExists(self.name):
            return
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(self.schema)}, "
            f"`{ORDER_COLUMN}` {self.order.simpleString()}, `{LOAD_COLUMN}` bigint) "
            f"USING parquet PARTITIONED BY (`{LOAD_COLUMN}`) "
            f"CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS "
            f"LOCATION '{_quote(self.location)}'")
        _recover_loads(spark, self.name)

    def upsert(self, df: DataFrame, order: Column, load_id: int,
               required: list[str] | None = None) -> None:
        """Write one load: the newest row per key of ``df`` by ``order``.

        ``required`` columns are checked on every row of ``df``, not only on
        the rows kept, before the reduction.
        """
        spark = df.sparkSession
        self.create_if_absent(spark)
        fields = [f.name for f in self.schema.fields]
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields],
                         order.cast(self.order).alias(ORDER_COLUMN))
        if required:
            rows = require_not_null(rows, required, self.name)
        fold_loads(spark, self.name, self._newest, load_id)
        overwrite_load(self._newest(rows).select(*fields, ORDER_COLUMN), self.name, load_id)

    def _newest(self, rows: DataFrame) -> DataFrame:
        """The newest row per key, with its order value."""
        values = [f.name for f in self.schema.fields if f.name != self.key]
        return (rows.groupBy(self.key)
                    .agg(F.max_by(F.struct(*values, ORDER_COLUMN), F.col(ORDER_COLUMN)).alias("_v"))
                    .select(self.key, "_v.*"))

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """Current rows: the newest row per key over all loads."""
        fields = [f.name for f in self.schema.fields]
        log = spark.table(self.name)
        return (log.groupBy(self.key)
                   .agg(F.max_by(F.struct(*[c for c in fields if c != self.key]),
                                 F.col(ORDER_COLUMN)).alias("_v"))
                   .select(self.key, "_v.*")
                   .select(*fields))

    def compact(self, spark: SparkSession, location: str, name: str | None = None) -> "UpsertTable":
        """Write the current rows, with their order values, as the only load of a new table.

        The new table lives in a fresh folder, without the files of folded
        loads, and continues the load numbering, so later loads still win
        over compacted rows.
        """
        fields = [f.name for f in self.schema.fields]
        current = self._newest(spark.table(self.name)).select(*fields, ORDER_COLUMN)
        target = UpsertTable(name or f"{self.name}_c{uuid.uuid4().hex[:8]}", location, self.schema,
                             self.key, self.order, self.buckets)
        target.create_if_absent(spark)
        overwrite_load(current, target.name, self.next_load_id(spark) - 1)
        return target

    def next_load_id(self, spark: SparkSession) -> int:
        """One more than the greatest load written so far (0 for a new table)."""
        self.create_if_absent(spark)
        return max([-1, *load_ids(spark, self.name)]) + 1


@dataclass
class NewestTable:
    """A table keyed on ``key`` whose other columns each keep the greatest value they were given.

    With structs that start with a record's place in its log, every column holds the newest record
    of a log of its own. A load needs one row per key. It shows up whole or not at all.
    """

    name: str
    location: str
    schema: T.StructType
    key: str
    buckets: int

    def create_if_absent(self, spark: SparkSession) -> None:
        if spark.catalog.tableExists(self.name):
            return
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_ddl(self.schema)}, `{LOAD_COLUMN}` bigint) "
            f"USING parquet PARTITIONED BY (`{LOAD_COLUMN}`) "
            f"CLUSTERED BY (`{self.key}`) INTO {self.buckets} BUCKETS "
            f"LOCATION '{_quote(self.location)}'")
        _recover_loads(spark, self.name)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(
            *(F.max(f.name).alias(f.name) for f in self.schema.fields if f.name != self.key))

    def add(self, rows: DataFrame, load_id: int) -> None:
        """Write one load, replacing an earlier attempt at it."""
        spark = rows.sparkSession
        self.create_if_absent(spark)
        fold_loads(spark, self.name, self._merged, load_id)
        overwrite_load(rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]),
                       self.name, load_id)

    def snapshot(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Current rows, or those that the loads before ``before`` gave."""
        self.create_if_absent(spark)
        log = spark.table(self.name)
        if before is not None:
            log = log.where(F.col(LOAD_COLUMN) < before)
        return self._merged(log.drop(LOAD_COLUMN)).select(*self.schema.fieldNames())
