"""Per-micro-batch state kept as Parquet tables in two alternating slots.

Batch ``n`` reads the state written by batch ``n - 1`` and writes its own
into the other slot (``n mod 2``); it never changes the slot it reads. If
a batch is run again after a failure, it reads the same input state and
overwrites its own slot, so the rerun is idempotent. Spark runs batch
``n + 1`` only after batch ``n`` is committed, and re-runs at most the last
uncommitted batch, so the older state in a slot is never needed again:
state storage stays two copies whatever the number of batches. Each slot
carries a one-row marker with the version it holds. State lives in the
job's folder under the shared checkpoint root, next to Spark's own stream
checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKER = T.StructType([T.StructField("version", T.LongType(), False)])


class BatchState:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _slot(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/slot={version % 2}"

    def read(self, spark: SparkSession, name: str, schema: T.StructType, before: int) -> DataFrame:
        """The state written by the batch before ``before`` (empty for the first batch)."""
        if before <= 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self._slot(name, before - 1)}/data")

    def write(self, df: DataFrame, name: str, version: int) -> None:
        """Write ``version`` into its slot: the data first, then the marker naming it."""
        slot = self._slot(name, version)
        df.write.mode("overwrite").parquet(f"{slot}/data")
        (df.sparkSession.createDataFrame([(int(version),)], _MARKER)
           .write.mode("overwrite").parquet(f"{slot}/marker"))

    def latest_version(self, spark: SparkSession, name: str) -> int | None:
        """The newest version written so far, or None."""
        newest = None
        for slot in (0, 1):
            try:
                row = spark.read.schema(_MARKER).parquet(
                    f"{self.root}/{name}/slot={slot}/marker").agg(F.max("version")).first()
            except Exception as exc:
                if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                    continue
                raise
            if row is not None and row[0] is not None:
                newest = row[0] if newest is None else max(newest, row[0])
        return None if newest is None else int(newest)


def write_load(df: DataFrame, path: str, load: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output under ``load=<id>``, replacing any earlier attempt."""
    (df.withColumn("load", F.lit(load).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("load", *(partition_by or [])).parquet(path))


def read_filed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything written to ``path``, with its partition columns; empty before the first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_loads(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All loads written to ``path``, without the load column."""
    reader = spark.read
    try:
        df = reader.parquet(path)
    except Exception as exc:
        if schema is not None and ("PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc)):
            return spark.createDataFrame([], schema)
        raise
    return df.drop("load")
