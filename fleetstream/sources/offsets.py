"""Start positions for a reader that begins at the end of a log.

On first start the reader records the last offset of every partition; it
then returns only records past those offsets. Partitions that appear later
have no saved offset and are read in full. The saved offsets live in a
small table under the reader's state folder, so a restart resumes from the
same start rather than from the log's new end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

START_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("start_offset", T.LongType(), False),
])


class StartOffsets:
    def __init__(self, state: str):
        self.path = f"{state.rstrip('/')}/start_offsets"

    def _saved(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(START_SCHEMA).parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def recorded(self, spark: SparkSession) -> bool:
        """Whether the reader has started before."""
        return self._saved(spark) is not None

    def load_or_record(self, log: DataFrame, seed: dict[int, int] | None = None) -> DataFrame:
        """The saved start offsets; on first start, record them (or ``seed``)."""
        spark = log.sparkSession
        saved = self._saved(spark)
        if saved is not None:
            return saved
        if seed is not None:
            start = spark.createDataFrame(sorted(seed.items()), START_SCHEMA)
        else:
            start = log.groupBy("partition").agg(F.max("offset").alias("start_offset"))
        start.write.mode("errorifexists").parquet(self.path)
        return spark.read.schema(START_SCHEMA).parquet(self.path)

    def after_start(self, log: DataFrame, start: DataFrame) -> DataFrame:
        """Records past their partition's start offset, or in partitions with none."""
        joined = log.join(start, "partition", "left")
        keep = F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset"))
        return joined.filter(keep).drop("start_offset")
