"""Intermediate tables in the shared work folder, gone once a job has read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from fleetstream.session import checkpoint_root, new_work_dir


@contextmanager
def stored(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written once and read back, for steps that use it several times.

    A lost executor costs no recomputation of what came before. The files are deleted at the end
    of the block, so nothing lazy may still refer to them then.
    """
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, label)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed now and checkpointed in the shared folder, which cuts its lineage."""
    checkpoint_root(df.sparkSession)  # sets a folder where the session has none
    return df.checkpoint()
