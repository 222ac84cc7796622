"""Latest row per key.

``max_by`` over a struct of the wanted columns, ordered by a struct of the
ordering columns, is an ordinary aggregate: each task keeps one candidate
per key before the shuffle, so a vehicle with a third of all rows still
sends one row per task. A task sorts its rows for that, so they are spread
first. Copies of one record are identical, so they need no removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.sources.logs import spread


def latest_per_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: ``columns`` of the row with the greatest ``order`` tuple."""
    picked = (spread(df).groupBy(key)
                .agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_v")))
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in columns])
