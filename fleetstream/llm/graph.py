"""Connected components, and groups cut into blocks whose pairs single tasks can compare."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected to: ``node`` and ``component``.

    ``edges`` has two columns of longs, in any direction and with repeats. Only nodes on an edge
    between two different nodes are returned. Every round hangs each node's neighbours on the
    smallest of them, so a path of any length shrinks fast, and no task holds a whole component.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where(
        "node > component").distinct().transform(saved)
    while not _all_stars(links):
        both = links.unionByName(links.select(F.col("component").alias("node"),
                                              F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.min("component").alias("least")).withColumn(
            "least", F.least("node", "least"))
        above = both.where("component > node").join(least, "node").select(
            F.col("component").alias("node"), F.col("least").alias("component"))
        above = above.where("node > component").distinct()
        least = above.groupBy("node").agg(F.min("component").alias("least"))
        below = above.join(least, "node").select(
            F.explode(F.array("node", "component")).alias("node"), F.col("least").alias("component"))
        links = below.where("node > component").distinct().transform(saved)
    centres = links.select(F.col("component").alias("node"), "component").distinct()
    return links.unionByName(centres)


def _all_stars(links: DataFrame) -> bool:
    """True if every node hangs on one component, which hangs on nothing itself."""
    repeated = links.groupBy("node").count().where("count > 1").select("node")
    middle = links.select(F.col("component").alias("node")).join(links, "node", "left_semi")
    return repeated.unionByName(middle).isEmpty()


def pair_blocks(rows: DataFrame, group: str, number: Column, block_rows: int,
                bundle_rows: int) -> DataFrame:
    """Deal the rows of each group so that every pair of them meets in exactly one task.

    A group of up to ``block_rows`` stays whole, and small groups share tasks of about
    ``bundle_rows``. A larger one is cut into blocks by ``number``, and each pair of blocks is a
    task of its own, so no task ever holds more than two blocks. Adds ``own`` (a row's block),
    ``first`` and ``second`` (the blocks compared) and ``bundle`` (the task).
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    bundles = max(1, -(-rows.count() // bundle_rows))
    dealt = (rows.join(sizes, group)
             .withColumn("own", F.pmod(F.xxhash64(number), "blocks"))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1L)")))
             .withColumn("first", F.least("own", "other"))
             .withColumn("second", F.greatest("own", "other")))
    bundle = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64(group), F.lit(bundles))).otherwise(
        F.xxhash64(group, "first", "second"))
    return dealt.withColumn("bundle", bundle).drop("blocks", "other")


def groups(table: pa.Table, group: str) -> Iterator[pa.Table]:
    """The rows of each group and pair of blocks in a task."""
    keys = [group, "first", "second"]
    table = table.sort_by([(k, "ascending") for k in keys]).combine_chunks()
    if not table.num_rows:
        return
    changed = np.zeros(table.num_rows - 1, bool)
    for key in keys:
        values = table[key].to_numpy()
        changed |= values[1:] != values[:-1]
    cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), table.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield table.slice(start, stop - start)


def pairs_to_compare(table: pa.Table) -> np.ndarray:
    """Which ordered pairs of a task's rows belong to it: a square matrix, empty diagonal."""
    own, n = table["own"].to_numpy(), table.num_rows
    if table["first"][0].as_py() == table["second"][0].as_py():
        return ~np.eye(n, dtype=bool)
    return own[:, None] != own


def roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row is connected to, given a symmetric matrix of links."""
    out = ids.copy()
    while True:
        least = np.where(linked, out, np.iinfo(np.int64).max).min(axis=1, initial=out.max())
        new = np.minimum(out, least)
        if (new == out).all():
            return out
        out = new
