"""Nearest neighbours by inner product, found through one-bit codes.

Each vector is turned by one random rotation and kept as the signs of its coordinates, with its
length and a correction: the inner product of the turned unit vector with its own code. From these
the inner product with a query can be estimated, with a bound for the error. The best estimates are
compared exactly first. Of the others, only those follow whose bound reaches what these gave.

Queries and vectors are dealt into blocks of bounded size, and every query block meets every vector
block in one task. A task passes on each query's best only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.batches import gather

BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096

#: Width of the error bound in standard deviations. At 2, an estimate is too low by more than that for 1
#: pair in 44, so even the last of the nearest is found with a chance of 0.977.
BOUND_WIDTH = 2.0

#: Estimates compared exactly first, for each neighbour wanted.
COMPARED_FIRST = 5


def usable(embedding: Column) -> Column:
    """True for a vector with finite components of which one, at least, isn't zero."""
    return F.coalesce(
        F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x)
                 & (F.abs(x) < F.lit(float("inf"))))
        & F.exists(embedding, lambda x: x != 0), F.lit(False))


def rotation(dimension: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths and corrections of the rows of ``vectors``."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ turn
    return (np.packbits(turned > 0, axis=1), lengths,
            np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1]))


def estimate(queries: np.ndarray, codes: tuple[np.ndarray, np.ndarray, np.ndarray],
             turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (queries by vectors) and the bounds of their errors."""
    bits, lengths, corrections = codes
    dimension = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=dimension).astype(np.float32) * 2 - 1
    scale = lengths / corrections
    found = ((queries @ turn).astype(np.float32) @ signs.T) * (
        scale / np.sqrt(dimension)).astype(np.float32)
    spread = scale * np.sqrt(np.maximum(1 - corrections ** 2, 0) / max(dimension - 1, 1))
    return found, BOUND_WIDTH * np.linalg.norm(queries, axis=1)[:, None] * spread


def _search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of one block for each query: query ids, vector ids, inner products."""
    turn = rotation(vectors.shape[1])
    codes = encode(vectors, turn)
    out = []
    for at in range(0, len(queries), 128):
        some, some_ids = queries[at:at + 128], query_ids[at:at + 128]
        found, error = estimate(some, codes, turn)
        itself = some_ids[:, None] == ids
        found[itself] = -np.inf
        bar = np.full(len(some), -np.inf)
        if len(ids) > COMPARED_FIRST * k:
            first = np.argpartition(found, -COMPARED_FIRST * k, axis=1)[:, -COMPARED_FIRST * k:]
            best = np.einsum("qd,qkd->qk", some, vectors[first])
            bar = np.partition(best, -k, axis=1)[:, -k]
        chosen = (found + error >= bar[:, None]) & ~itself
        row, col = [], []
        for one, query in enumerate(some):
            near = np.flatnonzero(chosen[one])
            score = vectors[near] @ query
            if len(near) > k:
                # Matrix products round equal vectors differently, so those just below the last stay.
                slack = 1e-12 * np.linalg.norm(query) * codes[1].max()
                near = near[score >= np.partition(score, -k)[-k] - slack]
            row.append(np.full(len(near), one))
            col.append(near)
        row, col = np.concatenate(row), np.concatenate(col)
        exact = np.empty(len(row))
        for part in range(0, len(row), 1 << 16):
            cut = slice(part, part + (1 << 16))
            exact[cut] = (some[row[cut]] * vectors[col[cut]]).sum(axis=1)
        order = np.lexsort((ids[col], -exact, row))
        counts = np.bincount(row, minlength=len(some))
        best = order[gather(np.cumsum(counts) - counts, np.minimum(counts, k))]
        out.append((some_ids[row[best]], ids[col[best]], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def nearest(df: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id",
            embedding: str = "embedding") -> DataFrame:
    """Each query row's ``k`` nearest other rows by inner product.

    Returns ``query_id``, ``rank`` (from 1), ``id_column`` and ``score``, the inner product in
    double precision; ties go to the smaller id. With fewer than ``k`` other rows, all are
    returned. Vectors that are null, zero or hold null or non-finite components take no part. Vectors
    of different lengths have no inner product and don't meet. An empty table gives no rows.
    """
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(embedding).alias("embedding"),
                     F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        usable(F.col("embedding")))
    rows = rows.withColumn("size", F.size("embedding"))
    count, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = -(-count // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1

    def dealt(side: DataFrame, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
        """Each row in its own block, repeated for every block of the other side."""
        return (side.withColumn(own_name, F.pmod(F.xxhash64("id"), F.lit(own)))
                .withColumn(other_name, F.explode(F.expr(f"sequence(0L, {other - 1}L)"))))

    both = dealt(rows.withColumn("asks", F.lit(False)), blocks, query_blocks,
                 "block", "query_block").unionByName(
        dealt(rows.where("asks"), query_blocks, blocks, "query_block", "block"))

    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        queries, vectors = table.filter(table["asks"]), table.filter(pa.array(~asks))
        found = ([], [], [])
        if queries.num_rows and vectors.num_rows:
            found = _search(_matrix(queries), queries["id"].to_numpy(), _matrix(vectors),
                            vectors["id"].to_numpy(), k)
        return pa.table({"query_id": pa.array(found[0], pa.int64()),
                         "id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64())})

    found = both.groupBy("size", "block", "query_block").applyInArrow(
        run, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every 20th one."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(embeddings, F.col("vec_id") % 20 == 0)
