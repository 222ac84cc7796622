"""Near-duplicate embeddings, found by refining a neighbour graph.

The graph starts from vectors on the same side of a few random planes. NN-descent then improves
it: a vector's neighbours are likely neighbours of each other, so those around every vector are
compared and each keeps its best. Links at or above the similarity join vectors into components.

A vector may have more such neighbours than its list holds: close copies of it fill the list and
hide the links to other groups. All links between vectors in a cell are therefore followed as well,
however many there are, in cells of so many sets of planes that any linked pair very likely shares
one. Each component is then compared exactly, in blocks.

That holds for rare pairs too, which a sample would hardly meet. A sample of vectors is still compared
with every other one. While too few of their links were found, cells of twice the size follow, until
each label is one cell and every pair has been compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.batches import column_step
from fleetstream.llm.graph import (
    connected_components,
    groups,
    pair_blocks,
    pairs_to_compare,
    roots,
)
from fleetstream.llm.neighbours import usable
from fleetstream.llm.storage import saved

SIMILARITY = 0.93

#: Neighbours in a list, and neighbours that one vector offers to those around it.
NEIGHBOURS, OFFERED = 6, 2

#: Sets of random planes, planes in a set at most, and vectors wanted in a cell between planes.
STARTS, PLANES, CELL = 3, 21, 256

#: Rounds of refinement.
ROUNDS = 2

#: Vectors compared with all others to measure recall, and the recall asked for. It is also the least
#: chance that a linked pair has of sharing a cell.
AUDITED, RECALL = 256, 0.995

BLOCK_VECTORS = 1_024


def _unit(lists: pa.ChunkedArray) -> np.ndarray:
    """Rows of double-precision vectors of length 1."""
    flat = lists.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(lists), -1)
    # Scaling by the largest component first keeps tiny and huge vectors from under- or overflow.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _sides(embedding: str, seed: int) -> Column:
    """For each set of planes, the side of every plane that a vector lies on, as bits."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            out = np.zeros((len(lists), STARTS), np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                rows = _unit(pa.chunked_array([lists.take(pa.array(at))]))
                planes = np.random.default_rng(seed).standard_normal((size, STARTS * PLANES))
                bits = (rows @ planes > 0).reshape(len(at), STARTS, PLANES)
                out[at] = bits @ (1 << np.arange(PLANES))
            yield pa.ListArray.from_arrays(
                pa.array(np.arange(len(lists) + 1, dtype=np.int32) * STARTS), pa.array(out.ravel()))

    return column_step(run, "array<bigint>", F.col(embedding))


def _offers(rows: DataFrame, group: str, keep: int) -> DataFrame:
    """The ``keep`` most similar others that each row finds in its group: ``id``, ``near``, ``s``."""

    def run(table: pa.Table) -> pa.Table:
        found = ([], [], [])
        for part in groups(table, group):
            ids, vectors = part["id"].to_numpy(), _unit(part["v"])
            alike = np.where(pairs_to_compare(part), vectors @ vectors.T, -np.inf)
            best = np.argsort(-alike, axis=1)[:, :keep]
            s = np.take_along_axis(alike, best, axis=1)
            at = np.isfinite(s)
            found[0].append(np.repeat(ids, at.sum(axis=1)))
            found[1].append(ids[best[at]])
            found[2].append(s[at])
        return pa.table(dict(zip(("id", "near", "s"), map(np.concatenate, found))))

    return pair_blocks(rows, group, F.col("id"), BLOCK_VECTORS, 4 * BLOCK_VECTORS).groupBy(
        "bundle").applyInArrow(run, "id long, near long, s double")


def _best(offers: DataFrame, by: str, keep: int) -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("s"), "id", "near")
    return offers.withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= keep).drop("place")


def _planes(vectors: DataFrame, wanted: int) -> DataFrame:
    """For each label, the ``planes`` that cut it into cells of about ``wanted`` vectors."""
    return vectors.groupBy("label", "size").agg(F.greatest(F.lit(0), F.least(
        F.lit(PLANES), F.ceil(F.log2(F.count("*") / wanted)))).cast("int").alias("planes"))


def _cells(vectors: DataFrame, planes: DataFrame, seed: int = 3) -> DataFrame:
    """Every vector with its ``cell`` among those of its label, for each of ``STARTS`` sets of planes."""
    return (vectors.join(planes, ["label", "size"])
            .select("id", "v", "label", "size", "planes", F.posexplode(_sides("v", seed)))
            .select("id", "v", F.xxhash64("label", "size", "pos", F.expr(
                "col & (shiftleft(1L, planes) - 1)")).alias("cell")))


def _sets_needed(planes: int, similarity: float) -> int:
    """Sets of planes in which a pair of this similarity shares a cell with a chance of ``RECALL``."""
    shared = (1 - math.acos(min(similarity, 1 - 1e-9)) / math.pi) ** planes
    return 1 if shared >= RECALL else math.ceil(math.log(1 - RECALL) / math.log(1 - shared))


def _start(vectors: DataFrame) -> DataFrame:
    """First neighbours, from cells of about ``CELL`` vectors with the same label."""
    return _best(_offers(_cells(vectors, _planes(vectors, CELL)), "cell", NEIGHBOURS)
                 .groupBy("id", "near").agg(F.max("s").alias("s")), "id", NEIGHBOURS)


def _cell_links(vectors: DataFrame, similarity: float, wanted: int) -> tuple[DataFrame, bool]:
    """What the links inside cells connect: ``id`` and ``near``, the smallest id it leads to there.

    One row stands for all links of a vector in a block, so none is lost, however many it has. Also
    returns whether every label was a single cell, so that no pair was left out.
    """
    planes = _planes(vectors, wanted).transform(saved)
    most = planes.agg(F.max("planes")).first()[0] or 0
    needed = F.array(*(F.lit(_sets_needed(p, similarity)) for p in range(most + 1)))

    def run(table: pa.Table) -> pa.Table:
        found = ([np.empty(0, np.int64)], [np.empty(0, np.int64)])
        for part in groups(table, "cell"):
            ids, rows = part["id"].to_numpy(), _unit(part["v"])
            linked = (rows @ rows.T >= similarity - 1e-9) & pairs_to_compare(part)
            at = np.flatnonzero(linked.any(axis=1))
            if len(at):
                found[0].append(ids[at])
                found[1].append(roots(linked[np.ix_(at, at)], ids[at]))
        return pa.table(dict(zip(("id", "near"), map(np.concatenate, found))))

    joined = None
    for first in range(0, _sets_needed(most, similarity), STARTS):
        # Labels with fewer planes need fewer sets, and one that is a single cell needs one pass.
        cells = _cells(vectors, planes.where(needed[F.col("planes")] > first), wanted + first)
        found = pair_blocks(cells, "cell", F.col("id"), BLOCK_VECTORS, 4 * BLOCK_VECTORS).groupBy(
            "bundle").applyInArrow(run, "id long, near long")
        joined = (found if joined is None else joined.unionByName(found)).distinct().transform(saved)
    return joined, most == 0


def _refined(graph: DataFrame, vectors: DataFrame) -> DataFrame:
    """One round of NN-descent: the vectors around each one meet, and lists keep their best."""
    backward = _best(graph, "near", NEIGHBOURS).select(
        F.col("near").alias("around"), F.col("id"))
    around = graph.select(F.col("id").alias("around"), F.col("near").alias("id")).unionByName(
        backward).unionByName(graph.select(F.col("id").alias("around"), "id")).distinct()
    offers = _offers(around.join(vectors.select("id", "v"), "id"), "around", OFFERED)
    return _best(graph.unionByName(offers).groupBy("id", "near").agg(F.max("s").alias("s")),
                 "id", NEIGHBOURS).transform(saved)


def _links(graph: DataFrame, joined: DataFrame, vectors: DataFrame,
           similarity: float) -> DataFrame:
    """Exact links among the vectors of each component: ``id``, ``n_links``, ``component``.

    Components follow the lists of ``graph`` and the pairs in ``joined``.
    """
    near = graph.where(F.col("s") >= similarity - 1e-9).select("id", "near")
    members = connected_components(near.unionByName(joined)).select(F.col("node").alias("id"),
                                                F.col("component").alias("part"))

    def run(table: pa.Table) -> pa.Table:
        found = ([], [], [])
        for part in groups(table, "part"):
            ids, rows = part["id"].to_numpy(), _unit(part["v"])
            linked = (rows @ rows.T >= similarity) & pairs_to_compare(part)
            found[0].append(ids)
            found[1].append(linked.sum(axis=1))
            found[2].append(roots(linked, ids))
        return pa.table(dict(zip(("id", "links", "root"), map(np.concatenate, found))))

    parts = pair_blocks(members.join(vectors.select("id", "v"), "id"), "part", F.col("id"),
                        BLOCK_VECTORS, 4 * BLOCK_VECTORS).groupBy("bundle").applyInArrow(
        run, "id long, links long, root long").transform(saved)
    counts = parts.groupBy("id").agg(F.sum("links").alias("n_links"))
    found = connected_components(parts.select("id", "root")).withColumnRenamed("node", "id")
    return counts.join(found, "id", "left").transform(saved)


def measured_recall(links: DataFrame, vectors: DataFrame, similarity: float,
                    audited: int = AUDITED) -> float | None:
    """Share found of a vector's links, as the mean over those of a sample that have any.

    Every vector counts alike, so a large component doesn't hide missing pairs. None if no vector
    of the sample has a link.
    """
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(audited).toArrow()
    queries = {}  # for each length of vector, at most ``audited`` rows in all
    for size in set(sample["size"].to_pylist()):
        own = sample.filter(pc.equal(sample["size"], size))
        queries[size] = (_unit(own["v"]), own["label"].to_numpy(), own["id"].to_numpy())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size, (vectors_, labels, ids) in queries.items():
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                if own.num_rows:
                    alike = vectors_ @ _unit(pa.chunked_array([own["v"]])).T >= similarity
                    alike &= labels[:, None] == own["label"].to_numpy()
                    alike &= ids[:, None] != own["id"].to_numpy()
                    yield pa.record_batch({"id": pa.array(ids), "n": pa.array(alike.sum(axis=1))})

    true = {r.id: r.n for r in vectors.mapInArrow(run, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).where("n > 0").collect()}
    if not true:
        return None
    found = {r.id: r.n_links for r in links.where(F.col("id").isin(list(true))).collect()}
    return sum(min(1.0, found.get(k, 0) / n) for k, n in true.items()) / len(true)


def near_duplicates(df: DataFrame, label: str = "label", id_column: str = "vec_id",
                    embedding: str = "embedding", similarity: float = SIMILARITY) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``similarity``.

    Returns one row per row of ``df``: ``id_column``, ``n_links`` (vectors linked directly),
    ``component_id`` (the smallest id that links lead to, itself included) and ``kept`` (whether
    that is the row's own id). Cosines are computed in double precision. Vectors that are null,
    zero or hold null or non-finite components link with nothing, nor do rows without a label or
    vectors of different lengths with each other. Ids must be integers without repeats.
    """
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(label).alias("label"),
                     F.col(embedding).alias("v"))
    vectors = rows.where(usable(F.col("v")) & F.col("label").isNotNull() & F.col("id").isNotNull())
    vectors = vectors.select(
        "id", F.xxhash64("label").alias("label"), "v", F.size("v").alias("size"))
    graph = _start(vectors).transform(saved)
    for _ in range(ROUNDS):
        graph = _refined(graph, vectors)
    wanted = BLOCK_VECTORS
    joined, whole = _cell_links(vectors, similarity, wanted)
    links = _links(graph, joined, vectors, similarity)
    while not whole:
        recall = measured_recall(links, vectors, similarity)
        if recall is None or recall >= RECALL:
            break
        wanted *= 2
        more, whole = _cell_links(vectors, similarity, wanted)
        joined = joined.unionByName(more)
        links = _links(graph, joined, vectors, similarity)
    component = F.coalesce("component", "id")
    return rows.select("id").join(links, "id", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and component of every embedding."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
