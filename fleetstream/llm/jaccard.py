"""Near-duplicate texts: a Jaccard join over word shingles through an LSH forest.

Each text gets many MinHash values, cut into strings, one for each trie of the forest. Two texts
share a prefix of such a string the more likely the more alike they are. Texts that share a long
enough prefix in any trie are candidates. The prefix is shortened until the forest is expected to
meet the target recall. Candidates are then compared exactly, by their full sets of shingles.

Texts with the same set are one class, compared once. Large groups are compared in blocks, and
tasks pass on counts and one link per text, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.batches import text_slices
from fleetstream.llm.graph import (
    connected_components,
    groups,
    pair_blocks,
    pairs_to_compare,
    roots,
)
from fleetstream.llm.shingles import shingle_sets
from fleetstream.llm.storage import saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Tries in the forest, and MinHash values in each string (2 bytes each).
TRIES, DEPTH = 24, 6

#: Expected share of the links at exactly the least similarity that the forest must find.
RECALL = 0.9999

#: Signatures may understate a similarity by this much (over 4 standard deviations).
SLACK = 0.15

#: Shingles, of many sets, that get a MinHash value together.
HASHED_SHINGLES = 32_768

#: Texts of one group compared by one task.
BLOCK_TEXTS = 1_024

#: Rows up to which a list of text numbers is broadcast (about 50 bytes each in memory).
BROADCAST_ROWS = 1_000_000


def prefix_length(similarity: float, recall: float, tries: int = TRIES, depth: int = DEPTH) -> int:
    """The longest prefix with which a forest finds ``recall`` of the pairs so similar."""
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity ** length) ** tries >= recall:
            return length
    return 1


def minhash(sets: list[np.ndarray]) -> np.ndarray:
    """``TRIES * DEPTH`` 16-bit MinHash values for each non-empty set."""
    factors = np.random.default_rng(5).integers(0, 1 << 32, (2, TRIES * DEPTH), dtype=np.uint32)
    factors[0] |= 1
    least = np.empty((len(sets), TRIES * DEPTH), np.uint32)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    cuts = np.flatnonzero(np.diff(starts // HASHED_SHINGLES, prepend=-1)).tolist()
    for low, high in zip(cuts, [*cuts[1:], len(sets)]):
        short = (np.concatenate(sets[low:high]) >> np.uint64(32)).astype(np.uint32)
        own = starts[low:high] - starts[low]
        for k, (factor, mask) in enumerate(factors.T):
            least[low:high, k] = np.minimum.reduceat((short ^ mask) * factor, own)
    # The least value is small by nature, so its low half tells sets apart.
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


def signatures(df: DataFrame, id_column: str, text: str, words: int) -> DataFrame:
    """``id``, ``same`` (a digest of the shingle set) and ``signature`` of texts with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch["text"]):
                ids = batch["id"].slice(at, len(part)).to_numpy(zero_copy_only=False)
                at += len(part)
                sets = shingle_sets(part, words)
                full = np.array([k for k, s in enumerate(sets) if len(s)], np.int64)
                sets = [sets[k] for k in full]
                same = [np.array([np.bitwise_xor.reduce(s), s.sum(dtype=np.uint64), len(s)],
                                 np.uint64).tobytes() for s in sets]
                yield pa.record_batch({
                    "id": pa.array(ids[full]), "same": pa.array(same, pa.binary()),
                    "signature": pa.array([s.tobytes() for s in minhash(sets)], pa.binary())})

    return df.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where(
        "id is not null").mapInArrow(run, "id long, same binary, signature binary")


def _candidate_groups(classes: DataFrame, prefix: int, similarity: float) -> DataFrame:
    """Groups of classes that may be linked: ``id`` and ``component``.

    Buckets with the same members in several tries are kept once. Within a bucket, signatures
    tell which texts are likely alike, and only those are joined.
    """
    width = 2 * DEPTH
    entries = classes.select("id", F.explode(F.array(*(
        F.xxhash64(F.lit(t), F.substring("signature", width * t + 1, 2 * prefix))
        for t in range(TRIES)))).alias("bucket"))
    buckets = (entries.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"))
               .where("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket"))
               .select("bucket"))
    rows = entries.join(buckets, "bucket").join(classes.select("id", "signature"), "id")

    def run(table: pa.Table) -> pa.Table:
        found = ([], [])
        for bucket in groups(table, "bucket"):
            ids = bucket["id"].to_numpy()
            marks = np.frombuffer(b"".join(bucket["signature"].to_pylist()), np.uint16).reshape(
                len(ids), -1)
            alike = np.empty((len(ids), len(ids)), np.float32)
            for k, own in enumerate(marks):
                alike[k] = (marks == own).mean(axis=1)
            root = roots((alike >= similarity - SLACK) & pairs_to_compare(bucket), ids)
            found[0].append(ids[root != ids])
            found[1].append(root[root != ids])
        return pa.table({"a": np.concatenate(found[0]), "b": np.concatenate(found[1])})

    dealt = pair_blocks(rows.transform(saved), "bucket", F.col("id"), BLOCK_TEXTS, 8 * BLOCK_TEXTS)
    return connected_components(dealt.groupBy("bundle").applyInArrow(run, "a long, b long"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, numbers, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts[numbers] > 1
    owners, numbers = owners[shared], np.unique(numbers[shared], return_inverse=True)[1]
    out = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(numbers, kind="stable")
    owners, numbers = owners[order], numbers[order]
    for low in range(0, int(numbers[-1]) + 1 if len(numbers) else 0, 4_096):
        a, b = np.searchsorted(numbers, [low, low + 4_096])
        table = np.zeros((len(sets), 4_096), np.float32)
        table[owners[a:b], numbers[a:b] - low] = 1
        out += table @ table.T
    return out


def _links(df: DataFrame, members: DataFrame, id_column: str, text: str, words: int,
           similarity: float) -> DataFrame:
    """Exact links within each component: ``id``, ``links`` and ``root``, in parts per task.

    ``members`` has ``id``, ``component`` and ``copies``.
    """
    if members.count() <= BROADCAST_ROWS:
        members = F.broadcast(members)
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).join(
        members, "id")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch["text"]):
                rest = batch.slice(at, len(part)).drop_columns("text")
                at += len(part)
                yield rest.append_column("shingles", pa.array(
                    [s.tobytes() for s in shingle_sets(part, words)], pa.binary()))

    rows = rows.select("id", "component", "copies", "text").mapInArrow(
        shingled, "id long, component long, copies long, shingles binary").transform(saved)

    def run(table: pa.Table) -> pa.Table:
        found = ([], [], [])
        for group in groups(table, "component"):
            ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            sizes = np.array([len(s) for s in sets], np.float32)
            common = _overlaps(sets)
            # Whole numbers below 2^24 are exact here, and so is the comparison.
            linked = common >= similarity * (sizes[:, None] + sizes - common).astype(np.float64)
            linked &= pairs_to_compare(group)
            found[0].append(ids)
            found[1].append(linked @ copies)
            found[2].append(roots(linked, ids))
        return pa.table(dict(zip(("id", "links", "root"), map(np.concatenate, found))))

    return pair_blocks(rows, "component", F.col("id"), BLOCK_TEXTS, 2 * BLOCK_TEXTS).groupBy(
        "bundle").applyInArrow(run, "id long, links long, root long")


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY, words: int = SHINGLE_WORDS,
                    recall: float = RECALL) -> DataFrame:
    """Near-duplicate links and classes of whole texts.

    Returns one row per row of ``df``: ``id_column``, ``n_links`` (other rows whose shingle sets
    have a Jaccard similarity of ``similarity`` or more, copies included) and ``class_id`` (the
    smallest id that links lead to, itself included). Ids are integers. Rows that repeat an id
    should repeat its text, and count as copies. Words are split at white space. A text of fewer
    than ``words`` words is one shingle; a null or blank text links with nothing, nor does a row
    without an id.
    """
    marks = signatures(df, id_column, text, words).transform(saved)
    copies = marks.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    known = marks.select("id", "same").join(copies, "same").select("id", "first", "copies")
    classes = marks.join(copies.select(F.col("first").alias("id"), "copies"), "id").dropDuplicates(
        ["id"])
    components = _candidate_groups(classes, prefix_length(similarity, recall), similarity)
    members = components.withColumnRenamed("node", "id").join(
        classes.select("id", "copies"), "id").transform(saved)
    parts = _links(df, members, id_column, text, words, similarity).transform(saved)
    linked = parts.groupBy("id").agg(F.sum("links").alias("links"))
    final = connected_components(parts.select("id", "root"))
    found = linked.join(final.withColumnRenamed("node", "id"), "id", "left").withColumnRenamed(
        "id", "first")
    rows = known.join(found, "first", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("class_id")).groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("class_id").alias("class_id"))
    return (df.select(F.col(id_column)).withColumn("id", F.col(id_column).cast("long"))
            .join(rows, "id", "left")
            .select(id_column, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("class_id", "id").alias("class_id")))


def keep_one(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate class: the one with the smallest id. Rows without id stay."""
    extra = near_duplicates(df, id_column, text).where(F.col("class_id") != F.col(id_column)).select(
        id_column).transform(saved)
    if extra.count() <= BROADCAST_ROWS:
        extra = F.broadcast(extra)
    return df.join(extra, id_column, "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and class of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
