"""Best-fit packing of documents into fixed-size training sequences.

Each document goes into the fullest bin that has room for it and holds nothing it conflicts with.
Two documents of one duplicate cluster never share a bin, and neither do two of one source, so a
model doesn't see a text twice, or one site's style throughout, within a sequence. A source with
more documents than there are bins is spread evenly: no bin holds more of it than it must.

Documents come in an order given by a hash. Longest first would leave the short ones for the last
few bins, where their sources conflict.

Only document numbers travel, not texts. They are dealt by hash into shards of a bounded number of
documents, and each shard is packed by one task. A shard wastes at most its last few bins.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm import jaccard, tokencount
from fleetstream.llm.storage import saved

#: Documents that one task packs together.
SHARD_DOCUMENTS = 20_000

#: Tokens in a training sequence.
SEQUENCE_TOKENS = 8_192


class _Bins:
    """Open bins, ordered by the room left in them.

    Each bin carries a bitmap of the clusters in it and of the sources it may take no more of. Each
    level of room carries the bits that all its bins have in common, so a level where every bin
    conflicts is passed over at once.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.carried: list[int] = []
        self.held: Counter = Counter()  # documents by bin and source, where a bin may hold several
        self.levels: dict[int, list[int]] = {}
        self.common: dict[int, int] = {}
        self.open = 0  # bit r is set if some bin has room r

    def _take_tightest(self, size: int, bits: int) -> tuple[int, int] | None:
        """Take out the bin with the least room, from ``size`` up, that carries none of ``bits``."""
        room = size
        while rest := self.open >> room:
            room += (rest & -rest).bit_length() - 1
            if not self.common[room] & bits:
                bins = self.levels[room]
                for k, bin_ in enumerate(bins):
                    if not self.carried[bin_] & bits:
                        bins[k] = bins[-1]
                        bins.pop()
                        if not bins:
                            del self.levels[room], self.common[room]
                            self.open ^= 1 << room
                        return bin_, room
            room += 1
        return None

    def add(self, size: int, source: int, most: int, cluster: int) -> int:
        """Place a document and return its bin, a new one if it fits in none.

        ``source`` and ``cluster`` are its bits. A bin may take the source ``most`` times.
        """
        found = self._take_tightest(size, source | cluster)
        if found is None:
            found = len(self.carried), self.capacity
            self.carried.append(0)
        bin_, room = found
        self.held[bin_, source] += 1
        self.carried[bin_] |= cluster | (source if self.held[bin_, source] >= most else 0)
        room -= size
        if room in self.levels:
            self.levels[room].append(bin_)
            self.common[room] &= self.carried[bin_]
        else:
            self.levels[room], self.common[room] = [bin_], self.carried[bin_]
            self.open |= 1 << room
        return bin_


def source_limits(documents: list[tuple[int, object, object]], capacity: int) -> dict[object, int]:
    """How many documents of each source a bin may hold, so that the fewest bins could take all."""
    bins = max(1, -(-sum(size for size, _, _ in documents) // capacity))
    return {source: -(-n // bins) for source, n in Counter(
        source for size, source, _ in documents if size and source is not None).items()}


def pack_shard(documents: list[tuple[int, object, object]], capacity: int) -> list[tuple]:
    """Bin and offset of each (size, source, cluster), placed in the order given; none for size 0."""
    most = source_limits(documents, capacity)
    clusters = Counter(cluster for _, _, cluster in documents if cluster is not None)
    names = [("source", s) for s in most] + [("cluster", c) for c, n in clusters.items() if n > 1]
    bit = {name: 1 << k for k, name in enumerate(names)}
    bins, out, used = _Bins(capacity), [], Counter()
    for size, source, cluster in documents:
        if not size:
            out.append((None, None))
            continue
        bin_ = bins.add(size, bit.get(("source", source), 0), most.get(source, 1),
                        bit.get(("cluster", cluster), 0))
        out.append((bin_, used[bin_]))
        used[bin_] += size
    return out


def pack(df: DataFrame, size: Column, source: Column, cluster: Column, id_column: str = "doc_id",
         capacity: int = SEQUENCE_TOKENS, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """Assign every document, or piece of one, to a bin.

    Returns one row per piece: ``id_column``, ``piece`` (from 0), ``piece_start`` and
    ``piece_size`` in the unit of ``size``, ``bin_id`` and ``bin_offset``. A document longer than
    ``capacity`` is cut into full pieces, which have a bin each, and a rest that is packed. A
    document of null or zero size has one row with a null bin. A null source or cluster conflicts
    with nothing. Repeated ids are packed as documents of their own.
    """
    narrow = df.select(F.col(id_column).alias("id"),
                       F.greatest(F.coalesce(size.cast("long"), F.lit(0)), F.lit(0)).alias("size"),
                       source.cast("string").alias("source"), cluster.alias("cluster"))
    shards = max(1, -(-df.count() // shard_documents))
    pieces = (narrow
              .withColumn("piece", F.explode(F.expr(
                  f"sequence(0L, greatest(size - 1, 0L) div {capacity})")))
              .withColumn("piece_start", F.col("piece") * capacity)
              .withColumn("piece_size", F.least(F.col("size") - F.col("piece_start"),
                                                F.lit(capacity)))
              .withColumn("turn", F.xxhash64("id", "piece"))
              .withColumn("shard", F.pmod("turn", F.lit(shards))))
    id_type = dict(narrow.dtypes)["id"]

    def run(table: pa.Table) -> pa.Table:
        properties = ["piece_size", "source", "cluster"]
        table = table.sort_by([(c, "ascending") for c in ("turn", *properties)])
        placed = pack_shard(list(zip(*(table[c].to_pylist() for c in properties))), capacity)
        first = table["shard"][0].as_py() << 40
        return table.select(["id", "piece", "piece_start", "piece_size"]).append_column(
            "bin_id", pa.array([None if b is None else first + b for b, _ in placed], pa.int64())).append_column(
            "bin_offset", pa.array([o for _, o in placed], pa.int64()))

    return pieces.groupBy("shard").applyInArrow(
        run, f"id {id_type}, piece long, piece_start long, piece_size long, "
             "bin_id long, bin_offset long").withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, data_dir: str,
                     pieces_path: str | None = None) -> DataFrame:
    """Every document packed by its tokens, with near copies and sources kept apart."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    scores = tokencount.fitted_scores(documents, pieces_path or tokencount.piece_file())
    counted = tokencount.with_token_counts(documents, scores).drop("text")
    # Packing counts its rows first, so the classes are kept rather than found twice.
    classes = jaccard.near_duplicates(documents).select("doc_id", "class_id").distinct().transform(saved)
    return pack(counted.join(classes, "doc_id", "left"), F.col("n_tokens"), F.col("source"), F.col("class_id"))
