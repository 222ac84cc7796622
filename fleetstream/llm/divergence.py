"""How the sources of a language differ in the words they use.

Every source of a language gives each common term a smoothed share of its text. Two sources differ by
the sum of the gaps between their shares. A term's share in a source depends on its count there only,
so terms with equal counts on both sides have equal gaps: it's enough to know how many terms have
each pair of counts. That table comes from a matrix product. One column stands for each count in each
source and holds a one for the terms that have it; the matrix times itself, transposed, counts the
terms of every pair of columns for all sources at once. Terms are dealt into blocks, whose products
add up exactly, since all shares are whole billionths.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.batches import text_slices
from fleetstream.llm.storage import saved

#: Documents of a language that a term must be in to be compared.
DOCUMENTS = 30

#: Terms listed for each source, strongest first.
LISTED_TERMS = 50

#: Added to every count, so that a missing term has a share as well.
SMOOTHING = 5

#: Terms that one task multiplies, and sources that meet there from either side.
BLOCK_TERMS, BLOCK_SOURCES = 4_096, 64

#: Columns of one matrix product at most.
COLUMNS = 2_048

#: Different terms that a task counts before it passes them on.
COUNTED_TERMS = 500_000

#: ASCII letters in lower case and all bytes of other characters stay; the rest separates terms.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                 for b in range(256))


def term_counts(df: DataFrame, group: str, source: str, text: str) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every ``term``, in parts: one row or more for each."""
    rows = df.select(*(F.coalesce(F.col(c), F.lit("")).alias(name)
                       for c, name in ((group, "lang"), (source, "source"), (text, "text"))))

    def batch(counted: dict) -> pa.RecordBatch:
        parts = [(lang, source, *counts) for (lang, source), counts in counted.items()]
        sizes = [len(n) for _, _, n, _ in parts]
        names = [pa.array(np.repeat(np.array([p[k] for p in parts], object), sizes), pa.string())
                 for k in (0, 1)]
        terms = pa.array([t for p in parts for t in p[2]], pa.binary()).cast(pa.string())
        return pa.record_batch(
            [*names, terms, pa.array([n for p in parts for n in p[2].values()], pa.int64()),
             pa.array([p[3][t] for p in parts for t in p[2]], pa.int64())],
            ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: dict = defaultdict(lambda: (Counter(), Counter()))
        for rows_ in batches:
            at = 0
            for texts in text_slices(rows_["text"]):
                names = zip(*(rows_[c].slice(at, len(texts)).to_pylist() for c in ("lang", "source")))
                at += len(texts)
                for key, value in zip(names, texts.cast(pa.binary()).to_pylist()):
                    found = Counter(value.translate(_LETTERS).split())
                    counted[key][0].update(found)
                    counted[key][1].update(found.keys())
                if sum(len(n) for n, _ in counted.values()) > COUNTED_TERMS:
                    yield batch(counted)
                    counted.clear()
        if counted:
            yield batch(counted)

    return rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _share(count: str, total: str, terms: str) -> Column:
    """A term's smoothed share in whole billionths, at least 1. Decimals keep large counts exact."""
    return F.expr(f"1 + (CAST({count} + {SMOOTHING} AS DECIMAL(20, 0)) * 1000000000) "
                  f"div ({total} + {SMOOTHING} * {terms})")


def joint_gaps(shares: np.ndarray) -> np.ndarray:
    """Sum over terms of the gap between two sources' shares, for all pairs; one row a term."""
    sources = shares.shape[1]
    out = np.zeros((sources, sources), np.int64)
    # Terms with equal shares come together, which keeps the columns of a product few.
    shares = shares[np.lexsort(shares.T)]
    step = max(1, COLUMNS // max(sources, 1))
    for at in range(0, len(shares), step):
        some = shares[at:at + step]
        levels = [np.unique(some[:, k], return_inverse=True) for k in range(sources)]
        firsts = np.cumsum([0, *(len(values) for values, _ in levels)])
        has = np.zeros((len(some), firsts[-1]), np.float32)
        for first, (_, level) in zip(firsts, levels):
            has[np.arange(len(some)), first + level] = 1
        joint = (has.T @ has).astype(np.int64)
        prices = np.concatenate([values for values, _ in levels])
        joint *= np.abs(prices[:, None] - prices)
        out += np.add.reduceat(np.add.reduceat(joint, firsts[:-1], axis=0), firsts[:-1], axis=1)
    return out


def _pair_gaps(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed gap of every two sources of a language, in both directions."""
    sources = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms"))
    dealt = groups.select("lang", "source", "absent").join(sources, "lang").withColumn(
        "sides", F.ceil(F.col("sources") / BLOCK_SOURCES)).withColumn(
        "side", F.pmod(F.xxhash64("source"), F.col("sides")))
    # Every two sides meet in a block of their own.
    meets = F.explode(F.expr(
        "transform(sequence(0L, sides - 1), other -> struct(least(side, other) AS a, "
        "greatest(side, other) AS b))")).alias("meets")
    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK_TERMS))
    # A row without a term tells a block of a source and of its share for terms that it lacks.
    members = dealt.select("lang", "source", "side", meets, F.explode(
        F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
        F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"))
    cells = kept.join(dealt.drop("absent"), ["lang", "source"]).select(
        "lang", "source", "side", meets, F.pmod(F.xxhash64("term"), blocks).alias("block"), "term",
        "share")

    def run(table: pa.Table) -> pa.Table:
        is_term = pc.is_valid(table["term"])
        members_, cells_ = table.filter(pc.invert(is_term)), table.filter(is_term)
        names, side = members_["source"], members_["side"].to_numpy()
        terms = pc.unique(cells_["term"])
        shares = np.tile(members_["share"].to_numpy(), (len(terms), 1))
        shares[pc.index_in(cells_["term"], terms).to_numpy(),
               pc.index_in(cells_["source"], names.combine_chunks()).to_numpy()] = cells_["share"].to_numpy()
        gaps = joint_gaps(shares)
        meets_ = table["meets"][0].as_py()
        wanted = ~np.eye(len(names), dtype=bool)
        if meets_["a"] != meets_["b"]:
            wanted &= side[:, None] != side
        one, other = np.nonzero(wanted)
        return pa.table({
            "lang": pa.array([table["lang"][0].as_py()] * len(one), pa.string()),
            "source": names.take(pa.array(one)), "item": names.take(pa.array(other)),
            "gap": gaps[one, other], "seen": np.full(len(one), len(terms), np.int64)})

    parts = members.unionByName(cells).groupBy("lang", "meets", "block").applyInArrow(
        run, "lang string, source string, item string, gap long, seen long")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("gap").alias("gap"),
                                                       F.sum("seen").alias("seen"))
    ends = groups.select("lang", "source", "absent", "terms")
    # Terms that no source of a block has differ by the two shares for missing terms.
    return sums.join(ends, ["lang", "source"]).join(
        ends.select("lang", F.col("source").alias("item"), F.col("absent").alias("other")),
        ["lang", "item"]).select("lang", "source", "item", (
            F.col("gap") + (F.col("terms") - F.col("seen")) * F.abs(F.col("absent") - F.col("other"))
        ).alias("value"))


def source_divergence(df: DataFrame, group: str = "lang", source: str = "source",
                      text: str = "text", documents: int = DOCUMENTS,
                      listed: int = LISTED_TERMS) -> DataFrame:
    """Compare the term shares of every two sources in a group, and list what each source overuses.

    Terms are runs of letters: ASCII ones, in lower case, and all characters beyond ASCII. Those in at
    least ``documents`` texts of their group count. Returns ``lang`` (the group), ``source``, ``part``,
    ``item``, ``value`` in billionths and ``rank`` from 1: for part ``pair`` every other source of the
    group and the summed gap to it, for part ``term`` the ``listed`` terms whose share is furthest above
    the group's. Ties go to the smaller item in byte order. Nulls are read as empty strings; repeated
    rows count again. A source without such terms, or a group without any, is compared all the same.
    An empty table gives no rows.
    """
    # Dealt by term at once, all further steps on terms need no second shuffle.
    counts = term_counts(df, group, source, text).repartition("lang", "term").groupBy(
        "lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    kept = counts.select("lang", "term", "source", "n", F.sum("docs").over(term).alias("in_docs"),
                         F.sum("n").over(term).alias("lang_n")).where(
        F.col("in_docs") >= documents).drop("in_docs").transform(saved)
    names = df.select(F.coalesce(F.col(group), F.lit("")).alias("lang"),
                      F.coalesce(F.col(source), F.lit("")).alias("source")).distinct()
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    groups = names.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(
        0, ["total", "lang_total", "terms"]).withColumn("absent", F.when(
            F.col("terms") > 0, _share("0", "total", "terms")).otherwise(F.lit(0))).transform(saved)
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "terms").alias("share"),
        _share("lang_n", "lang_total", "terms").alias("usual"))
    pairs = _pair_gaps(shares.drop("usual"), groups).withColumn("part", F.lit("pair"))
    terms = shares.where("share > usual").select(
        "lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"),
        F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank")]
    return pairs.select(*columns).unionByName(terms.select(*columns).where(F.col("rank") <= listed))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that each overuses."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
