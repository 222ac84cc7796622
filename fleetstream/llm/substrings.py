"""Removal of long word sequences that occur more than once in a corpus.

All suffixes of all texts form a suffix tree; a repeated passage is the path to one of its deep
inner nodes. The tree is never built whole. Suffixes are split by a short sequence of words near
their beginning (an anchor), and a part of the tree is built only where texts with the same anchor
go on differently:

1. Each window of a text (``window`` consecutive words) is filed under the anchor with the least
   hash in it. Equal windows have equal anchors. Windows in a row with one anchor make a run.
2. Runs with the same words as another are repeated as they stand.
3. Different runs with one anchor meet in one task, which builds the subtree of their suffixes. Its
   nodes at depth ``window`` with two suffixes or more are the repeated windows.
4. Where an anchor has more runs than a task can hold, its windows are split by longer prefixes, up
   to whole windows, whose copies are simply counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.batches import column_step, gather, text_slices
from fleetstream.llm.shingles import sequence_hashes, word_hashes
from fleetstream.llm.storage import saved, stored

WINDOW_WORDS = 35
ANCHOR_WORDS = 8

#: Words of suffixes in one subtree task, and in one anchor's runs before they are split further.
TASK_WORDS, ANCHOR_LIMIT = 2_000_000, 1_000_000

_STEP = 0xC2B2AE3D27D4EB4F


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def window_runs(words: np.ndarray, counts: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Runs of windows with the same anchor in a batch of texts.

    Gives each run's ``text`` (its place in the batch), ``start`` (first word), ``windows`` (how
    many), ``anchor``, ``content`` (a hash of all its words) and ``inner`` (whether the anchor
    occurs in it twice, so that the run could repeat itself).
    """
    total = len(words)
    if total < window:
        none = np.zeros(0, np.int64)
        return dict.fromkeys(("text", "start", "windows", "anchor", "content", "inner"), none)
    grams = sequence_hashes(words, ANCHOR_WORDS)
    anchors = _least(grams, window - ANCHOR_WORDS + 1)
    text_of = np.repeat(np.arange(len(counts)), counts)
    begins = np.cumsum(counts) - counts
    valid = text_of[:len(anchors)] == text_of[window - 1:]
    fresh = np.ones(len(anchors), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | ~valid[:-1]
    at = np.flatnonzero(valid)
    first = at[fresh[at]]
    sizes = np.diff(np.append(np.searchsorted(at, first), len(at)))
    stops = first + sizes + window - 1
    with np.errstate(over="ignore"):
        powers, inverse = (np.full(total + 1, x, np.uint64)
                           for x in (_STEP, pow(_STEP, -1, 1 << 64)))
        for x in (powers, inverse):
            x[0] = 1
            np.multiply.accumulate(x, out=x)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:total])])
        content = (sums[stops] - sums[first]) * inverse[first]
    own = gather(first, stops - first - ANCHOR_WORDS + 1)
    hits = grams[own] == np.repeat(anchors[first], stops - first - ANCHOR_WORDS + 1)
    runs = np.repeat(np.arange(len(first)), stops - first - ANCHOR_WORDS + 1)
    return {"text": text_of[first], "start": first - begins[text_of[first]], "windows": sizes,
            "anchor": anchors[first].view(np.int64), "content": content.view(np.int64),
            "inner": np.bincount(runs[hits], minlength=len(first)) > 1}


def repeated_suffixes(words: np.ndarray, sizes: np.ndarray, depth: int) -> np.ndarray:
    """For each position, whether the ``depth`` words from there occur at another position too.

    ``words`` holds sequences end to end, of ``sizes`` words. Two suffixes are below the same node
    at some depth if their beginnings of that length are equal. Nodes at twice a depth follow from
    pairs of nodes, so the tree's levels 1, 2, 4 ... and at last ``depth`` are numbered in turn.
    """
    nodes, at = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while at < depth:
        step = min(at, depth - at)
        pairs = nodes[:-step] * (len(words) + 1) + nodes[step:]
        nodes, at = np.unique(pairs, return_inverse=True)[1], at + step
    ends = np.repeat(np.cumsum(sizes), sizes)
    whole = np.flatnonzero(np.arange(len(words)) + depth <= ends)
    out = np.zeros(len(words), bool)
    out[whole] = np.bincount(nodes[whole])[nodes[whole]] > 1
    return out


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of True."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    starts = np.flatnonzero(edges == 1)
    return starts, np.flatnonzero(edges == -1) - starts


def repeated_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Repeated windows as ranges: ``id``, ``start`` (a word) and ``windows``; may overlap.

    ``texts`` has ``id`` (long, unique) and ``text``.
    """

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch["text"]):
                ids = batch["id"].slice(at, len(part)).to_numpy(zero_copy_only=False)
                at += len(part)
                runs = window_runs(*word_hashes(part), window)
                yield pa.record_batch({
                    "anchor": pa.array(runs["anchor"], pa.int64()),
                    "content": pa.array(runs["content"], pa.int64()),
                    "id": pa.array(ids[runs["text"]], pa.int64()),
                    "start": pa.array(runs["start"], pa.int32()),
                    "windows": pa.array(runs["windows"], pa.int32()),
                    "inner": pa.array(runs["inner"].astype(bool), pa.bool_())})

    runs = texts.mapInArrow(runs_of, "anchor long, content long, id long, start int, windows int, "
                                     "inner boolean")
    with stored(runs, "window-runs") as runs:
        contents = runs.groupBy("anchor", "content").agg(
            F.count("*").alias("n"), F.min(F.struct("id", "start", "windows", "inner")).alias("r"))
        with stored(contents, "run-contents") as contents:
            copied = runs.join(contents.where("n > 1").select("anchor", "content"),
                               ["anchor", "content"]).select("id", "start", "windows")
            shared = contents.groupBy("anchor").agg(
                F.count("*").alias("runs"), F.sum(F.col("r.windows") + window - 1).alias("words"),
                F.max("r.inner").alias("inner")).where("runs > 1 or inner")
            open_runs = contents.join(shared.select("anchor", "words"), "anchor").select(
                "r.id", F.struct("r.start", "r.windows", "anchor",
                                 (F.col("words") > ANCHOR_LIMIT).alias("split")).alias("run"))
            positions = open_runs.groupBy("id").agg(F.collect_list("run").alias("at")).transform(saved)
            differing = _differing_runs(texts.join(positions, "id"), window)
            return copied.unionByName(differing).transform(saved)


def _differing_runs(texts: DataFrame, window: int) -> DataFrame:
    """Repeated windows among different runs that share an anchor."""

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in text_slices(batch["text"]):
                rows = batch.slice(at, len(part))
                at += len(part)
                words, counts = word_hashes(part)
                begins = np.cumsum(counts) - counts
                run = rows["at"].flatten()
                owner = np.repeat(np.arange(len(part)),
                                  rows["at"].value_lengths().to_numpy(zero_copy_only=False))
                start, sizes, anchor, split = (
                    run.field(k).to_numpy(zero_copy_only=False) for k in range(4))
                # A split run gives each window on its own, filed under all of its words.
                single = np.where(split, sizes, 1)
                pick = np.repeat(np.arange(len(run)), single)
                start = start[pick] + gather(np.zeros(len(run), np.int64), single)
                length = np.where(split, 1, sizes)[pick] + window - 1
                first = begins[owner[pick]] + start
                if len(words) >= window:
                    whole = sequence_hashes(words, window).view(np.int64)
                    key = np.where(split[pick], whole[np.minimum(first, len(whole) - 1)],
                                   anchor[pick])
                else:
                    key = anchor[pick]
                data = [b"" if alone else words[a:a + n].tobytes()
                        for a, n, alone in zip(first, length, split[pick])]
                yield pa.record_batch({
                    "id": rows["id"].take(pa.array(owner[pick])), "start": pa.array(start, pa.int32()),
                    "key": pa.array(key, pa.int64()), "split": pa.array(split[pick]),
                    "words": pa.array(data, pa.binary())})

    parts = texts.select("id", "text", "at").mapInArrow(
        suffixes, "id long, start int, key long, split boolean, words binary")
    with stored(parts, "suffixes") as parts:
        total = parts.agg(F.sum(F.length("words") / 8)).first()[0] or 0
        tasks = max(1, int(total // TASK_WORDS) + 1)

        def subtrees(table: pa.Table) -> pa.Table:
            table = table.combine_chunks()
            sizes = np.array([len(w) // 8 for w in table["words"].to_pylist()], np.int64)
            words = np.frombuffer(b"".join(table["words"].to_pylist()), np.uint64)
            # No window starts at a sequence's last words, so ranges never span two sequences.
            found, windows = _ranges(repeated_suffixes(words, sizes, window))
            stops = np.cumsum(sizes)
            owner = np.searchsorted(stops, found, side="right")
            start = found - (stops - sizes)[owner] + table["start"].to_numpy()[owner]
            return pa.table({"id": table["id"].take(pa.array(owner)),
                             "start": pa.array(start, pa.int32()),
                             "windows": pa.array(windows, pa.int32())})

        trees = parts.where("not split").withColumn(
            "task", F.pmod(F.xxhash64("key"), F.lit(tasks))).groupBy("task").applyInArrow(
                subtrees, "id long, start int, windows int")
        alone = parts.where("split").select("key", "id", "start")
        copies = alone.groupBy("key").count().where("count > 1").select("key")
        split = alone.join(copies, "key").select("id", "start", F.lit(1).alias("windows"))
        return trees.unionByName(split).transform(saved)


def drop_repeats(df: DataFrame, id_column: str = "doc_id", text: str = "text",
                 window: int = WINDOW_WORDS, n_words: str = "n_words",
                 n_removed: str = "n_removed") -> DataFrame:
    """Remove every word that lies in a repeated window of ``window`` words.

    All copies of a passage go, the first as well; windows are judged on the input. ``text``
    becomes its remaining words joined by single spaces, and ``n_words`` and ``n_removed`` (long)
    are added, replacing columns of those names. Words are runs without ASCII white space. A null
    text has none and becomes empty. Ids must be integers without repeats.
    """
    texts = df.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    ranges = repeated_ranges(texts.where("id is not null"), window).groupBy("id").agg(
        F.collect_list(F.struct("start", "windows")).alias("at")).transform(saved)

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for row in batch:
                words = (row["text"].as_py() or "").encode().split()
                removed = 0
                if row["at"].is_valid:
                    at = row["at"].values
                    start = at.field(0).to_numpy()
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + at.field(1).to_numpy() + window - 1, -1)
                    keep = np.cumsum(change[:-1]) == 0
                    removed = len(words) - int(keep.sum())
                    kept = [w for w, k in zip(words, keep.tolist()) if k]
                rows.append(((b" ".join(kept if removed else words)).decode(), len(words), removed))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.StructArray.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.int64())], ["text", "words", "removed"])

    own = [c for c in df.columns if c not in (n_words, n_removed)]
    names = {c: f"_{k}" for k, c in enumerate(own)}
    rows = df.select(*(F.col(f"`{c}`").alias(a) for c, a in names.items()),
                     F.col(id_column).cast("long").alias("id"))
    cleaned = rows.join(ranges, "id", "left").withColumn("cut", column_step(
        cut, "text string, words long, removed long",
        F.struct(F.col(names[text]).alias("text"), "at")))
    return cleaned.select(*(F.col("cut.text" if c == text else a).alias(c)
                            for c, a in names.items()),
                          F.col("cut.words").alias(n_words), F.col("cut.removed").alias(n_removed))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 35 words that occur elsewhere: counts and a digest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
