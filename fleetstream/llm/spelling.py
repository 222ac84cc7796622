"""Spelling variants: words one edit apart, grouped under their most frequent form.

All words form a trie, kept as a table of edges. A search state says how much of a word has been read,
at which node of the trie that ended, and that one edit was made on the way. States and edges are
joined level by level; a state that has read its whole word at a node where a word ends has found a
neighbour.

Few states suffice, as two words one edit apart agree in the first or the last half of the longer one.
The first half needs no search: it leads down the word's own path. The edit follows behind it, where the
trie has few branches. Words that agree in their last half are found in the same way from their
mirror images.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.batches import text_slices
from fleetstream.llm.storage import saved, stored

#: Letters and occurrences that a word needs to be compared.
LETTERS, OCCURRENCES = 5, 3

#: How many times as frequent as a word its form must be.
FORM_RATIO = 2

#: One word in so many gets a letter removed, so that the grouping meets misspellings of known words.
DAMAGED = 97

#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 500_000

#: Down to this depth an edge of the trie is one letter; below, edges grow with the depth, so even a
#: word of thousands of letters has few.
SINGLE_LETTERS = 32

#: Latin-1 letters, with ASCII ones in lower case; the rest separates words.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20
                 for b in range(256))


def damaged(word: bytes, document: int) -> bytes:
    """The Latin-1 ``word`` as it counts for a document: as it is, or without one of its letters."""
    chance = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(),
                        zlib.crc32(b"%d:" % document))
    if chance % DAMAGED:
        return word
    at = chance % len(word)
    return word[:at] + word[at + 1:]


def word_counts(df: DataFrame, id_column: str, text: str) -> DataFrame:
    """Every ``word`` with its occurrences ``n``."""

    def batch(counted: Counter) -> pa.RecordBatch:
        return pa.record_batch({"word": pa.array([w.decode("latin-1") for w in counted], pa.string()),
                                "n": pa.array(counted.values(), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter = Counter()
        for rows in batches:
            at = 0
            for texts in text_slices(rows["text"]):
                ids = rows["id"].slice(at, len(texts)).to_pylist()
                at += len(texts)
                for document, value in zip(ids, texts.to_pylist()):
                    # Characters beyond Latin-1 become "?", which separates words like any other.
                    found = Counter(value.encode("latin-1", "replace").translate(_LETTERS).split())
                    for word, n in found.items():
                        counted[damaged(word, document)] += n
                if len(counted) > COUNTED_WORDS:
                    yield batch(counted)
                    counted.clear()
        if counted:
            yield batch(counted)

    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).dropna()
    return rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _depths(most: int) -> list[int]:
    """The depths at which the trie has nodes."""
    out = [0]
    while out[-1] < most:
        out.append(out[-1] + (1 if out[-1] < SINGLE_LETTERS else out[-1] // 4))
    return out


def _read_both_ways(word: str) -> Column:
    """A word as the trie holds it: from its first letter and, apart from those, from its last."""
    return F.array(F.concat(F.lit(">"), F.col(word)), F.concat(F.lit("<"), F.reverse(word)))


def _paths(words: DataFrame) -> DataFrame:
    """Every edge on the way of every word, in both directions: its ``node`` and the letters it reads."""
    depths = _depths(1 + (words.agg(F.max(F.length("word"))).first()[0] or 0))
    steps = F.arrays_zip(F.array(*map(F.lit, depths)).alias("at"),
                         F.array(*map(F.lit, [*depths[1:], depths[-1] + 1])).alias("next"))
    return words.select(F.explode(_read_both_ways("word")).alias("word")).select(
        "word", F.inline(F.filter(steps, lambda step: step["at"] < F.length("word")))).select(
        "word", "at", "next", F.xxhash64(F.expr("left(word, at)")).alias("node"),
        F.expr("substring(word, at + 1, next - at)").alias("own"))


def near_words(words: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """All pairs ``word``, ``near`` that differ by one inserted, deleted or replaced letter.

    Each pair comes in both directions. ``words`` has one row for each ``word``. ``keep`` stores a table
    that is used more than once.
    """
    paths = _paths(words)
    edges = keep(paths.select(F.col("node").alias("from"), F.col("own").alias("read"), F.xxhash64(
        F.expr("left(word, at + length(own))")).alias("to")).distinct(), "edges")
    # The edit lies on an edge that ends in the second half of the word. Of two words of equal length
    # one finds the other, and of two others the longer finds the shorter.
    behind = paths.where(F.col("next") > F.floor((F.length("word") - 1) / 2)).drop("next")
    edited = F.expr("""array(
        IF(length(own) = length(read) AND read > own AND levenshtein(own, read, 1) = 1,
           at + length(read), NULL),
        IF(length(word) > at + length(read)
             AND levenshtein(substring(word, at + 1, length(read) + 1), read, 1) = 1,
           at + length(read) + 1, NULL))""")
    states = behind.join(edges, F.col("node") == F.col("from")).select(
        "word", F.col("to").alias("node"), F.explode(edited).alias("at")).where("at IS NOT NULL")
    found = None
    while True:
        states = keep(states, "states")
        whole = states.where(F.col("at") == F.length("word")).select("word", "node")
        found = whole if found is None else found.unionByName(whole)
        states = states.where(F.col("at") < F.length("word"))
        if states.isEmpty():
            break
        states = states.join(edges, (F.col("node") == F.col("from")) & F.expr(
            "substring(word, at + 1, 1) = left(read, 1)")).where(
            "substring(word, at + 1, length(read)) = read").select(
            "word", F.col("to").alias("node"), F.expr("at + length(read)").alias("at"))
    ends = words.select(F.col("word").alias("near"), F.explode(_read_both_ways("word")).alias("way")).select(
        "near", F.xxhash64("way").alias("node"))
    letters = F.expr("substring(word, 2)")
    pairs = found.join(ends, "node").select(
        F.when(F.col("word").startswith("<"), F.reverse(letters)).otherwise(letters).alias("word"), "near")
    # Nodes are known by hash, so what was found is compared itself.
    pairs = pairs.where(F.levenshtein("word", "near", 1) == 1)
    return pairs.select(F.inline(F.expr(
        "array(struct(word, near), struct(near AS word, word AS near))"))).distinct()


def _with_roots(forms: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Add ``root``, where following ``form`` from each word ends. Each pass doubles the steps made."""
    steps = keep(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = keep(steps.join(further, "root", "left"), "roots")
        steps = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(df: DataFrame, id_column: str = "doc_id", text: str = "text",
                      letters: int = LETTERS, occurrences: int = OCCURRENCES) -> DataFrame:
    """Group the words of all texts under their most frequent spelling.

    Words are runs of Latin-1 letters, ASCII ones in lower case, of at least ``letters`` letters and
    ``occurrences`` occurrences. One word of a document in 97 counts without one of its letters.
    Returns ``word``, ``form`` (its most frequent near word, if that is at least twice as frequent;
    ties go to the first in code-point order), ``root`` (where following forms ends; the word itself
    without one), ``n`` (occurrences), ``n_near`` (near words) and ``form_n``. Rows with a null id or
    text have no words; repeated rows count again. An empty table gives no rows.
    """
    with ExitStack() as tables:
        def keep(table: DataFrame, label: str) -> DataFrame:
            return tables.enter_context(stored(table, label))

        words = keep(word_counts(df, id_column, text).where(
            (F.length("word") >= letters) & (F.col("n") >= occurrences)), "words")
        counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
        best = near_words(words, keep).join(counts, "near").groupBy("word").agg(
            F.count("*").alias("n_near"),
            F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
        known = -F.col("best.less") >= FORM_RATIO * F.col("n")
        forms = keep(words.join(best, "word", "left").select(
            "word", F.when(known, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(known, -F.col("best.less")).alias("form_n")), "forms")
        return saved(_with_roots(forms, keep).select("word", "form", "root", "n", "n_near", "form_n"))


def document_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the documents with its most frequent spelling."""
    return spelling_variants(spark.read.parquet(f"{data_dir}/documents.parquet"))
