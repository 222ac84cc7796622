"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon comes from labelled documents: words, and word beginnings, that toxic documents use far
more often than others. It is kept as a trie. A word is looked up by running its Levenshtein
automaton over the trie, so a term with one letter wrong, missing or added still matches, unless
ordinary documents use that spelling. Each match is weighed by the words and quotation marks around
it, as reported abuse counts for less than abuse. A logistic curve over the weights gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.batches import column_step
from fleetstream.llm.storage import saved

#: Labelled documents that the model is fitted on, at most.
FIT_DOCUMENTS = 20_000

#: Terms in the lexicon, at most.
LEXICON_TERMS = 2_000

#: A term must be in this share of the toxic documents, and in this many. It must also follow as
#: many different words, or the documents are copies of one text.
LEAST_SHARE, LEAST_DOCUMENTS = 0.01, 5

#: Log odds for toxic documents from which a word counts as a term.
LEAST_LOG_ODDS = 3.0

#: Shortest and longest word beginning that can be a term, and shortest term met misspelled.
SHORTEST_STEM, LONGEST_STEM, SHORTEST_FUZZY = 4, 8, 5

#: Words on either side of a match that tell how it is meant.
CONTEXT_WORDS = 6

#: Weight of a match inside quotation marks, and of one near a word that reports speech.
QUOTED, REPORTED = 0.5, 0.5

#: Words that report what others say, in English, French, German and Spanish.
REPORTING = frozenset((
    "said says wrote writes called calls quote quoted quotes reported reports "
    "dit écrit appelé cite sagte schrieb nannte zitiert dijo escribió llamó cita").split())

_WORD = re.compile(r"\w+")
_QUOTATION = re.compile(r"\"[^\"\n]{1,400}\"|“[^”]{1,400}”|«[^»]{1,400}»|„[^“”]{1,400}[“”]")


class Lexicon:
    """Terms in a trie, searched with Levenshtein automata.

    ``stems`` match the beginning of a word exactly, ``words`` a whole word with at most one edit.
    ``ordinary`` lists spellings near a term that are words of their own.
    """

    def __init__(self, words: set[str], stems: set[str], ordinary: frozenset[str] = frozenset()):
        self.words, self.stems, self.ordinary = words, stems, ordinary
        self.trie: dict = {}
        fuzzy = [w for w in words if len(w) >= SHORTEST_FUZZY]
        for word in fuzzy:
            node = self.trie
            for letter in word:
                node = node.setdefault(letter, {})
            node[""] = word
        # One edit leaves the first or the second half of a term whole, and its length nearly so.
        lengths = (-1, 0, 1)
        self.heads = {(w[:len(w) // 2], len(w) + n) for w in fuzzy for n in lengths}
        self.tails = {(w[len(w) // 2:], len(w) + n) for w in fuzzy for n in lengths}
        self.head_sizes = sorted({len(h) for h, _ in self.heads})
        self.tail_sizes = sorted({len(t) for t, _ in self.tails})

    def match(self, word: str) -> str | None:
        """The term that ``word`` is, begins with or misspells."""
        if word in self.words:
            return word
        for size in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1):
            if word[:size] in self.stems:
                return word[:size]
        if word in self.ordinary or len(word) < SHORTEST_FUZZY - 1:
            return None
        length = len(word)
        for size in self.head_sizes:
            if (word[:size], length) in self.heads:
                return self.misspelled(word)
        for size in self.tail_sizes:
            if (word[-size:], length) in self.tails:
                return self.misspelled(word)
        return None

    def misspelled(self, word: str) -> str | None:
        """A term one edit from ``word``.

        The automaton's state after some letters of a term is the edit distance to each beginning
        of ``word``. A branch of the trie is left once no beginning is within one edit.
        """
        states = [(self.trie, list(range(len(word) + 1)))]
        while states:
            node, row = states.pop()
            if "" in node and row[-1] <= 1:
                return node[""]
            for letter, child in node.items():
                if letter:
                    following = [row[0] + 1]
                    for k, own in enumerate(word):
                        following.append(min(row[k] + (own != letter), row[k + 1] + 1,
                                             following[k] + 1))
                    if min(following) <= 1:
                        states.append((child, following))
        return None


@dataclass
class Model:
    """A lexicon and the logistic curve over ``features``."""

    lexicon: Lexicon = field(default_factory=lambda: Lexicon(set(), set()))
    weights: tuple[float, ...] = (-20.0, 0.0, 0.0)


def features(text: str, matches: dict[str, str | None], lexicon: Lexicon) -> tuple[float, float]:
    """How much abuse a text holds, in all and by its length. ``matches`` remembers words."""
    low = text.lower()
    words = _WORD.findall(low)
    abusive = False
    for word in set(words):
        if word not in matches:
            matches[word] = lexicon.match(word)
        abusive = abusive or matches[word] is not None
    if not abusive:
        return 0.0, 0.0
    quotations = [m.span() for m in _QUOTATION.finditer(low)]
    weight, quotation = 0.0, 0
    for k, found in enumerate(_WORD.finditer(low)):
        if not matches[found[0]]:
            continue
        while quotation < len(quotations) and quotations[quotation][1] <= found.start():
            quotation += 1
        own = 1.0
        if quotation < len(quotations) and quotations[quotation][0] < found.start():
            own *= QUOTED
        if not REPORTING.isdisjoint(words[max(0, k - CONTEXT_WORDS):k + CONTEXT_WORDS + 1]):
            own *= REPORTED
        weight += own
    return float(np.log1p(weight)), float(np.log1p(1000 * weight / len(words)))


def _terms(text: str) -> set[str]:
    """Words of a text, and their beginnings with a ``*``."""
    words = set(_WORD.findall(text.lower()))
    stems = {w[:n] + "*" for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM + 1))}
    return {w for w in words if len(w) >= SHORTEST_STEM} | stems


def _term_counts(sample: DataFrame, terms: frozenset[str] | None) -> DataFrame:
    """Documents with each term; of all terms, or of those given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch["text"].to_pylist():
                found = _terms(text or "")
                counts.update(found if terms is None else found & terms)
            yield pa.record_batch({"term": pa.array(counts.keys(), pa.string()),
                                   "n": pa.array(counts.values(), pa.int64())})

    return sample.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(
        F.sum("n").alias("n"))


def _term_contexts(sample: DataFrame, terms: frozenset[str]) -> DataFrame:
    """Different words that come before each of the terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = set()
            for text in batch["text"].to_pylist():
                words = _WORD.findall((text or "").lower())
                for before, word in zip(["", *words], words):
                    pairs.update((term, before) for term in _terms(word) & terms)
            yield pa.record_batch({"term": pa.array([t for t, _ in pairs], pa.string()),
                                   "before": pa.array([b for _, b in pairs], pa.string())})

    return sample.select("text").mapInArrow(run, "term string, before string").groupBy("term").agg(
        F.countDistinct("before").alias("n"))


def choose_terms(toxic: dict[str, int], other: dict[str, int], n_toxic: int,
                 n_other: int) -> tuple[set[str], set[str]]:
    """Words and stems for the lexicon, from the documents that hold each candidate.

    A stem replaces the words and longer stems it covers if it is as telling as they are.
    """
    def odds(term: str) -> float:
        a, b = toxic[term] + 0.5, other.get(term, 0) + 0.5
        return float(np.log(a / (n_toxic - a + 1)) - np.log(b / (n_other - b + 1)))

    telling = {t: odds(t) for t in toxic}
    telling = {t: o for t, o in telling.items() if o >= LEAST_LOG_ODDS}
    words, stems = set(), set()
    for term in sorted(telling, key=lambda t: (len(t.rstrip("*")), t)):
        plain = term.rstrip("*")
        if any(plain[:n] in stems for n in range(SHORTEST_STEM, len(plain) + 1)):
            continue
        if not term.endswith("*"):
            words.add(plain)
            continue
        # A stem is worth more than its words only if it is in clearly more documents than any.
        longest = max((toxic[t] for t in telling
                       if not t.endswith("*") and t.startswith(plain)), default=0)
        if toxic[term] >= 1.5 * longest:
            stems.add(plain)
    return words, stems


def fit(df: DataFrame, toxic: Column, text: str = "text", documents: int = FIT_DOCUMENTS) -> Model:
    """Learn a lexicon and weights from rows whose ``toxic`` is 0 or 1; null rows are left out.

    At most about ``documents`` rows are used, chosen by a hash of their text, so the model's cost
    doesn't grow with the corpus. Without a toxic row the model scores every text near 0.
    """
    labelled = df.select(F.col(text).alias("text"), toxic.cast("int").alias("toxic")).where(
        "toxic is not null")
    rows = df.select(toxic.alias("toxic")).where("toxic is not null").count()
    if rows > documents:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20))
                                  < int((1 << 20) * documents / rows))
    sample = labelled.transform(saved)
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic:
        return Model()
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * n_toxic)
    counted = _term_counts(sample.where("toxic = 1"), None).where(F.col("n") >= least)
    found = dict(counted.orderBy(F.desc("n"), "term").limit(20 * LEXICON_TERMS).collect())
    contexts = _term_contexts(sample.where("toxic = 1"), frozenset(found))
    found = {row["term"]: found[row["term"]] for row in contexts.where(F.col("n") >= least).collect()}
    other = dict(_term_counts(sample.where("toxic = 0"), frozenset(found)).collect())
    words, stems = choose_terms(found, other, n_toxic, n_other)
    words = set(sorted(words, key=lambda w: (-found[w], w))[:LEXICON_TERMS])
    lexicon = Lexicon(words, stems)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spellings = {w for t in batch["text"].to_pylist() for w in _WORD.findall((t or "").lower())}
            yield pa.record_batch({"word": pa.array(
                [w for w in spellings if w not in words and lexicon.match(w)], pa.string())})

    ordinary = sample.where("toxic = 0").select("text").mapInArrow(near, "word string").distinct()
    lexicon = Lexicon(words, stems, frozenset(row["word"] for row in ordinary.collect()))
    table = sample.select("toxic", _features(lexicon, "text").alias("x")).select(
        "toxic", "x.*").toPandas()
    return Model(lexicon, _logistic(table[["total", "density"]].to_numpy(),
                                    table["toxic"].to_numpy()))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton's method; the first is the constant."""
    x = np.column_stack([np.ones(len(x)), x])
    weights, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge,
                                   x.T @ (p - y) + ridge @ weights)
    return tuple(weights.tolist())


def _features(lexicon: Lexicon, text: str) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matches: dict[str, str | None] = {}
        for texts in batches:
            rows = []
            for value in texts:
                if len(matches) > 500_000:
                    matches.clear()
                rows.append(features(value.as_py() or "", matches, lexicon))
            total, density = zip(*rows) if rows else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array(total, pa.float64()), pa.array(density, pa.float64())],
                ["total", "density"])

    return column_step(run, "total double, density double", F.col(text))


def with_toxicity(df: DataFrame, model: Model, text: str = "text",
                  into: str = "toxicity") -> DataFrame:
    """Add each whole text's toxicity, from 0 to 1, as ``into``, replacing such a column.

    A null or empty text scores as one without any term.
    """
    constant, total, density = model.weights
    found = df.withColumn(into, _features(model.lexicon, text))
    line = constant + total * F.col(into)["total"] + density * F.col(into)["density"]
    return found.withColumn(into, 1 / (1 + F.exp(-line)))


def held_out(id_column: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model is fitted on."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def fit_on_labels(spark: SparkSession, documents: DataFrame, data_dir: str) -> Model:
    """The model of the labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        ~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    rows = labels.count()
    if rows > FIT_DOCUMENTS:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
                              < int((1 << 20) * FIT_DOCUMENTS / rows))
    # The labels left are bounded by FIT_DOCUMENTS, so the documents needn't be shuffled.
    joined = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    return fit(joined, F.col("toxic"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled documents that aren't held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = with_toxicity(documents, fit_on_labels(spark, documents, data_dir), into="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
