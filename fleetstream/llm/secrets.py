"""Credentials in text, as character spans.

Three kinds have fixed patterns: values assigned to a name such as ``password``, access key ids and
long hexadecimal strings. What these patterns find serves as labelled examples. From them an automaton
of each kind's format is inferred, and from other strings with digits one of harmless formats. Every
such string is then scored: one that a credential format explains far better is a secret as well,
wherever it stands.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.llm.automata import Automaton
from fleetstream.llm.batches import column_step, text_slices

KINDS = ("assign", "access", "hex")

#: Kind of the spans that only their format gives away.
LIKELY = "likely"

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGNED_LETTERS = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Letters that every match of ``ASSIGNED`` has one of, in lower case.
_NAMES = ("passw", "secret", "token", "api")

#: Letters in a string whose format is scored. The other two kinds lie within such strings.
CANDIDATE_LETTERS = 12

#: Examples of each kind that its automaton is inferred from at most, and their greatest length.
EXAMPLES, EXAMPLE_LETTERS = 1_000, 128

#: How many times likelier a credential format must make a string: there are far more harmless ones.
LIKELIER = 10_000

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

#: 1 for letters and joining signs, 2 for digits, 0 for what separates strings.
_IN_STRING = np.array([2 if 0x30 <= b <= 0x39 else int(chr(b).isalpha() or chr(b) in "+/_=-") if b < 0x80 else 0
                       for b in range(256)], np.int8)

#: Symbols of the automata: letters by case and whether they are hexadecimal, digits, other signs.
_SYMBOLS = str.maketrans({chr(c): ("0" if chr(c).isdigit() else
                                   "a" if chr(c) in "abcdef" else "g" if chr(c).islower() else
                                   "A" if chr(c) in "ABCDEF" else "G")
                          for c in range(128) if chr(c).isalnum()})
_SYMBOL_COUNT = 11


def _strings(text: str) -> list[tuple[int, int, bool]]:
    """Start, end and whether there's a digit of each long string of letters, digits and signs."""
    # One byte for each character, so positions stay; those beyond Latin-1 become "?".
    kind = _IN_STRING[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
    edges = np.flatnonzero(np.diff(kind != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= CANDIDATE_LETTERS
    return [(s, e, bool((kind[s:e] == 2).any())) for s, e in zip(starts[long].tolist(), ends[long].tolist())]


def fixed_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans of the fixed kinds, by start and then kind, and the strings with a digit outside them."""
    lower = text.lower()
    found = []
    if any(name in lower for name in _NAMES):
        found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_LETTERS]
    strings = _strings(text)
    for start, end, _ in strings:
        for kind, pattern in (("access", ACCESS), ("hex", HEX)):
            found += [(kind, *m.span()) for m in pattern.finditer(text, start, end)]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    free = [(LIKELY, s, e) for s, e, digit in strings
            if digit and not any(a < e and s < b for _, a, b in found)]
    return found, free


def examples(df: DataFrame, text: str = "text", most: int = EXAMPLES) -> dict[str, list[str]]:
    """At most ``most`` different strings of each kind, and of strings that are none, picked by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                rows = set()
                for value in texts.to_pylist():
                    found, free = fixed_spans(value or "")
                    for kind, start, end in found + free:
                        string = value[start:end]
                        if kind == "assign":
                            string = ASSIGNED.match(string)[2]
                        if len(string) <= EXAMPLE_LETTERS:
                            rows.add((kind, string))
                kinds, strings = zip(*rows) if rows else ((), ())
                yield pa.record_batch({"kind": pa.array(kinds, pa.string()),
                                       "string": pa.array(strings, pa.string())})

    strings = df.select(F.col(text).alias("text")).mapInArrow(run, "kind string, string string").distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("string"), "string")
    out: dict[str, list[str]] = {}
    for row in strings.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).collect():
        out.setdefault(row.kind, []).append(row.string)
    return out


def infer_formats(strings: dict[str, list[str]]) -> dict[str, Automaton]:
    """An automaton for each kind of credential with examples, and one for harmless strings.

    The latter leaves out strings that a credential format explains far better than chance does: text
    holds secrets that no pattern has labelled.
    """
    formats = {kind: Automaton([s.translate(_SYMBOLS) for s in strings[kind]], _SYMBOL_COUNT)
               for kind in KINDS if kind in strings}
    harmless = [s for s in (s.translate(_SYMBOLS) for s in strings.get(LIKELY, []))
                if not _stands_out(s, formats, -(len(s) + 1) * math.log(_SYMBOL_COUNT + 1))]
    return formats | {LIKELY: Automaton(harmless, _SYMBOL_COUNT)}


def _stands_out(symbols: str, formats: dict[str, Automaton], otherwise: float) -> bool:
    return any(model.log_likelihood(symbols) - otherwise > math.log(LIKELIER)
               for kind, model in formats.items() if kind != LIKELY)


def is_likely(string: str, formats: dict[str, Automaton]) -> bool:
    """Whether some credential format makes the string far likelier than harmless formats do."""
    symbols = string.translate(_SYMBOLS)
    return _stands_out(symbols, formats, formats[LIKELY].log_likelihood(symbols))


def find_secrets(df: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the spans of credentials in each whole text as ``into``: array of (kind, start, end).

    They are ordered by start, then kind: assign, access, hex, likely. Offsets count code points, ends
    are exclusive. Spans of the fixed kinds may overlap each other; likely ones touch no other span.
    Formats are inferred from ``df`` itself, so without any span of a fixed kind there is none at all. A
    null or empty text has no spans; a column named ``into`` is replaced.
    """
    formats = infer_formats(examples(df, text))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for texts in text_slices(batch):
                rows = []
                for value in texts.to_pylist():
                    found, free = fixed_spans(value or "")
                    found += [span for span in free if is_likely(value[span[1]:span[2]], formats)]
                    rows.append([dict(zip(("kind", "start", "end"), span))
                                 for span in sorted(found, key=lambda s: (s[1], (*KINDS, LIKELY).index(s[0])))])
                parts.append(pa.array(rows, _SPANS))
            yield pa.concat_arrays(parts) if parts else pa.array([], _SPANS)

    return df.withColumn(into, column_step(run, "array<struct<kind:string,start:int,end:int>>", F.col(text)))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the fixed kinds."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_secrets(documents).select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_written(F.filter("spans", lambda s: s["kind"] != LIKELY)), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))
