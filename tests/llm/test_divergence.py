"""Source divergence against a plain computation over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from fleetstream.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, n string, share int"


def _expected(rows, documents, listed):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= documents]
        shares = {}
        whole = Counter()
        for (own, source), counts in groups.items():
            if own == lang:
                whole.update({t: counts[t] for t in kept})
        for source, counts in [*((s, c) for (own, s), c in groups.items() if own == lang),
                               (None, whole)]:
            total = sum(counts[t] for t in kept)
            shares[source] = {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in shares.keys() - {None}:
            pairs = [(-sum(abs(shares[source][t] - shares[other][t]) for t in kept), other.encode())
                     for other in shares.keys() - {None, source}]
            terms = [(shares[None][t] - shares[source][t], t.encode()) for t in kept
                     if groups[lang, source][t] and shares[source][t] > shares[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:listed])):
                out += [(lang, source, part, item.decode(), -value, rank)
                        for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def _rows(seed, count, sources):
    pick = random.Random(seed)
    words = [*(f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(150)), "Éa", "中文", "ÉA"]
    return [(k, " ".join(pick.choice(words[:pick.randrange(1, len(words))]).upper()
                         if pick.random() < 0.1 else pick.choice(words) for _ in range(40)),
             pick.choice(["en", "de", None]), pick.choice(sources), "x", 1) for k in range(count)]


def _got(df, **options):
    return sorted(map(tuple, divergence.source_divergence(df, **options).collect()))


def test_equals_a_plain_computation(spark):
    odd = [(900, None, "en", "s1", None, None), (901, "", "fr", None, "", 0), (902, "\x00 12 \x7f_", "fr", "b", "", 0),
           (903, "solo " * 5_000, "en", "s2", "", 0)]
    rows = [*_rows(1, 300, ["s1", "s2", "S3", "", None]), *odd, odd[0]]
    df = spark.createDataFrame(rows, SCHEMA)
    assert _got(df, documents=5, listed=7) == _expected(rows, 5, 7)
    assert _got(df.limit(0)) == []


def test_sources_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 3)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 40)
    rows = _rows(2, 200, [f"s{k}" for k in range(9)])
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert _got(df, documents=2, listed=3) == _expected(rows, 2, 3)


def test_products_equal_summed_gaps():
    shares = np.random.default_rng(1).integers(1, 50, (500, 7)) ** 4
    expected = np.abs(shares[:, :, None] - shares[:, None, :]).sum(axis=0)
    assert (divergence.joint_gaps(shares) == expected).all()
    assert (divergence.joint_gaps(shares[:0]) == 0).all()
