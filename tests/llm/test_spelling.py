"""Spelling variants against a plain comparison of all words, on made-up texts."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from fleetstream.llm import spelling


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]


def _expected(rows, letters=5, occurrences=3):
    counts = Counter()
    for doc, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if doc is not None else ():
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= occurrences}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words.get(form[w])))
    return sorted(out)


def _got(df, **options):
    return sorted(map(tuple, spelling.spelling_variants(df, **options).collect()))


def test_equals_a_comparison_of_all_words(spark):
    pick = random.Random(3)
    letters = "abé"
    words = ["".join(pick.choice(letters) for _ in range(pick.randrange(4, 9))) for _ in range(250)]
    weights = [1 / (k + 1) for k in range(len(words))]
    rows = [(k, " ".join(pick.choices(words, weights, k=60)), "x", 0) for k in range(120)]
    long = "".join(pick.choice("abcdefgh") for _ in range(900))
    odd = [None, "", "12 _ ×÷ß", "Ünder Únder under", f"{long} {long[:700]}{long[701:]} {long[:3]}x{long[4:]}",
           *(f"{'a' * n} {'A' * n}-{'a' * n}中{'a' * n}" for n in (5, 6, 7, 39, 40, 41, 300, 301))]
    rows += [(1_000 + k, text, "x", 0) for k, text in enumerate(odd) for _ in range(3)] + [(None, "lost " * 9, "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    got = _got(df)
    assert got == _expected(rows) and len(got) > 150
    assert _got(df.limit(0)) == []


def test_roots_follow_a_chain_of_forms(spark):
    # Each word is one letter from the next, which is twice as frequent.
    chain = ["aaaaaa", "aaaaab", "aaaabb", "aaabbb", "aabbbb", "abbbbb", "bbbbbb"]
    rows = [(4, " ".join(" ".join([w] * 3 * 2 ** k) for k, w in enumerate(chain)))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert _got(df) == _expected(rows)
    assert {root for _, _, root, *_ in _got(df)} == {"bbbbbb"}


def test_few_levels_for_long_words():
    depths = spelling._depths(100_000)
    assert depths[:33] == list(range(33)) and len(depths) < 80
