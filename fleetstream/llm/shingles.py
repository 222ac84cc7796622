"""Hashes of words and word sequences, computed for a whole Arrow batch at once."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from fleetstream.llm.batches import text_slices

_ODD = 0x9E3779B97F4A7C15
_WORD_STEP = np.uint64(0xD6E8FEB86659FD93)

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = (0x20, *range(0x09, 0x0E))

#: Bytes of text hashed together; the tables for them, 8 bytes a letter, should fit in a core's cache.
HASHED_BYTES = 256 << 10


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(_ODD) ^ (x >> np.uint64(31))


def _powers(most: int) -> np.ndarray:
    """The powers of an odd number up to ``most``, modulo 2^64, and what undoes each of them."""
    out = np.ones((2, most + 1), np.uint64)
    # The inverse of an odd number modulo 2^64 undoes the power a word starts at.
    out[:, 1:] = np.array([[_ODD], [pow(_ODD, -1, 1 << 64)]], np.uint64)
    return np.multiply.accumulate(out, axis=1, out=out)


@cache
def _short_powers() -> np.ndarray:
    return _powers(HASHED_BYTES)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the number of words of each text.

    A word is a run of bytes without white space; a null text has none. The hash is a polynomial
    over the word's bytes, taken as the difference of two running sums over the whole batch.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    cuts, n = offsets - offsets[0], len(data)
    inside = np.ones(256, bool)
    inside[list(WHITE_SPACE)] = False
    inside = inside[data]
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = cuts[1:-1][(cuts[1:-1] > 0) & (cuts[1:-1] < n)]
    starts[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops)
    letters = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
    with np.errstate(over="ignore"):
        powers, inverse = (_short_powers() if n <= HASHED_BYTES else _powers(n))[:, :n + 1]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(letters[data] * powers[:n], out=sums[1:])
        hashes = _mixed((sums[stops + 1] - sums[starts]) * inverse[starts])
    return hashes, np.diff(np.searchsorted(starts, cuts))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words; shorter than ``words`` by ``length - 1``."""
    count = max(0, len(words) - length + 1)
    out = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(length):
            out = out * _WORD_STEP + words[k:k + count]
        return _mixed(out)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Each text's distinct word sequences of ``length``, as sorted hashes.

    A text with fewer words, but at least one, has one sequence: all its words.
    """
    out = []
    for part in text_slices(texts, HASHED_BYTES):
        words, counts = word_hashes(part)
        hashes, at = sequence_hashes(words, length), 0
        for count in counts.tolist():
            if count < length:
                own = sequence_hashes(words[at:at + count], max(count, 1))
            else:
                own = np.sort(hashes[at:at + count - length + 1])
                own = own[np.append(True, own[1:] != own[:-1])]
            out.append(own)
            at += count
    return out
