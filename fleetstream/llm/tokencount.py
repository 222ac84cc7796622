"""Token counts under a unigram tokenizer, without keeping the tokens.

The best split of a word into vocabulary pieces is found left to right: the best score of a
prefix depends only on shorter prefixes. A trie of the pieces, with links between pieces that end
alike, tells which of them end at a letter. Each task walks it with many distinct words at once, a
letter at a time, and keeps only the number of pieces at the words' ends.

Long words and rare letters would need large tables. Words with them are put in a trie of their own,
which is walked depth first, so that words that begin alike share the scores of their prefixes.

How likely each piece is comes from the texts themselves: all of them are split by the vocabulary's own
merge rules, and their pieces are counted. No piece reaches from one word into the next, so a word that
is found often is split once and its pieces count as often.
"""

from __future__ import annotations

import math
import os
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.batches import column_step, text_slices

if TYPE_CHECKING:
    from sentencepiece import SentencePieceProcessor

PIECE_FILE = "piece_bpe_32k.model"

#: Stands for a space in the vocabulary's pieces.
_SPACE_MARK = "▁"

#: A character outside the vocabulary costs this much more than the rarest piece.
UNKNOWN_PENALTY = 10.0

#: Bytes of text whose distinct words are found together.
WORD_BYTES = 16 << 20

#: Distinct words, as often as each other, that are split by the vocabulary's merge rules at a time.
JOINED_WORDS = 16

#: Strings of joined words whose pieces a task holds at a time.
JOINED_BLOCK = 2_048

#: Distinct words that are split into pieces at a time.
WORD_BLOCK = 16_384

#: Letters of the longest word that is split together with others.
BLOCK_LETTERS = 64

#: Letters, those of most pieces, that words split together may hold beside ones of no piece.
TABLE_LETTERS = 254

#: Weight of the vocabulary's order beside the counted pieces, in pieces.
ORDER_WEIGHT = 10_000


def piece_file() -> str:
    """The default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def piece_scores(path: str, counts: dict[str, int] | None = None) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece vocabulary.

    ``counts`` tells how often pieces occur. The file holds no probabilities but orders its pieces by
    frequency, so rare ones lean on Zipf's law: a piece's share is inverse to its place in that order.
    """
    from sentencepiece import SentencePieceProcessor

    model, counts = SentencePieceProcessor(model_file=path), counts or {}
    pieces = [model.id_to_piece(k) for k in range(model.vocab_size())
              if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
    weight = ORDER_WEIGHT / sum(1 / k for k in range(1, len(pieces) + 1))
    total = math.log(ORDER_WEIGHT + sum(counts.get(piece, 0) for piece in pieces))
    return {piece: math.log(counts.get(piece, 0) + weight / k) - total
            for k, piece in enumerate(pieces, 1)}


def joined_words(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The different words of whole texts, several to a string, and how often those of each string occur.

    A word ends at a single space. Every further space, and one at either end of a text, is written as
    the vocabulary's mark and stays with its word, so the words' pieces are those of the texts.
    """
    texts = pc.replace_substring_regex(texts, "^ | $", _SPACE_MARK)
    texts = pc.replace_substring(texts, "  ", " " + _SPACE_MARK)
    texts = pc.replace_substring(texts, _SPACE_MARK + " ", 2 * _SPACE_MARK)
    found = pc.split_pattern(texts, " ").flatten().value_counts()
    found = found.filter(pc.not_equal(found.field("values"), ""))
    times = found.field("counts").to_numpy()
    order = np.argsort(times, kind="stable")
    words, times = found.field("values").take(pa.array(order)), times[order]
    # A string ends after some words, where the next word occurs more often, and behind a mark, which
    # would form a piece with the space after it.
    new = (np.arange(len(times)) % JOINED_WORDS == 0) | (np.diff(times, prepend=0) > 0)
    new[1:] |= pc.ends_with(words, _SPACE_MARK).to_numpy(zero_copy_only=False)[:-1]
    starts = np.flatnonzero(new)
    ends = pa.array(np.append(starts, len(times)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, words), " ").to_pylist(), times[starts]


def add_pieces(counts: np.ndarray, model: SentencePieceProcessor, texts: pa.Array) -> None:
    """Add to ``counts`` how often each piece of the vocabulary, by its id, occurs in whole texts."""
    words, times = joined_words(texts)
    for k in range(0, len(words), JOINED_BLOCK):
        pieces = model.encode(words[k:k + JOINED_BLOCK], num_threads=1)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = np.fromiter(chain.from_iterable(pieces), np.int64, lengths.sum())
        np.add.at(counts, ids, np.repeat(times[k:k + JOINED_BLOCK], lengths))


def fitted_scores(df: DataFrame, path: str, text: str = "text") -> dict[str, float]:
    """``piece_scores`` with the counts of all different whole texts."""
    with open(path, "rb") as file:
        vocabulary = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=vocabulary)
        counts = np.zeros(model.vocab_size(), np.int64)
        for batch in batches:
            for part in text_slices(batch["text"], WORD_BYTES):
                add_pieces(counts, model, part)
        found = np.flatnonzero(counts)
        yield pa.record_batch({"piece": pa.array([model.id_to_piece(k) for k in found.tolist()], pa.string()),
                               "n": pa.array(counts[found])})

    texts = df.select(F.col(text).alias("text")).where("text is not null").distinct()
    # At most one row for each piece of the vocabulary.
    counted = texts.mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n"))
    return piece_scores(path, dict(counted.collect()))


def count_pieces(words: Iterable[str], endings: dict[str, float | None],
                 unknown: float) -> dict[str, int]:
    """Pieces in the best split of each distinct word; ``endings`` comes from ``piece_endings``.

    Sorted order is a depth-first walk of the words' trie: ``best`` and ``count`` hold the path
    to the current node, and the next word keeps what it shares with the last. A character
    without a piece of its own scores ``unknown`` and counts as its UTF-8 bytes. Among equal
    scores the split with the longest last piece wins.
    """
    out, last, best, count = {}, "", [0.0], [0]
    for word in sorted(words):
        shared, most = 0, min(len(word), len(last))
        while shared < most and word[shared] == last[shared]:
            shared += 1
        del best[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            start, top, pieces = end - 1, -math.inf, 0
            if endings.get(word[start]) is None:
                top = best[start] + unknown
                pieces = count[start] + len(word[start].encode())
            while start >= 0:
                score = endings.get(word[start:end], 0)
                if score == 0:  # no piece ends like this, so no longer one does
                    break
                if score is not None and best[start] + score >= top:
                    top, pieces = best[start] + score, count[start] + 1
                start -= 1
            best.append(top)
            count.append(pieces)
        out[word], last = count[-1], word
    return out


def piece_endings(scores: dict[str, float]) -> dict[str, float | None]:
    """Every ending of a piece, with its score if it is a piece itself."""
    return {piece[k:]: None for piece in scores for k in range(len(piece))} | scores


class PieceTrie:
    """Finds the pieces that end at each letter, for many words at once.

    States are the beginnings of pieces, by length; 0 is the empty one. ``step`` leads from the longest
    beginning that a word ends with to the next, by the number of the letter that follows.
    """

    def __init__(self, scores: dict[str, float]):
        common = [c for c, _ in Counter(chain.from_iterable(scores)).most_common()]
        self.letter = np.zeros(sys.maxunicode + 1, np.uint8)  # 0: in no piece
        self.letter[[ord(c) for c in common]] = TABLE_LETTERS + 1  # not in the table
        common = common[:TABLE_LETTERS]
        self.letter[[ord(c) for c in common]] = range(1, len(common) + 1)
        self.alone = np.zeros(sys.maxunicode + 1, bool)
        self.alone[[ord(p) for p in scores if len(p) == 1]] = True

        known = set(common)
        pieces = [p for p in scores if known.issuperset(p)]
        starts = sorted({p[:k] for p in pieces for k in range(len(p) + 1)} | {""}, key=len)
        number = {start: k for k, start in enumerate(starts)}
        parent = np.array([number[start[:-1]] for start in starts])
        last = np.array([0, *(self.letter[ord(start[-1])] for start in starts[1:])])
        self.length = np.array([len(start) for start in starts])
        self.score = np.array([scores.get(start, 0.0) for start in starts])
        self.step = np.zeros((len(starts), TABLE_LETTERS + 1), np.min_scalar_type(len(starts)))
        #: The longest piece that a state ends with, and the longest one shorter than the state. 0: none.
        self.piece, self.shorter = np.zeros((2, len(starts)), np.int64)
        self.piece[[number[p] for p in pieces]] = [number[p] for p in pieces]
        for length in range(1, self.length[-1] + 1):
            level = np.arange(*np.searchsorted(self.length, [length, length + 1]))
            ending = self.step[parent[level], last[level]]  # the longest other state with this ending
            self.step[parent[level], last[level]] = level
            self.step[level] = self.step[ending]
            self.shorter[level] = self.piece[ending]
            self.piece[level] = np.where(self.piece[level], level, self.piece[ending])

    def count(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, unknown: float) -> np.ndarray:
        """``count_pieces`` of words, longest first, that lie in ``codes`` and hold letters of the table."""
        n, most = len(starts), int(lengths[0])
        best, counts = np.zeros((most + 1) * n), np.zeros((most + 1) * n, np.int64)
        state = np.zeros(n, np.int64)
        active = np.searchsorted(-lengths, -np.arange(most + 1), side="right")
        for end in range(1, most + 1):
            code = codes[starts[:active[end]] + end - 1]
            state = self.step[state[:len(code)], self.letter[code]]
            top, pieces = np.full(len(code), -np.inf), np.zeros(len(code), np.int64)
            piece = self.piece[state]
            word = np.flatnonzero(piece)
            piece = piece[word]
            while len(word):
                before = (end - self.length[piece]) * n + word
                score = best[before] + self.score[piece]
                better = np.flatnonzero(score > top[word])
                top[word[better]], pieces[word[better]] = score[better], counts[before[better]] + 1
                piece = self.shorter[piece]
                more = np.flatnonzero(piece)
                word, piece = word[more], piece[more]
            word = np.flatnonzero(~self.alone[code])
            before = (end - 1) * n + word
            score = best[before] + unknown
            better = np.flatnonzero(score > top[word])
            top[word[better]] = score[better]
            pieces[word[better]] = counts[before[better]] + _utf8_length(code[word[better]])
            best[end * n:end * n + len(code)], counts[end * n:end * n + len(code)] = top, pieces
        return counts[lengths * n + np.arange(n)]


def _utf8_length(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)


class PieceCounter:
    """Counts the pieces of whole texts under the given log-probabilities.

    Its tables are made when first used. A broadcast counter is thus small, and all tasks that a process
    runs share the tables.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def trie(self) -> PieceTrie:
        return PieceTrie(self.scores)

    @cached_property
    def endings(self) -> dict[str, float | None]:
        return piece_endings(self.scores)

    @cached_property
    def space(self) -> np.ndarray:
        space = np.zeros(sys.maxunicode + 1, bool)
        space[[k for k in range(0x3001) if chr(k).isspace()]] = True
        return space

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Pieces of each text; none for null."""
        # A space always starts a token, so texts are cut there. A text's first chunk had no space before it.
        chunks = pc.split_pattern(pc.replace_substring(texts.fill_null(""), _SPACE_MARK, " "), " ")
        offsets = chunks.offsets.to_numpy()
        flat = chunks.flatten().dictionary_encode()
        first = offsets[:-1] - offsets[0]
        marked = pc.binary_join_element_wise(_SPACE_MARK, flat.dictionary, "")
        found = self.chunks(pa.concat_arrays([marked, flat.take(pa.array(first)).dictionary_decode()]))
        counts = found[:len(marked)][flat.indices.to_numpy()]
        counts[first] = found[len(marked):]
        return np.add.reduceat(counts, first)

    def chunks(self, chunks: pa.Array) -> np.ndarray:
        """Pieces of each chunk. Its white-space characters are words, and so is all between them."""
        lengths = pc.utf8_length(chunks).to_numpy()
        ends = np.cumsum(lengths, dtype=np.int64)
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(chunks)], pa.int32()), chunks), "")[0]
        codes = np.frombuffer(text.as_py().encode("utf-32-le"), np.uint32)
        cut = self.space[codes]
        cut[1:] |= cut[:-1]
        cut[(ends - lengths)[lengths > 0]] = True
        starts = np.flatnonzero(cut)
        total = np.concatenate([[0], np.cumsum(self.words(codes, starts, np.diff(starts, append=len(codes))))])
        words = np.concatenate([[0], np.cumsum(cut)])
        return total[words[ends]] - total[words[ends - lengths]]

    def words(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Pieces of each word; together they fill ``codes``."""
        counts = np.zeros(len(starts), np.int64)
        if not len(starts):
            return counts
        apart = np.maximum.reduceat(self.trie.letter[codes], starts) > TABLE_LETTERS
        apart |= lengths > BLOCK_LETTERS
        together = np.flatnonzero(~apart)
        together = together[np.argsort(-lengths[together], kind="stable")]
        for k in range(0, len(together), WORD_BLOCK):
            block = together[k:k + WORD_BLOCK]
            counts[block] = self.trie.count(codes, starts[block], lengths[block], self.unknown)
        rest = np.flatnonzero(apart)
        words = [codes[a:a + n].tobytes().decode("utf-32-le") for a, n in zip(starts[rest], lengths[rest])]
        found = count_pieces(set(words), self.endings, self.unknown)
        counts[rest] = [found[word] for word in words]
        return counts


def with_token_counts(df: DataFrame, scores: dict[str, float], text: str = "text",
                      into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text as ``into`` (long), replacing such a column.

    A null or empty text has none. White space counts: a space joins the word after it, any
    other white-space character is counted by itself. ``scores`` holds the pieces' log-probabilities.
    """
    shared = df.sparkSession.sparkContext.broadcast(PieceCounter(scores))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [shared.value.texts(part) for part in text_slices(texts, WORD_BYTES)]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return df.withColumn(into, column_step(run, "bigint", F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str,
                          pieces_path: str | None = None) -> DataFrame:
    """Tokens, characters and tokens per 1,000 characters of every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    scores = fitted_scores(documents, pieces_path or piece_file())
    return with_token_counts(documents, scores).select(
        "doc_id", "n_tokens", "n_chars",
        F.round(1000 * F.col("n_tokens") / F.nullif("n_chars", F.lit(0)), 3)
        .alias("tokens_per_1000_chars"))
