"""Byte-level BPE: texts to token ids and back.

A vocabulary is a rank file: one base64 token and its rank per line. Encoding runs the
``tokenizers`` library inside Spark's tasks, over Arrow batches. That library works on
characters, so each of the 256 bytes is mapped to a printable character first; decoding
reverses the mapping and joins bytes, so a character whose bytes lie in several tokens comes
back whole.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetstream.llm.batches import column_step, gather, list_array, text_slices

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Unicode white space, as the tokenizers' split pattern reads ``\s``.
_SPACE = r"\t-\r \x85\xa0  -     　"

#: White space and the word after it. No token spans the end of a word, so these chunks can
#: be encoded apart, and frequent ones only once.
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")

#: Chunks that a task remembers, and characters in them, before it starts anew.
REMEMBERED_CHUNKS, REMEMBERED_CHARACTERS = 400_000, 8_000_000


def rank_file() -> str:
    """The default vocabulary, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """The vocabulary as a ``tokenizers`` definition.

    A rank file lists tokens, not merges. Any two tokens that make up a third can merge into
    it, at that third token's rank.
    """
    from tokenizers import Tokenizer, models, pre_tokenizers

    characters = byte_characters()
    written = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = []
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = token[:cut], token[cut:]
            if left in ranks and right in ranks:
                merges.append((rank, ranks[left], ranks[right], written[left], written[right]))
    merges.sort()
    tokenizer = Tokenizer(models.BPE(vocab={written[t]: r for t, r in ranks.items()},
                                     merges=[m[3:] for m in merges], ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer.to_str()


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids",
           ends: str | None = None) -> DataFrame:
    """Add each text's token ids as ``ids`` (array of int), replacing a column of that name.

    With ``ends``, also add the character offset at which each token ends (a token that ends
    inside a character ends where that character starts). A null or empty text has no tokens.
    The whole text is encoded, however long; special tokens are plain text.
    """
    definition = df.sparkSession.sparkContext.broadcast(tokenizer_json(read_ranks(ranks_path)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Chunks(definition.value)
        for texts in batches:
            parts = [known.encode(part.fill_null("").to_pylist())
                     for part in text_slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    out = df.withColumn(ids, column_step(run, "array<int>", F.col(text)))
    return out if ends is None else _with_ends(out, ranks_path, text, ids, ends)


class _Chunks:
    """Token ids of the chunks a task has met, each encoded once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.characters = 0
        self.ids, self.starts, self.lengths = array("i"), array("q"), array("q")

    def learn(self, chunks: list[str]) -> None:
        found = self.tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(found.word_ids, np.int64), minlength=len(chunks))
        self.starts.extend((len(self.ids) + np.cumsum(lengths) - lengths).tolist())
        self.lengths.extend(lengths.tolist())
        self.ids.extend(found.ids)
        self.characters += sum(map(len, chunks))
        for chunk in chunks:
            self.index[chunk] = len(self.index)

    def encode(self, texts: list[str]) -> pa.Array:
        if len(self.index) > REMEMBERED_CHUNKS or self.characters > REMEMBERED_CHARACTERS:
            self.forget()
        per_text = [_CHUNK.findall(text) for text in texts]
        new = [c for c in {c for chunks in per_text for c in chunks} if c not in self.index]
        for k in range(0, len(new), 10_000):
            self.learn(new[k:k + 10_000])
        counts = np.array([len(chunks) for chunks in per_text], np.int64)
        at = np.fromiter((self.index[c] for chunks in per_text for c in chunks),
                         np.int64, int(counts.sum()))
        lengths = np.array(self.lengths, np.int64)[at]
        ids = np.array(self.ids, np.int32)[gather(np.array(self.starts, np.int64)[at], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        stops = np.cumsum(counts)
        return list_array(ids, before[stops] - before[stops - counts])


def _token_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes end to end, and where each id's bytes start and how many they are.

    This is the encoder's byte mapping reversed once, for the whole vocabulary.
    """
    lengths = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    blob = b"".join(sorted(ranks, key=ranks.__getitem__))
    return np.frombuffer(blob, np.uint8), np.cumsum(lengths) - lengths, lengths


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids",
           into: str = "decoded") -> DataFrame:
    """Add the bytes that each list of token ids stands for, as ``into`` (binary).

    A null or empty list gives no bytes; an id outside the vocabulary fails the job. For a list
    cut inside a character, ``make_valid_utf8`` turns the bytes into text with U+FFFD there.
    """
    table = df.sparkSession.sparkContext.broadcast(_token_table(read_ranks(ranks_path)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield _joined_bytes(lists, table.value)

    return df.withColumn(into, column_step(run, "binary", F.col(ids)))


def _joined_bytes(lists: pa.Array, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.Array:
    """The bytes of each list of token ids."""
    blob, starts, lengths = table
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    tokens = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = np.concatenate([[0], np.cumsum(lengths[tokens])])
    offsets = sizes[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])]
    out = np.empty(sizes[-1], np.uint8)
    for k in range(0, len(tokens), 1 << 18):
        some = tokens[k:k + (1 << 18)]
        out[sizes[k]:sizes[k + len(some)]] = blob[gather(starts[some], lengths[some])]
    return pa.Array.from_buffers(pa.binary(), len(lists), [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(out)])


def encode_and_decode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids",
                      into: str = "decoded") -> DataFrame:
    """``encode`` and ``decode`` in one step, which replaces ``text`` by ``ids`` and ``into``.

    Rows travel in slices of bounded size, so long texts and their tokens never pile up in a task.
    """
    ranks = read_ranks(ranks_path)
    shared = df.sparkSession.sparkContext.broadcast((tokenizer_json(ranks), _token_table(ranks)))
    fields = df.drop(text, ids, into).schema.fields
    kept = [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, table = shared.value
        known = _Chunks(definition)
        for batch in batches:
            at = 0
            for texts in text_slices(batch[text]):
                found = known.encode(texts.fill_null("").to_pylist())
                rest = batch.slice(at, len(texts)).select(kept)
                at += len(texts)
                yield pa.record_batch([*rest.columns, found, _joined_bytes(found, table)],
                                      [*kept, ids, into])

    schema = T.StructType([*fields, T.StructField(ids, T.ArrayType(T.IntegerType())),
                           T.StructField(into, T.BinaryType())])
    return df.select(*kept, text).mapInArrow(run, schema)


def _with_ends(df: DataFrame, ranks_path: str, text: str, ids: str, ends: str) -> DataFrame:
    table = df.sparkSession.sparkContext.broadcast(_token_table(read_ranks(ranks_path)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        blob, starts, lengths = table.value
        for lists in batches:
            out = []
            for one in lists:
                tokens = np.array(one.as_py() or [], np.int64)
                data = blob[gather(starts[tokens], lengths[tokens])]
                # The byte after a token either leads a character or goes on with one.
                leads = np.append((data & 0xC0) != 0x80, True)
                out.append((np.cumsum(leads) - 1)[np.cumsum(lengths[tokens])])
            yield pa.array([x.tolist() for x in out], pa.list_(pa.int32()))

    return df.withColumn(ends, column_step(run, "array<int>", F.col(ids)))


def token_ids_round_trip(spark: SparkSession, data_dir: str,
                         ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes."""
    path = ranks_path or rank_file()
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    both = encode_and_decode(documents, path)
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
