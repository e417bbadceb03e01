"""Byte-level BPE encoding and decoding in numpy, many words at a time.

A text is cut into pre-tokens, and every pre-token that was not met before is
encoded together with the others of its batch: the symbols of all of them lie
in one flat array, each round finds the known pairs by binary search over the
sorted pair keys and merges the lowest-ranked pair of each word, until no word
has a known pair.  Texts are then put together from the ids of their
pre-tokens.  A null or empty text has no ids; long texts are encoded whole.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE.  Its content
travels to the tasks as a broadcast of that fixed file.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from logweave.llm.tables import text_slices
from logweave.llm.text_arrays import runs
from logweave.sources.tables import read_table

#: How byte-level vocabularies cut a text before merging.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Unicode white space, and a coarser cut at it.  No pre-token crosses a cut, so the pieces are encoded on their own.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECE = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
SLICE_BYTES = 2_000_000
CACHED_WORDS = 1_200_000
NO_RANK = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class WordTable(dict):
    """Numbers words as they are first asked for and keeps the ids of each in flat arrays.

    ``encode_words`` gives the ids of a list of words and how many each has;
    ``fixed`` words have one given id.
    """

    def __init__(self, encode_words, fixed: dict[str, int] | None = None):
        super().__init__()
        self.encode_words, self.fixed = encode_words, fixed or {}
        self.new: list[str] = []
        self.update((word, number) for number, word in enumerate(self.fixed))
        self.ids = np.array([*self.fixed.values()], np.uint32)
        self.starts = np.arange(len(self.fixed))
        self.lengths = np.ones(len(self.fixed), np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def encode(self, texts_words: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each text."""
        numbers = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in texts_words]
        if self.new:
            ids, lengths = self.encode_words(self.new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
            self.new = []
        flat = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
        lengths = self.lengths[flat]
        ids = self.ids[runs(self.starts[flat], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bounds = np.cumsum([0, *map(len, numbers)])
        counts = np.diff(ends[bounds])
        if len(self) > CACHED_WORDS:
            self.clear()
            self.__init__(self.encode_words, self.fixed)
        return ids, counts


class ByteBpe:
    """Encoder and decoder of one byte-level vocabulary."""

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        ids = parsed["model"]["vocab"]
        self.size = max([*ids.values(), *(t["id"] for t in parsed["added_tokens"])]) + 1
        symbols = byte_symbols()
        self.byte_ids = np.array([ids[s] for s in symbols], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order
        self.pair_ids = np.array([ids[a + b] for a, b in pairs], np.int64)[order]
        as_byte = {s: b for b, s in enumerate(symbols)}
        content = [b""] * self.size
        for token, number in ids.items():
            content[number] = bytes(as_byte[c] for c in token)
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        for token, number in self.added.items():
            content[number] = token.encode()
        self.token_lengths = np.array([*map(len, content)], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(content), np.uint8)
        contents = sorted(map(re.escape, self.added), key=len, reverse=True)
        self.added_cut = re.compile(f"({'|'.join(contents)})") if contents else None
        self.words = WordTable(self.encode_pieces, {t: n for t, n in self.added.items()})

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; an unknown pair has ``NO_RANK``."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = self.pair_keys[at] == keys
        return np.where(known, self.pair_ranks[at], NO_RANK), self.pair_ids[at]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many pieces of text, one after another, and the number of ids of each."""
        cut = [PRE_TOKEN.findall(p) for p in pieces]
        ids, counts = self.merge([t.encode() for tokens in cut for t in tokens])
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(ends[np.cumsum([0, *map(len, cut)])])

    def merge(self, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge the bytes of many pre-tokens into ids, all of them in the same rounds."""
        symbol = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        word = np.repeat(np.arange(len(raw)), np.array([*map(len, raw)], np.int64))
        rank = np.full(len(symbol), NO_RANK)
        merged = np.zeros(len(symbol), np.int64)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner], merged[inner] = self._look_up(symbol[inner], symbol[inner + 1])
        done_symbols, done_words = [], []
        while len(symbol):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            length = np.diff(np.append(first, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), length)
            open_ = lowest != NO_RANK
            if not open_.all():
                done_symbols.append(symbol[~open_])
                done_words.append(word[~open_])
                symbol, word, rank, merged, lowest = (x[open_] for x in (symbol, word, rank, merged, lowest))
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == lowest)
            # Equal pairs may overlap ("aaa"): of each chain every other one merges, from the left.
            chain = np.concatenate([[0], np.cumsum(np.diff(hits) != 1)])
            begins = np.flatnonzero(np.concatenate([[True], chain[1:] != chain[:-1]]))
            hits = hits[(np.arange(len(hits)) - begins[chain]) % 2 == 0]
            symbol[hits] = merged[hits]
            keep = np.ones(len(symbol), bool)
            keep[hits + 1] = False
            at = hits - np.arange(len(hits))
            symbol, word, rank, merged = (x[keep] for x in (symbol, word, rank, merged))
            rank[at] = NO_RANK
            changed = np.zeros(len(symbol) + 1, bool)
            changed[at] = changed[at - 1] = True
            touched = np.flatnonzero(changed[:-2])
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched], merged[touched] = self._look_up(symbol[touched], symbol[touched + 1])
        if not done_words:
            return np.zeros(0, np.int64), np.zeros(len(raw), np.int64)
        owner = np.concatenate(done_words)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(owner, minlength=len(raw))

    def pieces(self, text: str) -> list[str]:
        """Cut a text around added tokens and at white space."""
        if self.added_cut is None or self.added_cut.search(text) is None:
            return PIECE.findall(text)
        out: list[str] = []
        for part in self.added_cut.split(text):
            out.extend([part] if part in self.added else PIECE.findall(part))
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each."""
        return self.words.encode([self.pieces(t) for t in texts])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; bytes that are not valid UTF-8 become U+FFFD."""
        lengths = self.token_lengths[ids]
        data = self.token_bytes[runs(self.token_starts[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *counts])]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


@functools.lru_cache(maxsize=2)
def coder(vocabulary: str) -> ByteBpe:
    """One coder for each vocabulary and Python process, so tasks share its word table."""
    return ByteBpe(vocabulary)


def shared_file(spark: SparkSession, path: str):
    """Broadcast the content of a vocabulary file that the driver can read."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(df: DataFrame, vocabulary_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with its column ``text`` replaced by the array ``ids`` of token ids (null text: empty)."""
    vocabulary = shared_file(df.sparkSession, vocabulary_path)
    rest = [f for f in df.schema.fields if f.name not in (text, ids)]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(vocabulary.value)
        for part in text_slices(batches, text, SLICE_BYTES):
            flat, counts = bpe.encode(part.column(text).to_pylist())
            arrays = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in rest), arrays], [*(f.name for f in rest), ids])

    schema = StructType([*rest, StructField(ids, ArrayType(IntegerType()))])
    return df.select(*(F.col(f"`{f.name}`") for f in rest), F.col(text)).mapInArrow(encode, schema)


def decode_ids(df: DataFrame, vocabulary_path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``df`` with its array ``ids`` of token ids replaced by their ``text`` (null: empty)."""
    vocabulary = shared_file(df.sparkSession, vocabulary_path)
    rest = [f for f in df.schema.fields if f.name not in (text, ids)]

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(vocabulary.value)
        for batch in batches:
            lists = [x or [] for x in batch.column(ids).to_pylist()]
            flat = np.array([i for x in lists for i in x], np.int64)
            texts = bpe.decode(flat, np.array([*map(len, lists)], np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), pa.array(texts, pa.string())], [*(f.name for f in rest), text])

    schema = StructType([*rest, StructField(text, StringType())])
    return df.select(*(F.col(f"`{f.name}`") for f in rest), F.col(ids)).mapInArrow(decode, schema)


def token_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode every text and return digests of both results.

    Columns: doc_id, n_tokens, ids_sha256 (the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (the decoded text in UTF-8).  One row
    per input row, repeated or null ids included.
    """
    vocabulary = shared_file(documents.sparkSession, vocabulary_path)

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = coder(vocabulary.value)
        for part in text_slices(batches, "text", SLICE_BYTES):
            ids, counts = bpe.encode(part.column("text").to_pylist())
            ends = np.cumsum([0, *counts])
            raw = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array(counts, pa.int64()),
                pa.array([hashlib.sha256(raw[4 * a:4 * b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in bpe.decode(ids, counts)]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = StructType([StructField("doc_id", LongType()), StructField("n_tokens", LongType()),
                         StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema)


def run_token_digests(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Token digests of the ``documents`` table, by default with the 50k byte vocabulary of TOKENIZER_DIR."""
    return token_digests(read_table(spark, folder, "documents"), vocabulary_path or vocabulary_file("byte_bpe_50k.json"))


def vocabulary_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the TOKENIZER_DIR environment variable names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], name)
