"""Pack tokenized documents into sequences of fixed length, certified by lower bounds.

Each document becomes its token ids and an end id; only one longer than a
sequence is cut.  The pieces are dealt into partitions of bounded size, and
best-fit decreasing packs each of them.  Dual-feasible functions give a lower
bound on the bins that a partition needs.  The emptiest bins of a partition are
its slack: their pieces are exchanged with those of other partitions and packed
again, until one partition is left.

Rows move as (doc_id, piece, start, length, ids_crc32), never with their ids.
A null text is empty and packs as its end id alone; repeated rows are packed
once each; an empty table gives no sequences.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.bpe import shared_file, vocabulary_file
from logweave.llm.tables import SLICE_BYTES, settle, text_slices
from logweave.llm.text_arrays import runs, split_words, text_bytes
from logweave.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces in one packing task, and how many partitions exchange their slack in the next round.
PIECES_PER_PARTITION = 40_000
PARTITIONS_MERGED = 8

#: Distinct words that a task remembers.
CACHED_WORDS = 3_000_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long, slack boolean"


class WordIds:
    """Ids of texts under a vocabulary that drops white space, by encoding each distinct word once.

    Words are known by 64-bit hashes, kept sorted; ``slots`` tells where the ids of each lie.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        lengths = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known, self.slots = np.insert(self.known, at, hashes[order]), np.insert(self.slots, at, len(self.starts) + order)
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.array(encoded.ids, np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the number of ids of each."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        words = split_words(*text_bytes(texts))
        codes, found = pd.factorize(words.hashes())
        at = np.minimum(np.searchsorted(self.known, found), max(len(self.known) - 1, 0))
        new = self.known[at] != found if len(self.known) else np.ones(len(found), bool)
        if new.any():
            first = np.empty(len(found), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            self.learn(found[new], [w.decode() for w in words.strings(first[new])])
            at = np.searchsorted(self.known, found)
        slot = self.slots[at][codes]
        lengths = self.lengths[slot]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[runs(self.starts[slot], lengths)], np.diff(ends[np.concatenate([[0], np.cumsum(words.counts)])])


@functools.lru_cache(maxsize=2)
def word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def cut_pieces(documents: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS,
               end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where it starts, its length and the CRC-32 of its ids."""
    vocabulary = shared_file(documents.sparkSession, vocabulary_path)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_ids(vocabulary.value)
        for part in text_slices(batches, "text", SLICE_BYTES):
            ids, counts = coder.encode(part.column("text"))
            ends = np.cumsum(counts)
            raw = np.insert(ids, ends, end_id).astype("<u4").tobytes()
            rows, piece, start, length, crc = [], [], [], [], []
            at = 0
            for row, size in enumerate((counts + 1).tolist()):
                for number, first in enumerate(range(0, size, capacity)):
                    held = min(capacity, size - first)
                    rows.append(row)
                    piece.append(number)
                    start.append(first)
                    length.append(held)
                    crc.append(zlib.crc32(raw[4 * (at + first):4 * (at + first + held)]))
                at += size
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each item: longest first, into the fullest bin that still takes it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_sizes, used = 0, 0  # free_sizes: bit f is set if a bin has f tokens free
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = free_sizes >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[free].pop()
            if not open_bins[free]:
                free_sizes ^= 1 << free
        else:
            free, chosen = capacity, used
            used += 1
        bins[item], offsets[item] = chosen, capacity - free
        open_bins[free - size].append(chosen)
        free_sizes |= 1 << (free - size)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing needs, the best of two families of dual-feasible functions.

    The first counts items over ``capacity - t`` as whole bins and drops those
    under ``t``; the second rounds sizes to multiples of 1/k.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1)
    items = np.concatenate([[0], np.cumsum(count)])
    tokens = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    t = np.arange(capacity // 2 + 1)
    whole = items[-1] - items[capacity - t + 1]
    middle = tokens[capacity - t + 1] - tokens[t]
    best = int((whole + -(-middle // capacity)).max())
    for k in range(1, 33):
        scaled = (k + 1) * lengths
        parts = np.where(scaled % capacity == 0, k * lengths, scaled // capacity * capacity)
        best = max(best, int(-(-int(parts.sum()) // (k * capacity))))
    return best


def pack_partition(pieces: pd.DataFrame, capacity: int, first_id: int, last_round: bool) -> pd.DataFrame:
    """Pack the pieces of one partition and mark those in its emptiest bins as slack.

    The bound says how many bins are too many; those and one more are opened
    again, and beyond them every bin less than 99 % full, up to an eighth of
    the partition's pieces.  The last round keeps everything.
    """
    lengths = pieces["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    slack = np.zeros(len(pieces), bool)
    if not last_round:
        filled = np.bincount(bins, weights=lengths)
        order = np.argsort(filled, kind="stable")
        surplus = len(filled) - fewest_bins(lengths, capacity) + 1
        loose = filled[order] < 0.99 * capacity
        held = np.cumsum(np.bincount(bins)[order])
        reopened = order[(np.arange(len(order)) < surplus) | loose & (held <= len(pieces) // PARTITIONS_MERGED)]
        slack = np.isin(bins, reopened)
    return pieces.assign(sequence_id=first_id + bins, offset=offsets, slack=slack)


def _packer(capacity: int, level: int, last_round: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Packs one partition of a round; partition and round make the sequence ids unique."""

    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        return pack_partition(pieces.drop(columns="part"), capacity, (int(key[0]) * 64 + level) << 28, last_round)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                pieces_per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Give every piece a sequence and its place there.

    ``pieces`` has the columns of :func:`cut_pieces`, each at most ``capacity``
    long.  Every round is written to the shared folder, so the packing that the
    next round builds on cannot change if an executor is lost.
    """
    columns = [F.col(name) for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
    partitions = max(1, -(-pieces.count() // pieces_per_partition))
    left, done, level = pieces, [], 0
    while True:
        last_round = partitions == 1
        dealt = left.select(*columns, F.pmod(F.xxhash64("doc_id", "piece", F.lit(level)), F.lit(partitions)).alias("part"))
        packed = settle(dealt.groupBy("part").applyInPandas(_packer(capacity, level, last_round), PACKED_SCHEMA), "packed-sequences")
        done.append(packed.where(~F.col("slack")).drop("slack"))
        if last_round:
            return functools.reduce(DataFrame.unionAll, done)
        left = packed.where("slack")
        partitions = -(-partitions // PARTITIONS_MERGED)
        level += 1


def pack_documents(documents: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``documents`` (doc_id, text) and pack them into sequences of ``capacity`` tokens."""
    return pack_pieces(settle(cut_pieces(documents, vocabulary_path, capacity), "token-pieces"), capacity)


def run_pack_documents(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Pack the ``documents`` table, by default with the 49k word vocabulary of TOKENIZER_DIR."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_path or vocabulary_file("word_bpe_49k.json"))
