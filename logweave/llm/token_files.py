"""Write a tokenized corpus as compact binary files and read it back.

The token ids of all documents, in ascending order of doc_id, form one stream
that is cut into files between documents.  Inside a file the ids are stored in
patched frame-of-reference blocks: each block keeps its smallest id, the
differences to it at the bit width that fits most of them, and a list of the
few that need more bits.  The positions of the blocks are indexed, so a loader
can map a file into memory and read any run of ids without unpacking the rest.

A file holds, with all numbers little-endian:

* 256 bytes of JSON, padded with spaces: ``part`` and ``file`` (the order of the
  files), ``documents``, ``ids`` and ``blocks`` (how many of each);
* per document its doc_id (int64), whether it has one (uint8) and its number of ids (int64);
* per block the byte where it starts, counted from the first block, and one more for the end (int64);
* the blocks: smallest id (uint32), bit width (uint16), number of exceptions (uint16), packed
  differences, then positions (uint16) and ids (uint32) of the exceptions;
* a newline, which Spark's text writer adds.

``files`` beside them is a table with one row per file, its place in the stream included.

A null or empty text has only its end id.  Rows without a doc_id come first;
rows with equal ids follow each other in the order in which they are read.  A
text is never cut: a file ends with the document that fills it, whatever its
length.  An empty table gives no rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.bpe import coder, shared_file, vocabulary_file
from logweave.llm.tables import text_slices
from logweave.session import fresh_folder
from logweave.sources.tables import read_table

END_ID = 2
HEADER_BYTES = 256
HEADER_SCHEMA = "part int, file int, documents long, ids long, blocks long"
BLOCK_IDS = 1024
#: The bit width of a block fits this share of its ids; the others become exceptions.
WIDTH_SHARE = 0.98
IDS_PER_FILE = 8_000_000
SLICE_BYTES = 2_000_000
BLOCK_HEAD = np.dtype([("low", "<u4"), ("width", "<u2"), ("exceptions", "<u2")])


def pack_block(ids: np.ndarray) -> bytes:
    """The stored form of up to ``BLOCK_IDS`` ids."""
    low = ids.min()
    above = (ids - low).astype("<u4")
    common = int(len(ids) * WIDTH_SHARE)
    width = int(np.partition(above, common)[common]).bit_length()
    bits = np.unpackbits(above.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    wide = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    head = np.array([(low, width, len(wide))], BLOCK_HEAD)
    return b"".join([head.tobytes(), np.packbits(bits, bitorder="little").tobytes(),
                     wide.astype("<u2").tobytes(), ids[wide].astype("<u4").tobytes()])


def unpack_block(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids of a stored block."""
    low, width, exceptions = data[:BLOCK_HEAD.itemsize].view(BLOCK_HEAD)[0].item()
    body = data[BLOCK_HEAD.itemsize:]
    packed = -(-size * width // 8)
    bits = np.zeros((size, 32), np.uint8)
    bits[:, :width] = np.unpackbits(body[:packed], count=size * width, bitorder="little").reshape(size, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel() + np.uint32(low)
    positions, values = body[packed:packed + 2 * exceptions], body[packed + 2 * exceptions:packed + 6 * exceptions]
    ids[np.frombuffer(positions.tobytes(), "<u2")] = np.frombuffer(values.tobytes(), "<u4")
    return ids


def pack_file(part: int, file: int, doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    """The content of one file, without its last newline."""
    blocks = [pack_block(ids[at:at + BLOCK_IDS]) for at in range(0, len(ids), BLOCK_IDS)]
    header = {"part": part, "file": file, "documents": len(doc_ids), "ids": len(ids), "blocks": len(blocks)}
    return b"".join([
        json.dumps(header).encode().ljust(HEADER_BYTES),
        np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
        np.array([i is not None for i in doc_ids], np.uint8).tobytes(),
        counts.astype("<i8").tobytes(),
        np.cumsum([0, *map(len, blocks)]).astype("<i8").tobytes(),
        *blocks])


class TokenFile:
    """Reads the content of one file; only the blocks that are asked for are unpacked."""

    def __init__(self, content: bytes | memoryview):
        self.data = np.frombuffer(content, np.uint8)
        self.header = json.loads(self.data[:HEADER_BYTES].tobytes())
        self.at = HEADER_BYTES
        documents = self.header["documents"]
        doc_ids, known = self._take("<i8", documents), self._take(np.uint8, documents)
        self.doc_ids = pa.array(doc_ids, mask=known == 0)
        self.counts = self._take("<i8", documents)
        self.starts = self._take("<i8", self.header["blocks"] + 1)

    def _take(self, kind: str | type, size: int) -> np.ndarray:
        first, self.at = self.at, self.at + size * np.dtype(kind).itemsize
        return np.frombuffer(self.data[first:self.at].tobytes(), kind)

    def ids(self, first: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from place ``first`` of the file up to ``end``."""
        total = self.header["ids"]
        end = total if end is None else min(end, total)
        if first >= end:
            return np.zeros(0, np.uint32)
        blocks = range(first // BLOCK_IDS, -(-end // BLOCK_IDS))
        parts = [unpack_block(self.data[self.at + self.starts[b]:self.at + self.starts[b + 1]],
                              min(BLOCK_IDS, total - b * BLOCK_IDS)) for b in blocks]
        return np.concatenate(parts)[first - blocks[0] * BLOCK_IDS:end - blocks[0] * BLOCK_IDS]


def write_token_files(documents: DataFrame, vocabulary_path: str, folder: str, end_id: int = END_ID,
                      ids_per_file: int = IDS_PER_FILE) -> None:
    """Encode ``documents`` (doc_id, text) and write their ids to ``folder/ids``, with the table ``folder/files``.

    Spark deals the texts out by ranges of doc_id, and each task writes the
    files of its range.  The text writer stores each row's bytes unchanged, so
    the files reach any storage that Spark can write, and only those of
    finished tasks are kept.
    """
    spark = documents.sparkSession
    vocabulary = shared_file(spark, vocabulary_path)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, file = coder(vocabulary.value), TaskContext.get().partitionId(), 0
        doc_ids, counts, ids, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            content = pack_file(part, file, doc_ids, np.concatenate(counts), np.concatenate(ids))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for texts in text_slices(batches, "text", SLICE_BYTES):
            flat, sizes = bpe.encode(texts.column("text").to_pylist())
            doc_ids += texts.column("doc_id").to_pylist()
            counts.append(sizes + 1)
            ids.append(np.insert(flat, np.cumsum(sizes), end_id))
            held += len(ids[-1])
            if held >= ids_per_file:
                yield close()
                file, doc_ids, counts, ids, held = file + 1, [], [], [], 0
        if held:
            yield close()

    in_order = (documents.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("row"))
                .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row"))
    (in_order.select("doc_id", "text").mapInArrow(pack, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("compression", "none").text(f"{folder}/ids"))
    header = F.from_json(F.substring("content", 1, HEADER_BYTES).cast("string"), HEADER_SCHEMA)
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    (_contents(spark, folder).select("path", header.alias("header")).select("path", "header.*")
     .withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
     .write.parquet(f"{folder}/files"))


def _contents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/ids")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: part, file, doc_id, offset (ids before it in its file) and ids.

    ``ids`` are bytes that hold unsigned 32-bit little-endian numbers, the end id included.
    """
    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held = TokenFile(content.as_buffer())
                ends = np.cumsum(np.concatenate([[0], held.counts]))
                bounds = pa.py_buffer((4 * ends).astype(np.int32))
                rows = len(held.counts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(rows, held.header["part"]), pa.int32()),
                    pa.array(np.full(rows, held.header["file"]), pa.int32()),
                    held.doc_ids,
                    pa.array(ends[:-1], pa.int64()),
                    pa.Array.from_buffers(pa.binary(), rows, [None, bounds, pa.py_buffer(held.ids().astype("<u4"))]),
                ], ["part", "file", "doc_id", "offset", "ids"])

    return _contents(spark, folder).select("content").mapInArrow(unpack, "part int, file int, doc_id long, offset long, ids binary")


def token_places(spark: SparkSession, folder: str) -> DataFrame:
    """Where each stored document lies in the stream: doc_id, start, n_tokens and the CRC-32 of its ids."""
    files = spark.read.parquet(f"{folder}/files").select("part", "file", "start")
    stored = read_token_files(spark, folder).select(
        "part", "file", "doc_id", "offset", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return stored.join(files, ["part", "file"]).select("doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Store the ``documents`` table as token files, by default with the 50k byte vocabulary, and read them back."""
    out = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), vocabulary_path or vocabulary_file("byte_bpe_50k.json"), out)
    return token_places(spark, out)
